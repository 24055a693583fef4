"""The batch job: raw tables to Silver, Silver to Gold, with quarantines and a report.

Layout under an output root::

    root/silver_movies              clean catalog (one row per movie)
    root/silver_ratings/rating=R/   clean ratings, one directory per rating value
    root/quarantine_movies          dropped catalog rows with their reason
    root/quarantine_ratings         dropped rating rows with their reason
    root/gold/top_rated             one Parquet file each
    root/gold/genre_stats
    root/gold/top_per_genre

Every write replaces its table whole (static overwrite), so rerunning the job
after a stop leaves exactly the tables of one clean run. The Gold analyses
read Silver back from storage: their lineage starts at the written files.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake import schemas, workspace
from cinelake.operators.caching import shared
from cinelake.plans import analytics
from cinelake.plans import catalog as catalog_plan
from cinelake.plans import feed as feed_plan
from cinelake.plans.cleaning import (
    CLEAN_RATINGS_SQL,
    clean_movies,
    clean_ratings,
    first_ratings,
    quarantine_movies,
    quarantine_ratings,
    ranked_ratings,
)
from cinelake.sources import csv, tables
from cinelake.sources.parquet import publish_single_file, read_table, write_table

SILVER_MOVIES = "silver_movies"
SILVER_RATINGS = "silver_ratings"
QUARANTINE_MOVIES = "quarantine_movies"
QUARANTINE_RATINGS = "quarantine_ratings"
FEED_LOG = "feed_winning_events"
GOLD_TABLES = ("top_rated", "genre_stats", "top_per_genre")


def table_path(root: str, name: str) -> str:
    """Location of a named table under an output root."""
    if name in GOLD_TABLES:
        return f"{root}/gold/{name}"
    return f"{root}/{name}"


def read_silver_movies(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, table_path(root, SILVER_MOVIES), schemas.SILVER_MOVIES)


def read_silver_ratings(spark: SparkSession, root: str, where=None) -> DataFrame:
    return read_table(spark, table_path(root, SILVER_RATINGS), schemas.SILVER_RATINGS, where)


def read_gold(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def bronze_to_silver_movies(raw: DataFrame, root: str, quarantine: bool = True) -> None:
    """Validate, deduplicate and write Silver movies (and the dropped rows beside it)."""
    write_table(clean_movies(raw), table_path(root, SILVER_MOVIES))
    if quarantine:
        write_table(quarantine_movies(raw), table_path(root, QUARANTINE_MOVIES))


def bronze_to_silver_ratings(raw: DataFrame, root: str, quarantine: bool = True) -> None:
    """Validate, deduplicate and write Silver ratings partitioned by rating value."""

    def write_silver(clean: DataFrame) -> None:
        # few rating values: each task writes its own rows, without another shuffle
        write_table(clean.select(*schemas.SILVER_RATINGS_COLUMNS), table_path(root, SILVER_RATINGS), partition_by="rating", balance=False)

    if not quarantine:
        write_silver(clean_ratings(raw))
        return
    with shared(ranked_ratings(raw)) as ranked:
        write_silver(first_ratings(ranked))
        write_table(quarantine_ratings(raw, ranked=ranked), table_path(root, QUARANTINE_RATINGS))


def gold_results(
    ratings: DataFrame,
    movies: DataFrame,
    top_min_votes: int = 50,
    k: int = 20,
    genre_min_votes: int = 10,
    n: int = 5,
) -> dict[str, DataFrame]:
    """The three Gold analyses over clean (or Silver) ratings and movies."""
    return gold_from_parts(analytics.movie_parts(ratings), movies, top_min_votes, k, genre_min_votes, n)


def gold_from_parts(
    parts: DataFrame,
    movies: DataFrame,
    top_min_votes: int = 50,
    k: int = 20,
    genre_min_votes: int = 10,
    n: int = 5,
) -> dict[str, DataFrame]:
    """The three Gold analyses from per-movie rating parts: all need only those."""
    return {
        "top_rated": analytics.top_rated_from_parts(parts, movies, top_min_votes, k),
        "genre_stats": analytics.genre_stats_from_parts(parts, movies).orderBy(*analytics.genre_order()),
        "top_per_genre": analytics.top_per_genre_from_parts(parts, movies, genre_min_votes, n),
    }


def silver_to_gold(spark: SparkSession, root: str, **thresholds) -> None:
    """Read Silver back from storage and publish the three Gold tables, one file each.

    Silver ratings are scanned once: the per-movie parts (one small row per
    movie) are kept for the three analyses and released afterwards.
    """
    parts = analytics.movie_parts(read_silver_ratings(spark, root))
    with shared(parts) as kept:
        results = gold_from_parts(kept, read_silver_movies(spark, root), **thresholds)
        for name, df in results.items():
            publish_single_file(df, table_path(root, name))


def row_counts(spark: SparkSession, root: str, names: tuple[str, ...]) -> DataFrame:
    """One row per table: its name and the rows it holds when read back."""
    readers = {
        SILVER_MOVIES: lambda: read_silver_movies(spark, root),
        SILVER_RATINGS: lambda: read_silver_ratings(spark, root),
    }
    parts = [
        readers.get(name, lambda name=name: read_gold(spark, root, name))()
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(name).alias("table_name"), "row_count")
        for name in names
    ]
    return reduce(DataFrame.unionByName, parts)


def run_medallion(
    spark: SparkSession, raw_movies: DataFrame, raw_ratings: DataFrame, root: str, **thresholds
) -> DataFrame:
    """Raw movies and ratings to Silver, Silver to the three Gold tables.

    Returns (table_name, row_count) for the five written tables, read back.
    """
    bronze_to_silver_movies(raw_movies, root)
    bronze_to_silver_ratings(raw_ratings, root)
    # no event has won over a fresh history yet
    feed_plan.create_event_log(spark, table_path(root, FEED_LOG))
    silver_to_gold(spark, root, **thresholds)
    return row_counts(spark, root, (SILVER_MOVIES, SILVER_RATINGS, *GOLD_TABLES))


def run_medallion_from_csv(
    spark: SparkSession, movies_csv: str, ratings_csv: str, root: str, **thresholds
) -> DataFrame:
    """:func:`run_medallion` over CSV exports read under the declared schemas; titles may hold line breaks."""
    movies = csv.read_movies_csv(spark, movies_csv, multi_line=True)
    return run_medallion(spark, movies, csv.read_ratings_csv(spark, ratings_csv), root, **thresholds)


def publish(spark: SparkSession, results: dict[str, DataFrame], root: str) -> DataFrame:
    """Write each named result to ``root/name`` as one data file; report what was written.

    Returns (name, row_count, data_files) read back from storage.
    """
    parts = []
    for name, df in results.items():
        path = f"{root}/{name}"
        publish_single_file(df, path)
        back = spark.read.parquet(path)
        files = len(back.inputFiles())
        parts.append(
            back.agg(F.count(F.lit(1)).alias("row_count")).select(
                F.lit(name).alias("name"), "row_count", F.lit(files).cast("long").alias("data_files")
            )
        )
    return reduce(DataFrame.unionByName, parts)


# --- jobs over a folder of raw tables -------------------------------------------------


def _raw(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return tables.movies(spark, tables_dir), tables.ratings(spark, tables_dir)


def bronze_to_silver_movies_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write Silver movies from the raw catalog and read the table back."""
    root = workspace.fresh_dir(spark, "medallion")
    bronze_to_silver_movies(tables.movies(spark, tables_dir), root)
    return read_silver_movies(spark, root)


def bronze_to_silver_ratings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write Silver ratings partitioned by rating and read the table back."""
    root = workspace.fresh_dir(spark, "medallion")
    bronze_to_silver_ratings(tables.ratings(spark, tables_dir), root)
    return read_silver_ratings(spark, root)


def quarantine_bad_ratings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw rating row that cleaning drops, written beside Silver and read back."""
    root = workspace.fresh_dir(spark, "medallion")
    path = table_path(root, QUARANTINE_RATINGS)
    write_table(quarantine_ratings(tables.ratings(spark, tables_dir)), path)
    return spark.read.parquet(path)


def quarantine_bad_movies_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every raw movie row that cleaning drops, written beside Silver and read back."""
    root = workspace.fresh_dir(spark, "medallion")
    path = table_path(root, QUARANTINE_MOVIES)
    write_table(quarantine_movies(tables.movies(spark, tables_dir)), path)
    return spark.read.parquet(path)


def _silver_root(spark: SparkSession, tables_dir: str) -> str:
    root = workspace.fresh_dir(spark, "medallion")
    movies, ratings = _raw(spark, tables_dir)
    bronze_to_silver_movies(movies, root, quarantine=False)
    bronze_to_silver_ratings(ratings, root, quarantine=False)
    return root


def _silver_to_gold_job(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    root = _silver_root(spark, tables_dir)
    silver_to_gold(spark, root)
    return read_gold(spark, root, name)


def silver_to_gold_top_rated_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold top_rated computed from Silver read back, published and read back."""
    return _silver_to_gold_job(spark, tables_dir, "top_rated")


def silver_to_gold_genre_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold genre_stats computed from Silver read back, published and read back."""
    return _silver_to_gold_job(spark, tables_dir, "genre_stats")


def silver_to_gold_top_per_genre_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold top_per_genre computed from Silver read back, published and read back."""
    return _silver_to_gold_job(spark, tables_dir, "top_per_genre")


def medallion_run_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whole batch job into a fresh root; rows held by each written table."""
    movies, ratings = _raw(spark, tables_dir)
    return run_medallion(spark, movies, ratings, workspace.fresh_dir(spark, "medallion"))


def gold_publish_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the three analyses as one file each under a fresh root and report them."""
    ratings, movies = analytics._clean(spark, tables_dir)
    return publish(spark, gold_results(ratings, movies), workspace.fresh_dir(spark, "gold"))


def gold_single_file_sink_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """genre_stats written as exactly one data file and read back."""
    path = workspace.fresh_dir(spark, "gold") + "/genre_stats"
    publish_single_file(analytics.genre_stats_job(spark, tables_dir), path)
    return spark.read.parquet(path)


def parquet_sink_overwrite_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean movies written over a path that held the raw catalog, read back."""
    path = workspace.fresh_dir(spark, "sink") + "/movies"
    raw = tables.movies(spark, tables_dir)
    write_table(raw, path)
    write_table(clean_movies(raw), path)
    return read_table(spark, path, schemas.SILVER_MOVIES)


def parquet_scan_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver ratings read back whole under the declared Silver schema."""
    return bronze_to_silver_ratings_job(spark, tables_dir)


def partition_pruned_scan_job(spark: SparkSession, tables_dir: str, threshold: float = 4.0) -> DataFrame:
    """Silver ratings read with ``rating >= threshold``, pruned to matching directories."""
    root = workspace.fresh_dir(spark, "medallion")
    bronze_to_silver_ratings(tables.ratings(spark, tables_dir), root, quarantine=False)
    return read_silver_ratings(spark, root, F.col("rating") >= F.lit(threshold))


def csv_scan_movies_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw catalog exported as CSV and read back under the declared schema."""
    path = workspace.fresh_dir(spark, "csv") + "/movies"
    csv.write_movies_csv(tables.movies(spark, tables_dir), path)
    return csv.read_movies_csv(spark, path, multi_line=True)


def csv_scan_ratings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw ratings exported as CSV and read back under the declared schema."""
    path = workspace.fresh_dir(spark, "csv") + "/ratings"
    csv.write_ratings_csv(tables.ratings(spark, tables_dir), path)
    return csv.read_ratings_csv(spark, path)


# --- expected-result SQL (DuckDB dialect) over views named like the raw tables -----------

SILVER_RATINGS_SQL = f"""
SELECT user_id, movie_id, epoch_s, rated_at, rating FROM ({CLEAN_RATINGS_SQL})
"""

PRUNED_SILVER_RATINGS_SQL = f"""
SELECT user_id, movie_id, epoch_s, rated_at, rating FROM ({CLEAN_RATINGS_SQL}) WHERE rating >= 4.0
"""

# An empty title or genres field reads back as null.
CSV_MOVIES_SQL = "SELECT movie_id, NULLIF(title, '') AS title, NULLIF(genres, '') AS genres FROM movies"

CSV_RATINGS_SQL = "SELECT user_id, movie_id, rating, epoch_s FROM ratings"

CACHED_COUNTS_SQL = f"""
SELECT count(*) AS total_rows, count(DISTINCT movie_id) AS rated_movies,
       count(*) FILTER (WHERE rating >= 4.0) AS high_rows
FROM ({CLEAN_RATINGS_SQL})
"""

RATING_HISTOGRAM_SQL = f"""
SELECT rating, count(*) AS rows, count(*) / sum(count(*)) OVER () AS share
FROM ({CLEAN_RATINGS_SQL}) GROUP BY rating
"""


# --- daily increment -------------------------------------------------------------------


def run_daily_increment(
    spark: SparkSession,
    root: str,
    feed: DataFrame,
    catalog_lines: DataFrame,
    **thresholds,
) -> DataFrame:
    """Merge a day's feed events and catalog delta lines into Silver, then republish Gold.

    Invalid events and malformed or unusable delta lines are written to
    quarantine tables under ``root``. Silver movies are rewritten from a
    checkpointed merge (lineage cut before the path is replaced); Silver
    ratings are refreshed partition by partition. The three Gold tables are
    recomputed from the merged Silver tables read back. Winning events are
    remembered under ``root/feed_winning_events``, so increments applied one after
    another equal one merge of all their events. Applying the same increment
    twice changes nothing: the last delta line and the latest change win again
    with the same values.
    """
    workspace.ensure_checkpoint_dir(spark)
    write_table(
        feed_plan.validate_feed(feed).where(F.col("reason").isNotNull()), f"{root}/quarantine_feed"
    )
    rows, bad = catalog_plan.parse_catalog_lines(catalog_lines)
    unusable = rows.join(catalog_plan.usable_lines(rows), ["file_name", "line_no"], "left_anti").select(
        "file_name", "line_no", F.lit(None).cast("string").alias("line"), F.lit("unusable").alias("reason")
    )
    write_table(bad.unionByName(unusable), f"{root}/quarantine_catalog")

    merged = catalog_plan.merge_deltas(read_silver_movies(spark, root), rows).checkpoint()
    write_table(merged.select(*schemas.SILVER_MOVIES_COLUMNS), table_path(root, SILVER_MOVIES))
    feed_plan.refresh_rating_partitions(
        spark, table_path(root, SILVER_RATINGS), feed, table_path(root, FEED_LOG)
    )
    silver_to_gold(spark, root, **thresholds)
    return row_counts(spark, root, (SILVER_MOVIES, SILVER_RATINGS, *GOLD_TABLES))


def daily_incremental_run_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch job into a fresh root, then the feed and all catalog deltas as one increment."""
    root = workspace.fresh_dir(spark, "medallion")
    movies, ratings = _raw(spark, tables_dir)
    run_medallion(spark, movies, ratings, root)
    return run_daily_increment(
        spark,
        root,
        tables.rating_feed(spark, tables_dir),
        tables.catalog_lines(spark, tables_dir),
    )
