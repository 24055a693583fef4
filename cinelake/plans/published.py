"""The lake as published versions: batch run, feed merges and retractions.

Holds the same Silver and Gold tables as :mod:`cinelake.plans.medallion`, but every
run switches all of them at once (see :mod:`cinelake.sources.versions`), so a
run that stops leaves the version before it in place. Silver ratings are
divided by rating; a merge writes only the partitions that change. The rating
log beside them is divided by feed client, so that a client's changes can be
taken back without rewriting it::

    root/silver_movies/run=…              root/rating_log/source=…/run=…
    root/silver_ratings/rating=…/run=…    root/top_rated, genre_stats, top_per_genre/run=…
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake import schemas, workspace
from cinelake.functions import from_epoch
from cinelake.operators import with_position
from cinelake.operators.caching import shared
from cinelake.plans import analytics, rating_log
from cinelake.plans.cleaning import clean_movies, first_ratings, quarantine_movies, quarantine_ratings, ranked_ratings
from cinelake.plans.feed import KEYS, valid_events, validate_feed
from cinelake.plans.medallion import GOLD_TABLES, SILVER_MOVIES, SILVER_RATINGS, gold_from_parts
from cinelake.sources import csv, tables
from cinelake.sources.parquet import stored
from cinelake.sources.versions import Version, current, new_run, publish, read_parts, write_parts

RATING_LOG = "rating_log"
DIVIDED_BY = {SILVER_RATINGS: "rating", RATING_LOG: "source"}
SCHEMAS = {
    SILVER_MOVIES: schemas.SILVER_MOVIES,
    SILVER_RATINGS: schemas.SILVER_RATINGS,
    RATING_LOG: rating_log.ENTRY,
    "top_rated": schemas.TOP_RATED,
    "genre_stats": schemas.GENRE_STATS,
    "top_per_genre": schemas.TOP_PER_GENRE,
}


def read(spark: SparkSession, root: str, table: str, version: Version | None = None) -> DataFrame:
    """A table as the newest version, or a given one, has it."""
    return read_parts(spark, root, table, version or current(spark, root), SCHEMAS[table], DIVIDED_BY.get(table))


def _write_gold(spark: SparkSession, root: str, version: Version, run: str) -> None:
    """The three Gold tables from the Silver tables of a version, one data file each."""
    with shared(analytics.movie_parts(read(spark, root, SILVER_RATINGS, version))) as parts:
        for name, df in gold_from_parts(parts, read(spark, root, SILVER_MOVIES, version)).items():
            version.parts[name] = write_parts(df.coalesce(1), root, name, run)


def publish_batch(spark: SparkSession, raw_movies: DataFrame, raw_ratings: DataFrame, root: str, gold: bool = True) -> Version:
    """Raw tables to Silver and Gold as one new version; whatever else lies under ``root`` is left alone."""
    version, run = current(spark, root), new_run()
    version.parts = {SILVER_MOVIES: write_parts(clean_movies(raw_movies), root, SILVER_MOVIES, run)}
    write_parts(quarantine_movies(raw_movies), root, "quarantine_movies", run)
    with shared(ranked_ratings(raw_ratings)) as ranked:
        clean = first_ratings(ranked).select(*schemas.SILVER_RATINGS_COLUMNS)
        version.parts[SILVER_RATINGS] = write_parts(clean, root, SILVER_RATINGS, run, "rating")
        write_parts(quarantine_ratings(raw_ratings, ranked=ranked), root, "quarantine_ratings", run)
    log = rating_log.history_entries(read(spark, root, SILVER_RATINGS, version))
    version.parts[RATING_LOG] = write_parts(log, root, RATING_LOG, run, "source")
    if gold:
        _write_gold(spark, root, version, run)
    publish(spark, root, version, run)
    return current(spark, root)


def _replace_ratings(spark: SparkSession, root: str, version: Version, run: str, states: DataFrame) -> None:
    """Bring Silver from the old to the new ``states`` of some keys, writing only partitions that lose or gain a row."""
    old, new = (F.struct(F.col(f"{x}.rating"), F.unix_seconds(f"{x}.changed_at")) for x in ("old", "new"))
    moved = states.where(~old.eqNullSafe(new)).select(F.explode(F.array("old.rating", "new.rating")).alias("rating"))
    # partition values: one for each distinct rating
    changed = [r.rating for r in moved.where(F.col("rating").isNotNull()).distinct().collect()]
    if not changed:
        return
    within = F.col("rating").isin(changed)
    gone = rating_log.side(states, "old").select(*KEYS)
    # the time follows from the seconds, so it needn't be shuffled
    stay = read(spark, root, SILVER_RATINGS, version).where(within).drop("rated_at").join(gone, KEYS, "left_anti").withColumn("rated_at", from_epoch("epoch_s"))
    fresh = stay.unionByName(rating_log.side(states, "new").where(within)).select(*schemas.SILVER_RATINGS_COLUMNS)
    written = write_parts(fresh, root, SILVER_RATINGS, run, "rating")
    version.parts[SILVER_RATINGS] = {p for p in version.parts.get(SILVER_RATINGS, set()) if float(p[0]) not in changed} | written


def publish_feed(spark: SparkSession, feed: DataFrame, root: str, gold: bool = True) -> Version:
    """Merge a feed into the published ratings as a new version.

    Merging a feed again, or in pieces and in any order, gives the same tables.
    """
    version, run = current(spark, root), new_run()
    write_parts(validate_feed(feed).where(F.col("reason").isNotNull()), root, "quarantine_feed", run)
    events = stored(rating_log.event_entries(valid_events(feed)), "events")
    touched = events.select(*KEYS).distinct()
    past = stored(read(spark, root, RATING_LOG, version).join(touched, KEYS, "left_semi"), "past-entries")
    fresh = events.join(past.select("feed_id"), "feed_id", "left_anti").select(*events.columns)
    # Silver is what the log's latest entries say, so the rows to replace needn't be looked up there
    both = past.withColumn("known", F.lit(True)).unionByName(fresh.withColumn("known", F.lit(False)))
    states = stored(rating_log.latest_before_and_after(both, F.col("known"), F.lit(True)), "merged-ratings")
    _replace_ratings(spark, root, version, run, states)
    version.parts[RATING_LOG] = version.parts.get(RATING_LOG, set()) | write_parts(fresh, root, RATING_LOG, run, "source")
    if gold:
        _write_gold(spark, root, version, run)
    publish(spark, root, version, run)
    return current(spark, root)


def retract_source(spark: SparkSession, root: str, source: str) -> DataFrame:
    """Take back every change that a feed client sent, as a new version.

    Ratings that its events had replaced or deleted come back; later changes by
    others stay. The client's entries leave the log by no longer being named,
    so later merges don't bring them back, and retracting again changes nothing. Returns
    (user_id, movie_id, old_rating, new_rating) for each rating that changes in value or time.
    """
    version, run = current(spark, root), new_run()
    log = read(spark, root, RATING_LOG, version)
    touched = log.where(F.col("source") == source).select(*KEYS).distinct()
    kept = ~F.col("source").eqNullSafe(F.lit(source))
    states = stored(rating_log.latest_before_and_after(log.join(touched, KEYS, "left_semi"), F.lit(True), kept), "merged-ratings")
    _replace_ratings(spark, root, version, run, states)
    version.parts[RATING_LOG] = {p for p in version.parts.get(RATING_LOG, set()) if p[0] != source}
    _write_gold(spark, root, version, run)
    publish(spark, root, version, run)
    return rating_differences(rating_log.side(states, "old"), rating_log.side(states, "new"))


def rating_differences(old: DataFrame, new: DataFrame) -> DataFrame:
    """Ratings that differ in value or time between two states, or exist in one only."""
    a, b = (d.select(*KEYS, F.struct("rating", "epoch_s").alias(name)) for d, name in ((old, "a"), (new, "b")))
    both = a.join(b, KEYS, "full").where(~F.col("a").eqNullSafe(F.col("b")))
    return both.select(*KEYS, F.col("a.rating").alias("old_rating"), F.col("b.rating").alias("new_rating"))


def compact_log(spark: SparkSession, root: str) -> Version:
    """Keep only the log entries that count now, deletes included, as a new version.

    Later merges give the same tables and read less. A client's changes that other entries
    had replaced are forgotten, and so are the ratings that its winning ones replaced: retract first.
    """
    version, run = current(spark, root), new_run()
    latest = rating_log.latest_entries(read(spark, root, RATING_LOG, version))
    version.parts[RATING_LOG] = write_parts(latest.select(*rating_log.ENTRY.names), root, RATING_LOG, run, "source")
    publish(spark, root, version, run)
    return current(spark, root)


def row_counts(spark: SparkSession, root: str, names: tuple[str, ...] = (SILVER_MOVIES, SILVER_RATINGS, *GOLD_TABLES)) -> DataFrame:
    """(table_name, row_count) of published tables, read back."""
    version = current(spark, root)
    counts = [read(spark, root, n, version).agg(F.count("*").alias("row_count")).select(F.lit(n).alias("table_name"), "row_count") for n in names]
    return reduce(DataFrame.unionByName, counts)


def publish_csv(spark: SparkSession, movies_csv: str, ratings_csv: str, root: str) -> Version:
    """:func:`publish_batch` over CSV exports; titles may hold commas, quotes and line breaks."""
    return publish_batch(spark, csv.read_movies_csv(spark, movies_csv, multi_line=True), csv.read_ratings_csv(spark, ratings_csv), root)


def gold_rows(spark: SparkSession, root: str) -> DataFrame:
    """All rows of the published Gold tables in one, with their place ``pos`` in each table's order.

    ``votes`` is the number of votes or ratings; columns that a table lacks are null.
    """
    version = current(spark, root)
    placed = {
        "top_rated": with_position(read(spark, root, "top_rated", version), analytics.by_rounded_mean(), "pos").withColumn("votes", F.col("vote_count")),
        "genre_stats": with_position(read(spark, root, "genre_stats", version), analytics.genre_order(), "pos").withColumn("votes", F.col("rating_count")),
        "top_per_genre": read(spark, root, "top_per_genre", version).withColumns({"pos": F.col("genre_rank"), "votes": F.col("vote_count")}),
    }

    def fitted(name: str, df: DataFrame) -> DataFrame:
        values = [(F.col(c.name) if c.name in df.columns else F.lit(None)).cast(c.dataType).alias(c.name) for c in schemas.GOLD_ROWS]
        return df.select(F.lit(name).alias("gold_table"), *values)

    return reduce(DataFrame.unionByName, [fitted(name, df) for name, df in placed.items()])


# --- jobs over a folder of raw tables -------------------------------------------------


def retract_feed_source_job(spark: SparkSession, tables_dir: str, source: str = "partner_api") -> DataFrame:
    """Batch run and feed merge, then all changes by one client taken back; the ratings that change."""
    root = workspace.fresh_dir(spark, "published")
    publish_batch(spark, tables.movies(spark, tables_dir), tables.ratings(spark, tables_dir), root, gold=False)
    publish_feed(spark, tables.rating_feed(spark, tables_dir), root)
    return retract_source(spark, root, source)


def dynamic_partition_refresh_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver ratings after a feed merge that leaves unchanged partitions' files in place, read back."""
    root = workspace.fresh_dir(spark, "published")
    publish_batch(spark, tables.movies(spark, tables_dir), tables.ratings(spark, tables_dir), root, gold=False)
    publish_feed(spark, tables.rating_feed(spark, tables_dir), root, gold=False)
    return read(spark, root, SILVER_RATINGS)


# --- expected-result SQL (DuckDB dialect) over views named like the raw tables -----------

_MERGED_SQL = """
SELECT user_id, movie_id, rating, epoch_s FROM (
  SELECT user_id, movie_id, rating, CAST(floor(epoch_us(t) / 1000000) AS BIGINT) AS epoch_s FROM changes
  {where}
  QUALIFY row_number() OVER (PARTITION BY user_id, movie_id
                             ORDER BY t DESC NULLS LAST, feed_id DESC NULLS LAST, rating DESC NULLS LAST) = 1
) WHERE rating IS NOT NULL
"""

RETRACT_FEED_SOURCE_SQL = f"""
WITH {rating_log.CHANGES_SQL},
a AS ({_MERGED_SQL.format(where="")}),
b AS ({_MERGED_SQL.format(where="WHERE source IS DISTINCT FROM 'partner_api'")})
SELECT user_id, movie_id, a.rating AS old_rating, b.rating AS new_rating
FROM a FULL JOIN b USING (user_id, movie_id)
WHERE a.rating IS DISTINCT FROM b.rating OR a.epoch_s IS DISTINCT FROM b.epoch_s
"""

GOLD_ROWS_SQL = f"""
SELECT 'top_rated' AS gold_table, NULL::VARCHAR AS genre,
       CAST(row_number() OVER (ORDER BY avg_rating DESC, vote_count DESC, movie_id) AS INTEGER) AS pos,
       movie_id, title, vote_count AS votes, avg_rating, NULL::INTEGER AS release_year
FROM ({analytics.TOP_RATED_SQL})
UNION ALL
SELECT 'genre_stats', genre, CAST(row_number() OVER (ORDER BY rating_count DESC, avg_rating DESC, genre) AS INTEGER),
       NULL, NULL, rating_count, avg_rating, NULL
FROM ({analytics.GENRE_STATS_SQL})
UNION ALL
SELECT 'top_per_genre', genre, genre_rank, NULL, title, vote_count, avg_rating, release_year FROM ({analytics.TOP_PER_GENRE_SQL})
"""
