"""Bronze to Silver cleaning: validation first, then one preferred row per key.

Validation runs before deduplication so that an invalid row can never win a
key over a valid one, and so every predicate sits below the shuffle (and is
pushed into the Parquet scan).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinelake.functions import from_epoch, is_valid_rating, release_year
from cinelake.operators import Prefer, dedup, project, valid_movie_rows, valid_rating_rows
from cinelake.sources import tables

MOVIE_PREFERENCE = (Prefer("title", largest=False), Prefer("genres", largest=False))
RATING_PREFERENCE = (Prefer("epoch_s"), Prefer("rating"))


def clean_movies(raw: DataFrame) -> DataFrame:
    """Valid movies, one per id (lowest title, then lowest genres), with ``release_year``."""
    valid = valid_movie_rows(raw.select("movie_id", "title", "genres"))
    one = dedup(valid, ["movie_id"], MOVIE_PREFERENCE)
    return one.withColumn("release_year", release_year("title"))


def clean_ratings(raw: DataFrame, lo: float = 0.5, hi: float = 5.0) -> DataFrame:
    """Valid ratings, one per (user, movie) - the latest, then the highest - with ``rated_at``."""
    valid = valid_rating_rows(raw.select("user_id", "movie_id", "rating", "epoch_s"), lo, hi)
    one = dedup(valid, ["user_id", "movie_id"], RATING_PREFERENCE)
    return one.withColumn("rated_at", from_epoch("epoch_s"))


def rating_reason(lo: float = 0.5, hi: float = 5.0):
    """Why a raw rating fails validation (null when it passes)."""
    return (
        F.when(F.col("user_id").isNull() | F.col("movie_id").isNull(), F.lit("null_key"))
        .when(F.col("rating").isNull(), F.lit("null_rating"))
        .when(~is_valid_rating("rating", lo, hi), F.lit("out_of_range"))
    )


def movie_reason():
    """Why a raw movie row fails validation (null when it passes)."""
    return (
        F.when(F.col("movie_id").isNull(), F.lit("null_id"))
        .when(F.col("title").isNull(), F.lit("null_title"))
        .when(F.col("title") == F.lit(""), F.lit("empty_title"))
    )


def _placed(valid: DataFrame, keys: list[str], preference: list[Column]) -> DataFrame:
    """Distinct rows with their number of copies (_n) and their place among those of their key (_place)."""
    dealt = valid.repartition(*[F.col(k) for k in keys])
    place = F.row_number().over(Window.partitionBy(*keys).orderBy(*preference))
    return dealt.groupBy(*valid.columns).agg(F.count("*").alias("_n")).withColumn("_place", place)


def _quarantine(raw: DataFrame, reason: Column, placed: DataFrame) -> DataFrame:
    """Rows failing ``reason`` plus valid rows that are not their key's survivor.

    Valid rows are dealt out by key once. Equal rows are then counted, so that a
    key with very many copies is a few rows when its survivor, the first by ``preference``, is
    found. Of a survivor's copies one stays.
    """
    cols = raw.columns
    tagged = raw.withColumn("reason", reason)
    invalid = tagged.where(F.col("reason").isNotNull())
    dropped = F.when(F.col("_place") == 1, F.col("_n") - 1).otherwise(F.col("_n"))
    extra = placed.select(*cols, dropped.alias("_n")).where(F.col("_n") > 0)
    duplicates = extra.select(*cols, F.explode(F.sequence(F.lit(1).cast("long"), "_n"))).select(*cols, F.lit("duplicate").alias("reason"))
    return invalid.unionByName(duplicates).select(*cols, "reason")


def ranked_ratings(raw: DataFrame, lo: float = 0.5, hi: float = 5.0) -> DataFrame:
    """Distinct valid ratings with their place among those of their user and movie.

    Holds what both :func:`first_ratings` and :func:`quarantine_ratings` need, so that a job
    which writes both can deal out the raw ratings once.
    """
    latest = [F.col("epoch_s").desc_nulls_last(), F.col("rating").desc()]
    valid = valid_rating_rows(raw.select("user_id", "movie_id", "rating", "epoch_s"), lo, hi)
    return _placed(valid, ["user_id", "movie_id"], latest)


def first_ratings(ranked: DataFrame) -> DataFrame:
    """The rows of :func:`clean_ratings`, from :func:`ranked_ratings`."""
    one = ranked.where(F.col("_place") == 1).select("user_id", "movie_id", "rating", "epoch_s")
    return one.withColumn("rated_at", from_epoch("epoch_s"))


def quarantine_ratings(raw: DataFrame, lo: float = 0.5, hi: float = 5.0, ranked: DataFrame | None = None) -> DataFrame:
    """Every raw rating occurrence that :func:`clean_ratings` drops, with its reason."""
    raw = raw.select("user_id", "movie_id", "rating", "epoch_s")
    return _quarantine(raw, rating_reason(lo, hi), ranked_ratings(raw, lo, hi) if ranked is None else ranked)


def quarantine_movies(raw: DataFrame) -> DataFrame:
    """Every raw movie occurrence that :func:`clean_movies` drops, with its reason."""
    raw = raw.select("movie_id", "title", "genres")
    lowest = [F.col("title").asc_nulls_last(), F.col("genres").asc_nulls_last()]
    return _quarantine(raw, movie_reason(), _placed(valid_movie_rows(raw), ["movie_id"], lowest))


def conflicting_keys(raw: DataFrame) -> DataFrame:
    """Rating keys whose raw rows hold at least two distinct (rating, epoch_s) values.

    Two aggregates: distinct combinations per key (nulls and NaN group as equal
    values), then per key. Both combine partially before their shuffles.
    """
    keyed = raw.where(F.col("user_id").isNotNull() & F.col("movie_id").isNotNull())
    combos = keyed.groupBy("user_id", "movie_id", "rating", "epoch_s").agg(F.count(F.lit(1)).alias("c"))
    usable = F.when(~F.isnan("rating"), F.col("rating"))
    per_key = combos.groupBy("user_id", "movie_id").agg(
        F.sum("c").alias("raw_rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.min(usable).alias("min_rating"),
        F.max(usable).alias("max_rating"),
    )
    return per_key.where(F.col("distinct_rows") >= 2)


def cleaning_audit(pairs: dict[str, tuple[DataFrame, DataFrame]]) -> DataFrame:
    """Rows before and after cleaning, one row per named dataset."""
    parts = []
    for name, (raw, clean) in pairs.items():
        raw_n = raw.agg(F.count(F.lit(1))).scalar()
        clean_n = clean.agg(F.count(F.lit(1))).scalar()
        one = raw.sparkSession.range(1).select(
            F.lit(name).alias("dataset"), raw_n.alias("raw_rows"), clean_n.alias("clean_rows")
        )
        parts.append(one)
    out = reduce(DataFrame.unionByName, parts)
    return out.withColumn("dropped_rows", F.col("raw_rows") - F.col("clean_rows"))


# --- jobs over a folder of raw tables -------------------------------------------------


def clean_movies_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean movie catalog from the raw ``movies`` table."""
    return clean_movies(tables.movies(spark, tables_dir))


def clean_ratings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean ratings from the raw ``ratings`` table."""
    return clean_ratings(tables.ratings(spark, tables_dir))


def filter_valid_movies_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw movie rows with an id and a non-empty title, repeats kept."""
    return valid_movie_rows(tables.movies(spark, tables_dir))


def filter_valid_ratings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw ratings with both ids and a rating in [0.5, 5.0], repeats kept."""
    return valid_rating_rows(tables.ratings(spark, tables_dir))


def dedup_movies_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One unvalidated raw movie row per id: lowest title, then lowest genres, nulls last."""
    return dedup(tables.movies(spark, tables_dir), ["movie_id"], MOVIE_PREFERENCE)


def dedup_ratings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One unvalidated raw rating per (user, movie): latest epoch, then highest rating."""
    return dedup(tables.ratings(spark, tables_dir), ["user_id", "movie_id"], RATING_PREFERENCE)


def extract_release_year_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Title and derived release year of every raw movie row."""
    return tables.movies(spark, tables_dir).select("title", release_year("title").alias("release_year"))


def epoch_to_timestamp_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Epoch seconds and the instant they denote, for every raw rating row."""
    return tables.ratings(spark, tables_dir).select("epoch_s", from_epoch("epoch_s").alias("rated_at"))


def project_columns_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw ratings reordered, with the epoch turned into ``rated_at``."""
    return project(
        tables.ratings(spark, tables_dir),
        movie_id="movie_id",
        user_id="user_id",
        rating="rating",
        rated_at=from_epoch("epoch_s"),
    )


def conflicting_rating_keys_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data-quality report of rating keys whose raw rows disagree."""
    return conflicting_keys(tables.ratings(spark, tables_dir))


def cleaning_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw and clean row counts of the movies and ratings tables."""
    movies = tables.movies(spark, tables_dir)
    ratings = tables.ratings(spark, tables_dir)
    return cleaning_audit(
        {"movies": (movies, clean_movies(movies)), "ratings": (ratings, clean_ratings(ratings))}
    )


# --- expected-result SQL (DuckDB dialect) over views named like the raw tables -----------

CLEAN_MOVIES_SQL = """
SELECT movie_id, title, genres,
       TRY_CAST(NULLIF(regexp_extract(title, '\\(([0-9]{4})\\)', 1), '') AS INTEGER) AS release_year
FROM movies
WHERE movie_id IS NOT NULL AND title IS NOT NULL AND title <> ''
QUALIFY row_number() OVER (PARTITION BY movie_id
                           ORDER BY title COLLATE "C" ASC, genres COLLATE "C" ASC NULLS LAST) = 1
"""

CLEAN_RATINGS_SQL = """
SELECT user_id, movie_id, rating, epoch_s, make_timestamp(epoch_s * 1000000) AS rated_at
FROM ratings
WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL
  AND NOT isnan(rating) AND rating >= 0.5 AND rating <= 5.0
QUALIFY row_number() OVER (PARTITION BY user_id, movie_id
                           ORDER BY epoch_s DESC NULLS LAST, rating DESC) = 1
"""

CONFLICTING_RATING_KEYS_SQL = """
WITH combos AS (
  SELECT user_id, movie_id, rating, epoch_s, count(*) AS c
  FROM ratings WHERE user_id IS NOT NULL AND movie_id IS NOT NULL
  GROUP BY ALL
)
SELECT user_id, movie_id, CAST(sum(c) AS BIGINT) AS raw_rows, count(*) AS distinct_rows,
       min(rating) FILTER (WHERE NOT isnan(rating)) AS min_rating,
       max(rating) FILTER (WHERE NOT isnan(rating)) AS max_rating
FROM combos GROUP BY user_id, movie_id HAVING count(*) >= 2
"""

CLEANING_AUDIT_SQL = f"""
SELECT 'movies' AS dataset, (SELECT count(*) FROM movies) AS raw_rows,
       (SELECT count(*) FROM ({CLEAN_MOVIES_SQL})) AS clean_rows,
       (SELECT count(*) FROM movies) - (SELECT count(*) FROM ({CLEAN_MOVIES_SQL})) AS dropped_rows
UNION ALL
SELECT 'ratings', (SELECT count(*) FROM ratings), (SELECT count(*) FROM ({CLEAN_RATINGS_SQL})),
       (SELECT count(*) FROM ratings) - (SELECT count(*) FROM ({CLEAN_RATINGS_SQL}))
"""

FILTER_VALID_MOVIES_SQL = """
SELECT movie_id, title, genres FROM movies
WHERE movie_id IS NOT NULL AND title IS NOT NULL AND title <> ''
"""

FILTER_VALID_RATINGS_SQL = """
SELECT user_id, movie_id, rating, epoch_s FROM ratings
WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL
  AND NOT isnan(rating) AND rating >= 0.5 AND rating <= 5.0
"""

DEDUP_MOVIES_SQL = """
SELECT movie_id, title, genres FROM movies
QUALIFY row_number() OVER (PARTITION BY movie_id
                           ORDER BY title COLLATE "C" ASC NULLS LAST, genres COLLATE "C" ASC NULLS LAST) = 1
"""

DEDUP_RATINGS_SQL = """
SELECT user_id, movie_id, rating, epoch_s FROM ratings
QUALIFY row_number() OVER (PARTITION BY user_id, movie_id
                           ORDER BY epoch_s DESC NULLS LAST, rating DESC NULLS LAST) = 1
"""

EXTRACT_RELEASE_YEAR_SQL = """
SELECT title, TRY_CAST(NULLIF(regexp_extract(title, '\\(([0-9]{4})\\)', 1), '') AS INTEGER) AS release_year
FROM movies
"""

EPOCH_TO_TIMESTAMP_SQL = """
SELECT epoch_s, make_timestamp(epoch_s * 1000000) AS rated_at FROM ratings
"""

PROJECT_COLUMNS_SQL = """
SELECT movie_id, user_id, rating, make_timestamp(epoch_s * 1000000) AS rated_at FROM ratings
"""

QUARANTINE_RATINGS_SQL = f"""
WITH tagged AS (
  SELECT *, CASE WHEN user_id IS NULL OR movie_id IS NULL THEN 'null_key'
                 WHEN rating IS NULL THEN 'null_rating'
                 WHEN isnan(rating) OR rating < 0.5 OR rating > 5.0 THEN 'out_of_range' END AS reason
  FROM ratings
), valid AS (
  SELECT user_id, movie_id, rating, epoch_s,
         row_number() OVER (PARTITION BY user_id, movie_id
                            ORDER BY epoch_s DESC NULLS LAST, rating DESC) AS rn
  FROM tagged WHERE reason IS NULL
)
SELECT user_id, movie_id, rating, epoch_s, reason FROM tagged WHERE reason IS NOT NULL
UNION ALL
SELECT user_id, movie_id, rating, epoch_s, 'duplicate' FROM valid WHERE rn > 1
"""

QUARANTINE_MOVIES_SQL = """
WITH tagged AS (
  SELECT *, CASE WHEN movie_id IS NULL THEN 'null_id'
                 WHEN title IS NULL THEN 'null_title'
                 WHEN title = '' THEN 'empty_title' END AS reason
  FROM movies
), valid AS (
  SELECT movie_id, title, genres,
         row_number() OVER (PARTITION BY movie_id
                            ORDER BY title COLLATE "C" ASC, genres COLLATE "C" ASC NULLS LAST) AS rn
  FROM tagged WHERE reason IS NULL
)
SELECT movie_id, title, genres, reason FROM tagged WHERE reason IS NOT NULL
UNION ALL
SELECT movie_id, title, genres, 'duplicate' FROM valid WHERE rn > 1
"""
