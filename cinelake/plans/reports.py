"""Descriptive reports over clean ratings and the clean catalog.

Genre reports never explode individual ratings: ratings are first combined
per movie (or per movie and user, year, ...), and only those partial
aggregates fan out to the movie's genre tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.functions import decade_of, rating_units, rounded_mean, split_tags
from cinelake.operators import enrich, fanout, finish_parts, merge_parts, movie_genres, rating_parts
from cinelake.plans.cleaning import clean_movies, clean_ratings
from cinelake.sources import tables

SECONDS_PER_DAY = 86_400


def utc_day(epoch_seconds) -> F.Column:
    """UTC calendar day of Unix seconds, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(epoch_seconds / F.lit(SECONDS_PER_DAY)).cast("int"))


def user_activity(ratings: DataFrame) -> DataFrame:
    """Per user: ratings, rounded mean, first and last rating instant."""
    return ratings.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("ratings"),
        F.sum(rating_units("rating")).alias("units"),
        F.min("rated_at").alias("first_rated_at"),
        F.max("rated_at").alias("last_rated_at"),
    ).select(
        "user_id",
        "ratings",
        rounded_mean("units", "ratings").alias("avg_rating"),
        "first_rated_at",
        "last_rated_at",
    )


def monthly_trend(ratings: DataFrame) -> DataFrame:
    """Per UTC calendar month with ratings: ratings, distinct raters and rounded mean.

    Distinct raters are counted exactly with two aggregates (month and user,
    then month), each combined before its shuffle.
    """
    dated = ratings.where(F.col("rated_at").isNotNull()).select(
        F.trunc(utc_day(F.col("epoch_s")), "month").alias("month"), "user_id", "rating"
    )
    per_user = dated.groupBy("month", "user_id").agg(*rating_parts())
    per_month = per_user.groupBy("month").agg(F.count(F.lit(1)).alias("raters"), *merge_parts())
    return per_month.select(
        "month", F.col("n").alias("ratings"), "raters", rounded_mean("units", "n").alias("avg_rating")
    )


def genre_year_stats(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Per (genre, release year): rating-genre pairs and their rounded mean."""
    per_movie = ratings.groupBy("movie_id").agg(*rating_parts())
    dim = explode_genre_years(movies)
    per_key = fanout(per_movie, dim).groupBy("genre", "release_year").agg(*merge_parts())
    return finish_parts(per_key, "rating_count", "avg_rating", rounded_to=2).select(
        "genre", "release_year", "rating_count", "avg_rating"
    )


def explode_genre_years(movies: DataFrame) -> DataFrame:
    """(movie_id, release_year, genre) rows of a clean catalog."""
    return movies.select("movie_id", "release_year", F.explode(split_tags("genres")).alias("genre"))


def genre_decade_rollup(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Rating-genre pairs by (genre, decade), with genre subtotals and a grand total.

    level 0 is (genre, decade), level 1 a genre over all decades, level 2 the
    grand total. A null decade (unknown year) is its own group at level 0;
    ``grouping_id`` tells it apart from a subtotal's null.
    """
    per_movie = ratings.groupBy("movie_id").agg(*rating_parts())
    dim = explode_genre_years(movies).select("movie_id", "genre", decade_of("release_year").alias("decade"))
    pairs = fanout(per_movie, dim)
    rolled = pairs.rollup("genre", "decade").agg(F.grouping_id().alias("_gid"), *merge_parts())
    level = F.when(F.col("_gid") == 0, 0).when(F.col("_gid") == 1, 1).otherwise(2).cast("int")
    return rolled.select(
        level.alias("level"),
        "genre",
        "decade",
        F.col("n").alias("rating_count"),
        rounded_mean("units", "n").alias("avg_rating"),
    )


def genre_movie_counts(movies: DataFrame) -> DataFrame:
    """Per genre token: distinct catalog movies carrying it."""
    return movie_genres(movies).groupBy("genre").agg(F.count_distinct("movie_id").alias("movies"))


def genre_pairs(movies: DataFrame) -> DataFrame:
    """Per unordered pair of distinct genre tokens: movies listing both.

    Pairs are formed inside each movie's own (small, bounded) token set with
    array functions, never by joining movies with each other.
    """
    tokens = movies.select("movie_id", F.array_distinct(split_tags("genres")).alias("g")).where(
        F.col("g").isNotNull()
    )
    pairs = tokens.select(
        "movie_id",
        F.explode(
            F.flatten(
                F.transform(
                    "g",
                    lambda a: F.transform(
                        F.filter("g", lambda b: a < b), lambda b: F.struct(a.alias("genre_a"), b.alias("genre_b"))
                    ),
                )
            )
        ).alias("p"),
    )
    return pairs.groupBy(F.col("p.genre_a").alias("genre_a"), F.col("p.genre_b").alias("genre_b")).agg(
        F.count(F.lit(1)).alias("movies")
    )


def user_genre_profile(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Per (user, genre): rating-genre pairs and their rounded mean."""
    pairs = fanout(ratings.select("user_id", "movie_id", "rating"), movie_genres(movies))
    per_key = pairs.groupBy("user_id", "genre").agg(*rating_parts())
    return per_key.select(
        "user_id", "genre", F.col("n").alias("ratings"), rounded_mean("units", "n").alias("avg_rating")
    )


def orphan_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Movie ids with clean ratings but no catalog entry, with count and first/last instant."""
    per_movie = ratings.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("ratings"),
        F.min("rated_at").alias("first_rated_at"),
        F.max("rated_at").alias("last_rated_at"),
    )
    return per_movie.join(movies.select("movie_id"), "movie_id", "left_anti")


def unrated_movies(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Catalog movies that no clean rating refers to."""
    rated = ratings.select("movie_id").distinct()
    return movies.select("movie_id", "title", "release_year").join(rated, "movie_id", "left_anti")


def split_genre_summary(movies: DataFrame) -> DataFrame:
    """Per raw movie row: its genre list's size and first element."""
    g = split_tags("genres")
    return movies.select(
        "movie_id",
        "genres",
        F.when(F.col("genres").isNotNull(), F.size(g)).cast("int").alias("genre_count"),
        F.element_at(g, 1).alias("first_genre"),
    )


def release_decade_ratings(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Every clean rating with its movie's release decade (null when unknown)."""
    years = movies.select("movie_id", decade_of("release_year").alias("release_decade"))
    return enrich(ratings, years, "movie_id", how="left")


# --- jobs over a folder of raw tables -------------------------------------------------


def _clean(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return clean_ratings(tables.ratings(spark, tables_dir)), clean_movies(tables.movies(spark, tables_dir))


def user_activity_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user: number of ratings, rounded mean, first and last rating time."""
    return user_activity(clean_ratings(tables.ratings(spark, tables_dir)))


def monthly_rating_trend_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ratings, raters and rounded mean per UTC calendar month."""
    return monthly_trend(clean_ratings(tables.ratings(spark, tables_dir)))


def genre_year_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rating count and rounded mean per genre and release year."""
    return genre_year_stats(*_clean(spark, tables_dir))


def genre_decade_rollup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Genre by decade statistics with genre subtotals and a grand total."""
    return genre_decade_rollup(*_clean(spark, tables_dir))


def genre_movie_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of catalog movies carrying each genre token."""
    return genre_movie_counts(clean_movies(tables.movies(spark, tables_dir)))


def genre_pair_cooccurrence_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many catalog movies list each pair of genre tokens."""
    return genre_pairs(clean_movies(tables.movies(spark, tables_dir)))


def user_genre_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's rating count and rounded mean per genre."""
    return user_genre_profile(*_clean(spark, tables_dir))


def orphan_ratings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Movie ids that have clean ratings but no clean catalog entry."""
    return orphan_ratings(*_clean(spark, tables_dir))


def unrated_movies_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalog movies without any clean rating."""
    return unrated_movies(*_clean(spark, tables_dir))


def split_genres_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Genre list size and first element of every raw movie row."""
    return split_genre_summary(tables.movies(spark, tables_dir))


# --- expected-result SQL (DuckDB dialect) over views named like the raw tables -----------

_CLEAN = """
clean_movies AS (
  SELECT movie_id, title, genres,
         TRY_CAST(NULLIF(regexp_extract(title, '\\(([0-9]{4})\\)', 1), '') AS INTEGER) AS release_year
  FROM movies
  WHERE movie_id IS NOT NULL AND title IS NOT NULL AND title <> ''
  QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY title ASC, genres ASC NULLS LAST) = 1
),
clean_ratings AS (
  SELECT user_id, movie_id, rating, epoch_s, make_timestamp(epoch_s * 1000000) AS rated_at,
         CAST(round(rating * 10000) AS BIGINT) AS units
  FROM ratings
  WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL
    AND NOT isnan(rating) AND rating >= 0.5 AND rating <= 5.0
  QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY epoch_s DESC NULLS LAST, rating DESC) = 1
),
movie_genres AS (
  SELECT movie_id, release_year, unnest(string_split(genres, '|')) AS genre
  FROM clean_movies WHERE genres IS NOT NULL
)
"""

_MEAN = "CAST(((2 * sum(units) + 100 * count(*)) // (200 * count(*))) AS DOUBLE) / 100"

USER_ACTIVITY_STATS_SQL = f"""
WITH {_CLEAN}
SELECT user_id, count(*) AS ratings, {_MEAN} AS avg_rating,
       min(rated_at) AS first_rated_at, max(rated_at) AS last_rated_at
FROM clean_ratings GROUP BY user_id
"""

MONTHLY_RATING_TREND_SQL = f"""
WITH {_CLEAN}
SELECT CAST(date_trunc('month', make_timestamp(epoch_s * 1000000)) AS DATE) AS month,
       count(*) AS ratings, count(DISTINCT user_id) AS raters, {_MEAN} AS avg_rating
FROM clean_ratings WHERE epoch_s IS NOT NULL GROUP BY 1
"""

GENRE_YEAR_STATS_SQL = f"""
WITH {_CLEAN}
SELECT g.genre, g.release_year, count(*) AS rating_count, {_MEAN} AS avg_rating
FROM clean_ratings r JOIN movie_genres g USING (movie_id) GROUP BY g.genre, g.release_year
"""

GENRE_DECADE_ROLLUP_SQL = f"""
WITH {_CLEAN},
pairs AS (
  SELECT g.genre, g.release_year - (g.release_year % 10) AS decade, r.units
  FROM clean_ratings r JOIN movie_genres g USING (movie_id)
)
SELECT 0 AS level, genre, decade, count(*) AS rating_count, {_MEAN} AS avg_rating FROM pairs GROUP BY genre, decade
UNION ALL
SELECT 1, genre, NULL, count(*), {_MEAN} FROM pairs GROUP BY genre
UNION ALL
SELECT 2, NULL, NULL, count(*), {_MEAN} FROM pairs
"""

GENRE_MOVIE_COUNTS_SQL = f"""
WITH {_CLEAN}
SELECT genre, count(DISTINCT movie_id) AS movies FROM movie_genres GROUP BY genre
"""

GENRE_PAIR_COOCCURRENCE_SQL = f"""
WITH {_CLEAN},
tokens AS (SELECT DISTINCT movie_id, genre FROM movie_genres)
SELECT a.genre AS genre_a, b.genre AS genre_b, count(*) AS movies
FROM tokens a JOIN tokens b ON a.movie_id = b.movie_id AND a.genre < b.genre
GROUP BY 1, 2
"""

USER_GENRE_PROFILE_SQL = f"""
WITH {_CLEAN}
SELECT r.user_id, g.genre, count(*) AS ratings, {_MEAN} AS avg_rating
FROM clean_ratings r JOIN movie_genres g USING (movie_id) GROUP BY r.user_id, g.genre
"""

ORPHAN_RATINGS_SQL = f"""
WITH {_CLEAN}
SELECT movie_id, count(*) AS ratings, min(rated_at) AS first_rated_at, max(rated_at) AS last_rated_at
FROM clean_ratings WHERE movie_id NOT IN (SELECT movie_id FROM clean_movies) GROUP BY movie_id
"""

UNRATED_MOVIES_SQL = f"""
WITH {_CLEAN}
SELECT movie_id, title, release_year FROM clean_movies
WHERE movie_id NOT IN (SELECT movie_id FROM clean_ratings)
"""

SPLIT_GENRES_SQL = """
SELECT movie_id, genres, CAST(len(string_split(genres, '|')) AS INTEGER) AS genre_count,
       string_split(genres, '|')[1] AS first_genre
FROM movies
"""
