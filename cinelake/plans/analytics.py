"""The Gold analyses: best-rated movies, per-genre statistics and per-genre leaders,
plus the per-movie building blocks they share.

Every analysis aggregates ratings per movie first (a partial, map-side
combined aggregate over the large table) and only then meets the small
movie dimension: the fan-out to genres multiplies per-movie rows, never
individual ratings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake.functions import rounded_mean
from cinelake.operators import (
    count_groups,
    count_rows,
    enrich,
    explode_tags,
    fanout,
    finish_parts,
    merge_parts,
    min_support,
    movie_genres,
    rank_within,
    rating_stats_parts,
    top_k,
    top_n_per_group,
    with_position,
)
from cinelake.plans.cleaning import clean_movies, clean_ratings
from cinelake.sources import tables



def by_rounded_mean():
    """Rounded mean, then votes (both descending), then movie id."""
    return [F.col("avg_rating").desc(), F.col("vote_count").desc(), F.col("movie_id").asc()]


def by_mean():
    """Unrounded mean, then votes (both descending), then movie id."""
    return [F.col("_mean").desc(), F.col("vote_count").desc(), F.col("movie_id").asc()]


def genre_order():
    """Rating count, then mean (both descending), then genre by code point."""
    return [F.col("rating_count").desc(), F.col("avg_rating").desc(), F.col("genre").asc()]


def movie_parts(ratings: DataFrame) -> DataFrame:
    """Per movie: rating count ``n``, exact unit sum ``units`` and double sum ``total``."""
    return rating_stats_parts(ratings, "movie_id")


def movie_stats(ratings: DataFrame, rounded_to: int | None = None) -> DataFrame:
    """Per movie: ``vote_count`` and ``avg_rating`` (unrounded unless ``rounded_to``)."""
    return finish_parts(movie_parts(ratings), rounded_to=rounded_to)


def top_movies(stats: DataFrame, min_votes: int = 50, k: int = 20) -> DataFrame:
    """First ``k`` movies by rounded mean, then votes, then id, among those with enough votes."""
    return top_k(min_support(stats, min_votes), by_rounded_mean(), k)


def top_rated(ratings: DataFrame, movies: DataFrame, min_votes: int = 50, k: int = 20) -> DataFrame:
    """The ``k`` best-rated catalog movies having at least ``min_votes`` votes.

    Ordered by the mean rounded half up to 2 decimals, then votes, then id. The
    limit comes after the catalog join, so ratings of unknown movies never take
    a slot; Spark plans the order and limit as one ``TakeOrderedAndProject``.
    """
    return top_rated_from_parts(movie_parts(ratings), movies, min_votes, k)


def top_rated_from_parts(parts: DataFrame, movies: DataFrame, min_votes: int = 50, k: int = 20) -> DataFrame:
    """:func:`top_rated` from per-movie parts (see :func:`movie_parts`)."""
    stats = min_support(finish_parts(parts, rounded_to=2), min_votes)
    named = enrich(stats, movies.select("movie_id", "title"), "movie_id")
    return top_k(named.select("movie_id", "title", "vote_count", "avg_rating"), by_rounded_mean(), k)


def genre_parts(parts: DataFrame, movies: DataFrame) -> DataFrame:
    """Per genre token: per-movie parts merged, each rating counted once per token of its movie."""
    return fanout(parts, movie_genres(movies)).groupBy("genre").agg(*merge_parts())


def genre_stats(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Per genre: ``rating_count`` and the mean over those ratings, rounded half up."""
    return genre_stats_from_parts(movie_parts(ratings), movies)


def genre_stats_from_parts(parts: DataFrame, movies: DataFrame) -> DataFrame:
    """:func:`genre_stats` from per-movie parts."""
    return finish_parts(genre_parts(parts, movies), "rating_count", "avg_rating", rounded_to=2)


def ordered_genre_stats(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """:func:`genre_stats` globally ordered by count, mean (both descending), then genre."""
    return genre_stats(ratings, movies).orderBy(*genre_order())


def ranked_genre_movies(
    parts: DataFrame, movies: DataFrame, min_votes: int = 10, keep: list[str] | None = None
) -> DataFrame:
    """Movies with enough votes, one row per genre token, with ranking columns.

    Takes per-movie parts. Columns: movie_id, genre, vote_count, ``_mean``
    (unrounded), avg_rating (rounded) and any ``keep`` columns of the catalog.
    """
    keep = keep or []
    p = min_support(parts.withColumnRenamed("n", "vote_count"), min_votes)
    stats = p.select(
        "movie_id",
        "vote_count",
        (F.col("total") / F.col("vote_count")).alias("_mean"),
        _rounded_votes(),
    )
    dim = movies.select("movie_id", *keep, "genres")
    return explode_tags(enrich(stats, dim, "movie_id"))


def _rounded_votes():
    return rounded_mean("units", "vote_count", 2).alias("avg_rating")


def rank_within_genre(ratings: DataFrame, movies: DataFrame, min_votes: int = 10) -> DataFrame:
    """Every movie of each genre numbered from 1 by unrounded mean, votes, then id."""
    ranked = rank_within(ranked_genre_movies(movie_parts(ratings), movies, min_votes), "genre", by_mean(), "genre_rank")
    return ranked.select(
        "genre", "genre_rank", "movie_id", F.col("_mean").alias("avg_rating"), "vote_count"
    )


def genre_leaders(ratings: DataFrame, movies: DataFrame, min_votes: int = 10, n: int = 5) -> DataFrame:
    """Rows of :func:`rank_within_genre` with rank at most ``n`` (unrounded mean)."""
    ranked = ranked_genre_movies(movie_parts(ratings), movies, min_votes)
    top = top_n_per_group(ranked, "genre", by_mean(), n, "genre_rank")
    return top.select("genre", "genre_rank", "movie_id", F.col("_mean").alias("avg_rating"), "vote_count")


def top_per_genre(ratings: DataFrame, movies: DataFrame, min_votes: int = 10, n: int = 5) -> DataFrame:
    """The ``n`` best movies of each genre among movies with at least ``min_votes`` votes.

    Ranked on the unrounded mean, then votes, then id; the mean is rounded
    half up only for output. Ordered by genre, then rank.
    """
    return top_per_genre_from_parts(movie_parts(ratings), movies, min_votes, n)


def top_per_genre_from_parts(parts: DataFrame, movies: DataFrame, min_votes: int = 10, n: int = 5) -> DataFrame:
    """:func:`top_per_genre` from per-movie parts."""
    ranked = ranked_genre_movies(parts, movies, min_votes, ["title", "release_year"])
    top = top_n_per_group(ranked, "genre", by_mean(), n, "genre_rank")
    return top.select(
        "genre", "genre_rank", "title", "avg_rating", "vote_count", "release_year"
    ).orderBy("genre", "genre_rank")


def top_rated_per_year(
    ratings: DataFrame, movies: DataFrame, min_votes: int = 10, n: int = 10
) -> DataFrame:
    """The ``n`` best movies of each release year (unrounded mean, votes, id)."""
    p = min_support(movie_parts(ratings).withColumnRenamed("n", "vote_count"), min_votes)
    stats = p.select(
        "movie_id", "vote_count", (F.col("total") / F.col("vote_count")).alias("_mean"), _rounded_votes()
    )
    dim = movies.where(F.col("release_year").isNotNull()).select("movie_id", "title", "release_year")
    top = top_n_per_group(enrich(stats, dim, "movie_id"), "release_year", by_mean(), n, "year_rank")
    return top.select("release_year", "year_rank", "movie_id", "title", "vote_count", "avg_rating")


# --- jobs over a folder of raw tables -------------------------------------------------


def _clean(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return (
        clean_ratings(tables.ratings(spark, tables_dir)),
        clean_movies(tables.movies(spark, tables_dir)),
    )


def top_rated_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 best-rated catalog movies with at least 50 votes."""
    return top_rated(*_clean(spark, tables_dir))


def genre_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rating count and rounded mean per genre token."""
    return ordered_genre_stats(*_clean(spark, tables_dir))


def top_per_genre_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five best movies of each genre among movies with at least 10 votes."""
    return top_per_genre(*_clean(spark, tables_dir))


def rank_within_genre_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All movies with at least 10 votes numbered within each of their genres."""
    return rank_within_genre(*_clean(spark, tables_dir))


def top_n_per_group_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """At most five leaders per genre, with unrounded means."""
    return genre_leaders(*_clean(spark, tables_dir))


def top_rated_per_year_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten best movies of each release year among movies with at least 10 votes."""
    return top_rated_per_year(*_clean(spark, tables_dir))


def movie_rating_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vote count and unrounded mean of every rated movie, catalog or not."""
    return movie_stats(clean_ratings(tables.ratings(spark, tables_dir)))


def filter_min_votes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-movie statistics of movies with at least 50 votes."""
    return min_support(movie_stats(clean_ratings(tables.ratings(spark, tables_dir))), 50)


def top_k_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First 20 movies by rounded mean and votes, before any catalog join."""
    return top_movies(movie_stats(clean_ratings(tables.ratings(spark, tables_dir)), rounded_to=2))


def round_mean_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each rated movie's mean rounded half up to two decimals."""
    stats = movie_stats(clean_ratings(tables.ratings(spark, tables_dir)), rounded_to=2)
    return stats.select("movie_id", F.col("avg_rating").alias("avg_rating_2dp"))


def broadcast_lookup_join_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-movie statistics with catalog titles; unknown movies drop out."""
    ratings, movies = _clean(spark, tables_dir)
    named = enrich(movie_stats(ratings), movies.select("movie_id", "title"), "movie_id")
    return named.select("movie_id", "title", "vote_count", "avg_rating")


def broadcast_fanout_join_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each clean rating once per genre token of its movie."""
    ratings, movies = _clean(spark, tables_dir)
    return fanout(ratings.select("user_id", "movie_id", "rating"), movie_genres(movies)).select(
        "user_id", "movie_id", "rating", "genre"
    )


def explode_genres_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(movie_id, genre) rows of the clean catalog."""
    return movie_genres(clean_movies(tables.movies(spark, tables_dir)))


def sort_multi_key_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Genre statistics in global order, with each row's position."""
    stats = genre_stats(*_clean(spark, tables_dir))
    placed = with_position(stats, genre_order()).select("row_pos", "genre", "rating_count", "avg_rating")
    return placed.orderBy("row_pos")


def row_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of raw rating rows."""
    return count_rows(tables.ratings(spark, tables_dir))


def filtered_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of clean ratings of 4.0 stars or more."""
    return count_rows(clean_ratings(tables.ratings(spark, tables_dir)), F.col("rating") >= 4.0)


def rated_movie_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of distinct movies with at least one clean rating."""
    return count_groups(clean_ratings(tables.ratings(spark, tables_dir)), "movie_id", "movies")


# --- expected-result SQL (DuckDB dialect) over views named like the raw tables -----------
# Means are rounded half up exactly: ratings summed in ten-thousandths of a star,
# then integer division, matching ``rounded_mean``.

_CLEAN_VIEWS = """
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
  SELECT movie_id, unnest(string_split(genres, '|')) AS genre FROM clean_movies WHERE genres IS NOT NULL
),
movie_stats AS (
  SELECT movie_id, count(*) AS vote_count, avg(rating) AS mean,
         CAST(((2 * sum(units) + 100 * count(*)) // (200 * count(*))) AS DOUBLE) / 100 AS avg_rating
  FROM clean_ratings GROUP BY movie_id
)
"""

TOP_RATED_SQL = f"""
WITH {_CLEAN_VIEWS}
SELECT s.movie_id, m.title, s.vote_count, s.avg_rating
FROM movie_stats s JOIN clean_movies m USING (movie_id)
WHERE s.vote_count >= 50
ORDER BY s.avg_rating DESC, s.vote_count DESC, s.movie_id ASC
LIMIT 20
"""

GENRE_STATS_SQL = f"""
WITH {_CLEAN_VIEWS}
SELECT g.genre, count(*) AS rating_count,
       CAST(((2 * sum(r.units) + 100 * count(*)) // (200 * count(*))) AS DOUBLE) / 100 AS avg_rating
FROM clean_ratings r JOIN movie_genres g USING (movie_id)
GROUP BY g.genre
ORDER BY rating_count DESC, avg_rating DESC, genre ASC
"""

RANK_WITHIN_GENRE_SQL = f"""
WITH {_CLEAN_VIEWS}
SELECT g.genre,
       CAST(row_number() OVER (PARTITION BY g.genre
                               ORDER BY s.mean DESC, s.vote_count DESC, s.movie_id ASC) AS INTEGER) AS genre_rank,
       s.movie_id, s.mean AS avg_rating, s.vote_count
FROM movie_stats s JOIN clean_movies m USING (movie_id) JOIN movie_genres g USING (movie_id)
WHERE s.vote_count >= 10
"""

TOP_N_PER_GROUP_SQL = f"""
SELECT * FROM ({RANK_WITHIN_GENRE_SQL}) WHERE genre_rank <= 5
"""

TOP_PER_GENRE_SQL = f"""
WITH {_CLEAN_VIEWS},
ranked AS (
  SELECT g.genre,
         CAST(row_number() OVER (PARTITION BY g.genre
                                 ORDER BY s.mean DESC, s.vote_count DESC, s.movie_id ASC) AS INTEGER) AS genre_rank,
         m.title, s.avg_rating, s.vote_count, m.release_year
  FROM movie_stats s JOIN clean_movies m USING (movie_id) JOIN movie_genres g USING (movie_id)
  WHERE s.vote_count >= 10
)
SELECT * FROM ranked WHERE genre_rank <= 5 ORDER BY genre, genre_rank
"""

TOP_RATED_PER_YEAR_SQL = f"""
WITH {_CLEAN_VIEWS},
ranked AS (
  SELECT m.release_year,
         CAST(row_number() OVER (PARTITION BY m.release_year
                                 ORDER BY s.mean DESC, s.vote_count DESC, s.movie_id ASC) AS INTEGER) AS year_rank,
         s.movie_id, m.title, s.vote_count, s.avg_rating
  FROM movie_stats s JOIN clean_movies m USING (movie_id)
  WHERE s.vote_count >= 10 AND m.release_year IS NOT NULL
)
SELECT * FROM ranked WHERE year_rank <= 10
"""

MOVIE_RATING_STATS_SQL = f"""
WITH {_CLEAN_VIEWS}
SELECT movie_id, vote_count, mean AS avg_rating FROM movie_stats
"""

FILTER_MIN_VOTES_SQL = f"""
WITH {_CLEAN_VIEWS}
SELECT movie_id, vote_count, mean AS avg_rating FROM movie_stats WHERE vote_count >= 50
"""

TOP_K_SQL = f"""
WITH {_CLEAN_VIEWS}
SELECT movie_id, vote_count, avg_rating FROM movie_stats WHERE vote_count >= 50
ORDER BY avg_rating DESC, vote_count DESC, movie_id ASC LIMIT 20
"""

ROUND_MEAN_SQL = f"""
WITH {_CLEAN_VIEWS}
SELECT movie_id, avg_rating AS avg_rating_2dp FROM movie_stats
"""

BROADCAST_LOOKUP_JOIN_SQL = f"""
WITH {_CLEAN_VIEWS}
SELECT s.movie_id, m.title, s.vote_count, s.mean AS avg_rating
FROM movie_stats s JOIN clean_movies m USING (movie_id)
"""

BROADCAST_FANOUT_JOIN_SQL = f"""
WITH {_CLEAN_VIEWS}
SELECT r.user_id, r.movie_id, r.rating, g.genre FROM clean_ratings r JOIN movie_genres g USING (movie_id)
"""

EXPLODE_GENRES_SQL = f"""
WITH {_CLEAN_VIEWS}
SELECT movie_id, genre FROM movie_genres
"""

SORT_MULTI_KEY_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY rating_count DESC, avg_rating DESC, genre ASC) AS INTEGER) AS row_pos,
       genre, rating_count, avg_rating
FROM ({GENRE_STATS_SQL})
"""

ROW_COUNT_SQL = "SELECT count(*) AS rows FROM ratings"

FILTERED_COUNT_SQL = f"""
WITH {_CLEAN_VIEWS}
SELECT count(*) AS rows FROM clean_ratings WHERE rating >= 4.0
"""

RATED_MOVIE_COUNT_SQL = f"""
WITH {_CLEAN_VIEWS}
SELECT count(DISTINCT movie_id) AS movies FROM clean_ratings
"""
