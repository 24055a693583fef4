"""Estimates with bounded memory: distinct counts, quantiles, heavy hitters, samples.

Distinct counts use mergeable HLL sketches (``hll_sketch_agg``): ratings are
sketched per movie first, and genres union those small sketches, so no
rating is ever copied once per genre and no genre's users are gathered into
one set. Small sets stay exact because the sketch keeps individual coupons
until it fills.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinelake.operators import fanout, finish_parts, merge_parts, movie_genres, rating_parts
from cinelake.plans.cleaning import clean_movies, clean_ratings
from cinelake.plans.reports import utc_day
from cinelake.sources import tables

# log2 of the HLL sketch size: relative standard error about 0.8%.
SKETCH_LG_K = 14
# Counters of a frequent-items sketch for each movie that can be heavy.
COUNTERS = 100


def distinct_raters_per_genre(ratings: DataFrame, movies: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Estimated distinct users per genre from per-movie sketches unioned per genre."""
    per_movie = ratings.groupBy("movie_id").agg(F.hll_sketch_agg("user_id", lg_k).alias("sketch"))
    per_genre = fanout(per_movie, movie_genres(movies)).groupBy("genre").agg(
        F.hll_union_agg("sketch").alias("sketch")
    )
    return per_genre.select("genre", F.hll_sketch_estimate("sketch").cast("double").alias("est_raters"))


def daily_active_users(ratings: DataFrame, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Estimated distinct users per UTC day with ratings."""
    dated = ratings.where(F.col("epoch_s").isNotNull()).select(utc_day(F.col("epoch_s")).alias("day"), "user_id")
    return dated.groupBy("day").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_k)).cast("double").alias("est_users")
    )


def genre_quantiles(ratings: DataFrame, movies: DataFrame, probs: tuple[float, ...] = (0.5, 0.9)) -> DataFrame:
    """Per genre, the q-quantile of its rating-genre pairs: the value at position ceil(q * n).

    Ratings take few distinct values, so the quantiles are read exactly off a
    per-genre histogram: counts per (movie, value), fanned out to genres,
    summed per (genre, value) and accumulated in value order. The work grows
    with the ratings, while the windows only see one row per (genre, value).
    """
    per_value = ratings.groupBy("movie_id", "rating").agg(F.count(F.lit(1)).alias("c"))
    hist = fanout(per_value, movie_genres(movies)).groupBy("genre", "rating").agg(F.sum("c").alias("c"))
    w = Window.partitionBy("genre").orderBy("rating")
    acc = hist.withColumn("cum", F.sum("c").over(w)).withColumn(
        "n", F.sum("c").over(Window.partitionBy("genre"))
    )
    picks = [
        F.min(F.when(F.col("cum") >= F.ceil(F.col("n") * F.lit(q)), F.col("rating"))).alias(
            f"p{int(round(q * 100))}"
        )
        for q in probs
    ]
    return acc.groupBy("genre").agg(*picks)


def heavy_hitters(ratings: DataFrame, threshold: float = 0.01) -> DataFrame:
    """Movies holding at least ``threshold`` of all ratings, with their estimated share.

    One pass: every task keeps a frequent-items sketch of ``COUNTERS / threshold`` counters, whose size
    doesn't depend on the number of movies, and the sketches merge. Shares are at most
    3.5 / ``COUNTERS`` of the threshold too high and never too low, so no heavy movie is missed.
    """
    # at most 1 / threshold movies are that heavy; a few more may seem so
    most = int(1.1 / threshold) + 1
    seen = ratings.agg(F.count("*").alias("n"), F.expr(f"approx_top_k(movie_id, {most}, {int(COUNTERS / threshold)})").alias("top"))
    shares = seen.select("n", F.inline("top")).select(F.col("item").alias("movie_id"), (F.col("count") / F.col("n")).alias("est_share"))
    return shares.where(F.col("est_share") >= F.lit(threshold))


def sampled_genre_stats(
    ratings: DataFrame, movies: DataFrame, fraction: float = 0.1, seed: int = 42
) -> DataFrame:
    """Genre statistics estimated from a Bernoulli sample of ratings.

    A rating is kept when a hash of the seed and its key falls under
    ``fraction``, so the same seed keeps the same ratings however the input is
    laid out. Counts are scaled up by ``1 / fraction``, means are the sample means.
    """
    steps = 1 << 30
    draw = F.pmod(F.xxhash64(F.lit(seed), "user_id", "movie_id"), F.lit(steps))
    kept = ratings.where(draw < F.lit(int(fraction * steps)))
    per_movie = kept.groupBy("movie_id").agg(*rating_parts())
    per_genre = fanout(per_movie, movie_genres(movies)).groupBy("genre").agg(*merge_parts())
    stats = finish_parts(per_genre, "pairs", "est_avg")
    return stats.select("genre", (F.col("pairs") / F.lit(fraction)).alias("est_count"), "est_avg")


# --- jobs over a folder of raw tables -------------------------------------------------


def _clean(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return clean_ratings(tables.ratings(spark, tables_dir)), clean_movies(tables.movies(spark, tables_dir))


def approx_distinct_raters_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct raters of each genre."""
    return distinct_raters_per_genre(*_clean(spark, tables_dir))


def approx_daily_active_users_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct raters of each UTC day."""
    return daily_active_users(clean_ratings(tables.ratings(spark, tables_dir)))


def approx_rating_quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median and 90th percentile of ratings per genre."""
    return genre_quantiles(*_clean(spark, tables_dir))


def approx_heavy_hitter_movies_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Movies taking at least one percent of all clean ratings."""
    return heavy_hitters(clean_ratings(tables.ratings(spark, tables_dir)))


def sampled_genre_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Genre statistics estimated from a ten-percent sample of clean ratings."""
    return sampled_genre_stats(*_clean(spark, tables_dir))
