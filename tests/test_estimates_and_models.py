"""Estimates against exact answers, and rating models against brute force and held-out error."""

from __future__ import annotations

import math
import os
import tempfile

import numpy as np
from support import data_dir
from pyspark.sql import functions as F
from cinelake.operators import fanout, movie_genres
from cinelake.plans import estimates
from cinelake.plans.cleaning import clean_movies, clean_ratings
from cinelake.plans.reports import utc_day
from cinelake.sources import tables


def clean_pair(spark, folder="sf0.01"):
    d = data_dir(folder)
    return clean_ratings(tables.ratings(spark, d)), clean_movies(tables.movies(spark, d))


def test_distinct_raters_within_error_and_exact_when_small(spark):
    ratings, movies = clean_pair(spark)
    exact = fanout(ratings.select("user_id", "movie_id"), movie_genres(movies)).groupBy("genre").agg(
        F.count_distinct("user_id").alias("n")
    )
    est = estimates.distinct_raters_per_genre(ratings, movies)
    rows = exact.join(est, "genre", "full").collect()
    assert rows and all(r.n is not None and r.est_raters is not None for r in rows)
    for r in rows:
        if r.n <= 100:
            assert r.est_raters == r.n
        assert abs(r.est_raters - r.n) <= 0.05 * r.n


def test_daily_active_users_within_error(spark):
    ratings, _ = clean_pair(spark)
    exact = ratings.where("epoch_s is not null").groupBy(utc_day(F.col("epoch_s")).alias("day")).agg(
        F.count_distinct("user_id").alias("n")
    )
    joined = exact.join(estimates.daily_active_users(ratings), "day", "full")
    # days from epochs given in milliseconds lie beyond what Python dates hold
    rows = joined.withColumn("day", F.unix_date("day")).collect()
    for r in rows:
        assert r.n is not None and r.est_users is not None
        assert (r.est_users == r.n) if r.n <= 100 else abs(r.est_users - r.n) <= 0.05 * r.n


def test_quantiles_match_the_sorted_position(spark):
    ratings, movies = clean_pair(spark, "sf0.001")
    pairs = fanout(ratings.select("movie_id", "rating"), movie_genres(movies)).groupBy("genre").agg(
        F.sort_array(F.collect_list("rating")).alias("v")
    )
    expect = {}
    for r in pairs.collect():
        n = len(r.v)
        expect[r.genre] = (r.v[math.ceil(0.5 * n) - 1], r.v[math.ceil(0.9 * n) - 1])
    got = {r.genre: (r.p50, r.p90) for r in estimates.genre_quantiles(ratings, movies).collect()}
    assert got == expect


def test_heavy_hitters_report_exactly_the_heavy_movies(spark):
    ratings, _ = clean_pair(spark)
    total = ratings.count()
    shares = {r.movie_id: r.c / total for r in ratings.groupBy("movie_id").agg(F.count("*").alias("c")).collect()}
    got = {r.movie_id: r.est_share for r in estimates.heavy_hitters(ratings).collect()}
    assert {m for m, s in shares.items() if s >= 0.01} <= set(got)
    assert all(shares[m] >= 0.009 and abs(got[m] - shares[m]) <= 0.001 for m in got)


def test_heavy_hitters_hold_on_skewed_input_larger_than_the_sketch(spark):
    # a fifth of the ratings goes to ten movies just around the threshold, the rest to 40000 others
    heavy = [(m, 180 + 5 * m) for m in range(10)]
    rows = spark.createDataFrame([(m, n * 10) for m, n in heavy], "movie_id long, n long").select(F.explode(F.array_repeat("movie_id", F.col("n").cast("int"))).alias("movie_id"))
    ratings = rows.union(spark.range(1000, 1000 + 180_000).select(F.col("id") % 40_000 + 1000)).repartition(7)
    total = ratings.count()
    got = {r.movie_id: r.est_share for r in estimates.heavy_hitters(ratings).collect()}
    assert {m for m, n in heavy if 10 * n >= 0.01 * total} <= set(got)
    assert all(10 * dict(heavy)[m] >= 0.009 * total and abs(share - 10 * dict(heavy)[m] / total) <= 0.001 for m, share in got.items())


def test_sample_is_repeatable_and_close_on_large_genres(spark):
    ratings, movies = clean_pair(spark, "sf0.1")
    a = {r.genre: (r.est_count, r.est_avg) for r in estimates.sampled_genre_stats(ratings, movies).collect()}
    b = {r.genre: (r.est_count, r.est_avg) for r in estimates.sampled_genre_stats(ratings, movies).collect()}
    assert a == b
    exact = fanout(ratings.select("movie_id", "rating"), movie_genres(movies)).groupBy("genre").agg(
        F.count("*").alias("n"), F.avg("rating").alias("m")
    )
    for r in exact.where("n >= 20000").collect():
        est_count, est_avg = a[r.genre]
        assert abs(est_count - r.n) <= 0.05 * r.n and abs(est_avg - r.m) <= 0.02 * r.m


def _ratings_leaving_a_trace(spark, scratch):
    """Ratings that leave a file in ``scratch`` each time they are computed."""

    def trace(batches):
        tempfile.mkstemp(dir=scratch)
        yield from batches

    rows = [(u, m, float((u * m) % 5 + 1)) for u in range(20) for m in range(10)]
    ratings = spark.createDataFrame(rows, "user_id long, movie_id long, rating double").coalesce(1)
    return ratings.mapInArrow(trace, ratings.schema)
