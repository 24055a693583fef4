"""Cleaning rules on small hand-built rows, including the awkward ones."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from cinelake import schemas
from cinelake.functions import from_epoch, release_year, rounded_mean, split_tags
from cinelake.operators import Prefer, dedup
from cinelake.plans.analytics import genre_stats, top_per_genre, top_rated
from cinelake.plans.cleaning import (
    clean_movies,
    clean_ratings,
    conflicting_keys,
    quarantine_movies,
    quarantine_ratings,
)


def movies_df(spark, rows):
    return spark.createDataFrame(rows, schemas.MOVIES)


def ratings_df(spark, rows):
    return spark.createDataFrame(rows, schemas.RATINGS)


def test_rating_survivor_is_latest_then_highest(spark):
    ratings = ratings_df(
        spark,
        [
            (1, 1, 6.0, 30),  # invalid newer row never wins over the valid one
            (1, 1, 4.0, 10),
            (2, 2, 5.0, 10),
            (2, 2, 3.0, 20),
            (3, 3, 2.0, 50),
            (3, 3, 4.5, 50),
            (4, 4, 1.0, None),
            (4, 4, 2.0, 5),
        ],
    )
    got = {(r.user_id, r.movie_id): (r.rating, r.epoch_s) for r in clean_ratings(ratings).collect()}
    assert got == {(1, 1): (4.0, 10), (2, 2): (3.0, 20), (3, 3): (4.5, 50), (4, 4): (2.0, 5)}


def test_rating_bounds_are_closed_and_reject_nan_and_infinity(spark):
    vals = [0.5, 3.7, 5.0, float("nan"), float("inf"), None, 0.49, 5.01, 2.25]
    ratings = ratings_df(spark, [(i, 1, v, 100) for i, v in enumerate(vals)])
    kept = sorted(r.rating for r in clean_ratings(ratings).collect())
    assert kept == [0.5, 2.25, 3.7, 5.0]
    # a null epoch is kept, its instant is null
    one = clean_ratings(ratings_df(spark, [(1, 1, 3.0, None)])).collect()
    assert one[0].rated_at is None


def test_titles_are_not_trimmed_and_single_space_passes(spark):
    movies = movies_df(spark, [(1, " ", "A"), (2, "  X (2001) ", None)])
    got = {r.movie_id: (r.title, r.genres, r.release_year) for r in clean_movies(movies).collect()}
    assert got == {1: (" ", "A", None), 2: ("  X (2001) ", None, 2001)}


def test_movie_survivor_is_lowest_title_then_genres_nulls_last(spark):
    movies = movies_df(
        spark,
        [(5, "B (2000)", "X"), (5, "A (2000)", None), (5, "A (2000)", "Z"), (6, "Zed", None), (6, "Zed", "Q")],
    )
    got = {r.movie_id: (r.title, r.genres) for r in clean_movies(movies).collect()}
    assert got == {5: ("A (2000)", "Z"), 6: ("Zed", "Q")}


def test_release_year_rules(spark):
    titles = ["A (1984) (2005)", "B (2006-2007)", "C 1999", "D (0042)", "E (12345)", None, "(1999)"]
    df = spark.createDataFrame([(t,) for t in titles], "title string")
    got = [r.y for r in df.select(release_year("title").alias("y")).collect()]
    assert got == [1984, None, None, 42, None, None, 1999]


def test_epoch_conversion_ignores_session_time_zone(spark):
    df = spark.createDataFrame([(1698539400,), (1698543000,), (None,)], "e long")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Paris")
    try:
        micros = [r.m for r in df.select(F.unix_micros(from_epoch("e")).alias("m")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert micros[1] - micros[0] == 3_600_000_000
    assert micros[2] is None


def test_split_keeps_empty_and_repeated_pieces(spark):
    df = spark.createDataFrame([(None,), ("",), ("A||B",), ("A|A",)], "g string")
    got = [r.n for r in df.select(F.size(split_tags("g")).alias("n")).collect()]
    assert got[1:] == [1, 3, 2]
    exploded = df.select(F.explode(split_tags("g")).alias("t"))
    assert exploded.count() == 1 + 3 + 2


def test_half_up_rounding_is_exact(spark):
    # 20 ratings adding up to 84.5: mean 4.225 rounds to 4.23
    df = spark.createDataFrame([(84.5 * 10_000, 20)], "units double, n long").select(
        F.col("units").cast("long").alias("units"), "n"
    )
    assert df.select(rounded_mean("units", "n").alias("m")).first().m == 4.23


def test_analyses_on_built_rows(spark):
    movies = movies_df(
        spark,
        [(1, "One (2000)", "A|B"), (2, "Two (2001)", "A"), (3, "Three (2002)", None), (4, "Four (1999)", "A|A")],
    )
    rows = []
    # movie 1: 500 votes at a mean of 4.254; movie 2: 1000 votes at 4.246
    rows += [(u, 1, 4.5, 1) for u in range(254)] + [(u, 1, 4.0, 1) for u in range(254, 500)]
    rows += [(u, 2, 4.5, 1) for u in range(492)] + [(u, 2, 4.0, 1) for u in range(492, 1000)]
    rows += [(u, 3, 5.0, 1) for u in range(60)]
    rows += [(u, 99, 5.0, 1) for u in range(80)]  # an unknown movie never takes a slot
    rows += [(u, 4, 1.0, 1) for u in range(9)]  # under the vote thresholds
    ratings = clean_ratings(ratings_df(spark, rows))
    clean = clean_movies(movies)

    top = [(r.movie_id, r.vote_count, r.avg_rating) for r in top_rated(ratings, clean).collect()]
    assert top == [(3, 60, 5.0), (2, 1000, 4.25), (1, 500, 4.25)]

    leaders = [(r.genre, r.genre_rank, r.title) for r in top_per_genre(ratings, clean).collect()]
    assert leaders == [("A", 1, "One (2000)"), ("A", 2, "Two (2001)"), ("B", 1, "One (2000)")]

    stats = {r.genre: (r.rating_count, r.avg_rating) for r in genre_stats(ratings, clean).collect()}
    # movie 4 lists A twice, so its 9 ratings count twice in A
    assert stats["A"][0] == 500 + 1000 + 18
    assert stats["B"] == (500, 4.25)


def test_quarantine_accounts_for_every_dropped_row(spark):
    rows = [(1, 1, 4.0, 10), (1, 1, 4.0, 10), (1, 1, 4.0, 10), (1, 1, 3.0, 5), (None, 1, 3.0, 1),
            (2, 2, None, 1), (3, 3, float("nan"), 1), (4, 4, 2.0, 1)]
    raw = ratings_df(spark, rows)
    q = quarantine_ratings(raw)
    reasons = sorted(r.reason for r in q.collect())
    assert reasons == ["duplicate", "duplicate", "duplicate", "null_key", "null_rating", "out_of_range"]
    assert q.count() + clean_ratings(raw).count() == raw.count()

    movies = movies_df(spark, [(1, "A", "x"), (1, "A", "x"), (1, "B", "y"), (None, "C", None), (2, None, "z"), (3, "", "z")])
    mq = sorted(r.reason for r in quarantine_movies(movies).collect())
    assert mq == ["duplicate", "duplicate", "empty_title", "null_id", "null_title"]


def test_conflicts_treat_nulls_and_nan_as_values(spark):
    raw = ratings_df(
        spark,
        [(1, 1, 4.0, 10), (1, 1, 4.0, 10), (1, 1, None, 10), (2, 2, float("nan"), 1), (2, 2, float("nan"), 1),
         (3, 3, float("nan"), 1), (3, 3, 2.0, 1), (None, 4, 1.0, 1), (None, 4, 2.0, 1)],
    )
    got = {(r.user_id, r.movie_id): (r.raw_rows, r.distinct_rows, r.min_rating, r.max_rating)
           for r in conflicting_keys(raw).collect()}
    assert got == {(1, 1): (3, 2, 4.0, 4.0), (3, 3): (2, 2, 2.0, 2.0)}


def test_dedup_alone_groups_null_keys_and_ranks_nan_highest(spark):
    raw = ratings_df(spark, [(None, 5, 1.0, 1), (None, 5, 2.0, 1), (7, 7, float("nan"), 3), (7, 7, float("inf"), 3)])
    got = dedup(raw, ["user_id", "movie_id"], [Prefer("epoch_s"), Prefer("rating")]).collect()
    by_key = {(r.user_id, r.movie_id): r.rating for r in got}
    assert by_key[(None, 5)] == 2.0
    assert by_key[(7, 7)] != by_key[(7, 7)]  # NaN


def test_cleaning_is_idempotent_and_order_free(spark):
    raw = ratings_df(spark, [(u % 7, u % 5, 0.5 + (u % 10) / 2, u % 3) for u in range(200)])
    once = clean_ratings(raw)
    twice = clean_ratings(once.select("user_id", "movie_id", "rating", "epoch_s"))
    shuffled = clean_ratings(raw.repartition(5).orderBy(F.rand(3)))
    assert sorted(once.collect()) == sorted(twice.collect()) == sorted(shuffled.collect())
