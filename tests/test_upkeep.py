"""Erasure of inactive users, changes in Gold, features as of a time and taste segments."""

from __future__ import annotations

import numpy as np
from support import data_dir

from cinelake import schemas
from cinelake.plans import medallion, upkeep
from cinelake.plans.cleaning import clean_movies, clean_ratings
from cinelake.sources import tables

OLD, NEW = 1_500_000_000, 1_700_000_000


def test_no_table_names_an_erased_user(spark, scratch):
    rows = [(1, 1, 4.0, OLD), (1, 2, 9.0, OLD), (2, 1, 3.0, OLD), (2, 2, 9.0, NEW), (3, 1, 5.0, None), (4, 2, 2.0, OLD), (None, 2, 2.0, OLD)]
    ratings = spark.createDataFrame(rows, schemas.RATINGS)
    movies = spark.createDataFrame([(1, "One (2001)", "A"), (2, "Two (2002)", "B")], schemas.MOVIES)
    feed = spark.createDataFrame([], schemas.RATING_FEED)
    medallion.run_medallion(spark, movies, ratings, scratch, top_min_votes=1)
    feed.write.parquet(f"{scratch}/{upkeep.QUARANTINE_FEED}")
    # user 2 was active later, if only with an invalid rating; user 3's time isn't known
    gone = upkeep.inactive_users(ratings, feed)
    assert sorted(r.user_id for r in gone.collect()) == [1, 4]
    lost = upkeep.erase_users(spark, scratch, gone, top_min_votes=1)
    assert sorted(map(tuple, lost.collect())) == [(1, 1, 2, 4.0), (2, 1, 0, None)]
    for name in (medallion.SILVER_RATINGS, medallion.QUARANTINE_RATINGS, medallion.FEED_LOG):
        assert spark.read.parquet(medallion.table_path(scratch, name)).where("user_id IN (1, 4)").count() == 0
    assert [tuple(r) for r in medallion.read_gold(spark, scratch, "top_rated").collect()] == [(1, "One (2001)", 2, 4.0)]
    assert upkeep.erase_users(spark, scratch, gone, top_min_votes=1).count() == 0


def test_changes_applied_to_the_old_gold_tables_give_the_new_ones(spark):
    folder = data_dir("sf0.001")
    movies, ratings = clean_movies(tables.movies(spark, folder)), clean_ratings(tables.ratings(spark, folder))
    before, after = medallion.gold_results(ratings, movies), medallion.gold_results(ratings.where("user_id % 5 > 0"), movies)
    report = upkeep.gold_changes(before, after).collect()
    for name, keys in upkeep.GOLD_KEYS.items():
        def state(df, keys=keys):
            return {tuple(r[k] for k in keys): (r["title"] if "title" in df.columns else None, r["vote_count" if "vote_count" in df.columns else "rating_count"], r["avg_rating"], r["release_year"] if "release_year" in df.columns else None) for r in df.collect()}

        rows, expected = state(before[name]), state(after[name])
        for r in (r for r in report if r.gold_table == name):
            key = tuple(r[k] for k in keys)
            assert r.change == ("added" if key not in rows else "removed" if key not in expected else "changed")
            assert rows.get(key) != expected.get(key)
            rows[key] = (r.title, r.votes, r.avg_rating, r.release_year)
            if r.change == "removed":
                assert rows.pop(key) == (None,) * 4
        assert rows == expected
    assert upkeep.gold_changes(before, before).count() == 0
