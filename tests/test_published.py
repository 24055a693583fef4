"""Published versions, retraction, the rating log, charts, cohorts and merged movies on hand-built rows."""

from __future__ import annotations

import datetime as dt

import pytest
from oracle import diff
from pyspark.sql import functions as F
from support import data_dir, plain_rows

from cinelake import schemas
from cinelake.plans import analytics, charts, duplicates, feed, published, rating_log
from cinelake.plans.cleaning import clean_movies, clean_ratings
from cinelake.plans.medallion import GOLD_TABLES, SILVER_RATINGS
from cinelake.sources import tables
from cinelake.sources.versions import current, new_run, write_parts

EVENTS = "feed_id long, user_id long, movie_id long, rating double, op string, event_at timestamp, received_at timestamp, source string"
T0 = dt.datetime(2026, 1, 1)


def event(feed_id, user, movie, rating, hour, source, op=None, received=None):
    at = T0 + dt.timedelta(hours=hour)
    return (feed_id, user, movie, rating, op or ("rate" if rating else "delete"), at, received or at + dt.timedelta(minutes=1), source)


@pytest.fixture()
def small(spark):
    movies = spark.createDataFrame([(1, "One (2001)", "A|B"), (2, "Two (2002)", None)], schemas.MOVIES)
    ratings = spark.createDataFrame([(1, 1, 4.0, 100), (2, 1, 3.0, None), (3, 2, 5.0, 300), (4, 2, 2.0, 400)], schemas.RATINGS)
    rows = [
        event(10, 1, 1, 1.0, 1, "tv"),  # replaces a rating
        event(11, 2, 1, None, 2, "tv"),  # deletes one
        event(12, 3, 2, 4.5, 3, "tv"),
        event(13, 3, 2, 3.5, 4, "web"),  # a later change by another client
        event(14, 5, 2, 2.5, 5, None),
        event(15, 6, 1, 0.5, 6, "tv"),  # a rating of its own
        event(16, 4, 2, None, 7, "TV"),
    ]
    return movies, ratings, spark.createDataFrame(rows, EVENTS)


def silver(spark, root, version=None):
    rows = published.read(spark, root, SILVER_RATINGS, version).collect()
    return {(r.user_id, r.movie_id): r.rating for r in rows}


def test_retraction_brings_back_what_a_client_replaced_or_deleted(spark, scratch, small):
    movies, ratings, events = small
    published.publish_batch(spark, movies, ratings, scratch)
    published.publish_feed(spark, events, scratch)
    assert silver(spark, scratch) == {(1, 1): 1.0, (3, 2): 3.5, (5, 2): 2.5, (6, 1): 0.5}
    changed = published.retract_source(spark, scratch, "tv")
    assert sorted(tuple(r) for r in changed.collect()) == [(1, 1, 1.0, 4.0), (2, 1, None, 3.0), (6, 1, 0.5, None)]
    after = {(1, 1): 4.0, (2, 1): 3.0, (3, 2): 3.5, (5, 2): 2.5}
    assert silver(spark, scratch) == after
    assert published.retract_source(spark, scratch, "tv").count() == 0
    # entries that left the log don't come back with later merges
    published.publish_feed(spark, spark.createDataFrame([event(20, 1, 1, 2.0, -10**6, "web")], EVENTS), scratch)
    assert silver(spark, scratch) == after


def test_gold_follows_a_retraction(spark, scratch):
    folder = data_dir("sf0.001")
    movies, ratings, events = (f(spark, folder) for f in (tables.movies, tables.ratings, tables.rating_feed))
    published.publish_batch(spark, movies, ratings, scratch, gold=False)
    published.publish_feed(spark, events, scratch)
    published.retract_source(spark, scratch, "partner_api")
    kept = feed.upsert_ratings(clean_ratings(ratings), events.where("NOT source <=> 'partner_api'"))
    assert plain_rows(published.read(spark, scratch, SILVER_RATINGS).select(*kept.columns)) == plain_rows(kept)
    assert plain_rows(published.read(spark, scratch, "genre_stats")) == plain_rows(analytics.genre_stats(kept, clean_movies(movies)))


def test_merges_in_pieces_and_compaction_give_the_same_ratings(spark, scratch, small):
    movies, ratings, events = small
    published.publish_batch(spark, movies, ratings, f"{scratch}/a")
    published.publish_feed(spark, events, f"{scratch}/a")
    published.publish_batch(spark, movies, ratings, f"{scratch}/b")
    for part in ("feed_id > 13", "feed_id % 2 = 0", "feed_id < 14"):
        published.publish_feed(spark, events.where(part), f"{scratch}/b", gold=False)
        published.compact_log(spark, f"{scratch}/b")
    assert silver(spark, f"{scratch}/a") == silver(spark, f"{scratch}/b")
    assert published.read(spark, f"{scratch}/b", published.RATING_LOG).count() == 6


def test_readers_see_one_version_whole(spark, scratch, small):
    movies, ratings, events = small
    before = published.publish_batch(spark, movies, ratings, scratch)
    old = silver(spark, scratch)
    # files of a run that hasn't published yet, or never will
    write_parts(clean_ratings(ratings).withColumn("rating", F.lit(1.5)).select(*schemas.SILVER_RATINGS_COLUMNS), scratch, SILVER_RATINGS, new_run(), "rating")
    assert silver(spark, scratch) == old
    published.publish_feed(spark, events, scratch)
    assert silver(spark, scratch) != old
    assert silver(spark, scratch, before) == old


def test_unchanged_partitions_keep_their_files_and_emptied_ones_vanish(spark, scratch):
    ratings = spark.createDataFrame([(1, 1, 4.0, 100), (2, 1, 3.0, 200)], schemas.RATINGS)
    movies = spark.createDataFrame([], schemas.MOVIES)
    before = published.publish_batch(spark, movies, ratings, scratch, gold=False).parts[SILVER_RATINGS]
    after = published.publish_feed(spark, spark.createDataFrame([event(1, 2, 1, 5.0, 1, "web")], EVENTS), scratch, gold=False).parts[SILVER_RATINGS]
    assert {p for p, _ in after} == {"4.0", "5.0"}
    assert {p for p in before if p[0] == "4.0"} <= after
    last = published.publish_feed(spark, spark.createDataFrame([event(k, k - 1, 1, None, k, "web") for k in (2, 3)], EVENTS), scratch, gold=False)
    assert not last.parts.get(SILVER_RATINGS)
    assert silver(spark, scratch) == {}


def test_gold_rows_match_sql_and_each_table_is_one_file(spark, scratch):
    folder = data_dir("sf0.001")
    version = published.publish_batch(spark, tables.movies(spark, folder), tables.ratings(spark, folder), scratch)
    assert diff(published.gold_rows(spark, scratch), folder, published.GOLD_ROWS_SQL) is None
    assert all(len(published.read(spark, scratch, name, version).inputFiles()) == 1 for name in GOLD_TABLES)
    assert current(spark, scratch).number == 1


def test_compacting_joins_new_entries_without_dealing_out_the_log(spark, scratch):
    at = [T0 + dt.timedelta(hours=h) for h in range(4)]
    old = [(u, 1, at[1], None, 3.0, None) for u in range(50)] + [(None, 1, at[1], None, 3.0, None), (99, 1, None, None, 2.0, None)]
    new = [(0, 1, at[0], 1, 1.0, "tv"), (1, 1, at[1], 2, 1.0, "tv"), (2, 1, at[2], 3, None, "tv"), (2, 1, at[3], 4, 5.0, None), (None, 1, at[2], 5, 4.0, "tv"), (99, 1, at[0], 6, 1.0, "tv"), (7, 2, at[0], 7, 1.0, "tv")]
    log, added = (spark.createDataFrame(rows, rating_log.ENTRY) for rows in (old, new))
    stored = rating_log._write_dealt(log, f"{scratch}/log")
    both = rating_log.add_entries(stored, added)
    assert plain_rows(both) == plain_rows(rating_log.latest_entries(log.unionByName(added)))
    assert "Bucketed: true" in both._jdf.queryExecution().executedPlan().toString()
    assert not [t.name for t in spark.catalog.listTables() if t.name.startswith("rating_log")]


def test_history_ends_where_the_merged_ratings_are(spark):
    folder = data_dir("sf0.001")
    history = rating_log.rating_history_job(spark, folder).cache()
    merged = feed.upsert_ratings(clean_ratings(tables.ratings(spark, folder)), tables.rating_feed(spark, folder))
    assert plain_rows(history.where("valid_to IS NULL").select("user_id", "movie_id", "rating")) == plain_rows(merged.select("user_id", "movie_id", "rating"))
    # any past state can be read
    at = 1_600_000_000
    then = clean_ratings(tables.ratings(spark, folder).where(f"epoch_s IS NULL OR epoch_s <= {at}")).select("user_id", "movie_id", "rating")
    assert plain_rows(rating_log.ratings_at(history, F.timestamp_seconds(F.lit(at)))) == plain_rows(then)


def test_one_change_counts_at_each_instant(spark):
    entries = [(1, 1, 0, None, 3.0), (1, 1, 0, None, 4.0), (1, 1, 5, None, 2.0), (1, 1, 5, 7, 1.0), (1, 1, 5, 8, 1.5), (1, 1, 9, 9, None), (1, 1, None, None, 5.0), (2, 1, 3, None, 4.0), (2, 1, 4, 5, 4.0)]
    rows = spark.createDataFrame(entries, "user_id long, movie_id long, t long, feed_id long, rating double").withColumn("changed_at", F.timestamp_seconds("t"))
    found = rating_log.validity_periods(rows).select("user_id", "rating", F.unix_seconds("valid_from"), F.unix_seconds("valid_to")).collect()
    assert sorted(map(tuple, found), key=repr) == sorted([(1, 5.0, None, 0), (1, 4.0, 0, 5), (1, 1.5, 5, 9), (2, 4.0, 3, 4), (2, 4.0, 4, None)], key=repr)


@pytest.mark.parametrize("month", [dt.date(2013, 2, 1), dt.date(2019, 12, 1), dt.date(2025, 12, 1)])
def test_charts_equal_top_rated_on_the_ratings_until_then(spark, month):
    folder = data_dir("sf0.01")
    ratings, movies = tables.ratings(spark, folder), clean_movies(tables.movies(spark, folder))
    end = dt.datetime(month.year + month.month // 12, month.month % 12 + 1, 1, tzinfo=dt.timezone.utc)
    expected = analytics.top_rated(clean_ratings(ratings.where(F.col("epoch_s") < int(end.timestamp()))), movies)
    found = charts.chart_history(ratings, movies).where(F.col("month") == month).orderBy("chart_rank")
    assert [(r.movie_id, r.vote_count, r.avg_rating) for r in found.collect()] == [(r.movie_id, r.vote_count, r.avg_rating) for r in expected.collect()]


def test_chart_places_over_months(spark):
    def at(month, day=1):
        return int(dt.datetime(2020, month, day, tzinfo=dt.timezone.utc).timestamp())

    rows = [(1, 1, 5.0, at(1)), (1, 2, 4.0, at(1, 31)), (1, 1, 3.0, at(2)), (2, 3, 4.5, at(4)), (3, 3, 4.5, None), (1, 9, 5.0, at(1))]
    movies = spark.createDataFrame([(k, f"M{k}", None) for k in (1, 2, 3)], schemas.MOVIES)
    found = charts.chart_history(spark.createDataFrame(rows, schemas.RATINGS), movies, dt.date(2020, 1, 1), dt.date(2020, 4, 1), min_votes=1, k=2)
    assert sorted((r.month.month, r.chart_rank, r.movie_id, r.prev_rank, r.months_in_chart) for r in found.collect()) == [
        (1, 1, 1, None, 1), (1, 2, 2, None, 1), (2, 1, 2, 2, 2), (2, 2, 1, 1, 2), (3, 1, 2, 1, 3), (3, 2, 1, 2, 3), (4, 1, 3, None, 1), (4, 2, 2, 1, 4),
    ]


def test_cohorts_count_each_user_once_a_month(spark):
    day = 86400
    rows = [(1, 1, 4.0, 0), (1, 2, 4.0, 5 * day), (1, 1, 3.0, 40 * day), (2, 1, 4.0, 10 * day), (3, 1, 4.0, 33 * day), (4, 1, 9.0, 0), (5, 1, 4.0, None)]
    found = charts.retention_cohorts(spark.createDataFrame(rows * 2, schemas.RATINGS)).collect()
    assert sorted((r.cohort_month.month, r.months_since, r.active_users, r.cohort_users, r.share) for r in found) == [(1, 0, 2, 2, 1.0), (1, 1, 1, 2, 0.5), (2, 0, 1, 1, 1.0)]


def test_duplicate_movies_merge_once_and_for_all(spark, scratch):
    listed = [(5, " Same (2000)", "A"), (3, "Same (2000) ", "B"), (4, "same (2000)", None), (6, "No year", None), (7, "No year", None), (8, "Same (2000)", None)]
    movies = clean_movies(spark.createDataFrame(listed, schemas.MOVIES))
    given = [(1, 5, 2.0, 10), (1, 3, 4.0, 10), (1, 8, 5.0, None), (2, 8, 1.0, 5), (2, 6, 3.0, 5), (3, 99, 3.0, 5)]
    ratings = clean_ratings(spark.createDataFrame(given, schemas.RATINGS))
    found = duplicates.merge_duplicates(spark, movies, ratings, f"{scratch}/a").collect()
    assert sorted(map(tuple, found)) == [(3, "Same (2000) ", 3, 2, 2.5, 2), (4, "same (2000)", 1, 0, None, 0), (6, "No year", 1, 1, 3.0, 0), (7, "No year", 1, 0, None, 0)]
    once = [spark.read.parquet(f"{scratch}/a/{name}") for name in ("silver_movies", "silver_ratings")]
    again = duplicates.merge_duplicates(spark, *once, f"{scratch}/b").collect()
    assert {(r.ids, r.dropped_votes) for r in again} == {(1, 0)}
    assert plain_rows(spark.read.parquet(f"{scratch}/b/silver_ratings")) == plain_rows(once[1])
    assert once[1].where("movie_id = 99").count() == 1
