"""Change-feed validation and merging, and catalog delta parsing, on built rows."""

from __future__ import annotations

import datetime as dt
import glob

import pytest

from pyspark.sql import functions as F

from cinelake import schemas, workspace
from cinelake.plans import catalog, feed
from cinelake.plans.cleaning import clean_movies, clean_ratings
from cinelake.sources.parquet import read_table, write_table

T0 = dt.datetime(2026, 1, 1, 12, 0, 0)


def at(minutes: float) -> dt.datetime:
    return T0 + dt.timedelta(minutes=minutes)


def feed_df(spark, rows):
    # made-up feed events for the test: (feed_id, user, movie, rating, op, event_at, received_at)
    return spark.createDataFrame([(*r, "web") for r in rows], schemas.RATING_FEED)


def history_df(spark, rows):
    return clean_ratings(spark.createDataFrame(rows, schemas.RATINGS))


def test_validation_reasons_in_order(spark):
    rows = [
        (1, 1, 1, 4.0, " Rate", at(0), at(1)),
        (2, 1, 1, None, "DELETE ", at(0), at(1)),
        (3, 1, 1, 4.0, "rerate", at(0), at(1)),
        (4, 1, 1, 4.0, "rate", None, at(1)),
        (5, 1, 1, None, "rate", at(0), at(1)),
        (6, 1, 1, 7.5, "rate", at(0), at(1)),
        (7, 1, 1, float("nan"), "rate", at(0), at(1)),
        (8, 1, 1, 3.0, "rate", at(10), at(1)),  # clock ahead is still valid
        (9, 1, 1, 0.0, "delete", at(0), at(1)),  # a delete's rating is ignored
    ]
    got = {r.feed_id: (r.op_norm, r.valid, r.reason) for r in feed.validation_report(feed_df(spark, rows)).collect()}
    assert got == {
        1: ("rate", True, None),
        2: ("delete", True, None),
        3: ("rerate", False, "unknown_op"),
        4: ("rate", False, "null_event_at"),
        5: ("rate", False, "null_rating"),
        6: ("rate", False, "out_of_range"),
        7: ("rate", False, "out_of_range"),
        8: ("rate", True, None),
        9: ("delete", True, None),
    }


def test_first_delivery_wins_and_exact_repeats_collapse(spark):
    rows = [(1, 1, 1, 4.0, "rate", at(0), at(5)), (1, 1, 1, 4.0, "rate", at(0), at(2)), (1, 1, 1, 4.0, "rate", at(0), at(2))]
    got = feed.first_deliveries(feed_df(spark, rows)).collect()
    assert len(got) == 1 and got[0].received_at == at(2)


def test_merge_rule_latest_wins_events_beat_history_and_deletes_remove(spark):
    epoch0 = int((T0 - dt.datetime(1970, 1, 1)).total_seconds())
    history = history_df(
        spark,
        [(1, 1, 2.0, epoch0), (2, 2, 2.0, epoch0), (3, 3, 2.0, epoch0 + 3600), (4, 4, 2.0, None), (5, 5, 1.0, epoch0)],
    )
    events = feed_df(
        spark,
        [
            (10, 1, 1, 4.5, "rate", at(0), at(1)),  # equal time: event beats history
            (11, 2, 2, None, "delete", at(5), at(6)),  # delete removes the rating
            (12, 3, 3, 5.0, "rate", at(1), at(2)),  # older than history: history stays
            (13, 4, 4, 3.0, "rate", at(-999), at(1)),  # null history time counts as earliest
            (14, 6, 6, 3.5, "rate", at(0.5), at(1)),  # a new key
            (15, 6, 6, 2.5, "rate", at(0.5), at(1)),  # same time: larger feed id wins
            (16, 7, 7, 3.0, "rate", at(0), at(1)),
            (17, 7, 7, None, "delete", at(-1), at(30)),  # late but older: the rate stays
        ],
    )
    got = {
        (r.user_id, r.movie_id): (r.rating, r.epoch_s, r.rated_at)
        for r in feed.upsert_ratings(history, events).collect()
    }
    assert got[(1, 1)] == (4.5, epoch0, T0)
    assert (2, 2) not in got
    assert got[(3, 3)][0] == 2.0
    assert got[(4, 4)][0] == 3.0
    assert got[(5, 5)] == (1.0, epoch0, T0)
    assert got[(6, 6)][0] == 2.5
    assert got[(6, 6)][2] == dt.datetime(2026, 1, 1, 12, 0, 30)
    assert got[(7, 7)][0] == 3.0
    # applying the same feed again changes nothing
    twice = feed.upsert_ratings(feed.upsert_ratings(history, events), events)
    assert sorted(twice.collect()) == sorted(feed.upsert_ratings(history, events).collect())


def test_partition_refresh_rewrites_only_changed_partitions(spark, scratch):
    epoch0 = int((T0 - dt.datetime(1970, 1, 1)).total_seconds())
    history = history_df(
        spark, [(1, 1, 2.0, epoch0), (5, 5, 2.0, epoch0), (2, 2, 3.0, epoch0), (3, 3, 4.0, epoch0), (4, 4, 5.0, epoch0)]
    )
    path = f"{scratch}/silver"
    write_table(history.select(*schemas.SILVER_RATINGS_COLUMNS), path, partition_by="rating")
    untouched = sorted(glob.glob(f"{path}/rating=3.0/*.parquet") + glob.glob(f"{path}/rating=5.0/*.parquet"))
    events = feed_df(spark, [(1, 1, 1, 4.0, "rate", at(10), at(11)), (2, 9, 9, 1.5, "rate", at(10), at(11))])
    changed = feed.refresh_rating_partitions(spark, path, events)
    assert changed == [1.5, 2.0, 4.0]
    assert sorted(glob.glob(f"{path}/rating=3.0/*.parquet") + glob.glob(f"{path}/rating=5.0/*.parquet")) == untouched
    back = read_table(spark, path, schemas.SILVER_RATINGS)
    expect = feed.upsert_ratings(history, events).select(*schemas.SILVER_RATINGS_COLUMNS)
    assert sorted(back.collect()) == sorted(expect.collect())
    # a delete that empties a partition leaves no rows behind in it
    feed.refresh_rating_partitions(spark, path, feed_df(spark, [(3, 9, 9, None, "delete", at(20), at(21))]))
    assert read_table(spark, path, schemas.SILVER_RATINGS).where("rating = 1.5").count() == 0
    # and every other partition keeps its files
    assert sorted(glob.glob(f"{path}/rating=3.0/*.parquet") + glob.glob(f"{path}/rating=5.0/*.parquet")) == untouched


def test_a_merge_makes_no_copy_of_ratings_that_stay(spark, scratch):
    path, kept = f"{scratch}/silver-large", f"{workspace.shared_root(spark)}/cinelake/*"
    write_table(history_df(spark, [(u, 1, 3.0, u) for u in range(500)]).select(*schemas.SILVER_RATINGS_COLUMNS), path, partition_by="rating")
    before = set(glob.glob(kept))
    assert feed.refresh_rating_partitions(spark, path, feed_df(spark, [(1, 7, 1, 4.0, "rate", at(10), at(11))])) == [3.0, 4.0]
    assert sum(spark.read.parquet(folder).count() for folder in set(glob.glob(kept)) - before) < 10
    # the instants follow from the seconds, so the merge's own files don't repeat them
    assert not [f for f in set(glob.glob(kept)) - before if "rated_at" in spark.read.parquet(f).columns]
    assert {r.rating: r["count"] for r in read_table(spark, path, schemas.SILVER_RATINGS).groupBy("rating").count().collect()} == {3.0: 499, 4.0: 1}


def test_increments_equal_one_merge_within_a_second_and_at_equal_times(spark, scratch):
    history = history_df(spark, [(1, 1, 2.0, int((T0 - dt.datetime(1970, 1, 1)).total_seconds()))])
    later, earlier = at(10) + dt.timedelta(milliseconds=700), at(10) + dt.timedelta(milliseconds=300)
    first = [(1, 1, 1, 5.0, "rate", later, at(11)), (5, 2, 2, 4.0, "rate", at(10), at(11)), (7, 3, 3, None, "delete", later, at(11))]
    second = [(2, 1, 1, 1.0, "rate", earlier, at(12)), (4, 2, 2, 1.0, "rate", at(10), at(12)), (6, 3, 3, 3.0, "rate", earlier, at(12))]
    path, log = f"{scratch}/silver-increments", f"{scratch}/log-increments"
    write_table(history.select(*schemas.SILVER_RATINGS_COLUMNS), path, partition_by="rating")
    feed.create_event_log(spark, log)
    for part in (first, second, first):
        feed.refresh_rating_partitions(spark, path, feed_df(spark, part), log)
        got = {(r.user_id, r.movie_id): r.rating for r in read_table(spark, path, schemas.SILVER_RATINGS).collect()}
        assert got == {(1, 1): 5.0, (2, 2): 4.0}
    whole = feed.upsert_ratings(history, feed_df(spark, first + second)).collect()
    assert {(r.user_id, r.movie_id): r.rating for r in whole} == got


def test_incremental_totals_equal_a_full_recount(spark):
    epoch0 = int((T0 - dt.datetime(1970, 1, 1)).total_seconds())
    history = history_df(spark, [(u, m, 0.5 + (u + m) % 10 / 2, epoch0) for u in range(20) for m in range(5)])
    events = feed_df(
        spark,
        [(i, i % 20, i % 7, None if i % 3 == 0 else 4.0, "delete" if i % 3 == 0 else "rate", at(i), at(i + 1))
         for i in range(60)],
    )
    valid = feed.valid_events(events)
    touched = valid.select("user_id", "movie_id").distinct()
    before = history.join(touched, ["user_id", "movie_id"], "left_semi")
    after = feed.resolve_changes(before, valid)
    got = feed.totals_to_stats(feed.update_totals(feed.movie_totals(history), before, after))
    full = feed.upsert_ratings(history, events).groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("vote_count"), F.avg("rating").alias("avg_rating")
    )
    a = {r.movie_id: (r.vote_count, round(r.avg_rating, 9)) for r in got.collect()}
    b = {r.movie_id: (r.vote_count, round(r.avg_rating, 9)) for r in full.collect()}
    assert a == b


def test_catalog_lines_parse_and_quarantine(spark):
    # made-up delta lines for the test, including deliberately malformed ones
    lines = [
        ("d_20260101_s00.csv", 1, "movieId,title,genres"),
        ("d_20260101_s00.csv", 2, '1384,"Northern Tide, The (1968)",Drama'),
        ("d_20260101_s00.csv", 3, ""),
        ("d_20260101_s00.csv", 4, "35,Harvest (2023)"),
        ("d_20260101_s00.csv", 5, '119,"",Drama|Horror'),
        ("d_20260101_s00.csv", 6, '1342,"Electric ""Engine"", Fenna (1968)"," Animation|Musical"'),
        ("d_20260101_s00.csv", 7, '1356,"Lantern (1986) \\"cut\\"",Comedy'),
        ("d_20260101_s00.csv", 8, "abc,Title,G"),
        ("d_20260101_s00.csv", 9, "7,Extra,G,more\r"),
        ("d_20260101_s00.csv", 10, '8,"unclosed,G'),
        ("d_20260101_s00.csv", 11, ",Empty id,G"),
        ("d_20260101_s00.csv", 12, "movieId,title,genres"),
    ]
    rows, bad = catalog.parse_catalog_lines(spark.createDataFrame(lines, schemas.CATALOG_LINES))
    got = {r.line_no: (r.movie_id, r.title, r.genres) for r in rows.collect()}
    assert got == {
        2: (1384, "Northern Tide, The (1968)", "Drama"),
        4: (35, "Harvest (2023)", None),
        5: (119, None, "Drama|Horror"),
        6: (1342, 'Electric "Engine", Fenna (1968)', " Animation|Musical"),
        8: (None, "Title", "G"),
        9: (7, "Extra", "G"),
        11: (None, "Empty id", "G"),
        12: (None, "title", "genres"),
    }
    assert sorted(r.line_no for r in bad.collect()) == [7, 10]


def test_delta_merge_and_history(spark):
    movies = clean_movies(
        spark.createDataFrame([(1, "Old (1990)", "A"), (2, "Keep (1991)", "B")], schemas.MOVIES)
    )
    # made-up delta lines for the test
    lines = spark.createDataFrame(
        [
            ("d_20260102_s00.csv", 2, "1,Newer (2001),C"),
            ("d_20260101_s00.csv", 2, "1,New (2000),B"),
            ("d_20260101_s00.csv", 3, "3,Added (2010)"),
            ("d_20260101_s00.csv", 4, '3,"",X'),
        ],
        schemas.CATALOG_LINES,
    )
    rows, _ = catalog.parse_catalog_lines(lines)
    merged = {r.movie_id: (r.title, r.genres, r.release_year) for r in catalog.merge_deltas(movies, rows).collect()}
    assert merged == {1: ("Newer (2001)", "C", 2001), 2: ("Keep (1991)", "B", 1991), 3: ("Added (2010)", None, 2010)}
    again = catalog.merge_deltas(catalog.merge_deltas(movies, rows), rows)
    assert {r.movie_id: (r.title, r.genres) for r in again.collect()} == {k: v[:2] for k, v in merged.items()}

    first = catalog.first_versions(movies)
    history = first.unionByName(catalog.new_versions(first, rows))
    got = sorted(
        (r.movie_id, r.version, r.title, r.valid_from_file, r.is_current)
        for r in catalog.with_current_flag(history).collect()
    )
    assert got == [
        (1, 1, "Old (1990)", None, False),
        (1, 2, "New (2000)", "d_20260101_s00.csv", False),
        (1, 3, "Newer (2001)", "d_20260102_s00.csv", True),
        (2, 1, "Keep (1991)", None, True),
        (3, 1, "Added (2010)", "d_20260101_s00.csv", True),
    ]


def test_daily_increments_in_two_parts_equal_one_merge(spark, scratch):
    from support import data_dir, plain_rows

    from cinelake.plans import medallion
    from cinelake.sources import tables

    d = data_dir("sf0.001")
    movies, ratings = tables.movies(spark, d), tables.ratings(spark, d)
    raw_feed, lines = tables.rating_feed(spark, d), tables.catalog_lines(spark, d)
    medallion.run_medallion(spark, movies, ratings, scratch)
    cut = raw_feed.agg(F.percentile_approx(F.unix_seconds("received_at"), 0.5)).first()[0]
    early = raw_feed.where(F.unix_seconds("received_at") <= cut)
    late = raw_feed.where(F.unix_seconds("received_at") > cut)
    medallion.run_daily_increment(spark, scratch, early, lines.where("file_name < 'catalog_delta_20260301'"))
    medallion.run_daily_increment(spark, scratch, late, lines)
    report = {r.table_name: r.row_count for r in medallion.run_daily_increment(spark, scratch, late, lines).collect()}
    got = medallion.read_silver_ratings(spark, scratch)
    expect = feed.upsert_ratings(clean_ratings(ratings), raw_feed).select(*schemas.SILVER_RATINGS_COLUMNS)
    assert plain_rows(got) == plain_rows(expect)
    assert report["silver_ratings"] == expect.count()
    merged = catalog.merge_deltas(clean_movies(movies), catalog.parse_catalog_lines(lines)[0])
    assert sorted(medallion.read_silver_movies(spark, scratch).collect()) == sorted(merged.collect())


def _parse_line(line: str):
    """A direct reading of the delta-line rules, for comparison: fields or None when malformed."""
    fields, i, n = [], 0, len(line)
    while True:
        if i < n and line[i] == '"':
            j, buf = i + 1, []
            while True:
                if j >= n:
                    return None
                if line[j] == '"':
                    if j + 1 < n and line[j + 1] == '"':
                        buf.append('"')
                        j += 2
                        continue
                    j += 1
                    break
                buf.append(line[j])
                j += 1
            fields.append("".join(buf))
            if j == n:
                return fields
            if line[j] != ",":
                return None
            i = j + 1
        else:
            k = line.find(",", i)
            if k == -1:
                fields.append(line[i:])
                return fields
            fields.append(line[i:k])
            i = k + 1


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_delta_parsing_matches_a_direct_reading_of_the_rules(spark, folder):
    import re

    from support import data_dir

    from cinelake.sources import tables

    raw = tables.catalog_lines(spark, data_dir(folder))
    expect_rows, expect_bad = set(), set()
    for r in raw.collect():
        line = r.line[:-1] if r.line.endswith("\r") else r.line
        if line == "" or (r.line_no == 1 and line == "movieId,title,genres"):
            continue
        fields = _parse_line(line)
        if fields is None:
            expect_bad.add((r.file_name, r.line_no))
            continue
        fields = (fields + [None, None, None])[:3]
        vals = [f if f != "" else None for f in fields]
        mid = int(vals[0]) if vals[0] is not None and re.fullmatch(r"-?[0-9]+", vals[0]) else None
        if mid is not None and not -(2**63) <= mid < 2**63:
            mid = None
        expect_rows.add((r.file_name, r.line_no, mid, vals[1], vals[2]))
    rows, bad = catalog.parse_catalog_lines(raw)
    assert {tuple(r) for r in rows.collect()} == expect_rows
    assert {(r.file_name, r.line_no) for r in bad.collect()} == expect_bad


def test_very_long_quoted_titles_parse_and_unclosed_ones_do_not(spark):
    lines = [("1," + '"' + "a" * 100_000 + '"' + ",x"), "2," + '"' + '""' * 10_000 + '"' + ",x", '3,"' + "a" * 100_000]
    rows, bad = catalog.parse_catalog_lines(spark.createDataFrame([("f", k + 2, x) for k, x in enumerate(lines)], "file_name string, line_no long, line string"))
    assert {r.movie_id: len(r.title) for r in rows.collect()} == {1: 100_000, 2: 10_000}
    assert [r.line_no for r in bad.collect()] == [4]


def test_totals_stay_exact_over_many_merges(spark):
    kept = spark.createDataFrame([(1, 1, 0.7)], "user_id long, movie_id long, rating double")
    passing = spark.createDataFrame([(2, 1, 3.7), (3, 1, 2.3)], "user_id long, movie_id long, rating double")
    none = passing.limit(0)
    totals = feed.movie_totals(kept)
    for _ in range(3):
        totals = feed.update_totals(feed.update_totals(totals, none, passing), passing, none)
    assert totals.exceptAll(feed.movie_totals(kept)).isEmpty()
    assert feed.totals_to_stats(totals).first().avg_rating == 0.7
