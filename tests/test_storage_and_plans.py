"""Readers, writers, partition pruning and the physical plans the jobs rely on."""

from __future__ import annotations

import glob
import os

from support import data_dir, plain_rows
from pyspark.sql import functions as F

from cinelake import schemas
from cinelake.operators.caching import shared
from cinelake.plans import analytics, medallion, profiling
from cinelake.plans.cleaning import clean_movies, clean_ratings, first_ratings, quarantine_ratings, ranked_ratings
from cinelake.sources import csv, tables
from cinelake.sources.parquet import publish_single_file, read_table, write_table


def executed_plan(df) -> str:
    # run on the JVM side only: some instants lie beyond what Python datetimes hold
    df._jdf.collectAsList()
    return df._jdf.queryExecution().executedPlan().toString()


def test_quarantine_shuffles_ratings_once(spark):
    rows = [(1, 1, 3.0, 5), (1, 1, 3.0, 5), (1, 1, 4.0, 4), (2, 1, 3.0, None), (2, 1, 9.0, 1)]
    dropped = quarantine_ratings(spark.createDataFrame(rows, schemas.RATINGS))
    assert executed_plan(dropped).split("Initial Plan")[0].count("Exchange ") == 1
    assert sorted((r.user_id, r.rating, r.reason) for r in dropped.collect()) == [(1, 3.0, "duplicate"), (1, 4.0, "duplicate"), (2, 9.0, "out_of_range")]


def test_csv_round_trip_keeps_quotes_commas_spaces_and_unicode(spark, scratch):
    rows = [
        (3, 'Say "Hi", Bob (1992)', "Y"),
        (4, "  leading and trailing  ", " A|B "),
        (5, "Łódź, Ça (2001)", None),
        (6, "", "Z"),
        (None, "no id", ""),
    ]
    df = spark.createDataFrame(rows, schemas.MOVIES)
    path = f"{scratch}/movies_csv"
    csv.write_movies_csv(df, path)
    back = sorted(csv.read_movies_csv(spark, path).collect(), key=lambda r: str(r.movie_id))
    expect = sorted(
        [(3, 'Say "Hi", Bob (1992)', "Y"), (4, "  leading and trailing  ", " A|B "),
         (5, "Łódź, Ça (2001)", None), (6, None, "Z"), (None, "no id", None)],
        key=lambda r: str(r[0]),
    )
    assert [tuple(r) for r in back] == expect


def test_batch_run_gives_the_same_tables_from_csv_and_from_dataframes(spark, scratch):
    movies = spark.createDataFrame(
        [
            (1, "Two\nlines (1990)", "Drama"),
            (2, 'A "quoted", long title (1991)', "Drama|Comedy"),
            (3, "Carriage\rreturn (1992)", "Comedy"),
            (4, "Both\r\nbreaks (1993)", "Drama"),
            (None, "No id (1994)", "Drama"),
        ],
        schemas.MOVIES,
    )
    rows = [(user, movie, 1.0 + (user + movie) % 5 * 0.5, 1_000_000 + user) for user in range(60) for movie in range(1, 5)]
    ratings = spark.createDataFrame([*rows, (1, 1, 9.0, 5), (None, 2, 3.0, 6)], schemas.RATINGS)
    csv.write_movies_csv(movies, f"{scratch}/movies")
    csv.write_ratings_csv(ratings, f"{scratch}/ratings")
    medallion.run_medallion(spark, movies, ratings, f"{scratch}/direct")
    medallion.run_medallion_from_csv(spark, f"{scratch}/movies", f"{scratch}/ratings", f"{scratch}/from_csv")
    for name in (medallion.SILVER_MOVIES, medallion.SILVER_RATINGS, *medallion.GOLD_TABLES):
        direct, exported = (
            plain_rows(spark.read.parquet(medallion.table_path(f"{scratch}/{root}", name))) for root in ("direct", "from_csv")
        )
        assert direct and direct == exported, name
    titles = {r.title for r in medallion.read_silver_movies(spark, f"{scratch}/from_csv").collect()}
    assert {"Two\nlines (1990)", "Carriage\rreturn (1992)", "Both\r\nbreaks (1993)"} <= titles


def test_csv_unparsable_numbers_become_null_and_short_rows_pad(spark, scratch):
    path = f"{scratch}/raw.csv"
    # made-up CSV exports for the test, with deliberately unparsable fields
    with open(path, "w") as f:
        f.write("movieId,title,genres\nzz,Bad id,Z\n7,Short\n6,\"\",Z\n8,\"Extra\",G,more\n")
    got = {(r.movie_id, r.title, r.genres) for r in csv.read_movies_csv(spark, path).collect()}
    assert got == {(None, "Bad id", "Z"), (7, "Short", None), (6, None, "Z"), (8, "Extra", "G")}

    rpath = f"{scratch}/ratings.csv"
    with open(rpath, "w") as f:
        f.write("userId,movieId,rating,timestamp\n1,2,NaN,3\n1,3,Infinity,x\n,4,2.5,\n")
    got = csv.read_ratings_csv(spark, rpath).collect()
    assert len(got) == 3
    assert got[1].rating == float("inf") and got[1].epoch_s is None
    assert got[2].user_id is None and got[2].epoch_s is None


def test_partitioned_overwrite_removes_stale_partitions_and_empty_reads_zero(spark, scratch):
    path = f"{scratch}/silver"
    old = spark.createDataFrame([(1, 1, 1, None, 9.5)], schemas.SILVER_RATINGS)
    write_table(old, path, partition_by="rating")
    new = spark.createDataFrame([(2, 2, 2, None, 3.7), (3, 3, 3, None, 4.0)], schemas.SILVER_RATINGS)
    write_table(new, path, partition_by="rating")
    assert sorted(os.path.basename(p) for p in glob.glob(f"{path}/rating=*")) == ["rating=3.7", "rating=4.0"]
    back = read_table(spark, path, schemas.SILVER_RATINGS)
    assert back.columns == schemas.SILVER_RATINGS_COLUMNS
    assert sorted(r.rating for r in back.collect()) == [3.7, 4.0]

    empty = f"{scratch}/empty"
    write_table(spark.createDataFrame([], schemas.SILVER_RATINGS), empty, partition_by="rating")
    assert read_table(spark, empty, schemas.SILVER_RATINGS).count() == 0


def test_single_file_sink_writes_one_data_file(spark, scratch):
    path = f"{scratch}/gold"
    publish_single_file(spark.range(1000).repartition(7), path)
    assert len(glob.glob(f"{path}/part-*.parquet")) == 1


def test_pruned_scan_skips_partitions_and_report_counts_them(spark, scratch):
    ratings = clean_ratings(tables.ratings(spark, data_dir("sf0.01")))
    path = f"{scratch}/silver_ratings"
    write_table(ratings.select(*schemas.SILVER_RATINGS_COLUMNS), path, partition_by="rating")
    pruned = read_table(spark, path, schemas.SILVER_RATINGS, F.col("rating") >= 4.0)
    plan = executed_plan(pruned)
    assert "PartitionFilters: [isnotnull(rating" in plan and ">= 4.0" in plan
    report = profiling.pruning_report(spark, path, F.col("rating") >= 4.0).first()
    dirs = [float(p.split("=")[-1]) for p in glob.glob(f"{path}/rating=*")]
    assert report.total_partitions == len(dirs)
    assert report.selected_partitions == len([d for d in dirs if d >= 4.0])
    assert report.selected_rows == pruned.count()
    files = glob.glob(f"{path}/rating=*/*.parquet")
    assert report.total_files == len(files)
    assert report.total_bytes == sum(os.path.getsize(f) for f in files)
    assert 0.0 < report.skipped_bytes_share < 1.0
    profile = {r.rating: r for r in profiling.partition_profile(spark, path).collect()}
    assert sum(r.rows for r in profile.values()) == ratings.count()
    for value, r in profile.items():
        in_dir = glob.glob(f"{path}/rating={value}/*.parquet")
        assert r.files == len(in_dir) and r.bytes == sum(os.path.getsize(f) for f in in_dir)


def test_cached_counts_release_only_their_own_cache(spark):
    other = spark.range(10).cache()
    other.count()
    ratings = clean_ratings(tables.ratings(spark, data_dir("sf0.001")))
    got = profiling.cached_counts(spark, ratings).first()
    assert got.total_rows == ratings.count()
    assert got.rated_movies == ratings.select("movie_id").distinct().count()
    assert got.high_rows == ratings.where("rating >= 4.0").count()
    assert other.is_cached
    other.unpersist()


def test_flagship_plan_uses_broadcast_join_and_top_k(spark):
    df = analytics.top_rated_job(spark, data_dir("sf0.01"))
    plan = executed_plan(df)
    assert "BroadcastHashJoin" in plan
    assert "TakeOrderedAndProject" in plan


def test_per_genre_limit_is_planned_before_the_shuffle(spark):
    df = analytics.top_per_genre_job(spark, data_dir("sf0.01"))
    plan = executed_plan(df)
    assert plan.count("WindowGroupLimit") >= 1


def test_raw_scans_push_validation_filters(spark):
    df = clean_ratings(tables.ratings(spark, data_dir("sf0.01")))
    plan = executed_plan(df)
    assert "PushedFilters: [IsNotNull(user_id), IsNotNull(movie_id), IsNotNull(rating)" in plan


def test_batch_job_report_matches_tables_read_back(spark, scratch):
    d = data_dir("sf0.001")
    report = {
        r.table_name: r.row_count
        for r in medallion.run_medallion(spark, tables.movies(spark, d), tables.ratings(spark, d), scratch).collect()
    }
    assert report["silver_movies"] == clean_movies(tables.movies(spark, d)).count()
    assert report["silver_ratings"] == clean_ratings(tables.ratings(spark, d)).count()
    assert report["top_rated"] == analytics.top_rated_job(spark, d).count()
    for name in medallion.GOLD_TABLES:
        assert len(glob.glob(f"{scratch}/gold/{name}/part-*.parquet")) == 1
    # a rerun over the same root leaves the same tables
    again = medallion.run_medallion(spark, tables.movies(spark, d), tables.ratings(spark, d), scratch)
    assert {r.table_name: r.row_count for r in again.collect()} == report


def test_gold_publish_writes_one_file_per_result(spark, scratch):
    d = data_dir("sf0.001")
    ratings = clean_ratings(tables.ratings(spark, d))
    movies = clean_movies(tables.movies(spark, d))
    results = medallion.gold_results(ratings, movies)
    report = {r.name: (r.row_count, r.data_files) for r in medallion.publish(spark, results, scratch).collect()}
    for name, df in results.items():
        assert report[name] == (df.count(), 1)
        assert len(glob.glob(f"{scratch}/{name}/part-*.parquet")) == 1
        assert sorted(spark.read.parquet(f"{scratch}/{name}").collect()) == sorted(df.collect())


def test_layout_comparison_reports_what_each_layout_prunes(spark, scratch):
    from cinelake.plans import layouts

    d = data_dir("sf0.001")
    ratings = clean_ratings(tables.ratings(spark, d))
    movies = clean_movies(tables.movies(spark, d))
    report = {(r.layout, r.question): r for r in layouts.compare_layouts(spark, ratings, movies, scratch).collect()}
    rating_dirs = glob.glob(f"{scratch}/by_rating/rating=*")
    decade_dirs = glob.glob(f"{scratch}/by_decade/release_decade=*")
    high = report[("by_rating", "high_ratings")]
    assert high.total_partitions == len(rating_dirs)
    assert high.selected_partitions == len([p for p in rating_dirs if float(p.split("=")[-1]) >= 4.0])
    # a filter on another column cannot prune this layout
    assert report[("by_rating", "nineties")].selected_partitions == len(rating_dirs)
    nineties = report[("by_release_decade", "nineties")]
    assert nineties.total_partitions == len(decade_dirs)
    assert nineties.selected_partitions == (1 if any(p.endswith("=1990") for p in decade_dirs) else 0)
    for (layout, question), r in report.items():
        assert 0 <= r.selected_bytes <= r.total_bytes
        if question == "full_scan":
            assert r.selected_bytes == r.total_bytes
    by_decade = {r.release_decade: r.rows for r in layouts.decade_profile(spark, f"{scratch}/by_decade").collect()}
    assert sum(by_decade.values()) == ratings.count()


def test_hot_keys_are_combined_before_the_shuffle(spark):
    # a third of the rows share one (user, movie) key and one movie
    rows = [(1, 1, 4.0, i % 7) for i in range(300)] + [(u, u % 50, 3.0, u) for u in range(2, 600)]
    raw = spark.createDataFrame(rows, schemas.RATINGS)
    clean = clean_ratings(raw)
    plan = executed_plan(clean)
    assert plan.index("partial_max") > plan.index("Exchange hashpartitioning(user_id")
    assert clean.where("user_id = 1 and movie_id = 1").collect()[0].epoch_s == 6
    stats = analytics.movie_stats(clean)
    stats_plan = executed_plan(stats)
    assert "partial_count" in stats_plan and "partial_sum" in stats_plan


def test_global_positions_follow_the_order_across_many_partitions(spark):
    from cinelake.operators import with_position

    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5000).alias("k"), (F.col("id") % 3).alias("g")).repartition(9)
    got = with_position(df, [F.col("g").asc(), F.col("k").desc()]).collect()
    expect = sorted(((r.g, -r.k) for r in df.collect()))
    by_pos = sorted(got, key=lambda r: r.row_pos)
    assert [r.row_pos for r in by_pos] == list(range(1, 5001))
    assert [(r.g, -r.k) for r in by_pos] == expect


def test_group_positions_match_row_number_with_a_dominant_group(spark):
    from pyspark.sql import Window

    from cinelake.operators import rank_within

    # group 0 holds most rows and spans several sorted partitions
    df = spark.range(0, 6000).select(
        F.when(F.col("id") % 10 < 7, 0).otherwise(F.col("id") % 10).alias("g"), (F.col("id") * 37 % 1000).alias("v"), "id"
    ).repartition(7)
    order = [F.col("v").desc(), F.col("id").asc()]
    got = {(r.g, r.id): r.rank for r in rank_within(df, "g", order).collect()}
    expect = {
        (r.g, r.id): r.rank
        for r in df.withColumn("rank", F.row_number().over(Window.partitionBy("g").orderBy(*order))).collect()
    }
    assert got == expect


def test_group_positions_keep_null_groups(spark):
    from cinelake.operators import rank_within

    df = spark.createDataFrame([(None, 3), (None, 1), ("a", 2), ("a", 5)], "g string, v int")
    got = sorted((r.g or "", r.v, r.rank) for r in rank_within(df, "g", [F.col("v").asc()]).collect())
    assert got == [("", 1, 1), ("", 3, 2), ("a", 2, 1), ("a", 5, 2)]


def test_titles_with_line_breaks_survive_csv(spark, scratch):
    titles = ["a, b", 'say "x"', "one\ntwo", "one\rtwo", "one\r\ntwo", " edge "]
    movies = spark.createDataFrame([(k, t, "g") for k, t in enumerate(titles)], "movie_id long, title string, genres string")
    csv.write_movies_csv(movies, f"{scratch}/csv")
    assert [r.title for r in csv.read_movies_csv(spark, f"{scratch}/csv", multi_line=True).orderBy("movie_id").collect()] == titles


def test_silver_and_quarantine_share_one_shuffle_of_the_ratings(spark):
    rows = [(1, 1, 3.0, 5), (1, 1, 3.0, 5), (1, 1, 4.0, 5), (1, 1, 5.0, None), (2, 1, 3.0, None), (2, 1, 9.0, 1), (None, 1, 3.0, 1)]
    raw = spark.createDataFrame(rows, schemas.RATINGS)
    with shared(ranked_ratings(raw)) as ranked:
        kept, dropped = first_ratings(ranked), quarantine_ratings(raw, ranked=ranked)
        assert plain_rows(kept) == plain_rows(clean_ratings(raw))
        assert plain_rows(dropped) == plain_rows(quarantine_ratings(raw))
        for rows_out in (kept, dropped):
            # what stands below the cached rows was computed once, before
            assert "Exchange" not in rows_out._jdf.queryExecution().optimizedPlan().toString().split("InMemoryRelation")[0]
            assert "InMemoryRelation" in rows_out._jdf.queryExecution().optimizedPlan().toString()
