"""Keeping a lake in order: erasing users who left long ago, and telling what changed in Gold.

Works on the tables that :mod:`cinelake.plans.medallion` writes under a root. They are replaced in
place, so that nothing of an erased user stays behind in older files.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelake import schemas, workspace
from cinelake.plans import feed as feed_plan
from cinelake.plans import medallion
from cinelake.plans.analytics import movie_stats
from cinelake.sources import tables
from cinelake.sources.parquet import write_table

CUTOFF = dt.datetime(2021, 1, 1, tzinfo=dt.timezone.utc)
QUARANTINE_FEED = "quarantine_feed"
GOLD_KEYS = {"top_rated": ["movie_id"], "genre_stats": ["genre"], "top_per_genre": ["genre", "genre_rank"]}


def inactive_users(ratings: DataFrame, feed: DataFrame, cutoff: dt.datetime = CUTOFF) -> DataFrame:
    """Ids of users whose activity, invalid rows included, all lies before ``cutoff``.

    A rating acts at its ``epoch_s``, a feed row at its ``received_at``. Users without a known time stay.
    """
    late = F.col("epoch_s") >= int(cutoff.timestamp())
    received = F.unix_seconds("received_at") >= int(cutoff.timestamp())
    times = ratings.select("user_id", late.alias("late")).unionByName(feed.select("user_id", received.alias("late")))
    known = times.where(F.col("user_id").isNotNull() & F.col("late").isNotNull())
    return known.groupBy("user_id").agg(F.max("late").alias("late")).where(~F.col("late")).select("user_id")


def erase_users(spark: SparkSession, root: str, users: DataFrame, **thresholds) -> DataFrame:
    """Erase users from every table under ``root`` that names them, and republish Gold.

    Each table is copied without them before it replaces the old one. Returns (movie_id,
    removed_votes, vote_count, avg_rating) for every movie that loses ratings. Erasing again changes nothing.
    """
    staged = workspace.fresh_dir(spark, "erasure")
    write_table(users.select("user_id").distinct(), f"{staged}/users")
    gone = spark.read.schema("user_id long").parquet(f"{staged}/users")
    lost = medallion.read_silver_ratings(spark, root).join(gone, "user_id", "left_semi")
    write_table(lost.groupBy("movie_id").agg(F.count("*").alias("removed_votes")), f"{staged}/lost")
    for name in (medallion.SILVER_RATINGS, medallion.QUARANTINE_RATINGS, medallion.FEED_LOG, QUARANTINE_FEED):
        path = medallion.table_path(root, name)
        table = medallion.read_silver_ratings(spark, root) if name == medallion.SILVER_RATINGS else spark.read.parquet(path)
        write_table(table.join(gone, "user_id", "left_anti").select(*table.columns), f"{staged}/{name}")
        kept = spark.read.schema(table.schema).parquet(f"{staged}/{name}")
        write_table(kept, path, partition_by="rating" if name == medallion.SILVER_RATINGS else None, balance=False)
    medallion.silver_to_gold(spark, root, **thresholds)
    # the list of erased users would name them, too
    write_table(gone.limit(0), f"{staged}/users")
    left = movie_stats(medallion.read_silver_ratings(spark, root))
    lost = spark.read.schema("movie_id long, removed_votes long").parquet(f"{staged}/lost")
    return lost.join(left, "movie_id", "left").select("movie_id", "removed_votes", F.coalesce("vote_count", F.lit(0)).cast("long").alias("vote_count"), "avg_rating")


def gold_changes(before: dict[str, DataFrame], after: dict[str, DataFrame]) -> DataFrame:
    """Every Gold row that was added, removed or changed between two states of the Gold tables.

    Rows are matched by ``GOLD_KEYS``; of removed ones only the key is given. ``votes``
    is the number of votes or ratings, and columns that a table lacks are null. A row that only
    moves within its table isn't reported.
    """
    out = []
    for name, keys in GOLD_KEYS.items():
        columns = [c for c in after[name].columns if c not in keys]
        a, b = (d[name].select(*keys, F.struct(*columns).alias(side)) for d, side in ((before, "a"), (after, "b")))
        both = a.join(b, keys, "full").where(~F.col("a").eqNullSafe(F.col("b")))
        change = F.when(F.col("a").isNull(), "added").when(F.col("b").isNull(), "removed").otherwise("changed")
        value = {c: F.col(f"b.{c}") for c in columns} | {k: F.col(k) for k in keys}
        value["votes"] = value.get("vote_count", value.get("rating_count"))
        names = {"genre_rank" if f.name == "pos" else f.name: f.dataType for f in schemas.GOLD_ROWS}
        out.append(both.select(F.lit(name).alias("gold_table"), change.alias("change"), *[value.get(c, F.lit(None)).cast(t).alias(c) for c, t in names.items()]))
    return reduce(DataFrame.unionByName, out)


# --- jobs over a folder of raw tables -------------------------------------------------


def erase_inactive_users_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch run and feed merge, then users without activity since 2021 erased; what each movie loses."""
    root = workspace.fresh_dir(spark, "upkeep")
    ratings, feed = tables.ratings(spark, tables_dir), tables.rating_feed(spark, tables_dir)
    medallion.run_medallion(spark, tables.movies(spark, tables_dir), ratings, root)
    write_table(feed_plan.validate_feed(feed).where(F.col("reason").isNotNull()), medallion.table_path(root, QUARANTINE_FEED))
    feed_plan.refresh_rating_partitions(spark, medallion.table_path(root, medallion.SILVER_RATINGS), feed, medallion.table_path(root, medallion.FEED_LOG))
    return erase_users(spark, root, inactive_users(ratings, feed))


def gold_change_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What one increment of feed events and catalog deltas changes in the Gold tables."""
    root, kept = workspace.fresh_dir(spark, "upkeep"), workspace.fresh_dir(spark, "gold-before")
    medallion.run_medallion(spark, tables.movies(spark, tables_dir), tables.ratings(spark, tables_dir), root)
    medallion.publish(spark, {name: medallion.read_gold(spark, root, name) for name in GOLD_KEYS}, kept)
    medallion.run_daily_increment(spark, root, tables.rating_feed(spark, tables_dir), tables.catalog_lines(spark, tables_dir))
    return gold_changes({n: spark.read.parquet(f"{kept}/{n}") for n in GOLD_KEYS}, {n: medallion.read_gold(spark, root, n) for n in GOLD_KEYS})


# --- expected-result SQL (DuckDB dialect) over views named like the raw tables -----------

ERASE_INACTIVE_USERS_SQL = f"""
WITH times AS (
  SELECT user_id, epoch_s >= 1609459200 AS late FROM ratings UNION ALL
  SELECT user_id, received_at >= TIMESTAMP '2021-01-01' FROM rating_feed
),
gone AS (SELECT user_id FROM times WHERE late IS NOT NULL AND user_id IS NOT NULL GROUP BY user_id HAVING NOT bool_or(late)),
merged AS (SELECT *, user_id IN (SELECT user_id FROM gone) AS erased FROM ({feed_plan.UPSERT_RATINGS_FROM_FEED_SQL}))
SELECT movie_id, count(*) FILTER (WHERE erased) AS removed_votes, count(*) FILTER (WHERE NOT erased) AS vote_count,
       avg(rating) FILTER (WHERE NOT erased) AS avg_rating
FROM merged GROUP BY movie_id HAVING removed_votes > 0
"""
