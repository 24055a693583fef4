"""Merging the rating change feed into Silver ratings.

The feed delivers ``rate`` and ``delete`` events, sometimes more than once and
sometimes late. Events are validated, collapsed to one delivery per
``feed_id`` and merged by one rule: for each (user, movie) the latest change
wins - a history row at its ``rated_at`` (null counts as earliest), an event
at its ``event_at``; on equal times an event beats history and a larger
``feed_id`` beats a smaller one. A winning delete leaves no row. The rule only
compares values carried by the rows, so arrival order and batch boundaries
never change the result.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinelake import schemas, workspace
from cinelake.functions import from_epoch, is_valid_rating
from cinelake.operators import Prefer, dedup
from cinelake.plans.cleaning import clean_ratings
from cinelake.sources import tables
from cinelake.sources.parquet import COMPRESSION, read_table, replace_partitions, stored, write_table

KEYS = ["user_id", "movie_id"]
OPS = ("rate", "delete")


def normalized_op(op: Column | str = "op") -> Column:
    """The operation with surrounding white space removed, lower-cased."""
    c = F.col(op) if isinstance(op, str) else op
    return F.lower(F.regexp_replace(c, r"^\s+|\s+$", ""))


def feed_reason(lo: float = 0.5, hi: float = 5.0) -> Column:
    """Why a feed row is unusable (null when it is valid); needs an ``op_norm`` column."""
    op = F.col("op_norm")
    is_rate = op == F.lit("rate")
    return (
        F.when(op.isNull() | ~op.isin(*OPS), F.lit("unknown_op"))
        .when(F.col("event_at").isNull(), F.lit("null_event_at"))
        .when(is_rate & F.col("rating").isNull(), F.lit("null_rating"))
        .when(is_rate & ~is_valid_rating("rating", lo, hi), F.lit("out_of_range"))
    )


def validate_feed(feed: DataFrame) -> DataFrame:
    """Every feed row with ``op_norm`` and its ``reason`` (null when valid); repeats kept."""
    return feed.withColumn("op_norm", normalized_op("op")).withColumn("reason", feed_reason())


def validation_report(feed: DataFrame) -> DataFrame:
    """(feed_id, received_at, op_norm, valid, reason) for every feed row."""
    checked = validate_feed(feed)
    return checked.select(
        "feed_id", "received_at", "op_norm", F.col("reason").isNull().alias("valid"), "reason"
    )


def first_deliveries(feed: DataFrame) -> DataFrame:
    """One row per ``feed_id``: the delivery with the earliest ``received_at``."""
    return dedup(feed, ["feed_id"], [Prefer("received_at", largest=False)])


def valid_events(feed: DataFrame) -> DataFrame:
    """Valid events, one per ``feed_id``, with ``op_norm``.

    Rows of one feed_id share every value but ``received_at``, so validating
    before or after collapsing redeliveries gives the same events.
    """
    checked = validate_feed(feed).where(F.col("reason").isNull()).drop("reason")
    return first_deliveries(checked)


def _candidates(history: DataFrame, events: DataFrame) -> DataFrame:
    hist = history.select(
        *KEYS,
        F.col("rated_at").alias("_t"),
        F.lit(0).alias("_is_event"),
        F.lit(None).cast("long").alias("_feed_id"),
        F.lit(True).alias("_keep"),
        "rating",
    )
    ev = events.select(
        *KEYS,
        F.col("event_at").alias("_t"),
        F.lit(1).alias("_is_event"),
        F.col("feed_id").alias("_feed_id"),
        (F.col("op_norm") == F.lit("rate")).alias("_keep"),
        F.when(F.col("op_norm") == F.lit("rate"), F.col("rating")).alias("rating"),
    )
    return hist.unionByName(ev)


#: The events that have won so far, kept beside Silver: its rows hold whole seconds and no feed id.
WINNING_EVENTS = T.StructType(
    [
        T.StructField("user_id", T.LongType(), True),
        T.StructField("movie_id", T.LongType(), True),
        T.StructField("event_at", T.TimestampType(), True),
        T.StructField("feed_id", T.LongType(), True),
        T.StructField("op_norm", T.StringType(), True),
        T.StructField("rating", T.DoubleType(), True),
    ]
)


def _winners(history: DataFrame, events: DataFrame) -> DataFrame:
    return _candidates(history, events).groupBy(*KEYS).agg(
        F.max(F.struct("_t", "_is_event", "_feed_id", "_keep", "rating")).alias("w")
    )


def _rows(winners: DataFrame) -> DataFrame:
    epoch = F.unix_seconds("w._t")
    return winners.where(F.col("w._keep")).select(
        *KEYS, F.col("w.rating").alias("rating"), epoch.alias("epoch_s"), from_epoch(epoch).alias("rated_at")
    )


def resolve_changes(history: DataFrame, events: DataFrame) -> DataFrame:
    """Winner per (user, movie) among history rows and events, as clean rating rows.

    One aggregate (max over a struct of the ordering fields and the row), so
    a hot key is reduced before the shuffle. Winning deletes give no row.
    """
    return _rows(_winners(history, events))


def resolve_increment(spark: SparkSession, history: DataFrame, events: DataFrame, log_path: str) -> DataFrame:
    """Like :func:`resolve_changes`, for events that arrive in several increments.

    The log at ``log_path`` (made by :func:`create_event_log`) remembers every
    event that won, with its exact time and feed id, deletes included. Events
    of a later increment meet the remembered ones and win or lose exactly as
    if all had arrived together. Winners are only ever appended, so an
    increment writes in proportion to its own events; a key's older winners
    lose to its newer ones, and applying an increment again is harmless.
    """
    names = WINNING_EVENTS.fieldNames()
    past = read_event_log(spark, log_path).join(events.select(*KEYS).distinct(), KEYS, "left_semi")
    win = stored(_winners(history, events.select(*names).unionByName(past.select(*names))), "winners")
    won = win.where(F.col("w._is_event") == 1).select(*KEYS, F.col("w._t").alias("event_at"), F.col("w._feed_id").alias("feed_id"))
    fresh = events.select(*names).join(won, [*KEYS, "event_at", "feed_id"], "left_semi")
    fresh.write.mode("append").parquet(log_path, compression=COMPRESSION)
    return _rows(win)


def read_event_log(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(WINNING_EVENTS).parquet(path)


def create_event_log(spark: SparkSession, path: str) -> None:
    """An empty log of winning events."""
    write_table(spark.createDataFrame([], WINNING_EVENTS), path)


def upsert_ratings(history: DataFrame, feed: DataFrame) -> DataFrame:
    """Silver ratings after merging a raw feed: validated, deduplicated, latest change wins.

    Only keys that the feed touches are resolved; the rest of the history
    passes through untouched (an anti join), so the work on history rows is
    one semi and one anti join rather than a re-aggregation of every key.
    """
    events = valid_events(feed)
    touched = events.select(*KEYS).distinct()
    untouched = history.join(touched, KEYS, "left_anti")
    changed = resolve_changes(history.join(touched, KEYS, "left_semi"), events)
    return untouched.unionByName(changed.select(*history.columns))


def refresh_rating_partitions(
    spark: SparkSession, silver_path: str, feed: DataFrame, log_path: str | None = None
) -> list[float]:
    """Apply a raw feed to Silver ratings partitioned by rating, rewriting only changed partitions.

    With ``log_path`` (made by :func:`create_event_log`), winning events are
    remembered, so increments applied one after another give the same table as
    one merge of all their events.
    """
    # the feed's valid events are read several times below: keep them in files
    events = stored(valid_events(feed), "events")
    touched = events.select(*KEYS).distinct()
    old = touched_ratings(spark, silver_path, touched)
    new = stored(resolve_changes(old, events).drop("rated_at"), "merged-ratings") if log_path is None else resolve_increment(spark, old, events, log_path)
    return replace_touched(spark, silver_path, old, new)


def touched_ratings(spark: SparkSession, silver_path: str, keys: DataFrame) -> DataFrame:
    """Silver's rows for some (user_id, movie_id), in files of their own.

    The time follows from the seconds, so it is neither shuffled nor stored.
    """
    silver = read_table(spark, silver_path, schemas.SILVER_RATINGS).drop("rated_at")
    return stored(silver.join(keys, KEYS, "left_semi"), "touched-ratings").withColumn("rated_at", from_epoch("epoch_s"))


def changed_partitions(old: DataFrame, new: DataFrame) -> dict[float, str]:
    """Rating values that lose or gain a row when ``old`` becomes ``new``, with their text as a folder name."""
    sides = old.withColumn("_new", F.lit(False)).unionByName(new.withColumn("_new", F.lit(True)))
    moved = sides.groupBy(*old.columns).agg(F.min("_new").alias("a"), F.max("_new").alias("b")).where(F.col("a") == F.col("b"))
    # one row for each distinct rating
    return {r.rating: r.folder for r in moved.select("rating", F.col("rating").cast("string").alias("folder")).distinct().collect()}


def replace_touched(spark: SparkSession, silver_path: str, old: DataFrame, new: DataFrame) -> list[float]:
    """Replace the rows ``old`` by ``new`` in a rating-partitioned table.

    ``old`` holds all rows of its keys; both are read from files of their own. Changed partitions are those losing
    a row or receiving one; every other partition keeps its files. Returns the rewritten
    partition values. A partition left without rows is overwritten by an empty file. The table is
    read while Spark writes the new partitions beside it; they take their places when all are complete.
    """
    cols = [*KEYS, "epoch_s", "rating"]
    old, new = old.select(*cols), new.select(*cols)
    folders = changed_partitions(old, new)
    affected = sorted(folders)
    if not affected:
        return []
    in_affected = F.col("rating").isin(affected)
    silver = read_table(spark, silver_path, schemas.SILVER_RATINGS, in_affected)
    sizes = [rows.where(in_affected).select("rating", F.lit(n).alias("n")) for rows, n in ((silver, 1), (old, -1), (new, 1))]
    left = {r.rating for r in reduce(DataFrame.unionByName, sizes).groupBy("rating").agg(F.sum("n").alias("n")).where("n > 0").collect()}
    stay = silver.select(*cols).join(old.select(*KEYS), KEYS, "left_anti")
    if left:
        rows = stay.unionByName(new.where(in_affected)).withColumn("rated_at", from_epoch("epoch_s"))
        replace_partitions(rows.select(*schemas.SILVER_RATINGS_COLUMNS), silver_path, "rating", balance=False)
    for value in set(affected) - left:
        write_table(silver.drop("rating").limit(0), f"{silver_path}/rating={folders[value]}")
    return affected


def movie_totals(ratings: DataFrame) -> DataFrame:
    """Per movie: ``vote_count`` and ``rating_total``, the state kept between merges.

    Totals are decimals, so that adding and taking away ratings over many merges leaves no error.
    """
    total = F.sum(F.col("rating").cast("decimal(20,15)")).cast("decimal(38,15)")
    return ratings.groupBy("movie_id").agg(F.count(F.lit(1)).alias("vote_count"), total.alias("rating_total"))


def update_totals(previous: DataFrame, before: DataFrame, after: DataFrame) -> DataFrame:
    """New per-movie totals from the previous ones and the rows a merge removed and added.

    ``before`` and ``after`` are the rows of the touched keys before and after
    the merge; the untouched history is never rescanned. Movies left without
    ratings drop out.
    """
    minus = movie_totals(before).select("movie_id", (-F.col("vote_count")).alias("vote_count"), (-F.col("rating_total")).alias("rating_total"))
    plus = movie_totals(after)
    merged = previous.select("movie_id", "vote_count", "rating_total").unionByName(minus).unionByName(plus)
    summed = merged.groupBy("movie_id").agg(
        F.sum("vote_count").alias("vote_count"), F.sum("rating_total").alias("rating_total")
    )
    return summed.where(F.col("vote_count") > 0)


def totals_to_stats(totals: DataFrame) -> DataFrame:
    """(movie_id, vote_count, avg_rating) from kept totals."""
    return totals.select(
        "movie_id", "vote_count", (F.col("rating_total").cast("double") / F.col("vote_count")).alias("avg_rating")
    )


def quality_by_source(feed: DataFrame) -> DataFrame:
    """Per client source (null is its own group): rows, distinct events, invalid rows,
    redelivered rows, late rows (over an hour after the event) and clock-ahead rows."""
    checked = validate_feed(feed)
    lag_us = F.unix_micros("received_at") - F.unix_micros("event_at")
    per_event = checked.groupBy("source", "feed_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("reason").isNotNull()).alias("bad"),
        F.count_if(lag_us > F.lit(3_600_000_000)).alias("late"),
        F.count_if(F.col("event_at") > F.col("received_at")).alias("ahead"),
    )
    return per_event.groupBy("source").agg(
        F.sum("n").alias("rows"),
        F.count(F.lit(1)).alias("events"),
        F.sum("bad").cast("long").alias("invalid_rows"),
        (F.sum("n") - F.count(F.lit(1))).alias("redelivered_rows"),
        F.sum("late").cast("long").alias("late_rows"),
        F.sum("ahead").cast("long").alias("ahead_rows"),
    )


# --- jobs over a folder of raw tables -------------------------------------------------


def feed_validate_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validity and reason of every feed row; invalid rows written to a quarantine table."""
    feed = tables.rating_feed(spark, tables_dir)
    checked = validate_feed(feed)
    write_table(checked.where(F.col("reason").isNotNull()), workspace.fresh_dir(spark, "feed") + "/quarantine")
    return validation_report(feed)


def feed_dedup_deliveries_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per feed event id: its first delivery."""
    return first_deliveries(tables.rating_feed(spark, tables_dir))


def upsert_ratings_from_feed_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver ratings built from the history, then updated in place from the feed, read back."""
    root = workspace.fresh_dir(spark, "feed")
    feed = tables.rating_feed(spark, tables_dir)
    write_table(validate_feed(feed).where(F.col("reason").isNotNull()), root + "/quarantine")
    silver = root + "/silver_ratings"
    clean = clean_ratings(tables.ratings(spark, tables_dir)).select(*schemas.SILVER_RATINGS_COLUMNS)
    write_table(clean, silver, partition_by="rating", balance=False)
    refresh_rating_partitions(spark, silver, feed)
    return read_table(spark, silver, schemas.SILVER_RATINGS).select(*schemas.CLEAN_RATINGS_COLUMNS)


def incremental_movie_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-movie statistics kept current through the feed merge, persisted between runs."""
    workspace.ensure_checkpoint_dir(spark)
    root = workspace.fresh_dir(spark, "feed")
    write_table(clean_ratings(tables.ratings(spark, tables_dir)), root + "/history")
    history = spark.read.parquet(root + "/history")
    write_table(movie_totals(history), root + "/movie_totals_v0")
    previous = spark.read.parquet(root + "/movie_totals_v0")
    events = valid_events(tables.rating_feed(spark, tables_dir)).checkpoint()
    touched = events.select(*KEYS).distinct()
    before = history.join(touched, KEYS, "left_semi")
    after = resolve_changes(before, events)
    write_table(update_totals(previous, before, after), root + "/movie_totals_v1")
    return totals_to_stats(spark.read.parquet(root + "/movie_totals_v1"))


# --- expected-result SQL (DuckDB dialect) over views named like the raw tables -----------

FEED_VALIDATE_SQL = """
WITH n AS (SELECT *, lower(regexp_replace(op, '^\\s+|\\s+$', '', 'g')) AS op_norm FROM rating_feed),
r AS (
  SELECT *, CASE WHEN op_norm IS NULL OR op_norm NOT IN ('rate', 'delete') THEN 'unknown_op'
                 WHEN event_at IS NULL THEN 'null_event_at'
                 WHEN op_norm = 'rate' AND rating IS NULL THEN 'null_rating'
                 WHEN op_norm = 'rate' AND (isnan(rating) OR rating < 0.5 OR rating > 5.0) THEN 'out_of_range'
            END AS reason
  FROM n
)
SELECT feed_id, received_at, op_norm, reason IS NULL AS valid, reason FROM r
"""

FEED_DEDUP_DELIVERIES_SQL = """
SELECT feed_id, user_id, movie_id, rating, op, event_at, received_at, source FROM rating_feed
QUALIFY row_number() OVER (PARTITION BY feed_id ORDER BY received_at ASC NULLS LAST) = 1
"""

UPSERT_RATINGS_FROM_FEED_SQL = """
WITH history AS (
  SELECT user_id, movie_id, rating, epoch_s, make_timestamp(epoch_s * 1000000) AS rated_at
  FROM ratings
  WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL
    AND NOT isnan(rating) AND rating >= 0.5 AND rating <= 5.0
  QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY epoch_s DESC NULLS LAST, rating DESC) = 1
),
ev AS (
  SELECT *, lower(regexp_replace(op, '^\\s+|\\s+$', '', 'g')) AS op_norm FROM rating_feed
),
valid AS (
  SELECT * FROM ev
  WHERE op_norm IN ('rate', 'delete') AND event_at IS NOT NULL
    AND (op_norm = 'delete' OR (rating IS NOT NULL AND NOT isnan(rating) AND rating >= 0.5 AND rating <= 5.0))
  QUALIFY row_number() OVER (PARTITION BY feed_id ORDER BY received_at) = 1
),
cand AS (
  SELECT user_id, movie_id, rated_at AS t, 0 AS is_event, NULL::BIGINT AS fid, true AS keep,
         rating, epoch_s, rated_at FROM history
  UNION ALL
  SELECT user_id, movie_id, event_at, 1, feed_id, op_norm = 'rate',
         CASE WHEN op_norm = 'rate' THEN rating END,
         CAST(floor(epoch_us(event_at) / 1000000) AS BIGINT),
         make_timestamp(CAST(floor(epoch_us(event_at) / 1000000) AS BIGINT) * 1000000)
  FROM valid
)
SELECT user_id, movie_id, rating, epoch_s, rated_at FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, movie_id
                               ORDER BY t DESC NULLS LAST, is_event DESC, fid DESC NULLS LAST) AS rn
  FROM cand
) WHERE rn = 1 AND keep
"""

DYNAMIC_PARTITION_REFRESH_SQL = f"""
SELECT user_id, movie_id, epoch_s, rated_at, rating FROM ({UPSERT_RATINGS_FROM_FEED_SQL})
"""

INCREMENTAL_MOVIE_STATS_SQL = f"""
SELECT movie_id, count(*) AS vote_count, avg(rating) AS avg_rating
FROM ({UPSERT_RATINGS_FROM_FEED_SQL}) GROUP BY movie_id
"""


def feed_quality_by_source_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed data quality per client source."""
    return quality_by_source(tables.rating_feed(spark, tables_dir))


FEED_QUALITY_BY_SOURCE_SQL = """
WITH v AS (
  SELECT *, lower(regexp_replace(op, '^\\s+|\\s+$', '', 'g')) AS op_norm FROM rating_feed
), r AS (
  SELECT *, op_norm NOT IN ('rate', 'delete') OR op_norm IS NULL OR event_at IS NULL
            OR (op_norm = 'rate' AND (rating IS NULL OR isnan(rating) OR rating < 0.5 OR rating > 5.0)) AS bad
  FROM v
)
SELECT source, count(*) AS rows, count(DISTINCT feed_id) AS events,
       count(*) FILTER (WHERE bad) AS invalid_rows,
       count(*) - count(DISTINCT feed_id) AS redelivered_rows,
       count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(event_at) > 3600000000) AS late_rows,
       count(*) FILTER (WHERE event_at > received_at) AS ahead_rows
FROM r GROUP BY source
"""
