"""The log of rating changes: what every user said about a movie, and when.

An entry is a rating of the history or an event of the change feed. Of a user's
entries for a movie the latest counts; at one instant an event beats a history
row and a larger ``feed_id`` a smaller one. Silver ratings are the entries that
count now. Because the log also keeps those that lost, it can tell what was
valid at any time, and what would be if some entries had never come.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinelake import schemas, workspace
from cinelake.functions import from_epoch
from cinelake.operators import valid_rating_rows
from cinelake.plans.cleaning import clean_ratings
from cinelake.plans.feed import KEYS, valid_events
from cinelake.sources import tables
from cinelake.sources.parquet import COMPRESSION

#: ``rating`` is null where an event deletes; history rows have no ``feed_id``.
ENTRY = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("movie_id", T.LongType()),
        T.StructField("changed_at", T.TimestampType()),
        T.StructField("feed_id", T.LongType()),
        T.StructField("rating", T.DoubleType()),
        T.StructField("source", T.StringType()),
    ]
)


def history_entries(ratings: DataFrame) -> DataFrame:
    """Valid rows of a ratings history as log entries; an unknown time counts as earliest."""
    return valid_rating_rows(ratings).select(
        *KEYS, from_epoch("epoch_s").alias("changed_at"), F.lit(None).cast("long").alias("feed_id"), "rating", F.lit(None).cast("string").alias("source")
    )


def event_entries(events: DataFrame) -> DataFrame:
    """Valid feed events (see :func:`cinelake.plans.feed.valid_events`) as log entries."""
    rating = F.when(F.col("op_norm") == "rate", F.col("rating"))
    return events.select(*KEYS, F.col("event_at").alias("changed_at"), "feed_id", rating.alias("rating"), "source")


def _precedence() -> Column:
    # nulls are lowest: an unknown time comes first, and history rows before events
    return F.struct("changed_at", "feed_id", "rating", "source")


def latest_entries(entries: DataFrame) -> DataFrame:
    """The entry that counts for each user and movie, deletes included."""
    won = entries.groupBy(*KEYS).agg(F.max(_precedence()).alias("w"))
    return won.select(*KEYS, "w.changed_at", "w.feed_id", "w.rating", "w.source")


def latest_before_and_after(entries: DataFrame, before: Column, after: Column) -> DataFrame:
    """For each user and movie the entry that counts among those ``before`` a change of the log and those ``after`` it.

    Columns ``old`` and ``new`` are entries without their keys, null where there is none; see :func:`side`.
    """
    return entries.groupBy(*KEYS).agg(F.max(F.when(before, _precedence())).alias("old"), F.max(F.when(after, _precedence())).alias("new"))


def side(states: DataFrame, name: str) -> DataFrame:
    """The Silver ratings that the entries in column ``old`` or ``new`` stand for."""
    return silver_rows(states.where(F.col(name).isNotNull()).select(*KEYS, f"{name}.*"))


def silver_rows(latest: DataFrame) -> DataFrame:
    """Silver ratings from the entries that count: whole seconds, no row for a delete."""
    epoch = F.unix_seconds("changed_at")
    return latest.where(F.col("rating").isNotNull()).select(*KEYS, epoch.alias("epoch_s"), from_epoch(epoch).alias("rated_at"), "rating")


def validity_periods(entries: DataFrame) -> DataFrame:
    """Every rating given, with the time from which and until which it was valid.

    ``valid_from`` is null if unknown, ``valid_to`` if the rating still counts.
    A rating ends with the user's next change of any kind. Of several changes at one
    instant only one counts. Rows are dealt by user and movie once for both steps.
    """
    dealt = entries.repartition(*[F.col(k) for k in KEYS])
    one = dealt.groupBy(*KEYS, "changed_at").agg(F.max(F.struct("feed_id", "rating")).alias("w"))
    following = F.lead("changed_at").over(Window.partitionBy(*KEYS).orderBy(F.col("changed_at").asc_nulls_first()))
    return (
        one.withColumn("valid_to", following)
        .where(F.col("w.rating").isNotNull())
        .select(*KEYS, F.col("w.rating").alias("rating"), F.col("changed_at").alias("valid_from"), "valid_to")
    )


def ratings_at(history: DataFrame, instant: Column) -> DataFrame:
    """(user_id, movie_id, rating) as they stood at an instant, from :func:`validity_periods`."""
    begun = F.col("valid_from").isNull() | (F.col("valid_from") <= instant)
    lasting = F.col("valid_to").isNull() | (F.col("valid_to") > instant)
    return history.where(begun & lasting).select(*KEYS, "rating")


_STORED = "user_id long, movie_id long, changed_at long, feed_id long, rating double, source string"


def _write_dealt(entries: DataFrame, path: str) -> DataFrame:
    """Write log entries in buckets by user and movie, and read them back; joins on these keys need no shuffle then.

    Times are stored as whole microseconds, which take less space. Spark knows buckets only of
    tables in its catalog, so the files have a name there until their reader is made.
    """
    spark, name = entries.sparkSession, f"rating_log_{uuid.uuid4().hex}"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = entries.withColumn("changed_at", F.unix_micros("changed_at"))
    rows.write.bucketBy(buckets, *KEYS).saveAsTable(name, format="parquet", path=path, compression=COMPRESSION)
    dealt = _with_times(spark.table(name))
    spark.sql(f"DROP TABLE {name}")
    return dealt


def _with_times(stored: DataFrame) -> DataFrame:
    return stored.withColumn("changed_at", F.timestamp_micros("changed_at")).select(*ENTRY.names)


def add_entries(log: DataFrame, added: DataFrame) -> DataFrame:
    """What :func:`latest_entries` gives for both, if ``log`` holds one entry for each user and movie."""
    new = latest_entries(added)
    keyed = F.col("user_id").isNotNull() & F.col("movie_id").isNotNull()
    old, late = (d.where(keyed).select(*KEYS, _precedence().alias(name)) for d, name in ((log, "a"), (new, "b")))
    won = old.join(late, KEYS, "full").select(*KEYS, F.greatest("a", "b").alias("w")).select(*KEYS, "w.*")
    # a join doesn't match null keys
    return won.select(*ENTRY.names).unionByName(latest_entries(log.where(~keyed).unionByName(new.where(~keyed))).select(*ENTRY.names))


def compact_monthly(spark: SparkSession, log: DataFrame, feed: DataFrame, root: str) -> DataFrame:
    """Add a feed to a log month by month of arrival, keeping only what counts after each month.

    An event arrives with its first valid delivery. Winning deletes stay, as they still have to beat
    older events that arrive later. Each month reads the compacted log and its own events,
    and writes the next log under ``root``. Returns a row for each month with
    events: ``month``, entries ``added``, ``entries_before`` and ``entries_after``
    compacting, and ``deletes_after``.
    """
    arrivals = f"{root}/arrivals"
    events = valid_events(feed).withColumn("month", F.trunc("received_at", "month"))
    events.select(*KEYS, "event_at", "feed_id", "op_norm", "rating", "source", "month").write.partitionBy("month").parquet(arrivals, compression=COMPRESSION)
    arrived = spark.read.schema("user_id long, movie_id long, event_at timestamp, feed_id long, op_norm string, rating double, source string, month date").parquet(arrivals)
    after = _write_dealt(log.select(*ENTRY.names), f"{root}/log-0")
    counts = []
    for turn, row in enumerate(arrived.select("month").distinct().orderBy("month").collect(), 1):
        before, added = after, event_entries(arrived.where(F.col("month") == row.month))
        after = _write_dealt(add_entries(before, added), f"{root}/log-{turn}")
        n, old = added.count(), before.count()
        counts.append((row.month, n, old + n, *after.agg(F.count("*"), F.count_if(F.col("rating").isNull())).first()))
    return spark.createDataFrame(counts, "month date, added long, entries_before long, entries_after long, deletes_after long")


def latest_log(spark: SparkSession, root: str, months: int) -> DataFrame:
    """The log that :func:`compact_monthly` left after so many months."""
    return _with_times(spark.read.schema(_STORED).parquet(f"{root}/log-{months}"))


# --- jobs over a folder of raw tables -------------------------------------------------


def rating_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every rating of the history and the feed with the time it was valid."""
    entries = history_entries(tables.ratings(spark, tables_dir)).unionByName(event_entries(valid_events(tables.rating_feed(spark, tables_dir))))
    return validity_periods(entries)


def compact_rating_log_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sizes of the rating log before and after compacting it each month."""
    log = history_entries(clean_ratings(tables.ratings(spark, tables_dir)))
    return compact_monthly(spark, log, tables.rating_feed(spark, tables_dir), workspace.fresh_dir(spark, "rating-log"))


# --- expected-result SQL (DuckDB dialect) over views named like the raw tables -----------

CHANGES_SQL = """
ev AS (
  SELECT *, lower(regexp_replace(op, '^\\s+|\\s+$', '', 'g')) AS op_norm FROM rating_feed
),
valid AS (
  SELECT * FROM ev
  WHERE op_norm IN ('rate', 'delete') AND event_at IS NOT NULL
    AND (op_norm = 'delete' OR (rating IS NOT NULL AND NOT isnan(rating) AND rating >= 0.5 AND rating <= 5.0))
  QUALIFY row_number() OVER (PARTITION BY feed_id ORDER BY received_at) = 1
),
changes AS (
  SELECT user_id, movie_id, make_timestamp(epoch_s * 1000000) AS t, NULL::BIGINT AS feed_id, rating, NULL AS source
  FROM ratings
  WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL
    AND NOT isnan(rating) AND rating >= 0.5 AND rating <= 5.0
  UNION ALL
  SELECT user_id, movie_id, event_at, feed_id, CASE WHEN op_norm = 'rate' THEN rating END, source FROM valid
)
"""

RATING_HISTORY_SQL = f"""
WITH {CHANGES_SQL},
one AS (
  SELECT * FROM changes
  QUALIFY row_number() OVER (PARTITION BY user_id, movie_id, t ORDER BY feed_id DESC NULLS LAST, rating DESC NULLS LAST) = 1
),
ended AS (
  SELECT *, lead(t) OVER (PARTITION BY user_id, movie_id ORDER BY t ASC NULLS FIRST) AS valid_to FROM one
)
SELECT user_id, movie_id, rating, t AS valid_from, valid_to FROM ended WHERE rating IS NOT NULL
"""

COMPACT_RATING_LOG_SQL = f"""
WITH {CHANGES_SQL},
base AS (
  SELECT DISTINCT user_id, movie_id FROM changes WHERE feed_id IS NULL
),
arrived AS (SELECT *, CAST(date_trunc('month', received_at) AS DATE) AS month FROM valid),
months AS (SELECT month, count(*) AS added FROM arrived GROUP BY month),
state AS (
  SELECT m.month, c.user_id, c.movie_id,
         arg_max(c.rating IS NULL, (coalesce(epoch_us(c.t), -9223372036854775807), coalesce(c.feed_id, -1))) AS gone
  FROM months m JOIN (
    SELECT c.*, a.month AS came FROM changes c LEFT JOIN arrived a USING (feed_id)
  ) c ON c.feed_id IS NULL OR c.came <= m.month
  GROUP BY ALL
),
sizes AS (
  SELECT month, count(*) AS entries_after, count(*) FILTER (WHERE gone) AS deletes_after FROM state GROUP BY month
)
SELECT month, added,
       coalesce(lag(entries_after) OVER (ORDER BY month), (SELECT count(*) FROM base)) + added AS entries_before,
       entries_after, deletes_after
FROM months JOIN sizes USING (month)
"""
