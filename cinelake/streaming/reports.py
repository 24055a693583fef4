"""Windowed and running reports over the change feed.

Running per-movie counts and the arrival-lateness report are native streaming
aggregations whose updated rows go to a change log (one folder per
micro-batch, rewritten whole if a batch is replayed, so the sink is
idempotent); :func:`latest_rows` reads the current value of every key.

Event-time reports with an acceptance rule tied to each event's own arrival
time (hourly counts, trending movies, sessions) are computed from the event log
of :func:`cinelake.streaming.feed.land_feed_events`. Each event carries the
rule's inputs, so the result never depends on batch boundaries, arrival order
or a watermark guess.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cinelake.functions import rating_units, rounded_mean
from cinelake.operators import top_n_per_group
from cinelake.plans import feed as feed_plan

HOUR = 3_600
LATE_AFTER_S = HOUR
ACCEPT_DAYS = 8


def _seconds(ts: str) -> Column:
    return F.unix_seconds(ts)


def changelog_sink(path: str):
    """A ``foreachBatch`` function writing each batch's updated rows to ``path/_batch=N``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/_batch={batch_id}")

    return write


def latest_rows(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """Current value of every key in a change log: the row of its latest batch."""
    log = spark.read.parquet(path)
    cols = [c for c in log.columns if c not in keys and c != "_batch"]
    last = log.groupBy(*keys).agg(F.max(F.struct("_batch", *cols)).alias("w"))
    return last.select(*keys, *[F.col(f"w.{c}").alias(c) for c in cols])


def running_movie_stats(feed_stream: DataFrame) -> DataFrame:
    """Streaming per-movie counts of rate and delete events and mean new rating.

    Valid events only, one per ``feed_id`` (cross-batch state); all
    deliveries of an event share op and rating, so which one is kept does not
    matter here.
    """
    events = feed_plan.validate_feed(feed_stream).where(F.col("reason").isNull()).dropDuplicates(["feed_id"])
    is_rate = F.col("op_norm") == F.lit("rate")
    return events.groupBy("movie_id").agg(
        F.count(F.when(is_rate, F.lit(1))).alias("rate_events"),
        F.count(F.when(~is_rate, F.lit(1))).alias("delete_events"),
        F.avg(F.when(is_rate, F.col("rating"))).alias("avg_new_rating"),
    )


def late_arrivals(feed_stream: DataFrame) -> DataFrame:
    """Streaming per-hour-of-arrival counts: rows, late rows, clock-ahead rows, largest lag.

    Every row counts, repeats, invalid rows and files that arrive days late
    included. There is no watermark, which would drop such rows: the state is
    one row of four numbers an hour.
    """
    lag_us = F.unix_micros("received_at") - F.unix_micros("event_at")
    rows = feed_stream.select(
        F.window("received_at", "1 hour").alias("w"),
        "event_at",
        "received_at",
        lag_us.alias("lag_us"),
    )
    agg = rows.groupBy("w").agg(
        F.count(F.lit(1)).alias("received"),
        F.count(F.when(F.col("lag_us") > F.lit(LATE_AFTER_S * 1_000_000), F.lit(1))).alias("late"),
        F.count(F.when(F.col("event_at") > F.col("received_at"), F.lit(1))).alias("ahead"),
        F.max("lag_us").alias("max_lag_us"),
    )
    return agg.select(
        F.col("w.start").alias("hour_start"),
        "received",
        "late",
        "ahead",
        F.floor(F.col("max_lag_us") / F.lit(1_000_000)).cast("long").alias("max_lag_s"),
    )


def start_changelog(df: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Run a streaming aggregation in update mode into a change log."""
    return (
        df.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"availableNow": True}))
        .foreachBatch(changelog_sink(path))
        .start()
    )


def _accepted(rate_events: DataFrame, window_end: Column) -> Column:
    return F.col("received_at") <= window_end + F.expr(f"INTERVAL {ACCEPT_DAYS} DAYS")


def rate_events(events: DataFrame) -> DataFrame:
    """Valid ``rate`` events (first deliveries) with their hour of event time."""
    hour = F.floor(_seconds("event_at") / F.lit(HOUR)) * F.lit(HOUR)
    return events.where(F.col("op_norm") == F.lit("rate")).withColumn("_hour", hour)


def hourly_rating_counts(events: DataFrame) -> DataFrame:
    """Per UTC hour of event time: accepted rate events, distinct raters and rounded mean.

    An event counts when it arrived at most eight days after its hour ended.
    Distinct raters come from a (hour, user) aggregate first, so no hour's
    users are ever gathered into one set.
    """
    rated = rate_events(events)
    start = F.timestamp_seconds(F.col("_hour"))
    end = F.timestamp_seconds(F.col("_hour") + F.lit(HOUR))
    kept = rated.where(_accepted(rated, end)).select(
        start.alias("window_start"), end.alias("window_end"), "user_id", rating_units("rating").alias("u")
    )
    per_user = kept.groupBy("window_start", "window_end", "user_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("u").alias("units")
    )
    per_hour = per_user.groupBy("window_start", "window_end").agg(
        F.sum("n").alias("events"), F.count(F.lit(1)).alias("raters"), F.sum("units").alias("units")
    )
    return per_hour.select(
        "window_start", "window_end", "events", "raters", rounded_mean("units", "events").alias("avg_rating")
    )


def trending_movies(events: DataFrame, window_hours: int = 24, top: int = 10) -> DataFrame:
    """Top movies by accepted rate events in ``window_hours`` windows starting every hour.

    An event falls in the windows containing it and counts in each one it
    reached at most eight days after that window ended. Counts are combined
    per (window, movie) before ranking, and the per-window limit is planned
    as a ``WindowGroupLimit``.
    """
    rated = rate_events(events)
    starts = F.explode(F.sequence(F.lit(0), F.lit(window_hours - 1))).alias("_k")
    spread = rated.select("movie_id", "received_at", "_hour", starts).withColumn(
        "_start", F.col("_hour") - F.col("_k") * F.lit(HOUR)
    )
    start = F.timestamp_seconds(F.col("_start"))
    end = F.timestamp_seconds(F.col("_start") + F.lit(window_hours * HOUR))
    kept = spread.where(_accepted(spread, end)).select(
        start.alias("window_start"), end.alias("window_end"), "movie_id"
    )
    counts = kept.groupBy("window_start", "window_end", "movie_id").agg(F.count(F.lit(1)).alias("events"))
    order = [F.col("events").desc(), F.col("movie_id").asc()]
    ranked = top_n_per_group(counts, ["window_start", "window_end"], order, top, "trend_rank")
    return ranked.select("window_start", "window_end", "trend_rank", "movie_id", "events")


def user_sessions(events: DataFrame, gap_minutes: int = 30, bucket_hours: int = 24) -> DataFrame:
    """Sessions of each user's events, split by ``gap_minutes`` of inactivity.

    An event joins the open session when it comes less than the gap after the
    previous one; a session ends at its last event plus the gap. Result: user,
    session start, session end, events and rate events.

    Two steps keep a very active user from landing whole in one task: sessions
    are first cut within each (user, ``bucket_hours`` slice of event time), in
    parallel; then the per-slice sessions of a user, far fewer than events,
    are chained where one starts less than the gap after the previous one's
    last event.
    """
    gap_us = gap_minutes * 60 * 1_000_000
    is_rate = F.col("op_norm") == F.lit("rate")
    t = F.unix_micros("event_at")
    sliced = events.select(
        "user_id", "feed_id", "event_at", is_rate.alias("_rate"),
        F.floor(F.unix_seconds("event_at") / F.lit(bucket_hours * HOUR)).alias("_b"),
    )
    in_slice = Window.partitionBy("user_id", "_b").orderBy("event_at", "feed_id")
    cut = sliced.withColumn(
        "_new", F.coalesce((t - F.lag(t).over(in_slice) >= F.lit(gap_us)).cast("int"), F.lit(1))
    ).withColumn("_s", F.sum("_new").over(in_slice.rowsBetween(Window.unboundedPreceding, 0)))
    local = cut.groupBy("user_id", "_b", "_s").agg(
        F.min("event_at").alias("_start"),
        F.max("event_at").alias("_last"),
        F.count(F.lit(1)).alias("events"),
        F.count_if("_rate").alias("rate_events"),
    )
    per_user = Window.partitionBy("user_id").orderBy("_start")
    reach = F.max(F.unix_micros("_last")).over(per_user.rowsBetween(Window.unboundedPreceding, -1)) + F.lit(gap_us)
    chained = local.withColumn(
        "_new", F.when(reach.isNull() | (F.unix_micros("_start") >= reach), 1).otherwise(0)
    ).withColumn("_session", F.sum("_new").over(per_user.rowsBetween(Window.unboundedPreceding, 0)))
    merged = chained.groupBy("user_id", "_session").agg(
        F.min("_start").alias("session_start"),
        F.max("_last").alias("_last"),
        F.sum("events").alias("events"),
        F.sum("rate_events").alias("rate_events"),
    )
    return merged.select(
        "user_id",
        "session_start",
        (F.col("_last") + F.expr(f"INTERVAL {gap_minutes} MINUTES")).alias("session_end"),
        "events",
        F.col("rate_events").cast("long").alias("rate_events"),
    )
