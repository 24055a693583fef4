"""Feed events that wait for the catalog to list their movie.

Users can rate a movie before the catalog delta that lists it has arrived. Two
independent streams write append-only logs under one work folder: events of
movies that the catalog lacks, and the listings that delta files bring.
:func:`held_events` joins the logs, so the result doesn't depend on which
stream runs ahead or on how rows fall into batches. Nothing waits in
memory: held events and each stream's progress are files, and a restart goes
on where the last run stopped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from cinelake.operators import Prefer, dedup, required
from cinelake.plans.catalog import parse_catalog_lines
from cinelake.plans.feed import validate_feed
from cinelake.streaming.feed import append_stream, quarantine_stream

DELTA_FILE = r"^catalog_delta_([0-9]{8})_s[0-9]{2}\.csv$"
WAITING = T.StructType(
    [T.StructField("feed_id", T.LongType()), T.StructField("movie_id", T.LongType()), T.StructField("received_at", T.TimestampType())]
)
LISTINGS = T.StructType(
    [
        T.StructField("movie_id", T.LongType()),
        T.StructField("listed_at", T.TimestampType()),
        T.StructField("file_name", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("title", T.StringType()),
    ]
)


def takes_effect(file_name: str = "file_name") -> Column:
    """Midnight UTC of the date in a delta file's name; null for files named otherwise."""
    date = F.try_to_timestamp(F.regexp_extract(file_name, DELTA_FILE, 1), F.lit("yyyyMMdd")).cast("date")
    return F.timestamp_seconds(F.unix_date(date).cast("long") * 86400)


def hold_unlisted(feed: DataFrame, movies: DataFrame, work_dir: str, trigger: dict | None = None) -> list[StreamingQuery]:
    """Log valid events of the stream ``feed`` whose movie isn't in ``movies``; quarantine invalid ones."""
    checked = validate_feed(feed)
    waiting = checked.where(F.col("reason").isNull()).join(movies.select("movie_id"), "movie_id", "left_anti")
    return [
        quarantine_stream(checked, f"{work_dir}/quarantine_feed", f"{work_dir}/checkpoints/quarantine_feed", trigger),
        append_stream(waiting.select(*WAITING.names), f"{work_dir}/waiting", f"{work_dir}/checkpoints/waiting", trigger),
    ]


def log_listings(lines: DataFrame, movies: DataFrame, work_dir: str, trigger: dict | None = None) -> list[StreamingQuery]:
    """Log what the stream ``lines`` of raw delta lines lists anew, compared with ``movies``; quarantine unusable lines."""
    rows, malformed = parse_catalog_lines(lines)
    dated = rows.withColumn("listed_at", takes_effect())
    reason = F.when(~required(["movie_id"], ["title"]), F.lit("invalid")).when(F.col("listed_at").isNull(), F.lit("undated_file"))
    checked = dated.withColumn("reason", reason)
    bad = malformed.select("file_name", "line_no", "reason").unionByName(checked.select("file_name", "line_no", "reason"))
    new = checked.where(F.col("reason").isNull()).join(movies.select("movie_id"), "movie_id", "left_anti")
    return [
        quarantine_stream(bad, f"{work_dir}/quarantine_catalog", f"{work_dir}/checkpoints/quarantine_catalog", trigger),
        append_stream(new.select(*LISTINGS.names), f"{work_dir}/listings", f"{work_dir}/checkpoints/listings", trigger),
    ]


def held_events(spark: SparkSession, work_dir: str) -> DataFrame:
    """Events that came before their movie was listed: (feed_id, movie_id, received_at, released_at, title).

    Each event counts from its earliest delivery, and a movie is listed from its earliest
    dated file on, with the title of that date's last line. ``released_at`` and ``title`` are null
    while no file has listed the movie.
    """
    events = dedup(spark.read.schema(WAITING).parquet(f"{work_dir}/waiting"), ["feed_id"], [Prefer("received_at", largest=False)])
    rank = F.struct((-F.unix_seconds("listed_at")).alias("age"), "file_name", "line_no", "listed_at", "title")
    listings = spark.read.schema(LISTINGS).parquet(f"{work_dir}/listings").groupBy("movie_id").agg(F.max(rank).alias("first"))
    both = events.join(listings, "movie_id", "left").where(F.col("first").isNull() | (F.col("received_at") < F.col("first.listed_at")))
    return both.select("feed_id", "movie_id", "received_at", F.col("first.listed_at").alias("released_at"), "first.title")
