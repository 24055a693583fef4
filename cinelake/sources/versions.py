"""Tables that readers always see whole.

Every run writes its files into folders of its own and never touches those of
others. A last, small file then names the folders that make up the new version::

    root/<table>/[<column>=<value>/]run=<id>/   data files
    root/versions/                              one file for each published version

Readers take the newest version, so they see all tables as one run left them,
also while the next run is writing or after it stopped half way. Partitions that
didn't change keep their files, and one that lost all its rows is no longer
named. Files of older versions stay for readers that still use them.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinelake.sources.parquet import COMPRESSION

VERSIONS = "versions"
ENTRIES = T.StructType(
    [
        T.StructField("version", T.LongType()),
        T.StructField("published_by", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("part", T.StringType()),
        T.StructField("run", T.StringType()),
    ]
)


@dataclass
class Version:
    """The folders that make up each table: (partition value as text, run) pairs."""

    number: int = 0
    parts: dict[str, set[tuple[str | None, str]]] = field(default_factory=dict)


def new_run() -> str:
    """A name for one run's folders."""
    return uuid.uuid4().hex


def current(spark: SparkSession, root: str) -> Version:
    """The newest version under ``root``; an empty one if nothing was published yet."""
    try:
        entries = spark.read.schema(ENTRIES).parquet(f"{root}/{VERSIONS}")
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return Version()
    newest = entries.agg(F.max(F.struct("version", "published_by")).alias("v"))
    # one row for each partition of each table
    rows = entries.join(F.broadcast(newest), F.struct("version", "published_by") == F.col("v")).collect()
    out = Version(rows[0].version if rows else 0)
    for row in rows:
        out.parts.setdefault(row.table_name, set()).add((row.part, row.run))
    return out


def publish(spark: SparkSession, root: str, based_on: Version, run: str) -> None:
    """Make the folders named in ``based_on`` the next version, by adding a single file."""
    rows = [(based_on.number + 1, run, table, part, by) for table, parts in based_on.parts.items() for part, by in parts]
    spark.createDataFrame(rows, ENTRIES).coalesce(1).write.mode("append").parquet(f"{root}/{VERSIONS}")


def write_parts(df: DataFrame, root: str, table: str, run: str, column: str | None = None) -> set[tuple[str | None, str]]:
    """Write ``df`` into the run's own folders of a table, which readers don't see yet.

    Each task writes its own rows, so ``column`` should have few values.
    Returns the folders, one for each value that has rows. A table without such
    a column gets one folder, also if it is empty.
    """
    path = f"{root}/{table}"
    if column is None:
        df.write.parquet(f"{path}/run={run}", compression=COMPRESSION)
        return {(None, run)}
    df.withColumn("run", F.lit(run)).write.mode("append").partitionBy(column, "run").parquet(path, compression=COMPRESSION)
    schema = T.StructType([*df.schema.fields, T.StructField("run", T.StringType())])
    written = df.sparkSession.read.schema(schema).parquet(path).where(F.col("run") == run)
    return {(row.part, run) for row in written.select(F.col(column).cast("string").alias("part")).distinct().collect()}


def read_parts(
    spark: SparkSession, root: str, table: str, version: Version, schema: T.StructType, column: str | None = None
) -> DataFrame:
    """The rows of a table in one version; only its folders are opened."""
    parts = version.parts.get(table, set())
    if not parts:
        return spark.createDataFrame([], schema)
    stored = spark.read.schema(T.StructType([*schema.fields, T.StructField("run", T.StringType())])).parquet(f"{root}/{table}")
    runs: dict[str, list[str | None]] = {}
    for part, run in parts:
        runs.setdefault(run, []).append(part)

    def live(run: str, values: list[str | None]) -> Column:
        own = F.col("run") == run
        if column is None:
            return own
        text = F.col(column).cast("string")
        known = text.isin([v for v in values if v is not None])
        return own & (F.coalesce(known, F.lit(False)) | text.isNull() if None in values else known)

    return stored.where(reduce(Column.__or__, [live(run, values) for run, values in runs.items()])).select(*schema.names)
