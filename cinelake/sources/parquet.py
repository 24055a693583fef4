"""Parquet tables: whole-table replacement, partitioned writes and typed reads."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import types as T

from cinelake import workspace

#: Ratings tables take about a third less space with it than with Spark's default.
COMPRESSION = "zstd"


def write_table(
    df: DataFrame,
    path: str,
    partition_by: str | Sequence[str] | None = None,
    balance: bool = True,
) -> None:
    """Replace the table at ``path`` with ``df``.

    The overwrite is static whatever the session's default: partitions absent
    from ``df`` are removed, so a rerun never leaves stale partitions behind.
    A partitioned write is rebalanced on the partition columns: adaptive
    execution splits a heavy partition value over several tasks (and files)
    instead of sending it to one writer, and merges the light ones.
    """
    parts = [partition_by] if isinstance(partition_by, str) else list(partition_by or [])
    out = df
    if parts and balance:
        out = df.hint("rebalance", *parts)
    writer = out.write.mode("overwrite").option("partitionOverwriteMode", "static").option("compression", COMPRESSION)
    if parts:
        writer = writer.partitionBy(*parts)
    writer.parquet(path)


def stored(rows: DataFrame, purpose: str) -> DataFrame:
    """``rows`` written to a new folder and read back, so that several uses compute them once."""
    path = workspace.fresh_dir(rows.sparkSession, purpose)
    rows.write.parquet(path, compression=COMPRESSION)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def replace_partitions(df: DataFrame, path: str, partition_by: str | Sequence[str], balance: bool = True) -> None:
    """Rewrite only the partitions present in ``df``; other partitions keep their files.

    Without ``balance`` rows are written by the task that has them, which suits
    rows read from a table partitioned in the same way.
    """
    parts = [partition_by] if isinstance(partition_by, str) else list(partition_by)
    out = df.hint("rebalance", *parts) if balance else df
    (
        out.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*parts)
        .parquet(path, compression=COMPRESSION)
    )


def read_table(
    spark: SparkSession,
    path: str,
    schema: T.StructType | None = None,
    where: Column | None = None,
) -> DataFrame:
    """Read a Parquet table; partition columns come back typed from ``schema``.

    With a declared schema an empty partitioned table reads as zero rows
    instead of failing schema inference. A ``where`` on partition columns is
    planned as ``PartitionFilters``: non-matching directories are never listed
    for reading.
    """
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(path)
    return df.where(where) if where is not None else df


def publish_single_file(df: DataFrame, path: str) -> None:
    """Replace ``path`` with ``df`` written as exactly one Parquet data file.

    Only for small results (Gold tables): all rows pass through one writer
    task. A global sort in ``df`` is kept, since the single partition is
    produced without another shuffle.
    """
    df.coalesce(1).write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(path)
