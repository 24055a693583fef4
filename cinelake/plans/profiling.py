"""Table diagnostics as Spark jobs: partition profiles, pruning reports and scoped caching.

File counts and sizes come from the ``_metadata`` columns of the Parquet
source, grouped on the executors, rather than from listing files on the
driver or from ``inputFiles()`` (which ignores partition filters).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinelake import schemas, workspace
from cinelake.operators.caching import shared
from cinelake.plans import medallion
from cinelake.plans.cleaning import clean_ratings
from cinelake.sources import tables


def partition_profile(
    spark: SparkSession, path: str, by: str = "rating", schema: T.StructType = schemas.SILVER_RATINGS
) -> DataFrame:
    """Per partition value: rows, data files holding rows, and their bytes on storage.

    Only the partition column and file metadata are read; data pages are not.
    """
    meta = spark.read.schema(schema).parquet(path).select(
        by, F.col("_metadata.file_path").alias("file_path"), F.col("_metadata.file_size").alias("file_size")
    )
    per_file = meta.groupBy(by, "file_path", "file_size").agg(F.count(F.lit(1)).alias("rows"))
    return per_file.groupBy(by).agg(
        F.sum("rows").alias("rows"),
        F.count(F.lit(1)).alias("files"),
        F.sum("file_size").alias("bytes"),
    )


def pruning_report(
    spark: SparkSession,
    path: str,
    predicate: Column,
    by: str = "rating",
    schema: T.StructType = schemas.SILVER_RATINGS,
) -> DataFrame:
    """What a partition predicate selects against the whole table, in one row.

    Rows, partitions, data files and bytes, overall and selected, plus the
    share of bytes a pruned scan skips. The predicate must refer only to
    partition columns.
    """
    prof = partition_profile(spark, path, by, schema).withColumn("_hit", F.coalesce(predicate, F.lit(False)))

    def picked(c: str) -> Column:
        return F.coalesce(F.sum(F.when(F.col("_hit"), F.col(c))), F.lit(0)).cast("long")

    out = prof.agg(
        F.sum("rows").cast("long").alias("total_rows"),
        picked("rows").alias("selected_rows"),
        F.count(F.lit(1)).alias("total_partitions"),
        F.count_if(F.col("_hit")).cast("long").alias("selected_partitions"),
        F.sum("files").cast("long").alias("total_files"),
        picked("files").alias("selected_files"),
        F.sum("bytes").cast("long").alias("total_bytes"),
        picked("bytes").alias("selected_bytes"),
    )
    return out.withColumn(
        "skipped_bytes_share", (F.lit(1.0) - F.col("selected_bytes") / F.col("total_bytes")).cast("double")
    )


def cached_counts(spark: SparkSession, ratings: DataFrame, threshold: float = 4.0) -> DataFrame:
    """Total rows, distinct movies and rows at or above ``threshold``, from one cached scan.

    The three counts are computed while the table is cached and materialised
    as a one-row result before the cache is released.
    """
    with shared(ratings.select("movie_id", "rating")) as cached:
        total = cached.count()
        movies = cached.select("movie_id").distinct().count()
        high = cached.where(F.col("rating") >= F.lit(threshold)).count()
    return spark.createDataFrame(
        [(total, movies, high)], "total_rows bigint, rated_movies bigint, high_rows bigint"
    )


# --- jobs over a folder of raw tables -------------------------------------------------


def _silver(spark: SparkSession, tables_dir: str) -> str:
    root = workspace.fresh_dir(spark, "medallion")
    medallion.bronze_to_silver_ratings(tables.ratings(spark, tables_dir), root, quarantine=False)
    return medallion.table_path(root, medallion.SILVER_RATINGS)


def partition_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, files and bytes per rating partition of freshly written Silver ratings."""
    return partition_profile(spark, _silver(spark, tables_dir)).select("rating", "rows", "files", "bytes")


def pruning_report_job(spark: SparkSession, tables_dir: str, threshold: float = 4.0) -> DataFrame:
    """What ``rating >= threshold`` selects from Silver ratings."""
    return pruning_report(spark, _silver(spark, tables_dir), F.col("rating") >= F.lit(threshold))


def cached_reuse_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three counts over Silver ratings read back, answered from one cached copy."""
    path = _silver(spark, tables_dir)
    return cached_counts(spark, spark.read.schema(schemas.SILVER_RATINGS).parquet(path))


def rating_histogram(ratings: DataFrame) -> DataFrame:
    """Per distinct rating value: rows and share of all ratings."""
    counts = ratings.groupBy("rating").agg(F.count(F.lit(1)).alias("rows"))
    total = ratings.agg(F.count(F.lit(1))).scalar()
    return counts.select("rating", "rows", (F.col("rows") / total).alias("share"))


def rating_histogram_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distribution of clean ratings over star values."""
    return rating_histogram(clean_ratings(tables.ratings(spark, tables_dir)))
