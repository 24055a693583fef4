"""Reading the raw tables of a ratings service from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinelake import schemas

RAW_SCHEMAS = {
    "movies": schemas.MOVIES,
    "ratings": schemas.RATINGS,
    "rating_feed": schemas.RATING_FEED,
    "catalog_csv": schemas.CATALOG_LINES,
}


def raw_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``{tables_dir}/{name}.parquet`` under its declared schema (no inference)."""
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return raw_table(spark, tables_dir, "movies")


def ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return raw_table(spark, tables_dir, "ratings")


def rating_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return raw_table(spark, tables_dir, "rating_feed")


def catalog_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return raw_table(spark, tables_dir, "catalog_csv")
