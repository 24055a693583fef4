"""Comma-separated files with a header, read and written under declared schemas.

Reading binds fields by position to the declared schema (the header names are
skipped, not matched), turns unparsable numbers into nulls instead of failing
(``PERMISSIVE``), and escapes a quote by doubling it, as the catalog exports do.
Files stay splittable: records spanning several lines need ``multi_line=True``,
which reads each file in one task; written files are therefore kept short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cinelake import schemas

RECORDS_PER_FILE = 1_000_000


def read_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    sep: str = ",",
    header: bool = True,
    escape: str = '"',
    multi_line: bool = False,
) -> DataFrame:
    """Read CSV under ``schema``; empty fields (quoted or not) read as null."""
    reader = spark.read.option("lineSep", "\n") if multi_line else spark.read
    return (
        reader.schema(schema)
        .option("header", header)
        .option("sep", sep)
        .option("quote", '"')
        .option("escape", escape)
        .option("mode", "PERMISSIVE")
        .option("enforceSchema", True)
        .option("multiLine", multi_line)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def write_csv(df: DataFrame, path: str, header_names: list[str] | None = None, sep: str = ",") -> None:
    """Write CSV with a header, nulls as empty fields and doubled quotes, nothing trimmed.

    A field is quoted when it holds the separator, a quote or a line break, or
    has leading or trailing spaces. Doubles are written in a form that reads
    back to the same value (NaN and infinities included).
    """
    out = df.toDF(*header_names) if header_names else df
    (
        out.write.mode("overwrite")
        .option("header", True)
        .option("sep", sep)
        .option("quote", '"')
        .option("escape", '"')
        .option("nullValue", "")
        .option("maxRecordsPerFile", RECORDS_PER_FILE)
        .option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def read_movies_csv(spark: SparkSession, path: str, **options) -> DataFrame:
    """Movie catalog CSV (movieId, title, genres) as (movie_id, title, genres)."""
    return read_csv(spark, path, schemas.MOVIES, **options)


def read_ratings_csv(spark: SparkSession, path: str, **options) -> DataFrame:
    """Ratings CSV (userId, movieId, rating, timestamp) as (user_id, movie_id, rating, epoch_s)."""
    return read_csv(spark, path, schemas.RATINGS, **options)


def write_movies_csv(movies: DataFrame, path: str) -> None:
    write_csv(movies.select("movie_id", "title", "genres"), path, schemas.MOVIES_CSV_HEADER)


def write_ratings_csv(ratings: DataFrame, path: str) -> None:
    write_csv(ratings.select("user_id", "movie_id", "rating", "epoch_s"), path, schemas.RATINGS_CSV_HEADER)
