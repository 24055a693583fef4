"""Silver ratings layouts: partitioning by rating value or by the movie's release decade.

Which layout serves a question better depends on which partition column its
filters use; :func:`compare_layouts` writes both layouts and reports, per
typical question, how much of each a pruned scan would read.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinelake import schemas, workspace
from cinelake.plans.cleaning import clean_movies, clean_ratings
from cinelake.plans.profiling import pruning_report
from cinelake.plans.reports import release_decade_ratings
from cinelake.sources import tables
from cinelake.sources.parquet import read_table, write_table

DECADE_RATINGS = T.StructType(
    [
        T.StructField("user_id", T.LongType(), True),
        T.StructField("movie_id", T.LongType(), True),
        T.StructField("rating", T.DoubleType(), True),
        T.StructField("epoch_s", T.LongType(), True),
        T.StructField("rated_at", T.TimestampType(), True),
        T.StructField("release_decade", T.IntegerType(), True),
    ]
)


def write_by_decade(ratings: DataFrame, movies: DataFrame, path: str) -> None:
    """Write every clean rating partitioned by its movie's release decade (null included)."""
    write_table(release_decade_ratings(ratings, movies), path, partition_by="release_decade")


def decade_profile(spark: SparkSession, path: str) -> DataFrame:
    """Rows held by each release-decade partition, read back."""
    back = read_table(spark, path, DECADE_RATINGS)
    return back.groupBy("release_decade").agg(F.count(F.lit(1)).alias("rows"))


def compare_layouts(
    spark: SparkSession, ratings: DataFrame, movies: DataFrame, root: str
) -> DataFrame:
    """Write Silver ratings by rating and by release decade; report what typical questions read.

    Questions: high ratings (rating >= 4.0), one decade (the 1990s), recent
    movies (decade >= 2000) and a full scan. For each layout and question: the
    partitions and bytes a pruned scan opens against the whole table. A
    question whose filter is not on the layout's partition column opens every
    partition.
    """
    by_rating = f"{root}/by_rating"
    by_decade = f"{root}/by_decade"
    write_table(ratings.select(*schemas.SILVER_RATINGS_COLUMNS), by_rating, partition_by="rating")
    write_by_decade(ratings, movies, by_decade)
    questions: dict[str, dict[str, Column]] = {
        "high_ratings": {"rating": F.col("rating") >= F.lit(4.0)},
        "nineties": {"release_decade": F.col("release_decade") == F.lit(1990)},
        "recent_movies": {"release_decade": F.col("release_decade") >= F.lit(2000)},
        "full_scan": {},
    }
    parts = []
    for layout, path, col, schema in (
        ("by_rating", by_rating, "rating", schemas.SILVER_RATINGS),
        ("by_release_decade", by_decade, "release_decade", DECADE_RATINGS),
    ):
        for question, preds in questions.items():
            pred = preds.get(col, F.lit(True))
            report = pruning_report(spark, path, pred, by=col, schema=schema)
            parts.append(
                report.select(
                    F.lit(layout).alias("layout"),
                    F.lit(question).alias("question"),
                    "total_partitions",
                    "selected_partitions",
                    "total_bytes",
                    "selected_bytes",
                    "skipped_bytes_share",
                )
            )
    return reduce(DataFrame.unionByName, parts)


# --- jobs over a folder of raw tables -------------------------------------------------


def silver_by_release_decade_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean ratings written by release decade; rows per partition read back."""
    path = workspace.fresh_dir(spark, "layouts") + "/ratings_by_decade"
    ratings = clean_ratings(tables.ratings(spark, tables_dir))
    write_by_decade(ratings, clean_movies(tables.movies(spark, tables_dir)), path)
    return decade_profile(spark, path)


def partition_scheme_comparison_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The two Silver layouts compared on typical questions."""
    ratings = clean_ratings(tables.ratings(spark, tables_dir))
    movies = clean_movies(tables.movies(spark, tables_dir))
    return compare_layouts(spark, ratings, movies, workspace.fresh_dir(spark, "layouts"))


SILVER_BY_RELEASE_DECADE_SQL = """
WITH m AS (
  SELECT movie_id, TRY_CAST(NULLIF(regexp_extract(title, '\\(([0-9]{4})\\)', 1), '') AS INTEGER) AS y FROM movies
  WHERE movie_id IS NOT NULL AND title IS NOT NULL AND title <> ''
  QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY title ASC, genres ASC NULLS LAST) = 1
), r AS (
  SELECT user_id, movie_id FROM ratings
  WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND rating IS NOT NULL
    AND NOT isnan(rating) AND rating >= 0.5 AND rating <= 5.0
  QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY epoch_s DESC NULLS LAST, rating DESC) = 1
)
SELECT CAST(m.y - (m.y % 10) AS INTEGER) AS release_decade, count(*) AS rows
FROM r LEFT JOIN m USING (movie_id) GROUP BY 1
"""
