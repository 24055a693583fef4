"""Counting and rating aggregates.

Every aggregate here is decomposable (counts and sums), so Spark runs a
partial aggregate before the shuffle: a hot movie or user is combined on the
map side and never lands whole on one reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelake.functions import rating_units, rounded_mean


def count_rows(df: DataFrame, where: Column | None = None, name: str = "rows") -> DataFrame:
    """One-row table with the number of rows (optionally those matching ``where``)."""
    if where is not None:
        return df.agg(F.count_if(where).cast("long").alias(name))
    return df.agg(F.count(F.lit(1)).alias(name))


def count_groups(df: DataFrame, by: str | Sequence[str], name: str = "groups") -> DataFrame:
    """One-row table with the number of distinct ``by`` values; a null key is one group."""
    keys = [by] if isinstance(by, str) else list(by)
    return df.select(*keys).distinct().agg(F.count(F.lit(1)).alias(name))


def rating_parts(value: str = "rating") -> list[Column]:
    """Mergeable parts of a rating mean: count, exact unit sum and double sum."""
    return [
        F.count(value).alias("n"),
        F.sum(rating_units(value)).alias("units"),
        F.sum(value).alias("total"),
    ]


def merge_parts() -> list[Column]:
    """Combine :func:`rating_parts` rows (for example movie parts into genre parts)."""
    return [F.sum("n").alias("n"), F.sum("units").alias("units"), F.sum("total").alias("total")]


def finish_parts(
    parts: DataFrame,
    count_name: str = "vote_count",
    mean_name: str = "avg_rating",
    rounded_to: int | None = None,
) -> DataFrame:
    """Turn parts into a count and a mean (unrounded, or exactly rounded half up)."""
    if rounded_to is None:
        mean = (F.col("total") / F.col("n")).cast("double")
    else:
        mean = rounded_mean("units", "n", rounded_to)
    keys = [c for c in parts.columns if c not in ("n", "units", "total")]
    return parts.select(*keys, F.col("n").alias(count_name), mean.alias(mean_name))


def rating_stats_parts(df: DataFrame, by: str | Sequence[str] = "movie_id", value: str = "rating") -> DataFrame:
    """Per group: the mergeable parts of :func:`rating_parts`."""
    return df.groupBy(by).agg(*rating_parts(value))
