"""Joins of facts with the movie dimension.

The dimension is not broadcast by a blind hint: Spark broadcasts it only when
its size is known to be under ``spark.sql.autoBroadcastJoinThreshold`` (from
file statistics) or, with adaptive execution, once the shuffled dimension has
been measured at run time. Beyond that size the join stays a shuffle join.
``broadcast=True`` is for callers who can bound the dimension themselves.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake.functions import split_tags


def enrich(
    df: DataFrame,
    dim: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    broadcast: bool = False,
) -> DataFrame:
    """Equi-join ``df`` with a dimension; rows without a match drop out of an inner join."""
    return df.join(F.broadcast(dim) if broadcast else dim, on, how)


def explode_tags(df: DataFrame, col: str = "genres", into: str = "genre", sep: str = "|") -> DataFrame:
    """One row per piece of ``col`` split on ``sep``; null lists give no row.

    Repeated pieces give repeated rows; empty pieces are kept; nothing is trimmed.
    """
    keep = [c for c in df.columns if c != col]
    return df.select(*keep, F.explode(split_tags(col, sep)).alias(into))


def movie_genres(movies: DataFrame) -> DataFrame:
    """(movie_id, genre) rows of a clean catalog: the small side of every fan-out join."""
    return explode_tags(movies.select("movie_id", "genres"))


def fanout(df: DataFrame, genres: DataFrame, on: str = "movie_id") -> DataFrame:
    """Give each row of ``df`` one row per genre token of its movie."""
    return enrich(df, genres, on)
