"""Projection: select, rename, reorder and derive columns in one step."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def project(df: DataFrame, **columns: Column | str) -> DataFrame:
    """Output exactly ``columns`` in the given order; a string value renames a column.

    ``project(df, movie_id="movie_id", stars="rating", rated_at=from_epoch("epoch_s"))``
    """
    return df.select(*[(F.col(v) if isinstance(v, str) else v).alias(k) for k, v in columns.items()])
