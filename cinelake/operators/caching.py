"""Scoped caching: keep a DataFrame for a block of work, then release exactly that cache."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame


@contextmanager
def shared(df: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK) -> Iterator[DataFrame]:
    """Keep ``df`` cached for the block, then unpersist it; other cached tables are left alone.

    Lost cached blocks are recomputed from the lineage, so the block survives
    losing executors.
    """
    cached = df.persist(level)
    try:
        yield cached
    finally:
        cached.unpersist()
