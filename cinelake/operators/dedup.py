"""Deduplication with a stated survivor.

A survivor is chosen by an aggregate, not a window: ``max`` over a struct whose
fields are the preference keys followed by the rest of the row. Spark runs the
aggregate partially before the shuffle, so a key that holds a large share of
the rows is reduced on the map side instead of being sorted whole by one task.
Struct comparison is field by field with null lowest, which is exactly
"largest first, nulls last" for a ``max``; "smallest first, nulls last" keys
become an (is-null, value) pair under ``min``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Prefer:
    """One preference key: ``column`` with ``largest`` (or smallest) first, nulls last."""

    column: str
    largest: bool = True


def dedup(df: DataFrame, keys: Sequence[str], prefer: Sequence[Prefer] = ()) -> DataFrame:
    """One whole row per distinct ``keys`` (null keys compare equal), chosen by ``prefer``.

    Ties after all preference keys are broken by the remaining columns, so the
    result is deterministic; rows tied on every column are identical anyway.
    """
    keys = list(keys)
    first = [p.column for p in prefer]
    rest = [c for c in df.columns if c not in keys]
    value = {c: F.col(c).alias(f"_v_{c}") for c in rest}
    others = [value[c] for c in rest if c not in first]
    smallest = [p for p in prefer if not p.largest]
    if not smallest:
        # null is lowest in struct order, so max never picks a null while a value exists
        pick = F.max(F.struct(*[value[c] for c in first], *others))
    elif len(smallest) == len(prefer):
        # all "smallest first, nulls last": min over (is-null, value) pairs
        rank = [x for i, c in enumerate(first) for x in (F.col(c).isNull().alias(f"_p{i}"), value[c])]
        pick = F.min(F.struct(*rank, *others))
    else:
        raise ValueError("mixing largest-first and smallest-first preferences is not supported")
    picked = df.groupBy(*keys).agg(pick.alias("_w"))
    return picked.select(*keys, *[F.col(f"_w._v_{c}").alias(c) for c in rest]).select(*df.columns)
