"""Ordering, global top-k and per-group top-n."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinelake import workspace


def sort(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """Global order on several keys (a range-partitioned sort)."""
    return df.orderBy(*order)


def positions(
    df: DataFrame, order: Sequence[Column], by: Sequence[str] = (), name: str = "row_pos"
) -> DataFrame:
    """Number rows 1, 2, ... in ``order`` within each ``by`` group (globally without ``by``).

    No group is sent whole to one task: the rows are range-partitioned on
    (``by``, ``order``), so a large group spans several tasks. Each task
    numbers its own rows of each group, and a group's numbering in a task
    starts after the rows of that group in the tasks before it, read from a
    table of per-task, per-group counts (tasks times groups rows). The sorted
    rows are checkpointed first, so both uses see the same partitions.
    """
    by = list(by)
    workspace.ensure_checkpoint_dir(df.sparkSession)
    sorted_rows = df.orderBy(*[F.col(c).asc() for c in by], *order).withColumn(
        "_part", F.spark_partition_id()
    ).checkpoint()
    local = Window.partitionBy("_part", *by).orderBy(*order)
    numbered = sorted_rows.withColumn("_n", F.row_number().over(local))
    counts = sorted_rows.groupBy("_part", *by).agg(F.count(F.lit(1)).alias("_c"))
    before = Window.partitionBy(*by).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        F.col("_part").alias("_o_part"),
        *[F.col(c).alias(f"_o_{c}") for c in by],
        F.coalesce(F.sum("_c").over(before), F.lit(0)).alias("_off"),
    )
    # null group values are a group of their own, so match them null-safely
    cond = [F.col("_part") == F.col("_o_part")] + [F.col(c).eqNullSafe(F.col(f"_o_{c}")) for c in by]
    placed = numbered.join(offsets, cond)
    out = placed.withColumn(name, (F.col("_off") + F.col("_n")).cast("int"))
    return out.drop("_part", "_n", "_off", "_o_part", *[f"_o_{c}" for c in by])


def with_position(df: DataFrame, order: Sequence[Column], name: str = "row_pos") -> DataFrame:
    """Number rows 1..n in a global order (see :func:`positions`)."""
    return positions(df, order, (), name)


def top_k(df: DataFrame, order: Sequence[Column], k: int = 20) -> DataFrame:
    """First ``k`` rows of an order; planned as ``TakeOrderedAndProject`` (no full sort)."""
    return df.orderBy(*order).limit(k)


def rank_within(
    df: DataFrame, by: str | Sequence[str], order: Sequence[Column], name: str = "rank"
) -> DataFrame:
    """Number rows 1, 2, ... within each ``by`` group, without gaps or shared numbers.

    A large group is numbered by several tasks (see :func:`positions`); for
    only the leading rows of each group use :func:`top_n_per_group`.
    """
    return positions(df, order, [by] if isinstance(by, str) else list(by), name)


def _row_number_within(
    df: DataFrame, by: str | Sequence[str], order: Sequence[Column], name: str
) -> DataFrame:
    w = Window.partitionBy(by).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w).cast("int"))


def top_n_per_group(
    df: DataFrame, by: str | Sequence[str], order: Sequence[Column], n: int = 5, name: str = "rank"
) -> DataFrame:
    """At most ``n`` leading rows of each group.

    The rank filter is a literal bound right above the window, which Spark
    plans as a ``WindowGroupLimit`` both before and after the shuffle, so a
    large group is cut down to its leaders on the map side.
    """
    return _row_number_within(df, by, order, name).where(F.col(name) <= F.lit(n))
