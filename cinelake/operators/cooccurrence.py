"""Item co-occurrence within groups, split so that no group is handled whole by one task.

For every pair of items (a < b) sharing a group (movies rated by the same
user), the number of shared groups and the sum of value products. A group's
items are split into chunks of about ``chunk`` items by hashing, and every
pair of chunks (i <= j) of a group becomes its own join key: a group with d
items is spread over about (d / chunk)^2 keys, each pairing at most about
2 * chunk items, so a user who rated a third of the catalog is spread over
many tasks. Pair rows are combined per task before the shuffle (partial
aggregation on the pair key).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def co_occurrence(
    df: DataFrame,
    group: str = "user_id",
    item: str = "movie_id",
    value: str | None = None,
    chunk: int = 128,
) -> DataFrame:
    """(item_a, item_b, shared, dot) for item pairs sharing at least one group.

    ``df`` holds at most one row per (group, item). ``dot`` is the sum over
    shared groups of the product of ``value`` (null when ``value`` is None).
    """
    val = F.col(value) if value else F.lit(None).cast("long")
    rows = df.select(F.col(group).alias("_g"), F.col(item).alias("_i"), val.alias("_v"))
    sizes = rows.groupBy("_g").agg(F.count(F.lit(1)).alias("_d"))
    chunks = F.greatest(F.ceil(F.col("_d") / F.lit(chunk)), F.lit(1)).cast("long")
    placed = rows.join(sizes, "_g").withColumn("_k", chunks).withColumn(
        "_c", F.pmod(F.xxhash64("_i"), F.col("_k"))
    )
    # each row meets every chunk of its group once: key (group, low chunk, high chunk)
    spread = placed.select(
        "_g", "_i", "_v", "_c", F.explode(F.sequence(F.lit(0), F.col("_k") - 1)).alias("_x")
    ).select(
        "_g",
        "_i",
        "_v",
        F.least("_c", "_x").alias("_lo"),
        F.greatest("_c", "_x").alias("_hi"),
        (F.col("_c") <= F.col("_x")).alias("_is_lo"),
    )
    left = spread.where(F.col("_is_lo")).select(
        "_g", "_lo", "_hi", F.col("_i").alias("_a"), F.col("_v").alias("_va")
    )
    right = spread.where(~F.col("_is_lo") | (F.col("_lo") == F.col("_hi"))).select(
        "_g", "_lo", "_hi", F.col("_i").alias("_b"), F.col("_v").alias("_vb")
    )
    pairs = left.join(right, ["_g", "_lo", "_hi"]).where(
        (F.col("_lo") < F.col("_hi")) | (F.col("_a") < F.col("_b"))
    )
    ordered = pairs.select(
        F.least("_a", "_b").alias("item_a"),
        F.greatest("_a", "_b").alias("item_b"),
        (F.col("_va") * F.col("_vb")).alias("_p"),
    )
    return ordered.groupBy("item_a", "item_b").agg(
        F.count(F.lit(1)).alias("shared"), F.sum("_p").alias("dot")
    )
