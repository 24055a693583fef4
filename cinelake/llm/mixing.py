"""Mixing sources to target weights, cut exactly at each source's budget of words.

Documents of a source are put in the order of a hash of the document, and the
mix takes whole passes over the source, then its first documents until the
budget is spent; the document at the border gives just its first words. Because
the order is that of the hash, one border hash a source is all that's needed to
say what is taken: the hash range is cut into slices, slice totals give the
prefix sums, and only the slice with the border is looked at row by row. The
table of borders, one row a source, is broadcast unless it is too large, so
texts stay where they are however many rows their source holds.

Null and empty texts have size 0. A null source is a source of its own. Rows
that repeat another one in every respect share a hash and are cut alike.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinelake.workspace import fresh_dir

MOST_REPEATS = 3
_WHITE = r"[\x20\x09-\x0D]"
_WORD = r"[^\x20\x09-\x0D]+"
_FIRST = Window.unboundedPreceding


def word_count(text: str = "text") -> Column:
    return F.coalesce(F.regexp_count(F.col(text).cast("string"), F.lit(_WORD)), F.lit(0)).cast("long")


def _order(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), "doc_id", "source", "text")


def cyclic_weights(sources: DataFrame, cycle: int = 3) -> DataFrame:
    """Weights 1, 2, ... ``cycle``, repeating, for sources in code-point order, null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    return sources.withColumn("weight", ((place - 1) % cycle + 1).cast("double"))


def budgets(sources: DataFrame, most: int = MOST_REPEATS) -> DataFrame:
    """Add ``target`` to (source, source_size, weight): the total size shared by weight.

    No target exceeds ``most`` times its source's size; what a source can't
    take is shared anew among the others. With sources in the order of
    capacity per weight, those at their limit come first, so running sums find
    them at once. There is one row a source here, so one task orders them.
    """
    limit = F.col("source_size") * most
    order = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    whole = Window.partitionBy(F.lit(0))
    before = order.rowsBetween(_FIRST, -1)
    left = F.sum("source_size").over(whole) - F.coalesce(F.sum(limit).over(before), F.lit(0))
    weights = F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    full = sources.withColumn("__full", left * F.col("weight") >= limit * weights)
    free = F.sum("source_size").over(whole) - F.sum(F.when(F.col("__full"), limit).otherwise(0)).over(whole)
    share = free * F.col("weight") / F.nullif(F.sum(F.when(F.col("__full"), 0.0).otherwise(F.col("weight"))).over(whole), F.lit(0.0))
    return full.withColumn("target", F.when(F.col("__full"), limit.cast("double")).otherwise(share)).drop("__full")


def borders(sized: DataFrame, weights=cyclic_weights) -> DataFrame:
    """One row a source: target, whole passes, and where the last pass ends.

    ``sized`` has source, size and order (a hash). ``border`` is the hash of
    the document at the end of the last pass, which gives ``part`` words; it is
    null if whole passes meet the budget.
    """
    width = F.shiftright("order", 52)
    slices = sized.groupBy("source", width.alias("slice")).agg(F.sum("size").alias("size"))
    sources = slices.groupBy("source").agg(F.sum("size").alias("source_size"))
    goal = F.round("target").cast("long")
    plan = (
        budgets(weights(sources))
        .withColumn("passes", F.coalesce(F.expr("cast(round(target) as bigint) div nullif(source_size, 0)"), F.lit(0).cast("long")))
        .withColumn("rest", goal - F.col("passes") * F.col("source_size"))
    )
    before = F.coalesce(F.sum("size").over(Window.partitionBy("source").orderBy("slice").rowsBetween(_FIRST, -1)), F.lit(0))
    start = slices.withColumn("before", before).alias("s").join(plan.alias("p"), F.col("s.source").eqNullSafe(F.col("p.source")))
    start = start.where("before < rest AND rest <= before + size").select("s.source", "slice", "before", "rest")
    near = (
        sized.withColumn("slice", width).alias("d")
        .join(start.alias("b"), F.col("d.source").eqNullSafe(F.col("b.source")) & (F.col("d.slice") == F.col("b.slice")))
        .groupBy("b.source", "d.order", "b.before", "b.rest").agg(F.sum("d.size").alias("size"), F.count("*").alias("rows"))
    )
    inner = F.coalesce(F.sum("size").over(Window.partitionBy("source").orderBy("order").rowsBetween(_FIRST, -1)), F.lit(0))
    border = near.withColumn("before", F.col("before") + inner).where("before < rest AND rest <= before + size")
    border = border.select("source", F.col("order").alias("border"), F.expr("(rest - before) div rows").alias("part"))
    return plan.alias("p").join(border.alias("b"), F.col("p.source").eqNullSafe(F.col("b.source")), "left").select("p.*", "b.border", "b.part")


def _sized(docs: DataFrame, seed: int) -> DataFrame:
    """Size and order of each document, written once: counting words is the costly part."""
    path = fresh_dir(docs.sparkSession, "mix-sizes")
    docs.select("doc_id", "source", word_count().alias("size"), _order(seed).alias("order")).write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def _stored_borders(sized: DataFrame, weights) -> DataFrame:
    """:func:`borders` as a small table of known size.

    Spark broadcasts it if it is below the session's limit, so documents needn't move to their source's row.
    """
    path = fresh_dir(sized.sparkSession, "mix-borders")
    borders(sized, weights).write.parquet(path)
    return sized.sparkSession.read.parquet(path)


def mix_shares(docs: DataFrame, weights=cyclic_weights, seed: int = 0) -> DataFrame:
    """Per document: its size, its source's size and target, and the words that the mix takes of it."""
    sized = _sized(docs, seed)
    taken = F.col("size") * F.col("passes") + F.when(F.col("order") < F.col("border"), F.col("size")).when(F.col("order") == F.col("border"), F.col("part")).otherwise(0)
    return (
        sized.alias("d").join(_stored_borders(sized, weights).alias("b"), F.col("d.source").eqNullSafe(F.col("b.source")))
        .select("doc_id", "size", "source_size", "target", taken.alias("taken"))
    )


def mix_documents(docs: DataFrame, weights=cyclic_weights, seed: int = 0) -> DataFrame:
    """The mix itself: rows of ``docs``, each as often as it is taken.

    The document at a source's border ends after the words that fit. Documents
    without words are taken as often as the others of their place.
    """
    plan = _stored_borders(_sized(docs, seed), weights).select(F.col("source").alias("__source"), F.col("passes").alias("__passes"), F.col("border").alias("__border"), F.col("part").alias("__part"))
    rows = docs.withColumn("__order", _order(seed)).join(plan, F.col("source").eqNullSafe(F.col("__source")))
    cut = F.col("__order") == F.col("__border")
    copies = F.col("__passes") + F.when((F.col("__order") < F.col("__border")) | cut & (F.col("__part") > 0), 1).otherwise(0)
    last = F.array_join(F.slice(F.regexp_extract_all("text", F.lit(f"({_WHITE}*{_WORD})"), F.lit(1)), F.lit(1), F.col("__part").cast("int")), "")
    text = F.when(cut & (F.col("__copy") > F.col("__passes")), last).otherwise(F.col("text"))
    many = rows.where(copies > 0).withColumn("__copy", F.explode(F.sequence(F.lit(1).cast("long"), copies)))
    return many.withColumn("text", text).select(*[F.col(f"`{c}`") for c in docs.columns])


def mixing_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document go into a mix of all sources weighted 1, 2, 3, repeating."""
    return mix_shares(spark.read.parquet(f"{tables_dir}/documents.parquet"))
