"""Connected components of an undirected graph held as an edge DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelake import workspace


def _follow(labels: DataFrame, parents: DataFrame) -> DataFrame:
    """Replace each label that has a parent by it."""
    step = parents.select(F.col("id").alias("_id"), F.col("label").alias("_label"))
    return labels.join(step, labels["label"] == step["_id"], "left").select("id", F.coalesce("_label", "label").alias("label"))


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """(id, component): the smallest vertex id reachable from each vertex.

    ``vertices`` has a column ``id``; ``edges`` has ``src`` and ``dst``. Each
    round hooks every vertex that still has edges to its smallest neighbour,
    follows those hooks twice more, and shrinks the edges to ones between
    labels. It ends when no edge is left, however long the paths are; the graph
    shrinks from round to round. Every step is written as a table under the
    shared folder, so that Spark knows how large it is and plans small joins
    without a shuffle.
    """
    spark = vertices.sparkSession
    path = workspace.fresh_dir(spark, "components")

    def stored(step: DataFrame, name: str) -> DataFrame:
        step.write.parquet(f"{path}/{name}")
        return spark.read.parquet(f"{path}/{name}")

    labels = vertices.select("id", F.col("id").alias("label")).distinct()
    left = edges.select(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst"))
    left = stored(left.where(F.col("src") != F.col("dst")).distinct(), "edges")
    turn = 0
    while not left.isEmpty():
        both = left.unionByName(left.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        hooks = both.groupBy(F.col("src").alias("id")).agg(F.min("dst").alias("near")).select("id", F.least("id", "near").alias("label"))
        hooks = stored(hooks, f"hooks-{turn}")
        parents = stored(_follow(_follow(hooks, hooks), hooks), f"parents-{turn}")
        labels = stored(_follow(labels, parents), f"labels-{turn}")
        ends = parents.select(F.col("id").alias("src"), F.col("label").alias("a"))
        others = parents.select(F.col("id").alias("dst"), F.col("label").alias("b"))
        moved = left.join(ends, "src").join(others, "dst").where(F.col("a") != F.col("b"))
        left = stored(moved.select(F.least("a", "b").alias("src"), F.greatest("a", "b").alias("dst")).distinct(), f"edges-{turn}")
        turn += 1
    return labels.select("id", F.col("label").alias("component"))
