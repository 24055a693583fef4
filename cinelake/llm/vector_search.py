"""Exact top-k search by inner product, a block of vectors at a time.

Vectors are dealt by id into ranges that fit in a task. Inside a range, vectors
with the same dominating components lie next to each other and form blocks
that know the greatest and least value of every component. For each query the
blocks are ordered by the highest score that these values allow and scored in
that order, until that bound falls below the k-th score found so far. Every
range returns its best k for each query; the best k of these are the answer.

Evenly spread vectors leave the bounds loose, and all blocks are then scored; clustered
ones skip most.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SCALE = 1024
BLOCK = 256
QUERY_BATCH = 1024
RANGE_ROWS = 1 << 19
SMALL_RANGE_ROWS = 1 << 12
LOWEST = np.iinfo(np.int64).min


def _matrix(column: pa.ListArray) -> np.ndarray:
    """List values as the rows of a matrix; shorter lists are filled up with zeros."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    sizes = np.diff(column.offsets.to_numpy())
    if len(sizes) and (sizes == sizes[0]).all():
        return values.reshape(len(sizes), sizes[0])
    out = np.zeros((len(sizes), int(sizes.max(initial=0))))
    out[np.arange(out.shape[1]) < sizes[:, None]] = values
    return out


def _stack(parts: list[np.ndarray]) -> np.ndarray:
    width = max(p.shape[1] for p in parts)
    return np.concatenate([np.pad(p, ((0, 0), (0, width - p.shape[1]))) for p in parts])


def _whole(vectors: np.ndarray) -> np.ndarray:
    return np.floor(SCALE * vectors)


class BlockIndex:
    """Vectors in blocks with the extremes of every component."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        order = np.lexsort((*vectors.T[::-1], ids))
        last = np.append(np.diff(ids[order]) != 0, True)  # of several vectors with one id, the greatest
        ids, vectors = ids[order[last]], _whole(vectors[order[last]])
        if vectors.shape[1]:
            strength = np.abs(vectors)
            most = strength.argmax(1)
            side = vectors[np.arange(len(ids)), most] > 0
            strength[np.arange(len(ids)), most] = -1
            order = np.lexsort((ids, strength.argmax(1), side, most))
            ids, vectors = ids[order], vectors[order]
        self.largest = float(np.abs(vectors).max(initial=0))
        starts = np.arange(0, len(ids), BLOCK)
        self.high, self.low = (f.reduceat(vectors, starts, axis=0) for f in (np.maximum, np.minimum))
        self.ids = ids
        self.vectors = vectors.astype(np.int16 if self.largest < 1 << 15 else np.int64)

    def search(self, ids: np.ndarray, vectors: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(query, id, score) of the best ``k`` other vectors of each query."""
        width = self.vectors.shape[1]
        vectors = _whole(np.pad(vectors, ((0, 0), (0, max(0, width - vectors.shape[1]))))[:, :width])
        # doubles hold whole numbers exactly up to 2**53
        exact = np.float64 if self.largest * np.abs(vectors).max(initial=0) * width < 1 << 53 else np.int64
        bound = np.maximum(vectors, 0) @ self.high.T + np.minimum(vectors, 0) @ self.low.T
        if exact is np.int64:
            bound += np.abs(bound) * 1e-9 + 1
        order = np.argsort(-bound, axis=1, kind="stable")
        vectors = vectors.astype(exact)
        best = (np.empty(0, np.int64),) * 3
        least = np.full(len(ids), LOWEST)
        done, step = 0, 1
        while done < order.shape[1]:
            row = np.repeat(np.arange(len(ids)), min(step, order.shape[1] - done))
            block = order[:, done : done + step].ravel()
            open_ = bound[row, block] >= least[row]
            row, block = row[open_], block[open_]
            if not len(row):
                break
            turn = np.argsort(block, kind="stable")
            row, block = row[turn], block[turn]
            edges = np.append(np.flatnonzero(np.diff(block, prepend=-1)), len(block))
            found = [best]
            for a, b in zip(edges[:-1], edges[1:], strict=True):
                at, rows = block[a] * BLOCK, row[a:b]
                scores = vectors[rows] @ self.vectors[at : at + BLOCK].astype(exact).T
                query, other = np.nonzero(scores >= least[rows][:, None])
                found.append((rows[query], self.ids[at + other], scores[query, other].astype(np.int64)))
            best = self._best([np.concatenate(c) for c in zip(*found, strict=True)], ids, k)
            full = np.bincount(best[0], minlength=len(ids)) == k
            least[full] = best[2][np.searchsorted(best[0], np.flatnonzero(full), "right") - 1]
            done, step = done + step, 2 * step
        return ids[best[0]], best[1], best[2]

    @staticmethod
    def _best(found: list[np.ndarray], ids: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
        other = found[1] != ids[found[0]]
        row, vec, score = (v[other] for v in found)
        order = np.lexsort((vec, -score, row))
        row, vec, score = row[order], vec[order], score[order]
        keep = np.arange(len(row)) - np.searchsorted(row, row) < k
        return row[keep], vec[keep], score[keep]


def top_matches(queries: DataFrame, vectors: DataFrame, k: int = 10) -> DataFrame:
    """(query_id, rank, vec_id, score) of the ``k`` highest-scoring vectors of each query.

    Both tables hold ``vec_id`` and ``embedding``. Components x count as
    floor(1024 * x), and scores must fit in 64 bits. Ties go to the smaller
    id. A query isn't matched with its own id. Rows without an id, and vectors
    that are null or hold null or non-finite components, take no part; of rows
    that share an id, the greatest vector counts. Shorter vectors are filled up
    with zeros. Other columns are ignored. Queries are sent to every range, so
    their number times that of ranges is shuffled.
    """
    finite = F.expr("vec_id IS NOT NULL AND forall(embedding, x -> x IS NOT NULL AND abs(double(x)) < double('Infinity'))")
    vectors, queries = (d.where(finite).select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")) for d in (vectors, queries))
    queries = queries.groupBy("vec_id").agg(F.max("embedding").alias("embedding"))
    n = vectors.count()
    ranges = max(-(-n // RANGE_ROWS), min(-(-n // SMALL_RANGE_ROWS), vectors.sparkSession.sparkContext.defaultParallelism), 1)
    dealt = vectors.select(F.pmod(F.xxhash64("vec_id"), F.lit(ranges)).cast("int").alias("place"), F.lit(False).alias("query"), "*").unionByName(
        queries.select(F.explode(F.sequence(F.lit(0), F.lit(ranges - 1))).alias("place"), F.lit(True).alias("query"), "*")
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, parts, index = [], [], None
        for batch in batches:
            asks = batch.column(1).to_numpy(zero_copy_only=False)
            cut = int(np.searchsorted(asks, True))
            if cut:
                ids.append(batch.column(2)[:cut].to_numpy())
                parts.append(_matrix(batch.column(3)[:cut]))
            if cut == len(asks) or not ids:
                continue
            index = index or BlockIndex(np.concatenate(ids), _stack(parts))
            parts = []
            for at in range(cut, len(asks), QUERY_BATCH):
                some = slice(at, min(at + QUERY_BATCH, len(asks)))
                found = index.search(batch.column(2)[some].to_numpy(), _matrix(batch.column(3)[some]), k)
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in found], ["query_id", "vec_id", "score"])

    best = dealt.repartitionById(ranges, F.col("place")).sortWithinPartitions("query").mapInArrow(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def vector_search_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten best matches of every vector whose id is divisible by 100, among all vectors."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    return top_matches(vectors.where("vec_id % 100 = 0"), vectors)
