"""Finding passages of a benchmark in a corpus.

Every benchmark item is compared with windows of as many words as it has. A
window and an item first meet through 64-bit SimHash fingerprints of their
words: the fingerprint is cut into eight blocks, and one of them differs by at
most one bit in every pair within 15 bits of each other, so a table of blocks
and their one-bit neighbours finds all those pairs. The weighted Jaccard
similarity of the five-word shingles, each weighing as often as it occurs, then
decides.

A text with fewer words than an item has no such window. It is compared as a
whole with the items that have enough of its shingles, without fingerprints.

A window that shares no shingle with any item of its size can't pass that last
test and gets no fingerprint. Words are runs of characters other than ASCII
punctuation and white space, and A-Z counts as a-z. Items of fewer than five
words, empty and null ones match nothing; so do such documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinelake.llm import spans

SHINGLE = 5
SIMILARITY = 0.8
RADIUS = 15
BLOCK_ITEMS = 10_000

_GAPS = spans.WHITE.copy()
_GAPS[[c for c in range(33, 127) if not chr(c).isalnum()]] = True
_BITS = np.uint64(1) << np.arange(8, dtype=np.uint64)

MATCHES = T.ArrayType(
    T.StructType([T.StructField("item_id", T.LongType()), T.StructField("similarity", T.DoubleType()), T.StructField("first_word", T.LongType())])
)


def fingerprints(hashes: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """SimHash of the ``size`` words from each start: bit k is set if most words' hashes have it set."""
    low, high = int(starts.min()), int(starts.max()) + size
    ones = np.unpackbits(hashes[low:high].astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    sums = np.zeros((len(ones) + 1, 64), np.int32)
    np.cumsum(ones, axis=0, out=sums[1:])
    most = 2 * (sums[starts - low + size] - sums[starts - low]) > size
    return np.packbits(most, axis=1, bitorder="little").view("<u8").ravel()


class BenchmarkIndex:
    """Items by number of words, with their fingerprints' blocks and their shingles."""

    def __init__(self, ids: list[int], texts: list[str | None]):
        self.sizes: dict[int, dict] = {}
        for _, _, data, offsets in spans.slices(pa.array(texts, pa.string()), 1 << 40):
            words = spans.find_words(data, offsets, lower=True, gaps=_GAPS)
            first, shingles = spans.windows(words, SHINGLE)
            edges = np.searchsorted(words.text, np.arange(len(ids) + 1))
            for k, item_id in enumerate(ids):
                a, b = int(edges[k]), int(edges[k + 1])
                if b - a >= SHINGLE:
                    group = self.sizes.setdefault(b - a, {"ids": [], "prints": [], "shingles": []})
                    group["ids"].append(item_id)
                    group["prints"].append(fingerprints(words.hash[a:b], np.array([0]), b - a)[0])
                    group["shingles"].append(np.sort(shingles[np.searchsorted(first, a) : np.searchsorted(first, b)]))
        for size, group in self.sizes.items():
            group["prints"] = np.array(group["prints"], np.uint64)
            group["any"] = np.unique(np.concatenate(group["shingles"]))
            near = np.zeros((8, 256, len(group["ids"])), bool)
            blocks = group["prints"].view(np.uint8).reshape(-1, 8)
            for flip in (0, *_BITS.tolist()):
                for block in range(8):
                    near[block, blocks[:, block] ^ np.uint8(flip), np.arange(len(blocks))] = True
            group["near"] = near
            held = np.concatenate(group["shingles"])
            order = np.argsort(held)
            group["held"], group["holders"] = held[order], np.repeat(np.arange(len(group["ids"])), size - SHINGLE + 1)[order]
        self.any = np.unique(np.concatenate([g["any"] for g in self.sizes.values()])) if self.sizes else np.empty(0, np.uint64)

    def search(self, data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[int, int, float, int]]:
        """(text, item, similarity, first word) of the best window for each pair that is similar enough."""
        if not len(self.any):
            return
        words = spans.find_words(data, offsets, lower=True, gaps=_GAPS)
        first, shingles = spans.windows(words, SHINGLE)
        known = _within(self.any, shingles)
        hits, hashes = first[known], shingles[known]
        edges = np.searchsorted(words.text, np.arange(len(offsets)))
        for size, group in self.sizes.items():
            own = hits[_within(group["any"], hashes)]
            if not len(own):
                continue
            texts = np.unique(words.text[own])
            n = edges[texts + 1] - edges[texts]
            for text in texts[(n < size) & ((n - SHINGLE + 1) / (size - SHINGLE + 1) >= SIMILARITY)].tolist():
                a, b = np.searchsorted(first, edges[text : text + 2])
                yield from self._similar_whole(text, np.sort(shingles[a:b]), size, group)
            low = np.maximum(own + SHINGLE - size, edges[words.text[own]])
            high = np.minimum(own, edges[words.text[own] + 1] - size)
            starts = _union(low, high + 1)
            for at in range(0, len(starts), 1 << 15):
                yield from self._similar(words, first, shingles, edges, starts[at : at + (1 << 15)], size, group)

    def _similar_whole(self, text, shingles, size, group):
        """Items that a text shorter than them is similar to."""
        distinct = np.unique(shingles)
        low, high = (np.searchsorted(group["held"], distinct, side) for side in ("left", "right"))
        shared = np.bincount(np.concatenate([group["holders"][a:b] for a, b in zip(low, high, strict=True)]))
        for k in np.flatnonzero(shared / (size - SHINGLE + 1) >= SIMILARITY).tolist():
            similarity = weighted_jaccard(shingles, group["shingles"][k])
            if similarity >= SIMILARITY:
                yield text, group["ids"][k], similarity, 0

    def _similar(self, words, first, shingles, edges, starts, size, group):
        prints = _sparse_prints(words.hash, starts, size)
        blocks = prints.view(np.uint8).reshape(-1, 8)
        for at in range(0, len(starts), 1024):
            part = blocks[at : at + 1024]
            near = group["near"][0, part[:, 0]]
            for block in range(1, 8):
                near = near | group["near"][block, part[:, block]]
            window, item = np.nonzero(near)
            apart = np.bitwise_count(prints[at + window] ^ group["prints"][item])
            best: dict[tuple[int, int], tuple[float, int]] = {}
            for w, k in zip(window[apart <= RADIUS].tolist(), item[apart <= RADIUS].tolist(), strict=True):
                start = int(starts[at + w])
                a = int(np.searchsorted(first, start))
                similarity = weighted_jaccard(np.sort(shingles[a : a + size - SHINGLE + 1]), group["shingles"][k])
                text = int(words.text[start])
                if similarity >= SIMILARITY and similarity > best.get((text, k), (0.0, 0))[0]:
                    best[text, k] = (similarity, start - int(edges[text]))
            for (text, k), (similarity, start) in best.items():
                yield text, group["ids"][k], similarity, start


def _sparse_prints(hashes: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """Fingerprints of ascending starts, made for each stretch of near ones apart."""
    breaks = np.flatnonzero(np.diff(starts) > size) + 1
    return np.concatenate([fingerprints(hashes, part, size) for part in np.split(starts, breaks)])


def _within(ordered: np.ndarray, values: np.ndarray) -> np.ndarray:
    return ordered[np.minimum(np.searchsorted(ordered, values), len(ordered) - 1)] == values


def _union(low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """All integers in any of the ranges [low, high), ascending."""
    low, high = low[low < high], high[low < high]
    if not len(low):
        return np.empty(0, np.int64)
    sizes = high - low
    upto = np.cumsum(sizes)
    return np.unique(np.repeat(low - (upto - sizes), sizes) + np.arange(int(upto[-1])))


def weighted_jaccard(a: np.ndarray, b: np.ndarray) -> float:
    """Sum of the smaller counts over the sum of the larger ones, for two sorted arrays of shingles."""
    distinct, counts = np.unique(a, return_counts=True)
    others, weights = np.unique(b, return_counts=True)
    both, i, j = np.intersect1d(distinct, others, assume_unique=True, return_indices=True)
    shared = int(np.minimum(counts[i], weights[j]).sum())
    return shared / (len(a) + len(b) - shared) if len(both) else 0.0


def with_matches(docs: DataFrame, benchmark: DataFrame, column: str = "matches") -> DataFrame:
    """``docs`` and an array of its benchmark matches: item_id, similarity and first word.

    An item is listed once a document, with its most similar window. The
    benchmark (item_id, text) goes to the tasks in blocks of at most
    ``BLOCK_ITEMS`` items, each with a pass over the documents, so its size
    isn't limited. Repeated items are all listed; ``column`` replaces a column
    of that name.
    """
    spark = docs.sparkSession
    items = benchmark.select("item_id", F.col("text").cast("string"))
    n = items.count()
    blocks = [items] if n <= BLOCK_ITEMS else [items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(2 * n // BLOCK_ITEMS + 1)) == k) for k in range(2 * n // BLOCK_ITEMS + 1)]
    out = docs.withColumn(column, F.array().cast(MATCHES))
    for block in blocks:
        rows = block.collect()
        index = spark.sparkContext.broadcast(BenchmarkIndex([r[0] for r in rows], [r[1] for r in rows]))

        def search(data: np.ndarray, offsets: np.ndarray, index=index) -> list[list]:
            found: dict[int, dict[int, dict]] = {}
            for text, item, similarity, word in index.value.search(data, offsets):
                own = found.setdefault(text, {})
                if item not in own or similarity > own[item]["similarity"]:
                    own[item] = {"item_id": item, "similarity": similarity, "first_word": word}
            return [[list(found.get(k, {}).values()) for k in range(len(offsets) - 1)]]

        more = spans.map_texts(out, search, [T.StructField("__more", MATCHES)], out.columns)
        out = more.withColumn(column, F.concat(column, "__more")).drop("__more")
    return out


def without_benchmark(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item."""
    return with_matches(docs, benchmark, "__matches").where(F.size("__matches") == 0).drop("__matches")


def decontamination_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every (document, benchmark item) pair of which the document holds the item's text."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    found = with_matches(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    return found.select("doc_id", F.explode("matches").alias("m")).select("doc_id", "m.item_id", "m.similarity", "m.first_word")
