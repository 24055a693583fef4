"""Dropping lines that many documents repeat, kept up to date as documents come and go.

A store holds the exact references from documents to their lines, the number of
documents of every common line with the last document that holds it, and a
cuckoo filter of the common lines for each shard. Adding or removing documents
changes the references; only lines that become common, or cease to be, are put
into or taken out of the filters. So every change can be undone, and cleaning
after it gives what a new store would give.

Cleaning asks the filters first. Lines they don't know, nearly all, are done;
the rest meet the exact table.

A line's key is the line without white space at its ends and with A-Z
lower-cased. Keys of fewer than 40 characters never count. Rows that share a
document id are one document here, and so are all rows without an id, which
comes before all others. Null and empty texts have one empty line.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinelake.llm import spans
from cinelake.workspace import fresh_dir

LEAST_CHARS = 40
LEAST_DOCUMENTS = 5
SHARDS = 64
SALTS = 8
_SLOTS = 4
_REFERENCES = "key_a long, key_b long, doc_id long"


class CuckooFilter:
    """16-bit fingerprints in buckets of four; each key has two possible buckets."""

    def __init__(self, table: np.ndarray | None = None):
        self.table = np.zeros((16, _SLOTS), np.uint16) if table is None else table

    @classmethod
    def from_bytes(cls, content: bytes) -> CuckooFilter:
        return cls(np.frombuffer(content, np.uint16).reshape(-1, _SLOTS).copy())

    def to_bytes(self) -> bytes:
        return self.table.tobytes()

    def _places(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        keys = keys.astype(np.uint64)
        marks = (keys >> np.uint64(48)) | np.uint64(1)
        mask = np.uint64(len(self.table) - 1)
        first = keys & mask
        return marks.astype(np.uint16), first.astype(np.int64), self._other(first, marks)

    def _other(self, place: np.ndarray, marks: np.ndarray) -> np.ndarray:
        return ((np.uint64(place) ^ spans.mix(np.atleast_1d(np.uint64(marks)))) & np.uint64(len(self.table) - 1)).astype(np.int64)

    def contains(self, keys: np.ndarray) -> np.ndarray:
        """Whether each key may be in the filter; a key that was added always is."""
        marks, first, second = self._places(keys)
        return ((self.table[first] == marks[:, None]) | (self.table[second] == marks[:, None])).any(axis=1)

    def add(self, keys: np.ndarray) -> bool:
        """Add distinct keys. False if one finds no place; the filter is then spoilt."""
        turn = 0
        for mark, a, b in zip(*(x.tolist() for x in self._places(keys)), strict=True):
            for place in (a, b):
                free = np.flatnonzero(self.table[place] == 0)
                if len(free):
                    self.table[place, free[0]] = mark
                    break
            else:
                for _ in range(500):
                    turn = (turn + 1) % _SLOTS
                    mark, self.table[place, turn] = int(self.table[place, turn]), mark
                    place = int(self._other(place, mark)[0])
                    free = np.flatnonzero(self.table[place] == 0)
                    if len(free):
                        self.table[place, free[0]] = mark
                        break
                else:
                    return False
        return True

    def remove(self, keys: np.ndarray) -> None:
        """Remove keys that were added."""
        for mark, a, b in zip(*(x.tolist() for x in self._places(keys)), strict=True):
            for place in (a, b):
                held = np.flatnonzero(self.table[place] == mark)
                if len(held):
                    self.table[place, held[0]] = 0
                    break


def _lines(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Of every line: start, end, text, whether it can count, and the two halves of its key."""
    breaks = np.flatnonzero(data == 10)
    starts = np.sort(np.concatenate([offsets[:-1], breaks + 1]), kind="stable")
    ends = np.sort(np.concatenate([offsets[1:], breaks]), kind="stable")
    n = np.diff(np.searchsorted(breaks, offsets)) + 1
    text = np.repeat(np.arange(len(offsets) - 1), n)
    words = spans.find_words(data, offsets)
    first, last = np.searchsorted(words.start, starts), np.searchsorted(words.start, ends)
    chars = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    filled = np.flatnonzero(first < last)
    a, b = words.start[first[filled]], words.end[last[filled] - 1]
    long = chars[b] - chars[a] >= LEAST_CHARS
    filled, a, b = filled[long], a[long], b[long]
    keys = [np.zeros(len(starts), np.uint64) for _ in range(2)]
    for salt, key in enumerate(keys):
        key[filled] = spans.span_hashes(data, a, b, lower=True, salt=salt)
    counts = np.zeros(len(starts), bool)
    counts[filled] = True
    return starts, ends, text, counts, keys[0].view(np.int64), keys[1].view(np.int64)


def _of_text(keys: np.ndarray, text: np.ndarray) -> np.ndarray:
    return spans.mix(keys.view(np.uint64) + spans.mix(text.astype(np.uint64)))


def line_references(docs: DataFrame) -> DataFrame:
    """Distinct (key_a, key_b, doc_id) of all lines that can count."""
    pair = T.StructType([T.StructField("key_a", T.LongType()), T.StructField("key_b", T.LongType())])

    def keys(data: np.ndarray, offsets: np.ndarray) -> list:
        _, _, text, counts, a, b = _lines(data, offsets)
        edges = np.searchsorted(text[counts], np.arange(len(offsets))).astype(np.int32)
        return [pa.ListArray.from_arrays(pa.array(edges), pa.StructArray.from_arrays([pa.array(a[counts]), pa.array(b[counts])], ["key_a", "key_b"]))]

    found = spans.map_texts(docs.select(F.col("doc_id").cast("long"), "text"), keys, [T.StructField("lines", T.ArrayType(pair))], ["doc_id"])
    return found.select("doc_id", F.explode("lines").alias("line")).select("line.key_a", "line.key_b", "doc_id").distinct()


@dataclass(frozen=True)
class LineStore:
    """One state of the store; changes write a new state and leave this one as it is."""

    spark: SparkSession
    path: str | None = None

    def _read(self, name: str, schema: str) -> DataFrame:
        if self.path is None:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(f"{self.path}/{name}")

    @property
    def references(self) -> DataFrame:
        return self._read("references", _REFERENCES)

    @property
    def common(self) -> DataFrame:
        """Lines of at least five documents: key, number of documents, last document."""
        return self._read("common", "key_a long, key_b long, documents long, last_doc long")

    @property
    def filters(self) -> DataFrame:
        return self._read("filters", "shard int, content binary")

    def add(self, docs: DataFrame) -> LineStore:
        """The store after adding documents; ids that it has already are extended."""
        return self._change(self.references.union(line_references(docs)).distinct() if self.path else line_references(docs))

    def remove(self, doc_ids: DataFrame) -> LineStore:
        """The store without the documents in column ``doc_id``."""
        gone = doc_ids.select(F.col("doc_id").alias("__gone")).distinct()
        return self._change(self.references.join(gone, F.col("doc_id").eqNullSafe(F.col("__gone")), "left_anti"))

    def _change(self, references: DataFrame) -> LineStore:
        new = LineStore(self.spark, fresh_dir(self.spark, "line-store"))
        references.write.parquet(f"{new.path}/references")
        counts = new.references.groupBy("key_a", "key_b").agg(F.count("*").alias("documents"), F.max("doc_id").alias("last_doc"))
        counts.where(F.col("documents") >= LEAST_DOCUMENTS).write.parquet(f"{new.path}/common")
        keys = ["key_a", "key_b"]
        shard = F.pmod("key_b", F.lit(SHARDS)).cast("int").alias("shard")
        moves = new.common.join(self.common, keys, "left_anti").select(shard, "key_a", F.lit(True).alias("new"))
        moves = moves.union(self.common.join(new.common, keys, "left_anti").select(shard, "key_a", F.lit(False)))
        held = new.common.select(shard, "key_a", F.lit(None).cast("boolean").alias("new"))

        def update(key: tuple, old: pa.Table, rows: pa.Table) -> pa.Table:
            keys, new = rows.column("key_a").to_numpy(), rows.column("new").to_pylist()

            def pick(kind: bool | None) -> np.ndarray:
                return keys[np.array([x is kind for x in new], bool)]

            own = CuckooFilter.from_bytes(old.column("content")[0].as_py()) if len(old) else CuckooFilter()
            own.remove(pick(False))
            size = len(own.table)
            fits = own.add(pick(True))
            while not fits:
                size *= 2
                own = CuckooFilter(np.zeros((size, _SLOTS), np.uint16))
                fits = own.add(pick(None))
            return pa.table({"shard": pa.array([key[0].as_py()], pa.int32()), "content": pa.array([own.to_bytes()], pa.binary())})

        both = self.filters.groupBy("shard").cogroup(moves.union(held).groupBy("shard"))
        both.applyInArrow(update, "shard int, content binary").write.parquet(f"{new.path}/filters")
        return new

    def repeated(self, references: DataFrame) -> DataFrame:
        """The references to common lines that another, later document also holds."""
        salt = F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)).cast("int").alias("salt")
        rows = references.select("*", F.pmod("key_b", F.lit(SHARDS)).cast("int").alias("shard"), salt)
        filters = self.filters.withColumn("salt", F.explode(F.array(*map(F.lit, range(SALTS)))))

        def ask(own: pa.Table, rows: pa.Table) -> pa.Table:
            rows = rows.select(["key_a", "key_b", "doc_id"])
            if not len(own) or not len(rows):
                return rows.slice(0, 0)
            return rows.filter(pa.array(CuckooFilter.from_bytes(own.column("content")[0].as_py()).contains(rows.column("key_a").to_numpy())))

        likely = filters.groupBy("shard", "salt").cogroup(rows.groupBy("shard", "salt")).applyInArrow(ask, _REFERENCES)
        return likely.join(self.common, ["key_a", "key_b"]).where(~F.col("doc_id").eqNullSafe(F.col("last_doc"))).select("key_a", "key_b", "doc_id")


def without_repeated_lines(docs: DataFrame, store: LineStore, references: DataFrame | None = None) -> DataFrame:
    """doc_id, text without repeated lines, n_lines before and n_dropped, for every row of ``docs``.

    A common line stays only in the last document of the store that holds it.
    Pass ``references`` if the lines of ``docs`` are at hand already.
    """
    gone = store.repeated(line_references(docs) if references is None else references)
    gone = gone.groupBy(F.col("doc_id").alias("__id")).agg(F.collect_list("key_a").alias("gone"))
    source = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    source = source.join(gone, F.col("doc_id").eqNullSafe(F.col("__id")), "left").select("doc_id", "text", "gone")

    def clean(batches):
        for batch in batches:
            for at, to, data, offsets in spans.slices(batch.column(1)):
                starts, ends, text, counts, key, _ = _lines(data, offsets)
                lists = batch.column(2).slice(at, to - at)
                of = np.repeat(np.arange(to - at), np.nan_to_num(np.asarray(pa.compute.list_value_length(lists).to_numpy(zero_copy_only=False), float)).astype(int))
                dropped = counts & np.isin(_of_text(key, text), _of_text(lists.flatten().to_numpy().astype(np.int64), of))
                edges = np.searchsorted(text, np.arange(to - at + 1))
                raw, texts = data.tobytes(), []
                for k in range(to - at):
                    a, b = edges[k], edges[k + 1]
                    if dropped[a:b].any():
                        stay = np.flatnonzero(~dropped[a:b]) + a
                        texts.append(b"\n".join(raw[x:y] for x, y in zip(starts[stay].tolist(), ends[stay].tolist(), strict=True)))
                    else:
                        texts.append(raw[offsets[k] : offsets[k + 1]])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, to - at), pa.array(texts, pa.binary()).cast(pa.string()), pa.array(np.diff(edges), pa.int64()), pa.array(np.bincount(text[dropped], minlength=to - at), pa.int64())],
                    ["doc_id", "text", "n_lines", "n_dropped"],
                )

    return source.mapInArrow(clean, "doc_id long, text string, n_lines long, n_dropped long")


def repeated_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines before and after cleaning every document, with a digest of the text that stays."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    store = LineStore(spark).add(docs)
    clean = without_repeated_lines(docs, store, store.references)
    return clean.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
