"""Removing passages that already occur earlier in a corpus, found by suffix sorting.

Every byte covered by a string of 100 bytes that also starts earlier goes. To
find those strings, the suffixes of all texts are sorted by their first 100
bytes; of equal ones, all but the earliest are repeats.

The suffixes reach their task as follows. Each one is dealt out by its
minimizer, the smallest hash among the 24-byte strings in its first 100 bytes;
equal suffixes have equal minimizers, and neighbouring ones mostly share theirs,
so a run of neighbours travels as one stretch of text. Runs whose minimizer
occurs nowhere else are done. Of runs with equal text (compared by two 64-bit
hashes together) only the first is looked at further; the others repeat it
whole. What remains, the edges of repeated passages, is dealt out by a second
minimizer too, which splits up groups around very common lines. Groups that are still too
large to sort at once are sorted in parts. What is new in its part is dealt out
once more, by a 128-bit hash of the suffix's 100 bytes, to find the earliest.

Sorting is deep-shallow: a multikey quicksort orders by eight bytes at a time
down to a shallow depth. Groups that still tie share a long prefix and are
ordered by blind tries, which look only at the byte where members branch.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinelake.llm import spans
from cinelake.workspace import fresh_dir

LENGTH = 100
GRAM = 24
SHALLOW = 32
SORT_BYTES = 2 << 20
CROWDED_BYTES = 8 << 20
_SLICE = 1 << 20
_OTHER_VALUES = spans.mix(spans.VALUES + np.uint64(1))
_FACTORS = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)]


def _words(data: np.ndarray, byteorder: str = "<") -> np.ndarray:
    """The eight bytes from each position as one integer; needs eight bytes of padding."""
    return np.ndarray(len(data) - 7, f"{byteorder}u8", buffer=data, strides=(1,))


def minimizer_runs(data: np.ndarray, offsets: np.ndarray, salt: int = 0) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of neighbouring suffixes with one minimizer: first suffix, number of them, minimizer.

    A run ends where the minimizer is found at another place, so the suffixes
    of a run always differ. Only suffixes with ``LENGTH`` bytes left in their
    text count.
    """
    n = len(data) - LENGTH + 1
    if n <= 0:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64)
    eight = _words(np.ascontiguousarray(data))
    grams = len(data) - GRAM + 1
    hashes = least = spans.mix(eight[:grams] * _FACTORS[0] + eight[8 : 8 + grams] * _FACTORS[1] + eight[16 : 16 + grams] * _FACTORS[2] + np.uint64(salt))
    width, whole = 1, LENGTH - GRAM + 1
    while width < whole:
        step = min(width, whole - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    new = np.ones(n, bool)
    new[1:] = (least[1:] != least[:-1]) | (hashes[: n - 1] == least[1:])
    starts = offsets[:-1]
    new[starts[starts < n]] = True
    ends = offsets[1:] - LENGTH + 1
    valid = offsets[:-1] < ends
    stops = ends[valid]
    new[stops[stops < n]] = True
    first = np.flatnonzero(new)
    size = np.diff(first, append=n)
    text = np.searchsorted(offsets, first, "right") - 1
    inside = first < offsets[text + 1] - LENGTH + 1
    first, size = first[inside], size[inside]
    return first, size, least[first]


def _stretch_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, values: np.ndarray = spans.VALUES) -> np.ndarray:
    """Hashes of stretches that may overlap; starts and ends must both ascend. Other byte values give another hash."""
    places = np.concatenate([starts, ends])
    order = np.argsort(places, kind="stable")
    sums = np.empty(len(places), np.uint64)
    sums[order] = spans.prefix_sums(data, places[order], values)
    total = sums[len(starts) :] - sums[: len(starts)]
    return spans.mix(total * spans.unpowers(starts, len(data)) + (ends - starts).astype(np.uint64))


def repeated_suffixes(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Whether each suffix has the same first ``LENGTH`` bytes as one before it in ``starts``."""
    eight = _words(np.concatenate([data, np.zeros(8, np.uint8)]), ">")
    members = np.arange(len(starts))
    group = np.zeros(len(starts), np.int64)
    for depth in range(0, SHALLOW, 8):
        digit = eight[starts[members] + depth]
        order = np.argsort(digit, kind="stable") if depth == 0 else np.lexsort((digit, group))
        members, group = _regroup(members[order], group[order], digit[order])
    repeats = np.zeros(len(starts), bool)
    while len(members):
        members, group = _branch(data, starts, members, group, repeats)
    return repeats


def _regroup(members: np.ndarray, group: np.ndarray, digit: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """New groups of equal digits; members that stand alone are done."""
    new = np.ones(len(members), bool)
    new[1:] = (group[1:] != group[:-1]) | (digit[1:] != digit[:-1])
    group = np.cumsum(new) - 1
    tied = np.bincount(group, minlength=1)[group] > 1 if len(group) else new
    return members[tied], group[tied]


def _branch(data: np.ndarray, starts: np.ndarray, members: np.ndarray, group: np.ndarray, repeats: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One level of the blind tries of all groups.

    The node's depth is the shortest prefix that a member shares with the
    group's first one, and members go down by their byte there. Groups without
    a branch are leaves of equal strings: all but the earliest repeat.
    """
    new = np.ones(len(group), bool)
    new[1:] = group[1:] != group[:-1]
    heads = np.flatnonzero(new)
    group = np.cumsum(new) - 1
    shared = np.empty(len(members), np.int64)
    tail = np.arange(SHALLOW, LENGTH)
    for at in range(0, len(members), 1 << 14):
        own, head = starts[members[at : at + (1 << 14)]], starts[members[heads[group[at : at + (1 << 14)]]]]
        other = data[own[:, None] + tail] != data[head[:, None] + tail]
        shared[at : at + (1 << 14)] = np.where(other.any(axis=1), other.argmax(axis=1) + SHALLOW, LENGTH)
    depth = np.minimum.reduceat(shared, heads)
    leaf = depth[group] == LENGTH
    earliest = np.minimum.reduceat(members, heads)
    repeats[members[leaf & (members != earliest[group])]] = True
    members, group = members[~leaf], group[~leaf]
    digit = data[starts[members] + depth[group]]
    order = np.lexsort((digit, group))
    return _regroup(members[order], group[order], digit[order])


def _keyed(docs: DataFrame) -> DataFrame:
    """Texts with a key that orders them: rows that share an id are told apart by a hash of the text."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    place = F.shiftleft(F.xxhash64(text).bitwiseAND(F.lit(0x3FFFFF).cast("long")), 40)
    return docs.select("doc_id", F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63)).cast("long")).alias("doc"), place.alias("mark"), text.alias("text"))


def _stretches(texts: DataFrame) -> DataFrame:
    """A row for each run: minimizer, hash of its text, document, place (mark plus start), and number of suffixes."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, _, data, offsets in spans.slices(batch.column(2), _SLICE):
                first, size, least = minimizer_runs(data, offsets)
                text = np.searchsorted(offsets, first, "right") - 1
                content = _stretch_hashes(data, first, first + size + LENGTH - 1)
                doc, mark = (batch.column(i).to_numpy()[at + text] for i in range(2))
                columns = [least.view(np.int64), content.view(np.int64), doc, mark + first - offsets[text], size.astype(np.int32)]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], ["least", "content", "doc", "place", "size"])

    return texts.select("doc", "mark", "text").mapInArrow(cut, "least long, content long, doc long, place long, size int")


def _mark_of(place: str) -> Column:
    return F.shiftleft(F.shiftright(place, 40), 40)


def _edges(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """Text of the wanted runs, cut up by a second minimizer: key, document, place, bytes."""
    lists = wanted.groupBy(F.col("doc").alias("__doc"), _mark_of("place").alias("__mark")).agg(F.collect_list(F.struct("place", "size", "least")).alias("runs"))
    source = texts.join(lists, (F.col("doc") == F.col("__doc")) & (F.col("mark") == F.col("__mark"))).select("doc", "mark", "text", "runs")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(len(batch)):
                doc, mark = batch.column(0)[k].as_py(), batch.column(1)[k].as_py()
                _, _, data, _ = next(spans.slices(batch.column(2).slice(k, 1), 1 << 40))
                runs = batch.column(3).slice(k, 1).flatten()
                place, size, least = (runs.field(i).to_numpy() for i in range(3))
                starts = place - mark
                lengths = size + LENGTH - 1
                upto = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)
                joined = data[np.repeat(starts - upto[:-1], lengths) + np.arange(int(upto[-1]))]
                first, n, second = minimizer_runs(joined, upto, salt=1)
                run = np.searchsorted(upto, first, "right") - 1
                key = spans.mix(least.view(np.uint64)[run] + second).view(np.int64)
                raw = joined.tobytes()
                content = [raw[a:b] for a, b in zip(first.tolist(), (first + n + LENGTH - 1).tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(np.full(len(key), doc)), pa.array(place[run] + first - upto[run]), pa.array(content, pa.binary())], ["key", "doc", "place", "content"])

    return source.mapInArrow(cut, "key long, doc long, place long, content binary")


def _sorted_repeats(edges: DataFrame, sort_bytes: int = SORT_BYTES, crowded_bytes: int = CROWDED_BYTES) -> DataFrame:
    """Stretches (doc, place, size) that repeat an earlier suffix among the rows of their key.

    Keys with more than ``crowded_bytes`` are sorted in parts. Suffixes that are
    new in their part come out too, with two hashes (a, b) of their bytes.
    """
    names = ["doc", "place", "size", "a", "b"]

    def flush(table: pa.Table, crowded: bool = False) -> Iterator[pa.RecordBatch]:
        rows = table.combine_chunks()
        doc, place = rows.column("doc").to_numpy(), rows.column("place").to_numpy()
        order = np.lexsort((place, doc))
        content = rows.column("content").take(pa.array(order)).combine_chunks().cast(pa.large_binary())
        _, _, data, offsets = next(spans.slices(content, 1 << 60))
        n = np.diff(offsets) - LENGTH + 1
        run = np.repeat(np.arange(len(n)), n)
        starts = np.repeat(offsets[:-1] - (np.cumsum(n) - n), n) + np.arange(int(n.sum()))
        repeats = repeated_suffixes(data, starts)
        if crowded:
            own, at = starts[~repeats], run[~repeats]
            hashes = [_stretch_hashes(data, own, own + LENGTH, x).view(np.int64) for x in (spans.VALUES, _OTHER_VALUES)]
            columns = [doc[order][at], place[order][at] + own - offsets[at], np.ones(len(own), np.int32), *hashes]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in columns], names)
        found = np.flatnonzero(repeats)
        new = np.ones(len(found), bool)
        new[1:] = (np.diff(found) > 1) | (run[found[1:]] != run[found[:-1]])
        first = found[new]
        size = np.diff(np.flatnonzero(new), append=len(found))
        at = run[first]
        columns = [doc[order][at], place[order][at] + starts[first] - offsets[at], size.astype(np.int32)]
        yield pa.RecordBatch.from_arrays([*(pa.array(x) for x in columns), *[pa.nulls(len(at), pa.int64())] * 2], names)

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: pa.Table | None = None
        crowded: int | None = None

        def out(rows: pa.Table) -> Iterator[pa.RecordBatch]:
            rest = 0 if crowded is None else int(np.searchsorted(rows.column("key").to_numpy(), crowded, "right"))
            if rest:
                yield from flush(rows.slice(0, rest), True)
            if rest < len(rows):
                yield from flush(rows.slice(rest))

        for batch in batches:
            if not len(batch):
                continue
            new = pa.Table.from_batches([batch])
            waiting = pa.concat_tables([waiting, new]) if waiting else new
            if waiting.nbytes >= sort_bytes:
                keys = waiting.column("key").to_numpy()
                last = int(np.searchsorted(keys, keys[-1]))
                if last:
                    yield from out(waiting.slice(0, last))
                    waiting = waiting.slice(last)
                if waiting.nbytes >= crowded_bytes:
                    crowded = int(keys[-1])
                    yield from out(waiting)
                    waiting = None
        if waiting:
            yield from out(waiting)

    return edges.repartition("key").sortWithinPartitions("key").mapInArrow(sort, "doc long, place long, size int, a long, b long")


def _all_repeats(found: DataFrame) -> DataFrame:
    """The stretches of ``_sorted_repeats``, and suffixes new in their part that repeat one of another part."""
    new = found.where("a IS NOT NULL")
    first = new.groupBy("a", "b").agg(F.min(F.struct("doc", "place")).alias("first"), F.count("*").alias("n")).where("n > 1")
    later = new.join(first, ["a", "b"]).where(F.struct("doc", "place") > F.col("first"))
    return found.where("a IS NULL").select("doc", "place", "size").union(later.select("doc", "place", "size"))


def repeated_stretches(texts: DataFrame) -> DataFrame:
    """(doc, place, size): runs of suffixes that repeat earlier ones."""
    path = fresh_dir(texts.sparkSession, "repeated-passages")
    same = Window.partitionBy("least", "content").orderBy("doc", "place")
    near = Window.partitionBy("least")
    first = F.first(F.struct("doc", "place")).over(same)
    runs = _stretches(texts).withColumn("later", F.struct("doc", "place") > first).withColumn("several", F.min("content").over(near) != F.max("content").over(near))
    runs.where("later OR several").select("least", "doc", "place", "size", "later").write.parquet(f"{path}/runs")
    runs = texts.sparkSession.read.parquet(f"{path}/runs")
    _sorted_repeats(_edges(texts, runs.where("NOT later"))).write.parquet(f"{path}/edges")
    return runs.where("later").select("doc", "place", "size").union(_all_repeats(texts.sparkSession.read.parquet(f"{path}/edges")))


def without_repeats(docs: DataFrame) -> DataFrame:
    """Every row of ``docs`` (doc_id, text) with what stays of its text, as bytes.

    Columns: doc_id, n_bytes, n_removed, n_spans (stretches removed) and kept.
    Documents come in the order of their ids, those without one first. Rows that
    share an id count as different texts in the order of a hash; if the text is
    the same too, as one. Null texts are empty; texts under 100 bytes lose
    nothing. A text must be shorter than a terabyte.
    """
    texts = _keyed(docs)
    gone = repeated_stretches(texts).groupBy(F.col("doc").alias("__doc"), _mark_of("place").alias("__mark")).agg(F.collect_list(F.struct("place", "size")).alias("gone"))
    source = texts.join(gone, (F.col("doc") == F.col("__doc")) & (F.col("mark") == F.col("__mark")), "left").select("doc_id", "mark", "text", "gone")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for k in range(len(batch)):
                text = batch.column(2)[k].as_buffer().to_pybytes()
                runs = batch.column(3).slice(k, 1).flatten()
                place, size = runs.field(0).to_numpy() - batch.column(1)[k].as_py(), runs.field(1).to_numpy()
                order = np.argsort(place, kind="stable")
                start, end = place[order], np.maximum.accumulate((place + size + LENGTH - 1)[order]) if len(order) else place
                new = np.ones(len(start), bool)
                new[1:] = start[1:] > end[:-1]
                start, end = start[new], end[np.append(np.flatnonzero(new)[1:] - 1, len(end) - 1)] if len(end) else end
                parts = zip([0, *end.tolist()], [*start.tolist(), len(text)], strict=True)
                rows.append((len(text), int((end - start).sum()), len(start), b"".join(text[a:b] for a, b in parts)))
            if rows:
                kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary()]
                yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(x, t) for x, t in zip(zip(*rows, strict=True), kinds, strict=True))], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return source.mapInArrow(cut, f"doc_id {dict(docs.dtypes)['doc_id']}, n_bytes long, n_removed long, n_spans long, kept binary")


def repeated_passages_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats earlier text, with a digest of the rest."""
    found = without_repeats(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
