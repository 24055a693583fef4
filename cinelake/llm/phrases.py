"""Phrases whose words keep company more often than chance, counted exactly from a sample's proposals.

Counting every sequence of up to five words takes a row for almost each of them,
though few are frequent. So a sample of all places in the texts proposes phrases. A
full pass then counts the proposed phrases and their negative border: all
phrases that weren't proposed though both their first and last words but one
were. A frequent phrase can only be missing where a border phrase
turned out frequent; further passes then count the phrases that it opens, until
none is left. The counts are exact whatever the sample holds.

Proposals are kept as a table of bits of fixed size, so nothing that is
broadcast grows with the corpus. Phrases that share a bit by chance are counted
too and fall out by their counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinelake.llm import spans
from cinelake.workspace import fresh_dir

LONGEST = 5
SAMPLE = 8
#: A phrase is proposed at this share of the count that its frequency would give in the sample.
CAUTION = 0.25
TABLE_BITS = 27
# Bits are put together from pieces of 4 KB, as Spark's bitmap functions make them.
PIECE_BITS = 1 << 15
SLICE_BYTES = 1 << 21

BREAKS = np.zeros(256, bool)
BREAKS[[*b".,;:!?\n\x0b\x0c\r"]] = True
GAPS = BREAKS.copy()
GAPS[[9, 32]] = True


def _words(data: np.ndarray, offsets: np.ndarray) -> spans.Words:
    """Words of lower-cased texts; ``text`` numbers the pieces between punctuation marks."""
    words = spans.find_words(data, offsets, gaps=GAPS)
    words.text = words.text + np.cumsum(BREAKS[data])[words.start]
    return words


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, pa.Array]]:
    for batch in batches:
        for at, to, data, offsets in spans.slices(batch.column(0), SLICE_BYTES):
            yield spans.LOWER[data], offsets, batch.column(1).slice(at, to - at)


def _has(table: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    bit = hashes >> np.uint64(64 - TABLE_BITS)
    return table[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8) & 1 == 1


def _table(hashes: DataFrame, column: str = "hash") -> np.ndarray:
    """The bits of all hashes; its size is fixed by ``TABLE_BITS``."""
    bit = F.shiftrightunsigned(column, 64 - TABLE_BITS)
    pieces = hashes.groupBy((bit / PIECE_BITS).cast("int").alias("piece")).agg(F.bitmap_construct_agg((bit % PIECE_BITS).cast("long")).alias("bits"))
    table = np.zeros((1 << TABLE_BITS) // 8, np.uint8).reshape(-1, PIECE_BITS // 8)
    for row in pieces.toLocalIterator():
        table[row.piece] = np.frombuffer(row.bits, np.uint8)
    return table.ravel()


def _proposals(texts: DataFrame, least: int) -> DataFrame:
    """Hashes of the phrases that occur ``least`` times in a sample of all places in the texts."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for data, offsets, _ in _slices(batches):
            words = _words(data, offsets)
            places = spans.mix(np.arange(len(words.hash), dtype=np.uint64) + np.uint64(len(data) << 32))
            chosen = np.flatnonzero(places % np.uint64(SAMPLE) == 0)
            hashes, counts = np.unique(np.concatenate([spans.windows(words, k, chosen)[1] for k in range(1, LONGEST)]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(counts)], ["hash", "n"])

    return texts.mapInArrow(count, "hash long, n long").groupBy("hash").agg(F.sum("n").alias("n")).where(F.col("n") >= least)


def _counts(texts: DataFrame, known: Broadcast, past: Broadcast | None) -> DataFrame:
    """(lang, words, phrase, n) of all phrases that ``known`` opens and ``past`` didn't.

    The first pass also counts single words, and all words of a language under a null phrase.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for data, offsets, langs in _slices(batches):
            words = _words(data, offsets)
            codes = langs.dictionary_encode()
            lang = codes.indices.to_numpy()[spans.owners(words.start, offsets)]
            sizes = words.end - words.start + 1
            spaced = np.append(data, np.uint8(32))[spans.ranges(words.start, sizes)]
            place = np.concatenate([[0], np.cumsum(sizes)])
            spaced[place[1:] - 1] = 32
            if past is None:
                totals = np.bincount(lang, minlength=len(codes.dictionary))
                yield _rows(codes.dictionary, np.arange(len(totals)), 0, pa.nulls(len(totals), pa.string()), totals)
            first, hashes = spans.windows(words, 1)
            fresh = np.full(len(first), past is None)
            for k in range(1, LONGEST + 1):
                if k > 1:
                    # phrases whose parts without the last and without the first word are known
                    first, hashes = spans.windows(words, k, np.flatnonzero(opened[:-1] & opened[1:]))
                    fresh = ~(before[first] & before[first + 1])
                if fresh.any():
                    own = spans.mix(hashes[fresh] + lang[first[fresh]].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
                    _, once, counts = np.unique(own, return_index=True, return_counts=True)
                    at = first[fresh][once]
                    yield _rows(codes.dictionary, lang[at], k, _texts(spaced, place[at], place[at + k] - 1), counts)
                has = _has(known.value, hashes)
                opened, before = np.zeros((2, len(words.hash) + 1), bool)
                opened[first[has]] = True
                if past is not None:
                    has &= ~fresh
                    before[first[has]] = _has(past.value, hashes[has])

    found = texts.mapInArrow(count, "lang string, words int, phrase string, n long")
    return found.groupBy("lang", "words", "phrase").agg(F.sum("n").alias("n"))


def _texts(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    places = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int32)
    return pa.StringArray.from_buffers(len(starts), pa.py_buffer(places), pa.py_buffer(data[spans.ranges(starts, ends - starts)]))


def _rows(langs: pa.Array, lang: np.ndarray, k: int, phrases: pa.Array, counts: np.ndarray) -> pa.RecordBatch:
    columns = [langs.take(pa.array(lang)), pa.array(np.full(len(lang), k, np.int32)), phrases, pa.array(counts.astype(np.int64))]
    return pa.RecordBatch.from_arrays(columns, ["lang", "words", "phrase", "n"])


def _hashed(phrases: DataFrame) -> DataFrame:
    """Add each phrase's hash, the same that its places in the texts have."""
    names = [*phrases.columns, "hash"]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, to, data, offsets in spans.slices(batch.column(2)):
                words = spans.find_words(data, offsets, gaps=GAPS)
                sizes = np.bincount(words.text, minlength=to - at)
                hashes = np.zeros(to - at, np.uint64)
                for k in range(1, LONGEST + 1):
                    first, found = spans.windows(words, k)
                    whole = sizes[words.text[first]] == k
                    hashes[words.text[first[whole]]] = found[whole]
                yield pa.RecordBatch.from_arrays([*batch.slice(at, to - at).columns, pa.array(hashes.view(np.int64))], names)

    return phrases.mapInArrow(add, "lang string, words int, phrase string, n long, hash long")


def frequent_phrases(docs: DataFrame, least: int = 100) -> DataFrame:
    """(lang, words, phrase, n): every phrase of one to five words that occurs ``least`` times in a language.

    Phrases don't cross punctuation marks or line ends; A-Z count as a-z. Rows
    with ``words`` 0 and a null phrase hold the number of all words of a
    language. Null texts are empty, a null ``lang`` is ``und``, repeated rows count
    each time.
    """
    spark = docs.sparkSession
    root = fresh_dir(spark, "phrases")
    texts = docs.select("text", F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"))
    known = _table(_proposals(texts, max(1, int(CAUTION * least / SAMPLE))))
    past, turn = None, 0
    while True:
        tables = spark.sparkContext.broadcast(known), None if past is None else spark.sparkContext.broadcast(past)
        counted = _counts(texts, *tables).where((F.col("n") >= least) | (F.col("words") == 0))
        _hashed(counted).write.parquet(f"{root}/{turn}")
        for table in filter(None, tables):
            table.unpersist()
        # frequent phrases that were not proposed open longer ones
        found = spark.read.parquet(f"{root}/{turn}").where(F.col("words").between(1, LONGEST - 1))
        more = known | _table(found)
        past, known, turn = known, more, turn + 1
        if np.array_equal(past, known):
            break
    return spark.read.parquet(*[f"{root}/{k}" for k in range(turn)]).drop("hash")


def _part(start: Column | int, size: Column | int) -> Column:
    return F.array_join(F.slice("w", start, size), " ")


def collocations(phrases: DataFrame, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language whose words attract each other most.

    ``phrases`` is what :func:`frequent_phrases` returns. A phrase of two words
    or more is cut in two where its score floor(1000 * a * n / (l * r)) is
    lowest, at the first such cut; a, l and r count the phrase and its parts, n all
    words. Phrases that only occur within a longer frequent one are left out. Ties in the score go
    to the more frequent phrase, then by UTF-8 bytes.
    """
    totals = phrases.where("words = 0").select("lang", F.col("n").alias("total"))
    counts = phrases.where("words > 0").select("lang", "phrase", "n")
    long = phrases.where("words > 1").select("lang", "phrase", "words", F.col("n").alias("a")).withColumn("w", F.split("phrase", " "))
    cuts = long.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
    cuts = cuts.select("lang", "phrase", "a", "k", _part(1, F.col("k")).alias("first"), _part(F.col("k") + 1, F.col("words") - F.col("k")).alias("rest"))
    for part, name in (("first", "l"), ("rest", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(part), F.col("n").alias(name)), ["lang", part])
    # products may pass 64 bits
    wide = {c: F.col(c).cast("decimal(18,0)") for c in ("a", "total", "l", "r")}
    scored = cuts.join(totals, "lang").select("*", (1000 * wide["a"] * wide["total"]).alias("up"), (wide["l"] * wide["r"]).alias("down"))
    lowest = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct(F.expr("up div down").alias("score"), "k", "l", "r", F.col("total").alias("n"))).alias("s"))
    inner = long.where("words > 2").select(
        "lang", F.explode(F.array(_part(1, F.col("words") - 1), _part(2, F.col("words") - 1))).alias("phrase"), "a"
    )
    order = Window.partitionBy("lang").orderBy(F.col("score").desc(), F.col("a").desc(), "phrase")
    kept = lowest.join(inner, ["lang", "phrase", "a"], "left_anti").select("lang", "phrase", "a", "s.l", "s.r", "s.n", "s.score")
    return kept.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def collocations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The leading phrases of each language in ``documents``."""
    return collocations(frequent_phrases(spark.read.parquet(f"{tables_dir}/documents.parquet")))
