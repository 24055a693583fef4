"""Near-duplicate documents by circulant MinHash and exact verification.

A document's set holds its distinct shingles of five words, or another number of
them, with A-Z lower-cased; a shorter text is one shingle. One permutation spreads the shingles over a circle; a second one, shifted by one
step for each coordinate, ranks them, so a shingle's ranks in all coordinates
are neighbours in one table and the signature is a running minimum of slices.
Documents that agree in one of 64 bands of eight coordinates, and whose sets are
close enough in size, are candidates: a pair at similarity 0.8 escapes all bands
eight times in a million, one at 0.85 once in a billion. Candidates whose
signatures' lowest bits differ in more places than a similarity of 0.8 allows
(5.5 standard deviations above the mean) are let go; links are decided on the
full sets.

Equal sets are joined first and then stand as one. Within a bucket of a band,
documents are compared with one chosen centre, then the still unlinked ones
with more centres each round, until a bucket is one component or every pair of
it that could add a link was compared. So large groups of copies cost a
comparison a member, and no link that matters is left out.

Buckets that are still crowded after the first round mostly hold documents that
share one long passage but aren't similar enough. Their members are dealt anew,
by their rarest shingles: two sets at similarity 0.8 always share one among the
rarest ninth of the smaller set and the rarest fifth of the larger one, and
texts that have only a common passage in common don't.
"""

from __future__ import annotations

from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinelake.llm import spans
from cinelake.operators.graph import connected_components
from cinelake.workspace import fresh_dir

COORDINATES, ROWS = 512, 8
CIRCLE_BITS = 22
PERCENT = 80
#: Words of a shingle, unless the caller wants another number.
WORDS = 5
MOST_BITS = 88
#: A bucket with more members than this after its first round is dealt anew by rare shingles.
CROWD = 16
#: Sets whose rows have no id, or one that another set has too, are numbered from here.
STAND_IN = 1 << 62
_BASE = np.uint64(0x9E3779B97F4A7C15)


@lru_cache(maxsize=1)
def _ranks() -> np.ndarray:
    """Item i holds the ranks of place i on the circle under every shift, as one block of bytes."""
    order = np.random.Generator(np.random.PCG64(7)).permutation(1 << CIRCLE_BITS).astype(np.uint32)
    return np.ndarray(len(order), f"V{4 * COORDINATES}", np.concatenate([order, order[: COORDINATES - 1]]), strides=(4,))


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes of all texts' shingles of ``size`` words in order, ascending in each, and where each text's begin."""
    words = spans.find_words(data, offsets, lower=True)
    first, hashes = spans.windows(words, size)
    text = words.text[first]
    n_words = np.bincount(words.text, minlength=len(offsets) - 1)
    short = np.flatnonzero((n_words > 0) & (n_words < size))
    start, whole = np.searchsorted(words.text, short), np.zeros(len(short), np.uint64)
    for k in range(size - 1):
        more = n_words[short] > k
        whole[more] = spans.mix(whole[more] * _BASE + words.hash[start[more] + k])
    at = np.searchsorted(text, short)
    hashes, text = np.insert(hashes, at, whole), np.insert(text, at, short)
    edges = np.searchsorted(text, np.arange(len(offsets)))
    for a, b in zip(edges[:-1].tolist(), edges[1:].tolist(), strict=True):
        hashes[a:b].sort()
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    return hashes[new], np.searchsorted(text[new], np.arange(len(offsets)))


def _signatures(data: np.ndarray, offsets: np.ndarray, words: int) -> list:
    hashes, edges = shingle_sets(data, offsets, words)
    sizes = np.diff(edges)
    n = len(sizes)
    text = np.repeat(np.arange(n), sizes)
    ranks = _ranks()
    lowest = np.full((n, COORDINATES), 1 << CIRCLE_BITS, np.uint32)
    for at in range(0, len(hashes), 1024):
        own = text[at : at + 1024]
        places = (hashes[at : at + 1024] >> np.uint64(64 - CIRCLE_BITS)).astype(np.int64)
        block = ranks[places].view(np.uint32).reshape(-1, COORDINATES)
        starts = np.flatnonzero(np.diff(own, prepend=-1)).tolist()
        for a, b in zip(starts, [*starts[1:], len(own)], strict=True):
            np.minimum(lowest[own[a]], block[a:b].min(axis=0), out=lowest[own[a]])
    bands = np.zeros((n, COORDINATES // ROWS), np.uint64)
    for k in range(ROWS):
        bands = spans.mix(bands * _BASE + lowest[:, k::ROWS].astype(np.uint64) + np.uint64(1))
    sums = [np.concatenate([[np.uint64(0)], np.cumsum(spans.mix(hashes ^ salt), dtype=np.uint64)]) for salt in (np.uint64(0), _BASE)]
    a, b = (x[edges[1:]] - x[edges[:-1]] for x in sums)
    lists = pa.ListArray.from_arrays(pa.array(np.arange(n + 1, dtype=np.int32) * bands.shape[1]), pa.array(bands.view(np.int64).ravel()))
    bits = np.packbits(lowest & 1, axis=1).view(np.int64)
    sketches = pa.ListArray.from_arrays(pa.array(np.arange(n + 1, dtype=np.int32) * bits.shape[1]), pa.array(bits.ravel()))
    return [sizes, a.view(np.int64), b.view(np.int64), lists, sketches]


_FIELDS = [
    T.StructField("n_shingles", T.LongType()), T.StructField("set_a", T.LongType()), T.StructField("set_b", T.LongType()),
    T.StructField("bands", T.ArrayType(T.LongType())), T.StructField("sketch", T.ArrayType(T.LongType())),
]


def _similar(pairs: DataFrame, texts: DataFrame, words: int) -> DataFrame:
    """The rows of ``pairs`` (src, dst, low, high) for whose sets src and dst reach the similarity; gives low and high."""
    a = texts.select(F.col("node").alias("src"), F.col("text").alias("one"))
    b = texts.select(F.col("node").alias("dst"), F.col("text").alias("other"))
    both = pairs.join(a, "src").join(b, "dst").select("low", "high", "one", "other")

    def compare(batches):
        for batch in batches:
            keep = np.zeros(len(batch), bool)
            for k in range(len(batch)):
                texts = pa.concat_arrays([batch.column(2).slice(k, 1), batch.column(3).slice(k, 1)])
                _, _, data, offsets = next(spans.slices(texts, 1 << 40))
                hashes, edges = shingle_sets(data, offsets, words)
                shared = len(np.intersect1d(hashes[: edges[1]], hashes[edges[1] :], assume_unique=True))
                keep[k] = 100 * shared >= PERCENT * (len(hashes) - shared)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], ["low", "high"]).filter(pa.array(keep))

    return both.mapInArrow(compare, "low long, high long")


def _merged(components: DataFrame, links: DataFrame) -> DataFrame:
    """``components`` (id, component) after links between components, named by their smallest ids (low, high)."""
    ends = links.select(F.col("low").alias("id")).union(links.select("high"))
    joined = connected_components(ends, links.select(F.col("low").alias("src"), F.col("high").alias("dst")))
    moves = joined.select(F.col("id").alias("component"), F.col("component").alias("target"))
    moved = components.join(moves, "component", "left").select("id", F.coalesce("target", "component").alias("component"))
    return moved.union(joined).distinct()


def _leads() -> Column:
    """Whether a bucket's shingle is in the rarest ninth of the set; a link has such a shingle in its smaller set."""
    return F.col("place") <= F.floor(F.col("size") / 9) + 1


def _by_rare_shingles(crowd: DataFrame, texts: DataFrame, words: int, path: str) -> DataFrame:
    """The documents of ``crowd`` (node, size, sketch) in one bucket for each of their rarest shingles.

    Any order of shingles that is the same for all documents finds all links;
    counting how many documents of the crowd hold each makes the buckets small.
    ``place`` is the shingle's place in that order within its document.
    """

    def sets(data: np.ndarray, offsets: np.ndarray) -> list:
        hashes, edges = shingle_sets(data, offsets, words)
        return [pa.ListArray.from_arrays(pa.array(edges.astype(np.int32)), pa.array(hashes.view(np.int64)))]

    field = T.StructField("items", T.ArrayType(T.LongType()))
    held = spans.map_texts(texts.join(crowd.select("node"), "node", "left_semi"), sets, [field], ["node"])
    held.select("node", F.size("items").alias("size"), F.explode("items").alias("bucket")).write.parquet(f"{path}/crowd-shingles")
    held = crowd.sparkSession.read.parquet(f"{path}/crowd-shingles")
    common = held.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    place = F.row_number().over(Window.partitionBy("node").orderBy(F.coalesce("n", F.lit(1)), "bucket"))
    placed = held.join(common, "bucket", "left").withColumn("place", place).where(F.col("n").isNotNull() & (F.col("place") <= F.floor(F.col("size") / 5) + 1))
    placed.select("bucket", "node", "place", _leads().alias("leads")).write.parquet(f"{path}/crowd-places")
    placed = crowd.sparkSession.read.parquet(f"{path}/crowd-places")
    useful = placed.groupBy("bucket").agg(F.count("*").alias("n"), F.max("leads").alias("led")).where("n > 1 AND led").select("bucket")
    return placed.join(useful, "bucket").join(crowd, "node").select("bucket", "node", "size", "sketch", "place")


def _links(spark: SparkSession, members: DataFrame, texts: DataFrame, words: int, path: str) -> DataFrame:
    """Components (id, component) of the similarity links among bucket members (bucket, node, size, sketch)."""
    columns = ["bucket", "node", "size", "sketch", "place"]
    components = texts.select(F.col("node").alias("id"), F.col("node").alias("component")).where(F.lit(False))
    tested = texts.select(F.col("node").alias("src"), F.col("node").alias("dst")).where(F.lit(False))
    members = members.withColumn("place", F.lit(0))
    turn, centres, crowd = 0, 1, None
    while True:
        named = members.join(components.withColumnRenamed("id", "node"), "node", "left").select(*columns, F.coalesce("component", "node").alias("label"))
        open_ = named.groupBy("bucket").agg(F.min("label").alias("low"), F.max("label").alias("high"), F.max(_leads()).alias("led"), F.count("*").alias("filled"))
        named = named.join(open_.where("low < high AND led").select("bucket", "filled"), "bucket")
        named.write.parquet(f"{path}/members-{turn}")
        named = spark.read.parquet(f"{path}/members-{turn}")
        if turn == 1:
            crowd = named.where(F.col("filled") > CROWD).select("node", "size", "sketch").dropDuplicates(["node"])
            named = named.where(F.col("filled") <= CROWD)
        if named.isEmpty():
            if crowd is None or crowd.isEmpty():
                return components
            members, crowd = _by_rare_shingles(crowd, texts, words, path), None
            turn, centres = turn + 1, 16
            continue
        place = F.row_number().over(Window.partitionBy("bucket").orderBy(F.xxhash64("node", F.lit(turn)), "node"))
        chosen = named.where(_leads()).withColumn("turn", place).where(F.col("turn") <= centres).select("bucket", F.col("place").alias("centre_place"), F.col("node").alias("centre"), F.col("label").alias("centre_label"), F.col("size").alias("centre_size"), F.col("sketch").alias("centre_sketch"))
        close = 100 * F.least("size", "centre_size") >= PERCENT * F.greatest("size", "centre_size")
        # a pair is met first at the rarest shingle it shares: only what follows there can be shared too
        most = 1 + F.least(F.col("size") - F.col("place"), F.col("centre_size") - F.col("centre_place"))
        close &= (100 + PERCENT) * most >= PERCENT * (F.col("size") + F.col("centre_size"))
        apart = sum(F.bit_count(F.col("sketch")[k].bitwiseXOR(F.col("centre_sketch")[k])) for k in range(COORDINATES // 64))
        ends = [F.least("node", "centre").alias("src"), F.greatest("node", "centre").alias("dst")]
        labels = [F.least("label", "centre_label").alias("low"), F.greatest("label", "centre_label").alias("high")]
        pairs = named.join(chosen, "bucket").where((F.col("label") != F.col("centre_label")) & close & (apart <= MOST_BITS)).select(*ends, *labels)
        pairs.distinct().join(tested, ["src", "dst"], "left_anti").write.parquet(f"{path}/pairs-{turn}")
        pairs = spark.read.parquet(f"{path}/pairs-{turn}")
        _similar(pairs, texts, words).write.parquet(f"{path}/links-{turn}")
        tested = tested.union(pairs.select("src", "dst"))
        _merged(components, spark.read.parquet(f"{path}/links-{turn}")).write.parquet(f"{path}/components-{turn}")
        components = spark.read.parquet(f"{path}/components-{turn}")
        members = named.join(chosen.select("bucket", F.col("centre").alias("node")), ["bucket", "node"], "left_anti").select(*columns)
        turn, centres = turn + 1, centres * 16


def _number_apart(sets: DataFrame, path: str) -> DataFrame:
    """``sets`` with a ``node`` of its own for each: where several have one doc_id, all but one get another number.

    Those are few, so their table is small and joining it needs no shuffle.
    """
    own = F.struct("set_a", "set_b")
    shared = sets.groupBy("node").agg(F.min(own).alias("keeps"), F.count("*").alias("n")).where("n > 1").select("node", "keeps")
    moved = sets.join(shared, "node").where(own != F.col("keeps")).select("set_a", "set_b", _stand_in().alias("moved"))
    moved.write.parquet(f"{path}/moved")
    moved = sets.sparkSession.read.parquet(f"{path}/moved")
    return sets.join(moved, ["set_a", "set_b"], "left").withColumn("node", F.coalesce("moved", "node"))


def _stand_in() -> Column:
    return F.col("set_a").bitwiseAND(F.lit(STAND_IN - 1).cast("long")).bitwiseOR(F.lit(STAND_IN).cast("long"))


def near_duplicate_groups(docs: DataFrame, words: int = WORDS) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): set size, component and whether it is the one to keep.

    ``component_id`` is the smallest document id reachable over links between sets of
    shingles of ``words`` words. Texts without words have an empty set and stand alone. Rows
    without an id link like others; a group in which no row has one gets a number of at least
    ``STAND_IN`` as ``component_id``. Rows that share an id and a text get the same answer; if
    they share just the id, each is judged by its own text. ``group`` tells apart groups that
    then have the same ``component_id``; it is null for texts that stand alone for lack of words.
    """
    spark = docs.sparkSession
    path = fresh_dir(spark, "near-duplicates")
    keyed = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    signed = spans.map_texts(keyed.withColumn("text_hash", F.xxhash64("text")), partial(_signatures, words=words), _FIELDS, ["doc_id", "text_hash"])
    signed.withColumn("node", F.coalesce("doc_id", _stand_in())).write.parquet(f"{path}/signatures")
    signed = spark.read.parquet(f"{path}/signatures")

    first = F.min(F.struct("node", "text_hash", "doc_id", F.col("n_shingles").alias("size"), "bands", "sketch")).alias("first")
    sets = signed.where("n_shingles > 0").groupBy("set_a", "set_b").agg(first)
    sets.select("set_a", "set_b", "first.*").write.parquet(f"{path}/sets")
    sets = _number_apart(spark.read.parquet(f"{path}/sets"), path)
    rows = sets.select("node", "size", F.posexplode("bands").alias("band", "value")).select("node", "size", F.xxhash64("band", "value").alias("bucket"))
    shared = rows.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1").select("bucket")
    rows.join(shared, "bucket").join(sets.select("node", "sketch"), "node").select("bucket", "node", "size", "sketch").write.parquet(f"{path}/buckets")
    members = spark.read.parquet(f"{path}/buckets")

    wanted = sets.join(members.select("node").distinct(), "node", "left_semi").select("node", "doc_id", "text_hash")
    source = keyed.withColumn("text_hash", F.xxhash64("text"))
    with_ids = source.where("doc_id IS NOT NULL").join(wanted, ["doc_id", "text_hash"])
    without = source.where("doc_id IS NULL").drop("doc_id").join(wanted.where("doc_id IS NULL"), "text_hash")
    with_ids.select("node", "text").union(without.select("node", "text")).dropDuplicates(["node"]).write.parquet(f"{path}/texts")
    components = _links(spark, members, spark.read.parquet(f"{path}/texts"), words, path)

    named = sets.select("set_a", "set_b", F.col("node").alias("id"), "doc_id", "moved").join(components, "id", "left")
    named = named.withColumn("group", F.coalesce("component", "id"))
    ids = named.where("moved IS NOT NULL").groupBy("group").agg(F.min("doc_id").alias("moved_id"))
    named = named.join(ids, "group", "left").select("set_a", "set_b", "group", F.least("group", "moved_id").alias("component"))
    found = signed.join(named, ["set_a", "set_b"], "left").withColumn("component_id", F.coalesce("component", "node"))
    return found.select("doc_id", "text_hash", "n_shingles", "component_id", (F.col("node") == F.col("component_id")).alias("kept"), "group")


def drop_near_duplicates(docs: DataFrame, words: int = WORDS) -> DataFrame:
    """Rows of ``docs`` without near-duplicates of others: one row of each group stays.

    Of texts without words, one row stays for each id and text.
    """
    row = F.struct("doc_id", "text_hash")
    kept = near_duplicate_groups(docs, words).where("kept").groupBy("group", F.when(F.col("group").isNull(), row)).agg(F.min(row).alias("row"))
    kept = kept.select(F.col("row.doc_id").alias("__id"), F.col("row.text_hash").alias("__hash"))
    rows = docs.withColumn("__text_hash", F.xxhash64(F.col("text").cast("string")))
    rows = rows.join(kept, F.col("doc_id").eqNullSafe(F.col("__id")) & (F.col("__text_hash") == F.col("__hash")), "left_semi")
    return rows.dropDuplicates(["doc_id", "__text_hash"]).drop("__text_hash")


def near_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document by pairs of words, and whether the document stays."""
    groups = near_duplicate_groups(spark.read.parquet(f"{tables_dir}/documents.parquet"), words=2)
    return groups.select("doc_id", "n_shingles", "component_id", "kept")
