"""Token-id files: independent zstandard frames with a seek table.

Each file holds the ids of consecutive documents as little-endian 16- or
32-bit integers, cut into frames of whole documents. Two skippable frames
follow: the document table (an Arrow stream with document id, frame and number
of ids) and, last, the seek table of the public seekable zstandard layout:
compressed size, plain size and checksum of every frame. Any zstandard tool
unpacks a file to plain ids; readers here open only the frames they need and
check each against its checksum.

Null and empty texts give just the end id. Rows sharing a document id, nulls
included, stay separate documents next to each other, ordered by text; null
ids come first.
"""

from __future__ import annotations

import os
import struct
import uuid
import zlib
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinelake.llm import spans
from cinelake.workspace import fresh_dir

FRAME_BYTES = 1 << 18
DOCUMENT_TABLE = 0x184D2A50
SEEK_TABLE = 0x184D2A5E
SEEK_MAGIC = 0x8F92EAB1
#: Pieces and ids that an encoder remembers; when the ids are full, it starts afresh.
_SLOTS = 1 << 21
_POOL = 1 << 23


def _one_of(*ranges: tuple[int, int]) -> np.ndarray:
    table = np.zeros(256, bool)
    for low, high in ranges:
        table[low : high + 1] = True
    return table


_PLAIN = _one_of((0x21, 0x7E))
_LEAD = _one_of((0xC3, 0xDF))  # first byte of two-byte characters, none of which is white space
_LETTER = _one_of((65, 90), (97, 122))
_POINT = _one_of(*((ord(c), ord(c)) for c in ".,;:!?"))


def _take(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The ranges ``values[start : start + size]``, one after the other."""
    upto = np.cumsum(sizes)
    return values[np.repeat(starts - (upto - sizes), sizes) + np.arange(int(upto[-1]) if len(upto) else 0)]


def cut_points(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Positions at which byte-level tokenizers split every text, whatever stands around.

    These are: the end of a word; before the last white-space character ahead
    of a word, and after it unless it is a space; between a letter and a
    following stop or comma. Where a character might be Unicode white space,
    nothing is cut. The borders of texts are included.
    """
    n = len(data)
    white = np.concatenate([spans.WHITE[data], [False, False]])
    word = np.concatenate([_PLAIN[data] | _LEAD[data], [False, False]])
    lead = _LEAD[data]
    ended = np.zeros(n + 1, bool)  # at i: the character before i is surely none of white space
    ended[1:] = _PLAIN[data]
    ended[2:] |= lead[:-1]
    letter = np.zeros(n + 1, bool)
    letter[1:] = _LETTER[data]
    letter[2:] |= (data[:-1] == 0xC3) & (data[1:] != 0x97) & (data[1:] != 0xB7)
    gap = np.zeros(n + 1, bool)
    gap[1:] = white[:n]
    cut = ended & white[: n + 1]
    cut |= gap & white[: n + 1] & word[1:]
    cut[1:] |= gap[1:] & (data != 32) & word[1 : n + 1]
    cut[:n] |= letter[:n] & _POINT[data]
    cut[offsets] = True
    return np.flatnonzero(cut)


class Encoder:
    """Encodes texts piece by piece and remembers the ids of recent pieces.

    Texts are cut where the tokenizer splits them anyway, so the ids of the
    pieces, put together, are the ids of the text.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.line_end = self._ids("\n")
        self.key = np.zeros(_SLOTS, np.uint64)
        self.place = np.zeros(_SLOTS, np.int64)
        self.size = np.zeros(_SLOTS, np.int64)
        self.pool = np.empty(_POOL, np.uint32)
        self.used = 0

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32)

    def _encode_new(self, data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of distinct pieces and the number of ids of each.

        Words, with or without a space before them, are encoded as the lines of
        one text; a line end is always an id of its own there.
        """
        last = starts + sizes - 1
        head = np.where((data[starts] == 32) & (sizes > 1), starts + 1, starts)
        simple = (_PLAIN[data[head]] | _LEAD[data[head]]) & (_PLAIN[data[last]] | _LEAD[data[last - 1]] & (sizes > 1))
        line_ends = np.concatenate([[0], np.cumsum(data == 10)])
        simple &= line_ends[starts] == line_ends[last + 1]
        counts = np.zeros(len(starts), np.int64)
        lines = _take(data, starts[simple], sizes[simple])
        lines = np.insert(lines, np.cumsum(sizes[simple]) - sizes[simple], 10)
        ids = self._ids(lines.tobytes().decode("utf-8", "replace"))
        breaks = np.flatnonzero(ids == self.line_end[0])
        if len(self.line_end) != 1 or len(breaks) != simple.sum():
            raise ValueError("the tokenizer doesn't keep line ends apart; a byte-level one is needed")
        counts[simple] = np.diff(breaks, append=len(ids)) - 1
        others = [data[a : a + n].tobytes().decode("utf-8", "replace") for a, n in zip(starts[~simple].tolist(), sizes[~simple].tolist(), strict=True)]
        found = [x.ids for x in self.tokenizer.encode_batch_fast(others, add_special_tokens=False)]
        counts[~simple] = [len(x) for x in found]
        out = np.empty(int(counts.sum()), np.uint32)
        of_words = np.repeat(simple, counts)
        out[of_words] = ids[ids != self.line_end[0]]
        out[~of_words] = np.fromiter((i for x in found for i in x), np.uint32)
        return out, counts

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids in order, and the number of ids of each text."""
        if not len(data):
            return np.empty(0, np.uint32), np.zeros(len(offsets) - 1, np.int64)
        cuts = cut_points(data, offsets)
        starts, ends = cuts[:-1], cuts[1:]
        hashes = spans.span_hashes(data, starts, ends)
        slot = (hashes & np.uint64(_SLOTS - 1)).astype(np.int64)
        place, size = self.place[slot], self.size[slot]
        new = np.flatnonzero(self.key[slot] != hashes)
        if len(new):
            distinct, first, inverse = np.unique(hashes[new], return_index=True, return_inverse=True)
            first = new[first]
            ids, sizes = self._encode_new(data, starts[first], ends[first] - starts[first])
            if self.used + len(ids) > len(self.pool):
                self.pool = np.concatenate([self.pool[: self.used], np.empty(len(ids) + _POOL, np.uint32)])
            self.pool[self.used : self.used + len(ids)] = ids
            places = self.used + np.cumsum(sizes) - sizes
            place[new], size[new] = places[inverse], sizes[inverse]
            slot = (distinct & np.uint64(_SLOTS - 1)).astype(np.int64)
            self.key[slot], self.place[slot], self.size[slot] = distinct, places, sizes
            self.used += len(ids)
        out = _take(self.pool, place, size)
        counts = np.diff(np.concatenate([[0], np.cumsum(size)])[np.searchsorted(starts, offsets)])
        if self.used > _POOL:
            self.key[:] = 0
            self.pool, self.used = np.empty(_POOL, np.uint32), 0
        return out, counts


@lru_cache(maxsize=1)
def _encoder(path: str) -> Encoder:
    """One encoder a worker process, so that later tasks find the pieces of earlier ones."""
    return Encoder(path)


class FrameWriter:
    """Writes one token file, a frame at a time."""

    def __init__(self, path: str, width: int):
        self.system, self.path = fs.FileSystem.from_uri(path)
        self.system.create_dir(os.path.dirname(self.path), recursive=True)
        self.out = self.system.open_output_stream(self.path, compression=None)
        self.kind = f"<u{width}"
        self.packer = zstandard.ZstdCompressor(level=3, write_checksum=True)
        self.frames: list[tuple[int, int, int]] = []
        self.waiting: list[bytes] = []
        self.size = 0
        self.documents: list[tuple[list, list]] = []
        self.frame_of: list[int] = []

    def add(self, ids: np.ndarray) -> None:
        plain = ids.astype(self.kind).tobytes()
        self.waiting.append(plain)
        self.size += len(plain)
        self.frame_of.append(len(self.frames))
        if self.size >= FRAME_BYTES:
            self.cut()

    def cut(self) -> None:
        if self.waiting:
            plain = b"".join(self.waiting)
            packed = self.packer.compress(plain)
            self.out.write(packed)
            self.frames.append((len(packed), len(plain), xxhash.xxh64(plain).intdigest() & 0xFFFFFFFF))
            self.waiting, self.size = [], 0

    def close(self, doc_ids: pa.Array, counts: np.ndarray) -> None:
        self.cut()
        table = pa.table({"doc_id": doc_ids, "frame": pa.array(self.frame_of, pa.int32()), "n_tokens": pa.array(counts, pa.int64())})
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, table.schema.with_metadata({"kind": self.kind})) as stream:
            stream.write_table(table)
        content = zstandard.compress(sink.getvalue().to_pybytes())
        self.out.write(struct.pack("<II", DOCUMENT_TABLE, len(content)) + content)
        entries = b"".join(struct.pack("<III", *frame) for frame in self.frames)
        self.out.write(struct.pack("<II", SEEK_TABLE, len(entries) + 9) + entries)
        self.out.write(struct.pack("<IBI", len(self.frames), 0x80, SEEK_MAGIC))
        self.out.close()


def read_file(path: str, only: Sequence[int] | None = None) -> Iterator[tuple[int | None, np.ndarray]]:
    """(document id, ids) of a token file in order; with ``only``, of those documents.

    Frames without a requested document are neither read nor unpacked.
    """
    system, place = fs.FileSystem.from_uri(path)
    with system.open_input_file(place) as file:
        size = file.size()
        file.seek(size - 9)
        n, _, magic = struct.unpack("<IBI", file.read(9))
        if magic != SEEK_MAGIC:
            raise ValueError(f"no seek table at the end of {path}")
        file.seek(size - 9 - 12 * n)
        frames = np.frombuffer(file.read(12 * n), "<u4").reshape(n, 3)
        starts = np.concatenate([[0], np.cumsum(frames[:, 0].astype(np.int64))])
        file.seek(int(starts[-1]))
        _, length = struct.unpack("<II", file.read(8))
        table = pa.ipc.open_stream(zstandard.decompress(file.read(length))).read_all()
        kind = table.schema.metadata[b"kind"].decode()
        doc_ids, of, counts = (table.column(c).to_pylist() for c in ("doc_id", "frame", "n_tokens"))
        wanted = None if only is None else set(only)
        at, frame, plain, used = 0, -1, np.empty(0, kind), 0
        for at, doc_id in enumerate(doc_ids):
            if of[at] != frame:
                frame, used, plain = of[at], 0, None
            if wanted is None or doc_id in wanted:
                if plain is None:
                    file.seek(int(starts[frame]))
                    content = zstandard.decompress(file.read(int(frames[frame, 0])), max_output_size=int(frames[frame, 1]))
                    if xxhash.xxh64(content).intdigest() & 0xFFFFFFFF != frames[frame, 2]:
                        raise ValueError(f"frame {frame} of {path} doesn't match its checksum")
                    plain = np.frombuffer(content, kind)
                yield doc_id, plain[used : used + counts[at]]
            used += counts[at]


def write_token_files(docs: DataFrame, out_dir: str, tokenizer: str, end_id: int = 0) -> DataFrame:
    """Encode ``doc_id`` and ``text`` into token files in ascending order of document id.

    Returns one row per file (part, path, n_docs, n_tokens), read back from the
    manifest that is written last: files of lost or repeated tasks never
    appear in it. ``tokenizer`` is the path of a byte-level tokenizer file that
    every machine has.
    """
    ordered = docs.select("doc_id", F.col("text").cast("string")).repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, file, doc_ids, counts = _encoder(tokenizer), None, [], []
        part = TaskContext.get().partitionId()
        path = f"{out_dir}/part-{part:06d}-{uuid.uuid4().hex[:12]}.ids.zst"
        width = 2 if encoder.tokenizer.get_vocab_size() <= 1 << 16 and end_id < 1 << 16 else 4
        for batch in batches:
            for _, _, data, offsets in spans.slices(batch.column(1)):
                file = file or FrameWriter(path, width)
                ids, sizes = encoder.encode(data, offsets)
                upto = np.concatenate([[0], np.cumsum(sizes)])
                for a, b in zip(upto[:-1].tolist(), upto[1:].tolist(), strict=True):
                    file.add(np.append(ids[a:b], np.uint32(end_id)))
                counts.append(sizes + 1)
            doc_ids.append(batch.column(0))
        if file:
            total = np.concatenate(counts)
            file.close(pa.chunked_array(doc_ids).combine_chunks(), total)
            yield pa.RecordBatch.from_pydict({"part": [part], "path": [path], "n_docs": [len(total)], "n_tokens": [int(total.sum())]})

    manifest = f"{out_dir}/manifest"
    columns = "part long, path string, n_docs long, n_tokens long"
    ordered.mapInArrow(write, columns).write.parquet(manifest)
    return docs.sparkSession.read.schema(columns).parquet(manifest)


def token_digests(manifest: DataFrame) -> DataFrame:
    """Per document, read back from the files: place in the id stream, size and checksum of its ids."""
    before = F.coalesce(F.sum("n_tokens").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    files = manifest.withColumn("before", before).select("path", "before")

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                rows = []
                for doc_id, ids in read_file(path):
                    rows.append((doc_id, start, len(ids), zlib.crc32(ids.astype("<u4").tobytes())))
                    start += len(ids)
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*rows, strict=True)], ["doc_id", "start", "n_tokens", "ids_crc32"])

    tasks = max(1, manifest.count())
    return files.repartition(tasks, "path").mapInArrow(digest, "doc_id long, start long, n_tokens long, ids_crc32 long")


def tokenize_documents(docs: DataFrame, out_dir: str, tokenizer: str) -> DataFrame:
    """Write ``docs`` as token files under ``out_dir`` and return what the files hold, per document."""
    return token_digests(write_token_files(docs, out_dir, tokenizer))


def token_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token files of every document, encoded with the byte-level vocabulary in ``TOKENIZER_DIR``."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return tokenize_documents(docs, fresh_dir(spark, "token-files"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
