"""Vectorised words, lines and 64-bit hashes of many texts at once.

A batch of texts is one UTF-8 byte array plus the offset at which each text
starts. Words are maximal runs of bytes other than space and the control
characters 9 to 13, and never cross texts. Hashes are polynomial prefix sums
modulo 2**64 over random byte values, so the hash of any span costs two
look-ups; memory stays small because prefix sums are made piece by piece.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

PIECE = 1 << 18
SLICE_BYTES = 1 << 20
_MASK = (1 << 64) - 1
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)

WHITE = np.zeros(256, bool)
WHITE[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers one to one, so that every bit depends on all others."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95))
_FORWARD = _powers(_BASE, PIECE)
_BACKWARD = _powers(_INVERSE, PIECE)


def prefix_sums(data: np.ndarray, positions: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Prefix sums of ``values[byte] * base**index`` at ascending positions."""
    out = np.empty(len(positions), np.uint64)
    carry, scale, done = 0, 1, 0
    step = pow(_BASE, PIECE, 1 << 64)
    for at in range(0, len(data) + 1, PIECE):
        part = data[at : at + PIECE]
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(values[part] * _FORWARD[: len(part)], out=sums[1:])
        upto = np.searchsorted(positions, at + PIECE, "left") if at + PIECE <= len(data) else len(positions)
        out[done:upto] = sums[positions[done:upto] - at] * np.uint64(scale) + np.uint64(carry)
        carry = (carry + int(sums[-1]) * scale) & _MASK
        scale = scale * step & _MASK
        done = upto
    return out


def unpowers(positions: np.ndarray, most: int) -> np.ndarray:
    """What prefix sums are multiplied by to forget where a span starts."""
    far = _powers(pow(_INVERSE, PIECE, 1 << 64), most // PIECE + 1)
    return far[positions // PIECE] * _BACKWARD[positions % PIECE]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, lower: bool = False, salt: int = 0) -> np.ndarray:
    """64-bit hash of each span ``data[start:end]``; spans must ascend and not overlap.

    Another ``salt`` gives another, independent hash.
    """
    if not len(starts):
        return np.empty(0, np.uint64)
    values = mix(VALUES + np.uint64(salt)) if salt else VALUES
    values = values[LOWER] if lower else values
    both = prefix_sums(data, np.column_stack([starts, ends]).ravel(), values)
    sums = both[1::2] - both[::2]
    sums *= unpowers(starts, len(data))
    return mix(sums + (ends - starts).astype(np.uint64))


@dataclass
class Words:
    """Words of a batch in order: byte range, index of the text, and hash."""

    start: np.ndarray
    end: np.ndarray
    text: np.ndarray
    hash: np.ndarray


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All integers of the ranges of given starts and lengths, one range after another."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - lengths - starts, lengths)


def owners(starts: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Index of the text that each ascending position lies in."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(np.searchsorted(starts, offsets)))


def find_ends(data: np.ndarray, offsets: np.ndarray, gaps: np.ndarray = WHITE) -> np.ndarray:
    """Position after each word."""
    inside = ~gaps[data]
    after = np.zeros(len(data), bool)
    after[:-1] = inside[1:]
    after[offsets[1:][offsets[:-1] < offsets[1:]] - 1] = False
    return np.flatnonzero(inside & ~after) + 1


def find_words(data: np.ndarray, offsets: np.ndarray, lower: bool = False, gaps: np.ndarray = WHITE) -> Words:
    """The words of all texts; ``gaps`` says which byte values stand between words."""
    inside = ~gaps[data]
    filled = offsets[:-1] < offsets[1:]
    before = np.zeros(len(data), bool)
    before[1:] = inside[:-1]
    before[offsets[:-1][filled]] = False
    start = np.flatnonzero(inside & ~before)
    end = find_ends(data, offsets, gaps)
    text = owners(start, offsets)
    return Words(start, end, text, span_hashes(data, start, end, lower))


def windows(words: Words, size: int, among: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of every run of ``size`` words that lies in one text.

    With ``among``, only of those that begin at one of these words.
    """
    n = len(words.hash) - size + 1
    if n <= 0:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    if among is not None:
        first = among[among < n]
        first = first[words.text[first] == words.text[first + size - 1]]
        total, factor = np.zeros(len(first), np.uint64), _BASE
        for k in range(size):
            total += words.hash[first + k] * np.uint64(factor)
            factor = factor * _BASE & _MASK
        return first, mix(total)
    first = np.flatnonzero(words.text[:n] == words.text[size - 1 :])
    total = np.zeros(n, np.uint64)
    factor = _BASE
    for k in range(size):
        total += words.hash[k : k + n] * np.uint64(factor)
        factor = factor * _BASE & _MASK
    return first, mix(total[first])


def per_text(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Number of set flags (one per byte) in each text."""
    sums = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=sums[1:])
    return sums[offsets[1:]] - sums[offsets[:-1]]


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string column into (from_row, to_row, bytes, offsets) of about ``limit`` bytes.

    Nulls count as empty texts. A text is never cut, so a slice holds one text
    at least.
    """
    if column.null_count:
        column = column.fill_null("")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, places, content = column.buffers()
    if not len(column):
        return
    offsets = np.frombuffer(places, np.int64 if wide else np.int32)[column.offset :][: len(column) + 1].astype(np.int64)
    data = np.frombuffer(content, np.uint8) if content is not None else np.empty(0, np.uint8)
    at = 0
    while at < len(column):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, "right")) - 1)
        yield at, to, data[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at]
        at = to


def map_texts(
    docs: DataFrame,
    compute: Callable[[np.ndarray, np.ndarray], Sequence],
    fields: Sequence[T.StructField],
    carry: Sequence[str],
    text: str = "text",
) -> DataFrame:
    """Add columns computed from the texts of ``docs``, a slice of texts at a time.

    ``compute(bytes, offsets)`` returns one array per field. The result holds
    the columns named in ``carry``, then the new ones; a carried column with
    the name of a new one is left out.
    """
    names = {f.name for f in fields}
    carry = [c for c in carry if c not in names]
    kept = docs.select(*[F.col(f"`{c}`") for c in carry])
    schema = T.StructType([*kept.schema.fields, *fields])
    arrow = to_arrow_schema(schema)
    source = docs.select(*[F.col(f"`{c}`") for c in carry], F.col(f"`{text}`").cast("string").alias("__text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, to, data, offsets in slices(batch.column(len(carry))):
                new = [x if isinstance(x, pa.Array) else pa.array(x, f.type) for x, f in zip(compute(data, offsets), list(arrow)[len(carry) :], strict=True)]
                yield pa.RecordBatch.from_arrays([batch.column(i).slice(at, to - at) for i in range(len(carry))] + new, schema=arrow)

    return source.mapInArrow(run, schema)
