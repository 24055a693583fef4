"""Stretches of words that repeat with a fixed period, found in grammar-compressed texts.

A run is a stretch of consecutive words whose smallest period ``q`` fits at least
twice, is at least 12 words long, and can't be extended with that period. Runs
come from templates, stuck generators and copied menus; keeping only the first
period of each collapses them.

Each text is compressed by Re-Pair: pairs of neighbouring symbols that occur
twice or more become a symbol of their own, frequent pairs first, until no pair
repeats. Many pairs are replaced in one turn: an occurrence waits only while it
overlaps one of a more frequent pair. What is left is joined in a balanced
tree. Every run crosses the boundary between the two parts of some symbol and
lies inside it, so runs are searched at the boundary once for each symbol and
copied to all places that the symbol derives. Stretches cut off at a symbol's end are
part of a longer one found elsewhere and merge into it.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from cinelake.llm import spans

LEAST_WORDS = 12
# A run repeats this many words at least, so three on one side of any boundary inside it.
NEAR = 3
CHUNK = 1 << 20
PRIMES = (2147483647, 2147483629)
RUNS = T.ArrayType(T.StructType([T.StructField(name, T.LongType()) for name in ("start", "length", "period")]))


def _alternate(places: np.ndarray) -> np.ndarray:
    """Every other one of each stretch of consecutive places, the first included."""
    at = np.arange(len(places))
    fresh = np.ones(len(places), bool)
    fresh[1:] = np.diff(places) > 1
    return places[(at - np.maximum.accumulate(np.where(fresh, at, 0))) % 2 == 0]


def derivations(symbol: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Where grammar symbols stand: (start, middle, end, rule) of each place, in words.

    ``symbol`` numbers the words so that texts have none in common. Places of
    one rule derive the same words with the same middle.
    """
    start = np.arange(len(symbol))
    end = start + 1
    repeats = np.zeros(len(symbol), bool)
    repeats[:-1] = text[1:] == text[:-1]
    fresh = int(symbol.max(initial=0)) + 1
    nodes: list[tuple[np.ndarray, ...]] = []

    def replace(first: np.ndarray, rule: np.ndarray) -> None:
        nonlocal symbol, start, end, repeats, text
        nodes.append((start[first], end[first], end[first + 1], rule))
        symbol[first] = rule
        end[first] = end[first + 1]
        repeats[first] = repeats[first + 1]
        keep = np.ones(len(symbol), bool)
        keep[first + 1] = False
        symbol, start, end, repeats, text = symbol[keep], start[keep], end[keep], repeats[keep], text[keep]

    folded = np.zeros(int(text.max(initial=-1)) + 1, bool)
    while True:
        at = np.flatnonzero(repeats)
        kinds, kind, counts = np.unique(symbol[at] << 32 | symbol[np.minimum(at + 1, len(symbol) - 1)], return_inverse=True, return_counts=True)
        # a pair that occurs once never becomes part of a repeated one
        often = counts[kind] > 1
        repeats[at[~often]] = False
        at, kind = at[often], kind[often]
        if not len(at):
            break
        rank = np.empty(len(kinds), np.int64)
        rank[np.lexsort((spans.mix(kinds.astype(np.uint64)), counts))] = np.arange(len(kinds))
        order = np.full(len(symbol) + 2, -1)
        order[at + 1] = rank[kind]
        first = _alternate(at[(order[at + 1] >= order[at]) & (order[at + 1] >= order[at + 2])])
        folded[text[first]] = True
        replace(first, fresh + order[first + 1])
        fresh += len(kinds)

    # texts without a repeated pair hold no run
    keep = folded[text] if len(text) else np.zeros(0, bool)
    symbol, start, end, repeats, text = symbol[keep], start[keep], end[keep], repeats[keep], text[keep]
    while len(text):
        place = np.arange(len(text)) - np.searchsorted(text, text)
        first = np.flatnonzero((place[:-1] % 2 == 0) & (text[1:] == text[:-1]))
        if not len(first):
            break
        replace(first, fresh + np.arange(len(first)))
        fresh += len(first)
    if not nodes:
        return (np.empty(0, np.int64),) * 4
    return tuple(np.concatenate(column) for column in zip(*nodes, strict=True))


class _Equality:
    """Compares stretches of words by two independent sums modulo primes."""

    def __init__(self, hashes: np.ndarray) -> None:
        self.parts = []
        for prime in PRIMES:
            powers = np.ones(len(hashes) + 1, np.int64)
            done, step = 1, 1_000_003
            while done < len(powers):
                powers[done : 2 * done] = powers[: len(powers) - done][:done] * step % prime
                done, step = 2 * done, step * step % prime
            values = (hashes % np.uint64(prime)).astype(np.int64) * powers[:-1] % prime
            self.parts.append((prime, powers, np.concatenate([[0], np.cumsum(values) % prime])))

    def same(self, x: np.ndarray, y: np.ndarray, length: int) -> np.ndarray:
        """Whether the ``length`` words from ``x`` on equal those from ``y`` on, for ``x < y``."""
        equal = np.ones(len(x), bool)
        for prime, powers, sums in self.parts:
            equal &= (sums[x + length] - sums[x]) % prime * powers[y - x] % prime == (sums[y + length] - sums[y]) % prime
        return equal

    def reach(self, x: np.ndarray, y: np.ndarray, most: np.ndarray, back: bool = False) -> np.ndarray:
        """How many words agree from ``x`` and ``y`` on, or before them, up to ``most``."""
        found = np.zeros(len(x), np.int64)
        for bit in reversed(range(int(most.max(initial=0)).bit_length())):
            size = 1 << bit
            may = np.flatnonzero(found + size <= most)
            shift = -found[may] - size if back else found[may]
            found[may[self.same(x[may] + shift, y[may] + shift, size)]] += size
        return found


def _crossing(hashes: np.ndarray, start: np.ndarray, middle: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, ...]:
    """Repetitions at the middle of each stretch, cut off at its ends: (stretch, from, to, period)."""
    equality = _Equality(hashes)
    padded = np.concatenate([np.zeros(NEAR, np.uint64), hashes, np.zeros(2 * NEAR, np.uint64)])
    near = sum(padded[k : len(padded) - NEAR + k + 1] * np.uint64(2 * k + 3) ** np.uint64(9) for k in range(NEAR))
    found = []
    sizes = np.cumsum(end - start)
    cuts = np.searchsorted(sizes, np.arange(0, sizes[-1] + CHUNK, CHUNK), "left") if len(sizes) else []
    for a, b in zip(cuts[:-1], np.minimum(np.array(cuts[1:]), len(sizes)), strict=True):
        if a == b:
            continue
        length = end[a:b] - start[a:b]
        other = spans.ranges(start[a:b], length)
        here, before = (np.repeat(near[middle[a:b] + k], length) for k in (NEAR, 0))
        hit = np.flatnonzero((near[other + NEAR] == here) | (near[other] == before))
        node = a + np.searchsorted(np.cumsum(length), hit, "right")
        x, y = np.minimum(other[hit], middle[node]), np.maximum(other[hit], middle[node])
        node, x, y = (v[x < y] for v in (node, x, y))
        high = y + equality.reach(x, y, end[node] - y)
        low = x - equality.reach(x, y, x - start[node], back=True)
        good = high - low >= np.maximum(2 * (y - x), LEAST_WORDS)
        found.append(_smallest_periods(node[good], low[good], high[good], (y - x)[good]))
    if not found:
        return (np.empty(0, np.int64),) * 4
    return tuple(np.concatenate(column) for column in zip(*found, strict=True))


def _smallest_periods(node: np.ndarray, low: np.ndarray, high: np.ndarray, period: np.ndarray) -> tuple[np.ndarray, ...]:
    """A stretch with a period also has its multiples: keep the smallest of each stretch."""
    order = np.lexsort((period, high, low, node))
    node, low, high, period = (v[order] for v in (node, low, high, period))
    new = np.ones(len(node), bool)
    new[1:] = (np.diff(node) != 0) | (np.diff(low) != 0) | (np.diff(high) != 0)
    return node[new], low[new], high[new], period[new]


def find_runs(words: spans.Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All runs of a batch of texts as (from, to, period), by their place among all its words."""
    ids = np.unique(spans.mix(words.hash + words.text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), return_inverse=True)[1]
    start, middle, end, rule = derivations(ids.astype(np.int64), words.text)
    long = end - start >= LEAST_WORDS
    start, middle, end, rule = start[long], middle[long], end[long], rule[long]
    _, once, kind, places = np.unique(rule, return_index=True, return_inverse=True, return_counts=True)
    node, low, high, period = _crossing(words.hash, start[once], middle[once], end[once])
    # copy what was found once to every place of the same rule
    order = np.argsort(kind, kind="stable")
    copies = places[node]
    at = start[order[spans.ranges((np.cumsum(places) - places)[node], copies)]] - np.repeat(start[once][node], copies)
    low, high, period = np.repeat(low, copies) + at, np.repeat(high, copies) + at, np.repeat(period, copies)
    # within one period, stretches that lie in a longer one merge into it
    order = np.lexsort((-high, low, period))
    low, high, period = low[order], high[order], period[order]
    reach = np.maximum.accumulate(high + period * (len(words.hash) + 1))
    whole = np.ones(len(low), bool)
    whole[1:] = high[1:] + period[1:] * (len(words.hash) + 1) > reach[:-1]
    return _smallest_periods(np.zeros(int(whole.sum()), np.int64), low[whole], high[whole], period[whole])[1:]


def _join(data: np.ndarray, words: spans.Words, keep: np.ndarray, n: int) -> pa.Array:
    """The kept words of each text, joined by one space."""
    start, end, text = words.start[keep], words.end[keep], words.text[keep]
    last = np.ones(len(text), bool)
    last[:-1] = text[1:] != text[:-1]
    sizes = end - start + ~last
    out = np.append(data, np.uint8(32))[spans.ranges(start, sizes)]
    out[(np.cumsum(sizes) - 1)[~last]] = 32
    ends = np.concatenate([[0], np.cumsum(np.bincount(text, sizes, n).astype(np.int64))])
    return pa.LargeStringArray.from_buffers(n, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(out)).cast(pa.string())


def _measure(data: np.ndarray, offsets: np.ndarray) -> Sequence:
    n = len(offsets) - 1
    words = spans.find_words(data, offsets)
    counts = np.bincount(words.text, minlength=n)
    first = np.cumsum(counts) - counts
    low, high, period = find_runs(words)
    steps = np.zeros(len(words.hash) + 1, np.int64)
    np.add.at(steps, low + period, 1)
    np.add.at(steps, high, -1)
    text = words.text[low]
    fields = [pa.array(v) for v in (low - first[text], high - low, period)]
    ends = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=n))]).astype(np.int32)
    runs = pa.ListArray.from_arrays(pa.array(ends), pa.StructArray.from_arrays(fields, ["start", "length", "period"]))
    return [counts, runs.cast(to_arrow_type(RUNS)), _join(data, words, np.cumsum(steps[:-1]) == 0, n)]


def periodic_runs(docs: DataFrame, carry: Sequence[str] = ("doc_id",), text: str = "text") -> DataFrame:
    """The ``carry`` columns with ``n_words``, ``runs`` and ``collapsed`` for every row.

    ``runs`` lists (start, length, period) in words, by start and then period.
    ``collapsed`` is the text with its words joined by one space, less those
    that a run holds after its first period. Null and empty texts have no
    words, no runs and an empty result; repeated rows are treated one by one.
    New columns replace carried ones of the same name. A task holds one text
    at a time and some 200 bytes for each of its words.
    """
    fields = [T.StructField("n_words", T.LongType()), T.StructField("runs", RUNS), T.StructField("collapsed", T.StringType())]
    return spans.map_texts(docs, _measure, fields, carry, text)


def run_report(docs: DataFrame) -> DataFrame:
    """Per document: number of runs, the longest one, and digests of all runs and of the collapsed text."""
    longest = "array_max(transform(runs, r -> struct(r.length AS length, -r.start AS start, -r.period AS period)))"
    lines = "array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\\n')), '')"
    found = periodic_runs(docs).withColumn("top", F.expr(longest))
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("top.start")).alias("start"),
        F.col("top.length").alias("length"),
        (-F.col("top.period")).alias("period"),
        F.expr("1000 * top.length div -top.period").alias("exponent_milli"),
        F.sha2(F.expr(lines), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
        "n_words",
    )
