"""Periodic runs, collocations and vector search against brute force, on rows made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from cinelake.llm import periodic_runs, phrases, vector_search
from texts import LOWER, SCHEMA, WORD, documents, unique_documents


def runs_of(words: list[str]) -> list[tuple[int, int, int]]:
    found = {}
    for period in range(1, len(words) // 2 + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end > at and end + period - at >= max(12, 2 * period):
                found.setdefault((at, end + period), period)
            at = max(end, at + 1)
    return sorted((a, b - a, p) for (a, b), p in found.items())


def repetitive_texts() -> list[list[str]]:
    pick = random.Random(3)
    texts = []
    for _ in range(300):
        words = [str(pick.randrange(pick.choice((1, 2, 3, 9)))) for _ in range(pick.randint(0, 110))]
        if words and pick.random() < 0.5:
            start = pick.randrange(len(words))
            period = 1 + (len(words) - start) // pick.randint(3, 9)
            words = [w if i < start else words[start + (i - start) % period] for i, w in enumerate(words)]
        texts.append(words)
    short, long = ["a"], ["a", "b"]
    while len(long) < 400:
        short, long = long, long + short
    # a sequence without overlaps, on which weak hashes fail
    parity = [str(k.bit_count() % 2) for k in range(2048)]
    return [*texts, long, parity, ["x"] * 500, (["a"] * 40 + ["b"]) * 5]


def test_runs_and_collapsed_texts_match_brute_force(spark):
    texts = dict(enumerate(repetitive_texts()))
    docs = spark.createDataFrame([(k, " \n".join(w)) for k, w in texts.items()], "doc_id long, text string").repartition(3)
    for row in periodic_runs.periodic_runs(docs).collect():
        words, expected = texts[row.doc_id], runs_of(texts[row.doc_id])
        repeated = {k for start, length, period in expected for k in range(start + period, start + length)}
        assert [tuple(r) for r in row.runs] == expected
        assert row.collapsed == " ".join(w for k, w in enumerate(words) if k not in repeated)


def test_run_report_covers_odd_rows(spark):
    docs = documents(spark)
    rows = periodic_runs.run_report(docs).collect()
    assert len(rows) == docs.count()
    for row in rows:
        runs = runs_of(WORD.findall(unique_documents().get(row.doc_id) or "")) if row.doc_id is not None else []
        if row.doc_id is not None:
            best = min(runs, key=lambda r: (-r[1], r[0], r[2])) if runs else (None,) * 3
            assert (row.n_runs, row.start, row.length, row.period) == (len(runs), *best)
            assert row.exponent_milli == (1000 * best[1] // best[2] if runs else None)


def collocations_of(rows: list[tuple], least: int, top: int) -> list[tuple]:
    counts, totals, out = defaultdict(Counter), Counter(), []
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals["und" if lang is None else lang] += len(words)
            for k in range(1, 6):
                counts["und" if lang is None else lang].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    for lang, n in counts.items():
        often = {p: a for p, a in n.items() if len(p) > 1 and a >= least}
        inner = {p[i : i + k] for p, a in often.items() for k in range(2, len(p)) for i in range(len(p) - k + 1) if a == n[p[i : i + k]]}
        found = []
        for p, a in often.items():
            if p not in inner:
                score, k = min((1000 * a * totals[lang] // (n[p[:k]] * n[p[k:]]), k) for k in range(1, len(p)))
                found.append((" ".join(p), a, n[p[:k]], n[p[k:]], totals[lang], score))
        found.sort(key=lambda r: (-r[5], -r[1], r[0].encode()))
        out += [(lang, rank, *r) for rank, r in enumerate(found[:top], 1)]
    return sorted(out)


def spoken_rows() -> list[tuple]:
    pick = random.Random(4)
    words = ["new", "York", "City", "é", "of", "the", "a-b", "end"]
    texts = [" ".join(pick.choices(words, [9, 9, 5, 3, 20, 30, 2, 2], k=pick.randint(1, 60))) for _ in range(200)]
    texts += ["once upon a time there, was\tone  KING! once upon a time"] * 30 + [None, "", " .,; ", "stuck " * 90]
    return [(t, ("en", None, "de")[k % 3]) for k, t in enumerate(texts)]


@pytest.mark.parametrize("caution", [0.25, 1e9])
def test_collocations_match_brute_force_whatever_is_proposed(spark, monkeypatch, caution):
    # with the larger value the sample proposes nothing, so that every phrase is found by expansion
    monkeypatch.setattr(phrases, "CAUTION", caution)
    docs = spark.createDataFrame([(*r, 7) for r in spoken_rows()], "text string, lang string, n long").repartition(4)
    found = phrases.collocations(phrases.frequent_phrases(docs, 12), 40)
    assert sorted(tuple(r) for r in found.collect()) == collocations_of(spoken_rows(), 12, 40)


def made_up_vectors() -> list[tuple]:
    pick = np.random.default_rng(6)
    centres = pick.normal(size=(5, 8))
    rows = [(k, [float(x) for x in centres[k % 5] + pick.normal(size=8) / 9]) for k in range(1500)]
    rows += [(1500 + k, rows[k][1]) for k in range(0, 300, 3)]
    return [*rows, (5000, [0.0] * 8), (5100, None), (5200, [1.0, None]), (5300, [float("nan")] * 8), (5400, [float("inf")] * 8), (None, [9.0] * 8), rows[0], (5500, [2.0, 1.0]), (5600, [3e6] * 8)]


def test_search_matches_brute_force(spark):
    vectors = spark.createDataFrame([(*r, 1.0) for r in made_up_vectors()], "vec_id long, embedding array<double>, score double").repartition(5)
    whole = {k: np.pad(np.floor(1024 * np.array(v)).astype(np.int64), (0, 8 - len(v))) for k, v in made_up_vectors() if k is not None and v and None not in v and np.isfinite(v).all()}
    expected = []
    for k in (q for q in whole if q % 100 == 0):
        others = sorted((-int(v @ whole[k]), i) for i, v in whole.items() if i != k)[:10]
        expected += [(k, rank, i, -s) for rank, (s, i) in enumerate(others, 1)]
    found = vector_search.top_matches(vectors.where("vec_id % 100 = 0"), vectors)
    assert sorted(tuple(r) for r in found.collect()) == sorted(expected)


def test_clustered_vectors_are_mostly_skipped():
    pick = np.random.default_rng(7)
    vectors = np.repeat(np.eye(16), 512, axis=0) + pick.normal(size=(16 * 512, 16)) / 100
    index = vector_search.BlockIndex(np.arange(len(vectors)), vectors)
    scored = []
    index.vectors = type("Counted", (np.ndarray,), {"__getitem__": lambda self, key: scored.append(key) or np.asarray(self)[key]})(index.vectors.shape, index.vectors.dtype, index.vectors)
    index.search(np.array([-1]), vectors[:1], 10)
    assert len(scored) < len(index.high) / 4


def test_empty_tables_give_empty_results(spark):
    docs = spark.createDataFrame([], SCHEMA)
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert periodic_runs.run_report(docs).count() == 0
    assert phrases.collocations(phrases.frequent_phrases(docs)).count() == 0
    assert vector_search.top_matches(vectors, vectors).count() == 0
