"""Near-duplicates, repeated passages and repeated lines against brute force."""

from __future__ import annotations

import random
from collections import defaultdict

import numpy as np
import pytest

from cinelake.llm import repeated_passages
from cinelake.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from cinelake.llm.repeated_lines import CuckooFilter, LineStore, without_repeated_lines
from cinelake.llm.repeated_passages import without_repeats
from texts import LOWER, SCHEMA, WORD, documents, unique_documents


def groups(texts: dict[int, str], size: int) -> dict[int, tuple[int, int]]:
    words = {k: WORD.findall(t.translate(LOWER)) for k, t in texts.items()}
    sets = {k: frozenset(tuple(w[i : i + size]) for i in range(max(len(w) - size + 1, min(len(w), 1)))) for k, w in words.items()}
    label = {k: k for k in texts}
    for a in texts:
        for b in texts:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((label[a], label[b]))
                label = {k: low if v == high else v for k, v in label.items()}
    return {k: (len(sets[k]), label[k]) for k in texts}


@pytest.mark.parametrize("size", [2, 5])
def test_near_duplicate_groups_match_all_pairs(spark, size):
    found = near_duplicate_groups(documents(spark), size).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found if r.doc_id is not None} == groups(unique_documents(), size)
    assert len(found) == documents(spark).count()


def test_documents_that_share_a_long_passage_are_linked_only_if_similar(spark):
    pick = random.Random(8)  # texts made up for the test
    passage = " ".join(f"w{k}" for k in range(80))
    texts = {k: passage + "".join(f" own{k}x{j}" for j in range(pick.randint(5, 20))) for k in range(120)}
    texts |= {200 + k: texts[k] + " tail" for k in range(0, 120, 7)}
    base = [f"b{k}" for k in range(150)]
    for k in range(300, 380):
        edits = set(pick.sample(range(150), pick.randint(1, 14)))
        texts[k] = " ".join(f"e{k}x{j}" if j in edits else word for j, word in enumerate(base))
    found = near_duplicate_groups(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), 2).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == groups(texts, 2)


def test_texts_that_share_an_id_are_judged_apart(spark):
    one, two, three = (" ".join(f"{c}{k}" for k in range(60)) for c in "xyz")
    rows = [(7, one), (7, two), (7, two + " end"), (9, two + " tail"), (8, one + " tail"), (3, three), (8, three + " tail"), (None, two + " last")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = near_duplicate_groups(docs).select("doc_id", "component_id", "kept").collect()
    assert sorted(map(tuple, found), key=repr) == sorted(
        [(7, 7, True), (7, 7, True), (7, 7, True), (9, 7, False), (8, 7, False), (3, 3, True), (8, 3, False), (None, 7, False)], key=repr
    )
    kept = [r.text for r in drop_near_duplicates(docs).collect()]
    assert len(kept) == 3 and {t[0] for t in kept} == {"x", "y", "z"}


def test_one_row_of_each_group_stays(spark):
    kept = [r.doc_id for r in drop_near_duplicates(documents(spark)).collect() if r.doc_id is not None]
    assert sorted(kept) == sorted({c for _, c in groups(unique_documents(), 5).values()})
    assert drop_near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0


def test_bytes_of_earlier_hundreds_are_removed(spark):
    docs = documents(spark).where("doc_id IS NOT NULL")
    seen, expect = set(), {}
    for key, text in sorted(unique_documents().items()):
        data = text.encode()
        gone = np.zeros(len(data), bool)
        for at in range(len(data) - 99):
            if data[at : at + 100] in seen:
                gone[at : at + 100] = True
            seen.add(data[at : at + 100])
        expect[key] = bytes(np.frombuffer(data, np.uint8)[~gone])
    assert {r.doc_id: bytes(r.kept) for r in without_repeats(docs).collect()} == expect


def test_a_crowded_group_is_sorted_in_parts(spark):
    pick = random.Random(3)
    shared = pick.randbytes(150)
    rows = [(7, k, 1000, shared[k % 7 :] + bytes([k % 50]) * 60) for k in range(600)]
    rows += [(key, 600 + 10 * key + k, 0, bytes([100 + key]) * (100 + k)) for key in (1, 9) for k in range(3)]
    seen, expect = set(), set()
    for _, doc, place, content in rows:
        for at in range(len(content) - 99):
            if content[at : at + 100] in seen:
                expect.add((doc, place + at))
            seen.add(content[at : at + 100])
    edges = spark.createDataFrame(rows, "key long, doc long, place long, content binary").coalesce(1)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 20)
    try:
        parts = repeated_passages._sorted_repeats(edges, 1 << 10, 1 << 12).cache()
        found = repeated_passages._all_repeats(parts).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert {(r.doc, r.place + k) for r in found for k in range(r.size)} == expect
    assert parts.where("a IS NOT NULL").count() > 0


def cleaned(texts: dict[int, str]) -> dict[int, str]:
    def key(line: str) -> str:
        return line.strip("\x20\x09\x0a\x0b\x0c\x0d").translate(LOWER)

    holders = defaultdict(set)
    for k, text in texts.items():
        for line in text.split("\n"):
            holders[key(line)].add(k)
    return {k: "\n".join(x for x in t.split("\n") if len(key(x)) < 40 or len(holders[key(x)]) < 5 or max(holders[key(x)]) == k) for k, t in texts.items()}


def test_line_store_is_reversible(spark):
    docs = documents(spark).where("doc_id IS NOT NULL")
    texts = unique_documents()
    whole = LineStore(spark).add(docs)
    assert {r.doc_id: r.text for r in without_repeated_lines(docs, whole).collect()} == cleaned(texts)
    last = max(k for k, t in texts.items() if cleaned(texts)[k] == t and k in range(65, 80))
    fewer = whole.remove(docs.where(docs.doc_id == last))
    left = docs.where(docs.doc_id != last)
    assert {r.doc_id: r.text for r in without_repeated_lines(left, fewer).collect()} == cleaned({k: t for k, t in texts.items() if k != last})
    again = fewer.add(docs.where(docs.doc_id == last))
    assert {r.doc_id: r.text for r in without_repeated_lines(docs, again).collect()} == cleaned(texts)


def test_cuckoo_filter_keeps_what_was_added_and_forgets_what_was_removed():
    keys = np.random.Generator(np.random.PCG64(1)).integers(-(1 << 62), 1 << 62, 3000)
    own = CuckooFilter(np.zeros((1024, 4), np.uint16))
    assert own.add(keys[:2000]) and own.contains(keys[:2000]).all()
    assert own.contains(keys[2000:]).mean() < 0.01
    own.remove(keys[:1000])
    assert own.contains(keys[1000:2000]).all() and own.contains(keys[:1000]).mean() < 0.01
