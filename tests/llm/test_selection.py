"""Quality rules, host reputation, benchmark search and source mix."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from cinelake.llm import decontamination, host_reputation, mixing, quality_rules
from texts import SCHEMA, WORD, documents, unique_documents


UPPER = str.maketrans("abcde", "ABCDE")


def measured(text: str) -> tuple[int, ...]:
    words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
    places = defaultdict(list)
    for k in range(len(words) - 4):
        places[tuple(words[k : k + 5])].append(k)
    covered = {k + j for at in places.values() if len(at) > 1 for k in at for j in range(5)}
    return len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(covered)


def test_ledger_measures_whole_texts(spark):
    rows = quality_rules.rule_ledger(documents(spark)).where("doc_id IS NOT NULL").collect()
    assert {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in rows} == {k: measured(t) for k, t in unique_documents().items()}


def test_accepted_rows_keep_columns_with_clashing_names(spark):
    docs = documents(spark)
    kept = quality_rules.accepted(docs)
    assert kept.columns == docs.columns
    assert {r.n_words for r in kept.collect()} == {7}


def test_ablation_counts_documents_per_rule(spark):
    ledger = quality_rules.rule_ledger(documents(spark)).cache()
    found = {r.rule: (r.failed, r.rejected_alone) for r in quality_rules.ablation(ledger).collect()}
    bits = [r.failures for r in ledger.collect()]
    assert found == {name: (sum(b >> k & 1 for b in bits), sum(b == 1 << k for b in bits)) for k, name in enumerate(quality_rules.RULES)}


def test_benchmark_passages_are_found_and_others_left(spark):
    texts = unique_documents()
    item = " ".join(WORD.findall(texts[20])[:30])
    edited = item.split()
    edited[0] = "changed"
    rows = [(1, f"before it, {item.translate(UPPER)}! and after"), (2, " ".join(edited)), (3, texts[21]), (4, None), (5, ""), (6, " ".join(reversed(item.split())))]
    items = spark.createDataFrame([(10, item), (11, None), (12, "too short"), (13, item)], "item_id long, text string")
    found = decontamination.with_matches(spark.createDataFrame(rows, "doc_id long, text string"), items)
    assert {r.doc_id: sorted(m.item_id for m in r.matches) for r in found.collect()} == {1: [10, 13], 2: [10, 13], 3: [], 4: [], 5: [], 6: []}
    assert decontamination.without_benchmark(documents(spark).limit(0), items).count() == 0


def test_texts_shorter_than_the_item_are_compared_whole(spark):
    words = [f"w{k}" for k in range(50)]
    # similarity to the item: 45/46, 37/46 (just enough) and 36/46
    rows = [(n, " ".join(words[:n])) for n in (49, 41, 40, 4)] + [(100, " ".join(words[1:])), (101, " ".join(reversed(words[1:])))]
    items = spark.createDataFrame([(1, " ".join(words)), (2, " ".join(words[::-2] * 2))], "item_id long, text string")
    found = decontamination.with_matches(spark.createDataFrame(rows, "doc_id long, text string"), items).collect()
    assert {r.doc_id: [(m.item_id, m.similarity, m.first_word) for m in r.matches] for r in found if r.matches} == {49: [(1, 45 / 46, 0)], 41: [(1, 37 / 46, 0)], 100: [(1, 45 / 46, 0)]}


def test_mix_meets_targets_exactly_and_texts_agree_with_shares(spark):
    docs = documents(spark)
    shares = mixing.mix_shares(docs)
    rows = shares.join(docs.select("doc_id", "source").distinct(), "doc_id").select("doc_id", "size").distinct()
    assert {r.doc_id: r.size for r in rows.collect()} == {k: len(WORD.findall(t)) for k, t in unique_documents().items()}
    taken = shares.groupBy("source_size", "target").agg(F.sum("taken").alias("taken"), F.max(F.col("taken") - 3 * F.col("size")).alias("over")).collect()
    assert all(abs(r.taken - r.target) <= 2 and r.over <= 0 for r in taken)
    mixed = mixing.mix_documents(docs).agg(F.sum(mixing.word_count())).first()[0]
    assert mixed == sum(r.taken for r in taken)


def test_budgets_reshare_what_small_sources_cannot_take(spark):
    rows = spark.createDataFrame([("a", 10, 5.0), ("b", 100, 1.0), ("c", 890, 1.0), ("d", 0, 9.0)], "source string, source_size long, weight double")
    assert {r.source: r.target for r in mixing.budgets(rows).collect()} == {"a": 30.0, "b": 300.0, "c": 670.0, "d": 0.0}


URLS = [
    ("http://A.example.net/en/x?q#f", "a.example.net", "/en/x", "example.net/en/", "allow"), ("https://a.example.net/fr/", "a.example.net", "/fr/", "net/", "block"),
    ("http://example.com/de/1", "example.com", "/de/1", "example.com/de/", "block"), ("http://x.org/fr/", "x.org", "/fr/", "org/fr/", "allow"),
    ("http://notexample.com/de/1", "notexample.com", "/de/1", None, "allow"), (None, "", "", None, "allow"), ("no url", "", "", None, "allow"), ("http://h?a/b", "h", "", None, "allow"),
]


def test_urls_are_split_and_the_longest_rule_wins(spark):
    pages = spark.createDataFrame([(k, u[0]) for k, u in enumerate(URLS)], "page_id long, url string")
    labels = spark.createDataFrame([], "page_id long, bad int")
    found = host_reputation.judge_urls(pages, labels).orderBy("page_id").collect()
    assert [(r.host, r.path, r.rule, r.verdict) for r in found] == [u[1:] for u in URLS]


def test_hosts_with_many_bad_pages_are_blocked_and_unknown_ones_follow_their_domain(spark):
    rows = [(k, f"http://{'bad' if k % 2 else 'good'}{k % 6}.{'spam' if k % 2 else 'fine'}.org/") for k in range(600)] + [(600, "http://new.spam.org/"), (601, "http://new.fine.org/")]
    labels = spark.createDataFrame([(k, k % 2) for k in range(600)], "page_id long, bad int")
    found = host_reputation.judge_urls(spark.createDataFrame(rows, "page_id long, url string"), labels, rules=()).collect()
    assert {r.page_id: r.share > 0.5 for r in found} == {k: "spam" in u for k, u in rows}
    assert {r.verdict for r in found if "bad" in r.host} == {"block"} and {r.verdict for r in found if "fine" in r.host} == {"allow"}


@pytest.mark.parametrize("job", [mixing.mix_shares, mixing.mix_documents, quality_rules.rule_ledger])
def test_empty_tables_give_empty_results(spark, job):
    assert job(spark.createDataFrame([], SCHEMA)).count() == 0
