"""Quality rules kept in a ledger of failure bits.

Every rule is evaluated once per document. The ledger stores one bit for each
rule that failed next to the measurements behind it, so any policy (a named
set of rules) is applied later with one bitwise AND, and ablations come from
counting distinct bit patterns instead of reading texts again.

Null and empty texts have no words; they fail ``few_words``. Repeated rows are
judged one by one and alike.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinelake.llm import spans

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_stutters")

#: Rule name to the condition under which a document fails it. The position is the bit.
RULES = {
    "few_words": "n_words < 10",
    "repeated_words": "100 * n_repeat_words > 20 * n_words",
    "many_symbols": "10 * n_symbols > n_words",
    "short_or_long_words": "word_chars < 2 * n_words OR word_chars > 15 * n_words",
    "repeated_lines": "100 * n_dup_lines > 50 * n_lines",
    "stutters": "100 * n_stutters > 30 * n_words",
}

#: Version name to the rules that reject a document under it.
POLICIES = {
    "base": ("few_words", "repeated_words"),
    "v1": tuple(RULES),
}

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True


def _measure(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    n = len(offsets) - 1
    words = spans.find_words(data, offsets)
    n_words = np.bincount(words.text, minlength=n)
    visible = ~spans.WHITE[data]
    chars = spans.per_text(visible & ((data & 0xC0) != 0x80), offsets)
    symbols = spans.per_text(_SYMBOL[data], offsets)

    breaks = np.flatnonzero(data == 10)
    starts = np.sort(np.concatenate([offsets[:-1], breaks + 1]), kind="stable")
    ends = np.sort(np.concatenate([offsets[1:], breaks]), kind="stable")
    seen = np.searchsorted(words.start, starts) < np.searchsorted(words.start, ends)
    starts, ends = starts[seen], ends[seen]
    text = spans.owners(starts, offsets)
    lines = np.bincount(text, minlength=n)
    own = spans.mix(spans.span_hashes(data, starts, ends) + text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    first = np.unique(own, return_index=True)[1]
    repeated = lines - np.bincount(text[first], minlength=n)

    at, hashes = spans.windows(words, 5)
    own = spans.mix(hashes + words.text[at].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    ordered = np.sort(own)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    steps = np.zeros(len(words.hash) + 1, np.int64)
    if len(twice):
        hit = at[twice[np.minimum(np.searchsorted(twice, own), len(twice) - 1)] == own]
        np.add.at(steps, hit, 1)
        np.add.at(steps, hit + 5, -1)
    covered = np.cumsum(steps[:-1]) > 0
    repeats = np.bincount(words.text[covered], minlength=n)
    echo = (words.hash[1:] == words.hash[:-1]) & (words.text[1:] == words.text[:-1])
    stutters = np.bincount(words.text[1:][echo], minlength=n)
    return [n_words, chars, symbols, repeated, repeats, lines, stutters]


def rule_ledger(docs: DataFrame, carry: Sequence[str] = ("doc_id",), text: str = "text") -> DataFrame:
    """The ``carry`` columns with every measurement and ``failures``, a bit per failed rule.

    ``n_lines`` counts lines holding a word, ``n_stutters`` words equal to the
    one before; the other measurements cover the whole text. New columns replace carried ones of the same name.
    """
    fields = [T.StructField(m, T.LongType()) for m in MEASURES]
    measured = spans.map_texts(docs, _measure, fields, [c for c in carry if c != "failures"], text)
    bits = [F.when(F.expr(rule), F.lit(1 << k)).otherwise(F.lit(0)) for k, rule in enumerate(RULES.values())]
    return measured.withColumn("failures", reduce(lambda a, b: a.bitwiseOR(b), bits).cast("long"))


def passes(policy: str = "v1", failures: str = "failures") -> Column:
    """Whether a ledger row fails none of the policy's rules."""
    names = list(RULES)
    mask = sum(1 << names.index(rule) for rule in POLICIES[policy])
    return F.col(failures).bitwiseAND(F.lit(mask).cast("long")) == 0


def accepted(docs: DataFrame, policy: str = "v1", text: str = "text") -> DataFrame:
    """The rows of ``docs`` that pass a policy, with their own columns, whatever these are called."""
    names = [f"__{k}" for k in range(len(docs.columns))]
    ledger = rule_ledger(docs.toDF(*names), names, names[docs.columns.index(text)])
    return ledger.where(passes(policy)).select(*names).toDF(*docs.columns)


def ablation(ledger: DataFrame, policy: str = "v1") -> DataFrame:
    """Per rule of a policy: documents that fail it, and those that it alone rejects.

    Works on counts per bit pattern, of which there are at most two to the
    number of rules.
    """
    names = list(RULES)
    mask = sum(1 << names.index(rule) for rule in POLICIES[policy])
    patterns = ledger.groupBy(F.col("failures").bitwiseAND(F.lit(mask).cast("long")).alias("bits")).agg(F.count("*").alias("n"))
    each = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(1 << names.index(r)).cast("long").alias("bit")) for r in POLICIES[policy]]))
    hit = F.col("bits").bitwiseAND(F.col("r.bit")) != 0
    return (
        patterns.withColumn("r", each)
        .groupBy(F.col("r.rule").alias("rule"))
        .agg(
            F.coalesce(F.sum(F.when(hit, F.col("n"))), F.lit(0)).alias("failed"),
            F.coalesce(F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("n"))), F.lit(0)).alias("rejected_alone"),
        )
    )


def quality_rules_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measurements, failure bits and the verdict of the current policy for every document."""
    ledger = rule_ledger(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return ledger.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~passes("base")).alias("base_failed"), passes("v1").alias("kept"), "failures",
    )
