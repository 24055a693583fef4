"""Rows made up for the tests: odd texts, copies and near copies."""

from __future__ import annotations

import random
import re

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SCHEMA = "doc_id long, text string, lang string, source string, n_words long"


def made_up_documents() -> list[tuple]:
    pick = random.Random(5)
    words = ["".join(pick.choices("abcdeéß", k=pick.randint(2, 7))) for _ in range(400)]
    line = " ".join(pick.choices(words, k=12))
    texts = [" ".join(pick.choices(words, k=pick.randint(12, 160))) for _ in range(60)]
    texts += [texts[0], texts[0], texts[1].upper(), texts[2] + " more", "one " + texts[3]]
    texts += [f"{t[:200]}\n{line}\n{t[200:]}" for t in texts[10:25]]
    texts += [None, "", " \n\t ", "word", "a b", "ab " * 300, "x" * 2000, " " * 500, "Ünï\r\ncode\x0b text ", texts[4] + "\n" + texts[4]]
    rows = [(k, t, "en" if k % 3 else None, ("a", "b", None)[k % 3], 7) for k, t in enumerate(texts)]
    return [*rows, (None, texts[5], None, "a", 7), (None, None, None, None, None), rows[7]]


def documents(spark):
    return spark.createDataFrame(made_up_documents(), SCHEMA).repartition(3)


def unique_documents() -> dict[int, str]:
    return {r[0]: r[1] or "" for r in made_up_documents() if r[0] is not None}
