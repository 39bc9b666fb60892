"""Phrase scores against plain counting, on rows made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from stratus.llm.collocations import find_collocations, score_phrases, top_collocations

SCHEMA = "doc_id long, text string, lang string, key long, document string, language string"


@pytest.fixture(scope="module")
def documents(spark):
    """Few words in many orders, with fixed phrases, odd blanks, and repeated, empty and long texts."""
    chance = random.Random(5)
    words = ["New", "york", "été", "a", "b", "c", "d", "old\tTown"]
    texts = [chance.choice([" ", "  ", ", ", "\n"]).join(chance.choices(words, k=chance.randint(1, 60)))
             + " in the long run" * chance.randint(0, 2) for _ in range(120)]
    texts += [texts[0], texts[0], None, "", " \t ", "a b " * 100_000, "!?", "one"]
    rows = [(n, text, [None, "en", "fr"][n % 3], 1, "extra", "extra") for n, text in enumerate(texts)]
    return spark.createDataFrame(rows + rows[:1], SCHEMA)


def by_counting(documents, min_count: int) -> dict:
    counts, totals = defaultdict(Counter), Counter()
    for row in documents.collect():
        for piece in re.split(rb"[.,;:!?\n-\r]", (row["text"] or "").encode().lower()):
            words = re.findall(rb"[^ \t]+", piece)
            totals[row["lang"] or "und"] += len(words)
            for size in range(1, 6):
                counts[row["lang"] or "und"].update(tuple(words[n:n + size]) for n in range(len(words) - size + 1))
    found = {}
    for language, seen in counts.items():
        frequent = {phrase: count for phrase, count in seen.items() if len(phrase) > 1 and count >= min_count}
        inside = {phrase[a:b] for phrase, count in frequent.items() for a in range(len(phrase))
                  for b in range(a + 1, len(phrase) + 1) if b - a < len(phrase) and seen[phrase[a:b]] == count}
        for phrase in frequent.keys() - inside:
            score, cut = min((1000 * seen[phrase] * totals[language] // (seen[phrase[:k]] * seen[phrase[k:]]), k)
                             for k in range(1, len(phrase)))
            found[language, b" ".join(phrase).decode()] = (
                seen[phrase], seen[phrase[:cut]], seen[phrase[cut:]], totals[language], score)
    return found


@pytest.mark.parametrize("bits", [{}, {"fingerprint_bits": 8}], ids=["usual", "many collisions"])
def test_phrases_match_plain_counting(documents, bits):
    want = by_counting(documents, 12)
    got = {(row["language"], row["phrase"]): (row["a"], row["l"], row["r"], row["n"], row["score"])
           for row in find_collocations(documents, min_count=12, **bits).collect()}
    assert got == want and ("en", "in the long run") in got and len(got) > 40


def test_ranks_follow_score_count_and_bytes(spark):
    rows = [("en", "b a", 5, 7), ("en", "a é", 5, 7), ("en", "a z", 5, 7), ("en", "c c", 9, 7), ("en", "d d", 1, 8), ("fr", "x y", 1, 1)]
    ranked = top_collocations(spark.createDataFrame(rows, "language string, phrase string, a long, score long"), 4)
    assert {(row["phrase"], row["rank"]) for row in ranked.collect()} == {("d d", 1), ("c c", 2), ("a z", 3), ("a é", 4), ("x y", 1)}


def test_products_beyond_64_bits_are_exact(spark):
    a, l, r, n = 10**12 + 7, 10**13 + 9, 10**13 + 11, 10**15 + 3
    phrases = spark.createDataFrame([("en", 1, l, "p"), ("en", 1, r, "q"), ("en", 2, a, "p q")],
                                    "language string, length long, count long, phrase string")
    row = score_phrases(phrases, spark.createDataFrame([("en", n)], "language string, n long")).first()
    assert row["score"] == 1000 * a * n // (l * r)


def test_empty_table(documents):
    assert find_collocations(documents.limit(0)).count() == 0
