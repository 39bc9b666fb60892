"""The filter report against applying the filters one after the other, on documents made up for the test."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import permutations

import pytest

from stratus.llm.filter_audit import audit_filters

SCHEMA = "doc_id long, text string, source string, id long, part string, failed int, document string"


@pytest.fixture(scope="module")
def rows():
    """Texts that fail any set of filters, in three parts, with copies across parts and odd values."""
    chance = random.Random(8)
    texts = []
    for _ in range(150):
        words = chance.choice([[f"w{n}" for n in range(500)], ["é", "b", "C"]])
        words = chance.choices(words, k=chance.choice([3, 199, 200, 260]))
        texts.append(" ".join(words) + chance.choice(["", "", " A" * 9, " $", " |x"]))
    texts += chance.choices(texts, k=60) + [None, "", None, "\n \t", "É" * 5, "x " * 50_000]
    chance.shuffle(texts)
    return [(n, text, chance.choice(["web", "books", None]), 1, "extra", 3, "extra") for n, text in enumerate(texts)]


def by_applying(rows, labels) -> set:
    seen, masks = set(), []
    for doc_id, text, source, *_ in rows:
        text = text or ""
        words = re.findall(r"[^ \t-\r]+", text)
        masks.append((source or "", doc_id, {name for name, fails in {
            "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text), "D": re.search(r"[#$%&*|]", text),
            "E": text in seen}.items() if fails}))
        seen.add(text)
    report, total = [], Counter()
    for part in {source for source, _, _ in masks}:
        for order in permutations("ABCDE"):
            left = [(doc_id, failed) for source, doc_id, failed in masks if source == part]
            everyone = left
            for step, name in enumerate(order, 1):
                removed = [doc_id for doc_id, failed in left if name in failed]
                left = [(doc_id, failed) for doc_id, failed in left if name not in failed]
                total[part, name] += len(removed)
                report.append((part, "".join(order), step, len(left), len(removed),
                               sum(name in failed for _, failed in everyone) - len(removed),
                               sum(failed == {name} for _, failed in everyone),
                               sum(labels.get(doc_id, (0, 0))[0] for doc_id in removed),
                               sum(labels.get(doc_id, (0, 0))[1] for doc_id in removed)))
    return {(*row, total[row[0], row[1][row[2] - 1]]) for row in report}


def test_report_matches_applying_the_filters(spark, rows):
    labels = {n: (n % 2, int(n % 5 == 0)) for n in range(0, len(rows), 3)}
    table = spark.createDataFrame([(key, *value) for key, value in labels.items()] + [(1, None, None)],
                                  "doc_id long, quality int, toxic int")
    found = [tuple(row) for row in audit_filters(spark.createDataFrame(rows, SCHEMA), table).collect()]
    assert len(found) == 3 * 120 * 5 and set(found) == by_applying(rows, labels)


def test_repeated_and_missing_ids(spark):
    """Rows that share the smallest id are no repeats of each other; rows without an id never are."""
    table = spark.createDataFrame([(1, "a", "x"), (1, "a", "x"), (2, "a", "x"), (None, "a", "x")], "doc_id long, text string, source string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    first = audit_filters(table, labels).where("filter_order = 'EABCD' AND step = 1").first()
    assert (first["removed"], first["kept"]) == (1, 3)
    assert audit_filters(table.limit(0), labels).count() == 0
