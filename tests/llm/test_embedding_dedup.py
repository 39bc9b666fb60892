"""Links and groups of vectors against the comparison of all pairs, on vectors made up for the test."""

from __future__ import annotations

import numpy as np
import pytest

from stratus.llm import embedding_dedup
from stratus.llm.embedding_dedup import find_similar_vectors

SCHEMA = "vec_id long, embedding array<double>, label int, node long, id string"


@pytest.fixture(scope="module")
def vectors():
    """Random vectors, groups of near and exact copies, a chain whose ends are far apart, and unusable rows."""
    chance = np.random.default_rng(2)

    def near(vector, amount):
        return vector + chance.normal(size=len(vector)) * np.linalg.norm(vector) * amount / np.sqrt(len(vector))

    plain = list(chance.normal(size=(300, 32)))
    crowd = [near(plain[0], 0.12) for _ in range(200)]
    chain = [np.cos(n / 8) * np.eye(32)[0] + np.sin(n / 8) * np.eye(32)[1] for n in range(12)]
    kinds = [(vector, n % 3) for n, vector in enumerate(plain)] + [(vector, 0) for vector in crowd]
    kinds += [(plain[5], 2)] * 40 + [(plain[5] * 1e200, 2), (plain[5] * 1e-200, 2), (plain[5], 1), (plain[5], None)]
    kinds += [(vector, 1) for vector in chain]
    rows = [(vector.tolist(), kind) for vector, kind in kinds]
    rows += [(None, 1), ([], 1), ([0.0] * 32, 1), ([0.0] * 32, 1), ([float("nan")] * 32, 1), ([float("inf")] + [1.0] * 31, 1),
             ([None] + [1.0] * 31, 1), (plain[4].tolist() + [0.0], 1), ([1.0], 1), ([2.0], 1)]
    return [(n * 7 % 1009, vector, kind, 1, "extra") for n, (vector, kind) in enumerate(rows)]


def by_all_pairs(rows) -> dict:
    usable = [row for row in rows if row[1] and row[2] is not None and None not in row[1] and np.isfinite(row[1]).all() and any(row[1])]
    units = [np.array(row[1]) / np.abs(row[1]).max() for row in usable]
    units = [vector / np.linalg.norm(vector) for vector in units]
    links, group = {row[0]: 0 for row in rows}, {row[0]: row[0] for row in rows}
    for a, one in enumerate(usable):
        for b, two in enumerate(usable[:a]):
            if one[2] == two[2] and len(one[1]) == len(two[1]) and units[a] @ units[b] >= 0.98:
                links[one[0]] += 1
                links[two[0]] += 1
                ends = group[one[0]], group[two[0]]
                if ends[0] != ends[1]:
                    group = {key: min(ends) if value in ends else value for key, value in group.items()}
    return {key: (links[key], group[key], group[key] == key) for key in links}


def answers(spark, rows) -> dict:
    found = find_similar_vectors(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(found) == len(rows)
    return {row["id"]: (row["n_links"], row["component_id"], row["kept"]) for row in found}


@pytest.mark.parametrize("block", [embedding_dedup.BLOCK, 16])
def test_links_and_groups_match_all_pairs(spark, vectors, block, monkeypatch):
    monkeypatch.setattr(embedding_dedup, "BLOCK", block)
    assert answers(spark, vectors) == by_all_pairs(vectors)


def test_pairs_at_the_limit_are_found(spark):
    """Lone pairs with a cosine just above 0.98, the hardest ones to meet in a bucket, and just below it."""
    chance = np.random.default_rng(9)
    rows = []
    for number in range(1000):
        one, two = np.linalg.qr(chance.normal(size=(64, 2)))[0].T
        cosine = 0.9801 if number < 900 else 0.9799
        rows += [(2 * number, one.tolist(), 1, 1, ""), (2 * number + 1, (cosine * one + np.sqrt(1 - cosine**2) * two).tolist(), 1, 1, "")]
    found = answers(spark, rows)
    linked = [found[2 * number][0] == found[2 * number + 1][0] == 1 for number in range(1000)]
    assert sum(linked[:900]) >= 890 and not any(linked[900:])


def test_rows_without_id_and_empty_table(spark):
    table = spark.createDataFrame([(None, [1.0, 0.0], 1), (5, [2.0, 0.0], 1), (None, [0.0, 1.0], 1), (None, None, None)],
                                  "vec_id long, embedding array<double>, label int")
    rows = sorted(tuple(row) for row in find_similar_vectors(table).fillna(-1).collect())
    assert rows == [(-1, 0, -1, True), (-1, 0, -1, True), (-1, 1, 5, False), (5, 1, 5, True)]
    assert find_similar_vectors(table.limit(0)).count() == 0
