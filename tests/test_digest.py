"""Row digests tell rows apart exactly as comparing all their columns does."""

from __future__ import annotations

from stratus.operators.latest import row_digest
from stratus.plans import reports


def _rows(spark):
    return spark.createDataFrame(
        [(None, 5.0, ["a", "b"]), (5.0, None, ["a", "b"]), (5.0, None, ["a,b"]), (5.0, None, []), (5.0, None, None),
         (0.0, 1.0, None), (-0.0, 1.0, None), (float("nan"), 1.0, None), (float("nan"), 1.0, None)],
        "a DOUBLE, b DOUBLE, c ARRAY<STRING>")


def test_duplicate_rows_compare_every_column(spark):
    got = reports.duplicate_rows(_rows(spark), "made_up").first()
    assert tuple(got) == ("made_up", 9, 7, 2, 2)


def test_digests_are_short_and_exact(spark):
    digests = [bytes(r[0]) for r in _rows(spark).select(row_digest(_rows(spark))).collect()]
    assert {len(d) for d in digests} == {32} and len(set(digests)) == 8
