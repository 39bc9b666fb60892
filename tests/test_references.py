"""Station lists are checked against the dimension without copying the rows they belong to."""

from __future__ import annotations

import pytest

from stratus.operators import latest_per_key, references
from tests.plans import shuffled_columns


def _rows(spark):
    return spark.createDataFrame([("a", ["S1", "S2", "S2", None], 1), ("b", [], 2), ("c", None, None), ("d", ["S9"], 4)],
                                 "key STRING, stations ARRAY<STRING>, value INT")


def test_only_the_first_element_carries_the_row(spark):
    exploded = references._exploded(_rows(spark), ["key"], "stations")
    assert exploded.count() == 7
    assert exploded.where(f"{references._ROW} IS NOT NULL").count() == 4


def test_lists_are_validated_and_rows_kept(spark):
    dim = spark.createDataFrame([("S1",), ("S2",), ("S2",), (None,)], "station_id STRING")
    got = references.validate_references(_rows(spark), ["key"], "stations", dim, "station_id", dropped_col="dropped")
    assert sorted(map(tuple, got.collect())) == [
        ("a", ["S1", "S2", "S2", "S2", "S2"], 1, 1), ("b", [], 2, 0), ("c", [], None, 0), ("d", [], 4, 1)]


def test_null_keys_keep_their_own_lists(spark):
    rows = spark.createDataFrame([("a", None, ["S1", "S9"]), (None, 1, ["S2"]), (None, None, ["S1", "S2"]), ("a", 1, ["S2", "S1"])],
                                 "city STRING, day INT, stations ARRAY<STRING>")
    dim = spark.createDataFrame([("S1",), ("S2",)], "station_id STRING")
    got = references.validate_references(rows, ["city", "day"], "stations", dim, "station_id")
    assert {tuple(row)[:2]: row["stations"] for row in got.collect()} == {
        ("a", None): ["S1"], (None, 1): ["S2"], (None, None): ["S1", "S2"], ("a", 1): ["S1", "S2"]}


@pytest.fixture
def no_broadcast(spark):
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    yield
    spark.conf.set(name, before)


def test_whole_rows_move_once_with_a_large_dimension(spark, no_broadcast):
    schema = _rows(spark).withColumnRenamed("value", "extraction_date").schema
    schema["key"].nullable = False
    rows = spark.createDataFrame(_rows(spark).collect(), schema).selectExpr("*", "concat(key, '!') AS reading")
    dim = spark.createDataFrame([("S1",)], "station_id STRING")
    checked = references.validate_references(latest_per_key(rows, ["key"]), ["key"], "stations", dim, "station_id")
    moved = [columns for columns in shuffled_columns(checked) if columns & {"reading", references._ROW}]
    assert len(moved) == 1
