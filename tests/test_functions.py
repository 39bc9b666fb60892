"""Column functions on small inputs, including boundaries and odd strings."""

from __future__ import annotations

import datetime as dt
import hashlib
import urllib.parse

from pyspark.sql import functions as F

from stratus import functions as fn


def test_moon_phase_boundaries(spark):
    values = [0.0, 0.1, 0.25, 0.3, 0.5, 0.6, 0.75, 0.9, 1.0, -0.1, 1.01, None]
    df = spark.createDataFrame([(v,) for v in values], "m DOUBLE")
    got = [r["label"] for r in df.select(fn.moon_phase_label("m").alias("label")).collect()]
    assert got == fn.MOON_PHASES + [fn.MOON_PHASES[-1], None, None, None]


def test_whole_hour_offset_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame([(-3.5,), (4.5,), (5.75,), (-3.0,), (None,)], "t DOUBLE")
    got = [r[0] for r in df.select(fn.whole_hour_offset("t")).collect()]
    assert got == [-4, 5, 6, -3, None]


def test_city_from_address_untrimmed(spark):
    df = spark.createDataFrame([("X ,A,B",), ("NoComma",), (",A",)], "a STRING")
    assert [r[0] for r in df.select(fn.city_from_address("a")).collect()] == ["X ", "NoComma", ""]


def test_split_conditions_exact(spark):
    df = spark.createDataFrame([("Rain, Overcast",), ("Rain,Overcast",), ("Clear ",), ("",), (None,)], "c STRING")
    got = [r[0] for r in df.select(fn.split_conditions("c")).collect()]
    assert got == [["Rain", "Overcast"], ["Rain,Overcast"], ["Clear "], [""], None]


def test_measurement_id_matches_md5_of_text(spark):
    names = ["São Paulo", "São Paulo", "Natal ", ""]
    df = spark.createDataFrame([(dt.datetime(2024, 3, 1), n) for n in names], "d TIMESTAMP_NTZ, c STRING")
    got = [r[0] for r in df.select(fn.measurement_id("d", "c")).collect()]
    want = [hashlib.md5(f"2024-03-01 00:00:00-{n}".encode()).hexdigest() for n in names]
    assert got == want and len(set(got)) == 4


def test_percent_encoding_matches_python_quote(spark):
    addresses = ["São Paulo,SP,Brasil", "a b*c~d/e+f", "Zürich,ZH,Schweiz", "x'y(z)!"]
    df = spark.createDataFrame([(a,) for a in addresses], "a STRING")
    got = [r[0] for r in df.select(fn.percent_encode("a")).collect()]
    assert got == [urllib.parse.quote(a, safe="/") for a in addresses]


def test_resolve_window_rules(spark):
    rows = [(dt.datetime(2024, 3, 4, 0, 0), None, None),
            (dt.datetime(2024, 3, 4, 23, 30), dt.date(2024, 1, 5), None),
            (dt.datetime(2024, 3, 4), dt.date(2024, 1, 5), dt.date(2024, 1, 9))]
    df = spark.createDataFrame(rows, "ld TIMESTAMP, s DATE, e DATE")
    s, e = fn.resolve_window("ld", "s", "e")
    got = [(r[0], r[1]) for r in df.select(s, e).collect()]
    assert got == [(dt.date(2024, 3, 1), dt.date(2024, 3, 3)), (dt.date(2024, 1, 5), dt.date(2024, 1, 5)),
                   (dt.date(2024, 1, 5), dt.date(2024, 1, 9))]


def test_lag_days_floors(spark):
    day_ms = 86_400_000
    base = 19723 * day_ms  # 2024-01-01 00:00 UTC
    rows = [(base, dt.date(2024, 1, 1)), (base + day_ms - 1, dt.date(2024, 1, 1)),
            (base + 31 * day_ms, dt.date(2024, 1, 1)), (base - 1, dt.date(2024, 1, 1))]
    df = spark.createDataFrame(rows, "e BIGINT, d DATE")
    assert [r[0] for r in df.select(fn.lag_days("e", "d")).collect()] == [0, 0, 31, -1]


def test_batch_id_and_request_path(spark):
    df = spark.createDataFrame([("São Paulo,SP,Brasil", dt.date(2024, 3, 1), dt.date(2024, 3, 3))],
                               "a STRING, s DATE, e DATE")
    r = df.select(fn.batch_id("s", "e"), fn.request_path("a", "s", "e")).first()
    assert r[0] == "20240301_20240303"
    assert r[1] == "timeline/S%C3%A3o%20Paulo%2CSP%2CBrasil/2024-03-01/2024-03-03"


def test_batch_id_is_null_without_both_bounds(spark):
    df = spark.createDataFrame([(None, dt.date(2024, 3, 3))], "s DATE, e DATE")
    assert df.select(fn.batch_id("s", "e")).first()[0] is None


def test_seed_address_rejects_null_parts(spark):
    df = spark.createDataFrame([("A", "B", "C"), ("A", None, "C")], "c STRING, s STRING, k STRING")
    assert [r[0] for r in df.select(fn.seed_address("c", "s", "k")).collect()] == ["A,B,C", None]


def test_snapshot_timestamp_is_utc_midnight(spark):
    df = spark.createDataFrame([(dt.date(2024, 3, 1),)], "d DATE")
    assert df.select(F.unix_seconds(fn.to_snapshot_timestamp("d"))).first()[0] == 1709251200
