"""Every kind of data check passes on clean input and fails on a bad one."""

from __future__ import annotations

from pyspark.sql import functions as F

from stratus.operators import materialize
from stratus.operators import quality as q
from stratus.plans import quality_suite as qs
from stratus.plans import star
from tests.plans import scanned_columns
from tests.rows import golden_stations, golden_weather


def _tables(spark):
    dim = star.dim_stations(star.stg_stations(golden_stations(spark)))
    stg = star.stg_weather(golden_weather(spark), dim)
    seed = spark.createDataFrame([("São Paulo", "SP", "Brasil"), ("Manaus", "AM", "Brasil"),
                                  ("Natal", "RN", "Brasil")], "city STRING, state STRING, country STRING")
    return {qs.DIM_CITIES: star.dim_cities(seed, stg), qs.DIM_STATIONS: dim, qs.STG: stg,
            qs.FACT: star.fact_weather(stg)}


def test_report_on_worked_example(spark):
    rows = {(r["table_name"], r["check_name"], r["column_name"]): r for r in qs.quality_report(_tables(spark)).collect()}
    assert len(rows) == 36
    failing = {k for k, r in rows.items() if r["status"] != "pass"}
    # Only the station-reference check fails: fact rows with no known station give one NULL orphan.
    assert failing == {("fact_weather_measurement", "station_reference", "stations")}


def test_report_counts_nulls_and_ranges_in_one_scan(spark):
    stored = {name: materialize(spark, table, "test-report") for name, table in _tables(spark).items()}
    scans = scanned_columns(qs.quality_report(stored))
    counted = [columns for columns in scans if "relative_humidity" in columns]
    assert counted and all({"measurement_date", "city_name"} <= columns for columns in counted)


def test_report_on_empty_tables(spark):
    empty = {name: table.limit(0) for name, table in _tables(spark).items()}
    rows = qs.quality_report(empty).collect()
    # Quantiles of nothing lie in no range; everything else counts no failures.
    assert len(rows) == 36 and {r["check_name"] for r in rows if r["failures"] != 0} == {"quantile_between"}
    assert tuple(qs.check_row_count_match(empty[qs.STG], empty[qs.FACT]).first()) == (0, 0, True)


def test_exact_quantile_interpolates(spark):
    df = spark.createDataFrame([(10.0,), (20.0,), (30.0,), (41.0,), (None,)], "v DOUBLE")
    assert abs(df.agg(q.exact_quantile("v", 0.9)).first()[0] - 37.7) < 1e-9


def test_range_and_null_checks_fail(spark):
    df = spark.createDataFrame([(0.0,), (100.0,), (None,), (-0.1,), (100.1,)], "h DOUBLE")
    assert df.agg(q.range_violations("h", 0, 100)).first()[0] == 2
    assert df.agg(q.null_rows(df, "h")).first()[0] == 1


def test_accepted_values_and_relationships(spark):
    df = spark.createDataFrame([("Full Moon",), (None,), ("Blue Moon",)], "moon_phase STRING")
    assert [r[0] for r in qs.check_moon_phase_values(df).collect()] == ["Blue Moon"]
    fact = spark.createDataFrame([("A",), (None,), ("B",)], "city_name STRING")
    cities = spark.createDataFrame([("A",)], "city STRING")
    assert [r[0] for r in qs.check_city_relationship(fact, cities).collect()] == ["B"]


def test_unique_and_row_count(spark):
    t = _tables(spark)
    dup = t[qs.DIM_STATIONS].unionByName(t[qs.DIM_STATIONS].where(F.col("station_id") == "ST1"))
    assert [r["value"] for r in q.unique_violations(dup, "station_id").collect()] == ["ST1"]
    short_fact = t[qs.FACT].limit(4)
    assert qs.check_row_count_match(t[qs.STG], short_fact).first()["passed"] is False


def test_pressure_quantile_only_warns(spark):
    t = _tables(spark)
    t[qs.FACT] = t[qs.FACT].withColumn("sea_level_pressure", F.lit(990.0))
    row = [r for r in qs.quality_report(t).collect() if r["column_name"] == "sea_level_pressure"][0]
    assert row["status"] == "warn" and row["severity"] == "warn"


def test_station_reference_orphans(spark):
    fact = spark.createDataFrame([(["ST9"],), ([],), (["ST1"],)], "stations ARRAY<STRING>")
    dim = spark.createDataFrame([("ST1",)], "station_id STRING")
    got = {r["station_id"]: r["rows"] for r in qs.check_station_references(fact, dim).collect()}
    assert got == {"ST9": 1, None: 1}
