"""Staging, dimensions and fact on small hand-built rows (worked example and edge cases)."""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import functions as F

from stratus import jobs
from stratus.plans import reports, star
from tests.conftest import tables_dir
from tests.rows import (

    SAO_PAULO,
    golden_stations,
    golden_weather,
    station_row,
    stations_df,
    weather_df,
    weather_row,
)


def _fact(spark):
    dim = star.dim_stations(star.stg_stations(golden_stations(spark)))
    return star.fact_weather(star.stg_weather(golden_weather(spark), dim))


def test_worked_example_fact(spark):
    rows = {(r["city_name"], r["measurement_date"].date().isoformat()): r for r in _fact(spark).collect()}
    assert len(rows) == 5
    sp1 = rows[("São Paulo", "2024-03-01")]
    assert sp1["max_temperature"] == 30.0 and sp1["moon_phase"] == "New Moon"
    assert sp1["conditions"] == ["Rain", "Overcast"] and sp1["stations"] == ["ST1", "ST2"]
    assert sp1["fact_weather_measurement_id"] == hashlib.md5("2024-03-01 00:00:00-São Paulo".encode()).hexdigest()
    assert sp1["fact_weather_measurement_id"] == "086cd3a571a3c48f952c7421a5b3c0eb"
    sp2 = rows[("São Paulo", "2024-03-02")]
    assert sp2["max_temperature"] == 32.0 and sp2["moon_phase"] == "First Quarter" and sp2["stations"] == ["ST2"]
    sp3 = rows[("São Paulo", "2024-03-03")]
    assert sp3["moon_phase"] is None and sp3["conditions"] == [] and sp3["stations"] == []
    ma1 = rows[("Manaus", "2024-03-01")]
    assert ma1["moon_phase"] == "Full Moon" and ma1["stations"] == []
    ma2 = rows[("Manaus", "2024-03-02")]
    assert ma2["moon_phase"] == "Waning Crescent" and ma2["stations"] == ["ST3", "ST3"]


def test_worked_example_counts(spark):
    stg_st = star.stg_stations(golden_stations(spark))
    assert stg_st.count() == 8
    dim = star.dim_stations(stg_st)
    assert dim.count() == 3
    stg = star.stg_weather(golden_weather(spark), dim)
    assert stg.count() == 5
    seed = spark.createDataFrame([("São Paulo", "SP", "Brasil"), ("Manaus", "AM", "Brasil"),
                                  ("Natal", "RN", "Brasil")], "city STRING, state STRING, country STRING")
    cities = {r["city"]: r for r in star.dim_cities(seed, stg).collect()}
    assert len(cities) == 3 and cities["Natal"]["latitude"] is None
    assert cities["São Paulo"]["timezone_offset"] == -3


def test_newer_null_replaces_older_value(spark):
    rows = [weather_row("A,X,Y", "2024-01-01", 1, tempmax=10.0), weather_row("A,X,Y", "2024-01-01", 2, tempmax=None)]
    latest = star.latest_observations(weather_df(spark, rows)).collect()
    assert len(latest) == 1 and latest[0]["tempmax"] is None and latest[0]["extraction_date"] == 2


def test_identical_repeats_count_once_and_ties_stay_whole(spark):
    a = weather_row("A,X,Y", "2024-01-01", 5, tempmax=10.0, tempmin=1.0)
    b = weather_row("A,X,Y", "2024-01-01", 5, tempmax=20.0, tempmin=2.0)
    latest = star.latest_observations(weather_df(spark, [a, a, b])).collect()
    assert len(latest) == 1
    assert (latest[0]["tempmax"], latest[0]["tempmin"]) in {(10.0, 1.0), (20.0, 2.0)}


def test_station_lists_null_empty_null_element(spark):
    rows = [weather_row("A,X,Y", "2024-01-01", 1, stations=None),
            weather_row("A,X,Y", "2024-01-02", 1, stations=[]),
            weather_row("A,X,Y", "2024-01-03", 1, stations=[None]),
            weather_row("A,X,Y", "2024-01-04", 1, stations=["S2", None, "S1", "S1", "remote"])]
    st = stations_df(spark, [station_row("S1", "one", "2024-01-01", "A,X,Y", 1),
                             station_row("S2", "two", "2024-01-01", "A,X,Y", 1),
                             station_row("S2", "two renamed", "2024-01-02", "A,X,Y", 1)])
    dim = star.dim_stations(star.stg_stations(st))
    got = {r["measurement_date"].day: r["stations"] for r in star.stg_weather(weather_df(spark, rows), dim).collect()}
    assert got == {1: [], 2: [], 3: [], 4: ["S1", "S1", "S2", "S2"]}


def test_shared_station_ties_keep_one_snapshot(spark):
    st = stations_df(spark, [station_row("S1", "one", "2024-01-01", "A,X,Y", 7, distance=10.0),
                             station_row("S1", "one", "2024-01-01", "B,X,Y", 7, distance=20.0)])
    snaps = star.stg_stations(st).collect()
    assert len(snaps) == 1 and snaps[0]["distance_from_location"] in (10.0, 20.0)
    assert snaps[0]["snapshot_date"] == dt.datetime(2024, 1, 1, 0, 0) or snaps[0]["snapshot_date"].hour == 0


def test_null_station_id_is_its_own_group(spark):
    st = stations_df(spark, [station_row(None, "ghost", "2024-01-01", "A,X,Y", 1),
                             station_row(None, "ghost", "2024-01-01", "A,X,Y", 2)])
    assert star.stg_stations(st).count() == 1


def test_same_named_cities_share_ids(spark):
    rows = [weather_row("Palmas,TO,Brasil", "2024-01-01", 1), weather_row("Palmas,PR,Brasil", "2024-01-01", 1)]
    dim = star.dim_stations(star.stg_stations(stations_df(spark, [station_row("S1", "one", "2024-01-01", "x", 1)])))
    fact = star.fact_weather(star.stg_weather(weather_df(spark, rows), dim)).collect()
    assert len(fact) == 2 and fact[0]["fact_weather_measurement_id"] == fact[1]["fact_weather_measurement_id"]


def test_city_with_two_offsets_gives_two_dimension_rows(spark):
    rows = [weather_row(SAO_PAULO, "2024-01-01", 1, tzoffset=-3.0, latitude=1.0, longitude=1.0),
            weather_row(SAO_PAULO, "2024-06-01", 1, tzoffset=-2.0, latitude=1.0, longitude=1.0)]
    dim = star.dim_stations(star.stg_stations(stations_df(spark, [station_row("S1", "one", "2024-01-01", "x", 1)])))
    seed = spark.createDataFrame([("São Paulo", "SP", "Brasil"), ("Manaus", "AM", "Brasil")],
                                 "city STRING, state STRING, country STRING")
    cities = star.dim_cities(seed, star.stg_weather(weather_df(spark, rows), dim))
    assert cities.where(F.col("city") == "São Paulo").count() == 2
    assert cities.where(F.col("city") == "Manaus").first()["latitude"] is None



def test_reports_read_only_their_columns(spark):
    hottest = jobs.hottest_days_top_k(spark, tables_dir("sf0.001"))._jdf.queryExecution().optimizedPlan()
    assert "Generate explode" not in hottest.toString()
    scan = jobs.hottest_days_top_k(spark, tables_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    read = scan.split("ReadSchema: struct<")[1].split(">")[0]
    assert {field.split(":")[0] for field in read.split(",")} == {"address", "datetime", "extraction_date", "tempmax"}


def test_latest_days_equal_those_of_full_staging(spark):
    dim = star.dim_stations(star.stg_stations(golden_stations(spark)))
    full = reports.latest_weather_per_city(star.stg_weather(golden_weather(spark), dim))
    narrow = reports.latest_weather_per_city(star.stage_latest_days(
        golden_weather(spark), ["tempmax", "tempmin", "precip", "conditions"], dim))
    assert sorted(map(str, narrow.collect())) == sorted(map(str, full.collect())) and full.count() == 2
