"""Weekly runs from extraction to the fact, with API answers made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from stratus import jobs
from stratus.plans.extraction import extract_runs, failed_requests, refresh_from_landing
from stratus.plans.incremental import StarTarget
from stratus.plans.weekly import weekly_workflow
from stratus.schemas import API_ATTEMPTS, EXTRACTION_RUNS, LOCATIONS
from stratus.session import new_work_dir
from stratus.sources import landing
from tests.compare import assert_same_rows, spark_rows
from tests.conftest import tables_dir

UTC = dt.timezone.utc
# Run, day of January on which it starts, and its window; runs 1 and 4 request the same days.
RUNS = [(1, 5, 2, 4), (2, 12, 9, 11), (3, 19, 16, 18), (4, 26, 2, 4)]


def january(day: int) -> dt.date:
    return dt.date(2024, 1, day)


def answer(address: str, start: int, temperature: float, stations: tuple = ("S1",)) -> str:
    days = [{"datetime": str(january(start + n)), "tempmax": temperature + n, "stations": list(stations or ("S1",))} for n in range(3)]
    known = {name: {"id": name, "name": name, "latitude": 1, "longitude": 2} for name in stations}
    return json.dumps({"address": address, "latitude": 1, "longitude": 2, "tzoffset": 0, "days": days} | ({"stations": known} if known else {}))


@pytest.fixture(scope="module")
def api(spark):
    """Two towns, one of them listed twice, and four runs: the third stays incomplete, the last has no stations."""
    tries = [(run, town, start, 10.0 * run, 200) for run, _, start, _ in RUNS for town in ("A,X,Y", "B,X,Y")]
    rows = []
    for number, (run, town, start, temperature, status) in enumerate(tries):
        body = answer(town, start, temperature, () if run == 4 else ("S1", f"S{run}"))
        if (run, town) == (3, "B,X,Y"):
            status, body = 200, body[:-9]
        rows.append((number, run, town, january(start), january(start + 2), dt.datetime(2024, 1, 1, run, number, tzinfo=UTC), status, body))
    # A failed first try of run 2, and a first answer of run 1 that was revised later.
    rows.append((90, 2, "A,X,Y", january(9), january(11), dt.datetime(2024, 1, 1, 2, 0, tzinfo=UTC), 429, "Too many requests"))
    rows.append((91, 1, "A,X,Y", january(2), january(4), dt.datetime(2024, 1, 1, 0, 0, tzinfo=UTC), 200, answer("A,X,Y", 2, -50.0)))
    locations = spark.createDataFrame([("A", "X", "Y"), ("B", "X", "Y"), ("B", "X", "Y"), ("C", None, "Y")], LOCATIONS)
    runs = spark.createDataFrame([(run, dt.datetime(2024, 1, day, tzinfo=UTC), "scheduled", january(start), january(end))
                                  for run, day, start, end in RUNS] + [(9, dt.datetime(2024, 2, 1, tzinfo=UTC), "manual", None, None)],
                                 EXTRACTION_RUNS)
    return locations, runs, spark.createDataFrame(rows, API_ATTEMPTS)


def stored(spark, root):
    return [spark_rows(landing.read_batches(spark, root, dataset)) for dataset in (landing.WEATHER, landing.STATIONS)]


def test_runs_land_once_and_repeats_change_nothing(spark, api):
    locations, runs, attempts = api
    root, single = new_work_dir(spark, "test-weekly"), new_work_dir(spark, "test-weekly-single")
    summary = [tuple(row) for row in extract_runs(spark, *api, root).orderBy("run_id").collect()]
    # The twice-listed town is requested and landed twice.
    assert summary == [(1, "20240102_20240104", 3, 0, True, True, 9, 9), (2, "20240109_20240111", 3, 0, True, False, 9, 18),
                       (3, "20240116_20240118", 3, 2, False, False, 0, 0), (4, "20240102_20240104", 3, 0, True, False, 9, 0)]
    weather, stations = once = stored(spark, root)
    assert sum(weather.values()) == 18 and sum(stations.values()) == 18
    assert [(row["run_id"], row["address"], row["outcome"]) for row in failed_requests(spark, root).collect()] == [
        (3, "B,X,Y", "malformed")] * 2
    extract_runs(spark, *api, root)
    assert stored(spark, root) == once
    # Run by run, the last one clears the station rows that the first one landed under the same batch id.
    for number, *_ in RUNS:
        extract_runs(spark, locations, runs.where(f"run_id = {number}"), attempts, single)
    assert stored(spark, single) == once


def test_run_without_locations_lands_nothing(spark, api):
    locations, runs, attempts = api
    root = new_work_dir(spark, "test-weekly-empty")
    rows = extract_runs(spark, locations.limit(0), runs, attempts, root).collect()
    assert len(rows) == 4 and not any(row["landed"] or row["requests"] for row in rows)
    assert stored(spark, root)[0].total() == 0


def test_load_and_refresh_reports_all_checks(spark):
    report = jobs.load_and_refresh(spark, tables_dir("sf0.001")).collect()
    assert len(report) == len({tuple(row[:3]) for row in report}) == 36


def test_refresh_stops_after_a_failed_station_check(spark, api):
    """A renamed station has two dimension rows, so its id is no longer unique."""
    locations, runs, attempts = api
    new_name = F.replace("body", F.lit('"name": "S1"'), F.lit('"name": "new"'))
    renamed = attempts.withColumn("body", F.when(F.col("run_id") == 2, new_name).otherwise(F.col("body")))
    root, target = new_work_dir(spark, "test-refresh"), StarTarget.fresh(spark, "test-refresh-star")
    extract_runs(spark, locations, runs.where("run_id < 3"), renamed, root)
    outcome = refresh_from_landing(spark, target, root, locations)
    assert outcome.stopped_after == "dim_stations" and outcome.failed and outcome.report.count() == 4
    assert not target.exists("stg_weather") and not target.exists("fact_weather_measurement") and not target.exists("dim_cities")


def test_workflow_merges_each_window_as_its_run_saw_it(spark, api):
    locations, runs, attempts = api
    target = StarTarget.fresh(spark, "test-workflow")
    fact = weekly_workflow(spark, target, new_work_dir(spark, "test-workflow-landing"), locations.distinct(), runs, attempts)
    found = {(row["city_name"], row["measurement_date"].day): (row["max_temperature"], row["stations"]) for row in fact.collect()}
    # Run 4 replaced the batch of run 1. Its answers name S1, which run 2 had landed too.
    want = {(town, start + n): (temperature + n, ["S1"]) for town in "AB" for start, temperature in ((2, 40.0), (9, 20.0)) for n in range(3)}
    want |= {(town, 9 + n): (20.0 + n, ["S1", "S2"]) for town in "AB" for n in range(3)}
    assert found == want and fact.count() == len(want)
    log = {row["run"]: (row["mode"], row["status"]) for row in spark.read.parquet(target.path("run_log")).collect()}
    assert log["3"] == ("not landed", "failed") and {log[run][0] for run in "124"} == {"refresh"}
    assert spark.read.parquet(target.path("quality_reports")).groupBy("run_id").count().where("count = 36").count() == 3
