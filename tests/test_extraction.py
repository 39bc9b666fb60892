"""Requests, parallel fetch and landing with a made-up transport (no network)."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from stratus.plans import extraction
from stratus.session import new_work_dir
from stratus.sources import landing
from tests.rows import station_row, stations_df

RUNS = "run_id BIGINT, logical_date TIMESTAMP, run_type STRING, start_date DATE, end_date DATE"


class FakeTransport:
    """Answers every request with a made-up document, except 429 for one city in run 2."""

    def __call__(self, request):
        if request["run_id"] == 2 and request["address"].startswith("Manaus"):
            return 429, "Too many requests"
        days = [{"datetime": request["start_date"].isoformat(), "tempmax": 30}]
        body = {"address": request["address"], "latitude": 1.0, "longitude": 2.0, "tzoffset": -3,
                "days": days, "stations": {"X": {"id": "ST1", "name": "One", "distance": 5}}}
        return 200, json.dumps(body)


def test_failed_request_keeps_its_run_from_landing(spark):
    locations = spark.createDataFrame([("São Paulo", "SP", "Brasil"), ("Manaus", "AM", "Brasil"),
                                       ("Natal", None, "Brasil")], "city STRING, state STRING, country STRING")
    runs = spark.createDataFrame([(1, dt.datetime(2024, 3, 4, tzinfo=dt.timezone.utc), "scheduled", None, None),
                                  (2, dt.datetime(2024, 3, 11, tzinfo=dt.timezone.utc), "scheduled", None, None)],
                                 RUNS)
    root = new_work_dir(spark, "test-extract")
    summary = {r["run_id"]: r for r in extraction.extract_and_land(spark, locations, runs, FakeTransport(),
                                                                   root, 2).collect()}
    assert summary[1]["landed"] and summary[1]["weather_rows"] == 2 and summary[1]["station_rows"] == 2
    assert summary[1]["batch_id"] == "20240301_20240303"
    assert not summary[2]["landed"] and summary[2]["weather_rows"] == 0
    landed = landing.read_batches(spark, root, landing.WEATHER)
    assert landed.count() == 2 and {r["address"] for r in landed.collect()} == {"São Paulo,SP,Brasil",
                                                                                 "Manaus,AM,Brasil"}


def test_requests_skip_incomplete_seed_rows(spark):
    locations = spark.createDataFrame([("São Paulo", "SP", "Brasil"), ("São Paulo", "SP", "Brasil"),
                                       ("Natal", None, "Brasil")], "city STRING, state STRING, country STRING")
    runs = spark.createDataFrame([(7, dt.datetime(2024, 3, 4, tzinfo=dt.timezone.utc), "manual",
                                   dt.date(2024, 1, 5), None)], RUNS)
    rows = extraction.build_requests(locations, runs).collect()
    assert len(rows) == 2
    assert rows[0]["request_path"] == "timeline/S%C3%A3o%20Paulo%2CSP%2CBrasil/2024-01-05/2024-01-05"


class RecoveringTransport(FakeTransport):
    """Answers what ``FakeTransport`` refuses, as on a later try."""

    def __call__(self, request):
        return super().__call__({**request, "run_id": 0})


def test_failed_repeated_and_new_runs_land_once(spark):
    locations = spark.createDataFrame([("São Paulo", "SP", "Brasil"), ("Manaus", "AM", "Brasil")],
                                      "city STRING, state STRING, country STRING")
    first, second = [spark.createDataFrame([(number, dt.datetime(2024, 3, day, tzinfo=dt.timezone.utc), "scheduled",
                                             None, None)], RUNS) for number, day in ((1, 4), (2, 11))]
    root = new_work_dir(spark, "test-extract-again")

    def landed_after(runs, transport):
        summary = extraction.extract_and_land(spark, locations, runs, transport, root, 2).collect()
        rows = landing.read_batches(spark, root, landing.WEATHER).collect()
        return [(row["run_id"], row["landed"]) for row in summary], sorted(str(row["datetime"]) for row in rows)

    old, new = ["2024-03-01"] * 2, ["2024-03-08"] * 2
    assert landed_after(first, FakeTransport()) == ([(1, True)], old)
    assert landed_after(first, FakeTransport()) == ([(1, True)], old)
    assert landed_after(second, FakeTransport()) == ([(2, False)], old)
    assert landed_after(second, RecoveringTransport()) == ([(2, True)], old + new)


@pytest.mark.parametrize("fmt", ["json", "csv"])
def test_emptied_batches_read_as_no_rows(spark, fmt):
    root = new_work_dir(spark, "test-emptied")
    rows = stations_df(spark, [station_row("S1", "one", "2024-01-01", "A,X,Y", 1)])
    landing.write_batches(rows.selectExpr("*", "'a' AS batch_id").unionByName(rows.selectExpr("*", "'b' AS batch_id")),
                          root, landing.STATIONS, fmt)
    landing.write_batches(rows.selectExpr("*", "'b' AS batch_id"), root, landing.STATIONS, fmt,
                          emptied=spark.createDataFrame([("a",), ("c",)], "batch_id string"))
    assert landing.read_batches(spark, root, landing.STATIONS, fmt).collect() == rows.collect()
