"""Validation and flattening of stored API responses (bodies are made up for the tests)."""

from __future__ import annotations

import datetime as dt
import json

from stratus.plans import extraction
from stratus.sources import responses as rs

REQUESTED = dt.datetime(2024, 3, 4, 1, 0, tzinfo=dt.timezone.utc)
SCHEMA = ("response_id BIGINT, run_id BIGINT, address STRING, start_date DATE, end_date DATE, "
          "requested_at TIMESTAMP, status_code INT, body STRING")

GOOD = json.dumps({
    "queryCost": 3, "latitude": -23.5, "longitude": -46.6, "resolvedAddress": "São Paulo, Brasil",
    "address": "São Paulo,SP,Brasil", "timezone": "America/Sao_Paulo", "tzoffset": -3,
    "days": [
        {"datetime": "2024-03-01", "tempmax": 30, "preciptype": ["rain"], "stations": ["ST1", "remote"],
         "tzoffset": -2.0, "severerisk": 10, "conditions": "Rain, Overcast"},
        {"datetime": "2024-03-02", "tempmax": 31.5, "preciptype": None, "stations": None},
    ],
    "stations": {"ST1": {"id": "ST1", "name": "One", "distance": 100, "latitude": -23.4, "longitude": -46.5,
                         "useCount": 0, "quality": 50, "contribution": 0.0},
                 "ST2": {"id": "ST2", "name": "Two", "distance": 200.5}},
})


def _responses(spark, bodies):
    rows = [(i, 1, "São Paulo,SP,Brasil", dt.date(2024, 3, 1), dt.date(2024, 3, 2), REQUESTED, status, body)
            for i, (status, body) in enumerate(bodies)]
    return spark.createDataFrame(rows, SCHEMA)


def test_classification(spark):
    bodies = [(200, GOOD), (200, GOOD + "  \n"), (200, GOOD + " x"), (200, GOOD + "]"), (200, GOOD + "}"),
              (200, GOOD + GOOD), (200, GOOD[:-5]), (200, None), (200, '{"Days": []}'), (200, '{"days": null}'),
              (200, "[1, 2]"), (429, "Too many requests"), (500, GOOD), (200, '{"days": []}')]
    got = {r["response_id"]: (r["outcome"], r["day_count"], r["station_count"])
           for r in extraction.parse_responses(_responses(spark, bodies)).collect()}
    assert got[0] == ("ok", 2, 2) and got[1] == ("ok", 2, 2)
    for i in (2, 3, 4, 5, 6, 7, 8, 9, 10):
        assert got[i] == ("malformed", None, None), i
    assert got[11][0] == "http_error" and got[12][0] == "http_error"
    assert got[13] == ("ok", 0, 0)


def test_flatten_days_and_stations(spark):
    df = _responses(spark, [(200, GOOD), (429, "no")])
    classified = rs.classify_responses(df)
    stamps = rs.run_stamps(df)
    days = {r["datetime"].isoformat(): r for r in rs.flatten_days(classified, stamps).collect()}
    assert set(days) == {"2024-03-01", "2024-03-02"}
    d1 = days["2024-03-01"]
    assert d1["tempmax"] == 30.0 and d1["tzoffset"] == -3.0 and d1["queryCost"] == 3
    assert d1["stations"] == ["ST1", "remote"] and d1["preciptype"] == ["rain"]
    assert d1["extraction_date"] == int(REQUESTED.timestamp() * 1000)
    assert days["2024-03-02"]["stations"] is None and days["2024-03-02"]["humidity"] is None
    st = rs.flatten_stations(classified, stamps).collect()
    assert len(st) == 4
    assert {(r["id"], r["datetime"].isoformat()) for r in st} == {
        ("ST1", "2024-03-01"), ("ST1", "2024-03-02"), ("ST2", "2024-03-01"), ("ST2", "2024-03-02")}
    assert all(r["city"] == "São Paulo,SP,Brasil" for r in st)


def test_response_without_stations_keeps_days(spark):
    body = json.dumps({"address": "A,B,C", "days": [{"datetime": "2024-01-01"}]})
    df = _responses(spark, [(200, body)])
    classified = rs.classify_responses(df)
    assert rs.flatten_days(classified, rs.run_stamps(df)).count() == 1
    assert rs.flatten_stations(classified, rs.run_stamps(df)).count() == 0


def test_key_inventory_finds_new_and_clashing_keys(spark):
    keys = {(r["level"], r["field_name"]) for r in rs.key_inventory(rs.classify_responses(
        _responses(spark, [(200, GOOD)]))).collect()}
    assert ("day", "severerisk") in keys and ("day", "tzoffset") in keys and ("top", "stations") in keys
