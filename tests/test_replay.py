"""The one-pass result of a run log against carrying out its runs one by one."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from stratus.plans import star
from stratus.plans.incremental import StarTarget, try_run
from stratus.plans.replay import SEEN, _first_seen, covering_runs, replay_runs
from tests.compare import assert_same_rows, spark_rows
from tests.plans import shuffled_columns
from tests.rows import station_row, stations_df, weather_df, weather_row

RUNS = "run_id LONG, logical_date TIMESTAMP, start_date DATE, end_date DATE"


def _run(number: int, second: int, start: int | None = None, end: int | None = None):
    days = [dt.date(2024, 1, day) if day else None for day in (start, end)]
    return (number, dt.datetime(1970, 1, 1, 0, 0, second, tzinfo=dt.timezone.utc), *days)


def _one_by_one(spark, weather, stations, runs):
    target = StarTarget.fresh(spark, "test-replay")
    statuses = []
    for _, when, start, end in sorted(runs, key=lambda run: (run[1], run[0])):
        seen = F.col("extraction_date") <= int(when.timestamp() * 1000)
        if not target.exists("stg_weather") and not weather.where(seen).count():
            continue
        dim = star.dim_stations(star.stg_stations(stations.where(seen)))
        statuses.append(try_run(target, weather.where(seen), dim, start, end).status)
    return target.read_fact(), statuses


def test_replay_equals_runs_one_by_one(spark):
    def day(address, number, second, **values):
        return weather_row(address, f"2024-01-{number:02d}", second * 1000, **values)

    weather = weather_df(spark, [
        day("A,X,Y", 1, 2, tempmax=1.0, stations=["S1", "S2", "remote", "S1"]),
        day("A,X,Y", 2, 2, tempmax=2.0, stations=["S1"]), day("A,X,Y", 2, 4, tempmax=3.0, stations=["S1", "S2"]),
        day("A,X,Y", 1, 6, tempmax=4.0, stations=["S2"]), day("A,X,Y", 4, 4, tempmax=5.0, stations=None),
        day("P,X,Y", 1, 2, tempmax=6.0), day("P,Z,Y", 1, 4, tempmax=7.0), day("P,X,Y", 5, 6), day("P,Z,Y", 5, 6),
        day(None, 2, 2, tempmax=8.0), day(None, 2, 4, tempmax=9.0), day("A,X,Y", 9, 99)])
    stations = stations_df(spark, [
        station_row("S1", "one", "2024-01-01", "A,X,Y", 2000), station_row("S1", "one, moved", "2024-01-02", "A,X,Y", 4000),
        station_row("S1", "one, renamed", "2024-01-01", "A,X,Y", 6000), station_row("S2", "two", "2024-01-02", "A,X,Y", 4000)])
    runs = [_run(1, 1), _run(2, 3, 4, 5), _run(4, 5, 2, 3), _run(3, 5, 1, 1), _run(5, 5, None, None),
            _run(6, 7, 2, 2), _run(7, 7, 3, None), _run(8, 8, 5, 5), _run(9, 9, 2, 1)]
    want, statuses = _one_by_one(spark, weather, stations, runs)
    assert statuses.count("failed") == 2
    got = replay_runs(weather, stations, spark.createDataFrame(runs, RUNS))
    assert_same_rows(spark_rows(got), spark_rows(want), "replayed fact")


def test_empty_log_and_empty_tables(spark):
    weather, stations = weather_df(spark, [weather_row("A,X,Y", "2024-01-01", 1)]), stations_df(spark, [])
    assert replay_runs(weather, stations, spark.createDataFrame([], RUNS)).count() == 0
    assert replay_runs(weather.limit(0), stations, spark.createDataFrame([_run(1, 1)], RUNS)).count() == 0


def test_runs_before_the_first_rows_cover_nothing():
    runs = [{"start_date": None, "end_date": None}] * 3
    days = [{"datetime": dt.date(2024, 1, 1), "first": 1, "repeated": []},
            {"datetime": dt.date(2024, 1, 2), "first": 2, "repeated": []}]
    assert covering_runs(runs, days) == {dt.date(2024, 1, 1): [1], dt.date(2024, 1, 2): [2]}


def test_rows_are_numbered_where_they_are(spark):
    cuts = [10, 20, 20, 20, 35]
    times = [None, -5, 10, 11, 20, 21, 35, 36]
    numbered = _first_seen(spark.createDataFrame([(time,) for time in times], "extraction_date LONG"), cuts)
    assert {row["extraction_date"]: row[SEEN] for row in numbered.collect()} == {-5: 0, 10: 0, 11: 1, 20: 1, 21: 4, 35: 4}
    assert shuffled_columns(numbered) == []
