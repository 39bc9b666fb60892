"""Station versions, backfill plans and heat waves on rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import math
import random

from pyspark.sql import functions as F

from stratus.plans.history import dim_stations_history, discrete_quantile, heat_waves, plan_backfill_requests
from stratus.schemas import LOCATIONS
from tests.rows import station_row, stations_df, weather_df, weather_row


def test_versions_follow_changes_and_returns(spark):
    def seen(extraction, name, latitude=1.0, day="2024-01-01", station="S"):
        return station_row(station, name, day, "A,X,Y", extraction, latitude=latitude)

    rows = [seen(5, "one"), seen(1, "one"), seen(1, "one", day="2024-01-02"), seen(7, "two"), seen(9, None), seen(12, None),
            seen(14, "one"), seen(16, "one", 2.0), seen(16, "one", None), seen(3, "x", station="T"), seen(3, None, station="T"),
            seen(3, "y", station=None)]
    history = dim_stations_history(stations_df(spark, rows)).orderBy("station_id", "valid_from").collect()
    assert [tuple(row) for row in history] == [
        ("S", "one", 1.0, 0.0, 1, 7), ("S", "two", 1.0, 0.0, 7, 9), ("S", None, 1.0, 0.0, 9, 14),
        ("S", "one", 1.0, 0.0, 14, 16), ("S", "one", None, 0.0, 16, None), ("T", None, 1.0, 0.0, 3, None)]


def test_plan_is_empty_once_its_days_are_observed(spark):
    locations = spark.createDataFrame([("A", "X", "Y"), ("A", "X", "Y"), ("B", "X", "Y"), ("C", None, "Y")], LOCATIONS)
    weather = weather_df(spark, [weather_row(address, f"2024-02-{day:02d}", 1) for address, day in
                                 [("A,X,Y", 3), ("A,X,Y", 4), ("A,X,Y", 4), ("A,X,Y", 7), ("a,X,Y", 1), ("D,X,Y", 9)]])
    plan = plan_backfill_requests(locations, weather)
    assert sorted((row["address"], row["start_date"].day, row["end_date"].day, row["days"]) for row in plan.collect()) == [
        ("A,X,Y", 1, 2, 2), ("A,X,Y", 5, 6, 2), ("A,X,Y", 8, 9, 2), ("B,X,Y", 1, 9, 9)]
    filled = plan.select("address", F.explode(F.sequence("start_date", "end_date")).alias("datetime"))
    assert plan_backfill_requests(locations, weather.unionByName(filled, allowMissingColumns=True)).count() == 0
    assert plan_backfill_requests(locations, weather.limit(0)).count() == 0


def test_quantile_is_the_least_value_with_enough_below(spark):
    chance = random.Random(4)
    groups = {size: [float(chance.randint(0, size)) for _ in range(size)] for size in (1, 2, 9, 10, 11, 30, 70, 100)}
    rows = spark.createDataFrame([(size, value) for size, values in groups.items() for value in values], "k int, v double")
    for percent in (10, 50, 90, 100):
        found = {row["k"]: row["threshold"] for row in discrete_quantile(rows, ["k"], "v", percent).collect()}
        assert found == {size: sorted(values)[-(-size * percent // 100) - 1] for size, values in groups.items()}


def test_heat_waves_match_a_walk_over_the_days(spark):
    chance = random.Random(6)
    first, readings = dt.date(2024, 1, 1), {}
    for address in ("A,X,Y", "B,X,Y", "C,X,Y"):
        level = 20.0
        for number in range(300):
            level = round(level * 0.8 + chance.uniform(0, 10), 1)
            if chance.random() > 0.04:
                readings[address, number] = chance.choice([None, math.nan, level]) if chance.random() < 0.05 else level
    rows = [weather_row(address, str(first + dt.timedelta(days=number)), 2, tempmax=value)
            for (address, number), value in readings.items()]
    older = [row | {"extraction_date": 1, "tempmax": 99.0} for row in rows[::3]]
    want = set()
    for address in ("A,X,Y", "B,X,Y", "C,X,Y"):
        days = {number: value for (name, number), value in readings.items()
                if name == address and value is not None and not math.isnan(value)}
        limit = sorted(days.values())[-(-len(days) * 9 // 10) - 1]
        wave = []
        for number in range(301):
            if days.get(number, -99) > limit:
                wave.append(number)
                continue
            if len(wave) >= 3:
                want.add((address, first + dt.timedelta(days=wave[0]), first + dt.timedelta(days=wave[-1]), len(wave), limit,
                          max(days[day] for day in wave), round(sum(days[day] - limit for day in wave) / len(wave), 6)))
            wave = []
    found = heat_waves(weather_df(spark, rows + older + rows[:9])).collect()
    assert {(*row[:-1], round(row[-1], 6)) for row in found} == want and len(want) > 3
