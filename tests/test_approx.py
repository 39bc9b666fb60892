"""Approximate queries stay within their stated error bounds against exact answers."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from stratus import jobs
from stratus.sources.tables import read_table
from stratus.plans import quality_suite, reports
from tests.conftest import tables_dir

SCALE = "sf0.01"


def test_distinct_estimates_within_five_percent(spark):
    raw = read_table(spark, tables_dir(SCALE), "raw_weather")
    exact = {r["datetime"]: r["n"] for r in raw.groupBy("datetime").agg(F.count_distinct("address").alias("n")).collect()}
    for r in jobs.approx_distinct_addresses_per_day(spark, tables_dir(SCALE)).collect():
        assert abs(r["addresses_estimate"] - exact[r["datetime"]]) <= 0.05 * exact[r["datetime"]] + 1
    st = read_table(spark, tables_dir(SCALE), "raw_stations")
    exact = {r["city"]: r["n"] for r in st.groupBy("city").agg(F.count_distinct("id").alias("n")).collect()}
    for r in jobs.approx_distinct_stations_per_city(spark, tables_dir(SCALE)).collect():
        assert abs(r["stations_estimate"] - exact[r["city"]]) <= 0.05 * exact[r["city"]] + 1


def _within_rank(values, q, got, slack):
    n = len(values)
    lo = min(max(math.floor((q - slack) * n), 1), n)
    hi = min(max(math.ceil((q + slack) * n), 1), n)
    return values[lo - 1] <= got <= values[hi - 1]


def test_lag_quantiles_within_one_percent_rank(spark):
    lags = {}
    for r in reports.first_arrivals(read_table(spark, tables_dir(SCALE), "raw_weather")).collect():
        lags.setdefault(r["address"], []).append(r["lag_days"])
    for r in jobs.approx_lag_quantiles(spark, tables_dir(SCALE)).collect():
        values = sorted(lags[r["address"]])
        assert r["days"] == len(values)
        assert _within_rank(values, 0.5, r["p50_lag_days"], 0.01)
        assert _within_rank(values, 0.95, r["p95_lag_days"], 0.01)


def test_quantile_checks_within_a_tenth_of_a_percent_rank(spark):
    fact = jobs.StarBuild(spark, tables_dir(SCALE)).fact
    rows = {r["column_name"]: r for r in jobs.approx_quantile_checks(spark, tables_dir(SCALE)).collect()}
    for column, q, *_ in quality_suite.QUANTILE_CHECKS:
        values = sorted(v[0] for v in fact.select(column).where(F.col(column).isNotNull()).collect())
        assert _within_rank(values, q, rows[column]["quantile_value"], 0.001), column

