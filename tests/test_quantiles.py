"""Exact quantiles equal Spark's percentile, whatever the values."""

import math

import pytest
from pyspark.sql import functions as F

from stratus.operators import quantiles
from stratus.plans import quality_suite

SHARES = [0.0, 0.01, 0.25, 0.5, 0.501, 0.95, 0.999, 1.0]


@pytest.fixture(scope="module")
def readings(spark, tmp_path_factory):
    """Random, skewed, tied and missing values."""
    folder = str(tmp_path_factory.mktemp("readings"))
    (spark.range(60_000, numPartitions=8).select(
        F.rand(1).alias("even"),
        F.exp(F.randn(2) * 200).alias("wide"),
        F.when(F.rand(3) < 0.7, 5.0).otherwise(F.round(F.rand(4) * 10, 1)).alias("tied"),
        F.when(F.rand(5) < 0.5, F.randn(6)).alias("half empty"),
        F.when(F.col("id") < 20_000, float("-inf")).when(F.col("id") < 30_000, float("inf")).otherwise(F.rand(7)).alias("endless"),
        (F.col("id") % 977).cast("int").alias("whole"),
        F.lit(None).cast("double").alias("nothing"),
    ).write.mode("overwrite").parquet(folder))
    return spark.read.parquet(folder)


@pytest.mark.parametrize("sorted_values", [50, 10_000])
def test_equals_percentile(readings, monkeypatch, sorted_values):
    monkeypatch.setattr(quantiles, "SORTED_VALUES", sorted_values)
    wanted = [(column, share) for column in readings.columns if column != "endless" for share in SHARES]
    expected = readings.agg(*[F.percentile(F.col(f"`{column}`"), F.lit(share)) for column, share in wanted]).first()
    assert quantiles.exact_quantiles(readings, wanted) == list(expected)


def test_infinite_values_and_nan(spark, readings, monkeypatch):
    monkeypatch.setattr(quantiles, "SORTED_VALUES", 50)
    assert quantiles.exact_quantiles(readings, [("endless", 0.1), ("endless", 0.99)]) == [-math.inf, math.inf]
    shares = [0.334, 0.5, 0.83]
    expected = readings.agg(*[F.percentile("endless", F.lit(share)) for share in shares]).first()
    assert quantiles.exact_quantiles(readings, [("endless", share) for share in shares]) == list(expected)
    rows = spark.createDataFrame([(1.0,), (math.nan,), (None,), (2.0,)], "x double")
    low, high = quantiles.exact_quantiles(rows, [("x", 0.5), ("x", 1.0)])
    assert low == 2.0 and math.isnan(high)


def test_quality_checks_in_passes_equal_those_in_one(spark, tmp_path):
    columns = dict.fromkeys(check[0] for check in quality_suite.QUANTILE_CHECKS)
    spark.range(30_000).select(*[(F.rand(n) * 1100).alias(name) for n, name in enumerate(columns)]).write.parquet(f"{tmp_path}/fact")
    fact = spark.read.parquet(f"{tmp_path}/fact")
    assert quality_suite.check_quantiles(fact, in_passes=True).collect() == quality_suite.check_quantiles(fact).collect()


def test_empty_table(spark):
    rows = spark.createDataFrame([], "x double")
    assert quantiles.exact_quantiles(rows, [("x", 0.5)]) == [None]
    assert quantiles.exact_quantiles(rows, []) == []
