"""Streaming jobs equal their batch counterparts, in any batching and across restarts."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from stratus import schemas
from stratus.functions import lag_days
from stratus.plans import star
from stratus.session import new_work_dir
from stratus.streaming import jobs as sj
from tests.compare import assert_same_rows, spark_rows
from tests.conftest import tables_dir


def _split_raw(spark, parts: int) -> str:
    """Copy raw_weather into a folder of several files, newest extractions first."""
    folder = new_work_dir(spark, "test-stream-src")
    raw = spark.read.schema(schemas.RAW_WEATHER).parquet(os.path.join(tables_dir("sf0.001"), "raw_weather.parquet"))
    out = os.path.join(folder, "raw_weather")
    raw.orderBy(F.col("extraction_date").desc()).repartition(parts).write.parquet(out)
    return folder


def test_latest_observation_stream_equals_batch_in_any_order(spark):
    folder = _split_raw(spark, 5)
    got = sj.stream_latest_observation(spark, folder, files_per_batch=1)
    want = star.latest_observations(spark.read.schema(schemas.RAW_WEATHER).parquet(os.path.join(folder, "raw_weather")))
    assert_same_rows(spark_rows(got), spark_rows(want), "stream latest")


@pytest.mark.parametrize("job", [
    sj.stream_extraction_day_counts,
    sj.stream_fact_merge,
    sj.stream_station_snapshots,
    sj.stream_stg_weather_merge,
    sj.stream_latest_observation,
    sj.stream_quality_counts,
])
def test_backlog_is_taken_in_one_micro_batch(spark, job):
    folder = _split_raw(spark, 3)
    stations = spark.read.schema(schemas.RAW_STATIONS).parquet(
        os.path.join(tables_dir("sf0.001"), "raw_stations.parquet"))
    stations.repartition(3).write.parquet(os.path.join(folder, "raw_stations"))
    work = new_work_dir(spark, "test-backlog")
    got = job(spark, folder, work)
    assert [name for name in os.listdir(os.path.join(work, "checkpoint", "commits")) if name.isdigit()] == ["0"]
    assert_same_rows(spark_rows(got), spark_rows(job(spark, folder, files_per_batch=2)), "backlog in one step")


def test_fact_stream_equals_full_build(spark):
    d = tables_dir("sf0.001")
    got = sj.stream_fact_merge(spark, d)
    b = star
    raw = spark.read.schema(schemas.RAW_WEATHER).parquet(os.path.join(d, "raw_weather.parquet"))
    st = spark.read.schema(schemas.RAW_STATIONS).parquet(os.path.join(d, "raw_stations.parquet"))
    want = b.fact_weather(b.stg_weather(raw, b.dim_stations(b.stg_stations(st))))
    assert_same_rows(spark_rows(got), spark_rows(want), "stream fact")


def test_restart_resumes_without_double_counting(spark):
    folder = _split_raw(spark, 4)
    work = new_work_dir(spark, "test-restart")
    stream = sj.read_stream(spark, folder, "raw_weather")
    counts = stream.groupBy("address").agg(F.count(F.lit(1)).alias("rows"))
    out = os.path.join(work, "counts")

    def run():
        q = (counts.writeStream.outputMode("complete")
             .foreachBatch(lambda df, _: df.write.mode("overwrite").parquet(out))
             .option("checkpointLocation", os.path.join(work, "cp")).trigger(availableNow=True).start())
        q.awaitTermination()

    run()
    run()
    total = spark.read.parquet(out).agg(F.sum("rows")).first()[0]
    assert total == spark.read.parquet(os.path.join(folder, "raw_weather")).count()


def test_quality_counts_cover_every_row(spark):
    d = tables_dir("sf0.001")
    got = {r["column_name"]: (r["checked"], r["violations"]) for r in sj.stream_quality_counts(spark, d).collect()}
    raw = spark.read.parquet(os.path.join(d, "raw_weather.parquet"))
    assert got["humidity"][0] == raw.where(F.col("humidity").isNotNull()).count()
    assert got["uvindex"][1] == raw.where(F.col("uvindex") > 10).count()


def _two_part_folder(spark):
    """A tables folder whose raw_weather gets its files in two deliveries."""
    folder = new_work_dir(spark, "test-stream-restart")
    raw = spark.read.schema(schemas.RAW_WEATHER).parquet(os.path.join(tables_dir("sf0.001"), "raw_weather.parquet"))
    late = F.col("extraction_date") >= F.lit(1704067200000)
    first, second = raw.where(~late), raw.where(late)
    target = os.path.join(folder, "raw_weather")
    first.repartition(2).write.parquet(target)
    return folder, target, second, raw


def test_restart_applies_new_files_once(spark):
    folder, target, second, raw = _two_part_folder(spark)
    latest_work = new_work_dir(spark, "test-latest-work")
    counts_work = new_work_dir(spark, "test-counts-work")
    alerts_work = new_work_dir(spark, "test-alerts-work")
    sj.stream_latest_observation(spark, folder, latest_work)
    sj.stream_extraction_day_counts(spark, folder, counts_work)
    sj.stream_late_arrival_alerts(spark, folder, alerts_work)
    second.repartition(2).write.mode("append").parquet(target)
    latest = sj.stream_latest_observation(spark, folder, latest_work)
    counts = sj.stream_extraction_day_counts(spark, folder, counts_work)
    alerts = sj.stream_late_arrival_alerts(spark, folder, alerts_work)
    # A third run with nothing new changes nothing.
    again = sj.stream_extraction_day_counts(spark, folder, counts_work)
    assert_same_rows(spark_rows(latest), spark_rows(star.latest_observations(raw)), "latest after restart")
    assert counts.agg(F.sum("rows")).first()[0] == raw.count()
    assert_same_rows(spark_rows(again), spark_rows(counts), "rerun")
    want_alerts = raw.where(lag_days("extraction_date", "datetime") > 30).count()
    assert alerts.count() == want_alerts
