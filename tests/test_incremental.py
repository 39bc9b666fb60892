"""Windowed runs, keyed merges and their failure modes on the worked example."""

from __future__ import annotations

import datetime as dt
import shutil
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from stratus.operators import MergeConflict, SchemaDrift, keyed_merge, merge, month_of, prepare_merge
from stratus.plans import star
from stratus.plans.incremental import PARTITION, StarTarget, apply_run, try_run
from tests.compare import assert_same_rows, spark_rows
from tests.rows import BATCH_A, golden_stations, golden_weather, weather_df, weather_row


def _setup(spark):
    raw = golden_weather(spark)
    dim = star.dim_stations(star.stg_stations(golden_stations(spark)))
    target = StarTarget.fresh(spark, "test-incremental")
    early = star.stg_weather(raw.where(F.col("extraction_date") == BATCH_A), dim)
    target.create_stg(early)
    target.create_fact(star.fact_weather(early))
    return raw, dim, target


def _by_day(target):
    return {(r["city_name"], r["measurement_date"].day): r["max_temperature"] for r in target.read_stg().collect()}


def test_full_window_matches_full_build(spark):
    raw, dim, target = _setup(spark)
    apply_run(target, raw, dim, dt.date(2024, 3, 2), dt.date(2024, 3, 3))
    full = star.fact_weather(star.stg_weather(raw, dim))
    assert_same_rows(spark_rows(target.read_fact()), spark_rows(full), "fact after run")


def test_high_water_run_skips_corrections(spark):
    raw, dim, target = _setup(spark)
    apply_run(target, raw, dim, dt.date(2024, 3, 2), None)
    days = _by_day(target)
    assert len(days) == 5 and days[("São Paulo", 2)] == 31.0 and days[("São Paulo", 3)] == 29.0


def test_one_day_window_corrects_and_leaves_later_days(spark):
    raw, dim, target = _setup(spark)
    apply_run(target, raw, dim, dt.date(2024, 3, 2), dt.date(2024, 3, 2))
    days = _by_day(target)
    assert len(days) == 4 and days[("São Paulo", 2)] == 32.0


def test_first_run_ignores_window(spark):
    raw = golden_weather(spark)
    dim = star.dim_stations(star.stg_stations(golden_stations(spark)))
    target = StarTarget.fresh(spark, "test-first")
    apply_run(target, raw, dim, dt.date(2024, 3, 3), dt.date(2024, 3, 3))
    assert target.read_stg().count() == 5 and target.read_fact().count() == 5


def test_first_run_keeps_no_copy_of_its_rows(spark, monkeypatch):
    """Odd rows are made up: a text that splits into no city, repeated city names and a day without measures."""
    raw = golden_weather(spark).unionByName(weather_df(spark, [
        weather_row("", "2024-03-01", 1), weather_row("Natal,XX,Brasil", "2024-03-01", 1), weather_row("Natal,YY,Brasil", "2024-03-01", 1)]))
    dim = star.dim_stations(star.stg_stations(golden_stations(spark)))
    target = StarTarget.fresh(spark, "test-first-copies")
    copies, materialize_at = [], merge.materialize_at
    monkeypatch.setattr(merge, "materialize_at", lambda *args: copies.append(args[2]) or materialize_at(*args))
    result = apply_run(target, raw, dim)
    assert not copies and (result.mode, result.stg["mode"], result.fact["mode"]) == ("full", "create", "create")
    want = star.stg_weather(raw, dim)
    assert_same_rows(spark_rows(target.read_stg()), spark_rows(want), "staging")
    assert_same_rows(spark_rows(target.read_fact()), spark_rows(star.fact_weather(want)), "fact")
    kept, fresh = target, StarTarget(spark, target.root)
    for name in ("stg_weather", "fact_weather_measurement"):
        assert kept.high_water_mark(name) == fresh.high_water_mark(name) == (dt.datetime(2024, 3, 3), 8)


def test_first_run_without_rows_is_built_again(spark):
    raw = golden_weather(spark)
    dim = star.dim_stations(star.stg_stations(golden_stations(spark)))
    target = StarTarget.fresh(spark, "test-first-empty")
    apply_run(target, raw.limit(0), dim)
    assert target.read_stg().count() == target.read_fact().count() == 0
    apply_run(target, raw, dim, dt.date(2024, 3, 3), dt.date(2024, 3, 3))
    assert target.read_stg().count() == target.read_fact().count() == 5


def test_rerun_changes_nothing(spark):
    raw, dim, target = _setup(spark)
    apply_run(target, raw, dim, dt.date(2024, 3, 2), dt.date(2024, 3, 3))
    before = spark_rows(target.read_fact())
    apply_run(target, raw, dim, dt.date(2024, 3, 2), dt.date(2024, 3, 3))
    apply_run(target, raw, dim, None, None)
    assert_same_rows(spark_rows(target.read_fact()), before, "rerun")


def test_colliding_city_names_fail_and_leave_target(spark):
    dim = star.dim_stations(star.stg_stations(golden_stations(spark)))
    target = StarTarget.fresh(spark, "test-conflict")
    first = weather_df(spark, [weather_row("Palmas,TO,Brasil", "2024-01-01", 1)])
    apply_run(target, first, dim)
    both = weather_df(spark, [weather_row("Palmas,TO,Brasil", "2024-01-01", 2, tempmax=1.0),
                              weather_row("Palmas,PR,Brasil", "2024-01-01", 2, tempmax=2.0)])
    before = spark_rows(target.read_stg())
    with pytest.raises(MergeConflict):
        apply_run(target, both, dim, dt.date(2024, 1, 1), dt.date(2024, 1, 1))
    assert try_run(target, both, dim, dt.date(2024, 1, 1), dt.date(2024, 1, 1)).status == "failed"
    assert_same_rows(spark_rows(target.read_stg()), before, "after conflict")


def test_schema_drift_is_refused(spark):
    raw, dim, target = _setup(spark)
    delta = star.stg_weather(raw, dim).withColumn("extra", F.lit(1))
    with pytest.raises(SchemaDrift):
        prepare_merge(spark, target.path("stg_weather"), delta, star.STG_KEY, PARTITION,
                      month_of("measurement_date"))
    retyped = star.stg_weather(raw, dim).withColumn("uv_index", F.col("uv_index").cast("int"))
    with pytest.raises(SchemaDrift):
        prepare_merge(spark, target.path("stg_weather"), retyped, star.STG_KEY, PARTITION,
                      month_of("measurement_date"))


def test_merge_keeps_other_keys_of_a_partition(spark):
    path = StarTarget.fresh(spark, "test-upsert").path("t")
    rows = [weather_row("A,X,Y", "2024-01-01", 1, tempmax=1.0), weather_row("B,X,Y", "2024-01-01", 1, tempmax=2.0)]
    keyed_merge(spark, path, weather_df(spark, rows), star.OBSERVATION_KEY, "month", month_of("datetime"))
    keyed_merge(spark, path, weather_df(spark, [weather_row("A,X,Y", "2024-01-01", 2, tempmax=9.0)]),
                star.OBSERVATION_KEY, "month", month_of("datetime"))
    got = {r["address"]: r["tempmax"] for r in spark.read.parquet(path).collect()}
    assert got == {"A,X,Y": 9.0, "B,X,Y": 2.0}


def test_partial_first_build_is_not_trusted(spark):
    raw = golden_weather(spark)
    dim = star.dim_stations(star.stg_stations(golden_stations(spark)))
    target = StarTarget.fresh(spark, "test-partial")
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    conf.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
    try:
        (star.stg_weather(raw, dim).limit(2).withColumn(PARTITION, month_of("measurement_date"))
         .write.mode("overwrite").parquet(target.path("stg_weather")))
    finally:
        conf.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
    assert not target.exists("stg_weather")
    apply_run(target, raw, dim)
    assert target.read_stg().count() == 5


def test_key_held_twice_is_replaced_row_for_row(spark):
    path = StarTarget.fresh(spark, "test-twice").path("t")
    twice = [weather_row("A,X,Y", "2024-01-01", 1, tempmax=1.0), weather_row("A,X,Y", "2024-01-01", 1, tempmax=1.0)]
    keyed_merge(spark, path, weather_df(spark, twice), star.OBSERVATION_KEY, "month", month_of("datetime"))
    keyed_merge(spark, path, weather_df(spark, [weather_row("A,X,Y", "2024-01-01", 2, tempmax=5.0),
                                                weather_row("B,X,Y", "2024-01-01", 2, tempmax=6.0),
                                                weather_row("B,X,Y", "2024-01-01", 2, tempmax=6.0)]),
                star.OBSERVATION_KEY, "month", month_of("datetime"))
    got = sorted((r["address"], r["tempmax"]) for r in spark.read.parquet(path).collect())
    assert got == [("A,X,Y", 5.0), ("A,X,Y", 5.0), ("B,X,Y", 6.0), ("B,X,Y", 6.0)]



def test_day_partitions_rewrite_only_the_run_days(spark):
    raw = golden_weather(spark)
    dim = star.dim_stations(star.stg_stations(golden_stations(spark)))
    target = StarTarget.fresh(spark, "test-day", period="day")
    early = star.stg_weather(raw.where(F.col("extraction_date") == BATCH_A), dim)
    target.create_stg(early)
    target.create_fact(star.fact_weather(early))
    result = apply_run(target, raw, dim, dt.date(2024, 3, 2), dt.date(2024, 3, 3))
    assert result.stg["partitions"] == ["2024-03-02", "2024-03-03"]
    full = star.fact_weather(star.stg_weather(raw, dim))
    assert_same_rows(spark_rows(target.read_fact()), spark_rows(full), "day-partitioned fact")


def test_merge_stopped_while_replacing_partitions_is_finished(spark, monkeypatch):
    raw, dim, target = _setup(spark)
    want = spark_rows(star.stg_weather(raw, dim))

    def stop(_spark, _copy, path, _partition_col):
        for old in Path(path).glob(f"{PARTITION}=*"):
            shutil.rmtree(old)
        raise InterruptedError

    with monkeypatch.context() as patched:
        patched.setattr(merge, "_overwrite_partitions", stop)
        with pytest.raises(InterruptedError):
            apply_run(target, raw, dim, dt.date(2024, 3, 2), dt.date(2024, 3, 3))
    apply_run(target, raw, dim, dt.date(2024, 3, 3), dt.date(2024, 3, 3))
    assert_same_rows(spark_rows(target.read_stg()), want, "staging after a stopped merge")


def test_empty_stored_target_is_built_from_all_rows(spark):
    raw, dim, target = _setup(spark)
    target = StarTarget.fresh(spark, "test-empty")
    target.create_stg(star.stg_weather(raw, dim).limit(0))
    target.create_fact(star.fact_weather(star.stg_weather(raw, dim)).limit(0))
    assert target.high_water_mark("stg_weather") == (None, 0) and target.read_fact().count() == 0
    apply_run(target, raw, dim, dt.date(2024, 3, 2), dt.date(2024, 3, 2))
    assert target.read_stg().count() == 5 and target.read_fact().count() == 5


def test_merge_into_empty_stored_table(spark):
    path = StarTarget.fresh(spark, "test-empty-merge").path("t")
    rows = weather_df(spark, [weather_row("A,X,Y", "2024-01-01", 1)])
    for delta in (rows.limit(0), rows):
        keyed_merge(spark, path, delta, star.OBSERVATION_KEY, "month", month_of("datetime"))
    assert spark.read.parquet(path).count() == 1


def test_merge_moves_stored_and_new_rows_once(spark):
    path = StarTarget.fresh(spark, "test-one-shuffle").path("t")
    keyed_merge(spark, path, weather_df(spark, [weather_row("A,X,Y", "2024-01-01", 1, tempmax=1.0),
                                                weather_row("B,X,Y", "2024-01-02", 1, tempmax=2.0)]),
                star.OBSERVATION_KEY, "month", month_of("datetime"))
    merge_run = prepare_merge(spark, path, weather_df(spark, [weather_row("A,X,Y", "2024-01-01", 2, tempmax=9.0)]),
                              star.OBSERVATION_KEY, "month", month_of("datetime"))
    merged = merge_run.merged_partitions(arranged=True)
    plan = merged._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Join" not in plan
    assert sorted((r["address"], r["tempmax"]) for r in merged.collect()) == [("A,X,Y", 9.0), ("B,X,Y", 2.0)]


def test_fact_from_stored_staging_is_written_without_a_shuffle(spark, monkeypatch):
    _, _, target = _setup(spark)
    want = spark_rows(target.read_fact())
    hints = []
    hint = type(target.read_stg()).hint
    monkeypatch.setattr(type(target.read_stg()), "hint", lambda df, *args: hints.append(args) or hint(df, *args))
    target.create_fact(star.fact_weather(target.read_stg()), arranged=True)
    assert not hints
    assert_same_rows(spark_rows(target.read_fact()), want, "fact from stored staging")
