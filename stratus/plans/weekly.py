"""The weekly job: extract, land, load, refresh, one run after the other.

Every run sees the batches landed so far. A later run with the same window replaces
the batch of the earlier one, so the raw tables are reloaded whole; staging and the
fact are merged for the run's own window only, and built from all rows the first time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stratus import schemas
from stratus.operators import MergeConflict
from stratus.plans.extraction import extract_runs, refresh_from_landing, resolved_runs
from stratus.plans.incremental import StarTarget, record_runs


def run_week(spark: SparkSession, target: StarTarget, landing_root: str, locations: DataFrame, run: DataFrame,
             attempts: DataFrame) -> dict:
    """Carry out one run (a single row of the run log) and return its entry for the log of outcomes.

    A run that doesn't land changes no table. One that lands but fails an error check of the station
    dimension, or whose window holds two new rows for a stored key, leaves staging and the fact as
    they are. Failed checks of other tables mark the run as failed and stop nothing. The
    checks of every run are kept under ``quality_reports``.
    """
    landed = extract_runs(spark, locations, run, attempts.join(run.select("run_id"), "run_id", "left_semi"), landing_root).first()
    window = resolved_runs(run).first()
    entry = {"run": str(window["run_id"]), "start_date": window["start_date"], "end_date": window["end_date"]}
    if landed is None or not landed["landed"]:
        failed = landed["failed_requests"] if landed else 0
        return entry | {"mode": "not landed", "status": "failed", "detail": f"{failed} failed requests"}
    try:
        outcome = refresh_from_landing(spark, target, landing_root, locations, window["start_date"], window["end_date"])
    except MergeConflict as conflict:
        return entry | {"mode": "conflict", "status": "failed", "detail": str(conflict)}
    outcome.report.write.mode("overwrite").parquet(target.path(f"quality_reports/run_id={window['run_id']}"))
    return entry | {"mode": "refresh", "status": "failed" if outcome.failed else "ok",
                    "detail": f"stopped after {outcome.stopped_after}" if outcome.stopped_after else ""}


def weekly_workflow(spark: SparkSession, target: StarTarget, landing_root: str, locations: DataFrame, runs: DataFrame,
                    attempts: DataFrame) -> DataFrame:
    """Carry out all runs that were tried, in the order of their logical dates, and return the fact they leave."""
    tried = runs.join(attempts.select("run_id"), "run_id", "left_semi").orderBy("logical_date", "run_id").select("run_id")
    log = [run_week(spark, target, landing_root, locations, runs.where(runs["run_id"] == row["run_id"]), attempts)
           for row in tried.collect()]
    record_runs(target, log)
    if not target.exists("fact_weather_measurement"):
        return spark.createDataFrame([], schemas.ddl(schemas.FACT_FIELDS))
    return target.read_fact()
