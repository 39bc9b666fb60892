"""The scheduled refresh: raw tables -> star schema -> data checks.

Order: stg_stations, dim_stations, (checks of dim_stations), stg_weather and
the fact (merged together as one run), dim_cities, then the full suite. The
station dimension is the only checked table that later tables depend on, so
an error-severity failure there stops the refresh before staging; a failed
check elsewhere leaves the table written and marks the run failed. Warnings
never stop a run.

Re-running is safe: rebuilt tables are replaced whole, and the incremental
targets are only trusted when Spark's commit marker is present, so the partial
output of an interrupted first build is rebuilt instead of merged into.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from stratus.plans import quality_suite as qs
from stratus.plans import star
from stratus.plans.incremental import StarTarget, apply_run


@dataclass
class RefreshOutcome:
    report: DataFrame
    failed: bool
    stopped_after: str | None


def build_station_tables(target: StarTarget, raw_stations: DataFrame) -> DataFrame:
    """Rebuild stg_stations and dim_stations; return the stored dimension."""
    stg = target.replace("stg_stations", star.stg_stations(raw_stations))
    return target.replace("dim_stations", star.dim_stations(stg))


def refresh_star_schema(spark: SparkSession, target: StarTarget, raw_weather: DataFrame,
                        raw_stations: DataFrame, locations: DataFrame,
                        start_date=None, end_date=None, stop_on_station_errors: bool = True) -> RefreshOutcome:
    """Run one refresh into ``target`` and return its quality report.

    With ``stop_on_station_errors`` (the default) an error-severity failure of
    a station-dimension check ends the run before staging, as dependants of a
    failed table are not refreshed. Passing False completes every table and
    reports all checks, for operators who accept known dimension issues.
    """
    dim = build_station_tables(target, raw_stations)
    dim_report = qs.quality_report({qs.DIM_STATIONS: dim}, only=(qs.DIM_STATIONS,))
    dim_rows = dim_report.collect()
    if stop_on_station_errors and qs.report_failed(dim_rows):
        report = spark.createDataFrame(dim_rows, dim_report.schema)
        return RefreshOutcome(report=report, failed=True, stopped_after="dim_stations")

    apply_run(target, raw_weather, dim, start_date, end_date)
    stg = target.read_stg()
    cities = target.replace("dim_cities", star.dim_cities(locations, stg))
    tables = {qs.DIM_CITIES: cities, qs.DIM_STATIONS: dim, qs.STG: stg, qs.FACT: target.read_fact()}
    # The station dimension is as it was checked above.
    report = qs.quality_report(tables, only=(qs.DIM_CITIES, qs.FACT))
    rows = dim_rows + report.collect()
    stored = spark.createDataFrame(rows, report.schema)
    stored.write.mode("overwrite").parquet(target.path("quality_report"))
    return RefreshOutcome(report=spark.read.parquet(target.path("quality_report")),
                          failed=qs.report_failed(rows), stopped_after=None)
