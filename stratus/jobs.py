"""Runnable jobs: each takes a session and the folder of the project's tables.

These are the entry points a scheduler or a notebook calls. They read the
tables they need with fixed schemas, compose the plans of ``stratus.plans``
and return a DataFrame; jobs whose purpose is to write tables write them under
a fresh folder inside ``spark.checkpoint.dir`` and return what was written.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus import schemas
from stratus.operators import latest_per_key, materialize, validate_references
from stratus.plans import extraction, history, reports, star
from stratus.plans import quality_suite as qs
from stratus.plans.incremental import StarTarget, backfill, month_windows
from stratus.plans.refresh import refresh_star_schema as run_refresh
from stratus.plans.replay import replay_runs
from stratus.plans.weekly import weekly_workflow as run_weekly_workflow
from stratus.session import new_work_dir
from stratus.sources import api, landing
from stratus.sources.responses import (
    classify_responses,
    flatten_days,
    flatten_stations,
    key_inventory,
    quarantine,
    run_stamps,
)
from stratus.sources.tables import read_table


CITY_ATTRIBUTES = ["latitude", "longitude", "tzoffset"]
LANDING_COLUMNS = ["run_id", "batch_id", "landed", "superseded", "weather_rows", "station_rows"]


class StarBuild:
    """The lazy full build of the star schema from a tables folder."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir
        self.raw_weather = read_table(spark, tables_dir, "raw_weather")
        self.raw_stations = read_table(spark, tables_dir, "raw_stations")
        self.stg_stations = star.stg_stations(self.raw_stations)
        self.dim_stations = star.dim_stations(self.stg_stations)
        self.latest = star.latest_observations(self.raw_weather)
        self.stg_weather = star.stage_observations(self.latest, self.dim_stations)
        self.fact = star.fact_weather(self.stg_weather)

    @property
    def locations(self) -> DataFrame:
        return read_table(self.spark, self.tables_dir, "locations")

    @property
    def dim_cities(self) -> DataFrame:
        return star.dim_cities(self.locations, star.stage_measures(self.raw_weather, CITY_ATTRIBUTES))

    def staged_with_stored_stations(self) -> DataFrame:
        """Staged observations checked against a written station dimension.

        Its size is then known when the staging join is planned: observations don't move for a small one.
        """
        return star.stage_observations(self.latest, materialize(self.spark, self.dim_stations, "dim_stations"))

    def stored(self) -> "StoredStar":
        """Write the star tables once and return readers of the stored copies."""
        return StoredStar(self)


class StoredStar:
    """Star tables for jobs that scan them several times.

    The two tables behind the expensive newest-per-key steps (station dimension
    and staged observations) are written once; the fact and the city dimension
    are cheap projections and joins of the stored staging table.
    """

    def __init__(self, build: StarBuild):
        spark = build.spark
        self.dim_stations = materialize(spark, build.dim_stations, "dim_stations")
        self.stg_weather = materialize(
            spark, star.stage_observations(build.latest, self.dim_stations), "stg_weather")
        self.fact = star.fact_weather(self.stg_weather)
        self.dim_cities = star.dim_cities(build.locations, self.stg_weather)

    def tables(self) -> dict[str, DataFrame]:
        return {qs.DIM_CITIES: self.dim_cities, qs.DIM_STATIONS: self.dim_stations,
                qs.STG: self.stg_weather, qs.FACT: self.fact}


def _raw(spark: SparkSession, tables_dir: str, name: str = "raw_weather") -> DataFrame:
    return read_table(spark, tables_dir, name)


# ---------------------------------------------------------------- staging and star schema

def latest_observation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest extraction of every address and day, whole raw rows."""
    return star.latest_observations(_raw(spark, tables_dir))


def validated_station_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest observations with station lists validated against the station dimension."""
    b = StarBuild(spark, tables_dir)
    v = validate_references(b.latest.select("address", "datetime", "stations"), star.OBSERVATION_KEY,
                            "stations", b.dim_stations, "station_id", dropped_col="dropped_references")
    return v.select("address", "datetime", "stations", "dropped_references")


def stg_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full build of staged observations, written as the first version of the merge target."""
    b = StarBuild(spark, tables_dir)
    target = StarTarget.fresh(spark, "stg-weather")
    target.create_stg(b.staged_with_stored_stations())
    return target.read_stg()


def fact_weather_measurement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full build of the daily fact, written as the first version of the merge target."""
    b = StarBuild(spark, tables_dir)
    target = StarTarget.fresh(spark, "fact")
    target.create_fact(star.fact_weather(b.staged_with_stored_stations()))
    return target.read_fact()


def stg_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Newest daily snapshot of every station, written as a table."""
    target = StarTarget.fresh(spark, "stg-stations")
    return target.replace("stg_stations", star.stg_stations(_raw(spark, tables_dir, "raw_stations")))


def dim_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station dimension, written as a table."""
    target = StarTarget.fresh(spark, "dim-stations")
    return target.replace("dim_stations", StarBuild(spark, tables_dir).dim_stations)


def dim_cities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """City dimension, written as a table."""
    target = StarTarget.fresh(spark, "dim-cities")
    return target.replace("dim_cities", StarBuild(spark, tables_dir).dim_cities)


def latest_weather_per_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per address, the most recent staged day and the known stations that supplied it."""
    b = StarBuild(spark, tables_dir)
    return reports.latest_weather_per_city(star.stage_latest_days(
        b.raw_weather, ["tempmax", "tempmin", "precip", "conditions"], b.dim_stations))


def distinct_city_coordinates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return star.distinct_city_coordinates(star.stage_measures(_raw(spark, tables_dir), CITY_ATTRIBUTES))


# ---------------------------------------------------------------- column functions over raw data

def moon_phase_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.moon_phase_labels(_raw(spark, tables_dir))


def measurement_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.measurement_ids(_raw(spark, tables_dir))


def split_conditions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.split_conditions_report(_raw(spark, tables_dir))


def city_and_offset_from_address(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.city_and_offset_from_address(_raw(spark, tables_dir))


# ---------------------------------------------------------------- extraction-history reports

def city_day_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.city_day_versions(_raw(spark, tables_dir))


def observation_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.observation_revisions(_raw(spark, tables_dir))


def late_first_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.late_first_arrivals(_raw(spark, tables_dir))


def extraction_lag_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.extraction_lag_by_city(_raw(spark, tables_dir))


def approx_lag_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.approx_lag_quantiles(_raw(spark, tables_dir))


def missing_city_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.missing_city_days(_raw(spark, tables_dir))


def approx_distinct_addresses_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.approx_distinct_addresses_per_day(_raw(spark, tables_dir))


def duplicate_raw_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    w = reports.duplicate_rows(_raw(spark, tables_dir), "raw_weather")
    s = reports.duplicate_rows(_raw(spark, tables_dir, "raw_stations"), "raw_stations")
    return w.unionByName(s)


def seed_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.seed_coverage(read_table(spark, tables_dir, "locations"), _raw(spark, tables_dir))


def colliding_city_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.colliding_city_names(_raw(spark, tables_dir))


def city_attribute_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.city_attribute_changes(star.latest_observations(_raw(spark, tables_dir)))


# ---------------------------------------------------------------- station reports

def station_city_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.station_city_coverage(_raw(spark, tables_dir, "raw_stations"))


def approx_distinct_stations_per_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.approx_distinct_stations_per_city(_raw(spark, tables_dir, "raw_stations"))


def nearest_stations_per_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.nearest_stations_per_city(_raw(spark, tables_dir, "raw_stations"))


def shared_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.shared_stations(_raw(spark, tables_dir, "raw_stations"))


def station_attribute_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.station_attribute_changes(StarBuild(spark, tables_dir).dim_stations)


# ---------------------------------------------------------------- fact analytics

def station_reference_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    b = StarBuild(spark, tables_dir)
    return reports.station_reference_counts(star.fact_weather(star.stage_measures(b.raw_weather, [], b.dim_stations)))


def daily_city_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = _raw(spark, tables_dir)
    return reports.daily_city_counts(raw, star.fact_weather(star.stage_measures(raw, [])))


def monthly_city_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.monthly_city_summary(star.stage_measures(
        _raw(spark, tables_dir), ["temp", "tempmin", "tempmax", "precip", "snow"]))


def hottest_days_top_k(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.hottest_days(star.stage_measures(_raw(spark, tables_dir), ["tempmax"]), 3)


def condition_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.condition_frequencies(star.fact_weather(star.stage_measures(_raw(spark, tables_dir), ["conditions"])))


def precipitation_type_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.precipitation_type_counts(star.fact_weather(star.stage_measures(
        _raw(spark, tables_dir), ["precip", "preciptype"])))


# ---------------------------------------------------------------- data checks

def check_unique_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    b = StarBuild(spark, tables_dir)
    return qs.check_unique_keys({qs.DIM_CITIES: b.dim_cities, qs.DIM_STATIONS: b.dim_stations, qs.FACT: b.fact})


def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    b = StarBuild(spark, tables_dir)
    return qs.check_not_null({qs.DIM_CITIES: b.dim_cities, qs.DIM_STATIONS: b.dim_stations, qs.FACT: b.fact})


def check_ranges(spark: SparkSession, tables_dir: str) -> DataFrame:
    b = StarBuild(spark, tables_dir)
    return qs.check_ranges({qs.DIM_CITIES: b.dim_cities, qs.DIM_STATIONS: b.dim_stations, qs.FACT: b.fact})


def check_moon_phase_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return qs.check_moon_phase_values(StarBuild(spark, tables_dir).fact)


def check_city_relationship(spark: SparkSession, tables_dir: str) -> DataFrame:
    b = StarBuild(spark, tables_dir)
    return qs.check_city_relationship(b.fact, b.dim_cities)


def check_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return qs.check_quantiles(StarBuild(spark, tables_dir).fact)


def approx_quantile_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return qs.check_quantiles(StarBuild(spark, tables_dir).fact, approximate=True)


def check_row_count_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    b = StarBuild(spark, tables_dir)
    return qs.check_row_count_match(b.stg_weather, b.fact)


def check_station_references(spark: SparkSession, tables_dir: str) -> DataFrame:
    b = StarBuild(spark, tables_dir)
    return qs.check_station_references(b.fact, b.dim_stations)


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 36 assertions on the full build; the tables are written once, then checked."""
    stored = StarBuild(spark, tables_dir).stored()
    return qs.quality_report(stored.tables())


# ---------------------------------------------------------------- stored API responses

def _responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "weather_responses")


def parse_weather_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outcome of every stored response; non-ok responses are also written to a quarantine table."""
    classified = classify_responses(_responses(spark, tables_dir))
    target = StarTarget.fresh(spark, "responses")
    target.replace("quarantine", quarantine(classified))
    return classified.select("response_id", "run_id", "status_code", "outcome", "day_count", "station_count")


def flatten_weather_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    responses = _responses(spark, tables_dir)
    rows = flatten_days(classify_responses(responses), run_stamps(responses))
    return rows.select("response_id", *extraction.RAW_WEATHER_COLUMNS)


def flatten_station_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    responses = _responses(spark, tables_dir)
    rows = flatten_stations(classify_responses(responses), run_stamps(responses))
    return rows.select("response_id", *extraction.RAW_STATIONS_COLUMNS)


def payload_schema_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys of ok responses that the raw schema lacks, and day keys that clash with the envelope."""
    keys = key_inventory(classify_responses(_responses(spark, tables_dir)))
    raw_cols = schemas.names(schemas.RAW_WEATHER_FIELDS)
    envelope = schemas.names(schemas.ENVELOPE_FIELDS) + ["queryCost"]
    counted = keys.groupBy("level", "field_name").agg(F.count_distinct("response_id").alias("responses"))
    added = counted.where(~F.col("field_name").isin(raw_cols)
                          & ~((F.col("level") == "top") & (F.col("field_name") == "days"))
                          ).withColumn("change", F.lit("added"))
    clash = counted.where((F.col("level") == "day") & F.col("field_name").isin(envelope)
                          ).withColumn("change", F.lit("clash"))
    return added.unionByName(clash).select("level", "field_name", "change", "responses")


def run_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return extraction.run_outcomes(read_table(spark, tables_dir, "extraction_runs"), _responses(spark, tables_dir))


def build_extraction_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return extraction.build_requests(read_table(spark, tables_dir, "locations"),
                                     read_table(spark, tables_dir, "extraction_runs"))


def _land(spark: SparkSession, tables_dir: str, fmt: str) -> tuple[str, DataFrame]:
    root = new_work_dir(spark, f"landing-{fmt}")
    summary = extraction.land_runs(spark, _responses(spark, tables_dir),
                                   read_table(spark, tables_dir, "extraction_runs"), root, fmt)
    return root, summary


def land_extraction_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land every run's rows as NDJSON under its batch id; one summary row per run."""
    return _land(spark, tables_dir, "json")[1].select(*LANDING_COLUMNS)


def land_batch_as_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land every run's rows as CSV under its batch id; one summary row per run."""
    return _land(spark, tables_dir, "csv")[1].select(*LANDING_COLUMNS)


def _load(spark: SparkSession, tables_dir: str, fmt: str) -> tuple[DataFrame, DataFrame]:
    root, _ = _land(spark, tables_dir, fmt)
    return extraction.load_raw(spark, root, new_work_dir(spark, f"raw-{fmt}"), fmt)


def load_raw_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace the raw observation table with all landed NDJSON batches."""
    return _load(spark, tables_dir, "json")[0]


def load_raw_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace the raw station table with all landed NDJSON batches."""
    return _load(spark, tables_dir, "json")[1]


def load_raw_from_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace both raw tables from CSV landings; returns the observation table."""
    return _load(spark, tables_dir, "csv")[0]


def raw_weather_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the raw observation table as NDJSON and as CSV, read both back and count mismatches."""
    raw = _raw(spark, tables_dir)
    root = new_work_dir(spark, "roundtrip")
    formats = {"ndjson": "json", "csv": "csv"}
    for fmt in formats.values():
        landing.write_rows(raw, f"{root}/{fmt}", landing.WEATHER, fmt, compression="gzip")
    back = [landing.read_rows(spark, f"{root}/{fmt}", landing.WEATHER, fmt) for fmt in formats.values()]
    written, found = landing.unmatched_rows(back, raw)
    rows = [(label, written, *counts) for label, counts in zip(formats, found)]
    return spark.createDataFrame(rows, "format STRING, rows_written BIGINT, rows_read BIGINT, rows_unmatched BIGINT")


# ---------------------------------------------------------------- refresh and incremental runs

def refresh_star_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One scheduled refresh (no window) into a fresh warehouse; returns the quality report."""
    target = StarTarget.fresh(spark, "refresh")
    outcome = run_refresh(spark, target, _raw(spark, tables_dir), _raw(spark, tables_dir, "raw_stations"),
                      read_table(spark, tables_dir, "locations"))
    return outcome.report


def _recorded_api(spark: SparkSession, tables_dir: str) -> list[DataFrame]:
    return [read_table(spark, tables_dir, name) for name in ("locations", "extraction_runs", "api_attempts")]


def extract_weekly_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract and land every weekly run from the recorded tries; one summary row per run."""
    return extraction.extract_runs(spark, *_recorded_api(spark, tables_dir), new_work_dir(spark, "landing-weekly")).select(
        "run_id", "batch_id", "requests", "failed_requests", *LANDING_COLUMNS[2:])


def load_and_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load all landed batches of the weekly runs, refresh the star schema from them, and return the quality report."""
    locations, runs, attempts = _recorded_api(spark, tables_dir)
    root = new_work_dir(spark, "landing-refresh")
    extraction.extract_runs(spark, locations, runs, attempts, root)
    return extraction.refresh_from_landing(spark, StarTarget.fresh(spark, "load-refresh"), root, locations).report


def weekly_workflow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fact that the weekly job leaves after all recorded runs, each carried out in full."""
    return run_weekly_workflow(spark, StarTarget.fresh(spark, "weekly"), new_work_dir(spark, "weekly-landing"),
                               *_recorded_api(spark, tables_dir))


def replay_run_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fact as the scheduler's whole run log leaves it."""
    return replay_runs(_raw(spark, tables_dir), _raw(spark, tables_dir, "raw_stations"),
                       read_table(spark, tables_dir, "extraction_runs"))


def backfill_monthly_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfill staging and the fact month by month over 2023-2024, from no target."""
    b = StarBuild(spark, tables_dir)
    target = StarTarget.fresh(spark, "backfill")
    dim = target.replace("dim_stations", b.dim_stations)
    return backfill(target, b.raw_weather, dim, month_windows(dt.date(2023, 1, 1), dt.date(2024, 12, 31)))


def fetch_weather_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build every run's requests and fetch them in parallel with the recorded-response transport.

    Offline, the transport replays the stored response of the same run and
    address (the newest one when an address was requested twice). Each row
    carries ``batch_ok``: false for every request of a run with any non-200
    status, since such a batch may not land.
    """
    requests = extraction.build_requests(read_table(spark, tables_dir, "locations"),
                                         read_table(spark, tables_dir, "extraction_runs"))
    stored = latest_per_key(
        _responses(spark, tables_dir).select("run_id", "address", "requested_at", "status_code", "body",
                                             "response_id"),
        ["run_id", "address"], "requested_at")
    recorded = stored.select("run_id", "address", F.col("status_code").alias("recorded_status"),
                             F.col("body").alias("recorded_body"))
    with_recording = requests.join(recorded, on=["run_id", "address"], how="left")
    # Stored before anything reads them, so that every request is sent once.
    fetched = materialize(spark, api.fetch_responses(with_recording, api.RecordedTransport(),
                                                     spark.sparkContext.defaultParallelism), "responses")
    status = api.run_status(fetched).select("run_id", "batch_ok")
    return fetched.join(status, on="run_id", how="left")


def station_history_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per station: reported days, missing days and the longest silence in its snapshot history."""
    return reports.station_history_gaps(_raw(spark, tables_dir, "raw_stations"))


def city_day_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days and city names shared by several addresses, which collide in the staging merge key."""
    return reports.city_day_conflicts(star.latest_observations(_raw(spark, tables_dir)))


def dim_stations_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of every station with its period of validity."""
    return history.dim_stations_history(_raw(spark, tables_dir, "raw_stations"))


def plan_backfill_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The API requests that would fill every hole in the history of the listed locations."""
    return history.plan_backfill_requests(read_table(spark, tables_dir, "locations"), _raw(spark, tables_dir))


def heat_waves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every heat wave of every address."""
    return history.heat_waves(_raw(spark, tables_dir))
