"""Extraction side: requests, response outcomes, landing and reloading raw tables.

Flow::

    locations x run log -> requests -> (API) -> weather_responses
    weather_responses -> classify -> flatten days / stations -> landed batches
    landed batches -> raw_weather, raw_stations (replaced, never appended)
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratus import schemas
from stratus.functions import batch_id, request_path, resolve_window, seed_address
from stratus.operators import latest_per_key, materialize
from stratus.plans.refresh import refresh_star_schema
from stratus.sources import api, landing
from stratus.sources.responses import OK, classify_responses, flatten_days, flatten_stations, run_stamps

RAW_WEATHER_COLUMNS = schemas.names(schemas.RAW_WEATHER_FIELDS)
RAW_STATIONS_COLUMNS = schemas.names(schemas.RAW_STATIONS_FIELDS)


def resolved_runs(runs: DataFrame) -> DataFrame:
    """Run log with its request window resolved and its batch id."""
    start, end = resolve_window("logical_date", "start_date", "end_date")
    return (runs.select("run_id", "logical_date", "run_type", start.alias("start_date"), end.alias("end_date"))
            .withColumn("batch_id", batch_id("start_date", "end_date")))


def build_requests(locations: DataFrame, runs: DataFrame) -> DataFrame:
    """One API request per run and complete seed row (repeated seed rows repeat requests).

    Every run requests every seed location, so the result is the product of the
    two inputs by definition. Spark broadcasts the smaller input while it is
    small, and pairs up partitions beyond that.
    """
    windows = resolved_runs(runs).select("run_id", "start_date", "end_date", "batch_id")
    seeds = (locations.withColumn("address", seed_address("city", "state", "country"))
             .where(F.col("address").isNotNull()).select("address"))
    requests = seeds.crossJoin(windows)
    return requests.select("run_id", "address", "start_date", "end_date", "batch_id",
                           request_path("address", "start_date", "end_date").alias("request_path"))


def parse_responses(responses: DataFrame) -> DataFrame:
    """Outcome, day count and station count of every stored response."""
    return classify_responses(responses).select("response_id", "run_id", "status_code", "outcome",
                                                "day_count", "station_count")


def run_outcomes(runs: DataFrame, responses: DataFrame) -> DataFrame:
    """Per run: responses by outcome, distinct addresses, repeated requests, whether it can land."""
    per_run = (classify_responses(responses).groupBy("run_id")
               .agg(F.count(F.lit(1)).alias("responses"),
                    F.count_if(F.col("outcome") == OK).alias("ok"),
                    F.count_if(F.col("outcome") == "http_error").alias("http_error"),
                    F.count_if(F.col("outcome") == "malformed").alias("malformed"),
                    F.count_distinct("address").alias("addresses")))
    out = runs.join(per_run, on="run_id", how="left")
    zero = F.lit(0).cast("bigint")
    cols = {c: F.coalesce(F.col(c), zero).cast("bigint") for c in
            ["responses", "ok", "http_error", "malformed", "addresses"]}
    return out.select(
        "run_id", "run_type", "logical_date", "start_date", "end_date", *[v.alias(k) for k, v in cols.items()],
        (cols["responses"] - cols["addresses"]).alias("repeated_requests"),
        ((cols["responses"] > 0) & (cols["ok"] == cols["responses"])).alias("landable"))


def landing_plan(classified: DataFrame, runs: DataFrame) -> DataFrame:
    """Per run present in the classified responses: whether it lands, with how many rows, and whether a later run replaces it.

    Row counts follow from the numbers of days and stations of each response; nothing is flattened for them.
    """
    stations = F.col("day_count") * F.col("station_count")
    per_run = (classified.groupBy("run_id")
               .agg(F.count(F.lit(1)).alias("requests"), F.count_if(F.col("outcome") != OK).alias("failed_requests"),
                    F.sum("day_count").alias("__days"), F.sum(stations).alias("__stations")))
    plan = (per_run.join(resolved_runs(runs), on="run_id", how="left")
            .withColumn("landed", F.col("failed_requests") == 0))
    later_first = Window.partitionBy("batch_id", "landed").orderBy(F.col("logical_date").desc(), F.col("run_id").desc())
    rows = {name: F.when(F.col("landed"), F.col(count)).otherwise(0).cast("bigint").alias(name)
            for name, count in (("weather_rows", "__days"), ("station_rows", "__stations"))}
    return plan.select("run_id", "batch_id", "requests", "failed_requests", "landed",
                       (F.col("landed") & (F.row_number().over(later_first) > 1)).alias("superseded"), *rows.values())


def land_runs(spark: SparkSession, responses: DataFrame, runs: DataFrame, root: str,
              fmt: str = "json") -> DataFrame:
    """Land every landable run's rows under its batch id; return one summary row per run.

    A landed run replaces all that is stored under its batch id, in both datasets, also where it has no rows.
    """
    classified = classify_responses(responses)
    plan = materialize(spark, landing_plan(classified, runs), "landing-plan")
    current = plan.where(F.col("landed") & ~F.col("superseded"))
    landing_now = classified.join(current.select("run_id"), on="run_id", how="left_semi")
    stamps = run_stamps(responses)
    for dataset, rows, columns, count in (
            (landing.WEATHER, flatten_days(landing_now, stamps), RAW_WEATHER_COLUMNS, "weather_rows"),
            (landing.STATIONS, flatten_stations(landing_now, stamps), RAW_STATIONS_COLUMNS, "station_rows")):
        landing.write_batches(rows.join(current.select("run_id", "batch_id"), on="run_id").select(*columns, "batch_id"),
                              root, dataset, fmt, emptied=current.where(F.col(count) == 0))
    return plan


def answered_requests(locations: DataFrame, runs: DataFrame, attempts: DataFrame) -> DataFrame:
    """Every request of the runs that the API was asked for, each with the answer that counts.

    ``attempts`` holds all tries (``api_attempts``). The last try of a run and address counts; a
    request that was never tried, or has no complete window, has no status.
    """
    tried = runs.join(attempts.select("run_id"), on="run_id", how="left_semi")
    last = latest_per_key(attempts.select("attempt_id", "run_id", "address", "requested_at", "status_code", "body"),
                          ["run_id", "address"], order=[F.desc("requested_at"), F.desc("attempt_id")])
    answers = last.select("run_id", "address", F.col("attempt_id").alias("response_id"), "requested_at",
                          "status_code", "body")
    complete = F.col("start_date").isNotNull() & F.col("end_date").isNotNull()
    return (build_requests(locations, tried).join(answers, on=["run_id", "address"], how="left")
            .withColumn("status_code", F.when(complete, F.col("status_code"))))


def extract_runs(spark: SparkSession, locations: DataFrame, runs: DataFrame, attempts: DataFrame,
                 root: str) -> DataFrame:
    """Request every location for every run that was tried, store the answers, and land the complete runs.

    Returns one row per tried run, with its requests, failures and landed rows. Answers are stored under
    ``_answers`` before anything is flattened, and failed requests are listed there by
    ``failed_requests``. A run with a failed request, or without any, lands nothing and leaves its
    batch as it is. The batches only depend on the tries and the runs: doing it all again,
    or calling this once per run in their order, gives the same ones.
    """
    stored = f"{root}/_answers/call={uuid.uuid4().hex}"
    answered_requests(locations, runs, attempts).write.parquet(stored)
    landed = land_runs(spark, spark.read.parquet(stored), runs, root)
    tried = resolved_runs(runs.join(attempts.select("run_id"), on="run_id", how="left_semi")).select("run_id", "batch_id")
    return tried.join(landed.drop("batch_id"), on="run_id", how="left").fillna(0).fillna(False)


def failed_requests(spark: SparkSession, root: str) -> DataFrame:
    """All stored requests without a usable answer, with their status and outcome, per extraction (``call``)."""
    answers = classify_responses(spark.read.parquet(f"{root}/_answers"))
    return answers.where(F.col("outcome") != OK).select(
        "call", "run_id", "address", "start_date", "end_date", "requested_at", "status_code", "outcome")


def load_raw(spark: SparkSession, landing_root: str, warehouse: str, fmt: str = "json") -> tuple[DataFrame, DataFrame]:
    """Replace both raw tables with every current landed batch; return the stored tables."""
    weather = landing.read_batches(spark, landing_root, landing.WEATHER, fmt)
    stations = landing.read_batches(spark, landing_root, landing.STATIONS, fmt)
    return (landing.replace_raw_table(weather, f"{warehouse}/raw_weather"),
            landing.replace_raw_table(stations, f"{warehouse}/raw_stations"))


# Reference SQL (DuckDB, tables registered as views) for the request builder.
BUILD_EXTRACTION_REQUESTS_SQL = """
WITH runs AS (
    SELECT run_id,
           CASE WHEN start_date IS NULL AND end_date IS NULL
                THEN CAST(CAST(logical_date AT TIME ZONE 'UTC' AS DATE) - INTERVAL 3 DAY AS DATE)
                ELSE start_date END AS start_date,
           CASE WHEN start_date IS NULL AND end_date IS NULL
                THEN CAST(CAST(logical_date AT TIME ZONE 'UTC' AS DATE) - INTERVAL 1 DAY AS DATE)
                WHEN end_date IS NULL THEN start_date ELSE end_date END AS end_date
    FROM extraction_runs),
seeds AS (
    SELECT city || ',' || state || ',' || country AS address FROM locations
    WHERE city IS NOT NULL AND state IS NOT NULL AND country IS NOT NULL)
SELECT r.run_id, s.address, r.start_date, r.end_date,
       strftime(r.start_date, '%Y%m%d') || '_' || strftime(r.end_date, '%Y%m%d') AS batch_id,
       'timeline/' || replace(url_encode(s.address), '%2F', '/') || '/' || strftime(r.start_date, '%Y-%m-%d')
           || '/' || strftime(r.end_date, '%Y-%m-%d') AS request_path
FROM runs r, seeds s"""


def extract_and_land(spark: SparkSession, locations: DataFrame, runs: DataFrame, transport, landing_root: str,
                     partitions: int) -> DataFrame:
    """Build every run's requests, fetch them in parallel, store the bodies, land complete runs.

    The fetched responses are written once before anything reads them, so the
    weather and station datasets come from the same bodies and no request is
    sent twice. A run with any non-200 response lands nothing; the summary
    says which runs landed. Every call lands only what it fetched itself, so a
    failed run can be tried again, and a repeated run replaces its own batch.
    """
    requests = build_requests(locations, runs)
    fetched = api.fetch_responses(requests, transport, partitions)
    stored_path = f"{landing_root}/_responses/call={uuid.uuid4().hex}"
    (fetched.withColumn("response_id", F.xxhash64("run_id", "address", "request_path", "requested_at"))
     .write.parquet(stored_path))
    responses = spark.read.parquet(stored_path).select(*schemas.names(schemas.WEATHER_RESPONSES_FIELDS))
    return land_runs(spark, responses, runs, landing_root, "json")


def refresh_from_landing(spark: SparkSession, target, landing_root: str, locations: DataFrame,
                         start_date=None, end_date=None, fmt: str = "json", **options):
    """Reload both raw tables from every landed batch, then run the scheduled refresh."""
    raw_weather, raw_stations = load_raw(spark, landing_root, target.path("raw"), fmt)
    return refresh_star_schema(spark, target, raw_weather, raw_stations, locations, start_date, end_date,
                               **options)
