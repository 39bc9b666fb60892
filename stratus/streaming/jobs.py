"""Continuous versions of the weather jobs (Structured Streaming).

Each job reads a table folder as a file stream (any number of files, any
order), processes what is available, and
returns the maintained result as a batch DataFrame. Progress is checkpointed
in the job's work folder (by default a new folder under
``spark.checkpoint.dir``); calling the job again with the same ``work_dir``
resumes where it stopped, without losing or applying a file twice.

A micro-batch takes every file that has arrived since the last one. A merge
rewrites the months it touches, so a long backlog taken in one step costs as much
as a full build, while one step per file would rewrite the table once per file.
``files_per_batch`` sets a limit where smaller steps are wanted.

* newest-per-key tables (observations, station snapshots, staging, fact) use
  ``NewestWinsTable``: the table itself is the state, merged per micro-batch;
* row-wise outputs (flattened responses, late-arrival alerts) use the
  exactly-once file sink or per-batch folders;
* running counts use Spark's own state store (``groupBy`` in update or
  complete mode), whose checkpointed state makes counts exact across restarts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus import schemas
from stratus.functions import lag_days, utc_date
from stratus.operators import latest_per_key, materialize, month_of, row_fingerprint
from stratus.operators.quality import out_of_range
from stratus.plans import star
from stratus.session import new_work_dir
from stratus.sources.responses import classify_responses, flatten_days, quarantine
from stratus.sources.tables import read_table, table_path
from stratus.streaming.sinks import BatchFolderSink, NewestWinsTable

VERSION = ["extraction_date", "__h0", "__h1"]
PARTITION = "__month"


def read_stream(spark: SparkSession, tables_dir: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """A table as a file stream with its fixed schema.

    A table stored as one ``<name>.parquet`` file is picked out of its folder by
    a file-name filter; of a table stored as a folder, each micro-batch takes
    all new files, or at most ``files_per_batch``.
    """
    path = table_path(spark, tables_dir, name)
    reader = spark.readStream.schema(schemas.TABLE_SCHEMAS[name])
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if path.endswith(".parquet") and os.path.isfile(path):
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
    return reader.parquet(path)


def _with_fingerprint(df: DataFrame) -> DataFrame:
    h0, h1 = row_fingerprint(df)
    return df.withColumn("__h0", h0).withColumn("__h1", h1)


def _run(query_builder, checkpoint: str) -> None:
    query = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception():
        raise RuntimeError(str(query.exception()))


def _work(spark: SparkSession, work_dir: str | None, purpose: str) -> str:
    """The folder holding a job's checkpoint and output; reuse it to resume a stopped job."""
    return work_dir or new_work_dir(spark, purpose)


def _newest_wins(spark: SparkSession, stream: DataFrame, purpose: str, keys: list[str], partition_expr,
                 prepare, work_dir: str | None = None, reduced: bool = False) -> NewestWinsTable:
    work = _work(spark, work_dir, purpose)
    table = NewestWinsTable(spark, f"{work}/table", keys, VERSION, PARTITION, partition_expr)

    def apply(batch: DataFrame, batch_id: int) -> None:
        table.merge(prepare(batch), batch_id, reduced)

    _run(stream.writeStream.foreachBatch(apply), f"{work}/checkpoint")
    return table


def stream_latest_observation(spark: SparkSession, tables_dir: str, work_dir: str | None = None,
                              files_per_batch: int | None = None) -> DataFrame:
    """Newest extraction per address and day, maintained from a stream of raw observations."""
    stream = read_stream(spark, tables_dir, "raw_weather", files_per_batch)
    table = _newest_wins(spark, stream, "stream-latest", star.OBSERVATION_KEY, month_of("datetime"),
                         _with_fingerprint, work_dir)
    return table.read().select(*schemas.names(schemas.RAW_WEATHER_FIELDS))


def stream_station_snapshots(spark: SparkSession, tables_dir: str, work_dir: str | None = None,
                             files_per_batch: int | None = None) -> DataFrame:
    """Newest daily station snapshots, maintained from a stream of raw station rows."""
    stream = read_stream(spark, tables_dir, "raw_stations", files_per_batch)
    table = _newest_wins(spark, stream, "stream-stations", star.STATION_KEY, month_of("datetime"),
                         _with_fingerprint, work_dir)
    return star.stage_stations(table.read())


def _staged(dim: DataFrame):
    def prepare(batch: DataFrame) -> DataFrame:
        newest = latest_per_key(_with_fingerprint(batch), star.OBSERVATION_KEY,
                                     order=[F.col(c).desc_nulls_last() for c in VERSION])
        return star.stage_observations(newest, dim, keep=VERSION)
    return prepare


def _fixed_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw_stations = read_table(spark, tables_dir, "raw_stations")
    return materialize(spark, star.dim_stations(star.stg_stations(raw_stations)), "stream-dim")


def stream_stg_weather_merge(spark: SparkSession, tables_dir: str, work_dir: str | None = None,
                             files_per_batch: int | None = None) -> DataFrame:
    """Staged observations merged continuously, newest extraction per address and day winning."""
    dim = _fixed_dimension(spark, tables_dir)
    stream = read_stream(spark, tables_dir, "raw_weather", files_per_batch)
    table = _newest_wins(spark, stream, "stream-stg", ["full_city_name", "measurement_date"],
                         month_of("measurement_date"), _staged(dim), work_dir, reduced=True)
    return table.read().select(*schemas.names(schemas.STG_WEATHER_FIELDS))


def stream_fact_merge(spark: SparkSession, tables_dir: str, work_dir: str | None = None,
                      files_per_batch: int | None = None) -> DataFrame:
    """Fact rows maintained continuously per address and day, newest extraction winning."""
    dim = _fixed_dimension(spark, tables_dir)
    stream = read_stream(spark, tables_dir, "raw_weather", files_per_batch)
    stage = _staged(dim)

    def prepare(batch: DataFrame) -> DataFrame:
        return star.fact_weather(stage(batch), extra=["full_city_name", *VERSION])

    table = _newest_wins(spark, stream, "stream-fact", ["full_city_name", "measurement_date"],
                         month_of("measurement_date"), prepare, work_dir, reduced=True)
    return table.read().select(*schemas.names(schemas.FACT_FIELDS))


def stream_response_flatten(spark: SparkSession, tables_dir: str, work_dir: str | None = None,
                            files_per_batch: int | None = None) -> DataFrame:
    """Validate and flatten responses as they arrive; non-ok ones go to a quarantine output."""
    work = _work(spark, work_dir, "stream-responses")
    flat = BatchFolderSink(f"{work}/flattened")
    held = BatchFolderSink(f"{work}/quarantine")

    def apply(batch: DataFrame, batch_id: int) -> None:
        classified = classify_responses(batch).persist()
        try:
            rows = flatten_days(classified, stamp_col=F.unix_millis(F.col("requested_at")))
            flat.write(rows.select("response_id", *schemas.names(schemas.RAW_WEATHER_FIELDS)), batch_id)
            held.write(quarantine(classified), batch_id)
        finally:
            classified.unpersist()

    stream = read_stream(spark, tables_dir, "weather_responses", files_per_batch)
    _run(stream.writeStream.foreachBatch(apply), f"{work}/checkpoint")
    schema = "response_id BIGINT, " + schemas.RAW_WEATHER
    return flat.read(spark, schema)


def stream_late_arrival_alerts(spark: SparkSession, tables_dir: str, work_dir: str | None = None,
                               threshold_days: int = 30,
                               files_per_batch: int | None = None) -> DataFrame:
    """One alert per raw observation row arriving more than ``threshold_days`` after its day."""
    work = _work(spark, work_dir, "stream-alerts")
    stream = read_stream(spark, tables_dir, "raw_weather", files_per_batch)
    alerts = (stream.select("address", "datetime", "extraction_date",
                            lag_days("extraction_date", "datetime").alias("lag_days"))
              .where(F.col("lag_days") > threshold_days))
    _run(alerts.writeStream.format("parquet").outputMode("append").option("path", f"{work}/alerts"),
         f"{work}/checkpoint")
    return spark.read.schema("address STRING, datetime DATE, extraction_date BIGINT, lag_days BIGINT").parquet(
        f"{work}/alerts")


def stream_extraction_day_counts(spark: SparkSession, tables_dir: str, work_dir: str | None = None,
                                 files_per_batch: int | None = None) -> DataFrame:
    """Running rows, distinct addresses and day range per extraction day.

    Spark's state store keeps exact per (extraction day, address) aggregates;
    update mode emits their new absolute values, which replace the stored ones,
    so a replayed micro-batch cannot count twice.
    """
    work = _work(spark, work_dir, "stream-day-counts")
    stream = read_stream(spark, tables_dir, "raw_weather", files_per_batch)
    per_address = (stream.withColumn("extraction_day", utc_date(F.timestamp_millis(F.col("extraction_date"))))
                   .groupBy("extraction_day", "address")
                   .agg(F.count(F.lit(1)).alias("rows"), F.min("datetime").alias("min_day"),
                        F.max("datetime").alias("max_day")))
    table = NewestWinsTable(spark, f"{work}/table", ["extraction_day", "address"], ["__batch"], PARTITION,
                            month_of("extraction_day"))

    def apply(batch: DataFrame, batch_id: int) -> None:
        table.merge(batch.withColumn("__batch", F.lit(batch_id)), batch_id, reduced=True)

    _run(per_address.writeStream.outputMode("update").foreachBatch(apply), f"{work}/checkpoint")
    return (table.read().groupBy("extraction_day")
            .agg(F.sum("rows").cast("bigint").alias("rows"), F.count(F.lit(1)).alias("addresses"),
                 F.min("min_day").alias("min_day"), F.max("max_day").alias("max_day")))


# Streaming range rules: (column, min, max), bounds inclusive, NULL passes.
STREAM_RULES = [("humidity", 0, 100), ("precipprob", 0, 100), ("cloudcover", 0, 100), ("precip", 0, None),
                ("winddir", 0, 360), ("uvindex", 0, 10), ("moonphase", 0, 1)]


def stream_quality_counts(spark: SparkSession, tables_dir: str, work_dir: str | None = None,
                          files_per_batch: int | None = None) -> DataFrame:
    """Running counts of checked and out-of-range raw readings, one row per rule."""
    work = _work(spark, work_dir, "stream-quality")
    stream = read_stream(spark, tables_dir, "raw_weather", files_per_batch)
    per_rule = F.array(*[F.struct(F.lit(c).alias("column_name"),
                                  F.col(c).isNotNull().cast("int").alias("checked"),
                                  out_of_range(c, lo, hi).cast("int").alias("violations"))
                         for c, lo, hi in STREAM_RULES])
    counts = (stream.select(F.inline(per_rule)).groupBy("column_name")
              .agg(F.sum("checked").cast("bigint").alias("checked"),
                   F.sum("violations").cast("bigint").alias("violations")))
    out = f"{work}/counts"

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out)

    _run(counts.writeStream.outputMode("complete").foreachBatch(apply), f"{work}/checkpoint")
    return spark.read.parquet(out)
