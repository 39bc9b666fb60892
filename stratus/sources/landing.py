"""Land flattened batches as files and reload the raw tables from them.

A batch is one run's rows, stored under ``<root>/<dataset>/batch_id=<id>/``.
Runs are written together with dynamic partition overwrite, so landing a run
replaces exactly the files of its batch id and leaves other batches alone;
when two runs share a batch id, the later (logical date, run id) is the one
whose files remain. A run with any non-ok response lands nothing.

NDJSON writes NULL fields explicitly. CSV writes a header, arrays as JSON
array text, NULL as an empty unquoted field and the empty string as ``""``;
the reader maps them back, so both formats round-trip every value.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus import schemas
from stratus.operators import path_exists
from stratus.operators.latest import row_digest

WEATHER = "weather"
STATIONS = "stations"
BATCH = "batch_id"

# CSV options shared by writer and reader. The NUL character stands for an
# unquoted empty field on read, so that only such a field becomes NULL while a
# quoted empty field stays an empty string.
_CSV_WRITE = {"header": "true", "escape": '"', "quote": '"', "emptyValue": '""', "nullValue": "",
              "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "encoding": "UTF-8"}
_CSV_READ = {"header": "true", "escape": '"', "quote": '"', "multiLine": "true", "encoding": "UTF-8",
             "nullValue": "\u0000", "emptyValue": "", "mode": "FAILFAST"}

_ARRAY_COLUMNS = {
    WEATHER: [n for n, t in schemas.RAW_WEATHER_FIELDS if t.startswith("ARRAY")],
    STATIONS: [n for n, t in schemas.RAW_STATIONS_FIELDS if t.startswith("ARRAY")],
}
_FIELDS = {WEATHER: schemas.RAW_WEATHER_FIELDS, STATIONS: schemas.RAW_STATIONS_FIELDS}


def dataset_path(root: str, dataset: str) -> str:
    return os.path.join(root, dataset)


def write_batches(rows: DataFrame, root: str, dataset: str, fmt: str = "json", emptied: DataFrame | None = None) -> None:
    """Write rows carrying a ``batch_id`` column, replacing only those batch ids.

    ``emptied`` lists further batch ids that have no rows in this dataset. They are replaced by
    a blank line, which readers skip, so that rows of an earlier landing don't stay behind.
    """
    if emptied is not None:
        (emptied.select(F.lit("").alias("value"), BATCH).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy(BATCH).text(dataset_path(root, dataset)))
    out = rows
    if fmt == "csv":
        for name in _ARRAY_COLUMNS[dataset]:
            out = out.withColumn(name, F.to_json(F.col(name)))
    writer = (out.hint("rebalance", BATCH).write.mode("overwrite")
              .option("partitionOverwriteMode", "dynamic").partitionBy(BATCH))
    if fmt == "csv":
        writer.options(**_CSV_WRITE).csv(dataset_path(root, dataset))
    else:
        writer.option("ignoreNullFields", "false").json(dataset_path(root, dataset))


def write_rows(rows: DataFrame, path: str, dataset: str, fmt: str, compression: str = "none") -> None:
    """Write one set of raw rows (no batch layout) as NDJSON or CSV; readers see ``compression`` from the file names."""
    out = rows
    if fmt == "csv":
        for name in _ARRAY_COLUMNS[dataset]:
            out = out.withColumn(name, F.to_json(F.col(name)))
        out.write.mode("overwrite").options(**_CSV_WRITE, compression=compression).csv(path)
    else:
        out.write.mode("overwrite").options(ignoreNullFields="false", compression=compression).json(path)


def unmatched_rows(back: DataFrame | list[DataFrame], rows: DataFrame) -> int | tuple[int, list[tuple[int, int]]]:
    """Number of rows of ``back`` that have no equal row of their own in ``rows``.

    For a list of copies the result is the row count of ``rows``, with the row count and the
    number of unmatched rows of every copy. Each table is read once, and only digests of its rows move.
    """
    copies = back if isinstance(back, list) else [back]
    digests = reduce(DataFrame.unionAll, [table.select(row_digest(table).alias("digest"), F.lit(number).alias("table"))
                                          for number, table in enumerate([rows, *copies])])
    held = digests.groupBy("digest").agg(*[F.count_if(F.col("table") == number).alias(f"in_{number}")
                                           for number in range(len(copies) + 1)])
    counts = ["in_0"] + [name for number in range(1, len(copies) + 1)
                         for name in (f"in_{number}", f"greatest(in_{number} - in_0, 0)")]
    total, *found = held.selectExpr(*[f"coalesce(sum({count}), 0)" for count in counts]).first()
    return (total, list(zip(found[::2], found[1::2]))) if isinstance(back, list) else found[1]


def read_rows(spark: SparkSession, path: str, dataset: str, fmt: str) -> DataFrame:
    """Read landed files with the fixed raw schema (never inferred)."""
    fields = _FIELDS[dataset]
    if fmt == "csv":
        text_fields = [(n, "STRING" if t.startswith("ARRAY") else t) for n, t in fields]
        df = spark.read.schema(schemas.ddl(text_fields)).options(**_CSV_READ).csv(path)
        for name in _ARRAY_COLUMNS[dataset]:
            df = df.withColumn(name, F.from_json(F.col(name), "array<string>"))
    else:
        df = spark.read.schema(schemas.ddl(fields)).option("mode", "PERMISSIVE").json(path)
    return df.selectExpr(*[f"`{n}`" for n, _ in fields])


def read_batches(spark: SparkSession, root: str, dataset: str, fmt: str = "json") -> DataFrame:
    """All current batches of a dataset, with the raw schema; no rows before the first landing."""
    if not path_exists(spark, dataset_path(root, dataset)):
        return spark.createDataFrame([], schemas.ddl(_FIELDS[dataset]))
    return read_rows(spark, dataset_path(root, dataset), dataset, fmt)


def replace_raw_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite a raw table with ``df`` and return the table as stored."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def union_batches(frames: list[DataFrame], fields=schemas.RAW_WEATHER_FIELDS) -> DataFrame:
    """Stack batches by column name, NULL-filling absent columns, keeping repeated rows.

    The result has the columns of ``fields`` in their order and types.
    """
    stacked = frames[0]
    for frame in frames[1:]:
        stacked = stacked.unionByName(frame, allowMissingColumns=True)
    for name, kind in fields:
        if name not in stacked.columns:
            stacked = stacked.withColumn(name, F.lit(None).cast(kind.lower()))
    return stacked.select(*[F.col(f"`{n}`").cast(k.lower()).alias(n) for n, k in fields])
