"""Helpers for operators that work on Arrow batches of documents.

Documents travel as one struct column named ``document``. Whatever columns a
table has, none can clash with the columns an operator adds, and
``select("document.*")`` gives the table back.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from stratus.session import checkpoint_root


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` of a tables folder."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def as_documents(table: DataFrame) -> DataFrame:
    """Pack every row of ``table`` into the struct column ``document``."""
    return table.select(F.struct(*[F.col(f"`{name}`") for name in table.columns]).alias("document"))


def texts_of(column: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """UTF-8 bytes of a string column; null counts as empty."""
    return [value or b"" for value in column.cast(pa.binary()).to_pylist()]


def field_of(batch: pa.RecordBatch, name: str) -> pa.Array:
    """A field of the ``document`` column."""
    return batch.column("document").field(name)


def add_columns(documents: DataFrame, columns: StructType,
                compute: Callable[[pa.RecordBatch], list], run_bytes: int | None = None) -> DataFrame:
    """Add columns computed from whole batches.

    ``compute`` gets a batch and returns a list of values for each new column.
    Only one batch per task is in memory at a time. With ``run_bytes``, batches
    are cut into runs of rows with about so many bytes on average.
    """
    schema = StructType(documents.schema.fields + columns.fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_type

        types = [to_arrow_type(field.dataType) for field in columns.fields]
        for batch in batches if run_bytes is None else _in_runs(batches, run_bytes):
            added = [value if isinstance(value, pa.Array) else pa.array(value, type=kind)
                     for value, kind in zip(compute(batch), types)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *added], names=[*batch.schema.names, *columns.names])

    return documents.mapInArrow(run, schema)


def _in_runs(batches: Iterator[pa.RecordBatch], run_bytes: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = max(1, batch.num_rows * run_bytes // max(batch.nbytes, 1))
        yield from (batch.slice(begin, rows) for begin in range(0, batch.num_rows, rows))


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row, also when ``use`` reads it in a nested lambda."""
    return F.transform(F.array(value), use)[0]


def column(name: str, kind) -> StructField:
    return StructField(name, kind, True)


def saved(rows: DataFrame) -> DataFrame:
    """Write rows to the shared checkpoint folder and go on from there, without their lineage."""
    checkpoint_root(rows.sparkSession)
    return rows.checkpoint()
