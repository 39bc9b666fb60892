"""Streaming sinks used by the continuous jobs.

``NewestWinsTable`` maintains one row per key in a partitioned Parquet table
from a stream: every micro-batch is reduced to its newest row per key, then
merged into the partitions it touches by keeping, per key, the row with the
greatest version (extraction time, then a content fingerprint). The merge is
a maximum, so it is idempotent: a micro-batch replayed after a failure leaves
the table as it was, and the streaming checkpoint makes sure no batch is
skipped. Arrival order does not matter, so late rows are never dropped and an
older extraction arriving after a newer one never replaces it.

``BatchFolderSink`` writes each micro-batch to its own ``batch=<id>`` folder
with overwrite, so a replayed batch replaces its own output exactly once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.operators import (finish_replacement, latest_per_key, read_stored, replace_partitions, table_exists,
                               write_table)
from stratus.operators.merge import _fs_path


class NewestWinsTable:
    """A table keeping the newest row per key, merged one micro-batch at a time."""

    def __init__(self, spark: SparkSession, path: str, keys: list[str], version_cols: list[str],
                 partition_col: str, partition_expr: Column):
        self.spark = spark
        self.path = path
        self.keys = keys
        self.version_cols = version_cols
        self.partition_col = partition_col
        self.partition_expr = partition_expr
        self.schema = None

    def _order(self) -> list[Column]:
        return [F.col(c).desc_nulls_last() for c in self.version_cols]

    def merge(self, batch: DataFrame, batch_id: int | None = None, reduced: bool = False) -> None:
        """Merge a micro-batch; ``reduced`` says that it holds each key once already."""
        newest = batch.withColumn(self.partition_col, self.partition_expr)
        if not reduced:
            newest = latest_per_key(newest, self.keys, order=self._order())
        self.schema = newest.schema
        finish_replacement(self.spark, self.path, self.partition_col)
        if not table_exists(self.spark, self.path):
            write_table(newest, self.path, self.partition_col)
            return
        newest = newest.persist()
        try:
            touched = [r[0] for r in newest.select(self.partition_col).distinct().collect()]
            if not touched:
                return
            stored = read_stored(self.spark, self.path, newest.schema).where(F.col(self.partition_col).isin(touched))
            merged = latest_per_key(stored.unionByName(newest.select(*stored.columns)), self.keys,
                                    order=self._order())
            replace_partitions(merged, self.path, self.partition_col)
        finally:
            newest.unpersist()

    def read(self) -> DataFrame:
        return read_stored(self.spark, self.path, self.schema) if self.schema else self.spark.read.parquet(self.path)


class BatchFolderSink:
    """Write every micro-batch to ``<path>/batch=<id>``; a replay overwrites its own folder."""

    def __init__(self, path: str):
        self.path = path

    def write(self, df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.path}/batch={batch_id}")

    def read(self, spark: SparkSession, schema: str | None = None) -> DataFrame:
        """All batches. Before the first one the table is empty if ``schema`` is given; a damaged file is an error."""
        place, storage = _fs_path(spark, self.path)
        if schema is not None and not storage.exists(place):
            return spark.createDataFrame([], schema)
        reader = spark.read if schema is None else spark.read.schema(schema)
        return reader.parquet(self.path).drop("batch")
