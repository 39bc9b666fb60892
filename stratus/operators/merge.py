"""Keyed merge (upsert) into a partitioned Parquet table.

No transactional table format is assumed, so the merge is built from plain
DataFrame writes:

* the target is partitioned by a column that the key determines (the month of
  the measurement date), so a key never moves between partitions;
* for every partition the delta touches, target rows whose key is not in the
  delta stay, each matched target row is replaced by its delta row, and delta
  rows with new keys are inserted; untouched partitions are neither read nor
  rewritten;
* the new partitions are written in full beside the table before they replace
  the old ones, so the next merge can finish one that was stopped halfway;
* before anything is written the delta's schema is compared with the target's
  and the merge is refused when a target key matches two or more delta rows,
  so a failed run leaves the target unchanged.

A table counts as present only once Spark's ``_SUCCESS`` marker exists, so the
partial output of an interrupted first build is never taken for a target.
Replaying the same delta leaves the target unchanged.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stratus.session import new_work_dir

PENDING = "_pending"
_NEW, _STORED, _REPLACED, _COPY, _PLACE = "__new", "__stored", "__replaced", "__copy", "__place"


class SchemaDrift(ValueError):
    """The delta's columns differ from the target's in name or type."""


class MergeConflict(RuntimeError):
    """A target key matches two or more delta rows."""


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when there is a file or folder at ``path``, in any storage that Spark reads."""
    p, fs = _fs_path(spark, path)
    return bool(fs.exists(p))


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when a completed Parquet write exists at ``path``."""
    return path_exists(spark, f"{path}/_SUCCESS")


def schema_signature(df: DataFrame, ignore: tuple[str, ...] = ()) -> dict[str, str]:
    """Column name -> type, ignoring order and nullability."""
    return {f.name: f.dataType.simpleString() for f in df.schema.fields if f.name not in ignore}


def assert_same_schema(delta: DataFrame, target: DataFrame, ignore: tuple[str, ...] = ()) -> None:
    """Raise ``SchemaDrift`` when columns were added, removed or retyped."""
    d, t = schema_signature(delta, ignore), schema_signature(target, ignore)
    if d != t:
        added = sorted(set(d) - set(t))
        removed = sorted(set(t) - set(d))
        retyped = sorted(k for k in set(d) & set(t) if d[k] != t[k])
        raise SchemaDrift(f"schema change refused: added={added} removed={removed} retyped={retyped}")


def materialize(spark: SparkSession, df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` once to the shared work folder and read it back.

    Cuts the lineage and lets several actions reuse one computation; the copy
    survives the loss of executors.
    """
    return materialize_at(spark, df, purpose)[0]


def materialize_at(spark: SparkSession, df: DataFrame, purpose: str) -> tuple[DataFrame, str]:
    """``materialize`` that also returns the folder it wrote."""
    path = new_work_dir(spark, purpose)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path), path


def discard(spark: SparkSession, path: str) -> None:
    """Delete a work folder this process wrote with ``materialize_at``; nothing may read it after."""
    p, fs = _fs_path(spark, path)
    fs.delete(p, True)


def read_table(spark: SparkSession, path: str, partition_col: str | None = None) -> DataFrame:
    df = spark.read.parquet(path)
    return df.drop(partition_col) if partition_col else df


def write_table(df: DataFrame, path: str, partition_col: str | None = None, arranged: bool = False) -> None:
    """Replace a whole table (full build); ``arranged`` as in ``replace_partitions``."""
    writer = df.write.mode("overwrite")
    if partition_col:
        # Rebalance keeps a partition value's rows together but lets adaptive
        # execution split a large value over several writers.
        rows = df if arranged else df.hint("rebalance", partition_col)
        writer = rows.write.mode("overwrite").partitionBy(partition_col)
    writer.option("partitionOverwriteMode", "static").parquet(path)


def read_stored(spark: SparkSession, path: str, schema) -> DataFrame:
    """The table at ``path``. One written without any rows has no file that tells its columns: it gets ``schema``."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return spark.createDataFrame([], schema)


def _overwrite_partitions(spark: SparkSession, copy: str, path: str, partition_col: str) -> None:
    # Every file of the copy holds one partition value, so its rows need no further shuffle.
    (spark.read.parquet(copy).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(partition_col).parquet(path))


def replace_partitions(rows: DataFrame, path: str, partition_col: str, arranged: bool = False) -> None:
    """Replace the partitions that ``rows`` has.

    Spark removes the old partitions before it moves the new ones in. The rows are
    therefore first written to a hidden folder of the table, from which
    ``finish_replacement`` can repeat the step if this run stops in between.
    ``arranged`` says that rows of a partition value already lie together.
    """
    spark = rows.sparkSession
    copy = f"{path}/{PENDING}/{uuid.uuid4().hex}"
    (rows if arranged else rows.hint("rebalance", partition_col)).write.partitionBy(partition_col).parquet(copy)
    _overwrite_partitions(spark, copy, path, partition_col)
    # Without its marker the copy no longer counts, even if only part of it gets deleted.
    discard(spark, f"{copy}/_SUCCESS")
    discard(spark, copy)


def finish_replacement(spark: SparkSession, path: str, partition_col: str) -> None:
    """Finish the replacement of partitions that an earlier run began at ``path``; a table has one writer at a time."""
    folder, storage = _fs_path(spark, f"{path}/{PENDING}")
    if not storage.exists(folder):
        return
    for entry in storage.listStatus(folder):
        copy = entry.getPath().toString()
        done, _ = _fs_path(spark, f"{copy}/_APPLIED")
        if table_exists(spark, copy) and not storage.exists(done):
            _overwrite_partitions(spark, copy, path, partition_col)
            storage.create(done).close()


class PreparedMerge:
    """A validated merge that has not been written yet; ``commit`` writes it."""

    def __init__(self, spark: SparkSession, path: str, delta: DataFrame, keys: list[str],
                 partition_col: str, mode: str, touched: list | None, target: DataFrame | None,
                 stats: dict | None = None):
        self.spark, self.path, self.delta, self.keys = spark, path, delta, keys
        self.partition_col, self.mode, self.touched, self.target = partition_col, mode, touched, target
        self.stats = stats or {}
        self.delta_path: str | None = None

    def merged_partitions(self, arranged: bool = False) -> DataFrame | None:
        """The rows the touched partitions will hold after the merge (lazy).

        Unmatched target rows stay; each matched target row is replaced by its
        delta row (so a key held twice stays twice); delta rows with new keys
        are inserted, repeats included. Target and delta rows meet in one shuffle;
        with ``arranged`` it also puts the rows of a partition value together.
        """
        if self.mode == "create":
            return self.delta
        if self.mode == "noop":
            return None
        columns = [f"`{c}`" for c in self.target.columns]
        target_part = self.target.where(F.col(self.partition_col).isin(self.touched))
        rows = (target_part.selectExpr(*columns, f"0 AS {_NEW}")
                .unionByName(self.delta.selectExpr(*columns, f"1 AS {_NEW}")))
        place = [self.partition_col]
        if arranged:
            # Each partition value is cut into parts, a few for every task that the session shuffles to.
            parts = max(1, 4 * int(self.spark.conf.get("spark.sql.shuffle.partitions")) // len(self.touched))
            rows = (rows.withColumn(_PLACE, F.pmod(F.xxhash64(*self.keys), F.lit(parts)))
                    .repartition(self.partition_col, _PLACE))
            place.append(_PLACE)
        same_key = Window.partitionBy(*place, *self.keys)
        # NULL equals no key, so such rows match nothing.
        known = " AND ".join(f"`{key}` IS NOT NULL" for key in self.keys)
        return (rows.withColumn(_STORED, F.sum(F.lit(1) - F.col(_NEW)).over(same_key))
                .withColumn(_REPLACED, F.max(_NEW).over(same_key))
                .where(f"{_NEW} = 1 OR {_REPLACED} = 0 OR NOT ({known})")
                .withColumn(_COPY, F.explode(F.expr(
                    f"sequence(1L, CASE WHEN {_NEW} = 1 AND {known} THEN greatest({_STORED}, 1L) ELSE 1L END)")))
                .selectExpr(*columns))

    def commit(self, arranged: bool = False) -> dict:
        """Write the merge into the target; ``arranged`` says that the rows of a new table lie by partition value already."""
        if self.mode == "create":
            write_table(self.delta, self.path, self.partition_col, arranged)
        elif self.mode == "merge":
            replace_partitions(self.merged_partitions(arranged=True), self.path, self.partition_col, arranged=True)
        return {"mode": self.mode, "partitions": None if self.touched is None else sorted(map(str, self.touched))}

    def discard_delta(self) -> None:
        """Drop the kept delta once nothing derived from it will be read again."""
        _drop_delta(self.spark, self.delta, self.delta_path)
        self.delta_path = None


def prepare_merge(spark: SparkSession, path: str, delta: DataFrame, keys: list[str],
                  partition_col: str, partition_expr: Column, create: bool = False,
                  watermark_col: str | None = None, keep: str = "write") -> PreparedMerge:
    """Validate a merge of ``delta`` into the table at ``path`` by ``keys``.

    A missing table, or ``create=True``, means the delta becomes the whole
    table. Raises ``SchemaDrift`` or ``MergeConflict`` (a target key matching
    two or more delta rows) before anything is written.

    The delta is computed once. With ``keep="write"`` it is written to the
    shared work folder, which cuts its lineage: a delta derived from another
    target stays valid after that target is rewritten, and it survives the loss
    of executors. ``keep="cache"`` keeps it in executor memory (spilling to
    disk) instead, which is only safe for a delta computed from immutable
    inputs, since a lost piece is recomputed from its lineage. ``keep="none"``, for
    ``create=True`` only, leaves the delta to be computed by ``commit`` and gives no ``stats``. One
    aggregation over it yields the row count, the touched partitions, the
    largest repeat of a key and, with ``watermark_col``, the greatest value
    (``stats``); the conflict check against the target only runs when some key
    repeats. A merge that stopped while it replaced partitions is finished first.
    """
    finish_replacement(spark, path, partition_col)
    if keep == "none":
        if not create:
            raise ValueError("only a delta that becomes the whole table can do without being kept")
        delta = delta.withColumn(partition_col, partition_expr)
        return PreparedMerge(spark, path, delta, keys, partition_col, "create", None, None)
    if keep == "cache":
        delta, delta_path = delta.withColumn(partition_col, partition_expr).persist(StorageLevel.MEMORY_AND_DISK), None
    else:
        delta, delta_path = materialize_at(spark, delta.withColumn(partition_col, partition_expr), "merge-delta")
    per_key = delta.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("__n"), F.first(partition_col).alias("__p"),
        *([F.max(watermark_col).alias("__w")] if watermark_col else []))
    row = per_key.agg(F.coalesce(F.sum("__n"), F.lit(0)).alias("rows"), F.max("__n").alias("repeat"),
                      F.collect_set("__p").alias("touched"),
                      *([F.max("__w").alias("watermark")] if watermark_col else [])).first()
    stats = {"rows": row["rows"], "watermark": row["watermark"] if watermark_col else None}
    touched = list(row["touched"])
    if create or not table_exists(spark, path):
        return _with_path(PreparedMerge(spark, path, delta, keys, partition_col, "create", None, None, stats),
                          delta_path)
    target = read_stored(spark, path, delta.schema)
    assert_same_schema(delta, target)
    if not touched:
        return _with_path(PreparedMerge(spark, path, delta, keys, partition_col, "noop", [], target, stats),
                          delta_path)
    if (row["repeat"] or 0) >= 2:
        target_part = target.where(F.col(partition_col).isin(touched))
        repeated = per_key.where(F.col("__n") >= 2).select(*keys)
        if target_part.select(*keys).join(repeated, on=keys, how="left_semi").limit(1).count():
            _drop_delta(spark, delta, delta_path)
            raise MergeConflict(f"a target key matches two or more delta rows; keys={keys}")
    return _with_path(PreparedMerge(spark, path, delta, keys, partition_col, "merge", touched, target, stats),
                      delta_path)


def _drop_delta(spark: SparkSession, delta: DataFrame, delta_path: str | None) -> None:
    if delta_path:
        discard(spark, delta_path)
    else:
        delta.unpersist()


def _with_path(merge: PreparedMerge, delta_path: str) -> PreparedMerge:
    merge.delta_path = delta_path
    return merge


def keyed_merge(spark: SparkSession, path: str, delta: DataFrame, keys: list[str],
                partition_col: str, partition_expr: Column) -> dict:
    """Validate and write a keyed merge in one call (see ``prepare_merge``)."""
    return prepare_merge(spark, path, delta, keys, partition_col, partition_expr).commit()


def month_of(column: str) -> Column:
    """Partition value of a date or timestamp column: first day of its month."""
    return F.trunc(F.to_date(F.col(column)), "month")
