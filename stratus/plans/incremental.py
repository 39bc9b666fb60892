"""Incremental maintenance of the staged observations and the fact.

A run carries an optional window ``(start_date, end_date)``:

* no target yet (or an empty one): the run builds from all rows and ignores
  its window;
* both bounds: the delta is the rows whose measurement date lies in the window;
* one bound or none: the delta is the rows strictly after the target's latest
  measurement date (one mark for the whole table). Revisions of earlier days
  and late cities are therefore not applied; this is the documented cursor
  behaviour, not an accident.

The staging delta is computed from raw rows filtered to the window *before*
the newest-per-key step; this is safe because the day is part of the key, and
it lets the scan skip everything outside the window. Staging merges on
(measurement_date, city_name), the fact on its hashed id. Both targets are
partitioned by month (or day), and both merges are validated before either is written,
so a refused run changes neither. A run that stops in between is completed by
running it again.
"""

from __future__ import annotations

import datetime as dt
import os
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus import schemas
from stratus.operators import MergeConflict, finish_replacement, prepare_merge, read_stored, table_exists, write_table
from stratus.plans import star
from stratus.session import new_work_dir

PARTITION = "measurement_period"
PERIODS = ("month", "day")
STG_COLUMNS = schemas.names(schemas.STG_WEATHER_FIELDS)
FACT_COLUMNS = schemas.names(schemas.FACT_FIELDS)
STORED_FIELDS = {"stg_weather": schemas.STG_WEATHER_FIELDS, "fact_weather_measurement": schemas.FACT_FIELDS}


@dataclass
class RunResult:
    """Outcome of one windowed run."""
    mode: str
    status: str = "ok"
    detail: str = ""
    stg: dict = field(default_factory=dict)
    fact: dict = field(default_factory=dict)


class StarTarget:
    """The written star schema: one folder per table under a warehouse root.

    The incremental tables are partitioned by ``period`` of the measurement
    date: ``month`` by default, ``day`` at high volume, where a run over a few
    days should rewrite only those days.
    """

    def __init__(self, spark: SparkSession, root: str, period: str = "month"):
        if period not in PERIODS:
            raise ValueError(f"period must be one of {PERIODS}")
        self.spark = spark
        self.root = root
        self.period = period
        self._marks: dict[str, tuple[object, int]] = {}

    @classmethod
    def fresh(cls, spark: SparkSession, purpose: str, period: str = "month") -> "StarTarget":
        return cls(spark, new_work_dir(spark, purpose), period)

    def period_of(self, column: str = "measurement_date") -> Column:
        """Partition value of a date or timestamp column."""
        day = F.to_date(F.col(column))
        return F.trunc(day, "month") if self.period == "month" else day

    def period_start(self, value) -> Column:
        """Partition value holding a given date."""
        day = F.lit(_as_date(value))
        return F.trunc(day, "month") if self.period == "month" else day

    def path(self, name: str) -> str:
        return os.path.join(self.root, name)

    # ----------------------------------------------------------- plain tables
    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Rebuild a non-incremental table and return it as stored."""
        write_table(df, self.path(name))
        return self.spark.read.parquet(self.path(name))

    def read(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def exists(self, name: str) -> bool:
        return table_exists(self.spark, self.path(name))

    # ----------------------------------------------------------- incremental tables
    def stored(self, name: str) -> DataFrame:
        """An incremental table with its partition column."""
        return read_stored(self.spark, self.path(name), schemas.ddl([*STORED_FIELDS[name], (PARTITION, "DATE")]))

    def _read_partitioned(self, name: str, columns: list[str]) -> DataFrame:
        return self.stored(name).selectExpr(*[f"`{c}`" for c in columns])

    def read_stg(self) -> DataFrame:
        return self._read_partitioned("stg_weather", STG_COLUMNS)

    def read_fact(self) -> DataFrame:
        return self._read_partitioned("fact_weather_measurement", FACT_COLUMNS)

    def create_stg(self, stg: DataFrame) -> None:
        write_table(stg.withColumn(PARTITION, self.period_of()), self.path("stg_weather"), PARTITION)
        self._marks.pop("stg_weather", None)

    def create_fact(self, fact: DataFrame, arranged: bool = False) -> None:
        """Build the fact; ``arranged`` says that it was read from stored staging, which lies by period already."""
        write_table(fact.withColumn(PARTITION, self.period_of()), self.path("fact_weather_measurement"), PARTITION,
                    arranged)
        self._marks.pop("fact_weather_measurement", None)

    def record_commit(self, name: str, merge) -> None:
        """Advance the remembered mark of a target after ``merge`` was committed.

        A merge into a target whose mark was never read forgets the target, so
        the next read measures it again.
        """
        new_mark, new_rows = merge.stats.get("watermark"), merge.stats.get("rows", 0)
        if merge.mode == "create":
            self._marks[name] = (new_mark, new_rows)
        elif merge.mode == "merge":
            if name not in self._marks:
                return
            mark, rows = self._marks[name]
            marks = [m for m in (mark, new_mark) if m is not None]
            self._marks[name] = (max(marks) if marks else None, rows + new_rows)

    def row_count(self, name: str) -> int:
        """Rows of a stored target (0 if absent), from Parquet footers."""
        if name in self._marks:
            return self._marks[name][1]
        if not self.exists(name):
            return 0
        return self.stored(name).count()

    def high_water_mark(self, name: str) -> tuple[object, int]:
        """(latest measurement_date, row count) of a stored target; (None, 0) if absent.

        The row count comes from Parquet footers and the latest period from the
        partition values, so only the newest partition is read for the date
        itself.
        """
        if name in self._marks:
            return self._marks[name]
        if not self.exists(name):
            return None, 0
        stored = self.stored(name)
        rows = stored.count()
        if rows == 0:
            return None, 0
        last_period = stored.agg(F.max(PARTITION)).first()[0]
        mark = stored.where(F.col(PARTITION) == F.lit(last_period)).agg(F.max("measurement_date")).first()[0]
        self._marks[name] = (mark, rows)
        return mark, rows


def high_water_mark(target: DataFrame) -> DataFrame:
    """One row: the latest measurement date of the whole target and its row count."""
    return target.agg(F.max("measurement_date").alias("high_water_mark"),
                      F.count(F.lit(1)).alias("target_rows"))


def _as_date(value):
    if isinstance(value, dt.datetime):
        return value.date()
    return value


def run_mode(start, end, target_rows: int) -> str:
    if target_rows == 0:
        return "full"
    return "window" if start is not None and end is not None else "high_water"


def stg_candidates(raw_weather: DataFrame, dim: DataFrame, mode: str, start, end, mark) -> DataFrame:
    """Staged rows a run would merge; the raw scan is cut to the run's days first."""
    raw = raw_weather
    if mode == "window":
        raw = raw.where(F.col("datetime").between(F.lit(_as_date(start)), F.lit(_as_date(end))))
    elif mode == "high_water" and mark is not None:
        raw = raw.where(F.col("datetime") > F.lit(_as_date(mark)))
    return star.stage_observations(star.latest_observations(raw), dim)


def incremental_slice(raw_weather: DataFrame, dim: DataFrame, target: StarTarget, start, end) -> DataFrame:
    """(full_city_name, measurement_date) of the staged rows a run would merge."""
    mark, rows = target.high_water_mark("stg_weather")
    mode = run_mode(start, end, rows)
    return stg_candidates(raw_weather, dim, mode, start, end, mark).select("full_city_name", "measurement_date")


def _first_build(target: StarTarget, stg: DataFrame) -> RunResult:
    """Build staging, then the fact from staging as stored.

    A first build has no target key to conflict with, so nothing needs to be checked before
    staging is written. The stored rows lie by period, which saves the fact a shuffle.
    """
    spark = target.spark
    stg_merge = prepare_merge(spark, target.path("stg_weather"), stg, star.STG_KEY, PARTITION, target.period_of(),
                              create=True, keep="none")
    result = RunResult(mode="full", stg=stg_merge.commit())
    stored = target.read_stg()
    fact_merge = prepare_merge(spark, target.path("fact_weather_measurement"), star.fact_weather(stored), star.FACT_KEY,
                               PARTITION, target.period_of(), create=True, keep="none")
    result.fact = fact_merge.commit(arranged=True)
    mark, rows = high_water_mark(stored).first()
    for name, merge in (("stg_weather", stg_merge), ("fact_weather_measurement", fact_merge)):
        merge.stats = {"watermark": mark, "rows": rows}
        target.record_commit(name, merge)
    return result


def apply_run(target: StarTarget, raw_weather: DataFrame, dim: DataFrame, start=None, end=None) -> RunResult:
    """Merge one run into staging and then into the fact; both or neither change.

    Raises ``MergeConflict`` (a target key matching two delta rows) or
    ``SchemaDrift`` before any table is written.
    """
    spark = target.spark
    for name in STORED_FIELDS:
        finish_replacement(spark, target.path(name), PARTITION)
    mode = run_mode(start, end, target.row_count("stg_weather"))
    mark = target.high_water_mark("stg_weather")[0] if mode == "high_water" else None
    delta = stg_candidates(raw_weather, dim, mode, start, end, mark)
    fact_mode = run_mode(start, end, target.row_count("fact_weather_measurement"))
    if mode == fact_mode == "full":
        return _first_build(target, delta)
    # The staging delta comes from the raw tables only, so it may stay cached; the
    # fact delta below reads the staging target, which this run rewrites, so it is written.
    stg_merge = prepare_merge(spark, target.path("stg_weather"), delta, star.STG_KEY, PARTITION,
                              target.period_of(), create=(mode == "full"),
                              watermark_col="measurement_date", keep="cache")

    # Fact delta from the staging target as it will be after this run.
    fact_mark = target.high_water_mark("fact_weather_measurement")[0] if fact_mode == "high_water" else None
    if stg_merge.mode == "create":
        after = stg_merge.delta
    elif stg_merge.mode == "noop":
        after = target.stored("stg_weather")
    else:
        untouched = (target.stored("stg_weather")
                     .where(~F.col(PARTITION).isin(stg_merge.touched)))
        after = untouched.unionByName(stg_merge.merged_partitions())
    # Filter on the partition column as well, so untouched periods are pruned from the scan.
    if fact_mode == "window":
        after = after.where(F.col(PARTITION).between(target.period_start(start), F.lit(_as_date(end)))
                            & F.col("measurement_date").between(F.lit(start), F.lit(end)))
    elif fact_mode == "high_water" and fact_mark is not None:
        after = after.where((F.col(PARTITION) >= target.period_start(fact_mark))
                            & (F.col("measurement_date") > F.lit(fact_mark)))
    after = after.selectExpr(*[f"`{c}`" for c in STG_COLUMNS])
    try:
        fact_merge = prepare_merge(spark, target.path("fact_weather_measurement"), star.fact_weather(after),
                                   star.FACT_KEY, PARTITION, target.period_of(),
                                   create=(fact_mode == "full"), watermark_col="measurement_date")
    except Exception:
        stg_merge.discard_delta()
        raise
    result = RunResult(mode=mode)
    try:
        result.stg = stg_merge.commit()
        target.record_commit("stg_weather", stg_merge)
        result.fact = fact_merge.commit()
        target.record_commit("fact_weather_measurement", fact_merge)
    finally:
        fact_merge.discard_delta()
        stg_merge.discard_delta()
    return result


def try_run(target: StarTarget, raw_weather: DataFrame, dim: DataFrame, start=None, end=None) -> RunResult:
    """``apply_run`` that records a merge conflict instead of raising; the targets stay unchanged."""
    try:
        return apply_run(target, raw_weather, dim, start, end)
    except MergeConflict as exc:
        return RunResult(mode="conflict", status="failed", detail=str(exc))


def record_runs(target: StarTarget, results: list[dict]) -> DataFrame:
    """Store the outcome of a sequence of runs next to the targets."""
    schema = "run STRING, start_date DATE, end_date DATE, mode STRING, status STRING, detail STRING"
    df = target.spark.createDataFrame(results, schema)
    df.write.mode("overwrite").parquet(target.path("run_log"))
    return df


def month_windows(first: dt.date, last: dt.date) -> list[tuple[dt.date, dt.date]]:
    """Calendar-month windows covering ``first``..``last``."""
    out = []
    y, m = first.year, first.month
    while (y, m) <= (last.year, last.month):
        start = dt.date(y, m, 1)
        ny, nm = (y + 1, 1) if m == 12 else (y, m + 1)
        out.append((start, dt.date(ny, nm, 1) - dt.timedelta(days=1)))
        y, m = ny, nm
    return out


def backfill(target: StarTarget, raw_weather: DataFrame, dim: DataFrame,
             windows: list[tuple[dt.date, dt.date]]) -> DataFrame:
    """Apply windowed runs in order; a conflicting run changes nothing and the backfill goes on."""
    log = []
    for start, end in windows:
        res = try_run(target, raw_weather, dim, start, end)
        log.append({"run": f"{start:%Y-%m}", "start_date": start, "end_date": end,
                    "mode": res.mode, "status": res.status, "detail": res.detail})
    record_runs(target, log)
    return target.read_fact()
