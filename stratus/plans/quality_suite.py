"""The data-quality suite of the star schema (36 assertions).

Each ``check_*`` function returns its detailed result; ``quality_report``
evaluates all of them with severities. The report shares work: every NULL count,
range violation and row count of a table comes from one scan, because Spark
merges scalar subqueries over the same table. Quantiles and the grouped checks
(uniqueness, accepted values, relationships, station references) add one
aggregation each.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratus.functions import MOON_PHASES
from stratus.operators import quality as q
from stratus.operators.quantiles import exact_quantiles
from stratus.plans.star import STAR_CTES_SQL

DIM_CITIES = "dim_cities"
DIM_STATIONS = "dim_stations"
FACT = "fact_weather_measurement"
STG = "stg_weather"

UNIQUE_CHECKS = [(DIM_CITIES, "city"), (DIM_STATIONS, "station_id"), (FACT, "fact_weather_measurement_id")]

NOT_NULL_CHECKS = [(DIM_CITIES, "city"), (DIM_STATIONS, "station_id"), (FACT, "fact_weather_measurement_id"),
                   (FACT, "measurement_date"), (FACT, "city_name")]

# Accepted inclusive ranges (table, column, min, max); None means no maximum.
RANGE_CHECKS = [
    (DIM_CITIES, "latitude", -90, 90), (DIM_CITIES, "longitude", -180, 180),
    (DIM_CITIES, "timezone_offset", -14, 14),
    (DIM_STATIONS, "latitude", -90, 90), (DIM_STATIONS, "longitude", -180, 180),
    (FACT, "relative_humidity", 0, 100), (FACT, "precipitation_probability", 0, 100),
    (FACT, "precipitation_coverage", 0, 100), (FACT, "cloud_coverage", 0, 100),
    (FACT, "precipitation", 0, None), (FACT, "snow", 0, None), (FACT, "snow_depth", 0, None),
    (FACT, "wind_gust", 0, None), (FACT, "wind_speed", 0, None), (FACT, "visibility", 0, None),
    (FACT, "wind_direction", 0, 360), (FACT, "uv_index", 0, 10),
]

# Quantile checks on the fact (column, quantile, min, max, severity).
QUANTILE_CHECKS = [
    ("max_temperature", 0.9, 0, 40, "error"), ("min_temperature", 0.9, 0, 40, "error"),
    ("mean_temperature", 0.9, 0, 40, "error"), ("max_apparent_temperature", 0.9, 0, 40, "error"),
    ("min_apparent_temperature", 0.9, 0, 40, "error"), ("mean_apparent_temperature", 0.9, 0, 40, "error"),
    ("sea_level_pressure", 0.99, 1000, 1050, "warn"),
]


def check_unique_keys(tables: dict[str, DataFrame]) -> DataFrame:
    parts = [q.unique_violations(tables[t], c)
             .select(F.lit(t).alias("table_name"), F.lit(c).alias("column_name"),
                     F.col("value").cast("string").alias("value"), "occurrences")
             for t, c in UNIQUE_CHECKS]
    return reduce(DataFrame.unionByName, parts)


def _counts(table: DataFrame, counts: list[Column]) -> Column:
    """The counts over a whole table as one struct, in a scalar subquery."""
    return table.agg(F.struct(*counts)).scalar()


def _one_row(table: DataFrame, *columns: Column) -> DataFrame:
    return table.sparkSession.range(0, 1, 1, 1).select(*columns)


def _per_table_counts(tables: dict[str, DataFrame], checks, build) -> DataFrame:
    """One scan per table; ``build`` turns a check into (label columns, aggregate)."""
    parts = []
    for table in dict.fromkeys(t for t, *_ in checks if t in tables):
        mine = [c for c in checks if c[0] == table]
        aggs = [build(c)[1].alias(f"__v{i}") for i, c in enumerate(mine)]
        row = _one_row(tables[table], _counts(tables[table], aggs).alias("__counts"))
        labels = F.array(*[F.struct(*build(c)[0], F.col(f"__counts.__v{i}").cast("bigint").alias("__value"))
                           for i, c in enumerate(mine)])
        parts.append(row.select(F.inline(labels)))
    return reduce(DataFrame.unionByName, parts)


def check_not_null(tables: dict[str, DataFrame]) -> DataFrame:
    def build(c):
        t, col = c
        return [F.lit(t).alias("table_name"), F.lit(col).alias("column_name")], q.null_rows(tables[t], col)
    return _per_table_counts(tables, NOT_NULL_CHECKS, build).withColumnRenamed("__value", "null_rows")


def check_ranges(tables: dict[str, DataFrame]) -> DataFrame:
    def build(c):
        t, col, lo, hi = c
        labels = [F.lit(t).alias("table_name"), F.lit(col).alias("column_name"),
                  F.lit(float(lo)).cast("double").alias("min_value"),
                  F.lit(None if hi is None else float(hi)).cast("double").alias("max_value")]
        return labels, q.range_violations(col, lo, hi)
    return _per_table_counts(tables, RANGE_CHECKS, build).withColumnRenamed("__value", "violations")


def check_quantiles(fact: DataFrame, approximate: bool = False, accuracy: int = 10_000,
                    in_passes: bool = False) -> DataFrame:
    """The seven quantile checks; exact interpolated by default, approximate on request.

    With ``in_passes`` they are exact in bounded memory, for stored facts whose
    measures have too many different values for one task; the fact is read at once.
    """
    exact = exact_quantiles(fact, [check[:2] for check in QUANTILE_CHECKS]) if in_passes and not approximate else None
    aggs = []
    for i, (col, quant, _, _, _) in enumerate(QUANTILE_CHECKS):
        expr = q.approx_quantile(col, quant, accuracy) if approximate else q.exact_quantile(col, quant)
        aggs.append((expr if exact is None else F.lit(exact[i])).cast("double").alias(f"__q{i}"))
    row = fact.agg(*aggs) if exact is None else fact.sparkSession.range(1).select(*aggs)
    rows = F.array(*[F.struct(F.lit(col).alias("column_name"), F.lit(float(quant)).alias("quantile"),
                              F.col(f"__q{i}").alias("quantile_value"),
                              F.lit(float(lo)).alias("min_value"), F.lit(float(hi)).alias("max_value"),
                              F.lit(sev).alias("severity"),
                              q.within(F.col(f"__q{i}"), lo, hi).alias("passed"))
                     for i, (col, quant, lo, hi, sev) in enumerate(QUANTILE_CHECKS)])
    return row.select(F.inline(rows))


def check_moon_phase_values(fact: DataFrame) -> DataFrame:
    return q.accepted_values_violations(fact, "moon_phase", MOON_PHASES)


def check_city_relationship(fact: DataFrame, dim_cities: DataFrame) -> DataFrame:
    return q.relationship_orphans(fact, "city_name", dim_cities, "city")


def check_row_count_match(stg: DataFrame, fact: DataFrame) -> DataFrame:
    rows = [F.count(F.lit(1)).alias("rows")]
    counts = _one_row(fact, _counts(stg, rows)["rows"].alias("stg_rows"), _counts(fact, rows)["rows"].alias("fact_rows"))
    return counts.withColumn("passed", F.col("stg_rows") == F.col("fact_rows"))


def check_station_references(fact: DataFrame, dim_stations: DataFrame) -> DataFrame:
    return q.array_reference_orphans(fact, "stations", dim_stations, "station_id", out_col="station_id")


def _status(failures, severity):
    return (F.when(failures == 0, F.lit("pass"))
            .when(severity == "warn", F.lit("warn")).otherwise(F.lit("fail")))


def _report_rows(df: DataFrame, check_name: str, failures_col: str = "__value",
                 severity: str = "error") -> DataFrame:
    return df.select("table_name", F.lit(check_name).alias("check_name"), "column_name",
                     F.lit(severity).alias("severity"), F.col(failures_col).cast("bigint").alias("failures"))


def _count_rows(df: DataFrame, table: str, check_name: str, column: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("failures")).select(
        F.lit(table).alias("table_name"), F.lit(check_name).alias("check_name"),
        F.lit(column).alias("column_name"), F.lit("error").alias("severity"),
        F.col("failures").cast("bigint"))


def quality_report(tables: dict[str, DataFrame], only: tuple[str, ...] | None = None) -> DataFrame:
    """Evaluate the suite: one row per assertion with failures, severity and status.

    ``tables`` maps dim_cities, dim_stations, stg_weather and the fact to their
    DataFrames. ``only`` restricts the report to checks on the named tables.
    """
    keep = set(only) if only else {DIM_CITIES, DIM_STATIONS, FACT}
    parts = []
    uniques = [(t, c) for t, c in UNIQUE_CHECKS if t in keep]
    for t, c in uniques:
        parts.append(_count_rows(q.unique_violations(tables[t], c), t, "unique", c))
    nn = [c for c in NOT_NULL_CHECKS if c[0] in keep]
    if nn:
        parts.append(_report_rows(check_not_null({t: tables[t] for t in keep}).where(
            F.col("table_name").isin(list(keep))).withColumnRenamed("null_rows", "__value"), "not_null"))
    rc = [c for c in RANGE_CHECKS if c[0] in keep]
    if rc:
        parts.append(_report_rows(check_ranges({t: tables[t] for t in keep}).where(
            F.col("table_name").isin(list(keep))).withColumnRenamed("violations", "__value"), "accepted_range"))
    if FACT in keep:
        fact = tables[FACT]
        quant = check_quantiles(fact)
        parts.append(quant.select(F.lit(FACT).alias("table_name"), F.lit("quantile_between").alias("check_name"),
                                  "column_name", "severity",
                                  F.when(F.col("passed"), F.lit(0)).otherwise(F.lit(1)).cast("bigint")
                                  .alias("failures")))
        parts.append(_count_rows(check_moon_phase_values(fact), FACT, "accepted_values", "moon_phase"))
        parts.append(_count_rows(check_city_relationship(fact, tables[DIM_CITIES]), FACT, "relationships",
                                 "city_name"))
        rows = check_row_count_match(tables[STG], fact)
        parts.append(rows.select(F.lit(FACT).alias("table_name"), F.lit("row_count_equal").alias("check_name"),
                                 F.lit("*").alias("column_name"), F.lit("error").alias("severity"),
                                 F.when(F.col("passed"), F.lit(0)).otherwise(F.lit(1)).cast("bigint")
                                 .alias("failures")))
        parts.append(_count_rows(check_station_references(fact, tables[DIM_STATIONS]), FACT,
                                 "station_reference", "stations"))
    report = reduce(DataFrame.unionByName, parts)
    return report.withColumn("status", _status(F.col("failures"), F.col("severity")))


def report_failed(report_rows: list) -> bool:
    """True when any error-severity assertion failed."""
    return any(r["status"] == "fail" for r in report_rows)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, raw tables registered as views) for the checks on the
# full build; the star tables are restated by ``STAR_CTES_SQL``.

CHECK_UNIQUE_KEYS_SQL = "WITH " + STAR_CTES_SQL + """
SELECT 'dim_cities' AS table_name, 'city' AS column_name, city AS value, count(*) AS occurrences
FROM dim_cities WHERE city IS NOT NULL GROUP BY city HAVING count(*) > 1
UNION ALL
SELECT 'dim_stations', 'station_id', station_id, count(*) FROM dim_stations
WHERE station_id IS NOT NULL GROUP BY station_id HAVING count(*) > 1
UNION ALL
SELECT 'fact_weather_measurement', 'fact_weather_measurement_id', fact_weather_measurement_id, count(*)
FROM fact WHERE fact_weather_measurement_id IS NOT NULL GROUP BY 3 HAVING count(*) > 1"""

CHECK_NOT_NULL_SQL = "WITH " + STAR_CTES_SQL + """
SELECT 'dim_cities' AS table_name, 'city' AS column_name, count(*) FILTER (WHERE city IS NULL) AS null_rows
FROM dim_cities
UNION ALL SELECT 'dim_stations', 'station_id', count(*) FILTER (WHERE station_id IS NULL) FROM dim_stations
UNION ALL SELECT 'fact_weather_measurement', 'fact_weather_measurement_id',
                 count(*) FILTER (WHERE fact_weather_measurement_id IS NULL) FROM fact
UNION ALL SELECT 'fact_weather_measurement', 'measurement_date',
                 count(*) FILTER (WHERE measurement_date IS NULL) FROM fact
UNION ALL SELECT 'fact_weather_measurement', 'city_name', count(*) FILTER (WHERE city_name IS NULL) FROM fact"""


def _range_sql(table: str, column: str, lo, hi) -> str:
    source = {DIM_CITIES: "dim_cities", DIM_STATIONS: "dim_stations", FACT: "fact"}[table]
    outside = f"{column} < {lo}" + (f" OR {column} > {hi}" if hi is not None else "")
    hi_sql = "CAST(NULL AS DOUBLE)" if hi is None else f"CAST({hi} AS DOUBLE)"
    return (f"SELECT '{table}' AS table_name, '{column}' AS column_name, CAST({lo} AS DOUBLE) AS min_value, "
            f"{hi_sql} AS max_value, count(*) FILTER (WHERE {column} IS NOT NULL AND ({outside})) AS violations "
            f"FROM {source}")


CHECK_RANGES_SQL = "WITH " + STAR_CTES_SQL + "\nUNION ALL\n".join(_range_sql(*c) for c in RANGE_CHECKS)

CHECK_MOON_PHASE_VALUES_SQL = "WITH " + STAR_CTES_SQL + """
SELECT moon_phase, count(*) AS rows FROM fact
WHERE moon_phase IS NOT NULL AND moon_phase NOT IN ('New Moon', 'Waxing Crescent', 'First Quarter',
      'Waxing Gibbous', 'Full Moon', 'Waning Gibbous', 'Last Quarter', 'Waning Crescent')
GROUP BY moon_phase"""

CHECK_CITY_RELATIONSHIP_SQL = "WITH " + STAR_CTES_SQL + """
SELECT city_name, count(*) AS rows FROM fact
WHERE city_name IS NOT NULL AND city_name NOT IN (SELECT city FROM dim_cities WHERE city IS NOT NULL)
GROUP BY city_name"""


def _quantile_sql(column: str, q: float, lo, hi, severity: str) -> str:
    value = f"quantile_cont({column}, {q})"
    return (f"SELECT '{column}' AS column_name, CAST({q} AS DOUBLE) AS quantile, {value} AS quantile_value, "
            f"CAST({lo} AS DOUBLE) AS min_value, CAST({hi} AS DOUBLE) AS max_value, '{severity}' AS severity, "
            f"coalesce({value} BETWEEN {lo} AND {hi}, false) AS passed FROM fact")


CHECK_QUANTILES_SQL = "WITH " + STAR_CTES_SQL + "\nUNION ALL\n".join(_quantile_sql(*c) for c in QUANTILE_CHECKS)

CHECK_ROW_COUNT_MATCH_SQL = "WITH " + STAR_CTES_SQL + """
SELECT (SELECT count(*) FROM stg_weather) AS stg_rows, (SELECT count(*) FROM fact) AS fact_rows,
       (SELECT count(*) FROM stg_weather) = (SELECT count(*) FROM fact) AS passed"""

CHECK_STATION_REFERENCES_SQL = "WITH " + STAR_CTES_SQL + """,
elements AS (
    SELECT unnest(CASE WHEN stations IS NULL OR len(stations) = 0 THEN [NULL]
                       ELSE list_distinct(stations) END) AS station_id FROM fact)
SELECT station_id, count(*) AS rows FROM elements
WHERE station_id IS NULL OR station_id NOT IN (SELECT station_id FROM dim_stations WHERE station_id IS NOT NULL)
GROUP BY station_id"""
