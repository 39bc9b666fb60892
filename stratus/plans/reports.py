"""Reports over the raw history and the star schema.

They answer operational questions about the extraction history (how often a
day was re-extracted, how late data arrived, where history has gaps) and
analytical ones over the fact (condition and station frequencies, monthly
summaries, hottest days).

Scale notes: one address can hold a tenth of all rows, so every per-address
result first reduces to distinct (address, day) rows with partial (map-side)
aggregation; per-address windows then only see one row per calendar day, a
number bounded by the calendar and not by the data volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratus import schemas
from stratus.functions import (
    city_from_address,
    lag_days,
    measurement_id,
    moon_phase_label,
    seed_address,
    split_conditions,
    to_measurement_date,
    whole_hour_offset,
)
from stratus.operators.latest import row_digest, top_n_per_key
from stratus.plans.star import STAR_CTES_SQL

def _rows():
    return F.count(F.lit(1))

# The 23 DOUBLE day measures of a raw observation, from tempmax to moonphase.
RAW_MEASURES = [n for n, t in schemas.DAY_FIELDS[2:28] if t == "DOUBLE"]


def _content_sql(df: DataFrame, exclude: tuple[str, ...]) -> str:
    """Comma-separated, quoted names of a row's columns, for whole-row expressions."""
    return ", ".join(f"`{c}`" for c in df.columns if c not in exclude)


def city_day_versions(raw: DataFrame) -> DataFrame:
    """Per address and day: raw rows, distinct extractions, first/last, whether values disagree."""
    content = F.expr(f"struct({_content_sql(raw, ('extraction_date', 'queryCost'))})")
    # The distinct extraction times of one key are few (one per run at most), so
    # a set keeps this to a single shuffle where a distinct count would add one.
    return (raw.groupBy("address", "datetime")
            .agg(_rows().alias("raw_rows"),
                 F.size(F.collect_set("extraction_date")).cast("bigint").alias("versions"),
                 F.min("extraction_date").alias("first_extraction"),
                 F.max("extraction_date").alias("last_extraction"),
                 F.min(content).alias("__lo"), F.max(content).alias("__hi"))
            .withColumn("revised", ~F.col("__lo").eqNullSafe(F.col("__hi")))
            .drop("__lo", "__hi"))


def observation_revisions(raw: DataFrame) -> DataFrame:
    """Measures that changed between the two newest extractions of each address and day.

    Rows tied on one extraction time are ordered by a content fingerprint and the
    first is used whole. Both steps are top-k windows, which Spark limits before
    the shuffle: first one row per (address, day, extraction), then the two
    newest extractions per address and day. A key extracted very often (or
    loaded many times over) is thus cut down map-side. The pairing then reads
    the next row in the same partition, without another shuffle.
    """
    key = ["address", "datetime"]
    content = _content_sql(raw, ())
    tagged = raw.selectExpr(*key, "extraction_date", *RAW_MEASURES,
                            f"xxhash64({content}) AS __h0", f"hash({content}) AS __h1")
    per_extraction = top_n_per_key(tagged, key + ["extraction_date"],
                                   [F.col("__h0").desc(), F.col("__h1").desc()], 1, rank_name="__r1")
    newest_two = top_n_per_key(per_extraction.drop("__r1"), key, [F.col("extraction_date").desc()], 2,
                               rank_name="__rn")
    newest_first = Window.partitionBy(*key).orderBy(F.col("extraction_date").desc())
    paired = (newest_two.select(*key, "__rn",
                                F.lead("extraction_date").over(newest_first).alias("previous_extraction"),
                                F.col("extraction_date").alias("latest_extraction"),
                                *[F.col(m).alias(f"l_{m}") for m in RAW_MEASURES],
                                *[F.lead(m).over(newest_first).alias(f"p_{m}") for m in RAW_MEASURES])
              .where((F.col("__rn") == 1) & F.col("previous_extraction").isNotNull()))
    changes = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(f"p_{m}").alias("previous_value"),
                                 F.col(f"l_{m}").alias("latest_value")) for m in RAW_MEASURES])
    return (paired.select(*key, "previous_extraction", "latest_extraction", F.inline(changes))
            .where(~F.col("previous_value").eqNullSafe(F.col("latest_value")))
            .select("address", "datetime", "measure", "previous_value", "latest_value",
                    "previous_extraction", "latest_extraction"))


def first_arrivals(raw: DataFrame) -> DataFrame:
    """Per address and day: first extraction, its lag in days, number of extractions."""
    return (raw.groupBy("address", "datetime")
            .agg(F.min("extraction_date").alias("first_extraction"),
                 F.size(F.collect_set("extraction_date")).cast("bigint").alias("versions"))
            .withColumn("lag_days", lag_days("first_extraction", "datetime")))


def late_first_arrivals(raw: DataFrame, threshold_days: int = 30) -> DataFrame:
    """Address-days whose first extraction came more than ``threshold_days`` after the day."""
    return (first_arrivals(raw).where(F.col("lag_days") > threshold_days)
            .select("address", "datetime", "first_extraction", "lag_days", "versions"))


def extraction_lag_by_city(raw: DataFrame, threshold_days: int = 30) -> DataFrame:
    """Per address: days, min/median/max first-extraction lag and late days."""
    return (first_arrivals(raw).groupBy("address")
            .agg(_rows().alias("days"),
                 F.min("lag_days").alias("min_lag_days"),
                 F.percentile(F.col("lag_days"), F.lit(0.5)).alias("median_lag_days"),
                 F.max("lag_days").alias("max_lag_days"),
                 F.count_if(F.col("lag_days") > threshold_days).cast("bigint").alias("late_days")))


def approx_lag_quantiles(raw: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per address: days and approximate 0.5 / 0.95 quantiles of first-extraction lag."""
    q = F.percentile_approx(F.col("lag_days"), F.array(F.lit(0.5), F.lit(0.95)), F.lit(accuracy))
    return (first_arrivals(raw).groupBy("address")
            .agg(_rows().alias("days"), q.alias("__q"))
            .select("address", "days", F.col("__q")[0].cast("bigint").alias("p50_lag_days"),
                    F.col("__q")[1].cast("bigint").alias("p95_lag_days")))


def missing_city_days(raw: DataFrame) -> DataFrame:
    """Per address: first/last day, observed and missing days, longest gap and number of gaps."""
    days = raw.select("address", "datetime").distinct()
    w = Window.partitionBy("address").orderBy("datetime")
    gaps = days.withColumn("__gap", F.datediff(F.col("datetime"), F.lag("datetime").over(w)) - 1)
    return (gaps.groupBy("address")
            .agg(F.min("datetime").alias("first_day"), F.max("datetime").alias("last_day"),
                 _rows().alias("observed_days"),
                 F.coalesce(F.sum("__gap"), F.lit(0)).cast("bigint").alias("missing_days"),
                 F.coalesce(F.max(F.when(F.col("__gap") > 0, F.col("__gap"))), F.lit(0))
                 .cast("bigint").alias("longest_gap_days"),
                 F.count_if(F.col("__gap") > 0).cast("bigint").alias("gaps")))


def station_city_coverage(raw_stations: DataFrame) -> DataFrame:
    """Per requesting address: distinct stations, distance range, snapshot days, last extraction."""
    # Stations near one address and its snapshot days are bounded (tens and the
    # calendar), so sets replace distinct counts and keep one shuffle.
    return (raw_stations.groupBy("city")
            .agg(F.size(F.collect_set("id")).cast("bigint").alias("stations"),
                 F.min("distance").alias("min_distance"), F.max("distance").alias("max_distance"),
                 F.size(F.collect_set("datetime")).cast("bigint").alias("snapshot_days"),
                 F.max("extraction_date").alias("last_extraction")))


def approx_distinct_stations_per_city(raw_stations: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per requesting address: estimated distinct stations (HyperLogLog++) and exact rows."""
    return (raw_stations.groupBy("city")
            .agg(F.approx_count_distinct("id", rsd).cast("bigint").alias("stations_estimate"),
                 _rows().alias("rows")))


def approx_distinct_addresses_per_day(raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per day: estimated distinct addresses (HyperLogLog++) and exact rows."""
    return (raw.groupBy("datetime")
            .agg(F.approx_count_distinct("address", rsd).cast("bigint").alias("addresses_estimate"),
                 _rows().alias("raw_rows")))


def nearest_stations_per_city(raw_stations: DataFrame, n: int = 2) -> DataFrame:
    """Per requesting address, its ``n`` nearest stations by least reported distance."""
    per_station = (raw_stations.where(F.col("id").isNotNull() & F.col("distance").isNotNull())
                   .groupBy("city", "id").agg(F.min("distance").alias("distance")))
    ranked = top_n_per_key(per_station, ["city"], [F.col("distance").asc(), F.col("id").asc()], n)
    return ranked.select("city", F.col("rank").cast("int"), "id", "distance")


def station_reference_counts(fact: DataFrame) -> DataFrame:
    """Per station in the fact's lists: references, fact rows, cities and date range."""
    per_row = fact.select("city_name", "measurement_date", "stations",
                          F.explode(F.array_distinct("stations")).alias("station_id"))
    per_row = per_row.withColumn(
        "__mult", F.size(F.filter(F.col("stations"), lambda x: x == F.col("station_id"))))
    return (per_row.groupBy("station_id")
            .agg(F.sum("__mult").cast("bigint").alias("references"),
                 _rows().alias("fact_rows"),
                 F.count_distinct("city_name").alias("cities"),
                 F.min("measurement_date").alias("first_date"),
                 F.max("measurement_date").alias("last_date")))


def condition_frequencies(fact: DataFrame) -> DataFrame:
    """Per condition label in the fact: occurrences, fact rows and cities."""
    per_row = fact.select("city_name", "conditions",
                          F.explode(F.array_distinct("conditions")).alias("condition"))
    per_row = per_row.withColumn(
        "__mult", F.size(F.filter(F.col("conditions"), lambda x: x == F.col("condition"))))
    return (per_row.groupBy("condition")
            .agg(F.sum("__mult").cast("bigint").alias("occurrences"),
                 _rows().alias("fact_rows"),
                 F.count_distinct("city_name").alias("cities")))


def precipitation_type_counts(fact: DataFrame) -> DataFrame:
    """Per year and precipitation type (NULL for days with none): fact rows and total precipitation."""
    per_row = fact.select(F.year("measurement_date").alias("year"), "precipitation",
                          F.explode_outer(F.array_distinct("precipitation_types")).alias("precipitation_type"))
    return (per_row.groupBy("year", "precipitation_type")
            .agg(_rows().alias("fact_rows"), F.sum("precipitation").alias("total_precipitation")))


def daily_city_counts(raw: DataFrame, fact: DataFrame) -> DataFrame:
    """Per raw day: raw rows and addresses, fact rows and city names of that day."""
    raw_side = raw.groupBy("datetime").agg(_rows().alias("raw_rows"),
                                           F.count_distinct("address").alias("addresses"))
    fact_side = (fact.groupBy(F.to_date("measurement_date").alias("datetime"))
                 .agg(_rows().alias("fact_rows"), F.count_distinct("city_name").alias("city_names")))
    return (raw_side.join(fact_side, on="datetime", how="left")
            .select("datetime", "raw_rows", "addresses",
                    F.coalesce("fact_rows", F.lit(0)).cast("bigint").alias("fact_rows"),
                    F.coalesce("city_names", F.lit(0)).cast("bigint").alias("city_names")))


def monthly_city_summary(stg: DataFrame) -> DataFrame:
    """Per address and calendar month: temperatures, precipitation, rainy and snowy days."""
    return (stg.groupBy("full_city_name", F.trunc(F.to_date("measurement_date"), "month").alias("month"))
            .agg(_rows().alias("days"),
                 F.avg("mean_temperature").alias("avg_mean_temperature"),
                 F.min("min_temperature").alias("min_temperature"),
                 F.max("max_temperature").alias("max_temperature"),
                 F.sum("precipitation").alias("total_precipitation"),
                 F.count_if(F.col("precipitation") > 0).cast("bigint").alias("rainy_days"),
                 F.count_if(F.col("snow") > 0).cast("bigint").alias("snow_days")))


def hottest_days(stg: DataFrame, n: int = 3) -> DataFrame:
    """Per address, its ``n`` hottest days by maximum temperature (ties: earlier day first)."""
    hot = stg.where(F.col("max_temperature").isNotNull()).select("full_city_name", "measurement_date",
                                                                 "max_temperature")
    ranked = top_n_per_key(hot, ["full_city_name"],
                           [F.col("max_temperature").desc(), F.col("measurement_date").asc()], n)
    return ranked.select("full_city_name", F.col("rank").cast("int"), "measurement_date", "max_temperature")


def latest_weather_per_city(stg: DataFrame) -> DataFrame:
    """Per address, its most recent staged day with the validated station list."""
    cols = ["full_city_name", "city_name", "measurement_date", "max_temperature", "min_temperature",
            "precipitation", "conditions", "stations"]
    ranked = top_n_per_key(stg.select(*cols), ["full_city_name"], [F.col("measurement_date").desc()], 1,
                           rank_name="__rank")
    return ranked.select(*cols)


def moon_phase_labels(raw: DataFrame) -> DataFrame:
    """Per distinct lunar fraction (NULL included): its label and row count."""
    return (raw.groupBy("moonphase").agg(_rows().alias("rows"))
            .select("moonphase", moon_phase_label("moonphase").alias("moon_phase"), "rows"))


def measurement_ids(raw: DataFrame) -> DataFrame:
    """Per distinct day and city name: the fact id."""
    pairs = raw.select("datetime", city_from_address("address").alias("city_name")).distinct()
    return pairs.select(to_measurement_date("datetime").alias("measurement_date"), "city_name",
                        measurement_id(to_measurement_date("datetime"), F.col("city_name"))
                        .alias("fact_weather_measurement_id"))


def split_conditions_report(raw: DataFrame) -> DataFrame:
    """Per distinct condition text (NULL included): its label list and row count."""
    return (raw.groupBy("conditions").agg(_rows().alias("rows"))
            .select("conditions", split_conditions("conditions").alias("condition_list"), "rows"))


def city_and_offset_from_address(raw: DataFrame) -> DataFrame:
    """Per distinct address and reported offset: city name and whole-hour offset."""
    return (raw.groupBy("address", "tzoffset").agg(_rows().alias("rows"))
            .select("address", "tzoffset", city_from_address("address").alias("city_name"),
                    whole_hour_offset("tzoffset").alias("timezone_offset"), "rows"))


def colliding_city_names(raw: DataFrame) -> DataFrame:
    """City names carried by several addresses, with the days on which they collide."""
    pairs = raw.select(city_from_address("address").alias("city_name"), "address", "datetime").distinct()
    names = (pairs.select("city_name", "address").distinct().groupBy("city_name")
             .agg(F.sort_array(F.collect_list("address")).alias("addresses"))
             .where(F.size("addresses") >= 2))
    days = (pairs.groupBy("city_name", "datetime").agg(_rows().alias("__n")).where(F.col("__n") >= 2)
            .groupBy("city_name").agg(_rows().alias("colliding_days")))
    return (names.join(days, on="city_name", how="left")
            .select("city_name", "addresses",
                    F.coalesce("colliding_days", F.lit(0)).cast("bigint").alias("colliding_days")))


def city_attribute_changes(latest: DataFrame) -> DataFrame:
    """Addresses whose coordinates or whole-hour offset changed over time."""
    return (latest.groupBy("address")
            .agg(F.sort_array(F.collect_set(whole_hour_offset("tzoffset"))).alias("offsets"),
                 F.count_distinct(F.struct("latitude", "longitude")).alias("coordinate_pairs"),
                 F.min("datetime").alias("first_day"), F.max("datetime").alias("last_day"))
            .where((F.size("offsets") > 1) | (F.col("coordinate_pairs") > 1)))


def station_attribute_changes(dim: DataFrame) -> DataFrame:
    """Stations with more than one dimension row: versions, names, whether they moved."""
    return (dim.where(F.col("station_id").isNotNull()).groupBy("station_id")
            .agg(_rows().alias("versions"),
                 F.sort_array(F.collect_set("station_name")).alias("names"),
                 (F.count_distinct(F.struct("latitude", "longitude")) > 1).alias("moved"))
            .where(F.col("versions") > 1))


def shared_stations(raw_stations: DataFrame) -> DataFrame:
    """Stations reported for several requesting cities, with distances and tied snapshots."""
    # Reduced to moments and then to pairs, so that a station in very many snapshots fills no task.
    moments = (raw_stations.where(F.col("id").isNotNull()).groupBy("id", "city", "datetime", "extraction_date")
               .agg(F.min("distance").alias("min_distance"), F.max("distance").alias("max_distance"),
                    _rows().alias("snapshots")))
    tied = ((_rows().over(Window.partitionBy("id", "datetime", "extraction_date")) >= 2)
            & F.col("city").isNotNull() & F.col("datetime").isNotNull() & F.col("extraction_date").isNotNull())
    pairs = (moments.withColumn("__tied", tied).groupBy("id", "city")
             .agg(F.min("min_distance").alias("min_distance"), F.max("max_distance").alias("max_distance"),
                  F.sum("snapshots").alias("snapshots"), F.count_if("__tied").alias("tied_snapshots")))
    return (pairs.withColumn("__cities", _rows().over(Window.partitionBy("id")))
            .where(F.col("__cities") >= 2).drop("__cities"))


def duplicate_rows(df: DataFrame, table_name: str) -> DataFrame:
    """Rows, distinct rows, repeated rows and repeated groups of a table (all columns compared)."""
    # The digest covers every column, NULLs equal; whole rows as keys would fill a task's memory.
    groups = df.select(row_digest(df, like_groups=True).alias("__row")).groupBy("__row").agg(_rows().alias("__n"))
    return groups.agg(
        F.lit(table_name).alias("table_name"),
        F.coalesce(F.sum("__n"), F.lit(0)).cast("bigint").alias("rows"),
        _rows().alias("distinct_rows"),
        F.coalesce(F.sum(F.col("__n") - 1), F.lit(0)).cast("bigint").alias("duplicate_rows"),
        F.count_if(F.col("__n") > 1).cast("bigint").alias("duplicated_groups"))


def seed_coverage(locations: DataFrame, raw: DataFrame) -> DataFrame:
    """Seed addresses never observed, observed addresses never seeded, seed rows that cannot be requested."""
    seeded = locations.withColumn("address", seed_address("city", "state", "country"))
    seed_counts = (seeded.where(F.col("address").isNotNull()).groupBy("address")
                   .agg(_rows().alias("seed_rows"), F.first("city").alias("city"),
                        F.first("state").alias("state"), F.first("country").alias("country")))
    observed = raw.groupBy("address").agg(_rows().alias("observed_rows"))
    both = seed_counts.join(observed, on="address", how="full_outer")
    lists = (both.where(F.col("seed_rows").isNull() | F.col("observed_rows").isNull())
             .select("address", "city", "state", "country",
                     F.when(F.col("observed_rows").isNull(), F.lit("unobserved"))
                     .otherwise(F.lit("unseeded")).alias("status"),
                     F.coalesce("seed_rows", F.lit(0)).cast("bigint").alias("seed_rows"),
                     F.coalesce("observed_rows", F.lit(0)).cast("bigint").alias("observed_rows")))
    incomplete = (seeded.where(F.col("address").isNull()).groupBy("city", "state", "country")
                  .agg(_rows().alias("seed_rows"))
                  .select(F.lit(None).cast("string").alias("address"), "city", "state", "country",
                          F.lit("incomplete").alias("status"), "seed_rows",
                          F.lit(0).cast("bigint").alias("observed_rows")))
    return lists.unionByName(incomplete)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, raw tables registered as views) for the reports whose
# result SQL states exactly. Reports over the star schema reuse the staging
# rules restated in ``stratus.plans.star.STAR_CTES_SQL``.



_LAG_DAYS_SQL = "CAST(floor((min(extraction_date) - epoch_ms(CAST(datetime AS TIMESTAMP))) / 86400000.0) AS BIGINT)"

FIRST_ARRIVALS_CTE_SQL = f"""
first_arrivals AS (
    SELECT address, datetime, min(extraction_date) AS first_extraction, {_LAG_DAYS_SQL} AS lag_days,
           count(DISTINCT extraction_date) AS versions
    FROM raw_weather GROUP BY address, datetime
)"""

LATE_FIRST_ARRIVALS_SQL = "WITH " + FIRST_ARRIVALS_CTE_SQL + """
SELECT address, datetime, first_extraction, lag_days, versions FROM first_arrivals WHERE lag_days > 30"""

EXTRACTION_LAG_BY_CITY_SQL = "WITH " + FIRST_ARRIVALS_CTE_SQL + """
SELECT address, count(*) AS days, min(lag_days) AS min_lag_days,
       quantile_cont(lag_days, 0.5) AS median_lag_days, max(lag_days) AS max_lag_days,
       count(*) FILTER (WHERE lag_days > 30) AS late_days
FROM first_arrivals GROUP BY address"""

MISSING_CITY_DAYS_SQL = """
WITH days AS (SELECT DISTINCT address, datetime FROM raw_weather),
gaps AS (SELECT address, datetime,
                datediff('day', lag(datetime) OVER (PARTITION BY address ORDER BY datetime), datetime) - 1 AS gap
         FROM days)
SELECT address, min(datetime) AS first_day, max(datetime) AS last_day, count(*) AS observed_days,
       CAST(coalesce(sum(gap), 0) AS BIGINT) AS missing_days,
       CAST(coalesce(max(gap) FILTER (WHERE gap > 0), 0) AS BIGINT) AS longest_gap_days,
       count(*) FILTER (WHERE gap > 0) AS gaps
FROM gaps GROUP BY address"""

STATION_CITY_COVERAGE_SQL = """
SELECT city, count(DISTINCT id) AS stations, min(distance) AS min_distance, max(distance) AS max_distance,
       count(DISTINCT datetime) AS snapshot_days, max(extraction_date) AS last_extraction
FROM raw_stations GROUP BY city"""

NEAREST_STATIONS_PER_CITY_SQL = """
WITH per_station AS (
    SELECT city, id, min(distance) AS distance FROM raw_stations
    WHERE id IS NOT NULL AND distance IS NOT NULL GROUP BY city, id),
ranked AS (
    SELECT city, CAST(row_number() OVER (PARTITION BY city ORDER BY distance, id) AS INTEGER) AS rank, id, distance
    FROM per_station)
SELECT city, rank, id, distance FROM ranked WHERE rank <= 2"""

MOON_PHASE_LABELS_SQL = """
WITH labels AS (
    SELECT moonphase, count(*) AS rows FROM raw_weather GROUP BY moonphase)
SELECT moonphase,
       CASE WHEN moonphase = 0 THEN 'New Moon'
            WHEN moonphase > 0 AND moonphase < 0.25 THEN 'Waxing Crescent'
            WHEN moonphase = 0.25 THEN 'First Quarter'
            WHEN moonphase > 0.25 AND moonphase < 0.5 THEN 'Waxing Gibbous'
            WHEN moonphase = 0.5 THEN 'Full Moon'
            WHEN moonphase > 0.5 AND moonphase < 0.75 THEN 'Waning Gibbous'
            WHEN moonphase = 0.75 THEN 'Last Quarter'
            WHEN moonphase > 0.75 AND moonphase <= 1 THEN 'Waning Crescent' END AS moon_phase,
       rows
FROM labels"""

MEASUREMENT_IDS_SQL = """
SELECT DISTINCT CAST(datetime AS TIMESTAMP) AS measurement_date, split_part(address, ',', 1) AS city_name,
       md5(strftime(CAST(datetime AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') || '-' || split_part(address, ',', 1))
           AS fact_weather_measurement_id
FROM raw_weather"""

SPLIT_CONDITIONS_SQL = """
SELECT conditions, string_split(conditions, ', ') AS condition_list, count(*) AS rows
FROM raw_weather GROUP BY conditions"""

CITY_AND_OFFSET_FROM_ADDRESS_SQL = """
SELECT address, tzoffset, split_part(address, ',', 1) AS city_name,
       CAST(round(tzoffset) AS BIGINT) AS timezone_offset, count(*) AS rows
FROM raw_weather GROUP BY address, tzoffset"""

COLLIDING_CITY_NAMES_SQL = """
WITH pairs AS (SELECT DISTINCT split_part(address, ',', 1) AS city_name, address, datetime FROM raw_weather),
names AS (SELECT city_name, list(DISTINCT address ORDER BY address) AS addresses FROM pairs
          GROUP BY city_name HAVING count(DISTINCT address) >= 2),
days AS (SELECT city_name, count(*) AS colliding_days FROM (
            SELECT city_name, datetime FROM pairs GROUP BY ALL HAVING count(*) >= 2) GROUP BY city_name)
SELECT n.city_name, n.addresses, coalesce(d.colliding_days, 0) AS colliding_days
FROM names n LEFT JOIN days d USING (city_name)"""

STATION_ATTRIBUTE_CHANGES_SQL = "WITH " + STAR_CTES_SQL + """
SELECT station_id, count(*) AS versions, list(DISTINCT station_name ORDER BY station_name)
           FILTER (WHERE station_name IS NOT NULL) AS names,
       count(DISTINCT (latitude, longitude)) > 1 AS moved
FROM dim_stations WHERE station_id IS NOT NULL GROUP BY station_id HAVING count(*) > 1"""

CITY_ATTRIBUTE_CHANGES_SQL = "WITH " + STAR_CTES_SQL + """
SELECT address,
       coalesce(list(DISTINCT CAST(round(tzoffset) AS BIGINT) ORDER BY CAST(round(tzoffset) AS BIGINT))
           FILTER (WHERE tzoffset IS NOT NULL), CAST([] AS BIGINT[])) AS offsets,
       count(DISTINCT struct_pack(lat := latitude, lon := longitude)) AS coordinate_pairs,
       min(datetime) AS first_day, max(datetime) AS last_day
FROM latest GROUP BY address
HAVING count(DISTINCT round(tzoffset)) > 1 OR count(DISTINCT struct_pack(lat := latitude, lon := longitude)) > 1"""

MONTHLY_CITY_SUMMARY_SQL = "WITH " + STAR_CTES_SQL + """
SELECT full_city_name, CAST(date_trunc('month', measurement_date) AS DATE) AS month, count(*) AS days,
       avg(mean_temperature) AS avg_mean_temperature, min(min_temperature) AS min_temperature,
       max(max_temperature) AS max_temperature, sum(precipitation) AS total_precipitation,
       count(*) FILTER (WHERE precipitation > 0) AS rainy_days, count(*) FILTER (WHERE snow > 0) AS snow_days
FROM stg_weather GROUP BY ALL"""

HOTTEST_DAYS_TOP_K_SQL = "WITH " + STAR_CTES_SQL + """
SELECT full_city_name, rank, measurement_date, max_temperature FROM (
    SELECT full_city_name, measurement_date, max_temperature,
           CAST(row_number() OVER (PARTITION BY full_city_name ORDER BY max_temperature DESC, measurement_date)
                AS INTEGER) AS rank
    FROM stg_weather WHERE max_temperature IS NOT NULL) WHERE rank <= 3"""

LATEST_WEATHER_PER_CITY_SQL = "WITH " + STAR_CTES_SQL + """
SELECT full_city_name, city_name, measurement_date, max_temperature, min_temperature, precipitation,
       conditions, stations
FROM stg_weather QUALIFY row_number() OVER (PARTITION BY full_city_name ORDER BY measurement_date DESC) = 1"""

CONDITION_FREQUENCIES_SQL = "WITH " + STAR_CTES_SQL + """,
elements AS (SELECT full_city_name, city_name, measurement_date, unnest(conditions) AS condition
             FROM stg_weather)
SELECT condition, count(*) AS occurrences,
       count(DISTINCT (full_city_name, measurement_date)) AS fact_rows,
       count(DISTINCT city_name) AS cities
FROM elements GROUP BY condition"""

STATION_REFERENCE_COUNTS_SQL = "WITH " + STAR_CTES_SQL + """,
elements AS (SELECT s.full_city_name, s.city_name, s.measurement_date, unnest(s.stations) AS station_id
             FROM stg_weather s)
SELECT station_id, count(*) AS references,
       count(DISTINCT (full_city_name, measurement_date)) AS fact_rows,
       count(DISTINCT city_name) AS cities, min(measurement_date) AS first_date, max(measurement_date) AS last_date
FROM elements GROUP BY station_id"""

PRECIPITATION_TYPE_COUNTS_SQL = "WITH " + STAR_CTES_SQL + """,
per_row AS (
    SELECT CAST(year(measurement_date) AS INTEGER) AS year, precipitation,
           unnest(CASE WHEN len(precipitation_types) = 0 THEN [NULL]
                       ELSE list_distinct(precipitation_types) END) AS precipitation_type
    FROM fact)
SELECT year, precipitation_type, count(*) AS fact_rows, sum(precipitation) AS total_precipitation
FROM per_row GROUP BY ALL"""

DAILY_CITY_COUNTS_SQL = "WITH " + STAR_CTES_SQL + """,
raw_side AS (SELECT datetime, count(*) AS raw_rows, count(DISTINCT address) AS addresses
             FROM raw_weather GROUP BY datetime),
fact_side AS (SELECT CAST(measurement_date AS DATE) AS datetime, count(*) AS fact_rows,
                     count(DISTINCT city_name) AS city_names FROM fact GROUP BY ALL)
SELECT r.datetime, r.raw_rows, r.addresses, coalesce(f.fact_rows, 0) AS fact_rows,
       coalesce(f.city_names, 0) AS city_names
FROM raw_side r LEFT JOIN fact_side f USING (datetime)"""

DUPLICATE_RAW_ROWS_SQL = """
WITH w AS (SELECT *, count(*) AS n FROM raw_weather GROUP BY ALL),
     s AS (SELECT *, count(*) AS n FROM raw_stations GROUP BY ALL)
SELECT 'raw_weather' AS table_name, sum(n) AS rows, count(*) AS distinct_rows, sum(n - 1) AS duplicate_rows,
       count(*) FILTER (WHERE n > 1) AS duplicated_groups FROM w
UNION ALL
SELECT 'raw_stations', sum(n), count(*), sum(n - 1), count(*) FILTER (WHERE n > 1) FROM s"""

SEED_COVERAGE_SQL = """
WITH seeded AS (
    SELECT city, state, country,
           CASE WHEN city IS NOT NULL AND state IS NOT NULL AND country IS NOT NULL
                THEN city || ',' || state || ',' || country END AS address
    FROM locations),
seed_counts AS (SELECT address, count(*) AS seed_rows, any_value(city) AS city, any_value(state) AS state,
                       any_value(country) AS country FROM seeded WHERE address IS NOT NULL GROUP BY address),
observed AS (SELECT address, count(*) AS observed_rows FROM raw_weather GROUP BY address)
SELECT s.address, s.city, s.state, s.country, 'unobserved' AS status, s.seed_rows, 0 AS observed_rows
FROM seed_counts s WHERE s.address NOT IN (SELECT address FROM observed)
UNION ALL
SELECT o.address, NULL, NULL, NULL, 'unseeded', 0, o.observed_rows
FROM observed o WHERE o.address NOT IN (SELECT address FROM seed_counts)
UNION ALL
SELECT NULL, city, state, country, 'incomplete', count(*), 0 FROM seeded WHERE address IS NULL GROUP BY ALL"""


def station_history_gaps(raw_stations: DataFrame) -> DataFrame:
    """Per station: first and last snapshot day, days reported, days missing and the longest silence.

    Reduced first to distinct (station, day) rows, so the per-station window
    sees at most one row per calendar day.
    """
    days = raw_stations.where(F.col("id").isNotNull()).select("id", "datetime").distinct()
    w = Window.partitionBy("id").orderBy("datetime")
    gaps = days.withColumn("__gap", F.datediff(F.col("datetime"), F.lag("datetime").over(w)) - 1)
    return (gaps.groupBy(F.col("id").alias("station_id"))
            .agg(F.min("datetime").alias("first_day"), F.max("datetime").alias("last_day"),
                 _rows().alias("snapshot_days"),
                 F.coalesce(F.sum("__gap"), F.lit(0)).cast("bigint").alias("missing_days"),
                 F.coalesce(F.max(F.when(F.col("__gap") > 0, F.col("__gap"))), F.lit(0))
                 .cast("bigint").alias("longest_gap_days")))


def city_day_conflicts(latest: DataFrame) -> DataFrame:
    """Days on which several addresses share a city name: the rows that make a staging merge fail.

    The staging merge key is (day, city name); two addresses of one name on one
    day give two delta rows for one key, which a run refuses when the target
    already holds the key.
    """
    keyed = latest.select(city_from_address("address").alias("city_name"), "address", "datetime")
    return (keyed.groupBy("datetime", "city_name")
            .agg(F.sort_array(F.collect_set("address")).alias("addresses"), _rows().alias("rows"))
            .where(F.size("addresses") >= 2)
            .select(F.col("datetime").cast("timestamp_ntz").alias("measurement_date"), "city_name", "addresses",
                    "rows"))


STATION_HISTORY_GAPS_SQL = """
WITH days AS (SELECT DISTINCT id, datetime FROM raw_stations WHERE id IS NOT NULL),
gaps AS (SELECT id, datetime,
                datediff('day', lag(datetime) OVER (PARTITION BY id ORDER BY datetime), datetime) - 1 AS gap
         FROM days)
SELECT id AS station_id, min(datetime) AS first_day, max(datetime) AS last_day, count(*) AS snapshot_days,
       CAST(coalesce(sum(gap), 0) AS BIGINT) AS missing_days,
       CAST(coalesce(max(gap) FILTER (WHERE gap > 0), 0) AS BIGINT) AS longest_gap_days
FROM gaps GROUP BY id"""

CITY_DAY_CONFLICTS_SQL = "WITH " + STAR_CTES_SQL + """
SELECT CAST(datetime AS TIMESTAMP) AS measurement_date, split_part(address, ',', 1) AS city_name,
       list(DISTINCT address ORDER BY address) AS addresses, count(*) AS rows
FROM latest GROUP BY datetime, split_part(address, ',', 1) HAVING count(DISTINCT address) >= 2"""


def _struct_sql(exclude: tuple[str, ...]) -> str:
    fields = [n for n, _ in schemas.RAW_WEATHER_FIELDS if n not in exclude]
    return "struct_pack(" + ", ".join(f'"{n}" := "{n}"' for n in fields) + ")"


CITY_DAY_VERSIONS_SQL = f"""
SELECT address, datetime, count(*) AS raw_rows, count(DISTINCT extraction_date) AS versions,
       min(extraction_date) AS first_extraction, max(extraction_date) AS last_extraction,
       count(DISTINCT {_struct_sql(("extraction_date", "queryCost"))}) > 1 AS revised
FROM raw_weather GROUP BY address, datetime"""


OBSERVATION_REVISIONS_SQL = """
WITH per_extraction AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY address, datetime, extraction_date) AS rn FROM raw_weather)
    WHERE rn = 1),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY address, datetime ORDER BY extraction_date DESC) AS rn
    FROM per_extraction),
latest AS (SELECT * FROM ranked WHERE rn = 1),
previous AS (SELECT * FROM ranked WHERE rn = 2),
measures AS (SELECT unnest(""" + "[" + ", ".join(f"'{m}'" for m in RAW_MEASURES) + "]" + """) AS measure)
SELECT l.address, l.datetime, m.measure,
       CASE m.measure """ + " ".join(f"WHEN '{m}' THEN p.{m}" for m in RAW_MEASURES) + """ END AS previous_value,
       CASE m.measure """ + " ".join(f"WHEN '{m}' THEN l.{m}" for m in RAW_MEASURES) + """ END AS latest_value,
       p.extraction_date AS previous_extraction, l.extraction_date AS latest_extraction
FROM latest l JOIN previous p USING (address, datetime), measures m
WHERE (CASE m.measure """ + " ".join(f"WHEN '{m}' THEN p.{m}" for m in RAW_MEASURES) + """ END)
      IS DISTINCT FROM
      (CASE m.measure """ + " ".join(f"WHEN '{m}' THEN l.{m}" for m in RAW_MEASURES) + """ END)"""
