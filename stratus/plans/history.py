"""Periods in the stored history: station versions, holes to backfill, heat waves.

All three reduce the raw rows to one row per key and time with a partial aggregation, and
then look at neighbouring rows of a key. The rows of one key are therefore bounded by the number
of days or extractions, however often each was loaded.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratus.functions import request_path, seed_address
from stratus.plans import star


def dim_stations_history(raw_stations: DataFrame) -> DataFrame:
    """Every version of a station's name and coordinates with its period of validity.

    ``valid_from`` is the extraction that first shows the version and ``valid_to`` the one that ends it,
    NULL for the current version. If one extraction disagrees with itself, its least combination
    of name, latitude and longitude counts, NULL first. A station that returns to earlier
    attributes gets a new version.
    """
    attributes = F.struct("name", "latitude", "longitude")
    snapshots = (raw_stations.where(F.col("id").isNotNull()).groupBy("id", "extraction_date")
                 .agg(F.min(attributes).alias("now")))
    by_time = Window.partitionBy("id").orderBy("extraction_date")
    before = F.lag("now").over(by_time)
    # Stored attributes are never a NULL struct, so NULL only means that there is no earlier snapshot.
    starts = snapshots.withColumn("starts", ~F.col("now").eqNullSafe(before)).where("starts")
    return starts.select(F.col("id").alias("station_id"), F.col("now.name").alias("station_name"), "now.latitude",
                         "now.longitude", F.col("extraction_date").alias("valid_from"),
                         F.lead("extraction_date").over(by_time).alias("valid_to"))


def plan_backfill_requests(locations: DataFrame, raw_weather: DataFrame) -> DataFrame:
    """One request per listed address and longest run of days without any observation.

    The days from the first to the last of ``raw_weather`` count, for every address. Holes are
    read off between neighbouring observed days, so missing days are never listed one by one.
    Without observations there is nothing to plan.
    """
    first, last = raw_weather.agg(F.min("datetime"), F.max("datetime")).first()
    addresses = locations.select(seed_address("city", "state", "country").alias("address")).where("address IS NOT NULL").distinct()
    # The days just outside the span close the holes at its ends.
    ends = [None, None] if first is None else [first - dt.timedelta(days=1), last + dt.timedelta(days=1)]
    outside = addresses.select("address", F.explode(F.array(*[F.lit(day).cast("date") for day in ends])).alias("datetime"))
    observed = raw_weather.select("address", "datetime").distinct().join(addresses, "address", "left_semi")
    following = F.lead("datetime").over(Window.partitionBy("address").orderBy("datetime"))
    holes = (observed.unionByName(outside).select("address", F.date_add("datetime", 1).alias("start_date"),
                                                  F.date_sub(following, 1).alias("end_date"))
             .where("start_date <= end_date"))
    return holes.select("address", "start_date", "end_date",
                        (F.datediff("end_date", "start_date") + 1).cast("bigint").alias("days"),
                        request_path("address", "start_date", "end_date").alias("request_path"))


def discrete_quantile(values: DataFrame, keys: list[str], column: str, percent: int) -> DataFrame:
    """Per key, the least value that at least ``percent`` % of all its values don't exceed (column ``threshold``).

    Ranks are whole numbers over counts per distinct value, so no rounding moves the threshold.
    """
    counts = values.groupBy(*keys, column).agg(F.count(F.lit(1)).alias("n"))
    each = Window.partitionBy(*keys)
    up_to = F.sum("n").over(each.orderBy(column).rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ranked = counts.select(*keys, column, up_to.alias("up_to"), F.sum("n").over(each).alias("total"))
    return ranked.where(F.col("up_to") * 100 >= F.col("total") * percent).groupBy(*keys).agg(F.min(column).alias("threshold"))


def heat_waves(raw_weather: DataFrame, percent: int = 90, min_days: int = 3) -> DataFrame:
    """Runs of at least ``min_days`` consecutive days that are hotter than ``percent`` % of the address's days.

    The newest extraction of every day counts. A day that is absent or has no maximum temperature (NULL
    or NaN) ends a heat wave.
    """
    measured = (star.latest_observations(raw_weather.select("address", "datetime", "extraction_date", "tempmax"))
                .where(F.col("tempmax").isNotNull() & ~F.isnan("tempmax")).select("address", "datetime", "tempmax"))
    hot = (measured.join(discrete_quantile(measured, ["address"], "tempmax", percent), "address")
           .where(F.col("tempmax") > F.col("threshold")))
    # Within a run of consecutive days, the date and the row number grow together.
    number = F.row_number().over(Window.partitionBy("address").orderBy("datetime"))
    waves = hot.withColumn("run", F.date_sub("datetime", number)).groupBy("address", "threshold", "run").agg(
        F.min("datetime").alias("start_date"), F.max("datetime").alias("end_date"), F.count(F.lit(1)).alias("days"),
        F.max("tempmax").alias("peak_temperature"), F.avg(F.col("tempmax") - F.col("threshold")).alias("mean_excess"))
    return waves.where(F.col("days") >= min_days).select(
        "address", "start_date", "end_date", "days", "threshold", "peak_temperature", "mean_excess")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, raw tables registered as views).

DIM_STATIONS_HISTORY_SQL = """
WITH snapshots AS (
    SELECT id, extraction_date, name, latitude, longitude FROM raw_stations WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, extraction_date ORDER BY name NULLS FIRST, latitude NULLS FIRST,
                               longitude NULLS FIRST) = 1),
marked AS (
    SELECT *, row_number() OVER w AS n, lag(name) OVER w AS n0, lag(latitude) OVER w AS lat0, lag(longitude) OVER w AS lon0
    FROM snapshots WINDOW w AS (PARTITION BY id ORDER BY extraction_date))
SELECT id AS station_id, name AS station_name, latitude, longitude, extraction_date AS valid_from,
       lead(extraction_date) OVER (PARTITION BY id ORDER BY extraction_date) AS valid_to
FROM marked WHERE n = 1 OR name IS DISTINCT FROM n0 OR latitude IS DISTINCT FROM lat0 OR longitude IS DISTINCT FROM lon0"""

PLAN_BACKFILL_REQUESTS_SQL = """
WITH days AS (
    SELECT CAST(unnest(generate_series(min(datetime), max(datetime), INTERVAL 1 DAY)) AS DATE) AS day FROM raw_weather),
seeds AS (
    SELECT DISTINCT city || ',' || state || ',' || country AS address FROM locations
    WHERE city IS NOT NULL AND state IS NOT NULL AND country IS NOT NULL),
missing AS (
    SELECT s.address, d.day, d.day - CAST(row_number() OVER (PARTITION BY s.address ORDER BY d.day) AS INTEGER) AS run
    FROM seeds s CROSS JOIN days d
    WHERE NOT EXISTS (SELECT 1 FROM raw_weather r WHERE r.address = s.address AND r.datetime = d.day))
SELECT address, min(day) AS start_date, max(day) AS end_date, count(*) AS days,
       'timeline/' || replace(url_encode(address), '%2F', '/') || '/' || strftime(min(day), '%Y-%m-%d') || '/'
           || strftime(max(day), '%Y-%m-%d') AS request_path
FROM missing GROUP BY address, run"""

HEAT_WAVES_SQL = """
WITH measured AS (
    SELECT address, datetime, tempmax FROM (
        SELECT *, row_number() OVER (PARTITION BY address, datetime ORDER BY extraction_date DESC) AS rn FROM raw_weather)
    WHERE rn = 1 AND tempmax IS NOT NULL AND NOT isnan(tempmax)),
thresholds AS (
    SELECT address, min(tempmax) AS threshold FROM (
        SELECT address, tempmax, count(*) OVER (PARTITION BY address ORDER BY tempmax) AS up_to,
               count(*) OVER (PARTITION BY address) AS total FROM measured)
    WHERE 10 * up_to >= 9 * total GROUP BY address),
hot AS (
    SELECT address, datetime, tempmax, threshold,
           datetime - CAST(row_number() OVER (PARTITION BY address ORDER BY datetime) AS INTEGER) AS run
    FROM measured JOIN thresholds USING (address) WHERE tempmax > threshold)
SELECT address, min(datetime) AS start_date, max(datetime) AS end_date, count(*) AS days, threshold,
       max(tempmax) AS peak_temperature, avg(tempmax - threshold) AS mean_excess
FROM hot GROUP BY address, threshold, run HAVING count(*) >= 3"""
