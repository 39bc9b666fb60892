"""Builders of the star schema: staging tables, dimensions and the daily fact.

Data flow::

    raw_stations -> stg_stations -> dim_stations
    raw_weather + dim_stations -> stg_weather -> fact_weather_measurement
    locations + stg_weather -> dim_cities

Each builder is a lazy ``DataFrame -> DataFrame`` function; writing and merging
are done by ``stratus.plans.incremental`` and ``stratus.plans.refresh``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratus import schemas
from stratus.functions import (
    city_from_address,
    measurement_id,
    moon_phase_label,
    split_conditions,
    to_measurement_date,
    to_snapshot_timestamp,
    whole_hour_offset,
)
from stratus.operators import latest_per_key, validate_references
from stratus.operators.latest import version_order

OBSERVATION_KEY = ["address", "datetime"]
STATION_KEY = ["id", "datetime"]
STG_KEY = ["measurement_date", "city_name"]
FACT_KEY = ["fact_weather_measurement_id"]


def latest_observations(raw_weather: DataFrame) -> DataFrame:
    """Newest extraction of every address and day, whole rows (41 columns)."""
    return latest_per_key(raw_weather, OBSERVATION_KEY, "extraction_date")


def latest_station_snapshots(raw_stations: DataFrame) -> DataFrame:
    """Newest raw row of every station id and day (NULL id is its own group)."""
    return latest_per_key(raw_stations, STATION_KEY, "extraction_date")


def stage_stations(latest: DataFrame) -> DataFrame:
    """Rename a newest-snapshot row to the staged station columns."""
    return latest.select(
        F.col("id").alias("station_id"), F.col("name").alias("station_name"),
        F.col("distance").alias("distance_from_location"), "latitude", "longitude",
        to_snapshot_timestamp("datetime").alias("snapshot_date"))


def stg_stations(raw_stations: DataFrame) -> DataFrame:
    """Newest daily snapshot of every station (6 columns)."""
    return stage_stations(latest_station_snapshots(raw_stations))


def dim_stations(stg: DataFrame) -> DataFrame:
    """Distinct station attributes over all snapshots; a renamed or moved station keeps several rows."""
    return stg.select("station_id", "station_name", "latitude", "longitude").distinct()


def _staged_columns(extra: list[str] | None = None) -> tuple[dict, list[str]]:
    """Computed staging columns and the SQL text of the full staged projection, in order."""
    empty = F.array().cast("array<string>")
    computed = {
        "measurement_date": to_measurement_date("datetime"),
        "precipitation_types": F.coalesce(F.col("preciptype"), empty),
        "__conditions": F.coalesce(split_conditions("conditions"), empty),
        "city_name": city_from_address("address"),
        "timezone_offset": whole_hour_offset("tzoffset"),
    }
    projection = (["measurement_date"]
                  + [f"`{raw}` AS `{new}`" for raw, new in schemas.MEASURE_RENAMES]
                  + ["precipitation_types"]
                  + [f"`{raw}` AS `{new}`" for raw, new in schemas.MEASURE_RENAMES_2]
                  + ["sunrise AS sunrise_time", "sunset AS sunset_time", "moonphase",
                     "__conditions AS conditions", "latitude", "longitude", "address AS full_city_name",
                     "city_name", "timezone_offset", "stations"]
                  + [f"`{c}`" for c in (extra or [])])
    return computed, projection


def stage_observations(latest: DataFrame, dim: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Stage newest observations: rename, split conditions, validate station lists.

    ``latest`` holds one row per address and day. ``keep`` names raw columns to
    carry along after the 33 staged ones (used by incremental and streaming
    merges to remember the extraction a row came from).
    """
    return project_observations(validate_references(latest, OBSERVATION_KEY, "stations", dim, "station_id"), keep)


def project_observations(validated: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """The staged columns of newest observations whose station lists are already validated."""
    computed, projection = _staged_columns(keep)
    return validated.withColumns(computed).selectExpr(*projection)


def stg_weather(raw_weather: DataFrame, dim: DataFrame) -> DataFrame:
    """Full build of staged observations (33 columns), one row per address and day."""
    return stage_observations(latest_observations(raw_weather), dim)


def _narrow(raw_weather: DataFrame, measures: list[str]) -> DataFrame:
    """The key, the extraction time and ``measures`` of raw observations."""
    return raw_weather.select(*dict.fromkeys([*OBSERVATION_KEY, "extraction_date", *measures]))


def _project_narrow(rows: DataFrame) -> DataFrame:
    """The staged columns of rows that lack some raw columns; what comes from those is NULL or empty."""
    absent = [f"CAST(NULL AS {kind}) AS `{name}`" for name, kind in schemas.RAW_WEATHER_FIELDS
              if name not in rows.columns]
    return project_observations(rows.selectExpr("*", *absent))


def stage_measures(raw_weather: DataFrame, measures: list[str], dim: DataFrame | None = None) -> DataFrame:
    """Staged newest observations for reports that use only the raw columns ``measures``.

    The scan reads no other columns. Station lists are there, and validated, only
    if ``dim`` is given.
    """
    latest = latest_observations(_narrow(raw_weather, measures + (["stations"] if dim is not None else [])))
    if dim is not None:
        latest = validate_references(latest, OBSERVATION_KEY, "stations", dim, "station_id")
    return _project_narrow(latest)


def stage_latest_days(raw_weather: DataFrame, measures: list[str], dim: DataFrame) -> DataFrame:
    """The newest day of every address, staged; only these rows have their station lists validated."""
    rows = _narrow(raw_weather, [*measures, "stations"])
    newest = latest_per_key(rows, ["address"], order=[F.col("datetime").desc(), *version_order(rows, "extraction_date")])
    return _project_narrow(validate_references(newest, OBSERVATION_KEY, "stations", dim, "station_id"))


def fact_weather(stg: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Daily fact (30 columns): hashed id, measures, moon-phase label, lists, city name."""
    computed = {"fact_weather_measurement_id": measurement_id("measurement_date", "city_name"),
                "moon_phase": moon_phase_label("moonphase")}
    projection = (["fact_weather_measurement_id", "measurement_date"]
                  + [f"`{new}`" for _, new in schemas.MEASURE_RENAMES]
                  + ["precipitation_types"]
                  + [f"`{new}`" for _, new in schemas.MEASURE_RENAMES_2]
                  + ["sunrise_time", "sunset_time", "moon_phase", "conditions", "stations", "city_name"]
                  + [f"`{c}`" for c in (extra or [])])
    return stg.withColumns(computed).selectExpr(*projection)


def distinct_city_coordinates(stg: DataFrame) -> DataFrame:
    """Distinct (city name, coordinates, whole-hour offset) with the number of staged rows."""
    return (stg.groupBy("city_name", "latitude", "longitude", "timezone_offset")
            .agg(F.count(F.lit(1)).alias("days")))


def dim_cities(locations: DataFrame, stg: DataFrame) -> DataFrame:
    """Every seed row joined to the observed coordinates and offsets of its city name.

    An unobserved city keeps NULL attributes; an observed but unseeded city is
    left out; a city name with several coordinate or offset values gives
    several rows. The observed side is distinct and bounded by city names.
    """
    observed = (stg.select("city_name", "latitude", "longitude", "timezone_offset").distinct()
                .withColumnRenamed("city_name", "city"))
    return (locations.join(observed, on="city", how="left")
            .select("city", "state", "country", "latitude", "longitude", "timezone_offset"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, over the raw tables registered as views). The common
# table expressions below restate the staging rules in plain SQL; the builders
# above are tested against them.

FACT_PROJECTION_SQL = """
    SELECT md5(strftime(measurement_date, '%Y-%m-%d %H:%M:%S') || '-' || city_name) AS fact_weather_measurement_id,
           measurement_date, max_temperature, min_temperature, mean_temperature, max_apparent_temperature,
           min_apparent_temperature, mean_apparent_temperature, relative_humidity, precipitation,
           precipitation_probability, precipitation_coverage, precipitation_types, snow, snow_depth, wind_gust,
           wind_speed, wind_direction, sea_level_pressure, cloud_coverage, visibility, solar_radiation,
           solar_energy, uv_index, sunrise_time, sunset_time,
           CASE WHEN moonphase = 0 THEN 'New Moon'
                WHEN moonphase > 0 AND moonphase < 0.25 THEN 'Waxing Crescent'
                WHEN moonphase = 0.25 THEN 'First Quarter'
                WHEN moonphase > 0.25 AND moonphase < 0.5 THEN 'Waxing Gibbous'
                WHEN moonphase = 0.5 THEN 'Full Moon'
                WHEN moonphase > 0.5 AND moonphase < 0.75 THEN 'Waning Gibbous'
                WHEN moonphase = 0.75 THEN 'Last Quarter'
                WHEN moonphase > 0.75 AND moonphase <= 1 THEN 'Waning Crescent' END AS moon_phase,
           conditions, stations, city_name
"""

STAR_CTES_SQL = """
latest AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY address, datetime ORDER BY extraction_date DESC) AS rn
        FROM raw_weather) WHERE rn = 1
),
stg_stations AS (
    SELECT id AS station_id, name AS station_name, distance AS distance_from_location, latitude, longitude,
           CAST(datetime AS TIMESTAMP) AS snapshot_date
    FROM (SELECT *, row_number() OVER (PARTITION BY id, datetime ORDER BY extraction_date DESC) AS rn
          FROM raw_stations) WHERE rn = 1
),
dim_stations AS (
    SELECT DISTINCT station_id, station_name, latitude, longitude FROM stg_stations
),
multiplicity AS (
    SELECT station_id, count(*) AS m FROM dim_stations WHERE station_id IS NOT NULL GROUP BY station_id
),
kept AS (
    SELECT address, datetime, list(station ORDER BY station) AS stations FROM (
        SELECT r.address, r.datetime, r.station, unnest(range(mu.m)) AS copy
        FROM (SELECT address, datetime, unnest(stations) AS station FROM latest) r
        JOIN multiplicity mu ON r.station = mu.station_id)
    GROUP BY address, datetime
),
stg_weather AS (
    SELECT CAST(l.datetime AS TIMESTAMP) AS measurement_date,
           tempmax AS max_temperature, tempmin AS min_temperature, temp AS mean_temperature,
           feelslikemax AS max_apparent_temperature, feelslikemin AS min_apparent_temperature,
           feelslike AS mean_apparent_temperature, humidity AS relative_humidity, precip AS precipitation,
           precipprob AS precipitation_probability, precipcover AS precipitation_coverage,
           coalesce(preciptype, CAST([] AS VARCHAR[])) AS precipitation_types,
           snow, snowdepth AS snow_depth, windgust AS wind_gust, windspeed AS wind_speed,
           winddir AS wind_direction, pressure AS sea_level_pressure, cloudcover AS cloud_coverage, visibility,
           solarradiation AS solar_radiation, solarenergy AS solar_energy, uvindex AS uv_index,
           sunrise AS sunrise_time, sunset AS sunset_time, moonphase,
           coalesce(string_split(conditions, ', '), CAST([] AS VARCHAR[])) AS conditions,
           latitude, longitude, l.address AS full_city_name, split_part(l.address, ',', 1) AS city_name,
           CAST(round(tzoffset) AS BIGINT) AS timezone_offset,
           coalesce(k.stations, CAST([] AS VARCHAR[])) AS stations
    FROM latest l LEFT JOIN kept k ON l.address = k.address AND l.datetime = k.datetime
),
fact AS (
    """ + FACT_PROJECTION_SQL + """
    FROM stg_weather
),
dim_cities AS (
    SELECT s.city, s.state, s.country, o.latitude, o.longitude, o.timezone_offset
    FROM locations s LEFT JOIN (
        SELECT DISTINCT city_name, latitude, longitude, timezone_offset FROM stg_weather) o
    ON s.city = o.city_name
)
"""

LATEST_OBSERVATION_SQL = "WITH " + STAR_CTES_SQL + "SELECT * FROM latest"
STG_WEATHER_SQL = "WITH " + STAR_CTES_SQL + "SELECT * FROM stg_weather"
FACT_WEATHER_MEASUREMENT_SQL = "WITH " + STAR_CTES_SQL + "SELECT * FROM fact"
DIM_STATIONS_SQL = "WITH " + STAR_CTES_SQL + "SELECT * FROM dim_stations"
DIM_CITIES_SQL = "WITH " + STAR_CTES_SQL + "SELECT * FROM dim_cities"
DISTINCT_CITY_COORDINATES_SQL = "WITH " + STAR_CTES_SQL + """
SELECT city_name, latitude, longitude, timezone_offset, count(*) AS days
FROM stg_weather GROUP BY ALL"""
VALIDATED_STATION_LISTS_SQL = "WITH " + STAR_CTES_SQL + """
SELECT l.address, l.datetime, coalesce(k.stations, CAST([] AS VARCHAR[])) AS stations,
       CAST(coalesce(len(l.stations), 0) - coalesce((
           SELECT count(*) FROM unnest(l.stations) AS u(x) WHERE x IN (SELECT station_id FROM multiplicity)), 0)
           AS BIGINT) AS dropped_references
FROM latest l LEFT JOIN kept k ON l.address = k.address AND l.datetime = k.datetime"""
STG_STATIONS_SQL = "WITH " + STAR_CTES_SQL + "SELECT * FROM stg_stations"
