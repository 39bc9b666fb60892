"""Fixed schemas of the raw, staged and star-schema tables.

Every reader passes one of these explicitly: inference would type an all-NULL
column or an ISO date as a string and let a batch without rain change a type.
"""

from __future__ import annotations

# Raw observation table: one row per request address, day and extraction.
# Day fields first, then the response envelope copied to every day.
RAW_WEATHER_FIELDS = [
    ("datetime", "DATE"), ("datetimeEpoch", "BIGINT"),
    ("tempmax", "DOUBLE"), ("tempmin", "DOUBLE"), ("temp", "DOUBLE"),
    ("feelslikemax", "DOUBLE"), ("feelslikemin", "DOUBLE"), ("feelslike", "DOUBLE"),
    ("dew", "DOUBLE"), ("humidity", "DOUBLE"), ("precip", "DOUBLE"),
    ("precipprob", "DOUBLE"), ("precipcover", "DOUBLE"), ("preciptype", "ARRAY<STRING>"),
    ("snow", "DOUBLE"), ("snowdepth", "DOUBLE"), ("windgust", "DOUBLE"),
    ("windspeed", "DOUBLE"), ("winddir", "DOUBLE"), ("pressure", "DOUBLE"),
    ("cloudcover", "DOUBLE"), ("visibility", "DOUBLE"), ("solarradiation", "DOUBLE"),
    ("solarenergy", "DOUBLE"), ("uvindex", "DOUBLE"), ("sunrise", "STRING"),
    ("sunset", "STRING"), ("moonphase", "DOUBLE"), ("conditions", "STRING"),
    ("description", "STRING"), ("icon", "STRING"), ("source", "STRING"),
    ("stations", "ARRAY<STRING>"),
    ("latitude", "DOUBLE"), ("longitude", "DOUBLE"), ("resolvedAddress", "STRING"),
    ("address", "STRING"), ("timezone", "STRING"), ("tzoffset", "DOUBLE"),
    ("queryCost", "BIGINT"), ("extraction_date", "BIGINT"),
]

# Fields of one day record of an API response (everything before the envelope).
DAY_FIELDS = RAW_WEATHER_FIELDS[:33]
# Fields copied from the top of a response document to every day row.
ENVELOPE_FIELDS = RAW_WEATHER_FIELDS[33:40]

# Raw station table: one row per requesting address, station, day and extraction.
RAW_STATIONS_FIELDS = [
    ("id", "STRING"), ("name", "STRING"), ("distance", "DOUBLE"),
    ("latitude", "DOUBLE"), ("longitude", "DOUBLE"), ("useCount", "BIGINT"),
    ("quality", "BIGINT"), ("contribution", "DOUBLE"), ("datetime", "DATE"),
    ("city", "STRING"), ("extraction_date", "BIGINT"),
]
# Fields of one entry of a response's station object.
STATION_RECORD_FIELDS = RAW_STATIONS_FIELDS[:8]

LOCATIONS_FIELDS = [("city", "STRING"), ("state", "STRING"), ("country", "STRING")]

EXTRACTION_RUNS_FIELDS = [
    ("run_id", "BIGINT"), ("logical_date", "TIMESTAMP"), ("run_type", "STRING"),
    ("start_date", "DATE"), ("end_date", "DATE"),
]

WEATHER_RESPONSES_FIELDS = [
    ("response_id", "BIGINT"), ("run_id", "BIGINT"), ("address", "STRING"),
    ("start_date", "DATE"), ("end_date", "DATE"), ("requested_at", "TIMESTAMP"),
    ("status_code", "INT"), ("body", "STRING"),
]

# Every try of every request, as the API answered it.
API_ATTEMPTS_FIELDS = [("attempt_id", "BIGINT"), *WEATHER_RESPONSES_FIELDS[1:]]

# Raw measure -> staged name, in raw order. Used by staging and by the fact.
MEASURE_RENAMES = [
    ("tempmax", "max_temperature"), ("tempmin", "min_temperature"), ("temp", "mean_temperature"),
    ("feelslikemax", "max_apparent_temperature"), ("feelslikemin", "min_apparent_temperature"),
    ("feelslike", "mean_apparent_temperature"), ("humidity", "relative_humidity"),
    ("precip", "precipitation"), ("precipprob", "precipitation_probability"),
    ("precipcover", "precipitation_coverage"),
]
MEASURE_RENAMES_2 = [
    ("snow", "snow"), ("snowdepth", "snow_depth"), ("windgust", "wind_gust"),
    ("windspeed", "wind_speed"), ("winddir", "wind_direction"), ("pressure", "sea_level_pressure"),
    ("cloudcover", "cloud_coverage"), ("visibility", "visibility"),
    ("solarradiation", "solar_radiation"), ("solarenergy", "solar_energy"), ("uvindex", "uv_index"),
]

STG_STATIONS_FIELDS = [
    ("station_id", "STRING"), ("station_name", "STRING"), ("distance_from_location", "DOUBLE"),
    ("latitude", "DOUBLE"), ("longitude", "DOUBLE"), ("snapshot_date", "TIMESTAMP"),
]

DIM_STATIONS_FIELDS = [
    ("station_id", "STRING"), ("station_name", "STRING"), ("latitude", "DOUBLE"), ("longitude", "DOUBLE"),
]

DIM_CITIES_FIELDS = [
    ("city", "STRING"), ("state", "STRING"), ("country", "STRING"),
    ("latitude", "DOUBLE"), ("longitude", "DOUBLE"), ("timezone_offset", "BIGINT"),
]

STG_WEATHER_FIELDS = (
    [("measurement_date", "TIMESTAMP_NTZ")]
    + [(new, "DOUBLE") for _, new in MEASURE_RENAMES]
    + [("precipitation_types", "ARRAY<STRING>")]
    + [(new, "DOUBLE") for _, new in MEASURE_RENAMES_2]
    + [("sunrise_time", "STRING"), ("sunset_time", "STRING"), ("moonphase", "DOUBLE"),
       ("conditions", "ARRAY<STRING>"), ("latitude", "DOUBLE"), ("longitude", "DOUBLE"),
       ("full_city_name", "STRING"), ("city_name", "STRING"), ("timezone_offset", "BIGINT"),
       ("stations", "ARRAY<STRING>")]
)

FACT_FIELDS = (
    [("fact_weather_measurement_id", "STRING"), ("measurement_date", "TIMESTAMP_NTZ")]
    + [(new, "DOUBLE") for _, new in MEASURE_RENAMES]
    + [("precipitation_types", "ARRAY<STRING>")]
    + [(new, "DOUBLE") for _, new in MEASURE_RENAMES_2]
    + [("sunrise_time", "STRING"), ("sunset_time", "STRING"), ("moon_phase", "STRING"),
       ("conditions", "ARRAY<STRING>"), ("stations", "ARRAY<STRING>"), ("city_name", "STRING")]
)


def ddl(fields) -> str:
    """Spark DDL string for a list of (name, type) pairs."""
    return ", ".join(f"`{name}` {kind}" for name, kind in fields)


def names(fields) -> list[str]:
    return [name for name, _ in fields]


RAW_WEATHER = ddl(RAW_WEATHER_FIELDS)
RAW_STATIONS = ddl(RAW_STATIONS_FIELDS)
LOCATIONS = ddl(LOCATIONS_FIELDS)
EXTRACTION_RUNS = ddl(EXTRACTION_RUNS_FIELDS)
WEATHER_RESPONSES = ddl(WEATHER_RESPONSES_FIELDS)
API_ATTEMPTS = ddl(API_ATTEMPTS_FIELDS)

TABLE_SCHEMAS = {
    "raw_weather": RAW_WEATHER,
    "raw_stations": RAW_STATIONS,
    "locations": LOCATIONS,
    "extraction_runs": EXTRACTION_RUNS,
    "weather_responses": WEATHER_RESPONSES,
    "api_attempts": API_ATTEMPTS,
}
