"""Builders of small raw tables for unit tests.

All readings, station ids and cities in these rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from stratus import schemas

RAW_WEATHER_COLUMNS = schemas.names(schemas.RAW_WEATHER_FIELDS)
RAW_STATIONS_COLUMNS = schemas.names(schemas.RAW_STATIONS_FIELDS)

# A reading that passes every range check; tests override what they need.
DEFAULT_DAY = {
    "tempmax": 25.0, "tempmin": 15.0, "temp": 20.0, "feelslikemax": 26.0, "feelslikemin": 16.0,
    "feelslike": 21.0, "dew": 10.0, "humidity": 50.0, "precip": 0.0, "precipprob": 10.0, "precipcover": 0.0,
    "snow": 0.0, "snowdepth": 0.0, "windgust": 20.0, "windspeed": 10.0, "winddir": 180.0, "pressure": 1015.0,
    "cloudcover": 30.0, "visibility": 10.0, "solarradiation": 200.0, "solarenergy": 17.0, "uvindex": 6.0,
    "sunrise": "06:00:00", "sunset": "18:00:00", "moonphase": 0.3, "conditions": "Clear",
}


def weather_row(address: str, day: str, extraction_date: int, **values) -> dict:
    row = {c: None for c in RAW_WEATHER_COLUMNS}
    row.update(DEFAULT_DAY)
    row.update({"address": address, "datetime": dt.date.fromisoformat(day), "extraction_date": extraction_date})
    row.update(values)
    return row


def station_row(station_id, name, day: str, city: str, extraction_date: int, distance=1000.0,
                latitude=0.0, longitude=0.0) -> dict:
    row = {c: None for c in RAW_STATIONS_COLUMNS}
    row.update({"id": station_id, "name": name, "distance": distance, "latitude": latitude,
                "longitude": longitude, "datetime": dt.date.fromisoformat(day), "city": city,
                "extraction_date": extraction_date})
    return row


def weather_df(spark, rows):
    return spark.createDataFrame([tuple(r[c] for c in RAW_WEATHER_COLUMNS) for r in rows], schemas.RAW_WEATHER)


def stations_df(spark, rows):
    return spark.createDataFrame([tuple(r[c] for c in RAW_STATIONS_COLUMNS) for r in rows], schemas.RAW_STATIONS)


SAO_PAULO = "São Paulo,SP,Brasil"
MANAUS = "Manaus,AM,Brasil"
BATCH_A = 1_000
BATCH_B = 2_000


def golden_weather(spark):
    """Two overlapping batches: A covers both cities on 03-01..03-02, B only São Paulo on 03-02..03-03."""
    sp = {"latitude": -23.5, "longitude": -46.6, "tzoffset": -3.0}
    ma = {"latitude": -3.1, "longitude": -60.0, "tzoffset": -4.0}
    rows = [
        weather_row(SAO_PAULO, "2024-03-01", BATCH_A, tempmax=30.0, moonphase=0.0, conditions="Rain, Overcast",
                    stations=["ST2", "remote", "ST1"], **sp),
        weather_row(SAO_PAULO, "2024-03-02", BATCH_A, tempmax=31.0, moonphase=0.1, conditions="Clear",
                    stations=["ST1"], **sp),
        weather_row(MANAUS, "2024-03-01", BATCH_A, tempmax=33.0, moonphase=0.5, conditions="Rain",
                    stations=["remote"], **ma),
        weather_row(MANAUS, "2024-03-02", BATCH_A, tempmax=41.0, moonphase=1.0, conditions="Clear",
                    stations=["ST3", "ST3"], **ma),
        weather_row(SAO_PAULO, "2024-03-02", BATCH_B, tempmax=32.0, moonphase=0.25, conditions="Clear",
                    stations=["ST2"], **sp),
        weather_row(SAO_PAULO, "2024-03-03", BATCH_B, tempmax=29.0, moonphase=1.2, conditions=None,
                    stations=None, **sp),
    ]
    return weather_df(spark, rows)


def golden_stations(spark):
    rows = []
    for day in ("2024-03-01", "2024-03-02"):
        rows.append(station_row("ST1", "Station one", day, SAO_PAULO, BATCH_A, 10.0, -23.4, -46.5))
        rows.append(station_row("ST2", "Station two", day, SAO_PAULO, BATCH_A, 20.0, -23.6, -46.7))
        rows.append(station_row("ST3", "Station three", day, MANAUS, BATCH_A, 5.0, -3.0, -60.1))
    for day in ("2024-03-02", "2024-03-03"):
        rows.append(station_row("ST1", "Station one", day, SAO_PAULO, BATCH_B, 10.0, -23.4, -46.5))
        rows.append(station_row("ST2", "Station two", day, SAO_PAULO, BATCH_B, 20.0, -23.6, -46.7))
    return stations_df(spark, rows)
