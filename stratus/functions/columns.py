"""Scalar column expressions of the weather model.

Each function takes and returns a ``Column`` and uses only built-in Spark
functions, so the expressions stay inside whole-stage code generation. None of
them depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_DAY = 86_400_000

# The eight accepted moon-phase labels, from new moon through the cycle.
MOON_PHASES = [
    "New Moon", "Waxing Crescent", "First Quarter", "Waxing Gibbous",
    "Full Moon", "Waning Gibbous", "Last Quarter", "Waning Crescent",
]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def city_from_address(address) -> Column:
    """Text before the first comma, untrimmed; the whole text if there is none."""
    return F.substring_index(_col(address), ",", 1)


def whole_hour_offset(tzoffset) -> Column:
    """UTC offset in hours rounded half away from zero (-3.5 -> -4), as BIGINT."""
    return F.round(_col(tzoffset), 0).cast("bigint")


def split_conditions(conditions) -> Column:
    """Split condition text at every ", " with no other trimming; NULL stays NULL."""
    return F.split(_col(conditions), ", ", -1)


def to_measurement_date(day) -> Column:
    """A DATE as zone-less midnight."""
    return _col(day).cast("timestamp_ntz")


def to_snapshot_timestamp(day) -> Column:
    """A DATE as the instant 00:00 UTC of that day, whatever the session zone."""
    return F.timestamp_seconds(F.unix_date(_col(day)).cast("bigint") * F.lit(86_400))


def utc_date(ts) -> Column:
    """The UTC calendar date of an instant, whatever the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(86_400_000_000)).cast("int"))


def lag_days(extraction_ms, day) -> Column:
    """Whole days (floored) from 00:00 UTC of ``day`` to an epoch-millisecond time."""
    diff = _col(extraction_ms) - F.unix_date(_col(day)).cast("bigint") * F.lit(MS_PER_DAY)
    return ((diff - F.pmod(diff, F.lit(MS_PER_DAY))) / F.lit(MS_PER_DAY)).cast("bigint")


def moon_phase_label(moonphase) -> Column:
    """Eight-way label of a lunar fraction; exact comparisons, NULL outside [0, 1]."""
    m = _col(moonphase)
    return (F.when(m == 0, F.lit(MOON_PHASES[0]))
            .when((m > 0) & (m < 0.25), F.lit(MOON_PHASES[1]))
            .when(m == 0.25, F.lit(MOON_PHASES[2]))
            .when((m > 0.25) & (m < 0.5), F.lit(MOON_PHASES[3]))
            .when(m == 0.5, F.lit(MOON_PHASES[4]))
            .when((m > 0.5) & (m < 0.75), F.lit(MOON_PHASES[5]))
            .when(m == 0.75, F.lit(MOON_PHASES[6]))
            .when((m > 0.75) & (m <= 1), F.lit(MOON_PHASES[7])))


def measurement_id(measurement_date, city_name) -> Column:
    """Hex MD5 of "yyyy-MM-dd HH:mm:ss-<city name>" (UTF-8): the fact id."""
    text = F.concat(F.date_format(_col(measurement_date), "yyyy-MM-dd HH:mm:ss"), F.lit("-"), _col(city_name))
    return F.md5(text)


def seed_address(city, state, country) -> Column:
    """Request address "city,state,country" joined by bare commas; NULL if a part is NULL."""
    parts = [_col(city), _col(state), _col(country)]
    complete = parts[0].isNotNull() & parts[1].isNotNull() & parts[2].isNotNull()
    return F.when(complete, F.concat_ws(",", *parts))


def batch_id(start, end) -> Column:
    """Batch name ``yyyyMMdd_yyyyMMdd`` of a date window; NULL when a bound is NULL."""
    return F.concat(F.date_format(_col(start), "yyyyMMdd"), F.lit("_"), F.date_format(_col(end), "yyyyMMdd"))


def percent_encode(text) -> Column:
    """Percent-encode UTF-8 bytes, leaving ASCII letters, digits and ``_.-~/``.

    ``url_encode`` follows form encoding, so four characters are put right
    afterwards: a blank (``+``) becomes %20, ``*`` is encoded, ``~`` and ``/``
    are left as they are.
    """
    encoded = F.url_encode(_col(text))
    encoded = F.replace(encoded, F.lit("+"), F.lit("%20"))
    encoded = F.replace(encoded, F.lit("*"), F.lit("%2A"))
    encoded = F.replace(encoded, F.lit("%7E"), F.lit("~"))
    return F.replace(encoded, F.lit("%2F"), F.lit("/"))


def request_path(address, start, end) -> Column:
    """API path ``timeline/<encoded address>/<start>/<end>`` with ISO dates."""
    return F.concat(F.lit("timeline/"), percent_encode(address), F.lit("/"),
                    F.date_format(_col(start), "yyyy-MM-dd"), F.lit("/"),
                    F.date_format(_col(end), "yyyy-MM-dd"))


def resolve_window(logical_date, start, end, default_days: int = 3) -> tuple[Column, Column]:
    """Request window of a run.

    No bounds: the ``default_days`` days before the UTC date of the logical
    date, ending the day before it. Only a start: a one-day window. Otherwise
    the bounds as given.
    """
    s, e = _col(start), _col(end)
    day = utc_date(logical_date)
    neither = s.isNull() & e.isNull()
    start_c = F.when(neither, F.date_sub(day, default_days)).otherwise(s)
    end_c = F.when(neither, F.date_sub(day, 1)).when(e.isNull(), s).otherwise(e)
    return start_c, end_c
