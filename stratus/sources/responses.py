"""Validate and flatten stored weather-API responses.

A usable response is HTTP 200 whose body is exactly one JSON object (trailing
white space allowed) with a ``days`` array. Bodies are parsed once into
Spark's VARIANT type, which keeps key names case-sensitive and fails on
truncated text or repeated keys. The VARIANT parser stops after the first
complete value, so trailing content is caught by parsing the body inside two
different wrappers (``[...]`` and ``{"k": ...}``): both parse only when nothing
but white space follows the object.

Flattening then reads day and station fields by exact key name with
``try_variant_get``: absent keys and JSON null give NULL, whole numbers become
doubles, unknown keys are ignored. All of it is JVM-side; no Python runs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratus.schemas import DAY_FIELDS, ENVELOPE_FIELDS, STATION_RECORD_FIELDS

OK = "ok"
HTTP_ERROR = "http_error"
MALFORMED = "malformed"

_DOC = "__doc"
_DAY = "__day"
_ENVELOPE = "__envelope"
_STATION = "__station"


def _vget(v: Column, path: str, kind: str) -> Column:
    return F.try_variant_get(v, path, kind)


def _field_path(name: str) -> str:
    return f"$['{name}']"


def classify_responses(responses: DataFrame) -> DataFrame:
    """Add ``outcome``, ``day_count``, ``station_count`` and the parsed document.

    outcome: ``http_error`` for a status other than 200, else ``malformed``
    when the body is NULL, not exactly one JSON object, or lacks a ``days``
    array, else ``ok``. The document column (``__doc``) is NULL unless ok.
    """
    body = F.col("body")
    in_array = F.try_parse_json(F.concat(F.lit("["), body, F.lit("]")))
    in_object = F.try_parse_json(F.concat(F.lit('{"k":'), body, F.lit("}")))
    doc = _vget(in_array, "$[0]", "variant")
    whole = in_array.isNotNull() & in_object.isNotNull()
    http_ok = F.col("status_code") == 200
    parsed = responses.withColumn(_DOC, F.when(http_ok & whole, doc))
    days = _vget(F.col(_DOC), "$.days", "array<variant>")
    outcome = (F.when(~http_ok, F.lit(HTTP_ERROR))
               .when(days.isNull(), F.lit(MALFORMED))
               .otherwise(F.lit(OK)))
    stations = _vget(F.col(_DOC), "$.stations", "map<string,variant>")
    is_ok = outcome == OK
    return (parsed.withColumn("outcome", outcome)
            .withColumn("day_count", F.when(is_ok, F.size(days).cast("bigint")))
            .withColumn("station_count",
                        F.when(is_ok, F.when(stations.isNull(), F.lit(0)).otherwise(F.size(stations))
                               .cast("bigint")))
            .withColumn(_DOC, F.when(is_ok, F.col(_DOC))))


def run_stamps(responses: DataFrame) -> DataFrame:
    """One extraction time per run: the latest request time of any of its responses (epoch ms)."""
    return (responses.groupBy("run_id")
            .agg(F.unix_millis(F.max("requested_at")).alias("extraction_date")))


def _day_columns(day: Column) -> list[Column]:
    cols = []
    for name, kind in DAY_FIELDS:
        cols.append(_vget(day, _field_path(name), kind.lower()).alias(name))
    return cols


def _envelope_columns(doc: Column) -> list[Column]:
    return [_vget(doc, _field_path(name), kind.lower()).alias(name) for name, kind in ENVELOPE_FIELDS]


def flatten_days(classified: DataFrame, stamps: DataFrame | None = None,
                 stamp_col: Column | None = None) -> DataFrame:
    """One raw observation row per day of every ok response (response_id, 41 columns, run_id).

    The envelope comes from the top of the document and wins over a day key of
    the same name. ``extraction_date`` comes from ``stamps`` (per run) or, for
    a stream that cannot wait for its run, from ``stamp_col``.
    """
    ok = classified.where(F.col("outcome") == OK)
    if stamps is not None:
        ok = ok.join(stamps, on="run_id", how="left")
    else:
        ok = ok.withColumn("extraction_date", stamp_col)
    # The envelope is read once per response, so the document itself isn't copied to every day.
    exploded = ok.select("response_id", "run_id", "extraction_date", F.struct(*_envelope_columns(F.col(_DOC))).alias(_ENVELOPE),
                         F.explode(_vget(F.col(_DOC), "$.days", "array<variant>")).alias(_DAY))
    return exploded.select(F.col("response_id"), *_day_columns(F.col(_DAY)), f"{_ENVELOPE}.*", "extraction_date", "run_id")


def flatten_stations(classified: DataFrame, stamps: DataFrame) -> DataFrame:
    """One raw station row per station entry and day of the same ok response.

    The object key is ignored; the record's own fields are read by name. The
    city is the request address of the response.
    """
    ok = classified.where(F.col("outcome") == OK).join(stamps, on="run_id", how="left")
    days = F.transform(_vget(F.col(_DOC), "$.days", "array<variant>"), lambda day: _vget(day, "$.datetime", "date"))
    per_station = ok.select(
        "response_id", "run_id", "address", "extraction_date", days.alias(_DAY),
        F.explode(F.map_values(_vget(F.col(_DOC), "$.stations", "map<string,variant>"))).alias(_STATION))
    record = [_vget(F.col(_STATION), _field_path(name), kind.lower()).alias(name)
              for name, kind in STATION_RECORD_FIELDS]
    return per_station.select("response_id", *record, F.explode(_DAY).alias("datetime"),
                              F.col("address").alias("city"), "extraction_date", "run_id")


def quarantine(classified: DataFrame) -> DataFrame:
    """Responses that may not be flattened, with their outcome."""
    return (classified.where(F.col("outcome") != OK)
            .select("response_id", "run_id", "address", "start_date", "end_date",
                    "requested_at", "status_code", "body", "outcome"))


def key_inventory(classified: DataFrame) -> DataFrame:
    """Distinct top-level and day-level keys per ok response: (response_id, level, field_name)."""
    ok = classified.where(F.col("outcome") == OK)
    top = ok.select("response_id", F.lit("top").alias("level"),
                    F.explode(F.map_keys(_vget(F.col(_DOC), "$", "map<string,variant>"))).alias("field_name"))
    days = ok.select("response_id", F.explode(_vget(F.col(_DOC), "$.days", "array<variant>")).alias(_DAY))
    day = days.select("response_id", F.lit("day").alias("level"),
                      F.explode(F.map_keys(_vget(F.col(_DAY), "$", "map<string,variant>"))).alias("field_name"))
    return top.unionByName(day).distinct()
