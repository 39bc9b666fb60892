"""Column expressions used across the weather jobs (all built-in, JVM-side)."""

from stratus.functions.columns import (
    MOON_PHASES,
    batch_id,
    city_from_address,
    lag_days,
    measurement_id,
    moon_phase_label,
    percent_encode,
    request_path,
    resolve_window,
    seed_address,
    split_conditions,
    to_measurement_date,
    to_snapshot_timestamp,
    utc_date,
    whole_hour_offset,
)

__all__ = [
    "MOON_PHASES", "batch_id", "city_from_address", "lag_days", "measurement_id",
    "moon_phase_label", "percent_encode", "request_path", "resolve_window", "seed_address",
    "split_conditions", "to_measurement_date", "to_snapshot_timestamp", "utc_date",
    "whole_hour_offset",
]
