"""Each query against its reference SQL, run by DuckDB over the same tables.

The staging tables pick the newest extraction per key; where tied rows differ
(station snapshots tie on extraction time across cities, differing in
distance), only the columns the choice cannot change are compared.
"""

from __future__ import annotations

import pytest

from stratus import jobs
from stratus.plans import extraction, history, quality_suite, reports, star
from tests.compare import assert_same_rows, duck_rows, spark_rows
from tests.conftest import tables_dir

CASES = [
    ("latest_observation", jobs.latest_observation, star.LATEST_OBSERVATION_SQL, None),
    ("stg_stations", jobs.stg_stations, star.STG_STATIONS_SQL,
     ["station_id", "station_name", "latitude", "longitude", "snapshot_date"]),
    ("dim_stations", jobs.dim_stations, star.DIM_STATIONS_SQL, None),
    ("stg_weather", jobs.stg_weather, star.STG_WEATHER_SQL, None),
    ("fact_weather_measurement", jobs.fact_weather_measurement, star.FACT_WEATHER_MEASUREMENT_SQL, None),
    ("dim_cities", jobs.dim_cities, star.DIM_CITIES_SQL, None),
    ("distinct_city_coordinates", jobs.distinct_city_coordinates, star.DISTINCT_CITY_COORDINATES_SQL, None),
    ("validated_station_lists", jobs.validated_station_lists, star.VALIDATED_STATION_LISTS_SQL, None),
    ("late_first_arrivals", jobs.late_first_arrivals, reports.LATE_FIRST_ARRIVALS_SQL, None),
    ("extraction_lag_by_city", jobs.extraction_lag_by_city, reports.EXTRACTION_LAG_BY_CITY_SQL, None),
    ("missing_city_days", jobs.missing_city_days, reports.MISSING_CITY_DAYS_SQL, None),
    ("station_city_coverage", jobs.station_city_coverage, reports.STATION_CITY_COVERAGE_SQL, None),
    ("nearest_stations_per_city", jobs.nearest_stations_per_city, reports.NEAREST_STATIONS_PER_CITY_SQL, None),
    ("moon_phase_labels", jobs.moon_phase_labels, reports.MOON_PHASE_LABELS_SQL, None),
    ("measurement_ids", jobs.measurement_ids, reports.MEASUREMENT_IDS_SQL, None),
    ("split_conditions", jobs.split_conditions, reports.SPLIT_CONDITIONS_SQL, None),
    ("city_and_offset_from_address", jobs.city_and_offset_from_address,
     reports.CITY_AND_OFFSET_FROM_ADDRESS_SQL, None),
    ("colliding_city_names", jobs.colliding_city_names, reports.COLLIDING_CITY_NAMES_SQL, None),
    ("station_attribute_changes", jobs.station_attribute_changes, reports.STATION_ATTRIBUTE_CHANGES_SQL, None),
    ("city_attribute_changes", jobs.city_attribute_changes, reports.CITY_ATTRIBUTE_CHANGES_SQL, None),
    ("monthly_city_summary", jobs.monthly_city_summary, reports.MONTHLY_CITY_SUMMARY_SQL, None),
    ("hottest_days_top_k", jobs.hottest_days_top_k, reports.HOTTEST_DAYS_TOP_K_SQL, None),
    ("latest_weather_per_city", jobs.latest_weather_per_city, reports.LATEST_WEATHER_PER_CITY_SQL, None),
    ("condition_frequencies", jobs.condition_frequencies, reports.CONDITION_FREQUENCIES_SQL, None),
    ("station_reference_counts", jobs.station_reference_counts, reports.STATION_REFERENCE_COUNTS_SQL, None),
    ("precipitation_type_counts", jobs.precipitation_type_counts, reports.PRECIPITATION_TYPE_COUNTS_SQL, None),
    ("daily_city_counts", jobs.daily_city_counts, reports.DAILY_CITY_COUNTS_SQL, None),
    ("duplicate_raw_rows", jobs.duplicate_raw_rows, reports.DUPLICATE_RAW_ROWS_SQL, None),
    ("seed_coverage", jobs.seed_coverage, reports.SEED_COVERAGE_SQL, None),
    ("check_unique_keys", jobs.check_unique_keys, quality_suite.CHECK_UNIQUE_KEYS_SQL, None),
    ("check_not_null", jobs.check_not_null, quality_suite.CHECK_NOT_NULL_SQL, None),
    ("check_ranges", jobs.check_ranges, quality_suite.CHECK_RANGES_SQL, None),
    ("check_moon_phase_values", jobs.check_moon_phase_values, quality_suite.CHECK_MOON_PHASE_VALUES_SQL, None),
    ("check_city_relationship", jobs.check_city_relationship, quality_suite.CHECK_CITY_RELATIONSHIP_SQL, None),
    ("check_quantiles", jobs.check_quantiles, quality_suite.CHECK_QUANTILES_SQL, None),
    ("check_row_count_match", jobs.check_row_count_match, quality_suite.CHECK_ROW_COUNT_MATCH_SQL, None),
    ("check_station_references", jobs.check_station_references, quality_suite.CHECK_STATION_REFERENCES_SQL, None),
    ("build_extraction_requests", jobs.build_extraction_requests, extraction.BUILD_EXTRACTION_REQUESTS_SQL, None),
    ("station_history_gaps", jobs.station_history_gaps, reports.STATION_HISTORY_GAPS_SQL, None),
    ("city_day_versions", jobs.city_day_versions, reports.CITY_DAY_VERSIONS_SQL, None),
    ("observation_revisions", jobs.observation_revisions, reports.OBSERVATION_REVISIONS_SQL, None),
    ("city_day_conflicts", jobs.city_day_conflicts, reports.CITY_DAY_CONFLICTS_SQL, None),
    ("dim_stations_history", jobs.dim_stations_history, history.DIM_STATIONS_HISTORY_SQL, None),
    ("plan_backfill_requests", jobs.plan_backfill_requests, history.PLAN_BACKFILL_REQUESTS_SQL, None),
    ("heat_waves", jobs.heat_waves, history.HEAT_WAVES_SQL, None),
]


@pytest.mark.parametrize("name,job,sql,columns", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, duck_small, name, job, sql, columns):
    df = job(spark, tables_dir("sf0.01"))
    columns = columns or df.columns
    assert_same_rows(spark_rows(df, columns), duck_rows(duck_small, sql, columns), name)


# Queries whose result does not depend on which of several tied newest rows is kept,
# checked also on the small tables with NULLs, repeated rows and repeated keys.
ODD_SAFE = {"late_first_arrivals", "extraction_lag_by_city", "missing_city_days", "station_city_coverage",
            "nearest_stations_per_city", "moon_phase_labels", "measurement_ids", "split_conditions",
            "city_and_offset_from_address", "colliding_city_names", "duplicate_raw_rows", "seed_coverage",
            "city_day_versions", "build_extraction_requests", "station_history_gaps", "dim_stations_history",
            "plan_backfill_requests"}


@pytest.fixture(scope="module")
def duck_odd():
    from tests.conftest import duck_for
    return duck_for(tables_dir("odd"))


@pytest.mark.parametrize("name,job,sql,columns", [c for c in CASES if c[0] in ODD_SAFE],
                         ids=[c[0] for c in CASES if c[0] in ODD_SAFE])
def test_odd_tables_match_reference_sql(spark, duck_odd, name, job, sql, columns):
    df = job(spark, tables_dir("odd"))
    columns = columns or df.columns
    assert_same_rows(spark_rows(df, columns), duck_rows(duck_odd, sql, columns), name)
