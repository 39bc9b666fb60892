"""Where tables are found, on tables made up for the test."""

from __future__ import annotations

import pytest

from stratus.schemas import LOCATIONS
from stratus.sources.tables import read_table


@pytest.mark.parametrize("name", ["locations.parquet", "locations"])
@pytest.mark.parametrize("scheme", ["", "file://"])
def test_tables_are_found_as_files_and_folders(spark, tmp_path, name, scheme):
    spark.createDataFrame([("A", "X", "Y")], LOCATIONS).write.parquet(f"{tmp_path}/{name}")
    assert read_table(spark, f"{scheme}{tmp_path}", "locations").count() == 1
