"""Readers of the project's tables and of the location seed.

Tables are stored as Parquet, one dataset per table name under a folder. Every
read passes the fixed schema, which also prunes the scan to the declared
columns; callers select further and Catalyst pushes that to the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from stratus import schemas
from stratus.operators import path_exists


def table_path(spark: SparkSession, tables_dir: str, name: str) -> str:
    """Location of a table inside a tables folder: ``<name>.parquet``, or else ``<name>``, in any storage."""
    single = os.path.join(tables_dir, f"{name}.parquet")
    return single if path_exists(spark, single) else os.path.join(tables_dir, name)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one of the project's tables with its fixed schema."""
    schema = schemas.TABLE_SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(table_path(spark, tables_dir, name))


def read_locations_seed(spark: SparkSession, path: str) -> DataFrame:
    """Read the location seed: UTF-8 CSV with a header, three strings, nothing inferred.

    Names are kept exactly as written (blanks, accents, Unicode form). An empty
    unquoted field is NULL; a quoted empty field is an empty string.
    """
    return (spark.read.schema(schemas.LOCATIONS)
            .option("header", True).option("encoding", "UTF-8")
            .option("escape", '"').option("multiLine", True)
            .option("nullValue", "\u0000").option("emptyValue", "")
            .csv(path))


def write_seed_table(df: DataFrame, path: str) -> None:
    """Store the seed as a table that the city dimension reads."""
    df.write.mode("overwrite").parquet(path)
