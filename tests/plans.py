"""What Spark's physical plans move between tasks."""

from __future__ import annotations

import re


def _formatted(df) -> str:
    mode = df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


def shuffled_columns(df) -> list[set[str]]:
    """The column names that each shuffle of the planned query carries."""
    found = re.findall(r"\) Exchange\nInput \[\d+\]: \[(.*)\]", _formatted(df))
    return [set(re.findall(r"(\w+)#\d+", columns)) for columns in found]


def scanned_columns(df) -> list[set[str]]:
    """The column names that each scan of stored files in the planned query reads."""
    found = re.findall(r"ReadSchema: struct<(.*)>", _formatted(df))
    return [set(re.findall(r"(\w+):", columns)) for columns in found]
