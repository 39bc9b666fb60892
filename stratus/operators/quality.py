"""Data-quality checks as DataFrame operators.

Each check returns the rows that violate it (an empty result means it passed),
or, for whole-column checks, the measured value. They are generic: table and
column names are arguments. ``stratus.plans.quality_suite`` applies them to the
star schema.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def unique_violations(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values that occur in more than one row, with their count."""
    return (df.where(F.col(column).isNotNull())
            .groupBy(F.col(column).alias("value"))
            .agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("occurrences") > 1))


def null_rows(df: DataFrame, column: str) -> Column:
    """Aggregate expression: rows where ``column`` is NULL."""
    return F.count_if(F.col(column).isNull())


def out_of_range(column: str, min_value: float | None, max_value: float | None) -> Column:
    """Predicate: non-NULL value outside inclusive bounds (NULL passes)."""
    c = F.col(column)
    cond = F.lit(False)
    if min_value is not None:
        cond = cond | (c < F.lit(float(min_value)))
    if max_value is not None:
        cond = cond | (c > F.lit(float(max_value)))
    return c.isNotNull() & cond


def range_violations(column: str, min_value: float | None, max_value: float | None) -> Column:
    """Aggregate expression: rows outside inclusive bounds."""
    return F.count_if(out_of_range(column, min_value, max_value))


def accepted_values_violations(df: DataFrame, column: str, values: list[str]) -> DataFrame:
    """Distinct non-NULL values outside ``values``, with their row count."""
    return (df.where(F.col(column).isNotNull() & ~F.col(column).isin(values))
            .groupBy(column).agg(F.count(F.lit(1)).alias("rows")))


def relationship_orphans(child: DataFrame, child_col: str, parent: DataFrame, parent_col: str) -> DataFrame:
    """Distinct non-NULL child values with no parent row, with their row count."""
    parents = parent.select(F.col(parent_col).alias(child_col)).where(F.col(child_col).isNotNull())
    return (child.where(F.col(child_col).isNotNull())
            .groupBy(child_col).agg(F.count(F.lit(1)).alias("rows"))
            .join(parents, on=child_col, how="left_anti"))


def array_reference_orphans(child: DataFrame, list_col: str, parent: DataFrame, parent_col: str,
                            out_col: str = "station_id") -> DataFrame:
    """Distinct list elements with no parent row; an empty or NULL list gives one NULL element.

    ``rows`` counts the child rows contributing the element (for NULL, the rows
    with an empty or NULL list, or with a NULL element).
    """
    elements = child.select(F.explode(F.array_distinct(
        F.when(F.col(list_col).isNull() | (F.size(F.col(list_col)) == 0), F.array(F.lit(None).cast("string")))
        .otherwise(F.col(list_col)))).alias(out_col))
    per_element = elements.groupBy(out_col).agg(F.count(F.lit(1)).alias("rows"))
    parents = parent.select(F.col(parent_col).alias(out_col)).where(F.col(out_col).isNotNull())
    return per_element.join(parents, on=out_col, how="left_anti")


def exact_quantile(column: str, q: float) -> Column:
    """Aggregate expression: exact interpolated quantile of non-NULL values.

    Spark's ``percentile`` keeps a count per distinct value, so memory grows with
    the number of distinct readings, which stays small for rounded measures.
    """
    return F.percentile(F.col(column), F.lit(q))


def approx_quantile(column: str, q: float, accuracy: int = 10_000) -> Column:
    """Aggregate expression: quantile with rank error at most ``1/accuracy`` of n."""
    return F.percentile_approx(F.col(column), F.lit(q), F.lit(accuracy)).cast("double")


def within(value: Column, min_value: float | None, max_value: float | None) -> Column:
    """True when a value lies within inclusive bounds; false for NULL."""
    ok = value.isNotNull()
    if min_value is not None:
        ok = ok & (value >= F.lit(float(min_value)))
    if max_value is not None:
        ok = ok & (value <= F.lit(float(max_value)))
    return F.coalesce(ok, F.lit(False))
