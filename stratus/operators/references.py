"""Validate array elements against a dimension.

An observation lists the stations that fed it. Only ids known to the station
dimension are kept: each element once per dimension row with that id (a
station with two attribute versions appears twice), NULLs and unknown ids such
as ``remote`` dropped, duplicates kept, sorted in binary order, ``[]`` when
nothing is left.

Plan: only the keys and lists are exploded, joined to the per-id row counts of the
dimension and regrouped by key. The short lists that come out are joined back to
the rows. When those come from a newest-per-key step on the same key, its hash
partitioning and order already suit this join, so whole rows don't move again,
whatever the size of the dimension, and an id that most rows name gathers only
keys in one place. ``rows`` is therefore computed twice, the second time without its
other columns, and must give the same rows each time.

No join finds a NULL key without reshuffling the rows. The few rows that have one
are packed into a struct instead, which travels with the first element of their list
and is regrouped by key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_REF = "__stratus_ref"
_POS = "__stratus_pos"
_MULT = "__stratus_mult"
_ROW = "__stratus_row"
_KEPT = "__stratus_kept"
_MATCHED = "__stratus_matched"


def dimension_multiplicity(dim: DataFrame, dim_key: str, version_col: str | None = None) -> DataFrame:
    """Number of dimension rows per non-NULL key value (and version)."""
    version = [version_col] if version_col else []
    return (dim.where(F.col(dim_key).isNotNull())
            .groupBy(*version, F.col(dim_key).alias(_REF)).agg(F.count(F.lit(1)).alias(_MULT)))


def _exploded(rows: DataFrame, keys: list[str], list_col: str) -> DataFrame:
    """One row per list element, or one for an empty list; the first carries the whole row."""
    # Wide projections are passed as SQL text: one call per projection, not per column.
    key_sql = [f"`{k}`" for k in keys]
    payload = ", ".join(f"`{c}`" for c in rows.columns if c not in keys)
    return (rows.selectExpr(*key_sql, f"struct({payload}) AS {_ROW}",
                            f"posexplode_outer(`{list_col}`) AS ({_POS}, {_REF})")
            .selectExpr(*key_sql, f"CASE WHEN coalesce({_POS}, 0) = 0 THEN {_ROW} END AS {_ROW}", _REF))


def _checked_lists(rows: DataFrame, keys: list[str], list_col: str, mult: DataFrame, on: list[str]) -> DataFrame:
    """The kept elements of every list that has any, with the number of raw elements they come from."""
    elements = rows.select(*keys, F.explode(list_col).alias(_REF))
    return (elements.join(mult, on=on)
            .groupBy(*keys)
            .agg(F.sort_array(F.flatten(F.collect_list(F.array_repeat(F.col(_REF), F.col(_MULT).cast("int"))))).alias(_KEPT),
                 F.count(F.lit(1)).alias(_MATCHED)))


def _regrouped(rows: DataFrame, keys: list[str], list_col: str, mult: DataFrame, on: list[str]) -> DataFrame:
    """Rows with their kept elements, for keys that may be NULL."""
    hit = F.col(_MULT).isNotNull()
    columns = [f"`{c}`" if c in keys else f"{_ROW}.`{c}` AS `{c}`" for c in rows.columns]
    return (_exploded(rows, keys, list_col).join(mult, on=on, how="left")
            .groupBy(*keys)
            .agg(F.first(_ROW, ignorenulls=True).alias(_ROW),
                 F.sort_array(F.flatten(F.collect_list(
                     F.when(hit, F.array_repeat(F.col(_REF), F.col(_MULT).cast("int")))))).alias(_KEPT),
                 F.count_if(hit).alias(_MATCHED))
            .selectExpr(*columns, _KEPT, _MATCHED))


def validate_references(rows: DataFrame, keys: list[str], list_col: str, dim: DataFrame,
                        dim_key: str, out_col: str | None = None,
                        dropped_col: str | None = None, version_col: str | None = None) -> DataFrame:
    """Replace ``list_col`` by its validated, sorted list (``[]`` when empty).

    ``keys`` must identify a row of ``rows``. With ``dropped_col`` the number of
    raw elements (NULL ones included) that matched nothing is added; it is 0
    for a NULL list. ``version_col``, one of ``keys``, is a column of ``dim`` too:
    every row is then checked against its own version of the dimension.
    """
    out_col = out_col or list_col
    mult = dimension_multiplicity(dim, dim_key, version_col)
    on = [_REF, version_col] if version_col else [_REF]
    known = " AND ".join(f"`{key}` IS NOT NULL" for key in keys)
    keyed = rows.where(known)
    checked = keyed.join(_checked_lists(keyed, keys, list_col, mult, on), on=keys, how="left")
    if any(rows.schema[key].nullable for key in keys):
        checked = checked.unionByName(_regrouped(rows.where(f"NOT ({known})"), keys, list_col, mult, on))
    kept = f"coalesce({_KEPT}, CAST(array() AS ARRAY<STRING>)) AS `{out_col}`"
    out = [kept if c == out_col else f"`{c}`" for c in rows.columns]
    if out_col not in rows.columns:
        out.append(kept)
    if dropped_col:
        out.append(f"CAST(CASE WHEN `{list_col}` IS NULL THEN 0 ELSE size(`{list_col}`) END - coalesce({_MATCHED}, 0) "
                   f"AS BIGINT) AS `{dropped_col}`")
    return checked.selectExpr(*out)
