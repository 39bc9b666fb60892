"""Newest version of every key.

Raw tables hold many extractions of the same record. The newest one wins as a
whole row, even where it carries NULL and an older row a value. Rows that tie
on the version column are ordered by a content fingerprint, so the choice is
deterministic (batch, incremental and streaming builds pick the same row) and
never mixes columns of different rows.

The plan is one hash shuffle on the key. Because the filter keeps rank 1,
Catalyst adds a partial ``WindowGroupLimit`` before the shuffle: a key that is
extracted many times (or a hot key) is cut to one row per map partition
before any data moves.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RANK = "__stratus_rank"


def row_fingerprint(df: DataFrame, exclude: tuple[str, ...] = ()) -> list[Column]:
    """Two independent 64/32-bit hashes of a row's content, used as tie-breakers.

    Built as SQL text so that a wide row costs one expression, not one Column per field.
    """
    cols = ", ".join(f"`{c}`" for c in df.columns if c not in exclude)
    return [F.expr(f"xxhash64({cols})"), F.expr(f"hash({cols})")]


def row_digest(df: DataFrame, like_groups: bool = False) -> Column:
    """SHA-256 of a row's JSON text, NULL fields included: 32 bytes that stand for the whole row.

    Doubles count bit by bit, or with ``like_groups`` as in GROUP BY, where -0.0 equals 0.0.
    """
    cols = ", ".join(f"`{name}` + 0D AS `{name}`" if like_groups and kind == "double" else f"`{name}`"
                     for name, kind in df.dtypes)
    return F.expr(f"unhex(sha2(to_json(struct({cols}), map('ignoreNullFields', 'false')), 256))")


def version_order(df: DataFrame, version: str, exclude: tuple[str, ...] = ()) -> list[Column]:
    """Sort order that puts the newest version of a key first."""
    return [F.col(version).desc_nulls_last()] + [h.desc() for h in row_fingerprint(df, exclude)]


def latest_per_key(df: DataFrame, keys: list[str], version: str = "extraction_date",
                   order: list[Column] | None = None) -> DataFrame:
    """Keep the whole row with the greatest ``version`` for every key.

    NULL key values form their own group. ``order`` overrides the default
    ordering (version descending, then content fingerprint).
    """
    order = order or version_order(df, version)
    w = Window.partitionBy(*[F.col(f"`{k}`") for k in keys]).orderBy(*order)
    return df.withColumn(_RANK, F.row_number().over(w)).where(F.col(_RANK) == 1).drop(_RANK)


def top_n_per_key(df: DataFrame, keys: list[str], order: list[Column], n: int,
                  rank_name: str = "rank") -> DataFrame:
    """The first ``n`` rows of every key under ``order``, with their 1-based rank."""
    w = Window.partitionBy(*[F.col(k) for k in keys]).orderBy(*order)
    return df.withColumn(rank_name, F.row_number().over(w)).where(F.col(rank_name) <= n)
