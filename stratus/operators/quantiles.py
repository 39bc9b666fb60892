"""Exact quantiles in bounded memory.

``percentile`` keeps a count for every distinct value in one task, which fails
for measures with billions of different readings. Here the place of each
quantile is narrowed instead: a sketch proposes two values around it, one pass
counts exactly what lies below, at and between them, and the search goes on
between the two. Every round leaves a few thousandths of the rows, and once few
enough are left they are sorted. All quantiles share the passes.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# So many values at most are sorted in one place.
SORTED_VALUES = 10_000
# The sketch errs by at most this share of the rows it sees.
SKETCH_ERROR = 1 / 2_000


@dataclass
class _Search:
    """Where the value of rank ``rank`` (from 0) can still be: strictly between ``low`` and ``high``, if given."""

    column: str
    rank: int
    rows: int
    low: float | None = None
    high: float | None = None
    value: float | None = None

    def candidates(self) -> Column:
        """The column's values in the range, NULL elsewhere."""
        number = F.col(f"`{self.column}`").cast("double")
        inside = ~F.isnan(number)
        if self.low is not None:
            inside &= number > self.low
        if self.high is not None:
            inside &= number < self.high
        return F.when(inside, number)

    def narrow(self, first: float, last: float, counts: tuple[int, int, int, int]) -> None:
        """Go on where the rank lies, given the rows below ``first``, at it, between both, and at ``last``."""
        below, at_first, between, at_last = counts
        rest = self.rank - below
        if rest < 0:
            self.high, self.rows = first, below
        elif rest < at_first:
            self.value = first
        elif rest < at_first + between:
            self.low, self.high, self.rank, self.rows = first, last, rest - at_first, between
        elif rest < at_first + between + at_last:
            self.value = last
        else:
            passed = at_first + between + at_last
            self.low, self.rank, self.rows = last, rest - passed, self.rows - below - passed


def _propose(search: _Search) -> Column:
    middle = (search.rank + 0.5) / search.rows
    around = [min(max(middle + step * SKETCH_ERROR, 0.0), 1.0) for step in (-1.5, 1.5)]
    return F.percentile_approx(search.candidates(), F.array(*map(F.lit, around)), F.lit(int(1 / SKETCH_ERROR)))


def _count(search: _Search, first: float, last: float) -> Column:
    value = search.candidates()
    return F.array(F.count_if(value < first), F.count_if(value == first), F.count_if((value > first) & (value < last)),
                   F.count_if((value == last) & (value > first)))


def exact_quantiles(rows: DataFrame, wanted: list[tuple[str, float]]) -> list[float | None]:
    """The interpolated quantile of every (column, share) of ``wanted``, equal to ``percentile``.

    NULL values don't count, and NaN sorts after all numbers. A column without
    values gives None. ``rows`` are read several times (five for a billion
    rows), so pass a stored table rather than one that is costly to compute.
    """
    if not wanted:
        return []
    columns = list(dict.fromkeys(column for column, _ in wanted))
    number = {column: F.col(f"`{column}`").cast("double") for column in columns}
    sizes = dict(zip(columns, rows.agg(F.array(*[
        F.struct(F.count(value).alias("values"), F.count_if(F.isnan(value)).alias("nans"))
        for value in number.values()])).first()[0]))
    searches: dict[tuple[str, int], _Search] = {}
    for column, share in wanted:
        values, nans = sizes[column]
        place = share * (values - 1)
        for rank in {math.floor(place), math.ceil(place)} if values else ():
            searches[column, rank] = _Search(column, rank, values - nans,
                                             value=math.nan if rank >= values - nans else None)
    while open_ := [search for search in searches.values() if search.value is None]:
        few = [search for search in open_ if search.rows <= SORTED_VALUES]
        many = [search for search in open_ if search.rows > SORTED_VALUES]
        found = rows.agg(*[F.sort_array(F.collect_list(search.candidates()))[search.rank] for search in few],
                         *map(_propose, many)).first()
        for search, value in zip(few, found):
            search.value = value
        if many:
            bounds = found[len(few):]
            counts = rows.agg(*[_count(search, *pair) for search, pair in zip(many, bounds)]).first()
            for search, pair, count in zip(many, bounds, counts):
                search.narrow(*pair, count)
    return [_between(searches, column, share * (sizes[column][0] - 1)) if sizes[column][0] else None
            for column, share in wanted]


def _between(searches: dict[tuple[str, int], _Search], column: str, place: float) -> float:
    low, high = math.floor(place), math.ceil(place)
    first, last = searches[column, low].value, searches[column, high].value
    return first if first == last or low == high else (high - place) * first + (place - low) * last
