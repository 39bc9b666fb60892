"""The fact that a log of incremental runs leaves behind, computed in one pass.

Runs go in order of their logical date, and each sees only rows extracted by
then. What one run sees stays visible to the next, so a successful run replaces
everything stored for the days it covers. The last successful run covering a day
therefore decides all its rows, and no run has to be carried out:

1. Every day is summed up by the runs that first see it, and that first see two
   addresses with the same city name, which is what makes a merge fail.
2. ``covering_runs`` follows the log over these summaries. Their number depends
   on the calendar and the log, not on the observations.
3. Staging is built once. Each day is cut at the time of its run, and its station
   lists are checked against the station dimension of that time.

Rows without an address or a day match no stored key. Every covering run adds
them again to staging, and from there to the fact, and so does the result here.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratus.functions import city_from_address
from stratus.operators import latest_per_key, row_fingerprint, validate_references, version_order
from stratus.plans import star

SEEN = "__seen_by"
RUN = "__run"
COPIES = "__copies"


def _first_seen(raw: DataFrame, cuts: list[int]) -> DataFrame:
    """Add the number of the first run that sees a row; rows that no run sees go.

    ``cuts`` are in ascending order. Every row halves them until one is left, so no row has to move.
    """
    def search(first: int, last: int) -> Column:
        if first == last:
            return F.lit(first)
        middle = (first + last) // 2
        return F.when(F.col("extraction_date") <= F.lit(cuts[middle]), search(first, middle)).otherwise(search(middle + 1, last))

    return raw.where(F.col("extraction_date") <= F.lit(cuts[-1])).withColumn(SEEN, search(0, len(cuts) - 1))


def _day_summaries(seen: DataFrame) -> DataFrame:
    """Per day: the first run that sees it, and for repeated city names the runs that see one and two addresses."""
    addresses = seen.groupBy("datetime", "address").agg(F.min(SEEN).alias(SEEN))
    cities = (addresses.groupBy("datetime", city_from_address("address").alias("city"), SEEN)
              .agg(F.count(F.lit(1)).alias("n"))
              .groupBy("datetime", "city").agg(F.sort_array(F.collect_list(F.struct(SEEN, "n"))).alias("seen")))
    first = F.col("seen")[0]
    second = F.when(first["n"] > 1, first[SEEN]).otherwise(F.get("seen", F.lit(1))[SEEN])
    repeated = F.col("datetime").isNotNull() & F.col("city").isNotNull() & second.isNotNull()
    return cities.groupBy("datetime").agg(
        F.min(first[SEEN]).alias("first"),
        F.collect_set(F.when(repeated, F.struct(first[SEEN].alias("one"), second.alias("two")))).alias("repeated"))


def covering_runs(runs: list, days: Iterable) -> dict:
    """The numbers of the successful runs that cover each day, in order.

    ``runs`` have start_date and end_date; ``days`` have datetime, first and repeated.
    """
    known = {day["datetime"]: day for day in days}
    dates = sorted(date for date in known if date is not None)
    covered: dict = defaultdict(list)
    latest = None
    for number, run in enumerate(runs):
        start, end = run["start_date"], run["end_date"]
        if not covered:
            chosen = list(known)
        elif start is not None and end is not None:
            chosen = dates[bisect_left(dates, start):bisect_right(dates, end)]
        else:
            chosen = dates[bisect_right(dates, latest):] if latest else list(known)
        chosen = [date for date in chosen if known[date]["first"] <= number]
        # A merge fails when a stored key matches two new rows.
        if any(pair["one"] <= covered[date][-1] and pair["two"] <= number
               for date in chosen if date in covered for pair in known[date]["repeated"]):
            continue
        for date in chosen:
            covered[date].append(number)
        latest = max([date for date in (latest, *chosen) if date is not None], default=None)
    return dict(covered)


def _station_versions(raw_stations: DataFrame, cuts: list[int]) -> DataFrame:
    """The station dimension as every run sees it: its rows with the number of the run.

    A snapshot counts from the run that first sees it until a newer one of the same day replaces it.
    Both are found among the snapshots of a station and day, which meet in one shuffle before they are
    sorted: files hold many more short rows than a task should sort.
    """
    order = {f"__order{place}": value for place, value in enumerate(row_fingerprint(raw_stations))}
    seen = (_first_seen(raw_stations, cuts).withColumns(order)
            .select(*star.STATION_KEY, SEEN, "name", "latitude", "longitude", "extraction_date", *order)
            .repartition(*star.STATION_KEY))
    newest = latest_per_key(seen, [*star.STATION_KEY, SEEN], order=[F.desc(name) for name in ("extraction_date", *order)])
    following = F.lead(SEEN, 1, len(cuts)).over(Window.partitionBy(*star.STATION_KEY).orderBy(SEEN))
    spans = newest.select("id", "name", "latitude", "longitude", F.struct(SEEN, (following - 1).alias("last")).alias("span"))
    numbers = F.flatten(F.transform(F.collect_set("span"), lambda span: F.sequence(span[SEEN], span["last"])))
    return (spans.groupBy("id", "name", "latitude", "longitude").agg(F.array_distinct(numbers).alias("runs"))
            .select(F.col("id").alias("station_id"), F.explode("runs").alias(RUN)))


def replay_runs(raw_weather: DataFrame, raw_stations: DataFrame, runs: DataFrame) -> DataFrame:
    """The fact after all ``runs`` (run_id, logical_date, start_date, end_date).

    The first run that sees observations builds from all of them. A run whose
    merge would fail changes nothing. Without runs or visible rows the fact is empty.
    """
    spark = raw_weather.sparkSession
    log = (runs.where("logical_date IS NOT NULL").orderBy("logical_date", "run_id")
           .select(F.unix_millis("logical_date").alias("cut"), "start_date", "end_date").collect())
    cuts = [run["cut"] for run in log] or [-1]
    seen = _first_seen(raw_weather, cuts)
    covered = covering_runs(log, _day_summaries(seen).collect())
    chosen = spark.createDataFrame(
        [(date, number, len(numbers) - place) for date, numbers in covered.items() for place, number in enumerate(numbers)],
        f"day DATE, {RUN} INT, {COPIES} INT")
    unmatched = F.col("address").isNull() | F.col("datetime").isNull()
    visible = (seen.join(chosen, F.col("datetime").eqNullSafe(F.col("day")) & (F.col(SEEN) <= F.col(RUN))
                         & ((F.col(COPIES) == 1) | unmatched))
               .drop("day", SEEN))
    key = [*star.OBSERVATION_KEY, RUN]
    latest = latest_per_key(visible, key, order=version_order(raw_weather, "extraction_date"))
    checked = validate_references(latest, key, "stations", _station_versions(raw_stations, cuts), "station_id",
                                  version_col=RUN)
    repeated = checked.withColumn(COPIES, F.explode(F.sequence(F.lit(1), F.when(unmatched, F.col(COPIES)).otherwise(1))))
    return star.fact_weather(star.project_observations(repeated))
