"""Stations reported for several cities."""

from __future__ import annotations

import datetime as dt

from stratus import schemas
from stratus.plans import reports


def test_shared_stations_read_the_snapshots_once(spark):
    def row(station, city, distance, day, extracted):
        values = {"id": station, "name": "n", "distance": distance, "datetime": dt.date(2024, 1, day),
                  "city": city, "extraction_date": extracted}
        return tuple(values.get(name) for name in schemas.names(schemas.RAW_STATIONS_FIELDS))

    rows = [row("a", "P", 2.0, 1, 10), row("a", "P", 1.0, 1, 10), row("a", "Q", 5.0, 1, 10), row("a", "Q", None, 2, 10),
            row("a", "P", 3.0, 2, 11), row("b", "P", 1.0, 1, 10), row(None, "P", 1.0, 1, 10), row(None, "Q", 1.0, 1, 10)]
    shared = reports.shared_stations(spark.createDataFrame(rows, schemas.ddl(schemas.RAW_STATIONS_FIELDS)))
    plan = shared._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan and plan.count("Scan") == 1
    assert sorted(tuple(r) for r in shared.collect()) == [("a", "P", 1.0, 3.0, 3, 1), ("a", "Q", 5.0, 5.0, 2, 1)]
