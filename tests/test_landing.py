"""Landing in NDJSON and CSV round-trips every value; batches union by column name."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from stratus import schemas
from stratus.session import new_work_dir
from stratus.sources import landing
from stratus.sources.tables import read_locations_seed
from tests.compare import assert_same_rows, spark_rows
from tests.rows import weather_df, weather_row


def _odd_rows(spark):
    # Made-up rows with commas, quotes, line breaks, accents, blanks, NULLs and arrays.
    return weather_df(spark, [
        weather_row('Ilha "Grande",RJ,Brasil', "2024-01-01", 1, conditions="Rain, Overcast", description="a,b\nc",
                    preciptype=["rain", None], stations=[]),
        weather_row("São José ,SC,Brasil", "2024-01-02", 2, conditions="", description=None, preciptype=None,
                    stations=None, icon="  padded  ", tempmax=-0.0, tempmin=1e-300, temp=123456789.123456789),
        weather_row("Zürich,ZH,Schweiz", "2024-01-03", 3, conditions=None, preciptype=[], stations=["S1", "S1"],
                    source=""),
    ])


def test_ndjson_and_csv_round_trip(spark):
    rows = _odd_rows(spark)
    work = new_work_dir(spark, "test-landing")
    for fmt in ("json", "csv"):
        path = os.path.join(work, fmt)
        landing.write_rows(rows, path, landing.WEATHER, fmt)
        back = landing.read_rows(spark, path, landing.WEATHER, fmt)
        assert back.exceptAll(rows).count() == 0 and rows.exceptAll(back).count() == 0, fmt
        assert_same_rows(spark_rows(back), spark_rows(rows), fmt)


def test_compressed_round_trip_counts_unmatched_rows(spark):
    rows = _odd_rows(spark)
    work = new_work_dir(spark, "test-compressed")
    for fmt in ("json", "csv"):
        path = os.path.join(work, fmt)
        landing.write_rows(rows, path, landing.WEATHER, fmt, compression="gzip")
        assert all(name.endswith(".gz") for name in os.listdir(path) if name.startswith("part-"))
        back = landing.read_rows(spark, path, landing.WEATHER, fmt)
        assert landing.unmatched_rows(back, rows) == 0, fmt
        # A surplus copy and a value that moved to a neighbouring NULL column both count.
        assert landing.unmatched_rows(back.unionByName(back), rows) == 3, fmt
        moved = back.withColumns({"icon": F.col("source"), "source": F.col("icon")})
        assert landing.unmatched_rows(moved, rows) == rows.where("NOT icon <=> source").count() > 0, fmt


def test_several_copies_are_compared_in_one_pass(spark, monkeypatch):
    rows = _odd_rows(spark)
    rows = rows.unionByName(rows)
    short, other = rows.limit(5), rows.withColumn("tempmax", F.lit(7.5))
    digests, row_digest = [], landing.row_digest
    monkeypatch.setattr(landing, "row_digest", lambda table: digests.append(table) or row_digest(table))
    # A value that differs, a missing row, a surplus copy of every row, and no rows at all.
    found = landing.unmatched_rows([other, short, rows.unionByName(rows), rows.limit(0)], rows)
    assert found == (6, [(6, 6), (5, 0), (12, 6), (0, 0)]) and len(digests) == 5
    assert landing.unmatched_rows([rows.limit(0)], rows.limit(0)) == (0, [(0, 0)])


def test_batches_replace_only_their_own_id(spark):
    root = new_work_dir(spark, "test-batches")
    a = _odd_rows(spark).withColumn("batch_id", F.lit("20240101_20240103"))
    b = _odd_rows(spark).limit(1).withColumn("batch_id", F.lit("20240104_20240106"))
    landing.write_batches(a, root, landing.WEATHER)
    landing.write_batches(b, root, landing.WEATHER)
    assert landing.read_batches(spark, root, landing.WEATHER).count() == 4
    landing.write_batches(a.limit(1), root, landing.WEATHER)
    assert landing.read_batches(spark, root, landing.WEATHER).count() == 2


def test_union_by_name_fills_missing_columns(spark):
    rows = _odd_rows(spark)
    a = rows.drop("dew", "description")
    a = a.select(*reversed(a.columns))
    stacked = landing.union_batches([a, rows], schemas.RAW_WEATHER_FIELDS)
    assert stacked.columns == schemas.names(schemas.RAW_WEATHER_FIELDS)
    # All three rows of the first batch lack the column; two rows of the second hold NULL themselves.
    assert stacked.count() == 6 and stacked.where(F.col("description").isNull()).count() == 5
    assert stacked.where(F.col("dew").isNull()).count() == 3


def test_seed_reader_keeps_names_exactly(spark):
    work = new_work_dir(spark, "test-seed")
    path = os.path.join(work, "cities.csv")
    # Made-up seed file: composed and decomposed accents, trailing blank, quoted comma, NULL state, repeat.
    text = ('city,state,country\n"São Paulo",SP,Brasil\nSão Paulo,SP,Brasil\nNatal ,RN,Brasil\n'
            '"Foz, do Iguaçu",PR,Brasil\nCuiabá,,Brasil\n"São Paulo",SP,Brasil\n')
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    got = [tuple(r) for r in read_locations_seed(spark, path).collect()]
    assert got == [("São Paulo", "SP", "Brasil"), ("São Paulo", "SP", "Brasil"), ("Natal ", "RN", "Brasil"),
                   ("Foz, do Iguaçu", "PR", "Brasil"), ("Cuiabá", None, "Brasil"), ("São Paulo", "SP", "Brasil")]
