"""Removal of passages that occur more than once, by seed and extend.

A passage is repeated when ``window`` consecutive words occur elsewhere too, in
another document or the same one. Each run of ``window`` words has one anchor,
the smallest hash among its short word grams, so equal runs have equal anchors
at equal places. The steps:

1. Find the anchors of all documents and count them; most occur once and drop out.
2. Extend every repeated anchor to the left and right, to all the runs it is
   the anchor of, and find those that occur twice.
3. Merge overlapping runs into maximal repeats and cut them out.

Runs are grouped by anchor, a few rows per passage and copy, never pairs of
copies. Anchors with more than ``MAX_GROUP`` occurrences don't go to one task:
their runs are counted with partial sums and joined back.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

from stratus.llm.batches import add_columns, as_documents, column, field_of, saved, texts_of
from stratus.llm.decontamination import winnow
from stratus.llm.words import split_words, window_hashes

WINDOW = 35
GRAM = 8
MAX_GROUP = 100_000


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def _emit(rows: DataFrame, schema: str, extract: Callable[[pa.RecordBatch, int], list[pa.Array] | None]) -> DataFrame:
    """Turn each row into any number of rows, given as arrays of equal length."""
    names = [part.split()[0] for part in schema.split(", ")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [arrays for row in range(batch.num_rows) if (arrays := extract(batch, row))]
            if found:
                yield pa.RecordBatch.from_arrays([pa.concat_arrays(parts) for parts in zip(*found)], names=names)

    return rows.mapInArrow(run, schema)


def find_anchors(rows: DataFrame, text: str, window: int, gram: int) -> DataFrame:
    """The anchors (``seed``) of each text's runs, with their first word."""
    def extract(batch: pa.RecordBatch, row: int) -> list[pa.Array] | None:
        grams = window_hashes(split_words((batch.column("document")[row][text].as_py() or "").encode())[0], gram)
        places = winnow(grams, window - gram + 1)
        if len(places):
            return [pa.array(np.full(len(places), batch.column("key")[row].as_py())), _signed(grams[places]),
                    pa.array(places.astype(np.int32))]

    return _emit(rows, "key long, seed long, place int", extract)


def extend_anchors(rows: DataFrame, text: str, window: int, gram: int) -> DataFrame:
    """Hashes of all the runs that belong to the anchors at ``places``, one row per anchor."""
    def extract(batch: pa.RecordBatch, row: int) -> list[pa.Array] | None:
        words = split_words((batch.column("document")[row][text].as_py() or "").encode())[0]
        grams, runs = window_hashes(words, gram), window_hashes(words, window)
        spans = np.lib.stride_tricks.sliding_window_view(grams, window - gram + 1)
        owners = spans.argmin(axis=1) + np.arange(len(runs))
        first = np.flatnonzero(np.diff(owners, prepend=-1))
        end = np.append(first[1:], len(owners))
        wanted = np.isin(owners[first], batch.column("places")[row].values.to_numpy())
        first, end = first[wanted], end[wanted]
        lengths = end - first
        offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
        inside = np.repeat(first - offsets[:-1], lengths) + np.arange(offsets[-1])
        return [pa.array(np.full(len(first), batch.column("key")[row].as_py())), _signed(grams[owners[first]]),
                pa.array(first.astype(np.int32)), pa.ListArray.from_arrays(pa.array(offsets), _signed(runs[inside]))]

    return _emit(rows, "key long, seed long, first int, runs array<long>", extract)


def find_repeats(rows: DataFrame, text: str, window: int, gram: int, max_group: int) -> DataFrame:
    """The repeated runs of documents with a ``key``: rows of ``key``, ``first`` and a bit mask.

    Bit n of ``repeated`` is set when the run that starts at word ``first + n`` occurs elsewhere.
    """
    seeds = find_anchors(rows, text, window, gram)
    # Written first, so that the join below can split the rows of a frequent anchor over several tasks.
    shared = saved(seeds.groupBy("seed").count().where("count >= 2")
                   .select("seed", (F.col("count") > max_group).alias("crowded")))
    places = seeds.join(shared, "seed").groupBy("key").agg(
        F.collect_set(F.when(~F.col("crowded"), F.col("place"))).alias("usual"),
        F.collect_set(F.when(F.col("crowded"), F.col("place"))).alias("crowded"))

    def runs_of(kind: str) -> DataFrame:
        chosen = places.where(F.size(kind) > 0).select("key", F.col(kind).alias("places"))
        return extend_anchors(rows.join(chosen.hint("shuffle_hash"), "key"), text, window, gram)

    def marks(runs: DataFrame) -> DataFrame:
        bit = F.expr("shiftleft(1L, offset)")
        return runs.groupBy("seed", "key", "first").agg(F.bit_or(bit).alias("repeated")).drop("seed")

    unpacked = ["seed", "key", "first", F.posexplode("runs").alias("offset", "run")]
    same = Window.partitionBy("seed", "run")
    usual = (runs_of("usual").repartition("seed").select(*unpacked)
             .withColumn("copies", F.count(F.lit(1)).over(same)).where("copies >= 2"))
    crowded = runs_of("crowded").select(*unpacked)
    copied = crowded.groupBy("seed", "run").count().where("count >= 2").select("seed", "run")
    return marks(usual).unionByName(marks(crowded.join(copied, ["seed", "run"])))


def remove_repeated_passages(documents: DataFrame, text: str = "text", window: int = WINDOW, gram: int = GRAM,
                             max_group: int = MAX_GROUP) -> DataFrame:
    """Remove every word covered by ``window`` consecutive words that occur anywhere else.

    All copies of a passage go, the first one included. Words are runs of
    anything but ASCII blanks, compared as written. Returns the document (a
    struct, unchanged), ``kept_text`` (the words left, joined by one blank),
    ``n_words`` and ``n_removed``. Null and empty texts have no words; texts
    shorter than ``window`` stay whole. Repeated rows are copies of each other.
    """
    rows = as_documents(documents).select(F.xxhash64("document").alias("key"), "document")
    spans = (find_repeats(rows, text, window, gram, max_group).groupBy("key")
             .agg(F.collect_list(F.struct("first", "repeated")).alias("repeats")))

    def cut(batch: pa.RecordBatch) -> list:
        kept_texts, counts, removed = [], [], []
        repeats = batch.column("repeats")
        for row, value in enumerate(texts_of(field_of(batch, text))):
            words = value.split()
            keep = np.ones(len(words), dtype=bool)
            if repeats[row].is_valid:
                found = repeats[row].values
                masks = found.field("repeated").to_numpy()[:, None] >> np.arange(window - gram + 1) & 1
                which, offset = np.nonzero(masks)
                edges = np.zeros(len(words) + 1, dtype=np.int64)
                starts = found.field("first").to_numpy()[which] + offset
                np.add.at(edges, starts, 1)
                np.add.at(edges, starts + window, -1)
                keep = np.cumsum(edges[:-1]) == 0
            kept_texts.append(b" ".join(compress(words, keep.tolist())).decode())
            counts.append(len(words))
            removed.append(int(len(words) - keep.sum()))
        return [kept_texts, counts, removed]

    columns = StructType([column("kept_text", StringType()), column("n_words", LongType()),
                          column("n_removed", LongType())])
    return add_columns(rows.join(spans.hint("shuffle_hash"), "key", "left"), columns, cut).drop("key", "repeats")
