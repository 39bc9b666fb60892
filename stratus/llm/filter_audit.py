"""How quality filters interact: what each of them removes in every possible order.

A document fails any of five filters:

* A: it has fewer than 200 words;
* B: fewer than half of its words are distinct;
* C: more than 2 % of its characters are capitals A-Z;
* D: it holds one of ``# $ % & * |``;
* E: a document with a smaller id has the same text.

Failures are counted per part of the corpus and set of failed filters, at most 32
sets for each part. The counts of a part form a decision diagram: one level for each
filter, a branch for passing and one for failing, and on every node the number
of documents below it. Exchanging two neighbouring levels gives the diagram of
another order, so 119 exchanges visit all 120 orders. In each of them, the path that
passes every filter tells what each step removes and keeps.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, StructType

from stratus.llm.batches import add_columns, as_documents, column, field_of, texts_of
from stratus.llm.words import split_words

FILTERS = "ABCDE"
MIN_WORDS = 200
MIN_DISTINCT_PERCENT = 50
MAX_CAPITALS_PERCENT = 2
MARKS = b"#$%&*|"

REPORT = ("part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
          "good_lost long, toxic_lost long, shapley long")

_DUPLICATE = 1 << FILTERS.index("E")


def failures(text: bytes) -> int:
    """The filters A to D that a text fails, as bits in the order of ``FILTERS``."""
    words = split_words(text)[0]
    data = np.frombuffer(text, dtype=np.uint8)
    capitals = np.count_nonzero((data >= 65) & (data <= 90))
    characters = np.count_nonzero((data & 0xC0) != 0x80)
    failed = (len(words) < MIN_WORDS, 100 * len(np.unique(words)) < MIN_DISTINCT_PERCENT * len(words),
              100 * capitals > MAX_CAPITALS_PERCENT * characters, any(mark in text for mark in MARKS))
    return sum(1 << place for place, fails in enumerate(failed) if fails)


def failed_filters(documents: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """Add ``failed``, the bits of all filters that a document fails, to the column ``document``.

    A null text counts as empty. A document without an id has no smaller id beside
    it and makes no other one a repeat.
    """
    def compute(batch: pa.RecordBatch) -> list:
        texts = texts_of(field_of(batch, text))
        return [[failures(value) for value in texts],
                [hashlib.blake2b(value, digest_size=16).digest() for value in texts]]

    judged = add_columns(as_documents(documents), StructType([column("failed", IntegerType()),
                                                              column("digest", BinaryType())]), compute)
    others = [F.col(f"document.`{name}`").alias(name) for name in documents.columns if name != text]
    narrow = judged.select(F.struct(*others).alias("document"), "failed", "digest",
                           F.col(f"document.`{doc_id}`").alias("id"))
    # The join has the id in its key, so that many copies of one text spread over all tasks.
    first = narrow.groupBy("digest").agg(F.min("id").alias("id")).withColumn("first", F.lit(True))
    repeated = F.col("id").isNotNull() & F.col("first").isNull()
    return narrow.join(first, ["digest", "id"], "left").select(
        "document", (F.col("failed") + F.when(repeated, _DUPLICATE).otherwise(0)).alias("failed"))


def exchanges(levels: int) -> Iterator[int]:
    """Places whose neighbours to exchange in turn, so that every order of ``levels`` items comes up once."""
    if levels < 2:
        return
    leftward = True
    for place in (*exchanges(levels - 1), None):
        yield from range(levels - 2, -1, -1) if leftward else range(levels - 1)
        if place is not None:
            yield place + leftward
        leftward = not leftward


def node(passing: tuple, failing: tuple) -> tuple:
    """A diagram node: the sums of the counts below it, and its two branches."""
    return tuple(a + b for a, b in zip(passing[0], failing[0])), passing, failing


def diagram(counts: dict[int, tuple], levels: int = len(FILTERS), failed: int = 0, level: int = 0) -> tuple:
    """The diagram of counts that are given for each set of failed filters."""
    if level == levels:
        return (counts.get(failed, (0, 0, 0)),)
    return node(diagram(counts, levels, failed, level + 1), diagram(counts, levels, failed | 1 << level, level + 1))


def exchange(top: tuple, level: int) -> tuple:
    """The diagram with ``level`` and the one below it exchanged."""
    _, passing, failing = top
    if level:
        return node(exchange(passing, level - 1), exchange(failing, level - 1))
    return node(node(passing[1], failing[1]), node(passing[2], failing[2]))


def steps(top: tuple) -> list[tuple[tuple, tuple]]:
    """What is kept after each level and what it removes, on the path that passes all of them."""
    path = [top]
    while len(path[-1]) > 1:
        path.append(path[-1][1])
    return [(below[0], above[2][0]) for above, below in pairwise(path)]


def orders(counts: dict[int, tuple]) -> Iterator[tuple[str, list]]:
    """Every order of the filters with its steps."""
    order, top = list(FILTERS), diagram(counts)
    yield "".join(order), steps(top)
    for place in exchanges(len(FILTERS)):
        order[place], order[place + 1] = order[place + 1], order[place]
        top = exchange(top, place)
        yield "".join(order), steps(top)


def audit_part(rows: pd.DataFrame) -> pd.DataFrame:
    """The report on one part from its counts (``failed``, ``documents``, ``good``, ``toxic``)."""
    counts = {int(row.failed): (int(row.documents), int(row.good), int(row.toxic)) for row in rows.itertuples()}
    found = dict(orders(counts))
    first, last, total = {}, {}, dict.fromkeys(FILTERS, 0)
    for order, path in found.items():
        first[order[0]], last[order[-1]] = path[0][1][0], path[-1][1][0]
        for name, (_, removed) in zip(order, path):
            total[name] += removed[0]
    # All failing documents are removed by a filter in first place, and in last place only those that fail no other.
    return pd.DataFrame([
        (rows["part"].iloc[0], order, step, kept[0], removed[0], first[name] - removed[0], last[name], removed[1],
         removed[2], total[name])
        for order, path in found.items() for step, (name, (kept, removed)) in enumerate(zip(order, path), 1)],
        columns=[field.split()[0] for field in REPORT.split(", ")])


def audit_filters(documents: DataFrame, labels: DataFrame, text: str = "text", part: str = "source",
                  doc_id: str = "doc_id") -> DataFrame:
    """What every filter removes at every step of all 120 orders, for each part of the corpus.

    ``labels`` has ``doc_id``, ``quality`` and ``toxic``; a document that has several
    labels counts as good or toxic if any of them says so. One row per part, order
    and step: documents ``kept`` after the step and ``removed`` in it, ``redundant``
    (they fail this filter but were removed before), ``unique_fails`` (they fail
    only this filter), ``good_lost`` and ``toxic_lost`` among the removed, and
    ``shapley``, what the filter removes in all orders together. Documents without a
    part form the part ''. An empty table gives no rows.
    """
    marks = labels.groupBy(F.col("doc_id").alias("id")).agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    judged = failed_filters(documents.select(*dict.fromkeys([doc_id, part, text])), text, doc_id).select(
        F.col(f"document.`{doc_id}`").alias("id"), F.coalesce(F.col(f"document.`{part}`").cast("string"), F.lit("")).alias("part"),
        "failed")
    counts = judged.join(marks, "id", "left").groupBy("part", "failed").agg(
        F.count("*").alias("documents"), F.sum(F.coalesce("good", F.lit(0))).alias("good"),
        F.sum(F.coalesce("toxic", F.lit(0))).alias("toxic"))
    return counts.groupBy("part").applyInPandas(audit_part, REPORT)
