"""Phrases whose words occur together more often than chance, found with Rabin-Karp fingerprints.

Texts are cut into pieces at punctuation and line ends, and pieces into words. Running
sums of word hashes times powers of a base give the fingerprint of any run of words
by one subtraction, for all runs of a text at once.

A phrase can only be frequent if its parts are. So three readings of the corpus count words, pairs
of frequent words, and triples of frequent pairs, and a fourth one counts all runs of up to
five words that are left, with a pointer to one occurrence of each. The first three share
out their counts over 2^30 counters and keep one bit for every 8 of them: a table of 16 MB,
whatever the corpus. Runs that share a bit with a frequent one are let through, and the exact
counts of the last reading decide. Only frequent runs are then read from the text
their pointer names; all else travels as hashes.

Runs with the same fingerprint but different text are told apart by a second hash of their
words, in the tasks and in the shuffle.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratus.llm.batches import as_documents, field_of, saved, texts_of
from stratus.llm.words import mix, split_words
from stratus.operators import materialize

MIN_COUNT = 100
MAX_WORDS = 5
PHRASES_PER_LANGUAGE = 2000
# Counters of the first readings: so many ranges, which tasks add up one at a time, of so many counters each.
RANGES = 1 << 10
RANGE_SIZE = 1 << 20
COUNTERS_PER_BIT = 8
NO_LANGUAGE = "und"

# Punctuation and line ends, which no phrase spans, and the blanks between words.
PIECE_ENDS = np.zeros(256, dtype=bool)
PIECE_ENDS[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
SEPARATORS = PIECE_ENDS.copy()
SEPARATORS[[0x20, 0x09]] = True
_PIECE_END = re.compile(rb"[.,;:!?\n-\r]")

# Bytes of text that are hashed at a time.
_CHUNK = 1 << 21
_BASE = 0x9FB21C651E98DF25
_SECOND = np.uint64(0xD6E8FEB86659FD93)


def _powers(base: int, size: int) -> np.ndarray:
    factors = np.full(size, base, dtype=np.uint64)
    factors[:1] = 1
    return np.cumprod(factors)


class Runs:
    """The words of a text and the fingerprints of its runs of words."""

    def __init__(self, text: bytes, seed: int, fingerprint_bits: int = 64):
        hashes, self.starts, self.ends = split_words(text, SEPARATORS, lower=True)
        self.pieces = np.cumsum(PIECE_ENDS[np.frombuffer(text, dtype=np.uint8)], dtype=np.int32)[self.starts]
        self.seed, self.shift = np.uint64(seed), np.uint64(64 - fingerprint_bits)
        powers = _powers(_BASE, len(hashes))
        self.inverses = _powers(pow(_BASE, -1, 2**64), len(hashes))
        self.sums = [np.concatenate([[np.uint64(0)], np.cumsum(values * powers)])
                     for values in (hashes, mix(hashes ^ _SECOND))]

    def fingerprints(self, first: np.ndarray, length: int) -> np.ndarray:
        """Fingerprints of the runs of ``length`` words that start at the words ``first``."""
        return self._hash(self.sums[0], first, length) >> self.shift

    def _hash(self, sums: np.ndarray, first: np.ndarray, length: int) -> np.ndarray:
        return mix((sums[first + length] - sums[first]) * self.inverses[first] + self.seed)

    def known(self, tables: list[np.ndarray]) -> Iterator[tuple[int, np.ndarray]]:
        """For each length, the first words of the runs that are in the table of their length, as are all their parts.

        ``tables`` starts with that of single words; lengths without one only depend on their parts.
        """
        first = np.arange(len(self.starts))
        for length in range(1, MAX_WORDS + 1):
            if length > 1:
                marked = np.zeros(len(self.starts) + 1, dtype=bool)
                marked[first] = True
                first = first[marked[first + 1]]
            if length == 2:
                first = first[self.pieces[first] == self.pieces[first + 1]]
            if length <= len(tables):
                first = first[passes(tables[length - 1], self.fingerprints(first, length))]
            yield length, first

    def summed(self, first: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Distinct runs: fingerprint, second hash, count and the first word of one occurrence.

        A run that only shares the fingerprint of another one gets rows of its own.
        """
        values, second = self.fingerprints(first, length), self._hash(self.sums[1], first, length)
        _, example, inverse = np.unique(values, return_index=True, return_inverse=True)
        same = second == second[example][inverse]
        rows = np.concatenate([example, np.flatnonzero(~same)])
        counts = np.ones(len(rows), dtype=np.int64)
        counts[:len(example)] = np.bincount(inverse[same], minlength=len(example))
        return values[rows], second[rows], counts, first[rows]


def chunks(batch: pa.RecordBatch, text: str, language: str) -> Iterator[tuple[str, int, bytes, np.ndarray, int]]:
    """The texts of a batch by language, joined by line ends and cut where pieces end.

    Yields the language, a seed for its fingerprints, the text, the rows of the batch in their
    order with the first byte of each, and the place of the chunk among these bytes.
    """
    languages = np.array([NO_LANGUAGE if value is None else value for value in field_of(batch, language).to_pylist()],
                         dtype=object)
    texts = texts_of(field_of(batch, text))
    for name in dict.fromkeys(languages):
        rows = np.flatnonzero(languages == name)
        starts = np.cumsum([0, *[len(texts[row]) + 1 for row in rows[:-1]]])
        joined = b"\n".join([texts[row] for row in rows])
        seed = int.from_bytes(hashlib.blake2b(name.encode(), digest_size=8).digest())
        begin = 0
        while begin < len(joined):
            cut = _PIECE_END.search(joined, begin + _CHUNK)
            end = cut.end() if cut else len(joined)
            yield name, seed, joined[begin:end], np.stack([rows, starts]), begin
            begin = end


def counter_of(fingerprints: np.ndarray) -> np.ndarray:
    """The number of the counter of each fingerprint."""
    return (fingerprints & np.uint64(RANGES * RANGE_SIZE - 1)).astype(np.uint32)


def passes(table: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
    """Whether the bit of each fingerprint is set."""
    places = counter_of(fingerprints) // np.uint32(COUNTERS_PER_BIT)
    return (table[places >> np.uint32(3)] >> (places & np.uint32(7)).astype(np.uint8) & 1).astype(bool)


def frequent_runs(documents: DataFrame, text: str, language: str, tables: list, min_count: int,
                  fingerprint_bits: int) -> np.ndarray:
    """The table of runs that are one word longer than those of the last of the broadcast ``tables``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.empty(0, dtype=np.uint32)]
            for _, seed, chunk, _, _ in chunks(batch, text, language):
                runs = Runs(chunk, seed, fingerprint_bits)
                length, first = next(islice(runs.known([table.value for table in tables]), len(tables), None))
                found.append(counter_of(runs.fingerprints(first, length)))
            counters, counts = np.unique(np.concatenate(found), return_counts=True)
            ranges, starts = np.unique(counters // np.uint32(RANGE_SIZE), return_index=True)
            places, counts = counters % np.uint32(RANGE_SIZE), counts.astype(np.uint32)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ranges.astype(np.int32)),
                 *[pa.array([part.tobytes() for part in np.split(values, starts[1:])][:len(ranges)], pa.binary())
                   for values in (places, counts)]], names=["range", "places", "counts"])

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*[column.to_pylist() for column in batch.columns]))
        for number, parts in groupby(rows, key=itemgetter(0)):
            counters = np.zeros(RANGE_SIZE, dtype=np.uint64)
            for _, places, counts in parts:
                counters[np.frombuffer(places, dtype=np.uint32)] += np.frombuffer(counts, dtype=np.uint32)
            frequent = np.packbits(counters >= min_count).view(f"u{COUNTERS_PER_BIT // 8}") != 0
            yield pa.RecordBatch.from_arrays([pa.array([number], pa.int32()),
                                              pa.array([np.packbits(frequent, bitorder="little").tobytes()])],
                                             names=["range", "bits"])

    summed = (documents.mapInArrow(count, "range int, places binary, counts binary").repartition("range")
              .sortWithinPartitions("range").mapInArrow(add_up, "range int, bits binary"))
    table = np.zeros((RANGES, RANGE_SIZE // COUNTERS_PER_BIT // 8), dtype=np.uint8)
    for number, bits in summed.collect():
        table[number] = np.frombuffer(bits, dtype=np.uint8)
    return table.reshape(-1)


def count_phrases(documents: DataFrame, text: str, language: str, tables: list, fingerprint_bits: int) -> DataFrame:
    """Counts of all runs that the broadcast tables let through, with a pointer to an occurrence.

    The pointer is the ``key`` of a document and the bytes of its text from ``begin`` to ``end``.
    The row of length 0 has the number of all words of a language.
    """
    numbers = ["length", "fingerprint", "second", "count", "key", "begin", "end"]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column("key").to_numpy()
            for name, seed, chunk, (rows, offsets), place in chunks(batch, text, language):
                runs = Runs(chunk, seed, fingerprint_bits)
                found = [np.array([[0, 0, 0, len(runs.starts), 0, 0, 0]])]
                for length, first in runs.known([table.value for table in tables]):
                    values, second, counts, first = runs.summed(first, length)
                    begin, end = place + runs.starts[first], place + runs.ends[first + length - 1]
                    source = np.searchsorted(offsets, begin, side="right") - 1
                    found.append(np.stack([np.full(len(first), length), values.view(np.int64), second.view(np.int64),
                                           counts, keys[rows[source]], begin - offsets[source], end - offsets[source]],
                                          axis=1))
                table = np.concatenate(found)
                yield pa.RecordBatch.from_arrays([pa.array([name] * len(table), pa.string()),
                                                  *[pa.array(column) for column in table.T.copy()]],
                                                 names=["language", *numbers])

    return documents.mapInArrow(count, "language string, " + ", ".join(f"{name} long" for name in numbers))


def read_phrases(documents: DataFrame, frequent: DataFrame, text: str) -> DataFrame:
    """The words of frequent runs (``language``, ``length``, ``count``, ``phrase``), read where their pointers say."""
    wanted = materialize(documents.sparkSession, frequent.groupBy("at.key").agg(
        F.collect_list(F.struct("language", "length", "count", "at")).alias("runs")), "phrase-pointers")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(run["language"], run["length"], run["count"],
                      b" ".join(value[run["at"]["begin"]:run["at"]["end"]].lower().split()).decode())
                     for value, runs in zip(texts_of(field_of(batch, text)), batch.column("runs").to_pylist())
                     for run in runs]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(values) for values in zip(*found)],
                                                 names=["language", "length", "count", "phrase"])

    # Rows of the table that are equal in all columns share a key and give the same phrases.
    return (documents.join(wanted, "key").select("document", "runs")
            .mapInArrow(read, "language string, length long, count long, phrase string").distinct())


def _part(first: int | Column, size: Column) -> Column:
    return F.array_join(F.slice("words", first, size), " ")


def _exact(*factors: Column) -> Column:
    """The product of two whole numbers of up to 18 digits."""
    return factors[0].cast("decimal(19,0)") * factors[1].cast("decimal(18,0)")


def score_phrases(phrases: DataFrame, totals: DataFrame) -> DataFrame:
    """Score phrases of two words and more by their weakest cut, without those that a longer one explains.

    Both parts of every cut are phrases too, since they are at least as frequent.
    """
    def counts(part: str, count: str) -> DataFrame:
        return phrases.select("language", F.col("phrase").alias(part), F.col("count").alias(count))

    longer = phrases.where("length > 1").withColumn("words", F.split("phrase", " "))
    k = F.col("k")
    cuts = (longer.withColumn("k", F.explode(F.sequence(F.lit(1).cast("long"), F.col("length") - 1)))
            .withColumn("left", _part(1, k.cast("int"))).withColumn("right", _part((k + 1).cast("int"), (F.col("length") - k).cast("int")))
            .join(counts("left", "l"), ["language", "left"]).join(counts("right", "r"), ["language", "right"])
            .join(totals, "language"))
    # Whatever holds a phrase at every occurrence also holds one of its extensions by a single word.
    covered = cuts.select("language", F.explode(F.array(
        F.when((k == F.col("length") - 1) & (F.col("l") == F.col("count")), F.col("left")),
        F.when((k == 1) & (F.col("r") == F.col("count")), F.col("right")))).alias("phrase")).where("phrase IS NOT NULL")
    cuts = cuts.withColumn("above", _exact(1000 * F.col("count"), F.col("n"))).withColumn("below", _exact(F.col("l"), F.col("r")))
    weakest = cuts.groupBy("language", "phrase", "count", "n").agg(
        F.min(F.struct(F.expr("above div below").alias("score"), "k", "l", "r")).alias("cut"))
    return weakest.join(covered.distinct(), ["language", "phrase"], "left_anti").select(
        "language", "phrase", F.col("count").alias("a"), "cut.l", "cut.r", "n", "cut.score")


def find_collocations(documents: DataFrame, text: str = "text", language: str = "lang", min_count: int = MIN_COUNT,
                      fingerprint_bits: int = 64) -> DataFrame:
    """All phrases of two to five words that occur at least ``min_count`` times in a language, with scores.

    Words are lower-cased in A-Z, and every occurrence within a piece counts, overlaps
    included. Columns: ``language`` (NULL is ``und``), ``phrase``, its count ``a``, the counts
    ``l`` and ``r`` of the parts of its weakest cut, the number ``n`` of words of the language
    and ``score``, the whole part of 1000 * a * n / (l * r), which is 1000 if the parts meet by
    chance. Of equally weak cuts the first counts. A phrase that only occurs inside
    a longer one is left out. Null and empty texts have no words. Rows that repeat each other all
    count. An empty table has no phrases. Shorter fingerprints change the work, never the result.
    """
    spark = documents.sparkSession
    rows = as_documents(documents).withColumn("key", F.xxhash64("document"))
    tables = []
    for _ in range(3):
        tables.append(spark.sparkContext.broadcast(
            frequent_runs(rows, text, language, tables, min_count, fingerprint_bits)))
    counted = saved(count_phrases(rows, text, language, tables, fingerprint_bits)
                    .groupBy("language", "length", "fingerprint", "second")
                    .agg(F.sum("count").alias("count"), F.min(F.struct("key", "begin", "end")).alias("at"))
                    .where((F.col("length") == 0) | (F.col("count") >= min_count)))
    # As stored tables these have a known size, by which Spark decides whether to broadcast them.
    totals = materialize(spark, counted.where("length = 0").select("language", F.col("count").alias("n")), "word-totals")
    return score_phrases(saved(read_phrases(rows, counted.where("length > 0"), text)), totals)


def top_collocations(collocations: DataFrame, limit: int = PHRASES_PER_LANGUAGE) -> DataFrame:
    """The first ``limit`` phrases of each language by score, count and text, with their ``rank`` from 1."""
    order = Window.partitionBy("language").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return collocations.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= limit)
