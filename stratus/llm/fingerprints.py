"""Document fingerprints as homomorphic multiset hashes.

A fingerprint is a wide vector: the sum, modulo powers of two, of vectors hashed
from a document's paragraphs. Sums don't depend on order, so two documents with
the same paragraphs have equal fingerprints, and a paragraph is inserted or
deleted by adding or subtracting its own vector, without reading the rest.

The first numbers identify the paragraphs. The others add up random signs of
short pieces of each paragraph; their distance estimates how much two documents
have in common. Everything here is column expressions.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratus.llm.batches import as_documents, bind

# Sums that identify the paragraphs, each modulo 2**60.
_EXACT = 4
# Sums of signs: three counters 21 bits apart in each number, from two hashes of a piece.
_SIGNS = 42
_PIECE = "[^\\n]{1,32}"
_EXACT_MASK = 2**60 - 1
_SUM_MASK = 2**62 - 1
_COUNTERS = 1 | 1 << 21 | 1 << 42


def _zeros(size: int) -> Column:
    return F.array_repeat(F.lit(0).cast("long"), size)


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text, as an array of ``1 + 4 + 42`` longs: the number of pieces, then the sums.

    Paragraphs end at line feeds. A null text counts as an empty one.
    """
    value = F.coalesce(text, F.lit(""))
    exact = F.aggregate(F.split(value, "\n"), _zeros(_EXACT), lambda total, paragraph: F.array(*[
        (total[n] + F.xxhash64(paragraph, F.lit(n)).bitwiseAND(_EXACT_MASK)).bitwiseAND(_EXACT_MASK)
        for n in range(_EXACT)]))

    def add_piece(total: Column, piece: Column) -> Column:
        half = _SIGNS // 2
        return bind(F.array(F.xxhash64(piece), F.xxhash64(piece, F.lit(1))), lambda hashes: F.array(*[
            (total[n] + F.shiftrightunsigned(hashes[n // half], n % half).bitwiseAND(_COUNTERS)).bitwiseAND(_SUM_MASK)
            for n in range(_SIGNS)]))

    return bind(F.regexp_extract_all(value, F.lit(_PIECE), F.lit(0)), lambda pieces: F.concat(
        F.array(F.size(pieces).cast("long")), exact, F.aggregate(pieces, _zeros(_SIGNS), add_piece)))


def combine(left: Column, right: Column, sign: int = 1) -> Column:
    """Fingerprint of two documents' paragraphs together, or with ``sign=-1`` of ``left`` without ``right``."""
    return F.zip_with(F.zip_with(left, right, lambda a, b: a + sign * b), F.sequence(F.lit(0), F.lit(_EXACT + _SIGNS)),
                      lambda total, n: F.when(n == 0, total).when(n <= _EXACT, total.bitwiseAND(_EXACT_MASK))
                      .otherwise(total.bitwiseAND(_SUM_MASK)))


def as_text(value: Column) -> Column:
    """A fingerprint as a string of hexadecimal digits."""
    return F.array_join(F.transform(value, lambda number: F.lpad(F.hex(number), 16, "0")), "")


def _signs(value: Column) -> Column:
    """Sums of plus and minus one, from the counters of a fingerprint."""
    return F.flatten(F.transform(F.slice(value, 2 + _EXACT, _SIGNS), lambda number: F.array(*[
        2 * F.shiftright(number, 21 * n).bitwiseAND(2**21 - 1 if n < 2 else 2**20 - 1) - value[0] for n in range(3)])))


def likeness(left: Column, right: Column) -> Column:
    """Estimated share (0 to 1) of pieces that two documents have in common; 1 for equal fingerprints."""
    def squares(values: Column) -> Column:
        return F.aggregate(values, F.lit(0.0), lambda total, value: total + value.cast("double") * value)

    def compare(signs: Column) -> Column:
        apart = squares(F.zip_with(signs[0], signs[1], lambda a, b: a - b))
        return 1 - apart / F.greatest(squares(signs[0]) + squares(signs[1]), F.lit(1.0))

    estimate = bind(F.array(_signs(left), _signs(right)), compare)
    return F.when(left == right, 1.0).otherwise(F.least(F.greatest(estimate, F.lit(0.0)), F.lit(1.0)))


def with_next(documents: DataFrame, value: str, order: str) -> DataFrame:
    """Give each document the ``value`` of the next one by ``order``, and the last one that of the first.

    The table is cut into ranges of ``order`` that are small enough for one task
    each; the first rows of each range are also sent to the range before it.
    Returns the document (a struct), ``value`` and ``next_value``. Null orders come first,
    and equal orders follow each other by value. A single row follows itself.
    """
    spark = documents.sparkSession
    ranges = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    place = F.coalesce(F.col(f"`{order}`").cast("double"), F.lit(float("-inf")))
    cuts = documents.select(place.alias("place")).where("place > double('-inf')").approxQuantile(
        "place", [n / ranges for n in range(1, ranges)], 1 / (4 * ranges))
    bucketizer = Bucketizer(splits=[float("-inf"), *sorted(set(cuts) or {0.0}), float("inf")],
                            inputCol="place", outputCol="range")
    rows = bucketizer.transform(as_documents(documents).select(
        "document", F.col(f"document.`{order}`").alias("order"), F.col(f"document.`{value}`").alias("value"),
        F.coalesce(F.col(f"document.`{order}`").cast("double"), F.lit(float("-inf"))).alias("place")))
    # One row per range: the smallest order in it.
    firsts = sorted(rows.groupBy("range").agg(F.min(F.struct("place", "order")).alias("first")).collect())
    previous = [(first["first"]["order"], firsts[n - 1]["range"]) for n, first in enumerate(firsts)]
    starts = spark.createDataFrame(previous, f"first_order {documents.schema[order].dataType.simpleString()}, "
                                             "previous double")
    shown = F.array(F.struct(F.col("range"), F.lit(False).alias("guest")),
                    F.struct(F.col("previous").alias("range"), F.lit(True).alias("guest")))
    spread = (rows.join(F.broadcast(starts), F.col("order").eqNullSafe(F.col("first_order")), "left")
              .select("document", "order", "value", F.explode(shown).alias("shown")).where("shown.range IS NOT NULL"))
    following = Window.partitionBy("shown.range").orderBy("shown.guest", "order", "value")
    return (spread.withColumn("next_value", F.lead("value").over(following)).where("NOT shown.guest")
            .select("document", "value", "next_value"))


def compare_with_edits(documents: DataFrame, text: str = "text", order: str = "doc_id") -> DataFrame:
    """Fingerprint every document, an edited copy of it and the next document, and compare them.

    The edited copy has the last quarter of the characters replaced by the first
    characters of the next document. Returns the document (a struct),
    ``n_chars``, ``edited_text``, the fingerprints ``own``, ``edited`` and
    ``following``, and the likenesses ``near_edited`` and ``near_next``.
    Null texts count as empty; an empty text is its own edited copy.
    """
    both = with_next(documents, text, order).select(
        "document", F.coalesce("value", F.lit("")).alias("value"), F.coalesce("next_value", F.lit("")).alias("next"))
    cut = F.floor(F.char_length("value") / 4).cast("int")
    edited = both.select("document", "value", "next", F.concat(
        F.substring("value", F.lit(1), F.char_length("value") - cut), F.substring("next", F.lit(1), cut)).alias("edited_text"))
    prints = edited.select("document", F.char_length("value").cast("long").alias("n_chars"), "edited_text",
                           fingerprint(F.col("value")).alias("own"), fingerprint(F.col("edited_text")).alias("edited"),
                           fingerprint(F.col("next")).alias("following"))
    return prints.select("*", likeness(F.col("own"), F.col("edited")).alias("near_edited"),
                         likeness(F.col("own"), F.col("following")).alias("near_next"))
