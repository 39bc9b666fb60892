"""Removal of repeated lines, judged by overlapping windows of three lines.

A single line that repeats may be harmless; three lines in a row that occur
elsewhere are boilerplate or a copied passage. Every run of three consecutive
lines is hashed, the first occurrence in the whole corpus is kept, and the lines
that later occurrences cover are removed. All of it is DataFrame expressions.

Hashes are counted before they are joined, and only windows that repeat come
back, as one small row per document. A passage with a million copies costs a
million rows, never pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratus.llm.batches import as_documents, bind

WINDOW = 3


def _windows(lines: Column, length: int) -> Column:
    """Hashes of each run of ``length`` lines."""
    def hashes(bound: Column) -> Column:
        count = F.size(bound) - length + 1
        runs = F.transform(F.sequence(F.lit(1), count), lambda start: F.xxhash64(F.slice(bound, start, length)))
        return F.when(count > 0, runs).otherwise(F.array().cast("array<bigint>"))

    return bind(lines, hashes)


def remove_repeated_lines(documents: DataFrame, text: str = "text", order: str = "doc_id",
                          window: int = WINDOW) -> DataFrame:
    """Remove the lines covered by ``window`` consecutive lines that occurred earlier.

    Earlier means in a row with a smaller ``order`` value (null first), or higher up in
    the same text. Lines compare without blanks around them; windows of blank
    lines alone never count. Returns the document (a struct, unchanged),
    ``kept_text`` (the lines left, joined by line feeds), ``n_lines`` and
    ``n_removed``. A null text stays null with 0 lines; an empty one has one
    line. Texts with fewer lines than ``window`` stay as they are. Of fully equal
    rows all count as the same first occurrence, so none of them loses its lines
    to another.
    """
    packed = as_documents(documents)
    value, place = F.col(f"document.`{text}`"), F.col(f"document.`{order}`")
    keyed = packed.select("document", F.xxhash64(place, value).alias("key"))
    lines = F.transform(F.split(value, "\n"), lambda line: F.trim(line))
    windows = (keyed.select("key", place.alias("place"), F.posexplode(_windows(lines, window)).alias("start", "hash"))
               .where(F.col("hash") != F.xxhash64(F.array(*[F.lit("")] * window))))
    occurrence = F.struct("place", "key", "start")
    repeated = (windows.groupBy("hash").agg(F.min(occurrence).alias("first"), F.max(occurrence).alias("last"))
                .where(F.col("first") != F.col("last")))
    later = (windows.join(repeated.select("hash", "first"), "hash")
             .where(~occurrence.eqNullSafe(F.col("first")))
             .groupBy("key").agg(F.collect_set("start").alias("starts")))
    covered = F.array_distinct(F.flatten(F.transform(
        "starts", lambda start: F.sequence(start, start + (window - 1)))))
    joined = keyed.join(later.select("key", covered.alias("covered")).hint("shuffle_hash"), "key", "left")
    original = F.split(value, "\n")
    kept = bind(original, lambda bound: F.array_join(F.transform(
        F.array_except(F.sequence(F.lit(0), F.size(bound) - 1), F.col("covered")),
        lambda at: F.element_at(bound, at + 1)), "\n"))
    return joined.select("document", F.when(F.col("covered").isNull(), value).otherwise(kept).alias("kept_text"),
                         F.when(value.isNull(), 0).otherwise(F.size(original)).cast("long").alias("n_lines"),
                         F.coalesce(F.size("covered"), F.lit(0)).cast("long").alias("n_removed"))
