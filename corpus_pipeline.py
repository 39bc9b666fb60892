"""A training corpus from raw documents, in five stages.

Every stage takes the table that the one before has written and returns a table
with the same columns, except the last, which returns encoded documents.
``run`` applies all stages to the stored documents:

    import corpus_pipeline
    encoded = corpus_pipeline.run(spark, "/data/tables")
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.llm import decontamination, language_id, line_dedup, near_dedup, pieces
from stratus.llm.batches import read_table
from stratus.session import new_work_dir


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters and those in none of the languages that the table's labels teach."""
    found = language_id.identify_languages(docs, language_id.fit(docs))
    return found.where("NOT rejected").select("document.*")


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that earlier documents have in runs of three; documents left without text go."""
    found = line_dedup.remove_repeated_lines(docs)
    changed = F.col("n_removed") > 0
    left = found.where(~changed | (F.length(F.trim("kept_text")) > 0))
    columns = {"text": F.col("kept_text"), "n_chars": F.when(changed, F.char_length("kept_text").cast("long"))
               .otherwise(F.col("document.n_chars") if "n_chars" in docs.columns else F.lit(None))}
    return left.select(*[columns.get(name, F.col(f"document.`{name}`")).alias(name) for name in docs.columns])


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    kept = near_dedup.find_near_duplicates(docs).where("kept").select(F.col("key").alias("__key")).distinct()
    keyed = docs.select("*", near_dedup.row_key(docs).alias("__key"))
    return keyed.join(kept, "__key", "left_semi").dropDuplicates(["__key"]).drop("__key")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold ten consecutive words of a benchmark item or are a whole shorter item."""
    found = decontamination.find_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    return found.where("NOT leaks").select("document.*")


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode every document into vocabulary pieces; ``text`` is what they decode to."""
    found = pieces.encode_documents(docs, count=2)
    return found.select("document.doc_id", "pieces", "score", F.size("pieces").cast("long").alias("n_pieces"),
                        F.col("decoded_text").alias("text"))


STAGES = [
    ("language", keep_known_languages),
    ("repeated_lines", remove_repeated_lines),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("pieces", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the stored documents, writing each result before the next stage reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        folder = new_work_dir(spark, f"corpus-{name}")
        stage(spark, docs, sf_dir).write.mode("overwrite").parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
