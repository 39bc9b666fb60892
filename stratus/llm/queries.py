"""The operators applied to the stored tables, one function per result.

Every function takes the session and the folder of the tables, works on whole
tables and whole texts, and returns one row per document or page.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratus.llm import (collocations, decontamination, embedding_dedup, filter_audit, fingerprints, language_id,
                         line_dedup, lm_scoring, near_dedup, pieces, substring_dedup, toxicity, warc)
from stratus.llm.batches import read_table
from stratus.session import new_work_dir


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents hold ten consecutive words of a benchmark item, and how much of them."""
    found = decontamination.find_contamination(read_table(spark, tables_dir, "documents").select("doc_id", "text"),
                                               read_table(spark, tables_dir, "benchmark"))
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span[1] - span[0])
    return found.select("document.doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), "contaminated")


def _remainder(divisor: int):
    """The fold of a document: CRC-32 of its id as text, modulo ``divisor``."""
    return F.crc32(F.col("doc_id").cast("string")) % divisor


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from the labelled folds 1 to 4 of five."""
    documents = read_table(spark, tables_dir, "documents")
    models = language_id.fit(documents.select("doc_id", "text", "lang").where(_remainder(5) != 0))
    found = language_id.identify_languages(documents.select("doc_id", "text"), models)
    return found.select("document.doc_id", "language", "confidence", "rejected", "loss").select(
        "doc_id", F.coalesce(_remainder(5) == 0, F.lit(False)).alias("held_out"), F.col("language").alias("lang_pred"),
        F.col("confidence").alias("score"), "rejected", "loss")


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that earlier documents have in runs of three."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = line_dedup.remove_repeated_lines(documents)
    return found.select("document.doc_id", "n_lines", "n_removed", F.col("kept_text").alias("text"))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document and an edited copy, with their likeness and that of the next document."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = fingerprints.compare_with_edits(documents)
    return found.select("document.doc_id", "n_chars", F.sha2("edited_text", 256).alias("edited_sha256"),
                        fingerprints.as_text(F.col("own")).alias("fingerprint"),
                        fingerprints.as_text(F.col("edited")).alias("edited_fingerprint"), "near_edited", "near_next")


def documents_without_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document is left without the 35-word runs that occur elsewhere."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = substring_dedup.remove_repeated_passages(documents)
    return found.select("document.doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of near duplicates that every document belongs to, and whether it stands for the group."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = near_dedup.find_near_duplicates(documents)
    return found.select(F.col("id").alias("doc_id"), "n_shingles", "component_id",
                        F.coalesce(F.col("id") == F.col("component_id"), F.lit(False)).alias("kept"))


def document_quality_differences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much closer every document is to those labelled as good than to the whole corpus."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    good = read_table(spark, tables_dir, "labels").where("quality = 1").select("doc_id", F.lit(True).alias("good")).distinct()
    # The labels grow with the documents, so both sides are shuffled at every size.
    folder = new_work_dir(spark, "marked-documents")
    documents.join(good.hint("shuffle_hash"), "doc_id", "left").write.mode("overwrite").parquet(folder)
    marked = spark.read.parquet(folder)
    models = lm_scoring.fit_models(marked, "text", "good")
    return lm_scoring.score_documents(marked, models, is_target="good").select(
        "document.doc_id", "n_words", "target_loss", "background_loss", "difference")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page as it reads from the archives it was written to."""
    archives = warc.write_archives(read_table(spark, tables_dir, "pages"), new_work_dir(spark, "archives"))
    return warc.read_archives(spark, archives).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The two best segmentations of every document, and whether the best one decodes to the same text."""
    found = pieces.encode_documents(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return found.select("document.doc_id", F.size("pieces").cast("long").alias("n_pieces"), "pieces", "score",
                        "other_pieces", "other_scores",
                        (F.col("decoded_text") == F.coalesce("document.text", F.lit(""))).alias("round_trip"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity of every document, learned from the labelled folds 0 and 2 of three."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels").select("doc_id", "toxic").where(_remainder(3) != 1)
    found = toxicity.score_toxicity(documents, toxicity.fit(documents, labels))
    return found.select("document.doc_id", "score").select(
        "doc_id", F.coalesce(_remainder(3) == 1, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.7).cast("int").alias("predicted"))


def similar_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The links and the group of every embedding among those with its label."""
    found = embedding_dedup.find_similar_vectors(read_table(spark, tables_dir, "embeddings"))
    return found.select(F.col("id").alias("vec_id"), "n_links", "component_id", "kept")


def common_phrases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    found = collocations.top_collocations(collocations.find_collocations(documents))
    return found.select(F.col("language").alias("lang"), F.col("rank").cast("long").alias("rank"), "phrase",
                        "a", "l", "r", "n", "score")


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each quality filter removes at every step of all filter orders, for each source."""
    return filter_audit.audit_filters(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
