"""Scoring documents by cross-entropy difference between two n-gram models.

A target model is counted on the texts one wants more of, a background model on
the whole corpus. Both are interpolated bigram models over one vocabulary with
the same smoothing, and the background counts are scaled to the size of the
target, so a difference in loss comes from the texts alone. Each document gets
the mean difference of its words' losses: the lower, the closer to the target.

Words are hashed into a vocabulary of fixed size, and so are pairs of words. The
counts cover every word of the corpus, while the models stay small enough to
send to all tasks however large the corpus is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructType

from stratus.llm.batches import add_columns, as_documents, column, field_of, texts_of
from stratus.llm.words import PUNCTUATION, split_words, window_hashes

VOCABULARY = 1 << 17
PAIRS = 1 << 19
# Weight of the single-word model, in words.
SMOOTHING = 20.0


def word_slots(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Vocabulary entry of each word, and entry of each pair of neighbouring words."""
    words = split_words(text, PUNCTUATION, lower=True)[0]
    return ((words % np.uint64(VOCABULARY)).astype(np.int64),
            (window_hashes(words, 2) % np.uint64(PAIRS)).astype(np.int64))


def count_words(documents: DataFrame, text: str, is_target: str) -> DataFrame:
    """Counts of every word and pair (``slot``) in the target and in the whole corpus."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, VOCABULARY + PAIRS), dtype=np.int64)
        for batch in batches:
            targets = batch.column(is_target).to_pylist()
            for value, target in zip(texts_of(batch.column(text)), targets):
                words, pairs = word_slots(value)
                slots = np.concatenate([words, pairs + VOCABULARY])
                np.add.at(counts[1], slots, 1)
                if target:
                    np.add.at(counts[0], slots, 1)
        used = np.flatnonzero(counts[1])
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[0][used]), pa.array(counts[1][used])],
                                         names=["slot", "target", "background"])

    partial = documents.select(text, is_target).mapInArrow(count, "slot long, target long, background long")
    return partial.groupBy("slot").agg(F.sum("target").alias("target"), F.sum("background").alias("background"))


def occurrences(slots: np.ndarray) -> np.ndarray:
    """How often each slot occurs in the whole array."""
    _, places, counts = np.unique(slots, return_inverse=True, return_counts=True)
    return counts[places]


class BigramModel:
    """Word losses (nats) under interpolated word and pair counts, each occurrence counted with ``weight``."""

    def __init__(self, counts: np.ndarray, weight: float = 1.0):
        self.words, self.pairs, self.weight = counts[:VOCABULARY] * weight, counts[VOCABULARY:] * weight, weight
        self.total = self.words.sum()

    def losses(self, words: np.ndarray, pairs: np.ndarray, counted: bool) -> np.ndarray:
        """The loss of every word. A text that was ``counted`` is first taken out of the counts."""
        usual, followed, total = self.words[words], self.pairs[pairs], self.total
        if counted:
            usual = np.maximum(usual - self.weight * occurrences(words), 0.0)
            followed = np.maximum(followed - self.weight * occurrences(pairs), 0.0)
            total = total - self.weight * len(words)
        chances = (usual + 1) / (total + VOCABULARY)
        chances[1:] = (followed + SMOOTHING * chances[1:]) / (usual[:-1] + SMOOTHING)
        return -np.log(np.minimum(chances, 1.0))


def fit_models(documents: DataFrame, text: str, is_target: str) -> tuple[BigramModel, BigramModel]:
    """The target and background models, counted on all documents."""
    counts = np.zeros((2, VOCABULARY + PAIRS))
    table = count_words(documents, text, is_target).toPandas()
    counts[0, table["slot"]], counts[1, table["slot"]] = table["target"], table["background"]
    scale = counts[0, :VOCABULARY].sum() / max(counts[1, :VOCABULARY].sum(), 1)
    return BigramModel(counts[0]), BigramModel(counts[1], scale)


def score_documents(documents: DataFrame, models: tuple[BigramModel, BigramModel], text: str = "text",
                    is_target: str | None = None) -> DataFrame:
    """The cross-entropy difference of every document.

    Where the documents are those that the models were fitted on, ``is_target``
    names the same column as there. Each is then scored by what the others
    count, so a target text gains nothing from having been counted.

    Returns the document (a struct), ``n_words``, ``target_loss`` and
    ``background_loss`` (nats per word) and ``difference`` (the first less the
    second). Null texts and texts without words have 0 words and null losses.
    Repeated rows score alike. Without any target text both models are flat or
    nearly so, and all differences are small.
    """
    shared = documents.sparkSession.sparkContext.broadcast(models)

    def score(batch: pa.RecordBatch) -> list:
        rows = []
        fitted = is_target is not None
        targets = field_of(batch, is_target).to_pylist() if fitted else [False] * batch.num_rows
        for value, target in zip(texts_of(field_of(batch, text)), targets):
            words, pairs = word_slots(value)
            if not len(words):
                rows.append((0, None, None, None))
                continue
            wanted, usual = shared.value
            losses = wanted.losses(words, pairs, bool(target)), usual.losses(words, pairs, fitted)
            rows.append((len(words), *(float(loss.mean()) for loss in losses), float((losses[0] - losses[1]).mean())))
        return [list(values) for values in zip(*rows)] if rows else [[]] * 4

    return add_columns(as_documents(documents), StructType([
        column("n_words", LongType()), column("target_loss", DoubleType()), column("background_loss", DoubleType()),
        column("difference", DoubleType())]), score)
