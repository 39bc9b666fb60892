"""Toxicity scores from gradient-boosted trees over dense features.

The features are how densely a text uses words of two lexicons, how close those
words stand to a word that addresses the reader, and its rates of capitals,
punctuation and obfuscated words. One lexicon is given below; the other is
learned from labelled texts. The trees' output is calibrated by isotonic
regression, so a score is the share of such texts that people call toxic.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

from stratus.llm.batches import add_columns, as_documents, column, field_of, saved, texts_of
from stratus.llm.words import PUNCTUATION, split_words

MAX_TRAINING_ROWS = 24_000
MAX_LEARNED_WORDS = 2_000

# Common insults in English, German, French and Spanish.
INSULTS = """
ass asshole bastard bitch clown crap creep cretin cunt dimwit dumb dumbass fag fool freak fuck garbage hate idiot
imbecile jerk kill loser lunatic moron pathetic pig retard scum shit slut stupid trash ugly vermin whore worthless
abschaum arschloch dummkopf hurensohn idiot schlampe schwachkopf trottel wichser
abruti connard crétin débile imbécile merde ordure pute salope
basura cabrón estúpido gilipollas idiota imbécil mierda pendejo puta
""".split()
# Words that address the reader, in the same languages.
ADDRESSES = "you your yours yourself u ur du dich dir dein deine ihr euch toi tu te ton ta vous votre tú ti usted tus".split()

FEATURES = ["words", "insults", "insult_rate", "learned", "learned_rate", "learned_weight", "strongest", "near_reader",
            "disguised", "capitals", "punctuation", "exclamations", "obfuscated", "symbols"]

_PLAIN = np.arange(256, dtype=np.uint8)
# Digits and signs that stand in for letters.
for _sign, _letter in zip(b"013457@$!", b"oieastasi"):
    _PLAIN[_sign] = _letter


def _hashes(words: list[str]) -> np.ndarray:
    return np.unique(split_words(" ".join(words).encode(), PUNCTUATION, lower=True)[0])


def _places(known: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Place of each word in a sorted lexicon, or -1."""
    if not len(known):
        return np.full(len(words), -1)
    place = np.minimum(np.searchsorted(known, words), len(known) - 1)
    return np.where(known[place] == words, place, -1)


def describe(text: bytes, insults: np.ndarray, addresses: np.ndarray, learned: np.ndarray,
             weights: np.ndarray) -> list[float]:
    """The features of one text, in the order of ``FEATURES``."""
    data = np.frombuffer(text, dtype=np.uint8)
    words, starts, ends = split_words(text, PUNCTUATION, lower=True)
    count, size = max(len(words), 1), max(len(data), 1)
    insulting, place = _places(insults, words) >= 0, _places(learned, words)
    found = weights[place[place >= 0]]
    hits = np.flatnonzero(insulting | (place >= 0))
    readers = np.flatnonzero(_places(addresses, words) >= 0)
    near = 0
    if len(hits) and len(readers):
        after = np.searchsorted(readers, hits)
        gaps = np.minimum(np.abs(readers[np.minimum(after, len(readers) - 1)] - hits),
                          np.abs(readers[np.maximum(after - 1, 0)] - hits))
        near = int((gaps <= 5).sum())
    letters = ~PUNCTUATION[data] & ~((data >= 48) & (data < 58))
    digits = np.concatenate([[0], np.cumsum((data >= 48) & (data < 58))])
    mixed = digits[ends] - digits[starts]
    disguises = (mixed > 0) & (mixed < ends - starts)
    marks = PUNCTUATION[data] & (data > 32)
    inner = marks[1:-1] & letters[:-2] & letters[2:] & (data[1:-1] != 39) & (data[1:-1] != 45)
    disguised = 0
    if disguises.any() or inner.any():
        plain = split_words(_PLAIN[data].tobytes(), PUNCTUATION, lower=True)[0]
        disguised = max(0, int((_places(insults, plain) >= 0).sum()) - int(insulting.sum()))
    return [np.log1p(len(words)), np.log1p(insulting.sum()), insulting.sum() / count, np.log1p(len(found)),
            len(found) / count, found.sum() / count, found.max() if len(found) else 0.0, np.log1p(near),
            np.log1p(disguised), ((data >= 65) & (data < 91)).sum() / max(letters.sum(), 1), marks.sum() / size,
            (data == 33).sum() / size, disguises.sum() / count, inner.sum() / count]


def learn_lexicon(labelled: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and weights of the words that set toxic texts apart, at most ``MAX_LEARNED_WORDS``."""
    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for value, toxic in zip(texts_of(batch.column("text")), batch.column("label").to_pylist()):
                distinct = np.unique(split_words(value, PUNCTUATION, lower=True)[0]).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(distinct), pa.array(np.full(len(distinct), toxic))],
                                                 names=["word", "label"])

    totals = labelled.agg(F.sum("label"), F.sum(1 - F.col("label"))).first()
    toxic, clean = F.sum("label"), F.sum(1 - F.col("label"))
    odds = F.log((toxic + 0.5) / (totals[0] + 1)) - F.log((clean + 0.5) / (totals[1] + 1))
    rows = (labelled.mapInArrow(words, "word long, label double").groupBy("word")
            .agg(toxic.alias("toxic"), odds.alias("weight")).where("toxic >= 4 AND weight >= 1")
            .orderBy(F.desc(F.col("toxic") * F.col("weight")), "word").limit(MAX_LEARNED_WORDS).collect())
    known = np.array([row.word for row in rows], dtype=np.int64).view(np.uint64)
    order = np.argsort(known)
    return known[order], np.array([row.weight for row in rows])[order]


def add_features(documents: DataFrame, text: str, lexicon: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """The documents (structs) with one column for each feature."""
    insults, addresses = _hashes(INSULTS), _hashes(ADDRESSES)
    shared = documents.sparkSession.sparkContext.broadcast(lexicon)

    def compute(batch: pa.RecordBatch) -> list:
        rows = [describe(value, insults, addresses, *shared.value) for value in texts_of(field_of(batch, text))]
        return np.array(rows, dtype=float).reshape(-1, len(FEATURES)).T.tolist()

    return add_columns(as_documents(documents), StructType([column(name, DoubleType()) for name in FEATURES]), compute)


class ToxicityModel:
    """A learned lexicon with fitted trees and calibration, or a constant where nothing could be learned."""

    def __init__(self, lexicon: tuple[np.ndarray, np.ndarray], trees: PipelineModel | None, constant: float):
        self.lexicon, self.trees, self.constant = lexicon, trees, constant


def fit(documents: DataFrame, labels: DataFrame, text: str = "text", doc_id: str = "doc_id", label: str = "toxic",
        max_rows: int = MAX_TRAINING_ROWS) -> ToxicityModel:
    """Fit on the texts of about ``max_rows`` labels at most.

    Half of them teach the lexicon, and the rest the trees and the calibration,
    so no text is described by words learned from itself. The labels are chosen
    first, so the choice is small enough to send to all tasks and no text is
    shuffled. Rows without a label or an id are ignored. If only one label occurs
    the model gives its value for every text.
    """
    usable = labels.where(F.col(label).isNotNull() & F.col(doc_id).isNotNull()).select(
        doc_id, F.col(label).cast("double").alias("label"), F.xxhash64(doc_id, label).alias("chance"))
    total, toxic = usable.agg(F.count("label"), F.avg("label")).first()
    if not total or toxic in (0, 1):
        return ToxicityModel((np.empty(0, dtype=np.uint64), np.empty(0)), None, float(toxic or 0))
    chosen = usable.where(F.pmod("chance", F.lit(1_000_003)) < min(1.0, max_rows / total) * 1_000_003)
    sample = saved(documents.select(doc_id, F.col(text).alias("text")).join(F.broadcast(chosen), doc_id)
                   .select("text", "label", F.pmod(F.shiftright("chance", 24), F.lit(6)).alias("part")))
    lexicon = learn_lexicon(sample.where("part < 3").select("text", "label"))
    described = saved(add_features(sample.where("part >= 3"), "text", lexicon)
                      .select("document.label", "document.part", *FEATURES).coalesce(4))
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features")
    vectors = assembler.transform(described)
    trees = GBTClassifier(featuresCol="features", labelCol="label", maxIter=20, maxDepth=3, stepSize=0.2, seed=1).fit(
        vectors.where("part < 5"))
    raised = trees.transform(vectors.where("part = 5")).select(
        "label", vector_to_array("probability")[1].alias("chance"))
    calibration = IsotonicRegression(featuresCol="chance", labelCol="label", predictionCol="score").fit(raised)
    return ToxicityModel(lexicon, PipelineModel([assembler, trees, calibration]), float(toxic))


def score_toxicity(documents: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """The chance (``score``) that people call a document toxic, next to the document (a struct).

    Null and empty texts are scored as texts without words. Repeated rows score alike.
    """
    if model.trees is None:
        return as_documents(documents).withColumn("score", F.lit(model.constant))
    assembler, trees, calibration = model.trees.stages
    raised = trees.transform(assembler.transform(add_features(documents, text, model.lexicon)))
    chances = raised.select("document", vector_to_array("probability")[1].alias("chance"))
    return calibration.transform(chances).select("document", F.greatest(F.lit(0.0), F.least(F.lit(1.0), "score")).alias("score"))
