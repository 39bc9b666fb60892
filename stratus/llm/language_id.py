"""Language identification with character language models.

Every language gets an interpolated Kneser-Ney model over lower-cased letters,
with each run of other characters taken as one blank. A document goes to the
language whose model needs the fewest nats per character. Documents that fit
none of the languages are rejected, by a bound calibrated on held-back texts.

Models are fitted on a bounded sample of labelled documents, one language per
task, and merged into sorted hash arrays that all languages share: one binary
search finds the probabilities of a character under all languages.
"""

from __future__ import annotations

import math
import pickle
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StringType, StructType

from stratus.llm.batches import add_columns, as_documents, column, field_of, texts_of
from stratus.llm.words import mix

ORDER = 4
MAX_TRAINING_CHARACTERS = 2_000_000
UNDETERMINED = "und"

# Probability mass left for unseen characters is spread over this many.
_ALPHABET = 5_000
_DISCOUNT = 0.75
_BLOCK = 1 << 18
_STEP = np.uint64(0x9E3779B97F4A7C15)


@cache
def _letters() -> np.ndarray:
    return np.fromiter((chr(code).isalpha() for code in range(0x110000)), dtype=bool, count=0x110000)


def character_codes(text: str) -> np.ndarray:
    """Code points of a text's lower-cased letters, with 0 for each run of other characters.

    The result starts and ends with 0. It is empty if the text has no letter.
    """
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    codes = np.where(_letters()[codes], codes, 0)
    if not codes.any():
        return np.empty(0, dtype=np.uint64)
    codes = np.concatenate([[0], codes, [0]])
    return codes[(codes != 0) | np.concatenate([[True], codes[:-1] != 0])].astype(np.uint64)


def gram_hashes(codes: np.ndarray, order: int) -> list[np.ndarray]:
    """Hashes of the runs of 1 to ``order`` codes that end at each code after the first ones."""
    grams, current = [], mix(codes + np.uint64(1))
    base = current
    for length in range(1, order + 1):
        grams.append(current)
        current = mix(current[:-1] * _STEP + base[length:])
    return grams


class KneserNey:
    """One language's counts, turned into log probabilities and back-off weights.

    For each length, ``grams`` holds the sorted hashes of the runs seen, the log
    probability of their last character, and the hashes of their context (all
    but the last character) and suffix (all but the first). ``contexts`` holds
    the sorted hashes of contexts and the log weight of the shorter context.
    """

    def __init__(self, texts: list[np.ndarray], order: int = ORDER):
        seen = [self._count(texts, length) for length in range(1, order + 1)]
        self.grams, self.contexts = [], []
        shorter = None
        for length, (known, context, suffix, count) in enumerate(seen, start=1):
            if length < order:
                # Lower orders count the different characters that come before a run.
                ends, before = np.unique(seen[length][2], return_counts=True)
                count = np.ones(len(known))
                count[np.searchsorted(known, ends)] = before
            owners, owner = np.unique(context, return_inverse=True)
            total = np.bincount(owner, weights=count)
            weight = _DISCOUNT * np.bincount(owner) / total
            below = 1 / _ALPHABET if shorter is None else shorter[1][np.searchsorted(shorter[0], suffix)]
            chance = (count - _DISCOUNT) / total[owner] + weight[owner] * below
            shorter = known, chance
            self.grams.append((known, np.log(chance), context, suffix))
            self.contexts.append((owners, np.log(weight)))

    @staticmethod
    def _count(texts: list[np.ndarray], length: int) -> tuple[np.ndarray, ...]:
        """Distinct runs of one length with their contexts, suffixes and counts."""
        whole, context, suffix = [], [], []
        for codes in texts:
            grams = gram_hashes(codes, length)
            whole.append(grams[-1])
            context.append(grams[-2][:-1] if length > 1 else np.zeros_like(grams[-1]))
            suffix.append(grams[-2][1:] if length > 1 else np.zeros_like(grams[-1]))
        known, first, count = np.unique(np.concatenate(whole), return_index=True, return_counts=True)
        return known, np.concatenate(context)[first], np.concatenate(suffix)[first], count


def _find(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of ``values`` in sorted ``keys``, and whether they are there."""
    place = np.minimum(np.searchsorted(keys, values), len(keys) - 1)
    return place, keys[place] == values


class LanguageModels:
    """The models of all languages over shared sorted hash arrays.

    ``levels`` has each language's usual loss on its own texts and on the same
    texts with their characters shuffled, which fit no language.
    """

    def __init__(self, languages: list[str], models: list[KneserNey], levels: list[tuple[float, float]],
                 order: int = ORDER):
        self.languages, self.levels, self.order = languages, levels, order
        self.grams, self.contexts = [], []
        for n in range(order if models else 0):
            keys = np.unique(np.concatenate([model.contexts[n][0] for model in models]))
            weights = np.zeros((len(keys), len(models)), dtype=np.float32)
            for number, model in enumerate(models):
                weights[np.searchsorted(keys, model.contexts[n][0]), number] = model.contexts[n][1]
            self.contexts.append((keys, weights))
            keys, first = np.unique(np.concatenate([model.grams[n][0] for model in models]), return_index=True)
            context, suffix = (np.concatenate([model.grams[n][k] for model in models])[first] for k in (2, 3))
            # A run that a language hasn't seen backs off to its suffix, which some language has seen.
            values = weights[np.searchsorted(self.contexts[n][0], context)] + self._shorter(n, suffix)
            for number, model in enumerate(models):
                values[np.searchsorted(keys, model.grams[n][0]), number] = model.grams[n][1]
            self.grams.append((keys, values))

    def _shorter(self, n: int, suffix: np.ndarray) -> np.ndarray:
        if n == 0:
            return np.full((len(suffix), len(self.languages)), -math.log(_ALPHABET), dtype=np.float32)
        keys, values = self.grams[n - 1]
        return values[np.searchsorted(keys, suffix)]

    def _chances(self, runs: list[np.ndarray], contexts: list[np.ndarray], length: int) -> np.ndarray:
        """Log probability, by language, of the last character of each run of ``length``."""
        if length == 0:
            return self._shorter(0, runs[0])
        keys, values = self.grams[length - 1]
        place, known = _find(keys, runs[length - 1])
        result = values[place]
        unseen = np.flatnonzero(~known)
        if len(unseen):
            shorter = self._chances([r[unseen] for r in runs], [c[unseen] for c in contexts], length - 1)
            keys, weights = self.contexts[length - 1]
            place, known = _find(keys, contexts[length - 1][unseen])
            result[unseen] = shorter + np.where(known[:, None], weights[place], 0)
        return result

    def losses(self, codes: np.ndarray) -> np.ndarray:
        """Nats per character under each language, over all characters of a text."""
        total = np.zeros(len(self.languages))
        for begin in range(0, len(codes), _BLOCK):
            # Each block starts with the context of its first character.
            part = codes[max(0, begin - self.order + 1):begin + _BLOCK]
            part = np.concatenate([np.zeros(self.order - 1, dtype=np.uint64), part]) if begin == 0 else part
            runs = gram_hashes(part, self.order)
            count = len(part) - self.order + 1
            _, first, times = np.unique(runs[-1], return_index=True, return_counts=True)
            ends = [run[-count:][first] for run in runs]
            contexts = [np.zeros_like(ends[0]), *(run[-count - 1:-1][first] for run in runs[:-1])]
            total += times @ self._chances(ends, contexts, self.order).astype(np.float64)
        return -total / max(len(codes), 1)


def training_sample(labelled: DataFrame, text: str, language: str, max_characters: int) -> DataFrame:
    """Labelled documents with about ``max_characters`` characters of each language.

    Rows are taken by a hash of the whole row, so the choice doesn't depend on
    how the table is partitioned. Languages with less text are taken whole.
    """
    rows = labelled.where(F.col(language).isNotNull() & (F.length(text) > 0))
    sizes = rows.groupBy(language).agg(F.sum(F.length(text)).alias("__characters"))
    chance = F.pmod(F.xxhash64(*rows.columns), F.lit(1_000_003)) / F.lit(1_000_003)
    return (rows.join(F.broadcast(sizes), language).where(chance < F.lit(max_characters) / F.col("__characters"))
            .select(F.col(language).alias("language"), F.col(text).alias("text")))


def fit(labelled: DataFrame, text: str = "text", language: str = "lang",
        max_characters: int = MAX_TRAINING_CHARACTERS, order: int = ORDER) -> LanguageModels:
    """Fit one model per language and calibrate the rejection bounds.

    At most about ``max_characters`` characters of each language are used. One
    text in five is held back from a first fit. Its usual loss, and the loss with
    its characters shuffled, are the two levels between which rejection starts.
    Rows without text or language teach nothing. A table without usable rows
    gives models without languages.
    """

    def train(batch: pd.DataFrame) -> pd.DataFrame:
        codes = [c for c in map(character_codes, batch["text"]) if len(c)]
        name = batch["language"].iloc[0]
        if not codes:
            return pd.DataFrame({"language": [], "model": []})
        held = codes[::5] if len(codes) >= 5 else codes
        seen = [c for i, c in enumerate(codes) if i % 5] if len(codes) >= 5 else codes
        trial = LanguageModels([name], [KneserNey(seen, order)], [(0.0, 0.0)], order)
        shuffle = np.random.default_rng(0).permutation
        losses = (float(np.median([trial.losses(c)[0] for c in texts])) for texts in (held, map(shuffle, held)))
        fitted = KneserNey(codes, order), tuple(losses)
        return pd.DataFrame({"language": [name], "model": [pickle.dumps(fitted)]})

    sample = training_sample(labelled, text, language, max_characters)
    fitted = sorted(((row.language, pickle.loads(row.model)) for row in
                     sample.groupBy("language").applyInPandas(train, "language string, model binary").toLocalIterator()),
                    key=lambda pair: pair[0])
    return LanguageModels([name for name, _ in fitted], [model for _, (model, _) in fitted],
                          [levels for _, (_, levels) in fitted], order)


def identify_languages(documents: DataFrame, models: LanguageModels, text: str = "text",
                       tolerance: float = 0.5) -> DataFrame:
    """The likeliest language of every document.

    Returns the document (a struct), ``language``, ``confidence`` (0 to 1, the
    chance of that language among those known), ``loss`` (nats per character)
    and ``rejected``. Null texts, and texts without a letter, are ``und`` with
    confidence 0 and are rejected. So is a document whose loss lies further than
    ``tolerance`` of the way from the language's usual loss to that of shuffled
    characters; texts under 400 characters, whose losses vary more, are allowed
    more. Ties go to the first language by name. Repeated rows get equal
    answers. Without any known language everything is ``und``.
    """
    shared = documents.sparkSession.sparkContext.broadcast(models)

    def classify(batch: pa.RecordBatch) -> list:
        known, rows = shared.value, []
        for value in texts_of(field_of(batch, text)):
            codes = character_codes(value.decode("utf-8", "replace"))
            if not len(codes) or not known.languages:
                rows.append((UNDETERMINED, 0.0, None, True))
                continue
            losses = known.losses(codes)
            best = int(losses.argmin())
            chance = 1 / np.exp((losses[best] - losses) * min(len(codes), 100)).sum()
            usual, shuffled = known.levels[best]
            distance = (losses[best] - usual) * math.sqrt(min(len(codes), 400) / 400)
            rejected = distance > tolerance * (shuffled - usual)
            rows.append((known.languages[best], float(chance), float(losses[best]), bool(rejected)))
        return [list(values) for values in zip(*rows)] if rows else [[], [], [], []]

    columns = StructType([column("language", StringType()), column("confidence", DoubleType()),
                          column("loss", DoubleType()), column("rejected", BooleanType())])
    return add_columns(as_documents(documents), columns, classify)
