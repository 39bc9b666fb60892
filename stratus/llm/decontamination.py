"""Benchmark decontamination by winnowing.

A benchmark item contaminates a document when ``window`` consecutive words of
the item occur in it. Comparing every window of every document is avoided: both
sides keep only the smallest k-gram hash of each sliding window, chosen so that
any shared run of ``window`` words is sure to share one of these fingerprints.
Documents are joined with the items on fingerprints, and each hit is extended by
comparing the whole window.

The item side is read in blocks of at most ``MAX_BLOCK_WORDS`` words, so what an
executor holds is bounded however large the benchmark grows. Documents are never
shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, IntegerType, LongType, StringType, StructType

from stratus.llm.batches import add_columns, as_documents, column, field_of, saved, texts_of
from stratus.llm.words import PUNCTUATION, split_words, window_hashes

WINDOW = 10
GRAM = 5
MAX_BLOCK_WORDS = 2_000_000


def winnow(grams: np.ndarray, span: int) -> np.ndarray:
    """Positions of the smallest hash in each run of ``span`` grams, without repeats."""
    if len(grams) < span:
        return np.empty(0, dtype=np.int64)
    runs = np.lib.stride_tricks.sliding_window_view(grams, span)
    chosen = runs.argmin(axis=1) + np.arange(len(runs))
    return chosen[np.flatnonzero(np.diff(chosen, prepend=-1))]


class ItemIndex:
    """Fingerprints and windows of one block of benchmark items, as sorted arrays."""

    def __init__(self, items: list[tuple[str, np.ndarray]], window: int = WINDOW, gram: int = GRAM):
        self.window, self.gram = window, gram = window, min(gram, window)
        self.names = [name for name, _ in items]
        by_length: dict[int, list[tuple[np.ndarray, int]]] = {}
        grams = []
        for number, (_, words) in enumerate(items):
            length = min(window, len(words))
            if length:
                by_length.setdefault(length, []).append((window_hashes(words, length), number))
            if length == window:
                hashes = window_hashes(words, gram)
                grams.append(hashes[winnow(hashes, window - gram + 1)])
        self.fingerprints = np.unique(np.concatenate(grams)) if grams else np.empty(0, dtype=np.uint64)
        self.windows = {}
        for length, parts in by_length.items():
            hashes = np.concatenate([part for part, _ in parts])
            owners = np.concatenate([np.full(len(part), number) for part, number in parts])
            order = np.argsort(hashes, kind="stable")
            self.windows[length] = hashes[order], owners[order]

    def _starts(self, words: np.ndarray) -> np.ndarray:
        """Starts of the full-length windows around each shared fingerprint."""
        grams = window_hashes(words, self.gram)
        anchors = winnow(grams, self.window - self.gram + 1)
        anchors = anchors[_found(self.fingerprints, grams[anchors])]
        starts = (anchors[:, None] - np.arange(self.window - self.gram + 1)).ravel()
        return np.unique(starts[(starts >= 0) & (starts <= len(words) - self.window)])

    def match(self, words: np.ndarray) -> tuple[np.ndarray, set[int], bool]:
        """Which words of a document are hit, the numbers of the items found in it, and whether it leaks one.

        A full-length window is a leak, and so is a short item that is the whole document.
        """
        edges, items, leaks = np.zeros(len(words) + 1, dtype=np.int64), set(), False
        for length, (known, owners) in self.windows.items():
            if len(words) < length:
                continue
            if length == self.window:
                starts = self._starts(words)
                hashes = window_hashes(words, length)[starts] if len(starts) else np.empty(0, dtype=np.uint64)
            else:
                hashes = window_hashes(words, length)
                starts = np.arange(len(hashes))
            hit = _found(known, hashes)
            leaks |= bool(hit.any()) and length in (self.window, len(words))
            np.add.at(edges, starts[hit], 1)
            np.add.at(edges, starts[hit] + length, -1)
            for value in np.unique(hashes[hit]):
                first, end = np.searchsorted(known, value), np.searchsorted(known, value, side="right")
                items.update(owners[first:end].tolist())
        return np.cumsum(edges[:-1]) > 0, items, leaks


def _found(known: np.ndarray, values: np.ndarray) -> np.ndarray:
    if not len(known):
        return np.zeros(len(values), dtype=bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def item_blocks(items: DataFrame, item_id: str, text: str, window: int,
                max_words: int) -> Iterator[ItemIndex]:
    """Indexes over successive blocks of items."""
    block, size = [], 0
    for row in items.select(F.col(item_id).cast("string"), F.col(text)).toLocalIterator():
        words = split_words((row[1] or "").encode(), PUNCTUATION, lower=True)[0]
        if block and size + len(words) > max_words:
            yield ItemIndex(block, window)
            block, size = [], 0
        block.append((row[0], words))
        size += len(words)
    yield ItemIndex(block, window)


def find_contamination(documents: DataFrame, items: DataFrame, text: str = "text", item_id: str = "item_id",
                       item_text: str = "text", window: int = WINDOW,
                       max_block_words: int = MAX_BLOCK_WORDS) -> DataFrame:
    """Mark the words of each document that also occur in benchmark items.

    Returns the document (a struct), ``n_words``, ``spans`` (first word and end
    of each hit stretch), ``items`` (ids of the items found, as sorted distinct
    strings), ``leaks`` and ``contaminated``. Words are runs of letters, digits and
    characters beyond ASCII, with A-Z lower-cased. An item with fewer words than
    ``window`` is one window of its own length. Everyday texts can hold such an item
    by chance, so ``leaks`` is true only for documents that share ``window``
    consecutive words with one item or consist of exactly one short item. Null and empty texts have no
    words: such documents are clean, such items match nothing. An item without
    an id still marks words but is not listed. Repeated rows are judged alike,
    and empty tables give empty or clean results.
    """
    spans = ArrayType(ArrayType(IntegerType()))
    marks = StructType([column("n_words", LongType()), column("spans", spans), column("items", ArrayType(StringType())),
                        column("leaks", BooleanType())])
    marked = None
    context = documents.sparkSession.sparkContext
    for number, index in enumerate(item_blocks(items, item_id, item_text, window, max_block_words)):
        shared = context.broadcast(index)

        def mark(batch: pa.RecordBatch, shared=shared, first=marked is None) -> list:
            counts, stretches, found, leaking = [], [], [], []
            known = None if first else [batch.column(name).to_pylist() for name in ("spans", "items", "leaks")]
            for row, value in enumerate(texts_of(field_of(batch, text))):
                words = split_words(value, PUNCTUATION, lower=True)[0]
                hit, numbers, leaks = shared.value.match(words)
                names = {shared.value.names[n] for n in numbers} - {None}
                if known:
                    names.update(known[1][row])
                    leaks |= known[2][row]
                    for begin, end in known[0][row]:
                        hit[begin:end] = True
                edges = np.flatnonzero(np.diff(np.concatenate([[False], hit, [False]])))
                counts.append(len(words))
                stretches.append(edges.reshape(-1, 2).tolist())
                found.append(sorted(names))
                leaking.append(leaks)
            return [counts, stretches, found, leaking]

        if marked is None:
            marked = add_columns(as_documents(documents), marks, mark)
        else:
            renamed = StructType([column(f"new_{field.name}", field.dataType) for field in marks.fields])
            marked = add_columns(marked, renamed, mark).select(
                "document", *[F.col(f"new_{name}").alias(name) for name in marks.names])
        if number % 8 == 7:
            marked = saved(marked)
    return marked.withColumn("contaminated", (F.size("spans") > 0).cast(BooleanType()))
