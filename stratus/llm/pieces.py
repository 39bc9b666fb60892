"""SentencePiece encoding and decoding with N-best segmentation.

A text is a lattice of vocabulary pieces. A forward Viterbi pass gives the best
score of every prefix. A* search then runs backward from the end; the prefix
scores are its heuristic, and since they are exact it returns segmentations in
order of score without exploring any that can't be among the best.

No piece has a blank after another character, so the lattice falls apart at the
blanks: words are searched one by one, and frequent words only once per worker.
"""

from __future__ import annotations

import heapq
import math
import os
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StringType, StructType

from stratus.llm.batches import add_columns, as_documents, column, field_of, texts_of

MODEL_FILE = "piece_bpe_32k.model"
MAX_CACHED_WORDS = 300_000
# Longer words are searched one by one, shorter ones all at once.
MAX_SHORT_WORD = 32
WORDS_AT_ONCE = 2_000
# Documents are encoded in runs of about so many bytes, which bounds the memory of their pieces.
RUN_BYTES = 4_000_000


class PieceVocabulary:
    """The pieces of a SentencePiece model with their scores. Characters without a piece are written as bytes."""

    def __init__(self, model_file: str):
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        ids = range(model.get_piece_size())
        usual = [i for i in ids if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
        self.texts = np.full(len(ids), None, dtype=object)
        self.texts[usual] = [model.id_to_piece(i).replace("▁", " ") for i in usual]
        self.is_byte = np.equal(self.texts, None)
        self.pieces = {self.texts[i]: (model.get_score(i), (i,)) for i in usual}
        # With every start of a piece, so that a search can stop where no piece goes on.
        self.starts = {text[:end]: () for text in self.pieces for end in range(1, len(text))} | self.pieces
        self.byte_ids = [model.piece_to_id(f"<0x{value:02X}>") for value in range(256)]
        self.byte_values = {i: value for value, i in enumerate(self.byte_ids)}
        self.byte_score = min(score for score, _ in self.pieces.values()) - 10.0
        if any(re.search(r"[^ ] |\n.|.\n", text, re.DOTALL) for text in self.pieces):
            raise ValueError("the model has pieces that span several words")
        # Marks that no piece has after a letter or digit also end a word.
        marks = [mark for mark in ",.;:!?" if not any(re.search(rf"[^\W_]{re.escape(mark)}", text) for text in self.pieces)]
        ended = rf" *[^\W_]+(?=[{''.join(marks)}])|" if marks else ""
        self.words = re.compile(rf"\n|{ended} *[^ \n]+| +")
        # The starts as a table of steps: (number of a start, next character) leads to the number of a longer one.
        numbers = {"": 0} | {text: number for number, text in enumerate(self.starts, 1)}
        steps = np.array([numbers[text[:-1]] << 21 | ord(text[-1]) for text in self.starts], dtype=np.int64)
        order = np.argsort(steps)
        self.steps, self.reached = steps[order], order + 1
        self.longest = max(map(len, self.pieces))
        self.losses = np.array([math.inf, *(-found[0] if found else math.inf for found in self.starts.values())])
        self.ids = np.array([-1, *(found[1][0] if found else -1 for found in self.starts.values())], dtype=np.int32)

    def lattice(self, word: str, count: int) -> list[list[tuple[float, int, tuple]]]:
        """For every place in a word its ``count`` best last pieces: loss of the best way through it, begin, piece."""
        size, find = len(word), self.starts.get
        arrivals: list[list] = [[(0.0, 0, None)], *([] for _ in word)]
        for begin in range(size):
            # Every edge ends a segmentation of its own, so the best ``count`` use no others than these.
            edges = arrivals[begin]
            edges.sort()
            del edges[count:]
            loss = edges[0][0]
            for end in range(begin + 1, size + 1):
                piece = find(word[begin:end])
                if piece:
                    arrivals[end].append((loss - piece[0], begin, piece))
                elif end == begin + 1:
                    data = word[begin].encode("utf-8", "surrogatepass")
                    piece_bytes = tuple([self.byte_ids[value] for value in data])
                    arrivals[end].append((loss - self.byte_score, begin, (self.byte_score, piece_bytes)))
                if piece is None:
                    break
        arrivals[size].sort()
        del arrivals[size][count:]
        return arrivals

    def best(self, word: str) -> tuple[float, tuple[int, ...], float]:
        """Score and pieces of the best segmentation, and what the second best loses.

        The second best leaves the best one at a single place, where it takes the second best last piece.
        """
        arrivals = self.lattice(word, 2)
        end, pieces, gap = len(word), [], math.inf
        while end:
            edges = arrivals[end]
            loss, begin, (_, piece) = edges[0]
            if len(edges) > 1 and edges[1][0] - loss < gap:
                gap = edges[1][0] - loss
            pieces.append(piece)
            end = begin
        pieces.reverse()
        return -arrivals[-1][0][0], tuple(chain.from_iterable(pieces)), gap

    def best_of_all(self, words: list[str]) -> dict[str, tuple[float, tuple[int, ...], float]]:
        """``best`` of many different words, with the forward pass taken over all short ones together."""
        found = {word: self.best(word) for word in words if len(word) > MAX_SHORT_WORD}
        words = sorted((word for word in words if len(word) <= MAX_SHORT_WORD), key=len, reverse=True)
        if not words:
            return found
        # Rows are places in a word and columns are words, so every step below reads whole stretches of memory.
        number, sizes = len(words), np.array(list(map(len, words)))
        longest = int(sizes[0])
        inside = np.arange(longest)[:, None] < sizes
        letters = np.zeros((longest + self.longest, number), dtype=np.int64)
        letters[:longest].T[inside.T] = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        letters = letters.ravel()
        # Follow all places at once, a character at a time, for as long as some piece goes on.
        places, at, nodes, costs = np.flatnonzero(inside), 0, [], []
        while len(places) and len(nodes) < self.longest:
            wanted = at << 21 | letters[places + len(nodes) * number]
            index = np.minimum(np.searchsorted(self.steps, wanted), len(self.steps) - 1)
            known = self.steps[index] == wanted
            places, at = places[known], self.reached[index[known]]
            nodes.append(np.zeros(longest * number, dtype=np.int32))
            costs.append(np.full(longest * number, math.inf))
            nodes[-1][places], costs[-1][places] = at, self.losses[at]
        nodes, costs = np.stack(nodes), np.stack(costs).reshape(-1, longest, number)
        strange = (inside & np.isinf(costs[0])).any(axis=0)
        losses, seconds = np.full((2, longest + 1, number), math.inf)
        lengths = np.zeros((longest + 1, number), dtype=np.int64)
        losses[0] = 0.0
        for end in range(1, longest + 1):
            long = np.searchsorted(-sizes, -end, side="right")
            first, second, length = losses[end, :long], seconds[end, :long], lengths[end, :long]
            # The longest last piece goes first, so it wins ties.
            for size in range(min(end, len(nodes)), 0, -1):
                way = losses[end - size, :long] + costs[size - 1, end - size, :long]
                better = way < first
                np.minimum(second, np.maximum(first, way), out=second)
                np.minimum(first, way, out=first)
                length[better] = size
        ends, gaps, going = sizes.copy(), np.full(number, math.inf), np.flatnonzero(~strange)
        pieces = np.full((number, longest), -1, dtype=np.int32)
        scores = -losses[sizes, np.arange(number)]
        for place in range(longest - 1, -1, -1):
            end = ends[going]
            size = lengths[end, going]
            gaps[going] = np.minimum(gaps[going], seconds[end, going] - losses[end, going])
            pieces[going, place] = self.ids[nodes[size - 1, (end - size) * number + going]]
            ends[going] = end - size
            going = going[end > size]
            if not len(going):
                break
        counts = (pieces >= 0).sum(axis=1)
        bounds, flat = np.cumsum(counts).tolist(), pieces[pieces >= 0].tolist()
        for word, score, gap, count, bound, odd in zip(words, scores.tolist(), gaps.tolist(), counts.tolist(), bounds,
                                                       strange.tolist()):
            found[word] = self.best(word) if odd else (score, tuple(flat[bound - count:bound]), gap)
        return found

    def segment(self, word: str, count: int) -> list[tuple[float, tuple[int, ...]]]:
        """The ``count`` best segmentations of a word with their scores, best first."""
        size, arrivals = len(word), self.lattice(word, count)
        # Of equal totals the one nearest to the start goes first, so ties don't widen the search.
        found, frontier, order = [], [(arrivals[size][0][0], size, 0, 0.0, ())], 0
        while frontier and len(found) < count:
            total, end, _, done, tail = heapq.heappop(frontier)
            if end == 0:
                found.append((-total, tail))
                continue
            for loss, begin, (score, piece) in arrivals[end]:
                order += 1
                heapq.heappush(frontier, (loss - done, begin, order, score + done, piece + tail))
        return found

    def decode(self, ids: np.ndarray) -> str:
        """The text of a segmentation."""
        ids = np.asarray(ids, dtype=np.int32)
        texts = self.texts[ids].tolist()
        if not self.is_byte[ids].any():
            return "".join(texts)[1:]
        parts, pending = [], bytearray()
        for piece, text in zip(ids.tolist(), texts):
            if text is None:
                pending.append(self.byte_values[piece])
                continue
            if pending:
                parts.append(pending.decode("utf-8", "surrogatepass"))
                pending = bytearray()
            parts.append(text)
        parts.append(pending.decode("utf-8", "surrogatepass"))
        return "".join(parts)[1:]


class Encoder:
    """Joins the segmentations of words to those of texts.

    Keeps the best segmentation of the words met so far in arrays: its score, the loss of the second best, and its pieces.
    """

    def __init__(self, vocabulary: PieceVocabulary, count: int):
        self.vocabulary, self.count = vocabulary, count
        self.numbers: dict[str, int] = {}
        self.scores, self.gaps = np.empty((2, 0))
        self.sizes, self.begins, self.pieces = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int32)

    def _pieces_of(self, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The pieces of the numbered words in a row, and where each word ends in it."""
        sizes = self.sizes[numbers]
        ends = np.cumsum(sizes)
        return self.pieces[np.arange(sizes.sum()) + np.repeat(self.begins[numbers] - ends + sizes, sizes)], ends

    def _learn(self, used: set[str]) -> None:
        """Find the segmentations of the words that aren't known yet. When there are too many, only ``used`` stay."""
        new = sorted(used.difference(self.numbers), key=len)
        if len(self.numbers) + len(new) > MAX_CACHED_WORDS:
            kept = [word for word in used if word in self.numbers]
            places = np.array([self.numbers[word] for word in kept], dtype=np.int64)
            self.pieces = self._pieces_of(places)[0]
            self.scores, self.gaps, self.sizes = self.scores[places], self.gaps[places], self.sizes[places]
            self.numbers = dict(zip(kept, range(len(kept))))
            self.begins = np.cumsum(self.sizes) - self.sizes
        found = {}
        for begin in range(0, len(new), WORDS_AT_ONCE):
            found.update(self.vocabulary.best_of_all(new[begin:begin + WORDS_AT_ONCE]))
        if not found:
            return
        scores, pieces, gaps = zip(*found.values())
        self.numbers.update(zip(found, range(len(self.numbers), len(self.numbers) + len(found))))
        self.scores, self.gaps = np.append(self.scores, scores), np.append(self.gaps, gaps)
        self.sizes = np.append(self.sizes, list(map(len, pieces)))
        self.pieces = np.append(self.pieces, np.fromiter(chain.from_iterable(pieces), dtype=np.int32))
        self.begins = np.cumsum(self.sizes) - self.sizes

    def encode_all(self, texts: list[str]) -> Iterator[list[tuple[float, np.ndarray]]]:
        """For every text its best segmentations with their scores, best first."""
        words = [self.vocabulary.words.findall(" " + text) if text else [] for text in texts]
        self._learn(set().union(*words))
        return map(self._join, words)

    def encode(self, text: str) -> list[tuple[float, np.ndarray]]:
        """The best segmentations of one text with their scores, best first."""
        return next(self.encode_all([text]))

    def _join(self, words: list[str]) -> list[tuple[float, np.ndarray]]:
        if not words:
            return [(0.0, np.empty(0, dtype=np.int32))]
        numbers = np.fromiter(map(self.numbers.__getitem__, words), dtype=np.int64, count=len(words))
        pieces, ends = self._pieces_of(numbers)
        # Only the words that lose least by their second choice can differ in the next best segmentations,
        # so only these are searched for more than their best one.
        places = sorted(np.argsort(self.gaps[numbers], kind="stable")[:self.count - 1].tolist())
        others = [self.vocabulary.segment(words[place], self.count) for place in places]
        choices: list[tuple[float, tuple]] = [(0.0, ())]
        for found in others:
            choices = heapq.nsmallest(self.count, [
                (loss + found[0][0] - score, (*ranks, rank))
                for loss, ranks in choices for rank, (score, _) in enumerate(found)])
        top, texts = float(self.scores[numbers].sum()), []
        for loss, ranks in choices:
            parts, done = [], 0
            for place, found, rank in zip(places, others, ranks):
                parts += pieces[done:ends[place - 1] if place else 0], np.array(found[rank][1], dtype=np.int32)
                done = ends[place]
            texts.append((top - loss, np.concatenate([*parts, pieces[done:]])))
        return texts


def encode_documents(documents: DataFrame, text: str = "text", count: int = 2,
                     model_file: str | None = None) -> DataFrame:
    """Encode every text and decode it again.

    Returns the document (a struct), ``pieces`` (ids of the best segmentation),
    ``score``, ``other_pieces`` and ``other_scores`` (the next best ones, up to
    ``count`` in all), and ``decoded_text``, which equals the text. Null and
    empty texts have no pieces and decode to an empty text. Equal scores keep
    the order of the search, so repeated rows get equal pieces. The model is
    read once, by the driver; it defaults to the one in ``TOKENIZER_DIR``.
    """
    path = model_file or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)
    # A Python worker keeps what it has read of a broadcast, so its later tasks find the words of earlier ones.
    shared = documents.sparkSession.sparkContext.broadcast(Encoder(PieceVocabulary(path), count))

    def encode(batch: pa.RecordBatch) -> list:
        encoder, rows = shared.value, []
        texts = [value.decode("utf-8", "replace") for value in texts_of(field_of(batch, text))]
        for (score, pieces), *others in encoder.encode_all(texts):
            rows.append((pieces, score, [ids for _, ids in others], [s for s, _ in others],
                         encoder.vocabulary.decode(pieces)))
        return [list(values) for values in zip(*rows)] if rows else [[]] * 5

    ids = ArrayType(IntegerType())
    return add_columns(as_documents(documents), StructType([
        column("pieces", ids), column("score", DoubleType()), column("other_pieces", ArrayType(ids)),
        column("other_scores", ArrayType(DoubleType())), column("decoded_text", StringType())]), encode, RUN_BYTES)
