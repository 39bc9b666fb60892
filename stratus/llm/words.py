"""Vectorised word hashing shared by the text operators.

A text is handled as its UTF-8 bytes. Separators are ASCII characters, so words
can be cut on the bytes without decoding, and each word gets a 64-bit hash from
running sums over the whole text: a few array passes per text, no loop per word.
"""

from __future__ import annotations

import numpy as np

_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_INVERSE = np.uint64(pow(int(_BASE), -1, 2**64))
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64)
_BLOCK = 1 << 19

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

# Words are runs of anything but blanks and the control characters from tab to carriage return.
BLANKS = np.zeros(256, dtype=bool)
BLANKS[[0x20, *range(0x09, 0x0E)]] = True

# Words are runs of digits, ASCII letters and everything beyond ASCII.
PUNCTUATION = np.ones(256, dtype=bool)
PUNCTUATION[0x30:0x3A] = PUNCTUATION[0x41:0x5B] = PUNCTUATION[0x61:0x7B] = PUNCTUATION[0x80:] = False

_powers = np.ones(1, dtype=np.uint64)
_inverses = np.ones(1, dtype=np.uint64)


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers, _inverses
    if len(_powers) < size:
        steps = np.full(size, _BASE, dtype=np.uint64)
        steps[0] = 1
        _powers = np.cumprod(steps)
        steps[1:] = _INVERSE
        _inverses = np.cumprod(steps)
    return _powers, _inverses


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that all output bits depend on all input bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _block_words(data: np.ndarray, separators: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    inside = np.zeros(len(data) + 2, dtype=np.int8)
    inside[1:-1] = ~separators[data]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    powers, inverses = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[data] * powers[:len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverses[starts]), starts, ends


def split_words(text: bytes, separators: np.ndarray = BLANKS,
                lower: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes, first bytes and end bytes of a text's words, in order.

    ``lower`` lower-cases A-Z first. Long texts are taken in blocks that end at a
    separator, so the working memory stays near 30 MB unless a single word is
    longer than a block. An empty text has no words.
    """
    data = np.frombuffer(text, dtype=np.uint8)
    if lower:
        data = _LOWER[data]
    if len(data) <= _BLOCK:
        return _block_words(data, separators)
    parts, begin = [], 0
    while begin < len(data):
        end = min(begin + _BLOCK, len(data))
        while end < len(data) and not separators[data[end - 1]]:
            following = np.flatnonzero(separators[data[end:end + _BLOCK]])
            end = end + int(following[0]) + 1 if len(following) else min(end + _BLOCK, len(data))
        hashes, starts, ends = _block_words(data[begin:end], separators)
        parts.append((hashes, starts + begin, ends + begin))
        begin = end
    return tuple(np.concatenate(column) for column in zip(*parts))


def window_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """One hash for each run of ``length`` consecutive words; none if there are fewer words."""
    count = len(words) - length + 1
    if count <= 0:
        return np.empty(0, dtype=np.uint64)
    # Doubling: a run of 2n words combines the runs of n words at its start and middle.
    result, done, power, size = None, 0, words, 1
    while True:
        if length & size:
            part = power[done:done + count]
            result = mix(part + np.uint64(size)) if result is None else mix(result * _BASE + part)
            done += size
        if done == length:
            return result
        power = mix(power[:-size] * _BASE + power[size:])
        size *= 2
