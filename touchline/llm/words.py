"""Vectorised word and shingle hashing over whole batches of texts.

A word is a run of characters other than the space and the ASCII controls
tab to carriage return. Those separators are single bytes in UTF-8, so words
are cut and hashed on the encoded bytes of all texts of a batch at once.
"""

from __future__ import annotations

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_BLOCK_BYTES = 4_000_000

_SEPARATOR = np.zeros(256, dtype=bool)
_SEPARATOR[[0x20, *range(0x09, 0x0E)]] = True
# Separators of terms made of ASCII letters, ASCII digits and all other characters beyond ASCII.
NOT_IN_TERMS = np.zeros(256, dtype=bool)
NOT_IN_TERMS[[b for b in range(128) if not chr(b).isalnum()]] = True
_BYTE_CODE = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_PUNCTUATION = np.zeros(256, dtype=bool)
_PUNCTUATION[list(string.punctuation.encode())] = True
_LOWER_CODE = _BYTE_CODE.copy()
_LOWER_CODE[ord("A"): ord("Z") + 1] = _BYTE_CODE[ord("a"): ord("z") + 1]


@dataclass
class WordBatch:
    """Hashes of all words of some texts; text i has words bounds[i]:bounds[i + 1]."""

    hashes: np.ndarray
    bounds: np.ndarray


def mix(values: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values so that each bit depends on all bits of the input."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def _powers(base: int, count: int) -> np.ndarray:
    powers = np.full(count, base, dtype=np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


_POWER_TABLES: dict[int, np.ndarray] = {}


def _power_table(base: int, count: int) -> np.ndarray:
    table = _POWER_TABLES.get(base)
    if table is None or len(table) < count:
        table = _POWER_TABLES[base] = _powers(base, max(count, _BLOCK_BYTES + 65_536))
    return table[:count]


def hash_words(texts: Sequence[str | None], lower: bool = True, bare: bool = False,
               separator: np.ndarray = _SEPARATOR) -> WordBatch:
    """Hash every word of every text; null texts have no words.

    With ``lower`` the letters A to Z count as a to z. With ``bare`` words count
    without ASCII punctuation at their edges, and not at all if nothing else is left. Equal words have equal
    hashes in every batch and process. ``separator`` marks the bytes between words.
    """
    encoded = [b"" if text is None else text.encode("utf-8", "surrogatepass") for text in texts]
    data = np.frombuffer(b" ".join(encoded) + b" ", dtype=np.uint8)
    ends_of_texts = np.cumsum(np.fromiter(map(len, encoded), np.int64, len(encoded)) + 1)
    inside = ~separator[data]
    edges = np.flatnonzero(np.diff(inside, prepend=False))
    starts, ends = edges[0::2], edges[1::2]
    if bare:
        solid = inside & ~_PUNCTUATION[data]
        trimmed = np.flatnonzero(~(solid[starts] & solid[ends - 1]))
        if len(trimmed):
            places = np.flatnonzero(solid)
            first = np.searchsorted(places, starts[trimmed])
            last = np.searchsorted(places, ends[trimmed])
            some = last > first
            starts[trimmed[some]], ends[trimmed[some]] = places[first[some]], places[last[some] - 1] + 1
            starts, ends = np.delete(starts, trimmed[~some]), np.delete(ends, trimmed[~some])
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    codes = (_LOWER_CODE if lower else _BYTE_CODE)[data]
    np.cumsum(codes * _power_table(_BASE, len(data)), out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * _power_table(_BASE_INVERSE, len(data))[starts])
    bounds = np.concatenate([[0], np.searchsorted(starts, ends_of_texts)])
    return WordBatch(hashes, bounds)


def blocks(texts: Sequence[str | None], size: int = _BLOCK_BYTES) -> Iterator[slice]:
    """Slices of consecutive texts of about ``size`` characters each, so that
    working arrays stay small; a longer text forms a slice of its own."""
    start, held = 0, 0
    for position, text in enumerate(texts):
        length = len(text) if text is not None else 0
        if position > start and held + length > size:
            yield slice(start, position)
            start, held = position, 0
        held += length
    if start < len(texts):
        yield slice(start, len(texts))


def shingles(words: WordBatch, width: int) -> WordBatch:
    """Hash every run of ``width`` words; a text with fewer words gives all its
    words as one shingle, a text without words gives none."""
    counts = np.diff(words.bounds)
    made = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    bounds = np.concatenate([[0], np.cumsum(made)])
    text_of = np.repeat(np.arange(len(counts)), made)
    first = words.bounds[:-1][text_of] + np.arange(bounds[-1]) - bounds[:-1][text_of]
    hashes = np.zeros(len(first), dtype=np.uint64)
    padded = np.concatenate([words.hashes, np.zeros(width, dtype=np.uint64)])
    for offset in range(width):
        hashes = hashes * np.uint64(_BASE) + padded[first + offset]
    for text in np.flatnonzero((counts > 0) & (counts < width)):
        own = words.hashes[words.bounds[text]: words.bounds[text + 1]]
        hashes[bounds[text]] = (mix(own + _powers(_BASE, len(own))).sum(dtype=np.uint64))
    return WordBatch(mix(hashes), bounds)


def windows(words: WordBatch, length: int) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each word's window, the ``length`` words from it on, and whether
    the text holds that many; each hash takes the same time at any length."""
    count = len(words.hashes)
    sums = np.zeros(count + 1, dtype=np.uint64)
    np.cumsum(words.hashes * _power_table(_BASE, count), out=sums[1:])
    ends = np.minimum(np.arange(count) + length, count)
    hashes = mix((sums[ends] - sums[:-1]) * _power_table(_BASE_INVERSE, count))
    last = np.repeat(words.bounds[1:] - length, np.diff(words.bounds))
    return hashes, np.arange(count) <= last
