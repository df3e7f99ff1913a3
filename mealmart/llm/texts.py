"""Vectorized word, line and n-gram extraction for batches of texts, using numpy inside a task."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa

from mealmart.llm.arrays import counts_to_bounds, mix64

WHITESPACE = "\x20\x09\x0a\x0b\x0c\x0d"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Lookup tables marking word bytes. Every byte of a non-ASCII character counts as a letter.
NON_WHITESPACE = bytes(chr(byte) not in WHITESPACE for byte in range(256))
ALPHANUMERIC = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))

_HASH_BASE = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class Spans:
    """Byte ranges in text order. The spans of text ``i`` are ``bounds[i]:bounds[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each span."""
        return np.repeat(np.arange(len(self.counts)), self.counts)


class TextBuffer:
    """Concatenated UTF-8 texts, each newline-terminated so that no word crosses a text boundary."""

    def __init__(self, column: pa.Array | pa.ChunkedArray) -> None:
        texts = column.cast(pa.large_binary()).to_pylist()
        self._raw = b"\n".join([*texts, b""])
        self.data = np.frombuffer(self._raw, np.uint8)
        self.bounds = counts_to_bounds([len(text) + 1 for text in texts])

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def words(self, char_class: bytes = NON_WHITESPACE) -> Spans:
        """Return word spans: maximal runs of bytes marked in the ``char_class`` lookup table."""
        is_word_byte = np.frombuffer(self._raw.translate(char_class), bool)
        edges = np.flatnonzero(np.diff(is_word_byte, prepend=False))
        return self._spans(edges[0::2].copy(), edges[1::2].copy())

    def lines(self) -> Spans:
        ends = np.flatnonzero(self.data == ord("\n"))
        return self._spans(np.append(0, ends + 1)[:-1], ends)

    def hashes(self, spans: Spans) -> np.ndarray:
        """Return a position-independent 64-bit hash of each span's bytes."""
        sums, inverse_powers = self._prefix_sums
        return mix64(
            (sums[spans.ends] - sums[spans.starts]) * inverse_powers[spans.starts]
        )

    def _spans(self, starts: np.ndarray, ends: np.ndarray) -> Spans:
        return Spans(starts, ends, np.searchsorted(starts, self.bounds))

    @cached_property
    def _prefix_sums(self) -> tuple[np.ndarray, np.ndarray]:
        powers, inverse_powers = _hash_base_powers(max(20, len(self.data).bit_length()))
        sums = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum((self.data + np.uint64(1)) * powers[: len(self.data)], out=sums[1:])
        return sums, inverse_powers


def rolling_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Compute a polynomial hash of each window of ``width`` values, in about log2(width) passes."""
    if len(values) < width:
        return np.zeros(0, np.uint64)
    if width == 1:
        return values.astype(np.uint64)
    half_width = width // 2
    half_hashes = rolling_hashes(values, half_width)
    hashes = half_hashes[:-half_width] * np.uint64(pow(_HASH_BASE, half_width, 1 << 64))
    hashes += half_hashes[half_width:]
    if width % 2:
        hashes = hashes[:-1] * np.uint64(_HASH_BASE)
        hashes += values[width - 1 :].astype(np.uint64, copy=False)
    return hashes


def hash_word_ngrams(
    words: Spans, hashes: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first-word index and hash of each ``width``-word n-gram within a single text."""
    ngram_hashes = rolling_hashes(hashes, width)
    starts = np.flatnonzero(
        words.owners[: len(ngram_hashes)] == words.owners[width - 1 :]
    )
    return starts, mix64(ngram_hashes[starts])


@lru_cache(maxsize=1)
def _hash_base_powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    def compute_powers(base: int) -> np.ndarray:
        return np.cumprod(np.full(1 << bits, base, np.uint64))

    return compute_powers(_HASH_BASE), compute_powers(pow(_HASH_BASE, -1, 1 << 64))
