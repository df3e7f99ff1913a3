"""Detect possible duplicate hashes with a pair of Bloom filters.

Each hash sets four bits of one 64-bit word in the seen-once filter. Bits that were already set are
also set in the seen-twice filter. Merging two filter pairs gives the pair for their combined input,
so each task builds its own and they are merged word by word. Only non-empty words are stored.
"""

from __future__ import annotations

import operator
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mealmart.llm.arrays import find_run_bounds
from mealmart.llm.tasks import Columns, map_partitions, store
from mealmart.operators.joins import join_lookup

# Four hashes per word keeps the false positive rate below 1%.
_HASHES_PER_WORD = 4
_LANES = 4
_LANE_BITS = 16
_PAIR_COLUMNS = ("word", "once", "twice")


@dataclass(frozen=True)
class DuplicateBloomFilter:
    """The seen-twice filter, stored as a table of ``word`` indices and ``twice`` bitmasks."""

    words: DataFrame
    word_count: int

    @classmethod
    def build(
        cls, df: DataFrame, value: Column, expected_items: int
    ) -> DuplicateBloomFilter:
        """Build a filter from ``value`` in every row, sized for ``expected_items`` insertions."""
        word_count = expected_items // _HASHES_PER_WORD + 1
        word, mask = _hash_to_word_and_mask(value, word_count)
        pairs = df.select(
            word, mask.alias("once"), F.lit(0).cast("long").alias("twice")
        )
        partial_filters = map_partitions(pairs, _merge_words, pairs.schema)
        by_word = partial_filters.repartition("word").sortWithinPartitions("word")
        merged = map_partitions(by_word, _merge_words, pairs.schema)
        # Each hash sets a bit in every lane, so a word with an empty lane can never match.
        lanes = (F.shiftright("twice", lane * _LANE_BITS) for lane in range(_LANES))
        can_match = (
            F.least(*(lane.bitwiseAND((1 << _LANE_BITS) - 1) for lane in lanes)) != 0
        )
        return cls(
            store(merged.where(can_match).drop("once"), "seen-twice"), word_count
        )

    def suspects(
        self, df: DataFrame, value: Column, *cols: str, broadcast: bool
    ) -> DataFrame:
        """Select ``cols`` from rows whose ``value`` may be a duplicate, with no false negatives."""
        word, mask = _hash_to_word_and_mask(value, self.word_count)
        words = F.broadcast(self.words) if broadcast else self.words
        probes = join_lookup(
            df.select(*cols, word, mask.alias("bits")), words, "word", "inner"
        )
        return probes.where(
            F.col("twice").bitwiseAND(F.col("bits")) == F.col("bits")
        ).select(*cols)


def _hash_to_word_and_mask(value: Column, word_count: int) -> tuple[Column, Column]:
    """Hash a value to a word index and a bitmask with one bit set per lane."""
    hashed = F.xxhash64(value)

    def lane_mask(lane: int) -> Column:
        position = (
            F.pmod(F.xxhash64(F.lit(lane), hashed), F.lit(_LANE_BITS))
            + lane * _LANE_BITS
        )
        return F.call_function("shiftleft", F.lit(1).cast("long"), position.cast("int"))

    word = F.pmod(hashed, F.lit(word_count)).alias("word")
    return word, reduce(operator.add, map(lane_mask, range(_LANES)))


def _merge_words(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Merge rows by word within each batch, and across batches if the input is sorted."""
    carry = np.zeros((3, 0), np.int64)
    for batch in batches:
        rows = np.hstack([carry, [column.to_numpy() for column in batch.columns]])
        merged, carry = np.hsplit(
            _reduce_sorted_words(*rows[:, np.argsort(rows[0])]), [-1]
        )
        yield dict(zip(_PAIR_COLUMNS, merged, strict=True))
    yield dict(zip(_PAIR_COLUMNS, carry, strict=True))


def _reduce_sorted_words(
    word: np.ndarray, once: np.ndarray, twice: np.ndarray
) -> np.ndarray:
    """Reduce sorted entries to one per word. Each pairwise pass halves a word's entries."""
    while len(bounds := find_run_bounds(word)) <= len(word):
        is_right = (
            np.arange(len(word)) - np.repeat(bounds[:-1], np.diff(bounds))
        ) % 2 == 1
        right_idx = np.flatnonzero(is_right)
        twice[right_idx - 1] |= twice[right_idx] | (
            once[right_idx - 1] & once[right_idx]
        )
        once[right_idx - 1] |= once[right_idx]
        word = word[~is_right]
        once = once[~is_right]
        twice = twice[~is_right]
    return np.stack([word, once, twice])
