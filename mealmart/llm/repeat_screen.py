"""Prefilter text for repeated fixed-length windows, with no false negatives.

Each window selects a content-defined anchor (a minimizer): the long substring whose leading bytes
have the smallest hash. Identical windows select identical anchors, so a window is unique if its
anchor is selected at only one position. Hash collisions only cause false positives.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from mealmart.llm.arrays import (
    counts_to_bounds,
    merge_ranges,
    mix64,
    ranges,
    find_run_bounds,
    to_binary_array,
)
from mealmart.llm.counting import FeatureSpace, FeatureTotals, map_with_totals
from mealmart.llm.tasks import Columns, ScratchSpace
from mealmart.llm.texts import TextBuffer

_REGION_SCHEMA = "anchor long, doc_id long, start long, text binary"
_MAX_CHOICES = 64
_REGION_WINDOWS = 3**10
# One hash is computed per byte, and a slice's hashes should fit in the CPU cache.
_SLICE_BYTES = 96 << 10
_ANCHORS_PER_STEP = 4096
# Multiplying by this puts a hash in the upper 32 bits and leaves the lower 32 for a position.
_HASH_MULTIPLIER = np.uint64(0x9E3779B1 << 32)


def find_candidate_regions(
    texts: DataFrame, window: int, period: int, scratch: ScratchSpace
) -> DataFrame:
    """Find text regions that together contain every repeated window exactly once.

    Returns each region's ``doc_id``, ``start`` byte offset, ``text`` and minimum ``anchor`` hash,
    which similar regions tend to share. Where possible, a region is aligned to start a multiple of
    ``period`` bytes before that anchor. The result is backed by ``scratch``.
    """
    prefilter = _RepeatPrefilter(window, min(window // 3 + 1, _MAX_CHOICES), period)
    anchor_spacing = (prefilter.choices + 1) / 2
    return map_with_totals(
        texts,
        prefilter.anchors,
        anchor_spacing,
        prefilter.regions,
        _REGION_SCHEMA,
        scratch,
        _SLICE_BYTES,
    )


@dataclass(frozen=True)
class _AnchorSelection:
    """Maps windows starting in ``[firsts[i], ends[i])`` to the anchor at offset ``places[i]``."""

    firsts: np.ndarray
    ends: np.ndarray
    places: np.ndarray
    hashes: np.ndarray

    def where(self, mask: np.ndarray) -> _AnchorSelection:
        return _AnchorSelection(
            self.firsts[mask], self.ends[mask], self.places[mask], self.hashes[mask]
        )

    def merged(self) -> _AnchorSelection:
        """Merge adjacent window ranges, keeping the anchor with the smallest hash for each."""
        starts, ends = merge_ranges(self.firsts, self.ends)
        range_ids = np.searchsorted(starts, self.firsts, "right")
        min_indices = np.lexsort((self.hashes, range_ids))[
            find_run_bounds(range_ids)[:-1]
        ]
        return _AnchorSelection(
            starts, ends, self.places[min_indices], self.hashes[min_indices]
        )


@dataclass(frozen=True)
class _RepeatPrefilter:
    window: int
    choices: int
    period: int

    def anchors(self, batch: pa.RecordBatch, space: FeatureSpace) -> np.ndarray:
        """Return one feature per selected anchor position."""
        return space.features(self._picks(TextBuffer(batch["text"])).hashes)

    def regions(
        self, batch: pa.RecordBatch, space: FeatureSpace, totals: FeatureTotals
    ) -> Columns:
        texts = TextBuffer(batch["text"])
        selection = self._picks(texts)
        candidates = selection.where(
            totals.of(space.features(selection.hashes)) > 1
        ).merged()
        text_indices = np.searchsorted(texts.bounds, candidates.firsts, "right") - 1
        starts = self._aligned(candidates, texts.bounds[text_indices])

        # Split very long regions into overlapping chunks to keep block sizes bounded.
        chunk_counts = -(-(candidates.ends - starts) // _REGION_WINDOWS)
        region_ids = np.repeat(np.arange(len(chunk_counts)), chunk_counts)
        chunk_indices = ranges(np.zeros_like(chunk_counts), chunk_counts)
        starts = starts[region_ids] + chunk_indices * _REGION_WINDOWS
        text_indices = text_indices[region_ids]
        lengths = (
            np.minimum(candidates.ends[region_ids] - starts, _REGION_WINDOWS)
            + self.window
            - 1
        )
        return {
            "anchor": candidates.hashes[region_ids].view(np.int64) + chunk_indices,
            "doc_id": batch["doc_id"].take(text_indices),
            "start": starts - texts.bounds[text_indices],
            "text": to_binary_array(
                texts.data[ranges(starts, lengths)], counts_to_bounds(lengths)
            ),
        }

    def _aligned(
        self, candidates: _AnchorSelection, text_starts: np.ndarray
    ) -> np.ndarray:
        """Return region starts, aligned unless that would overlap the previous text or region."""
        aligned_starts = (
            candidates.firsts - (candidates.firsts - candidates.places) % self.period
        )
        can_align = aligned_starts >= np.maximum(
            text_starts, np.append(0, candidates.ends)[:-1]
        )
        return np.where(can_align, aligned_starts, candidates.firsts)

    def _picks(self, texts: TextBuffer) -> _AnchorSelection:
        """Select an anchor for each window within a text, breaking hash ties by lowest position."""
        data = np.append(texts.data, np.zeros(self.window, np.uint8))
        anchor_width = self.window - self.choices + 1
        word_dtype = np.dtype("<u4" if anchor_width >= 4 else "u1")
        num_positions = len(data) - anchor_width + 1
        num_words = anchor_width // word_dtype.itemsize
        hash_keys = np.ndarray(num_positions, word_dtype, data, strides=(1,)).astype(
            np.uint64
        )
        hash_keys *= _HASH_MULTIPLIER
        hash_keys |= np.arange(num_positions, dtype=np.uint64)
        minimizers = _sliding_minimum(hash_keys, self.choices)
        run_bounds = find_run_bounds(minimizers)
        positions = (minimizers[run_bounds[:-1]] & 0xFFFFFFFF).view(np.int64)

        text_indices = np.searchsorted(texts.bounds[:-1], positions, "right") - 1
        starts = np.maximum(run_bounds[:-1], texts.bounds[text_indices])
        ends = np.minimum(run_bounds[1:], texts.bounds[text_indices + 1] - self.window)
        anchors = np.ndarray(
            num_positions, f"V{num_words * word_dtype.itemsize}", data, strides=(1,)
        )
        multipliers = mix64(np.arange(1, num_words + 1, dtype=np.uint64)) | 1
        chunks = np.split(
            positions, range(_ANCHORS_PER_STEP, len(positions), _ANCHORS_PER_STEP)
        )
        sums = [
            anchors[chunk].view(word_dtype).reshape(-1, num_words) @ multipliers
            for chunk in chunks
        ]
        return _AnchorSelection(
            starts, ends, positions, mix64(np.concatenate(sums))
        ).where(starts < ends)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each sliding window of ``width`` elements. Overwrites ``values``."""
    covered, buffer = 1, np.empty_like(values)
    while covered < width:
        step = min(covered, width - covered)
        minima = np.minimum(
            values[:-step], values[step:], out=buffer[: len(values) - step]
        )
        values, buffer, covered = minima, values, covered + step
    return values
