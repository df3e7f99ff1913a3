"""Distributed DC3 (difference cover modulo 3) suffix sorting (Kärkkäinen and Sanders, 2003).

1. Sample the triples at positions 1 and 2 modulo 3, sort them and use their ranks as
   lexicographic names.
2. Recursively sort the sequences of names to rank the sampled suffixes.
3. Merge all suffixes. Any two reach sampled positions after the same shift of at most two symbols,
   so a sort key of a few symbols and one rank is enough to compare them.

Suffixes are compared on a window of their first ``depth`` symbols, and ties are preserved. The
depth shrinks threefold per level, so duplicates in the corpus do not add recursion levels.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from mealmart.llm.arrays import counts_to_bounds, ranges
from mealmart.llm.sample_sort import Block, SampleSort
from mealmart.llm.tasks import Columns, ScratchSpace

_LABEL_SCHEMA = "block long, lengths array<long>"
SEQUENCES_SCHEMA = f"{_LABEL_SCHEMA}, symbols binary"

# For each position modulo 3, the two shifts that reach a sampled position.
_SHIFTS = ((1, 2), (1, 0), (2, 0))
# Symbols up to this width are used directly as names, since ranks would be no shorter.
_NAME_BYTES = 4
# Base case: windows up to this depth are sorted directly, since merge keys would be longer.
_DIRECT_DEPTH = 6


@dataclass(frozen=True)
class Sequences:
    """Sequences totalling about ``size`` big-endian symbols of ``width`` bytes each.

    Each row of ``blocks`` holds the ``lengths`` and concatenated ``symbols`` of several sequences.
    A task sorts about ``range_items`` suffixes at a time. Sampling is lazy: ``samplings`` is the
    number of rounds of triple sampling still to be applied to the stored rows.
    """

    blocks: DataFrame
    width: int
    size: int
    range_items: int = 1 << 20
    samplings: int = 0


def rank_windows(sequences: Sequences, depth: int, scratch: ScratchSpace) -> Sequences:
    """Compute the inverse suffix array: the global rank of each window of ``depth`` symbols."""
    if depth == 1 and not sequences.samplings:
        return sequences
    return _sort_windows(sequences, depth, False, scratch)


def flag_repeated_windows(
    sequences: Sequences, depth: int, scratch: ScratchSpace
) -> Sequences:
    """Flag each window with 1 if it equals an adjacent window in the suffix array, else 0."""
    return _sort_windows(sequences, depth, True, scratch)


def sampling_period(depth: int) -> int:
    """Return the period of the sampling pattern across all recursion levels.

    Equal substrings yield equal items at every level if their offsets agree modulo this period.
    """
    return 1 if depth <= _DIRECT_DEPTH else 3 * sampling_period((depth - 2) // 3)


def _sort_windows(
    sequences: Sequences, depth: int, ties_only: bool, output: ScratchSpace
) -> Sequences:
    blocks = sequences.blocks
    width = sequences.width
    spark = sequences.blocks.sparkSession
    sample_depth = (depth - 2) // 3
    sorter = partial(
        SampleSort,
        size=sequences.size,
        range_items=sequences.range_items,
        prepare=partial(_sample_triples, width, sequences.samplings),
        ties_only=ties_only,
    )
    with ScratchSpace(spark, "suffixes") as scratch:
        if depth <= _DIRECT_DEPTH:
            sorter = sorter(
                ((0,),), depth * width, partial(_build_direct_keys, width, depth)
            )
        else:
            with ScratchSpace(spark, "sample") as sample_scratch:
                ranks = rank_windows(
                    _name_sampled_triples(sequences, sample_scratch),
                    sample_depth,
                    sample_scratch,
                )
                rank_blocks = ranks.blocks.toDF("block", "rank_lengths", "ranks")
                blocks = scratch.store(blocks.join(rank_blocks.hint("merge"), "block"))
            key_bytes = (depth - 3 * sample_depth) * width + ranks.width
            sorter = sorter(
                _SHIFTS,
                key_bytes,
                partial(_build_merge_keys, width, ranks.width, depth),
            )
        results = sorter.run(
            blocks, partial(_window_label, depth), _LABEL_SCHEMA, scratch
        )
        results = results.withColumnRenamed("answers", "symbols")
        return replace(
            sequences,
            blocks=output.store(results),
            width=sorter.answer_bytes,
            samplings=0,
        )


def _name_sampled_triples(sequences: Sequences, output: ScratchSpace) -> Sequences:
    """Encode each sequence as two sequences of triple names, starting at positions 1 and 2."""
    width = 3 * sequences.width
    size = sequences.size * 2 // 3
    triples = replace(
        sequences, width=width, size=size, samplings=sequences.samplings + 1
    )
    return triples if width <= _NAME_BYTES else _sort_windows(triples, 1, False, output)


def _sample_triples(width: int, samplings: int, block: Block) -> Block:
    """Apply ``samplings`` rounds of triple sampling, producing symbols of ``width`` bytes."""
    if not samplings:
        return block
    block = _sample_triples(width // 3, samplings - 1, block)
    lengths = np.array(block["lengths"], np.int64)
    starts = np.concatenate(
        [counts_to_bounds(lengths)[:-1] + residue for residue in (1, 2)]
    )
    counts = np.concatenate(
        [np.maximum(lengths - residue, 0) // 3 for residue in (1, 2)]
    )
    triples = _gather_windows(
        block["symbols"], width // 3, _sample_positions(starts, counts), 3
    )
    return block | {"lengths": counts, "symbols": triples.ravel()}


def _build_direct_keys(
    width: int, depth: int, block: Block, _: int, chosen: slice
) -> tuple[np.ndarray, np.ndarray]:
    starts = ranges(
        counts_to_bounds(block["lengths"])[:-1], _window_counts(block, depth)
    )
    keys = _gather_windows(block["symbols"], width, starts[chosen], depth)
    return np.arange(len(starts))[chosen], keys[:, None]


def _build_merge_keys(
    width: int, rank_width: int, depth: int, block: Block, residue: int, chosen: slice
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and merge keys of the windows at one residue modulo 3.

    Each shift has one key: the skipped prefix, the sampled suffix's rank and the remaining symbols.
    """
    window_counts = _window_counts(block, depth)
    counts = (window_counts - residue + 2) // 3
    starts = _sample_positions(
        counts_to_bounds(block["lengths"])[:-1] + residue, counts
    )[chosen]
    rank_offsets = counts_to_bounds(block["rank_lengths"])[:-1].reshape(2, -1)
    key_parts = []
    for shift in _SHIFTS[residue]:
        triple_offset, sample_residue = divmod(residue + shift, 3)
        ranked_end = shift + (depth - 2) // 3 * 3
        rank_positions = ranges(
            rank_offsets[sample_residue - 1] + triple_offset, counts
        )[chosen]
        key_parts += [
            _gather_windows(block["symbols"], width, starts, shift),
            _gather_windows(block["ranks"], rank_width, rank_positions, 1),
            _gather_windows(
                block["symbols"], width, starts + ranked_end, depth - ranked_end
            ),
        ]
    keys = np.hstack(key_parts)
    positions = _sample_positions(
        counts_to_bounds(window_counts)[:-1] + residue, counts
    )[chosen]
    return positions, keys.reshape(len(starts), 2, keys.shape[1] // 2)


def _window_label(depth: int, block: Block) -> Columns:
    return {"block": [block["block"]], "lengths": [_window_counts(block, depth)]}


def _window_counts(block: Block, depth: int) -> np.ndarray:
    return np.maximum(np.array(block["lengths"], np.int64) - depth + 1, 0)


def _sample_positions(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    bounds = counts_to_bounds(counts)
    return np.repeat(starts - 3 * bounds[:-1], counts) + np.arange(0, 3 * bounds[-1], 3)


def _gather_windows(
    symbols: bytes | np.ndarray, width: int, starts: np.ndarray, length: int
) -> np.ndarray:
    """Return the ``length`` symbols at each start position as one row of bytes."""
    row_bytes = length * width
    if not row_bytes or not len(starts):
        return np.zeros((len(starts), row_bytes), np.uint8)
    windows = np.ndarray(
        len(symbols) // width - length + 1, f"V{row_bytes}", symbols, 0, (width,)
    )
    return windows[starts].view(np.uint8).reshape(-1, row_bytes)
