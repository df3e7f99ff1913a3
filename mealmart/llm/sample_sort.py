"""Distributed sample sort that returns the global rank of every item to its source block.

Items are rows of byte keys, and may be of several kinds with different keys. Any two kinds share a
key, and all keys define the same order. Each block deduplicates its items and range-partitions them
by sampled splitters, so even a heavily skewed item shuffles only one record per block. Each range
sorts the items of each kind, merges the kinds, and returns its results in request order.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mealmart.llm.arrays import find_run_bounds, stable_argsort
from mealmart.llm.parcels import (
    MESSAGE_SCHEMA,
    build_replies,
    unpack_messages,
    pack_messages,
)
from mealmart.llm.tasks import Columns, ScratchSpace, map_groups, map_rows

Block = dict[str, Any]

# Cap the range count because the splitters are broadcast. Beyond the cap, ranges grow instead.
_MAX_RANGES = 1 << 18
_SAMPLES_PER_RANGE = 32
# A range can reach this multiple of its planned size before its ranks overflow.
_HEADROOM = 16


@dataclass(frozen=True)
class SampleSort:
    """Sample sort of about ``size`` items, in blocks that ``prepare`` builds from the stored rows.

    ``kinds`` lists the key ids of each kind. A kind is sorted by its lowest key id and partitioned
    by its first, which kind 0 must also have. ``items(block, kind, selection)`` returns a slice of
    that kind's items: their positions in the block, and their keys as a byte array of shape
    (item, key, ``key_bytes``).

    The result for each item is its rank or, with ``ties_only``, a one-byte flag for whether it
    equals an adjacent item in sort order. Ranks are big-endian, order-preserving and equal for
    equal items, but not dense.
    """

    kinds: tuple[tuple[int, ...], ...]
    key_bytes: int
    items: Callable[[Block, int, slice], tuple[np.ndarray, np.ndarray]]
    size: int
    range_items: int
    prepare: Callable[[Block], Block]
    ties_only: bool = False

    @property
    def answer_bytes(self) -> int:
        return (
            1
            if self.ties_only
            else ((self._ranges * self._range_ranks).bit_length() + 7) // 8
        )

    def run(
        self,
        blocks: DataFrame,
        metadata_fn: Callable[[Block], Columns],
        schema: str,
        scratch: ScratchSpace,
    ) -> DataFrame:
        """Sort all items and return each block's ``metadata_fn`` columns and ``answers``."""
        splitters = blocks.sparkSession.sparkContext.broadcast(self._splitters(blocks))
        messages = map_rows(
            blocks, partial(self._send, splitters, metadata_fn), MESSAGE_SCHEMA
        )
        replies = scratch.store(
            map_groups(messages, "target", self._merge, MESSAGE_SCHEMA)
        )
        replies = replies.withColumn("block", F.expr(f"target div {len(self.kinds)}"))
        return map_groups(replies, "block", self._receive, f"{schema}, answers binary")

    @property
    def _ranges(self) -> int:
        return min(self.size // self.range_items + 1, _MAX_RANGES)

    @property
    def _range_ranks(self) -> int:
        return _HEADROOM * max(self.range_items, self.size // self._ranges)

    def _splitters(self, blocks: DataFrame) -> np.ndarray:
        """Sample items of kind 0 and return sorted splitters for ranges of roughly equal size."""
        step = self.size // (self._ranges * _SAMPLES_PER_RANGE * len(self.kinds)) + 1

        def sample_block(block: Block) -> Iterator[Columns]:
            offset = np.random.default_rng(block["block"]).integers(step)
            _, items = self.items(self.prepare(block), 0, slice(offset, None, step))
            yield {"items": [items.tobytes()]}

        sampled = b""
        if self._ranges > 1:
            samples_df = map_rows(blocks, sample_block, "items binary").where(
                "length(items) > 0"
            )
            sampled = b"".join(samples_df.toArrow()["items"].to_pylist())
        items, _ = self._sorted(np.frombuffer(sampled, np.uint8), 0)
        return (
            items[np.arange(1, self._ranges) * len(items) // self._ranges]
            if sampled
            else items
        )

    def _send(
        self,
        splitters: Broadcast[np.ndarray],
        metadata_fn: Callable[[Block], Columns],
        block: Block,
    ) -> Iterator[Columns]:
        """Yield the block's messages, plus a metadata record that maps positions to replies."""
        block = self.prepare(block)
        sender = block["block"] * len(self.kinds)
        positions, request_indices, offset = [], [], 0
        for kind, (key, *_) in enumerate(self.kinds):
            kind_positions, items = self.items(block, kind, slice(None))
            items, inverse = self._sorted(items, kind)
            bounds = np.searchsorted(
                self._key(items, kind, key), self._key(splitters.value, 0, key)
            )
            counts = np.diff(bounds, prepend=0, append=len(items))
            targets = np.repeat(np.arange(len(counts)), counts)
            yield pack_messages(
                sender + kind, targets, items.ravel().view(self._record_type)
            )
            positions.append(kind_positions)
            request_indices.append(inverse + offset)
            offset += len(items)
        lookup = np.empty(sum(map(len, positions)), np.uint32)
        lookup[np.concatenate(positions)] = np.concatenate(request_indices)
        payload = pickle.dumps(
            (metadata_fn(block), pa.compress(lookup, asbytes=True), lookup.nbytes)
        )
        yield {"target": [-1 - sender], "sender": [sender], "records": [payload]}

    def _merge(self, messages: pa.Table) -> Iterator[Columns]:
        """Build one range's replies. An item's local rank counts the smaller items of all kinds."""
        target = messages["target"][0].as_py()
        if target < 0:
            yield build_replies(messages, *unpack_messages(messages, np.uint8))
            return
        kind_ids = messages["sender"].to_numpy() % len(self.kinds)
        by_kind = [messages.filter(kind_ids == kind) for kind in range(len(self.kinds))]
        unpacked = [unpack_messages(part, self._record_type) for part in by_kind]
        runs = [
            self._sorted(records, kind) for kind, (records, _) in enumerate(unpacked)
        ]

        n_smaller = [np.arange(len(items)) for items, _ in runs]
        for left, right in combinations(range(len(self.kinds)), 2):
            (key,) = set(self.kinds[left]) & set(self.kinds[right])
            left_keys, right_keys = (
                self._key(runs[kind][0], kind, key) for kind in (left, right)
            )
            if len(right_keys):
                lower_bound = np.searchsorted(right_keys, left_keys)
                upper_bound = lower_bound + (
                    right_keys.take(lower_bound, mode="clip") == left_keys
                )
                n_smaller[left] += lower_bound
                n_smaller[right] += np.cumsum(
                    np.bincount(upper_bound, minlength=len(right_keys) + 1)
                )[:-1]
        ranks = [
            counts[inverse]
            for counts, (_, inverse) in zip(n_smaller, runs, strict=True)
        ]
        rank_counts = np.bincount(np.concatenate(ranks))
        if len(rank_counts) > self._range_ranks:
            raise OverflowError(
                "a sorted range is far larger than its sample suggested"
            )
        first_rank = target * self._range_ranks
        for part, (_, bounds), kind_ranks in zip(by_kind, unpacked, ranks, strict=True):
            values = (
                rank_counts[kind_ranks] > 1
                if self.ties_only
                else first_rank + kind_ranks
            )
            encoded = (
                values.astype(">u8")
                .view(np.uint8)
                .reshape(-1, 8)[:, -self.answer_bytes :]
            )
            yield build_replies(
                part, encoded.ravel().view(f"V{self.answer_bytes}"), bounds
            )

    def _receive(self, replies: pa.Table) -> Iterator[Columns]:
        replies = replies.sort_by([("target", "ascending"), ("sender", "ascending")])
        metadata, compressed, size = pickle.loads(replies["records"][0].as_py())
        request_indices = np.frombuffer(pa.decompress(compressed, size), np.uint32)
        values, _ = unpack_messages(replies.slice(1), f"V{self.answer_bytes}")
        if self.ties_only:
            values = values.view(bool) | (np.bincount(request_indices) > 1)
        yield {**metadata, "answers": [values.take(request_indices).tobytes()]}

    @property
    def _record_type(self) -> str:
        return f"V{len(self.kinds[0]) * self.key_bytes}"

    def _sorted(self, records: np.ndarray, kind: int) -> tuple[np.ndarray, np.ndarray]:
        keys = self.kinds[kind]
        items = records.view(np.uint8).reshape(-1, len(keys), self.key_bytes)
        return _sort_distinct(items, keys.index(min(keys)))

    def _key(self, items: np.ndarray, kind: int, key: int) -> np.ndarray:
        return items[:, self.kinds[kind].index(key)].ravel().view(f"S{self.key_bytes}")


def _sort_distinct(items: np.ndarray, key: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct items sorted by one key, and inverse indices as in ``np.unique``.

    A single sort on the leading bits orders most items. Only distinct items that share this prefix
    are then sorted by their full key.
    """
    count, _, width = items.shape
    if not count:
        return items, np.zeros(0, np.int64)
    size = min(width, 8)
    prefixes = _extract_digit(items, key, size, size) >> max(
        8 * size + count.bit_length() - 64, 0
    )
    order = stable_argsort(prefixes)
    items, is_run_start = _drop_adjacent_duplicates(items.take(order, axis=0), key)
    inverse = np.cumsum(is_run_start) - 1

    prefix_counts = np.diff(find_run_bounds(prefixes.take(order[is_run_start])))
    ties = np.flatnonzero(np.repeat(prefix_counts > 1, prefix_counts))
    if len(ties):
        permutation = np.arange(len(items))
        permutation[ties] = ties[_radix_argsort(items.take(ties, axis=0), key)]
        items, is_run_start = _drop_adjacent_duplicates(
            items.take(permutation, axis=0), key
        )
        inverse = _scatter(np.cumsum(is_run_start) - 1, permutation).take(inverse)
    return items, _scatter(inverse, order)


def _radix_argsort(items: np.ndarray, key: int) -> np.ndarray:
    """Return sort indices from an LSD radix sort, using the widest digits a 64-bit sort allows."""
    order = np.arange(len(items))
    size = (64 - len(items).bit_length()) // 8
    for end in range(items.shape[2], 0, -size):
        order = order.take(
            stable_argsort(_extract_digit(items, key, end, size).take(order))
        )
    return order


def _drop_adjacent_duplicates(
    items: np.ndarray, key: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first item of each run of equal keys, and the mask that selects those items."""
    is_run_start = np.zeros(len(items), bool)
    is_run_start[0] = True
    for end in range(items.shape[2], 0, -8):
        digit = _extract_digit(items, key, end, 8)
        is_run_start[1:] |= digit[1:] != digit[:-1]
    return items.compress(is_run_start, axis=0), is_run_start


def _extract_digit(items: np.ndarray, key: int, end: int, size: int) -> np.ndarray:
    """Read up to ``size`` bytes of each item's key, ending at offset ``end``, as an integer."""
    rows = items.reshape(len(items), -1)
    stop = key * items.shape[2] + end
    if rows.shape[1] < 8:
        rows = np.pad(rows, ((0, 0), (0, 8)))
    start = max(stop - 8, 0)
    words = np.ndarray(len(rows), ">u8", rows, start, rows.shape[1:]).astype(np.uint64)
    words >>= 8 * (start + 8 - stop)
    words &= 256 ** min(size, end) - 1
    return words


def _scatter(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    result = np.empty_like(values)
    result[indices] = values
    return result
