"""Count hashed features across a corpus and look up the totals for each text.

Texts are grouped into blocks of a few megabytes. Each block pre-aggregates its features and sends
one six-byte record per distinct feature to that feature's hash bucket. Each bucket sums the counts
and returns totals only for features that occur more than once. Even a feature that appears in
every text costs just one record per block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mealmart.llm.arrays import (
    counts_to_bounds,
    group_sums,
    find_run_bounds,
    stable_argsort,
)
from mealmart.llm.parcels import (
    MESSAGE_SCHEMA,
    build_replies,
    unpack_messages,
    pack_messages,
)
from mealmart.llm.tasks import (
    SLICE_BYTES,
    Columns,
    ScratchSpace,
    map_cogroups,
    map_groups,
    map_partitions,
    slice_text_batches,
)

_BLOCK_BYTES = 4 << 20
# Adding this many bytes per text keeps the number of texts in a block within a 16-bit count.
_TEXT_OVERHEAD = 128
_BUCKET_FEATURES = 1 << 20

_COUNT_DTYPE = np.dtype([("fingerprint", "<u4"), ("count", "<u2")])
_TOTAL_DTYPE = np.dtype([("fingerprint", "<u4"), ("count", "<u4")])


@dataclass(frozen=True)
class FeatureSpace:
    """A hash space that grows with the corpus. Each feature is a bucket plus a 32-bit fingerprint.

    At any size, about one feature in 4,000 collides with another and shares its count.
    """

    buckets: int

    def features(self, hashes: np.ndarray) -> np.ndarray:
        return hashes % np.uint64(self.buckets << 32)


@dataclass(frozen=True)
class FeatureTotals:
    """The corpus-wide counts of one block's features."""

    repeated: np.ndarray
    counts: np.ndarray

    def of(self, features: np.ndarray) -> np.ndarray:
        if not len(self.repeated):
            return np.ones(len(features), np.uint32)
        indices = np.searchsorted(self.repeated[:-1], features)
        return np.where(self.repeated[indices] == features, self.counts[indices], 1)


def map_with_totals(
    texts: DataFrame,
    extract: Callable[[pa.RecordBatch, FeatureSpace], np.ndarray],
    bytes_per_feature: float,
    map_fn: Callable[[pa.RecordBatch, FeatureSpace, FeatureTotals], Columns],
    schema: str,
    scratch: ScratchSpace,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Count the features from ``extract`` across the corpus, then apply ``map_fn`` to the texts.

    Both callbacks receive batches of ``doc_id`` and ``text`` rows. ``bytes_per_feature`` estimates
    how much text yields one feature. The returned DataFrame reads from ``scratch``.
    """
    template = texts.withColumns(
        {name: F.lit(0).cast("long") for name in ("block", "size")}
    )
    blocks = scratch.store(map_partitions(texts, _assign_block_ids, template.schema))
    total_bytes = blocks.agg(F.zeroifnull(F.sum("size"))).first()[0]
    space = FeatureSpace(int(total_bytes / bytes_per_feature) // _BUCKET_FEATURES + 1)

    count_features = partial(_count_block_features, extract, space, slice_bytes)
    counts = map_partitions(blocks, count_features, MESSAGE_SCHEMA)
    replies = scratch.store(
        map_groups(counts, "target", _aggregate_counts, MESSAGE_SCHEMA)
    )

    def map_block(block: pa.Table, parcels: pa.Table) -> Iterator[Columns]:
        records, bounds = unpack_messages(parcels, _TOTAL_DTYPE)
        buckets = np.repeat(
            parcels["sender"].to_numpy().astype(np.uint64), np.diff(bounds)
        )
        features = buckets << 32 | records["fingerprint"]
        order = np.argsort(features)
        totals = FeatureTotals(features[order], records["count"][order])
        slices = slice_text_batches(block.to_batches(), slice_bytes)
        return (map_fn(batch, space, totals) for batch in slices)

    replies = replies.withColumnRenamed("target", "block")
    return map_cogroups(blocks, replies, "block", map_block, schema)


def _assign_block_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    first_block_id = TaskContext.get().partitionId() << 32
    next_offset = 0
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).to_numpy()
        offsets = next_offset + counts_to_bounds(sizes + _TEXT_OVERHEAD)
        next_offset = offsets[-1]
        block_ids = first_block_id + offsets[:-1] // _BLOCK_BYTES
        yield {
            "doc_id": batch["doc_id"],
            "text": batch["text"],
            "block": block_ids,
            "size": sizes,
        }


def _count_block_features(
    extract: Callable[[pa.RecordBatch, FeatureSpace], np.ndarray],
    space: FeatureSpace,
    slice_bytes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    def split_by_block() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bounds = find_run_bounds(batch["block"].to_numpy())
            yield from map(batch.slice, bounds[:-1], np.diff(bounds))

    for block_id, parts in groupby(
        split_by_block(), lambda part: part["block"][0].as_py()
    ):
        extracted = np.concatenate(
            [extract(batch, space) for batch in slice_text_batches(parts, slice_bytes)]
        )
        features, counts = np.unique(extracted, return_counts=True)
        yield pack_messages(
            block_id, features >> 32, _records(_COUNT_DTYPE, features, counts)
        )


def _aggregate_counts(parcels: pa.Table) -> Iterator[Columns]:
    records, bounds = unpack_messages(parcels, _COUNT_DTYPE)
    fingerprints = records["fingerprint"].copy()
    order = stable_argsort(fingerprints)
    run_bounds = find_run_bounds(fingerprints[order])
    totals = np.empty(len(records), np.int64)
    totals[order] = np.repeat(
        group_sums(records["count"][order], run_bounds), np.diff(run_bounds)
    )
    repeated_idx = np.flatnonzero(totals > 1)
    reply_records = _records(
        _TOTAL_DTYPE, fingerprints[repeated_idx], totals[repeated_idx]
    )
    yield build_replies(parcels, reply_records, np.searchsorted(repeated_idx, bounds))


def _records(dtype: np.dtype, features: np.ndarray, counts: np.ndarray) -> np.ndarray:
    records = np.empty(len(features), dtype)
    records["fingerprint"] = features & 0xFFFFFFFF
    records["count"] = np.minimum(counts, np.iinfo(dtype["count"]).max)
    return records
