"""Exact substring deduplication: remove long repeated substrings using a suffix array."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mealmart.llm.arrays import counts_to_bounds, merge_ranges
from mealmart.llm.copies import deduplicate_exact
from mealmart.llm.corpus import (
    join_by_id,
    count_rows_and_bytes,
    read_table,
    text_or_empty,
)
from mealmart.llm.difference_cover import (
    SEQUENCES_SCHEMA,
    Sequences,
    flag_repeated_windows,
    sampling_period,
)
from mealmart.llm.repeat_screen import find_candidate_regions
from mealmart.llm.sample_sort import Block
from mealmart.llm.tasks import (
    Columns,
    ScratchSpace,
    map_partitions,
    map_rows,
    map_texts,
    small_batches,
    store,
    slice_text_batches,
)
from mealmart.operators.joins import join_lookup

_RESULT_SCHEMA = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"
_BLOCKS_PER_TASK = 8


def run_substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all repeated substrings of at least 200 bytes and return per-document statistics."""
    cleaned = remove_repeated_substrings(read_table(spark, data_dir, "documents"))
    return cleaned.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def remove_repeated_substrings(
    documents: DataFrame, window: int = 200, block_bytes: int = 1 << 20
) -> DataFrame:
    """Remove every byte covered by a ``window``-byte substring that occurs more than once.

    All occurrences are removed, including repeats within a document, and matches never cross
    document boundaries. The suffix array covers one copy of each text, excluding regions that
    :func:`find_candidate_regions` proves unique. A task holds about ``block_bytes`` suffixes at a
    time.

    Returns one row per input row with ``doc_id``, ``n_bytes``, the maximal removed ``spans`` and
    the ``kept`` bytes. Span boundaries may split a multi-byte character. Null and empty texts have
    zero bytes. Duplicate rows count as one document and get the same result. Rows with null ids
    are excluded from matching and keep their full text.
    """
    spark = documents.sparkSession
    text = text_or_empty().cast("binary").alias("text")
    texts = documents.select(F.col("doc_id").cast("long"), text)
    unique_texts, canonical_ids = deduplicate_exact(texts)
    with small_batches(spark), ScratchSpace(spark, "repeats") as scratch:
        with ScratchSpace(spark, "screen") as filter_scratch:
            regions = find_candidate_regions(
                unique_texts, window, sampling_period(window), filter_scratch
            )
            regions = filter_scratch.store(regions)
            _, size = count_rows_and_bytes(regions)
            blocks = scratch.store(_pack_into_blocks(regions, size, block_bytes))
        sequences = Sequences(blocks.drop("doc_ids", "starts"), 1, size, block_bytes)
        flags = flag_repeated_windows(sequences, window, scratch).blocks
        flags = flags.join(
            blocks.select("block", "doc_ids", "starts").hint("merge"), "block"
        )
        spans = map_rows(
            flags, partial(_spans, window), "doc_id long, start long, end long"
        )
        doc_spans = spans.groupBy("doc_id").agg(
            F.collect_list(F.array("start", "end")).alias("found")
        )
        doc_spans = store(doc_spans, "repeated-spans")

    duplicate_flags = canonical_ids.groupBy("original").agg(
        (F.count("*") > 1).alias("has_copy")
    )
    removals = join_lookup(canonical_ids, duplicate_flags, "original").join(
        doc_spans, "doc_id", "left"
    )
    joined = join_by_id(texts, removals.drop("original"), "left")
    return map_texts(joined, partial(_remove_spans, window), _RESULT_SCHEMA)


def _pack_into_blocks(regions: DataFrame, size: int, block_bytes: int) -> DataFrame:
    """Co-locate similar regions in blocks, since repeats within a block are shuffled only once."""

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        first_block_id = TaskContext.get().partitionId() << 32
        for block_id, batch in enumerate(
            _rebatch_texts(batches, block_bytes), first_block_id
        ):
            texts = batch["text"].to_pylist()
            yield {
                "block": [block_id],
                "lengths": [list(map(len, texts))],
                "symbols": [b"".join(texts)],
                "doc_ids": [batch["doc_id"].to_numpy()],
                "starts": [batch["start"].to_numpy()],
            }

    sort_keys = ("anchor", "doc_id", "start")
    parallelism = regions.sparkSession.sparkContext.defaultParallelism
    n_blocks = size // block_bytes + 1
    n_partitions = max(min(n_blocks, parallelism), n_blocks // _BLOCKS_PER_TASK)
    ordered = regions.repartitionByRange(n_partitions, *sort_keys).sortWithinPartitions(
        *sort_keys
    )
    schema = f"{SEQUENCES_SCHEMA}, doc_ids array<long>, starts array<long>"
    return map_partitions(ordered, pack_partition, schema)


def _rebatch_texts(
    batches: Iterator[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Slice like :func:`slice_text_batches`, but carry each batch's last slice into the next."""
    remainder = []
    for batch in filter(len, batches):
        *full_slices, last = slice_text_batches(
            [pa.concat_batches([*remainder, batch])], max_bytes
        )
        yield from full_slices
        remainder = [last]
    yield from remainder


def _spans(window: int, block: Block) -> Iterator[Columns]:
    """Yield the byte span of each run of repeated windows, as offsets within its document."""
    bounds = counts_to_bounds(block["lengths"])
    positions = np.flatnonzero(np.frombuffer(block["symbols"], bool))
    region_ids = np.searchsorted(bounds, positions, "right") - 1
    run_starts = np.flatnonzero(np.diff(positions + region_ids, prepend=-2) > 1)
    region_ids = region_ids[run_starts]
    starts = (
        np.take(block["starts"], region_ids)
        + positions[run_starts]
        - bounds[region_ids]
    )
    ends = starts + np.diff(run_starts, append=len(positions)) + window - 1
    yield {
        "doc_id": np.take(block["doc_ids"], region_ids),
        "start": starts,
        "end": ends,
    }


def _remove_spans(window: int, batch: pa.RecordBatch) -> Columns:
    result = {"doc_id": batch["doc_id"], "n_bytes": [], "spans": [], "kept": []}
    for row in batch.to_pylist():
        text, spans = row["text"], []
        if row["has_copy"] and len(text) >= window:
            spans = [(0, len(text))]
        elif row["found"]:
            starts, ends = merge_ranges(*np.minimum(sorted(row["found"]), len(text)).T)
            spans = list(zip(starts.tolist(), ends.tolist(), strict=True))
        bounds = [0, *(offset for span in spans for offset in span), len(text)]
        result["n_bytes"].append(len(text))
        result["spans"].append(spans)
        result["kept"].append(
            b"".join(text[part] for part in map(slice, bounds[::2], bounds[1::2]))
        )
    return result
