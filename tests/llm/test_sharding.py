"""Test that shards are balanced, co-locate identical texts and have contiguous slot numbers."""

from __future__ import annotations

import zlib
from collections import Counter, defaultdict

import pytest
from hypothesis import given
from hypothesis import strategies as st

from mealmart.llm.sharding import (
    assign_shards,
    karmarkar_karp,
    run_balanced_shards,
    write_shards,
)
from tests.comparison import assert_same_rows
from tests.llm.corpora import documents, generate_text, load_sample_texts


def compute_shard_sizes(sizes, shard_ids) -> list[int]:
    totals = Counter()
    for size, shard_id in zip(sizes, shard_ids, strict=True):
        totals[shard_id] += size
    return sorted(totals.values())


def assert_valid_manifest(manifest, input_rows) -> list[int]:
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in input_rows]
    expected = [(doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in encoded]
    assert_same_rows([row[:3] for row in manifest], expected)
    slots_by_shard = defaultdict(list)
    shards_by_checksum = defaultdict(set)
    for row in manifest:
        slots_by_shard[row.shard].append(row.slot)
        shards_by_checksum[row.text_crc32].add(row.shard)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert all(len(shards) == 1 for shards in shards_by_checksum.values())
    return compute_shard_sizes(
        [row.size for row in manifest], [row.shard for row in manifest]
    )


def test_sample_shard_sizes_are_balanced(spark, sample_dir):
    manifest = run_balanced_shards(spark, sample_dir).collect()
    sizes = assert_valid_manifest(manifest, load_sample_texts(sample_dir).items())
    assert len(sizes) == 8
    assert sizes[-1] - sizes[0] <= 20


@pytest.mark.parametrize("bundles", [None, 64])
def test_edge_case_rows_and_oversized_duplicate_group(spark, bundles):
    rows = [(doc_id, generate_text(doc_id, doc_id % 50)) for doc_id in range(600)]
    rows += [(doc_id, generate_text(0, 100)) for doc_id in range(600, 900)]
    rows += [(900, None), (901, "é" * 400_000), rows[7], (None, "no id")]
    manifest = assign_shards(documents(spark, rows), 6, bundles=bundles).collect()
    *small_shard_sizes, duplicates_size, long_doc_size = assert_valid_manifest(
        manifest, rows
    )
    assert (duplicates_size, long_doc_size) == (
        300 * (len(generate_text(0, 100)) + 1),
        800_001,
    )
    assert small_shard_sizes[-1] - small_shard_sizes[0] <= 0.01 * small_shard_sizes[0]


def test_writes_each_document_exactly_once(spark, tmp_path):
    corpus_df = documents(
        spark, [(doc_id, generate_text(doc_id, 9)) for doc_id in range(20)]
    )
    manifest_df = assign_shards(corpus_df, 3)
    write_shards(corpus_df, manifest_df, str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert_same_rows(
        written_df.select("doc_id", "text"), corpus_df.select("doc_id", "text")
    )
    assert_same_rows(
        *(df.select("doc_id", "shard", "slot") for df in (written_df, manifest_df))
    )


def test_empty_input(spark):
    assert assign_shards(documents(spark, []), 8).isEmpty()


def test_karmarkar_karp_outperforms_greedy_on_textbook_example():
    assert compute_shard_sizes([8, 7, 6, 5, 4], karmarkar_karp([8, 7, 6, 5, 4], 2)) == [
        14,
        16,
    ]


@given(st.lists(st.integers(1, 1000), min_size=1), st.integers(1, 6))
def test_karmarkar_karp_matches_reference(sizes, num_shards):
    partials = [
        (index, [0] * (num_shards - 1) + [size]) for index, size in enumerate(sizes)
    ]
    while len(partials) > 1:
        partials.sort(key=lambda partial: (partial[1][0] - partial[1][-1], partial[0]))
        (partial_id, left_loads), (_, right_loads), *partials = partials
        partials.append(
            (
                partial_id,
                sorted(map(sum, zip(left_loads, reversed(right_loads), strict=True))),
            )
        )
    assert compute_shard_sizes(sizes, karmarkar_karp(sizes, num_shards)) == [
        load for load in partials[0][1] if load
    ]
