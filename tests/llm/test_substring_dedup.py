"""Test the distributed suffix sort and substring deduplication against brute force."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from mealmart.llm.difference_cover import SEQUENCES_SCHEMA, Sequences, rank_windows
from mealmart.llm.repeat_screen import find_candidate_regions
from mealmart.llm.substring_dedup import remove_repeated_substrings, run_substring_dedup
from mealmart.llm.tasks import ScratchSpace
from tests.builders import create_dataframe
from tests.comparison import assert_same_rows
from tests.llm.corpora import documents, generate_text, load_sample_texts


def get_sliding_windows(text: bytes, window_size: int) -> list[bytes]:
    return [
        text[start : start + window_size]
        for start in range(len(text) - window_size + 1)
    ]


def brute_force_dedup(
    texts: dict[int, str], window_size: int
) -> dict[int, tuple[int, int, bytes]]:
    """Return each document's original byte length, number of removed spans and remaining bytes."""
    encoded = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    counts = Counter(
        hash(substring)
        for text in encoded.values()
        for substring in get_sliding_windows(text, window_size)
    )
    results = {}
    for doc_id, text in encoded.items():
        removal_mask = np.zeros(len(text), int)
        for start, substring in enumerate(get_sliding_windows(text, window_size)):
            if counts[hash(substring)] > 1:
                removal_mask[start : start + window_size] = 1
        remaining = np.frombuffer(text, np.uint8)[removal_mask == 0].tobytes()
        results[doc_id] = (
            len(text),
            int((np.diff(removal_mask, prepend=0) > 0).sum()),
            remaining,
        )
    return results


def test_sample_matches_brute_force(spark, sample_dir):
    expected = [
        (
            doc_id,
            size,
            size - len(remaining),
            span_count,
            hashlib.sha256(remaining).hexdigest(),
        )
        for doc_id, (size, span_count, remaining) in brute_force_dedup(
            load_sample_texts(sample_dir), 200
        ).items()
    ]
    assert_same_rows(run_substring_dedup(spark, sample_dir), expected)


def test_edge_case_rows(spark):
    at_threshold = generate_text(1, 9)[:20]
    too_short = generate_text(2, 9)[:19]
    split_text = generate_text(3, 9)[:30]
    texts = dict(
        enumerate(
            [
                *[
                    None,
                    "",
                    "short",
                    "short",
                    generate_text(4, 10),
                    generate_text(4, 10),
                ],
                *[
                    at_threshold,
                    f"<{at_threshold}>",
                    f"[{too_short}]",
                    f"({too_short})",
                ],
                *[
                    split_text[:15],
                    split_text[15:],
                    split_text,
                    f"{split_text[:15]}\n{split_text[15:]}",
                ],
                *[
                    "a" * 20,
                    "b" * 21,
                    "é" * 15 + "è",
                    "\x00" * 30 + "x",
                    "xyz" * 50_000,
                ],
                f"{generate_text(5, 120_000)} {at_threshold}",
            ]
        )
    )
    corpus_df = documents(spark, [*texts.items(), (12, split_text), (None, split_text)])
    deduplicated_df = remove_repeated_substrings(
        corpus_df, window=20, block_bytes=50_000
    )
    expected = [
        (doc_id, *result) for doc_id, result in brute_force_dedup(texts, 20).items()
    ]
    assert_same_rows(
        deduplicated_df.selectExpr("doc_id", "n_bytes", "size(spans)", "kept"),
        [*expected, expected[12], (None, 30, 0, split_text.encode())],
    )


def test_empty_input(spark):
    assert remove_repeated_substrings(documents(spark, []), window=20).isEmpty()


@pytest.mark.parametrize(("window", "letters"), [(3, 20), (12, 2), (24, 2)])
def test_candidate_regions_cover_each_repeated_window_once(spark, window, letters):
    rng = random.Random(window)
    texts = [
        bytes(rng.choices(range(letters), k=rng.randrange(150))) for _ in range(60)
    ]
    texts += [
        left[5:60] + right[-40:]
        for left, right in zip(texts[:20], texts[40:], strict=True)
    ]
    corpus_df = create_dataframe(
        spark, list(enumerate(texts)), "doc_id long, text binary"
    )
    with ScratchSpace(spark, "test") as scratch:
        regions = find_candidate_regions(corpus_df, window, 9, scratch).collect()
    candidates = Counter(
        (region.doc_id, start, substring)
        for region in regions
        for start, substring in enumerate(
            get_sliding_windows(bytes(region.text), window), region.start
        )
    )
    all_windows = {
        (doc_id, start, substring)
        for doc_id, text in enumerate(texts)
        for start, substring in enumerate(get_sliding_windows(text, window))
    }
    counts = Counter(substring for *_, substring in all_windows)
    assert set(candidates.values()) == {1}
    assert (
        {occurrence for occurrence in all_windows if counts[occurrence[2]] > 1}
        <= candidates.keys()
        < all_windows
    )


@pytest.mark.parametrize("depth", [3, 7, 24, 66])
def test_ranks_order_suffixes_across_blocks(spark, depth):
    rng = random.Random(depth)
    blocks = [
        [
            bytes(rng.choices(b"\x00a\xff", (1, 8, 1), k=rng.randrange(90)))
            for _ in range(12)
        ]
        for _ in range(5)
    ]
    rows = [
        (block_id, list(map(len, texts)), b"".join(texts))
        for block_id, texts in enumerate(blocks)
    ]
    sequences = Sequences(
        create_dataframe(spark, rows, SEQUENCES_SCHEMA), 1, size=2700, range_items=400
    )
    with ScratchSpace(spark, "test") as scratch:
        ranked = rank_windows(sequences, depth, scratch)
        ranks = b"".join(
            row.symbols for row in ranked.blocks.orderBy("block").collect()
        )
    windows = [
        substring
        for texts in blocks
        for text in texts
        for substring in get_sliding_windows(text, depth)
    ]
    ranks = get_sliding_windows(ranks, ranked.width)[:: ranked.width]
    pairs = sorted(set(zip(ranks, windows, strict=True)))
    assert [substring for _, substring in pairs] == sorted(set(windows))
    assert len(pairs) == len(set(ranks))
