"""Tests for exact removal of frequently repeated lines, however the Bloom filter is applied."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from mealmart.llm.bloom import DuplicateBloomFilter
from mealmart.llm.line_dedup import (
    MAX_BROADCAST_WORDS,
    drop_repeated_lines,
    run_line_dedup,
)
from tests.comparison import assert_meets_specification, assert_same_rows
from tests.llm.corpora import collect_by_doc_id, documents, generate_text

FOOTER = "All rights reserved by nobody in particular"


def test_matches_specification_on_sample_data(spark, sample_dir):
    assert_meets_specification(
        run_line_dedup(spark, sample_dir), "line_dedup", sample_dir
    )


@pytest.mark.parametrize("max_broadcast_words", [MAX_BROADCAST_WORDS, 0])
def test_handles_edge_case_rows(spark, max_broadcast_words):
    short_line = "é" * 39
    min_length_line = "É" * 40
    four_doc_line = "x" * 50
    long_text = "\n".join(generate_text(seed, 20) for seed in range(3000))
    rows = [
        (1, f"own\n{FOOTER}\n{FOOTER}\n{short_line}\n{four_doc_line}"),
        (
            2,
            f" \t{FOOTER.upper()}\r\n{min_length_line}\n{short_line}\n{four_doc_line}\n{four_doc_line}",
        ),
        (3, f"{FOOTER}\n{min_length_line}"),
        (4, f"{min_length_line}\n{short_line}\n{four_doc_line}\n"),
        (4, f"{min_length_line}\n{short_line}\n{four_doc_line}\n"),
        (5, f"{long_text}\n{FOOTER}\n{min_length_line}\n{short_line}\n{four_doc_line}"),
        (6, f"{FOOTER}\n{min_length_line}\n{short_line}\n{FOOTER}"),
        (0, f"{min_length_line.lower()}\n {FOOTER}"),
        (7, None),
        (8, ""),
        (None, FOOTER),
    ]
    cleaned = drop_repeated_lines(
        documents(spark, rows), max_broadcast_words=max_broadcast_words
    )
    assert_same_rows(
        cleaned.drop("document"),
        [
            (1, f"own\n{short_line}\n{four_doc_line}", 5, 2),
            (2, f"{short_line}\n{four_doc_line}\n{four_doc_line}", 5, 2),
            (3, "", 2, 2),
            *[(4, f"{short_line}\n{four_doc_line}\n", 4, 1)] * 2,
            (5, f"{long_text}\n{short_line}\n{four_doc_line}", 3004, 2),
            (*rows[6], 4, 0),
            (*rows[7], 2, 0),
            *[(*row, 1, 0) for row in rows[8:]],
        ],
    )


def test_can_keep_repeated_line_in_lowest_doc_id(spark):
    corpus = documents(spark, [(doc_id, FOOTER) for doc_id in (3, 1, 2)])
    cleaned = drop_repeated_lines(corpus, min_documents=2, first=F.min)
    assert collect_by_doc_id(cleaned, "text") == {1: FOOTER, 2: "", 3: ""}


def test_handles_empty_input(spark):
    assert drop_repeated_lines(documents(spark, [])).isEmpty()


def test_bloom_filter_flags_all_duplicates_with_few_false_positives(spark):
    values = spark.range(20_000, numPartitions=5).union(
        spark.range(100, numPartitions=3)
    )
    bloom_filter = DuplicateBloomFilter.build(values, F.col("id"), 20_100)
    candidates = bloom_filter.suspects(values, F.col("id"), "id", broadcast=True)
    candidate_ids = {row.id for row in candidates.collect()}
    assert candidate_ids >= set(range(100))
    assert len(candidate_ids) < 100 + 200
