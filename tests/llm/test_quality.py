"""Test quality metrics against a reference implementation and the classifier on held-out data."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest

from mealmart.llm.corpus import collect_labelled_sample, read_table
from mealmart.llm.logistic import Calibration, sigmoid
from mealmart.llm.quality import (
    QualityModel,
    score_quality,
    drop_low_quality,
    run_quality_rules,
)
from mealmart.llm.texts import WORD_PATTERN
from tests.builders import create_dataframe
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    LABEL_SCHEMA,
    collect_by_doc_id,
    documents,
    generate_text,
    load_sample_texts,
)


def compute_quality_metrics(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(WORD_PATTERN, text)
    lines = [line for line in text.split("\n") if re.search(WORD_PATTERN, line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    repeat_starts = [
        start for start, ngram in enumerate(ngrams) if ngram_counts[ngram] > 1
    ]
    repeated_word_count = len(
        {start + offset for start in repeat_starts for offset in range(8)}
    )
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall(r"[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        repeated_word_count,
        len(words) < 20 or 100 * repeated_word_count > 30 * len(words),
    )


def test_sample_metrics_match_reference(spark, sample_dir):
    scored_rows = run_quality_rules(spark, sample_dir).collect()
    expected = [
        (doc_id, *compute_quality_metrics(text))
        for doc_id, text in load_sample_texts(sample_dir).items()
    ]
    assert_same_rows([row[:7] for row in scored_rows], expected)
    assert not any(row.kept and row.base_failed for row in scored_rows)


def test_predicts_held_out_labels(spark, sample_dir):
    corpus_df, labels_df = (
        read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    model = QualityModel.fit(corpus_df, labels_df.where("doc_id % 3 != 0"))
    probabilities = collect_by_doc_id(score_quality(corpus_df, model), "quality")
    held_out_labels = collect_by_doc_id(labels_df.where("doc_id % 3 = 0"), "quality")
    errors = np.array(
        [probabilities[doc_id] - label for doc_id, label in held_out_labels.items()]
    )
    assert (abs(errors) < 0.5).mean() >= 0.95
    assert (errors**2).mean() < 0.03


def test_edge_case_rows_without_usable_labels(spark):
    phrase = generate_text(1, 9)
    texts = [
        *[
            None,
            "",
            " \n \n",
            "a",
            generate_text(2, 19),
            generate_text(2, 20),
            "x " * 30,
            "x " * 8,
            "x " * 9,
        ],
        *[
            f"{phrase} {generate_text(3, 42)} {phrase}",
            f"{phrase} {generate_text(3, 41)} {phrase}",
        ],
        *[
            "é é <漢> 😀|\x1f\n#\n#\n# \n\n\r\n\r",
            f"{generate_text(4, 150_000)} {generate_text(4, 50)}",
        ],
    ]
    rows = [*enumerate(texts), (5, texts[5]), (None, texts[5])]
    corpus_df = documents(spark, rows)
    model = QualityModel.fit(
        corpus_df,
        create_dataframe(spark, [(1, None), (None, 1), (99, 0)], LABEL_SCHEMA),
    )
    expected = [
        (
            doc_id,
            *compute_quality_metrics(text),
            not compute_quality_metrics(text)[-1],
            0.5,
        )
        for doc_id, text in rows
    ]
    assert_same_rows(score_quality(corpus_df, model), expected)
    filtered_df = drop_low_quality(corpus_df, model)
    assert filtered_df.columns == corpus_df.columns
    assert_same_rows(filtered_df.select("doc_id"), [(5,), (5,), (9,), (12,), (None,)])


def test_empty_input(spark):
    corpus_df = documents(spark, [])
    assert score_quality(
        corpus_df,
        QualityModel.fit(corpus_df, create_dataframe(spark, [], LABEL_SCHEMA)),
    ).isEmpty()


def test_training_sample_respects_size_limits(spark):
    corpus_df = documents(
        spark, [(doc_id, "x" * 10) for doc_id in range(100)] + [(100, "x" * 999)]
    )
    labels_df = create_dataframe(
        spark, [(doc_id, int(doc_id < 10)) for doc_id in range(101)], LABEL_SCHEMA
    )
    assert (
        len(collect_labelled_sample(corpus_df, labels_df, "quality", 500, 205)[0]) == 20
    )
    _, sampled_labels = collect_labelled_sample(
        corpus_df, labels_df, "quality", 16, 900, balanced=True
    )
    assert (len(sampled_labels), sampled_labels.sum()) == (16, 8)


def test_calibration_recovers_true_probabilities():
    rng = np.random.default_rng(0)
    margins = rng.normal(0, 4, 20_000)
    calibration = Calibration.fit(
        margins, rng.random(20_000) < sigmoid(0.5 * margins - 1)
    )
    assert (calibration.slope, calibration.intercept) == pytest.approx(
        (0.5, -1), abs=0.06
    )
