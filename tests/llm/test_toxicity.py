"""Test the toxicity model's gradients, full-text scoring and accuracy on held-out data."""

from __future__ import annotations

import zlib

import numpy as np
import pytest

from mealmart.llm.corpus import read_table
from mealmart.llm.recurrent import init_weights, window_logits
from mealmart.llm.toxicity import fit_toxicity, run_toxicity_scores, score_toxicity
from tests.builders import create_dataframe
from tests.llm.corpora import (
    LABEL_SCHEMA,
    collect_by_doc_id,
    documents,
    replace_words,
    generate_text,
)


def test_predicts_held_out_labels(spark, sample_dir):
    scored_by_id = {
        row.doc_id: row for row in run_toxicity_scores(spark, sample_dir).collect()
    }
    for doc_id, row in scored_by_id.items():
        assert row.held_out == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        assert row.predicted == (row.score >= 0.7)
    labels = collect_by_doc_id(read_table(spark, sample_dir, "labels"), "toxic")
    predictions_by_label = {0: [], 1: []}
    for doc_id, label in labels.items():
        if scored_by_id[doc_id].held_out:
            predictions_by_label[label].append(scored_by_id[doc_id].predicted)
    assert np.mean(predictions_by_label[1]) >= 0.75
    assert np.mean(predictions_by_label[0]) <= 0.03


def test_edge_case_rows_and_toxic_suffix(spark):
    # Words starting with "grumph" are synthetic insults used for this test.
    clean_texts = [generate_text(seed, 60, vocabulary=300) for seed in range(120)]
    toxic_texts = [
        replace_words(text, seed % 60, 7, 50, mark="grumph")
        for seed, text in enumerate(clean_texts[:40])
    ]
    train_df = documents(spark, enumerate([*toxic_texts, *clean_texts[40:], None, ""]))
    labels = [(doc_id, None, int(doc_id < 40)) for doc_id in range(122)]
    model = fit_toxicity(
        train_df, create_dataframe(spark, [*labels, labels[0], (5,), ()], LABEL_SCHEMA)
    )

    long_text = generate_text(500, 130_000, vocabulary=300)
    unseen_text = replace_words(
        generate_text(501, 60, vocabulary=300), 3, 20, 41, mark="Grumphy"
    )
    rows = [
        (1, None),
        (2, ""),
        (3, long_text),
        (4, f"{long_text} {toxic_texts[0]}"),
        *[(5, unseen_text)] * 2,
    ]
    scored_df = score_toxicity(documents(spark, [*rows, (None, "?")]), model)
    assert scored_df.where("score BETWEEN 0 AND 1").count() == 7
    scores = collect_by_doc_id(scored_df, "score")
    max_window_scores = collect_by_doc_id(scored_df, "worst_window")
    assert scores[1] == pytest.approx(scores[2])
    assert max(scores[2], scores[3]) < 0.7 <= scores[5]
    assert scores[4] > scores[3]
    assert max_window_scores[3] < 0.7 <= max_window_scores[4]


def test_empty_inputs(spark):
    model = fit_toxicity(
        documents(spark, []), create_dataframe(spark, [], LABEL_SCHEMA)
    )
    assert score_toxicity(documents(spark, []), model).isEmpty()
    assert collect_by_doc_id(
        score_toxicity(documents(spark, [(1, "any text")]), model), "score"
    ) == {1: 0.5}


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: value.astype(float) for name, value in init_weights(3, 4, rng).items()
    }
    inputs = rng.normal(size=(6, 3, 5))
    output_grads = rng.normal(size=5)
    mask = (np.arange(6)[:, None] < [6, 6, 4, 2, 1]).astype(float)
    weight_grads, input_grads = window_logits(weights, inputs, mask)[1](output_grads)
    for values, gradient in [
        (inputs, input_grads),
        *((weights[name], weight_grads[name]) for name in weights),
    ]:
        baseline = window_logits(weights, inputs, mask)[0] @ output_grads
        perturbation = rng.normal(size=values.shape) * 1e-7
        values += perturbation
        delta = window_logits(weights, inputs, mask)[0] @ output_grads - baseline
        assert delta == pytest.approx((gradient * perturbation).sum(), rel=1e-4)
