"""Tests for looking up each document's corpus-wide feature counts across blocks and buckets."""

from __future__ import annotations

from collections import Counter

import numpy as np

from mealmart.llm import counting
from mealmart.llm.corpus import select_clean_texts
from mealmart.llm.tasks import ScratchSpace
from mealmart.llm.texts import TextBuffer
from tests.llm.corpora import collect_by_doc_id, documents, generate_text


def test_word_counts_match_python_counter(spark, monkeypatch):
    def extract_word_features(batch, feature_space):
        texts = TextBuffer(batch["text"])
        return feature_space.features(texts.hashes(texts.words()))

    def lookup_word_counts(batch, feature_space, totals):
        split_offsets = TextBuffer(batch["text"]).words().bounds[1:-1]
        counts = totals.of(extract_word_features(batch, feature_space)).astype(np.int64)
        return {"doc_id": batch["doc_id"], "counts": np.split(counts, split_offsets)}

    monkeypatch.setattr(counting, "_BUCKET_FEATURES", 500)
    texts = {
        doc_id: f"{generate_text(doc_id, doc_id % 60)} everywhere"
        for doc_id in range(200)
    } | {-1: ""}
    corpus = select_clean_texts(documents(spark, texts.items())).repartition(5)
    with ScratchSpace(spark, "test") as scratch:
        schema = "doc_id long, counts array<long>"
        result = counting.map_with_totals(
            corpus, extract_word_features, 6, lookup_word_counts, schema, scratch
        )
        actual = collect_by_doc_id(result, "counts")
    counts = Counter(word for text in texts.values() for word in text.split())
    assert actual == {
        doc_id: [counts[word] for word in text.split()]
        for doc_id, text in texts.items()
    }
