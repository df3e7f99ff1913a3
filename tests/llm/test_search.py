"""Test block-max BM25 search against brute-force scoring of every document."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest

from mealmart.llm.block_max import BlockMaxIndex, TermVectors, round_up_weights
from mealmart.llm.search import run_bm25_search, search
from tests.comparison import assert_same_rows
from tests.llm.corpora import documents, generate_text, load_sample_texts


def brute_force_search(
    texts: dict[int, str], queries: dict[int, str], k: int
) -> list[tuple]:
    def count_terms(text: str | None) -> Counter:
        return Counter(re.findall(r"[0-9a-z\x80-\U0010ffff]+", (text or "").lower()))

    term_counts = {doc_id: count_terms(text) for doc_id, text in texts.items()}
    doc_freqs = Counter(
        term for doc_terms in term_counts.values() for term in doc_terms
    )
    mean_length = sum(doc_terms.total() for doc_terms in term_counts.values()) / len(
        term_counts
    )

    def bm25_score(query: Counter, doc_terms: Counter) -> float:
        shared_terms = query.keys() & doc_terms.keys()
        query_tf, tf, n = (
            np.array([freqs[term] for term in shared_terms])
            for freqs in (query, doc_terms, doc_freqs)
        )
        length_norm = 1.2 * (0.25 + 0.75 * doc_terms.total() / mean_length)
        idf = np.log1p((len(term_counts) - n + 0.5) / (n + 0.5))
        return float(
            round_up_weights(query_tf * idf)
            @ round_up_weights(tf * 2.2 / (tf + length_norm))
        )

    hits = []
    for query_id, query in zip(
        queries, map(count_terms, queries.values()), strict=True
    ):
        top_k = sorted(
            (-bm25_score(query, doc_terms), doc_id)
            for doc_id, doc_terms in term_counts.items()
        )[:k]
        hits += [
            (query_id, rank, hit[1], -hit[0])
            for rank, hit in enumerate(top_k, 1)
            if hit[0]
        ]
    return hits


def test_sample_matches_brute_force(spark, sample_dir):
    texts = load_sample_texts(sample_dir)
    queries = {doc_id: text for doc_id, text in texts.items() if doc_id % 20 == 0}
    assert_same_rows(
        run_bm25_search(spark, sample_dir), brute_force_search(texts, queries, 10)
    )


@pytest.mark.parametrize(("shard_bytes", "block_size"), [(1 << 20, 256), (9000, 4)])
def test_edge_case_rows_across_shard_sizes(spark, shard_bytes, block_size):
    texts = {
        doc_id: generate_text(doc_id, 5 + doc_id % 40, 30 + 9 * doc_id)
        for doc_id in range(300)
    }
    texts |= {doc_id: "Tied, TIED été!" for doc_id in range(400, 420)}
    texts |= {500: None, 501: "", 502: "?!", 503: generate_text(1, 120_000) + " needle"}
    queries = {
        doc_id: texts[doc_id] for doc_id in (*range(0, 300, 7), 410, 500, 501, 502, 503)
    }
    queries |= {600: "needle", 601: "unheard", 602: "ÉTÉ"}
    corpus_df = documents(spark, [*texts.items(), (7, texts[7]), (None, "needle")])
    queries_df = documents(spark, [*queries.items(), (600, "needle"), (None, "needle")])
    hits_df = search(
        corpus_df, queries_df, 5, shard_bytes=shard_bytes, block_size=block_size
    )
    assert_same_rows(hits_df, brute_force_search(texts, queries, 5))


def test_score_matches_bm25_formula(spark):
    corpus_df = documents(spark, [(1, "a a b"), (2, "c")])
    (hit,) = search(corpus_df, documents(spark, [(9, "a")]), 3).collect()
    assert hit.score == pytest.approx(
        math.log(2) * 2 * 2.2 / (2 + 1.2 * 1.375), rel=1e-4
    )


@pytest.mark.parametrize(
    ("rows", "queries"), [([], [(1, "word")]), ([(1, "word")], [])]
)
def test_empty_inputs(spark, rows, queries):
    assert search(documents(spark, rows), documents(spark, queries), 3).isEmpty()


def test_skips_blocks_with_max_score_below_threshold():
    ids = np.arange(1000)
    zeros = np.zeros(1000, int)
    vocabulary = np.array([7])
    weights = np.where(ids // 10 == 42, 2.0, 1.0)
    index = BlockMaxIndex(
        TermVectors(ids, vocabulary, ids, zeros, weights), block_size=10
    )
    query = TermVectors(ids[:1], vocabulary, zeros[:1], zeros[:1], np.ones(1))
    _, hit_ids, _ = index.search(query, 3)
    assert hit_ids.tolist() == [420, 421, 422]
    assert index.blocks_read == 1


def test_min_score_prunes_blocks_and_is_inclusive():
    ids = np.arange(100)
    zeros = np.zeros(100, int)
    vocabulary = np.array([7])
    weights = np.where(ids == 42, 2.0, 1.0)
    index = BlockMaxIndex(
        TermVectors(ids, vocabulary, ids, zeros, weights), block_size=10
    )
    query = TermVectors(ids[:1], vocabulary, zeros[:1], zeros[:1], np.ones(1))
    assert index.search(query, 3, np.array([2.5]))[1].tolist() == []
    assert index.blocks_read == 0
    assert index.search(query, 3, np.array([2.0]))[1].tolist() == [42]
    assert index.blocks_read == 1


def test_min_scores_from_longest_documents_preserve_hits_and_ties(spark):
    texts = {
        doc_id: generate_text(doc_id, 10 + doc_id % 30, 200) for doc_id in range(1500)
    }
    # Whitespace padding makes these the longest texts while their scores still tie with document 3.
    texts |= {2000 + offset: texts[3] + " " * (5000 + offset) for offset in range(4)}
    queries = {doc_id: texts[doc_id] for doc_id in range(3, 1500, 100)}
    corpus_df, queries_df = (
        documents(spark, list(text_by_id.items())) for text_by_id in (texts, queries)
    )
    assert_same_rows(
        search(corpus_df, queries_df, 2, shard_bytes=8000),
        brute_force_search(texts, queries, 2),
    )


def test_documents_with_disjoint_terms_match_only_themselves(spark):
    texts = {doc_id: f"word{doc_id}" for doc_id in range(900)}
    queries = {doc_id: texts[doc_id] for doc_id in range(0, 900, 100)}
    corpus_df, queries_df = (
        documents(spark, list(text_by_id.items())) for text_by_id in (texts, queries)
    )
    assert_same_rows(
        search(corpus_df.coalesce(1), queries_df, 2),
        brute_force_search(texts, queries, 2),
    )
