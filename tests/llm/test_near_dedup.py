"""Test near-duplicate clustering against a brute-force pairwise comparison."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from mealmart.llm.near_dedup import (
    drop_near_duplicates,
    cluster_near_duplicates,
    run_near_dedup,
)
from mealmart.llm.weighted_minhash import compute_weighted_minhash
from tests.llm.corpora import (
    collect_by_doc_id,
    documents,
    replace_words,
    generate_text,
    load_sample_texts,
)


def brute_force_clusters(texts: dict[int, str]) -> dict[int, int]:
    def count_shingles(text: str) -> Counter:
        words = text.lower().encode().split()
        return Counter(
            tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
        )

    shingle_counts = {text: count_shingles(text) for text in set(texts.values())}
    texts_by_shingle = defaultdict(list)
    for text, counts in shingle_counts.items():
        for shingle in counts:
            texts_by_shingle[shingle].append(text)

    def tf_idf_weight(shingle: tuple, count: int) -> float:
        idf = 1 + math.log(len(shingle_counts) / len(texts_by_shingle[shingle]))
        return (1 + math.log(count)) * (1 + math.log(idf))

    vectors = {
        text: Counter(
            {
                shingle: tf_idf_weight(shingle, count)
                for shingle, count in counts.items()
            }
        )
        for text, counts in shingle_counts.items()
    }
    clusters = {text: {text} for text in shingle_counts}
    for left, right in {
        pair
        for candidates in texts_by_shingle.values()
        for pair in combinations(candidates, 2)
    }:
        if (vectors[left] & vectors[right]).total() >= 0.8 * (
            vectors[left] | vectors[right]
        ).total():
            merged = clusters[left] | clusters[right]
            clusters.update(dict.fromkeys(merged, merged))
    min_id_by_text = {
        text: doc_id for doc_id, text in sorted(texts.items(), reverse=True)
    }
    return {
        doc_id: min(map(min_id_by_text.get, clusters[text]))
        for doc_id, text in texts.items()
    }


def test_sample_matches_brute_force(spark, sample_dir):
    actual = collect_by_doc_id(run_near_dedup(spark, sample_dir), "class_id")
    assert actual == brute_force_clusters(load_sample_texts(sample_dir))


@pytest.mark.parametrize("band_samples", [5, 1])
def test_large_lsh_buckets_do_not_miss_duplicates(spark, band_samples):
    rng = random.Random(1)
    base_text = generate_text(1, 200)
    passage = generate_text(2, 150)
    variants = [
        replace_words(base_text, *rng.sample(range(200), rng.randrange(1, 8)))
        for _ in range(80)
    ]
    edit_chain = [
        replace_words(generate_text(3, 200), *range(0, 20 * steps, 10))
        for steps in range(10)
    ]
    overlapping = [f"{passage} {generate_text(seed, 40)}" for seed in range(10, 60)]
    texts = dict(
        enumerate(
            [
                *variants,
                *edit_chain,
                *overlapping,
                *(replace_words(text, 170) for text in overlapping),
            ]
        )
    )
    clusters_df = cluster_near_duplicates(
        documents(spark, texts.items()), band_samples=band_samples
    )
    assert collect_by_doc_id(clusters_df, "class_id") == brute_force_clusters(texts)


def test_edge_case_rows(spark):
    long_text = generate_text(4, 150_000)
    rows = [
        *[(1, None), (2, ""), (3, " \n")],
        *[(4, "Too short"), (5, "too  SHORT"), (6, "short too"), (6, "short too")],
        *[
            (7, long_text),
            (8, replace_words(long_text, 5, 90_000)),
            (9, long_text[:400_000] + " " + generate_text(5, 80_000)),
        ],
        (None, "no id"),
    ]
    corpus_df = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(corpus_df)
    assert deduplicated_df.columns == corpus_df.columns
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [1, 4, 6, 7, 9]


def test_empty_input(spark):
    assert cluster_near_duplicates(documents(spark, [])).isEmpty()


def test_minhash_collision_rate_approximates_weighted_jaccard_similarity():
    features = np.arange(700, dtype=np.uint64)
    left, right = np.random.default_rng(0).uniform(0.2, 6, (2, 700)).astype(np.float32)
    similarity = np.minimum(left, right).sum() / np.maximum(left, right).sum()
    collisions = compute_weighted_minhash(
        features, left, 4000
    ) == compute_weighted_minhash(features, right, 4000)
    assert collisions.mean() == pytest.approx(similarity, abs=0.03)
