"""Tests that mixing meets per-source token targets in whole blocks, with no Python on executors."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from mealmart.llm.mixing import mix_sources, permute_index
from tests.comparison import assert_same_rows
from tests.llm.corpora import collect_by_doc_id, documents

# Sources are listed in code point order, so their default weights are 1, 2, 3, 1 and 2.
SOURCE_SIZES = {
    "Z": [3000, 40],
    "a": [7, 13],
    "b": [90] * 5,
    "é": [25] * 30,
    None: [150, 250],
}
SIZES = [(source, size) for source, sizes in SOURCE_SIZES.items() for size in sizes]
ROWS = [
    (doc_id, " \n".join(f"{doc_id}:{word}" for word in range(size)), source)
    for doc_id, (source, size) in enumerate(SIZES)
]


def compute_redistributed_targets(weights: list[float]) -> dict[str | None, float]:
    sizes = {source: sum(doc_sizes) for source, doc_sizes in SOURCE_SIZES.items()}
    uncapped_weights = dict(zip(sizes, weights, strict=True))
    targets = {}
    while True:
        scale = (sum(sizes.values()) - sum(targets.values())) / sum(
            uncapped_weights.values()
        )
        over_cap = [
            source
            for source, weight in uncapped_weights.items()
            if scale * weight > 3 * sizes[source]
        ]
        if not over_cap:
            return targets | {
                source: scale * weight for source, weight in uncapped_weights.items()
            }
        for source in over_cap:
            targets[source] = 3 * sizes[source]
            del uncapped_weights[source]


@pytest.fixture(scope="module")
def corpus(spark):
    edge_case_rows = [ROWS[1], (100, None, "a"), (101, "", "b"), (None, "no id", "a")]
    return documents(spark, ROWS + edge_case_rows)


@pytest.fixture(scope="module")
def mixture(corpus):
    return mix_sources(corpus, block_tokens=16, shard_blocks=32)


def test_each_source_meets_token_target(mixture):
    usage = collect_by_doc_id(mixture.usage(), "size", "target", "taken")
    targets = compute_redistributed_targets([1, 2, 3, 1, 2])
    assert usage.pop(100)[::2] == usage.pop(101)[::2] == (0, 0)
    tokens_by_source = Counter()
    for doc_id, (size, target, sampled_tokens) in usage.items():
        source, expected_size = SIZES[doc_id]
        assert (size, target) == (expected_size, pytest.approx(targets[source]))
        assert sampled_tokens <= 3 * size
        tokens_by_source[source] += sampled_tokens
    assert tokens_by_source == pytest.approx(targets, abs=0.5)


def test_block_and_document_tokens_match_usage(corpus, mixture):
    blocks = mixture.blocks(corpus).collect()
    block_token_counts = Counter(token for block in blocks for token in block.tokens)
    mixed = mixture.documents(corpus)
    assert mixed.columns == corpus.columns
    assert (
        Counter(word for row in mixed.collect() for word in row.text.split())
        == block_token_counts
    )
    tokens_by_doc = Counter(
        int(token.partition(":")[0]) for token in block_token_counts.elements()
    )
    assert tokens_by_doc == Counter(collect_by_doc_id(mixture.usage(), "taken"))

    assert sum(len(block.tokens) != 16 for block in blocks) <= 3 * len(SOURCE_SIZES)
    slots_by_shard = defaultdict(list)
    for block in blocks:
        slots_by_shard[block.shard].append(block.slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert all(
        len(slots_by_shard[shard]) == 32 for shard in range(len(slots_by_shard) - 1)
    )


def test_result_is_independent_of_partitioning(corpus, mixture):
    repartitioned_mixture = mix_sources(
        corpus.repartition(3), block_tokens=16, shard_blocks=32
    )
    assert_same_rows(repartitioned_mixture.spans, mixture.spans)


def test_excludes_sources_without_weight(corpus):
    tokens_by_doc = collect_by_doc_id(
        mix_sources(corpus, {"a": 1, "b": 5}).usage().where("taken > 0"), "taken"
    )
    assert tokens_by_doc == {doc_id: 3 * SIZES[doc_id][1] for doc_id in range(2, 9)}


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]])
def test_handles_corpus_without_tokens(spark, rows):
    usage = mix_sources(documents(spark, rows)).usage()
    assert_same_rows(usage, [(doc_id, 0, 0, 0.0, 0) for doc_id, _ in rows])


@pytest.mark.parametrize("size", [1, 2, 97, 1000])
def test_permutations_are_one_to_one(spark, size):
    permuted = (
        spark.range(size)
        .select(permute_index(F.col("id"), F.lit(size), F.lit(7)))
        .collect()
    )
    assert sorted(row[0] for row in permuted) == list(range(size))
    assert sum(index == row[0] for index, row in enumerate(permuted)) <= 5


def test_plan_has_no_python_udfs_or_cross_joins(corpus, mixture, capsys):
    mixture.documents(corpus).explain()
    plan = capsys.readouterr().out
    assert not any(
        node in plan for node in ("Python", "InArrow", "Cartesian", "NestedLoop")
    )
