"""Cluster near-duplicate documents with weighted MinHash and keep one document per cluster."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mealmart.llm.copies import deduplicate_exact
from mealmart.llm.corpus import (
    ensure_unique_ids,
    join_by_id,
    select_clean_texts,
    read_table,
    pack_documents,
)
from mealmart.llm.counting import map_with_totals
from mealmart.llm.shingles import SKETCH_SCHEMA, Sketcher, weighted_overlap
from mealmart.llm.tasks import Columns, ScratchSpace, map_partitions, store
from mealmart.operators.graphs import connected_components
from mealmart.operators.joins import join_lookup

_BYTES_PER_WORD = 6
# Ensures a similarity exactly at the threshold passes despite floating-point rounding.
_ROUNDING_TOLERANCE = 1e-9


def run_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster and flag the one to keep per cluster."""
    return cluster_near_duplicates(read_table(spark, data_dir, "documents"))


def drop_near_duplicates(documents: DataFrame, **options: float) -> DataFrame:
    """Return one row, with all columns, per cluster found by :func:`cluster_near_duplicates`."""
    duplicates = cluster_near_duplicates(documents, **options).where("NOT kept")
    rows = ensure_unique_ids(pack_documents(documents))
    return join_by_id(rows, duplicates, "left_anti").select("document.*")


def cluster_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    bands: int = 25,
    band_samples: int = 5,
) -> DataFrame:
    """Map each ``doc_id`` to its cluster's minimum id (``class_id``); ``kept`` marks that document.

    Each document is represented as a set of lowercased word shingles, weighted by TF-IDF over all
    distinct texts. Two documents share an edge if their weighted Jaccard similarity is at least
    ``threshold``, and clusters are the connected components. Candidate pairs come from LSH banding
    of consistent weighted samples, which by default misses one in 20,000 pairs at the threshold.
    Every edge is verified.

    Buckets are never capped or expanded into all pairs. Instead, members are compared with the
    bucket's most representative document (its leader). If a bucket still spans several clusters,
    any remaining edges between them are found exactly by joining on rare shingles.

    A text shorter than a shingle counts as one shingle, so null, empty and blank texts form one
    cluster. Duplicate rows count once, and rows with a null id are dropped.
    """
    spark = documents.sparkSession
    threshold = threshold - _ROUNDING_TOLERANCE
    texts, canonical_ids = deduplicate_exact(select_clean_texts(documents))
    corpus_size = canonical_ids.where("doc_id = original").count()
    sketcher = Sketcher(corpus_size, shingle_words, threshold, bands, band_samples)
    with ScratchSpace(spark, "near-duplicates") as scratch:
        with ScratchSpace(spark, "shingles") as shingle_scratch:
            sketches = map_with_totals(
                texts,
                sketcher.shingles,
                _BYTES_PER_WORD,
                sketcher.sketch,
                SKETCH_SCHEMA,
                shingle_scratch,
            )
            sketches = scratch.store(sketches)
        components = _find_components(sketches, threshold, scratch)
        min_ids = components.groupBy("component").agg(F.min("doc_id").alias("class_id"))
        clusters = join_lookup(components, min_ids, "component").select(
            "doc_id", "class_id"
        )
        clusters = store(clusters.toDF("original", "class_id"), "classes")

    cluster_id = F.coalesce("class_id", "original")
    return join_lookup(canonical_ids, clusters, "original").select(
        "doc_id",
        cluster_id.alias("class_id"),
        (cluster_id == F.col("doc_id")).alias("kept"),
    )


def _find_components(
    sketches: DataFrame, threshold: float, scratch: ScratchSpace
) -> DataFrame:
    """Return the connected ``component`` of each ``doc_id`` with at least one edge."""

    def compute_components(edges: DataFrame) -> DataFrame:
        return scratch.store(connected_components(edges).toDF("doc_id", "component"))

    members = scratch.store(_get_lsh_bucket_members(sketches))
    candidates = members.where(_can_reach_threshold(threshold, "member", "leader"))
    pairs = _distinct_id_pairs(candidates, "member", "leader")
    edges = scratch.store(_verify_pairs(pairs, sketches, threshold))
    components = compute_components(edges)

    postings = scratch.store(
        _get_unresolved_rare_shingles(members, components, sketches)
    )
    new_edges = scratch.store(
        _verify_pairs(
            _find_cross_component_pairs(postings, threshold), sketches, threshold
        )
    )
    return (
        components
        if new_edges.isEmpty()
        else compute_components(edges.union(new_edges))
    )


def _get_lsh_bucket_members(sketches: DataFrame) -> DataFrame:
    """Return each ``member`` and its ``leader`` for every band ``key`` with multiple documents."""
    shared_ratio = (F.col("shared") / F.col("total")).alias("typical")
    member = F.struct(
        shared_ratio, "doc_id", "total", F.col("shared").alias("rest")
    ).alias("member")
    members = sketches.select(F.explode("bands").alias("key"), member)
    leaders = members.groupBy("key").agg(
        F.max("member").alias("leader"), F.count("*").alias("n")
    )
    return join_lookup(members, leaders.where("n > 1"), "key", "inner")


def _get_unresolved_rare_shingles(
    members: DataFrame, components: DataFrame, sketches: DataFrame
) -> DataFrame:
    """Return the rare shingles of non-leaders in buckets where they span multiple components."""
    non_leaders = members.where("member.doc_id != leader.doc_id").select(
        "key", "member.doc_id"
    )
    non_leaders = join_lookup(non_leaders, components, "doc_id")
    non_leaders = non_leaders.withColumn("component", F.coalesce("component", "doc_id"))
    is_mixed = (F.min("component") < F.max("component")).alias("is_mixed")
    mixed_buckets = non_leaders.groupBy("key").agg(is_mixed).where("is_mixed")
    unresolved = (
        join_lookup(non_leaders, mixed_buckets, "key", "inner")
        .select("doc_id", "component")
        .distinct()
    )
    shingles = F.inline(F.arrays_zip("rare", "rests")).alias("key", "rest")
    return sketches.join(unresolved, "doc_id").select(
        "doc_id", "component", "total", shingles
    )


def _find_cross_component_pairs(postings: DataFrame, threshold: float) -> DataFrame:
    """Return cross-component pairs that share a rare shingle and pass the positional filter.

    For each shingle, the component with the most postings is excluded from one side of the join, so
    a large cluster costs only its size times the few documents that narrowly missed joining it.
    """
    sizes = postings.groupBy("key", "component").count()
    largest = sizes.groupBy("key").agg(
        F.max(F.struct("count", "component")).alias("largest")
    )
    minority_postings = join_lookup(postings, largest, "key").where(
        "component != largest.component"
    )
    posting = F.struct("doc_id", "component", "total", "rest")
    left = postings.select("key", posting.alias("one"))
    right = minority_postings.select("key", posting.alias("other"))
    pairs = join_lookup(left, right, "key", "inner").where(
        "one.component != other.component"
    )
    return _distinct_id_pairs(
        pairs.where(_can_reach_threshold(threshold, "one", "other")), "one", "other"
    )


def _can_reach_threshold(threshold: float, left_col: str, right_col: str) -> Column:
    """Check whether a pair could reach ``threshold``, bounding overlap by the smaller ``rest``."""
    max_overlap = F.least(f"{left_col}.rest", f"{right_col}.rest")
    return max_overlap >= threshold * (
        F.col(f"{left_col}.total") + F.col(f"{right_col}.total") - max_overlap
    )


def _distinct_id_pairs(df: DataFrame, left_col: str, right_col: str) -> DataFrame:
    id_cols = f"{left_col}.doc_id", f"{right_col}.doc_id"
    pairs = df.select(
        F.least(*id_cols).alias("source"), F.greatest(*id_cols).alias("target")
    )
    return pairs.where("source < target").distinct()


def _verify_pairs(pairs: DataFrame, sketches: DataFrame, threshold: float) -> DataFrame:
    """Return the pairs whose weighted Jaccard similarity is at least ``threshold``."""
    vectors = sketches.select("doc_id", F.struct("total", "features", "weights"))
    pairs = join_lookup(pairs, vectors.toDF("source", "one"), "source", "inner")
    pairs = join_lookup(pairs, vectors.toDF("target", "other"), "target", "inner")
    scored_pairs = map_partitions(
        pairs, _compute_similarities, "source long, target long, similarity double"
    )
    return scored_pairs.where(F.col("similarity") >= threshold)


def _compute_similarities(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    def weighted_jaccard(left: pa.StructScalar, right: pa.StructScalar) -> float:
        left, right = left.as_py(), right.as_py()
        overlap = weighted_overlap(left, right)
        return overlap / (left["total"] + right["total"] - overlap)

    for batch in batches:
        similarities = list(map(weighted_jaccard, batch["one"], batch["other"]))
        yield {
            "source": batch["source"],
            "target": batch["target"],
            "similarity": similarities,
        }
