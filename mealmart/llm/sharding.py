"""Split a corpus into size-balanced shards using the Karmarkar-Karp differencing algorithm."""

from __future__ import annotations

import heapq
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mealmart.llm.corpus import (
    hash_bucket,
    deduplicate_by_id,
    read_table,
    text_or_empty,
    pack_documents,
)
from mealmart.llm.tasks import store
from mealmart.operators.running import CHUNK_COLUMN, add_exclusive_prefix_sums
from mealmart.sources.folders import Folder

_SLOT_CHUNKS = 4096


def run_balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign the documents to eight size-balanced shards, co-locating identical texts."""
    manifest = assign_shards(read_table(spark, data_dir, "documents"), shards=8)
    return manifest.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def assign_shards(
    documents: DataFrame,
    shards: int,
    group_key: Column | None = None,
    bundles: int | None = None,
) -> DataFrame:
    """Return a shard manifest with ``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot``.

    A document's size is its text length in bytes plus one for a separator. Documents with the same
    ``group_key`` (the text by default) share a shard. Slots are numbered from 0 within each shard.

    Karmarkar-Karp is sequential, so its input size is bounded. Each group with at least
    ``1 / bundles`` of the total bytes is a separate item, and there are at most ``bundles`` such
    groups. Smaller groups are hashed into ``bundles`` buckets, each of which is one more item.

    Null texts are treated as empty, and null keys form one group. Every row gets a slot, including
    duplicates and rows with null ids. With fewer groups than shards, some shards stay empty.
    """
    bundles = bundles or max(16_384, 16 * shards)
    group_key = (
        text_or_empty()
        if group_key is None
        else F.coalesce(group_key.cast("string"), F.lit(""))
    )
    doc_sizes = documents.select(
        "doc_id",
        (F.octet_length(text_or_empty()).cast("long") + 1).alias("size"),
        F.crc32(text_or_empty()).alias("text_crc32"),
        F.xxhash64(group_key).alias("group"),
    )
    doc_sizes = store(
        doc_sizes.withColumn("bundle", hash_bucket("group", bundles)), "sizes"
    )

    total_bytes = doc_sizes.agg(F.zeroifnull(F.sum("size"))).first()[0]
    is_large = F.col("size") >= total_bytes / bundles
    items = (
        doc_sizes.groupBy("group", "bundle")
        .agg(F.sum("size").alias("size"))
        .groupBy(F.when(is_large, F.col("group")).alias("group"), "bundle")
        .agg(F.sum("size").alias("size"))
        .toArrow()
        .sort_by([("bundle", "ascending"), ("group", "ascending")])
    )
    shard_ids = pa.array(karmarkar_karp(items["size"].to_pylist(), shards), pa.int32())
    plan = documents.sparkSession.createDataFrame(
        items.append_column("shard", shard_ids)
    )
    by_group = plan.where("`group` IS NOT NULL").select(
        "group", F.col("shard").alias("own_shard")
    )
    by_bucket = plan.where("`group` IS NULL").select("bundle", "shard")
    assigned = (
        doc_sizes.join(F.broadcast(by_group), "group", "left")
        .join(F.broadcast(by_bucket), "bundle", "left")
        .select(
            "doc_id",
            "size",
            "text_crc32",
            F.coalesce("own_shard", "shard").alias("shard"),
        )
        .withColumn(
            CHUNK_COLUMN, hash_bucket(F.struct("doc_id", "text_crc32"), _SLOT_CHUNKS)
        )
    )
    return add_exclusive_prefix_sums(
        assigned, ["shard"], ["doc_id", "text_crc32"], slot=F.lit(1)
    )


def write_shards(documents: DataFrame, manifest: DataFrame, path: str) -> None:
    """Write a new Parquet dataset partitioned by shard, deduplicated by id and sorted by slot."""
    slots = manifest.groupBy("doc_id").agg(
        F.min(F.struct("shard", "slot")).alias("place")
    )
    df = deduplicate_by_id(pack_documents(documents.drop("shard", "slot"))).join(
        slots, "doc_id"
    )
    df = df.select("document.*", "place.*").repartitionByRange("shard", "slot")
    with Folder(documents.sparkSession, path).draft() as staging:
        df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
            staging.path
        )


def karmarkar_karp(sizes: Sequence[int], n_subsets: int) -> list[int]:
    """Return each item's subset index, using the multiway largest differencing method.

    Every item starts as its own partial partition. The two with the largest difference between
    their maximum and minimum subset sums are merged, pairing largest with smallest, until one is
    left. A partial partition lists only its non-empty subsets, largest first, as (load, root item).
    """
    heap = [(-size, item, [(size, item)]) for item, size in enumerate(sizes)]
    heapq.heapify(heap)
    merges = []
    while len(heap) > 1:
        _, tiebreaker, subsets = heapq.heappop(heap)
        _, _, other_subsets = heapq.heappop(heap)
        n_nonempty = len(subsets)
        for rank, (load, root) in enumerate(other_subsets):
            target = n_subsets - 1 - rank
            if target < n_nonempty:
                merges.append((root, subsets[target][1]))
                subsets[target] = (subsets[target][0] + load, subsets[target][1])
            else:
                subsets.append((load, root))
        subsets.sort(reverse=True)
        min_load = subsets[-1][0] if len(subsets) == n_subsets else 0
        heapq.heappush(heap, (min_load - subsets[0][0], tiebreaker, subsets))

    assignments = [0] * len(sizes)
    for subset_id, (_, root) in enumerate(heap[0][2] if heap else []):
        assignments[root] = subset_id
    for child, root in reversed(merges):
        assignments[child] = assignments[root]
    return assignments
