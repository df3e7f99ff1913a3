"""Mix sources to target weights at token-block granularity, using only DataFrame functions.

Each source's documents are concatenated and split into blocks. The output is a sequence of shards
with one slot per block. The number of slots per source is sampled for each shard, and a per-source
permutation maps the source's n-th slot to a block. Only metadata is shuffled until the caller
requests the text.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mealmart.llm.corpus import (
    ensure_unique_ids,
    join_by_id,
    read_table,
    text_or_empty,
    pack_documents,
    unpack_with_text,
)
from mealmart.llm.tasks import store
from mealmart.llm.texts import WORD_PATTERN
from mealmart.operators.frames import filter_not_null
from mealmart.operators.joins import join_lookup
from mealmart.operators.running import (
    CHUNK_COLUMN,
    chunk_by_range,
    add_exclusive_prefix_sums,
)

_WORD_WITH_SPACE = WORD_PATTERN + r"[\x20\x09-\x0D]*"
_SHUFFLE_STEPS = 24
_CHUNK_BITS = 12
_DRAWS_PER_ROW = 4096


def run_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix sources with weights 1, 2, 3, 1, ... and return the sampled word count per document."""
    return mix_sources(read_table(spark, data_dir, "documents")).usage()


@dataclass(frozen=True)
class Mixture:
    """A sampling plan for a source mixture. Tokens are words delimited by ASCII whitespace.

    ``spans`` has one row per document span in a slot: ``shard``, ``slot``, ``epoch``, ``doc_id``,
    ``start`` (index of the first word), ``length`` and ``offset`` (position within the block).
    """

    sizes: DataFrame
    sources: DataFrame
    spans: DataFrame

    def usage(self) -> DataFrame:
        """Return each document's ``size``, words ``taken``, and source size and ``target``."""
        word_counts = self.spans.groupBy("doc_id").agg(F.sum("length").alias("taken"))
        return join_lookup(
            self.sizes.join(word_counts, "doc_id", "left"), self.sources, "source_key"
        ).select(
            "doc_id",
            "size",
            "source_size",
            "target",
            F.zeroifnull("taken").alias("taken"),
        )

    def blocks(self, documents: DataFrame) -> DataFrame:
        """Return the mixture as blocks of ``tokens``, one row per ``shard`` and ``slot``."""
        span = F.struct("shard", "slot", "offset", "start", "length")
        spans = self.spans.groupBy("doc_id").agg(F.collect_list(span).alias("spans"))
        span_tokens = (
            join_by_id(ensure_unique_ids(documents.select("doc_id", "text")), spans)
            .select("spans", _extract_matches(WORD_PATTERN).alias("words"))
            .select("words", F.inline("spans"))
            .withColumn(
                "tokens", _slice_words(F.col("words"), F.col("start"), F.col("length"))
            )
        )
        sorted_spans = F.sort_array(F.collect_list(F.struct("offset", "tokens")))
        return span_tokens.groupBy("shard", "slot").agg(
            F.flatten(sorted_spans["tokens"]).alias("tokens")
        )

    def documents(self, documents: DataFrame) -> DataFrame:
        """Return the mixture as documents, one row per sampled document and epoch.

        Fully sampled documents are unchanged. Partially sampled ones keep only the sampled words.
        """
        sorted_spans = F.sort_array(F.collect_list(F.struct("start", "length"))).alias(
            "stretches"
        )
        epoch_spans = self.spans.groupBy("doc_id", "size", "epoch").agg(
            sorted_spans, (F.sum("length") == F.col("size")).alias("is_whole")
        )
        rows = join_by_id(ensure_unique_ids(pack_documents(documents)), epoch_spans)
        rows = rows.withColumn(
            "words", F.when(~F.col("is_whole"), _extract_matches(_WORD_WITH_SPACE))
        )
        span_words = F.transform(
            "stretches",
            lambda span: _slice_words(F.col("words"), span["start"], span["length"]),
        )
        sampled_text = F.nvl2("words", F.array_join(F.flatten(span_words), ""), "text")
        return unpack_with_text(rows.withColumn("taken", sampled_text), F.col("taken"))


def mix_sources(
    documents: DataFrame,
    weights: Mapping[str, float] | Sequence[float] = (1, 2, 3),
    share: float = 1.0,
    max_epochs: int = 3,
    block_tokens: int = 512,
    shard_blocks: int = 1024,
    seed: int = 0,
) -> Mixture:
    """Plan a mixture of ``share`` times the corpus word count, split across sources by weight.

    ``weights`` maps sources to weights, defaulting to 0; a sequence is assigned round-robin to the
    sources in code point order, nulls last. Each source is capped at ``max_epochs`` epochs, and any
    shortfall is redistributed to the others by weight. Every source meets its target to the nearest
    word, so an epoch's last block may be partial. The result is deterministic for a given ``seed``.

    Null is treated as a separate source. Null or empty texts have size 0 and are never sampled.
    Duplicate rows count once, and rows with a null id are dropped. Empty input gives an empty plan.
    """
    size = F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long")
    # The prefixes make the key non-null and sort a null source last.
    source_key = F.coalesce(F.concat(F.lit("0"), "source"), F.lit("1"))
    sizes = filter_not_null(documents, "doc_id").select(
        "doc_id", source_key.alias("source_key"), size.alias("size")
    )
    sizes = store(sizes.distinct(), "sizes")

    source_sizes = sizes.groupBy("source_key").agg(F.sum("size").alias("source_size"))
    sources = store(
        _with_targets(_with_weights(source_sizes, weights), share, max_epochs),
        "sources",
    )
    slots = _assign_slots(sources, block_tokens, shard_blocks, seed)
    spans = (
        _split_into_blocks(sizes, block_tokens, seed)
        .join(slots, ["source_key", "block"])
        .withColumn("length", F.least("length", F.col("slot_length") - F.col("offset")))
        .where(F.col("length") > 0)
        .select("shard", "slot", "epoch", "doc_id", "size", "start", "length", "offset")
    )
    return Mixture(sizes, sources, spans)


def permute_index(index: Column, size: Column, key: Column) -> Column:
    """Map ``index`` through a pseudorandom permutation of ``0 .. size - 1`` seeded by ``key``.

    Uses the swap-or-not shuffle (Hoang, Morris and Rogaway, 2012), which supports any size without
    a lookup table: each round pairs up the indices and uses a hash to decide which pairs to swap.
    """

    def swap_round(position: Column, round_index: Column) -> Column:
        round_key = F.xxhash64(key, round_index)
        partner = F.pmod(F.pmod(round_key, size) - position, size)
        return F.when(
            F.xxhash64(round_key, F.greatest(position, partner)) < 0, partner
        ).otherwise(position)

    return F.aggregate(
        F.lit(list(range(_SHUFFLE_STEPS))), index.cast("long"), swap_round
    )


def _with_weights(
    sources: DataFrame, weights: Mapping[str, float] | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        keys = F.lit([f"0{name}" for name in weights])
        values = F.lit(list(weights.values()))
        weight = F.zeroifnull(
            F.try_element_at(F.map_from_arrays(keys, values), "source_key")
        )
    else:
        chunked = chunk_by_range(sources, ["source_key"])
        sources = add_exclusive_prefix_sums(chunked, [], ["source_key"], place=F.lit(1))
        weight = F.get(
            F.lit(list(weights)), (F.col("place") % len(weights)).cast("int")
        )
    return sources.select(
        "source_key", "source_size", weight.cast("double").alias("weight")
    )


def _with_targets(sources: DataFrame, share: float, max_epochs: int) -> DataFrame:
    """Add each source's ``target`` word count by water-filling the budget under the epoch caps.

    Sources saturate in order of cap / weight. Assuming the first k are capped gives a lower bound
    on the fill level (words per unit of weight). The bound is exact for some k, so take the maximum.
    """
    sources = store(sources, "weights")
    budget = share * sources.agg(F.zeroifnull(F.sum("source_size"))).first()[0]
    cap = F.col("source_size") * max_epochs
    weight = F.col("weight")
    order_by = [cap / weight, "source_key"]
    weighted = chunk_by_range(sources.where(weight > 0), order_by)
    total_weight = weighted.agg(F.zeroifnull(F.sum("weight"))).first()[0]
    ranked = add_exclusive_prefix_sums(
        weighted, [], order_by, capped_size=cap, capped_weight=weight
    )
    candidate_level = F.try_divide(
        budget - F.col("capped_size"), total_weight - F.col("capped_weight")
    )
    fill_level = ranked.agg(F.zeroifnull(F.max(candidate_level))).first()[0]
    return sources.withColumn("target", F.least(cap, weight * fill_level))


def _split_into_blocks(sizes: DataFrame, block_tokens: int, seed: int) -> DataFrame:
    """Concatenate each source's documents in random order and split them at block boundaries."""
    sort_key = F.xxhash64(F.lit(seed), "doc_id")
    chunked = sizes.where("size > 0").withColumn(
        CHUNK_COLUMN, F.shiftright(sort_key, 64 - _CHUNK_BITS)
    )
    with_offsets = add_exclusive_prefix_sums(
        chunked, ["source_key"], [sort_key, "doc_id"], begin=F.col("size")
    )
    doc_start = F.col("begin")
    doc_end = F.col("begin") + F.col("size")
    blocks = F.sequence(_div(doc_start, block_tokens), _div(doc_end - 1, block_tokens))
    block_start = F.col("block") * block_tokens
    span_start = F.greatest(doc_start, block_start)
    return with_offsets.withColumn("block", F.explode(blocks)).withColumns(
        {
            "start": span_start - doc_start,
            "offset": span_start - block_start,
            "length": F.least(doc_end, block_start + block_tokens) - span_start,
        }
    )


def _assign_slots(
    sources: DataFrame, block_tokens: int, shard_blocks: int, seed: int
) -> DataFrame:
    """Assign a source, epoch, block and word count to each slot of each shard."""
    size = F.col("source_size")
    target_words = F.round("target").cast("long")
    blocks_per_epoch = _div(size + block_tokens - 1, block_tokens)
    draws = _div(target_words, size) * blocks_per_epoch + _div(
        target_words % size + block_tokens - 1, block_tokens
    )
    quotas = sources.where(target_words > 0).withColumn("draws", draws)

    counts = store(_sample_shard_counts(quotas, shard_blocks, seed), "shard-counts")
    chunked = counts.withColumn(CHUNK_COLUMN, F.shiftright("shard", _CHUNK_BITS))
    counts = add_exclusive_prefix_sums(
        chunked, ["source_key"], ["shard"], first_draw=F.col("count")
    )
    shard_window = Window.partitionBy("shard")
    counts = join_lookup(counts, quotas, "source_key").withColumns(
        {
            "first_slot": F.sum("count").over(shard_window.orderBy("source_key"))
            - F.col("count"),
            "shard_size": F.sum("count").over(shard_window),
        }
    )

    draw_index = F.col("first_draw") + F.col("nth")
    index = F.col("index")
    slots = counts.withColumn(
        "nth", F.explode(F.sequence(F.lit(0), F.col("count") - 1))
    )
    slots = slots.withColumns(
        {
            "epoch": _div(draw_index, blocks_per_epoch),
            "index": draw_index % blocks_per_epoch,
        }
    )
    # A trailing partial block is not permuted, so it is only sampled at the end of an epoch.
    full_blocks = _div(size, block_tokens)
    block = permute_index(
        index, full_blocks, F.xxhash64(F.lit(seed), "source_key", "epoch")
    )
    slot = F.col("first_slot") + F.col("nth")
    remaining_words = (
        F.least(size, target_words - F.col("epoch") * size) - index * block_tokens
    )
    return slots.select(
        "shard",
        permute_index(
            slot, F.col("shard_size"), F.xxhash64(F.lit(seed), "shard")
        ).alias("slot"),
        "source_key",
        "epoch",
        F.when(index < full_blocks, block).otherwise(index).alias("block"),
        F.least(remaining_words, F.lit(block_tokens)).alias("slot_length"),
    )


def _sample_shard_counts(quotas: DataFrame, shard_blocks: int, seed: int) -> DataFrame:
    """Sample the block ``count`` for each source in each shard.

    The counts are multinomial, conditioned on each source's total matching its quota; unconditioned
    draws could exceed a cap. Randomly permuting all blocks over the slots gives this distribution.
    """
    total_draws = quotas.agg(F.zeroifnull(F.sum("draws"))).first()[0]
    chunked = quotas.withColumn(
        CHUNK_COLUMN, F.shiftright(F.xxhash64("source_key"), 64 - _CHUNK_BITS)
    )
    with_offsets = add_exclusive_prefix_sums(
        chunked, [], ["source_key"], first=F.col("draws")
    )
    last_draw = F.col("first") + F.col("draws") - 1
    draw_batches = with_offsets.withColumn(
        "row", F.explode(F.sequence("first", last_draw, F.lit(_DRAWS_PER_ROW)))
    )
    draw_ids = F.sequence("row", F.least(last_draw, F.col("row") + _DRAWS_PER_ROW - 1))
    global_slot = permute_index(
        F.col("ticket"), F.lit(max(total_draws, 1)), F.lit(seed)
    )
    return (
        draw_batches.repartition(quotas.sparkSession.sparkContext.defaultParallelism)
        .select("source_key", F.explode(draw_ids).alias("ticket"))
        .groupBy(_div(global_slot, shard_blocks).alias("shard"), "source_key")
        .count()
    )


def _div(dividend: Column, divisor: Column | int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))


def _extract_matches(pattern: str) -> Column:
    return F.regexp_extract_all("text", F.lit(pattern), 0)


def _slice_words(words: Column, start: Column, length: Column) -> Column:
    return F.slice(words, (start + 1).cast("int"), length.cast("int"))
