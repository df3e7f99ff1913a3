"""Pack document pieces into training sequences using bounded-space best-fit bin packing."""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mealmart.llm.corpus import read_table
from mealmart.llm.tasks import Columns, map_partitions, store
from mealmart.llm.tokens import tokenize_into_pieces

SEQUENCE_TOKENS = 2048
TOKENIZER_NAME = "word_bpe_49k.json"

_SEQUENCES_PER_LANE = 1 << 32


def run_sequence_packing(
    spark: SparkSession, data_dir: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Tokenize documents and pack them into 2048-token sequences, splitting only oversized ones."""
    pieces = tokenize_documents(
        read_table(spark, data_dir, "documents"), tokenizer_file
    )
    return pack_pieces(pieces.drop("ids"))


def tokenize_documents(
    documents: DataFrame, tokenizer_file: str | None = None
) -> DataFrame:
    """Tokenize documents into pieces for packing and add an ``ids_crc32`` checksum.

    The tokenizer defaults to ``TOKENIZER_NAME`` in the ``$TOKENIZER_DIR`` directory.
    """
    tokenizer_file = tokenizer_file or os.path.join(
        os.environ["TOKENIZER_DIR"], TOKENIZER_NAME
    )
    pieces = tokenize_into_pieces(documents, tokenizer_file, SEQUENCE_TOKENS)
    return pieces.withColumn("ids_crc32", F.crc32("ids"))


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    open_bins: int = 4096,
    lane_pieces: int = 16_384,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and ``offset``, overwriting those columns if present.

    Pieces are hash-partitioned into lanes of about ``lane_pieces`` rows, each packed by its own
    :class:`BestFitPacker`. A lane is processed in waves of about ``2 * open_bins`` pieces, longest
    first, so that short pieces fill the gaps left by long ones. The result is independent of input
    partitioning. Duplicate pieces are all packed; a ``length`` above ``capacity`` raises an error.
    """
    pieces = store(pieces.drop("sequence_id", "offset"), "pieces")
    num_pieces = pieces.count()
    num_lanes = num_pieces // lane_pieces + 1
    num_waves = num_pieces // (num_lanes * 2 * open_bins) + 1
    bucket = F.pmod(
        F.xxhash64("doc_id", "piece", "length"), F.lit(num_lanes * num_waves)
    )
    sorted_pieces = (
        pieces.select(
            (bucket % num_lanes).alias("lane"),
            F.floor(bucket / num_lanes).alias("wave"),
            F.col("length").cast("long"),
            F.struct("*").alias("piece"),
        )
        .repartition("lane")
        .sortWithinPartitions("lane", "wave", F.desc("length"), "piece")
    )
    schema = (
        sorted_pieces.select("piece", "lane", "length")
        .toDF("piece", "sequence_id", "offset")
        .schema
    )
    packed = map_partitions(
        sorted_pieces, partial(_pack_lanes, capacity, open_bins), schema
    )
    return packed.select("piece.*", "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its concatenated ``ids``, ``doc_ids`` and ``offsets``."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select(
            "sequence_id",
            ids.alias("ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
        )
    )


class BestFitPacker:
    """Online best-fit bin packer that closes the fullest bin to stay within ``open_bins``.

    Bit ``n`` of a bitset is set if an open bin has exactly ``n`` units free, so the best fit for an
    item is given by the lowest set bit at or above its length.
    """

    def __init__(self, capacity: int, open_bins: int) -> None:
        self._capacity = capacity
        self._open_bins = open_bins
        self._bins_by_space: defaultdict[int, list[int]] = defaultdict(list)
        self._spaces = 0
        self._open = 0
        self.bins_used = 0

    def place(self, length: int) -> tuple[int, int]:
        """Place an item in a bin and return the bin id and the item's offset within it."""
        if not 0 <= length <= self._capacity:
            raise ValueError(
                f"a piece of {length} tokens does not fit in {self._capacity}"
            )
        if self._spaces >> length:
            bin_id, free_space = self._take_tightest(length)
        else:
            if self._open == self._open_bins and length < self._capacity:
                self._take_tightest(0)
            bin_id = self.bins_used
            free_space = self._capacity
            self.bins_used += 1
        if free_space > length:
            self._bins_by_space[free_space - length].append(bin_id)
            self._spaces |= 1 << (free_space - length)
            self._open += 1
        return bin_id, self._capacity - free_space

    def _take_tightest(self, length: int) -> tuple[int, int]:
        fit_mask = self._spaces >> length
        free_space = length + (fit_mask & -fit_mask).bit_length() - 1
        bin_id = self._bins_by_space[free_space].pop()
        if not self._bins_by_space[free_space]:
            self._spaces ^= 1 << free_space
        self._open -= 1
        return bin_id, free_space


def _pack_lanes(
    capacity: int, open_bins: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    current_lane, packer = None, None
    for batch in batches:
        lanes, placements = batch["lane"].to_numpy(), []
        for lane, length in zip(
            lanes.tolist(), batch["length"].to_pylist(), strict=True
        ):
            if lane != current_lane:
                current_lane = lane
                packer = BestFitPacker(capacity, open_bins)
            placements.append(packer.place(length))
        bin_ids, offsets = np.array(placements, np.int64).reshape(-1, 2).T
        sequence_ids = lanes * _SEQUENCES_PER_LANE + bin_ids
        yield {"piece": batch["piece"], "sequence_id": sequence_ids, "offset": offsets}
