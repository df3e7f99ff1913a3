"""Remove boilerplate lines shared by many documents, such as menus, footers and licence notices."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mealmart.functions.bitsets import bitmap_word_agg, bitmap_word_index
from mealmart.llm.bloom import DuplicateBloomFilter
from mealmart.llm.corpus import join_by_id, read_table, text_or_empty, pack_documents
from mealmart.llm.tasks import ScratchSpace, store
from mealmart.llm.texts import WHITESPACE
from mealmart.operators.frames import union_all, filter_not_null
from mealmart.operators.joins import join_lookup

# Broadcast threshold for Bloom filters and bitmaps, in 64-bit words.
MAX_BROADCAST_WORDS = 2_000_000


def run_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate long lines found in five or more documents and report per-document results."""
    cleaned = drop_repeated_lines(read_table(spark, data_dir, "documents"))
    text_hash = F.sha2(text_or_empty(), 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_lines", "n_dropped", text_hash)


def drop_repeated_lines(
    documents: DataFrame,
    min_chars: int = 40,
    min_documents: int = 5,
    first: Callable[[str], Column] = F.max,
    max_broadcast_words: int = MAX_BROADCAST_WORDS,
) -> DataFrame:
    """Remove each frequently repeated line from all but one document.

    Lines are compared by a normalized key: whitespace trimmed and A-Z lower-cased. If a key has at
    least ``min_chars`` characters and occurs in at least ``min_documents`` documents, only the
    document whose id the aggregate ``first`` selects (by default the newest) keeps its matching
    lines. Bloom filters rule out most lines locally; only candidate duplicates are shuffled and
    compared as text, so the result is exact.

    Returns, per input row, ``doc_id``, the remaining ``text``, ``n_lines``, ``n_dropped`` and the
    original row as ``document``. Null or empty text counts as one empty line and is unchanged.
    Duplicate rows count as one document and get the same result. Rows with a null id are neither
    counted nor changed.
    """
    packed = pack_documents(documents)
    texts = filter_not_null(packed, "doc_id").select("doc_id", "text")
    with ScratchSpace(documents.sparkSession, "lines") as scratch:
        candidates = scratch.store(
            _find_candidate_lines(texts, min_chars, max_broadcast_words)
        )
        dropped_lines = store(
            _find_lines_to_drop(candidates, min_documents, first), "dropped-lines"
        )

    retained_indices = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), "dropped"
    )
    cleaned_text = F.array_join(
        F.transform(retained_indices, lambda i: F.col("lines")[i]), "\n"
    )
    return (
        _join_dropped_lines(packed, dropped_lines, max_broadcast_words)
        .withColumn("lines", _split_lines())
        .select(
            "doc_id",
            F.nvl2("dropped", cleaned_text, "text").alias("text"),
            F.size("lines").cast("long").alias("n_lines"),
            F.zeroifnull(F.array_size("dropped")).cast("long").alias("n_dropped"),
            "document",
        )
    )


def _find_candidate_lines(
    texts: DataFrame, min_chars: int, max_broadcast_words: int
) -> DataFrame:
    """Return ``doc_id``, ``line_no`` and ``key`` for long lines matching the seen-twice filter."""
    lines = _extract_long_lines(texts, min_chars)
    key = F.col("key")
    line_count = texts.agg(F.zeroifnull(F.sum(F.size(_split_lines())))).first()[0]
    bloom_filter = DuplicateBloomFilter.build(lines, key, line_count)
    if bloom_filter.words.count() <= max_broadcast_words:
        return bloom_filter.suspects(
            lines, key, "doc_id", "line_no", "key", broadcast=True
        )

    # The filter is too large to broadcast. Shuffle only line positions, then join the text back.
    positions = bloom_filter.suspects(lines, key, "doc_id", "line_no", broadcast=False)
    positions_by_doc = positions.groupBy("doc_id").agg(
        F.collect_set("line_no").alias("wanted")
    )
    candidate_docs = join_by_id(texts, positions_by_doc).withColumn(
        "lines", _split_lines()
    )
    return candidate_docs.select(
        "doc_id", "lines", F.explode("wanted").alias("line_no")
    ).select("doc_id", "line_no", _key(F.get("lines", "line_no")).alias("key"))


def _find_lines_to_drop(
    candidates: DataFrame, min_documents: int, first: Callable[[str], Column]
) -> DataFrame:
    """Return the line numbers to remove from each affected document as the array ``dropped``."""
    frequent_keys = (
        candidates.groupBy("key")
        .agg(
            F.count_distinct("doc_id").alias("documents"),
            first("doc_id").alias("keeper"),
        )
        .where(F.col("documents") >= min_documents)
    )
    return (
        join_lookup(candidates, frequent_keys, "key", "inner")
        .where(F.col("doc_id") != F.col("keeper"))
        .groupBy("doc_id")
        .agg(F.collect_set("line_no").alias("dropped"))
    )


def _join_dropped_lines(
    df: DataFrame, dropped_lines: DataFrame, max_broadcast_words: int
) -> DataFrame:
    """Add ``dropped``, shuffling only affected rows if a bitmap of their ids can be broadcast."""
    word = bitmap_word_index("doc_id").alias("word")
    bitmap = dropped_lines.groupBy(word).agg(bitmap_word_agg("doc_id").alias("bits"))
    if bitmap.count() > max_broadcast_words:
        return join_by_id(df, dropped_lines, "left")
    joined = df.select("*", word).join(F.broadcast(bitmap), "word", "left")
    is_affected = F.expr("bit_get(bits, int(doc_id & 63)) <=> 1")
    return union_all(
        [
            join_by_id(joined.where(is_affected), dropped_lines),
            joined.where(~is_affected),
        ]
    )


def _extract_long_lines(texts: DataFrame, min_chars: int) -> DataFrame:
    # Compute keys before the explode; otherwise every filter and join key would recompute them.
    keys = F.posexplode(F.transform(_split_lines(), _key)).alias("line_no", "key")
    is_long = F.length(F.left("key", F.lit(min_chars))) >= min_chars
    return texts.select("doc_id", keys).where(is_long)


def _split_lines() -> Column:
    return F.split(text_or_empty(), "\n")


def _key(line: Column) -> Column:
    return F.translate(
        F.btrim(line, F.lit(WHITESPACE)), string.ascii_uppercase, string.ascii_lowercase
    )
