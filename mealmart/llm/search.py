"""Exact batch BM25 top-k search, using per-shard indexes and corpus-wide term statistics."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mealmart.llm.arrays import release_memory, find_run_bounds
from mealmart.llm.block_max import (
    BlockMaxIndex,
    TermVectors,
    top_k_hits,
    round_up_weights,
)
from mealmart.llm.corpus import ensure_unique_ids, select_clean_texts, read_table
from mealmart.llm.tasks import (
    SLICE_BYTES,
    Columns,
    ScratchSpace,
    map_partitions,
    map_texts,
    open_file_system,
    small_batches,
    store,
    slice_text_batches,
)
from mealmart.llm.texts import ALPHANUMERIC, TextBuffer
from mealmart.operators.joins import join_lookup

_QUERIES_PER_BATCH = 256
# Minimum size counted per text, which bounds a shard's query-by-document matrix.
_MIN_TEXT_BYTES = 1024
# Fraction of documents (the longest) searched in the first pass when there are many shards.
_LEADING_SHARE = 1 / 256
# Every shard reads every batch, so the large arrays are stored as raw bytes to avoid decoding.
_BATCH_DTYPES = {
    "vocabulary": np.int64,
    "rows": np.int32,
    "terms": np.int32,
    "weights": np.float64,
}
_BATCH_SCHEMA = "batch long, ids array<long>, floors array<double>, " + ", ".join(
    f"{name} binary" for name in _BATCH_DTYPES
)
_HIT_COLUMNS = ("query_id", "doc_id", "score")


def run_bm25_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the corpus-wide top 10 matches for the full text of every 20th document."""
    documents = read_table(spark, data_dir, "documents")
    return search(documents, documents.where(F.col("doc_id") % 20 == 0), k=10)


def search(
    documents: DataFrame,
    queries: DataFrame,
    k: int,
    k1: float = 1.2,
    b: float = 0.75,
    shard_bytes: int = 32 << 20,
    block_size: int = 256,
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``doc_id`` and ``score`` for each query's top ``k`` documents.

    Both inputs have ``doc_id`` and ``text`` columns. Terms are lowercased alphanumeric tokens, and
    query terms are weighted by term frequency. The IDF of a term found in ``n`` of ``N`` documents
    is ``ln(1 + (N - n + 0.5) / (n + 0.5))``. Ties are broken by ascending id.

    Each task indexes its partition ``shard_bytes`` of text at a time and streams all queries from
    the shared folder against each index, so cost scales with queries times shards. In a large
    corpus the longest documents are searched first. Each query's k-th score from that pass becomes
    a threshold that the remaining shards use to prune candidates and filter their hits.

    Only documents that share a term with the query are returned, so null or empty texts never
    match, as queries or as documents. Duplicate rows count once, and rows with null ids are dropped.
    """
    texts = ensure_unique_ids(select_clean_texts(documents))
    with ScratchSpace(documents.sparkSession, "statistics") as scratch:
        compute_stats = partial(_compute_term_statistics, shard_bytes)
        term_stats = map_partitions(
            texts, compute_stats, "term long, holders long, uses long"
        )
        term_stats = scratch.store(term_stats)
        corpus_size = texts.count()
        n_words = term_stats.agg(F.zeroifnull(F.sum("uses"))).first()[0]
        batches = store(
            _build_query_batches(queries, term_stats, corpus_size), "queries"
        )

    scorer = _BM25Scorer(
        k, k1, b, n_words / max(corpus_size, 1), shard_bytes, block_size
    )
    # At roughly six bytes per word this is only a few shards, too few to justify an extra pass.
    if n_words < shard_bytes:
        return scorer.ranked(scorer.hits(texts, batches)).drop("batch")
    size = F.octet_length("text")
    is_long = size > texts.agg(F.approx_percentile(size, 1 - _LEADING_SHARE)).first()[0]
    parallelism = documents.sparkSession.sparkContext.defaultParallelism
    seed_hits = store(
        scorer.hits(texts.where(is_long).repartition(parallelism), batches), "hits"
    )
    other_hits = scorer.hits(
        texts.where(~is_long),
        _with_score_thresholds(batches, scorer.ranked(seed_hits), k),
    )
    return scorer.ranked(seed_hits.union(other_hits)).drop("batch")


@dataclass(frozen=True)
class _BM25Scorer:
    k: int
    k1: float
    b: float
    mean_length: float
    shard_bytes: int
    block_size: int

    def hits(self, texts: DataFrame, batches: DataFrame) -> DataFrame:
        """Search ``texts`` with the stored query ``batches``, giving a row per shard and batch."""
        schema = (
            "batch long, query_id array<long>, doc_id array<long>, score array<double>"
        )
        return map_partitions(
            texts, partial(self.search_shards, batches.inputFiles()), schema
        )

    def ranked(self, hits: DataFrame) -> DataFrame:
        """Return each query's top-k ``hits``, one ranked row per hit."""
        schema = "batch long, query_id long, rank int, doc_id long, score double"
        by_batch = hits.repartition("batch").sortWithinPartitions("batch")
        return map_partitions(by_batch, self.merge, schema)

    def search_shards(
        self, query_files: list[str], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[Columns]:
        for index in map(self._index, _iter_shards(batches, self.shard_bytes)):
            release_memory()
            for batch_id, queries, thresholds in _read_queries(query_files):
                hits = zip(
                    _HIT_COLUMNS, index.search(queries, self.k, thresholds), strict=True
                )
                yield {"batch": [batch_id], **{name: [values] for name, values in hits}}
            del index
        release_memory()

    def merge(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        """Merge per-shard hits into each query's top k. The input must be sorted by query batch."""
        current_id, top_k = None, None
        for batch in batches:
            batch_ids = batch["batch"].to_numpy()
            bounds = find_run_bounds(batch_ids)
            for start, end in zip(bounds[:-1], bounds[1:], strict=True):
                hits = {
                    name: batch[name][start:end].flatten().to_numpy()
                    for name in _HIT_COLUMNS
                }
                if batch_ids[start] == current_id:
                    hits = {
                        name: np.append(top_k[name], hits[name])
                        for name in _HIT_COLUMNS
                    }
                elif top_k:
                    yield top_k
                selected_hits, ranks = top_k_hits(tuple(hits.values()), self.k)
                current_id = batch_ids[start]
                top_k = dict(zip(_HIT_COLUMNS, selected_hits, strict=True), rank=ranks)
                top_k["batch"] = np.full(len(ranks), current_id)
        if top_k:
            yield top_k

    def _index(self, counts: TermVectors) -> BlockMaxIndex:
        doc_lengths = np.bincount(counts.rows, counts.weights)
        norms = self.k1 * (1 - self.b + self.b * doc_lengths / self.mean_length)
        saturated_tf = (
            counts.weights * (self.k1 + 1) / (counts.weights + norms[counts.rows])
        )
        vectors = replace(
            counts, weights=round_up_weights(saturated_tf).astype(np.float32)
        )
        del saturated_tf
        release_memory()
        return BlockMaxIndex(vectors, self.block_size)


def _build_query_batches(
    queries: DataFrame, term_stats: DataFrame, corpus_size: int
) -> DataFrame:
    """Build batches of TF-IDF query vectors, clustering queries by their most frequent term."""
    texts = ensure_unique_ids(select_clean_texts(queries))
    terms = map_texts(texts, _to_term_rows, "doc_id long, term long, uses long")
    doc_freqs = term_stats.groupBy("term").agg(F.sum("holders").alias("holders"))
    idf = F.log1p((corpus_size - F.col("holders") + 0.5) / (F.col("holders") + 0.5))
    weighted_term = F.struct("term", (F.col("uses") * idf).alias("weight"))
    top_term_doc_freq = F.max(F.struct("uses", "holders"))["holders"].alias("favourite")
    vectors = (
        join_lookup(terms, doc_freqs, "term", "inner")
        .repartition("doc_id")
        .groupBy("doc_id")
        .agg(F.collect_list(weighted_term).alias("terms"), top_term_doc_freq)
        .repartitionByRange("favourite", "doc_id")
        .sortWithinPartitions("favourite")
    )
    return map_partitions(vectors, _batch_queries, _BATCH_SCHEMA)


def _batch_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in batches:
        for start in range(0, len(batch), _QUERIES_PER_BATCH):
            chunk = batch.slice(start, _QUERIES_PER_BATCH)
            ids = chunk["doc_id"].to_numpy()
            hashes, weights = (
                field.to_numpy() for field in chunk["terms"].flatten().flatten()
            )
            vocabulary, terms = np.unique(hashes, return_inverse=True)
            rows = np.repeat(
                np.arange(len(ids)), chunk["terms"].value_lengths().to_numpy()
            )
            vectors = TermVectors(
                ids, vocabulary, rows, terms, round_up_weights(weights)
            )
            buffers = {
                name: [getattr(vectors, name).astype(dtype).tobytes()]
                for name, dtype in _BATCH_DTYPES.items()
            }
            yield {
                "batch": ids[:1],
                "ids": [ids],
                "floors": [np.zeros(len(ids))],
                **buffers,
            }


def _with_score_thresholds(batches: DataFrame, ranked: DataFrame, k: int) -> DataFrame:
    """Store a copy of the batches with each query's ``k``-th ``ranked`` score as its threshold."""
    scores = F.map_from_entries(F.collect_list(F.struct("query_id", "score"))).alias(
        "scores"
    )
    kth_scores = store(
        ranked.where(F.col("rank") == k).groupBy("batch").agg(scores), "floors"
    )
    thresholds = F.transform(
        "ids", lambda qid: F.zeroifnull(F.try_element_at("scores", qid))
    )
    updated = (
        batches.join(kth_scores, "batch", "left")
        .withColumn("floors", thresholds)
        .drop("scores")
    )
    with small_batches(batches.sparkSession):
        return store(updated, "queries")


def _read_queries(files: list[str]) -> Iterator[tuple[int, TermVectors, np.ndarray]]:
    for uri in files:
        file_system, path = open_file_system(unquote(uri))
        with pq.ParquetFile(path, filesystem=file_system) as file:
            for row in file.iter_batches(batch_size=1, use_threads=False):
                ids, thresholds = (
                    row[name].flatten().to_numpy() for name in ("ids", "floors")
                )
                arrays = {
                    name: np.frombuffer(row[name][0].as_buffer(), dtype)
                    for name, dtype in _BATCH_DTYPES.items()
                }
                yield row["batch"][0].as_py(), TermVectors(ids, **arrays), thresholds


def _compute_term_statistics(
    shard_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for shard in _iter_shards(batches, shard_bytes):
        term_freqs = np.bincount(shard.terms, shard.weights).astype(np.int64)
        yield {
            "term": shard.vocabulary,
            "holders": np.bincount(shard.terms),
            "uses": term_freqs,
        }
        del shard
        release_memory()


def _to_term_rows(batch: pa.RecordBatch) -> Columns:
    counts = _count_terms(batch)
    terms = counts.vocabulary[counts.terms]
    return {"doc_id": counts.ids[counts.rows], "term": terms, "uses": counts.weights}


def _iter_shards(
    batches: Iterable[pa.RecordBatch], shard_bytes: int
) -> Iterator[TermVectors]:
    """Yield term counts for about ``shard_bytes`` of text at a time, with a sorted vocabulary."""
    parts, size = [], 0
    for batch in slice_text_batches(batches, min(shard_bytes, SLICE_BYTES)):
        if len((counts := _count_terms(batch)).terms):
            parts.append(counts)
            size += max(batch["text"].nbytes, len(batch) * _MIN_TEXT_BYTES)
        if size >= shard_bytes:
            shard = _concat_term_vectors(parts)
            parts = []
            size = 0
            yield shard
    if parts:
        yield _concat_term_vectors(parts)


def _count_terms(batch: pa.RecordBatch) -> TermVectors:
    texts = TextBuffer(pc.utf8_lower(batch["text"]))
    words = texts.words(ALPHANUMERIC)
    encoded = pa.array(texts.hashes(words).view(np.int64)).dictionary_encode()
    pairs, counts = np.unique(
        words.owners << 32 | encoded.indices.to_numpy(), return_counts=True
    )
    rows, terms, counts = (
        part.astype(np.int32) for part in (pairs >> 32, pairs, counts)
    )
    ids = batch["doc_id"].to_numpy().copy()
    return TermVectors(ids, encoded.dictionary.to_numpy(), rows, terms, counts)


def _concat_term_vectors(parts: list[TermVectors]) -> TermVectors:
    encoded = pa.array(
        np.concatenate([part.vocabulary for part in parts])
    ).dictionary_encode()
    vocabulary, inverse = np.unique(encoded.dictionary.to_numpy(), return_inverse=True)
    term_ids = inverse.astype(np.int32)[encoded.indices.to_numpy()]
    rows = []
    terms = []
    row_offset = 0
    term_offset = 0
    for part in parts:
        rows.append(part.rows + row_offset)
        terms.append(term_ids[part.terms + term_offset])
        row_offset = row_offset + len(part.ids)
        term_offset = term_offset + len(part.vocabulary)
    ids = [part.ids for part in parts]
    counts = [part.weights for part in parts]
    return TermVectors(
        np.concatenate(ids), vocabulary, *map(np.concatenate, (rows, terms, counts))
    )
