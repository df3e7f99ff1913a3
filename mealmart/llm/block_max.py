"""Per-shard inverted index with block-max WAND search (Ding and Suel, 2011).

WAND looks for a pivot: a document whose term upper bounds sum to at least the k-th best score so
far. This implementation is vectorized over queries and documents. Short posting lists are scored
in full, so their bounds are exact; long lists have an upper bound per block of documents. A block
is scored only for queries that have a pivot in it, and their thresholds are updated afterwards.
Blocks group documents with similar vocabulary and length, and each selects its own long lists,
so a query in another language gets an upper bound near zero for that block.

Block traversal uses single precision, with thresholds lowered by the worst-case rounding error,
and the remaining candidates are rescored exactly. Weights are multiples of ``2 ** -16``, so their
products sum without rounding in double precision. Scores are therefore independent of sharding,
and identical texts get identical scores.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from mealmart.llm.arrays import (
    counts_to_bounds,
    ranges,
    find_run_bounds,
    stable_argsort,
    to_binary_array,
)

Hits = tuple[np.ndarray, np.ndarray, np.ndarray]

WEIGHT_UNIT = 2.0**-16
# A posting list is long in a block if its term matches this fraction of pairs of similar texts.
# Above this density, a row of a matrix product is cheaper than processing individual postings.
_LONG_LIST_SHARE = 0.008
# Maximum number of document clusters, and how many of the most frequent terms to cluster on.
_NUM_CLUSTERS = 24
_NUM_CLUSTERING_TERMS = 256
_CLUSTER_COSINE_THRESHOLD = 0.8
_POSTING_DTYPE = np.dtype([("place", np.int32), ("weight", np.float32)])
# Rescore hits in small batches so that the arrays fit in the CPU cache.
_HITS_PER_STEP = 128


def round_up_weights(weights: np.ndarray) -> np.ndarray:
    return np.ceil(weights / WEIGHT_UNIT) * WEIGHT_UNIT


@dataclass(frozen=True)
class TermVectors:
    """Sparse term vectors in coordinate format, sorted by row.

    Entry ``i`` holds the weight of ``vocabulary[terms[i]]`` in row ``rows[i]``.
    """

    ids: np.ndarray
    vocabulary: np.ndarray
    rows: np.ndarray
    terms: np.ndarray
    weights: np.ndarray


class BlockMaxIndex:
    """Inverted index over ``documents``, whose vocabulary must be sorted."""

    def __init__(self, documents: TermVectors, block_size: int) -> None:
        self._vocabulary = documents.vocabulary
        terms = documents.terms
        weights = documents.weights
        term_count = len(self._vocabulary)
        doc_sizes = np.bincount(documents.rows, minlength=len(documents.ids))
        offsets = counts_to_bounds(doc_sizes)
        cluster_ids = _cluster_documents(documents)
        order = np.lexsort((doc_sizes, cluster_ids))
        self._ids = documents.ids[order]
        positions = np.argsort(order).astype(np.int32)[documents.rows]

        is_short = np.ones(len(terms), bool)
        terms_by_block = []
        self._blocks = []
        for cluster in np.split(order, find_run_bounds(cluster_ids[order])[1:-1]):
            entries = ranges(offsets[cluster], doc_sizes[cluster])
            # Unlike document frequency, a term's mean weight barely depends on document length.
            mean_weights = np.bincount(
                terms[entries], weights[entries], term_count
            ) / len(cluster)
            for block_docs in np.array_split(cluster, -(-len(cluster) // block_size)):
                entries = ranges(offsets[block_docs], doc_sizes[block_docs])
                estimated_pairs = (
                    np.bincount(terms[entries], minlength=term_count) * mean_weights
                )
                is_long_term = estimated_pairs >= _LONG_LIST_SHARE * len(block_docs)
                is_long_entry = is_long_term[terms[entries]]
                rows = np.repeat(np.arange(len(block_docs)), doc_sizes[block_docs])[
                    is_long_entry
                ]
                entries, block_terms = entries[is_long_entry], np.flatnonzero(
                    is_long_term
                )
                block = np.zeros((len(block_docs), len(block_terms)), np.float32)
                block[rows, np.searchsorted(block_terms, terms[entries])] = weights[
                    entries
                ]
                is_short[entries] = False
                terms_by_block.append(block_terms)
                self._blocks.append(block)
        self._block_bounds = counts_to_bounds([len(block) for block in self._blocks])

        short_entries = np.flatnonzero(is_short)
        short_entries = short_entries[stable_argsort(terms[short_entries])]
        postings = np.empty(len(short_entries), _POSTING_DTYPE)
        postings["place"], postings["weight"] = (
            positions[short_entries],
            weights[short_entries],
        )
        self._short_lengths = np.bincount(terms[short_entries], minlength=term_count)
        del short_entries, positions
        # Store each list as bytes so it can be copied in bulk instead of posting by posting.
        packed_lists = to_binary_array(postings, counts_to_bounds(self._short_lengths))
        self._short_lists = packed_lists.to_numpy(zero_copy_only=False)

        long_terms = np.unique(np.concatenate(terms_by_block))
        self._long_numbers = np.full(term_count, -1, np.int32)
        self._long_numbers[long_terms] = np.arange(len(long_terms))
        self._lists = [
            self._long_numbers[block_terms] for block_terms in terms_by_block
        ]
        self._maxima = [block.max(axis=0) for block in self._blocks]
        self._long_count = len(long_terms)
        self._slack = 1 - (max(map(len, terms_by_block)) + 4) * 2.0**-22
        self.blocks_read = 0

    def search(
        self, queries: TermVectors, k: int, min_scores: np.ndarray | float = 0.0
    ) -> Hits:
        """Return query id, document id and score for each query's top ``k`` hits in this shard.

        Hits that score below their query's entry in ``min_scores`` are excluded.
        """
        min_scores = np.maximum(min_scores, np.full(len(queries.ids), WEIGHT_UNIT**2))
        term_ids = np.searchsorted(self._vocabulary[:-1], queries.vocabulary)
        in_vocab = self._vocabulary[term_ids] == queries.vocabulary
        short_scores, short_maxima = self._short_scores(
            queries, term_ids, self._short_lengths[term_ids] * in_vocab
        )
        list_ids = np.where(in_vocab, self._long_numbers[term_ids], -1).take(
            queries.terms
        )
        long_idx = np.flatnonzero(list_ids >= 0)
        list_ids = list_ids[long_idx]
        query_rows = queries.rows[long_idx]
        weights = queries.weights[long_idx]
        bounds = np.searchsorted(query_rows, np.arange(len(queries.ids) + 1))
        long_weights = np.zeros((self._long_count, len(queries.ids)), np.float32)
        long_weights[list_ids, query_rows] = weights

        hits = [(queries.ids[:0], self._ids[:0], np.zeros(0))]
        for block, rows, positions in self._walk(
            short_scores, short_maxima, long_weights, k, min_scores
        ):
            columns = np.full(self._long_count, -1)
            columns[self._lists[block]] = np.arange(len(self._lists[block]))
            counts = bounds[rows + 1] - bounds[rows]
            entries = ranges(bounds[rows], counts)
            hit_idx = np.repeat(np.arange(len(rows)), counts)
            columns = columns.take(list_ids.take(entries))
            matched = np.flatnonzero(columns >= 0)
            entries = entries[matched]
            hit_idx = hit_idx[matched]
            columns = columns[matched]
            doc_weights = self._blocks[block][
                positions[hit_idx] - self._block_bounds[block], columns
            ]
            scores = short_scores[rows, positions] + np.bincount(
                hit_idx, weights[entries] * doc_weights, len(rows)
            )
            mask = scores >= min_scores[rows]
            hits.append(
                (queries.ids[rows[mask]], self._ids[positions[mask]], scores[mask])
            )
        return top_k_hits(tuple(map(np.concatenate, zip(*hits, strict=True))), k)[0]

    def _walk(
        self,
        short_scores: np.ndarray,
        short_maxima: np.ndarray,
        long_weights: np.ndarray,
        k: int,
        min_scores: np.ndarray,
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield batches of top-k candidates as (block, query rows, document positions)."""
        # Column 0 is each query's threshold.
        top_k = np.repeat(min_scores.astype(np.float32)[:, None], k, axis=1)
        totals, hits = long_weights.sum(axis=1), []
        priority = [
            maxima @ totals[ids]
            for maxima, ids in zip(self._maxima, self._lists, strict=True)
        ]
        for block in np.argsort(-short_maxima.sum(axis=0) - priority):
            weights = long_weights.take(self._lists[block], axis=0)
            upper_bounds = short_maxima[:, block] + self._maxima[block] @ weights
            active_rows = np.flatnonzero(upper_bounds >= top_k[:, 0] * self._slack)
            if not len(active_rows):
                continue
            self.blocks_read += len(active_rows)
            weights = (
                weights
                if len(active_rows) == len(top_k)
                else weights.take(active_rows, axis=1)
            )
            scores = weights.T @ self._blocks[block].T
            upper_bounds = short_maxima[active_rows, block] + scores.max(axis=1)
            competitive = np.flatnonzero(
                upper_bounds >= top_k[active_rows, 0] * self._slack
            )
            active_rows = active_rows[competitive]
            scores = scores[competitive]
            start, end = self._block_bounds[block : block + 2]
            scores += short_scores[active_rows, start:end]
            improved = np.flatnonzero(
                scores.max(axis=1) >= top_k[active_rows, 0] * self._slack
            )
            active_rows = active_rows[improved]
            scores = scores[improved]
            top_k[active_rows] = np.partition(
                np.hstack([top_k[active_rows], scores]), -k
            )[:, -k:]
            flat_idx = np.flatnonzero(scores >= top_k[active_rows, :1] * self._slack)
            row, column = np.divmod(flat_idx, end - start)
            hits.append(
                (block, active_rows[row], start + column, scores.take(flat_idx))
            )
        for block, rows, positions, scores in hits:
            candidates = np.flatnonzero(scores >= top_k[rows, 0] * self._slack)
            for start in range(0, len(candidates), _HITS_PER_STEP):
                batch = candidates[start : start + _HITS_PER_STEP]
                yield block, rows[batch], positions[batch]

    def _short_scores(
        self, queries: TermVectors, term_ids: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the short-list scores by query and document position, and their per-block maxima.

        ``term_ids`` and ``lengths`` give the posting list index and size for each term in the
        query vocabulary.
        """
        query_count = len(queries.ids)
        entries = np.flatnonzero((lengths > 0).take(queries.terms))
        terms = queries.terms[entries]
        weights = queries.weights[entries]
        list_ids = term_ids.take(terms)
        lengths = lengths.take(terms)
        bounds = np.searchsorted(
            queries.rows[entries], np.arange(query_count + 1)
        ).tolist()
        scores = np.empty((query_count, len(self._ids)))
        maxima = np.empty((query_count, len(self._blocks)))
        for row, query_slice in enumerate(map(slice, bounds[:-1], bounds[1:])):
            buffer = b"".join(self._short_lists.take(list_ids[query_slice]).tolist())
            postings = np.frombuffer(buffer, _POSTING_DTYPE)
            products = weights[query_slice].repeat(lengths[query_slice])
            products *= postings["weight"]
            scores[row] = sums = np.bincount(
                postings["place"], products, len(self._ids)
            )
            maxima[row] = np.maximum.reduceat(sums, self._block_bounds[:-1])
        return scores, maxima


def top_k_hits(hits: Hits, k: int) -> tuple[Hits, np.ndarray]:
    """Return each query's top ``k`` hits and 1-based ranks, breaking ties by lowest document id."""
    query_ids, doc_ids, scores = hits
    order = np.lexsort((doc_ids, -scores, query_ids))
    counts = np.diff(find_run_bounds(query_ids[order]))
    ranks = ranges(np.ones_like(counts), counts)
    top_idx = order[ranks <= k]
    return (query_ids[top_idx], doc_ids[top_idx], scores[top_idx]), ranks[ranks <= k]


def _cluster_documents(documents: TermVectors) -> np.ndarray:
    """Assign each document a cluster id by term similarity. This affects speed, not results."""
    doc_freqs = np.bincount(documents.terms, minlength=len(documents.vocabulary))
    top_terms = np.argsort(-doc_freqs)[:_NUM_CLUSTERING_TERMS]
    # All other terms map to index -1, an extra column that is dropped below.
    columns = np.full(len(doc_freqs), -1, np.int32)
    columns[top_terms] = np.arange(len(top_terms))
    features = np.zeros((len(documents.ids), len(top_terms) + 1), np.float32)
    features[documents.rows, columns[documents.terms]] = documents.weights
    features = features[:, :-1]

    dominant_terms = features.argmax(axis=1)
    seeds, doc_counts = np.unique(dominant_terms, return_counts=True)
    seeds = seeds[np.argsort(-doc_counts)[:_NUM_CLUSTERS]]
    centroids = (dominant_terms == seeds[:, None]).astype(np.float32) @ features
    centroids /= np.linalg.norm(centroids, axis=1, keepdims=True) + WEIGHT_UNIT
    is_redundant = np.tril(centroids @ centroids.T > _CLUSTER_COSINE_THRESHOLD, -1).any(
        axis=1
    )
    return (features @ centroids[~is_redundant].T).argmax(axis=1)
