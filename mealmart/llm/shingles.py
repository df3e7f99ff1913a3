"""Sketch documents as TF-IDF weighted sets of word shingles for similarity comparison."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from mealmart.llm.arrays import counts_to_bounds, group_sums, mix64, ranges
from mealmart.llm.counting import FeatureSpace, FeatureTotals
from mealmart.llm.tasks import Columns
from mealmart.llm.texts import TextBuffer, rolling_hashes
from mealmart.llm.weighted_minhash import compute_band_keys, compute_weighted_minhash

SKETCH_SCHEMA = (
    "doc_id long, total double, shared double, features binary, weights binary, "
    "bands array<long>, rare array<long>, rests array<double>"
)


@dataclass(frozen=True)
class Sketcher:
    """Converts texts to ``SKETCH_SCHEMA`` rows, given the corpus size.

    ``total`` is the weight of all of a text's shingles, and ``shared`` is the weight of those that
    also occur in other texts. Only shared shingles, listed in ``features`` and ``weights``, can
    contribute to an overlap, so texts with too little shared weight to reach ``threshold`` are
    dropped. ``rare`` supports prefix filtering: it has enough of the rarest shared shingles that
    any similar text must contain one. ``rests`` has their suffix weights, meaning the weight of
    each shingle plus that of all more frequent ones.
    """

    corpus_size: int
    shingle_words: int
    threshold: float
    bands: int
    band_samples: int

    def shingles(self, batch: pa.RecordBatch, space: FeatureSpace) -> np.ndarray:
        """Return the batch's shingles, deduplicated within each text."""
        return self._shingle_counts(batch, space)[0]

    def sketch(
        self, batch: pa.RecordBatch, space: FeatureSpace, totals: FeatureTotals
    ) -> Columns:
        features, counts, bounds = self._shingle_counts(batch, space)
        doc_freqs = totals.of(features)
        weights = tf_idf(counts, doc_freqs, self.corpus_size).astype(np.float32)
        total_weight = group_sums(weights, bounds, np.float64)
        shared_weight = group_sums(weights * (doc_freqs > 1), bounds, np.float64)
        candidates = np.flatnonzero(shared_weight >= self.threshold * total_weight)

        signatures = np.zeros(
            (len(candidates), self.bands * self.band_samples), np.uint64
        )
        columns = {"features": [], "weights": [], "rare": [], "rests": []}
        for row, doc_idx in enumerate(candidates):
            idx = np.arange(bounds[doc_idx], bounds[doc_idx + 1])
            signatures[row] = compute_weighted_minhash(
                features[idx], weights[idx], signatures.shape[1]
            )
            idx = idx[doc_freqs[idx] > 1]
            columns["features"].append(features[idx].tobytes())
            columns["weights"].append(weights[idx].tobytes())
            by_freq_desc = idx[np.argsort(doc_freqs[idx], kind="stable")[::-1]]
            suffix_weights = np.cumsum(weights[by_freq_desc], dtype=np.float64)
            in_prefix = suffix_weights >= self.threshold * total_weight[doc_idx]
            columns["rare"].append(features[by_freq_desc[in_prefix]].view(np.int64))
            columns["rests"].append(suffix_weights[in_prefix])
        return columns | {
            "doc_id": batch["doc_id"].take(candidates),
            "total": total_weight[candidates],
            "shared": shared_weight[candidates],
            "bands": list(compute_band_keys(signatures, self.bands)),
        }

    def _shingle_counts(
        self, batch: pa.RecordBatch, space: FeatureSpace
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each text's sorted distinct shingles, their counts, and the per-text bounds."""
        texts = TextBuffer(pc.utf8_lower(batch["text"]))
        words = texts.words()
        # Pad texts shorter than one shingle so that all their words form a single shingle.
        lengths = np.maximum(words.counts, self.shingle_words)
        starts = counts_to_bounds(lengths)
        padded = np.zeros(starts[-1], np.uint64)
        padded[ranges(starts[:-1], words.counts)] = texts.hashes(words)
        n_shingles = lengths - self.shingle_words + 1
        hashes = rolling_hashes(padded, self.shingle_words)[
            ranges(starts[:-1], n_shingles)
        ]

        features = space.features(mix64(hashes))
        bounds = counts_to_bounds(n_shingles)
        for start, end in zip(bounds[:-1], bounds[1:], strict=True):
            features[start:end].sort()
        is_run_start = np.ones(len(features) + 1, bool)
        is_run_start[1:-1] = features[1:] != features[:-1]
        is_run_start[bounds] = True
        run_bounds = np.flatnonzero(is_run_start)
        return (
            features[run_bounds[:-1]],
            np.diff(run_bounds),
            np.searchsorted(run_bounds, bounds),
        )


def tf_idf(
    term_freqs: np.ndarray, doc_freqs: np.ndarray, corpus_size: int
) -> np.ndarray:
    """Compute TF-IDF weights with sublinear (log) scaling of both TF and IDF.

    Without this scaling, content shared by thousands of near-duplicates would weigh so little
    relative to their edits that the largest duplicate clusters would go undetected.
    """
    idf = 1 + np.log(np.maximum(corpus_size / doc_freqs, 1))
    return (1 + np.log(term_freqs)) * (1 + np.log(idf))


def weighted_overlap(left: dict[str, bytes], right: dict[str, bytes]) -> float:
    """Sum the element-wise minimum weights over the ``features`` common to both sketches."""
    features_a, features_b = (
        np.frombuffer(side["features"], np.uint64) for side in (left, right)
    )
    weights_a, weights_b = (
        np.frombuffer(side["weights"], np.float32) for side in (left, right)
    )
    indices = np.searchsorted(features_b[:-1], features_a)
    min_weights = np.minimum(weights_a, weights_b[indices])
    return min_weights[features_b[indices] == features_a].sum(dtype=np.float64)
