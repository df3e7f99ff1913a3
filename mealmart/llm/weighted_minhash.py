"""Weighted MinHash by improved consistent weighted sampling (Ioffe, 2010), and LSH band keys."""

from __future__ import annotations

from functools import lru_cache

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from mealmart.llm.arrays import mix64

_CHUNK_FEATURES = 512
_TABLE_ROWS = 1 << 16


def compute_weighted_minhash(
    features: np.ndarray, weights: np.ndarray, count: int
) -> np.ndarray:
    """Return a MinHash signature of ``count`` samples for a non-empty weighted set.

    Two sets match on a sample with a probability equal to their weighted Jaccard similarity.
    """
    r_table, log_c_table, beta_table = _build_random_tables(count)
    columns = np.arange(count)
    min_values = np.full(count, np.inf)
    signature = np.zeros(count, np.uint64)
    for start in range(0, len(features), _CHUNK_FEATURES):
        chunk = slice(start, start + _CHUNK_FEATURES)
        hashes = mix64(features[chunk])
        rows = hashes.view(np.uint16).reshape(-1, 4).T
        r, beta = r_table[rows[0]], beta_table[rows[1]]
        t = np.floor(np.log(weights[chunk, None]) / r + beta)
        log_a = log_c_table[rows[2]] - r * (t - beta + 1)

        argmin = log_a.argmin(axis=0)
        values = log_a[argmin, columns]
        best_t = t[argmin, columns].astype(np.int64)
        signature = np.where(
            values < min_values, hashes[argmin] + best_t.view(np.uint64), signature
        )
        min_values = np.minimum(values, min_values)
    return signature


def compute_band_keys(signatures: np.ndarray, bands: int) -> np.ndarray:
    """Return one LSH key per band of each signature. Equal keys mean the whole band matches."""
    num_rows, count = signatures.shape
    salted_hashes = mix64(signatures + mix64(np.arange(1, count + 1, dtype=np.uint64)))
    return (
        salted_hashes.reshape(num_rows, bands, count // bands)
        .sum(axis=2)
        .view(np.int64)
    )


@lru_cache(maxsize=2)
def _build_random_tables(count: int) -> tuple[np.ndarray, ...]:
    """Build the r, ln c and beta tables. A feature's hash selects one row of each independently.

    The rows are overlapping views of one short array, so they stay in the CPU cache.
    """
    uniform = 1 - np.random.RandomState(0).random_sample((5, _TABLE_ROWS + count))
    r, c = -np.log(uniform[:2] * uniform[2:4])
    tables = (r, np.log(c), uniform[4])
    return tuple(
        sliding_window_view(table.astype(np.float32), count) for table in tables
    )
