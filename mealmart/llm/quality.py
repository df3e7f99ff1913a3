"""Score document quality with two heuristic rules and a classifier trained on labelled examples."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mealmart.llm.arrays import (
    group_sums,
    merge_ranges,
    mix64,
    release_memory,
    find_run_bounds,
)
from mealmart.llm.corpus import collect_labelled_sample, read_table, text_or_empty
from mealmart.llm.logistic import Calibration, fit_calibrated
from mealmart.llm.tasks import ship_package, slice_text_batches
from mealmart.llm.texts import Spans, TextBuffer, hash_word_ngrams

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8
SYMBOLS = b"#*$%&|<>"

_FEATURE_BITS = 18
_WORD_NGRAM_SIZES = (1, 2)
_MAX_CHAR_NGRAM = 3
_QUALITY_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, quality double"
)


def run_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quality metrics and flag the documents that pass the rules and the classifier."""
    documents = read_table(spark, data_dir, "documents")
    model = QualityModel.fit(documents, read_table(spark, data_dir, "labels"))
    return score_quality(documents, model)


@dataclass(frozen=True)
class QualityModel:
    """Calibrated logistic regression over hashed n-grams of words and of UTF-8 bytes."""

    weights: np.ndarray
    calibration: Calibration

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        max_rows: int = 5000,
        max_bytes: int = 16 << 20,
    ) -> QualityModel:
        """Train on ``labels.quality`` using a sample limited to ``max_rows`` and ``max_bytes``.

        If either class is missing, the model predicts the smoothed positive rate for every text,
        which is 0.5 when there are no labels.
        """
        model = cls._fit_sample(
            *collect_labelled_sample(documents, labels, "quality", max_rows, max_bytes)
        )
        release_memory()
        return model

    @classmethod
    def _fit_sample(cls, sample: pa.RecordBatch, labels: np.ndarray) -> QualityModel:
        feature_rows = []
        for batch in slice_text_batches([sample]):
            texts = TextBuffer(batch["text"])
            words = texts.words()
            columns, values, bounds = _extract_features(
                texts, words, texts.hashes(words)
            )
            split_points = bounds[1:-1]
            feature_rows += zip(
                np.split(columns, split_points),
                np.split(values, split_points),
                strict=True,
            )
        return cls(*fit_calibrated(feature_rows, labels, 1 << _FEATURE_BITS))

    def probabilities(
        self, texts: TextBuffer, words: Spans, hashes: np.ndarray
    ) -> np.ndarray:
        """Return the probability that each text is high quality."""
        columns, values, bounds = _extract_features(texts, words, hashes)
        return self.calibration(
            group_sums(self.weights.take(columns) * values, bounds, np.float64)
        )


def score_quality(
    documents: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Return ``doc_id`` and the following columns for each input row, without a shuffle.

    - ``n_words`` and ``word_chars``: number of whitespace-delimited words and of their characters
    - ``n_symbols``: number of characters that appear in ``SYMBOLS``
    - ``n_dup_lines``: number of non-blank lines that duplicate an earlier line
    - ``n_repeat_words``: number of words covered by an 8-gram that repeats within the text
    - ``base_failed``: true if there are fewer than 20 words, or over 30% are in repeated 8-grams
    - ``quality``: predicted probability that the text is high quality
    - ``kept``: true if the rules pass and ``quality`` is at least ``threshold``

    Null or empty texts have zero counts and fail the rules. Rows are scored independently, so
    duplicate rows and rows with a null id get no special handling.
    """
    scores = _build_quality_column(documents.sparkSession, model, threshold)
    return documents.select("doc_id", scores.alias("verdict")).select(
        "doc_id", "verdict.*"
    )


def drop_low_quality(
    documents: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that :func:`score_quality` marks as ``kept``, with all their columns."""
    return documents.where(
        _build_quality_column(documents.sparkSession, model, threshold)["kept"]
    )


def _build_quality_column(
    spark: SparkSession, model: QualityModel, threshold: float
) -> Column:
    ship_package(spark)
    broadcast_model = spark.sparkContext.broadcast(model)

    def score_texts(texts: pa.Array) -> pa.Array:
        batches = slice_text_batches([pa.record_batch({"text": texts})])
        return pa.concat_arrays(
            [
                _score_batch(batch["text"], broadcast_model.value, threshold)
                for batch in batches
            ]
        )

    return F.arrow_udf(score_texts, _QUALITY_SCHEMA)(text_or_empty())


def _score_batch(
    column: pa.Array, model: QualityModel, threshold: float
) -> pa.StructArray:
    texts = TextBuffer(column)
    words = texts.words()
    hashes = texts.hashes(words)

    def count_bytes(mask: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(mask), texts.bounds))

    continuation_bytes = count_bytes(texts.data >> 6 == 2)
    repeat_words = _count_repeated_words(words, hashes)
    failed_rules = (words.counts < MIN_WORDS) | (
        100 * repeat_words > MAX_REPEAT_PERCENT * words.counts
    )
    quality = model.probabilities(texts, words, hashes)
    scores = {
        "n_words": words.counts,
        "word_chars": group_sums(words.ends - words.starts, words.bounds)
        - continuation_bytes,
        "n_symbols": count_bytes(
            np.any([texts.data == symbol for symbol in SYMBOLS], axis=0)
        ),
        "n_dup_lines": _count_duplicate_lines(texts, words),
        "n_repeat_words": repeat_words,
        "base_failed": failed_rules,
        "kept": ~failed_rules & (quality >= threshold),
        "quality": quality,
    }
    return pa.record_batch(scores).to_struct_array()


def _count_duplicate_lines(texts: TextBuffer, words: Spans) -> np.ndarray:
    lines = texts.lines()
    has_word = words.starts.searchsorted(lines.starts) < words.starts.searchsorted(
        lines.ends
    )
    text_indices = lines.owners[has_word]
    _, first_indices = np.unique(
        _salt_hashes_by_text(texts.hashes(lines)[has_word], text_indices),
        return_index=True,
    )
    return np.bincount(np.delete(text_indices, first_indices), minlength=len(texts))


def _count_repeated_words(words: Spans, hashes: np.ndarray) -> np.ndarray:
    ngram_starts, ngram_hashes = hash_word_ngrams(words, hashes, REPEAT_WINDOW)
    ngram_hashes = _salt_hashes_by_text(ngram_hashes, words.owners[ngram_starts])
    _, inverse, counts = np.unique(
        ngram_hashes, return_inverse=True, return_counts=True
    )
    repeat_starts = ngram_starts[counts[inverse] > 1]
    # Adjacent ranges may belong to different texts, so exclude their last word when merging.
    starts, inclusive_ends = merge_ranges(
        repeat_starts, repeat_starts + REPEAT_WINDOW - 1
    )
    return group_sums(
        inclusive_ends + 1 - starts, np.searchsorted(starts, words.bounds)
    )


def _salt_hashes_by_text(hashes: np.ndarray, text_indices: np.ndarray) -> np.ndarray:
    """Salt hashes with the text index so identical content only matches within the same text."""
    return hashes ^ mix64(text_indices.astype(np.uint64))


def _extract_features(
    texts: TextBuffer, words: Spans, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return hashed n-gram features in CSR form: column indices, values and row offsets.

    Each value is the square root of the n-gram's relative frequency within its text.
    """
    keys = []
    for ngram_size in _WORD_NGRAM_SIZES:
        ngram_starts, ngrams = hash_word_ngrams(words, hashes, ngram_size)
        columns = (ngrams >> (64 - _FEATURE_BITS)).astype(np.uint32)
        keys.append(
            words.owners[ngram_starts].astype(np.uint32) << _FEATURE_BITS | columns
        )

    rows = np.repeat(
        np.arange(len(texts), dtype=np.uint32) << _FEATURE_BITS, np.diff(texts.bounds)
    )
    ngrams = np.ones(len(rows) + 1, np.uint32)
    for offset in range(_MAX_CHAR_NGRAM):
        ngrams = ngrams[:-1] << 8 | texts.data[offset:]
        columns = ngrams * np.uint32(0x9E3779B1) >> (32 - _FEATURE_BITS)
        keys.append((rows[offset:] | columns)[rows[offset:] == rows[: len(ngrams)]])

    keys = np.sort(np.concatenate(keys))
    row_starts = np.arange(len(texts) + 1, dtype=np.uint32) << _FEATURE_BITS
    totals = np.diff(np.searchsorted(keys, row_starts)).astype(np.float32)
    run_bounds = find_run_bounds(keys)
    keys = keys[run_bounds[:-1]]
    bounds = np.searchsorted(keys, row_starts)
    values = np.sqrt(
        np.diff(run_bounds).astype(np.float32) / np.repeat(totals, np.diff(bounds))
    )
    return keys & ((1 << _FEATURE_BITS) - 1), values, bounds
