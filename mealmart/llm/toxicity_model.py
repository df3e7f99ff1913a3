"""The toxicity network: word and character features, sliding windows, and training."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from mealmart.llm.arrays import counts_to_bounds, mix64, ranges
from mealmart.llm.logistic import sigmoid
from mealmart.llm.recurrent import Adam, Weights, init_weights, window_logits
from mealmart.llm.texts import ALPHANUMERIC, Spans, TextBuffer, rolling_hashes

WINDOW_WORDS = 48
WINDOW_STRIDE = 40

# A word's character features are its prefixes and suffixes of these sizes, plus its length.
_PREFIX_BYTES = (2, 3, 4, 5, 6, 7, 8)
_SUFFIX_BYTES = (2, 3, 4, 5)
_TABLE_BITS = 20
_EMBEDDING_DIM = 4
_HIDDEN_DIM = 12
_SCORED_WINDOWS = 256

_DOCUMENTS_PER_STEP = 16
_TRAINED_WINDOWS = 32
_NETWORK_LEARNING_RATE = 0.02
_EMBEDDING_LEARNING_RATE = 0.05
_WORD_DROPOUT = 0.2
# Embeddings are initialized with a sparse prior: few features signal toxicity, but strongly.
_TOXIC_PRIOR = 1e-4
_TOXIC_ODDS = 50


@dataclass(frozen=True)
class WordInputs:
    """Texts encoded as ``tokens``, which are row indices into ``features``. Each row holds one
    distinct word's embedding table indices: the word feature, then its character features.
    """

    features: np.ndarray
    tokens: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> WordInputs:
        texts = TextBuffer(pc.utf8_lower(column))
        words = texts.words(ALPHANUMERIC)
        encoded = pa.array(texts.hashes(words)).dictionary_encode()
        tokens = encoded.indices.to_numpy()
        word_positions = np.zeros(len(encoded.dictionary), np.int64)
        word_positions[tokens] = np.arange(len(tokens))
        starts = words.starts[word_positions]
        ends = words.ends[word_positions]
        spans = [(starts, ends)]
        spans += [(starts, np.minimum(starts + size, ends)) for size in _PREFIX_BYTES]
        spans += [(np.maximum(ends - size, starts), ends) for size in _SUFFIX_BYTES]
        hashes = [
            texts.hashes(Spans(*span, counts_to_bounds([len(starts)])))
            for span in spans
        ]
        hashes.append((ends - starts).astype(np.uint64))
        buckets = [
            mix64(values + slot) >> (64 - _TABLE_BITS)
            for slot, values in enumerate(hashes)
        ]
        return cls(np.column_stack(buckets).astype(np.int32), tokens, words.bounds)

    def windows(self) -> tuple[np.ndarray, np.ndarray]:
        """Return overlapping token windows as columns padded with -1, and each text's bounds."""
        overflow = np.maximum(np.diff(self.bounds) - WINDOW_WORDS, 0)
        counts = 1 - (-overflow // WINDOW_STRIDE)
        offsets = ranges(np.zeros_like(counts), counts) * WINDOW_STRIDE
        indices = (
            np.repeat(self.bounds[:-1], counts)
            + offsets
            + np.arange(WINDOW_WORDS)[:, None]
        )
        indices[indices >= np.repeat(self.bounds[1:], counts)] = -1
        return np.append(self.tokens, np.int32(-1))[indices], counts_to_bounds(counts)


@dataclass(frozen=True)
class ToxicityModel:
    """A recurrent network over hashed word and character embeddings.

    A text's odds are the mean of its windows' odds, so one strongly toxic window at any position
    is enough to flag it, while an isolated word in a long text is not.
    """

    table: np.ndarray
    weights: Weights

    @classmethod
    def train(
        cls, text_batches: Iterable[pa.Array], is_toxic: np.ndarray, steps: int = 300
    ) -> ToxicityModel:
        """Train on batches of texts, sampling class-balanced mini-batches.

        If either class is missing, the model predicts the smoothed toxic rate for every text.
        """
        rng = np.random.default_rng(0)
        weights = init_weights(2 * _EMBEDDING_DIM, _HIDDEN_DIM, rng)
        model = cls(np.zeros((1 << _TABLE_BITS, _EMBEDDING_DIM), np.float32), weights)
        classes = np.flatnonzero(~is_toxic), np.flatnonzero(is_toxic)
        if not all(map(len, classes)):
            weights["output"][:] = 0
            weights["offset"][:] = np.log((len(classes[1]) + 1) / (len(classes[0]) + 1))
            return model

        batches = [WordInputs.of(texts) for texts in text_batches]
        model.table[:, 0] = _estimate_feature_toxicity(batches, is_toxic)
        examples = [example for batch in batches for example in model._examples(batch)]
        optimizer = Adam(weights)
        for lr_scale in np.linspace(1, 0.05, steps).tolist():
            sampled = np.concatenate(
                [rng.choice(ids, _DOCUMENTS_PER_STEP // 2) for ids in classes]
            )
            mini_batch = [examples[idx] for idx in sampled]
            model._learn(mini_batch, is_toxic[sampled], optimizer, lr_scale, rng)
        return model

    def scores(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's overall score and its maximum window score."""
        inputs = WordInputs.of(column)
        windows, bounds = inputs.windows()
        embeddings = np.pad(self._embed(inputs.features), ((0, 1), (0, 0)))
        logits = []
        for start in range(0, windows.shape[1], _SCORED_WINDOWS):
            tokens = windows[:, start : start + _SCORED_WINDOWS]
            vectors = embeddings.take(tokens, axis=0).mT
            mask = (tokens >= 0).astype(np.float32)
            logits.append(
                window_logits(self.weights, np.ascontiguousarray(vectors), mask)[0]
            )
        logits = np.concatenate(logits).astype(np.float64)
        return sigmoid(_pool_window_logits(logits, bounds)[0]), sigmoid(
            np.maximum.reduceat(logits, bounds[:-1])
        )

    def _embed(self, features: np.ndarray) -> np.ndarray:
        word_vectors, *char_vectors = (
            self.table.take(buckets, axis=0) for buckets in features.T
        )
        return np.hstack([word_vectors, sum(char_vectors)])

    def _examples(self, inputs: WordInputs) -> Iterable[tuple[np.ndarray, np.ndarray]]:
        """Yield windows and features per text. Long texts keep only their top-scoring windows."""
        windows, bounds = inputs.windows()
        window_scores = np.append(self._embed(inputs.features).sum(axis=1), 0)[
            windows
        ].sum(axis=0)
        for start, end in zip(bounds[:-1], bounds[1:], strict=True):
            top_indices = (
                start + np.argsort(-window_scores[start:end])[:_TRAINED_WINDOWS]
            )
            yield windows[:, top_indices], inputs.features

    def _learn(
        self,
        examples: list[tuple[np.ndarray, np.ndarray]],
        labels: np.ndarray,
        optimizer: Adam,
        lr_scale: float,
        rng: np.random.Generator,
    ) -> None:
        """Take one cross-entropy gradient step. Word dropout makes character features learn too."""
        is_token = np.hstack([windows for windows, _ in examples]).T >= 0
        features = np.vstack(
            [buckets[windows.T[windows.T >= 0]] for windows, buckets in examples]
        )
        keep_word = rng.random(len(features)) >= _WORD_DROPOUT
        embeddings = self._embed(features)
        embeddings[~keep_word, :_EMBEDDING_DIM] = 0
        vectors = np.zeros((*is_token.shape, 2 * _EMBEDDING_DIM), np.float32)
        vectors[is_token] = embeddings
        inputs = vectors.transpose(1, 2, 0).copy()
        mask = is_token.T.astype(np.float32, order="C")
        logits, backward = window_logits(self.weights, inputs, mask)

        counts = [windows.shape[1] for windows, _ in examples]
        pooled_logits, pool_weights = _pool_window_logits(
            logits, counts_to_bounds(counts)
        )
        errors = (sigmoid(pooled_logits) - labels) / len(labels)
        grads, input_grads = backward(
            (np.repeat(errors, counts) * pool_weights).astype(np.float32)
        )
        optimizer.step(grads, _NETWORK_LEARNING_RATE * lr_scale)

        # Plain SGD barely updates a rare feature, so it cannot memorize its text's label.
        updates = input_grads.transpose(2, 0, 1)[is_token] * (
            -_EMBEDDING_LEARNING_RATE * lr_scale
        )
        word_buckets = features[keep_word, 0]
        char_buckets = features[:, 1:]
        for dim, column in enumerate(self.table.T):
            np.add.at(column, word_buckets, updates[keep_word, dim])
            char_updates = updates[:, _EMBEDDING_DIM + dim] / char_buckets.shape[1]
            np.add.at(
                column,
                char_buckets.ravel(),
                np.repeat(char_updates, char_buckets.shape[1]),
            )


def _pool_window_logits(
    logits: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the log-mean-exp of each text's window logits, and each window's softmax weight."""
    counts = np.diff(bounds)
    max_logits = np.maximum.reduceat(logits, bounds[:-1])
    odds = np.exp(logits - np.repeat(max_logits, counts))
    sums = np.add.reduceat(odds, bounds[:-1])
    return max_logits + np.log(sums / counts), odds / np.repeat(sums, counts)


def _estimate_feature_toxicity(
    batches: list[WordInputs], is_toxic: np.ndarray
) -> np.ndarray:
    """Estimate from counts the probability that each embedding table row indicates toxicity.

    Labels apply to whole texts but only a few words matter, so initializing from these estimates
    speeds up convergence. Words are deduplicated by trigram context, so copied text counts once.
    """
    contexts = [
        rolling_hashes(np.pad(batch.features[batch.tokens, 0], 1), 3)
        for batch in batches
    ]
    context_ids = (
        pa.array(np.concatenate(contexts)).dictionary_encode().indices.to_numpy()
    )
    is_first_seen = np.diff(np.maximum.accumulate(context_ids), prepend=-1) > 0
    labels = np.repeat(
        is_toxic, np.concatenate([np.diff(batch.bounds) for batch in batches])
    )

    counts = np.zeros((2, 1 << _TABLE_BITS))
    bounds = counts_to_bounds([len(batch.tokens) for batch in batches])
    for batch, span in zip(batches, map(slice, bounds[:-1], bounds[1:]), strict=True):
        for label, class_counts in enumerate(counts):
            buckets = batch.features[
                batch.tokens[is_first_seen[span] & (labels[span] == label)]
            ]
            np.add.at(class_counts, buckets.ravel(), 1.0)
    toxic_rate = (counts[1].sum() + 1) / (counts.sum() + 2)
    clean_log_ratio = -np.log(1 + toxic_rate * (_TOXIC_ODDS - 1))
    toxic_log_ratio = clean_log_ratio + np.log(_TOXIC_ODDS)
    return sigmoid(
        np.log(_TOXIC_PRIOR) + counts[0] * clean_log_ratio + counts[1] * toxic_log_ratio
    )
