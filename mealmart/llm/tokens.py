"""Tokenize documents and split the token ids into pieces that fit a training sequence."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from mealmart.llm.arrays import (
    counts_to_bounds,
    ranges,
    release_memory,
    stable_argsort,
    to_binary_array,
)
from mealmart.llm.corpus import select_clean_texts
from mealmart.llm.tasks import Columns, map_partitions, slice_text_batches

TOKEN_ID_DTYPE = np.dtype("<u4")

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"
# Larger batches deduplicate better: a smaller fraction of their words is distinct.
_BATCH_BYTES = 24 << 20
_BATCH_ROWS = 100_000
_WORDS_PER_CALL = 1024
# The word must end in a letter that remains a letter after normalization and lowercasing.
_WORD_AND_PUNCTUATION = r"^(\pL*[\p{Ll}A-Z])([[:punct:]]+)$"
_SPACING_PROBE = "It's  one\ttext,\r\nof 2 lines. "


def tokenize_into_pieces(
    documents: DataFrame, tokenizer_path: str, max_tokens: int, end_id: int = 0
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split into pieces of at most ``max_tokens``.

    Returns ``doc_id``, the ``piece`` index, its ``start`` token offset in the document, its
    ``length`` and its ``ids`` as little-endian 32-bit integers. The tokenizer file is read only on
    the driver. A null or empty text yields just ``end_id``. Every row is encoded, including
    duplicates and rows with a null id.
    """
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    broadcast_definition = documents.sparkSession.sparkContext.broadcast(definition)
    encode = partial(_encode_pieces, broadcast_definition, max_tokens, end_id)
    return map_partitions(select_clean_texts(documents), encode, _PIECE_SCHEMA)


class Encoder:
    """Encodes each distinct word once per batch, if the tokenizer handles words independently."""

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        vocabulary = self._tokenizer.get_vocab().items() if suffix else []
        self._word_ends = np.array(
            [idx for token, idx in vocabulary if token.endswith(suffix)]
        )
        probe = pa.array([_SPACING_PROBE])
        self._drops_spaces = bool(suffix) and self._by_word(probe) == self._whole(probe)

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return each text's token ids, packed as bytes."""
        return self._by_word(texts) if self._drops_spaces else self._whole(texts)

    def _whole(self, texts: pa.Array) -> list[bytes]:
        encode = partial(self._tokenizer.encode, add_special_tokens=False)
        return [
            np.array(encode(text).ids, TOKEN_ID_DTYPE).tobytes()
            for text in texts.to_pylist()
        ]

    def _by_word(self, texts: pa.Array) -> list[bytes]:
        def split_punctuation_and_encode(words: pa.Array) -> pa.Array:
            separated = pc.replace_substring_regex(
                words, _WORD_AND_PUNCTUATION, r"\1 \2"
            )
            return _encode_distinct(separated, self._all)

        return _encode_distinct(texts, split_punctuation_and_encode).to_pylist()

    def _all(self, words: pa.Array) -> pa.Array:
        order = stable_argsort(np.asarray(pc.utf8_is_alpha(words)))
        chunks = np.array_split(order, len(order) // _WORDS_PER_CALL + 1)
        encoded = pa.concat_arrays([self._each(words.take(chunk)) for chunk in chunks])
        return encoded.take(stable_argsort(order))

    def _each(self, words: pa.Array) -> pa.Array:
        """Encode each word. Alphabetic words are faster joined, then split at end-of-word ids."""
        if pc.all(pc.utf8_is_alpha(words)).as_py():
            text = " ".join(words.to_numpy(zero_copy_only=False))
            (encoding,) = self._tokenizer.encode_batch_fast(
                [text], add_special_tokens=False
            )
            ids = np.array(encoding.ids, TOKEN_ID_DTYPE)
            ends = np.flatnonzero(np.isin(ids, self._word_ends)) + 1
            if len(ends) == len(words):
                return to_binary_array(ids, np.append(0, ends))
        encoding = self._tokenizer.encode(
            words.to_pylist(), is_pretokenized=True, add_special_tokens=False
        )
        bounds = np.searchsorted(encoding.word_ids, np.arange(len(words) + 1))
        return to_binary_array(np.array(encoding.ids, TOKEN_ID_DTYPE), bounds)


def _encode_distinct(
    texts: pa.Array, encode: Callable[[pa.Array], pa.Array]
) -> pa.Array:
    """Split on whitespace, ``encode`` the distinct parts, and concatenate the results per text."""
    parts = pc.ascii_split_whitespace(texts)
    distinct = parts.flatten().dictionary_encode()
    encoded = encode(distinct.dictionary).take(distinct.indices)
    encoded_by_text = pa.ListArray.from_arrays(parts.offsets, encoded)
    return pc.binary_join(encoded_by_text, pa.scalar(b"", encoded.type))


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> Encoder:
    return Encoder(definition)


def _encode_pieces(
    definition: Broadcast[str],
    max_tokens: int,
    end_id: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    eos = np.array(end_id, TOKEN_ID_DTYPE).tobytes()
    for batch in slice_text_batches(batches, _BATCH_BYTES, _BATCH_ROWS):
        encoded = _get_encoder(definition.value).encode(batch["text"])
        token_counts = np.array(
            [len(ids) // TOKEN_ID_DTYPE.itemsize + 1 for ids in encoded]
        )
        piece_counts = -(-token_counts // max_tokens)
        doc_indices = np.repeat(np.arange(len(batch)), piece_counts)
        piece_indices = ranges(np.zeros_like(piece_counts), piece_counts)
        lengths = np.minimum(
            token_counts[doc_indices] - piece_indices * max_tokens, max_tokens
        )
        yield {
            "doc_id": batch["doc_id"].take(doc_indices),
            "piece": piece_indices,
            "start": piece_indices * max_tokens,
            "length": lengths,
            "ids": to_binary_array(
                np.frombuffer(eos.join([*encoded, b""]), TOKEN_ID_DTYPE),
                counts_to_bounds(lengths),
            ),
        }
    release_memory()
