"""Test that sequence packing preserves every document's token IDs and leaves little unused capacity."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from mealmart.llm.packing import (
    TOKENIZER_NAME,
    BestFitPacker,
    tokenize_documents,
    pack_pieces,
    run_sequence_packing,
    assemble_sequences,
)
from mealmart.llm.tokens import TOKEN_ID_DTYPE, Encoder
from tests.comparison import assert_same_rows
from tests.llm.corpora import documents, generate_text, load_sample_texts

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "It's ΟΔΟΣ ΟΔΟΣ. İstanbul é ́e 12,5 € a\x1cb c 　 漢字 😀",
    "a<|endoftext|>b <|startoftext|> 's 't",
    "the " * 2047,
    "the " * 2048,
    generate_text(1, 120_000),
]


def get_tokenizer_path(name: str = TOKENIZER_NAME) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"]) / name)


def expected_pieces(rows, tokenizer_path: str) -> list[tuple]:
    tokenizer = Tokenizer.from_file(tokenizer_path)
    pieces = []
    for doc_id, text in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0],
            TOKEN_ID_DTYPE,
        )
        for piece_index, start in enumerate(range(0, len(token_ids), 2048)):
            piece = token_ids[start : start + 2048]
            pieces.append((doc_id, piece_index, start, len(piece), zlib.crc32(piece)))
    return pieces


def assert_gapless(packed_rows) -> int:
    sequence_lengths = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= 2048
    return len(sequence_lengths)


def test_sample_sequence_count_is_near_optimal(spark, sample_dir):
    packed_rows = run_sequence_packing(spark, sample_dir).collect()
    expected = expected_pieces(
        load_sample_texts(sample_dir).items(), get_tokenizer_path()
    )
    assert_same_rows([row[:5] for row in packed_rows], expected)
    assert (
        assert_gapless(packed_rows)
        <= 1.005 * sum(row.length for row in packed_rows) / 2048
    )


@pytest.mark.parametrize("name", [TOKENIZER_NAME, "byte_bpe_50k.json"])
def test_edge_case_rows_round_trip(spark, name):
    rows = [*enumerate(EDGE_CASE_TEXTS), (3, EDGE_CASE_TEXTS[3]), (None, "no id")]
    pieces_df = tokenize_documents(documents(spark, rows), get_tokenizer_path(name))
    packed_df = pack_pieces(pieces_df, open_bins=2, lane_pieces=50)
    assert_gapless(packed_df.collect())
    unpacked = [
        (doc_id, zlib.crc32(token_ids))
        for row in assemble_sequences(packed_df).collect()
        for doc_id, token_ids in zip(
            row.doc_ids,
            np.split(np.frombuffer(row.ids, TOKEN_ID_DTYPE), row.offsets[1:]),
            strict=True,
        )
    ]
    assert_same_rows(
        unpacked, [row[::4] for row in expected_pieces(rows, get_tokenizer_path(name))]
    )


def test_per_word_encoding_matches_full_text_encoding():
    rng = random.Random(1)
    fragments = [*"aBst'.,=1 \t\x1c\x85éİΣ\u0301\u0338", "<|endoftext|>"]
    texts = ["".join(rng.choices(fragments, k=12)) for _ in range(20_000)]
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    encoded = Encoder(tokenizer.to_str()).encode(pa.array(texts))
    for text, token_ids in zip(texts, encoded, strict=True):
        expected = tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(token_ids, TOKEN_ID_DTYPE).tolist() == expected


def test_empty_input(spark):
    assert pack_pieces(tokenize_documents(documents(spark, []))).isEmpty()


@given(st.lists(st.integers(1, 20)), st.integers(1, 5))
def test_bitset_packer_matches_list_based_reference(lengths, max_open_bins):
    packer, free_spaces = BestFitPacker(20, max_open_bins), []
    for length in lengths:
        best_fit_space = min(
            (space for space in free_spaces if space >= length), default=20
        )
        if best_fit_space < 20:
            free_spaces.remove(best_fit_space)
        elif len(free_spaces) == max_open_bins and length < 20:
            free_spaces.remove(min(free_spaces))
        free_spaces += [best_fit_space - length] * (best_fit_space > length)
        assert packer.place(length)[1] == 20 - best_fit_space


def test_rejects_oversized_piece():
    with pytest.raises(ValueError, match="does not fit"):
        BestFitPacker(20, 1).place(21)
