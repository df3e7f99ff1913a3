"""Test that every page in a WARC archive is read exactly once, regardless of split boundaries."""

from __future__ import annotations

import gzip
import random

import pyarrow as pa
import pytest

from mealmart.llm.warc import (
    build_page_index,
    read_warc,
    run_warc_round_trip,
    write_warc,
)
from mealmart.llm.warc_format import RangeReader, encode_record
from tests.builders import create_dataframe
from tests.comparison import assert_meets_specification, assert_same_rows
from tests.llm.corpora import generate_text, with_conflicting_columns

PAGE_SCHEMA = "page_id long, url string, html string"


def read_blocks_by_split(archive: bytes, split_bytes: int) -> list[bytes]:
    reader = RangeReader(pa.BufferReader(archive))
    return [
        record.block
        for start in range(0, len(archive), split_bytes)
        for record in reader.records(start, min(start + split_bytes, len(archive)))
    ]


def test_sample_meets_specification(spark, sample_dir):
    index_df = run_warc_round_trip(spark, sample_dir)
    assert_meets_specification(index_df, "warc_round_trip", sample_dir)


def test_edge_case_rows_round_trip(spark, tmp_path):
    large_html = "é" * 500
    small_html = "x" * 999
    long_text = generate_text(1, 300_000)
    # Synthetic WARC headers, injected into a URL and a page body for this test.
    forged_headers = "\r\n\r\nWARC/1.1\r\nWARC-Type: revisit\r\n\r\n"
    rows = [
        *[
            (1, None, large_html),
            (1, None, large_html),
            (9, "", large_html),
            (9, "", large_html),
            (None, "", large_html),
        ],
        *[
            (2, f"http://example.org/é {forged_headers}", small_html),
            (3, "", small_html),
        ],
        *[(4, "", None), (5, "", ""), (6, "", forged_headers), (7, "", long_text)],
    ]
    output_path = str(tmp_path / "web archive")
    write_warc(
        with_conflicting_columns(create_dataframe(spark, rows, PAGE_SCHEMA)),
        output_path,
    )
    records_df = read_warc(spark, output_path, split_bytes=5000)
    assert_same_rows(
        records_df.where("record_type = 'response'").select("payload"),
        [((html or "").encode(),) for _, _, html in rows[2:]],
    )
    assert_same_rows(
        build_page_index(records_df).drop("payload_digest"),
        [(1, 1000, "revisit", 9)] * 2
        + [
            (page_id, len((html or "").encode()), "response", None)
            for page_id, _, html in rows[2:]
        ],
    )
    for file in (tmp_path / "web archive").iterdir():
        assert gzip.decompress(file.read_bytes()).startswith(b"WARC/1.1\r\nWARC-Type: ")


def test_empty_input(spark, tmp_path):
    write_warc(create_dataframe(spark, [], PAGE_SCHEMA), str(tmp_path / "archive"))
    assert build_page_index(read_warc(spark, str(tmp_path / "archive"))).isEmpty()


def test_reads_each_record_exactly_once_for_any_split_size():
    blocks = [generate_text(seed, seed).encode() for seed in range(6)]
    archive = b"".join(encode_record({}, block) for block in blocks)
    for split_bytes in range(1, len(archive) + 1):
        assert read_blocks_by_split(archive, split_bytes) == blocks


@pytest.mark.parametrize("split_bytes", [1000, 30_011, 1 << 20])
def test_archive_nested_in_payload_is_not_parsed_as_records(split_bytes):
    members = [
        encode_record({}, random.Random(seed).randbytes(2000)) for seed in range(90)
    ]
    blocks = [b"first", b"".join(members), b"\x1f\x8b\x08" * 50, members[0]]
    records = (gzip.decompress(encode_record({}, block)) for block in blocks)
    archive = b"".join(gzip.compress(record, compresslevel=0) for record in records)
    assert sum(member in archive for member in members) > 1
    assert read_blocks_by_split(archive, split_bytes) == blocks


@pytest.mark.parametrize("split_bytes", [10, 1000])
def test_truncated_archive_raises_error(split_bytes):
    # Deliberately truncate the last record.
    archive = (encode_record({}, b"one") + encode_record({}, b"two"))[:-3]
    with pytest.raises(ValueError, match="no valid WARC record"):
        read_blocks_by_split(archive, split_bytes)
