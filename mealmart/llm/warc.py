"""Write web pages to WARC archives, and read archives of any size in parallel byte ranges.

Tasks open the files through Arrow, which supports local and mounted folders, HDFS, S3 and GCS.
"""

from __future__ import annotations

import base64
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from typing import Any
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mealmart.llm.corpus import read_table
from mealmart.llm.tasks import (
    Columns,
    ScratchSpace,
    map_partitions,
    open_file_system,
    store,
)
from mealmart.llm.warc_format import RangeReader, Record, encode_record, extract_payload
from mealmart.operators.frames import filter_not_null
from mealmart.operators.joins import join_lookup
from mealmart.sources.folders import Folder
from mealmart.sources.workspace import new_output_path

_URL_PUNCTUATION = "%:/?#[]@!$&'()*+,;="
_BATCH_BYTES = 4 << 20
_BATCH_ROWS = 256


def run_warc_round_trip(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the pages to WARC with deduplicated payloads, then read them back as a page index."""
    target = target or new_output_path(spark, "warc")
    write_warc(read_table(spark, data_dir, "pages"), target)
    return build_page_index(read_warc(spark, target))


def write_warc(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 1000,
    date: datetime | None = None,
) -> None:
    """Write a record per row of ``page_id``, ``url`` and ``html`` to a new folder of archives.

    Among pages sharing a payload of at least ``min_revisit_bytes``, the one with the largest id is
    stored as a response and the others as revisits of it. The folder is committed atomically and
    contains only files from successful task attempts.

    Null html becomes an empty payload and a missing url becomes ``about:blank``. Duplicate rows
    produce duplicate records. A page with a null id is always a response and is never referenced.
    """
    spark = pages.sparkSession
    timestamp = (
        (date or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payload = F.coalesce("html", F.lit("")).cast("binary")
    df = pages.select(
        "page_id", "url", payload.alias("payload"), F.sha1(payload).alias("digest")
    )
    candidates = filter_not_null(df, "page_id").where(
        F.length("payload") >= min_revisit_bytes
    )
    with ScratchSpace(spark, "revisits") as scratch, Folder(
        spark, path
    ).draft() as staging_dir:
        revisits = scratch.store(
            _find_revisits(scratch.store(candidates.drop("payload")))
        )
        attempts_dir = staging_dir.new_child("_attempts").create()
        write = partial(_write_archive, attempts_dir.uri, timestamp)
        records = df.join(revisits, ["page_id", "digest"], "left")
        for idx, file in enumerate(
            map_partitions(records, write, "name string").collect()
        ):
            (attempts_dir / file.name).move_to(staging_dir / f"part-{idx:05d}.warc.gz")
        attempts_dir.discard()


def read_warc(spark: SparkSession, path: str, split_bytes: int = 32 << 20) -> DataFrame:
    """Read the ``.warc.gz`` files at ``path``, which must contain one record per gzip member.

    Each task scans ``split_bytes`` of a file for the gzip magic bytes, validates each match by
    decoding it, and reads the records that start in its split. Returns ``file``, ``offset``,
    ``record_type``, all header ``fields`` keyed by lowercase name, and the ``payload``. A folder
    without archives yields no rows. A corrupt archive raises an error with the path and offset.
    """
    files = (
        spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.gz").load(path)
    )
    starts = F.explode(F.sequence(F.lit(0), F.col("length") - 1, F.lit(split_bytes)))
    splits = files.where("length > 0").select("path", starts.alias("start"))
    size = files.agg(F.zeroifnull(F.sum("length"))).first()[0]
    tasks = max(
        size // max(split_bytes, _BATCH_BYTES), spark.sparkContext.defaultParallelism
    )
    schema = "file string, offset long, fields map<string, string>, payload binary"
    records = map_partitions(
        splits.repartition(tasks), partial(_read_splits, split_bytes), schema
    )
    return records.withColumn("record_type", F.col("fields")["warc-type"])


def build_page_index(records: DataFrame) -> DataFrame:
    """Return the page id, payload size and SHA-1 of each record written by :func:`write_warc`.

    A revisit is resolved to its response, whose page id is returned as ``refers_to``.
    """
    fields = F.col("fields")
    entries = records.select(
        fields["page-id"].cast("long").alias("page_id"),
        "record_type",
        F.coalesce(fields["warc-refers-to"], fields["warc-record-id"]).alias(
            "response_id"
        ),
        F.length("payload").cast("long").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest"),
    )
    entries = store(entries, "warc-index")
    responses = entries.where("record_type = 'response'").drop("record_type").distinct()
    responses = responses.withColumnRenamed("page_id", "refers_to")
    refers_to = F.when(F.col("record_type") == "revisit", F.col("refers_to")).alias(
        "refers_to"
    )
    joined = join_lookup(
        entries.drop("payload_bytes", "payload_digest"), responses, "response_id"
    )
    return joined.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", refers_to
    )


def _find_revisits(pages: DataFrame) -> DataFrame:
    """Map each duplicate page to its ``response``: the page with the largest id for that digest."""
    latest = F.max(F.struct("page_id", "url")).alias("response")
    groups = pages.groupBy("digest").agg(latest, F.count("*").alias("n")).where("n > 1")
    revisits = join_lookup(pages, groups, "digest", "inner").where(
        "page_id != response.page_id"
    )
    return revisits.select("page_id", "digest", "response").distinct()


def _write_archive(
    folder: str, date: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    first_batch = next(batches, None)
    if first_batch is None:
        return
    file_name = uuid.uuid4().hex
    file_system, path = open_file_system(f"{folder}/{file_name}")
    with file_system.open_output_stream(
        path, compression=None, buffer_size=_BATCH_BYTES
    ) as file:
        for batch in chain([first_batch], batches):
            for start in range(0, len(batch), _BATCH_ROWS):
                for page in batch.slice(start, _BATCH_ROWS).to_pylist():
                    file.write(_encode_page_record(page, date))
    yield {"name": [file_name]}


def _encode_page_record(page: dict[str, Any], date: str) -> bytes:
    def build_record_id(page_id: int | None) -> str:
        return "<{}>".format(
            uuid.uuid5(uuid.NAMESPACE_URL, f"{date}/{page_id}/{digest}").urn
        )

    def encode_uri(url: str | None) -> str:
        return quote(url or "about:blank", safe=_URL_PUNCTUATION)

    payload = page["payload"]
    digest = page["digest"]
    response = page["response"]
    fields = {
        "WARC-Type": "revisit" if response else "response",
        "WARC-Record-ID": build_record_id(page["page_id"]),
        "WARC-Date": date,
        "WARC-Target-URI": encode_uri(page["url"]),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(bytes.fromhex(digest)).decode()}",
        "Content-Type": "application/http; msgtype=response",
    }
    if page["page_id"] is not None:
        fields["Page-ID"] = page["page_id"]
    if response:
        fields |= {
            "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            "WARC-Refers-To": build_record_id(response["page_id"]),
            "WARC-Refers-To-Target-URI": encode_uri(response["url"]),
            "WARC-Refers-To-Date": date,
        }
    http_headers = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(payload)}\r\n\r\n"
    )
    return encode_record(fields, http_headers.encode() + (b"" if response else payload))


def _read_splits(
    split_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for split in chain.from_iterable(batch.to_pylist() for batch in batches):
        file_system, path = open_file_system(split["path"])
        records, buffered_bytes = [], 0
        with file_system.open_input_file(path) as file:
            end = min(split["start"] + split_bytes, file.size())
            try:
                for record in RangeReader(file).records(split["start"], end):
                    records.append(record)
                    buffered_bytes += len(record.block)
                    if buffered_bytes >= _BATCH_BYTES or len(records) >= _BATCH_ROWS:
                        yield _records_to_columns(split["path"], records)
                        records, buffered_bytes = [], 0
            except ValueError as error:
                raise ValueError(f"{split['path']}: {error}") from None
        yield _records_to_columns(split["path"], records)


def _records_to_columns(path: str, records: list[Record]) -> Columns:
    return {
        "file": [path] * len(records),
        "offset": [record.offset for record in records],
        "fields": [list(record.fields.items()) for record in records],
        "payload": [extract_payload(record) for record in records],
    }
