"""Corpus table readers and shared transformations that prepare operator inputs."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mealmart.operators.frames import cached, filter_not_null
from mealmart.sources.folders import Folder

# Below this many bytes per core, a table with few files has too few splits to use every core.
_SPLIT_BYTES = 32 << 20
_MIN_TASK_BYTES = 512 << 10


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` (``documents``, ``labels`` or ``pages``) from ``data_dir``."""
    return read_and_repartition(Folder(spark, data_dir) / f"{name}.parquet")


def read_and_repartition(folder: Folder) -> DataFrame:
    """Read a Parquet table, repartitioning it if it is small with too few files for the cores."""
    df = folder.spark.read.parquet(folder.path)
    size_bytes = folder.size()
    cores = folder.spark.sparkContext.defaultParallelism
    partitions = min(cores, size_bytes // _MIN_TASK_BYTES)
    needs_repartition = (
        size_bytes < cores * _SPLIT_BYTES and 2 * len(df.inputFiles()) <= partitions
    )
    return df.repartition(partitions) if needs_repartition else df


def text_or_empty() -> Column:
    return F.coalesce("text", F.lit(""))


def select_clean_texts(documents: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, with the text coerced to non-null, valid UTF-8."""
    text = F.make_valid_utf8(text_or_empty())
    return documents.select(F.col("doc_id").cast("long"), text.alias("text"))


def pack_documents(documents: DataFrame) -> DataFrame:
    """Select ``doc_id``, ``text`` and the row as a ``document`` struct to avoid name collisions."""
    return documents.select("doc_id", "text", F.struct("*").alias("document"))


def unpack_with_text(df: DataFrame, text: Column) -> DataFrame:
    """Unpack the ``document`` struct, replacing ``text`` and updating ``n_chars`` if present."""
    document = F.col("document").withField("text", text)
    if "n_chars" in df.schema["document"].dataType.names:
        is_changed = ~text.eqNullSafe(F.col("document.text"))
        n_chars = F.when(is_changed, F.length(text)).otherwise(
            F.col("document.n_chars")
        )
        document = document.withField("n_chars", n_chars)
    return df.select(document.alias("document")).select("document.*")


def join_by_id(texts: DataFrame, lookup: DataFrame, how: str = "inner") -> DataFrame:
    """Join ``texts`` to a narrow ``lookup`` table on ``doc_id``.

    The lookup table grows with the corpus, so it is never broadcast. A shuffle hash join lets the
    texts stream through without being sorted.
    """
    return texts.join(lookup.hint("shuffle_hash"), "doc_id", how)


def deduplicate_by_id(df: DataFrame) -> DataFrame:
    """Keep one row per non-null ``doc_id``, ordering by ``text`` for a deterministic choice."""
    row_num = F.row_number().over(Window.partitionBy("doc_id").orderBy("text"))
    return (
        filter_not_null(df, "doc_id")
        .withColumn("copy", row_num)
        .where("copy = 1")
        .drop("copy")
    )


def ensure_unique_ids(texts: DataFrame) -> DataFrame:
    """Like :func:`deduplicate_by_id`, but shuffle the texts only if there are duplicate ids."""
    texts = filter_not_null(texts, "doc_id")
    row_count, id_count = texts.agg(F.count("*"), F.count_distinct("doc_id")).first()
    return texts if row_count == id_count else deduplicate_by_id(texts)


def count_rows_and_bytes(texts: DataFrame) -> tuple[int, int]:
    """Return the row count and the total text size in bytes."""
    return tuple(
        texts.agg(F.count("*"), F.zeroifnull(F.sum(F.octet_length("text")))).first()
    )


def hash_bucket(column: Column | str, num_buckets: int) -> Column:
    return F.pmod(F.xxhash64(column), F.lit(num_buckets)).cast("int")


def collect_labelled_sample(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str,
    max_rows: int,
    max_bytes: int,
    balanced: bool = False,
) -> tuple[pa.RecordBatch, np.ndarray]:
    """Collect a reproducible random sample of labelled texts to the driver for model training.

    Returns a batch of ``text`` and a boolean array marking the positive labels. The sample has at
    most ``max_rows`` rows and ``max_bytes`` bytes; if ``balanced``, rows are drawn alternately from
    the two classes. Null labels are ignored, and a document with several labels takes the maximum.
    """
    texts = select_clean_texts(documents)
    doc_labels = (
        filter_not_null(labels, label_col)
        .groupBy("doc_id")
        .agg((F.max(label_col) > 0).alias("label"))
    )
    sizes = texts.groupBy("doc_id").agg(F.max(F.octet_length("text")).alias("size"))
    eligible = doc_labels.join(sizes.where(F.col("size") <= max_bytes), "doc_id")
    with cached(eligible.withColumn("draw", F.xxhash64("doc_id"))) as eligible:
        class_dfs = [eligible.where(F.col("label") == value) for value in (False, True)]
        class_samples = [
            df.orderBy("draw", "doc_id").limit(max_rows).toArrow() for df in class_dfs
        ]
    candidates = pa.concat_tables(
        table.append_column("rank", [np.arange(len(table))]) for table in class_samples
    )
    candidates = candidates.sort_by(
        [("rank" if balanced else "draw", "ascending"), ("label", "ascending")]
    )
    selected = candidates.filter(np.cumsum(candidates["size"].to_numpy()) <= max_bytes)[
        :max_rows
    ]
    sample_labels = F.broadcast(
        documents.sparkSession.createDataFrame(selected.select(["doc_id", "label"]))
    )
    sample = (
        deduplicate_by_id(texts.join(sample_labels, "doc_id"))
        .toArrow()
        .sort_by("doc_id")
    )
    batch = pa.record_batch({"text": sample["text"].combine_chunks()})
    return batch, sample["label"].to_numpy()
