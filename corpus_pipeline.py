"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last preserve the schema of ``docs``. Unused columns pass through unchanged, regardless of
their names. Texts are read without truncation, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mealmart.llm.corpus import read_and_repartition, read_table, unpack_with_text
from mealmart.llm.line_dedup import drop_repeated_lines
from mealmart.llm.mixing import mix_sources
from mealmart.llm.near_dedup import drop_near_duplicates
from mealmart.llm.packing import tokenize_documents, pack_pieces
from mealmart.llm.quality import QualityModel, drop_low_quality
from mealmart.sources.folders import Folder
from mealmart.sources.workspace import new_output_path


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the quality rules and a classifier trained on the labels table.

    Null or empty texts fail. Rows are evaluated independently, including duplicates and null ids.
    """
    model = QualityModel.fit(docs, read_table(spark, sf_dir, "labels"))
    return drop_low_quality(docs, model)


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that occur in many documents.

    A document that loses all its lines is kept with empty text. Duplicate rows count as one
    document and are all retained. Rows with no text or no id are unchanged.
    """
    return unpack_with_text(drop_repeated_lines(docs), F.col("text"))


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster.

    Texts with no words form one cluster. Duplicate rows are reduced to one; null ids are dropped.
    """
    return drop_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample, truncate and drop documents so that each source matches its target weight.

    A document appears once per epoch that samples it, with its original id. Null is treated as a
    separate source. Texts with no words and null ids are excluded, and duplicate rows count once.
    """
    return mix_sources(docs).documents(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row and assign each chunk of ``ids`` a position in a training sequence.

    Null or empty text yields only the EOS token. Every copy of a repeated document is packed.
    """
    return pack_pieces(tokenize_documents(docs))


STAGES = [
    ("quality_rules", filter_by_quality),
    ("line_dedup", deduplicate_lines),
    ("near_dedup", deduplicate_documents),
    ("source_mix", mix),
    ("sequence_packing", pack),
]


def run(spark: SparkSession, sf_dir: str, target: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each to ``<target>/<stage>``."""
    output_dir = Folder(spark, target or new_output_path(spark, "corpus"))
    table = Folder(spark, sf_dir) / "documents.parquet"
    for name, stage in STAGES:
        stage_df = stage(spark, read_and_repartition(table), sf_dir)
        table = output_dir / name
        stage_df.write.parquet(table.path)
    return spark.read.parquet(table.path)
