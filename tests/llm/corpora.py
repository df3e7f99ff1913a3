"""Build small corpora for tests. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.builders import create_dataframe

DOCUMENT_SCHEMA = "doc_id long, text string, source string, lang string, n_chars long"
LABEL_SCHEMA = "doc_id long, quality int, toxic int"

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "block chunk class_id copy count digest document draw dropped group ids kept key label length "
    "lines n_lines offset original payload piece quality rank score shard size slot start taken "
    "target toxic verdict words"
).split()


def generate_text(seed: int, num_words: int, vocabulary: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def replace_words(text: str, *positions: int, mark: str = "edit") -> str:
    """Return ``text`` with the words at ``positions`` replaced."""
    words = text.split(" ")
    for position in positions:
        words[position] = f"{mark}{position}"
    return " ".join(words)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build documents from (doc_id, text[, source]), padded with null and conflicting columns."""
    return with_conflicting_columns(create_dataframe(spark, rows, DOCUMENT_SCHEMA))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMN_NAMES})


def collect_by_doc_id(result: DataFrame, *columns: str) -> dict:
    """Collect ``columns`` into a dict keyed by ``doc_id``, as tuples or scalars for one column."""
    rows = result.select("doc_id", *columns).collect()
    return {row[0]: row[1:] if len(columns) > 1 else row[1] for row in rows}


def load_sample_texts(data_dir: str) -> dict[int, str]:
    table = pq.read_table(Path(data_dir) / "documents.parquet")
    return dict(
        zip(table["doc_id"].to_pylist(), table["text"].to_pylist(), strict=True)
    )
