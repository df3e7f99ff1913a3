"""Score whole documents for toxicity with a recurrent network trained on labelled examples."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mealmart.llm.corpus import collect_labelled_sample, select_clean_texts, read_table
from mealmart.llm.tasks import Columns, map_texts, slice_text_batches
from mealmart.llm.toxicity_model import ToxicityModel

THRESHOLD = 0.7


def run_toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity model on two thirds of the labels, then score and flag every document."""
    documents = read_table(spark, data_dir, "documents")
    train_labels = read_table(spark, data_dir, "labels").where(~is_held_out())
    scored = score_toxicity(documents, fit_toxicity(documents, train_labels))
    predicted = (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted, "worst_window"
    )


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the third of documents held out for evaluation."""
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_rows: int = 8000,
    max_bytes: int = 20 << 20,
) -> ToxicityModel:
    """Train on ``labels.toxic``, using a sample capped at ``max_rows`` and ``max_bytes``.

    The sample is class-balanced if each class has enough rows. Null labels are ignored.
    """
    sample, is_toxic = collect_labelled_sample(
        documents, labels, "toxic", max_rows, max_bytes, balanced=True
    )
    return ToxicityModel.train(
        (batch["text"] for batch in slice_text_batches([sample])), is_toxic
    )


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, a ``score`` from 0 to 1 and the ``worst_window`` score for each row.

    Scoring uses only the text, covers every word with overlapping windows, and needs no shuffle. A
    null or empty text is scored as one empty window. Duplicates and rows with a null id are scored
    like any other row.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)

    def score_batch(batch: pa.RecordBatch) -> Columns:
        scores, max_window_scores = broadcast_model.value.scores(batch["text"])
        return {
            "doc_id": batch["doc_id"],
            "score": scores,
            "worst_window": max_window_scores,
        }

    schema = "doc_id long, score double, worst_window double"
    return map_texts(select_clean_texts(documents), score_batch, schema)
