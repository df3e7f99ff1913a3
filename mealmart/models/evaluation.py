"""Evaluate a model on held-out data and report its metrics."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mealmart.sources.folders import Folder

QUALITY_FILE = "quality.json"

QualityMetrics = Mapping[str, float | None]

_log = logging.getLogger(__name__)


def evaluate_risk_scores(
    predictions: DataFrame, risk_col: str, label_col: str
) -> QualityMetrics:
    """Return the row count, exact ROC AUC, mean predicted risk and observed positive rate."""
    eval_df = predictions.select(
        F.col(risk_col).alias("risk"), F.col(label_col).cast("double").alias("label")
    )
    row_count, mean_risk, positive_rate = eval_df.agg(
        F.count("*"), F.avg("risk"), F.avg("label")
    ).first()
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="risk", numBins=0)
    auc = evaluator.evaluate(eval_df) if row_count and 0 < positive_rate < 1 else None
    return {
        "test_rows": row_count,
        "area_under_roc": auc,
        "mean_risk": mean_risk,
        "true_share": positive_rate,
    }


def report_quality(release: Folder, metrics: QualityMetrics) -> None:
    """Log the figures and store them in the release's ``quality.json``."""
    _log.info("model quality: %s", dict(metrics))
    release.write_json(QUALITY_FILE, dict(metrics))
