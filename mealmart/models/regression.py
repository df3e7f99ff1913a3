"""Train, save and apply a linear or logistic regression model over columns of the mart.

Categorical features such as ids have too high a cardinality for one coefficient per value, so they
are target encoded: each value is replaced by its mean label's deviation from the global mean, shrunk
toward zero for rare values. The encodings are joined in from lookup tables, so the fitted model
stays small at any scale.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import partial

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mealmart.operators.frames import cached, filter_not_null
from mealmart.operators.joins import join_lookup
from mealmart.session import run_concurrently
from mealmart.sources.folders import Folder

# Smooth each target encoding with this many pseudo-observations at the global mean.
PRIOR_EXAMPLES = 10
REGULARIZATION = 1e-3


@dataclass(frozen=True)
class Regression:
    """A regression model of the ``label`` column: logistic if ``binary``, otherwise linear.

    ``numbers`` and ``categories`` map feature names to SQL expressions. Null numeric features are
    imputed with zero, so numeric features should be centred on a typical value.
    """

    binary: bool
    numbers: Mapping[str, str]
    categories: Mapping[str, str] = field(default_factory=dict)

    def train(self, examples: DataFrame, path: str) -> None:
        """Fit the model and save it to the new folder ``path``.

        If the labels are constant, fitting is skipped and the model predicts their mean.
        """
        spark = examples.sparkSession
        examples = examples.selectExpr("double(label) AS label", *self._inputs())
        with cached(examples), Folder(spark, path).draft() as model:
            mean, labels_vary = examples.selectExpr(
                "avg(label)", "min(label) < max(label)"
            ).first()
            model.write_json(
                "summary.json", {"mean": mean or 0.0, "fitted": bool(labels_vary)}
            )
            if labels_vary:
                save_encoding = partial(_save_target_encoding, examples, mean, model)
                run_concurrently(
                    spark, [partial(save_encoding, name) for name in self.categories]
                )
                features = self._featurize(examples, model, mean)
                self._learner().fit(features).save((model / "weights").path)

    def score(self, df: DataFrame, path: str, output_col: str) -> DataFrame:
        """Add a non-null prediction column using the model saved at ``path``."""
        model = Folder(df.sparkSession, path)
        summary = model.read_json("summary.json")
        if not summary["fitted"]:
            return df.withColumn(output_col, F.lit(summary["mean"]))
        features = self._featurize(df.selectExpr("*", *self._inputs()), model)
        model_type = LogisticRegressionModel if self.binary else LinearRegressionModel
        scored = model_type.load((model / "weights").path).transform(features)
        prediction = (
            vector_to_array(scored.probability)[1] if self.binary else scored.prediction
        )
        return scored.select(*df.columns, prediction.alias(output_col))

    def _learner(self) -> LogisticRegression | LinearRegression:
        if self.binary:
            return LogisticRegression(regParam=REGULARIZATION, tol=1e-4)
        return LinearRegression(regParam=REGULARIZATION, solver="normal")

    def _inputs(self) -> list[str]:
        return [
            *(f"double({expr}) AS {name}_input" for name, expr in self.numbers.items()),
            *(f"{expr} AS {name}_key" for name, expr in self.categories.items()),
        ]

    def _featurize(
        self, df: DataFrame, model: Folder, mean: float | None = None
    ) -> DataFrame:
        """Add the ``features`` vector. Pass ``mean`` only for training data.

        Passing it enables leave-one-out encoding, which excludes each row's own label from its
        target encodings to prevent target leakage.
        """
        own_count, own_residual = (
            (0, 0.0) if mean is None else (1, F.col("label") - mean)
        )
        encoding = (F.col("excess") - own_residual) / (
            F.col("examples") - own_count + PRIOR_EXAMPLES
        )
        dtypes = dict(df.dtypes)
        for name in self.categories:
            key = f"{name}_key"
            reader = model.spark.read.schema(
                f"{key} {dtypes[key]}, examples bigint, excess double"
            )
            df = join_lookup(df, reader.parquet((model / name).path), key)
            df = df.withColumn(f"{name}_input", encoding).drop("examples", "excess")
        feature_cols = [
            F.zeroifnull(f"{name}_input") for name in (*self.numbers, *self.categories)
        ]
        return df.withColumn("features", array_to_vector(F.array(*feature_cols)))


def clamp_sql(expression: str, low: float, high: float) -> str:
    """Return SQL that clamps a number to a range, limiting the effect of outliers on the fit."""
    return f"nvl2({expression}, least(greatest(double({expression}), {low}), {high}), NULL)"


def _save_target_encoding(
    examples: DataFrame, mean: float, model: Folder, name: str
) -> None:
    category_stats = (
        filter_not_null(examples, f"{name}_key")
        .groupBy(f"{name}_key")
        .agg(
            F.count("*").alias("examples"),
            (F.sum("label") - F.count("*") * mean).alias("excess"),
        )
    )
    category_stats.write.parquet((model / name).path)
