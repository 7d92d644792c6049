"""Logistic regression that scans its training data once and scores with a Spark SQL expression."""

from __future__ import annotations

import json
from dataclasses import dataclass
from math import log

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame

from cashward.functions.expressions import named_columns
from cashward.plans.scratch import materialize

_L2_PENALTY = 1e-3


@dataclass(frozen=True)
class ModelResult:
    """A model's predictions and its quality metrics on held-out data.

    A metric is None when there is too little held-out data to compute it.
    """

    rows: DataFrame
    quality: dict[str, float | None]

    @property
    def rows_with_quality(self) -> DataFrame:
        """The predictions with the metrics in the last column's metadata, which Parquet preserves."""
        return self.rows.withMetadata(
            self.rows.columns[-1], {"quality": json.dumps(self.quality)}
        )


def get_quality_metrics(df: DataFrame) -> dict[str, float | None]:
    """Read the held-out metrics from the column metadata of a model's result."""
    return json.loads(df.schema[-1].metadata["quality"])


def fit_logistic_regression(
    training_df: DataFrame, features: list[str], label: str
) -> str:
    """Fit a model for ``label``, a value in [0, 1], and return its probability as a SQL expression.

    ``features`` must be non-null numeric expressions with a modest range. They are rounded to one
    decimal and identical feature vectors are aggregated into weights, so the solver iterates over
    a grid whose size does not depend on the number of training rows.
    """
    binned_features = ", ".join(f"rint(({feature}) * 10D) / 10" for feature in features)
    grid_df = materialize(
        training_df.selectExpr(
            f"array({binned_features}) AS cell", f"double({label}) AS share"
        )
        .groupBy("cell")
        .agg(*named_columns(ones="sum(share)", zeros="sum(1 - share)"))
    )
    positives, negatives = grid_df.agg(
        *named_columns(ones="nvl(sum(ones), 0)", zeros="nvl(sum(zeros), 0)")
    ).first()
    if not (positives and negatives):
        # Fall back to the smoothed base rate unless both classes are present.
        return _sigmoid_sql([f"{log((positives + 1) / (negatives + 1))!r}D"])

    weighted_df = grid_df.selectExpr(
        "cell", "stack(2, 1D, ones, 0D, zeros) AS (label, weight)"
    )
    estimator = LogisticRegression(weightCol="weight", regParam=_L2_PENALTY, tol=1e-4)
    model = estimator.fit(
        weighted_df.filter("weight > 0").withColumn("features", array_to_vector("cell"))
    )
    terms = [
        f"{float(coefficient)!r}D * ({feature})"
        for coefficient, feature in zip(
            model.coefficients.toArray(), features, strict=True
        )
    ]
    return _sigmoid_sql([f"{model.intercept!r}D", *terms])


def area_under_roc(scored_df: DataFrame, label: str) -> float | None:
    """Return the area under the ROC curve of ``probability`` against the boolean ``label``.

    Probabilities are binned to three decimals, so about a thousand counts replace a full sort.
    """
    histogram_df = (
        scored_df.selectExpr("int(probability * 1000) AS level", f"{label} AS outcome")
        .groupBy("level")
        .agg(*named_columns(trues="count_if(outcome)", falses="count_if(NOT outcome)"))
    )
    concordant_pairs = total_positives = total_negatives = 0
    for _, positives, negatives in sorted(histogram_df.collect()):
        concordant_pairs += positives * (total_negatives + negatives / 2)
        total_positives += positives
        total_negatives += negatives
    return (
        concordant_pairs / (total_positives * total_negatives)
        if total_positives and total_negatives
        else None
    )


def _sigmoid_sql(terms: list[str]) -> str:
    return f"(1 / (1 + exp(-({' + '.join(terms)}))))"
