"""Ridge logistic regression, fitted by MLlib and applied as a plain column expression."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, exp, lit

from idcohort.functions.counting import sum_if
from idcohort.sources.scratch import staged

_MAX_ITERATIONS = 500


@dataclass(frozen=True)
class LogisticModel:
    """A fitted logistic regression with an intercept and one coefficient per feature column."""

    intercept: float
    coefficients: dict[str, float]

    def probability(self) -> Column:
        """Return the predicted probability of the positive class."""
        terms = (col(name) * value for name, value in self.coefficients.items())
        return 1 / (1 + exp(-sum(terms, lit(self.intercept))))


def fit_logistic(
    examples: DataFrame, feature_cols: Sequence[str], label_col: str, tolerance: float
) -> LogisticModel:
    """Fit a model that minimises the total log loss plus half the sum of squared coefficients.

    The intercept is not penalised. If all labels are equal, the model predicts exactly that label.
    If the input is empty, it predicts 0.5.

    Features derived from small counts have low cardinality, so duplicate examples are aggregated
    into one weighted row to reduce the cost of each optimiser iteration.
    """
    weighted_df = examples.groupBy(*feature_cols, label_col).agg(
        count("*").alias("copies")
    )
    with staged(weighted_df, "examples") as train_df:
        total, positives = train_df.agg(
            F.sum("copies"), sum_if(col(label_col), "copies")
        ).first()
        if positives in (0, total):
            intercept = 0.0 if not total else math.inf if positives else -math.inf
            return LogisticModel(intercept, dict.fromkeys(feature_cols, 0.0))
        assembler = VectorAssembler(inputCols=list(feature_cols), outputCol="features")
        vectors = assembler.transform(train_df).withColumn(
            "label", col(label_col).cast("double")
        )
        # MLlib averages the loss over the examples, so divide the penalty by their count to match.
        model = LogisticRegression(
            weightCol="copies",
            regParam=1 / total,
            standardization=False,
            tol=tolerance,
            maxIter=_MAX_ITERATIONS,
        ).fit(vectors)
    coefficients = model.coefficients.toArray().tolist()
    return LogisticModel(model.intercept, dict(zip(feature_cols, coefficients)))
