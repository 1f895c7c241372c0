"""Logistic regression helpers shared by the spam, change and link models."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crawlgraph.runtime import partitions_for


class ScoredResult(NamedTuple):
    """Scored rows and the ROC AUC on the holdout set. The AUC is None if that set is missing a class."""

    rows: DataFrame
    auc: float | None


def feature_vector(features: Sequence[Column]) -> Column:
    """Assemble numeric columns into a ``features`` vector, replacing nulls with 0."""
    values = (F.coalesce(feature.cast("double"), F.lit(0.0)) for feature in features)
    return array_to_vector(F.array(*values)).alias("features")


def fit_classifier(
    examples: DataFrame, keys: Sequence[str], **params
) -> LogisticRegressionModel | None:
    """Fit a logistic regression of the boolean ``label`` on ``features``, or return None if a class is missing.

    Rows are repartitioned and sorted by ``keys``, so the model does not depend on input partitioning or order.
    """
    class_counts = _class_counts(examples)
    if len(class_counts) < 2:
        return None
    num_partitions = partitions_for(examples.sparkSession, sum(class_counts))
    sorted_examples = examples.repartition(num_partitions, *keys).sortWithinPartitions(
        *keys
    )
    estimator = LogisticRegression(**{"regParam": 0.01, "tol": 1e-5} | params)
    return estimator.fit(
        sorted_examples.select("features", F.col("label").cast("double"))
    )


def fit_save_and_score(
    train_df: DataFrame, df: DataFrame, keys: Sequence[str], model_path: str
) -> DataFrame:
    """Fit a classifier on ``train_df``, save it, and add the reloaded model's probability to ``df`` as ``score``.

    If ``train_df`` is missing a class, no model is fitted or saved and every score is 0.5.
    """
    model = fit_classifier(train_df, keys)
    if model is None:
        return df.withColumn("score", F.lit(0.5))
    model.save(model_path)
    return score_with_saved_model(model_path, df)


def score_with_saved_model(model_path: str, df: DataFrame) -> DataFrame:
    """Add a saved classifier's probability of the positive class as ``score``."""
    predictions = LogisticRegressionModel.load(model_path).transform(df)
    return predictions.select(
        *df.columns, vector_to_array("probability")[1].alias("score")
    )


def roc_auc(scored: DataFrame) -> float | None:
    """Return the area under the ROC curve of ``score`` against ``label``, or None if a class is missing."""
    if len(_class_counts(scored)) < 2:
        return None
    return BinaryClassificationEvaluator(rawPredictionCol="score").evaluate(
        scored.select("score", F.col("label").cast("double"))
    )


def _class_counts(examples: DataFrame) -> list[int]:
    return [
        count
        for count in examples.agg(
            F.count_if("label"), F.count_if(~F.col("label"))
        ).first()
        if count
    ]
