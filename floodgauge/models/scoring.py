"""Train, save, apply and evaluate binary classifiers."""

from __future__ import annotations

import json
import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit

from floodgauge.sources.filesystem import Location
from floodgauge.sources.scratch import materialize, working_folder

_LOG = logging.getLogger(__name__)


@dataclass(frozen=True)
class EvaluationResult:
    """A model's predictions and its evaluation metrics on held-out data."""

    rows: DataFrame
    quality: Mapping[str, float | None]


def with_features(df: DataFrame, features: Sequence[Column]) -> DataFrame:
    """Add the ``features`` vector column that Spark ML estimators expect."""
    feature_array = array(*[feature.cast("double") for feature in features])
    return df.withColumn("features", array_to_vector(feature_array))


def fit_scorer(
    train_df: DataFrame, features: Sequence[Column], model_path: str
) -> LogisticRegressionModel:
    """Fit a logistic regression on ``label`` and save it; ``model_path`` must not already exist.

    Identical examples, such as the many single-request windows, are merged into weighted rows.
    If either class is missing, there is nothing to learn and the model scores every row 0.5.
    """
    spark = train_df.sparkSession
    feature_names = [f"feature_{i}" for i in range(len(features))]
    with working_folder(spark) as scratch_dir:
        features_df = train_df.select("label", *features).toDF("label", *feature_names)
        examples = materialize(
            features_df.groupBy("label", *feature_names).count(), scratch_dir
        )
        if not has_both_labels(examples):
            constants = {"count": lit(1), **{name: lit(0) for name in feature_names}}
            examples = (
                spark.range(2, numPartitions=1).toDF("label").withColumns(constants)
            )
        estimator = LogisticRegression(
            regParam=1e-3, maxIter=30, tol=1e-4, weightCol="count"
        )
        model = estimator.fit(with_features(examples, list(map(col, feature_names))))
    model.save(model_path)
    # Reload because the fitted model references the session, which is not always serializable.
    return load_scorer(model_path)


def load_scorer(model_path: str) -> LogisticRegressionModel:
    """Load a model saved by ``fit_scorer``."""
    return LogisticRegressionModel.load(model_path)


def with_score(
    df: DataFrame, features: Sequence[Column], model: LogisticRegressionModel
) -> DataFrame:
    """Add ``score``, the predicted probability of label 1."""
    scored = model.transform(with_features(df, features))
    return scored.select(*df.columns, vector_to_array("probability")[1].alias("score"))


def has_both_labels(df: DataFrame) -> bool:
    """Return whether ``label`` contains both classes."""
    min_label, max_label = df.agg(F.min("label"), F.max("label")).first()
    return min_label != max_label


def compute_roc_aucs(
    labelled_df: DataFrame, *score_cols: str
) -> dict[str, float | None]:
    """Return ``<name>_auc`` per score column (ties count half); ``None`` if a class is missing."""
    scores = labelled_df.select(
        "label", *[col(name).cast("double") for name in score_cols]
    )
    evaluator = BinaryClassificationEvaluator(weightCol="count", numBins=0)
    with working_folder(labelled_df.sparkSession) as scratch_dir:
        score_counts = materialize(
            scores.groupBy("label", *score_cols).count(), scratch_dir
        )
        if not has_both_labels(score_counts):
            return {f"{name}_auc": None for name in score_cols}
        return {
            f"{name}_auc": evaluator.setRawPredictionCol(name).evaluate(score_counts)
            for name in score_cols
        }


def report_metrics(
    predictions: DataFrame,
    metrics: Mapping[str, float | None],
    model_path: str | None = None,
) -> EvaluationResult:
    """Log and return held-out metrics, saving them as ``quality.json`` in ``model_path`` if set."""
    _LOG.info("held-out quality: %s", metrics)
    if model_path:
        Location(predictions.sparkSession, model_path).add_text(
            "quality.json", json.dumps(metrics)
        )
    return EvaluationResult(predictions, metrics)
