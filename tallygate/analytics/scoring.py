"""Supervised and unsupervised fraud scoring for payments.

Both models use a small set of categorical features. Training therefore needs only one scan to count
the feature combinations, whose number is bounded regardless of the number of payments.
"""

import json
import logging
import math

import numpy as np
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallygate.functions.dates import STEPS_PER_DAY
from tallygate.runtime.folders import Folder
from tallygate.runtime.scratch import materialize
from tallygate.schemas import PAYMENT_TYPES

_log = logging.getLogger(__name__)

_MAX_SIZE_BUCKET = 24
_HALF_CENT = 0.005

# Each feature takes values in [0, cardinality); 0 means unknown or other.
_FEATURE_CARDINALITIES = {
    "kind": len(PAYMENT_TYPES) + 1,
    "hour": STEPS_PER_DAY + 1,
    "size": _MAX_SIZE_BUCKET + 1,
    "sender_balance": 6,
    "receiver_balance": 6,
}


def train_classifier(payments: DataFrame, folder: Folder) -> None:
    """Fit a logistic regression to the payments labelled 0 or 1, and save it in ``folder``."""
    labelled = _add_categorical_features(payments.filter(F.col("isfraud").isin(0, 1)))
    combinations = labelled.groupBy(
        *_FEATURE_CARDINALITIES, _is_flagged().alias("isflaggedfraud"), "isfraud"
    )
    # Add one placeholder example per label so the fit is defined even if a label is absent.
    placeholders = (
        payments.sparkSession.range(2).toDF("isfraud").withColumn("count", F.lit(1))
    )
    counts = (
        combinations.count()
        .unionByName(placeholders, allowMissingColumns=True)
        .fillna(0)
    )
    training_df = materialize(counts, "examples").withColumn(
        "features", _build_feature_vector()
    )
    estimator = LogisticRegression(
        labelCol="isfraud",
        weightCol="count",
        family="binomial",
        regParam=1e-4,
        maxIter=25,
    )
    estimator.fit(training_df).save((folder / "model").path)


def score_payments(payments: DataFrame, folder: Folder) -> DataFrame:
    """Add the saved classifier's predicted fraud probability as ``score``."""
    model = LogisticRegressionModel.load((folder / "model").path)
    predictions = model.transform(
        _add_categorical_features(payments).withColumn(
            "features", _build_feature_vector()
        )
    )
    return predictions.select(
        *payments.columns, vector_to_array("probability")[1].alias("score")
    )


def evaluate_classifier(scored: DataFrame, folder: Folder) -> float:
    """Return the ROC AUC over the labelled rows, and save it alongside the model."""
    score_counts = (
        scored.filter(F.col("isfraud").isin(0, 1)).groupBy("score", "isfraud").count()
    )
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="score", labelCol="isfraud", weightCol="count", numBins=0
    )
    auc = evaluator.evaluate(score_counts)
    folder.write_text("quality.json", json.dumps({"area_under_roc": auc}))
    _log.info(
        "The fraud classifier in %s has an area under ROC of %.4f", folder.path, auc
    )
    return auc


def backtest_classifier(
    payments: DataFrame, first_scored_step: int, folder: Folder
) -> DataFrame:
    """Train on payments before ``first_scored_step``, then score and evaluate the rest."""
    train_classifier(payments.filter(F.col("step") < first_scored_step), folder)
    scored = score_payments(payments.filter(F.col("step") >= first_scored_step), folder)
    evaluate_classifier(scored, folder)
    return scored


def score_anomalies(payments: DataFrame) -> DataFrame:
    """Add an unsupervised anomaly ``score`` for each payment, relative to its payment type.

    The score is the negative log-likelihood under one smoothed histogram per type and feature.
    """
    features_df = _add_categorical_features(payments)
    feature_names = [name for name in _FEATURE_CARDINALITIES if name != "kind"]
    histograms = {
        name: np.ones((_FEATURE_CARDINALITIES["kind"], _FEATURE_CARDINALITIES[name]))
        for name in feature_names
    }
    bins = features_df.select("kind", F.posexplode(F.array(*feature_names))).groupBy(
        "kind", "pos", "col"
    )
    for type_index, feature_index, category, count in bins.count().collect():
        histograms[feature_names[feature_index]][type_index, category] += count

    score = F.lit(0.0)
    for name, counts in histograms.items():
        neg_log_probs = -np.log(counts / counts.sum(axis=1, keepdims=True))
        score += F.get(
            F.lit(neg_log_probs.ravel()),
            F.col("kind") * _FEATURE_CARDINALITIES[name] + F.col(name),
        )
    return features_df.select(*payments.columns, score.alias("score"))


def _add_categorical_features(payments: DataFrame) -> DataFrame:
    amount = F.col("amount")
    features = {
        "kind": F.array_position(F.lit(list(PAYMENT_TYPES)), F.col("type")),
        "hour": F.pmod("step", F.lit(STEPS_PER_DAY)) + 1,
        "size": F.when(
            amount > 0, F.least(F.ceil(F.log1p(amount)), F.lit(_MAX_SIZE_BUCKET))
        ),
        "sender_balance": _balance_change_category(
            F.col("oldbalanceorg"), F.col("newbalanceorig")
        ),
        "receiver_balance": _balance_change_category(
            F.col("oldbalancedest"), F.col("newbalancedest")
        ),
    }
    return payments.withColumns(
        {
            name: F.coalesce(expr.cast("int"), F.lit(0))
            for name, expr in features.items()
        }
    )


def _balance_change_category(old_balance: Column, new_balance: Column) -> Column:
    """Return a category code for how the balance change relates to the payment amount."""
    matches_amount = (
        F.abs(F.abs(new_balance - old_balance) - F.abs("amount")) < _HALF_CENT
    )
    conditions = (
        (old_balance == 0) & (new_balance == 0),
        matches_amount & (new_balance == 0),
        matches_amount,
        ~matches_amount & (new_balance == 0),
        ~matches_amount,
    )
    return F.coalesce(
        *(
            F.when(condition, category)
            for category, condition in enumerate(conditions, 1)
        )
    )


def _is_flagged() -> Column:
    return F.col("isflaggedfraud").eqNullSafe(1).cast("int")


def _build_feature_vector() -> Column:
    """Assemble the one-hot nominal features, cyclical hour encoding, log amount and alert flag."""
    one_hot = [
        F.col(name) == category
        for name in ("kind", "sender_balance", "receiver_balance")
        for category in range(_FEATURE_CARDINALITIES[name])
    ]
    angle = F.col("hour") * (2 * math.pi / STEPS_PER_DAY)
    cyclical_hour = [
        trig_fn(angle * harmonic) for harmonic in (1, 2) for trig_fn in (F.sin, F.cos)
    ]
    features = [*one_hot, *cyclical_hour, F.col("size"), _is_flagged()]
    return array_to_vector(F.array(*(feature.cast("double") for feature in features)))
