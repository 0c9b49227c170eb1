"""Behavioural segmentation of sender accounts."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallygate.functions.measures import payment_count
from tallygate.runtime.dispatch import map_concurrently
from tallygate.runtime.scratch import materialize, materialize_with_aggregates
from tallygate.schemas import CASH_IN, CASH_OUT, PAYMENT, TRANSFER

_SHARE_FEATURE_TYPES = (PAYMENT, CASH_OUT, CASH_IN, TRANSFER)
_FEATURES = (
    "log_count",
    "log_amount",
    *(f"{name.lower()}_share" for name in _SHARE_FEATURE_TYPES),
)


def segment_customers(
    bronze: DataFrame, num_segments: int = 5, num_restarts: int = 4
) -> DataFrame:
    """Assign each sender a ``segment`` based on its payment count, mean amount and type mix.

    Runs k-means on the standardised features of all accounts and keeps the best of several restarts.
    Given enough accounts, no segment is empty, even with fewer distinct feature vectors than segments.
    """
    accounts, feature_stats = materialize_with_aggregates(
        _build_behaviour_features(bronze),
        "behaviour",
        **{f"mean_{name}": F.avg(name) for name in _FEATURES},
        **{f"spread_{name}": F.stddev_pop(name) for name in _FEATURES},
    )
    scaled_features = (
        (F.col(name) - feature_stats[f"mean_{name}"])
        / (feature_stats[f"spread_{name}"] or 1.0)
        for name in _FEATURES
    )
    clustered = _assign_clusters(
        accounts.withColumn("point", F.array(*scaled_features)),
        num_segments,
        num_restarts,
    )
    assignments = clustered.select("account", "payment_count", "mean_amount", "segment")
    return _fill_empty_segments(materialize(assignments, "segments"), num_segments)


def _assign_clusters(
    accounts: DataFrame, num_segments: int, num_restarts: int
) -> DataFrame:
    """Cluster accounts on ``point`` and add the cluster index as ``segment``."""
    points = sorted(
        row.point for row in accounts.select("point").distinct().take(num_segments + 1)
    )
    if len(points) <= num_segments:
        # Too few distinct points for k-means; one segment per point is already optimal.
        position = F.array_position(
            F.lit(points).cast("array<array<double>>"), F.col("point")
        )
        return accounts.withColumn("segment", (position - 1).cast("int"))

    features_df = accounts.withColumn("features", array_to_vector(F.col("point")))
    # Each initialisation step finds a new candidate centre, even if a few outliers dominate the cost.
    estimators = [
        KMeans(
            k=num_segments,
            seed=seed,
            initSteps=num_segments,
            predictionCol="segment",
            tol=0.01,
        )
        for seed in range(num_restarts)
    ]
    models = map_concurrently(
        accounts.sparkSession, lambda estimator: estimator.fit(features_df), estimators
    )
    return min(models, key=lambda model: model.summary.trainingCost).transform(
        features_df
    )


def _fill_empty_segments(assignments: DataFrame, num_segments: int) -> DataFrame:
    """Reassign one account to each empty segment without emptying any other segment.

    This never increases the clustering cost.
    """
    min_account_by_segment = dict(
        assignments.groupBy("segment").agg(F.min("account")).collect()
    )
    if empty_segments := sorted(
        set(range(num_segments)) - min_account_by_segment.keys()
    ):
        candidates = assignments.filter(
            ~F.col("account").isin(*min_account_by_segment.values())
        ).orderBy("account")
        for segment, row in zip(
            empty_segments, candidates.take(len(empty_segments)), strict=False
        ):
            new_segment = F.when(F.col("account") == row.account, segment).otherwise(
                F.col("segment")
            )
            assignments = assignments.withColumn("segment", new_segment)
    return assignments


def _build_behaviour_features(bronze: DataFrame) -> DataFrame:
    type_shares = (
        (F.count_if(F.col("type") == name) / F.count("*")).alias(
            f"{name.lower()}_share"
        )
        for name in _SHARE_FEATURE_TYPES
    )
    mean_amount = F.coalesce(F.avg(F.abs("amount")), F.lit(0.0)).alias("mean_amount")
    return (
        bronze.filter(F.col("nameorig").isNotNull())
        .groupBy(F.col("nameorig").alias("account"))
        .agg(payment_count(), mean_amount, *type_shares)
        .withColumns(
            {
                "log_count": F.log1p("payment_count"),
                "log_amount": F.log1p("mean_amount"),
            }
        )
    )
