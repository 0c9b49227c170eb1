"""Tests for the accuracy of approximate aggregates and model performance on held-out data."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tallygate.analytics import estimates, forecast, quality, scoring, segments
from tallygate.queries import estimates as queries
from tallygate.queries.inputs import read_gold
from tallygate.queries.quality import review_sample
from tallygate.runtime.scratch import allocate_scratch_folder
from tallygate.sources.datasets import read_table
from tests import brute_force as plain
from tests.building import payments
from tests.comparing import assert_same_rows


def _compute_roc_auc(scored_df) -> float:
    labeled_pdf = (
        scored_df.where("isfraud IN (0, 1)").select("isfraud", "score").toPandas()
    )
    num_positives = (labeled_pdf.isfraud == 1).sum()
    num_negatives = (labeled_pdf.isfraud == 0).sum()
    return (
        labeled_pdf.score.rank()[labeled_pdf.isfraud == 1].mean()
        - (num_positives + 1) / 2
    ) / num_negatives


def test_approx_active_accounts_are_within_tolerance(spark, data_dir):
    payments_by_period = defaultdict(list)
    for row in plain.rows_of(data_dir, "payments"):
        if row["step"] is not None:
            day = date(2020, 1, 1) + timedelta(int(row["step"] / 24))
            for key in (
                ("day", day),
                ("week", day - timedelta(day.weekday())),
                ("all", None),
            ):
                payments_by_period[key].append(row)

    estimated_rows = queries.approx_active_accounts(spark, data_dir).collect()
    assert_same_rows(
        (row[:3] for row in estimated_rows),
        ((*k, len(v)) for k, v in payments_by_period.items()),
    )
    for row in estimated_rows:
        for estimate, column in (
            (row.senders, "nameorig"),
            (row.receivers, "namedest"),
        ):
            exact_count = len(
                {payment[column] for payment in payments_by_period[row[:2]]} - {None}
            )
            assert estimate == pytest.approx(exact_count, rel=0.05, abs=3)


def test_sketches_support_custom_date_ranges(spark):
    bronze_df = spark.range(300_000).selectExpr(
        "int(id DIV 100000 * 24) AS step",
        "string(id % 150000) AS nameorig",
        "'shop' AS namedest",
    )
    sketches_df = estimates.build_activity_sketches(bronze_df)
    row = estimates.estimate_active_accounts_between(
        sketches_df, date(2020, 1, 2), date(2020, 1, 3)
    ).first()
    assert tuple(row) == (200_000, pytest.approx(150_000, rel=0.05), 1)


def test_approx_quantiles_are_observed_amounts_within_rank_tolerance(spark, data_dir):
    amounts_by_type = defaultdict(list)
    for row in plain.rows_of(data_dir, "payments"):
        if row["amount"] is not None:
            amounts_by_type[row["type"]].append(row["amount"])

    quantiles = queries.approx_amount_quantiles(spark, data_dir).collect()
    assert (
        len({row[:2] for row in quantiles})
        == len(quantiles)
        == 5 * len(amounts_by_type)
    )
    for accounttype, pct, row_count, amount in quantiles:
        sorted_amounts = sorted(amounts_by_type[accounttype])
        min_rank = bisect_left(sorted_amounts, amount) + 1
        max_rank = bisect_right(sorted_amounts, amount)
        tolerance = row_count / 1000 + 1
        assert row_count == len(sorted_amounts) and min_rank <= max_rank
        assert min_rank - tolerance <= row_count * pct / 100 <= max_rank + tolerance


def test_stratified_sample_is_complete_uniform_and_deterministic(spark, medium_dir):
    gold_df = read_gold(spark, medium_dir)
    sample_df = review_sample(spark, medium_dir)
    assert_same_rows(quality.review_sample(gold_df.repartition(5, "amount")), sample_df)
    strata = defaultdict(list)
    samples_by_stratum = defaultdict(list)
    for row in gold_df.orderBy("row_id").collect():
        strata[row.accounttype, row.fraud_flag].append((row.row_id, row.amount))
    for row in sample_df.collect():
        samples_by_stratum[row[:2]].append(row)

    for key, population in strata.items():
        indices = {
            population.index((row.row_id, row.amount))
            for row in samples_by_stratum[key]
        }
        assert len(indices) == min(20, len(population))
        assert sorted(row.slot for row in samples_by_stratum[key]) == list(
            range(1, len(indices) + 1)
        )
        assert {row.stratum_rows for row in samples_by_stratum[key]} == {
            len(population)
        }
        assert (
            len(population) < 1000
            or 0.2 < np.mean(list(indices)) / len(population) < 0.8
        )


def test_classifier_detects_holdout_fraud_without_label_leakage(spark, medium_dir):
    scored_df = queries.fraud_classifier(spark, medium_dir)
    bronze_df = read_table(spark, medium_dir, "payments")
    assert (
        scored_df.where("score BETWEEN 0 AND 1").count()
        == bronze_df.where("step >= 1176").count()
    )
    assert _compute_roc_auc(scored_df) >= 0.9

    flipped_labels_df = bronze_df.withColumn(
        "isfraud", F.expr("IF(step >= 1176, 1 - isfraud, isfraud)")
    )
    rescored_df = scoring.backtest_classifier(
        flipped_labels_df, 1176, allocate_scratch_folder(spark, "classifier")
    )
    assert_same_rows(
        rescored_df.select("row_id", "score"), scored_df.select("row_id", "score")
    )
    reported_auc = scoring.evaluate_classifier(
        scored_df, allocate_scratch_folder(spark, "quality")
    )
    assert reported_auc == pytest.approx(_compute_roc_auc(scored_df))


def test_anomaly_scores_detect_fraud_without_labels(spark, medium_dir):
    scored_df = queries.payment_anomaly_scores(spark, medium_dir)
    assert _compute_roc_auc(scored_df) >= 0.8
    unlabeled_df = read_table(spark, medium_dir, "payments").drop(
        "isfraud", "isflaggedfraud", "landed_at"
    )
    rescored_df = scoring.score_anomalies(unlabeled_df)
    assert_same_rows(rescored_df.select("row_id", "score"), scored_df.drop("isfraud"))


@pytest.mark.parametrize(
    "query", [queries.fraud_classifier, queries.payment_anomaly_scores]
)
def test_edge_case_rows_get_finite_scores(spark, odd_dir, query):
    scores = query(spark, odd_dir).toPandas().score
    assert len(scores) > 0 and np.isfinite(scores).all()


def test_segments_have_low_within_cluster_variance(spark, medium_dir):
    payments_pdf = pd.DataFrame(plain.rows_of(medium_dir, "payments"))
    type_indicators = {
        name: payments_pdf.type == name
        for name in ("PAYMENT", "CASH_OUT", "CASH_IN", "TRANSFER")
    }
    per_sender = pd.DataFrame(
        type_indicators | {"amount": payments_pdf.amount.abs()}
    ).groupby(payments_pdf.nameorig)
    features = per_sender.mean().fillna(0).assign(count=per_sender.size())

    segments_pdf = queries.customer_segments(spark, medium_dir).toPandas()
    segments_pdf = segments_pdf.set_index("account").sort_index()
    assert np.allclose(
        segments_pdf[["mean_amount", "payment_count"]], features[["amount", "count"]]
    )
    assert set(segments_pdf.segment) == set(range(5))
    features[["amount", "count"]] = np.log1p(features[["amount", "count"]])
    scaled = (features - features.mean()) / features.std(ddof=0)
    residuals = scaled - scaled.groupby(segments_pdf.segment).transform("mean")
    assert (residuals**2).sum().sum() <= 0.55 * (scaled**2).sum().sum()


def test_two_dense_clusters_populate_all_segments(spark):
    rows = (
        (
            {"nameorig": str(n), "type": "TRANSFER", "amount": 100_000 + 50.0 * n}
            if n % 2
            else {"nameorig": str(n), "type": "PAYMENT", "amount": 100 + 0.05 * n}
        )
        for n in range(200)
    )
    assignments = segments.segment_customers(payments(spark, *rows)).collect()
    # No segment spans both clusters, so within-segment variance is a tiny share of the total.
    segment_cluster_pairs = {(row.segment, int(row.account) % 2) for row in assignments}
    assert sorted(segment for segment, _ in segment_cluster_pairs) == [*range(5)]


@pytest.mark.parametrize(("accounts", "ways"), [(2, 2), (4, 4), (120, 3)])
def test_segmentation_handles_few_distinct_feature_vectors(spark, accounts, ways):
    rows = ({"nameorig": str(n), "amount": 10.0 ** (n % ways)} for n in range(accounts))
    segments_df = segments.segment_customers(payments(spark, *rows)).select(
        "segment", "mean_amount"
    )
    assert sorted(row.segment for row in segments_df.distinct().collect()) == [
        *range(min(accounts, 5))
    ]


def test_single_sender_is_assigned_a_segment(spark):
    segments_df = segments.segment_customers(payments(spark, {"nameorig": "a"}))
    assert_same_rows(segments_df, [("a", 1, 0.0, 0)])


def test_forecast_outperforms_seasonal_naive_baseline(spark, medium_dir):
    steps = [row["step"] for row in plain.rows_of(medium_dir, "payments")]
    hourly_counts = np.bincount(
        [step for step in steps if step is not None and step >= 0], minlength=1512
    )
    forecast_pdf = queries.payment_volume_forecast(spark, medium_dir).toPandas()
    assert list(forecast_pdf.step) == list(range(1344, 1512))
    assert list(forecast_pdf.actual_count) == list(hourly_counts[1344:1512])
    forecast_error = np.abs(forecast_pdf.forecast - forecast_pdf.actual_count).sum()
    assert (
        forecast_error
        < np.abs(hourly_counts[1176:1344] - forecast_pdf.actual_count).sum()
    )


def test_forecast_ignores_outlier_days_and_holdout_week(spark):
    row_count_expr = (
        "IF(id >= 1344, 9, CASE id DIV 24 WHEN 50 THEN 0 WHEN 55 THEN 8 ELSE 4 END)"
    )
    bronze_df = spark.range(1512).selectExpr(
        "int(id) AS step", f"explode(array_repeat(0, {row_count_expr}))"
    )
    assert np.allclose(
        forecast.forecast_hourly_volume(bronze_df, 1344).toPandas().forecast, 4
    )
