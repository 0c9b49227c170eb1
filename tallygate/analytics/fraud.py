"""Reports on when and where fraud occurs. These read gold and do not expose account names."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallygate.functions.dates import STEPS_PER_DAY, hours_after_midnight
from tallygate.functions.measures import (
    fraud_count,
    is_fraud,
    payment_count,
    sum_or_zero,
)
from tallygate.operators.ordering import assign_ntiles
from tallygate.schemas import CASH_OUT, TRANSFER

CUBE_COLUMNS = ("date", "accounttype", "isflaggedfraud")


def build_fraud_cube(gold: DataFrame) -> DataFrame:
    """Return counts and mean amount for every grouping set of date, account type and alert flag.

    ``grouped_by`` names the grouping set, which distinguishes subtotal nulls from nulls in the data.
    """
    # The cube expands each input row eight times, so pre-aggregate to the finest grain first.
    pre_aggregated = gold.groupBy(*CUBE_COLUMNS).agg(
        payment_count(),
        fraud_count(),
        F.sum("amount").alias("amount_sum"),
        F.count("amount").alias("amount_count"),
    )
    grouping_set = F.concat_ws(
        ",", *(F.when(F.grouping(name) == 0, name) for name in CUBE_COLUMNS)
    )
    cube = pre_aggregated.cube(*CUBE_COLUMNS).agg(
        F.when(grouping_set == "", "total").otherwise(grouping_set).alias("grouped_by"),
        F.sum("payment_count").alias("payment_count"),
        F.sum("fraud_count").alias("fraud_count"),
        F.try_divide(F.sum("amount_sum"), F.sum("amount_count")).alias("avg_amount"),
    )
    return cube.select(
        "grouped_by", *CUBE_COLUMNS, "payment_count", "fraud_count", "avg_amount"
    )


def rolling_fraud_rate(gold: DataFrame) -> DataFrame:
    """Return daily fraud per account type with a 7-day rate, day-over-day change and running total.

    Window frames span calendar days. They run over one pre-aggregated row per day, regardless of
    how many payments an account type has.
    """
    daily = gold.filter(F.col("date").isNotNull()).groupBy("accounttype", "date")
    date_window = Window.partitionBy("accounttype").orderBy(F.unix_date("date"))
    window_7d = date_window.rangeBetween(-6, 0)
    prev_day_window = date_window.rangeBetween(-1, -1)
    fraud_sum = F.sum("fraud_count")
    return daily.agg(payment_count(), fraud_count()).withColumns(
        {
            "fraud_rate_7d": fraud_sum.over(window_7d)
            / F.sum("payment_count").over(window_7d),
            "fraud_change": F.col("fraud_count") - fraud_sum.over(prev_day_window),
            "fraud_to_date": fraud_sum.over(date_window),
        }
    )


def fraud_by_amount_decile(gold: DataFrame) -> DataFrame:
    """Return fraud counts by exact decile of positive amounts within each account type."""
    positive_payments = gold.filter(F.col("amount") > 0).select(
        "accounttype", "amount", "row_id", "isfraud"
    )
    return (
        assign_ntiles(
            positive_payments, ["accounttype"], ["amount", "row_id"], 10, "decile"
        )
        .groupBy("accounttype", "decile")
        .agg(
            payment_count(),
            F.min("amount").alias("min_amount"),
            F.max("amount").alias("max_amount"),
            fraud_count(),
        )
    )


def fraud_by_hour(gold: DataFrame) -> DataFrame:
    """Return fraud per weekday (Monday is 1) and hour, split into transfer, cash-out and other."""
    is_transfer = F.col("type").eqNullSafe(TRANSFER)
    is_cash_out = F.col("type").eqNullSafe(CASH_OUT)
    return (
        gold.filter(F.col("step") >= 0)
        .groupBy(
            (F.weekday("date") + 1).alias("weekday"),
            (F.col("step") % STEPS_PER_DAY).alias("hour_of_day"),
        )
        .agg(
            payment_count(),
            F.count_if(is_fraud() & is_transfer).alias("transfer_fraud"),
            F.count_if(is_fraud() & is_cash_out).alias("cash_out_fraud"),
            F.count_if(is_fraud() & ~is_transfer & ~is_cash_out).alias("other_fraud"),
            (F.count_if(is_fraud()) / F.count("*")).alias("fraud_rate"),
        )
    )


def top_fraud_payments(gold: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each day's ``top_n`` largest fraudulent payments.

    Spark applies the per-group limit before the shuffle.
    """
    rank_window = Window.partitionBy("date").orderBy(F.desc("amount"), "row_id")
    return (
        gold.filter(
            is_fraud() & F.col("date").isNotNull() & F.col("amount").isNotNull()
        )
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .select("date", "place", "row_id", "accounttype", "amount")
    )


def flag_rule_accuracy(gold: DataFrame) -> DataFrame:
    """Return the confusion matrix, precision and recall of the feed's alert flag per account type."""
    fraud = is_fraud()
    flagged = F.col("isflaggedfraud") == 1
    true_positive = fraud & flagged
    false_negative = fraud & ~flagged
    false_positive = ~fraud & flagged

    def compute_true_positive_share(is_error: Column) -> Column:
        return F.try_divide(
            F.count_if(true_positive), F.count_if(true_positive) + F.count_if(is_error)
        )

    return gold.groupBy("accounttype").agg(
        F.count_if(true_positive).alias("caught"),
        F.count_if(false_negative).alias("missed"),
        F.count_if(false_positive).alias("false_alerts"),
        F.count_if(~fraud & ~flagged).alias("cleared"),
        F.count_if(fraud.isNull() | flagged.isNull()).alias("unknown_count"),
        compute_true_positive_share(false_positive).alias("alert_precision"),
        compute_true_positive_share(false_negative).alias("alert_recall"),
        sum_or_zero(F.when(false_negative, F.col("amount"))).alias("missed_amount"),
    )


def find_report_restatements(gold: DataFrame, report_hour: int = 6) -> DataFrame:
    """Return daily metrics changed by data that arrived after the report cutoff.

    The cutoff is ``report_hour`` UTC on the following day.
    """
    report_cutoff = hours_after_midnight(F.col("date"), F.lit(24 + report_hour))
    is_before_cutoff = F.col("landed_at") < report_cutoff
    return (
        gold.filter(F.col("date").isNotNull())
        .groupBy("date", "accounttype")
        .agg(
            F.count_if(is_before_cutoff).alias("reported_rows"),
            F.count("*").alias("final_rows"),
            F.count_if(is_before_cutoff & is_fraud()).alias("reported_fraud"),
            F.count_if(is_fraud()).alias("final_fraud"),
            F.avg(F.when(is_before_cutoff, F.col("amount"))).alias(
                "reported_avg_amount"
            ),
            F.avg("amount").alias("final_avg_amount"),
        )
        .filter(F.col("final_rows") > F.col("reported_rows"))
    )
