"""Account-level know-your-customer (KYC) views. These read bronze, which has the account names."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallygate.functions.measures import to_cents, is_fraud, sum_or_zero
from tallygate.operators.ordering import as_of_join, compute_lower_medians
from tallygate.runtime.scratch import materialize
from tallygate.schemas import CASH_OUT, TRANSFER

# Maximum hours between a transfer and a cash-out by its receiver for the two to be matched.
CASH_OUT_HOURS = 24


def build_customer_profiles(bronze: DataFrame) -> DataFrame:
    """Return per-account sent and received totals, counterparty and fraud counts, and step range.

    Pre-aggregating by account pair reduces skew by spreading a hot account across its
    counterparties, and turns the distinct counterparty count into a plain row count.
    """

    def build_party(account_col: str, counterparty_col: str, is_sender: bool) -> Column:
        return F.struct(
            F.col(account_col).alias("account"),
            F.col(counterparty_col).alias("other"),
            F.lit(is_sender).alias("is_sender"),
        )

    parties = F.array(
        build_party("nameorig", "namedest", True),
        build_party("namedest", "nameorig", False),
    )
    is_sent = F.col("is_sender")
    amount = F.col("amount")
    is_self_payment_receipt = ~is_sent & F.col("account").eqNullSafe(F.col("other"))
    pair_totals = (
        bronze.select(F.inline(parties), "amount", "isfraud", "step")
        .filter(F.col("account").isNotNull())
        .groupBy("account", "other")
        .agg(
            F.count_if(is_sent).alias("sent_count"),
            F.sum(F.when(is_sent, amount)).alias("sent_amount"),
            F.count_if(~is_sent).alias("received_count"),
            F.sum(F.when(~is_sent, amount)).alias("received_amount"),
            F.count_if(is_fraud() & ~is_self_payment_receipt).alias("fraud_count"),
            F.min("step").alias("first_step"),
            F.max("step").alias("last_step"),
        )
    )
    return pair_totals.groupBy("account").agg(
        F.sum("sent_count").alias("sent_count"),
        sum_or_zero("sent_amount").alias("sent_amount"),
        F.sum("received_count").alias("received_count"),
        sum_or_zero("received_amount").alias("received_amount"),
        F.count_if(F.col("other") != F.col("account")).alias("counterparties"),
        F.sum("fraud_count").alias("fraud_count"),
        F.min("first_step").alias("first_step"),
        F.max("last_step").alias("last_step"),
    )


def amount_outliers(
    bronze: DataFrame, factor: int = 20, min_rows: int = 10
) -> DataFrame:
    """Return payments that exceed ``factor`` times their sender's exact median positive amount."""
    positive_payments = bronze.filter(
        F.col("nameorig").isNotNull() & (F.col("amount") > 0)
    ).select("row_id", F.col("nameorig").alias("account"), "amount")
    medians = compute_lower_medians(
        positive_payments, ["account"], "amount", row_key="row_id"
    ).select(
        "account",
        F.col("median").alias("median_amount"),
        F.col("group_size").alias("sender_rows"),
    )
    eligible_senders = materialize(
        medians.filter(F.col("sender_rows") >= min_rows), "medians"
    )
    return (
        positive_payments.join(eligible_senders, "account")
        .filter(to_cents("amount") > factor * to_cents("median_amount"))
        .select("row_id", "account", "amount", "median_amount", "sender_rows")
    )


def transfer_cashout_pairs(
    bronze: DataFrame, max_hours: int = CASH_OUT_HOURS
) -> DataFrame:
    """Match each cash-out to its account's latest incoming transfer within ``max_hours``, if any."""

    def select_payments(payment_type: str, account_col: str) -> DataFrame:
        payments = bronze.filter(F.col("type") == payment_type)
        return payments.select(
            "row_id", F.col(account_col).alias("account"), "step", "amount"
        )

    matched = as_of_join(
        select_payments(CASH_OUT, "nameorig"),
        select_payments(TRANSFER, "namedest"),
        on="account",
        at="step",
        row_key="row_id",
    )
    hours_between = F.col("step").cast("long") - F.col("match.step")
    is_recent = hours_between <= max_hours
    return matched.select(
        "row_id",
        "account",
        "amount",
        F.when(is_recent, F.col("match.row_id")).alias("transfer_row_id"),
        F.when(is_recent, F.col("match.amount")).alias("transfer_amount"),
        F.when(is_recent, hours_between).cast("int").alias("hours_between"),
    )


def payee_velocity(bronze: DataFrame) -> DataFrame:
    """Return each payment with its receiver's rolling 24-hour incoming count and amount.

    The window runs over one pre-aggregated row per receiver and hour, so a hot receiver costs no
    more than any other that is paid every hour.
    """
    received = bronze.filter(F.col("namedest").isNotNull() & F.col("step").isNotNull())
    receiver_window = Window.partitionBy("namedest").orderBy(F.col("step").cast("long"))
    window_24h = receiver_window.rangeBetween(-23, 0)
    velocity = (
        received.groupBy("namedest", "step")
        .agg(F.count("*").alias("count"), F.sum("amount").alias("amount"))
        .select(
            "namedest",
            "step",
            F.sum("count").over(window_24h).alias("count_24h"),
            F.coalesce(F.sum("amount").over(window_24h), F.lit(0.0)).alias(
                "amount_24h"
            ),
        )
    )
    return received.join(velocity, ["namedest", "step"]).select(
        "row_id", "namedest", "step", "count_24h", "amount_24h"
    )
