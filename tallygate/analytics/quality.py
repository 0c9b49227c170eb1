"""Data quality checks on payments, used to certify the reports built on them."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from tallygate.functions.dates import (
    EPOCH,
    SECONDS_PER_DAY,
    hours_after_midnight,
    whole_seconds_between,
)
from tallygate.functions.integers import floor_div
from tallygate.functions.measures import to_cents, fraud_count, payment_count
from tallygate.functions.sql_text import quote_name
from tallygate.operators.ordering import add_row_numbers
from tallygate.runtime.dispatch import create_local_dataframe
from tallygate.schemas import (
    CASH_IN,
    DATE,
    DOUBLE,
    INT,
    PAYMENT_KEY_COLUMNS,
    PAYMENT_TYPES,
    STRING,
    build_schema,
)


def duplicate_payments(bronze: DataFrame) -> DataFrame:
    """Return duplicate payments, numbered from 2, each with the ID of the row that landed first."""
    numbered = add_row_numbers(bronze, PAYMENT_KEY_COLUMNS, ["landed_at", "row_id"])
    return numbered.filter(F.col("position") > 1).select(
        "row_id",
        F.col("group_first.key1").alias("original_row_id"),
        F.col("position").alias("copy_no"),
        "amount",
        whole_seconds_between(F.col("group_first.key0"), F.col("landed_at")).alias(
            "delay_seconds"
        ),
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's null count, exact distinct count, mode frequency and numeric min/max.

    The table is scanned once, and values are partially aggregated before the shuffle.
    """
    cells = F.array(
        *(_to_typed_cell(index, field) for index, field in enumerate(df.schema))
    )
    frequencies = (
        df.select(F.inline(cells)).groupBy("place", "number", "day", "text").count()
    )
    is_null = F.col("number").isNull() & F.col("day").isNull() & F.col("text").isNull()
    count_exprs = {
        "row_count": F.sum("count"),
        "null_count": F.sum(F.when(is_null, F.col("count"))),
        "distinct_count": F.count_if(~is_null),
        "top_count": F.max(F.when(~is_null, F.col("count"))),
    }
    profile = frequencies.groupBy("place").agg(
        *(expr.alias(name) for name, expr in count_exprs.items()),
        F.min("number").alias("min_value"),
        F.max("number").alias("max_value"),
    )
    column_names_df = create_local_dataframe(
        df.sparkSession,
        enumerate(name.lower() for name in df.columns),
        build_schema(place=INT, column_name=STRING),
    )
    return (
        column_names_df.join(profile, "place", "left")
        .fillna(0, list(count_exprs))
        .drop("place")
    )


def find_balance_mismatches(payments: DataFrame) -> DataFrame:
    """Return payments whose sender balance change does not match the amount, with the gap in cents."""
    signed_cents = F.when(F.col("type") == CASH_IN, to_cents("amount")).otherwise(
        -to_cents("amount")
    )
    expected_cents = to_cents("oldbalanceorg") + signed_cents
    return (
        payments.filter(F.col("type").isin(*PAYMENT_TYPES))
        .select(
            "row_id",
            "type",
            expected_cents.alias("expected_cents"),
            (to_cents("newbalanceorig") - expected_cents).alias("gap_cents"),
        )
        .filter(F.col("gap_cents") != 0)
    )


def arrival_delay_distribution(gold: DataFrame) -> DataFrame:
    """Return payment counts and the cumulative share landed, by account type and whole days late.

    The delay is measured from the end of the payment's hour, and is 0 if it landed earlier.
    """
    hour_end = hours_after_midnight(F.lit(EPOCH), F.col("step").cast("long") + 1)
    delay_days = floor_div(
        whole_seconds_between(hour_end, F.col("landed_at")), SECONDS_PER_DAY
    )
    type_window = Window.partitionBy("accounttype")
    payment_sum = F.sum("payment_count")
    return (
        gold.filter(F.col("step").isNotNull())
        .groupBy("accounttype", F.greatest(delay_days, F.lit(0)).alias("days_late"))
        .agg(payment_count(), fraud_count())
        .withColumn(
            "share_landed",
            payment_sum.over(type_window.orderBy("days_late"))
            / payment_sum.over(type_window),
        )
    )


def review_sample(gold: DataFrame, size: int = 20, seed: int = 0) -> DataFrame:
    """Return a stratified sample of up to ``size`` payments per account type and fraud label.

    Stratifying ensures that previews include rare cases. Rows are selected by a hash of their ID,
    so the sample does not depend on row order or partitioning.
    """
    stratified = gold.withColumn("stratum", F.struct("accounttype", "fraud_flag"))
    sample_window = Window.partitionBy("stratum").orderBy(
        F.xxhash64(F.lit(seed), "row_id"), "row_id"
    )
    sampled = stratified.withColumn("slot", F.row_number().over(sample_window)).filter(
        F.col("slot") <= size
    )
    stratum_sizes = stratified.groupBy("stratum").agg(
        F.count("*").alias("stratum_rows")
    )
    return sampled.join(stratum_sizes, "stratum").select(
        "stratum.*", "slot", "stratum_rows", "row_id", "amount"
    )


def _to_typed_cell(column_index: int, field: StructField) -> Column:
    """Wrap a value in a struct, using the cheapest lossless field: number, day or text."""
    target_field = {INT: "number", DOUBLE: "number", DATE: "day"}.get(
        field.dataType, "text"
    )
    value = F.col(quote_name(field.name))
    typed_fields = (
        (value if name == target_field else F.lit(None)).cast(data_type).alias(name)
        for name, data_type in (("number", DOUBLE), ("day", DATE), ("text", STRING))
    )
    return F.struct(F.lit(column_index).alias("place"), *typed_fields)
