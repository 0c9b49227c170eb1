"""Predefined reports, and reports computed directly from their definitions."""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType, StringType, StructField

from tallygate.functions.measures import fraud_count
from tallygate.functions.names import rename_columns_by_position
from tallygate.functions.sql_text import quote_name
from tallygate.operators.report_sql import InvalidReport, ReportSession
from tallygate.runtime.dispatch import create_local_dataframe, iter_distinct_rows
from tallygate.runtime.scratch import allocate_scratch_folder
from tallygate.schemas import DOUBLE, GOLD_TABLE, STRING, build_schema

METRICS_SCHEMA = build_schema(
    report_name=STRING, group_key=STRING, measure=STRING, value=DOUBLE
)


def fraud_by_account_type(gold_df: DataFrame) -> DataFrame:
    """Return the average amount and fraud count per account type, highest fraud count first."""
    return (
        gold_df.groupBy("accounttype")
        .agg(F.avg("amount").alias("avg_amount"), fraud_count())
        .orderBy(F.desc("fraud_count"), "accounttype")
    )


def daily_fraud_trend(gold_df: DataFrame) -> DataFrame:
    """Return the fraud count for each day that has payments, ordered by date."""
    return gold_df.groupBy("date").agg(fraud_count()).orderBy("date")


def apply_report_filter(gold_df: DataFrame, predicate: str | None) -> DataFrame:
    """Filter by a definition's SQL predicate, or return all rows if it has none."""
    return gold_df.filter(predicate) if predicate else gold_df


def build_report(
    gold_df: DataFrame,
    dimensions: Sequence[str],
    measures: Sequence[str],
    filters: str | None = None,
) -> DataFrame:
    """Build a report from SQL expressions, with dimension columns followed by measure columns.

    Without dimensions this is a global aggregation, which returns one row even for empty input.
    """
    if not measures:
        raise InvalidReport("A report needs at least one measure")
    grouped = apply_report_filter(gold_df, filters).groupBy(*map(F.expr, dimensions))
    return grouped.agg(*map(F.expr, measures))


def build_report_from_definition(
    session: ReportSession, definition: Row, table_name: str = GOLD_TABLE
) -> DataFrame:
    """Build the report for one definition, validating the same plan that will be executed."""
    dimensions, measures = (
        _drop_null_items(definition[name]) for name in ("dimensions", "measures")
    )
    gold_df = session.spark.table(quote_name(table_name))
    return session.checked(
        build_report(gold_df, dimensions, measures, definition.filters)
    )


def unpivot_report(
    report_df: DataFrame, report_name: str, dimension_count: int
) -> DataFrame:
    """Unpivot a report to one row per group and measure, so that all reports can share a table.

    Measures that cannot be cast to a number, such as dates, get a null value.
    """
    positional_df = rename_columns_by_position(report_df)
    dimensions = positional_df.columns[:dimension_count]
    measures = positional_df.schema[dimension_count:]
    labels = (
        F.coalesce(F.col(column).cast("string"), F.lit("<null>"))
        for column in dimensions
    )
    measure_structs = (
        F.struct(F.lit(alias).alias("measure"), _try_cast_double(field).alias("value"))
        for field, alias in zip(
            measures, report_df.columns[dimension_count:], strict=True
        )
    )
    return positional_df.select(
        F.lit(report_name).alias("report_name"),
        F.concat_ws("|", *labels).alias("group_key"),
        F.inline(F.array(*measure_structs)),
    )


def compute_reports(
    gold_df: DataFrame, active_definitions_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the metrics of all active definitions, and each ``report_name`` with any ``error``.

    Each report is written by a separate job, so a failed report contributes no partial metrics.
    """
    spark = gold_df.sparkSession
    session = ReportSession.over(gold_df)
    scratch_folder = allocate_scratch_folder(spark, "reports")

    def write_metrics(definition: Row) -> str:
        report_df = build_report_from_definition(session, definition)
        path = (scratch_folder / uuid.uuid4().hex).path
        dimension_count = len(_drop_null_items(definition.dimensions))
        unpivot_report(
            report_df, definition.report_name, dimension_count
        ).write.parquet(path)
        return path

    definitions = iter_distinct_rows(
        active_definitions_df, "report_name", "dimensions", "measures", "filters"
    )
    outcomes = session.attempt_each(definitions, write_metrics)
    output_paths = [outcome.result for outcome in outcomes if outcome.result]
    status_rows = ((outcome.subject.report_name, outcome.error) for outcome in outcomes)
    return (
        spark.read.schema(METRICS_SCHEMA).parquet(*output_paths),
        create_local_dataframe(
            spark, status_rows, build_schema(report_name=STRING, error=STRING)
        ),
    )


def _drop_null_items(items: list[str | None] | None) -> list[str]:
    return [item for item in items or () if item is not None]


def _try_cast_double(field: StructField) -> Column:
    is_castable = isinstance(field.dataType, NumericType | BooleanType | StringType)
    return (F.col(field.name) if is_castable else F.lit(None)).try_cast("double")
