"""Build previews of queries and views for reviewers.

A preview holds the result's ``columns`` and its first ``rows`` as JSON objects, or an ``error``.
It is computed once per distinct query or view.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallygate.functions.names import rename_columns_by_position
from tallygate.functions.text import KEEP_NULLS_OPTIONS
from tallygate.operators.report_sql import ReportSession, evaluate_and_count
from tallygate.operators.reviews import REPORT_REVIEW, SQL_REVIEW
from tallygate.runtime.dispatch import create_local_dataframe, iter_distinct_rows
from tallygate.schemas import STRING, STRING_ARRAY, build_schema

PREVIEW_ROWS = 20

_PREVIEW_SCHEMA = build_schema(
    subject=STRING, error=STRING, columns=STRING_ARRAY, rows=STRING_ARRAY
)


def preview_pending_sql(
    candidates_df: DataFrame, session: ReportSession, num_rows: int = PREVIEW_ROWS
) -> DataFrame:
    """Return the pending candidates, each with a preview of its query result.

    Each query is fully evaluated, so that errors beyond the previewed rows are also reported.
    """

    def evaluate_query(sql: str) -> DataFrame:
        evaluate_and_count(result_df := session.query(sql))
        return result_df

    pending_df = candidates_df.filter(SQL_REVIEW.is_waiting()).select(
        "id", "generated_sql"
    )
    return _with_previews(
        pending_df, "generated_sql", session, evaluate_query, num_rows
    )


def preview_pending_views(
    reports_df: DataFrame, session: ReportSession, num_rows: int = PREVIEW_ROWS
) -> DataFrame:
    """Return pending drafts with a preview of each live view, which may differ from the export."""
    pending_df = reports_df.filter(REPORT_REVIEW.is_waiting()).select("id", "view_name")
    return _with_previews(pending_df, "view_name", session, session.view, num_rows)


def _with_previews(
    df: DataFrame,
    source_col: str,
    session: ReportSession,
    resolve: Callable[[str], DataFrame],
    num_rows: int,
) -> DataFrame:
    def build_preview(source: str) -> tuple[list[str], list[str]]:
        result_df = resolve(source)
        aliased_columns = (
            F.col(f"c{index}").alias(name)
            for index, name in enumerate(result_df.columns)
        )
        row_json = F.to_json(F.struct(*aliased_columns), KEEP_NULLS_OPTIONS)
        return result_df.columns, [
            row[0]
            for row in rename_columns_by_position(result_df)
            .select(row_json)
            .take(num_rows)
        ]

    keyed_df = df.withColumn("subject", F.coalesce(source_col, F.lit("")))
    outcomes = session.attempt_each(
        (row.subject for row in iter_distinct_rows(keyed_df, "subject")), build_preview
    )
    rows = (
        (outcome.subject, outcome.error, *(outcome.result or (None, None)))
        for outcome in outcomes
    )
    return keyed_df.join(
        create_local_dataframe(df.sparkSession, rows, _PREVIEW_SCHEMA), "subject"
    ).drop("subject")
