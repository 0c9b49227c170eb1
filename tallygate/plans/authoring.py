"""Stage report SQL and previews for review, and record decisions for both review stages."""

from datetime import datetime

from pyspark.sql import DataFrame

from tallygate.functions.dates import resolve_run_time
from tallygate.operators.authoring import Model, generate_sql, stage_candidates
from tallygate.operators.reviews import (
    REPORT_REVIEW,
    SQL_REVIEW,
    apply_decisions,
    resolve_effective_decisions,
)
from tallygate.sources.warehouse import Warehouse


def stage_report_sql(
    warehouse: Warehouse,
    definitions_df: DataFrame,
    *,
    model: Model | None = None,
    user: str | None = None,
    now: datetime | None = None,
    token: str | None = None,
) -> DataFrame:
    """Append one pending query per active definition to the SQL registry, and return the new rows.

    Every call appends rows, unless it reuses the idempotency ``token`` of an earlier call.
    """
    table_name = warehouse.layout.gold_table
    schema = warehouse.gold.read().schema
    generated_df = generate_sql(definitions_df, table_name, schema, model)
    candidates_df = stage_candidates(generated_df, user, resolve_run_time(now))
    warehouse.sql_candidates.append(candidates_df, token)
    return candidates_df


def store_previews(
    warehouse: Warehouse, stage: str, previews_df: DataFrame
) -> DataFrame:
    """Overwrite the previews table behind the stage's review page, and return its contents."""
    table = warehouse.report_table(f"{stage}_previews", previews_df.schema)
    table.replace(previews_df)
    return table.read()


def review_sql(warehouse: Warehouse, decisions: DataFrame) -> None:
    """Approve or reject pending SQL. Only pending rows change, so the call is idempotent."""
    registry = warehouse.sql_candidates
    registry.replace(
        apply_decisions(
            registry.read(), resolve_effective_decisions(decisions), SQL_REVIEW
        )
    )


def review_report(warehouse: Warehouse, decisions: DataFrame) -> None:
    """Approve or reject pending drafts. Only pending rows change, so the call is idempotent."""
    registry = warehouse.report_candidates
    registry.replace(
        apply_decisions(
            registry.read(), resolve_effective_decisions(decisions), REPORT_REVIEW
        )
    )
