"""Run the end-to-end workflow in one call, for deployments with rule-based approvals."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallygate.functions.dates import resolve_run_time
from tallygate.functions.links import link_to_store_path
from tallygate.functions.sql_text import compact_array
from tallygate.operators.authoring import Model
from tallygate.operators.lookups import LookupTable
from tallygate.operators.reviews import REPORT_REVIEW, SQL_REVIEW, ReviewStage
from tallygate.plans.authoring import review_report, review_sql, stage_report_sql
from tallygate.plans.drafting import draft_reports
from tallygate.plans.loading import build_gold, build_silver
from tallygate.plans.publishing import publish_reports
from tallygate.schemas import PUBLISHED
from tallygate.sources.tables import Table
from tallygate.sources.warehouse import Warehouse

# An approver takes the pending rows of a registry and returns ``id``, ``status`` and
# ``reviewed_by`` for the rows it approves or rejects.
Approver = Callable[[DataFrame], DataFrame]


def run_lifecycle(
    warehouse: Warehouse,
    bronze_df: DataFrame,
    definitions_df: DataFrame,
    *,
    sql_approver: Approver,
    report_approver: Approver,
    base_url: str,
    model: Model | None = None,
    user: str | None = None,
    now: datetime | None = None,
) -> DataFrame:
    """Load the bronze, silver and gold layers, then review and publish each active definition.

    Returns the registry rows that were published. A report that fails, is rejected or gets no
    decision stops at that stage without blocking other reports.
    """
    now = resolve_run_time(now)

    def get_decisions(
        approver: Approver, registry: Table, stage: ReviewStage
    ) -> DataFrame:
        decisions_df = approver(registry.read().filter(stage.is_waiting()))
        return decisions_df.withColumns(
            {"stage": F.lit(stage.name), "decided_at": F.lit(now)}
        )

    warehouse.bootstrap()
    warehouse.bronze.replace(bronze_df)
    build_silver(warehouse)
    build_gold(warehouse)
    stage_report_sql(warehouse, definitions_df, model=model, user=user, now=now)
    review_sql(
        warehouse, get_decisions(sql_approver, warehouse.sql_candidates, SQL_REVIEW)
    )
    draft_reports(warehouse, definitions_df, now=now)
    review_report(
        warehouse,
        get_decisions(report_approver, warehouse.report_candidates, REPORT_REVIEW),
    )
    return publish_reports(warehouse, base_url, now=now)


def read_published_metrics(
    warehouse: Warehouse, definitions_df: DataFrame
) -> DataFrame:
    """Read the defined reports' published CSV files, unpivoted to one row per record and measure."""
    files_df = (
        warehouse.report_candidates.read()
        .filter(F.col("status") == PUBLISHED)
        .join(definitions_df.select("report_name", "dimensions"), "report_name")
        .select(
            "report_name",
            "status",
            link_to_store_path(F.col("report_url")).alias("path"),
            F.size(compact_array("dimensions")).alias("dimension_count"),
        )
    )
    records_df = warehouse.files.read_records(warehouse.files.parts(files_df))
    dimension_count = F.col("dimension_count")
    measures = F.slice(
        F.arrays_zip("header", "fields"), dimension_count + 1, F.size("header")
    )
    return (
        LookupTable(files_df, "path")
        .attach_to(records_df, "fields")
        .select("*", F.explode(measures).alias("cell"))
        .select(
            "report_name",
            F.array_join(F.slice("fields", 1, dimension_count), "|").alias("group_key"),
            F.col("cell.header").alias("measure"),
            F.col("cell.fields").try_cast("double").alias("value"),
            "status",
        )
    )
