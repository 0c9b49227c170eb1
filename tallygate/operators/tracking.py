"""Upsert drafts into the report registry."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallygate.functions.links import STORE_SCHEME, build_download_link
from tallygate.functions.text import default_if_empty
from tallygate.operators.manifests import DRAFT_CSV_SUFFIX, DRAFT_MANIFEST_SUFFIX
from tallygate.schemas import READY_FOR_BUSINESS


def build_draft_rows(
    approved_df: DataFrame, base_path: Column, now: datetime
) -> DataFrame:
    """Build registry rows for candidates whose draft files are at ``base_path`` plus a suffix."""
    return approved_df.select(
        "id",
        "report_name",
        default_if_empty("created_by", None).alias("report_owner"),
        F.lit(READY_FOR_BUSINESS).alias("status"),
        "view_name",
        "export_format",
        "widget_title",
        "filters",
        F.col("generated_sql").alias("report_sql"),
        F.concat(F.lit(STORE_SCHEME), base_path, F.lit(DRAFT_MANIFEST_SUFFIX)).alias(
            "draft_manifest_path"
        ),
        build_download_link(F.concat(base_path, F.lit(DRAFT_CSV_SUFFIX))).alias(
            "report_url"
        ),
        "dashboard",
        "notify",
        "certify",
        F.lit(now).alias("created_at"),
    )


def upsert_report_candidates(registry_df: DataFrame, drafts_df: DataFrame) -> DataFrame:
    """Return the full registry with ``drafts_df`` upserted by ``id``.

    For matched rows, every column in ``drafts_df`` is overwritten, even with null. Other columns,
    such as earlier review and publication details, are preserved, and are null in inserted rows.
    """
    update_columns = [name for name in drafts_df.columns if name != "id"]
    draft = F.col("_draft")
    merged_df = registry_df.join(
        drafts_df.select("id", F.struct(*update_columns).alias("_draft")), "id", "full"
    )
    return merged_df.withColumns(
        {
            name: F.when(draft.isNull(), F.col(name)).otherwise(draft[name])
            for name in update_columns
        }
    ).select(*registry_df.columns)
