"""Plan the file moves, registry updates and notifications that publish approved drafts."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallygate.functions.links import (
    build_download_link,
    file_name,
    strip_draft_marker,
    parse_report_links,
    link_to_store_path,
)
from tallygate.functions.text import is_non_empty
from tallygate.operators.reviews import REPORT_REVIEW, filter_approved_reports
from tallygate.schemas import PUBLISHED


def explode_report_links(reports_df: DataFrame) -> DataFrame:
    """Return one row per non-blank report link: ``id``, list index ``pos`` and store ``path``."""
    links = parse_report_links(F.col("report_url"))
    links_df = reports_df.select("id", F.posexplode(links).alias("pos", "link"))
    return links_df.filter(is_non_empty(F.trim("link"))).select(
        "id", "pos", link_to_store_path(F.col("link")).alias("path")
    )


def draft_links(reports_df: DataFrame, base_url: str) -> DataFrame:
    """Return the file name and absolute URL of every draft file pending review."""
    path = F.col("path")
    return explode_report_links(reports_df.filter(REPORT_REVIEW.is_waiting())).select(
        "id",
        "pos",
        file_name(path).alias("file_name"),
        build_download_link(path, base_url).alias("url"),
    )


def plan_file_moves(reports_df: DataFrame, base_url: str) -> DataFrame:
    """Return the ``src`` path, ``dst`` path and final ``url`` of each file of an approved report."""
    return (
        explode_report_links(filter_approved_reports(reports_df))
        .withColumnRenamed("path", "src")
        .withColumn("dst", strip_draft_marker(F.col("src")))
        .withColumn("url", build_download_link(F.col("dst"), base_url))
    )


def build_promotion_plan(
    reports_df: DataFrame, files_df: DataFrame, base_url: str
) -> DataFrame:
    """Return the expected ``outcome`` of publishing each file and its size at the destination."""
    sizes_df = files_df.select("path", F.octet_length("content").cast("long"))
    src_size = F.col("src_size")
    dst_size = F.col("dst_size")
    will_move = src_size.isNotNull() & (F.col("src") != F.col("dst"))
    outcome = (
        F.when(will_move & dst_size.isNotNull(), "replace")
        .when(will_move, "move")
        .when(dst_size.isNotNull(), "already_final")
        .otherwise("missing")
    )
    moves_df = plan_file_moves(reports_df, base_url)
    return (
        moves_df.join(sizes_df.toDF("src", "src_size"), "src", "left")
        .join(sizes_df.toDF("dst", "dst_size"), "dst", "left")
        .select(
            *moves_df.columns,
            outcome.alias("outcome"),
            F.coalesce(src_size, dst_size).alias("size_bytes"),
        )
    )


def get_first_promoted_links(promoted_df: DataFrame) -> DataFrame:
    """Return the ``url`` of the first promoted file for each report that has one."""
    return promoted_df.groupBy("id").agg(F.min_by("url", "pos").alias("url"))


def mark_published(
    reports_df: DataFrame, links_df: DataFrame, now: datetime
) -> DataFrame:
    """Return all reports, marking those matched in ``links_df`` as published at that ``url``."""
    updates = {
        "status": F.lit(PUBLISHED),
        "published_at": F.lit(now),
        "report_url": F.col("url"),
    }
    is_promoted = F.col("url").isNotNull()
    updated_df = reports_df.join(links_df, "id", "left").withColumns(
        {
            name: F.when(is_promoted, value).otherwise(F.col(name))
            for name, value in updates.items()
        }
    )
    return updated_df.select(*reports_df.columns)


def build_notifications(
    reports_df: DataFrame, default_recipient: str | None = None
) -> DataFrame:
    """Build one message per published report that has a link and at least one recipient.

    The default recipient is used when ``notify`` is null or empty, but not when it has only blanks.
    """
    recipients = F.when(F.size("notify") > 0, F.col("notify")).otherwise(
        F.lit([default_recipient])
    )
    report_name = F.coalesce("report_name", F.lit("Report"))
    body = F.format_string(
        "%s is approved and published.\nDownload: %s\n", report_name, "report_url"
    )
    messages_df = reports_df.filter(
        (F.col("status") == PUBLISHED) & is_non_empty("report_url")
    ).select(
        "id",
        "report_name",
        F.filter(recipients, lambda address: is_non_empty(F.trim(address))).alias(
            "recipients"
        ),
        F.format_string("Report '%s' is ready", report_name).alias("subject"),
        body.alias("body"),
        "report_url",
    )
    return messages_df.filter(F.size("recipients") > 0)
