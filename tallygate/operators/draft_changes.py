"""Diff each pending draft against the last published file of its report."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallygate.functions.csv_fields import split_fields, unquote
from tallygate.functions.links import build_download_link
from tallygate.functions.text import is_non_empty
from tallygate.operators.lookups import LookupTable
from tallygate.operators.ordering import as_of_join, add_row_numbers
from tallygate.operators.publishing import explode_report_links
from tallygate.operators.reviews import REPORT_REVIEW
from tallygate.runtime.scratch import materialize
from tallygate.schemas import PUBLISHED
from tallygate.sources.file_store import TableBackedFileStore, FileStore

CHANGE_TYPES = ("added", "removed", "changed", "same")


@dataclass(frozen=True)
class DraftComparison:
    """A per-draft ``summary`` and the row-level ``differences``, as pairs of old and new lines."""

    summary: DataFrame
    differences: DataFrame


def compare_drafts(
    reports: DataFrame,
    file_store: FileStore | TableBackedFileStore,
    base_url: str,
    key_fields: int,
) -> DraftComparison:
    """Compare each pending CSV draft with its report's published file as of the draft's creation.

    Records are the non-empty lines after a header. They are matched on their first ``key_fields``
    fields, and duplicate keys are paired in file order. If there is no earlier publication, every
    record counts as added.
    """
    drafts, parts = _resolve_draft_and_published_paths(reports, file_store)
    exploded_paths = F.posexplode(F.array("published_path", "path")).alias(
        "side", "path"
    )
    diff_paths = drafts.select("id", exploded_paths)
    records = _parse_keyed_records(
        file_store.read_lines(parts.join(diff_paths, "path", "left_semi")), key_fields
    )

    old, new = (F.max(F.when(F.col("side") == side, F.col("line"))) for side in (0, 1))
    # A large published file can be the baseline for many drafts, so joining on path alone would skew.
    records = records.withColumn("record", F.xxhash64("key", "position"))
    pairs = (
        LookupTable(diff_paths, "path")
        .attach_to(records, "record", "inner")
        .groupBy("id", "key", "position")
        .agg(
            old.alias("old_line"),
            new.alias("new_line"),
            _classify_change(old, new).alias("change"),
        )
    )
    is_different = F.col("change") != "same"
    diff_lines = (
        F.when(is_different, F.col(name)).alias(name)
        for name in ("old_line", "new_line")
    )
    pairs = materialize(pairs.select("id", "change", *diff_lines), "record-pairs")

    count_exprs = {
        f"rows_{change}": F.count_if(F.col("change") == change)
        for change in CHANGE_TYPES
    }
    change_counts = pairs.groupBy("id").agg(
        *(expr.alias(name) for name, expr in count_exprs.items())
    )
    draft_url = build_download_link(F.col("path"), base_url).alias("draft_url")
    summary = drafts.select("id", "report_name", draft_url, "published_id").join(
        change_counts, "id", "left"
    )
    return DraftComparison(
        summary.fillna(0, list(count_exprs)), pairs.filter(is_different)
    )


def _resolve_draft_and_published_paths(
    reports: DataFrame, file_store: FileStore | TableBackedFileStore
) -> tuple[DataFrame, DataFrame]:
    """Return each draft's ``path``, ``published_id`` and ``published_path``, plus the part files.

    A report's path is the first CSV export among its links that exists in the file store.
    """
    is_published = F.col("status") == PUBLISHED
    reports = reports.filter(REPORT_REVIEW.is_waiting() | is_published)
    csv_links = explode_report_links(reports).filter(F.col("path").endswith(".csv"))
    parts = materialize(file_store.parts(csv_links), "parts")
    links_by_report = csv_links.join(parts, "path", "left_semi").groupBy("id")
    reports_with_paths = reports.select(
        "id", "report_name", "status", "created_at", "published_at"
    ).join(links_by_report.agg(F.min_by("path", "pos").alias("path")), "id")
    reports_with_paths = materialize(reports_with_paths, "filed-reports")

    def select_as_of_columns(df: DataFrame, time_column: str) -> DataFrame:
        return df.select("id", "report_name", "path", F.col(time_column).alias("time"))

    matched = as_of_join(
        select_as_of_columns(reports_with_paths.filter(~is_published), "created_at"),
        select_as_of_columns(reports_with_paths.filter(is_published), "published_at"),
        on="report_name",
        at="time",
        row_key="id",
    )
    published_columns = (
        F.col(f"match.{name}").alias(f"published_{name}") for name in ("id", "path")
    )
    return (
        materialize(
            matched.select("id", "report_name", "path", *published_columns), "drafts"
        ),
        parts,
    )


def _parse_keyed_records(lines: DataFrame, key_fields: int) -> DataFrame:
    """Return each record's ``path``, ``line``, ``key`` and ``position`` within its path and key."""
    key_columns = (
        F.coalesce(unquote(F.get("fields", index)), F.lit(""))
        for index in range(key_fields)
    )
    records = (
        lines.filter((F.col("line_no") > 1) & is_non_empty("line"))
        .withColumn("fields", split_fields(F.col("line")))
        .select(
            "path",
            "file",
            "line_no",
            "line",
            F.array(*key_columns).cast("array<string>").alias("key"),
        )
    )
    numbered = add_row_numbers(
        materialize(records, "records"), ["path", "key"], ["file", "line_no"]
    )
    return numbered.select("path", "line", "key", "position")


def _classify_change(old: Column, new: Column) -> Column:
    return (
        F.when(old.isNull(), "added")
        .when(new.isNull(), "removed")
        .when(old == new, "same")
        .otherwise("changed")
    )
