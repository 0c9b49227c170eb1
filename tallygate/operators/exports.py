"""Plan exports: output paths, formats, per-format row limits and column widths."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, FractionalType, NumericType, StructField

from tallygate.functions.links import DRAFT_MARKER
from tallygate.functions.names import (
    rename_columns_by_position,
    is_safe_identifier,
    slugify,
)
from tallygate.operators.ordering import Keys, take_first_rows, add_row_numbers

REPORTS_FOLDER = "kyc/reports"

# The formats that "all" expands to, and the row limit of each (None means unlimited).
ROW_LIMITS = {"csv": None, "xlsx": 1_000_000, "pdf": 5_000}

# Spreadsheet column sizing: number of rows sampled, padding and maximum width.
WIDTH_SAMPLE_ROWS = 100
WIDTH_PADDING = 2
MAX_WIDTH = 60


def get_target_formats(export_format: Column) -> Column:
    """Expand a definition's lowercase export format into an array of file formats."""
    return F.when(export_format == "all", F.lit(list(ROW_LIMITS))).otherwise(
        F.array(export_format)
    )


def assign_draft_names(
    candidates: DataFrame, now: datetime, sequence_offset: int = 0
) -> DataFrame:
    """Add each candidate's output ``folder`` and file name ``stem``.

    A stem ends in eight hex digits. Random suffixes would collide once a report has thousands of
    candidates, so the suffix is a sequence number that continues from ``sequence_offset``, the
    count of numbers already used that day.
    """
    slug = slugify("report_name")
    sequence_number = F.col("position") + sequence_offset
    return add_row_numbers(candidates, [slug], ["id"]).select(
        *candidates.columns,
        F.concat(F.lit(f"{REPORTS_FOLDER}/{now:%Y%m%d}/"), slug).alias("folder"),
        F.format_string("%s_%08x", slug, sequence_number).alias("stem"),
    )


def export_plan(approved: DataFrame, now: datetime) -> DataFrame:
    """Return one row per candidate and requested format, with its path and the ``action`` to take.

    CSV is written, other formats are skipped, and names that are unsafe in a path are refused.
    """
    named = assign_draft_names(
        approved.select("id", "report_name", "export_format"), now
    )
    targets = named.select(
        "*",
        F.posexplode(get_target_formats(F.col("export_format"))).alias("pos", "target"),
    )
    is_safe = is_safe_identifier(F.col("stem"))
    is_csv = F.col("target") == "csv"
    action = F.when(~is_safe, "refused").when(is_csv, "write").otherwise("skipped")
    return targets.select(
        "id",
        "pos",
        "target",
        action.alias("action"),
        F.when(is_safe, F.col("folder")).alias("folder"),
        F.when(is_safe, F.concat("stem", F.lit(f"{DRAFT_MARKER}."), "target")).alias(
            "file_name"
        ),
    )


def capped_extract(
    report: DataFrame, order_by: Keys, row_limits: Mapping[str, int | None] = ROW_LIMITS
) -> DataFrame:
    """Return the first rows up to each ``target`` format's limit, with the report's ``full_count``.

    ``order_by`` is ascending and must be unique. Formats that fit the whole report need no sort;
    for the others, only the top N rows are sorted.
    """
    full_count = report.count()
    exceeded_limits = {
        target: limit
        for target, limit in row_limits.items()
        if limit is not None and limit < full_count
    }
    untruncated_formats = F.lit(
        [target for target in row_limits if target not in exceeded_limits]
    ).cast("array<string>")
    export_rows = report.select(
        F.explode(untruncated_formats).alias("target"), *report.columns
    )
    if exceeded_limits:
        top_rows = take_first_rows(report, order_by, max(exceeded_limits.values()))
        eligible_formats = (
            F.when(F.col("position") <= limit, target)
            for target, limit in exceeded_limits.items()
        )
        truncated_rows = top_rows.select(
            F.explode(F.array_compact(F.array(*eligible_formats))), *report.columns
        )
        export_rows = export_rows.union(truncated_rows)
    return export_rows.withColumn("full_count", F.lit(full_count).cast("long"))


def compute_column_widths(report: DataFrame) -> DataFrame:
    """Return the ``width`` that fits each ``column_name``'s header and values, up to ``MAX_WIDTH``."""
    renamed = rename_columns_by_position(report)
    widths = (
        F.struct(
            F.lit(name.lower()).alias("column_name"),
            F.least(
                F.greatest(_max_text_length(field), F.lit(len(name))) + WIDTH_PADDING,
                F.lit(MAX_WIDTH),
            ).alias("width"),
        )
        for name, field in zip(report.columns, renamed.schema, strict=True)
    )
    return renamed.agg(F.array(*widths).alias("widths")).select(F.inline("widths"))


def column_width_profile(report: DataFrame, order_by: Keys) -> DataFrame:
    """Compare column widths from the first rows with those from all rows, to reveal truncation."""
    sample_widths = compute_column_widths(
        report.orderBy(*order_by).limit(WIDTH_SAMPLE_ROWS)
    )
    return sample_widths.withColumnRenamed(
        "width", f"width_first_{WIDTH_SAMPLE_ROWS}"
    ).join(
        compute_column_widths(report).withColumnRenamed("width", "width_all"),
        "column_name",
    )


def _max_text_length(field: StructField) -> Column:
    if not isinstance(field.dataType, NumericType | DateType):
        return F.max(F.length(F.col(field.name).cast("string")))
    # The longest number or date is either the min or the max, so only those two are formatted.
    bounds = [F.min(field.name), F.max(field.name)]
    if isinstance(field.dataType, FractionalType):
        bounds = [
            F.when(value.isNotNull(), F.format_string("%.2f", value.cast("double")))
            for value in bounds
        ]
    return F.greatest(*(F.length(value.cast("string")) for value in bounds))
