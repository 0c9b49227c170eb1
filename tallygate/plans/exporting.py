"""Write CSV drafts and their manifests to the file store."""

import uuid
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallygate.functions.dates import resolve_run_time
from tallygate.functions.text import default_if_empty
from tallygate.operators.exports import assign_draft_names
from tallygate.operators.manifests import (
    DRAFT_CSV_SUFFIX,
    DRAFT_MANIFEST_SUFFIX,
    build_manifest_lines,
)
from tallygate.runtime.dispatch import create_local_dataframe
from tallygate.runtime.folders import Folder
from tallygate.runtime.scratch import materialize_with_count
from tallygate.schemas import LONG, STRING, build_schema
from tallygate.sources.csv_export import list_part_files, write_csv
from tallygate.sources.file_store import FileStore
from tallygate.sources.file_tasks import SUCCESS_MARKER
from tallygate.sources.runs import HighWaterMark
from tallygate.sources.warehouse import Warehouse

_EXPORT_SCHEMA = build_schema(
    base=STRING,
    id=STRING,
    report_name=STRING,
    export_format=STRING,
    row_count=LONG,
    owner=STRING,
    filters=STRING,
    sql=STRING,
)


@dataclass(frozen=True)
class DraftPaths:
    """The locations of an export's part files and manifest."""

    data: Folder
    manifest: Folder


def export_csv_draft(
    store: FileStore,
    report_df: DataFrame,
    base_path: str,
    *,
    report_name: str,
    owner: str | None = None,
    filters: str = "",
    sql: str | None = None,
    now: datetime | None = None,
) -> DraftPaths:
    """Export one report of any size to the file store, at ``base_path`` plus the draft suffixes.

    ``filters`` and ``sql`` are only recorded in the manifest, not applied to the data.
    """
    spark = report_df.sparkSession
    draft_paths = DraftPaths(
        store.folder / (base_path + DRAFT_CSV_SUFFIX),
        store.folder / (base_path + DRAFT_MANIFEST_SUFFIX),
    )
    row_count = write_csv(report_df, draft_paths.data)
    export_row = (
        base_path,
        str(uuid.uuid4()),
        report_name,
        "csv",
        row_count,
        owner,
        filters,
        sql,
    )
    part_path = F.concat(F.lit(f"{base_path}{DRAFT_CSV_SUFFIX}/"), "part")
    parts_df = list_part_files(spark, [draft_paths.data]).withColumns(
        {"base": F.lit(base_path), "path": part_path}
    )
    export_df = create_local_dataframe(spark, [export_row], _EXPORT_SCHEMA)
    store.write_all_lines(
        build_manifest_lines(export_df, parts_df, resolve_run_time(now))
    )
    return draft_paths


def reserve_paths(
    warehouse: Warehouse, candidates_df: DataFrame, now: datetime
) -> DataFrame:
    """Reserve a ``base`` store path per ``id``. Paths are never reused, even after an aborted run."""
    high_water_mark = HighWaterMark(warehouse.root / "serials" / f"{now:%Y%m%d}")
    last_serial = high_water_mark.read() or 0
    named_df = assign_draft_names(
        candidates_df.select("id", "report_name"), now, last_serial
    )
    # Spark's readers skip files and folders whose name starts with an underscore.
    base_path = F.replace(F.concat_ws("/", "folder", "stem"), F.lit("/_"), F.lit("/~_"))
    base_paths_df, path_count = materialize_with_count(
        named_df.select("id", base_path.alias("base")), "bases"
    )
    high_water_mark.raise_to(last_serial + path_count)
    return base_paths_df


def write_drafts(
    warehouse: Warehouse, drafts_df: DataFrame, parts_df: DataFrame, now: datetime
) -> DataFrame:
    """Write each draft to the file store, and return the ``id`` and ``write_error`` of failures.

    A draft is a folder with a copy of every part file of its ``export``. Its success marker and
    manifest are written only after all parts have been copied.
    """
    folder = F.concat("base", F.lit(f"{DRAFT_CSV_SUFFIX}/"))
    files_df = drafts_df.select("id", "base", "export").join(parts_df, "export")
    files_df = files_df.withColumn("path", F.concat(folder, "part"))
    copy_errors_df = (
        warehouse.files.write(files_df, keep=["id"]).select("id", "error").dropna()
    )

    copied_df = drafts_df.join(copy_errors_df, "id", "left_anti").withColumns(
        {"owner": default_if_empty("created_by", None), "sql": F.col("generated_sql")}
    )
    marker_path = F.concat(folder, F.lit(SUCCESS_MARKER))
    manifest_path = F.concat("base", F.lit(DRAFT_MANIFEST_SUFFIX))
    manifest_lines_df = build_manifest_lines(
        copied_df, files_df.join(copy_errors_df, "id", "left_anti"), now
    )
    write_errors_df = warehouse.files.write_lines(
        manifest_lines_df.union(copied_df.select(marker_path, F.lit(0), F.lit("")))
    )
    path_lookup_df = drafts_df.select(
        "id", F.explode(F.array(marker_path, manifest_path)).alias("path")
    )
    failures_df = copy_errors_df.union(
        write_errors_df.join(path_lookup_df, "path").select("id", "error")
    )
    return failures_df.groupBy("id").agg(F.min("error").alias("write_error"))
