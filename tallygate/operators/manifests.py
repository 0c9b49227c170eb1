"""Compute checksums of exported files, and build and verify export manifests.

A manifest is a single JSON object regardless of size. The first line of its file holds the export
metadata, each following line lists one artifact, and the last line closes the object. This lets it
be written and read line by line, so no single row has to hold the full artifact list.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tallygate.functions.json_text import STRICT_JSON_OPTIONS, is_json_object
from tallygate.functions.links import (
    DRAFT_MARKER,
    STORE_SCHEME,
    build_download_link,
    file_extension,
    strip_draft_marker,
    link_to_store_path,
)
from tallygate.functions.text import KEEP_NULLS_OPTIONS, evaluate_once
from tallygate.operators.exports import ROW_LIMITS
from tallygate.runtime.scratch import materialize
from tallygate.schemas import ARTIFACT, MANIFEST
from tallygate.sources.file_store import TableBackedFileStore, FileStore

MANIFEST_SUFFIX = ".manifest.json"
DRAFT_CSV_SUFFIX = f"{DRAFT_MARKER}.csv"
DRAFT_MANIFEST_SUFFIX = DRAFT_MARKER + MANIFEST_SUFFIX

_METADATA_FIELDS = [name for name in MANIFEST.names if name != "artifacts"]
_LAST_LINE_NO = 2**63 - 1


def compute_artifact_checksums(files: DataFrame) -> DataFrame:
    """Compute each file's type, size, SHA-256 and download link from its ``path`` and ``content``."""
    path = F.col("path")
    return files.select(
        path,
        file_extension(path).alias("type"),
        F.octet_length("content").cast("long").alias("size_bytes"),
        F.sha2("content", 256).alias("sha256"),
        build_download_link(path).alias("files_url"),
    )


def build_manifest_lines(
    exports: DataFrame, parts: DataFrame, now: datetime
) -> DataFrame:
    """Build the manifest of each draft in ``exports`` as rows of ``path``, ``line_no`` and ``line``.

    Both inputs identify a draft by its ``base`` path. Each row of ``parts`` has a ``path``, a
    ``sha256`` and a ``place``, its 1-based position in the artifact list.
    """
    manifest_path = F.concat("base", F.lit(DRAFT_MANIFEST_SUFFIX)).alias("path")
    metadata_json = F.to_json(F.struct(*_METADATA_FIELDS), KEEP_NULLS_OPTIONS)
    header = F.concat(
        F.left(metadata_json, F.length(metadata_json) - 1), F.lit(',"artifacts":[')
    )
    header_and_footer = F.create_map(
        F.lit(0), header, F.lit(_LAST_LINE_NO), F.lit("]}")
    )
    artifact_line = F.concat_ws(
        "", F.when(F.col("place") > 1, ","), F.to_json(_artifact_struct(F.col("path")))
    )
    return (
        exports.withColumn("generated_at", F.lit(now.isoformat()))
        .select(manifest_path, F.explode(header_and_footer).alias("line_no", "line"))
        .union(parts.select(manifest_path, "place", artifact_line))
    )


def finalize_manifest_lines(draft_lines: DataFrame) -> DataFrame:
    """Rewrite draft manifest lines to use the final paths of the artifacts and of the manifest."""
    base_path = F.left("path", F.length("path") - len(DRAFT_MANIFEST_SUFFIX))
    line = F.col("line")
    draft_artifact = F.from_json(F.ltrim(line, F.lit(",")), ARTIFACT)
    final_artifact = _artifact_struct(
        F.replace(
            draft_artifact["path"], F.concat(base_path, F.lit(DRAFT_MARKER)), base_path
        )
    )
    artifact_line = F.concat_ws(
        "", F.when(line.startswith(","), ","), F.to_json(final_artifact)
    )
    manifest_lines = draft_lines.filter(F.col("path").endswith(DRAFT_MANIFEST_SUFFIX))
    return manifest_lines.withColumn("sha256", draft_artifact["sha256"]).select(
        strip_draft_marker(F.col("path")).alias("path"),
        "line_no",
        F.when(F.col("sha256").isNull(), line).otherwise(artifact_line).alias("line"),
    )


def rebuild_manifests(
    reports: DataFrame,
    file_store: FileStore | TableBackedFileStore,
    namespace: str,
    now: datetime,
) -> DataFrame:
    """Rebuild a manifest record for every export in the registry from its stored draft files."""
    manifest_path = F.col("draft_manifest_path")
    base_path = F.substring(
        manifest_path,
        len(STORE_SCHEME) + 1,
        F.length(manifest_path) - len(STORE_SCHEME) - len(DRAFT_MANIFEST_SUFFIX),
    )
    exported_reports = reports.filter(
        manifest_path.startswith(STORE_SCHEME)
        & manifest_path.endswith(DRAFT_MANIFEST_SUFFIX)
    )
    paths = F.array(
        *(
            F.concat(base_path, F.lit(f"{DRAFT_MARKER}.{target}"))
            for target in ROW_LIMITS
        )
    )
    expected_files = exported_reports.select(
        "id", F.posexplode(paths).alias("place", "path")
    )
    indexed_artifact = F.struct(
        "place", _artifact_struct(F.col("path")).alias("artifact")
    )
    report_artifacts = (
        _join_file_digests(expected_files, file_store)
        .groupBy("id")
        .agg(
            F.max(
                F.when(F.col("path").endswith(DRAFT_CSV_SUFFIX), _data_line_count())
            ).alias("row_count"),
            F.array_sort(F.collect_list(indexed_artifact))["artifact"].alias(
                "artifacts"
            ),
        )
    )
    records = exported_reports.join(report_artifacts, "id", "left").withColumns(
        {
            "generated_at": F.lit(now.isoformat()),
            "owner": F.col("report_owner"),
            "sql": F.concat(F.lit(f"SELECT * FROM {namespace}."), "view_name"),
            "artifacts": F.coalesce("artifacts", F.array().cast(ArrayType(ARTIFACT))),
        }
    )
    return records.select(*MANIFEST.names)


def verify_manifests(
    manifests: DataFrame,
    file_store: FileStore | TableBackedFileStore,
    *,
    in_parts: bool = False,
) -> DataFrame:
    """Return a ``verdict`` for each artifact listed in the ``content`` of each ``manifest_id``.

    If a draft file is missing, its final path is checked instead. A manifest that is not a JSON
    object, or that lists no artifacts, yields one row with a null ``pos``. With ``in_parts``, a
    manifest's artifacts are the part files of one folder: the rename applies to the folder, and
    their row counts are summed.
    """
    content = F.col("content").cast("string")
    parsed = F.when(
        is_json_object(content), F.from_json(content, MANIFEST, STRICT_JSON_OPTIONS)
    )
    listed_path = link_to_store_path(F.col("entry.path"))
    final_path = (
        _final_part_path(listed_path) if in_parts else strip_draft_marker(listed_path)
    )
    entries = materialize(
        manifests.select("manifest_id", evaluate_once(parsed).alias("manifest"))
        .select("*", F.posexplode_outer("manifest.artifacts").alias("pos", "entry"))
        .select(
            "manifest_id",
            "pos",
            F.col("manifest").isNotNull().alias("is_readable"),
            F.col("entry.type").eqNullSafe("csv").alias("is_csv"),
            F.lower("entry.sha256").alias("expected_sha256"),
            "manifest.row_count",
            F.array(listed_path, final_path).alias("paths"),
        ),
        "artifacts",
    )
    candidate_paths = entries.select(
        "manifest_id", "pos", F.posexplode("paths").alias("choice", "path")
    )
    file_info = F.struct("path", "sha256", _data_line_count().alias("rows"))
    matched_files = (
        _join_file_digests(candidate_paths, file_store)
        .groupBy("manifest_id", "pos")
        .agg(F.min_by(file_info, "choice").alias("file"))
        .select("manifest_id", "pos", "file.*")
    )
    if in_parts:
        matched_files = materialize(matched_files, "found-parts")
        row_totals = matched_files.groupBy("manifest_id").agg(
            F.sum("rows").alias("rows")
        )
        matched_files = matched_files.drop("rows").join(row_totals, "manifest_id")
    compared = entries.join(matched_files, ["manifest_id", "pos"], "left").withColumns(
        {
            "file_path": F.col("path"),
            "actual_sha256": F.col("sha256"),
            "expected_rows": F.when(F.col("is_csv"), F.col("row_count")),
            "actual_rows": F.when(F.col("is_csv"), F.col("rows")),
        }
    )
    detail_columns = (
        "file_path",
        "expected_sha256",
        "actual_sha256",
        "expected_rows",
        "actual_rows",
    )
    return compared.select(
        "manifest_id", "pos", *detail_columns, _verification_verdict().alias("verdict")
    )


def _join_file_digests(
    candidate_paths: DataFrame, file_store: FileStore | TableBackedFileStore
) -> DataFrame:
    """Keep the rows whose ``path`` is an existing file, adding its ``sha256`` and ``line_feeds``.

    Both sides of the join grow with the file store. Spark's size estimate ignores that each row was
    exploded into several paths, so without the merge hint it would broadcast all of them.
    """
    return candidate_paths.join(
        file_store.digests(candidate_paths).hint("merge"), "path"
    )


def _verification_verdict() -> Column:
    is_row_count_missing = F.col("is_csv") & F.col("expected_rows").isNull()
    return (
        F.when(~F.col("is_readable"), "unreadable")
        .when(F.col("pos").isNull(), "no_artifacts")
        .when(F.col("file_path").isNull(), "missing")
        .when(F.col("expected_rows") != F.col("actual_rows"), "rows_differ")
        .when(F.col("expected_sha256") != F.col("actual_sha256"), "checksum_differs")
        .when(F.col("expected_sha256").isNull() | is_row_count_missing, "unverified")
        .otherwise("ok")
    )


def _final_part_path(path: Column) -> Column:
    return F.regexp_replace(path, rf"{DRAFT_MARKER}(\.csv/[^/]*)\z", "$1")


def _artifact_struct(path: Column) -> Column:
    link = build_download_link(path).alias("files_url")
    return F.struct(
        file_extension(path).alias("type"), path.alias("path"), "sha256", link
    )


def _data_line_count() -> Column:
    """Return a file's line feed count, minus one for the header."""
    return F.greatest(F.col("line_feeds") - 1, F.lit(0))
