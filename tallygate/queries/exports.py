"""Queries for export plans, exported file contents and manifests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallygate.functions.text import KEEP_NULLS_OPTIONS
from tallygate.operators import exports, manifests
from tallygate.plans import exporting
from tallygate.queries.inputs import (
    RUN_TIME,
    RUN_USER,
    read_approved_candidates,
    read_gold,
    create_scratch_warehouse,
)
from tallygate.queries.shared_sql import GOLD_CTE
from tallygate.runtime.scratch import allocate_scratch_folder
from tallygate.schemas import DOUBLE, GOLD, GOLD_TABLE, MANIFEST
from tallygate.sources.csv_export import read_csv
from tallygate.sources.datasets import read_table
from tallygate.sources.file_store import TableBackedFileStore
from tallygate.sources.warehouse import Layout


def export_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one draft file path per approved candidate and requested format."""
    return exports.export_plan(read_approved_candidates(spark, data_dir), RUN_TIME)


def export_csv_draft(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the gold table as a CSV draft and read it back with the manifest's row count."""
    draft = exporting.export_csv_draft(
        create_scratch_warehouse(spark).files,
        read_gold(spark, data_dir),
        f"{exports.REPORTS_FOLDER}/{RUN_TIME:%Y%m%d}/{GOLD_TABLE}/{GOLD_TABLE}",
        report_name=GOLD_TABLE,
        owner=RUN_USER,
        sql=f"SELECT * FROM {GOLD_TABLE}",
        now=RUN_TIME,
    )
    (row_count,) = spark.read.json(
        draft.manifest.path, "row_count long", multiLine=True
    ).first()
    return read_csv(draft.data, GOLD).withColumn(
        "manifest_rows", F.lit(row_count).cast("long")
    )


EXPORT_CSV_DRAFT_SQL = f"""
WITH {GOLD_CTE}
SELECT * REPLACE (nullif(type, '') AS type, nullif(accounttype, '') AS accounttype),
       count(*) OVER () AS manifest_rows
FROM gold
"""


def capped_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the largest payments by amount, up to each export format's row limit."""
    payments_df = read_table(spark, data_dir, "payments").select("row_id", "amount")
    amount = F.col("amount")
    return exports.capped_extract(payments_df, [amount.isNull(), -amount, "row_id"])


CAPPED_EXTRACT_SQL = """
WITH report AS (
    SELECT row_id, amount, count(*) OVER () AS full_count,
           row_number() OVER (ORDER BY amount DESC NULLS LAST, row_id) AS place
    FROM payments
)
SELECT 'csv' AS target, * EXCLUDE (place) FROM report
UNION ALL SELECT 'xlsx', * EXCLUDE (place) FROM report WHERE place <= 1000000
UNION ALL SELECT 'pdf', * EXCLUDE (place) FROM report WHERE place <= 5000
"""


def column_width_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute spreadsheet column widths for gold from the first 100 rows and from all rows."""
    return exports.column_width_profile(
        read_gold(spark, data_dir).drop("landed_at"), ["row_id"]
    )


_CELLS = " UNION ALL ".join(
    f"SELECT '{field.name}' AS column_name, place, "
    + (
        f"printf('%.2f', {field.name})"
        if field.dataType == DOUBLE
        else f"{field.name}::VARCHAR"
    )
    + " AS text FROM report"
    for field in GOLD
    if field.name != "landed_at"
)
COLUMN_WIDTH_PROFILE_SQL = f"""
WITH {GOLD_CTE},
report AS (SELECT *, row_number() OVER (ORDER BY row_id) AS place FROM gold),
widths AS (
    SELECT *, least(greatest(length(text), length(column_name)) + 2, 60)::INT AS width
    FROM ({_CELLS})
)
SELECT column_name, max(width) FILTER (place <= 100) AS width_first_100, max(width) AS width_all
FROM widths GROUP BY column_name
"""


def artifact_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the type, size, SHA-256 checksum and URL of each stored file."""
    return manifests.compute_artifact_checksums(
        read_table(spark, data_dir, "stored_files")
    )


ARTIFACT_CHECKSUMS_SQL = r"""
SELECT path, lower(regexp_extract_all(path, '\.([^./]*)$', 1)[1]) AS type,
       octet_length(content) AS size_bytes, sha256(content) AS sha256,
       '/files/' || path AS files_url
FROM stored_files
"""


def export_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a JSON manifest for each tracked export and read back one row per artifact."""
    manifests_df = manifests.rebuild_manifests(
        read_table(spark, data_dir, "report_candidates"),
        TableBackedFileStore(read_table(spark, data_dir, "stored_files")),
        Layout.gold_namespace,
        RUN_TIME,
    )
    path = allocate_scratch_folder(spark, "manifests").path
    manifests_df.write.options(**KEEP_NULLS_OPTIONS).json(path)
    metadata_columns = [
        "id",
        "report_name",
        "export_format",
        "owner",
        "filters",
        "row_count",
    ]
    return (
        spark.read.json(path, MANIFEST)
        .select(
            *metadata_columns, F.posexplode_outer("artifacts").alias("pos", "artifact")
        )
        .select(*metadata_columns, "pos", "artifact.*")
    )


EXPORT_MANIFEST_SQL = r"""
WITH tracked AS (
    SELECT *, regexp_extract(draft_manifest_path, '^store:/(.*_DRAFT\.)manifest\.json$', 1) AS base
    FROM report_candidates WHERE base <> ''
),
artifacts AS (
    SELECT id, (row_number() OVER (PARTITION BY id ORDER BY place) - 1)::INT AS pos, type, path,
           sha256(content) AS sha256,
           CASE WHEN type = 'csv' THEN greatest(
               len(list_filter(regexp_extract_all(hex(content), '..'), lambda b: b = '0A')) - 1, 0)
           END AS data_lines
    FROM (SELECT id, base, unnest(['csv', 'xlsx', 'pdf']) AS type, unnest([1, 2, 3]) AS place
          FROM tracked)
    JOIN stored_files ON path = base || type
)
SELECT id, report_name, export_format, report_owner AS owner, filters,
       max(data_lines) OVER (PARTITION BY id) AS row_count,
       pos, type, path, sha256, '/files/' || path AS files_url
FROM tracked LEFT JOIN artifacts USING (id)
"""


def verify_manifests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verify each file listed in a manifest against its recorded checksum and row count."""
    file_store = TableBackedFileStore(read_table(spark, data_dir, "stored_files"))
    return manifests.verify_manifests(
        read_table(spark, data_dir, "stored_manifests"), file_store
    )


VERIFY_MANIFESTS_SQL = r"""
WITH parsed AS (
    SELECT manifest_id, CASE WHEN json_valid(content) THEN content END AS valid,
           CASE WHEN json_type(valid) = 'OBJECT' THEN valid END AS manifest
    FROM stored_manifests
),
entries AS (
    SELECT manifest_id, manifest, pos::INT AS pos, (entry ->> 'type') = 'csv' AS is_csv,
           lower(entry ->> 'sha256') AS expected_sha256,
           regexp_replace(regexp_replace(trim(entry ->> 'path', ' '), '^https?://[^/]*', ''),
                          '^(store:/|/files/|/+)', '') AS src
    FROM parsed LEFT JOIN (
        SELECT manifest_id, unnest(items) AS entry, generate_subscripts(items, 1) - 1 AS pos
        FROM (SELECT manifest_id, json_extract(manifest, '$.artifacts[*]') AS items FROM parsed)
    ) USING (manifest_id)
)
SELECT manifest_id, pos, coalesce(s.path, d.path) AS file_path, expected_sha256,
       sha256(coalesce(s.content, d.content)) AS actual_sha256,
       CASE WHEN is_csv THEN (manifest ->> 'row_count')::BIGINT END AS expected_rows,
       CASE WHEN is_csv AND file_path IS NOT NULL THEN greatest(len(list_filter(
           regexp_extract_all(hex(coalesce(s.content, d.content)), '..'), lambda b: b = '0A'
       )) - 1, 0) END AS actual_rows,
       CASE WHEN manifest IS NULL THEN 'unreadable' WHEN pos IS NULL THEN 'no_artifacts'
            WHEN file_path IS NULL THEN 'missing'
            WHEN expected_rows <> actual_rows THEN 'rows_differ'
            WHEN expected_sha256 <> actual_sha256 THEN 'checksum_differs'
            WHEN expected_sha256 IS NULL OR is_csv AND expected_rows IS NULL THEN 'unverified'
            ELSE 'ok' END AS verdict
FROM entries LEFT JOIN stored_files s ON s.path = src
LEFT JOIN stored_files d ON d.path = regexp_replace(src, '^(.*)_DRAFT\.([^/]*)$', '\1.\2')
"""
