"""Tests that CSV exports are lossless and that manifests match the written files."""

import csv
import hashlib
import json

import pytest
from pyspark.sql import functions as F

from tallygate.operators.exports import capped_extract, compute_column_widths
from tallygate.operators.manifests import build_manifest_lines, rebuild_manifests
from tallygate.plans.exporting import export_csv_draft
from tallygate.plans.reading import verify_exports
from tallygate.runtime.folders import Folder
from tallygate.runtime.scratch import materialize
from tallygate.schemas import (
    DOUBLE,
    MANIFEST,
    REPORT_CANDIDATES,
    STRING,
    TIMESTAMP,
    build_schema,
)
from tallygate.sources.csv_export import read_csv, write_csv
from tallygate.sources.file_store import TableBackedFileStore
from tests.building import hours_after_epoch, make_df, local_path
from tests.comparing import assert_same_rows

EDGE_CASE_STRINGS = [
    None,
    " pad ",
    "a,b",
    'say "x"',
    '""',
    "two\nlines",
    "cr\r\nlf",
    "#1",
    "\\",
    '\\"',
    "é😀",
]


@pytest.fixture
def folder(spark, tmp_path) -> Folder:
    return Folder(spark, str(tmp_path / "export.csv"))


def _read_csv_records(folder: Folder) -> list[list[str]]:
    (part_file,) = local_path(folder).glob("part-*")
    with part_file.open(newline="", encoding="utf-8") as file:
        return list(csv.reader(file))


def test_csv_round_trip_preserves_values(spark, folder):
    schema = build_schema(text=STRING, number=DOUBLE, instant=TIMESTAMP)
    numbers = [0.1 + 0.2, 1e-300, 123456789012.34, None]
    rows = [
        {
            "text": text,
            "number": numbers[index % 4],
            "instant": hours_after_epoch(index / 7),
        }
        for index, text in enumerate(EDGE_CASE_STRINGS)
    ]
    report_df = make_df(spark, schema, *rows, {})
    assert write_csv(report_df.orderBy("text"), folder) == len(EDGE_CASE_STRINGS) + 1
    assert set(read_csv(folder, schema).collect()) == set(report_df.collect())


def test_single_column_export_preserves_all_rows_for_external_readers(spark, folder):
    report_df = make_df(
        spark,
        build_schema(text=STRING),
        *({"text": text} for text in EDGE_CASE_STRINGS),
    )
    write_csv(report_df.coalesce(1), folder)
    assert _read_csv_records(folder) == [
        ["text"],
        *([text or ""] for text in EDGE_CASE_STRINGS),
    ]


def test_exports_nested_values_and_duplicate_or_dotted_column_names(spark, folder):
    write_csv(
        spark.sql("SELECT array(1, 2) AS `a.b`, NULL AS n, map('k', 1) AS n"), folder
    )
    assert _read_csv_records(folder) == [["a.b", "n", "n"], ["[1,2]", "", '{"k":1}']]


def test_empty_report_writes_header_only(spark, folder):
    assert write_csv(spark.range(9).filter("id < 0").groupBy("id").count(), folder) == 0
    assert _read_csv_records(folder) == [["id", "count"]]


def test_manifest_lists_every_part_file_with_checksum(spark, warehouse):
    report_df = spark.range(40, numPartitions=4).filter("id >= 10")
    draft = export_csv_draft(
        warehouse.files, report_df, "r/ids", report_name="ids", now=hours_after_epoch(1)
    )
    manifest = json.loads(local_path(draft.manifest).read_text())
    assert (manifest["row_count"], manifest["owner"]) == (30, None)
    assert manifest["generated_at"] == "2020-01-01T01:00:00+00:00"
    assert [
        (entry["files_url"], entry["sha256"]) for entry in manifest["artifacts"]
    ] == [
        (
            f"/files/r/ids_DRAFT.csv/{part_file.name}",
            hashlib.sha256(part_file.read_bytes()).hexdigest(),
        )
        for part_file in sorted(local_path(draft.data).glob("part-*"))
    ]


def test_verify_exports_counts_records_across_parts_and_detects_checksum_mismatch(
    spark, warehouse
):
    report_df = spark.range(9, numPartitions=3).withColumn(
        "note", F.lit('two\n"lines"')
    )
    draft = export_csv_draft(warehouse.files, report_df, "a b/ids", report_name="ids")
    last_part_file = max(local_path(draft.data).glob("part-*"))
    # Intentionally modify the part file to cause a checksum mismatch.
    last_part_file.write_text(last_part_file.read_text().replace("8", "9"))
    assert_same_rows(
        verify_exports(warehouse).select("pos", "actual_rows", "verdict"),
        [(0, 9, "ok"), (1, 9, "ok"), (2, 9, "checksum_differs")],
    )


def test_manifest_with_many_parts_is_single_json_document(spark, warehouse):
    file_name = F.format_string("part-%05d.csv", "id")
    columns = {"base": F.lit("a"), "path": file_name, "sha256": F.sha2(file_name, 256)}
    parts_df = (
        spark.range(2500).withColumns(columns).withColumn("place", F.col("id") + 1)
    )
    export_df = make_df(spark, MANIFEST, {"id": "a", "sql": "two\nlines"}).withColumn(
        "base", F.lit("a")
    )
    warehouse.files.write_all_lines(
        build_manifest_lines(export_df, parts_df, hours_after_epoch(0))
    )
    with (local_path(warehouse.files.folder) / "a_DRAFT.manifest.json").open() as file:
        manifest = json.load(file)
    assert list(manifest) == MANIFEST.names
    assert [entry["sha256"] for entry in manifest["artifacts"]] == [
        hashlib.sha256(b"part-%05d.csv" % number).hexdigest() for number in range(2500)
    ]


def test_row_limits_are_applied_per_format(spark):
    row_limits = {"csv": None, "exact": 500, "xlsx": 120, "pdf": 7}
    expected = [
        (target, 499 - n, 500)
        for target, limit in row_limits.items()
        for n in range(limit or 500)
    ]
    assert_same_rows(
        capped_extract(spark.range(500), [-F.col("id")], row_limits), expected
    )


def test_column_widths_include_signs_and_decimals_and_ignore_nulls(spark):
    report_df = spark.sql(
        "VALUES (-1234, 1e10, double(NULL), '😀😀😀'), (99, -0.5D, NULL, NULL) t(I, d, n, s)"
    )
    assert_same_rows(
        compute_column_widths(report_df), [("i", 7), ("d", 16), ("n", 3), ("s", 5)]
    )


def test_large_draft_path_table_is_not_broadcast_despite_small_size_on_disk(
    spark, capsys
):
    # Synthetic drafts whose paths take 45 MB in memory but very little space on disk.
    drafts_df = spark.range(15_000).selectExpr(
        "string(id) AS n", "repeat('x', 1000) || id AS base"
    )
    report_columns = {
        "id": F.col("n"),
        "draft_manifest_path": F.expr("'store:/' || base || mark"),
    }
    template_df = make_df(spark, REPORT_CANDIDATES, {}).withColumn(
        "mark", F.lit("_DRAFT.manifest.json")
    )
    reports_df = materialize(
        drafts_df.crossJoin(template_df).withColumns(report_columns), "reports"
    )
    files_df = drafts_df.selectExpr(
        "base || '_DRAFT.csv' AS path", r"binary('a\n1\n') AS content"
    )
    manifests_df = rebuild_manifests(
        reports_df, TableBackedFileStore(files_df), "gold", hours_after_epoch(0)
    )
    manifests_df.explain()
    assert "Broadcast" not in capsys.readouterr().out
    summary_df = manifests_df.groupBy(
        "row_count", F.col("artifacts")[0]["sha256"]
    ).count()
    assert_same_rows(summary_df, [(1, hashlib.sha256(b"a\n1\n").hexdigest(), 15_000)])
