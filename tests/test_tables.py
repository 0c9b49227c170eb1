"""Test that tables stay consistent when a job is interrupted, retried or restarted."""

from unittest import mock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tallygate.runtime.folders import Folder
from tallygate.schemas import INT, LONG, STRING, build_schema
from tallygate.sources import catalog, tables
from tallygate.sources.table_versions import Version
from tallygate.sources.tables import Table
from tallygate.sources.warehouse import Warehouse
from tests.building import (
    make_sql_candidates,
    make_df,
    local_path,
    payments,
    reopen_warehouse,
    stopped_at,
)
from tests.comparing import assert_same_rows

SCHEMA = build_schema(part=INT, id=LONG)


def _make_table(warehouse: Warehouse, partition_by: str | None = None) -> Table:
    return warehouse.report_table("numbers", SCHEMA, partition_by)


def _make_numbers_df(spark, start: int, end: int):
    return spark.range(start, end, numPartitions=3).select(
        F.expr("int(id % 3) AS part"), "id"
    )


def test_replace_can_read_from_target_table(spark, warehouse):
    table = _make_table(warehouse)
    table.replace(_make_numbers_df(spark, 0, 6))
    table.replace(table.read().filter("id >= 4"))
    assert_same_rows(spark.table(table.name), [(1, 4), (2, 5)])


def test_failed_replace_preserves_existing_rows(spark, warehouse):
    _make_table(warehouse).replace(_make_numbers_df(spark, 0, 2))
    with pytest.raises(PySparkException):
        _make_table(warehouse).replace(
            _make_numbers_df(spark, 0, 9).withColumn("id", F.expr("1 DIV (id - 8)"))
        )
    reopened_table = _make_table(warehouse)
    assert reopened_table.read().count() == 2
    reopened_table.replace(_make_numbers_df(spark, 0, 5))
    assert reopened_table.read().count() == 5


def test_append_matches_columns_by_name_and_evolves_schema(spark, warehouse):
    table = _make_table(warehouse)
    table.replace(_make_numbers_df(spark, 1, 2))
    table.append(
        make_df(spark, build_schema(note=STRING, ID=INT), {"note": "", "ID": 7})
    )
    assert _make_table(warehouse).read().columns == ["part", "id", "note"]
    assert_same_rows(table.read(), [(1, 1, None), (None, 7, "")])


@pytest.mark.parametrize("partition_by", [None, "part"])
def test_interrupted_append_is_recovered_exactly_once_on_reopen(
    spark, warehouse, monkeypatch, partition_by
):
    def move_first_partition_then_fail(moves_df) -> None:
        spark.sparkContext.runJob(moves_df.rdd, list, [0])
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(tables, "run_through", move_first_partition_then_fail)
        _make_table(warehouse, partition_by).append(
            _make_numbers_df(spark, 0, 9), "load"
        )
    assert (
        len(list(local_path(_make_table(warehouse).folder).glob("v*/**/part-*"))) == 1
    )

    reopen_warehouse(warehouse).bootstrap()
    assert spark.table(_make_table(warehouse).name).count() == 9
    _make_table(warehouse, partition_by).append(_make_numbers_df(spark, 0, 9), "load")
    assert_same_rows(_make_table(warehouse).read(), _make_numbers_df(spark, 0, 9))


def test_append_makes_no_per_file_calls_on_driver(spark, warehouse):
    def count_resolve_calls(num_files: int) -> int:
        with mock.patch.object(
            Folder, "_resolve", autospec=True, side_effect=original_resolve
        ) as resolve_spy:
            table.append(_make_numbers_df(spark, 0, 90).repartition(num_files))
        return resolve_spy.call_count

    table = _make_table(warehouse)
    original_resolve = Folder._resolve
    table.create()
    assert count_resolve_calls(2) == count_resolve_calls(40)
    assert table.read().count() == 180


@pytest.mark.parametrize("stop", [(Version, "saved"), (catalog, "register_partitions")])
def test_interrupted_partition_replace_recovers_without_rewriting_existing_files(
    spark, warehouse, stop
):
    table = _make_table(warehouse, "part")
    table.replace(_make_numbers_df(spark, 0, 6))

    def get_file_mtimes() -> dict:
        return {
            f: f.stat().st_mtime_ns
            for f in local_path(table.folder).glob("v*/part=*/*")
        }

    mtimes_before = get_file_mtimes()
    with stopped_at(*stop):
        table.replace_partitions(_make_numbers_df(spark, 30, 31), [0, 1], "fix")
    assert_same_rows(table.read(), _make_numbers_df(spark, 0, 6))
    reopen_warehouse(warehouse).bootstrap()
    assert_same_rows(table.read(), [(0, 30), (2, 2), (2, 5)])
    assert mtimes_before and get_file_mtimes() == mtimes_before

    table = _make_table(warehouse, "part")
    table.append(
        _make_numbers_df(spark, 60, 62).union(make_df(spark, SCHEMA, {"id": 7}))
    )
    table.replace_partitions(_make_numbers_df(spark, 30, 31), [0, 1], "fix")
    expected = [(0, 30), (0, 60), (1, 61), (2, 2), (2, 5), (None, 7)]
    assert_same_rows(table.read(), expected)
    assert_same_rows(_make_table(warehouse).read(), expected)


def test_unused_folders_contain_exactly_the_unreferenced_files(spark, warehouse):
    table = _make_table(warehouse, "part")
    for start in (0, 3):
        table.replace(_make_numbers_df(spark, 0, 6))
        table.replace_partitions(_make_numbers_df(spark, start, start + 1), [0])
    all_files = set(local_path(table.folder).rglob("part-*"))
    unused_folders = map(local_path, table.unused_folders())
    unused_files = {
        file for folder in unused_folders for file in folder.rglob("part-*")
    }
    assert {f"file://{file}" for file in all_files - unused_files} == set(
        table.read().inputFiles()
    )


def test_replace_partitions_rejects_unpartitioned_table(spark, warehouse):
    with pytest.raises(ValueError, match="not partitioned"):
        _make_table(warehouse).replace_partitions(_make_numbers_df(spark, 0, 1), [0])


def test_bootstrap_registers_stored_tables_missing_from_catalog(spark, warehouse):
    warehouse.bootstrap()
    warehouse.sql_candidates.append(
        make_sql_candidates(spark, ("a", "name", "SELECT 1"))
    )
    warehouse.bronze.replace(payments(spark, {}, {}))
    for table in (warehouse.sql_candidates, warehouse.bronze):
        spark.sql(f"DROP TABLE {table.name}")
    reopen_warehouse(warehouse).bootstrap()
    assert spark.table(warehouse.sql_candidates.name).count() == 1
    assert spark.table(warehouse.bronze.name).count() == 2


def test_replace_does_not_overwrite_table_created_outside_warehouse(spark, warehouse):
    warehouse.bootstrap()
    table = _make_table(warehouse)
    _make_numbers_df(spark, 0, 4).write.saveAsTable(table.name)
    with pytest.raises(ValueError, match="not created here"):
        table.replace(_make_numbers_df(spark, 0, 1))
    assert spark.table(table.name).count() == 4


def test_root_path_supports_spaces_and_quotes(spark, warehouse, tmp_path):
    special_char_warehouse = Warehouse(
        spark, str(tmp_path / "the team's 100% data"), warehouse.layout
    )
    for table in (
        _make_table(special_char_warehouse),
        special_char_warehouse.report_table("parted", SCHEMA, "part"),
    ):
        table.replace(_make_numbers_df(spark, 0, 1))
        table.replace(_make_numbers_df(spark, 0, 2))
        table.append(_make_numbers_df(spark, 2, 4))
        assert table.read().count() == 4
    special_char_warehouse.files.write(
        spark.sql("SELECT 'a b/c%20.csv' AS path, 'x' AS content")
    )
    assert_same_rows(
        special_char_warehouse.files.scan().select("path", "content"),
        [("a b/c%20.csv", b"x")],
    )
