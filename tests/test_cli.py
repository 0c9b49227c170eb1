"""End-to-end CLI tests, from CSV ingestion to the published report export."""

import json

import pytest
from pyspark.sql import Row

from tallygate.cli import main
from tallygate.sources.catalog import get_table_properties
from tests.building import local_path
from tests.comparing import assert_same_rows


@pytest.fixture(autouse=True)
def _in_utc(configure):
    """Restore the shared session's time zone after each test, since CLI commands set it."""
    configure({"spark.sql.session.timeZone": "UTC"})


def test_report_workflow_from_ingestion_to_publication(spark, warehouse, tmp_path):
    layout = warehouse.layout

    def run_cli(*args: str):
        """Run a command with an empty catalog to simulate a new Spark application."""
        output_path = tmp_path / f"output{len(list(tmp_path.iterdir()))}"
        options = [f"--root={warehouse.root.path}", f"--output={output_path}"]
        for layer in warehouse.layers:
            namespace = getattr(layout, f"{layer}_namespace")
            options.append(f"--{layer}-namespace={namespace}")
            if spark.catalog.databaseExists(namespace):
                for table in spark.catalog.listTables(namespace):
                    object_type = "VIEW" if table.tableType == "VIEW" else "TABLE"
                    spark.sql(f"DROP {object_type} {namespace}.{table.name}")
        main([*map(str, args), *options])
        return (
            spark.read.parquet(str(output_path)).collect()
            if output_path.exists()
            else None
        )

    feed_path = tmp_path / "feed.csv"
    definitions_path = tmp_path / "reports.json"
    feed_path.write_text("step,type,amount\n1,DEBIT,2.5\n2,DEBIT,4\n")
    report = {
        "report_name": "Sums",
        "dimensions": ["type"],
        "measures": ["SUM(amount) AS total"],
    }
    definitions_path.write_text(
        json.dumps([report | {"description": "By type", "certify": True}])
    )

    run_cli("refresh", feed_path, definitions_path)
    (pending,) = run_cli("queue", "sql")
    run_cli("decide", "sql", "APPROVED", pending.id)
    run_cli("draft", definitions_path)
    assert_same_rows(
        run_cli("preview", "report", pending.id),
        [('{"type":"DEBIT","total":6.5}', None)],
    )
    view_name = f"{layout.gold_namespace}.vw_sums"
    assert spark.catalog.getTable(view_name).description == "By type"
    assert get_table_properties(spark, view_name)["quality"] == "certified"
    for source_args in ([], ["--definitions", definitions_path]):
        assert run_cli("report", "Sums", *source_args) == [Row(type="DEBIT", total=6.5)]
    (link,) = run_cli("links", "https://example.com")
    assert link.url.startswith("https://example.com/files/") and link.url.endswith(
        "_DRAFT.csv"
    )
    run_cli("decide", "report", "APPROVED", pending.id, "--by=controller")
    (published,) = run_cli("publish", "https://example.com")
    export_path = published.report_url.removeprefix("https://example.com/files/")
    (part_file,) = (local_path(warehouse.files.folder) / export_path).glob("part-*")
    assert part_file.read_text() == "type,total\nDEBIT,6.5\n"
    assert [row.verdict for row in run_cli("verify")] == ["ok", "ok"]


def test_queries_can_be_listed_and_run(small_dir, capsys):
    main(["list"])
    assert "daily_fraud_trend" in capsys.readouterr().out
    main(["query", "daily_fraud_trend", small_dir])
    assert "2020-01-02" in capsys.readouterr().out
