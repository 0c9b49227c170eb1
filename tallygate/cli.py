"""Governed reporting on payment data. Each command is one Spark application."""

import argparse
import getpass
import inspect
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallygate.functions.dates import resolve_run_time
from tallygate.operators.authoring import load_configured_model
from tallygate.operators.manifests import compute_artifact_checksums
from tallygate.operators.previews import preview_pending_sql, preview_pending_views
from tallygate.operators.publishing import draft_links
from tallygate.operators.report_sql import InvalidReport
from tallygate.operators.reports import build_report_from_definition
from tallygate.operators.reviews import build_report_review_queue, pending_sql_queue
from tallygate.plans.authoring import review_report, review_sql
from tallygate.plans.drafting import draft_reports
from tallygate.plans.loading import backfill_gold, merge_delivery
from tallygate.plans.publishing import publish_reports
from tallygate.plans.reading import fetch_report, review_drafts, verify_exports
from tallygate.plans.refresh import refresh
from tallygate.plans.views import (
    open_warehouse,
    publish_views,
    report_session,
    restore_views,
)
from tallygate.queries.index import discover_queries
from tallygate.runtime.dispatch import create_local_dataframe
from tallygate.runtime.sessions import build_session
from tallygate.schemas import (
    APPROVED,
    REJECTED,
    REPORT_STAGE,
    REVIEW_DECISIONS,
    SQL_STAGE,
)
from tallygate.sources.definition_files import read_definitions
from tallygate.sources.deliveries import read_delivery
from tallygate.sources.warehouse import Layout, Warehouse
from tallygate.streaming.alerts import raise_cashout_alerts
from tallygate.streaming.decisions import apply_new_decisions
from tallygate.streaming.distinct import append_distinct_payments
from tallygate.streaming.hourly_close import HourlyClose
from tallygate.streaming.layers import load_new_files
from tallygate.streaming.sessions import update_sessions
from tallygate.streaming.trend import update_daily_trend

_STREAMING_JOBS = {
    "files": load_new_files,
    "trend": update_daily_trend,
    "distinct": append_distinct_payments,
    "close": lambda warehouse, folder: HourlyClose(warehouse).catch_up(folder),
    "sessions": update_sessions,
    "alerts": raise_cashout_alerts,
    "decisions": apply_new_decisions,
}
_STAGES = (SQL_STAGE, REPORT_STAGE)
_BASE_URL_HELP = "the address under which the file store is served"


def main(arguments: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(arguments)
    result = options.command(options)
    if result is None:
        return
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(options.rows, truncate=False)


def _list(_options: argparse.Namespace) -> None:
    """List the ready-made queries."""
    for name, query in discover_queries().items():
        print(f"{name:28}{inspect.getdoc(query).splitlines()[0]}")


def _query(options: argparse.Namespace) -> DataFrame:
    """Run a ready-made query over a folder of Parquet tables."""
    return discover_queries()[options.name](_create_session(options), options.data)


def _setup(options: argparse.Namespace) -> None:
    """Create the namespaces and registries that do not exist yet."""
    _open_warehouse(options)


def _reset(options: argparse.Namespace) -> None:
    """Empty the layers and registries."""
    _open_warehouse(options).reset()


def _refresh(options: argparse.Namespace) -> None:
    """Replace the layers from CSV files and stage report SQL, or resume a stopped run."""
    warehouse = _open_warehouse(options)
    model = load_configured_model(warehouse.spark)
    tasks = refresh(
        warehouse,
        options.csv,
        options.definitions,
        infer_schema=options.infer_schema,
        model=model,
    )
    print("Ran", ", ".join(tasks))


def _merge(options: argparse.Namespace) -> None:
    """Add the new payments in CSV files to the layers."""
    warehouse = _open_warehouse(options)
    merge_delivery(warehouse, read_delivery(warehouse.spark, options.csv))


def _backfill(options: argparse.Namespace) -> None:
    """Rebuild a range of dates in gold, which must be stored by date."""
    backfill_gold(_open_warehouse(options), options.first, options.last)


def _stream(options: argparse.Namespace) -> None:
    """Run a streaming job over the files that arrived since its last run."""
    _STREAMING_JOBS[options.job](_open_warehouse(options), options.folder)


def _queue(options: argparse.Namespace) -> DataFrame:
    """Show what waits for an approval."""
    warehouse = _open_warehouse(options)
    if options.stage == SQL_STAGE:
        return pending_sql_queue(warehouse.sql_candidates.read()).orderBy(
            "queue_position"
        )
    return build_report_review_queue(warehouse.report_candidates.read()).orderBy(
        "queue_position"
    )


def _preview(options: argparse.Namespace) -> DataFrame:
    """Show the first rows of a pending query, or of the view behind a waiting draft."""
    warehouse = _open_warehouse(options)
    session = report_session(warehouse)
    is_chosen = F.col("id") == options.id
    if options.stage == SQL_STAGE:
        previews = preview_pending_sql(
            warehouse.sql_candidates.read().filter(is_chosen), session
        )
    else:
        reports = warehouse.report_candidates.read()
        previews = preview_pending_views(reports.filter(is_chosen), session)
    return previews.select(F.explode_outer("rows").alias("row"), "error")


def _links(options: argparse.Namespace) -> DataFrame:
    """Show a link to each draft file that awaits review."""
    return draft_links(
        _open_warehouse(options).report_candidates.read(), options.base_url
    )


def _changes(options: argparse.Namespace) -> DataFrame:
    """Compare the waiting drafts with the last published files."""
    warehouse = _open_warehouse(options)
    summary = review_drafts(warehouse, options.base_url, options.key_fields)
    return warehouse.draft_differences.read() if options.records else summary


def _decide(options: argparse.Namespace) -> DataFrame:
    """Approve or reject waiting rows."""
    warehouse = _open_warehouse(options)
    now = resolve_run_time(None)
    approver = options.by or getpass.getuser()
    rows = [
        (row_id, options.stage, options.status, approver, now) for row_id in options.ids
    ]
    review, registry = {
        SQL_STAGE: (review_sql, warehouse.sql_candidates),
        REPORT_STAGE: (review_report, warehouse.report_candidates),
    }[options.stage]
    review(warehouse, create_local_dataframe(warehouse.spark, rows, REVIEW_DECISIONS))
    decided = registry.read().filter(F.col("id").isin(options.ids))
    return decided.select("id", "report_name", "status")


def _views(options: argparse.Namespace) -> DataFrame:
    """Publish the approved SQL as catalog views."""
    warehouse = _open_warehouse(options)
    return publish_views(
        warehouse, read_definitions(warehouse.spark, options.definitions)
    )


def _restore(options: argparse.Namespace) -> DataFrame:
    """Define the views anew from their snapshots."""
    return restore_views(_open_warehouse(options), options.as_of)


def _report(options: argparse.Namespace) -> DataFrame:
    """Give the whole result of one report, from its approved SQL or from its definition."""
    warehouse = _open_warehouse(options)
    if options.definitions is None:
        return fetch_report(warehouse, options.name).result
    live = read_definitions(warehouse.spark, options.definitions)
    definition = live.filter(F.col("report_name") == options.name).first()
    if definition is None:
        raise InvalidReport(f"No report named {options.name!r} is defined")
    return build_report_from_definition(
        report_session(warehouse), definition, warehouse.layout.gold_table
    )


def _draft(options: argparse.Namespace) -> DataFrame:
    """Write views, CSV drafts and manifests for newly approved SQL."""
    warehouse = _open_warehouse(options)
    definitions = read_definitions(warehouse.spark, options.definitions)
    return draft_reports(warehouse, definitions, redraft=options.redraft)


def _publish(options: argparse.Namespace) -> DataFrame:
    """Promote approved drafts and queue their notifications."""
    published = publish_reports(
        _open_warehouse(options),
        options.base_url,
        default_recipient=options.default_recipient,
    )
    return published.select("id", "report_name", "report_url")


def _files(options: argparse.Namespace) -> DataFrame:
    """List the exported files with their checksums."""
    return compute_artifact_checksums(_open_warehouse(options).files.scan())


def _verify(options: argparse.Namespace) -> DataFrame:
    """Check the exported files against their manifests."""
    return verify_exports(_open_warehouse(options))


def _unused(options: argparse.Namespace) -> None:
    """List the folders of earlier table contents, which can go once no job uses them."""
    for table in _open_warehouse(options).stored_tables():
        for folder in table.unused_folders():
            print(folder.qualified)


def _create_session(options: argparse.Namespace) -> SparkSession:
    return build_session(dict(setting.split("=", 1) for setting in options.conf))


def _open_warehouse(options: argparse.Namespace) -> Warehouse:
    layout = Layout(
        **{field.name: getattr(options, field.name) for field in fields(Layout)}
    )
    return open_warehouse(_create_session(options), options.root, layout)


def _build_parent_parsers() -> tuple[argparse.ArgumentParser, argparse.ArgumentParser]:
    """The options of every command, and those of the commands that open a warehouse."""
    general = argparse.ArgumentParser(add_help=False)
    general.add_argument(
        "--conf", action="append", default=[], help="Spark setting, KEY=VALUE"
    )
    general.add_argument(
        "--rows", type=int, default=50, help="how many result rows to show"
    )
    general.add_argument(
        "--output", help="write the whole result to this new Parquet folder"
    )

    stored = argparse.ArgumentParser(add_help=False, parents=[general])
    stored.add_argument("--root", required=True, help="the warehouse's folder")
    for field in fields(Layout):
        action = "store_true" if field.type is bool else "store"
        flag = "--" + field.name.replace("_", "-")
        stored.add_argument(flag, action=action, default=field.default)
    return general, stored


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tallygate", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    general, stored = _build_parent_parsers()

    def add(
        run: Callable, shared: argparse.ArgumentParser = stored
    ) -> argparse.ArgumentParser:
        name = run.__name__.lstrip("_")
        summary = run.__doc__
        command = commands.add_parser(
            name, help=summary, description=summary, parents=[shared]
        )
        command.set_defaults(command=run)
        return command

    add(_setup)
    command = add(_refresh)
    command.add_argument("csv", help="the folder of delivered files")
    command.add_argument("definitions", help="the JSON file of report definitions")
    command.add_argument(
        "--infer-schema", action="store_true", help="load any columns, unchecked"
    )
    add(_merge).add_argument("csv", help="the folder of delivered files")
    command = add(_backfill)
    command.add_argument("first", type=date.fromisoformat)
    command.add_argument("last", type=date.fromisoformat)
    command = add(_stream)
    command.add_argument("job", choices=_STREAMING_JOBS)
    command.add_argument("folder", help="the watched folder")
    add(_queue).add_argument("stage", choices=_STAGES)
    command = add(_preview)
    command.add_argument("stage", choices=_STAGES)
    command.add_argument("id")
    add(_links).add_argument("base_url", help=_BASE_URL_HELP)
    command = add(_changes)
    command.add_argument("base_url", help=_BASE_URL_HELP)
    command.add_argument(
        "key_fields", type=int, help="how many leading fields name a record"
    )
    command.add_argument(
        "--records", action="store_true", help="give the records, not counts"
    )
    command = add(_decide)
    command.add_argument("stage", choices=_STAGES)
    command.add_argument("status", choices=(APPROVED, REJECTED))
    command.add_argument("ids", nargs="+")
    command.add_argument("--by", help="who decides, if not the logged-in user")
    add(_views).add_argument("definitions", help="the JSON file of report definitions")
    add(_restore).add_argument(
        "--as-of", type=datetime.fromisoformat, help="use earlier snapshots"
    )
    command = add(_report)
    command.add_argument("name")
    command.add_argument("--definitions", help="compute it from this JSON file instead")
    command = add(_draft)
    command.add_argument("definitions", help="the JSON file of report definitions")
    command.add_argument(
        "--redraft", action="store_true", help="include tracked reports"
    )
    command = add(_publish)
    command.add_argument("base_url", help=_BASE_URL_HELP)
    command.add_argument(
        "--default-recipient", help="whom to tell if a report names nobody"
    )
    add(_files)
    add(_verify)
    add(_unused)
    add(_reset)
    add(_list, general)
    command = add(_query, general)
    command.add_argument("name", choices=discover_queries(), metavar="name")
    command.add_argument("data", help="the folder of the tables")
    return parser
