"""Plain Python reference helpers over a data folder's tables, with report SQL run by DuckDB."""

import re
from dataclasses import dataclass
from functools import cache

import duckdb

from tallygate.queries.shared_sql import GOLD_CTE
from tests.comparing import connect_duckdb


@dataclass(frozen=True)
class Answer:
    columns: list[str]
    rows: list[tuple]


@cache
def rows_of(data_dir: str, table: str) -> list[dict]:
    relation = connect_duckdb(data_dir).sql(f"FROM {table}")
    return [
        dict(zip(relation.columns, row, strict=True)) for row in relation.fetchall()
    ]


@cache
def answer(data_dir: str, sql: str | None) -> Answer | None:
    """Run ``sql`` against the gold layer, returning None unless it is a single valid query."""
    connection = connect_duckdb(data_dir)
    connection.execute(f"CREATE VIEW customer_enriched AS WITH {GOLD_CTE} FROM gold")
    try:
        relation = connection.sql(f"SELECT * FROM ({(sql or '').rstrip(';')}\n)")
        return Answer([name.lower() for name in relation.columns], relation.fetchall())
    except duckdb.Error:
        return None


def get_active_definitions(data_dir: str) -> dict[str, dict]:
    entries = sorted(
        rows_of(data_dir, "report_definitions"), key=lambda entry: entry["pos"]
    )
    return {entry["report_name"]: entry for entry in entries if entry["report_name"]}


def get_rows_with_status(data_dir: str, table: str, status: str) -> list[dict]:
    """Return the registry rows with the given status, oldest first."""
    return sort_by_created_at(
        row for row in rows_of(data_dir, table) if row["status"] == status
    )


def sort_by_created_at(rows) -> list[dict]:
    return sorted(rows, key=lambda row: (row["created_at"], row["id"]))


def get_approved_candidates(data_dir: str) -> list[dict]:
    rows = get_rows_with_status(data_dir, "sql_candidates", "APPROVED")
    return [row for row in rows if row["report_name"] and row["generated_sql"]]


def items(definition: dict, key: str) -> list[str]:
    return [item for item in definition.get(key) or [] if item is not None]


def build_template_sql(definition: dict) -> str | None:
    dimensions = items(definition, "dimensions")
    measures = items(definition, "measures")
    if not measures:
        return None
    sql = f"SELECT {', '.join(dimensions + measures)} FROM customer_enriched"
    if definition.get("filters"):
        sql += f" WHERE {definition['filters']}"
    return f"{sql} GROUP BY {', '.join(dimensions)}" if dimensions else sql


def slugify(report_name: str) -> str:
    return re.sub("[- /]", "_", report_name.lower())


def is_simple_identifier(name: str | None) -> bool:
    return bool(re.fullmatch("[a-z0-9_]+", name or ""))


def export_format(data_dir: str, report_name: str) -> str:
    export_format = (
        get_active_definitions(data_dir).get(report_name, {}).get("export_format")
    )
    return export_format.lower() if export_format else "csv"


def compute_report_measures(
    data_dir: str, report_name: str, null_placeholder: str
) -> list[tuple]:
    """Return a report as (name, group key, measure, value) rows, or [] if it cannot be computed."""
    definition = get_active_definitions(data_dir)[report_name]
    result = answer(data_dir, build_template_sql(definition))
    num_dimensions = len(items(definition, "dimensions"))
    return [
        (
            report_name,
            "|".join(
                null_placeholder if label is None else str(label)
                for label in row[:num_dimensions]
            ),
            measure,
            None if value is None else float(value),
        )
        for row in (result.rows if result else [])
        for measure, value in zip(
            result.columns[num_dimensions:], row[num_dimensions:], strict=True
        )
    ]
