"""Scheduled refresh job: ingest delivered CSV files and stage report SQL for review."""

from datetime import datetime

from tallygate.operators.authoring import Model
from tallygate.plans.authoring import stage_report_sql
from tallygate.plans.loading import build_gold, build_silver, load_bronze, load_delivery
from tallygate.sources.definition_files import read_definitions
from tallygate.sources.deliveries import read_trusted_csv
from tallygate.sources.warehouse import Warehouse

TASKS = ("bronze", "silver", "gold", "generate")


def refresh(
    warehouse: Warehouse,
    csv_folder: str,
    definitions_file: str,
    *,
    infer_schema: bool = False,
    model: Model | None = None,
    user: str | None = None,
    now: datetime | None = None,
    stop_after: str = TASKS[-1],
) -> list[str]:
    """Rebuild bronze, silver and gold, then stage report SQL. Returns the tasks this call ran.

    If a run fails or ends early at ``stop_after``, the next call resumes it and skips the
    completed tasks. With ``infer_schema``, the files are loaded as is, with whatever columns they
    have, instead of being validated against the payment schema.
    """
    spark = warehouse.spark
    run = warehouse.current_run("refresh")

    def ingest_csv() -> None:
        if infer_schema:
            load_bronze(warehouse, read_trusted_csv(spark, csv_folder), now)
        else:
            load_delivery(warehouse, csv_folder, now)

    def generate_report_sql() -> None:
        definitions = read_definitions(spark, definitions_file)
        stage_report_sql(
            warehouse, definitions, model=model, user=user, now=now, token=run.token
        )

    task_handlers = {
        "bronze": ingest_csv,
        "silver": lambda: build_silver(warehouse),
        "gold": lambda: build_gold(warehouse),
        "generate": generate_report_sql,
    }
    pending_tasks = [
        task for task in TASKS[: TASKS.index(stop_after) + 1] if not run.is_done(task)
    ]
    for task in pending_tasks:
        task_handlers[task]()
        run.mark_done(task)
    if run.is_done(TASKS[-1]):
        run.finish()
    return pending_tasks
