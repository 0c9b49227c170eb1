"""The tables and file store of a single deployment."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallygate import schemas
from tallygate.runtime.folders import Folder
from tallygate.sources.catalog import create_namespace
from tallygate.sources.file_store import FileStore
from tallygate.sources.runs import JobRun
from tallygate.sources.tables import Table


@dataclass(frozen=True)
class Layout:
    """Catalog names and partitioning options for the warehouse.

    Partitioning the gold table by date adds a shuffle to each refresh, but enables partition
    pruning for reports over a few days and allows individual dates to be rebuilt.

    To run report SQL that uses three-part table names, set ``catalog_alias`` to the catalog it
    references.
    """

    bronze_namespace: str = "kyc_bronze"
    silver_namespace: str = "kyc_silver"
    gold_namespace: str = "kyc_gold"
    bronze_table: str = "payments_raw"
    silver_table: str = "transactions_clean"
    gold_table: str = schemas.GOLD_TABLE
    sql_registry: str = "sql_candidates"
    report_registry: str = "report_candidates"
    catalog_alias: str = ""
    gold_by_date: bool = False

    @property
    def namespaces(self) -> set[str]:
        return {self.bronze_namespace, self.silver_namespace, self.gold_namespace}


class Warehouse:
    """The medallion layers, registries, audit tables and exported files stored under ``root``."""

    def __init__(self, spark: SparkSession, root: str, layout: Layout | None = None):
        self.spark = spark
        self.root = Folder(spark, root)
        self.layout = layout = layout or Layout()
        self.files = FileStore(self.root / "files")

        self.bronze = Table(
            self.root, layout.bronze_namespace, layout.bronze_table, schemas.BRONZE
        )
        self.silver = Table(
            self.root, layout.silver_namespace, layout.silver_table, schemas.SILVER
        )
        self.gold = self.report_table(
            layout.gold_table, schemas.GOLD, "date" if layout.gold_by_date else None
        )
        self.quarantine = self.restricted_table("quarantine", schemas.QUARANTINE)
        self.sql_candidates = self.report_table(
            layout.sql_registry, schemas.SQL_CANDIDATES
        )
        self.report_candidates = self.report_table(
            layout.report_registry, schemas.REPORT_CANDIDATES
        )
        self.view_snapshots = self.report_table(
            "view_snapshots", schemas.VIEW_SNAPSHOTS
        )
        self.outbox = self.report_table("outbox", schemas.OUTBOX)
        self.failures = self.report_table("failures", schemas.FAILURES)
        self.draft_differences = self.report_table(
            "draft_differences", schemas.DRAFT_DIFFERENCES
        )

    @property
    def layers(self) -> dict[str, Table]:
        return {"bronze": self.bronze, "silver": self.silver, "gold": self.gold}

    @property
    def registries(self) -> dict[str, Table]:
        return {
            "sql_candidates": self.sql_candidates,
            "report_candidates": self.report_candidates,
        }

    def report_table(
        self, name: str, schema: StructType, partition_by: str | None = None
    ) -> Table:
        """Return a table in the gold namespace, which must not contain account names."""
        return Table(self.root, self.layout.gold_namespace, name, schema, partition_by)

    def restricted_table(
        self, name: str, schema: StructType, partition_by: str | None = None
    ) -> Table:
        """Return a table in the bronze namespace, the only one allowed to contain account names."""
        return Table(
            self.root, self.layout.bronze_namespace, name, schema, partition_by
        )

    def stored_tables(self) -> list[Table]:
        """List every persisted table, including those added by other jobs such as streams."""
        known_tables = {
            table.name: table
            for table in vars(self).values()
            if isinstance(table, Table)
        }
        discovered_tables = (
            Table(self.root, namespace, name, StructType())
            for namespace in self.layout.namespaces
            for name in (self.root / namespace).data_names()
        )
        return [
            known_tables.get(table.name, table)
            for table in discovered_tables
            if table.is_stored()
        ]

    def bootstrap(self) -> None:
        """Create the namespaces and both registries if missing, preserving existing data.

        All persisted tables are re-registered and their pending commits are resumed, so this also
        recovers a warehouse after a failure or in a session with a non-persistent catalog.
        """
        for namespace in self.layout.namespaces:
            create_namespace(self.root, namespace)
        for table in {*self.registries.values(), *self.stored_tables()}:
            table.create()

    def reset(self) -> None:
        """Truncate the layers and registries, preserving schemas, views, audit tables and files."""
        for table in (self.layers | self.registries).values():
            table.clear()
        # Mark interrupted runs as finished so they are not resumed against truncated tables.
        for job in (self.root / "runs").data_names():
            self.current_run(job).finish()

    def current_run(self, job: str) -> JobRun:
        """Return the job's unfinished run, or start a new one."""
        return JobRun(self.root / "runs", job)

    def record_failures(
        self,
        job: str,
        results_df: DataFrame,
        subject_column: str,
        now: datetime,
        *,
        once: bool = False
    ) -> None:
        """Append rows with an ``error`` to the failures table, identified by ``subject_column``.

        If ``once`` is set, failures already recorded for this job are skipped.
        """
        failures_df = results_df.filter(F.col("error").isNotNull()).select(
            F.lit(job).alias("job"),
            F.col(subject_column).alias("subject"),
            "error",
            F.lit(now).alias("recorded_at"),
        )
        if once:
            self.failures.append_missing(failures_df, key=["job", "subject", "error"])
        else:
            self.failures.append(failures_df)
