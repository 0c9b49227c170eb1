"""Checking and running report SQL, which comes from a model or a person and is not trusted."""

import re
import uuid
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from typing import Generic, TypeVar

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException, UnknownException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tallygate.functions.names import rename_columns_by_position
from tallygate.functions.sql_text import quote_name, strip_catalog_prefix
from tallygate.functions.text import is_non_empty
from tallygate.runtime.dispatch import (
    observe_aggregates,
    create_local_dataframe,
    map_concurrently,
    iter_distinct_rows,
)
from tallygate.runtime.sessions import create_child_session
from tallygate.schemas import DOUBLE, GOLD_TABLE, INT, LONG, STRING, build_schema

T = TypeVar("T")
R = TypeVar("R")

_SANDBOX_SETTINGS = {
    # A query may read neither arbitrary files nor, as ${...}, settings and the environment.
    "spark.sql.runSQLOnFiles": "false",
    "spark.sql.variable.substitute": "false",
    # Views are created with a list of column names, so their queries need no aliases.
    "spark.sql.legacy.allowAutoGeneratedAliasForView": "true",
}
# Nodes of an analysed plan that would run a shell command or a Java method.
_CODE_EXECUTION_PATTERN = re.compile(
    r'"class":"[\w.]+\.(?:ScriptTransformation|CallMethodViaReflection)"'
)
# The namespace of each catalog table or view in an analysed plan, and tables of other catalogs.
_NAMESPACE_PATTERN = re.compile(
    r'\.TableIdentifier","table":"(?:[^"\\]|\\.)*","database":"([^"]*)"'
)
_EXTERNAL_CATALOG_PATTERN = re.compile(r'"class":"[\w.]+\.DataSourceV2Relation"')
# The SQLSTATE classes for unsupported features, cardinality, bad data and bad syntax.
_QUERY_ERROR_PATTERN = re.compile(r"SQLSTATE: (?:0A|21|22|42)")

_CONTROL_TOTALS_SCHEMA = build_schema(
    id=STRING,
    error=STRING,
    position=INT,
    column_name=STRING,
    row_count=LONG,
    filled_count=LONG,
    total=DOUBLE,
)


class InvalidReport(ValueError):
    """The text or definition is not a single read-only query."""


@dataclass(frozen=True)
class ReportOutcome(Generic[T, R]):
    """What became of one report: a ``result``, or else the ``error`` that stopped it."""

    subject: T
    result: R | None = None
    error: str | None = None


class ReportSession:
    """A session of its own in which report SQL finds gold under its unqualified name.

    The checks keep statements from changing anything, and from reading tables outside the gold
    namespace, which is what keeps account names out of reports.
    """

    def __init__(
        self, spark: SparkSession, namespace: str = "", catalog_alias: str = ""
    ):
        self.spark = create_child_session(spark, _SANDBOX_SETTINGS)
        self._catalog_alias = catalog_alias
        self._readable = {namespace.lower()}
        if namespace:
            self.spark.sql(f"USE {quote_name(namespace)}")

    @classmethod
    def over(cls, gold: DataFrame, table: str = GOLD_TABLE) -> "ReportSession":
        """A session in which ``table`` stands for a DataFrame, so gold need not be stored."""
        session = cls(gold.sparkSession)
        handover = f"gold_{uuid.uuid4().hex}"
        gold.createGlobalTempView(handover)
        shared = session.spark.conf.get("spark.sql.globalTempDatabase")
        session.spark.table(f"{shared}.{handover}").createTempView(table)
        session.spark.catalog.dropGlobalTempView(handover)
        session._readable = _extract_plan_sources(
            _get_analyzed_plan_json(session.spark.table(table))
        )
        return session

    def localized(self, text: str) -> str:
        """``text`` without the other name, if there is one, by which it knows Spark's catalog."""
        return (
            strip_catalog_prefix(text, self._catalog_alias)
            if self._catalog_alias
            else text
        )

    def query(self, text: str | None) -> DataFrame:
        """The result of ``text``, not yet run. Anything but one read-only query raises."""
        if not text:
            raise InvalidReport("There is no SQL text")
        text = self.localized(text)
        # spark.sql runs a command at once. The grammar admits nothing but a query as a view's body,
        # and explaining the statement does not run it.
        self.spark.sql(f"EXPLAIN CREATE TEMPORARY VIEW report AS {text}")
        return self.checked(self.spark.sql(text))

    def checked(self, result: DataFrame) -> DataFrame:
        """``result`` itself, however it was built, unless running it would break the rules."""
        plan = _get_analyzed_plan_json(result)
        if _CODE_EXECUTION_PATTERN.search(plan):
            raise InvalidReport("A report may not run scripts or Java methods")
        if forbidden := _extract_plan_sources(plan) - self._readable:
            raise InvalidReport(
                f"A report may not read from {', '.join(sorted(forbidden))}"
            )
        return result

    def view(self, name: str | None) -> DataFrame:
        """The rows of the catalog view with exactly this name. A table's name is refused."""
        found = self.spark.catalog.getTable(quote_name(name)) if name else None
        if found is None or found.name != name or found.tableType != "VIEW":
            raise InvalidReport(f"There is no view named {name!r}")
        return self.checked(self.spark.table(quote_name(name)))

    def attempt_each(
        self, subjects: Iterable[T], action: Callable[[T], R]
    ) -> list[ReportOutcome[T, R]]:
        """Apply ``action`` to many reports at once. A report that is at fault stops no other.

        Trouble with the cluster is not a report's fault, and is raised.
        """

        def attempt(subject: T) -> ReportOutcome[T, R]:
            try:
                return ReportOutcome(subject, result=action(subject))
            except (Py4JJavaError, UnknownException) as error:
                faults = [
                    line
                    for line in str(error).splitlines()
                    if _QUERY_ERROR_PATTERN.search(line)
                ]
                if not faults:
                    raise
                return ReportOutcome(subject, error=faults[0])
            except (InvalidReport, PySparkException) as error:
                return ReportOutcome(
                    subject, error=str(error).strip().partition("\n")[0]
                )

        return map_concurrently(self.spark, attempt, subjects)


def evaluate_and_count(result: DataFrame) -> int:
    """Count rows while computing every column, so that an error in any of them shows."""
    return observe_aggregates(rename_columns_by_position(result), size=F.count("*"))[
        "size"
    ]


def compute_control_totals(candidates: DataFrame, session: ReportSession) -> DataFrame:
    """Run each distinct ``generated_sql`` in full, and count and sum every column of its result.

    A text goes by the smallest ``id`` that holds it. One that fails gives a single row at position
    0 with its ``error``.
    """
    texts = (
        candidates.filter(is_non_empty("generated_sql"))
        .groupBy("generated_sql")
        .agg(F.min("id").alias("id"))
    )
    attempts = session.attempt_each(
        iter_distinct_rows(texts, "id", "generated_sql"),
        lambda row: _compute_column_totals(session.query(row.generated_sql)),
    )
    rows = (
        (attempt.subject.id, attempt.error, *totals)
        for attempt in attempts
        for totals in attempt.result or [(0, None, None, None, None)]
    )
    return create_local_dataframe(candidates.sparkSession, rows, _CONTROL_TOTALS_SCHEMA)


def _get_analyzed_plan_json(result: DataFrame) -> str:
    return result._jdf.queryExecution().analyzed().toJSON()


def _extract_plan_sources(plan: str) -> set[str]:
    namespaces = {namespace.lower() for namespace in _NAMESPACE_PATTERN.findall(plan)}
    return namespaces | (
        {"another catalog"} if _EXTERNAL_CATALOG_PATTERN.search(plan) else set()
    )


def _compute_column_totals(result: DataFrame) -> list[tuple]:
    def figures(name: str, is_number: bool) -> Column:
        total = (
            F.sum(F.col(name).cast("double"))
            if is_number
            else F.lit(None).cast("double")
        )
        return F.struct(F.count(name).alias("filled"), total.alias("total"))

    plain = rename_columns_by_position(result)
    row_count, *columns = plain.agg(
        F.count("*"),
        *(
            figures(field.name, isinstance(field.dataType, NumericType))
            for field in plain.schema
        ),
    ).first()
    return [
        (position, name.lower(), row_count, column.filled, column.total)
        for position, (name, column) in enumerate(
            zip(result.columns, columns, strict=True), 1
        )
    ]
