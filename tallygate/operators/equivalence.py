"""Check whether a generated query returns the same results as its report's template query."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, NumericType

from tallygate.functions.names import rename_columns_by_position
from tallygate.functions.sql_text import build_template_query
from tallygate.operators.lookups import LookupTable
from tallygate.operators.ordering import add_row_numbers
from tallygate.operators.report_sql import ReportSession
from tallygate.runtime.dispatch import create_local_dataframe, iter_distinct_rows
from tallygate.runtime.scratch import materialize, allocate_scratch_folder
from tallygate.schemas import (
    DOUBLE,
    GOLD_TABLE,
    INT,
    LONG,
    STRING,
    STRING_ARRAY,
    build_schema,
)

RELATIVE_TOLERANCE = 1e-9

# Common schema for all results: each column goes in labels or numbers, with null in the other array.
_NORMALIZED_ROW_SCHEMA = build_schema(
    query=INT, serial=LONG, labels=STRING_ARRAY, numbers=ArrayType(DOUBLE)
)
_PAIR_SCHEMA = build_schema(expected=INT, actual=INT)
_VERDICT_SCHEMA = build_schema(
    template_sql=STRING, generated_sql=STRING, verdict=STRING
)


@dataclass(frozen=True)
class _QueryResult:
    query: int
    path: str
    shape: tuple[int, int]


def check_sql_equivalence(
    candidates: DataFrame, active_definitions: DataFrame, session: ReportSession
) -> DataFrame:
    """Return a ``verdict`` per candidate: ``no_template``, ``invalid``, ``same`` or ``different``.

    Results are the same if they are equal as multisets of rows. Columns are matched by position,
    and numbers of any type are compared within a relative tolerance. Each distinct query runs
    once, and results are compared on the cluster regardless of size.
    """
    spark = candidates.sparkSession
    templates = active_definitions.select(
        "report_name", build_template_query(GOLD_TABLE).alias("template_sql")
    )
    joined = LookupTable(templates, "report_name").attach_to(candidates, "id")
    joined = joined.fillna("", ["template_sql", "generated_sql"])
    sql_pairs = [
        tuple(row)
        for row in iter_distinct_rows(joined, "template_sql", "generated_sql")
    ]
    results = _materialize_query_results(
        {sql for pair in sql_pairs if pair[0] for sql in pair}, session
    )
    comparable_pairs = {
        (results[template_sql], results[generated_sql])
        for template_sql, generated_sql in sql_pairs
        if template_sql in results and generated_sql in results
    }
    equal_pairs = _find_equal_pairs(spark, comparable_pairs)

    def get_verdict(template_sql: str, generated_sql: str) -> str:
        if template_sql not in results:
            return "no_template"
        if generated_sql not in results:
            return "invalid"
        return (
            "same"
            if (results[template_sql], results[generated_sql]) in equal_pairs
            else "different"
        )

    verdicts = create_local_dataframe(
        spark, ((*pair, get_verdict(*pair)) for pair in sql_pairs), _VERDICT_SCHEMA
    )
    return joined.join(verdicts, ["template_sql", "generated_sql"]).select(
        "id", "report_name", "verdict"
    )


def _materialize_query_results(
    queries: set[str], session: ReportSession
) -> dict[str, _QueryResult]:
    """Run each query and write its result to scratch storage, omitting invalid queries."""
    folder = allocate_scratch_folder(session.spark, "results")
    query_ids = {sql: query_id for query_id, sql in enumerate(sorted(queries))}

    def write_result(sql: str) -> _QueryResult:
        result = session.query(sql)
        query_id = query_ids[sql]
        observation = Observation()
        path = (folder / str(query_id)).path
        _normalize_result(result, query_id).observe(
            observation, F.count("*").alias("rows")
        ).write.parquet(path)
        return _QueryResult(
            query_id, path, shape=(observation.get["rows"], len(result.columns))
        )

    attempts = session.attempt_each(query_ids, write_result)
    return {attempt.subject: attempt.result for attempt in attempts if attempt.result}


def _normalize_result(result: DataFrame, query_id: int) -> DataFrame:
    renamed = rename_columns_by_position(result)
    labels, numbers = [], []
    for field in renamed.schema:
        is_numeric = isinstance(field.dataType, NumericType)
        labels.append((F.lit(None) if is_numeric else F.col(field.name)).cast("string"))
        numbers.append(
            (F.col(field.name) if is_numeric else F.lit(None)).cast("double")
        )
    return renamed.select(
        F.lit(query_id).alias("query"),
        F.monotonically_increasing_id().alias("serial"),
        F.array(*labels).alias("labels"),
        F.array(*numbers).alias("numbers"),
    )


def _find_equal_pairs(
    spark: SparkSession, pairs: set[tuple[_QueryResult, _QueryResult]]
) -> set[tuple[_QueryResult, _QueryResult]]:
    """Return the equal pairs, found by sorting same-shape results and comparing them row by row."""
    same_shape_pairs = {
        (left, right) for left, right in pairs if left.shape == right.shape
    }
    pairs_to_compare = {
        (left.query, right.query): (left, right)
        for left, right in same_shape_pairs
        if left != right
    }
    if not pairs_to_compare:
        return same_shape_pairs

    paths = {result.path for pair in pairs_to_compare.values() for result in pair}
    # Sort at single precision first, so rounding error in one column does not take precedence over the next.
    sort_keys = ["labels", F.col("numbers").cast("array<float>"), "numbers", "serial"]
    ranked = add_row_numbers(
        spark.read.schema(_NORMALIZED_ROW_SCHEMA).parquet(*paths), ["query"], sort_keys
    )
    ranked = materialize(
        ranked.select("query", "position", "labels", "numbers"), "ranked-results"
    )

    def select_join_side(name: str) -> DataFrame:
        row = F.struct("labels", "numbers").alias(f"{name}_row")
        return ranked.select(F.col("query").alias(name), "position", row)

    expected = F.col("expected_row")
    actual = F.col("actual_row")
    is_close = F.zip_with(expected["numbers"], actual["numbers"], _is_close)
    mismatches = (
        create_local_dataframe(spark, pairs_to_compare, _PAIR_SCHEMA)
        .join(select_join_side("expected"), "expected")
        .join(select_join_side("actual"), ["actual", "position"])
        .filter(
            (expected["labels"] != actual["labels"]) | F.array_contains(is_close, False)
        )
    )
    return same_shape_pairs - {
        pairs_to_compare[tuple(row)]
        for row in iter_distinct_rows(mismatches, "expected", "actual")
    }


def _is_close(left: Column, right: Column) -> Column:
    is_within_tolerance = F.abs(left - right) <= RELATIVE_TOLERANCE * F.least(
        F.abs(left), F.abs(right)
    )
    return left.eqNullSafe(right) | F.coalesce(is_within_tolerance, F.lit(False))
