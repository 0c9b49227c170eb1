"""Helpers for submitting one Spark job per report.

Only the driver can issue SQL and DDL, so the distinct statements have to be fetched to it. The
rows that those statements read and produce stay on the executors.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

T = TypeVar("T")
R = TypeVar("R")

MAX_CONCURRENT_JOBS = 8


def iter_distinct_rows(df: DataFrame, *columns: str) -> Iterator[Row]:
    """Iterate over the distinct values of ``columns``, fetching one partition at a time."""
    return df.select(*columns).distinct().toLocalIterator(prefetchPartitions=True)


def map_concurrently(
    spark: SparkSession, action: Callable[[T], R], items: Iterable[T]
) -> list[R]:
    """Apply ``action`` to each item in a thread pool so that the Spark jobs run concurrently."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        # Each call needs its own copy of the thread's Spark local properties and context variables.
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent actions concurrently and return their results in order."""
    return map_concurrently(spark, lambda action: action(), actions)


def run_through(df: DataFrame) -> None:
    """Evaluate every row and column for side effects only, by writing to the noop sink."""
    df.write.format("noop").mode("append").save()


def observe_aggregates(df: DataFrame, **aggregates: Column) -> dict[str, Any]:
    """Evaluate ``df`` with ``run_through`` and return the named aggregates from the same pass."""
    observation = Observation()
    agg_exprs = (aggregate.alias(name) for name, aggregate in aggregates.items())
    run_through(df.observe(observation, *agg_exprs))
    return observation.get


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a DataFrame from driver-side rows that has a known size and needs no Python worker."""
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
