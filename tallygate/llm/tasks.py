"""Helpers for running Python UDFs on executors with bounded memory."""

from collections.abc import Callable
from functools import cached_property, partial
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from tallygate.runtime.shipping import ship_package

BATCH_BYTES = 2 << 20

_BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def prepare_workers(spark: SparkSession) -> None:
    """Ship the package to executors and limit the Arrow batch size unless already configured.

    Batches must be small because each row is a whole document, and the data derived from it can be
    many times larger.
    """
    ship_package(spark)
    if spark.conf.get(_BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF_KEY, BATCH_BYTES)


def make_row_udf(
    spark: SparkSession, return_type: str, func: Callable, *args: Any
) -> Callable[..., Column]:
    """Create a UDF that calls ``func(*args, *values)`` with each row's values.

    Rows are transferred in Arrow batches. ``args`` are broadcast, so their size must be bounded.
    """
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))
    return make_batch_udf(
        spark, return_type, _RowwiseAdapter, partial(func, *args), arrow_type
    )


def make_batch_udf(
    spark: SparkSession, return_type: str, factory: Callable[..., Callable], *args: Any
) -> Callable[..., Column]:
    """Create a UDF that passes Arrow arrays to the callable returned by ``factory(*args)``.

    ``args`` are broadcast, so their size must be bounded. Each worker creates the callable once and
    reuses it across tasks to benefit from its caches. Results must not depend on this reuse.
    """
    prepare_workers(spark)
    broadcast_func = spark.sparkContext.broadcast(
        _LazyFunction(partial(factory, *args))
    )

    def apply_to_batch(*columns: pa.Array) -> pa.Array:
        return broadcast_func.value.function(*columns)

    return F.arrow_udf(apply_to_batch, return_type)


class _LazyFunction:
    def __init__(self, factory: Callable[[], Callable]):
        self._make = factory

    @cached_property
    def function(self) -> Callable:
        return self._make()


class _RowwiseAdapter:
    def __init__(self, func: Callable, return_type: pa.DataType):
        self._function, self._returns = func, return_type

    def __call__(self, *columns: pa.Array) -> pa.Array:
        values = (column.to_pylist() for column in columns)
        return pa.array(list(map(self._function, *values)), self._returns)
