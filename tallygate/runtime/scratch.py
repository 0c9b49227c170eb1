"""Materialization of intermediate results in the cluster's shared checkpoint folder.

Materialized data survives executor loss, so it truncates lineage safely and pins values that must
not be recomputed. It also gives Spark accurate size statistics, so only small data is broadcast.
"""

import tempfile
import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tallygate.runtime.folders import Folder, TemporaryFolder

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_application_folders: dict[tuple[str, str], Folder] = {}
_materialized_folders: WeakKeyDictionary[DataFrame, TemporaryFolder] = (
    WeakKeyDictionary()
)
_scope_folders: ContextVar[list[TemporaryFolder]] = ContextVar("scratch scope")
_lock = threading.Lock()


def allocate_scratch_folder(spark: SparkSession, label: str) -> TemporaryFolder:
    """Return a new path shared by all executors, kept until its scope or the application ends."""
    with _lock:
        root = _get_scratch_root(spark)
        key = (spark.sparkContext.applicationId, root)
        if key not in _application_folders:
            _application_folders[key] = TemporaryFolder(
                Folder(spark, root), "tallygate"
            )
            _application_folders[key].keep_until_exit()
    folder = TemporaryFolder(Folder(spark, _application_folders[key].path), label)
    _scope_folders.get([]).append(folder)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders allocated inside the ``with`` block when it exits."""
    token = _scope_folders.set(allocated_folders := [])
    try:
        yield
    finally:
        _scope_folders.reset(token)
        for folder in allocated_folders:
            folder.remove()


def materialize(
    rows: DataFrame, label: str, compression: str | None = None
) -> DataFrame:
    """Write ``rows`` to scratch storage and return a DataFrame that reads the written files."""
    return _store(rows, allocate_scratch_folder(rows.sparkSession, label), compression)


def materialize_scoped(
    spark: SparkSession, build_fn: Callable[[], DataFrame], label: str
) -> DataFrame:
    """Materialize the result of ``build_fn`` and delete its intermediate scratch data."""
    folder = allocate_scratch_folder(spark, label)
    with scratch_scope():
        return _store(build_fn(), folder)


def materialize_with_shuffle_cleanup(rows: DataFrame, label: str) -> DataFrame:
    """Materialize ``rows`` and have Spark delete the query's shuffle files as soon as it ends."""
    conf = rows.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_KEY)
    conf.set(_SHUFFLE_CLEANUP_KEY, True)
    try:
        return materialize(rows, label)
    finally:
        conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)


def release_materialized(*dfs: DataFrame) -> None:
    """Delete the files backing materialized DataFrames, which must not be read afterwards."""
    for df in dfs:
        _materialized_folders.pop(df).remove()


def materialize_with_aggregates(
    rows: DataFrame, label: str, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows`` and compute the named aggregates in the same pass."""
    observation = Observation()
    agg_exprs = (aggregate.alias(name) for name, aggregate in aggregates.items())
    return materialize(rows.observe(observation, *agg_exprs), label), observation.get


def materialize_with_count(rows: DataFrame, label: str) -> tuple[DataFrame, int]:
    """Materialize ``rows`` and count them in the same pass."""
    materialized_df, metrics = materialize_with_aggregates(
        rows, label, size=F.count("*")
    )
    return materialized_df, metrics["size"]


def _store(
    rows: DataFrame, folder: TemporaryFolder, compression: str | None = None
) -> DataFrame:
    rows.write.parquet(folder.path, compression=compression)
    materialized_df = rows.sparkSession.read.schema(rows.schema).parquet(folder.path)
    _materialized_folders[materialized_df] = folder
    return materialized_df


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallygate-"))
    return sc.getCheckpointDir()
