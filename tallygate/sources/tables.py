"""Parquet tables in the Spark catalog with crash-safe writes.

Plain Parquet tables cannot be updated in place or overwritten while being read. Table and partition
overwrites therefore go to a new folder, and the catalog is pointed at it once the write completes.
Appends are staged and their files are then moved in by the executors; an interrupted commit is
resumed the next time the table is opened. Files are never deleted, so running queries are not
affected. Each table supports a single writer at a time.
"""

import json
import uuid
from collections.abc import Collection, Iterable, Sequence
from functools import partial, reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallygate.functions.sql_text import quote_name
from tallygate.runtime.dispatch import run_through
from tallygate.runtime.folders import Folder
from tallygate.sources import catalog, file_tasks
from tallygate.sources.table_versions import UNPARTITIONED, HashBucketSpec, Version

_STAGED, _COMMITTED = "_staged.json", "_committed"


class Table:
    """The catalog table ``namespace.name``, stored under ``root``.

    ``schema`` is the initial schema used when the table is first created. ``partition_by`` applies
    to every version written by this instance.
    """

    def __init__(
        self,
        root: Folder,
        namespace: str,
        name: str,
        schema: StructType,
        partition_by: str | None = None,
    ):
        self.spark = root.spark
        self.name = f"{quote_name(namespace)}.{quote_name(name)}"
        self.folder = root / namespace / name
        self._register = partial(catalog.register_table, root, namespace, self.name)
        self._pending = self.folder / "pending"
        self._initial_schema = schema
        self._partition_by = partition_by
        self._version: Version | None = None

    @property
    def version(self) -> Version:
        """The current version. The table is lazily created or opened on first access."""
        if self._version is None:
            self.create()
        return self._version

    def is_stored(self) -> bool:
        return (self._version or self._newest_version()) is not None

    def create(self) -> None:
        """Register the existing table and resume its pending commits, or create an empty table."""
        empty_version = Version(
            self._next_folder(), self._initial_schema, self._partition_by
        )
        self._switch_to(self._newest_version() or empty_version.saved())
        for token in self._pending.data_names():
            self.commit(token)

    def read(self, partitions: Collection[object] | None = None) -> DataFrame:
        """Read the table, optionally filtered to the partition values in ``partitions``."""
        version = self.version
        df = self.spark.table(self.name)
        if partitions is not None:
            df = df.filter(F.col(version.partition_by).isin(list(partitions)))
        return df.select(*map(quote_name, version.columns))

    def partition_values(self) -> list[str | None]:
        return list(map(catalog.partition_value, self.version.partitions()))

    def replace(self, rows: DataFrame, buckets: HashBucketSpec | None = None) -> None:
        """Overwrite the table with ``rows``, which may be derived from the table itself.

        If ``buckets`` is omitted, any existing bucket spec is preserved.
        """
        current_version = self._version or self._newest_version()
        buckets = buckets or (current_version and current_version.buckets)
        partition_by = buckets.column if buckets else self._partition_by
        rows = _with_bucket_column(rows, buckets)
        folder = self._next_folder()
        _write_parquet(rows, folder, partition_by)
        self._switch_to(
            Version(folder, rows.schema.toNullable(), partition_by, buckets).saved()
        )

    def clear(self) -> None:
        """Truncate the table, preserving its schema."""
        self._switch_to(self.version.saved(folder=self._next_folder(), relocated={}))

    def append(self, rows: DataFrame, token: str | None = None) -> None:
        """Append rows by column name. Missing columns are null and new ones extend the schema.

        ``token`` is an idempotency key: only the first append with a given token adds rows.
        """
        if token is None and not self.is_stored():
            self.replace(rows.to(_merge_schema(self._initial_schema, rows)))
            return
        token = token or uuid.uuid4().hex
        self.stage(rows, token)
        self.commit(token)

    def append_missing(self, rows: DataFrame, key: Sequence[str]) -> None:
        """Append the rows whose ``key`` is not yet in the table, using null-safe equality."""
        if self.is_stored():
            existing_keys_df = self.read().select(
                *(F.col(name).alias(f"_stored_{name}") for name in key)
            )
            join_condition = reduce(
                and_, (F.col(name).eqNullSafe(F.col(f"_stored_{name}")) for name in key)
            )
            rows = rows.join(existing_keys_df, join_condition, "left_anti")
        self.append(rows)

    def replace_partitions(
        self, rows: DataFrame, values: Iterable[object], token: str | None = None
    ) -> None:
        """Overwrite the partitions present in ``rows`` and empty any others listed in ``values``."""
        partition_column = self.version.partition_by
        if partition_column is None:
            raise ValueError(f"{self.name} is not partitioned")
        token = token or uuid.uuid4().hex
        self.stage(
            rows, token, replacing=[f"{partition_column}={value}" for value in values]
        )
        self.commit(token)

    def new_files(self) -> Folder:
        """Return a unique folder for writing data files that will be added to the table."""
        return self.folder / "files" / uuid.uuid4().hex

    def replace_by_files(self, files: Folder, schema: StructType) -> None:
        """Overwrite the table with Parquet files under a ``new_files`` folder, left in place."""
        files.create()
        relocated = {UNPARTITIONED: files.relative_to(self.folder)}
        self._switch_to(
            Version(self._next_folder(), schema, relocated=relocated).saved()
        )

    def stage(
        self, rows: DataFrame, token: str, replacing: Sequence[str] | None = None
    ) -> None:
        """Write rows to a staging folder, unless ``token`` is already staged.

        Staging to several tables before committing any of them ensures they all get the same rows,
        even if the job is interrupted and retried.
        """
        if not self.is_staged(token):
            files = self.new_files()
            _write_parquet(self._aligned(rows), files, self.version.partition_by)
            self._mark_staged(token, files, replacing)

    def stage_files(self, files: Folder, schema: StructType, token: str) -> None:
        """Stage Parquet files from a ``new_files`` folder.

        They are rewritten only if the table is partitioned or has a different schema.
        """
        files.create()
        if self.version.partition_by or self.version.schema != schema:
            self.stage(self.spark.read.schema(schema).parquet(files.path), token)
        elif not self.is_staged(token):
            self._mark_staged(token, files, None)

    def is_staged(self, token: str) -> bool:
        return (self._staging(token) / _STAGED).exists()

    def read_staged(self, token: str) -> DataFrame:
        """Read the uncommitted rows staged under ``token``."""
        return self.spark.read.schema(self.version.schema).parquet(
            self._staged(token)[0].path
        )

    def commit(self, token: str) -> None:
        """Commit the data staged under ``token``, resuming the commit if it was interrupted."""
        version = self.version
        if self._is_committed(token):
            return
        if not (self._pending / token).exists():
            self._pending.write_text(token, version.folder.name)
        # Discard a pending commit if the version it started on has since been replaced.
        if self._pending.read_text(token) == version.folder.name:
            files, replacing = self._staged(token)
            if replacing is None:
                self._move_in(files)
            else:
                self._relocate(files, replacing)
        self._pending.move(token, self._staging(token), _COMMITTED)

    def unused_folders(self) -> list[Folder]:
        """Return unreferenced data folders, which can be deleted once no running job uses them."""
        version = self.version
        tokens = (self.folder / "staging").data_names()
        uncommitted_tokens = (
            t for t in tokens if self.is_staged(t) and not self._is_committed(t)
        )
        referenced_folders = [
            *map(version.location, version.relocated),
            *(self._staged(t)[0] for t in uncommitted_tokens),
        ]
        referenced_paths = {
            "/".join(folder.relative_to(self.folder).split("/")[:2])
            for folder in referenced_folders
        }
        data_paths = [f"files/{name}" for name in (self.folder / "files").data_names()]
        unused_paths = sorted(
            {*self.folder.names("v*"), *data_paths}
            - referenced_paths
            - {version.folder.name}
        )
        superseded_folders = (
            version.folder / partition for partition in version.relocated if partition
        )
        return [
            *(self.folder / path for path in unused_paths),
            *filter(Folder.exists, superseded_folders),
        ]

    def _move_in(self, files: Folder) -> None:
        version = self.version
        partitions = files.names("*=*") if version.partition_by else [UNPARTITIONED]
        if version.partition_by:
            catalog.register_partitions(self.name, version, partitions)
        targets = {
            partition: version.location(partition).uri for partition in partitions
        }
        reader = self.spark.read.options(
            recursiveFileLookup=True, ignoreMissingFiles=True
        )
        staged_files_df = reader.load(files.path, "binaryFile").select(
            "_metadata.file_path"
        )
        run_through(
            staged_files_df.mapInArrow(
                partial(file_tasks.move_into, targets), "moved long"
            )
        )
        self.spark.catalog.refreshTable(self.name)

    def _relocate(self, files: Folder, replacing: Sequence[str]) -> None:
        partitions = {
            *files.names("*=*"),
            *set(replacing).intersection(self.version.partitions()),
        }
        relocated = {
            name: (files / name).relative_to(self.folder) for name in partitions
        }
        self._version = self.version.saved(relocated=self.version.relocated | relocated)
        catalog.register_partitions(self.name, self._version, partitions, anew=True)

    def _staging(self, token: str) -> Folder:
        return self.folder / "staging" / token

    def _is_committed(self, token: str) -> bool:
        return (self._staging(token) / _COMMITTED).exists()

    def _mark_staged(
        self, token: str, files: Folder, replacing: Sequence[str] | None
    ) -> None:
        manifest = {"files": files.relative_to(self.folder), "replacing": replacing}
        self._staging(token).write_text(_STAGED, json.dumps(manifest))

    def _staged(self, token: str) -> tuple[Folder, list[str] | None]:
        manifest = json.loads(self._staging(token).read_text(_STAGED))
        return self.folder / manifest["files"], manifest["replacing"]

    def _newest_version(self) -> Version | None:
        versions = (
            Version.load(self.folder / name)
            for name in reversed(self.folder.names("v*"))
        )
        return next(filter(None, versions), None)

    def _next_folder(self) -> Folder:
        last_version_number = max(
            (int(name[1:]) for name in self.folder.names("v*")), default=0
        )
        return self.folder / f"v{last_version_number + 1:08d}"

    def _aligned(self, rows: DataFrame) -> DataFrame:
        """Add any new columns to the table schema, then cast ``rows`` to that schema."""
        schema = _merge_schema(self.version.schema, rows)
        if schema != self.version.schema:
            self._switch_to(self.version.saved(schema=schema))
        return _with_bucket_column(rows.to(schema), self.version.buckets)

    def _switch_to(self, version: Version) -> None:
        self._register(version)
        self._version = version


def _merge_schema(schema: StructType, rows: DataFrame) -> StructType:
    existing_names = {name.lower() for name in schema.names}
    new_fields = (
        field
        for field in rows.schema.toNullable()
        if field.name.lower() not in existing_names
    )
    return StructType([*schema, *new_fields])


def _with_bucket_column(rows: DataFrame, buckets: HashBucketSpec | None) -> DataFrame:
    return rows.withColumn(buckets.column, buckets.number()) if buckets else rows


def _write_parquet(rows: DataFrame, folder: Folder, partition_by: str | None) -> None:
    if partition_by is None:
        rows.write.parquet(folder.path)
    else:
        # Rebalance to write each small partition as one file and split skewed ones across tasks.
        rows.hint("rebalance", partition_by).write.partitionBy(partition_by).parquet(
            folder.path
        )
