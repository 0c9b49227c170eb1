"""Persisted metadata for a single table version."""

import hashlib
import json
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallygate.runtime.folders import Folder

# Placeholder partition name used to locate the files of an unpartitioned table.
UNPARTITIONED = ""

_METADATA_FILE_TEMPLATE = "_table-{}.json"


@dataclass(frozen=True)
class HashBucketSpec:
    """Hash partitioning on ``key``, so that accessing a few keys touches only a few partitions."""

    key: str
    count: int

    @property
    def column(self) -> str:
        return f"{self.key}_bucket"

    def number(self) -> Column:
        return F.pmod(F.hash(self.key), F.lit(self.count))


@dataclass(frozen=True)
class Version:
    """A folder of Parquet files. Its metadata file is written last and marks it as complete.

    ``relocated`` maps partitions stored elsewhere under the table's folder to their relative paths.
    Saving a new metadata revision (``edition``) switches all of them atomically.
    """

    folder: Folder
    schema: StructType
    partition_by: str | None = None
    buckets: HashBucketSpec | None = None
    relocated: dict[str, str] = field(default_factory=dict)
    edition: int = 0

    @classmethod
    def load(cls, folder: Folder) -> "Version | None":
        file_names = folder.names(_METADATA_FILE_TEMPLATE.format("*"))
        files_by_revision = {
            int("".join(filter(str.isdigit, name))): name for name in file_names
        }
        if not files_by_revision:
            return None
        metadata = json.loads(
            folder.read_text(files_by_revision[max(files_by_revision)])
        )
        return cls(
            folder,
            StructType.fromJson(metadata["schema"]),
            metadata["partition_by"],
            metadata.get("buckets") and HashBucketSpec(**metadata["buckets"]),
            metadata.get("relocated", {}),
            max(files_by_revision),
        )

    @property
    def shape(self) -> str:
        """A fingerprint of the catalog definition: schema and partition column, not locations."""
        return hashlib.sha256(
            f"{self.schema.json()}{self.partition_by}".encode()
        ).hexdigest()

    @property
    def columns(self) -> list[str]:
        """The columns exposed to readers, which exclude the bucket column."""
        return [
            name
            for name in self.schema.names
            if not self.buckets or name != self.partition_by
        ]

    def saved(self, **changes: object) -> "Version":
        """Write the next metadata revision with ``changes`` applied and return the new version."""
        version = replace(self, edition=self.edition + 1, **changes)
        metadata = {
            "schema": version.schema.jsonValue(),
            "partition_by": version.partition_by,
            "buckets": version.buckets and asdict(version.buckets),
            "relocated": version.relocated,
        }
        version.folder.write_text(
            _METADATA_FILE_TEMPLATE.format(version.edition), json.dumps(metadata)
        )
        return version

    def partitions(self) -> list[str]:
        """Return the partition names, such as ``date=2020-01-31``."""
        if self.partition_by is None:
            return [UNPARTITIONED]
        return sorted({*self.folder.names("*=*"), *self.relocated})

    def location(self, partition: str) -> Folder:
        if partition in self.relocated:
            return self.folder.parent / self.relocated[partition]
        return self.folder / partition
