"""Distributed CSV export that can be read back without loss."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    AnsiIntervalType,
    ArrayType,
    CalendarIntervalType,
    DataType,
    MapType,
    NullType,
    StructType,
    VariantType,
)

from tallygate.functions.links import file_name
from tallygate.functions.names import rename_columns_by_position
from tallygate.runtime.folders import Folder
from tallygate.runtime.scratch import materialize
from tallygate.sources.file_store import digest_files

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, folder: Folder) -> int:
    """Write ``df`` as UTF-8 CSV part files with headers and return the row count.

    Each task writes one part file, so the session's partition size settings control the file size.
    Nulls and empty strings are written as empty fields, and nested values as JSON. An empty
    DataFrame produces a single header-only file.
    """
    column_names = df.columns
    csv_df = to_csv_compatible(rename_columns_by_position(df))
    # Quote empty values in single-column output, or the row would be a blank line and get dropped.
    empty_value = '""' if len(column_names) == 1 else ""
    observation = Observation()
    (
        csv_df.observe(observation, F.count("*").alias("rows"))
        .toDF(*column_names)
        .write.options(**_CSV_OPTIONS, nullValue=empty_value, emptyValue=empty_value)
        .csv(folder.path)
    )
    return observation.get["rows"]


def read_csv(export: Folder, schema: StructType | None = None) -> DataFrame:
    """Read an exported CSV file or folder. Without ``schema``, all columns are strings."""
    return export.spark.read.options(**_CSV_OPTIONS, multiLine=True).csv(
        export.path, schema=schema
    )


def list_part_files(spark: SparkSession, exports: Sequence[Folder]) -> DataFrame:
    """Return each part file's ``source`` URI, ``export`` folder name, ``part`` name and ``sha256``.

    ``place`` is the 1-based index of the task that wrote the file and orders an export's parts.
    """
    files = spark.read.load([export.path for export in exports], "binaryFile")
    parts = digest_files(files.select("_metadata.file_path")).select(
        F.col("uri").alias("source"),
        F.split_part("uri", F.lit("/"), F.lit(-2)).alias("export"),
        file_name(F.col("uri")).alias("part"),
        "sha256",
    )
    # The first task always writes a part file, even if it has no rows.
    task_index = F.regexp_extract("part", r"\Apart-([0-9]+)", 1).cast("long")
    return materialize(parts.withColumn("place", task_index + 1), "parts")


def to_csv_compatible(df: DataFrame) -> DataFrame:
    """Convert nested values to JSON and intervals to strings. Column names must not need quoting."""
    columns = (
        _to_csv_value(F.col(field.name), field.dataType).alias(field.name)
        for field in df.schema
    )
    return df.select(*columns)


def _to_csv_value(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, ArrayType | MapType | StructType | VariantType):
        return F.to_json(value)
    if isinstance(data_type, NullType | AnsiIntervalType | CalendarIntervalType):
        return value.cast("string")
    return value
