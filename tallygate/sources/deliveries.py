"""Reading and validation of delivered CSV files.

File names that the file system or Spark would not accept are delivered percent-encoded, with the
suffix ``.escaped``. Rejected lines are reported under the original, decoded file name.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallygate.functions.links import file_name, percent_decode, percent_encode
from tallygate.functions.text import is_non_empty
from tallygate.operators.line_checks import ParsedDelivery, validate_lines
from tallygate.runtime.folders import Folder
from tallygate.runtime.scratch import materialize
from tallygate.schemas import QUARANTINE, SOURCE_FIELDS, STRING, build_schema
from tallygate.sources import file_tasks
from tallygate.sources.file_store import run_file_tasks

ORIGIN_COLUMN = "_origin"

_ESCAPED_SUFFIX = ".escaped"
_GLOB_CHARACTER_PATTERN = re.compile(r"[\\*?\[\]{}]")


def read_trusted_csv(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read trusted CSV files that share a header, accepting any columns and skipping validation.

    Types are inferred in an extra pass unless ``schema`` is given.
    """
    return spark.read.csv(
        path, schema=schema, header=True, escape='"', inferSchema=schema is None
    )


def read_delivery(spark: SparkSession, folder: str) -> ParsedDelivery:
    """Read and validate all files in ``folder``, materializing the result in scratch storage."""
    lines = materialize(validate_folder(spark, folder), "lines")
    return ParsedDelivery(
        payments=lines.filter(is_valid_line()).select(*SOURCE_FIELDS.names),
        rejected=get_rejected_lines(lines).union(find_hidden_files(spark, folder)),
    )


def validate_folder(spark: SparkSession, folder: str | list[str]) -> DataFrame:
    """Validate every line against its file's header. Large files are split across tasks.

    The result has the source fields and an ``_origin`` struct with a unique ``serial``. It must be
    materialized before applying ``is_valid_line`` and ``get_rejected_lines``.
    """
    lines = spark.read.text(folder).select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("serial"),
        F.col("value").alias("line"),
    )
    # List files for headers second, so that one arriving in between cannot be missing its header.
    files = spark.read.load(folder, "binaryFile").select("_metadata.file_path")
    headers = run_file_tasks(
        files, file_tasks.read_first_line, build_schema(file=STRING, header=STRING)
    )
    is_valid = F.col("reason").isNull() & is_non_empty("line")
    # The raw text of a valid line is no longer needed, so a null here marks the line as valid.
    invalid_line = F.when(~is_valid, F.col("line")).alias("line")
    origin = F.struct("file", "block", "serial", invalid_line, "reason", "bad_column")
    validated_df = validate_lines(lines, headers, file_key="file", line_key="serial")
    return validated_df.select(*SOURCE_FIELDS.names, origin.alias(ORIGIN_COLUMN))


def validate_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Run ``validate_folder`` on exactly these file paths, escaping any glob characters."""
    return validate_folder(
        spark, [_GLOB_CHARACTER_PATTERN.sub(r"\\\g<0>", path) for path in paths]
    )


def is_valid_line() -> Column:
    return F.col(ORIGIN_COLUMN)["line"].isNull()


def get_rejected_lines(validated_df: DataFrame) -> DataFrame:
    """Return quarantine rows for invalid data lines, given the full materialized validation result."""
    lines = validated_df.select(f"{ORIGIN_COLUMN}.*")
    name = percent_decode(file_name(F.col("file")))
    escaped_name = F.when(
        name.endswith(_ESCAPED_SUFFIX),
        F.left(name, F.length(name) - len(_ESCAPED_SUFFIX)),
    )
    return (
        lines.filter(is_non_empty("line"))
        .join(_compute_line_offsets(lines), ["file", "block"])
        .withColumn("file_name", F.coalesce(percent_decode(escaped_name), name))
        .withColumn("line_no", F.col("serial") + F.col("offset"))
        .filter(F.col("line_no") > 1)
        .select(*QUARANTINE.names)
    )


def find_hidden_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return a file-level quarantine row for each CSV file whose name starts with ``_`` or ``.``.

    Such files are usually still being written, so they are reported but not read.
    """
    uri_df = spark.range(1, numPartitions=1).select(
        F.lit(Folder(spark, folder).uri).alias("uri")
    )
    hidden_files = run_file_tasks(
        uri_df, file_tasks.list_hidden_csv_files, build_schema(file_name=STRING)
    )
    return hidden_files.withColumn("reason", F.lit("hidden_file")).to(QUARANTINE)


def escape_file_name(name: Column) -> Column:
    """Escape a file name for delivery, leaving safe ``.csv`` names unchanged."""
    escaped_name = F.regexp_replace(percent_encode(name), r"\A_", "%5F")
    escaped_name = F.concat(
        F.regexp_replace(escaped_name, r"\A\.|\A\z", "%2E"), F.lit(_ESCAPED_SUFFIX)
    )
    return F.when(name.rlike(r"\A[A-Za-z0-9][\w.-]*\.csv\z"), name).otherwise(
        escaped_name
    )


def _compute_line_offsets(lines: DataFrame) -> DataFrame:
    """Compute the per-block offset that maps consecutive ``serial`` values to file line numbers."""
    blocks = lines.groupBy("file", "block").agg(
        F.count("*").alias("size"), F.max("serial").alias("last_serial")
    )
    last_line_no = F.sum("size").over(Window.partitionBy("file").orderBy("block"))
    return blocks.select(
        "file", "block", (last_line_no - F.col("last_serial")).alias("offset")
    )
