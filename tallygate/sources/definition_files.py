"""Reader and writer for the deployed definitions file, a JSON array of all report definitions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallygate.functions.text import KEEP_NULLS_OPTIONS
from tallygate.operators.definitions import (
    is_valid_file,
    get_active_definitions,
    parse_definition_entries,
)
from tallygate.schemas import DEFINITION


def read_definitions(spark: SparkSession, path: str) -> DataFrame:
    """Read the active definitions from the file at ``path``, regardless of its size.

    Raises ``ValueError`` unless the path matches exactly one file containing an array of objects.
    """
    file_df = spark.read.text(path, wholetext=True).toDF("content")
    file_count, valid_count = file_df.agg(
        F.count("*"), F.count_if(is_valid_file())
    ).first()
    if (file_count, valid_count) != (1, 1):
        raise ValueError(f"{path} must be one file that holds a JSON array of objects")
    return get_active_definitions(parse_definition_entries(file_df))


def write_definitions(entries: DataFrame, folder: str) -> None:
    """Write the entries, sorted by ``pos``, as a single definitions file in ``folder``."""
    indexed_entries = F.collect_list(
        F.struct("pos", F.struct(*DEFINITION.names).alias("entry"))
    )
    sorted_entries = F.array_sort(indexed_entries)["entry"]
    entries.agg(F.to_json(sorted_entries, KEEP_NULLS_OPTIONS)).write.text(folder)
