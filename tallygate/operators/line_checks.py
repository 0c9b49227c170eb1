"""Validate delivered CSV lines against the header of their source file."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallygate.functions.csv_fields import (
    FIELD_TYPES,
    infer_type_index,
    parse_number,
    split_fields,
    unquote,
)
from tallygate.functions.text import evaluate_once, is_non_empty, default_if_empty
from tallygate.operators.lookups import LookupTable
from tallygate.runtime.scratch import materialize
from tallygate.schemas import QUARANTINE, SOURCE_FIELDS, STRING

_NUMERIC_FIELD_TYPES = {
    field.name: field.dataType for field in SOURCE_FIELDS if field.dataType != STRING
}


@dataclass(frozen=True)
class ParsedDelivery:
    """The data lines of a delivery, split into valid, typed ``payments`` and ``rejected`` lines."""

    payments: DataFrame
    rejected: DataFrame


def validate_lines(
    lines: DataFrame,
    headers: DataFrame,
    file_key: str = "file_name",
    line_key: str = "line_no",
) -> DataFrame:
    """Parse each ``line`` into typed source fields, adding a rejection ``reason`` if it is invalid.

    ``headers`` holds one ``header`` per ``file_key``. Columns are matched by name, ignoring case,
    and missing columns are null. The reason is the first match among ``repeated_header``,
    ``field_count`` and ``bad_number``. For ``bad_number``, ``bad_column`` names the leftmost field
    that failed to parse.
    """
    # Use one projection per step, because Spark would re-evaluate expressions nested in the next.
    field_names = SOURCE_FIELDS.names
    parsed = (
        _build_header_lookup(headers, file_key)
        .attach_to(lines, line_key)
        .withColumn("_fields", split_fields(F.col("line")))
        .withColumns(
            {name: F.get("_fields", _field_index(name)) for name in field_names}
        )
        .withColumns({name: unquote(F.col(name)) for name in field_names})
        .withColumns({name: default_if_empty(name, None) for name in field_names})
        .withColumns(
            {
                f"_{name}": parse_number(F.col(name), _NUMERIC_FIELD_TYPES[name])
                for name in _NUMERIC_FIELD_TYPES
            }
        )
    )
    invalid_indexes = (
        F.when(F.col(name).isNotNull() & F.col(f"_{name}").isNull(), _field_index(name))
        for name in _NUMERIC_FIELD_TYPES
    )
    reason = (
        F.when(F.col("line") == F.col("header"), "repeated_header")
        .when(~F.size("_fields").eqNullSafe(F.size("_names")), "field_count")
        .when(F.col("_bad_place").isNotNull(), "bad_number")
    )
    with_invalid_index = parsed.withColumn("_bad_place", F.least(*invalid_indexes))
    bad_column = F.get("_lowered", "_bad_place")
    return with_invalid_index.withColumn("reason", evaluate_once(reason)).select(
        *lines.columns,
        *(
            F.col(f"_{name}" if name in _NUMERIC_FIELD_TYPES else name).alias(name)
            for name in field_names
        ),
        "reason",
        F.when(F.col("reason") == "bad_number", bad_column).alias("bad_column"),
    )


def validate_archived_lines(lines: DataFrame) -> ParsedDelivery:
    """Validate files archived as a table of ``file_name``, ``line_no`` and ``line``."""
    validated = validate_lines(_filter_data_lines(lines), _select_headers(lines))
    return ParsedDelivery(
        payments=validated.filter(F.col("reason").isNull()).select(
            *SOURCE_FIELDS.names
        ),
        rejected=validated.filter(F.col("reason").isNotNull()).select(
            *QUARANTINE.names
        ),
    )


def summarize_files(lines: DataFrame) -> DataFrame:
    """Return control totals per delivered file, with ``same_as`` naming the file it duplicates, if any.

    Duplicates are detected by a 128-bit fingerprint of the numbered lines. Line hashes are combined
    with XOR, which is order-independent, so files never need to be reassembled.
    """
    is_data = (F.col("line_no") > 1) & is_non_empty("line")
    is_valid = is_data & F.col("reason").isNull()
    hashes = (
        F.bit_xor(F.xxhash64(F.lit(seed), "line_no", "line")) for seed in range(2)
    )
    lines_by_file = validate_lines(lines, _select_headers(lines)).groupBy("file_name")
    file_stats = lines_by_file.agg(
        F.count_if(is_valid).alias("good_lines"),
        F.count_if(is_data & ~is_valid).alias("rejected_lines"),
        F.sum(F.when(is_valid, F.col("amount"))).alias("total_amount"),
        F.struct(*hashes).alias("contents"),
    )
    file_stats = materialize(file_stats, "files")
    canonical_files = file_stats.groupBy("contents").agg(
        F.min("file_name").alias("first_name")
    )
    return (
        file_stats.join(materialize(canonical_files, "first-files"), "contents")
        .withColumn("same_as", F.nullif("first_name", "file_name"))
        .drop("contents", "first_name")
    )


def infer_column_types(lines: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all non-empty values in each column of each file.

    Uses every data line whose field count matches its header, without sampling.
    """
    header_lookup = _build_header_lookup(_select_headers(lines), "file_name")
    column_stats = (
        header_lookup.attach_to(_filter_data_lines(lines), "line_no")
        .filter(F.col("line") != F.col("header"))
        .withColumn("_fields", evaluate_once(split_fields(F.col("line"))))
        .filter(F.size("_fields") == F.size("_names"))
        .select("file_name", F.posexplode("_fields").alias("place", "field"))
        .withColumn("field", unquote(F.col("field")))
        .filter(is_non_empty("field"))
        .groupBy("file_name", "place")
        .agg(
            F.count("*").alias("filled"),
            F.max(infer_type_index(F.col("field"))).alias("widest"),
        )
    )
    exploded_names = F.posexplode("_names").alias("place", "column_name")
    header_columns = header_lookup.table.select("file_name", exploded_names)
    return header_columns.join(column_stats, ["file_name", "place"], "left").select(
        "file_name",
        (F.col("place") + 1).alias("position"),
        "column_name",
        F.coalesce("filled", F.lit(0)).alias("filled_count"),
        F.coalesce(F.get(F.lit(list(FIELD_TYPES)), "widest"), F.lit("string")).alias(
            "data_type"
        ),
    )


def _select_headers(lines: DataFrame) -> DataFrame:
    return lines.filter(F.col("line_no") == 1).select(
        "file_name", F.col("line").alias("header")
    )


def _filter_data_lines(lines: DataFrame) -> DataFrame:
    return lines.filter((F.col("line_no") > 1) & is_non_empty("line"))


def _build_header_lookup(headers: DataFrame, file_key: str) -> LookupTable:
    """Build a lookup of each file's column names and the index of each source field among them."""
    parsed_headers = headers.withColumn(
        "_names", F.transform(split_fields(F.col("header")), unquote)
    )
    parsed_headers = parsed_headers.withColumn(
        "_lowered", F.transform("_names", F.lower)
    )
    field_indexes = (
        (F.array_position("_lowered", name) - 1).cast("int").alias(name)
        for name in SOURCE_FIELDS.names
    )
    return LookupTable(
        parsed_headers.withColumn("_places", F.struct(*field_indexes)), file_key
    )


def _field_index(name: str) -> Column:
    return F.col("_places")[name]
