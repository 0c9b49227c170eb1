"""Strict parsing of individual CSV lines.

Spark's CSV reader applies one header to all files and accepts numbers such as ``NaN`` or ``12d``.
Delivered files have varying headers and need per-field validation, so lines are split here.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType

_QUOTED_FIELD_PATTERN = r'"[^"]*+(?:""[^"]*+)*+"'
_INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
_DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"

# Ordered from narrowest to widest: each type can be widened to any later one.
FIELD_TYPES = ("int", "bigint", "double", "string")


def split_fields(line: Column) -> Column:
    """Split a line into raw fields. Commas inside quotes are not treated as delimiters."""
    field_pattern = F.lit(rf"\G({_QUOTED_FIELD_PATTERN}|[^,]*+),")
    quote_aware_fields = F.regexp_extract_all(F.concat(line, F.lit(",")), field_pattern)
    return F.when(line.contains('"'), quote_aware_fields).otherwise(F.split(line, ","))


def unquote(field: Column) -> Column:
    """Strip the enclosing quotes from a quoted field and unescape its doubled quotes."""
    inner = F.substring(field, 2, F.length(field) - 2)
    is_quoted = field.startswith('"') & field.rlike(rf"\A{_QUOTED_FIELD_PATTERN}\z")
    return F.when(is_quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(field)


def parse_number(field: Column, data_type: DataType) -> Column:
    """Cast the field to ``data_type``; null unless it is a plain numeric literal that fits."""
    pattern = (
        _INTEGER_PATTERN if isinstance(data_type, IntegralType) else _DECIMAL_PATTERN
    )
    return F.when(field.rlike(pattern), field.try_cast(data_type))


def infer_type_index(field: Column) -> Column:
    """Return the index in ``FIELD_TYPES`` of the narrowest type that can hold the field."""
    index_of = FIELD_TYPES.index
    integer_type_index = (
        F.when(field.try_cast("int").isNotNull(), index_of("int"))
        .when(field.try_cast("bigint").isNotNull(), index_of("bigint"))
        .otherwise(index_of("double"))
    )
    return (
        F.when(field.rlike(_INTEGER_PATTERN), integer_type_index)
        .when(field.rlike(_DECIMAL_PATTERN), index_of("double"))
        .otherwise(index_of("string"))
    )
