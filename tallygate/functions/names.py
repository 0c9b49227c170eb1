"""Safe names for views, files and result columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

VIEW_PREFIX = "vw_"


def slugify(report_name: Column | str) -> Column:
    """Lowercase the name and replace each hyphen, space and slash with an underscore."""
    return F.translate(F.lower(report_name), "- /", "___")


def view_name(report_name: Column | str) -> Column:
    return F.concat(F.lit(VIEW_PREFIX), slugify(report_name))


def is_safe_identifier(name: Column) -> Column:
    """Return true if the name is safe to use in both SQL statements and paths."""
    return name.rlike(r"\A[a-z0-9_]+\z")


def rename_columns_by_position(df: DataFrame) -> DataFrame:
    """Rename columns to ``c0``, ``c1``, etc., since the original names may be unsafe or duplicated."""
    return df.toDF(*(f"c{index}" for index in range(len(df.columns))))
