"""Helpers for generating SQL from a report definition and extracting it from an LLM response."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallygate.functions.text import is_non_empty

_CODE_FENCE = "```"
_WHITESPACE = " \t\n\x0b\f\r"
_LITERAL_OR_COMMENT_PATTERN = (
    r"""'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"|--[^\n]*|/\*.*?\*/"""
)
_QUERY_PATTERN = r"(?is)(?<![a-z0-9_])(?:with|select)(?![a-z0-9_]).*"


def compact_array(items: Column | str) -> Column:
    """Drop null elements from an array, treating a null array as empty."""
    return F.coalesce(F.array_compact(items), F.array())


def build_template_query(table: str) -> Column:
    """Build the SQL query from a definition's columns, or return null if it has no measures."""
    dimensions = compact_array("dimensions")
    measures = compact_array("measures")
    clauses = (
        F.concat(F.lit("SELECT "), F.concat_ws(", ", dimensions, measures)),
        F.lit(f"FROM {table}"),
        F.when(is_non_empty("filters"), F.concat(F.lit("WHERE "), "filters")),
        F.when(
            F.size(dimensions) > 0,
            F.concat(F.lit("GROUP BY "), F.concat_ws(", ", dimensions)),
        ),
    )
    return F.when(F.size(measures) > 0, F.concat_ws(" ", *clauses))


def extract_query_from_reply(reply: Column) -> Column:
    """Extract the SQL query from a model reply, or return null if there is none.

    Searches the first fenced code block, or the whole reply if it has no such block. The query
    starts at the first whole-word WITH or SELECT. Trailing whitespace and semicolons are stripped.
    """
    parts = F.split(reply, _CODE_FENCE, 3)
    search_text = F.when(F.size(parts) == 3, parts[1]).otherwise(reply)
    query = F.regexp_substr(search_text, F.lit(_QUERY_PATTERN))
    return F.rtrim(query, F.lit(_WHITESPACE + ";"))


def normalize_whitespace(text: Column | str) -> Column:
    """Collapse each run of ASCII whitespace to a single space and trim both ends."""
    return F.trim(F.regexp_replace(text, r"\s+", " "))


def strip_catalog_prefix(sql: str, catalog: str) -> str:
    """Rewrite ``catalog.namespace.table`` as ``namespace.table`` outside literals and comments."""
    prefix_pattern = rf"(?<![\w.`])`?{re.escape(catalog)}`?\.(?=`?\w+`?\.)"
    return re.sub(
        f"({_LITERAL_OR_COMMENT_PATTERN})|{prefix_pattern}",
        r"\1",
        sql,
        flags=re.IGNORECASE | re.DOTALL,
    )


def quote_name(name: str) -> str:
    """Quote ``name`` as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def quote_sql_literal(text: str) -> str:
    """Quote ``text`` as a SQL string literal, for DDL that does not support parameters."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
