"""Validation that a string contains exactly one JSON value.

``from_json`` accepts a single object as an array and ignores trailing text. The input is therefore
parsed as the first element of a two-element wrapper array. The second element is a sentinel with
the input's own digest, which the input cannot forge, so closing the wrapper early is also detected.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_OBJECT_SCHEMA = "struct<closing_digest: string>"


def is_json_object(text: Column) -> Column:
    """Return true if the entire string is a single JSON object."""
    items = _parse_wrapped_json(text, '{"closing_digest":"%s"}', _OBJECT_SCHEMA)
    return _is_matching_pair(
        items, F.isnotnull, lambda sentinel: sentinel["closing_digest"] == _digest(text)
    )


def is_json_array_of_objects(text: Column) -> Column:
    """Return true if the entire string is a single JSON array of objects."""
    items = _parse_wrapped_json(
        text, '[{"closing_digest":"%s"}]', f"array<{_OBJECT_SCHEMA}>"
    )
    return _is_matching_pair(
        items,
        lambda payload: F.forall(payload, F.isnotnull),
        lambda sentinel: F.get(sentinel, 0)["closing_digest"] == _digest(text),
    )


def _digest(text: Column) -> Column:
    return F.sha2(text, 256)


def _parse_wrapped_json(text: Column, sentinel_template: str, item_type: str) -> Column:
    wrapped = F.concat(
        F.lit("["), text, F.format_string(f",{sentinel_template}]", _digest(text))
    )
    return F.from_json(wrapped, f"array<{item_type}>", STRICT_JSON_OPTIONS)


def _is_matching_pair(
    items: Column, check_payload: Callable, check_sentinel: Callable
) -> Column:
    def check_item(item: Column, index: Column) -> Column:
        return F.when(index == 0, check_payload(item)).otherwise(check_sentinel(item))

    return F.transform(items, check_item).eqNullSafe(F.lit([True, True]))
