"""Discovery of query functions by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallygate.queries import (
    accounts,
    audits,
    catalog,
    definitions,
    estimates,
    exports,
    fraud,
    layers,
    publishing,
    quality,
    reports,
    reviews,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

_WORKFLOW_MODULES = (
    catalog,
    layers,
    definitions,
    reviews,
    reports,
    exports,
    publishing,
    audits,
)
_ANALYSIS_MODULES = (fraud, quality, accounts, estimates, streams)


def discover_queries() -> dict[str, Query]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in (*_WORKFLOW_MODULES, *_ANALYSIS_MODULES)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
