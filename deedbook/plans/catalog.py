"""Registry of all predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from deedbook.plans import (
    cleaning,
    corrections,
    files,
    history,
    loads,
    predictions,
    publishing,
    quality,
    reports,
    sheets,
    streams,
    tables,
)

_MODULES = (
    reports,
    loads,
    publishing,
    cleaning,
    corrections,
    history,
    quality,
    tables,
    files,
    sheets,
    streams,
    predictions,
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    return {
        name: function
        for module in _MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
