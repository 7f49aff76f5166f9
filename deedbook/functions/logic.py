"""Helpers for composing column expressions."""

import operator
from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``.

    Spark inlines a subexpression wherever it is used, so chaining steps that each reference their input several times
    would grow the plan, and the work per row, exponentially. A lambda variable is evaluated once.
    """
    return F.transform(F.array(value), lambda x: body(x))[0]


def find_indexes(target_names: Sequence[str], names: Column) -> Column:
    """Return the 0-based index of each target name's first occurrence in the ``names`` array, or -1 if not found."""
    targets = F.lit(list(target_names)).cast("array<string>")
    return let(
        names,
        lambda array: F.transform(
            targets, lambda name: F.array_position(array, name).cast("int") - 1
        ),
    )


def elements_at(values: Column, indexes: Column) -> Column:
    """Return the array elements at the given 0-based indexes, with null for any index out of bounds."""
    return let(
        values, lambda array: F.transform(indexes, lambda index: F.get(array, index))
    )


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine ``conditions`` with AND, returning true if there are none."""
    return reduce(operator.and_, conditions, F.lit(True))


def quoted(name: str) -> str:
    """Quote a column name with backticks so that dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Reference a column by its literal name, escaping special characters."""
    return F.expr(quoted(name))
