"""Table-level cleaning transformations."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from deedbook.entities import Entity
from deedbook.functions.dates import parse_timestamp
from deedbook.functions.encoding import decode_text
from deedbook.functions.flags import number_as_boolean, parse_boolean
from deedbook.functions.logic import let
from deedbook.functions.text import normalize_text
from deedbook.operators.columns import (
    columns_of_type,
    fill_nulls,
    map_as_text,
    map_columns,
)
from deedbook.operators.dedupe import drop_exact_duplicates
from deedbook.operators.recurring import map_recurring_text
from deedbook.operators.spread import repartition_groups_if_small


def tidy_text(text: Column) -> Column:
    """Clean a text attribute by normalizing it and then repairing its encoding."""
    return decode_text(normalize_text(text))


def parse_flags(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Convert numeric and string columns to nullable booleans. Boolean columns are unchanged."""
    flags_df = df.select(*names)
    numeric_cols = columns_of_type(flags_df, NumericType)
    string_cols = columns_of_type(flags_df, StringType)
    return map_columns(
        map_columns(df, number_as_boolean, numeric_cols), parse_boolean, string_cols
    )


def parse_values(df: DataFrame, entity: Entity) -> DataFrame:
    """Parse the entity's date columns as timestamps and its flags as booleans. Unparseable values become null."""
    date_parser = (
        partial(parse_timestamp, layouts=entity.date_layouts)
        if entity.date_layouts
        else parse_timestamp
    )
    with_dates = map_as_text(df, date_parser, _existing_columns(df, entity.dates))
    return parse_flags(with_dates, _existing_columns(df, entity.flags))


def clean_rows(landing_df: DataFrame, entity: Entity) -> DataFrame:
    """Convert materialized landing rows to the warehouse's canonical format.

    Drops exact duplicates and records each row's original count in ``copies``. Then cleans text, and parses dates and
    flags from their raw values. Finally, replaces null strings with ``''`` and NaN with null.
    """
    deduplicated = repartition_groups_if_small(
        drop_exact_duplicates(landing_df, count_as="copies")
    )
    cleaned = map_recurring_text(
        deduplicated,
        tidy_text,
        _existing_columns(landing_df, entity.texts),
        source=landing_df,
    )
    return fill_nulls(parse_values(cleaned, entity))


def normalize_distinct_values(df: DataFrame, name: str) -> DataFrame:
    """Return the cleaned values of a column, processing each distinct raw value only once."""
    return map_as_text(df.select(name).distinct(), tidy_text, [name])


def normalize_until_stable(df: DataFrame, name: str, max_passes: int = 10) -> DataFrame:
    """Clean a non-null text column repeatedly, in a single scan, until it converges or reaches ``max_passes``.

    Adds ``first_pass``, ``stable_text``, the number of ``passes`` that changed the text, and whether it ``converged``.
    """

    def apply_pass(acc: Column, pass_index: Column) -> Column:
        def append_if_changed(cleaned: Column) -> Column:
            return F.when(cleaned == acc[pass_index], acc).otherwise(
                F.array_append(acc, cleaned)
            )

        still_changing = F.size(acc) > pass_index
        return F.when(
            still_changing,
            let(F.coalesce(tidy_text(acc[pass_index]), F.lit("")), append_if_changed),
        ).otherwise(acc)

    initial = F.array(name).cast("array<string>")
    with_passes = df.withColumn(
        "_trail",
        F.aggregate(F.sequence(F.lit(0), F.lit(max_passes - 1)), initial, apply_pass),
    )
    result_cols = {
        "first_pass": F.coalesce(F.get("_trail", 1), F.get("_trail", 0)),
        "stable_text": F.element_at("_trail", -1),
        "passes": F.size("_trail") - 1,
        "converged": F.size("_trail") <= max_passes,
    }
    return with_passes.withColumns(result_cols).drop("_trail")


def _existing_columns(df: DataFrame, names: Sequence[str]) -> list[str]:
    return [name for name in names if name in df.columns]
