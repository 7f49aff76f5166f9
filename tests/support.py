"""Test helpers for building small DataFrames and comparing results."""

import math
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from functools import cache
from unittest import mock

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from deedbook.sources.table import Table

TABLES = (
    "leads_landing",
    "sales_landing",
    "leads_history",
    "sales_history",
    "correction_cache",
)


def create_df(spark, rows: Iterable, schema: str | StructType) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Columns missing from a dict are null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in ascending order, nulls first."""
    df = df.select(*columns) if columns else df
    return sorted(
        (tuple(row.values()) for row in records(df)),
        key=lambda row: [(v is not None, v) for v in row],
    )


@cache
def table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def apply_column_function(spark, function, values, dtype="string") -> list:
    """Apply a column function to each value."""
    inputs = create_df(spark, enumerate(values), f"n int, value {dtype}").repartition(4)
    outputs = records(inputs.select("n", function(F.col("value")).alias("result")))
    return [row["result"] for row in sorted(outputs, key=lambda row: row["n"])]


def assert_same_rows(
    actual: DataFrame | list[dict], expected: DataFrame | list[dict]
) -> None:
    """Assert that rows and column order match, ignoring row order and floating-point rounding differences."""
    actual, expected = (
        records(rows) if isinstance(rows, DataFrame) else rows
        for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert list(actual_row) == list(expected_row)
        assert {
            name: expected_row[name] if _close(value, expected_row[name]) else value
            for name, value in actual_row.items()
        } == expected_row


def _sort_key(row):
    non_float_values = [
        repr(value) for value in row.values() if not isinstance(value, float)
    ]
    return non_float_values, [
        f"{value + 0.0:.6g}" if isinstance(value, float) else ""
        for value in row.values()
    ]


def _close(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return (math.isnan(a) and math.isnan(b)) or math.isclose(
            a, b, rel_tol=1e-9, abs_tol=1e-9
        )
    return False


def get_executed_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def count_shuffled_rows(df: DataFrame) -> int:
    """Run the query and return the total number of shuffle records written."""

    def sum_shuffle_records(node) -> int:
        metric = node.metrics().get("shuffleRecordsWritten")
        children = [node.children().apply(i) for i in range(node.children().size())]
        stages = [node.plan()] if node.nodeName().endswith("QueryStage") else []
        return (metric.get().value() if metric.isDefined() else 0) + sum(
            map(sum_shuffle_records, children + stages)
        )

    df.collect()
    return sum_shuffle_records(df._jdf.queryExecution().executedPlan().executedPlan())


@contextmanager
def drafts_of(table_name: str) -> Iterator[list[DataFrame]]:
    """Capture the DataFrames passed to ``Table.draft`` for the named table within the block."""
    original_draft, captured_dfs = Table.draft, []

    def capture_draft(table, df, *args, **kwargs):
        if table.path.endswith(table_name):
            captured_dfs.append(df)
        return original_draft(table, df, *args, **kwargs)

    with mock.patch.object(Table, "draft", capture_draft):
        yield captured_dfs
