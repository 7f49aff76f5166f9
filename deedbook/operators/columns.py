"""Schema-driven column projections. None of them triggers a shuffle."""

from collections.abc import Callable, Iterable, Sequence
from datetime import datetime
from functools import lru_cache, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DoubleType,
    FloatType,
    IntegralType,
    LongType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from deedbook.functions.dates import iso_text, moment
from deedbook.functions.logic import column
from deedbook.functions.names import column_names
from deedbook.functions.numbers import nan_to_null

FLOATS = (FloatType, DoubleType)
TIMESTAMPS = (TimestampNTZType, TimestampType)


def columns_of_type(df: DataFrame, data_type: type | tuple[type, ...]) -> list[str]:
    return [field.name for field in df.schema if isinstance(field.dataType, data_type)]


def map_columns(
    df: DataFrame, function: Callable[[Column], Column], names: Iterable[str]
) -> DataFrame:
    """Apply ``function`` to each named column, replacing its values."""
    return df.withColumns({name: function(column(name)) for name in names})


def map_as_text(
    df: DataFrame, function: Callable[[Column], Column], names: Sequence[str]
) -> DataFrame:
    """Cast each named column to string and apply ``function`` to it, preserving nulls.

    The columns are transformed as a single array, so a large expression is planned once rather than per column.
    """
    if not names:
        return df
    mapped_cols = {
        name: F.expr(f"_mapped[{index}]") for index, name in enumerate(names)
    }
    return (
        df.withColumn("_mapped", _build_array_transform(function, tuple(names)))
        .withColumns(mapped_cols)
        .drop("_mapped")
    )


@lru_cache(maxsize=64)
def _build_array_transform(
    function: Callable[[Column], Column], names: tuple[str, ...]
) -> Column:
    """Build the array transform. Cached because it is slow to build and a stream reuses it for every batch."""
    string_array = F.array(*(column(name).cast("string") for name in names))
    return F.transform(
        string_array, lambda text: F.when(text.isNotNull(), function(text))
    )


def without_nan(df: DataFrame) -> DataFrame:
    """Replace NaN with null in every floating-point column."""
    return map_columns(df, nan_to_null, columns_of_type(df, FLOATS))


def fill_nulls(
    df: DataFrame,
    text: str = "",
    boolean: bool | None = None,
    number: float | None = None,
    timestamp: datetime | None = None,
) -> DataFrame:
    """Fill nulls and NaNs by column type. Strings are always filled; other types only if a fill value is given.

    The defaults produce the canonical format in which the warehouse stores and compares rows.
    """
    fill_values = {StringType: text, BooleanType: boolean, NumericType: number}
    fill_literals = {
        data_type: F.lit(value)
        for data_type, value in fill_values.items()
        if value is not None
    }
    if timestamp is not None:
        fill_literals[TIMESTAMPS] = moment(timestamp)
    filled_cols = {
        name: F.coalesce(
            column(name), value.cast(df.schema[name].dataType.simpleString())
        )
        for data_type, value in fill_literals.items()
        for name in columns_of_type(df, data_type)
    }
    return without_nan(df).withColumns(filled_cols)


def cast_like(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast columns to their types in ``schema``, matching by name. Timestamps cast to string lose fractional seconds."""

    def cast_field(field: StructField, target_type: DataType) -> Column:
        is_timestamp_to_string = isinstance(field.dataType, TIMESTAMPS) and isinstance(
            target_type, StringType
        )
        return (
            iso_text(column(field.name))
            if is_timestamp_to_string
            else column(field.name).cast(target_type)
        )

    target_types = {field.name: field.dataType for field in schema}
    mismatched_fields = [
        field
        for field in df.schema
        if target_types.get(field.name, field.dataType) != field.dataType
    ]
    return df.withColumns(
        {
            field.name: cast_field(field, target_types[field.name])
            for field in mismatched_fields
        }
    )


def to_storage_types(df: DataFrame) -> DataFrame:
    """Cast for a store that supports only integer, real and text types. Booleans become 1 or 0; NaN becomes null."""

    def get_storage_type(data_type: DataType) -> DataType:
        if isinstance(data_type, (IntegralType, BooleanType)):
            return LongType()
        return DoubleType() if isinstance(data_type, FLOATS) else StringType()

    fields = [
        StructField(field.name, get_storage_type(field.dataType)) for field in df.schema
    ]
    return cast_like(without_nan(df), StructType(fields))


def add_missing_columns(df: DataFrame, schema: StructType) -> DataFrame:
    """Append a null column for each field in ``schema`` that is missing from ``df``."""
    return df.withColumns(
        {
            f.name: F.lit(None).cast(f.dataType)
            for f in schema
            if f.name not in df.columns
        }
    )


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Rename all columns to valid names that are unique ignoring case."""
    return df.toDF(*column_names(df.columns))


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping columns in first-seen order. Missing columns are filled with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
