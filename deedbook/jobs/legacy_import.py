"""Import history tables from a legacy database that supports only integer, real and text types."""

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from deedbook.entities import (
    BIGINT,
    BOOLEAN,
    DOUBLE,
    LEADS,
    SALES,
    STRING,
    TIMESTAMP,
    Entity,
)
from deedbook.functions.dates import parse_with_format
from deedbook.functions.logic import column
from deedbook.functions.numbers import parse_number, parse_whole_number
from deedbook.operators.columns import without_nan
from deedbook.operators.constraints import ConstraintError, require_columns
from deedbook.operators.spread import repartition_if_small
from deedbook.threads import run_concurrently
from deedbook.warehouse import Warehouse

log = logging.getLogger(__name__)

# Legacy timestamps are always month-first, so the day-first parsing used in cleaning must not be applied to them.
LEGACY_TIMESTAMP_FORMAT = "MM/dd/yyyy HH:mm:ss"


@dataclass(frozen=True)
class Imported:
    rows_read: int
    rows_stored: int


def import_legacy_warehouse(
    spark: SparkSession, source_dir: str, location: str
) -> dict[str, Imported]:
    """Import the Parquet extracts ``leads_history`` and ``sales_history`` in ``source_dir`` as history tables.

    Only the types change: no row is dropped, merged, renumbered or repaired, and text is not cleaned again. A missing
    column, unparseable value or constraint violation raises ``ConstraintError`` and leaves that table unchanged; the
    other is still imported. Subsequent loads continue from the imported rows. Returns the row counts for each table.
    """
    warehouse = Warehouse(spark, location)
    entities = {f"{entity.name}_history": entity for entity in (LEADS, SALES)}
    tasks = (
        partial(_import_history, warehouse, entity, f"{source_dir}/{name}")
        for name, entity in entities.items()
    )
    return dict(zip(entities, run_concurrently(spark, *tasks)))


def restore_types(df: DataFrame, schema: StructType) -> tuple[DataFrame, int]:
    """Return the DataFrame cast to ``schema`` and its row count. NaN, and ``''`` in non-string columns, become null.

    Raises a ``ConstraintError`` listing every column with a value that cannot be cast losslessly.
    """
    require_columns(df, schema.names)
    raw_df = without_nan(df)
    casts = {
        f.name: _cast_losslessly(
            column(f.name), raw_df.schema[f.name].dataType, f.dataType
        )
        for f in schema
    }
    cast_failed = {
        name: value.isNull() & (column(name).cast("string") != "")
        for name, value in casts.items()
    }
    sample_exprs = (
        F.min(F.when(failed, column(name))) for name, failed in cast_failed.items()
    )
    row_count, *samples = raw_df.agg(F.count("*"), *sample_exprs).first()
    if errors := [
        f"{name}, such as {value!r}"
        for name, value in zip(casts, samples)
        if value is not None
    ]:
        raise ConstraintError(f"Unreadable values in the column {'; '.join(errors)}")
    return (
        raw_df.select(*(value.alias(name) for name, value in casts.items())),
        row_count,
    )


def _import_history(warehouse: Warehouse, entity: Entity, path: str) -> Imported:
    history = warehouse.history(entity)
    df, rows_read = restore_types(
        repartition_if_small(warehouse.spark.read.parquet(path)), entity.history_schema
    )
    counts = Imported(
        rows_read, history.rewrite_all(history.pointer(), df, progress={})
    )
    log.info("Imported the history of %s: %s", entity.name, counts)
    return counts


def _cast_losslessly(
    value: Column, source_type: DataType, target_type: DataType
) -> Column:
    """Cast the value to ``target_type``, returning null if it cannot be represented exactly."""
    if source_type == target_type or target_type == STRING:
        return value.cast(target_type)
    if target_type == TIMESTAMP:
        return parse_with_format(value.cast("string"), LEGACY_TIMESTAMP_FORMAT)
    if target_type == DOUBLE:
        return parse_number(value) if source_type == STRING else value.try_cast(DOUBLE)
    integer = (
        parse_whole_number(value)
        if source_type == STRING
        else F.when(value % 1 == 0, value.try_cast(BIGINT))
    )
    return (
        F.when(integer.isin(0, 1), integer == 1) if target_type == BOOLEAN else integer
    )
