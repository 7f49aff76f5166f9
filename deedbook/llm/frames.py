"""Helpers for running vectorised code over DataFrames in bounded-size chunks and joining small results back."""

import uuid
from collections.abc import Callable, Iterator, Mapping
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, BinaryType, StringType, StructField, StructType

from deedbook.functions.logic import column
from deedbook.sources.scratch import write_scratch

# A chunk's intermediate arrays are tens of times its size and should still fit in the CPU cache.
CHUNK_BYTES = 1 << 18
# Fixed per-row overhead, which also bounds chunks of very short texts.
_ROW_BYTES = 256
ARROW_BATCH_BYTES = 4 << 20
BROADCAST_BYTES = 16 << 20

Columns = Mapping[str, Any]


def whole_text(name: str = "text") -> Column:
    """Return the column as a string, replacing null with ``''`` and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(column(name).cast("string"), F.lit("")))


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to a few megabytes, unless the session already sets a limit.

    Both the JVM and the Python worker retain several times the largest batch size, outside the executor heap.
    """
    conf_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    spark.conf.set(conf_key, spark.conf.get(conf_key, str(ARROW_BATCH_BYTES)))


def iter_chunks(
    batch: pa.RecordBatch, size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield slices of ``batch`` with about ``size`` bytes or list elements in the first column. Rows are not split."""
    first_col = batch.column(0)
    lengths = (
        pc.list_value_length(first_col)
        if pa.types.is_list(first_col.type)
        else pc.binary_length(first_col)
    )
    chunk_ids = np.cumsum(lengths.to_numpy().astype(np.int64) + _ROW_BYTES) // size
    bounds = [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist(), len(batch)]
    for start, end in zip(bounds, bounds[1:]):
        yield batch.slice(start, end - start)


def with_computed_columns(
    df: DataFrame, schema: str, compute: Callable[..., Columns], *inputs: Column
) -> DataFrame:
    """Add the columns in ``schema`` by calling ``compute`` on each chunk, with one Arrow array per input.

    Only ``inputs`` are sent to the Python worker. Existing columns with the same names are replaced.
    """
    use_small_batches(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in iter_chunks(pa.RecordBatch.from_struct_array(batch)):
                yield pa.RecordBatch.from_pydict(
                    compute(*chunk.columns), arrow_schema
                ).to_struct_array()

    # Mark the UDF nondeterministic, or Spark would inline it into filters on its result and evaluate it twice.
    udf = F.arrow_udf(process_batches, spark_schema).asNondeterministic()
    temp_col = f"_{uuid.uuid4().hex}"
    computed_df = df.withColumn(
        temp_col,
        udf(F.struct(*(col.alias(f"_{idx}") for idx, col in enumerate(inputs)))),
    )
    return computed_df.withColumns(
        {name: F.col(temp_col)[name] for name in spark_schema.names}
    ).drop(temp_col)


def map_chunks(
    df: DataFrame, schema: str, compute: Callable[..., Columns], size: int = CHUNK_BYTES
) -> DataFrame:
    """Map ``compute`` over chunks of ``df``. It takes one Arrow array per column and may return any number of rows."""
    use_small_batches(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_chunks(batch, size):
                yield pa.RecordBatch.from_pydict(compute(*chunk.columns), arrow_schema)

    return df.mapInArrow(process_batches, spark_schema)


def prepare_join_side(df: DataFrame) -> DataFrame:
    """Materialise ``df`` for a join with the corpus, adding a broadcast hint if its estimated size is small enough.

    Broadcasting avoids shuffling the corpus. Above ``BROADCAST_BYTES``, a shuffle join gives the same result.
    """
    scratch = write_scratch(
        df,
        size=F.sum(
            sum(map(_estimate_field_bytes, df.schema.fields), F.lit(16).cast("long"))
        ),
    )
    return (
        F.broadcast(scratch.read())
        if (scratch.metrics["size"] or 0) <= BROADCAST_BYTES
        else scratch.read()
    )


def _estimate_field_bytes(field: StructField) -> Column:
    if isinstance(field.dataType, StringType | BinaryType):
        return 8 + F.zeroifnull(F.octet_length(column(field.name)))
    if isinstance(field.dataType, ArrayType):
        array_col = column(field.name)
        return 8 + F.zeroifnull(
            8 * F.array_size(array_col) + F.octet_length(F.to_json(array_col))
        )
    return F.lit(8)
