"""Intermediate results written to shared storage so that they survive executor loss.

All data goes into one new directory under ``spark.checkpoint.dir``. That new directory is deleted on application exit.
"""

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from functools import cache

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession

from deedbook.sources.filesystem import Location
from deedbook.sources.formats import PARQUET, Written


def create_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch directory path."""
    shared = spark.conf.get("spark.checkpoint.dir", None) or _get_fallback_dir(
        spark.sparkContext
    )
    return f"{_get_application_dir(spark, shared)}/{prefix}-{uuid.uuid4().hex}"


def temporary_dir(spark: SparkSession, prefix: str) -> AbstractContextManager[str]:
    """Create a directory scoped to a ``with`` block, for long-running jobs that cannot defer cleanup until exit."""
    return Location(spark, create_scratch_dir(spark, prefix)).created_for_now()


def write_scratch(
    df: DataFrame, partition_by: str | None = None, **metrics: Column
) -> Written:
    """Write ``df`` to a scratch table, computing the row count and any other ``metrics`` in the same pass."""
    return PARQUET.write(
        df, create_scratch_dir(df.sparkSession, "step"), partition_by, **metrics
    )


def materialize(df: DataFrame) -> DataFrame:
    """Truncate lineage by writing to Parquet. Unlike a checkpoint, this allows column pruning on later reads."""
    return write_scratch(df).read()


@contextmanager
def bucketed_for_joins(df: DataFrame, keys: Sequence[str]) -> Iterator[DataFrame]:
    """Shuffle ``df`` once into a bucketed table, so joins on ``keys`` within the block shuffle only the other side.

    Spark stores bucketing metadata in the catalog, so the table stays registered there until the block exits.
    """
    spark = df.sparkSession
    table_name = f"scratch_{uuid.uuid4().hex}"
    num_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    writer = df.repartition(num_buckets, *keys).write.bucketBy(num_buckets, *keys)
    writer.saveAsTable(
        table_name, PARQUET.name, path=create_scratch_dir(spark, "buckets")
    )
    try:
        yield spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")


@cache
def _get_application_dir(spark: SparkSession, shared: str) -> str:
    app_dir = Location(spark, f"{shared}/deedbook-{uuid.uuid4().hex}")
    app_dir.create_until_exit()
    return app_dir.uri


def _get_fallback_dir(sc: SparkContext) -> str:
    if checkpoint_dir := sc.getCheckpointDir():
        return checkpoint_dir
    if sc.master == "local" or sc.master.startswith("local["):
        return tempfile.gettempdir()
    raise RuntimeError("Set spark.checkpoint.dir to a folder that all executors share")
