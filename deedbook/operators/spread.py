"""Partitioning helpers for cases where Spark's size- and file-based heuristics choose a poor task count."""

from pyspark.sql import DataFrame

# A Parquet row group is read by a single task, and is rarely smaller than this in a table with several row groups.
_ROW_GROUP_BYTES = 32 << 20
_MIN_TASK_BYTES = 64 << 10
# Adaptive query execution (AQE) coalesces shuffle partitions smaller than this, even if that leaves cores idle.
_MIN_PARTITION_BYTES = 1 << 20
# Up to this size, processing the data in one task is much faster than shuffling it.
TINY_BYTES = 4 << 20
# Spark's default size estimate for a source without statistics.
UNKNOWN_BYTES = 2**63 - 1


def estimate_input_bytes(df: DataFrame) -> int:
    """Estimate a DataFrame's input size without executing it. Very large if any source's size is unknown."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(leaves.apply(i).stats().sizeInBytes())) for i in range(leaves.size())
    )


def repartition_if_small(table: DataFrame) -> DataFrame:
    """Repartition a stored table that is too small to give each core a row group. Otherwise return it unchanged."""
    num_cores = table.sparkSession.sparkContext.defaultParallelism
    input_bytes = estimate_input_bytes(table)
    num_partitions = min(num_cores, input_bytes // _MIN_TASK_BYTES)
    needs_repartition = (
        input_bytes < num_cores * _ROW_GROUP_BYTES
        and len(table.inputFiles()) < num_partitions
    )
    return table.repartition(num_partitions) if needs_repartition else table


def repartition_groups_if_small(df: DataFrame) -> DataFrame:
    """Apply :func:`repartition_if_small` to an aggregation that retains most rows.

    Above one megabyte per core, the aggregation's own shuffle provides enough parallelism.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        repartition_if_small(df)
        if estimate_input_bytes(df) <= max(TINY_BYTES, num_cores * _MIN_PARTITION_BYTES)
        else df
    )


def is_tiny(table: DataFrame) -> bool:
    return estimate_input_bytes(table) <= TINY_BYTES


def coalesce_if_tiny(table: DataFrame) -> DataFrame:
    """Coalesce a stored table of a few megabytes to one partition, so that grouping it needs no shuffle."""
    return table.coalesce(1) if is_tiny(table) else table


def repartition_across_cores(df: DataFrame) -> DataFrame:
    """Repartition to the default parallelism, since Spark may coalesce a small aggregation result to one task."""
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism)
