"""Apply an expensive string transformation once per distinct value instead of once per cell.

Statuses, campaigns and locations repeat millions of times, and their cardinality levels off as a table grows. Frequent
values are therefore transformed once and broadcast as a lookup table. The long tail is too large to broadcast and is
transformed inline. The input rows are never shuffled.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deedbook.functions.logic import column, quoted
from deedbook.operators.columns import map_as_text
from deedbook.operators.spread import repartition_across_cores
from deedbook.sources.scratch import materialize

# Below this many cells, counting value frequencies costs more than transforming every cell.
MIN_CELLS = 400_000
DICTIONARY_BYTES = 32 << 20
_ENTRY_OVERHEAD_BYTES = 32


def map_recurring_text(
    df: DataFrame,
    func: Callable[[Column], Column],
    col_names: Sequence[str],
    source: DataFrame | None = None,
) -> DataFrame:
    """Apply a deterministic ``func`` like ``map_as_text``, but evaluate it only once for each frequent value.

    Value frequencies are computed from ``source``, which defaults to ``df`` and should be cheap to scan.
    """
    source = df if source is None else source
    cell_count = source.count() * len(col_names)
    if cell_count < MIN_CELLS:
        return map_as_text(df, func, col_names)

    frequent_values = repartition_across_cores(
        find_frequent_values(source, col_names, cell_count)
    )
    lookup_df = materialize(
        map_as_text(
            frequent_values.withColumn("result", F.col("value")), func, ["result"]
        )
    )
    for i, name in enumerate(col_names):
        broadcast_lookup = F.broadcast(lookup_df.toDF(f"_value_{i}", f"_result_{i}"))
        df = df.join(
            broadcast_lookup, F.expr(f"string({quoted(name)}) = _value_{i}"), "left"
        )
    unmatched = {
        name: F.expr(f"if(_value_{i} IS NULL, {quoted(name)}, null)")
        for i, name in enumerate(col_names)
    }
    merged = {
        name: F.expr(f"if(_value_{i} IS NULL, {quoted(name)}, _result_{i})")
        for i, name in enumerate(col_names)
    }
    temp_cols = [
        f"_{prefix}_{i}"
        for prefix in ("value", "result")
        for i in range(len(col_names))
    ]
    return (
        map_as_text(df.withColumns(unmatched), func, col_names)
        .withColumns(merged)
        .drop(*temp_cols)
    )


def find_frequent_values(
    source: DataFrame, col_names: Sequence[str], cell_count: int
) -> DataFrame:
    """Return each ``value`` whose entry size is at most its relative frequency times ``DICTIONARY_BYTES``.

    Relative frequencies sum to at most one, so the selected values always fit in ``DICTIONARY_BYTES``.
    """
    values = source.select(
        F.explode(F.array(*(column(name).cast("string") for name in col_names))).alias(
            "value"
        )
    )
    byte_budget = F.col("count") * (DICTIONARY_BYTES / cell_count)
    value_counts = values.groupBy("value").count()
    return value_counts.where(
        F.octet_length("value") + _ENTRY_OVERHEAD_BYTES <= byte_budget
    ).select("value")
