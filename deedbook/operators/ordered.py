"""Skew-tolerant window functions for groups of any size.

A standard window sorts each group in one task, so a single hot key or a global row number stalls the job. This module
samples the data to find oversized groups and range-partitions them into consecutive *slices*, each its own window
partition. State needed across slices (such as the preceding row count or the last row) is aggregated to one row per
slice and joined back.

A row's slice depends only on its values, so task retries are deterministic. Sampling affects load balancing, never
the result.

    Ordered.of(leads, ["customer_id"], ["created_at", "id"]).add(lead_no=position(), before=lag_struct("id"))
"""

import itertools
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from deedbook.functions.logic import column, let
from deedbook.operators.joins import lookup

# Up to this many rows, sorting in a single task is faster than sampling.
SMALL_TABLE_ROWS = 100_000
MIN_SLICE_ROWS = 4_000
MAX_SLICES = 16_384
_SLICES_PER_PARTITION = 8
_SAMPLES_PER_SLICE = 16


@dataclass(frozen=True)
class WindowMeasure:
    """A window function decomposed into per-slice and cross-slice steps.

    Attributes:
        within: Computes a row's local value, treating its slice as the whole group.
        summary: Computes the partial aggregate of one slice, given its sort key.
        across: Computes the value carried into a slice from its group's partial aggregates.
        combine: Merges ``within`` and ``across`` into the final value. ``across`` is null for unsplit groups.
    """

    within: Callable[[WindowSpec], Column]
    summary: Callable[[Column], Column]
    across: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def position() -> WindowMeasure:
    """Compute the 1-based row number within each group."""
    return replace(
        running_sum(F.lit(1)),
        within=lambda window: F.row_number().over(window).cast("bigint"),
    )


def running_sum(value: Column) -> WindowMeasure:
    """Compute the cumulative sum within each group, including the current row. ``value`` must not be null."""
    return WindowMeasure(
        within=lambda window: F.sum(value).over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        ),
        summary=lambda _: F.sum(value),
        across=lambda slice_sum, window: F.sum(slice_sum).over(
            _preceding_frame(window)
        ),
        combine=lambda local, carried: local + F.coalesce(carried, F.lit(0)),
    )


def group_size() -> WindowMeasure:
    """Count the rows in each group."""
    return WindowMeasure(
        within=lambda window: F.count("*").over(_unbounded_frame(window)),
        summary=lambda _: F.count("*"),
        across=lambda slice_size, window: F.sum(slice_size).over(
            _unbounded_frame(window)
        ),
        combine=lambda local, carried: F.coalesce(carried, local),
    )


def max_before(value: str | Column) -> WindowMeasure:
    """Compute the maximum non-null value over the preceding rows in the group."""
    return WindowMeasure(
        within=lambda window: F.max(value).over(_preceding_frame(window)),
        summary=lambda _: F.max(value),
        across=lambda slice_max, window: F.max(slice_max).over(
            _preceding_frame(window)
        ),
        combine=F.greatest,
    )


def lag_struct(*col_names: str) -> WindowMeasure:
    """Get the given columns from the previous row as a struct, or null for a group's first row."""
    return _offset_measure(col_names, F.lag, F.max_by)


def lead_struct(*col_names: str) -> WindowMeasure:
    """Get the given columns from the next row as a struct, or null for a group's last row."""
    return _offset_measure(col_names, F.lead, F.min_by)


def last_struct(*col_names: str) -> WindowMeasure:
    """Get the given columns from the group's last row as a struct."""
    values = F.struct(*map(column, col_names))
    return WindowMeasure(
        within=lambda window: F.last(values).over(_unbounded_frame(window)),
        summary=lambda sort_key: F.max_by(values, sort_key),
        across=lambda boundary_row, window: F.last(boundary_row).over(
            _unbounded_frame(window)
        ),
        combine=lambda local, carried: F.coalesce(carried, local),
    )


def nulls_last(col_name: str) -> list[Column]:
    """Return sort expressions that order a column with nulls last."""
    return [column(col_name).isNull(), column(col_name)]


@dataclass(frozen=True)
class Ordered:
    """A grouped and ordered DataFrame. All operations on one instance share a single shuffle of the rows."""

    _sliced: DataFrame
    _by: list[Column]
    _order: list[Column]
    _is_cut: Column | None = None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        partition_by: Sequence[str],
        order_by: Sequence[str | Column],
        row_count: int | None = None,
        always_cut: bool = False,
    ) -> "Ordered":
        """Group ``df`` and sort each group ascending, nulls first. An empty ``partition_by`` gives one global group.

        ``order_by`` must be unique within each group. A few columns of ``df`` are scanned several times, so it should
        be materialized or cheap to recompute. Passing ``row_count`` saves one scan. Groups in a small table are not
        split unless ``always_cut`` is set; set it when expensive per-row work follows.
        """
        keys = [column(name) for name in partition_by]
        sort_cols = [
            column(expr) if isinstance(expr, str) else expr for expr in order_by
        ]
        group_key = _positional_struct([F.lit(0), *keys])
        # The hash only selects groups to split. A collision may split a small group unnecessarily, which is harmless.
        range_key = _positional_struct([F.xxhash64(group_key), *sort_cols]).alias(
            "point"
        )
        range_keys = df.select(range_key)
        row_count = df.count() if row_count is None else row_count
        is_small = row_count <= (MIN_SLICE_ROWS if always_cut else SMALL_TABLE_ROWS)
        bounds = [] if is_small else _sample_slice_boundaries(range_keys, row_count)
        if keys and not bounds:
            return cls(df, keys, sort_cols)

        is_split = (
            F.xxhash64(group_key).isin({bound.group for bound in bounds})
            if keys
            else F.lit(True)
        )
        bounds_json = F.lit(f"[{','.join(bound.point for bound in bounds)}]")
        sorted_bounds = F.sort_array(
            F.from_json(bounds_json, ArrayType(range_keys.schema["point"].dataType))
        )
        sliced = df.withColumn(
            "_slice",
            F.when(is_split, _find_slice_index(range_key, sorted_bounds, len(bounds))),
        )
        sliced = sliced.withColumn(
            "_cut_group", F.when(F.col("_slice").isNotNull(), group_key)
        )
        return cls(
            sliced, [*keys, F.col("_slice")], sort_cols, is_split if bounds else None
        )

    @property
    def rows(self) -> DataFrame:
        return self._sliced.drop("_slice", "_cut_group")

    def where(self, condition: Column) -> "Ordered":
        """Filter the rows. Subsequent measures are computed over the remaining rows only."""
        return replace(self, _sliced=self._sliced.where(condition))

    def derive(self, **columns: Column) -> "Ordered":
        """Add columns computed from the current row only."""
        return replace(self, _sliced=self._sliced.withColumns(columns))

    def add(self, **measures: WindowMeasure) -> "Ordered":
        """Add a column for each measure."""
        window = Window.partitionBy(*self._by).orderBy(*self._order)
        result = self._sliced.withColumns(
            {name: measure.within(window) for name, measure in measures.items()}
        )
        if self._is_cut is not None:
            combined = {
                name: m.combine(F.col(name), F.col(f"_carried_{name}"))
                for name, m in measures.items()
            }
            # The broadcast has one row per slice of a split group, so MAX_SLICES bounds it regardless of input size.
            result = lookup(
                result, F.broadcast(self._carried(measures)), ["_cut_group", "_slice"]
            )
            result = result.withColumns(combined).drop(
                *(f"_carried_{name}" for name in measures)
            )
        return replace(self, _sliced=result)

    def _carried(self, measures: dict[str, WindowMeasure]) -> DataFrame:
        sort_key = _positional_struct(self._order)
        window = Window.partitionBy("_cut_group").orderBy("_slice")
        partial_aggs = [
            measure.summary(sort_key).alias(name) for name, measure in measures.items()
        ]
        carried = [
            m.across(F.col(name), window).alias(f"_carried_{name}")
            for name, m in measures.items()
        ]
        per_slice = (
            self._sliced.where(self._is_cut)
            .groupBy("_cut_group", "_slice")
            .agg(*partial_aggs)
        )
        return per_slice.select("_cut_group", "_slice", *carried)


def _sample_slice_boundaries(range_keys: DataFrame, row_count: int) -> list[Row]:
    """Return slice boundaries, each a ``group`` hash and a JSON ``point``. ``MAX_SLICES`` bounds the sample size."""
    num_partitions = int(
        range_keys.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    num_slices = min(
        row_count / MIN_SLICE_ROWS, num_partitions * _SLICES_PER_PARTITION, MAX_SLICES
    )
    sample_size = int(num_slices * _SAMPLES_PER_SLICE)
    sample = (
        range_keys.sample(min(1.0, sample_size / row_count), seed=0)
        .orderBy("point")
        .limit(2 * sample_size)
    )
    sampled_rows = sample.selectExpr(
        "point._0 AS group", "to_json(point) AS point"
    ).collect()
    groups = (
        list(rows) for _, rows in itertools.groupby(sampled_rows, lambda row: row.group)
    )
    return [
        row for rows in groups for row in rows[_SAMPLES_PER_SLICE::_SAMPLES_PER_SLICE]
    ]


def _find_slice_index(range_key: Column, bounds: Column, num_bounds: int) -> Column:
    """Count the sorted ``bounds`` less than or equal to ``range_key``, using binary search."""
    strides = F.lit(
        [1 << bit for bit in reversed(range(max(num_bounds, 1).bit_length()))]
    )

    def binary_search(target: Column) -> Column:
        def advance(index: Column, stride: Column) -> Column:
            return F.when(
                F.get(bounds, index + stride) <= target, index + stride
            ).otherwise(index)

        return F.aggregate(strides, F.lit(-1), advance) + 1

    return let(range_key, binary_search)


def _offset_measure(
    col_names: Sequence[str],
    offset_func: Callable[[Column], Column],
    boundary_agg: Callable[..., Column],
) -> WindowMeasure:
    values = F.struct(*map(column, col_names))
    return WindowMeasure(
        within=lambda window: offset_func(values).over(window),
        summary=lambda sort_key: boundary_agg(values, sort_key),
        across=lambda boundary_row, window: offset_func(boundary_row).over(window),
        combine=F.coalesce,
    )


def _positional_struct(values: Sequence[Column]) -> Column:
    return F.struct(*(value.alias(f"_{index}") for index, value in enumerate(values)))


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
