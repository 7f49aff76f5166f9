"""Not-null and unique constraints. Parquet enforces neither, so tables are validated before they are published."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from deedbook.functions.logic import column, quoted
from deedbook.operators.columns import union_by_name
from deedbook.operators.key_filter import prefilter_by_keys
from deedbook.operators.spread import coalesce_if_tiny

_VIOLATION_COLUMNS = ("rule", "column_name", "violations")


class ConstraintError(ValueError):
    """Raised when data violates a constraint of its target table.

    Attributes:
        null_rows: Number of rows with a null in a required column.
        repeated_keys: Number of distinct keys that occur more than once.
    """

    def __init__(self, message: str, null_rows: int = 0, repeated_keys: int = 0):
        super().__init__(message)
        self.null_rows = null_rows
        self.repeated_keys = repeated_keys


@dataclass(frozen=True)
class Constraints:
    """A table's not-null columns and optional unique key. Null keys do not count as duplicates."""

    not_null: tuple[str, ...] = ()
    unique: str | None = None

    @classmethod
    def from_json(cls, data: Mapping[str, Any]) -> "Constraints":
        return cls(tuple(data["not_null"]), data["unique"])

    def __bool__(self) -> bool:
        return bool(self.not_null or self.unique)

    def enforce(self, df: DataFrame) -> None:
        """Validate ``df``, raising a :class:`ConstraintError` that lists every violated constraint.

        For valid data, this scans only the key column and the row groups whose statistics do not rule out nulls.
        """
        keys = [self.unique] if self.unique else []
        require_columns(df, [*self.not_null, *keys])
        rows_with_nulls = coalesce_if_tiny(df.where(~all_not_null(self.not_null)))
        counts = [_duplicate_counts(coalesce_if_tiny(df), key, by=()) for key in keys]
        counts += (
            [_null_counts(rows_with_nulls, self.not_null, by=())]
            if self.not_null
            else []
        )
        failures = (
            sorted(
                union_by_name(counts)
                .where("violations > 0")
                .select(*_VIOLATION_COLUMNS)
                .collect()
            )
            if counts
            else []
        )
        if failures:
            summary = "; ".join(
                f"{rule}({name}) in {violations} row(s)"
                for rule, name, violations in failures
            )
            key_counts = [
                df.groupBy(column(key).alias("key")).count().dropna() for key in keys
            ]
            duplicate_key_count = sum(
                counts_df.where("count > 1").count() for counts_df in key_counts
            )
            raise ConstraintError(
                f"Broken constraints: {summary}",
                rows_with_nulls.count(),
                duplicate_key_count,
            )

    def enforce_addition(self, existing_df: DataFrame, new_df: DataFrame) -> None:
        """Run :meth:`enforce` on the union of two materialized tables, assuming ``existing_df`` is already valid.

        Only existing keys that might match a new key are read and shuffled.
        """
        self.enforce(
            new_df.unionByName(prefilter_by_keys(existing_df, new_df, self.unique))
            if self.unique
            else new_df
        )


def require_columns(df: DataFrame, names: Sequence[str]) -> None:
    if missing := [name for name in names if name not in df.columns]:
        raise ConstraintError(f"The table lacks the column(s) {', '.join(missing)}")


def broken_constraints(required_cols: Sequence[str]) -> Column:
    """Return a row's not-null violations, e.g. ``not_null(id), not_null(buyer)``, or null if it has none."""
    labels = [
        F.when(column(name).isNull(), f"not_null({name})") for name in required_cols
    ]
    return F.nullif(F.concat_ws(", ", *labels), F.lit(""))


def all_not_null(names: Sequence[str]) -> Column:
    """Return true if none of the columns is null. The predicate can be pushed down to Parquet row group statistics."""
    return F.expr(
        " AND ".join(["true", *(f"{quoted(name)} IS NOT NULL" for name in names)])
    )


def count_violations(
    df: DataFrame, not_null: Sequence[str], unique: str, by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per group, ``rule`` and ``column_name``, with a ``violations`` count and a ``passed`` flag."""
    require_columns(df, [*not_null, unique])
    counts = _null_counts(df, not_null, by).unionByName(
        _duplicate_counts(df, unique, by)
    )
    return counts.select(
        *by, *_VIOLATION_COLUMNS, (F.col("violations") == 0).alias("passed")
    )


def _null_counts(df: DataFrame, names: Sequence[str], by: Sequence[str]) -> DataFrame:
    count_exprs = [
        F.expr(f"count_if({quoted(name)} IS NULL) AS {quoted(name)}") for name in names
    ]
    counts_by_column = (
        df.groupBy(*by)
        .agg(*count_exprs)
        .unpivot(list(by), None, "column_name", "violations")
    )
    return counts_by_column.withColumn("rule", F.lit("not_null"))


def _duplicate_counts(df: DataFrame, name: str, by: Sequence[str]) -> DataFrame:
    """Count duplicates. Integer keys are packed into 64-bit bitmaps, shrinking the shuffle 64x for consecutive ids."""
    key = quoted(name)
    if isinstance(df.schema[name].dataType, IntegralType):
        bucket = f"shiftright({key}, 6)"
        bit_mask = f"shiftleft(1L, int({key} & 63))"
    else:
        bucket = key
        bit_mask = f"if({key} IS NULL, null, 1)"
    bucket_counts = df.groupBy(*by, F.expr(bucket)).agg(
        F.expr(f"count({key}) - bit_count(bit_or({bit_mask})) AS repeats")
    )
    totals = bucket_counts.groupBy(*by).agg(
        F.expr("coalesce(sum(repeats), 0) AS violations")
    )
    return totals.withColumns({"rule": F.lit("unique"), "column_name": F.lit(name)})
