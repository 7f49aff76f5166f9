"""Query SCD Type 2 history tables, which have one row per version of each business key.

``id`` is the surrogate key and ``src_id`` the business key. A version is valid from ``effective_start_date``
(inclusive) to ``effective_end_date`` (exclusive, null while open). Stored histories are not assumed to be consistent:
a key may have several current rows or none, and its versions may overlap or leave gaps.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deedbook.functions.dates import moment
from deedbook.functions.logic import quoted
from deedbook.operators.dedupe import keep_last
from deedbook.operators.ordered import Ordered

START = "effective_start_date"
END = "effective_end_date"
KEY_COLUMNS = ("id", "src_id")
VALIDITY_COLUMNS = (START, END, "is_current", "version_id")
NOT_NULL_COLUMNS = ("id", "src_id", START, "is_current", "version_id")
KEPT = "kept"
REOPENED = "reopened"
REMOVED = "removed"


def get_attribute_columns(history: DataFrame) -> list[str]:
    return [
        name for name in history.columns if name not in KEY_COLUMNS + VALIDITY_COLUMNS
    ]


def current_rows(history: DataFrame) -> DataFrame:
    """Return the rows flagged as current, regardless of their effective dates."""
    return history.where("is_current")


def find_dormant_keys(history: DataFrame) -> DataFrame:
    """Return the ``src_id`` and highest ``version_id`` of each key whose highest version has no current row."""
    max_version = F.max("version_id")
    max_current_version = F.max(F.when(F.col("is_current"), F.col("version_id")))
    per_key = history.groupBy("src_id").agg(
        max_version.alias("version_id"), max_current_version.alias("current")
    )
    return per_key.where("NOT version_id <=> current").drop("current")


def is_valid_at(as_of: Column) -> Column:
    return (F.col(START) <= as_of) & (F.col(END).isNull() | (F.col(END) > as_of))


def rows_valid_at(history: DataFrame, as_of: datetime) -> DataFrame:
    """Return the rows whose validity interval contains ``as_of``, regardless of ``is_current``."""
    return history.where(is_valid_at(moment(as_of)))


def with_rollback_action(history: DataFrame, as_of: datetime) -> DataFrame:
    """Roll each row back to ``as_of`` independently, and add the required ``action`` as a column.

    Rows that started later are marked ``REMOVED`` and left unchanged. Rows that only ended later are ``REOPENED``.
    """
    action = (
        F.when(F.col(START) > moment(as_of), REMOVED)
        .when(F.col(END) > moment(as_of), REOPENED)
        .otherwise(KEPT)
    )
    is_reopened = F.col("action") == REOPENED
    validity_updates = {
        END: F.when(~is_reopened, F.col(END)),
        "is_current": is_reopened | F.col("is_current"),
    }
    return history.withColumn("action", action).withColumns(validity_updates)


def deduplicate_by_key(df: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate by business key, keeping the row with the highest surrogate id.

    Pass the required ``columns`` to prune the others from the scan and the shuffle.
    """
    return keep_last(
        df.select(*KEY_COLUMNS, *columns) if columns else df, ["src_id"], ["id"]
    )


def to_source_schema(df: DataFrame) -> DataFrame:
    """Project history rows to the source schema: ``src_id`` as ``id``, followed by the attributes."""
    return df.selectExpr("src_id AS id", *map(quoted, get_attribute_columns(df)))


def order_by_version(history: DataFrame) -> Ordered:
    return Ordered.of(history, ["src_id"], ["version_id", "id"])
