"""Many-to-one lookup join, used by all operators whose join keys may be skewed."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from deedbook.functions.logic import all_of, column


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str] | Mapping[str, str],
    how: str = "left",
) -> DataFrame:
    """Join ``df`` to ``lookup_df`` using null-safe equality. ``lookup_df`` must have at most one row per key.

    ``on`` lists the shared join keys, or maps key columns in ``df`` to those in ``lookup_df``. The lookup table's key
    columns are dropped from the result.

    No broadcast is forced: Spark broadcasts the lookup table if it is small enough, and otherwise splits skewed
    partitions. Skew join optimization requires both sides to come directly from a shuffle. A plain equi-join prevents
    this by reusing the partitioning of a table just grouped by the join key, whereas a null-safe key is reshuffled.
    """
    key_mapping = on if isinstance(on, Mapping) else {name: name for name in on}
    key_aliases = {
        right_key: f"_key_{index}"
        for index, right_key in enumerate(key_mapping.values())
    }
    join_condition = all_of(
        column(left_key).eqNullSafe(column(key_aliases[right_key]))
        for left_key, right_key in key_mapping.items()
    )
    return df.join(lookup_df.withColumnsRenamed(key_aliases), join_condition, how).drop(
        *key_aliases.values()
    )
