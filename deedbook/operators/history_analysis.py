"""Integrity checks, repair, compaction and trend analysis for SCD Type 2 history tables."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType

from deedbook.functions.dates import iso_text, seconds_between
from deedbook.functions.logic import column, quoted
from deedbook.functions.numbers import two_decimals
from deedbook.operators.columns import FLOATS, TIMESTAMPS, fill_nulls
from deedbook.operators.merge import find_change_rows
from deedbook.operators.ordered import (
    Ordered,
    last_struct,
    lead_struct,
    group_size,
    position,
    lag_struct,
)
from deedbook.operators.versions import (
    END,
    KEY_COLUMNS,
    START,
    VALIDITY_COLUMNS,
    get_attribute_columns,
    order_by_version,
)

_SECONDS_PER_DAY = 86_400


def find_integrity_issues(history: DataFrame) -> DataFrame:
    """Return one row per ``src_id`` and detected ``issue``, with the key's number of ``versions``."""
    versions = (
        order_by_version(history.select(*KEY_COLUMNS, *VALIDITY_COLUMNS))
        .add(_position=position(), _next=lead_struct(START))
        .rows
    )
    start = F.col(START)
    end = F.col(END)
    next_start = F.col("_next")[START]
    is_current = F.col("is_current")
    issue_conditions = {
        "no_current": F.count_if(is_current) == 0,
        "many_current": F.count_if(is_current) > 1,
        "version_sequence": F.bool_or(F.col("version_id") != F.col("_position")),
        "gap": F.bool_or(end < next_start),
        "overlap": F.bool_or(
            next_start.isNotNull() & (end.isNull() | (end > next_start))
        ),
        "flag_mismatch": F.bool_or(is_current != end.isNull()),
        "negative_span": F.bool_or(end < start),
    }
    issues = F.array_compact(
        F.array(
            *(F.when(condition, issue) for issue, condition in issue_conditions.items())
        )
    )
    issues_by_key = versions.groupBy("src_id").agg(
        issues.alias("issues"), F.count("*").alias("versions")
    )
    return issues_by_key.select(
        "src_id", F.explode("issues").alias("issue"), "versions"
    )


def repair(history: DataFrame) -> DataFrame:
    """Rebuild each key's validity intervals so that each version ends when the next starts and the last is current.

    Rows are ordered by start time, existing version and id; none are added or dropped. ``former`` holds the original
    end time, current flag and version, and ``repaired`` indicates whether any of them changed.
    """
    repair_cols = (END, "is_current", "version_id")
    ordered = Ordered.of(history, ["src_id"], [START, "version_id", "id"])
    versions = ordered.add(
        _position=position(), _next=lead_struct(START)
    ).rows.withColumn("former", F.struct(*repair_cols))
    repaired = versions.withColumns(
        dict(
            zip(
                repair_cols,
                (F.col("_next")[START], F.col("_next").isNull(), F.col("_position")),
            )
        )
    )
    return repaired.withColumn(
        "repaired", ~F.struct(*repair_cols).eqNullSafe(F.col("former"))
    ).drop("_position", "_next")


def compact(history: DataFrame) -> DataFrame:
    """Merge each run of contiguous versions with identical attributes, and renumber the versions.

    The merged row takes its ids, attributes and start time from the run's first row, and its end time and current flag
    from the last. ``merged_rows`` is the run length. Two versions are contiguous if the earlier is not current and ends
    exactly when the later starts.
    """
    attributes_sql = ", ".join(map(quoted, get_attribute_columns(history)))
    states = fill_nulls(
        history.selectExpr("*", f"struct({attributes_sql}) AS _stored")
    ).selectExpr(
        *KEY_COLUMNS,
        *VALIDITY_COLUMNS,
        "_stored",
        f"struct({attributes_sql}) AS _state",
    )
    previous = F.col("_before")
    continues_run = (
        ~previous["is_current"]
        & (previous[END] == F.col(START))
        & (previous["_state"] == F.col("_state"))
    )
    versions = order_by_version(states).add(
        _position=position(),
        _size=group_size(),
        _before=lag_struct("_state", END, "is_current"),
        _last=last_struct(*VALIDITY_COLUMNS),
    )
    # A run ends at the row before the next run, or at the key's last row if there is no next run.
    run_starts = versions.where(~continues_run.eqNullSafe(True)).add(
        _run=position(), _next=lead_struct("_position", "_before")
    )
    return run_starts.rows.selectExpr(
        *KEY_COLUMNS,
        "_stored.*",
        START,
        *(
            f"if(_next IS NULL, _last.{name}, _next._before.{name}) AS {name}"
            for name in (END, "is_current")
        ),
        "_run AS version_id",
        "coalesce(_next._position, _size + 1) - _position AS merged_rows",
    )


def attribute_changes(history: DataFrame) -> DataFrame:
    """Return one row per ``attribute`` changed since the previous version, with the old and new values as strings."""
    attribute_cols = get_attribute_columns(history)

    def diff_attribute(name: str) -> Column:
        old = F.expr(f"_before.{quoted(name)}")
        new = column(name)
        data_type = history.schema[name].dataType
        return F.when(
            ~old.eqNullSafe(new),
            F.array(F.lit(name), _as_text(old, data_type), _as_text(new, data_type)),
        )

    with_previous = (
        order_by_version(fill_nulls(history))
        .add(_before=lag_struct(*attribute_cols))
        .rows.where("_before IS NOT NULL")
    )
    changes = with_previous.withColumn(
        "_change",
        F.explode(F.array_compact(F.array(*map(diff_attribute, attribute_cols)))),
    )
    return changes.selectExpr(
        "id",
        "_change[0] AS attribute",
        "src_id",
        "version_id",
        f"{START} AS changed_at",
        "_change[1] AS old_value",
        "_change[2] AS new_value",
    )


def transitions(history: DataFrame, state_col: str) -> DataFrame:
    """Summarize the state transitions of one attribute.

    Returns one row per ``from_state`` and ``to_state``, with counts of ``transitions`` and distinct ``keys``, and
    ``avg_days``, the mean time between entering ``from_state`` and entering ``to_state``.
    """
    state_changes = find_change_rows(
        order_by_version(history.select(*KEY_COLUMNS, "version_id", START, state_col)),
        [state_col],
    )
    with_next = state_changes.add(_next=lead_struct(state_col, START)).rows.where(
        "_next IS NOT NULL"
    )
    total_seconds = F.sum(seconds_between(F.col(START), F.col("_next")[START])).cast(
        "double"
    )
    return with_next.groupBy(
        F.col(state_col).alias("from_state"),
        F.col("_next")[state_col].alias("to_state"),
    ).agg(
        F.count("*").alias("transitions"),
        F.count_distinct("src_id").alias("keys"),
        (total_seconds / F.count("*") / _SECONDS_PER_DAY).alias("avg_days"),
    )


def daily_counts(history: DataFrame, state_col: str) -> DataFrame:
    """Count the distinct ``keys`` in each state at the end of every ``day``, from the first start date to the last.

    Rather than exploding versions into days, each emits +1 on its start date and -1 on its end date, and only the
    running totals are exploded. Both windows follow a daily aggregation, so their partitions hold at most one row
    per day.
    """
    start_date = F.col(START).cast("date")
    end_date = F.col(END).cast("date")
    deltas = history.where(end_date.isNull() | (end_date > start_date)).select(
        "src_id",
        state_col,
        F.stack(F.lit(2), start_date, F.lit(1), end_date, F.lit(-1)).alias(
            "day", "step"
        ),
    )
    deltas_by_key = (
        deltas.where("day IS NOT NULL")
        .groupBy("src_id", state_col, "day")
        .agg(F.sum("step").alias("step"))
    )
    open_versions = F.sum("step").over(
        Window.partitionBy("src_id", state_col).orderBy("day")
    )
    # Count a key with overlapping versions once: +1 when the first opens and -1 when the last closes.
    distinct_key_deltas = deltas_by_key.withColumn("open", open_versions).withColumn(
        "step", F.expr("int(open > 0) - int(open > step)")
    )

    state_window = Window.partitionBy(state_col).orderBy("day")
    last_day = history.agg(F.max(start_date)).scalar()
    running_totals = (
        distinct_key_deltas.groupBy(state_col, "day")
        .agg(F.sum("step").alias("step"))
        .withColumns(
            {
                "keys": F.sum("step").over(state_window),
                "until": F.date_sub(F.lead("day").over(state_window), 1),
            }
        )
        .withColumn("until", F.least("until", last_day))
        .where("keys > 0 AND day <= until")
    )
    return running_totals.select(
        F.explode(F.sequence("day", "until")).alias("day"), state_col, "keys"
    )


def _as_text(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, TIMESTAMPS):
        return iso_text(value)
    if isinstance(data_type, FLOATS):
        return two_decimals(value)
    return (
        F.when(value != "", value)
        if isinstance(data_type, StringType)
        else value.cast("string")
    )
