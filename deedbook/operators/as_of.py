"""As-of (point-in-time) join of events to the version that was valid at event time."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deedbook.operators.columns import union_by_name
from deedbook.operators.joins import lookup
from deedbook.operators.ordered import Ordered, running_sum
from deedbook.operators.versions import END, START, is_valid_at
from deedbook.sources.scratch import materialize, write_scratch

# Keys with at most this many versions use a plain range join. Keys with more are matched through a block index.
SHORT_HISTORY_THRESHOLD = 128

# The first and last aligned blocks of 2**level positions that are fully contained in the range [low, high).
_OUTER_BLOCKS = """
    filter(
        array(shiftright(low - 1, level) + 1, shiftright(high, level) - 1),
        block -> shiftleft(block, level) >= low AND shiftleft(block + 1, level) <= high
    )
"""


def join_as_of(
    events: DataFrame,
    history: DataFrame,
    key_col: str,
    time_col: str,
    columns: Mapping[str, str],
) -> DataFrame:
    """Add columns from the version of ``key_col`` that was valid at each event's ``time_col``, or nulls if none was.

    ``columns`` maps output names to history column names. If versions overlap, the highest surrogate id is used.
    """
    event_times = (
        events.select(F.col(key_col).alias("src_id"), F.col(time_col).alias("moment"))
        .dropna()
        .distinct()
    )
    values = F.struct(
        *(
            F.col(history_name).alias(output_name)
            for output_name, history_name in columns.items()
        )
    )
    intervals = history.select(
        "src_id", START, END, F.struct("id", values.alias("values")).alias("version")
    )

    long_histories = write_scratch(
        history.groupBy("src_id")
        .count()
        .where(F.col("count") > SHORT_HISTORY_THRESHOLD)
    )
    if long_histories.rows:
        hot_keys = long_histories.read()
        regular_sides = [
            lookup(side, hot_keys, ["src_id"], "left_anti")
            for side in (event_times, intervals)
        ]
        hot_sides = [
            lookup(side, hot_keys, ["src_id"], "left_semi")
            for side in (event_times, intervals)
        ]
        matches = _match_directly(*regular_sides).unionByName(
            _match_by_blocks(*hot_sides)
        )
    else:
        matches = _match_directly(event_times, intervals)

    best = matches.groupBy("src_id", "moment").agg(F.max("version").alias("version"))
    return lookup(
        events,
        best.select("src_id", "moment", "version.values.*"),
        {key_col: "src_id", time_col: "moment"},
    )


def _match_directly(event_times: DataFrame, intervals: DataFrame) -> DataFrame:
    return (
        event_times.join(intervals, "src_id")
        .where(is_valid_at(F.col("moment")))
        .select("src_id", "moment", "version")
    )


def _match_by_blocks(event_times: DataFrame, intervals: DataFrame) -> DataFrame:
    """Match event times to versions without a per-key cross product, which would be quadratic for a hot key.

    Each key's event times are numbered in order, so that a version covers a range of positions. Any range is covered
    by at most two aligned blocks of each size 1, 2, 4, ..., and a position lies in one block of each size. Each block
    keeps the version with the highest surrogate id, and each event time looks up the few blocks that contain it. This
    is a segment tree expressed as a single equi-join.
    """
    bounds = intervals.select(
        "src_id",
        "version",
        F.stack(F.lit(2), F.lit("low"), F.col(START), F.lit("high"), F.col(END)).alias(
            "bound", "moment"
        ),
    )
    timeline = write_scratch(union_by_name([event_times, bounds]))
    is_event = F.col("bound").isNull()
    order_by = [
        F.col("moment").isNull(),
        "moment",
        is_event,
        F.col("version.id"),
        "bound",
    ]
    ordered = Ordered.of(timeline.read(), ["src_id"], order_by, timeline.rows)
    indexed = materialize(ordered.add(passed=running_sum(is_event.cast("int"))).rows)

    ranges = (
        indexed.where(~is_event)
        .groupBy("src_id", "version")
        .pivot("bound", ["low", "high"])
        .max("passed")
    )
    blocks = write_scratch(
        ranges.where("low < high")
        .withColumn(
            "level", F.expr("explode(sequence(0, length(bin(high - low)) - 1))")
        )
        .withColumn("block", F.explode(F.expr(_OUTER_BLOCKS)))
        .groupBy("src_id", "level", "block")
        .agg(F.max("version").alias("version")),
        top_level=F.coalesce(F.max("level"), F.lit(0)),
    )
    probes = (
        indexed.where(is_event)
        .withColumn(
            "level", F.explode(F.sequence(F.lit(0), F.lit(blocks.metrics["top_level"])))
        )
        .selectExpr(
            "src_id", "moment", "level", "shiftright(passed - 1, level) AS block"
        )
    )
    return lookup(probes, blocks.read(), ["src_id", "level", "block"], "inner").select(
        "src_id", "moment", "version"
    )
