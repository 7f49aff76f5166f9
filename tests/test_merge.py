"""Test SCD Type 2 merge semantics on a generic table, independent of the leads and sales schemas."""

from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from deedbook.functions.numbers import parse_number
from deedbook.operators.cleaning import tidy_text
from deedbook.operators.constraints import ConstraintError
from deedbook.operators.history_analysis import find_integrity_issues
from deedbook.operators.merge import merge, replay
from tests.by_hand import warehouse as by_hand
from tests.support import assert_same_rows, create_df, records, collect_sorted_tuples

HISTORY_SCHEMA = (
    "id bigint, src_id bigint, name string, salary double, effective_start_date timestamp_ntz, "
    "effective_end_date timestamp_ntz, is_current boolean, version_id bigint"
)
BATCH_SCHEMA = "row_no bigint, id bigint, name string, salary double"
T1, T2, T3 = (datetime(2026, 1, 4, hour) for hour in (1, 2, 3))


def merged(spark, history, rows, as_of, schema=BATCH_SCHEMA):
    history_df = create_df(spark, history, HISTORY_SCHEMA)
    batch_df = create_df(
        spark, [(row_no, *row) for row_no, row in enumerate(rows)], schema
    ).repartition(3)
    return merge(history_df, batch_df, as_of).apply_to(history_df)


def test_reverted_change_creates_third_version(spark):
    history = []
    for name, as_of in [("Cy", T1), ("Cyd", T2), ("Cy", T3)]:
        history = collect_sorted_tuples(
            merged(spark, history, [(10, "Ari", 3.0), (30, name, 1.5)], as_of)
        )
    assert history == [
        (1, 10, "Ari", 3.0, T1, None, True, 1),
        (2, 30, "Cy", 1.5, T1, T2, False, 1),
        (3, 30, "Cyd", 1.5, T2, T3, False, 2),
        (4, 30, "Cy", 1.5, T3, None, True, 3),
    ]


def test_cleaning_functions_and_merge_compose(spark):
    staff_df = create_df(
        spark,
        [(1, 10, " the north-twr ", "1e3")],
        "row_no int, id bigint, name string, salary string",
    )
    batch_df = staff_df.withColumns(
        {"name": tidy_text(staff_df.name), "salary": parse_number(staff_df.salary)}
    )
    empty_df = create_df(spark, [], HISTORY_SCHEMA)
    assert collect_sorted_tuples(merge(empty_df, batch_df, T1).apply_to(empty_df)) == [
        (1, 10, "North Tower", 1000.0, T1, None, True, 1)
    ]


def test_merge_treats_missing_values_as_equal_and_retains_absent_keys(spark):
    history = [
        (1, 10, None, None, T1, None, True, 1),
        (7, 20, "Bo", 1.0, T1, None, True, 1),
    ]
    assert (
        collect_sorted_tuples(merged(spark, history, [(10, "", float("nan"))], T2))
        == history
    )
    assert collect_sorted_tuples(merged(spark, history, [], T2)) == history


def test_version_numbering_continues_for_key_with_only_expired_rows(spark):
    history = [(9, 10, "Ari", 1.0, T1, T2, False, 4)]
    assert collect_sorted_tuples(merged(spark, history, [(10, "Ari", 1.0)], T3)) == [
        *history,
        (10, 10, "Ari", 1.0, T3, None, True, 5),
    ]


def test_columns_align_by_name(spark):
    history = [
        (1, 10, "Ari", 1.0, T1, None, True, 1),
        (2, 20, "Bo", 2.0, T1, None, True, 1),
    ]
    rows = [(None, 1.0, 10), ("north", 2.0, 20)]
    result_df = merged(
        spark, history, rows, T2, "row_no bigint, team string, salary double, id bigint"
    )
    assert collect_sorted_tuples(result_df, "id", "name", "team", "is_current") == [
        (1, "Ari", None, True),
        (2, "Bo", None, False),
        (3, None, "north", True),
    ]


def test_merge_rejects_batch_without_key_column(spark):
    with pytest.raises(ConstraintError, match="id"):
        merged(spark, [], [("Ari",)], T1, "row_no bigint, name string")


def test_replay_keeps_every_change_and_merge_keeps_only_latest(spark):
    states = [(1, name, None) for name in "AABA"]
    empty_df = create_df(spark, [], HISTORY_SCHEMA)
    change_log_df = create_df(
        spark,
        [(n, *state, T1) for n, state in enumerate(states)],
        f"{BATCH_SCHEMA}, loaded_at timestamp_ntz",
    )
    assert collect_sorted_tuples(
        replay(empty_df, change_log_df).apply_to(empty_df), "version_id", "name"
    ) == [(1, "A"), (2, "B"), (3, "A")]
    assert collect_sorted_tuples(
        merged(spark, [], states, T1), "version_id", "name"
    ) == [(1, "A")]


ROWS = st.tuples(
    st.integers(1, 4), st.sampled_from(["", "a", "A"]), st.sampled_from([None, 1.0])
)


@settings(max_examples=5, deadline=None, database=None, derandomize=True)
@given(st.lists(st.lists(ROWS, min_size=3, max_size=9), min_size=3, max_size=3))
def test_merge_preserves_history_integrity_and_is_idempotent(spark, batches):
    history = []
    for rows, as_of in zip(batches, (T1, T2, T3)):
        result_df = merged(spark, history, rows, as_of)
        batch = [
            dict(zip(("row_no", "id", "name", "salary"), (n, *row)))
            for n, row in enumerate(rows)
        ]
        expected = by_hand.apply(
            history,
            by_hand.get_latest_per_key(batch),
            ["name", "salary"],
            result_df.columns,
            as_of,
        )
        history = records(result_df)
        assert_same_rows(history, expected)
    assert find_integrity_issues(create_df(spark, history, HISTORY_SCHEMA)).isEmpty()
    assert_same_rows(merged(spark, history, batches[-1], datetime(2027, 1, 1)), history)
