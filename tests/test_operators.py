"""Test DataFrame operators with arguments and schemas that the catalog queries do not use."""

from datetime import date, datetime

import pytest

from deedbook.operators import columns, dedupe, keys
from deedbook.operators.cleaning import parse_flags, normalize_until_stable
from deedbook.operators.constraints import ConstraintError, count_violations
from deedbook.operators.profiling import column_profile
from tests.support import create_df, collect_sorted_tuples

NAN = float("nan")


def test_fill_nulls_only_fills_types_with_a_fill_value(spark):
    df = create_df(
        spark,
        [(None, None, NAN, None, None)],
        "s string, b boolean, f float, i int, t timestamp_ntz",
    )
    filled_df = columns.fill_nulls(df, "?", True, 2, datetime(2025, 3, 9, 2, 30))
    assert collect_sorted_tuples(columns.fill_nulls(df)) == [
        ("", None, None, None, None)
    ]
    assert collect_sorted_tuples(filled_df) == [
        ("?", True, 2.0, 2, datetime(2025, 3, 9, 2, 30))
    ]
    assert filled_df.dtypes == df.dtypes


def test_flags_are_parsed_by_column_type(spark):
    rows = [(None, None, None, 7), (False, 0.0, "off", 7), (True, 1.0, "1.0", 7)]
    parsed_df = parse_flags(
        create_df(spark, rows, "a boolean, b double, c string, d int"), ["a", "b", "c"]
    )
    assert collect_sorted_tuples(parsed_df) == [
        (None, None, None, 7),
        (False, False, False, 7),
        (True, True, True, 7),
    ]


def test_to_storage_types_casts_by_column_type(spark):
    df = create_df(
        spark,
        [(True, 1, NAN, date(2025, 1, 2))],
        "a boolean, b smallint, c float, d date",
    )
    assert collect_sorted_tuples(columns.to_storage_types(df)) == [
        (1, 1, None, "2025-01-02")
    ]


def test_normalize_column_names_and_union_by_name(spark):
    normalized_df = columns.normalize_column_names(
        spark.sql("SELECT 1 AS `Unit Value`, 2 AS `unit.value`, 3 AS `2nd`")
    )
    union_df = columns.union_by_name(
        [normalized_df, spark.sql("SELECT 4 AS extra, 5 AS Unit_Value")]
    )
    assert union_df.columns == ["Unit_Value", "unit_value_1", "col_2nd", "extra"]
    assert collect_sorted_tuples(union_df) == [(1, 2, 3, None), (5, None, None, 4)]


def test_operators_support_special_characters_in_column_names(spark):
    df = create_df(
        spark,
        [(1, "x", NAN), (2, "x", None), (3, "", 1.0)],
        "row_no int, `a.b` string, `c d` double",
    )
    assert collect_sorted_tuples(dedupe.drop_exact_duplicates(df), "row_no") == [
        (1,),
        (3,),
    ]
    assert collect_sorted_tuples(
        dedupe.keep_last(df, ["a.b"], ["row_no"]), "row_no"
    ) == [(2,), (3,)]
    assert ("c d", 3, 2, 0, 1, 1) in collect_sorted_tuples(column_profile(df))


def test_allocate_ids_fills_gaps_from_start_value(spark):
    used_ids_df = create_df(
        spark, [(value,) for value in ["1", "2", "4", "7", "junk", None]], "id string"
    )
    df = create_df(spark, [(name,) for name in "dcba"], "name string")
    assert collect_sorted_tuples(
        keys.allocate_ids(df, ["name"], used_ids_df, start=2), "name", "id"
    ) == list(zip("abcd", [3, 5, 6, 8]))


def test_missing_required_column_raises_constraint_error(spark):
    with pytest.raises(ConstraintError, match="id"):
        keys.upsert(spark.range(1), spark.range(1).toDF("other"), "id")
    with pytest.raises(ConstraintError, match="buyer"):
        count_violations(spark.range(1), ["buyer"], "id")


@pytest.mark.parametrize("kind", ["bigint", "string"])
def test_duplicate_keys_are_counted_exactly(spark, kind):
    ids = [None, None, -(2**63), -65, -64, -1, -1, 0, 63, 63, 63, 64, 127, 2**63 - 1]
    df = create_df(spark, [(key,) for key in ids], "id bigint").selectExpr(
        f"{kind}(id) AS id"
    )
    assert collect_sorted_tuples(count_violations(df, ["id"], "id")) == [
        ("not_null", "id", 2, False),
        ("unique", "id", 3, False),
    ]


def test_normalize_until_stable_stops_after_max_passes(spark):
    df = create_df(
        spark,
        [("Park",), ("the " * 9 + "park",), ("the " * 11 + "park",)],
        "place string",
    )
    assert collect_sorted_tuples(
        normalize_until_stable(df, "place"), "passes", "converged", "stable_text"
    ) == [
        (0, True, "Park"),
        (9, True, "Park"),
        (10, False, "The Park"),
    ]


def create_sheet_df(spark, **cells):
    rows = [list(cells), *map(list, zip(*cells.values()))]
    return create_df(
        spark,
        [(1, n, row) for n, row in enumerate(rows)],
        "sheet_id int, row_no int, cells array<string>",
    )
