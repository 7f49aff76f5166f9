"""Test point-in-time rollback and reloading of history tables."""

from datetime import datetime
from functools import reduce

import pytest
from pyspark.sql import DataFrame

from deedbook.entities import SALES
from deedbook.jobs.rollback import (
    RollbackReport,
    read_rolled_back_rows,
    roll_back,
    roll_back_history,
)
from deedbook.jobs.strict_load import strict_load
from deedbook.operators.versions import (
    REMOVED,
    START,
    with_rollback_action,
    rows_valid_at,
)
from deedbook.plans.inputs import create_temp_warehouse
from tests.samples import SimulatedCrash, day, make_delivery, stopped_before_publishing
from tests.support import assert_same_rows, records, collect_sorted_tuples


@pytest.mark.parametrize("load", [strict_load])
def test_only_rolled_back_deliveries_are_reloaded(spark, warehouse, load):
    deliveries = [
        make_delivery(
            spark,
            SALES,
            day_number,
            {"id": 1, "area_id": day_number},
            {"id": 1 + day_number},
        )
        for day_number in (1, 2)
    ]
    warehouse.landing(SALES).replace(reduce(DataFrame.union, deliveries))
    history_table = warehouse.history(SALES)
    load(warehouse, SALES)
    original_rows = collect_sorted_tuples(history_table.read())
    assert roll_back(spark, warehouse.root, day(1)) == {
        "leads": RollbackReport(0, 0),
        "sales": RollbackReport(2, 1),
    }
    assert collect_sorted_tuples(history_table.current(), "src_id", "area_id") == [
        (1, 1),
        (2, None),
    ]
    for _ in range(2):
        load(warehouse, SALES)
        assert collect_sorted_tuples(history_table.read()) == original_rows


def test_rollbacks_are_atomic_cumulative_and_preserve_earlier_history(
    spark, rough_data_dir
):
    warehouse = create_temp_warehouse(spark, rough_data_dir, "sales_history")
    history_table = warehouse.history(SALES)
    earlier_cutoff = datetime(2025, 3, 10)
    later_cutoff = datetime(2025, 7, 1, 2)
    original_df = history_table.read()
    original_pointer = history_table.pointer()
    with stopped_before_publishing("sales_history"), pytest.raises(SimulatedCrash):
        roll_back_history(warehouse, SALES, earlier_cutoff)
    assert history_table.pointer() == original_pointer

    expected_removed_rows = []
    for cutoff in (later_cutoff, earlier_cutoff):
        expected_removed_rows += [
            row for row in records(history_table.read()) if row[START] > cutoff
        ]
        roll_back_history(warehouse, SALES, cutoff)
    single_rollback_df = with_rollback_action(original_df, earlier_cutoff)
    assert_same_rows(
        history_table.read(),
        single_rollback_df.where(single_rollback_df.action != REMOVED).drop("action"),
    )
    assert_same_rows(read_rolled_back_rows(warehouse, SALES), expected_removed_rows)
    assert collect_sorted_tuples(
        rows_valid_at(history_table.read(), earlier_cutoff), "id"
    ) == collect_sorted_tuples(rows_valid_at(original_df, earlier_cutoff), "id")

    final_pointer = history_table.pointer()
    assert roll_back_history(warehouse, SALES, earlier_cutoff) == RollbackReport(0, 0)
    assert history_table.pointer() == final_pointer
