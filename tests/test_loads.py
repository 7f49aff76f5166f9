"""Test the output, validation and crash recovery of load jobs."""

from dataclasses import replace
from functools import reduce
from pathlib import Path

import pytest
from pyspark.sql import DataFrame

from deedbook.entities import SALES
from deedbook.jobs.maintenance import (
    compact_history,
    reclaim_storage,
    repair_history,
    truncate_tables,
)
from deedbook.jobs.stages import clean
from deedbook.jobs.strict_load import strict_load
from deedbook.operators.dedupe import content_digest
from deedbook.operators.history_analysis import find_integrity_issues
from tests.samples import SimulatedCrash, day, make_delivery, stopped_before_publishing
from tests.support import create_df, collect_sorted_tuples

VERSION_COLUMNS = ("id", "src_id", "unit_value", "is_current", "version_id")


AFTER_SECOND_DELIVERY = [
    (1, 1, 1.0, False, 1),
    (2, 2, None, True, 1),
    (3, 1, 2.0, True, 2),
    (4, 3, None, True, 1),
]


def test_strict_load_reports_violations_and_resumes_after_crash(spark, warehouse):
    deliveries = [
        make_delivery(
            spark, SALES, 1, {"id": 1, "lead_id": None}, {"id": 1, "unit_value": 1.0}
        ),
        make_delivery(
            spark,
            SALES,
            2,
            {"id": 1, "unit_value": 2.0},
            {"id": 2, "property_type_id": None},
        ),
        make_delivery(spark, SALES, 3, {"id": 1, "unit_value": 3.0}),
    ]
    warehouse.landing(SALES).replace(reduce(DataFrame.union, deliveries))
    with stopped_before_publishing("sales_history", after=2), pytest.raises(
        SimulatedCrash
    ):
        strict_load(warehouse, SALES)
    for _ in range(2):
        assert collect_sorted_tuples(strict_load(warehouse, SALES)) == [
            (day(1), "loaded", 2, 1, 0, 1, None),
            (day(2), "refused", 2, 0, 0, 1, "not_null(property_type_id)"),
            (day(3), "loaded", 1, 1, 1, 2, None),
        ]
    assert collect_sorted_tuples(warehouse.history(SALES).read(), *VERSION_COLUMNS) == [
        (1, 1, 1.0, False, 1),
        (2, 1, 3.0, True, 2),
    ]


def test_strict_load_revalidates_delivery_when_rows_are_appended(spark, warehouse):
    landing_table = warehouse.landing(SALES)
    landing_table.replace(
        make_delivery(
            spark, SALES, 1, {"id": 1, "lead_id": None}, {"id": 2, "unit_value": 1.0}
        )
    )
    landing_table.append(make_delivery(spark, SALES, 2, {"id": 2, "unit_value": 2.0}))
    strict_load(warehouse, SALES)
    landing_table.append(make_delivery(spark, SALES, 1, {"id": 1, "row_no": 300}))
    landing_table.append(make_delivery(spark, SALES, 2, {"id": 3, "row_no": 301}))
    for _ in range(2):
        assert collect_sorted_tuples(
            strict_load(warehouse, SALES),
            "history_rows",
            "loaded_at",
            "status",
            "rows_inserted",
        ) == [
            (0, day(1), "refused", 0),
            (1, day(2), "loaded", 1),
            (3, day(1), "loaded", 2),
            (4, day(2), "loaded", 1),
        ]
    assert find_integrity_issues(warehouse.history(SALES).read()).isEmpty()


def test_content_digest_depends_on_null_position_and_duplicate_count(spark):
    multisets = [
        [(1, None)],
        [(None, 1)],
        [(1, 1), (1, 1), (2, 2)],
        [(1, 1), (2, 2), (2, 2)],
        [(2, 2), (1, 1), (2, 2)],
    ]
    df = create_df(
        spark,
        [(n, *row) for n, multiset in enumerate(multisets) for row in multiset],
        "bag int, a int, b int",
    )
    digests = [
        digest
        for _, digest in collect_sorted_tuples(
            df.groupBy("bag").agg(content_digest(["a", "b"]))
        )
    ]
    assert len(set(digests)) == 4 and digests[3] == digests[4]
