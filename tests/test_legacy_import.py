"""Test importing extracts from a legacy database with only integer, real and text types. Invalid values are synthetic."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from deedbook.entities import LEADS, SALES
from deedbook.jobs.legacy_import import import_legacy_warehouse
from deedbook.operators.constraints import ConstraintError
from tests.support import collect_sorted_tuples

SCD2_FIELDS = {
    "id": 5,
    "src_id": 1,
    "effective_start_date": "04/03/2025 02:30:00",
    "is_current": 1,
    "version_id": 3,
}
LEAD = (
    dict.fromkeys(LEADS.required, 1)
    | SCD2_FIELDS
    | {"merged": 0.0, "user_id": 7.0, "created_at": "", "location": "a_b"}
)
SALE = (
    dict.fromkeys(SALES.required, "2")
    | SCD2_FIELDS
    | {"area_id": float("nan"), "unit_value": 3}
)


def run_legacy_import(warehouse, folder, sales=(SALE,), without=()):
    for entity, rows in {LEADS: [LEAD], SALES: sales}.items():
        null_row = dict.fromkeys(
            name for name in entity.history_schema.names if name not in without
        )
        pq.write_table(
            pa.Table.from_pylist([null_row | row for row in rows]),
            folder / f"{entity.name}_history",
        )
    return import_legacy_warehouse(warehouse.spark, str(folder), warehouse.root)


def test_invalid_extract_raises_descriptive_error_and_preserves_existing_table(
    warehouse, tmp_path
):
    run_legacy_import(warehouse, tmp_path)
    original_pointer = warehouse.history(SALES).pointer()
    error_cases = {
        "date_of_reservation, such as '13/01": {
            "sales": [SALE | {"date_of_reservation": "13/01/2025 00:00:00"}]
        },
        "area_id, such as 1.5; is_current, such as 2": {
            "sales": [SALE | {"area_id": 1.5, "is_current": 2}]
        },
        "lacks the column.* sale_category": {"without": ["sale_category"]},
        r"not_null\(lead_id\).*unique\(id\)": {"sales": [SALE, SALE | {"lead_id": ""}]},
    }
    for error_pattern, import_kwargs in error_cases.items():
        with pytest.raises(ConstraintError, match=error_pattern):
            run_legacy_import(warehouse, tmp_path, **import_kwargs)
        assert warehouse.history(SALES).pointer() == original_pointer
