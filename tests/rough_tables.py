"""Dirty input tables that satisfy only the minimum constraints: unique row ids and non-null required columns.

All data, including the malformed text, is synthetic. Values are drawn from small pools so that duplicates, ties,
multiple current rows per key, overlaps and gaps are common.
"""

import random
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from deedbook.entities import (
    BIGINT,
    BOOLEAN,
    CACHE_SCHEMA,
    CORRECTION,
    DOUBLE,
    LEADS,
    NOTE,
    SALES,
    STRING,
    TIMESTAMP,
)
from deedbook.operators.versions import NOT_NULL_COLUMNS
from tests.by_hand import warehouse as by_hand
from tests.workbook_builder import workbook

TIMESTAMPS = [
    datetime(2025, 3, 9, 2, 30),
    datetime(2025, 3, 10),
    datetime(2025, 6, 30, 23, 59, 59, 999_999),
    datetime(2025, 7, 1, 2),
    datetime(2025, 11, 2, 1, 30, 0, 250_000),
]
TEXTS = [
    "",
    " ",
    "None",
    "Park",
    "Parc",
    "Pare k",
    "park",
    "-the park",
    'a, "b"\r\n',
    "%D9%85",
    "Ù…Ù†",
    "😀",
    "Ａ",
    "\\",
]
VALUES_BY_TYPE = {
    BIGINT: [0, 1, 1, 1, 2, -3, 2**40],
    DOUBLE: [0.0, -0.0, 1.0, 0.125, -2.5, 1e12, float("nan")],
    STRING: TEXTS,
    BOOLEAN: [True, False],
    TIMESTAMP: TIMESTAMPS,
}
DATES = [
    "2025-03-09 02:30:00",
    "1/7/2025 2:00 AM",
    "20250310",
    "12/31/2024",
    "0001-01-01",
    "soon",
    " NaN ",
    "",
]
FLAGS = ["1", "1", " No", "0.0", "on", "2"]
KEYS = [-5, 0, 1, 1, 1, 1, 2, -3, 2**40, *range(65_530, 65_560)]
DELIVERY_TIMES = [
    datetime(2026, 3, 8, 2, 30),
    datetime(2026, 3, 8, 2, 30, 0, 500),
    datetime(2026, 3, 9),
]
HEADERS = [
    "id",
    "ID",
    " Lead-Id:",
    "unit_value",
    "unit_location",
    "key",
    "",
    "property_type",
    "lead_id",
    "2",
    NOTE,
]
CELLS = [
    "1",
    "12.0",
    " 7 ",
    "1e3",
    "2.5",
    "nan",
    "2024-2-29",
    "3/4/2024",
    "13/4/2024 1:2",
    *TEXTS,
]

SCHEMAS = {
    **{f"{e.name}_landing": to_arrow_schema(e.landing_schema) for e in (LEADS, SALES)},
    **{f"{e.name}_history": to_arrow_schema(e.history_schema) for e in (LEADS, SALES)},
    "correction_cache": to_arrow_schema(CACHE_SCHEMA),
    "workbook_files": pa.schema(
        {
            "file_id": pa.int64(),
            "file_name": pa.string(),
            "uploaded_at": pa.timestamp("us"),
            "content": pa.binary(),
        }
    ),
    "csv_files": pa.schema(
        {"file_id": pa.int64(), "folder": pa.string(), "content": pa.string()}
    ),
    "sheet_rows": pa.schema(
        {"sheet_id": pa.int64(), "row_no": pa.int64(), "cells": pa.list_(pa.string())}
    ),
}


def write_tables(output_dir, tables):
    """Write every table in ``SCHEMAS`` as Parquet, leaving those missing from ``tables`` empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), schema),
            f"{output_dir}/{name}.parquet",
        )
    return str(output_dir)


def generate_dirty_tables(seed=1):
    rng = random.Random(seed)

    def sample_ids(count):
        return rng.sample(range(-count, 2 * count), count)

    def sample_value(pool, nullable=True):
        return None if nullable and rng.random() < 0.08 else rng.choice(pool)

    def generate_landing_rows(entity):
        pools = {
            name: VALUES_BY_TYPE[dtype] for name, dtype in entity.attributes.items()
        } | dict.fromkeys(entity.dates, DATES)
        pools |= {
            name: FLAGS if pools[name] is TEXTS else [0, 1, 0, 1, *pools[name]]
            for name in entity.flags
        }
        attribute_sets = [
            {name: sample_value(pool) for name, pool in pools.items()}
            for _ in range(40)
        ]
        rows = []
        for row_no in sample_ids(300):
            business_key = sample_value(KEYS)
            attributes = attribute_sets[
                ((business_key or 0) + rng.randrange(3)) % len(attribute_sets)
            ]
            rows.append(
                {
                    "row_no": row_no,
                    "loaded_at": rng.choice(DELIVERY_TIMES),
                    "id": business_key,
                    **attributes,
                }
            )
        invalid_rows = [row for row in rows if not by_hand.is_valid(row, entity)]
        return [
            row | {"loaded_at": DELIVERY_TIMES[1]} if row in invalid_rows else row
            for row in rows
        ]

    def generate_history_rows(entity, landing_rows):
        valid_rows = [
            row
            for row in by_hand.clean(landing_rows, entity, cache)
            if by_hand.is_valid(row, entity)
        ][:60]
        rows = []
        for surrogate_key in sample_ids(150):
            source_row = rng.choice(valid_rows)
            required_columns = NOT_NULL_COLUMNS + entity.required
            row = {
                f.name: sample_value(
                    VALUES_BY_TYPE[f.dataType], f.name not in required_columns
                )
                for f in entity.history_schema
            }
            if rng.random() < 0.7:
                row |= {name: source_row[name] for name in entity.attributes}
            business_key = (
                source_row["id"] if rng.random() < 0.9 else rng.randrange(10, 20)
            )
            rows.append(
                row
                | {
                    "id": surrogate_key,
                    "src_id": business_key,
                    "is_current": rng.random() < 0.3,
                }
            )
        return rows

    def generate_sheet_rows(nullable):
        header = [sample_value(HEADERS, nullable) for _ in range(rng.randrange(7))] + [
            CORRECTION
        ] * rng.randrange(2)
        pools = [rng.sample(CELLS[: rng.choice([5, 9, 99])], 2) for _ in range(9)]
        widths = [
            max(0, len(header) + rng.choice([0, 0, 0, 0, -1, 1]))
            for _ in range(rng.randrange(8))
        ]
        return [
            header,
            *(
                [sample_value(pool, nullable) for pool in pools[:width]]
                for width in widths
            ),
        ]

    def generate_csv():
        def escape_field(cell):
            return '"' + cell.replace('"', '""') + '"' if '"' in cell else cell

        lines = [",".join(map(escape_field, row)) for row in generate_sheet_rows(False)]
        return rng.choice(["", "\ufeff", "\n"]) + rng.choice(["\n", "\r\n"]).join(lines)

    def generate_workbook():
        return workbook(
            {
                name: generate_sheet_rows(True)
                for name in rng.sample([LEADS.sheet, SALES.sheet, "Notes"], 2)
            }
        )

    cache = [
        {
            "seq": seq,
            NOTE: sample_value(TEXTS[:9]),
            CORRECTION: sample_value([None, *TEXTS]),
        }
        for seq in sample_ids(25)
    ]
    tables = {"correction_cache": cache}
    for entity in (LEADS, SALES):
        tables[f"{entity.name}_landing"] = landing_rows = generate_landing_rows(entity)
        tables[f"{entity.name}_history"] = generate_history_rows(entity, landing_rows)
    return tables | {
        "csv_files": [
            {
                "file_id": n,
                "folder": rng.choice(["sales", "cache"]),
                "content": generate_csv(),
            }
            for n in sample_ids(80)
        ],
        "workbook_files": [
            {
                "file_id": n,
                "file_name": "a",
                "uploaded_at": rng.choice(TIMESTAMPS),
                "content": generate_workbook()[: n % 9 * 9999],
            }
            for n in sample_ids(30)
        ],
        "sheet_rows": [
            {"sheet_id": sheet_id, "row_no": 3 * i - 4, "cells": cells}
            for sheet_id in sample_ids(60)
            for i, cells in enumerate(generate_sheet_rows(True))
        ],
    }
