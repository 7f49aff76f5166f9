"""The expected rows of the queries that SQL cannot state. Each function takes the folder of input tables."""

import re
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import product
from statistics import fmean
from string import ascii_uppercase

from deedbook.entities import (
    BIGINT,
    CACHE_SCHEMA,
    CORRECTION,
    DOUBLE,
    LEADS,
    NOTE,
    SALES,
    STRING,
)
from deedbook.operators.reporting import MEANS
from tests.by_hand import files, values, warehouse
from tests.by_hand.warehouse import deliveries, group_by, sort_rows, clean_text
from tests.support import table


def _map_lead_columns(data, rule, names):
    return [
        {"row_no": row["row_no"], **{n: rule(row[n]) for n in names}}
        for row in table(data, "leads_landing")
    ]


def _map_lead_locations(data, rule, *names):
    leads = table(data, "leads_landing")
    return [
        {"row_no": row["row_no"], **dict(zip(names, rule(row["location"])))}
        for row in leads
    ]


def _map_distinct_locations(data, rule, *names):
    locations = {row["location"] for row in table(data, "leads_landing")} - {None}
    return [
        {"location": location, **dict(zip(names, rule(location)))}
        for location in locations
    ]


def normalize_text(data):
    return _map_lead_columns(data, values.normalize, LEADS.texts)


def expand_abbreviations(data):
    return _map_lead_locations(
        data, lambda text: [text and values.expand(text.lower())], "expanded"
    )


def decode_text(data):
    return _map_lead_columns(data, values.decode, ["location", "campaign", NOTE])


def decode_percent(data):
    return _map_lead_locations(
        data,
        lambda text: (new := values.decode_percent(text), new != text),
        "decoded",
        "changed",
    )


def repair_mojibake(data):
    return _map_lead_locations(data, values.repair, "repaired", "method")


def decode_text_ungated(data):
    return _map_lead_locations(data, values.ungated, "plain", "patched")


def unwrap_nested_encodings(data):
    return _map_distinct_locations(data, values.unwrap, "unwrapped", "layers")


def clean_text_until_stable(data):
    def outcome(text):
        trail = [text]
        for _ in range(10):
            trail.append(clean_text(trail[-1]) or "")
        changes = sum(before != after for before, after in zip(trail, trail[1:]))
        return trail[1], trail[-1], changes, changes < 10

    return _map_distinct_locations(
        data, outcome, "first_pass", "stable_text", "rounds", "converged"
    )


def parse_dates(data):
    def shown(time):
        return f"{time:%m/%d}/{time.year:04d} {time:%H:%M:%S}" if time else ""

    rows = _map_lead_columns(data, values.timestamp, LEADS.dates)
    return [row | {"created_at_text": shown(row["created_at"])} for row in rows]


def _read_inputs(data, entity):
    history, landing = (
        table(data, f"{entity.name}_{kind}") for kind in ("history", "landing")
    )
    return history, landing, entity, table(data, "correction_cache")


def clean_leads(data):
    return warehouse.clean(*_read_inputs(data, LEADS)[1:])


def clean_sales(data):
    return warehouse.clean(*_read_inputs(data, SALES)[1:])


def leads_daily_load(data):
    return warehouse.load(*_read_inputs(data, LEADS))


def sales_daily_load(data):
    return warehouse.load(*_read_inputs(data, SALES))


def scd2_initial_load(data):
    return warehouse.load([], table(data, "sales_landing"), SALES)


def warehouse_daily_run(data):
    return warehouse.summary(leads_daily_load(data), sales_daily_load(data))


def stream_leads_history(data):
    return warehouse.load_each_delivery(*_read_inputs(data, LEADS))


def stream_sales_history(data):
    return warehouse.load_each_delivery(*_read_inputs(data, SALES))


def stream_summary_refresh(data):
    return warehouse.summary(stream_leads_history(data), stream_sales_history(data))


def warehouse_setup(data):
    def line(stage, leads, sales):
        counts = [lead["sales_count"] for lead in warehouse.summary(leads, sales)]
        views = {
            "lead_rows": len(warehouse.current(leads)),
            "sale_rows": len(warehouse.current(sales)),
        }
        totals = {
            "summary_rows": len(counts),
            "converted_leads": sum(map(bool, counts)),
            "sales_count": sum(counts),
        }
        return {"stage": stage} | views | totals

    leads = leads_daily_load(data)
    return [
        line("created", [], []),
        line("filled", table(data, "leads_history"), table(data, "sales_history")),
        line("loaded", leads, sales_daily_load(data)),
        line("sales_reset", leads, []),
    ]


def reclaim_storage(data):
    before = []
    history = table(data, "sales_history")
    last = []
    for _, last in deliveries(table(data, "sales_landing")):
        before = history
        history = warehouse.load(history, last, SALES)
    datasets = {
        "history": history,
        "landing_stage": last,
        "current_stage": warehouse.current(before),
    }
    return [
        {"dataset": name, "live_rows": len(rows), "stored_rows": len(rows)}
        for name, rows in datasets.items()
    ]


def scd2_replay(data):
    rows = [row for row in clean_sales(data) if warehouse.is_valid(row, SALES)]
    return warehouse.apply(
        table(data, "sales_history"), rows, SALES.attributes, SALES.history_schema.names
    )


def scd2_replay_resumed(data):
    history = table(data, "sales_history")
    landing = table(data, "sales_landing")
    latest = max((row["loaded_at"] for row in landing), default=None)
    sound = [
        row for row in warehouse.clean(landing, SALES) if warehouse.is_valid(row, SALES)
    ]
    for is_latest in (False, True):
        rows = [row for row in sound if (row["loaded_at"] == latest) == is_latest]
        history = warehouse.apply(
            history, rows, SALES.attributes, SALES.history_schema.names
        )
    return history


def sales_bucketed_load(data):
    return stream_sales_history(data)


def sales_strict_load(data):
    history, lines = table(data, "sales_history"), []
    for loaded_at, rows in deliveries(table(data, "sales_landing")):
        accepted = all(
            warehouse.is_valid(row, SALES)
            for row in warehouse.get_latest_per_key(warehouse.clean(rows, SALES))
        )
        before = history
        history = warehouse.load(history, rows, SALES) if accepted else history
        inserted = len(history) - len(before)
        lines.append(
            {
                "loaded_at": loaded_at,
                "status": "loaded" if accepted else "refused",
                "rows_landed": len(rows),
                "rows_inserted": inserted,
                "rows_expired": len(warehouse.current(before))
                + inserted
                - len(warehouse.current(history)),
                "history_rows": len(history),
            }
        )
    return lines


def exclude_unchanged(data):
    held = group_by(warehouse.current(table(data, "sales_history")), "src_id")
    rows = clean_sales(data)
    return [
        row
        for row in rows
        if all(
            warehouse.get_changed_columns(row, old, SALES.attributes)
            for old in held[row["id"]]
        )
    ]


def classify_changes(data):
    held = group_by(warehouse.current(table(data, "leads_history")), "src_id")
    lines = []
    for row in warehouse.get_latest_valid_rows(*_read_inputs(data, LEADS)[1:]):
        differences = [
            warehouse.get_changed_columns(row, old, LEADS.attributes)
            for old in held[row["id"]]
        ]
        kind = (
            "new" if not differences else "changed" if all(differences) else "unchanged"
        )
        names = ",".join(differences[-1]) if kind == "changed" else ""
        lines.append(
            {
                "id": row["id"],
                "row_no": row["row_no"],
                "change_type": kind,
                "changed_columns": names,
            }
        )
    return lines


def _notes_by_delivery(data):
    """For each delivery: its time, its tidied notes, those that the given cache answers, and the new misses."""
    known = warehouse.answers(table(data, "correction_cache"))
    asked = set()
    for loaded_at, rows in deliveries(table(data, "leads_landing")):
        notes = [note for row in rows if (note := clean_text(row[NOTE]))]
        yield loaded_at, notes, [note for note in notes if note in known], set(
            notes
        ) - set(known) - asked
        asked.update(notes)


def cache_coverage(data):
    names = ("loaded_at", "value_rows", "hit_rows", "hit_rate", "new_requests")
    return [
        dict(
            zip(
                names,
                (
                    loaded_at,
                    len(notes),
                    len(hits),
                    len(hits) / len(notes) if notes else None,
                    len(new),
                ),
            )
        )
        for loaded_at, notes, hits, new in _notes_by_delivery(data)
    ]


def stream_cached_correct(data):
    return [
        {NOTE: note, CORRECTION: note.strip().lower(), "first_loaded_at": loaded_at}
        for loaded_at, _, _, new in _notes_by_delivery(data)
        for note in new
    ]


def check_constraints(data):
    leads = "id date_of_last_request created_at updated_at buyer seller commercial do_not_call status_name"
    checked = {
        LEADS: f"{leads} lead_type_id customer_id method_of_contact lead_type".split(),
        SALES: "id lead_id property_type_id property_type".split(),
    }
    lines = []
    for entity, names in checked.items():
        for loaded_at, landed in deliveries(table(data, f"{entity.name}_landing")):
            rows = [warehouse.parse_row(row, entity) for row in landed]
            ids = [row["id"] for row in rows if row["id"] is not None]
            counts = [
                ("not_null", name, sum(row[name] is None for row in rows))
                for name in names
            ]
            for rule, name, count in [
                *counts,
                ("unique", "id", len(ids) - len(set(ids))),
            ]:
                where = {"table_name": f"{entity.name}_landing", "loaded_at": loaded_at}
                lines.append(
                    where
                    | {
                        "rule": rule,
                        "column_name": name,
                        "violations": count,
                        "passed": not count,
                    }
                )
    return lines


def unparsed_values(data):
    failures = Counter()
    for row in table(data, "leads_landing"):
        parsed = warehouse.parse_row(row, LEADS)
        for name in (*LEADS.dates, *LEADS.flags):
            if parsed[name] is None and not values.is_missing(row[name]):
                text = (
                    row[name].strip()
                    if isinstance(row[name], str)
                    else str(row[name]).removesuffix(".0")
                )
                if name in LEADS.flags or text.lower() not in (
                    "",
                    "nan",
                    "none",
                    "null",
                ):
                    failures[name, text, "flag" if name in LEADS.flags else "date"] += 1
    return [
        dict(zip(("column_name", "raw_value", "kind", "row_count"), (*key, n)))
        for key, n in failures.items()
    ]


def recover_unread_dates(data):
    def recover(text):
        if re.fullmatch(r"\d{5}", text, re.ASCII):
            return {
                "layout_no": 2,
                "recovered": datetime(1899, 12, 30) + timedelta(int(text)),
            }
        is_shaped = re.fullmatch(r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d", text, re.ASCII)
        swapped = is_shaped and values.timestamp(
            text[:5] + text[8:10] + text[4:7] + text[10:]
        )
        return {"layout_no": swapped and 1, "recovered": swapped}

    return [
        {
            "table_name": f"{entity.name}_landing",
            "row_no": row["row_no"],
            "column_name": name,
            "raw_value": text,
        }
        | recover(text)
        for entity in (LEADS, SALES)
        for row in table(data, f"{entity.name}_landing")
        for name in entity.dates
        if (text := (row[name] or "").strip()).lower()
        not in ("", "nan", "none", "null")
        and not warehouse.timestamp(text)
    ]


def late_rows_report(data):
    held = group_by(warehouse.current(table(data, "leads_history")), "src_id")
    lines = []
    newest = {
        key: max(version["updated_at"] or datetime.min for version in own)
        for key, own in held.items()
    }
    for row in sort_rows(table(data, "leads_landing")):
        if row["id"] is not None and (updated := values.timestamp(row["updated_at"])):
            seen = newest[row["id"]] = max(newest.get(row["id"], updated), updated)
            if updated < seen:
                line = {
                    "row_no": row["row_no"],
                    "id": row["id"],
                    "updated_at": updated,
                    "newest_seen": seen,
                }
                lines.append(
                    line | {"seconds_behind": (seen - updated) // timedelta(seconds=1)}
                )
    return lines


def _read_csv_rows(data, folder, schema):
    return [
        {"file_id": file["file_id"], **record}
        for file in sort_rows(table(data, "csv_files"), "file_id")
        if file["folder"] == folder
        for record in files.parse_csv_records(file["content"], schema)
    ]


def csv_scan(data):
    return _read_csv_rows(data, "sales", SALES.source_schema)


def csv_ingest_sales(data):
    return [{"row_no": number} | row for number, row in enumerate(csv_scan(data), 1)]


def csv_ingest_inferred(data):
    readers = {
        "bigint": lambda text: (
            values.typed(text, "bigint")
            if re.fullmatch("[+-]?[0-9]+", text.strip())
            else None
        ),
        "double": lambda text: values.typed(text, "double"),
        "boolean": lambda text: {"true": True, "false": False}.get(
            text.strip().lower()
        ),
        "string": str,
    }
    columns, cells = defaultdict(list), []
    for file in table(data, "csv_files"):
        for number, fields in enumerate(files.parse_csv_fields(file["content"]), 1):
            for name in filter(fields.get, filter(None, fields)):
                columns[file["folder"], name].append(
                    (file["file_id"], number, fields[name])
                )
    for (folder, name), column in columns.items():
        texts = {text for _, _, text in column if text.strip().lower() != "nan"}
        kind = next(
            kind for kind, read in readers.items() if None not in map(read, texts)
        )
        for file_id, number, text in column:
            if (value := readers[kind](text)) is not None:
                place = {
                    "folder": folder,
                    "file_id": file_id,
                    "record_no": number,
                    "column_name": name,
                }
                by_type = {
                    f"{other}_value": value if other == kind else None
                    for other in readers
                }
                cells.append(place | {"data_type": kind} | by_type)
    return cells


def cache_csv_import(data):
    return [
        {
            NOTE: note,
            CORRECTION: records[-1][CORRECTION],
            "file_id": records[-1]["file_id"],
            "entries": len(records),
        }
        for note, records in group_by(
            _read_csv_rows(data, "cache", CACHE_SCHEMA), NOTE
        ).items()
        if note is not None
    ]


def _read_workbook_rows(data, entity):
    uploads = table(data, "workbook_files")
    return [
        {"file_id": f["file_id"], **row}
        for f in uploads
        for row in files.parse_sheet_records(f["content"], entity)
    ]


def workbook_ingest_leads(data):
    return _read_workbook_rows(data, LEADS)


def workbook_ingest_sales(data):
    return _read_workbook_rows(data, SALES)


def workbook_ingest_inferred(data):
    places, rows = defaultdict(list), []
    for file in table(data, "workbook_files"):
        (_, header), *body = sorted(
            ((files.sheets(file["content"]) or {}).get(SALES.sheet) or {0: {}}).items()
        )
        letters = [
            letter for letter in ascii_uppercase if letter <= max(header, default="")
        ]
        names = [
            name.lower()
            for name in values.column_names(
                header.get(letter, [None])[0] for letter in letters
            )
        ]
        for place, name in enumerate(names):
            places[name].append(place)
        for row_no, cells in body:
            texts = {
                name: cells[letter][0]
                for name, letter in zip(names, letters)
                if letter in cells
            }
            rows.append(({"_file_id": file["file_id"], "_sheet_row": row_no}, texts))

    def kind_of(name):
        column = [texts[name] for _, texts in rows if name in texts]
        fitting = [
            kind
            for kind in ("bigint", "double")
            if None not in (values.typed(text, kind) for text in column)
        ]
        return fitting[0] if column and fitting else "string"

    kinds = {
        name: kind_of(name)
        for name in sorted(places, key=lambda name: (fmean(places[name]), name))
    }
    return [
        origin | {name: values.typed(texts.get(name), kinds[name]) for name in kinds}
        for origin, texts in rows
    ]


def stream_workbook_ingest(data):
    uploaded = {
        file["file_id"]: file["uploaded_at"] for file in table(data, "workbook_files")
    }
    rows = [
        {
            "id": row["id"],
            "file_id": row["file_id"],
            "uploaded_at": uploaded[row["file_id"]],
        }
        | row
        for row in workbook_ingest_sales(data)
        if row["id"] is not None
    ]
    rows.sort(key=lambda row: (row["uploaded_at"], row["file_id"], row["sheet_row"]))
    return list({row["id"]: row for row in rows}.values())


def workbook_inventory(data):
    lines = []
    for file in table(data, "workbook_files"):
        shapes = [
            (
                sheet_no,
                name,
                True,
                len(rows[min(rows)]) if rows else 0,
                max(len(rows) - 1, 0),
            )
            for sheet_no, (name, rows) in enumerate(
                (files.sheets(file["content"]) or {}).items(), 1
            )
        ]
        lines += [
            (file["file_id"], *shape)
            for shape in shapes or [(0, None, False, None, None)]
        ]
    names = (
        "file_id",
        "sheet_no",
        "sheet_name",
        "readable",
        "column_count",
        "row_count",
    )
    return [dict(zip(names, line)) for line in lines]


def _map_sheet_columns(data, describe):
    """Call ``describe(header, index, cells)`` for every column of every sheet."""
    lines = []
    for sheet_id, rows in group_by(table(data, "sheet_rows"), "sheet_id").items():
        header, *body = (row["cells"] for row in sort_rows(rows))
        for at in range(len(header)):
            cells = [row[at] if at < len(row) else None for row in body]
            lines.append(
                {"sheet_id": sheet_id, "col_no": at + 1, **describe(header, at, cells)}
            )
    return lines


def _profile_dates(cells):
    filled = [cell for cell in cells if cell is not None]
    fits = Counter(number for cell in filled for number in values.fitting_formats(cell))
    clear = [
        number for number in sorted(fits) if fits[number] * 100 >= len(filled) * 99
    ]
    best = clear[0] if clear else max(sorted(fits), key=fits.get, default=None)
    return {
        "value_count": len(filled),
        "format_no": best,
        "date_ratio": fits[best] / max(len(filled), 1),
    }


def _numbers(cells):
    return [number for cell in cells if (number := values.number(cell)) is not None]


def normalize_column_names(data):
    def describe(header, at, _):
        name = values.column_names(header)[at]
        return {
            "header": header[at],
            "base_name": values.base_name(header[at]),
            "column_name": name,
        }

    return _map_sheet_columns(data, describe)


def profile_date_formats(data):
    return _map_sheet_columns(data, lambda header, at, cells: _profile_dates(cells))


def infer_types_by_value(data):
    def describe(header, at, cells):
        dates = _profile_dates(cells)
        numbers = _numbers(cells)
        ratio = len(numbers) / max(dates["value_count"], 1)
        numeric_type = "INTEGER" if all(map(values.is_whole, numbers)) else "REAL"
        kind = (
            numeric_type
            if ratio > 0.95
            else "TIMESTAMP" if dates["date_ratio"] > 0.95 else "TEXT"
        )
        return {
            "numeric_ratio": ratio,
            "date_ratio": dates["date_ratio"],
            "inferred_type": kind,
        }

    return _map_sheet_columns(data, describe)


def infer_table_schema(data):
    def describe(header, at, cells):
        names = values.column_names(header)
        numbers = _numbers(cells)
        numeric_type = (
            "INTEGER"
            if None not in cells and all(map(values.is_whole, numbers))
            else "REAL"
        )
        return {
            "column_name": names[at],
            "storage_type": (
                numeric_type
                if cells and len(numbers) + cells.count(None) == len(cells)
                else "TEXT"
            ),
            "not_null": None not in cells[:500],
            "is_key": [name for name in names if name.lower() in ("id", "pk", "key")][
                :1
            ]
            == [names[at]],
        }

    return _map_sheet_columns(data, describe)


def union_by_name(data):
    wanted = (
        "id lead_id unit_value unit_location date_of_reservation property_type".split()
    )
    lines = []
    for sheet_id, rows in group_by(table(data, "sheet_rows"), "sheet_id").items():
        header, *body = sort_rows(rows)
        for row in body:
            cells = dict(
                zip(map(str.lower, values.column_names(header["cells"])), row["cells"])
            )
            picked = {name: cells.get(name) for name in wanted}
            others = sum(cell is not None for cell in row["cells"]) - sum(
                cell is not None for cell in picked.values()
            )
            lines.append(
                {
                    "sheet_id": sheet_id,
                    "row_no": row["row_no"],
                    **picked,
                    "other_cells": others,
                }
            )
    return lines


def sheet_tables_create(data):
    kinds = {"INTEGER": "bigint", "REAL": "double", "TEXT": "string"}
    proposals = group_by(infer_table_schema(data), "sheet_id")
    lines = []
    for sheet_id, rows in group_by(table(data, "sheet_rows"), "sheet_id").items():
        cells, keys = [], set()
        for row, column in product(sort_rows(rows)[1:], proposals[sheet_id]):
            text = next(iter(row["cells"][column["col_no"] - 1 :]), None)
            value = values.typed(text, kinds[column["storage_type"]])
            faults = {
                "not_null": column["not_null"] and text is None,
                "range": text is not None and value is None,
                "key": column["is_key"] and value is not None and value in keys,
            }
            keys |= {value} if column["is_key"] else set()
            violation = next(
                (name for name, applies in faults.items() if applies), None
            )
            held = {f"{kind.lower()}_value": None for kind in kinds}
            held |= (
                {} if violation else {f"{column['storage_type'].lower()}_value": value}
            )
            place = {
                "sheet_id": sheet_id,
                "row_no": row["row_no"],
                **{n: column[n] for n in ("col_no", "column_name")},
            }
            cells.append(place | {"violation": violation} | held)
        lines += [cell for cell in cells if cell["violation"]] or cells
    return lines


def workbook_preview(data):
    lines = []
    letters = list(map("".join, product(["", "A"], ascii_uppercase)))
    for file in table(data, "workbook_files"):
        for row_no, cells in sorted(
            (files.sheets(file["content"]) or {}).get(LEADS.sheet, {}).items()
        )[:21]:
            texts = [
                cells.get(letter, [None])[0]
                for letter in letters[: 1 + max(map(letters.index, cells))]
            ]
            lines.append(
                {"file_id": file["file_id"], "sheet_row": row_no, "cells": texts}
            )
    return lines


def catalog_publish(data):
    histories = {LEADS: table(data, "leads_history"), SALES: sales_daily_load(data)}
    summary_types = dict.fromkeys(
        ["lead_id", "days_from_created", "sales_count"], BIGINT
    )
    summary_types |= dict.fromkeys(
        "sales_ids location status_name method_of_contact campaign".split(), STRING
    )
    summary_types |= {"property_types": STRING} | dict.fromkeys(MEANS, DOUBLE)
    objects = [
        (
            "lead_to_sale_summary",
            "view",
            summary_types,
            warehouse.summary(*histories.values()),
        )
    ]
    for entity, history in histories.items():
        landing = (
            "landing",
            entity.landing_schema,
            table(data, f"{entity.name}_landing"),
        )
        for name, schema, rows in (
            landing,
            ("history", entity.history_schema, history),
        ):
            objects.append(
                (
                    f"{entity.name}_{name}",
                    "table",
                    {field.name: field.dataType for field in schema},
                    rows,
                )
            )
        types = {"id": BIGINT} | entity.cleaned_attributes
        objects.append(
            (f"current_{entity.name}", "view", types, warehouse.current(history))
        )
    return [
        {
            "object_name": name,
            "column_name": column,
            "object_type": kind,
            "data_type": data_type.simpleString(),
        }
        | {
            "row_count": len(rows),
            "null_count": sum(row[column] is None for row in rows),
        }
        for name, kind, types, rows in objects
        for column, data_type in types.items()
    ]
