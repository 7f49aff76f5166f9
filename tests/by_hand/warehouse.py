"""Row-by-row reference implementations of cleaning, loading and reporting. Tables are lists of dicts."""

import json
from collections import defaultdict
from functools import cache
from statistics import fmean

from deedbook.entities import CORRECTION, NOTE
from tests.by_hand import values

START = "effective_start_date"
END = "effective_end_date"

clean_text = cache(values.tidy)
timestamp = cache(values.timestamp)


def group_by(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[row[key]].append(row)
    return groups


def sort_rows(rows, key="row_no"):
    return sorted(rows, key=lambda row: row[key])


def deliveries(landing):
    return sorted(group_by(landing, "loaded_at").items())


def answers(cache_entries):
    latest = {
        entry[NOTE]: entry[CORRECTION] for entry in sort_rows(cache_entries, "seq")
    }
    return {
        note: correction
        for note, correction in latest.items()
        if note and correction is not None
    }


def parse_row(row, entity):
    dates = {name: timestamp(row[name]) for name in entity.dates}
    return row | dates | {name: values.flag(row[name]) for name in entity.flags}


def clean(landing, entity, cache_entries=()):
    corrections = answers(cache_entries)
    deduplicated = {}
    for row in sort_rows(landing):
        normalized = {
            name: None if values.is_missing(value) else value
            for name, value in row.items()
        }
        deduplicated.setdefault(
            tuple(value for name, value in normalized.items() if name != "row_no"),
            normalized,
        )
    rows = [
        parse_row(row, entity)
        | {name: clean_text(row[name]) or "" for name in entity.texts}
        for row in deduplicated.values()
    ]
    if note_col := entity.free_text:
        return [
            row
            | {note_col: corrections.get(row[note_col], row[note_col].strip().lower())}
            for row in rows
        ]
    return rows


def is_valid(row, entity):
    return all(row[name] is not None for name in ("id", *entity.required))


def get_latest_per_key(rows):
    return sort_rows({row["id"]: row for row in sort_rows(rows)}.values())


def get_changed_columns(row, other, tracked_columns):
    def normalize_null(value):
        return None if value == "" or values.is_missing(value) else value

    return [
        name
        for name in tracked_columns
        if normalize_null(row.get(name)) != normalize_null(other.get(name))
    ]


def apply(history, rows, tracked_columns, columns, as_of=None):
    """Return the SCD2 history after merging the rows in order, effective at ``as_of`` or each row's ``loaded_at``."""
    history = [{name: version.get(name) for name in columns} for version in history]
    versions_by_key = group_by(history, "src_id")
    last_id = max((version["id"] for version in history), default=0)
    for row in sort_rows(rows):
        versions, effective_at = versions_by_key[row["id"]], as_of or row["loaded_at"]
        current_versions = [version for version in versions if version["is_current"]]
        if all(
            get_changed_columns(row, version, tracked_columns)
            for version in current_versions
        ):
            for version in current_versions:
                version.update({END: effective_at, "is_current": False})
            last_id += 1
            version_id = (
                max((version["version_id"] for version in versions), default=0) + 1
            )
            metadata = {
                "id": last_id,
                "src_id": row["id"],
                START: effective_at,
                "is_current": True,
                "version_id": version_id,
            }
            versions.append(
                dict.fromkeys(columns)
                | {name: row[name] for name in tracked_columns}
                | metadata
            )
    return [version for versions in versions_by_key.values() for version in versions]


def get_latest_valid_rows(landing, entity, cache_entries=()):
    return get_latest_per_key(
        row for row in clean(landing, entity, cache_entries) if is_valid(row, entity)
    )


def load(history, landing, entity, cache_entries=()):
    as_of = max((row["loaded_at"] for row in landing), default=None)
    rows = get_latest_valid_rows(landing, entity, cache_entries)
    return apply(history, rows, entity.attributes, entity.history_schema.names, as_of)


def load_each_delivery(history, landing, entity, cache_entries=()):
    for _, rows in deliveries(landing):
        history = load(history, rows, entity, cache_entries)
    return history


def current(history):
    return [version for version in sort_rows(history, "id") if version["is_current"]]


def summary(leads_history, sales_history):
    def mean(numbers):
        non_missing = [number for number in numbers if not values.is_missing(number)]
        return fmean(non_missing) if non_missing else None

    def collect_distinct_json(sales, name):
        return json.dumps(
            sorted({sale[name] for sale in sales}) or [None],
            separators=(",", ":"),
            ensure_ascii=False,
        )

    def summarize_lead(lead, sales):
        created_at = lead["created_at"]
        updated_at = lead["updated_at"]
        comparable_sales = [
            sale
            for sale in sales
            if None not in (sale["actual_value"], sale["expected_value"])
        ]
        return {
            "lead_id": lead["src_id"],
            "sales_ids": collect_distinct_json(sales, "src_id"),
            **{
                name: lead[name]
                for name in ("location", "status_name", "method_of_contact", "campaign")
            },
            "days_from_created": created_at
            and max(((updated_at or created_at) - created_at).days, 0),
            "sales_count": len(sales),
            **{
                f"avg_{n}_value": mean(sale[f"{n}_value"] for sale in sales)
                for n in ("unit", "actual", "expected")
            },
            "avg_variance_value": mean(
                sale["actual_value"] - sale["expected_value"]
                for sale in comparable_sales
            ),
            "property_types": collect_distinct_json(sales, "property_type"),
        }

    sales_by_lead = group_by(current(sales_history), "lead_id")
    return [
        summarize_lead(versions[-1], sales_by_lead[key])
        for key, versions in group_by(current(leads_history), "src_id").items()
    ]
