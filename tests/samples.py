"""Helpers for end-to-end job tests: valid deliveries, a model stub that records requests, and crash injection."""

import itertools
import uuid
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime
from pathlib import Path
from unittest import mock

from deedbook.entities import LEADS, SALES
from deedbook.sources.table import Table
from tests.support import create_df

VALID_ROW_DEFAULTS = {
    SALES: {"lead_id": 1, "property_type_id": 1, "property_type": "villa"},
    LEADS: {
        "buyer": 1,
        "seller": 0,
        "commercial": "no",
        "do_not_call": "no",
        "lead_type_id": 1,
        "customer_id": 1,
    },
}


def day(day_of_month):
    return datetime(2026, 1, day_of_month, 2)


def make_delivery(spark, entity, day_of_month, *rows):
    """Build a landing DataFrame loaded on the given day of January 2026, applying valid defaults to each row."""
    defaults = VALID_ROW_DEFAULTS[entity] | {"loaded_at": day(day_of_month)}
    landing_rows = [
        defaults | {"row_no": 100 * day_of_month + i} | row
        for i, row in enumerate(rows)
    ]
    return create_df(spark, landing_rows, entity.landing_schema)


@dataclass(frozen=True)
class RecordingModel:
    """Model stub that uppercases notes and records requests on disk so tests can read them outside the Spark task."""

    folder: Path
    refuses: str | None = None
    concurrency: int | None = None

    def __call__(self, note):
        self.folder.mkdir(exist_ok=True)
        (self.folder / uuid.uuid4().hex).write_bytes(note.encode())
        if note == self.refuses:
            raise ConnectionError("no reply")
        return note.upper()

    def requests(self):
        return sorted(file.read_bytes().decode() for file in self.folder.glob("*"))


class SimulatedCrash(Exception):
    """Raised to simulate a job crash."""


@contextmanager
def stopped_before_publishing(table_name, after=0):
    """Allow ``after`` publishes to the named table, then raise ``SimulatedCrash`` on every further attempt."""
    original_publish = Table.publish
    attempts = itertools.count()

    def publish_or_crash(table, *args, **kwargs):
        if table.path.endswith(table_name) and next(attempts) >= after:
            raise SimulatedCrash(table_name)
        original_publish(table, *args, **kwargs)

    with mock.patch.object(Table, "publish", publish_or_crash):
        yield
