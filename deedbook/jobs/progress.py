"""Progress tracking for exactly-once loads.

Each load writes log entries under its load id, then commits that id together with the history table. Entries from a
load that stopped before committing are never read, and the next attempt overwrites them.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import datetime
from typing import Any

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from deedbook.entities import Entity
from deedbook.functions.dates import moment
from deedbook.functions.logic import all_of
from deedbook.operators.dedupe import content_digest, with_fingerprint
from deedbook.sources.table import Pointer, Table
from deedbook.warehouse import Warehouse

_LOG_ENTRY_SCHEMA = "load_id bigint, as_of timestamp_ntz, loaded_at timestamp_ntz"


@dataclass(frozen=True)
class Progress:
    """The committed progress of one ``kind`` of load into a history table.

    Attributes:
        load_id: Id of the last committed load, starting at 1.
        until: High-water mark of version timestamps. Late-arriving rows take effect no earlier than this.
        undone: For each rollback, the id of the last load before it and the target timestamp.
    """

    kind: str
    load_id: int = 0
    until: datetime = datetime.min
    undone: tuple[tuple[int, datetime], ...] = ()

    @classmethod
    def of(cls, pointer: Pointer, kind: str) -> "Progress":
        if not (state := pointer.progress.get(kind)):
            return cls(kind)
        rollbacks = tuple(
            (load_id, datetime.fromisoformat(time)) for load_id, time in state["undone"]
        )
        return cls(
            kind, state["load_id"], datetime.fromisoformat(state["until"]), rollbacks
        )

    def to_json(self) -> dict[str, Any]:
        rollbacks = [[load_id, time.isoformat()] for load_id, time in self.undone]
        return {
            self.kind: {
                "load_id": self.load_id,
                "until": self.until.isoformat(),
                "undone": rollbacks,
            }
        }

    def after_loading(self, as_of: datetime = datetime.min) -> "Progress":
        return replace(self, load_id=self.load_id + 1, until=max(self.until, as_of))

    def rolled_back(self, time: datetime) -> "Progress":
        return (
            replace(self, until=time, undone=(*self.undone, (self.load_id, time)))
            if self.until > time
            else self
        )

    def is_in_effect(self) -> Column:
        """Return a predicate on ``load_id`` and ``as_of`` matching entries that are committed and not rolled back."""
        not_rolled_back = (
            ~((F.col("load_id") <= last_id) & (F.col("as_of") > moment(time)))
            for last_id, time in self.undone
        )
        return all_of([F.col("load_id") <= self.load_id, *not_rolled_back])


@dataclass(frozen=True)
class LoadLog:
    """Tracks each loaded row's ``fingerprint`` and each processed delivery's ``digest`` for one kind of load."""

    rows: Table
    deliveries: Table

    @classmethod
    def of(
        cls,
        warehouse: Warehouse,
        entity: Entity,
        kind: str,
        extra_fields: Sequence[str] = (),
    ) -> "LoadLog":
        """Open the load log. ``extra_fields`` holds the DDL for additional columns of the deliveries table."""
        fields = {
            "rows": ["fingerprint binary"],
            "deliveries": ["digest string", *extra_fields],
        }
        schemas = {
            name: StructType.fromDDL(", ".join([_LOG_ENTRY_SCHEMA, *columns]))
            for name, columns in fields.items()
        }
        return cls(
            *(
                warehouse.table(f"{entity.name}_{kind}_{name}", schema)
                for name, schema in schemas.items()
            )
        )

    def changed_deliveries(
        self, landing_df: DataFrame, progress: Progress
    ) -> list[Row]:
        """Return the ``loaded_at`` and ``digest`` of each new or modified delivery, without shuffling landing rows."""
        digests_df = landing_df.groupBy("loaded_at").agg(
            content_digest(landing_df.columns).alias("digest")
        )
        processed_df = self.deliveries.read().where(progress.is_in_effect())
        return digests_df.join(
            processed_df, ["loaded_at", "digest"], "left_anti"
        ).collect()

    def waiting_rows(
        self, landing_df: DataFrame, changed: Sequence[Row], progress: Progress
    ) -> DataFrame:
        """Return the rows of the changed deliveries that have not been loaded yet, with their ``fingerprint``.

        Both scans are filtered by delivery, so the other deliveries' rows and fingerprints are excluded from the join.
        """
        loaded_df = (
            self.rows.read()
            .where(progress.is_in_effect() & is_in_deliveries(changed))
            .select("fingerprint")
        )
        return with_fingerprint(
            landing_df.where(is_in_deliveries(changed)), ignore=[]
        ).join(loaded_df, "fingerprint", "left_anti")


def append_log_entries(table: Table, entries: DataFrame, progress: Progress) -> None:
    """Append entries to a :class:`LoadLog` table under the next load id. Entries must have a ``loaded_at`` column."""
    audit_cols = {
        "load_id": F.lit(progress.load_id + 1).cast("bigint"),
        "as_of": F.greatest("loaded_at", moment(progress.until)),
    }
    table.append(
        entries.withColumns(audit_cols).select(*table.pointer().schema.names),
        f"load-{progress.load_id + 1}",
    )


def is_in_deliveries(deliveries: Sequence[Row]) -> Column:
    return F.col("loaded_at").isin(
        [moment(delivery.loaded_at) for delivery in deliveries]
    )


def get_progress_after_rollback(pointer: Pointer, time: datetime) -> Mapping[str, Any]:
    """Return the progress of every kind of load after rolling the history back to ``time``."""
    return {
        kind: Progress.of(pointer, kind).rolled_back(time).to_json()[kind]
        for kind in pointer.progress
    }
