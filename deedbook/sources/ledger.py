"""History metadata that lets a load read only the affected buckets instead of scanning the full table.

The ledger stores the row count, the maximum surrogate id, and the latest version of each *dormant* key: one whose
latest version has expired and is therefore in no bucket. It also records which history snapshot it describes. Each load
updates it incrementally. After any other write, or an interruption between the history and ledger commits, the next
load rebuilds it from four narrow columns.
"""

from dataclasses import asdict, dataclass, replace

from pyspark.sql import DataFrame

from deedbook.operators.spread import coalesce_if_tiny
from deedbook.operators.versions import find_dormant_keys
from deedbook.sources.table import Pointer, Table
from deedbook.threads import run_concurrently


@dataclass(frozen=True)
class Totals:
    """A history table's row count and maximum surrogate id (0 if the table is empty)."""

    row_count: int
    highest_id: int

    @classmethod
    def of(cls, history_df: DataFrame) -> "Totals":
        """Compute the totals by scanning the surrogate ids."""
        return cls(
            *coalesce_if_tiny(history_df)
            .selectExpr("count(*)", "coalesce(max(id), 0)")
            .first()
        )


@dataclass(frozen=True)
class Ledger:
    """Stores a history's dormant keys as rows of ``table`` and its totals in that table's progress metadata."""

    table: Table

    def read(self, history_table: Table, base: Pointer) -> tuple[Totals, DataFrame]:
        """Return the totals of ``base``, and the ``src_id`` and latest ``version_id`` of at least its dormant keys."""
        ledger_pointer = self.table.pointer()
        if ledger_pointer.progress.get("state") != base.state:
            history_df = history_table.read(base)
            totals, write_result = run_concurrently(
                history_table.spark,
                lambda: Totals.of(history_df),
                lambda: self.table.draft(
                    find_dormant_keys(coalesce_if_tiny(history_df))
                ),
            )
            rebuilt_pointer = Pointer(
                write_result.schema,
                {"all": write_result.folder},
                progress=_build_progress_entry(base, totals),
            )
            self.table.publish(ledger_pointer, rebuilt_pointer)
            ledger_pointer = rebuilt_pointer
        return Totals(**ledger_pointer.progress["totals"]), self.table.read(
            ledger_pointer
        )

    def carry_forward(
        self, old_pointer: Pointer, new_pointer: Pointer, totals: Totals
    ) -> None:
        """Update the recorded snapshot and totals after a load.

        The rows need no update: a load creates no dormant keys, and a reactivated key gets a higher version than the
        one recorded here.
        """
        ledger_pointer = self.table.pointer()
        if ledger_pointer.progress.get("state") == old_pointer.state:
            self.table.publish(
                ledger_pointer,
                replace(
                    ledger_pointer, progress=_build_progress_entry(new_pointer, totals)
                ),
            )


def _build_progress_entry(history_pointer: Pointer, totals: Totals) -> dict:
    return {"state": history_pointer.state, "totals": asdict(totals)}
