"""Warehouse storage layout and table accessors."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from deedbook.entities import CACHE_SCHEMA, LEADS, SALES, Entity
from deedbook.operators.reporting import lead_to_sale_summary
from deedbook.operators.versions import to_source_schema
from deedbook.sources.buckets import BucketedTable
from deedbook.sources.filesystem import Location
from deedbook.sources.history_table import HistoryTable
from deedbook.sources.ledger import Ledger
from deedbook.sources.table import Table
from deedbook.views import create_views


@dataclass(frozen=True)
class Warehouse:
    """A directory of published tables on storage shared by the whole cluster.

    ``bucket_bytes`` is the target bucket size, 128 MB by default. Smaller buckets reduce write amplification for loads
    that affect few keys, but readers have to open more files.
    """

    spark: SparkSession
    root: str
    bucket_bytes: int | None = None

    def table(self, name: str, schema: StructType | None = None) -> Table:
        """Return a table by name. Lead and sale histories get ``HistoryTable`` safeguards even before they exist."""
        if entity := {
            f"{entity.name}_history": entity for entity in (LEADS, SALES)
        }.get(name):
            return self.history(entity)
        return Table(self.spark, f"{self.root}/{name}", schema)

    def bucketed(
        self, name: str, key: str, schema: StructType | None = None
    ) -> BucketedTable:
        return BucketedTable(
            self.spark,
            f"{self.root}/{name}",
            key,
            schema,
            bucket_bytes=self.bucket_bytes,
        )

    def table_names(self) -> list[str]:
        """List the names of existing tables, excluding staging tables."""
        return [
            name
            for name in Location(self.spark, self.root).names()
            if self.table(name).exists()
        ]

    def unused_folders(self) -> list[str]:
        """List directories that no table or staging table references. They are safe to delete while no job runs."""
        stages = [
            f"stages/{name}"
            for name in Location(self.spark, f"{self.root}/stages").names()
        ]
        tables = [
            self.table(name)
            for name in Location(self.spark, self.root).names() + stages
        ]
        # A directory that its own table no longer uses may still be referenced by another table.
        shared_parts = [
            part
            for table in tables
            for part in table.pointer().folders.values()
            if not table.holds(part)
        ]

        def is_referenced(folder: str) -> bool:
            uri = f"{Location(self.spark, folder).uri}/"
            return any(
                uri.startswith(f"{part}/") or part.startswith(uri)
                for part in shared_parts
            )

        return [
            folder
            for table in tables
            for folder in table.unused_folders()
            if not is_referenced(folder)
        ]

    def landing(self, entity: Entity) -> Table:
        """Return the landing table, which holds the raw source rows."""
        return self.table(f"{entity.name}_landing", entity.landing_schema)

    def history(self, entity: Entity) -> HistoryTable:
        """Return the history table, which holds every version of every record."""
        ledger = Ledger(self.stage(entity, "ledger"))
        return HistoryTable(
            self.spark,
            f"{self.root}/{entity.name}_history",
            entity,
            ledger,
            self.bucket_bytes,
        )

    def rejected(self, entity: Entity) -> Table:
        """Return the table of cleaned rows rejected from the history, with the constraints they violate."""
        return self.table(f"{entity.name}_rejected")

    def stage(self, entity: Entity, step: str) -> Table:
        """Return the staging table that holds the output of one step of the latest load."""
        return self.table(f"stages/{entity.name}_{step}")

    @property
    def cache(self) -> Table:
        """The table of cached model corrections."""
        return self.table("correction_cache", CACHE_SCHEMA)

    def checkpoint(self, stream_name: str) -> str:
        """Return the checkpoint directory in which a stream tracks the files it has seen."""
        return f"{self.root}/streams/{stream_name}"

    def set_up(self) -> None:
        """Create any missing tables as empty tables with their declared schemas, and register the views."""
        for table in self.declared_tables().values():
            table.create()
        self.register_views()

    def register_views(self) -> None:
        """Register the declared tables in this session and create the views over them.

        The views then reflect anything this application subsequently publishes.
        """
        for name, table in self.declared_tables().items():
            table.register(name)
        create_views(self.spark)

    def summary(self) -> DataFrame:
        """Compute the lead-to-sale summary from the current rows of the history tables."""
        return lead_to_sale_summary(
            self.history(LEADS).current(),
            to_source_schema(self.history(SALES).current()),
        )

    def declared_tables(self) -> dict[str, Table]:
        """Return the landing, history and cache tables keyed by name, whether or not they exist yet."""
        tables = (
            self.landing(LEADS),
            self.landing(SALES),
            self.history(LEADS),
            self.history(SALES),
            self.cache,
        )
        return {table.path.rpartition("/")[2]: table for table in tables}
