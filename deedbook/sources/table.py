"""Tables with atomic commits.

Overwriting a directory in place loses the old rows if the write fails or the plan still reads them. Instead, Spark
always writes to a new directory, and the change is committed by updating the table's single pointer file::

    <table>/data/<random name>/part-...
    <table>/pointer.json

Publishing deletes no data, so readers keep the snapshot they opened; :meth:`Table.unused_folders` lists what can be
deleted once they finish. Each table supports one writer at a time.
"""

import hashlib
import json
import re
import uuid
from collections.abc import Iterator, Mapping
from dataclasses import asdict, dataclass, field, replace
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from deedbook.functions.logic import quoted
from deedbook.operators.constraints import Constraints
from deedbook.sources.filesystem import Location
from deedbook.sources.formats import PARQUET, FileFormat, Written

# Maps (session, view name) to the table backing that view.
_registered_tables: dict[tuple[SparkSession, str], "Table"] = {}


@dataclass(frozen=True)
class Pointer:
    """Metadata that describes a table snapshot and locates its data.

    Attributes:
        folders: Data directories by partition name: a single one, or one per partition if appended to or bucketed.
        constraints: The constraints that the rows were validated against.
        buckets: The bucket layout, if any.
        progress: The progress of the jobs that load the table.
    """

    schema: StructType | None = None
    folders: Mapping[str, str] = field(default_factory=dict)
    constraints: Constraints = Constraints()
    buckets: Mapping[str, int] = field(default_factory=dict)
    progress: Mapping[str, Any] = field(default_factory=dict)

    @property
    def state(self) -> str:
        """A fingerprint of the snapshot's data. Directories are immutable, so hashing their paths is sufficient."""
        return hashlib.sha256(
            json.dumps(sorted(self.folders.values())).encode()
        ).hexdigest()[:32]

    def advanced(self, progress: Mapping[str, Any] | None) -> "Pointer":
        return replace(self, progress={**self.progress, **(progress or {})})

    def without(self, partitions: Mapping[str, str]) -> "Pointer":
        return replace(
            self,
            folders={
                name: folder
                for name, folder in self.folders.items()
                if name not in partitions
            },
        )


class Table:
    """A table stored in a directory. With a declared ``schema``, it reads as empty until the first write.

    The first write persists the ``constraints``. They are then enforced on every write, regardless of the writer.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | None = None,
        file_format: FileFormat = PARQUET,
        constraints: Constraints = Constraints(),
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.file_format = file_format
        self._declared = Pointer(schema, constraints=constraints)

    def exists(self) -> bool:
        return self._pointer_file.exists()

    def pointer(self) -> Pointer:
        if not (pointer_file := self._pointer_file).exists():
            return self._declared
        metadata = json.loads(pointer_file.read_text())
        # Managed directories are stored as relative paths so that the table can be moved.
        folders = {
            name: f"{self.path}/{f}" if f.startswith("data/") else f
            for name, f in metadata["folders"].items()
        }
        schema = StructType.fromJson(metadata["schema"])
        constraints = Constraints.from_json(metadata["constraints"])
        return Pointer(
            schema, folders, constraints, metadata["buckets"], metadata["progress"]
        )

    def read(self, pointer: Pointer | None = None) -> DataFrame:
        pointer = pointer or self.pointer()
        if pointer.schema is None:
            raise FileNotFoundError(f"There is no table at {self.path}")
        return self.file_format.read(
            self.spark, list(pointer.folders.values()), pointer.schema
        )

    def as_view(self) -> DataFrame:
        return self.read()

    def register(self, view_name: str) -> None:
        """Register the table as a temporary view that is refreshed whenever this application publishes to it."""
        _registered_tables[self.spark, view_name] = self
        self.as_view().createOrReplaceTempView(quoted(view_name))

    def create(self) -> None:
        """Create the table with its declared schema and constraints if it does not exist."""
        if not self.exists():
            self.publish(self._declared, self._declared)

    def adopt(self, path: str) -> None:
        """Point the table at existing Parquet files. The files are never copied or modified."""
        base = self.pointer()
        folders = {"adopted": Location(self.spark, path).uri}
        self.publish(
            base,
            self.checked(
                replace(
                    base, schema=self.spark.read.parquet(path).schema, folders=folders
                )
            ),
        )

    def replace(self, df: DataFrame, **metrics: Column) -> Written:
        """Create the table or replace all its rows."""
        base = self.pointer()
        write_result = self.draft(df, **metrics)
        self.publish(
            base,
            self.checked(
                replace(base, schema=df.schema, folders={"all": write_result.folder})
            ),
        )
        return write_result

    def append(
        self, df: DataFrame, partition_name: str | None = None, **metrics: Column
    ) -> Written:
        """Append rows, matching columns by name. Reusing a ``partition_name`` overwrites it, so reruns are idempotent.

        Previously validated rows are not revalidated, only checked for conflicts with the new keys.
        """
        base = self.pointer()
        schemas_match = (
            base.schema and base.schema.simpleString() == df.schema.simpleString()
        )
        if base.schema and not schemas_match:
            df = self.read(Pointer(base.schema)).unionByName(
                df, allowMissingColumns=True
            )
        write_result = self.draft(df, **metrics)
        new_partition = {partition_name or uuid.uuid4().hex: write_result.folder}
        new_pointer = replace(
            base, schema=df.schema, folders={**base.folders, **new_partition}
        )
        new_pointer = (
            new_pointer if write_result.rows else new_pointer.without(new_partition)
        )
        if base.constraints and schemas_match:
            base.constraints.enforce_addition(
                self.read(base.without(new_partition)), write_result.read()
            )
        else:
            new_pointer = self.checked(new_pointer)
        self.publish(base, new_pointer)
        return write_result

    def truncate(self) -> None:
        """Remove all rows and reset job progress, preserving the schema and constraints."""
        base = self.pointer()
        self.publish(base, Pointer(base.schema, constraints=base.constraints))

    def draft(
        self, df: DataFrame, partition_by: str | None = None, **metrics: Column
    ) -> Written:
        """Stage rows in a new directory that is invisible to readers until the pointer references it."""
        folder = f"{self.path}/data/{uuid.uuid4().hex}"
        Location(self.spark, folder).claim()
        write_result = self.file_format.write(df, folder, partition_by, **metrics)
        # A micro-batch is bound to its streaming query's session, so read the output back in the table's session.
        return replace(write_result, spark=self.spark)

    def checked(self, pointer: Pointer) -> Pointer:
        """Validate the rows against the table's constraints and return the pointer, or raise ``ConstraintError``."""
        if constraints := pointer.constraints or self._declared.constraints:
            constraints.enforce(self.read(pointer))
        return replace(pointer, constraints=constraints)

    def publish(self, base: Pointer, pointer: Pointer) -> None:
        """Commit ``pointer``. Raises ``FileExistsError`` if another writer has changed the table since ``base``."""
        if self.pointer() != base:
            raise FileExistsError(f"Another writer has changed {self.path}")
        metadata = {
            "schema": pointer.schema.toNullable().jsonValue(),
            "folders": {
                name: self._relative(folder) for name, folder in pointer.folders.items()
            },
            "constraints": asdict(pointer.constraints),
            "buckets": pointer.buckets,
            "progress": pointer.progress,
        }
        self._pointer_file.write_text(json.dumps(metadata))
        for (_, view_name), table in list(_registered_tables.items()):
            if (
                table.path == self.path
                and table.spark.sparkContext is self.spark.sparkContext
            ):
                table.register(view_name)

    def holds(self, folder: str) -> bool:
        """Return whether a directory is managed by this table rather than adopted from an external path."""
        return folder.startswith(f"{self.path}/data/")

    def unused_folders(self) -> list[str]:
        """List unreferenced data directories, which are superseded or belong to a failed or in-progress write."""
        referenced_dirs = set(self.pointer().folders.values())
        referenced_parents = {folder.rpartition("/")[0] for folder in referenced_dirs}

        def find_unreferenced(folder: str, pattern: str) -> Iterator[str]:
            for name in filter(
                re.compile(pattern).fullmatch, Location(self.spark, folder).names()
            ):
                if (path := f"{folder}/{name}") not in referenced_dirs:
                    yield from (
                        find_unreferenced(path, ".*=.*")
                        if path in referenced_parents
                        else [path]
                    )

        return list(find_unreferenced(f"{self.path}/data", "[0-9a-f]{32}"))

    @property
    def _pointer_file(self) -> Location:
        return Location(self.spark, f"{self.path}/pointer.json")

    def _relative(self, folder: str) -> str:
        return folder.removeprefix(f"{self.path}/") if self.holds(folder) else folder


def register_dataframe(view_name: str, df: DataFrame) -> None:
    """Register ``df`` as a temporary view, replacing any table registered under that name."""
    _registered_tables.pop((df.sparkSession, view_name), None)
    df.createOrReplaceTempView(quoted(view_name))


def register_files(spark: SparkSession, view_name: str, path: str) -> None:
    """Register a temporary view over the Parquet files at ``path``, resolved at query time."""
    _registered_tables.pop((spark, view_name), None)
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY VIEW {quoted(view_name)} AS SELECT * FROM parquet.{quoted(path)}"
    )
