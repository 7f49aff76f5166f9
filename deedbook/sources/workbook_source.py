"""The ``workbook`` data source: reads one sheet from every .xlsx file under a directory, via DataFrameReader or SQL.

    spark.dataSource.register(WorkbookSource)
    spark.read.load(folder, "workbook", sheet="DE LEADS", first_rows=1000)

Each task opens its own files, so the path must be on storage that Arrow can read: a shared mount, HDFS, S3 or GCS.
"""

import math
from collections.abc import Iterator, Mapping
from functools import partial
from pathlib import PurePosixPath

import pyarrow as pa
from pyarrow.fs import FileSelector
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from deedbook.sources.files import open_folder
from deedbook.sources.workbooks import CELLS, cells_of, unpack_file

# Task startup costs far more than reading a small workbook, so above MIN_TASKS files, tasks read multiple files.
MIN_TASKS, TASK_BYTES = 32, 8 << 20
# Estimated cost of opening a file, expressed in bytes read.
_FILE_OPEN_COST_BYTES = 4 << 10


class WorkbookSource(DataSource):
    """Produces the same rows as ``read_cells``. Options: ``path``, ``sheet`` and, optionally, ``first_rows``."""

    @classmethod
    def name(cls) -> str:
        return "workbook"

    def schema(self) -> str:
        return f"file string, {CELLS}, problem string"

    def reader(self, schema: StructType) -> DataSourceReader:
        return _WorkbookReader(self.options, to_arrow_schema(schema))


class _WorkbookReader(DataSourceReader):
    def __init__(self, options: Mapping[str, str], schema: pa.Schema):
        if missing := [name for name in ("path", "sheet") if name not in options]:
            raise ValueError(f"The workbook source needs the option {missing[0]}")
        first_rows = int(options["first_rows"]) if "first_rows" in options else None
        self._folder = options["path"]
        self._schema = schema
        self._rows_of = partial(cells_of, sheet=options["sheet"], first_rows=first_rows)

    def partitions(self) -> list[InputPartition]:
        """Assign files to partitions round-robin by size. Like Spark, skip names starting with ``_`` or ``.``."""
        filesystem, root = open_folder(self._folder)
        costs = {
            entry.path: entry.size + _FILE_OPEN_COST_BYTES
            for entry in filesystem.get_file_info(FileSelector(root, recursive=True))
            if entry.is_file
            and not _is_hidden(PurePosixPath(entry.path).relative_to(root))
        }
        paths = sorted(costs, key=lambda path: (-costs[path], path))
        num_partitions = min(
            len(paths), max(MIN_TASKS, math.ceil(sum(costs.values()) / TASK_BYTES))
        )
        return [
            InputPartition(paths[index::num_partitions])
            for index in range(num_partitions)
        ]

    def read(self, partition: InputPartition | None) -> Iterator[pa.RecordBatch]:
        if partition is not None:
            filesystem, _ = open_folder(self._folder)
            for path in partition.value:
                with filesystem.open_input_file(path) as stream:
                    content = stream.readall()
                yield from unpack_file(path, content, self._rows_of, self._schema)


def _is_hidden(path: PurePosixPath) -> bool:
    return any(part.startswith(("_", ".")) for part in path.parts)
