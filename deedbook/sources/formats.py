"""File formats for writing a DataFrame to a new directory and reading it back."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from deedbook.sources.filesystem import Location


@dataclass(frozen=True)
class FileFormat:
    """A Spark data source and the options needed to preserve values on a round trip."""

    name: str
    options: Mapping[str, str] = field(default_factory=dict)

    def read(
        self, spark: SparkSession, folders: Sequence[str], schema: StructType
    ) -> DataFrame:
        if not folders:
            return from_rows(spark, [], schema)
        return spark.read.load(list(folders), self.name, schema, **self.options)

    def write(
        self,
        df: DataFrame,
        folder: str,
        partition_by: str | None = None,
        **metrics: Column,
    ) -> "Written":
        """Write to a directory that must not exist yet. ``metrics`` are aggregates computed in the same pass."""
        observation = Observation()
        metric_cols = [
            expr.alias(name)
            for name, expr in {"rows": F.expr("count(*)"), **metrics}.items()
        ]
        writer = df.observe(observation, *metric_cols).write.options(**self.options)
        writer.save(folder, self.name, "errorifexists", partition_by)
        return Written(df.sparkSession, self, folder, df.schema, observation.get)


@dataclass(frozen=True)
class Written:
    """The result of a completed write."""

    spark: SparkSession
    file_format: FileFormat
    folder: str
    schema: StructType
    metrics: Mapping[str, Any]

    @property
    def rows(self) -> int:
        return self.metrics["rows"]

    def read(self) -> DataFrame:
        return self.file_format.read(self.spark, [self.folder], self.schema)

    def partitions(self) -> dict[str, str]:
        """Map each written partition value to its directory."""
        names = Location(self.spark, self.folder).names()
        return {
            name.partition("=")[2]: f"{self.folder}/{name}"
            for name in names
            if "=" in name
        }


PARQUET = FileFormat("parquet")
JSON_LINES = FileFormat("json", {"mode": "FAILFAST"})

# UTF-8 with a header row and quotes escaped by doubling. Preserves line breaks and surrounding whitespace;
# '' is read back as null.
CSV = FileFormat(
    "csv",
    {
        "header": "true",
        "escape": '"',
        # Defaults to U+0000, which the reader would then drop when it appears next to a quote.
        "charToEscapeQuoteEscaping": '"',
        "quoteAll": "true",
        "multiLine": "true",
        "lineSep": "\n",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss[.SSSSSS]",
        "enforceSchema": "false",
        "mode": "FAILFAST",
    },
)


def from_rows(
    spark: SparkSession, rows: Sequence[Mapping[str, Any]], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame from report rows, using Arrow to avoid starting Python workers."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(schema)), schema
    )
