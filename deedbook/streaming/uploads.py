"""Watch a directory for uploaded workbooks."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from deedbook.entities import Entity
from deedbook.operators.dedupe import keep_last
from deedbook.sources.files import BINARY_FILES, empty_files, listed_files, read_files
from deedbook.sources.workbooks import read_sheet
from deedbook.streaming.inbox import Inbox
from deedbook.threads import run_concurrently
from deedbook.warehouse import Warehouse


def stream_latest_uploads(
    warehouse: Warehouse,
    entity: Entity,
    inbox: Inbox,
    upload_order: Mapping[str, Column] | None = None,
) -> StreamingQuery:
    """Upsert the most recently uploaded row for each id into the ``<entity>_latest_uploads`` table.

    ``upload_order`` defines the columns that order the files, as expressions over ``path`` and ``modificationTime``;
    the default is modification time, then path. Within a file, the last row takes precedence. Because the latest row
    is selected by this ordering, files may arrive out of order and reprocessing a file is idempotent.

    Only the buckets containing the uploaded ids are rewritten. Files that are unreadable or lack the entity's sheet are
    recorded in ``<entity>_skipped_uploads``.
    """
    spark = warehouse.spark
    order_by = upload_order or {
        "uploaded_at": F.col("modificationTime"),
        "uploaded_file": F.col("path"),
    }
    files_df = inbox.read(spark, "binaryFile", BINARY_FILES)
    file_metadata = F.struct(
        "path", *(expr.alias(name) for name, expr in order_by.items())
    ).alias("file")
    sheets_df = read_sheet(
        files_df.select(file_metadata, "content"), entity.sheet, entity.source_schema
    )
    checkpoint = warehouse.checkpoint(f"{entity.name}_latest_uploads")

    def select_records(df: DataFrame) -> DataFrame:
        keyed_df = df.dropna(subset="id")
        return keyed_df.select(
            "id",
            *(f"file.{name}" for name in order_by),
            "sheet_row",
            *entity.attributes,
        )

    latest_table = warehouse.bucketed(
        f"{entity.name}_latest_uploads", "id", select_records(sheets_df).schema
    )
    skipped_table = warehouse.table(f"{entity.name}_skipped_uploads")
    latest_table.create()

    def log_skipped_files(df: DataFrame, batch_id: int) -> None:
        skipped_table.append(
            df.selectExpr("file.path AS file", "problem").dropna(), f"batch-{batch_id}"
        )
        inbox_files_df = read_files(spark, inbox.path)
        skipped_table.append(
            empty_files(listed_files(inbox_files_df), inbox_files_df), "empty-files"
        )

    def upsert_latest(uploaded_df: DataFrame) -> None:
        affected_buckets = latest_table.touched_by(
            latest_table.pointer(), uploaded_df.select("id")
        )
        candidates_df = latest_table.read_touched(affected_buckets).unionByName(
            uploaded_df
        )
        latest_table.rewrite(
            affected_buckets, keep_last(candidates_df, ["id"], [*order_by, "sheet_row"])
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        df = warehouse.stage(entity, "uploaded").replace(batch_df).read()
        run_concurrently(
            spark,
            lambda: upsert_latest(select_records(df)),
            lambda: log_skipped_files(df, batch_id),
        )

    return inbox.start(sheets_df, checkpoint, process_batch)
