"""Watch a landing directory and process one delivery per micro-batch.

Spark's file source tracks offsets by file, but a delivery may span many files, and a file may hold many deliveries, so
two streams are chained. The first reads only ``loaded_at`` from incoming files and enqueues a small manifest for each
delivery they contain. The second consumes one manifest per micro-batch, so its offsets count deliveries, and reads that
delivery's rows from the original files.

A delivery's files must appear atomically, for example by moving their directory into the inbox. Spark retries an
interrupted micro-batch, so every handler must be idempotent.
"""

import json
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import datetime
from functools import partial
from itertools import count
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from deedbook.entities import Entity
from deedbook.functions.dates import moment
from deedbook.operators.spread import coalesce_if_tiny
from deedbook.sources.filesystem import Location
from deedbook.sources.formats import PARQUET
from deedbook.threads import try_run_concurrently
from deedbook.warehouse import Warehouse


@dataclass(frozen=True)
class Inbox:
    """A location watched for incoming files.

    Attributes:
        path: A directory (searched recursively) or a glob pattern.
        poll_every: Trigger interval, such as ``"5 minutes"``. If unset, a stream processes available files and stops.
        allow_withdrawn: Treat a queued delivery's missing files as empty instead of failing the stream. Set this
            after removing a bad delivery from the inbox.
    """

    path: str
    poll_every: str | None = None
    allow_withdrawn: bool = False

    def read(
        self,
        spark: SparkSession,
        file_format: str,
        schema: StructType | str,
        **options: object,
    ) -> DataFrame:
        # By default, Spark ignores files more than a week older than the newest file it has seen.
        reader = spark.readStream.option("maxFileAge", "100000d")
        return reader.load(
            self.path, file_format, schema, recursiveFileLookup=True, **options
        )

    def start(
        self,
        stream: DataFrame,
        checkpoint: str,
        handler: Callable[[DataFrame, int], None],
    ) -> StreamingQuery:
        trigger = (
            {"processingTime": self.poll_every}
            if self.poll_every
            else {"availableNow": True}
        )
        return (
            stream.writeStream.foreachBatch(handler)
            .trigger(**trigger)
            .start(checkpointLocation=checkpoint)
        )


class DeliveryStreams(NamedTuple):
    """A pair of streaming queries: ``arrivals`` discovers new files and ``deliveries`` processes the queue."""

    arrivals: StreamingQuery
    deliveries: StreamingQuery


@dataclass(frozen=True)
class Delivery:
    """A queued delivery. Its files are opened lazily, when ``rows`` is called.

    Attributes:
        number: The zero-based micro-batch ID.
        name: A unique identifier that is stable across micro-batch retries.
        upcoming: The next delivery, if one is already queued.
    """

    number: int
    name: str
    loaded_at: datetime
    rows: Callable[[], DataFrame]
    upcoming: "Delivery | None" = None


def watch_deliveries(
    warehouse: Warehouse,
    inbox: Inbox,
    entity: Entity,
    name: str,
    handler: Callable[[Delivery], None],
    rerun: int = 0,
) -> DeliveryStreams:
    """Start the ``<entity>_<name>`` streams, which call ``handler`` for each incoming delivery.

    Deliveries discovered together are processed oldest first. A new ``rerun`` number replays all earlier deliveries.
    """
    spark = warehouse.spark
    checkpoint = warehouse.checkpoint(f"{entity.name}_{name}")
    queue = Inbox(f"{checkpoint}/notices", inbox.poll_every and "1 second")
    Location(spark, queue.path).create_folder()

    def enqueue(batch_df: DataFrame, batch_id: int) -> None:
        manifests_df = batch_df.groupBy(F.col("loaded_at").cast("string")).agg(
            F.collect_set("file").alias("files")
        )
        for index, manifest in enumerate(sorted(manifests_df.collect())):
            Location(
                spark, f"{queue.path}/{batch_id:010d}-{index:010d}.json"
            ).write_text(json.dumps(manifest.asDict()))

    def read_delivery_rows(uris: Sequence[str], loaded_at: datetime) -> DataFrame:
        paths = [
            path
            for path in map(unquote, uris)
            if not inbox.allow_withdrawn or Location(spark, path).exists()
        ]
        landing_df = PARQUET.read(
            spark, list(map(_escape_glob, paths)), entity.landing_schema
        )
        return coalesce_if_tiny(
            landing_df.where(F.col("loaded_at") == moment(loaded_at))
        )

    def read_manifest(batch_id: int, filename: str) -> Delivery:
        manifest = json.loads(Location(spark, f"{queue.path}/{filename}").read_text())
        loaded_at = datetime.fromisoformat(manifest["loaded_at"])
        name = filename.replace(".json", f"-{loaded_at.isoformat()}")
        return Delivery(
            batch_id,
            name,
            loaded_at,
            partial(read_delivery_rows, manifest["files"], loaded_at),
        )

    def process_next(_: DataFrame, batch_id: int) -> None:
        # Spark orders files by modification time, which can tie, so use the unique file names instead.
        pending = map(
            read_manifest,
            count(batch_id),
            Location(spark, queue.path).names(visible=True)[batch_id:],
        )
        handler(replace(next(pending), upcoming=next(pending, None)))

    source_df = inbox.read(
        spark, "parquet", StructType([entity.landing_schema["loaded_at"]])
    )
    arrivals = inbox.start(
        source_df.selectExpr("*", "_metadata.file_path AS file"),
        f"{checkpoint}/arrivals",
        enqueue,
    )
    if not inbox.poll_every:
        await_all(arrivals)
    queue_df = queue.read(spark, "text", "value string", maxFilesPerTrigger=1)
    return DeliveryStreams(
        arrivals,
        queue.start(queue_df, f"{checkpoint}/deliveries-{rerun}", process_next),
    )


def start_streams(
    spark: SparkSession, *start_fns: Callable[[], DeliveryStreams]
) -> list[DeliveryStreams]:
    """Start streams concurrently. If one fails to start, stop the others."""
    futures = try_run_concurrently(spark, *start_fns)
    if any(future.exception() for future in futures):
        for query in (
            query
            for future in futures
            if not future.exception()
            for query in future.result()
        ):
            query.stop()
    return [future.result() for future in futures]


def await_all(*streams: StreamingQuery | DeliveryStreams) -> None:
    """Wait for all streams to terminate. If one fails or the wait is interrupted, stop the others."""
    queries = [
        query
        for stream in streams
        for query in (stream if isinstance(stream, DeliveryStreams) else [stream])
    ]
    try:
        running = queries
        while running:
            running = [query for query in running if not query.awaitTermination(1)]
    finally:
        for query in queries:
            query.stop()


def _escape_glob(path: str) -> str:
    return re.sub(r"([\\{}\[\]*?])", r"\\\1", path)
