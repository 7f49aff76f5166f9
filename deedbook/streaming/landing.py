"""Streams that preprocess incoming rows before they are loaded."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from deedbook.entities import CORRECTION, Entity
from deedbook.functions.dates import moment
from deedbook.jobs.corrections import fill_cache
from deedbook.models import Model
from deedbook.operators.cleaning import normalize_distinct_values
from deedbook.operators.columns import add_missing_columns
from deedbook.operators.dedupe import drop_exact_duplicates, with_fingerprint
from deedbook.operators.key_filter import choose_key_filter
from deedbook.sources.table import Table
from deedbook.streaming.inbox import Delivery, DeliveryStreams, Inbox, watch_deliveries
from deedbook.warehouse import Warehouse

_DELIVERY_METRICS = {
    "landed_rows": "count(*)",
    "distinct_ids": "count(DISTINCT id)",
    "rows_without_id": "count_if(id IS NULL)",
    "first_row_no": "min(row_no)",
    "last_row_no": "max(row_no)",
}


def delivery_log(warehouse: Warehouse, entity: Entity) -> Table:
    """Return the output table of :func:`stream_delivery_log`."""
    columns = [
        "micro_batch bigint",
        "loaded_at timestamp_ntz",
        *(f"{name} bigint" for name in _DELIVERY_METRICS),
    ]
    return warehouse.table(
        f"{entity.name}_delivery_log", StructType.fromDDL(", ".join(columns))
    )


def stream_delivery_log(
    warehouse: Warehouse, entity: Entity, inbox: Inbox
) -> DeliveryStreams:
    """Append a metrics row for each incoming delivery, so low row counts or missing keys are visible before loading."""
    output = delivery_log(warehouse, entity)

    def log_metrics(delivery: Delivery) -> None:
        id_columns = F.expr(f"{delivery.number}L AS micro_batch"), moment(
            delivery.loaded_at
        ).alias("loaded_at")
        metrics_df = delivery.rows().selectExpr(
            *(f"{expr} AS {name}" for name, expr in _DELIVERY_METRICS.items())
        )
        output.append(metrics_df.select(*id_columns, "*"), delivery.name)

    return watch_deliveries(warehouse, inbox, entity, "delivery_log", log_metrics)


def first_sightings(warehouse: Warehouse, entity: Entity) -> Table:
    """Return the output table of :func:`stream_deduplicated_rows`: landing rows with their ``fingerprint``."""
    return warehouse.table(
        f"{entity.name}_first_sightings",
        entity.landing_schema.add("fingerprint", "binary"),
    )


def stream_deduplicated_rows(
    warehouse: Warehouse, entity: Entity, inbox: Inbox
) -> DeliveryStreams:
    """Deduplicate source rows across deliveries, keeping the first occurrence no matter how late a duplicate arrives.

    Deduplication state must never expire, so it is kept in one narrow column of the output instead of a state store.
    Each delivery appends a named part to the output, which also marks the delivery as processed after a restart.
    When a delivery is small relative to the output, only the stored fingerprints that match it are shuffled.
    """
    output = first_sightings(warehouse, entity)

    def append_new_rows(delivery: Delivery) -> None:
        pointer = output.pointer()
        if delivery.name not in pointer.folders:
            df = with_fingerprint(
                drop_exact_duplicates(delivery.rows()), ignore=["row_no", "loaded_at"]
            )
            seen_df = output.read(pointer).select("fingerprint")
            seen_df = choose_key_filter(
                df.select("fingerprint"), seen_df, "fingerprint"
            ).apply(seen_df, "fingerprint")
            output.append(
                df.join(seen_df, "fingerprint", "left_anti").select(*df.columns),
                delivery.name,
            )

    return watch_deliveries(
        warehouse, inbox, entity, "first_sightings", append_new_rows
    )


def read_streamed_corrections(warehouse: Warehouse) -> DataFrame:
    """Return the corrections that :func:`stream_corrections` added to the cache."""
    cache_df = add_missing_columns(
        warehouse.cache.read(), StructType.fromDDL("first_loaded_at timestamp_ntz")
    )
    return cache_df.dropna(subset=["first_loaded_at", CORRECTION])


def stream_corrections(
    warehouse: Warehouse, entity: Entity, inbox: Inbox, model: Model
) -> DeliveryStreams:
    """Correct the new notes in each incoming delivery to warm the cache before the load.

    New entries record the delivery timestamp as ``first_loaded_at``. On restart, stored corrections are cache hits.
    """

    def warm_cache(delivery: Delivery) -> None:
        notes_df = normalize_distinct_values(delivery.rows(), entity.free_text)
        fill_cache(
            warehouse.cache,
            notes_df,
            entity.free_text,
            model,
            first_loaded_at=moment(delivery.loaded_at),
        )

    return watch_deliveries(warehouse, inbox, entity, "corrections", warm_cache)
