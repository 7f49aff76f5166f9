"""Merge incoming deliveries into a history table."""

import logging
from collections.abc import Callable
from dataclasses import replace

from deedbook.entities import Entity
from deedbook.jobs.maintenance import remove_own
from deedbook.jobs.progress import Progress
from deedbook.jobs.stages import Batch, clean, detect_changes
from deedbook.models import Model
from deedbook.operators.merge import ChangeSet
from deedbook.sources.history_table import StoredHistory
from deedbook.streaming.inbox import Delivery, DeliveryStreams, Inbox, watch_deliveries
from deedbook.threads import try_run_concurrently
from deedbook.warehouse import Warehouse

log = logging.getLogger(__name__)

_KIND = "streamed"


def stream_history(
    warehouse: Warehouse,
    entity: Entity,
    inbox: Inbox,
    model: Model | None = None,
    after_load: Callable[[StoredHistory, ChangeSet], None] | None = None,
) -> DeliveryStreams:
    """Clean, correct and publish each incoming delivery in its own micro-batch, effective as of its ``loaded_at``.

    The history table is the only state. Each commit records its delivery number, so a restart neither skips nor
    reapplies a delivery, and rolled-back deliveries are replayed. A late-arriving delivery takes the timestamp of the
    newer one already loaded, so no version ends before it starts. ``after_load`` is called with the previous history
    snapshot and the published change set.

    When there is a backlog, the next delivery is cleaned while the current one is merged; any cleaning error is
    deferred to that delivery's own micro-batch. Staging data from earlier deliveries is deleted as the stream runs.
    """
    history = warehouse.history(entity)
    prefetched = {}

    def clean_delivery(delivery: Delivery | None) -> Batch | None:
        return delivery and replace(
            clean(warehouse, entity, delivery.rows(), model).batch, name=delivery.name
        )

    def publish(batch: Batch, new_progress: Progress) -> None:
        snapshot = history.stored()
        changes, rejected_count = detect_changes(
            warehouse, entity, replace(batch, as_of=new_progress.until), snapshot
        )
        history.revise(snapshot, changes, new_progress.to_json())
        log.info(
            "%s of %s: %d inserted, %d rejected",
            entity.name,
            batch.as_of,
            changes.inserted_rows,
            rejected_count,
        )
        if after_load:
            after_load(snapshot, changes)

    def load_delivery(delivery: Delivery) -> None:
        progress = Progress.of(history.pointer(), _KIND)
        batch_future = prefetched.pop(delivery.number, None)
        if delivery.number < progress.load_id and delivery.loaded_at <= progress.until:
            return
        batch = batch_future and batch_future.result() or clean_delivery(delivery)
        new_progress = replace(progress, load_id=delivery.number).after_loading(
            delivery.loaded_at
        )
        publish_future, prefetched[delivery.number + 1] = try_run_concurrently(
            warehouse.spark,
            lambda: publish(batch, new_progress),
            lambda: clean_delivery(delivery.upcoming),
        )
        publish_future.result()
        for step in ("cleaned", "delta"):
            remove_own(warehouse.spark, warehouse.stage(entity, step).unused_folders())

    rollback_count = len(Progress.of(history.pointer(), _KIND).undone)
    return watch_deliveries(
        warehouse, inbox, entity, "history", load_delivery, rerun=rollback_count
    )
