"""Keep a materialized lead-to-sale summary in sync with both history tables.

A lead's row is always recomputed from the history tables, never from its previous aggregates, so delivery order does
not matter and nothing is double-counted. The table records which state of each history it reflects.
"""

import threading
from functools import partial

from pyspark.sql import DataFrame

from deedbook.entities import LEADS, SALES, Entity
from deedbook.models import Model
from deedbook.operators.joins import lookup
from deedbook.operators.key_filter import choose_key_filter, split_by_keys
from deedbook.operators.merge import ChangeSet
from deedbook.operators.reporting import lead_to_sale_summary
from deedbook.operators.spread import coalesce_if_tiny
from deedbook.operators.versions import current_rows, to_source_schema
from deedbook.sources.buckets import BucketedTable, BucketSelection
from deedbook.sources.history_table import StoredHistory
from deedbook.sources.scratch import write_scratch
from deedbook.streaming.history import stream_history
from deedbook.streaming.inbox import DeliveryStreams, Inbox, start_streams
from deedbook.warehouse import Warehouse

SUMMARY_TABLE = "lead_to_sale_summary"


def stream_summary(
    warehouse: Warehouse, leads_inbox: Inbox, sales_inbox: Inbox, model: Model
) -> list[DeliveryStreams]:
    """Run both history streams concurrently, publishing the summary at startup and after every delivery."""
    write_lock = threading.Lock()

    def update(entity: Entity, previous: StoredHistory, changes: ChangeSet) -> None:
        with write_lock:
            update_summary(warehouse, entity, previous, changes)

    refresh_summary(warehouse)
    return start_streams(
        warehouse.spark,
        lambda: stream_history(
            warehouse, LEADS, leads_inbox, model, after_load=partial(update, LEADS)
        ),
        lambda: stream_history(
            warehouse, SALES, sales_inbox, after_load=partial(update, SALES)
        ),
    )


def refresh_summary(warehouse: Warehouse) -> None:
    """Fully refresh the summary from both history tables, unless it is already up to date."""
    table = _get_summary_table(warehouse)
    base = table.pointer()
    states = {
        entity.name: warehouse.history(entity).pointer().state
        for entity in (LEADS, SALES)
    }
    if base.progress != states:
        leads_df, sales_df = (
            coalesce_if_tiny(warehouse.history(entity).current())
            for entity in (LEADS, SALES)
        )
        table.rewrite(
            BucketSelection(base),
            lead_to_sale_summary(leads_df, to_source_schema(sales_df)),
            states,
        )


def update_summary(
    warehouse: Warehouse, entity: Entity, previous: StoredHistory, changes: ChangeSet
) -> None:
    """Recompute only the rows of leads affected by ``changes``; a reassigned sale affects two leads.

    Other rows in the affected buckets are copied without a shuffle. Falls back to a full refresh if the summary has a
    single bucket or does not reflect the ``previous`` history snapshot.
    """
    table = _get_summary_table(warehouse)
    base = table.pointer()
    if base.progress.get(
        entity.name
    ) != previous.base.state or not table.has_several_buckets(base):
        refresh_summary(warehouse)
    elif changes.inserted_rows:
        keys_df = changes.closings.select("src_id")
        if entity == SALES:
            keys_df = changes.changed_rows(previous.current_near(keys_df)).select(
                "lead_id"
            )
        staged = write_scratch(keys_df.toDF("lead_id").distinct())
        state = warehouse.history(entity).pointer().state
        affected_buckets = table.touched_by(base, ids_df := staged.read())
        candidates_df, passthrough_df = split_by_keys(
            table.read_touched(affected_buckets), "lead_id", ids_df, staged.rows
        )
        unchanged_df = lookup(candidates_df, ids_df, ["lead_id"], "left_anti")
        updated_df = build_summary_rows(warehouse, ids_df, staged.rows)
        table.rewrite(
            affected_buckets,
            unchanged_df.unionByName(updated_df),
            {entity.name: state},
            passthrough_df,
        )


def build_summary_rows(
    warehouse: Warehouse, lead_ids_df: DataFrame, lead_count: int | None = None
) -> DataFrame:
    """Build summary rows for a materialized column of distinct ``lead_id`` values. Pass ``lead_count`` to skip a count.

    Only the buckets containing these leads are read. Sales are bucketed by their own key, so the required columns are
    scanned for all current sales, but for a small set of leads only the matching sales are shuffled.
    """

    def filter_by_lead_ids(df: DataFrame, join_key: str) -> DataFrame:
        prefiltered_df = choose_key_filter(lead_ids_df, df, join_key, lead_count).apply(
            df, join_key
        )
        return lookup(prefiltered_df, lead_ids_df, {join_key: "lead_id"}, "left_semi")

    history = warehouse.history(LEADS)
    candidates_df = current_rows(
        history.read_touched(history.touched_by(history.pointer(), lead_ids_df))
    )
    sales_df = filter_by_lead_ids(warehouse.history(SALES).current(), "lead_id")
    return lead_to_sale_summary(
        filter_by_lead_ids(candidates_df, "src_id"), to_source_schema(sales_df)
    )


def _get_summary_table(warehouse: Warehouse) -> BucketedTable:
    return warehouse.bucketed(SUMMARY_TABLE, key="lead_id")
