"""Publish a warehouse to the Spark catalog so that analysts and other tools can query it without this library."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from deedbook.entities import LEADS, SALES, Entity
from deedbook.jobs.load import LoadReport, report_load
from deedbook.jobs.stages import clean, extract, detect_changes
from deedbook.models import Model
from deedbook.sources.catalog import Namespace
from deedbook.sources.history_table import StoredHistory, build_history_constraints
from deedbook.threads import run_concurrently
from deedbook.views import create_views
from deedbook.warehouse import Warehouse

PUBLISHED_TABLES = ("leads_landing", "sales_landing", "leads_history", "sales_history")


def publish_catalog(
    spark: SparkSession, namespace: str, location: str, tables: Mapping[str, DataFrame]
) -> Namespace:
    """Copy ``tables`` into a catalog database, with data files under ``location``, and create the three views.

    Each table is created or fully overwritten. A table whose write fails keeps its previous rows and does not block
    the others. The first call must include both history tables. History constraints are enforced on write.
    """
    catalog = Namespace(spark, namespace, location).create()
    constraints = {
        f"{entity.name}_history": build_history_constraints(entity.required)
        for entity in (LEADS, SALES)
    }
    run_concurrently(
        spark,
        *(
            partial(catalog.refresh, name, df, constraints.get(name))
            for name, df in tables.items()
        ),
    )
    create_views(spark, namespace)
    return catalog


def publish_warehouse(warehouse: Warehouse, namespace: str, location: str) -> Namespace:
    """Publish a snapshot of a warehouse's landing and history tables with :func:`publish_catalog`."""
    tables = warehouse.declared_tables()
    return publish_catalog(
        warehouse.spark,
        namespace,
        location,
        {n: tables[n].read() for n in PUBLISHED_TABLES},
    )


def load_in_catalog(
    catalog: Namespace, workspace: Warehouse, entity: Entity, model: Model | None = None
) -> LoadReport:
    """Run the daily load on the catalog tables ``<entity>_landing`` and ``<entity>_history``.

    Staging tables, rejected rows and the correction cache are stored in ``workspace``. The history table's location
    must contain all its rows, so it is fully rewritten, and only if something changed. The views reflect the result.
    """
    landing_table = f"{entity.name}_landing"
    history_table = f"{entity.name}_history"
    history_df = catalog.read(history_table)
    cleaned, snapshot = run_concurrently(
        workspace.spark,
        lambda: clean(
            workspace,
            entity,
            extract(workspace, entity, catalog.read(landing_table)),
            model,
        ),
        lambda: StoredHistory.of(history_df),
    )
    change_set, rejected_count = detect_changes(
        workspace, entity, cleaned.batch, snapshot
    )
    if change_set.inserted_rows:
        catalog.refresh(
            history_table,
            change_set.apply_to(history_df),
            build_history_constraints(entity.required),
        )
    return report_load(
        entity,
        cleaned,
        rejected_count,
        change_set,
        snapshot.row_count + change_set.inserted_rows,
    )
