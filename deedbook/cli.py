"""The command line: ``python -m deedbook <command>``, or ``spark-submit deedbook/__main__.py <command>``."""

import argparse
import json
import logging
from collections.abc import Sequence
from dataclasses import replace
from datetime import UTC, datetime
from pathlib import Path
from pkgutil import resolve_name

from pyspark.sql import DataFrame, SparkSession

from deedbook.entities import CORRECTION, LEADS, NOTE, SALES
from deedbook.jobs import corrections, ingest, maintenance
from deedbook.jobs.daily_run import daily_run
from deedbook.jobs.database_run import database_run
from deedbook.jobs.external_history import load_in_database
from deedbook.jobs.feeds import upsert_feed
from deedbook.jobs.legacy_import import import_legacy_warehouse
from deedbook.jobs.load import daily_load, replay_load
from deedbook.jobs.publishing import load_in_catalog, publish_warehouse
from deedbook.jobs.rollback import roll_back
from deedbook.jobs.sheet_tables import land_sheets
from deedbook.jobs.strict_load import strict_load
from deedbook.models import ChatModel, Model
from deedbook.operators.correction import answers
from deedbook.plans.catalog import all_queries
from deedbook.session import build_session
from deedbook.sources.catalog import Namespace
from deedbook.sources.csv_export import append_csv, overwrite_csv
from deedbook.sources.database import Database
from deedbook.sources.filesystem import Location
from deedbook.streaming.inbox import Inbox, await_all
from deedbook.streaming.summary import stream_summary
from deedbook.warehouse import Warehouse

ENTITIES = {entity.name: entity for entity in (LEADS, SALES)}
LOAD_MODES = {"latest": daily_load, "strict": strict_load, "replay": replay_load}


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("deedbook").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    result = args.run(spark, args)
    if not isinstance(result, DataFrame):
        print(result)
    elif args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.show, truncate=60)
    if getattr(args, "reclaim", False):
        freed = maintenance.reclaim_storage(spark, args.warehouse)
        print(
            f"Freed {freed.files} files of {freed.size} bytes; other runs left {len(freed.left)} unused paths"
        )


def _ingest(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Refresh a landing table from a folder of workbooks or CSV files."""
    given = (
        Warehouse(spark, args.warehouse),
        ENTITIES[args.entity],
        args.folder,
        args.at,
    )
    if args.format == "xlsx":
        return ingest.ingest_workbooks(*given, first_rows=args.first_rows)
    if args.first_rows is not None:
        raise ValueError("--first-rows applies to workbooks only")
    return ingest.ingest_csv(*given)


def _ingest_sheet(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Land any sheet of a folder of workbooks as a table, inferring its schema."""
    return ingest.ingest_sheet(
        Warehouse(spark, args.warehouse), args.table, args.folder, args.sheet
    )


def _ingest_csv(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Land any folder of headed CSV files as a table, inferring its schema."""
    return ingest.ingest_csv_inferred(
        Warehouse(spark, args.warehouse), args.table, args.folder
    )


def _set_up(spark: SparkSession, args: argparse.Namespace) -> str:
    """Create the warehouse's missing tables."""
    warehouse = Warehouse(spark, args.warehouse)
    warehouse.set_up()
    return "\n".join(warehouse.table_names())


def _adopt(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Make existing Parquet files the content of a warehouse table, without copying them."""
    table = Warehouse(spark, args.warehouse).table(args.table)
    table.adopt(args.path)
    return table.read()


def _import_legacy(spark: SparkSession, args: argparse.Namespace) -> object:
    """Take over both histories from extracts that hold only integers, reals and month-first text."""
    return import_legacy_warehouse(spark, args.extracts, args.warehouse)


def _daily_run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load leads and sales into their histories and show the lead-to-sale summary."""
    return daily_run(spark, args.warehouse, _model(args), args.stage_current).summary


def _load(spark: SparkSession, args: argparse.Namespace) -> object:
    """Load one entity: each key's latest row, each delivery all or nothing, or every row in turn."""
    entity = replace(ENTITIES[args.entity], date_layouts=tuple(args.date_layout))
    return LOAD_MODES[args.mode](
        _open_existing_warehouse(spark, args), entity, _model(args)
    )


def _database_load(spark: SparkSession, args: argparse.Namespace) -> object:
    """Load one entity's landing table into its history, both in a relational database."""
    workspace = Warehouse(spark, args.warehouse)
    return load_in_database(
        _open_database(spark, args), workspace, ENTITIES[args.entity], _model(args)
    )


def _database_run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Land a folder of workbooks in a relational database, load both histories there and show the summary."""
    workspace = Warehouse(spark, args.warehouse)
    return database_run(
        workspace,
        args.folder,
        _open_database(spark, args),
        args.cache,
        _model(args),
        args.at,
    ).summary


def _database_upsert(spark: SparkSession, args: argparse.Namespace) -> str:
    """Write the columns of a Parquet feed into a database table by key, leaving its other columns alone."""
    keys = upsert_feed(
        _open_database(spark, args),
        args.table,
        args.key,
        spark.read.parquet(args.feed),
        args.order,
    )
    return f"{keys} keys written"


def _publish(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Copy the landing tables and histories into a database of Spark's catalog, and store the views there."""
    publish_warehouse(
        _open_existing_warehouse(spark, args), args.namespace, args.location
    )
    return spark.sql("SHOW TABLES IN IDENTIFIER(:name)", {"name": args.namespace})


def _catalog_load(spark: SparkSession, args: argparse.Namespace) -> object:
    """Load one entity's landing table into its history, both in Spark's catalog."""
    catalog = Namespace(spark, args.namespace, args.location)
    workspace = Warehouse(spark, args.warehouse)
    return load_in_catalog(catalog, workspace, ENTITIES[args.entity], _model(args))


def _land_sheets(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Give each hand-kept sheet a typed table in Spark's catalog, and show the cells for which sheets were refused."""
    return land_sheets(
        spark.read.parquet(args.sheets), Namespace(spark, args.namespace, args.location)
    ).violations


def _stream(spark: SparkSession, args: argparse.Namespace) -> str:
    """Fold deliveries into the histories and the stored summary as they arrive."""
    inboxes = (
        Inbox(path, args.poll_every, args.allow_withdrawn)
        for path in (args.leads, args.sales)
    )
    await_all(*stream_summary(Warehouse(spark, args.warehouse), *inboxes, _model(args)))
    return "Caught up"


def _sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Query the views current_leads, current_sales and lead_to_sale_summary, or any table of the warehouse."""
    warehouse = _open_existing_warehouse(spark, args)
    for name in warehouse.table_names():
        warehouse.table(name).register(name)
    warehouse.register_views()
    return spark.sql(args.statement)


def _truncate(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Empty tables, keeping their schemas."""
    return maintenance.truncate_tables(
        _open_existing_warehouse(spark, args), args.tables
    )


def _unused_folders(spark: SparkSession, args: argparse.Namespace) -> str:
    """List the folders that a retention job may remove while no other job is running."""
    return "\n".join(_open_existing_warehouse(spark, args).unused_folders())


def _compact(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Merge a history's versions that differ in nothing, or shrink the cache to one entry per note."""
    warehouse = _open_existing_warehouse(spark, args)
    if args.what == "cache":
        return corrections.compact_cache(warehouse.cache)
    return maintenance.compact_history(warehouse, ENTITIES[args.what])


def _repair(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Mend a history so that every key has one unbroken chain of versions, and show the rows that changed."""
    return maintenance.repair_history(
        _open_existing_warehouse(spark, args), ENTITIES[args.entity]
    ).where("repaired")


def _roll_back(spark: SparkSession, args: argparse.Namespace) -> object:
    """Take both histories back to a moment, so that the deliveries since then can be loaded again."""
    return roll_back(spark, _open_existing_warehouse(spark, args).root, args.moment)


def _import_cache(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Replace the correction cache by a folder of CSV files."""
    Location(spark, args.folder).require()
    return ingest.import_cache(Warehouse(spark, args.warehouse), args.folder)


def _export_cache(spark: SparkSession, args: argparse.Namespace) -> str:
    """Write the cache's current answers to a new folder of CSV files, or add them to an existing one."""
    current = answers(_open_existing_warehouse(spark, args).cache.read()).toDF(
        NOTE, CORRECTION
    )
    return f"{(append_csv if args.append else overwrite_csv)(current, args.folder)} answers exported"


def _rebuild_cache(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Ask the model anew about every cached note, and store the answers as another table."""
    warehouse = _open_existing_warehouse(spark, args)
    return corrections.rebuild_cache(
        warehouse.cache.read(), warehouse.table(args.table), _model(args)
    )


def _recorrect(spark: SparkSession, args: argparse.Namespace) -> str:
    """Apply cached corrections to stored leads, as new versions."""
    return f"{maintenance.reapply_corrections(_open_existing_warehouse(spark, args), LEADS, args.at)} leads corrected"


def _query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a ready-made query on a folder of Parquet tables, which stays unchanged."""
    return all_queries()[args.name](spark, args.data_dir)


def _open_existing_warehouse(
    spark: SparkSession, args: argparse.Namespace
) -> Warehouse:
    """A mistyped folder would otherwise pass for an empty warehouse."""
    Location(spark, args.warehouse).require()
    return Warehouse(spark, args.warehouse)


def _open_database(spark: SparkSession, args: argparse.Namespace) -> Database:
    properties = json.loads(args.properties.read_text()) if args.properties else {}
    return Database(
        spark,
        args.url,
        properties,
        holds_infinity=args.url.startswith("jdbc:postgresql:"),
    )


def _model(args: argparse.Namespace) -> Model | None:
    if args.model is None:
        return None
    return (
        ChatModel(args.endpoint, args.model)
        if args.endpoint
        else resolve_name(args.model)
    )


def _build_model_options_parser(required: bool) -> argparse.ArgumentParser:
    options = argparse.ArgumentParser(add_help=False)
    options.add_argument(
        "--model",
        required=required,
        help="a function as module:name, or a model at --endpoint",
    )
    options.add_argument(
        "--endpoint", metavar="URL", help="a chat-completions endpoint"
    )
    return options


def _build_parser() -> argparse.ArgumentParser:
    model = _build_model_options_parser(required=True)
    result, warehouse, entity, time, database, catalog = (
        argparse.ArgumentParser(add_help=False) for _ in range(6)
    )
    result.add_argument(
        "--output",
        metavar="FOLDER",
        help="write the result as Parquet instead of showing it",
    )
    result.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="how many rows to show (default: 20)",
    )
    warehouse.add_argument("warehouse", help="the warehouse's folder")
    warehouse.add_argument(
        "--reclaim",
        action="store_true",
        help="afterwards, free what this run wrote and replaced",
    )
    database.add_argument("url", help="the database's JDBC URL")
    database.add_argument(
        "--properties",
        type=Path,
        metavar="FILE",
        help="JSON with the user, password and the like",
    )
    catalog.add_argument("namespace", help="a database of Spark's catalog")
    catalog.add_argument("location", help="the folder for that database's files")
    entity.add_argument("entity", choices=ENTITIES)
    now = datetime.now(UTC).replace(tzinfo=None, microsecond=0)
    time.add_argument(
        "--at",
        type=datetime.fromisoformat,
        default=now,
        metavar="TIME",
        help="default: now, in UTC",
    )

    parser = argparse.ArgumentParser(
        "deedbook", description="A property broker's warehouse of leads and sales."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(run, *shared: argparse.ArgumentParser) -> argparse.ArgumentParser:
        name = run.__name__.strip("_").replace("_", "-")
        added = commands.add_parser(
            name, help=run.__doc__, description=run.__doc__, parents=[*shared, result]
        )
        added.set_defaults(run=run)
        return added

    added = command(_ingest, warehouse, entity, time)
    added.add_argument("folder")
    added.add_argument("--format", choices=["xlsx", "csv"], default="xlsx")
    added.add_argument(
        "--first-rows",
        type=int,
        metavar="N",
        help="take only so many rows of each workbook",
    )
    added = command(_ingest_sheet, warehouse)
    added.add_argument("table")
    added.add_argument("folder")
    added.add_argument("sheet")
    added = command(_ingest_csv, warehouse)
    added.add_argument("table")
    added.add_argument("folder")
    command(_set_up, warehouse)
    added = command(_adopt, warehouse)
    added.add_argument("table")
    added.add_argument("path")
    command(_import_legacy, warehouse).add_argument(
        "extracts", help="holds leads_history and sales_history"
    )
    added = command(_daily_run, warehouse, model)
    added.add_argument(
        "--no-current-stage",
        dest="stage_current",
        action="store_false",
        help="copy no current rows",
    )
    added = command(
        _load, warehouse, entity, _build_model_options_parser(required=False)
    )
    added.add_argument("--mode", choices=LOAD_MODES, default="latest")
    added.add_argument(
        "--date-layout",
        action="append",
        default=[],
        help="a further one, such as 'yyyy-dd-MM HH:mm'",
    )
    command(
        _database_load,
        warehouse,
        database,
        entity,
        _build_model_options_parser(required=False),
    )
    added = command(_database_run, warehouse, database, model, time)
    added.add_argument("folder", help="the uploaded workbooks")
    added.add_argument(
        "cache", help="the folder of CSV files that holds the model's answers"
    )
    added = command(_database_upsert, database)
    added.add_argument("table")
    added.add_argument("feed")
    added.add_argument("--key", default="id", help="default: id")
    added.add_argument(
        "--order", default="row_no", help="tells a key's last row (default: row_no)"
    )
    command(_publish, warehouse, catalog)
    command(
        _catalog_load,
        warehouse,
        catalog,
        entity,
        _build_model_options_parser(required=False),
    )
    command(_land_sheets, catalog).add_argument(
        "sheets", help="a Parquet table of sheet_id, row_no and cells"
    )
    added = command(_stream, warehouse, model)
    added.add_argument("leads", help="the folder in which lead deliveries arrive")
    added.add_argument("sales", help="the folder in which sales deliveries arrive")
    added.add_argument(
        "--poll-every",
        metavar="INTERVAL",
        help="such as '5 minutes'; default: catch up and stop",
    )
    added.add_argument(
        "--allow-withdrawn",
        action="store_true",
        help="take queued files that are gone as empty",
    )
    command(_sql, warehouse).add_argument("statement")
    command(_truncate, warehouse).add_argument("tables", nargs="+")
    command(_unused_folders, warehouse)
    command(_compact, warehouse).add_argument("what", choices=[*ENTITIES, "cache"])
    command(_repair, warehouse, entity)
    command(_roll_back, warehouse).add_argument("moment", type=datetime.fromisoformat)
    command(_import_cache, warehouse).add_argument("folder")
    added = command(_export_cache, warehouse)
    added.add_argument("folder")
    added.add_argument("--append", action="store_true")
    command(_rebuild_cache, warehouse, model).add_argument("table")
    command(_recorrect, warehouse, time)
    added = command(_query)
    added.add_argument(
        "name", choices=all_queries(), metavar="name", help="one of: %(choices)s"
    )
    added.add_argument("data_dir")
    return parser
