"""Publish the warehouse to the catalog for use by external tools."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from deedbook.entities import SALES
from deedbook.functions.logic import quoted
from deedbook.jobs.publishing import PUBLISHED_TABLES, load_in_catalog, publish_catalog
from deedbook.plans.inputs import read_input, make_temp_namespace, create_temp_warehouse
from deedbook.session import create_isolated_session
from deedbook.sources.formats import from_rows
from deedbook.threads import run_concurrently

_COLUMN_FIGURES = {
    **dict.fromkeys(
        ("object_name", "column_name", "object_type", "data_type"), "string"
    ),
    **dict.fromkeys(("row_count", "null_count"), "bigint"),
}


def catalog_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the warehouse, load its sales, and profile every catalog column from a new session."""
    namespace = make_temp_namespace(spark)
    tables = {name: read_input(spark, data_dir, name) for name in PUBLISHED_TABLES}
    catalog = publish_catalog(spark, namespace.name, namespace.location, tables)
    load_in_catalog(catalog, create_temp_warehouse(spark, data_dir), SALES)

    session = create_isolated_session(spark)
    views = {
        row.viewName for row in session.sql(f"SHOW VIEWS IN {catalog.name}").collect()
    }

    def profile_columns(name: str) -> list[tuple]:
        columns = session.sql(f"DESCRIBE {catalog.name}.{name}").collect()
        null_counts_sql = ", ".join(
            f"count_if({quoted(column.col_name)} IS NULL)" for column in columns
        )
        row_count, *null_counts = session.sql(
            f"SELECT count(*), {null_counts_sql} FROM {catalog.name}.{name}"
        ).first()
        object_type = "view" if name in views else "table"
        return [
            (name, column.col_name, object_type, column.data_type, row_count, n)
            for column, n in zip(columns, null_counts)
        ]

    object_names = [
        row.tableName for row in session.sql(f"SHOW TABLES IN {catalog.name}").collect()
    ]
    profiles = run_concurrently(
        session, *(partial(profile_columns, name) for name in object_names)
    )
    rows = [
        dict(zip(_COLUMN_FIGURES, column_stats))
        for profile in profiles
        for column_stats in profile
    ]
    return from_rows(spark, rows, ", ".join(map(" ".join, _COLUMN_FIGURES.items())))
