"""The views that analysts query.

Each view references other tables or views by name, so it reflects their contents at query time. ``leads_history`` and
``sales_history`` must exist first. With a ``namespace``, the views are persisted in that catalog database and read
its tables. Without one, they are temporary.
"""

from pyspark.sql import SparkSession

from deedbook.entities import LEADS, SALES, Entity
from deedbook.functions.logic import quoted
from deedbook.operators.reporting import SUMMARY
from deedbook.operators.versions import KEY_COLUMNS, VALIDITY_COLUMNS


def create_current_view(
    spark: SparkSession, entity: Entity, namespace: str | None = None
) -> None:
    """Create ``current_<entity>``: the current rows of ``<entity>_history``, with the business key as ``id``."""
    columns = f"src_id AS id, * EXCEPT ({', '.join(KEY_COLUMNS + VALIDITY_COLUMNS)})"
    _create_view(
        spark,
        namespace,
        f"current_{entity.name}",
        f"SELECT {columns} FROM {_current_rows_sql(namespace, entity)}",
    )


def create_views(spark: SparkSession, namespace: str | None = None) -> None:
    """Create ``current_leads``, ``current_sales`` and ``lead_to_sale_summary``.

    The summary reads ``leads_history`` directly because it needs the surrogate key, which ``current_leads`` omits, as a
    tiebreaker when a lead has multiple current rows.
    """
    for entity in (LEADS, SALES):
        create_current_view(spark, entity, namespace)
    leads = f"(SELECT * FROM {_current_rows_sql(namespace, LEADS)})"
    sales = _qualify_name(namespace, "current_sales")
    _create_view(
        spark,
        namespace,
        "lead_to_sale_summary",
        SUMMARY.format(leads=leads, sales=sales),
    )


def _create_view(
    spark: SparkSession, namespace: str | None, name: str, query: str
) -> None:
    spark.sql(
        f"CREATE OR REPLACE {'' if namespace else 'TEMPORARY'} VIEW {_qualify_name(namespace, name)} AS {query}"
    )


def _current_rows_sql(namespace: str | None, entity: Entity) -> str:
    return _qualify_name(namespace, f"{entity.name}_history") + " WHERE is_current"


def _qualify_name(namespace: str | None, name: str) -> str:
    return f"{quoted(namespace)}.{name}" if namespace else name
