"""DuckDB SQL equivalents of the queries in :mod:`deedbook.plans.quality`."""

from deedbook.entities import DOUBLE, LEADS, SALES, Entity
from deedbook.plans.fragments_sql import render_each, nullif_nan, raw_comparison_columns

_SORT_NO = "row_number() OVER (ORDER BY id NULLS LAST, row_no) AS sort_no"


def _row_counts_sql(entity: Entity) -> str:
    return f"""
SELECT '{entity.name}_landing' AS table_name, loaded_at, count(*) AS rows_before,
    count(DISTINCT row({raw_comparison_columns(entity)})) AS rows_after, rows_before - rows_after AS rows_removed,
    count(DISTINCT id) AS distinct_ids, count(*) - count(id) AS null_id_rows
FROM {entity.name}_landing GROUP BY loaded_at
"""


def _column_profile_sql(name: str) -> str:
    value_expr = nullif_nan(name) if LEADS.attributes.get(name) == DOUBLE else name
    return f"""
SELECT '{name}' AS column_name, count(*) AS row_count, count(*) - count(v) AS null_count,
    count(*) FILTER (v::VARCHAR = '') AS empty_count, count(DISTINCT v) AS distinct_count,
    coalesce(max(n), 0) AS top_count
FROM (SELECT {value_expr} AS v, count(v) OVER (PARTITION BY v) AS n FROM leads_landing)
"""


ROW_COUNTS = "UNION ALL".join(map(_row_counts_sql, (LEADS, SALES)))

COLUMN_PROFILE = "UNION ALL".join(map(_column_profile_sql, LEADS.source_schema.names))

_FINDINGS = """
SELECT * FROM (
    SELECT '@' AS entity, src_id,
        CASE WHEN h.n IS NULL THEN 'source_only'
             WHEN l.n IS NULL AND live THEN 'warehouse_only'
             WHEN l.n IS NOT NULL AND NOT live THEN 'expired_only' END AS finding,
        coalesce(l.n, 0) AS landed_rows, coalesce(h.n, 0) AS history_rows
    FROM (SELECT id AS src_id, count(*) AS n FROM @s_landing WHERE id IS NOT NULL GROUP BY 1) l
    FULL JOIN (SELECT src_id, count(*) AS n, bool_or(is_current) AS live FROM @s_history GROUP BY 1) h USING (src_id)
) WHERE finding IS NOT NULL
"""

SOURCE_RECONCILIATION = render_each(_FINDINGS, ["lead", "sale"], "UNION ALL")

DUPLICATE_KEYS = f"""
SELECT {_SORT_NO}, *
FROM (SELECT count(*) OVER (PARTITION BY loaded_at, id) AS occurrences, * FROM leads_landing) WHERE occurrences > 1
"""

DUPLICATE_ROWS = f"""
SELECT {_SORT_NO}, * FROM (
    SELECT count(*) OVER w AS copies, min(row_no) OVER w AS first_row_no, * FROM leads_landing
    WINDOW w AS (PARTITION BY loaded_at, {raw_comparison_columns(LEADS)})
) WHERE copies > 1
"""

SORT_BY_KEY = f"SELECT {_SORT_NO}, id, row_no FROM leads_landing"

DISTINCT_VALUES = "SELECT location, count(*) AS row_count, min(row_no) AS first_row_no FROM leads_landing GROUP BY 1"

HEAD_ROWS = "SELECT * FROM leads_landing ORDER BY row_no LIMIT 1000"

TAIL_NON_NULL = """
SELECT row_no, best_time_to_call FROM leads_landing WHERE best_time_to_call IS NOT NULL ORDER BY row_no DESC LIMIT 20
"""

LOOKUP_BY_KEY = """
SELECT origin, record_no, sale_id, seen_at, version_id, is_current, lead_id, unit_value, expected_value, actual_value,
    unit_location, property_type
FROM (
    SELECT 'history' AS origin, id AS record_no, src_id AS sale_id, effective_start_date AS seen_at, *
    FROM sales_history
    UNION ALL BY NAME
    SELECT 'landing' AS origin, row_no AS record_no, id AS sale_id, loaded_at AS seen_at, * FROM sales_landing
) WHERE sale_id = (SELECT src_id FROM sales_history GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)
"""
