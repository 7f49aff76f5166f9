"""DuckDB SQL equivalents of the :mod:`deedbook.plans.tables` queries."""

from deedbook.entities import LEADS
from deedbook.plans.fragments_sql import render_each, nullif_nan, raw_comparison_columns

_ISO = "strftime(@, '%Y-%m-%d %H:%M:%S') AS @"
_NO_NAN = f"{nullif_nan('@')} AS @"
_SALE_VALUES = ("unit_value", "expected_value", "actual_value")

TABLE_EXTRACT = "SELECT * FROM leads_history WHERE is_current"

TO_STORAGE_TYPES = f"""
SELECT * REPLACE (
    {render_each(_ISO, [*LEADS.dates, "effective_start_date", "effective_end_date"])},
    {render_each("@::BIGINT AS @", [*LEADS.flags, "is_current"])},
    {render_each(_NO_NAN, ["budget", "meeting_flag"])}
) FROM leads_history
"""

CAST_LIKE = f"""
SELECT * REPLACE (
    {render_each(_ISO, LEADS.dates)}, buyer::BIGINT AS buyer, seller::BIGINT AS seller, merged::DOUBLE AS merged,
    commercial::VARCHAR AS commercial, do_not_call::VARCHAR AS do_not_call
) FROM (SELECT id AS history_id, src_id AS id, {render_each("@", LEADS.attributes)} FROM leads_history WHERE is_current)
"""

ADD_MISSING_COLUMNS = """
SELECT *, NULL::BIGINT AS src_id, NULL::TIMESTAMP AS effective_start_date, NULL::TIMESTAMP AS effective_end_date,
    NULL::BOOLEAN AS is_current, NULL::BIGINT AS version_id
FROM sales_landing
"""

FILL_NULLS_BY_TYPE = f"""
SELECT * REPLACE (
    {render_each("coalesce(@, '') AS @", LEADS.texts)},
    {render_each("coalesce(@, false) AS @", LEADS.flags)},
    {render_each("coalesce(@, 0) AS @", ["user_id", "area_id", "compound_id", "developer_id"])},
    {render_each(f"coalesce({nullif_nan('@')}, 0) AS @", ["budget", "meeting_flag"])}
) FROM leads_history
"""

NAN_TO_NULL = f"SELECT * REPLACE ({render_each(_NO_NAN, [*_SALE_VALUES, 'years_of_payment'])}) FROM sales_landing"

DEDUPE_EXACT = f"""
SELECT * FROM leads_landing QUALIFY row_no = min(row_no) OVER (PARTITION BY loaded_at, {raw_comparison_columns(LEADS)})
"""

DEDUPE_KEEP_LAST = (
    "SELECT * FROM leads_landing QUALIFY row_no = max(row_no) OVER (PARTITION BY id)"
)

REKEY_DENSE = "SELECT row_no, row_number() OVER (ORDER BY row_no) AS id, l.id AS src_id FROM leads_landing l"

ALLOCATE_IDS = """
WITH arrivals AS (
    SELECT id AS src_id, min(row_no) AS first_row_no, row_number() OVER (ORDER BY min(row_no)) AS place
    FROM leads_landing WHERE id IS NOT NULL AND id NOT IN (SELECT src_id FROM leads_history) GROUP BY id
), free AS (
    SELECT id, row_number() OVER (ORDER BY id) AS place
    FROM (SELECT unnest(generate_series(1, count(*) + (SELECT count(*) FROM arrivals))) AS id FROM leads_history)
    WHERE id NOT IN (SELECT id FROM leads_history)
)
SELECT src_id, first_row_no, id, (SELECT coalesce(max(id), 0) FROM leads_history) + place AS appended_id
FROM arrivals JOIN free USING (place)
"""

UPSERT_BY_KEY = f"""
SELECT coalesce(t.src_id, u.id) AS id, t.lead_id, t.property_type,
    {render_each(f"if(u.id IS NULL, t.@, {nullif_nan('u.@')}) AS @", _SALE_VALUES)},
    CASE WHEN u.id IS NULL THEN 'kept' WHEN t.id IS NULL THEN 'inserted' ELSE 'updated' END AS action
FROM (SELECT * FROM sales_history WHERE is_current QUALIFY id = max(id) OVER (PARTITION BY src_id)) t
FULL JOIN (SELECT * FROM sales_landing WHERE id IS NOT NULL QUALIFY row_no = max(row_no) OVER (PARTITION BY id)) u
    ON u.id = t.src_id
"""

TRUNCATE_TABLES = """
SELECT 'sales_history' AS table_name, 'emptied' AS status, count(*) AS rows_deleted, 0::BIGINT AS rows_left
FROM sales_history
UNION ALL SELECT 'leads_history', 'emptied', count(*), 0 FROM leads_history
UNION ALL SELECT 'visits_history', 'skipped', 0, NULL
UNION ALL SELECT 'sales_landing', 'kept', 0, count(*) FROM sales_landing
UNION ALL SELECT 'total', 'total', (SELECT count(*) FROM sales_history) + (SELECT count(*) FROM leads_history), NULL
"""
