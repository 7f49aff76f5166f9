"""DuckDB SQL equivalents of the queries in :mod:`deedbook.plans.loads` that do not depend on text cleaning."""

from deedbook.plans.fragments_sql import flag

CUSTOMER_HISTORY_REPLAY = f"""
WITH landed AS (
    SELECT customer_id, row_no, loaded_at, user_id, {flag("do_not_call")} AS do_not_call
    FROM leads_landing WHERE customer_id IS NOT NULL
), starts AS (
    SELECT * FROM landed
    WINDOW w AS (PARTITION BY customer_id ORDER BY row_no)
    QUALIFY row_number() OVER w = 1
        OR user_id IS DISTINCT FROM lag(user_id) OVER w OR do_not_call IS DISTINCT FROM lag(do_not_call) OVER w
)
SELECT customer_id, row_number() OVER v AS version_id, row_no AS first_row_no, user_id, do_not_call,
    loaded_at AS effective_start_date, lead(loaded_at) OVER v AS effective_end_date,
    lead(row_no) OVER v IS NULL AS is_current
FROM starts WINDOW v AS (PARTITION BY customer_id ORDER BY row_no)
"""

DELIVERED_LEAD_VERSIONS = """
SELECT id, src_id, status_name, effective_start_date, effective_end_date, is_current, version_id, landed_rows
FROM leads_history JOIN (
    SELECT id AS src_id, count(*) AS landed_rows FROM leads_landing
    WHERE loaded_at = (SELECT max(loaded_at) FROM leads_landing) GROUP BY id
) USING (src_id)
"""
