"""DuckDB SQL equivalents of the :mod:`deedbook.plans.streams` queries that do not depend on cleaning or workbooks."""

from deedbook.entities import LEADS
from deedbook.plans.fragments_sql import raw_comparison_columns

STREAM_DEDUPE_EXACT = f"""
SELECT * FROM leads_landing QUALIFY row_number() OVER (PARTITION BY {raw_comparison_columns(LEADS)} ORDER BY loaded_at, row_no) = 1
"""

STREAM_DELIVERY_LOG = """
SELECT row_number() OVER (ORDER BY loaded_at) - 1 AS micro_batch, loaded_at, count(*) AS landed_rows,
    count(DISTINCT id) AS distinct_ids, count(*) - count(id) AS rows_without_id,
    min(row_no) AS first_row_no, max(row_no) AS last_row_no
FROM leads_landing GROUP BY loaded_at
"""
