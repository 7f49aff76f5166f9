"""DuckDB SQL equivalents of the queries in :mod:`deedbook.plans.history`."""

from deedbook.entities import DOUBLE, LEADS, SALES, TIMESTAMP
from deedbook.plans.fragments_sql import (
    CURRENT_LEAD_PER_KEY,
    VERSION_ORDER,
    render_each,
    stored_comparison_columns,
)

_HISTORIES = ("leads_history", "sales_history")

_ISSUES = f"""
SELECT DISTINCT '@' AS table_name, src_id, issue, versions FROM (
    SELECT src_id, versions, unnest([
        if(current_rows = 0, 'no_current', NULL),
        if(current_rows > 1, 'many_current', NULL),
        if(version_id <> place, 'version_sequence', NULL),
        if(effective_end_date < next_start, 'gap', NULL),
        if(place < versions AND coalesce(effective_end_date > next_start, true), 'overlap', NULL),
        if(is_current = (effective_end_date IS NOT NULL), 'flag_mismatch', NULL),
        if(effective_end_date < effective_start_date, 'negative_span', NULL)
    ]) AS issue
    FROM (
        SELECT *, row_number() OVER ({VERSION_ORDER}) AS place,
            lead(effective_start_date) OVER ({VERSION_ORDER}) AS next_start,
            count(*) OVER (PARTITION BY src_id) AS versions,
            sum(is_current::INT) OVER (PARTITION BY src_id) AS current_rows
        FROM @
    )
) WHERE issue IS NOT NULL
"""

HISTORY_INTEGRITY_CHECK = render_each(_ISSUES, _HISTORIES, "UNION ALL")

_NEXT_ID = "SELECT '@' AS table_name, coalesce(max(id), 0) + 1 AS next_id FROM @"

NEXT_SURROGATE_ID = render_each(_NEXT_ID, _HISTORIES, " UNION ALL ")

_DORMANT = """
SELECT '@' AS table_name, src_id, version_id
FROM (SELECT src_id, max(version_id) AS version_id FROM @ GROUP BY src_id)
ANTI JOIN (SELECT src_id, version_id FROM @ WHERE is_current) USING (src_id, version_id)
"""
DORMANT_KEYS = render_each(_DORMANT, _HISTORIES, " UNION ALL ")

_SAME_SALE = render_each(
    f"@ IS NOT DISTINCT FROM lag(@) OVER ({VERSION_ORDER})",
    stored_comparison_columns(SALES),
    " AND ",
)

HISTORY_COMPACTION = f"""
WITH marked AS (
    SELECT *, NOT lag(is_current) OVER ({VERSION_ORDER}) AND {_SAME_SALE}
        AND lag(effective_end_date) OVER ({VERSION_ORDER}) = effective_start_date AS continues
    FROM sales_history
), runs AS (
    SELECT *, sum(if(continues, 0, 1)) OVER ({VERSION_ORDER}) AS run, row_number() OVER ({VERSION_ORDER}) AS place
    FROM marked
)
SELECT {render_each("first(r.@ ORDER BY place) AS @", ["id", "src_id", *SALES.attributes, "effective_start_date"])},
    {render_each("last(r.@ ORDER BY place) AS @", ["effective_end_date", "is_current"])},
    run::BIGINT AS version_id, count(*) AS merged_rows
FROM runs r GROUP BY r.src_id, run
"""

HISTORY_RECORRECTION = f"""
WITH answers AS (
    SELECT best_time_to_call, last(correction_best_time_to_call ORDER BY seq) AS answer FROM correction_cache GROUP BY 1
), corrected AS (
    SELECT src_id, answer, TIMESTAMP '2026-01-01 02:00:00' AS as_of
    FROM {CURRENT_LEAD_PER_KEY} JOIN answers USING (best_time_to_call)
    WHERE best_time_to_call <> '' AND answer <> best_time_to_call
)
SELECT id, src_id, best_time_to_call, effective_start_date,
    if(is_current AND as_of IS NOT NULL, as_of, h.effective_end_date) AS effective_end_date,
    h.is_current AND as_of IS NULL AS is_current, version_id
FROM leads_history h LEFT JOIN corrected USING (src_id)
UNION ALL
SELECT (SELECT max(id) FROM leads_history) + row_number() OVER (ORDER BY src_id), src_id, answer, as_of, NULL, true,
    (SELECT max(version_id) + 1 FROM leads_history h WHERE h.src_id = c.src_id)
FROM corrected c
"""


def _attribute_changes_sql(name: str, value: str) -> str:
    cast_templates = {
        DOUBLE: "@::VARCHAR::DECIMAL(38, 2)::VARCHAR",
        TIMESTAMP: "strftime(@, '%Y-%m-%d %H:%M:%S')",
    }
    template = cast_templates.get(LEADS.cleaned_attributes[name], "@::VARCHAR")
    return f"""
SELECT id, '{name}' AS attribute, src_id, version_id, effective_start_date AS changed_at,
    {render_each(template, ["earlier"])} AS old_value, {render_each(template, ["later"])} AS new_value
FROM (
    SELECT *, {value} AS later, lag({value}) OVER ({VERSION_ORDER}) AS earlier FROM leads_history
    QUALIFY row_number() OVER ({VERSION_ORDER}) > 1
) WHERE earlier IS DISTINCT FROM later
"""


ATTRIBUTE_CHANGE_LOG = "UNION ALL".join(
    map(_attribute_changes_sql, LEADS.attributes, stored_comparison_columns(LEADS))
)

STATUS_TRANSITIONS = f"""
WITH stays AS (
    SELECT * FROM leads_history QUALIFY status_name IS DISTINCT FROM lag(status_name) OVER ({VERSION_ORDER})
), moves AS (
    SELECT src_id, status_name AS from_status, lead(status_name) OVER ({VERSION_ORDER}) AS to_status,
        epoch_us(lead(effective_start_date) OVER ({VERSION_ORDER})) - epoch_us(effective_start_date) AS micros
    FROM stays
)
SELECT from_status, to_status, count(*) AS transitions, count(DISTINCT src_id) AS leads,
    avg(micros) / 86400000000 AS avg_days
FROM moves WHERE to_status IS NOT NULL GROUP BY 1, 2
"""

DAILY_STATUS_COUNTS = """
WITH days AS (
    SELECT unnest(generate_series(min(effective_start_date)::DATE, max(effective_start_date)::DATE, INTERVAL 1 DAY))
        + INTERVAL 1 DAY AS midnight
    FROM leads_history
)
SELECT midnight::DATE - 1 AS status_date, status_name, count(DISTINCT src_id) AS leads
FROM days JOIN leads_history ON effective_start_date < midnight AND coalesce(effective_end_date >= midnight, true)
GROUP BY 1, 2
"""

HISTORY_REPAIR = " UNION ALL ".join(f"""
    SELECT '{name}' AS table_name, id, src_id, effective_start_date, next_start AS effective_end_date,
           next_start IS NULL AS is_current, place AS version_id,
           old_end IS DISTINCT FROM next_start OR old_flag <> (next_start IS NULL) OR old_version <> place AS repaired
    FROM (
        SELECT id, src_id, effective_start_date,
               effective_end_date AS old_end, is_current AS old_flag, version_id AS old_version,
               lead(effective_start_date) OVER chain AS next_start, row_number() OVER chain AS place
        FROM {name} WINDOW chain AS (PARTITION BY src_id ORDER BY effective_start_date, version_id, id)
    )""" for name in ("leads_history", "sales_history"))

_ROLLED_BACK = """
SELECT '@' AS table_name, id, src_id, effective_start_date,
    if(action = 'reopened', NULL, effective_end_date) AS effective_end_date,
    is_current OR action = 'reopened' AS is_current, version_id, action
FROM (
    SELECT *, CASE WHEN effective_start_date > TIMESTAMP '2025-12-01 02:00:00' THEN 'removed'
                   WHEN effective_end_date > TIMESTAMP '2025-12-01 02:00:00' THEN 'reopened'
                   ELSE 'kept' END AS action
    FROM @
)
"""

HISTORY_ROLLBACK = render_each(_ROLLED_BACK, _HISTORIES, "UNION ALL")
