"""DuckDB SQL equivalents of the queries in :mod:`deedbook.plans.reports`."""

from deedbook.entities import LEADS, SALES
from deedbook.plans.fragments_sql import (
    CURRENT_LEAD_PER_KEY,
    render_each,
    nullif_nan,
    whole_days,
)

_DAYS_FROM_CREATED = whole_days("created_at", "greatest(created_at, updated_at)")
_AVG_VARIANCE = f"avg({nullif_nan('actual_value')} - {nullif_nan('expected_value')}) AS avg_variance_value"
_AVG_VALUE_TEMPLATE = f"avg({nullif_nan('@_value')}) AS avg_@_value"
_SALES_IDS = "to_json(list_sort(list(DISTINCT s.src_id)))::VARCHAR AS sales_ids"
_SALES_METRICS = f"""count(s.id) AS sales_count, {render_each(_AVG_VALUE_TEMPLATE, ["unit", "actual", "expected"])}, {_AVG_VARIANCE},
    to_json(list_sort(list(DISTINCT s.property_type)))::VARCHAR AS property_types"""


def _build_summary_sql(condition: str) -> str:
    return f"""
SELECT l.src_id AS lead_id, {_SALES_IDS}, location, status_name, method_of_contact, campaign,
    {_DAYS_FROM_CREATED} AS days_from_created, {_SALES_METRICS}
FROM (FROM leads_history WHERE {condition} QUALIFY row_number() OVER (PARTITION BY src_id ORDER BY id DESC) = 1) l
LEFT JOIN (FROM sales_history WHERE {condition}) s ON s.lead_id = l.src_id
GROUP BY ALL
"""


def _valid_at(as_of: str, prefix: str = "") -> str:
    return f"{prefix}effective_start_date <= {as_of} AND coalesce({prefix}effective_end_date > {as_of}, true)"


LEAD_TO_SALE_SUMMARY = _build_summary_sql("is_current")

SUMMARY_AS_OF = _build_summary_sql(_valid_at("TIMESTAMP '2025-07-01 02:00:00'"))

CURRENT_LEADS = f"SELECT src_id AS id, {render_each('@', LEADS.attributes)} FROM leads_history WHERE is_current"

CURRENT_SALES = f"SELECT src_id AS id, {render_each('@', SALES.attributes)} FROM sales_history WHERE is_current"

SALES_PER_LEAD = f"SELECT lead_id, {_SALES_IDS}, {_SALES_METRICS} FROM sales_history s WHERE is_current GROUP BY lead_id"

ELAPSED_DAYS = (
    f"SELECT id, src_id, {_DAYS_FROM_CREATED} AS days_from_created FROM leads_history"
)

LEAD_SALES_JOIN = f"""
SELECT l.src_id AS lead_id, customer_id, status_name, campaign, s.id AS sale_history_id, s.src_id AS sale_id,
    property_type, unit_value, expected_value, actual_value
FROM {CURRENT_LEAD_PER_KEY} l LEFT JOIN (FROM sales_history WHERE is_current) s ON s.lead_id = l.src_id
"""

ORPHAN_SALES = """
SELECT id AS history_id, src_id AS sale_id, lead_id, unit_value, actual_value,
    if(lead_id IN (SELECT src_id FROM leads_history), 'lead_expired', 'lead_unknown') AS reason
FROM sales_history
WHERE is_current AND lead_id NOT IN (SELECT src_id FROM leads_history WHERE is_current)
"""

SALES_WITH_LEAD_VERSION = f"""
SELECT s.id AS history_id, s.src_id AS sale_id, lead_id, date_of_reservation, l.version_id AS lead_version_id,
    user_id, status_name, campaign
FROM sales_history s LEFT JOIN leads_history l ON l.src_id = s.lead_id AND {_valid_at("date_of_reservation", "l.")}
WHERE s.is_current
QUALIFY row_number() OVER (PARTITION BY s.id ORDER BY l.id DESC) = 1
"""

CAMPAIGN_CONVERSION = f"""
SELECT coalesce(l.campaign, '') AS campaign, method_of_contact, count(DISTINCT l.src_id) AS leads,
    count(DISTINCT s.lead_id) AS converted_leads, count(s.id) AS sales_count,
    converted_leads / leads AS conversion_rate, sum({nullif_nan("actual_value")}) AS total_actual_value
FROM {CURRENT_LEAD_PER_KEY} l LEFT JOIN (FROM sales_history WHERE is_current) s ON s.lead_id = l.src_id
GROUP BY 1, 2
"""

MONTHLY_SALES_VARIANCE = f"""
SELECT date_trunc('month', date_of_contraction)::DATE AS contract_month, property_type, count(*) AS sales_count,
    {render_each(_AVG_VALUE_TEMPLATE, ["unit", "expected", "actual"])}, {_AVG_VARIANCE}
FROM sales_history WHERE is_current GROUP BY 1, 2
"""

REPEAT_LEADS = f"""
SELECT src_id AS lead_id, customer_id, row_number() OVER w AS lead_no,
    count(*) OVER (PARTITION BY customer_id) AS customer_leads, lag(src_id) OVER w AS previous_lead_id,
    {whole_days("lag(created_at) OVER w", "created_at")} AS days_since_previous
FROM {CURRENT_LEAD_PER_KEY}
WINDOW w AS (PARTITION BY customer_id ORDER BY created_at NULLS LAST, src_id)
"""
