"""DuckDB reference SQL for :mod:`deedbook.plans.cleaning`.

Queries that reinterpret bytes or convert to title case are omitted, because DuckDB supports neither.
"""

from deedbook.entities import LEADS
from deedbook.plans.fragments_sql import SPACE, render_each, flag, trimmed

_FREE_TEXT_COLUMNS = ("location", "campaign", "best_time_to_call")
_CONTROL_CODE_PATTERN = "([01][0-9A-Fa-f]|7[Ff]|[89][0-9A-Fa-f])"
_NO_ESCAPES = rf"regexp_replace(@, '(X00|U\+00|\\u00|\\x){_CONTROL_CODE_PATTERN}|&#x0?0?{_CONTROL_CODE_PATTERN};', '', 'g')"
_NO_CONTROLS = rf"trim(regexp_replace(regexp_replace(@, '[\p{{Cc}}\x{{FFFD}}]', '', 'g'), '{SPACE}+', ' ', 'g'))"

TRIM_LOWER = f"SELECT row_no, {render_each(f'lower({trimmed("@")}) AS @', _FREE_TEXT_COLUMNS)} FROM leads_landing"

STRIP_CONTROL_ESCAPES = f"SELECT row_no, {render_each(f'{_NO_ESCAPES} AS @', _FREE_TEXT_COLUMNS)} FROM leads_landing"

STRIP_CONTROL_CHARS = f"SELECT row_no, {render_each(f'{_NO_CONTROLS} AS @', _FREE_TEXT_COLUMNS)} FROM leads_landing"

PARSE_BOOLEANS = (
    f"SELECT row_no, {render_each(f'{flag("@")} AS @', LEADS.flags)} FROM leads_landing"
)

FORMAT_DATES = f"""
SELECT id, {render_each("coalesce(strftime(@, '%m/%d/%Y %H:%M:%S'), '') AS @", LEADS.dates)} FROM leads_history
"""

LOCATION_SPELLING_CLUSTERS = """
WITH RECURSIVE spellings AS (
    SELECT unit_location AS s, count(*) AS n FROM sales_history WHERE is_current AND unit_location <> '' GROUP BY 1
), places AS (
    SELECT s, unnest(range(length(s) + 1)) AS i FROM spellings
), patterns AS (
    SELECT s, s[:i] AS head, s[i + 1:] AS tail FROM places
    UNION ALL SELECT s, s[:i], s[i + 2:] FROM places WHERE i < length(s)
), links AS (
    SELECT DISTINCT a.s AS a, b.s AS b FROM patterns a JOIN patterns b USING (head, tail)
), reach AS (
    SELECT s, s AS other FROM spellings UNION SELECT s, b FROM reach JOIN links ON a = other
)
SELECT own.s AS unit_location, own.n AS sales_count, first(found.s ORDER BY found.n DESC, found.s) AS canonical,
    count(*) AS cluster_size
FROM reach JOIN spellings own USING (s) JOIN spellings found ON found.s = other
GROUP BY 1, 2
"""
