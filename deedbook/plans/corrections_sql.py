"""DuckDB reference SQL for :mod:`deedbook.plans.corrections`, using the stub model that trims and lowercases."""

from deedbook.plans.fragments_sql import trimmed

_STUB_CORRECTION = f"lower({trimmed('best_time_to_call')})"

_ANSWERS = """(
    SELECT best_time_to_call, correction_best_time_to_call AS answer FROM correction_cache WHERE best_time_to_call <> ''
    QUALIFY row_number() OVER (PARTITION BY best_time_to_call ORDER BY seq DESC) = 1
)"""
_LANDED_WITH_ANSWERS = f"leads_landing LEFT JOIN {_ANSWERS} USING (best_time_to_call)"
_MISSES = f"{_LANDED_WITH_ANSWERS} WHERE best_time_to_call <> '' AND answer IS NULL"

CACHED_CORRECT = f"""
SELECT row_no, coalesce(answer, {_STUB_CORRECTION}) AS corrected,
    CASE WHEN answer IS NOT NULL THEN 'cache' WHEN best_time_to_call <> '' THEN 'model' ELSE 'blank' END AS origin
FROM {_LANDED_WITH_ANSWERS}
"""

DICTIONARY_LOOKUP = f"SELECT row_no, best_time_to_call, answer AS correction_best_time_to_call FROM {_LANDED_WITH_ANSWERS}"

CORRECTION_AUDIT = f"""
SELECT id, src_id, best_time_to_call, coalesce(answer, {_STUB_CORRECTION}) AS new_best_time_to_call,
    if(answer IS NULL, 'model', 'cache') AS origin, new_best_time_to_call <> best_time_to_call AS changed
FROM leads_history LEFT JOIN {_ANSWERS} USING (best_time_to_call)
WHERE is_current AND best_time_to_call <> ''
"""

REBUILD_CACHE = f"""
SELECT seq, best_time_to_call, c.correction_best_time_to_call AS old_correction,
    {_STUB_CORRECTION} AS correction_best_time_to_call, old_correction IS DISTINCT FROM {_STUB_CORRECTION} AS changed
FROM correction_cache c WHERE best_time_to_call IS NOT NULL
"""

BATCH_NORMALIZE = f"SELECT row_no, best_time_to_call, {_STUB_CORRECTION} AS best_time_to_call_normalized FROM leads_landing"

CACHE_COMPACTION = """
SELECT best_time_to_call, max(c.seq) AS seq,
    last(c.correction_best_time_to_call ORDER BY c.seq) AS correction_best_time_to_call, count(*) AS entries,
    count(DISTINCT c.correction_best_time_to_call) AS distinct_corrections
FROM correction_cache c WHERE best_time_to_call <> '' GROUP BY 1
"""

FREQUENT_CACHE_MISSES = f"""
SELECT * FROM (
    SELECT best_time_to_call, count(*) AS estimated_rows, (sum(count(*)) OVER ())::BIGINT AS miss_rows
    FROM {_MISSES} GROUP BY 1
) WHERE estimated_rows * 500 >= miss_rows
"""

CACHE_CSV_EXPORT = f"""
SELECT nullif(best_time_to_call, '') AS best_time_to_call,
    nullif(correction_best_time_to_call, '') AS correction_best_time_to_call
FROM correction_cache
UNION ALL SELECT DISTINCT best_time_to_call, nullif({_STUB_CORRECTION}, '') FROM {_MISSES}
"""
