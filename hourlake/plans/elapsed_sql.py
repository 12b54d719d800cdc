"""DuckDB SQL reference queries for the elapsed-time plans."""

from hourlake.plans.shared_sql import elapsed_parts, floor_div


def _format_iso(timestamp_expr: str) -> str:
    return f"replace(strftime({timestamp_expr}, '%Y-%m-%dT%H:%M:%S.%f+00:00'), '.000000', '')"


# All timestamps here are timezone-naive and represent UTC.
_PARSED_DATES_CTE = r"""given AS (
    SELECT task_id, coalesce(diff_date, '1970-01-01 00:00:00') AS given, diff_naive AS naive,
        make_timestamp(epoch_us(diff_aware)) AS aware, make_timestamp(epoch_us(started_at)) AS now
    FROM elapsed_runs
), dated AS (
    SELECT *,
        CASE WHEN NOT starts_with(given, '0000') AND regexp_full_match(
            given, '\d{4}-\d\d?-\d\d?(\s+([01]?\d|2[0-3]):[0-5]?\d:[0-5]?\d)?')
        THEN try_strptime(regexp_replace(given, '\s+', ' '), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d'])
        END AS typed
    FROM given
)"""

_PART_COLUMNS = elapsed_parts(floor_div("epoch_us(now) - epoch_us(since)", 1_000_000))
_REPORT_COLUMNS = f"""
    {_format_iso("since")} AS diff_date, CASE WHEN since IS NOT NULL THEN {_format_iso("now")} END AS ahora_utc,
    {_PART_COLUMNS}"""
_TEXT_COLUMN = (
    "printf('%d días, %02d:%02d:%02d', dias, horas, minutos, segundos) AS texto"
)

ELAPSED_JOB = f"""
WITH {_PARSED_DATES_CTE}
SELECT task_id, {_REPORT_COLUMNS}, {_TEXT_COLUMN}, CASE WHEN since IS NULL THEN given END AS rejected_value
FROM (SELECT *, typed AS since FROM dated)
"""

ELAPSED_TYPED_INSTANTS = f"""
WITH {_PARSED_DATES_CTE}
SELECT task_id, kind, {_REPORT_COLUMNS}
FROM (SELECT *, unnest(['naive', 'aware']) AS kind, unnest([naive, aware]) AS since FROM dated)
WHERE since IS NOT NULL
"""

INSTANT_DEFAULT = (
    f"WITH {_PARSED_DATES_CTE} SELECT task_id, given AS diff_date FROM dated"
)

PARSE_INSTANT = f"WITH {_PARSED_DATES_CTE} SELECT task_id, {_format_iso('typed')} AS instant FROM dated"

NORMALIZE_INSTANT = """
SELECT task_id, make_timestamptz(epoch_us(diff_naive)) AS naive_instant, diff_aware AS aware_instant
FROM elapsed_runs
"""

ELAPSED_PARTS = f"WITH {_PARSED_DATES_CTE} SELECT task_id, {_PART_COLUMNS} FROM (SELECT *, typed AS since FROM dated)"

ELAPSED_REPORT = f"""
WITH {_PARSED_DATES_CTE}
SELECT task_id, {_REPORT_COLUMNS}, {_TEXT_COLUMN}
FROM (SELECT *, coalesce(aware, naive, typed) AS since FROM dated)
"""
