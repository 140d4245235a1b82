"""DuckDB reference SQL for the macro queries."""

from collections.abc import Iterable

from shockframe.columns import MACRO_FEATURES
from shockframe.queries.prices_sql import CLOSES, COMPLETE_INDICATORS, PRICE_RANGES

READING_COLUMNS = ("base_cpi", "quote_cpi", "base_rate", "quote_rate")
ISO_DATE = r"""
CASE WHEN regexp_matches(obs_time, '^\d{4}-\d{2}-\d{2}') AND obs_time >= '0001'
     THEN TRY_CAST(left(obs_time, 10) AS DATE) END
"""


def build_date_explode_sql(start_expr: str, end_expr: str) -> str:
    """Build a SQL expression that explodes an inclusive date range into one row per day."""
    return (
        f"{start_expr} + CAST(unnest(range({end_expr} - {start_expr} + 1)) AS INTEGER)"
    )


def build_forward_fill_sql(columns: Iterable[str]) -> str:
    """Build a SELECT list that forward-fills ``columns`` within each series."""
    window = "PARTITION BY series_id ORDER BY obs_date ROWS UNBOUNDED PRECEDING"
    return ", ".join(
        f"last_value({name} IGNORE NULLS) OVER ({window}) AS {name}" for name in columns
    )


def _build_role_pivot_sql(columns: Iterable[str]) -> str:
    return ", ".join(
        f"max(obs_value) FILTER (role = {role}) AS {name}"
        for role, name in enumerate(columns)
    )


VALID_OBSERVATIONS = f"""
SELECT * FROM (SELECT DISTINCT *, {ISO_DATE} AS obs_date FROM macro_observations)
WHERE obs_date IS NOT NULL AND isfinite(obs_value)
"""

MACRO_INGEST = f"""
SELECT code, obs_date, arg_max(obs_value, obs_id) AS obs_value, max(obs_id) AS obs_id, count(*) AS n_versions
FROM ({VALID_OBSERVATIONS}) GROUP BY code, obs_date
"""

ROLES = """
SELECT series_id, unnest([0, 1, 2, 3]) AS role, unnest([true, true, false, false]) AS is_growth,
       unnest([base_cpi_code, quote_cpi_code, base_rate_code, quote_rate_code]) AS code
FROM fx_pairs
"""

NORMALIZE_DATES = rf"""
SELECT DISTINCT obs_id, {ISO_DATE} AS obs_date, CAST(obs_date AS VARCHAR) AS date_text,
       CASE WHEN length(obs_time) = 10 THEN CAST(obs_date AS TIMESTAMP)
            WHEN regexp_full_match(obs_time[11:], '[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(Z|[+-]\d\d:\d\d)?')
            THEN obs_date + TRY_CAST(obs_time[12:19] AS TIME) END AS wall_time
FROM macro_observations
"""

SERIES_SCAN = f"""
SELECT code, obs_date, obs_value, count(DISTINCT series_id) AS n_series
FROM ({MACRO_INGEST}) JOIN ({ROLES}) USING (code) WHERE obs_date >= DATE '2020-01-01' GROUP BY ALL
"""

GROWTH = f"""
WITH readings AS ({MACRO_INGEST})
SELECT r.code, r.obs_date, r.obs_value, y.obs_value AS year_ago,
       100 * (r.obs_value / nullif(y.obs_value, 0) - 1) AS growth
FROM readings r
LEFT JOIN readings y ON y.code = r.code AND y.obs_date = CAST(r.obs_date - INTERVAL 12 MONTH AS DATE)
"""
GROWTH_YOY = f"SELECT * FROM ({GROWTH}) WHERE starts_with(code, 'CPI/')"

RESAMPLE_DAILY = f"""
WITH readings AS ({MACRO_INGEST}), days AS (
    SELECT code, {build_date_explode_sql("first_date", "last_date")} AS obs_date
    FROM (SELECT code, min(obs_date) AS first_date, max(obs_date) AS last_date FROM readings GROUP BY code)
)
SELECT d.code, d.obs_date, r.obs_value, r.obs_date AS source_date
FROM days d ASOF JOIN readings r ON d.code = r.code AND d.obs_date >= r.obs_date
"""

ALIGN_SERIES = f"""
SELECT series_id, obs_date, {_build_role_pivot_sql(READING_COLUMNS)}
FROM ({MACRO_INGEST}) JOIN ({ROLES}) USING (code) WHERE obs_date >= DATE '2020-01-01' GROUP BY ALL
"""


def _build_calendar_extend_sql(
    source_sql: str, ranges_sql: str, columns: Iterable[str]
) -> str:
    return f"""
    WITH given AS ({source_sql}), short AS (
        SELECT series_id, min(obs_date) AS first_day, last_date
        FROM given JOIN ({ranges_sql}) USING (series_id) GROUP BY ALL HAVING max(obs_date) < last_date
    )
    SELECT * FROM given SEMI JOIN ({ranges_sql}) USING (series_id) ANTI JOIN short USING (series_id)
    UNION ALL
    SELECT series_id, obs_date, {build_forward_fill_sql(columns)}
    FROM (SELECT series_id, {build_date_explode_sql("first_day", "last_date")} AS obs_date FROM short)
    LEFT JOIN given USING (series_id, obs_date)
    """


CALENDAR_EXTEND = _build_calendar_extend_sql(
    ALIGN_SERIES, PRICE_RANGES, READING_COLUMNS
)

FEATURE_RANGES = f"""
SELECT series_id, min(obs_date) AS first_date, max(obs_date) AS last_date
FROM ({COMPLETE_INDICATORS}) GROUP BY series_id
"""

SERIES_MEASURES = f"""
SELECT series_id, role, obs_date, IF(is_growth, growth, g.obs_value) AS obs_value
FROM ({GROWTH}) g JOIN ({ROLES}) USING (code) WHERE NOT is_growth OR growth IS NOT NULL
"""

FORWARD_FILLED_MEASURES = f"""
WITH spells AS (
    SELECT *, coalesce(lead(obs_date) OVER (PARTITION BY series_id, role ORDER BY obs_date) - 1, obs_date) AS until
    FROM ({SERIES_MEASURES})
), days AS (
    SELECT series_id, role, obs_value, {build_date_explode_sql("obs_date", "until")} AS day FROM spells
)
SELECT series_id, day AS obs_date, {_build_role_pivot_sql(MACRO_FEATURES)}
FROM days JOIN ({FEATURE_RANGES}) USING (series_id) WHERE day >= first_date GROUP BY ALL
"""
MACRO_TABLE = _build_calendar_extend_sql(
    FORWARD_FILLED_MEASURES, FEATURE_RANGES, MACRO_FEATURES
)

TRADING_DAY_MACRO = f"""
SELECT series_id, obs_date, close, {_build_role_pivot_sql(MACRO_FEATURES)}
FROM (SELECT *, unnest([0, 1, 2, 3]) AS role FROM ({CLOSES}))
ASOF LEFT JOIN ({SERIES_MEASURES}) USING (series_id, role, obs_date) GROUP BY ALL
"""

MACRO_AS_KNOWN = f"""
WITH closes AS ({CLOSES}), visible AS (
    SELECT day, code, obs_date, arg_max(obs_value, obs_id) AS obs_value
    FROM (SELECT DISTINCT obs_date AS day FROM closes)
    JOIN ({VALID_OBSERVATIONS}) ON obs_date <= day AND CAST(received_at AS DATE) <= day GROUP BY ALL
), latest AS (
    SELECT day, code, arg_max(obs_value, obs_date) AS level,
           CAST(max(obs_date) - INTERVAL 12 MONTH AS DATE) AS obs_date
    FROM visible GROUP BY day, code
), figures AS (
    SELECT series_id, day AS obs_date, role,
           IF(is_growth, 100 * (level / nullif(visible.obs_value, 0) - 1), level) AS obs_value
    FROM latest LEFT JOIN visible USING (day, code, obs_date) JOIN ({ROLES}) USING (code)
)
SELECT series_id, obs_date, {_build_role_pivot_sql(MACRO_FEATURES)}
FROM closes LEFT JOIN figures USING (series_id, obs_date) GROUP BY ALL
"""
