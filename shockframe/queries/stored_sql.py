"""DuckDB SQL equivalents of the stored-panel queries."""

from shockframe.columns import MODEL_FEATURES, PANEL_INDICATORS
from shockframe.queries.macro_sql import build_forward_fill_sql


def _build_latest_cells_sql(condition: str) -> str:
    return f"""
    SELECT series_id, obs_date, indicator, arg_max(obs_value, cell_id) AS obs_value,
           count(DISTINCT obs_value) AS n_statements
    FROM stored_panel
    WHERE series_id IS NOT NULL AND obs_date IS NOT NULL AND indicator IS NOT NULL
      AND isfinite(obs_value) AND {condition}
    GROUP BY series_id, obs_date, indicator
    """


LATEST_CELLS = _build_latest_cells_sql("true")
INDICATOR_NAMES = f"SELECT unnest({list(PANEL_INDICATORS)}) AS indicator"

PANEL_UPSERT = f"""
SELECT series_id, obs_date, indicator, merged.obs_value,
       CASE WHEN earlier.obs_value IS NULL THEN 'inserted'
            WHEN earlier.obs_value = merged.obs_value THEN 'unchanged' ELSE 'updated' END AS merge_action
FROM ({LATEST_CELLS}) merged
LEFT JOIN ({_build_latest_cells_sql("loaded_at < TIMESTAMP '2021-12-01'")}) earlier USING (series_id, obs_date, indicator)
"""

PANEL_SQL_LOAD = """
SELECT cell_id, series_id, obs_date, indicator, CASE WHEN isfinite(obs_value) THEN obs_value END AS obs_value
FROM stored_panel
WHERE series_id IS NOT NULL OR obs_date IS NOT NULL OR indicator IS NOT NULL OR isfinite(stored_panel.obs_value)
"""

PANEL_SQL_PUBLISH = (
    f"SELECT series_id, obs_date, indicator, obs_value FROM ({LATEST_CELLS})"
)

SORT_PANEL = f"""
SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY obs_date, indicator) AS row_no
FROM ({PANEL_SQL_PUBLISH})
"""

_FEATURE_COLUMNS = ", ".join(
    f"max(obs_value) FILTER (indicator = '{name}') AS {name}" for name in MODEL_FEATURES
)
LONG_TO_WIDE = f"""
SELECT series_id, obs_date, {_FEATURE_COLUMNS},
       CAST(max(obs_value) FILTER (indicator = 'target' AND obs_value IN (0, 1)) AS INTEGER) AS target
FROM ({LATEST_CELLS}) GROUP BY series_id, obs_date
"""

PANEL_VALIDATION = f"""
WITH days AS (
    SELECT series_id, count(*) AS n_days, count(target) AS n_labelled,
           count({" + ".join(f"sign({name})" for name in PANEL_INDICATORS)}) AS n_complete
    FROM ({LONG_TO_WIDE}) GROUP BY series_id
), cells AS (
    SELECT series_id, count(*) FILTER (indicator NOT IN {PANEL_INDICATORS}) AS n_unknown,
           count(*) FILTER (n_statements > 1) AS n_restated, list(DISTINCT indicator) AS present
    FROM ({LATEST_CELLS}) GROUP BY series_id
)
SELECT series_id, n_days, n_labelled, n_complete, n_unknown, n_restated,
       [name FOR name IN {sorted(MODEL_FEATURES)} IF NOT list_contains(present, name)] AS missing_features
FROM days JOIN cells USING (series_id)
"""

FORWARD_FILL = f"SELECT series_id, obs_date, {build_forward_fill_sql(PANEL_INDICATORS)} FROM ({LONG_TO_WIDE})"

NULL_COUNTS = f"""
SELECT indicator, n_rows, n_rows - n_present AS n_missing
FROM (SELECT indicator, count(obs_value) AS n_present, (SELECT count(*) FROM ({LONG_TO_WIDE})) AS n_rows
      FROM ({INDICATOR_NAMES}) LEFT JOIN ({LATEST_CELLS}) USING (indicator) GROUP BY indicator)
"""

DESCRIBE_COLUMNS = f"""
SELECT indicator, count(obs_value) AS n_values, avg(obs_value) AS mean, stddev_samp(obs_value) AS std,
       min(obs_value) AS min_value, quantile_cont(obs_value, 0.25) AS q25, quantile_cont(obs_value, 0.5) AS q50,
       quantile_cont(obs_value, 0.75) AS q75, max(obs_value) AS max_value
FROM ({INDICATOR_NAMES}) LEFT JOIN ({LATEST_CELLS}) USING (indicator) GROUP BY indicator
"""

REGIME_SHOCK_RATES = f"""
SELECT CAST(cluster AS INTEGER) AS cluster, count(*) AS n_rows, avg(target) AS shock_rate,
       avg(volatility_30) AS mean_volatility, avg(CAST(cluster = following AS INTEGER)) AS stay_rate
FROM (SELECT *, lead(cluster) OVER (PARTITION BY series_id ORDER BY obs_date) AS following
      FROM ({LONG_TO_WIDE}) WHERE target IS NOT NULL AND cluster IN (0, 1, 2))
GROUP BY ALL
"""
