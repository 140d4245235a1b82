"""DuckDB SQL equivalents of the preparation queries that need no matrix decomposition."""

from itertools import combinations

from shockframe.columns import BASE_FEATURES, MODEL_FEATURES
from shockframe.queries.prices_sql import CLOSES
from shockframe.queries.stored_sql import LONG_TO_WIDE

IN_TRAIN_PERIOD = "count(*) OVER (ORDER BY obs_date) <= floor(0.8 * count(*) OVER ())"

MODEL_INPUTS = f"SELECT * FROM ({LONG_TO_WIDE}) WHERE target IS NOT NULL"

COMPONENT_INPUTS = f"""
SELECT series_id, obs_date, {", ".join(BASE_FEATURES)} FROM ({LONG_TO_WIDE})
WHERE {" AND ".join(f"{name} IS NOT NULL" for name in BASE_FEATURES)}
"""

MEDIAN_IMPUTE = f"""
SELECT series_id, obs_date,
       {", ".join(f"coalesce({name}, median({name}) OVER ()) AS {name}" for name in MODEL_FEATURES)}, target
FROM ({MODEL_INPUTS})
"""

CHRONOLOGICAL_SPLIT = f"""
SELECT series_id, obs_date, target, IF({IN_TRAIN_PERIOD}, 'train', 'test') AS subset FROM ({MODEL_INPUTS})
"""

FEATURE_DRIFT = f"""
WITH cells AS (
    UNPIVOT (SELECT *, {IN_TRAIN_PERIOD} AS trains FROM ({MODEL_INPUTS}))
    ON {", ".join(MODEL_FEATURES)} INTO NAME feature VALUE x
), compared AS (
    SELECT *, count(*) FILTER (trains) OVER below / nullif(count(*) FILTER (trains) OVER whole, 0)
              - count(*) FILTER (NOT trains) OVER below / nullif(count(*) FILTER (NOT trains) OVER whole, 0) AS gap,
           x NOT BETWEEN min(x) FILTER (trains) OVER whole AND max(x) FILTER (trains) OVER whole AS outside
    FROM cells WINDOW whole AS (PARTITION BY feature), below AS (PARTITION BY feature ORDER BY x)
)
SELECT feature, count(x) FILTER (trains) AS n_train, count(x) FILTER (NOT trains) AS n_test,
       avg(x) FILTER (trains) AS train_mean, avg(x) FILTER (NOT trains) AS test_mean, max(abs(gap)) AS ks_distance,
       avg(CAST(outside AS INTEGER)) FILTER (NOT trains) AS outside_share
FROM (SELECT unnest({list(MODEL_FEATURES)}) AS feature) LEFT JOIN compared USING (feature) GROUP BY feature
"""

PURGED_SPLIT = f"""
SELECT series_id, obs_date,
       CASE WHEN NOT early THEN 'test'
            WHEN lead(early, 10) OVER (PARTITION BY series_id ORDER BY obs_date) THEN 'train'
            ELSE 'gap' END AS subset
FROM (SELECT *, {IN_TRAIN_PERIOD} AS early FROM ({CLOSES}))
"""

CLASS_WEIGHT = f"""
SELECT max(obs_date) AS last_train_date, count(*) FILTER (target = 0) AS n_negative,
       count(*) FILTER (target = 1) AS n_positive, n_negative / nullif(n_positive, 0) AS positive_weight
FROM ({CHRONOLOGICAL_SPLIT}) WHERE subset = 'train'
"""

_Z_SCORES = ", ".join(
    f"CASE WHEN min({name}) OVER () = max({name}) OVER () THEN 0 "
    f"ELSE ({name} - avg({name}) OVER ()) / stddev_pop({name}) OVER () END AS {name}"
    for name in BASE_FEATURES
)
STANDARDIZE = f"SELECT series_id, obs_date, {_Z_SCORES} FROM ({COMPONENT_INPUTS})"

_CORRELATIONS = " UNION ALL ".join(f"""
    SELECT '{a}' AS feature_a, '{b}' AS feature_b, count(*) AS n_rows,
           CASE WHEN min({a}) < max({a}) AND min({b}) < max({b}) THEN corr({a}, {b}) END AS correlation
    FROM inputs
    """ for a, b in combinations(sorted(BASE_FEATURES), 2))
FEATURE_CORRELATION = f"WITH inputs AS ({COMPONENT_INPUTS}) {_CORRELATIONS}"
