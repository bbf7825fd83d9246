"""DuckDB reference queries for testing the training-frame jobs with their default settings."""

from tillcast.plans.features_sql import (
    FEATURE_BLOCKS,
    FEATURES,
    FEATURES_CLASS_STORE_GRAIN,
    FEATURES_ITEM_GRAIN,
    aggregate_features_sql,
    block_array_columns,
)
from tillcast.plans.series_sql import GRID_CTES, SERIES_ATTRIBUTES, WEIGHT

_SPLIT = "CASE cutoff WHEN DATE '2017-08-16' THEN 'test' WHEN DATE '2017-07-26' THEN 'validation' ELSE 'train' END"
_TARGETS = "list(log_sales ORDER BY sale_date) FILTER (age <= 0 AND cutoff < DATE '2017-08-16')"

_BASIC_FEATURES = (
    "day_1",
    *(f"mean_{n}" for n in (3, 7, 14, 30, 60, 140)),
    *(f"promo_sum_{n}" for n in (14, 60, 140)),
    *FEATURE_BLOCKS["weekday"],
)
_BASIC_COLUMNS = {
    "split": _SPLIT,
    **{name: FEATURES[name] for name in _BASIC_FEATURES},
    "promo_ahead": "list(promo_flag ORDER BY sale_date) FILTER (age <= 0)",
    "y": _TARGETS,
}
_BASIC_CUTOFFS = (
    "SELECT DATE '2017-05-31' + 7 * unnest([0, 1, 2, 3, 4, 5, 8, 11]) AS cutoff"
)

TRAINING_FRAME_BASIC = f"""
SELECT f.*, {WEIGHT}
FROM ({aggregate_features_sql(_BASIC_COLUMNS, _BASIC_CUTOFFS)}) f
LEFT JOIN grocery_items USING (item_nbr)
"""

_ARRAY_COLUMNS = [
    prefix + block
    for prefix in ("", "item_", "store_class_")
    for block in FEATURE_BLOCKS
]
_ATTRIBUTE_COLUMNS = [
    "family_code",
    "item_class",
    "perishable",
    "city_code",
    "state_code",
    "type_code",
    "store_cluster",
]

TRAINING_FRAME_MULTIGRAIN = f"""
SELECT store_nbr, item_nbr, cutoff, {_SPLIT} AS split, {", ".join(_ARRAY_COLUMNS + _ATTRIBUTE_COLUMNS)}, y, weight
FROM ({aggregate_features_sql({**block_array_columns(""), "y": _TARGETS})})
JOIN ({SERIES_ATTRIBUTES}) USING (store_nbr, item_nbr)
JOIN ({FEATURES_ITEM_GRAIN}) USING (item_nbr, cutoff)
LEFT JOIN ({FEATURES_CLASS_STORE_GRAIN}) USING (item_class, store_nbr, cutoff)
"""

_SCALAR_COLUMNS = {
    **{name: name for name in _ATTRIBUTE_COLUMNS},
    "store_nbr_scaled": "store_nbr",
    "item_nbr_scaled": "item_nbr",
}
_LIST_EXPRESSIONS = {
    **{name: name for name in _ARRAY_COLUMNS},
    **{name: f"[{source}]" for name, source in _SCALAR_COLUMNS.items()},
}
_UNPIVOTED_FEATURES = " UNION ALL ".join(
    f"SELECT store_nbr, item_nbr, cutoff, split, '{name}' AS feature, generate_subscripts({values}, 1) AS position, "
    f"unnest({values})::DOUBLE AS value FROM frame"
    for name, values in _LIST_EXPRESSIONS.items()
)

SCALED_FEATURES = f"""
WITH frame AS MATERIALIZED ({TRAINING_FRAME_MULTIGRAIN}),
cells AS ({_UNPIVOTED_FEATURES}),
spread AS (
    SELECT feature, position, favg(value) AS mean, stddev_pop(value) AS deviation, max(value) - min(value) AS width
    FROM cells
    GROUP BY ALL
),
scaled AS (
    SELECT *, CASE WHEN width > 1e-6 THEN (value - mean) / deviation ELSE 0 * value END AS z
    FROM cells JOIN spread USING (feature, position)
)
SELECT store_nbr, item_nbr, cutoff, split,
       {", ".join(f"list(z ORDER BY position) FILTER (feature = '{name}') AS {name}" for name in _ARRAY_COLUMNS)},
       {", ".join(f"max(z) FILTER (feature = '{name}') AS {name}" for name in _SCALAR_COLUMNS)}
FROM scaled
GROUP BY ALL
"""

CENTERED_TARGETS = f"""
WITH {GRID_CTES}
SELECT store_nbr, item_nbr, cutoff, (sale_date - cutoff)::INT AS horizon, log_sales AS target,
       avg(log_sales) OVER (PARTITION BY horizon) AS target_mean, target - target_mean AS centered
FROM grid
JOIN (SELECT DATE '2017-05-31' + 7 * k::INT AS cutoff FROM range(8) t(k)) ON sale_date BETWEEN cutoff AND cutoff + 15
"""
