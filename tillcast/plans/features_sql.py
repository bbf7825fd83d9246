"""DuckDB reference queries used to test the feature jobs with their default settings.

Each feature is a standard aggregate over a series' daily rows, filtered by ``age`` (days before the cutoff).
"""

from collections.abc import Mapping

from tillcast.plans.series_sql import GRID_CTES

CUTOFFS = "SELECT DATE '2017-05-31' + 7 * k::INT AS cutoff FROM range(9) t(k) UNION SELECT DATE '2017-08-16'"


def _value_at_age_sql(column: str, age: int) -> str:
    return f"max({column}) FILTER (age = {age})"


def _window_stats_features(offset: int, suffix: str) -> dict[str, str]:
    features = {}
    for n in (3, 7, 14, 30, 60, 140):
        window_filter = f"FILTER (age BETWEEN {offset + 1} AND {offset + n})"
        last_value = _value_at_age_sql("log_sales", offset + 1)
        first_value = _value_at_age_sql("log_sales", offset + n)
        features |= {
            f"mean_{n}{suffix}": f"avg(log_sales) {window_filter}",
            f"median_{n}{suffix}": f"median(log_sales) {window_filter}",
            f"min_{n}{suffix}": f"min(log_sales) {window_filter}",
            f"max_{n}{suffix}": f"max(log_sales) {window_filter}",
            f"std_{n}{suffix}": f"stddev_samp(log_sales) {window_filter}",
            f"diff_{n}_mean{suffix}": f"({last_value} - {first_value}) / {n - 1}",
            f"mean_{n}_decay{suffix}": f"sum(log_sales * pow(0.9, age - {offset + 1})) {window_filter}",
        }
    return features


def _presence_features() -> dict[str, str]:
    features = {}
    for n in (7, 14, 30, 60, 140):
        for kind, column in (("sales", "log_sales"), ("promo", "promo_flag")):
            active_filter = f"FILTER (age BETWEEN 1 AND {n} AND {column} > 0)"
            features |= {
                f"has_{kind}_days_in_last_{n}": f"(count(*) {active_filter})::INT",
                f"last_has_{kind}_day_in_last_{n}": f"coalesce(min(age) {active_filter}, {n})::INT",
                f"first_has_{kind}_day_in_last_{n}": f"coalesce(max(age) {active_filter}, 0)::INT",
            }
    return features


_PLANNED_PROMO_FILTER = "FILTER (-age BETWEEN 1 AND 15 AND promo_flag > 0)"

FEATURE_BLOCKS = {
    "window_stats": _window_stats_features(0, ""),
    "window_stats_shifted": _window_stats_features(7, "_2"),
    "presence": _presence_features(),
    "promo": {
        **{
            f"promo_sum_{n}": f"(sum(promo_flag) FILTER (age BETWEEN 1 AND {n}))::INT"
            for n in (14, 60, 140)
        },
        **{
            f"promo_after_{n}": f"(sum(promo_flag) FILTER (-age BETWEEN 1 AND {n}))::INT"
            for n in (3, 7, 14)
        },
        "has_promo_days_in_after_15_days": f"(count(*) {_PLANNED_PROMO_FILTER})::INT",
        "last_has_promo_day_in_after_15_days": f"coalesce(15 - max(-age - 1) {_PLANNED_PROMO_FILTER}, 15)::INT",
        "first_has_promo_day_in_after_15_days": f"coalesce(15 - min(-age - 1) {_PLANNED_PROMO_FILTER}, 0)::INT",
        **{
            f"promo_m{age}": _value_at_age_sql("promo_flag", age)
            for age in range(16, 0, -1)
        },
        **{
            f"promo_{horizon}": _value_at_age_sql("promo_flag", -horizon)
            for horizon in range(16)
        },
    },
    "lags": {f"day_{age}": _value_at_age_sql("log_sales", age) for age in range(1, 16)},
    "weekday": {
        f"mean_{weeks}_dow{i}": f"avg(log_sales) FILTER (age BETWEEN 1 AND {7 * weeks} AND (age + {i}) % 7 = 0)"
        for i in range(7)
        for weeks in (4, 20)
    },
}
FEATURES = {
    name: sql for block in FEATURE_BLOCKS.values() for name, sql in block.items()
}


def aggregate_features_sql(
    columns: Mapping[str, str],
    cutoffs: str = CUTOFFS,
    grid: str = "grid",
    keys: str = "store_nbr, item_nbr",
) -> str:
    return f"""
    WITH {GRID_CTES}
    SELECT {keys}, cutoff, {", ".join(f"{sql} AS {name}" for name, sql in columns.items())}
    FROM (
        SELECT *, cutoff - sale_date AS age
        FROM {grid} JOIN ({cutoffs}) ON sale_date BETWEEN DATE '2017-01-01' AND cutoff + 15
    )
    GROUP BY {keys}, cutoff
    """


def block_array_columns(prefix: str) -> dict[str, str]:
    return {
        prefix + name: f"[{', '.join(block.values())}]"
        for name, block in FEATURE_BLOCKS.items()
    }


FEATURES_WINDOW_STATS = aggregate_features_sql(FEATURE_BLOCKS["window_stats"])
FEATURES_WINDOW_STATS_SHIFTED = aggregate_features_sql(
    FEATURE_BLOCKS["window_stats_shifted"]
)
FEATURES_PRESENCE = aggregate_features_sql(FEATURE_BLOCKS["presence"])
FEATURES_PROMO = aggregate_features_sql(FEATURE_BLOCKS["promo"])
FEATURES_LAGS = aggregate_features_sql(FEATURE_BLOCKS["lags"])
FEATURES_WEEKDAY = aggregate_features_sql(FEATURE_BLOCKS["weekday"])
FEATURES_ITEM_GRAIN = aggregate_features_sql(
    block_array_columns("item_"), grid="item_grid", keys="item_nbr"
)
FEATURES_CLASS_STORE_GRAIN = aggregate_features_sql(
    block_array_columns("store_class_"), grid="class_grid", keys="item_class, store_nbr"
)

FEATURES_ROLLING_DAILY = f"""
WITH {GRID_CTES}
SELECT store_nbr, item_nbr, sale_date AS cutoff,
       avg(log_sales) OVER (days ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS mean_7,
       avg(log_sales) OVER (days ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) AS mean_30,
       avg(log_sales) OVER (days ROWS BETWEEN 140 PRECEDING AND 1 PRECEDING) AS mean_140,
       max(log_sales) OVER (days ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) AS max_30,
       median(log_sales) OVER (days ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS median_7,
       lag(log_sales, 1) OVER days - lag(log_sales, 8) OVER days AS week_change
FROM grid
WINDOW days AS (PARTITION BY store_nbr, item_nbr ORDER BY sale_date)
QUALIFY cutoff BETWEEN DATE '2017-05-21' AND DATE '2017-08-16'
"""

_STORED_FEATURES = {
    "first_sale_date": "min(sale_date) FILTER (observed AND age > 0)",
    "last_sale_date": "max(sale_date) FILTER (observed AND age > 0)",
    **{f"mean_{n}": FEATURES[f"mean_{n}"] for n in (3, 7, 14, 30, 60, 140)},
    "promo_sum_14": FEATURES["promo_sum_14"],
}
FEATURE_TABLE_APPEND = f"""
{aggregate_features_sql(_STORED_FEATURES, "SELECT DATE '2017-08-02' + 7 * k::INT AS cutoff FROM range(3) t(k)")}
HAVING first_sale_date IS NOT NULL
"""
