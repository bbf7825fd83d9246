"""DuckDB reference queries for testing the series jobs with their default settings.

Unlike the jobs, these queries build the full grid of series and days.
"""

GRID_CTES = """
sold AS (
    SELECT DISTINCT sale_date, store_nbr, item_nbr,
           ln(1 + greatest(coalesce(unit_sales, 0), 0)) AS log_sales, coalesce(onpromotion, false)::INT AS promo_flag
    FROM daily_sales
    WHERE sale_date BETWEEN DATE '2017-01-01' AND DATE '2017-08-15'
),
series AS (SELECT DISTINCT store_nbr, item_nbr FROM sold),
grid AS (
    SELECT store_nbr, item_nbr, sale_date, coalesce(log_sales, 0) AS log_sales, log_sales IS NOT NULL AS observed,
           coalesce(promo_flag, onpromotion::INT, 0) AS promo_flag
    FROM (SELECT *, DATE '2017-01-01' + unnest(range(243))::INT AS sale_date FROM series)
    LEFT JOIN sold USING (store_nbr, item_nbr, sale_date)
    LEFT JOIN (FROM forecast_requests WHERE sale_date >= DATE '2017-08-16') USING (store_nbr, item_nbr, sale_date)
),
item_grid AS (
    SELECT item_nbr, sale_date, sum(log_sales) AS log_sales, sum(promo_flag)::INT AS promo_flag
    FROM grid
    GROUP BY ALL
),
class_grid AS (
    SELECT item_class, store_nbr, sale_date, sum(log_sales) AS log_sales, sum(promo_flag)::INT AS promo_flag
    FROM grid JOIN grocery_items USING (item_nbr)
    WHERE item_class IS NOT NULL
    GROUP BY ALL
)
"""

WEIGHT = "if(perishable = 1, 1.25, 1)::DOUBLE AS weight"

SALES_LOG_VALUES = f"WITH {GRID_CTES} SELECT * FROM sold"

SERIES_DENSE = f"WITH {GRID_CTES} SELECT * EXCLUDE (promo_flag) FROM grid WHERE sale_date <= DATE '2017-08-15'"

PROMO_MATRIX = f"""
WITH {GRID_CTES}
SELECT store_nbr, item_nbr, list(promo_flag ORDER BY sale_date) AS promo_flags, sum(promo_flag)::INT AS promo_days
FROM grid
GROUP BY ALL
"""

_DAILY_TOTALS = (
    "sale_date, CASE WHEN sale_date <= DATE '2017-08-15' THEN log_sales END AS log_sales_sum, "
    "promo_flag::BIGINT AS promo_count"
)
ITEM_DAILY_SERIES = f"WITH {GRID_CTES} SELECT item_nbr, {_DAILY_TOTALS} FROM item_grid"
CLASS_STORE_DAILY_SERIES = (
    f"WITH {GRID_CTES} SELECT item_class, store_nbr, {_DAILY_TOTALS} FROM class_grid"
)

LABEL_CODES = """
SELECT column_name, label, (row_number() OVER (PARTITION BY column_name ORDER BY label) - 1)::INT AS code
FROM (
    SELECT 'item_family' AS column_name, item_family AS label FROM grocery_items
    UNION SELECT 'city', city FROM grocery_stores
    UNION SELECT 'state_name', state_name FROM grocery_stores
    UNION SELECT 'store_type', store_type FROM grocery_stores
)
WHERE label IS NOT NULL
"""

SERIES_ATTRIBUTES = f"""
WITH {GRID_CTES}, codes AS ({LABEL_CODES})
SELECT store_nbr, item_nbr,
       (SELECT code FROM codes WHERE column_name = 'item_family' AND label = item_family) AS family_code,
       item_class, perishable,
       (SELECT code FROM codes WHERE column_name = 'city' AND label = city) AS city_code,
       (SELECT code FROM codes WHERE column_name = 'state_name' AND label = state_name) AS state_code,
       (SELECT code FROM codes WHERE column_name = 'store_type' AND label = store_type) AS type_code,
       store_cluster, {WEIGHT}
FROM series LEFT JOIN grocery_items USING (item_nbr) LEFT JOIN grocery_stores USING (store_nbr)
"""

TIMESPAN_SLICE = f"""
WITH {GRID_CTES},
steps AS (
    SELECT 'daily' AS slice_name, k::INT AS step_index, DATE '2017-05-31' - 3 + k::INT AS sale_date FROM range(10) t(k)
    UNION ALL
    SELECT 'weekly', k::INT, DATE '2017-05-31' - 140 + 7 * k::INT FROM range(20) t(k)
)
SELECT store_nbr, item_nbr, slice_name, step_index, sale_date, log_sales FROM grid JOIN steps USING (sale_date)
"""

SERIES_TREND = f"""
SELECT store_nbr, item_nbr, regr_slope(log_sales, sale_date - DATE '2017-01-01') AS slope,
       regr_intercept(log_sales, sale_date - DATE '2017-01-01') AS intercept, intercept + 226 * slope AS trend_end
FROM ({SERIES_DENSE})
GROUP BY store_nbr, item_nbr
"""

SERIES_STOCKOUTS = f"""
WITH {GRID_CTES},
days AS (
    SELECT *, bool_or(observed) OVER (PARTITION BY store_nbr, sale_date) AS trading,
           count_if(log_sales > 0) OVER (PARTITION BY store_nbr, item_nbr ORDER BY sale_date) AS sales_so_far
    FROM grid
    WHERE sale_date <= DATE '2017-08-15'
    QUALIFY sales_so_far > 0
),
rates AS (SELECT store_nbr, item_nbr, max(sales_so_far) / count_if(trading) AS sale_rate FROM days GROUP BY ALL)
SELECT store_nbr, item_nbr, sale_rate, min(sale_date) AS gap_start, max(sale_date) AS gap_end,
       count(*)::INT AS gap_days, count_if(NOT trading)::INT AS closed_days, gap_end = DATE '2017-08-15' AS ongoing
FROM days JOIN rates USING (store_nbr, item_nbr)
WHERE log_sales = 0
GROUP BY store_nbr, item_nbr, sale_rate, sales_so_far
HAVING pow(1 - sale_rate, count_if(trading)) < 2e-5
"""

PROMOTION_LIFT = """
WITH states AS (
    SELECT store_nbr, item_nbr, onpromotion, count(*) AS days, avg(ln(1 + unit_sales)) AS level
    FROM (SELECT DISTINCT * FROM daily_sales)
    WHERE sale_date BETWEEN DATE '2017-01-01' AND DATE '2017-08-15' AND unit_sales > 0
    GROUP BY ALL
)
SELECT item_nbr, count(*) AS store_count, sum(p.days)::BIGINT AS promo_days,
       sum((p.level - r.level) * p.days) / sum(p.days) AS log_lift
FROM states p JOIN states r USING (store_nbr, item_nbr)
WHERE p.onpromotion AND NOT r.onpromotion
GROUP BY ALL
"""
