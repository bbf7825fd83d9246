"""DuckDB reference queries used to test the baseline jobs with their default settings."""

from tillcast.plans.series_sql import GRID_CTES, WEIGHT


def forecast_days_sql(cutoffs: str) -> str:
    """Build a query that returns every baseline forecast with the actual value; ``cutoffs`` is a SQL list of dates."""
    return f"""
    WITH {GRID_CTES},
    recent AS (
        SELECT store_nbr, item_nbr, sale_date, log_sales,
               avg(log_sales) OVER (days ROWS 13 PRECEDING) AS mean_14,
               avg(log_sales) OVER (weeks ROWS 3 PRECEDING) AS weekday_4,
               avg(log_sales) OVER (weeks ROWS 19 PRECEDING) AS weekday_20
        FROM grid
        WINDOW days AS (PARTITION BY store_nbr, item_nbr ORDER BY sale_date),
               weeks AS (PARTITION BY store_nbr, item_nbr, dayofweek(sale_date) ORDER BY sale_date)
    ),
    ahead AS (
        SELECT *, (sale_date - cutoff)::INT AS horizon
        FROM grid JOIN (SELECT unnest({cutoffs}) AS cutoff) ON sale_date BETWEEN cutoff AND cutoff + 15
    )
    SELECT a.*, eve.log_sales AS last_day, eve.mean_14, same.weekday_4, same.weekday_20, item_family, {WEIGHT}
    FROM ahead a
    JOIN recent eve ON (eve.store_nbr, eve.item_nbr, eve.sale_date) = (a.store_nbr, a.item_nbr, cutoff - 1)
    JOIN recent same
      ON (same.store_nbr, same.item_nbr, same.sale_date) = (a.store_nbr, a.item_nbr, cutoff - 7 + horizon % 7)
    LEFT JOIN grocery_items i ON i.item_nbr = a.item_nbr
    """


def nwrmsle(forecast: str) -> str:
    return (
        f"sqrt(sum(weight * pow(log_sales - ({forecast}), 2)) / sum(weight)) AS nwrmsle"
    )


VALIDATION_DAYS = forecast_days_sql("[DATE '2017-07-26']")

FORECAST_WEEKDAY_BASELINE = f"""
SELECT store_nbr, item_nbr, horizon, sale_date, weekday_4 AS predicted_log,
       least(exp(weekday_4) - 1, 1000) AS unit_sales
FROM ({VALIDATION_DAYS})
"""

FORECAST_BLEND_SUBMISSION = f"""
SELECT request_id, weekday_4 AS log_short, weekday_20 AS log_long,
       least(coalesce(exp(0.5 * weekday_4 + 0.5 * weekday_20) - 1, 0), 900) AS unit_sales
FROM forecast_requests
LEFT JOIN ({forecast_days_sql("[DATE '2017-08-16']")}) USING (store_nbr, item_nbr, sale_date)
"""

VALIDATION_MSE = f"""
SELECT *, avg(mse) OVER (PARTITION BY cutoff) AS overall_mse
FROM (
    SELECT cutoff, horizon, count(*) AS series_count, avg(pow(log_sales - weekday_4, 2)) AS mse
    FROM ({forecast_days_sql("[DATE '2017-07-19', DATE '2017-07-26']")})
    GROUP BY ALL
)
"""

VALIDATION_NWRMSLE = f"""
SELECT count(*) // 16 AS series_count, sum(weight) / 16 AS weight_sum, {nwrmsle("weekday_4")} FROM ({VALIDATION_DAYS})
"""

FORECAST_ERROR_BY_SEGMENT = f"""
SELECT item_family, store_type, count(*) // 16 AS series_count, {nwrmsle("weekday_4")},
       sum(weight * (weekday_4 - log_sales)) / sum(weight) AS bias
FROM ({VALIDATION_DAYS})
LEFT JOIN grocery_stores USING (store_nbr)
GROUP BY ALL
"""

FORECAST_BACKTEST = f"""
SELECT cutoff, method, {nwrmsle("forecast")}, avg(pow(log_sales - forecast, 2)) AS mse
FROM (
    SELECT *, unnest(['last_day', 'mean_14', 'weekday_4', 'weekday_20']) AS method,
           unnest([last_day, mean_14, weekday_4, weekday_20]) AS forecast
    FROM ({forecast_days_sql("[DATE '2017-05-24' + 7 * k::INT FOR k IN range(10)]")})
)
GROUP BY ALL
"""

BLEND_WEIGHT_SEARCH = f"""
WITH scores AS (
    SELECT short_percent, {nwrmsle("(short_percent * weekday_4 + (100 - short_percent) * weekday_20) / 100")}
    FROM (SELECT *, unnest(range(0, 101, 10))::INT AS short_percent FROM ({VALIDATION_DAYS}))
    GROUP BY ALL
)
SELECT *, short_percent = (
           SELECT min(short_percent) FROM scores WHERE nwrmsle <= (SELECT min(nwrmsle) FROM scores) + 1e-9
       ) AS is_best
FROM scores
"""

FORECAST_COLD_START = f"""
WITH days AS (FROM ({forecast_days_sql("[DATE '2017-08-16']")}) LEFT JOIN grocery_items USING (item_nbr)),
choices AS (
    SELECT request_id, own.weekday_4 AS own,
           (SELECT avg(weekday_4) FROM days d WHERE d.item_nbr = r.item_nbr AND d.sale_date = r.sale_date) AS of_item,
           (SELECT avg(weekday_4) FROM days d WHERE d.item_class = i.item_class AND d.sale_date = r.sale_date)
               AS of_class
    FROM forecast_requests r
    LEFT JOIN grocery_items i USING (item_nbr)
    LEFT JOIN days own USING (store_nbr, item_nbr, sale_date)
)
SELECT request_id,
       CASE WHEN own >= 0 THEN 'series' WHEN of_item >= 0 THEN 'item' WHEN of_class >= 0 THEN 'class' ELSE 'none' END
           AS source,
       coalesce(own, of_item, of_class) AS predicted_log, least(coalesce(exp(predicted_log) - 1, 0), 900) AS unit_sales
FROM choices
"""
