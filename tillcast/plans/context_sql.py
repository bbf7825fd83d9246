"""DuckDB reference queries used to test the transaction, oil price and event jobs."""

from tillcast.plans.distributions_sql import histogram

MEDIAN_TRANSACTIONS = """
SELECT txn_date, count(txn_count) AS value_count, median(txn_count)::DOUBLE AS median_transactions
FROM store_transactions
GROUP BY ALL
"""

TRANSACTIONS_PIVOT = """
WITH cells AS (
    SELECT txn_date, unnest((SELECT list(DISTINCT store_nbr) FROM store_transactions)) AS store_nbr
    FROM (SELECT DISTINCT txn_date FROM store_transactions)
),
totals AS (SELECT txn_date, store_nbr, sum(txn_count)::BIGINT AS total FROM store_transactions GROUP BY ALL)
SELECT txn_date, list(total ORDER BY store_nbr) AS store_totals
FROM cells LEFT JOIN totals USING (txn_date, store_nbr)
GROUP BY ALL
"""

_COUNTS = (
    "SELECT txn_count::DOUBLE AS v FROM store_transactions WHERE txn_count IS NOT NULL"
)

TRANSACTIONS_DENSITY = f"""
WITH counts AS ({_COUNTS}),
shape AS (SELECT min(v) AS lo, max(v) AS hi, stddev_samp(v) * pow(count(*), -0.2) AS h FROM counts HAVING lo < hi),
points AS (
    SELECT *, lo - 3 * h + point * (hi - lo + 6 * h) / 99 AS x
    FROM (SELECT *, unnest(range(100))::INT AS point FROM shape)
)
SELECT 'curve' AS kind, point, x,
       (SELECT avg(exp(-0.5 * pow((x - v) / h, 2))) FROM counts) / (h * sqrt(2 * pi())) AS density
FROM points
UNION ALL
SELECT 'histogram', bin, (bin_start + bin_end) / 2, row_count / sum(row_count) OVER () / (bin_end - bin_start)
FROM ({histogram(_COUNTS)})
WHERE EXISTS (FROM shape)
"""

OIL_CHANGE_7_ROWS = """
SELECT price_date, oil_price, oil_price - lag(oil_price, 7) OVER (ORDER BY price_date) AS price_change FROM oil_prices
"""

OIL_TREND = """
SELECT price_date, oil_price,
       CASE WHEN count(oil_price) OVER () > 1 THEN regr_slope(oil_price, day) OVER () END AS slope,
       CASE WHEN count(oil_price) OVER () > 1 THEN regr_intercept(oil_price, day) OVER () END AS intercept,
       intercept + slope * day AS trend, oil_price - trend AS residual
FROM (SELECT *, price_date - DATE '1970-01-01' AS day FROM oil_prices)
"""

STORE_DAY_OVERVIEW = """
WITH days AS (
    SELECT store_nbr, sale_date, count(*) AS item_count, count(*) FILTER (onpromotion) AS promo_count,
           sum(coalesce(unit_sales, 0)) AS units
    FROM (SELECT DISTINCT * FROM daily_sales)
    GROUP BY ALL
)
SELECT d.*,
       (SELECT sum(txn_count)::BIGINT FROM store_transactions t
        WHERE t.store_nbr = d.store_nbr AND txn_date = sale_date) AS txn_count,
       (SELECT oil_price FROM oil_prices WHERE price_date = sale_date) AS oil_price,
       EXISTS (
           FROM holiday_events
           WHERE event_date = sale_date AND transferred IS NOT TRUE AND (
               locale = 'National'
               OR locale = 'Regional' AND locale_name = state_name
               OR locale = 'Local' AND locale_name = city
           )
       ) AS has_event
FROM days d LEFT JOIN grocery_stores USING (store_nbr)
"""
