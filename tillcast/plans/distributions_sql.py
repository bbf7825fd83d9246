"""DuckDB reference queries used to test the distribution jobs with their default settings."""


def histogram(values_sql: str) -> str:
    """Build a query that computes a 50-bin histogram of column ``v`` in ``values_sql``."""
    return f"""
    WITH vals AS ({values_sql}),
    bounds AS (
        SELECT min(v) - if(min(v) = max(v), 0.5, 0) AS lo, max(v) + if(min(v) = max(v), 0.5, 0) AS hi
        FROM vals HAVING count(*) > 0
    )
    SELECT bin, lo + bin * (hi - lo) / 50 AS bin_start, lo + (bin + 1) * (hi - lo) / 50 AS bin_end,
           (SELECT count(*) FROM vals WHERE least(floor(50 * (v - lo) / (hi - lo)), 49) = bin) AS row_count
    FROM (SELECT *, unnest(range(50))::INT AS bin FROM bounds)
    """


def _outlier_fences_sql(relation: str, partition_clause: str) -> str:
    return f"""
    SELECT *, quantile_cont(unit_sales, 0.25) OVER ({partition_clause}) AS q1,
           quantile_cont(unit_sales, 0.75) OVER ({partition_clause}) AS q3,
           q1 - 1.5 * (q3 - q1) AS fence_low, q3 + 1.5 * (q3 - q1) AS fence_high
    FROM {relation}
    """


POSITIVE_SALES_FREQUENCY = """
SELECT unit_sales, count(*) AS row_count FROM daily_sales WHERE unit_sales > 0 GROUP BY ALL ORDER BY unit_sales
"""

SALES_HISTOGRAM = histogram(
    "SELECT unit_sales AS v FROM daily_sales WHERE unit_sales < 50"
)

RETURNS_LOG_HISTOGRAM = histogram(
    "SELECT ln(-unit_sales) AS v FROM daily_sales WHERE unit_sales < 0"
)

SALES_BOX_SUMMARY = f"""
SELECT count(unit_sales) AS value_count, max(q1) AS q1, median(unit_sales) AS median, max(q3) AS q3,
       min(unit_sales) FILTER (unit_sales >= fence_low) AS whisker_low,
       max(unit_sales) FILTER (unit_sales <= fence_high) AS whisker_high,
       count(*) FILTER (unit_sales < fence_low) AS outliers_low,
       count(*) FILTER (unit_sales > fence_high) AS outliers_high
FROM ({_outlier_fences_sql("daily_sales", "")})
"""

SALES_OUTLIERS_BY_STORE = f"""
SELECT sale_date, store_nbr, item_nbr, unit_sales, fence_low, fence_high,
       if(unit_sales < fence_low, 'low', 'high') AS side
FROM ({_outlier_fences_sql("(SELECT DISTINCT * FROM daily_sales)", "PARTITION BY store_nbr")})
WHERE unit_sales NOT BETWEEN fence_low AND fence_high
"""
