"""DuckDB reference queries used to test the data quality jobs with their default settings."""

from tillcast.plans.orders_sql import ACTIVE_CUSTOMERS, NOT_EXCLUDED_LINE_FILTER

_IN_PERIOD = "sale_date BETWEEN DATE '2017-01-01' AND DATE '2017-08-15'"


def _integrity_checks_sql(table: str, **failure_conditions: str) -> str:
    return " UNION ALL ".join(
        f"SELECT '{check_name}' AS check_name, (SELECT count(*) FROM {table}) AS checked_rows, count(*) AS failed_rows "
        f"FROM {table} t WHERE {condition}"
        for check_name, condition in failure_conditions.items()
    )


def _duplicate_check_sql(table: str, name: str) -> str:
    return f"SELECT '{name}', count(*), count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) FROM {table}"


ORDER_LINE_FILTER_AUDIT = f"""
SELECT CASE
           WHEN o.order_id IS NULL THEN 'order'
           WHEN (o.doctor_id IN ({ACTIVE_CUSTOMERS})) IS NOT TRUE THEN 'customer'
           WHEN (o.date_invoiced BETWEEN TIMESTAMP '2010-01-01' AND TIMESTAMP '2017-03-31') IS NOT TRUE THEN 'period'
           WHEN p.product_id IS NULL THEN 'product'
           WHEN ({NOT_EXCLUDED_LINE_FILTER}) IS NOT TRUE THEN 'product_line'
           WHEN (p.department_id <> 'DIRECT') IS NOT TRUE THEN 'department'
           WHEN (p.is_actual_unit = 1) IS NOT TRUE THEN 'unit'
           WHEN (upper(l.transaction_type) = 'NEW') IS NOT TRUE THEN 'transaction_type'
           ELSE 'kept'
       END AS outcome,
       count(*) AS line_count, sum(coalesce(l.total_charge, 0))::DECIMAL(24,2) AS total_charge
FROM lab_order_lines l
LEFT JOIN lab_orders o ON o.order_id = l.order_id
LEFT JOIN lab_products p ON p.product_id = l.product_id
GROUP BY 1
"""

ORDER_INTEGRITY_REPORT = " UNION ALL ".join(
    [
        _integrity_checks_sql(
            "lab_orders",
            order_without_account="NOT EXISTS (FROM lab_accounts WHERE account_id = t.doctor_id)",
            order_not_invoiced="date_invoiced IS NULL",
            order_without_lines="order_id NOT IN (SELECT order_id FROM lab_order_lines)",
        ),
        _integrity_checks_sql(
            "lab_order_lines",
            line_without_order="order_id NOT IN (SELECT order_id FROM lab_orders)",
            line_without_product="NOT EXISTS (FROM lab_products p WHERE p.product_id = t.product_id)",
            line_without_charge="total_charge IS NULL",
        ),
        _duplicate_check_sql("lab_order_lines", "line_repeated"),
    ]
)

GROCERY_INTEGRITY_REPORT = " UNION ALL ".join(
    [
        _integrity_checks_sql(
            "daily_sales",
            sale_unknown_item="item_nbr NOT IN (SELECT item_nbr FROM grocery_items)",
            sale_unknown_store="store_nbr NOT IN (SELECT store_nbr FROM grocery_stores)",
            sale_null_units="unit_sales IS NULL",
            sale_negative_units="unit_sales < 0",
            sale_null_promotion="onpromotion IS NULL",
        ),
        _integrity_checks_sql(
            "forecast_requests",
            request_unknown_item="item_nbr NOT IN (SELECT item_nbr FROM grocery_items)",
            request_without_history=(
                "NOT EXISTS (FROM daily_sales s "
                f"WHERE s.store_nbr = t.store_nbr AND s.item_nbr = t.item_nbr AND s.{_IN_PERIOD})"
            ),
        ),
        _duplicate_check_sql("daily_sales", "sale_repeated"),
    ]
)

STORE_CALENDAR_GAPS = """
WITH calendar AS (
    SELECT generate_series(min(sale_date), max(sale_date), INTERVAL 1 DAY)::DATE[] AS days FROM daily_sales
),
missing AS (
    SELECT store_nbr, unnest((SELECT days FROM calendar)) AS sale_date FROM (SELECT DISTINCT store_nbr FROM daily_sales)
    EXCEPT
    SELECT store_nbr, sale_date FROM daily_sales
),
runs AS (
    SELECT *, sale_date - row_number() OVER (PARTITION BY store_nbr ORDER BY sale_date)::INT AS run,
           sale_date NOT IN (SELECT sale_date FROM daily_sales) AS chain_wide
    FROM missing
)
SELECT store_nbr, min(sale_date) AS gap_start, max(sale_date) AS gap_end, count(*)::INT AS gap_days,
       (count(*) FILTER (chain_wide))::INT AS chain_wide_days
FROM runs
GROUP BY store_nbr, run
"""

CUTOFF_SCHEDULE_CHECK = f"""
WITH schedules (schedule, first_cutoff, weeks, validation) AS (
    VALUES ('boosted_1', DATE '2017-05-31', 6, DATE '2017-07-26'),
           ('boosted_2', DATE '2017-05-24', 7, DATE '2017-07-19'),
           ('multigrain', DATE '2017-05-31', 8, DATE '2017-07-26')
),
cutoffs AS (
    SELECT schedule, first_cutoff + 7 * unnest(range(weeks))::INT AS cutoff, 'train' AS split, validation FROM schedules
    UNION ALL SELECT schedule, validation, 'validation', validation FROM schedules
    UNION ALL SELECT schedule, DATE '2017-08-16', 'test', validation FROM schedules
)
SELECT schedule, cutoff, split,
       (count(DISTINCT sale_date) FILTER (sale_date < cutoff))::INT AS history_days,
       count(DISTINCT (store_nbr, item_nbr)) FILTER (sale_date < cutoff) AS history_series,
       (count(DISTINCT sale_date) FILTER (sale_date >= cutoff))::INT AS label_days,
       count(DISTINCT (store_nbr, item_nbr)) FILTER (sale_date >= cutoff) AS label_series,
       split = 'train' AND cutoff + 15 >= validation AS overlaps_validation
FROM cutoffs
LEFT JOIN (FROM daily_sales WHERE {_IN_PERIOD}) ON sale_date BETWEEN cutoff - 140 AND cutoff + 15
GROUP BY schedule, cutoff, split, validation
"""
