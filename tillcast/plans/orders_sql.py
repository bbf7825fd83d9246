"""DuckDB reference queries used to test the order jobs with their default settings."""

_CUTOFF = "TIMESTAMP '2017-03-31'"
_IN_PERIOD = f"o.date_invoiced BETWEEN TIMESTAMP '2010-01-01' AND {_CUTOFF}"

NOT_EXCLUDED_LINE_FILTER = (
    "upper(p.product_line) NOT IN "
    "('SHIPPING', 'SAMPLE', 'LICENSE', 'LITERATURE', 'PED SAMPLE SALES', 'TRAINING COURSES')"
)
INCLUDED_LINE_FILTER = "upper(p.product_line) IN ('COMPOSITE', 'DENTURE', 'FULL CAST', 'IMPLANT', 'NIGHTGUARD', 'PARTIAL', 'RETAINER')"

SINGLE_CUTOFF = f"SELECT {_CUTOFF} AS cutoff"
MONTH_END_CUTOFFS = "SELECT last_day(DATE '2015-04-01' + to_months(k::INT))::TIMESTAMP AS cutoff FROM range(24) t(k)"


def eligible_customers_sql(cutoffs_sql: str) -> str:
    return f"""
    SELECT DISTINCT a.account_id AS doctor_id, c.cutoff
    FROM lab_accounts a
    JOIN lab_orders o ON o.doctor_id = a.account_id
    JOIN ({cutoffs_sql}) c ON o.date_invoiced BETWEEN TIMESTAMP '2010-01-01' AND c.cutoff
    WHERE a.account_closed = 0 AND a.is_test_account = 0 AND a.in_house_account = 0 AND a.cod_only = 0
      AND o.origin_facility = 10 AND o.order_type = 'New'
    """


def order_lines_sql(line_filter: str) -> str:
    return f"""
    SELECT o.order_id, o.doctor_id, o.date_invoiced, l.total_charge, p.product_group, p.product_line, l.quantity,
           l.transaction_type, l.remake_discount, l.discount, l.product_id, l.discount_id, o.due_date,
           l.order_product_id, p.department_id
    FROM lab_order_lines l
    JOIN lab_orders o ON o.order_id = l.order_id
    JOIN lab_products p ON p.product_id = l.product_id
    WHERE upper(l.transaction_type) = 'NEW' AND p.is_actual_unit = 1 AND p.department_id <> 'DIRECT' AND {line_filter}
    """


ACTIVE_CUSTOMERS = f"SELECT doctor_id FROM ({eligible_customers_sql(SINGLE_CUTOFF)})"

CUSTOMER_CUTOFF_CALENDAR = f"""
SELECT doctor_id, cutoff, strftime(cutoff, '%Y-%m-%d') || ' ' || doctor_id AS row_label,
       {", ".join(f"cutoff - INTERVAL {k} MONTH AS month{k}" for k in (1, 2, 3, 4, 5, 6, 12, 18, 24))},
       {", ".join(f"cutoff + INTERVAL {k} MONTH AS future{k}" for k in (1, 3, 6, 9, 12))}
FROM ({eligible_customers_sql(MONTH_END_CUTOFFS)})
"""

ORDER_LINES_INCLUDED = f"{order_lines_sql(INCLUDED_LINE_FILTER)} AND {_IN_PERIOD} AND o.doctor_id IN ({ACTIVE_CUSTOMERS})"

ORDER_LINES_NOT_EXCLUDED = f"""
SELECT order_id, doctor_id, date_invoiced, total_charge, product_group, product_line, quantity
FROM ({order_lines_sql(NOT_EXCLUDED_LINE_FILTER)} AND {_IN_PERIOD} AND o.doctor_id IN ({ACTIVE_CUSTOMERS}))
"""

ORDER_LABELS = f"""
SELECT doctor_id, order_id, date_invoiced, 'pg_' || product_group AS product_group,
       'pl_' || product_line AS product_line,
       sum(total_charge)::DECIMAL(24,2) AS total_charge, sum(quantity)::DECIMAL(21,5) AS total_quantity
FROM ({ORDER_LINES_NOT_EXCLUDED})
GROUP BY ALL
"""

CUSTOMER_LABEL_TOTALS = f"""
WITH labelled AS (
    SELECT *, unnest(['pg_' || product_group, 'pl_' || product_line]) AS label FROM ({ORDER_LINES_NOT_EXCLUDED})
)
SELECT doctor_id, label, sum(total_charge)::DECIMAL(24,2) AS total_charge,
       sum(quantity)::DECIMAL(21,5) AS total_quantity,
       count(DISTINCT order_id) AS order_count, max(date_invoiced) AS last_invoiced
FROM labelled
WHERE label IS NOT NULL
GROUP BY ALL
"""

ORDER_LABELS_REFRESH = f"""
WITH earlier AS ({eligible_customers_sql("SELECT TIMESTAMP '2016-03-31' AS cutoff")})
SELECT l.*, earlier.cutoff IS NULL OR l.date_invoiced > earlier.cutoff AS is_new
FROM ({ORDER_LABELS}) l
LEFT JOIN earlier ON earlier.doctor_id = l.doctor_id
"""
