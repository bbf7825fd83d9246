"""DuckDB reference queries used to test the net sales jobs with their default settings."""

from tillcast.plans.orders_sql import (
    INCLUDED_LINE_FILTER,
    MONTH_END_CUTOFFS,
    SINGLE_CUTOFF,
    eligible_customers_sql,
    order_lines_sql,
)

_PAST_MONTHS = (1, 2, 3, 6, 12, 18, 24)


def _window_sums_sql(
    cutoffs_sql: str, group_keys: str, future_starts: str = ">="
) -> str:
    conditions = {
        **{
            f"month{k}_net_sales": f"BETWEEN cutoff - INTERVAL {k} MONTH AND cutoff"
            for k in _PAST_MONTHS
        },
        **{
            f"future{k}_net_sales": f"{future_starts} cutoff AND date_invoiced <= cutoff + INTERVAL {k} MONTH"
            for k in (1, 3, 6, 9, 12)
        },
        "total_historical_sales": "<= cutoff",
    }
    sum_exprs = ", ".join(
        f"coalesce(sum(total_charge) FILTER (date_invoiced {condition}), 0)::DECIMAL(24,2) AS {name}"
        for name, condition in conditions.items()
    )
    return f"""
    SELECT {group_keys}, {sum_exprs}
    FROM ({order_lines_sql(INCLUDED_LINE_FILTER)}) JOIN ({eligible_customers_sql(cutoffs_sql)}) USING (doctor_id)
    WHERE date_invoiced >= TIMESTAMP '2010-01-01'
    """


CUSTOMER_NET_SALES = f"""
{_window_sums_sql(SINGLE_CUTOFF, "doctor_id, cutoff")} AND date_invoiced <= cutoff + INTERVAL 12 MONTH
GROUP BY ALL
ORDER BY doctor_id
"""

NET_SALES_AS_OF_CUTOFF = f"{_window_sums_sql(SINGLE_CUTOFF, 'doctor_id, cutoff')} AND date_invoiced <= cutoff GROUP BY ALL"

NET_SALES_BY_PRODUCT_LINE = f"""
{_window_sums_sql(SINGLE_CUTOFF, "doctor_id, upper(product_line) AS product_line")}
  AND date_invoiced <= cutoff + INTERVAL 12 MONTH
GROUP BY ALL
"""

NET_SALES_BACKFILL = f"""
{_window_sums_sql(MONTH_END_CUTOFFS, "doctor_id, cutoff", future_starts=">")}
GROUP BY doctor_id, cutoff
HAVING min(date_invoiced) <= cutoff
"""

CUSTOMER_LAPSE_RATES = f"""
SELECT cutoff, CASE {" ".join(f"WHEN month{k}_net_sales > 0 THEN {k}" for k in _PAST_MONTHS)} END AS recency_months,
       count(*) AS customers, count(*) FILTER (future12_net_sales <= 0) / count(*) AS lapse_rate,
       coalesce(sum(month12_net_sales) FILTER (future12_net_sales <= 0), 0)::DECIMAL(24,2) AS lost_sales
FROM ({NET_SALES_BACKFILL})
GROUP BY ALL
"""
