"""DuckDB reference queries that give the tests each streaming job's expected output after a full replay."""

from tillcast.plans.baselines_sql import VALIDATION_DAYS, nwrmsle
from tillcast.plans.features_sql import FEATURES, aggregate_features_sql
from tillcast.plans.loading_sql import NEWEST_FEED_VERSIONS
from tillcast.plans.net_sales_sql import NET_SALES_AS_OF_CUTOFF
from tillcast.plans.orders_sql import ORDER_LABELS

STREAM_FEED_UPSERT = NEWEST_FEED_VERSIONS

STREAM_ITEM_DAILY = """
SELECT item_nbr, sale_date, count(*) AS store_count, sum(ln(1 + greatest(coalesce(unit_sales, 0), 0))) AS log_sales_sum,
       count(*) FILTER (onpromotion) AS promo_count
FROM (SELECT DISTINCT * FROM daily_sales)
GROUP BY ALL
"""

_LIVE_FEATURES = (
    *(f"mean_{n}" for n in (3, 7, 14, 30, 60, 140)),
    "mean_140_decay",
    "has_sales_days_in_last_140",
    "last_has_sales_day_in_last_140",
    "promo_sum_14",
)
STREAM_SERIES_FEATURES = f"""
SELECT * EXCLUDE (cutoff)
FROM ({aggregate_features_sql({name: FEATURES[name] for name in _LIVE_FEATURES}, "SELECT DATE '2017-08-16' AS cutoff")})
"""

STREAM_FORECAST_ERROR = f"""
SELECT sale_date, count(*) FILTER (observed) AS reported_series, {nwrmsle("weekday_4")}
FROM ({VALIDATION_DAYS})
GROUP BY ALL
"""

STREAM_NET_SALES = f"SELECT doctor_id, COLUMNS('^month'), total_historical_sales FROM ({NET_SALES_AS_OF_CUTOFF})"

STREAM_ORDER_LABELS = ORDER_LABELS
