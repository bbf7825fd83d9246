"""The input tables and their declared schemas."""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "daily_sales": (
        "row_id bigint, sale_date date, store_nbr bigint, item_nbr bigint, unit_sales double, onpromotion boolean"
    ),
    "forecast_requests": "request_id bigint, sale_date date, store_nbr bigint, item_nbr bigint, onpromotion boolean",
    "sales_feed": "line_id bigint, file_name string, received_at timestamp_ntz, raw_line string",
    "grocery_items": "item_nbr bigint, item_family string, item_class int, perishable int",
    "grocery_stores": "store_nbr bigint, city string, state_name string, store_type string, store_cluster int",
    "store_transactions": "txn_date date, store_nbr bigint, txn_count int",
    "oil_prices": "price_date date, oil_price double",
    "holiday_events": (
        "event_date date, event_type string, locale string, locale_name string, description string, "
        "transferred boolean"
    ),
    "lab_accounts": "account_id string, account_closed int, is_test_account int, in_house_account int, cod_only int",
    "lab_orders": (
        "order_id bigint, doctor_id string, date_invoiced timestamp_ntz, origin_facility int, order_type string, "
        "due_date timestamp_ntz"
    ),
    "lab_order_lines": (
        "order_product_id bigint, order_id bigint, product_id string, total_charge decimal(14,2), "
        "quantity decimal(11,5), transaction_type string, remake_discount decimal(14,2), discount decimal(14,2), "
        "discount_id string"
    ),
    "lab_products": (
        "product_id string, product_group string, product_line string, department_id string, is_actual_unit int"
    ),
}

GROCERY_TABLES = (
    "daily_sales",
    "forecast_requests",
    "grocery_items",
    "grocery_stores",
    "store_transactions",
    "oil_prices",
    "holiday_events",
)


def table_path(data_dir: str, name: str) -> str:
    """Return the table path ``<data_dir>/<name>.parquet``, which may be a single file or a directory."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, or infer the schema from its files if none is declared."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(table_path(data_dir, name))
