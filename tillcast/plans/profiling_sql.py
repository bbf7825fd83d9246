"""DuckDB reference queries used to test the profiling jobs with their default settings."""

from tillcast.sources.tables import GROCERY_TABLES, SCHEMAS

GROCERY_COLUMNS = [
    (table, *field.split())
    for table in GROCERY_TABLES
    for field in SCHEMAS[table].split(", ")
]

_LOAD_ORDER = "row_id, sale_date, store_nbr, item_nbr"


def _profile_sql(table: str, column: str, dtype: str) -> str:
    """Build the profile query for one column.

    The minimum is subtracted before computing the standard deviation, because DuckDB loses precision on large,
    closely spaced IDs.
    """
    numeric_expr = (
        f"{column}::DOUBLE" if dtype in ("int", "bigint", "double") else "NULL::DOUBLE"
    )
    return f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
           {SCHEMAS[table].count(",") + 1} AS column_count, count(*) - count({column}) AS null_count,
           count(DISTINCT {column}) AS distinct_count, favg({numeric_expr}) AS mean,
           stddev_samp({numeric_expr} - (SELECT min({numeric_expr}) FROM {table})) AS std,
           min({numeric_expr}) AS min_value, quantile_cont({numeric_expr}, 0.25) AS p25, quantile_cont({numeric_expr}, 0.5) AS p50,
           quantile_cont({numeric_expr}, 0.75) AS p75, max({numeric_expr}) AS max_value
    FROM {table}
    """


def _value_counts_sql(**columns_by_table: str) -> str:
    return " UNION ALL ".join(
        f"""
        SELECT '{table}' AS table_name, '{column}' AS column_name, {column}::VARCHAR AS value_text,
               count(*) AS row_count, row_number() OVER (ORDER BY {column})::INT AS place
        FROM {table} WHERE {column} IS NOT NULL GROUP BY {column}
        """ for table, columns in columns_by_table.items() for column in columns.split()
    )


def _top_values_sql(table: str, column: str, limit: int) -> str:
    return f"""
    SELECT '{column}' AS column_name, row_number() OVER (ORDER BY count(*) DESC, {column})::INT AS place,
           {column}::VARCHAR AS label, count(*) AS row_count
    FROM {table} WHERE {column} IS NOT NULL GROUP BY {column} QUALIFY place <= {limit}
    """


GROCERY_TABLE_PROFILE = " UNION ALL ".join(
    _profile_sql(*column_spec) for column_spec in GROCERY_COLUMNS
)

SALES_VALUE_COUNTS = f"""
SELECT * EXCLUDE (place)
FROM ({_value_counts_sql(daily_sales="store_nbr item_nbr onpromotion", forecast_requests="onpromotion")})
"""

DIMENSION_VALUE_COUNTS = _value_counts_sql(
    grocery_items="item_family item_class perishable",
    grocery_stores="city state_name store_type store_cluster",
    holiday_events="event_type locale locale_name transferred",
)

TOP_LABELS = f"{_top_values_sql('grocery_items', 'item_class', 5)} UNION ALL {_top_values_sql('holiday_events', 'description', 12)}"

TOP_CLASSES_PER_STORE = """
SELECT store_nbr, row_number() OVER (PARTITION BY store_nbr ORDER BY count(*) DESC, item_class)::INT AS place,
       item_class, count(*) AS row_count
FROM (SELECT DISTINCT * FROM daily_sales) JOIN grocery_items USING (item_nbr)
WHERE item_class IS NOT NULL
GROUP BY store_nbr, item_class
QUALIFY place <= 5
"""

GROUP_COUNTS_LOG = " UNION ALL ".join(
    f"""
    (SELECT '{group_col}' AS group_column, {group_col} AS group_label, '{column}' AS counted_column,
            count({column}) AS non_null_count, ln(1 + count({column})) AS log_count
     FROM {table} WHERE {group_col} IS NOT NULL GROUP BY {group_col} ORDER BY {group_col} {limit_clause})
    """
    for table, group_col, limit_clause in (
        ("grocery_stores", "city", ""),
        ("grocery_stores", "state_name", ""),
        ("grocery_items", "item_family", "LIMIT 20"),
    )
    for source_table, column, _ in GROCERY_COLUMNS
    if source_table == table and column != group_col
)

SALES_ROWS_BY_DATE = """
SELECT DISTINCT sale_date, year(sale_date)::INT AS sale_year, month(sale_date)::INT AS sale_month,
       count(*) OVER (PARTITION BY sale_date) AS row_count,
       count(*) OVER (PARTITION BY sale_year, sale_month) AS month_rows,
       count(*) OVER (PARTITION BY sale_year) AS year_rows
FROM daily_sales
ORDER BY sale_date
"""

SALES_HEAD_TAIL = f"""
WITH once AS (SELECT DISTINCT * FROM daily_sales)
SELECT 'head' AS side, row_number() OVER (ORDER BY {_LOAD_ORDER})::INT AS place, * FROM once QUALIFY place <= 5
UNION ALL
SELECT 'tail', row_number() OVER (ORDER BY ({_LOAD_ORDER}) DESC)::INT AS place, * FROM once QUALIFY place <= 5
"""

SALES_FIRST_ROWS = " UNION ALL ".join(f"""
    SELECT {limit}::BIGINT AS row_limit, sale_date, count(*) AS row_count, min(row_id) AS first_row_id,
           max(row_id) AS last_row_id
    FROM (SELECT * FROM daily_sales ORDER BY {_LOAD_ORDER} LIMIT {limit})
    GROUP BY sale_date
    """ for limit in (6_000_000, 6_000))

_PREVIEW_TYPES = {
    "long": "bigint",
    "double": "double",
    "date": "date",
    "text": "string",
    "flag": "boolean",
}


def _preview_sql(
    table: str, column: str, dtype: str, side: str, sort_order: str
) -> str:
    value_exprs = ", ".join(
        f"{column if sql_type.endswith(dtype) else 'NULL'}::{sql_type} AS {name}_value"
        for name, sql_type in _PREVIEW_TYPES.items()
    )
    order_by = ", ".join(
        f"{name} {sort_order}"
        for source_table, name, _ in GROCERY_COLUMNS
        if source_table == table
    )
    return f"""
    SELECT '{table}' AS table_name, '{side}' AS side, (row_number() OVER (ORDER BY {order_by}))::INT AS place,
           '{column}' AS column_name, {value_exprs}
    FROM (FROM {table} ORDER BY {order_by} LIMIT 5)
    """


GROCERY_TABLE_PREVIEW = " UNION ALL ".join(
    _preview_sql(*column_spec, *side_spec)
    for column_spec in GROCERY_COLUMNS
    for side_spec in (("head", "NULLS LAST"), ("tail", "DESC NULLS FIRST"))
)
