"""Jobs that analyze contextual data for sales: store transactions, oil prices and holiday events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    lit,
    regr_intercept,
    regr_slope,
    struct,
    unix_date,
)

from tillcast.operators.distributions import density, count_frequencies
from tillcast.operators.joins import lookup_join
from tillcast.operators.ordering import exact_quantiles, with_lag
from tillcast.operators.store_days import with_events
from tillcast.sources.stored_table import StoredTable
from tillcast.sources.tables import read_table
from tillcast.sources.workspace import new_scratch_path


def median_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact daily median of store transaction counts; null for days where every count is null."""
    transactions = read_table(spark, data_dir, "store_transactions")
    frequencies = count_frequencies(transactions, "txn_count", ["txn_date"])
    medians = exact_quantiles(
        frequencies, ["txn_date"], {"median_transactions": 0.5}
    ).drop("distinct_count")
    return (
        transactions.select("txn_date")
        .distinct()
        .join(medians, "txn_date", "left")
        .fillna({"value_count": 0})
    )


def transactions_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot transactions to one row per date and one column per store, named and sorted by ascending store number."""
    return (
        read_table(spark, data_dir, "store_transactions")
        .groupBy("txn_date")
        .pivot("store_nbr")
        .sum("txn_count")
    )


def transactions_pivot(
    spark: SparkSession, data_dir: str, *, table_dir: str | None = None
) -> DataFrame:
    """Write the date-by-store pivot table and return it with the store columns in one array for a stable schema."""
    table = StoredTable(
        spark, table_dir or new_scratch_path(spark, "transactions_by_store")
    )
    table.replace(transactions_by_store(spark, data_dir))
    pivoted = table.read()
    return pivoted.select(
        "txn_date",
        array(*pivoted.columns[1:]).cast("array<bigint>").alias("store_totals"),
    )


def transactions_density(
    spark: SparkSession,
    data_dir: str,
    *,
    bins: int = 50,
    points: int = 100,
    bandwidth: float | None = None
) -> DataFrame:
    """Compute a kernel density estimate and a histogram of daily transaction counts on the same density scale."""
    return density(
        read_table(spark, data_dir, "store_transactions"),
        "txn_count",
        bins,
        points,
        bandwidth,
    )


def oil_change_7_rows(spark: SparkSession, data_dir: str, *, lag: int = 7) -> DataFrame:
    """Compute the change in oil price from ``lag`` rows earlier, regardless of gaps between dates."""
    prices = with_lag(
        read_table(spark, data_dir, "oil_prices"),
        ["price_date"],
        "oil_price",
        lag,
        "earlier",
    )
    return prices.select(
        "price_date",
        "oil_price",
        (col("oil_price") - col("earlier")).alias("price_change"),
    )


def oil_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of oil price on days since the Unix epoch, and add each date's trend and residual."""
    prices = read_table(spark, data_dir, "oil_prices")
    epoch_day = unix_date("price_date")
    slope = regr_slope("oil_price", epoch_day)
    intercept = regr_intercept("oil_price", epoch_day)
    coefficients = struct(slope.alias("slope"), intercept.alias("intercept"))
    return (
        prices.withColumn("line", prices.agg(coefficients).scalar())
        .select(*prices.columns, "line.*")
        .withColumn("trend", col("intercept") + col("slope") * epoch_day)
        .withColumn("residual", col("oil_price") - col("trend"))
    )


def store_day_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by store and day, and enrich them with transaction counts, the oil price and an event flag."""
    keys = ["store_nbr", "sale_date"]
    sales = (
        read_table(spark, data_dir, "daily_sales")
        .drop("row_id")
        .distinct()
        .groupBy(*keys)
        .agg(
            count("*").alias("item_count"),
            count_if("onpromotion").alias("promo_count"),
            coalesce(F.sum("unit_sales"), lit(0.0)).alias("units"),
        )
    )
    transactions = (
        read_table(spark, data_dir, "store_transactions")
        .groupBy("store_nbr", col("txn_date").alias("sale_date"))
        .agg(F.sum("txn_count").alias("txn_count"))
    )
    oil_prices = read_table(spark, data_dir, "oil_prices").withColumnRenamed(
        "price_date", "sale_date"
    )
    store_days = lookup_join(
        sales.join(transactions, keys, "left"), oil_prices, ["sale_date"]
    ).select(*sales.columns, "txn_count", "oil_price")
    events, stores = (
        read_table(spark, data_dir, name)
        for name in ("holiday_events", "grocery_stores")
    )
    return with_events(store_days, events, stores)
