"""Daily time series of log-scale sales and promotions, one row per series.

A series DataFrame has its key columns and two sparse date-to-value maps, ``sales`` and ``promo``, which omit zeros.
A series has at most one entry per calendar day of its period, so row size is bounded regardless of input size or skew.
After the single shuffle that builds it, any number of windows and cutoffs can be computed from it without another
shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    arrays_zip,
    col,
    collect_set,
    date_add,
    datediff,
    expr,
    get,
    inline,
    lit,
    map_entries,
    map_from_entries,
    map_keys,
    posexplode,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
)

from tillcast.functions import arrays
from tillcast.functions.dates import DayRange
from tillcast.functions.day_maps import add_by_key
from tillcast.functions.scales import as_flag, to_log_scale
from tillcast.operators.joins import lookup_join

SERIES_KEYS = ("store_nbr", "item_nbr")
SALE_KEYS = ("sale_date", *SERIES_KEYS)
ITEM_KEYS = ("item_nbr",)
CLASS_STORE_KEYS = ("item_class", "store_nbr")

HORIZON_DAYS = 16


def log_sales(sales: DataFrame) -> DataFrame:
    """Convert sales rows to ``log_sales`` and ``promo_flag``, both non-null and non-negative."""
    return sales.select(
        *SALE_KEYS,
        to_log_scale(col("unit_sales")).alias("log_sales"),
        as_flag(col("onpromotion")).alias("promo_flag"),
    )


def get_series_keys(sales: DataFrame, period: DayRange) -> DataFrame:
    """Return the distinct store and item pairs that have a sales row in the period."""
    return sales.filter(period.holds("sale_date")).select(*SERIES_KEYS).distinct()


def build_store_item_series(
    sales: DataFrame,
    period: DayRange,
    requests: DataFrame | None = None,
    row_filter: Column | None = None,
) -> DataFrame:
    """Build one series per store and item with a sales row in the period. ``sales`` may be a streaming DataFrame.

    ``observed`` lists the dates that have a row. If ``requests`` is given, promotions planned for the forecast horizon
    after the period are added to ``promo``; they are unioned with the sales to share one shuffle and avoid a join.

    A batch job that needs only a small subset of the rows can pass ``row_filter``. Excluded rows are treated as missing,
    but their series are still emitted. Finding those series takes a second scan, which is far cheaper than collecting
    every day.
    """
    sales = sales.filter(period.holds("sale_date"))
    df = log_sales(sales if row_filter is None else sales.filter(row_filter))
    if row_filter is not None:
        first_sale_dates = sales.groupBy(*SERIES_KEYS).agg(
            F.min("sale_date").alias("sale_date")
        )
        df = df.unionByName(first_sale_dates, allowMissingColumns=True)
    if requests is not None:
        planned_promos = requests.filter(
            DayRange.starting(period.next_day, HORIZON_DAYS).holds("sale_date")
            & col("onpromotion")
        )
        df = df.unionByName(
            planned_promos.select(*SALE_KEYS, lit(1).alias("promo_flag")),
            allowMissingColumns=True,
        )
    observed_day = when(period.holds("sale_date"), col("sale_date"))
    # Group by item first: its higher cardinality means fewer ties when the aggregation sorts the rows.
    return (
        df.groupBy("item_nbr", "store_nbr")
        .agg(
            _collect_by_day(col("log_sales")).alias("sales"),
            _collect_by_day(col("promo_flag")).alias("promo"),
            collect_set(observed_day).alias("observed"),
            F.min(observed_day).alias("first_sale_date"),
            F.max(observed_day).alias("last_sale_date"),
        )
        .filter(col("first_sale_date").isNotNull())
    )


def aggregate_series(series: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum series by day into one series per value of ``keys``.

    Each batch is aggregated both before and after the shuffle, so a group of any size is reduced map-side.
    """
    df = series.select(*keys, "sales", "promo")
    sum_batches = partial(add_by_key, keys)
    return (
        df.mapInArrow(sum_batches, df.schema)
        .repartition(*keys)
        .sortWithinPartitions(*keys)
        .mapInArrow(sum_batches, df.schema)
    )


def item_series(series: DataFrame) -> DataFrame:
    """Return one series per item, summed across stores."""
    return aggregate_series(series, ITEM_KEYS)


def with_item_class(df: DataFrame, items: DataFrame) -> DataFrame:
    """Add the ``item_class`` of each row's item, null where unknown."""
    return lookup_join(df, items.select("item_nbr", "item_class"), ITEM_KEYS)


def class_store_series(series: DataFrame) -> DataFrame:
    """Return one series per ``item_class`` and store, excluding series with a null class."""
    return aggregate_series(
        series.filter(col("item_class").isNotNull()), CLASS_STORE_KEYS
    )


def dense_sales(span: DayRange) -> Column:
    """Return a series' sales as a zero-filled array with one element per day of ``span``."""
    return expr(arrays.to_dense_array("sales", span, "0D"))


def dense_promo(span: DayRange) -> Column:
    """Return a series' promotion counts as a zero-filled array with one element per day of ``span``."""
    return expr(arrays.to_dense_array("promo", span, "0"))


def explode_daily_rows(
    series: DataFrame, keys: Sequence[str], span: DayRange, **columns: Column
) -> DataFrame:
    """Explode arrays that cover ``span`` into one row per series and ``sale_date``."""
    return (
        series.select(*keys, *[values.alias(name) for name, values in columns.items()])
        .select(*keys, posexplode(arrays_zip(*columns)).alias("offset", "day"))
        .select(
            *keys, date_add(lit(span.first), col("offset")).alias("sale_date"), "day.*"
        )
    )


def densify_sales(series: DataFrame, span: DayRange) -> DataFrame:
    """Return ``log_sales`` per store, item and day, with ``observed`` to distinguish reported zeros from gaps."""
    observed = expr(
        arrays.to_dense_array(
            "map_from_arrays(observed, array_repeat(true, size(observed)))",
            span,
            "false",
        )
    )
    return explode_daily_rows(
        series, SERIES_KEYS, span, log_sales=dense_sales(span), observed=observed
    )


@dataclass(frozen=True)
class Timespan:
    """A sequence of ``count`` dates, ``step`` days apart, starting ``days_before`` days before an anchor date."""

    name: str
    days_before: int
    count: int
    step: int = 1

    def __post_init__(self) -> None:
        if self.count < 1 or self.step < 1:
            raise ValueError("A timespan needs a positive count and step.")

    def dates(self, anchor: date) -> list[date]:
        return [
            anchor + timedelta(days=index * self.step - self.days_before)
            for index in range(self.count)
        ]


def slice_timespans(
    series: DataFrame, anchor: date, timespans: Sequence[Timespan]
) -> DataFrame:
    """Return one row per series, timespan and date, with that date's ``log_sales``."""
    steps = [
        (span.name, index, day)
        for span in timespans
        for index, day in enumerate(span.dates(anchor))
    ]
    date_range = DayRange(min(day for *_, day in steps), max(day for *_, day in steps))
    step_structs = array(*[struct(*map(lit, step)) for step in steps])
    return (
        series.select(*SERIES_KEYS, dense_sales(date_range).alias("values"))
        .select(
            "*", inline(step_structs).alias("slice_name", "step_index", "sale_date")
        )
        .withColumn(
            "log_sales", get("values", datediff("sale_date", lit(date_range.first)))
        )
        .drop("values")
    )


def fit_linear_trend(series: DataFrame, period: DayRange) -> DataFrame:
    """Fit a least-squares line to each series over every day of the period, with day 0 at its start.

    Days with zero sales contribute nothing to the two data-dependent sums, so the series is never densified.
    """
    num_days = len(period)
    mean_day = (num_days - 1) / 2
    day_sum_squares = num_days * (num_days * num_days - 1) / 12
    sum_products = aggregate(
        map_entries("sales"),
        lit(0.0),
        lambda acc, entry: acc
        + (datediff(entry.key, lit(period.first)) - mean_day) * entry.value,
    )
    fitted_df = series.select(
        *SERIES_KEYS,
        (sum_products / day_sum_squares if num_days > 1 else lit(0.0)).alias("slope"),
        (expr(arrays.total("map_values(sales)")) / num_days).alias("level"),
    )
    return fitted_df.select(
        *SERIES_KEYS,
        "slope",
        (col("level") - col("slope") * mean_day).alias("intercept"),
        (col("level") + col("slope") * mean_day).alias("trend_end"),
    )


def build_trading_calendars(sales: DataFrame, period: DayRange) -> DataFrame:
    """Return each store's cumulative count of trading days (days with a sales row) as ``traded_before``.

    The array holds the count before each day of the period, followed by the total.
    """
    days = sequence(lit(period.first), lit(period.next_day))
    traded_before = transform(
        days, lambda day: size(F.filter("reported", lambda sale_date: sale_date < day))
    )
    sales = sales.filter(period.holds("sale_date"))
    store_dates = sales.groupBy("store_nbr").agg(
        collect_set("sale_date").alias("reported")
    )
    return store_dates.select("store_nbr", traded_before.alias("traded_before"))


def find_unlikely_gaps(
    series: DataFrame, calendars: DataFrame, period: DayRange, max_probability: float
) -> DataFrame:
    """Find gaps after a sale whose probability, given the series' sale rate, is below ``max_probability``.

    A gap ends before the next sale, or is still ``ongoing`` when the period ends. Only the store's trading days count
    towards the probability; the rest are reported as ``closed_days``. ``sale_rate`` is the fraction of trading days
    with a sale, starting from the series' first sale.
    """

    def count_trading_days(start_date: Column, end_date: Column) -> Column:
        start, end = (
            datediff(day, lit(period.first)) for day in (start_date, end_date)
        )
        return get("traded_before", end + 1) - get("traded_before", start)

    sale_rate = try_divide(
        size("sales"), count_trading_days(col("fenced")[0], lit(period.last))
    )
    gap_days = datediff("gap_end", "gap_start") + 1
    gap_trading_days = count_trading_days(col("gap_start"), col("gap_end"))
    return (
        lookup_join(series, calendars, ["store_nbr"], "inner")
        .withColumn(
            "fenced", array_append(sort_array(map_keys("sales")), period.next_day)
        )
        .select(
            *SERIES_KEYS,
            "traded_before",
            sale_rate.alias("sale_rate"),
            inline(expr(arrays.find_date_gaps("fenced"))),
        )
        .filter(F.pow(1 - col("sale_rate"), gap_trading_days) < max_probability)
        .withColumns({"gap_days": gap_days, "closed_days": gap_days - gap_trading_days})
        .withColumn("ongoing", col("gap_end") == period.last)
        .drop("traded_before")
    )


def _collect_by_day(value: Column) -> Column:
    """Collect a group's positive values into a map keyed by date. ``collect_set`` deduplicates before the shuffle.

    Conflicting values for one day fail the job with a duplicate map key error rather than being resolved
    nondeterministically.
    """
    return map_from_entries(collect_set(when(value > 0, struct("sale_date", value))))
