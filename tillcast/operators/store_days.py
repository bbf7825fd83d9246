"""Sales by store and calendar day: distinct day counts, date gaps and public events."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    bit_count,
    bit_or,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    count_if,
    datediff,
    explode,
    expr,
    inline,
    lit,
    shiftright,
    size,
    sort_array,
    unix_date,
)

from tillcast.functions import arrays
from tillcast.operators.joins import lookup_join
from tillcast.operators.series import SERIES_KEYS

# Maps each non-national event locale to the store column that ``locale_name`` is joined on.
EVENT_LOCALE_COLUMNS = {"Regional": "state_name", "Local": "city"}
NATIONAL_LOCALE = "National"


def compute_series_counts(sales: DataFrame, **conditions: Column) -> DataFrame:
    """Per store and item, count the ``rows``, the distinct ``days`` and the rows that match each named condition.

    Days are encoded in 64-bit bitmaps, so they are deduplicated map-side and far less data is shuffled than for a
    ``count(DISTINCT ...)``.
    """
    epoch_day = unix_date("sale_date")
    count_conditions = {"rows": lit(True), **conditions}
    return (
        sales.groupBy(*SERIES_KEYS, shiftright(epoch_day, 6))
        .agg(
            bit_or(
                call_function(
                    "shiftleft", lit(1).cast("bigint"), epoch_day.bitwiseAND(63)
                )
            ).alias("day_bits"),
            *[
                count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            ],
        )
        .groupBy(*SERIES_KEYS)
        .agg(
            F.sum(bit_count("day_bits")).alias("days"),
            *[F.sum(name).alias(name) for name in count_conditions],
        )
    )


def find_calendar_gaps(sales: DataFrame) -> DataFrame:
    """Find each store's runs of missing dates between the first and last date of the whole table.

    ``chain_wide_days`` counts the days in a gap on which no store reported. The per-store and chain-wide date sets are
    both bounded in size by the number of calendar days.
    """
    store_dates = sales.groupBy("store_nbr").agg(
        sort_array(collect_set("sale_date")).alias("days")
    )
    chain_days = (
        store_dates.select(explode("days").alias("day"))
        .agg(collect_set("day"))
        .scalar()
    )
    padded_days = concat(
        array(array_min("chain_days") - 1), "days", array(array_max("chain_days") + 1)
    )
    gap_days = datediff("gap_end", "gap_start") + 1
    reported_days = size(
        F.filter(
            "chain_days", lambda day: day.between(col("gap_start"), col("gap_end"))
        )
    )
    return (
        store_dates.withColumn("chain_days", chain_days)
        .withColumn("fenced", padded_days)
        .select(
            "store_nbr", "chain_days", inline(expr(arrays.find_date_gaps("fenced")))
        )
        .withColumns(
            {"gap_days": gap_days, "chain_wide_days": gap_days - reported_days}
        )
        .drop("chain_days")
    )


def with_events(
    store_days: DataFrame, events: DataFrame, stores: DataFrame
) -> DataFrame:
    """Add ``has_event``: whether an event was held on ``sale_date`` nationwide, or in the store's state or city."""
    observed_events = events.filter(
        ~col("transferred").eqNullSafe(True)
    ).withColumnRenamed("event_date", "sale_date")
    df = lookup_join(
        store_days,
        stores.select("store_nbr", *EVENT_LOCALE_COLUMNS.values()),
        ["store_nbr"],
    )
    for locale in (NATIONAL_LOCALE, *EVENT_LOCALE_COLUMNS):
        location_cols = (
            [col("locale_name").alias(EVENT_LOCALE_COLUMNS[locale])]
            if locale in EVENT_LOCALE_COLUMNS
            else []
        )
        locale_events = (
            observed_events.filter(col("locale") == locale)
            .select("sale_date", *location_cols)
            .distinct()
        )
        df = lookup_join(
            df, locale_events.withColumn(f"_{locale}", lit(True)), locale_events.columns
        )
    has_event = coalesce(
        *[f"_{locale}" for locale in (NATIONAL_LOCALE, *EVENT_LOCALE_COLUMNS)],
        lit(False),
    )
    return df.select(*store_days.columns, has_event.alias("has_event"))
