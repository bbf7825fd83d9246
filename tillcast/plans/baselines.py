"""Jobs that generate, blend and evaluate the baseline forecasts used to benchmark trained models."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    struct,
    when,
)

from tillcast.functions.dates import DayRange, weekly
from tillcast.functions.scales import from_log_scale
from tillcast.operators.forecasts import (
    BASELINES,
    FORECAST_CEILING,
    SUBMISSION_CEILING,
    join_forecasts_to_requests,
    bias,
    blend,
    mse,
    nwrmsle,
)
from tillcast.operators.joins import lookup_join
from tillcast.operators.series import SALE_KEYS, SERIES_KEYS, with_item_class
from tillcast.plans.inputs import (
    EARLY_BOOSTED_SCHEDULE,
    EARLY_VALIDATION_CUTOFF,
    ITEMS,
    SALES_PERIOD,
    STORES,
    VALIDATION_CUTOFF,
    read_baselines,
)
from tillcast.plans.outputs import publish_forecast, publish_submission
from tillcast.sources.tables import read_table
from tillcast.sources.workspace import materialize, new_scratch_path

BACKTEST_CUTOFFS = weekly(EARLY_BOOSTED_SCHEDULE.train[0], 10)

SHORT_AND_LONG = {"log_short": "weekday_4", "log_long": "weekday_20"}

# Fallback levels, in priority order. A request with no matching series gets the first available mean forecast.
STAND_INS = {"item": "item_nbr", "class": "item_class"}

# Scores within this tolerance are treated as tied.
SCORE_TOLERANCE = 1e-9


def forecast_weekday_baseline(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date = VALIDATION_CUTOFF,
    period: DayRange = SALES_PERIOD,
    output_dir: str | None = None,
) -> DataFrame:
    """Forecast 16 days using the mean of the last four values for each weekday, and publish unit sales as CSV."""
    baselines = read_baselines(
        spark, data_dir, period, [cutoff], predicted_log="weekday_4"
    )
    units = from_log_scale(col("predicted_log"), FORECAST_CEILING).alias("unit_sales")
    forecast = materialize(
        baselines.select(*SERIES_KEYS, "horizon", "sale_date", "predicted_log", units),
        "forecast",
    )
    publish_forecast(
        forecast, output_dir or new_scratch_path(spark, "weekday_baseline"), "forecast"
    )
    return forecast


def forecast_blend_submission(
    spark: SparkSession,
    data_dir: str,
    *,
    short_share: float = 0.5,
    period: DayRange = SALES_PERIOD,
    output_dir: str | None = None,
) -> DataFrame:
    """Forecast every request with a blend of the 4-week and 20-week weekday means, and publish the submission."""
    baselines = read_baselines(
        spark, data_dir, period, [period.next_day], **SHORT_AND_LONG
    )
    predictions = join_forecasts_to_requests(
        read_table(spark, data_dir, "forecast_requests"),
        baselines,
        *SHORT_AND_LONG,
        short_share,
    )
    predictions = materialize(
        predictions.select("request_id", *SHORT_AND_LONG, "unit_sales"), "answers"
    )
    publish_submission(predictions, output_dir or new_scratch_path(spark, "blend"))
    return predictions


def forecast_cold_start(
    spark: SparkSession,
    data_dir: str,
    *,
    method: str = "weekday_4",
    period: DayRange = SALES_PERIOD,
) -> DataFrame:
    """Forecast every request, falling back to group means instead of zero for items that are new to a store.

    ``source`` records which baseline was used: the request's own ``series``, the ``item`` mean, the
    ``class`` mean, or ``none``.
    """
    baselines = read_baselines(
        spark, data_dir, period, [period.next_day], ITEMS, series=method
    )
    baselines = materialize(
        baselines.select(*SALE_KEYS, "item_class", "series"), "forecast"
    )
    requests = read_table(spark, data_dir, "forecast_requests").join(
        baselines.drop("item_class"), list(SALE_KEYS), "left"
    )
    requests = with_item_class(requests, read_table(spark, data_dir, ITEMS))
    for name, key in STAND_INS.items():
        requests = lookup_join(
            requests,
            baselines.groupBy(key, "sale_date").agg(avg("series").alias(name)),
            [key, "sale_date"],
        )
    sources = ["series", *STAND_INS]
    return requests.select(
        "request_id",
        coalesce(
            *[when(col(name).isNotNull(), name) for name in sources], lit("none")
        ).alias("source"),
        coalesce(*sources).alias("predicted_log"),
        from_log_scale(coalesce(*sources), SUBMISSION_CEILING).alias("unit_sales"),
    )


def validation_mse(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoffs: Sequence[date] = (EARLY_VALIDATION_CUTOFF, VALIDATION_CUTOFF),
    method: str = "weekday_4",
    period: DayRange = SALES_PERIOD,
) -> DataFrame:
    """Compute a baseline's mean squared log error at each cutoff, per horizon and across all 16 horizons."""
    return (
        read_baselines(spark, data_dir, period, cutoffs, predicted_log=method)
        .groupBy("cutoff", "horizon")
        .agg(count("*").alias("series_count"), mse())
        .withColumn("overall_mse", avg("mse").over(Window.partitionBy("cutoff")))
    )


def validation_nwrmsle(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date = VALIDATION_CUTOFF,
    method: str = "weekday_4",
    period: DayRange = SALES_PERIOD,
) -> DataFrame:
    """Compute a baseline's primary metric: root mean squared log error, with perishable items weighted higher."""
    is_first_horizon = col("horizon") == 0
    return read_baselines(
        spark, data_dir, period, [cutoff], ITEMS, predicted_log=method
    ).agg(
        count_if(is_first_horizon).alias("series_count"),
        F.sum(when(is_first_horizon, col("weight"))).alias("weight_sum"),
        nwrmsle(),
    )


def forecast_error_by_segment(
    spark: SparkSession,
    data_dir: str,
    *,
    segments: Sequence[str] = ("item_family", "store_type"),
    cutoff: date = VALIDATION_CUTOFF,
    method: str = "weekday_4",
    period: DayRange = SALES_PERIOD,
) -> DataFrame:
    """Compute a baseline's weighted error and bias, grouped by any item or store attributes, for error analysis."""
    return (
        read_baselines(
            spark, data_dir, period, [cutoff], ITEMS, STORES, predicted_log=method
        )
        .groupBy(*segments)
        .agg(count_if(col("horizon") == 0).alias("series_count"), nwrmsle(), bias())
    )


def forecast_backtest(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoffs: Sequence[date] = BACKTEST_CUTOFFS,
    methods: Sequence[str] = tuple(BASELINES),
    period: DayRange = SALES_PERIOD,
) -> DataFrame:
    """Backtest several baselines at multiple cutoffs in a single pass over the sales data."""
    method_by_column = {f"log_{method}": method for method in methods}
    baselines = read_baselines(
        spark, data_dir, period, cutoffs, ITEMS, **method_by_column
    )
    scores = [
        struct(lit(method).alias("method"), nwrmsle(column), mse(column))
        for column, method in method_by_column.items()
    ]
    return (
        baselines.groupBy("cutoff")
        .agg(array(*scores).alias("scores"))
        .select("cutoff", inline("scores"))
    )


def blend_weight_search(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: date = VALIDATION_CUTOFF,
    short_percents: Sequence[int] = tuple(range(0, 101, 10)),
    period: DayRange = SALES_PERIOD,
) -> DataFrame:
    """Score blends of the 4-week and 20-week weekday means and flag the best; ties go to the lowest percentage."""
    scores = (
        read_baselines(spark, data_dir, period, [cutoff], ITEMS, **SHORT_AND_LONG)
        .withColumn("short_percent", explode(lit(list(short_percents))))
        .withColumn("predicted_log", blend(*SHORT_AND_LONG, col("short_percent") / 100))
        .groupBy("short_percent")
        .agg(nwrmsle())
    )
    global_window = Window.partitionBy()
    has_lowest_error = (
        col("nwrmsle") <= F.min("nwrmsle").over(global_window) + SCORE_TOLERANCE
    )
    return (
        scores.withColumn("contender", when(has_lowest_error, col("short_percent")))
        .withColumn(
            "is_best", col("short_percent") == F.min("contender").over(global_window)
        )
        .drop("contender")
    )
