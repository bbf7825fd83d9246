"""Baseline forecasts and forecast post-processing: exploding by horizon, blending, scoring and joining to requests.

A forecast is an array of ``HORIZON_DAYS`` log-scale values on a row that has a ``cutoff``.
"""

from collections.abc import Iterable, Mapping, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    avg,
    coalesce,
    col,
    date_add,
    expr,
    greatest,
    least,
    lit,
    posexplode,
    sqrt,
    try_divide,
)

from tillcast.functions.dates import DayRange
from tillcast.functions.scales import from_log_scale
from tillcast.operators.features import (
    LAGS,
    WEEKDAY,
    WEEKDAY_WEEKS,
    WINDOW_STATS,
    slice_at_cutoffs,
    weekday_mean_name,
    with_features,
)
from tillcast.operators.series import HORIZON_DAYS, SALE_KEYS

# Maximum predicted units per item, store and day, for submissions and for all other forecasts respectively.
SUBMISSION_CEILING = 900
FORECAST_CEILING = 1000


class Baseline(NamedTuple):
    """A baseline's lookback length in days, and the feature used as its prediction at each horizon."""

    lookback_days: int
    features: Sequence[str]


BASELINES = {
    "last_day": Baseline(1, ["day_1"] * HORIZON_DAYS),
    "mean_14": Baseline(14, ["mean_14"] * HORIZON_DAYS),
    **{
        f"weekday_{weeks}": Baseline(
            7 * weeks,
            [weekday_mean_name(weeks, horizon) for horizon in range(HORIZON_DAYS)],
        )
        for weeks in WEEKDAY_WEEKS
    },
}


def baseline_forecast(method: str) -> Column:
    """Return the forecast array for one of the ``BASELINES``. The DataFrame must have that baseline's features."""
    return expr(f"array({', '.join(BASELINES[method].features)})")


def to_forecast_array(values_by_horizon: Mapping[int, Column]) -> Column:
    """Combine per-horizon values into a forecast array, with null for any missing horizon."""
    return array(
        *[
            values_by_horizon.get(horizon, lit(None).cast("double"))
            for horizon in range(HORIZON_DAYS)
        ]
    )


def explode_by_horizon(df: DataFrame, **forecasts: Column) -> DataFrame:
    """Explode forecast arrays into one row per ``horizon`` and ``sale_date``, with one column per array.

    A null array, such as the targets for future dates, produces null values instead of dropping the rows.
    """
    zipped = arrays_zip(
        *[coalesce(values, array()).alias(name) for name, values in forecasts.items()]
    )
    return (
        df.select("*", posexplode(zipped).alias("horizon", "_day"))
        .select("*", date_add("cutoff", "horizon").alias("sale_date"), "_day.*")
        .drop("_day")
    )


def get_required_day_range(cutoffs: Sequence[date], methods: Iterable[str]) -> DayRange:
    """Return the date range needed to compute and score the named baselines at these cutoffs."""
    lookback = max(BASELINES[method].lookback_days for method in methods)
    return DayRange(min(cutoffs), max(cutoffs)).widened(
        before=lookback, after=HORIZON_DAYS - 1
    )


def compute_daily_baselines(
    series: DataFrame, cutoffs: Sequence[date], /, **methods: str
) -> DataFrame:
    """Return one row per series, cutoff and horizon, with ``actual_log`` and a column for each named baseline."""
    features_df = with_features(
        slice_at_cutoffs(series, cutoffs), WINDOW_STATS, LAGS, WEEKDAY
    )
    forecasts = {name: baseline_forecast(method) for name, method in methods.items()}
    return explode_by_horizon(features_df, actual_log=col("future_sales"), **forecasts)


def blend(first: str, second: str, first_weight: float | Column = 0.5) -> Column:
    """Return the weighted average of two log-scale forecasts, or null if either is null."""
    return first_weight * col(first) + (1 - first_weight) * col(second)


def optimal_blend_weight(first: str, second: str) -> Column:
    """Return the blend weight of ``first`` in [0, 1] that minimises weighted squared error; 0.5 if all weights tie."""
    diff = col(first) - col(second)
    weight = col("weight")
    unclipped = try_divide(
        F.sum(weight * diff * (col("actual_log") - col(second))),
        F.sum(weight * diff * diff),
    )
    return least(greatest(coalesce(unclipped, lit(0.5)), lit(0.0)), lit(1.0))


def join_forecasts_to_requests(
    requests: DataFrame,
    daily_forecasts: DataFrame,
    first: str,
    second: str,
    first_weight: float,
) -> DataFrame:
    """Left join two forecasts to the requests on store, item and date, and add their blend as ``unit_sales``."""
    joined_df = requests.join(
        daily_forecasts.select(*SALE_KEYS, first, second), list(SALE_KEYS), "left"
    )
    return joined_df.withColumn(
        "unit_sales",
        from_log_scale(blend(first, second, first_weight), SUBMISSION_CEILING),
    )


def weighted_mean(value: Column) -> Column:
    return try_divide(F.sum(value * col("weight")), F.sum("weight"))


def squared_error(forecast: str = "predicted_log") -> Column:
    error = col("actual_log") - col(forecast)
    return error * error


def mse(forecast: str = "predicted_log") -> Column:
    """Return the unweighted mean squared error on the log scale."""
    return avg(squared_error(forecast)).alias("mse")


def nwrmsle(forecast: str = "predicted_log") -> Column:
    """Return the normalised weighted root mean squared logarithmic error."""
    return sqrt(weighted_mean(squared_error(forecast))).alias("nwrmsle")


def bias(forecast: str = "predicted_log") -> Column:
    """Return the weighted mean error on the log scale. Positive values indicate over-forecasting."""
    return weighted_mean(col(forecast) - col("actual_log")).alias("bias")
