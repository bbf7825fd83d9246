"""Time-window features of a series as of a cutoff date.

``slice_at_cutoffs`` produces one row per series and cutoff, holding the surrounding days as fixed-length arrays, oldest
day first. A ``FeatureBlock`` then computes its features from that row. Both steps are narrow transformations, so adding
cutoffs or features never adds a shuffle, and Catalyst prunes every feature that a job does not select.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import datediff, explode, expr, lit, sequence, substring

from tillcast.functions import arrays
from tillcast.functions.dates import DayRange
from tillcast.operators.series import HORIZON_DAYS, dense_promo, dense_sales

# Window lengths in days, except for the same-weekday means, which are in weeks.
STAT_WINDOWS = (3, 7, 14, 30, 60, 140)
PRESENCE_WINDOWS = (7, 14, 30, 60, 140)
PAST_PROMO_WINDOWS = (14, 60, 140)
PLANNED_PROMO_WINDOWS = (3, 7, 14)
WEEKDAY_WEEKS = (4, 20)
LAG_DAYS = 15
SHIFT_DAYS = 7
DAILY_DECAY = 0.9

LOOKBACK_DAYS = max(STAT_WINDOWS) + SHIFT_DAYS

# Non-overlapping segments of the lookback period, split at every boundary of a shifted or unshifted window.
WINDOW_SEGMENTS = list(
    pairwise(
        sorted(
            {shift + days for shift in (0, SHIFT_DAYS) for days in (0, *STAT_WINDOWS)}
        )
    )
)


def get_cutoff_span(cutoffs: Sequence[date]) -> DayRange:
    """Return the date range needed to compute the features and targets for these cutoffs."""
    if not cutoffs:
        raise ValueError("At least one cutoff is needed.")
    return DayRange(min(cutoffs), max(cutoffs)).widened(
        before=LOOKBACK_DAYS, after=HORIZON_DAYS - 1
    )


def slice_at_cutoffs(series: DataFrame, cutoffs: Sequence[date]) -> DataFrame:
    """Slice each series into lookback and horizon arrays, with one row per series and cutoff.

    ``past_sales`` and ``past_promo`` hold the ``LOOKBACK_DAYS`` before the cutoff, and the matching ``_marks`` columns
    are bitstrings that flag the non-zero days. ``future_sales`` and ``future_promo`` hold the ``HORIZON_DAYS`` starting
    at the cutoff. Days outside the series' date range are zero-filled.
    """
    cutoffs = sorted(set(cutoffs))
    span = get_cutoff_span(cutoffs)
    position = datediff("cutoff", lit(span.first)) + 1
    return (
        series.withColumns({"sales": dense_sales(span), "promo": dense_promo(span)})
        .withColumns(
            {
                "sales_marks": expr(arrays.to_bitstring("sales")),
                "promo_marks": expr(arrays.to_bitstring("promo")),
            }
        )
        .withColumn("cutoff", explode(lit(cutoffs)))
        .withColumns(
            {
                "past_sales": F.slice("sales", position - LOOKBACK_DAYS, LOOKBACK_DAYS),
                "past_promo": F.slice("promo", position - LOOKBACK_DAYS, LOOKBACK_DAYS),
                "past_sales_marks": substring(
                    "sales_marks", position - LOOKBACK_DAYS, LOOKBACK_DAYS
                ),
                "past_promo_marks": substring(
                    "promo_marks", position - LOOKBACK_DAYS, LOOKBACK_DAYS
                ),
                "future_sales": F.slice("sales", position, HORIZON_DAYS),
                "future_promo": F.slice("promo", position, HORIZON_DAYS),
            }
        )
        .drop("sales", "promo", "sales_marks", "promo_marks")
    )


def compute_rolling_features(
    series: DataFrame, keys: Sequence[str], cutoffs: DayRange
) -> DataFrame:
    """Compute a small set of rolling features for every day in ``cutoffs``.

    Consecutive windows mostly overlap, so the longer means reuse ten-day partial sums computed once per series.
    """
    lookback = max(STAT_WINDOWS)
    span = cutoffs.widened(before=lookback)
    ten_day_sum = arrays.sum_expressions(
        f"days[start + {offset}]" for offset in range(10)
    )

    def build_mean_expr(sums_column: str, step: int, days: int) -> str:
        total = arrays.sum_expressions(
            f"{sums_column}[today - {lag}]" for lag in range(step, days + 1, step)
        )
        return f"{total} / {days} AS mean_{days}"

    return (
        series.select(*keys, dense_sales(span).alias("days"))
        .withColumn(
            "tens",
            expr(f"transform(sequence(0, size(days) - 10), start -> {ten_day_sum})"),
        )
        .withColumn("today", explode(sequence(lit(lookback), lit(len(span) - 1))))
        .selectExpr(
            *keys,
            f"DATE '{span.first}' + today AS cutoff",
            build_mean_expr("days", 1, 7),
            build_mean_expr("tens", 10, 30),
            build_mean_expr("tens", 10, 140),
            "array_max(slice(days, today - 29, 30)) AS max_30",
            f"{arrays.sorted_median('sort_array(slice(days, today - 6, 7))', 7)} AS median_7",
            "days[today - 1] - days[today - 8] AS week_change",
        )
    )


@dataclass(frozen=True)
class FeatureBlock:
    """A group of related features, defined as SQL expressions over the arrays from ``slice_at_cutoffs``.

    ``shared`` lists layers of intermediate columns used by several features, so that each is computed once per row.
    """

    name: str
    features: Mapping[str, str]
    shared: Sequence[Mapping[str, str]] = ()

    def as_array(self, prefix: str = "") -> Column:
        """Combine the block's columns, which must already be on the DataFrame, into one array in definition order."""
        return expr(f"array({', '.join(self.features)})").alias(prefix + self.name)


def with_features(df: DataFrame, *blocks: FeatureBlock) -> DataFrame:
    """Add one column per feature to a DataFrame produced by ``slice_at_cutoffs``."""
    input_columns = df.columns
    for depth in range(max(len(block.shared) for block in blocks)):
        layers = [block.shared[depth] for block in blocks if depth < len(block.shared)]
        df = df.selectExpr("*", *_to_select_exprs(layers))
    return df.selectExpr(
        *input_columns, *_to_select_exprs([block.features for block in blocks])
    )


def _to_select_exprs(layers: Sequence[Mapping[str, str]]) -> list[str]:
    return [f"{sql} AS {name}" for name, sql in reduce(or_, layers).items()]


def _trailing_slice(column: str, days: int, skip: int = 0) -> str:
    """Return SQL for the last ``days`` elements of a lookback array, after skipping the ``skip`` most recent."""
    return f"slice({column}, {LOOKBACK_DAYS - skip - days + 1}, {days})"


def _element_at_lag(column: str, lag: int) -> str:
    """Return SQL for the array element ``lag`` days before the cutoff."""
    return f"{column}[{LOOKBACK_DAYS - lag}]"


def _build_window_stats_block(name: str, skip: int, suffix: str) -> FeatureBlock:
    """Build the summary statistics features for each of the ``STAT_WINDOWS``.

    Higher-order functions are the bottleneck, so each of the ``WINDOW_SEGMENTS`` is aggregated once and the windows
    combine those partial aggregates.
    """
    slices = {}
    aggregates = {}
    moments = {}
    features = {}
    for start, end in WINDOW_SEGMENTS:
        slices[f"_piece_{end}"] = _trailing_slice("past_sales", end - start, start)
        aggregates[f"_mean_{end}"] = f"{arrays.total(f'_piece_{end}')} / {end - start}"
        aggregates[f"_decayed_{end}"] = arrays.decayed_sum(f"_piece_{end}", DAILY_DECAY)
        moments[f"_spread_{end}"] = arrays.squared_distance(
            f"_piece_{end}", f"_mean_{end}"
        )
    for days in STAT_WINDOWS:
        segments = [
            (start, end)
            for start, end in WINDOW_SEGMENTS
            if skip <= start < skip + days
        ]
        sorted_column, mean_column = (
            f"_ordered_{days}{suffix}",
            f"_window_mean_{days}{suffix}",
        )
        aggregates[sorted_column] = (
            f"sort_array({_trailing_slice('past_sales', days, skip)})"
        )
        moments[mean_column] = (
            arrays.sum_expressions(
                f"{end - start} * _mean_{end}" for start, end in segments
            )
            + f" / {days}"
        )
        sum_of_squares = arrays.sum_expressions(
            f"_spread_{end} + {end - start} * pow(_mean_{end} - {mean_column}, 2)"
            for start, end in segments
        )
        decayed_sum = arrays.sum_expressions(
            f"{DAILY_DECAY ** (start - skip)}D * _decayed_{end}"
            for start, end in segments
        )
        net_change = f"{_element_at_lag('past_sales', skip + 1)} - {_element_at_lag('past_sales', skip + days)}"
        features |= {
            f"mean_{days}{suffix}": mean_column,
            f"median_{days}{suffix}": arrays.sorted_median(sorted_column, days),
            f"min_{days}{suffix}": f"{sorted_column}[0]",
            f"max_{days}{suffix}": f"{sorted_column}[{days - 1}]",
            f"std_{days}{suffix}": f"sqrt({sum_of_squares} / {days - 1})",
            f"diff_{days}_mean{suffix}": f"({net_change}) / {days - 1}",
            f"mean_{days}_decay{suffix}": decayed_sum,
        }
    return FeatureBlock(name, features, (slices, aggregates, moments))


def _build_occurrence_features(
    kind: str, window_name: str, bitstring: str, days: int
) -> dict[str, str]:
    """Build features for the count, last occurrence and first occurrence of set bits in a bitstring's last ``days``."""
    # Cast to binary for direct byte slicing; substring on a string scans character by character.
    window_bits = f"CAST(substring(CAST({bitstring} AS binary), {-days}) AS string)"
    return {
        f"has_{kind}_days_in_{window_name}": arrays.count_set_bits(window_bits),
        f"last_has_{kind}_day_in_{window_name}": arrays.last_set_bit_age(
            bitstring, days
        ),
        f"first_has_{kind}_day_in_{window_name}": arrays.first_set_bit_age(
            window_bits, days
        ),
    }


def _build_presence_block() -> FeatureBlock:
    features = {}
    for days in PRESENCE_WINDOWS:
        for kind in ("sales", "promo"):
            features |= _build_occurrence_features(
                kind, f"last_{days}", f"past_{kind}_marks", days
            )
    return FeatureBlock("presence", features)


def _build_promo_block() -> FeatureBlock:
    days_after_cutoff = HORIZON_DAYS - 1
    features = {
        **{
            f"promo_sum_{days}": arrays.total(_trailing_slice("past_promo", days), "0")
            for days in PAST_PROMO_WINDOWS
        },
        **{
            f"promo_after_{days}": arrays.total(f"slice(future_promo, 2, {days})", "0")
            for days in PLANNED_PROMO_WINDOWS
        },
        **_build_occurrence_features(
            "promo",
            f"after_{days_after_cutoff}_days",
            "_planned_marks",
            days_after_cutoff,
        ),
        **{
            f"promo_m{lag}": _element_at_lag("past_promo", lag)
            for lag in range(HORIZON_DAYS, 0, -1)
        },
        **{
            f"promo_{horizon}": f"future_promo[{horizon}]"
            for horizon in range(HORIZON_DAYS)
        },
    }
    return FeatureBlock(
        "promo",
        features,
        (
            {
                "_planned_marks": arrays.to_bitstring(
                    f"slice(future_promo, 2, {days_after_cutoff})"
                )
            },
        ),
    )


def weekday_mean_name(weeks: int, horizon: int) -> str:
    """Return the name of the ``weeks``-week same-weekday mean feature for the day ``horizon`` days after the cutoff."""
    return f"mean_{weeks}_dow{horizon % 7}"


def _build_weekday_block() -> FeatureBlock:
    features = {}
    for weekday in range(7):
        for weeks in WEEKDAY_WEEKS:
            total = arrays.sum_expressions(
                _element_at_lag("past_sales", 7 * week - weekday)
                for week in range(1, weeks + 1)
            )
            features[weekday_mean_name(weeks, weekday)] = f"{total} / {weeks}"
    return FeatureBlock("weekday", features)


WINDOW_STATS = _build_window_stats_block("window_stats", skip=0, suffix="")
WINDOW_STATS_SHIFTED = _build_window_stats_block(
    "window_stats_shifted", skip=SHIFT_DAYS, suffix="_2"
)
PRESENCE = _build_presence_block()
PROMO = _build_promo_block()
LAGS = FeatureBlock(
    "lags",
    {
        f"day_{lag}": _element_at_lag("past_sales", lag)
        for lag in range(1, LAG_DAYS + 1)
    },
)
WEEKDAY = _build_weekday_block()

ALL_BLOCKS = (WINDOW_STATS, WINDOW_STATS_SHIFTED, PRESENCE, PROMO, LAGS, WEEKDAY)
