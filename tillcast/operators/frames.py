"""Build training frames with features, targets and sample weights for every series at each cutoff of a schedule."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit

from tillcast.operators.attributes import (
    ATTRIBUTE_COLUMNS,
    with_attributes,
    with_weight,
)
from tillcast.operators.features import (
    ALL_BLOCKS,
    LAGS,
    PAST_PROMO_WINDOWS,
    PROMO,
    STAT_WINDOWS,
    WEEKDAY,
    WINDOW_STATS,
    slice_at_cutoffs,
    get_cutoff_span,
    with_features,
)
from tillcast.operators.joins import lookup_join
from tillcast.operators.layout import FeatureLayout
from tillcast.operators.packed_features import block_array, packed_days, summary
from tillcast.operators.schedules import Schedule
from tillcast.operators.series import (
    CLASS_STORE_KEYS,
    HORIZON_DAYS,
    ITEM_KEYS,
    SERIES_KEYS,
    class_store_series,
    item_series,
)
from tillcast.sources.workspace import materialize

ROW_KEYS = (*SERIES_KEYS, "cutoff", "split")

ITEM_PREFIX = "item_"
CLASS_STORE_PREFIX = "store_class_"

# Store and item numbers are also features. They are copied to separate columns so that scaling does not alter the keys.
KEY_FEATURES = {"store_nbr_scaled": "store_nbr", "item_nbr_scaled": "item_nbr"}

BASIC_LAYOUT = FeatureLayout(
    {
        "day_1": None,
        **dict.fromkeys(f"mean_{days}" for days in STAT_WINDOWS),
        **dict.fromkeys(f"promo_sum_{days}" for days in PAST_PROMO_WINDOWS),
        **dict.fromkeys(WEEKDAY.features),
        "promo_ahead": [f"promo_{horizon}" for horizon in range(HORIZON_DAYS)],
    }
)

_BLOCK_ARRAYS = {
    prefix + block.name: [prefix + feature for feature in block.features]
    for prefix in ("", ITEM_PREFIX, CLASS_STORE_PREFIX)
    for block in ALL_BLOCKS
}
MULTIGRAIN_LAYOUT = FeatureLayout(
    {**_BLOCK_ARRAYS, **dict.fromkeys(ATTRIBUTE_COLUMNS), **dict.fromkeys(KEY_FEATURES)}
)
UNSCALED_LAYOUT = FeatureLayout(
    {**_BLOCK_ARRAYS, **dict.fromkeys(ATTRIBUTE_COLUMNS), **dict.fromkeys(SERIES_KEYS)}
)


def compute_grain_features(
    series: DataFrame, keys: Sequence[str], cutoffs: Sequence[date], prefix: str = ""
) -> DataFrame:
    """Compute all features for each series and cutoff, as one array per block. ``keys`` are the columns to keep."""
    features_df = with_features(slice_at_cutoffs(series, cutoffs), *ALL_BLOCKS)
    return features_df.select(
        *keys, "cutoff", *[block.as_array(prefix) for block in ALL_BLOCKS]
    )


def build_basic_frame(
    series: DataFrame, items: DataFrame, schedule: Schedule
) -> DataFrame:
    """Build a training frame with the ``BASIC_LAYOUT`` features, targets ``y`` and sample ``weight``."""
    df = slice_at_cutoffs(with_weight(series, items), schedule.cutoffs)
    df = with_features(df, WINDOW_STATS, PROMO, LAGS, WEEKDAY)
    df = df.withColumnsRenamed({"future_promo": "promo_ahead", "future_sales": "y"})
    return schedule.select(df).select(*ROW_KEYS, *BASIC_LAYOUT.columns, "y", "weight")


def build_multigrain_frame(
    series: DataFrame, items: DataFrame, stores: DataFrame, schedule: Schedule
) -> DataFrame:
    """Build a training frame with features at the store-item, item and class-store grains, plus attributes and targets.

    Only daily values are shuffled and materialized: one row per series, holding all three grains. The features are many
    times larger and are recomputed whenever the frame is read, so a multi-pass job does not need to persist it.
    """
    cutoffs = sorted(schedule.cutoffs)
    span = get_cutoff_span(cutoffs)
    series = materialize(
        with_attributes(series.select(*SERIES_KEYS, "sales", "promo"), items, stores),
        "series",
    )
    # Join the item grain last, so that series sharing the same item-level daily values are co-located.
    grains = {
        CLASS_STORE_PREFIX: (class_store_series, CLASS_STORE_KEYS),
        ITEM_PREFIX: (item_series, ITEM_KEYS),
    }
    day_columns = {prefix: f"{prefix}days" for prefix in ("", *grains)}
    df = series.select(
        *SERIES_KEYS, *ATTRIBUTE_COLUMNS, "weight", packed_days(span).alias("days")
    )
    for prefix, (aggregate_fn, keys) in grains.items():
        grain_df = aggregate_fn(series).select(
            *keys, packed_days(span).alias(day_columns[prefix])
        )
        # Force a sort-merge join: Spark underestimates the size of these wide rows and must not broadcast them.
        df = lookup_join(df, grain_df.hint("merge"), keys)
    df = materialize(df, "grain_days").withColumn("cutoff", explode(lit(cutoffs)))
    df = df.withColumns(
        {column: summary(column, span) for column in day_columns.values()}
    )
    blocks = {
        prefix + block.name: block_array(day_columns[prefix], block)
        for prefix in day_columns
        for block in ALL_BLOCKS
    }
    df = df.withColumns({**blocks, "y": col("days.future_sales")})
    return schedule.select(df).select(
        *ROW_KEYS, *_BLOCK_ARRAYS, *ATTRIBUTE_COLUMNS, "y", "weight"
    )


def with_key_features(df: DataFrame) -> DataFrame:
    """Add the ``KEY_FEATURES`` columns to a multi-grain frame so that it matches ``MULTIGRAIN_LAYOUT``."""
    return df.withColumns({feature: col(key) for feature, key in KEY_FEATURES.items()})
