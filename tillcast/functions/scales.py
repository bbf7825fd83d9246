"""Conversions between units sold and the log scale used by all forecasts."""

from pyspark.sql import Column
from pyspark.sql.functions import expm1, greatest, least, lit, log1p, when

# Errors on perishable items are weighted 25% higher than errors on other items.
PERISHABLE_WEIGHT = 1.25


def to_log_scale(units: Column) -> Column:
    """Return ``ln(1 + units)`` for positive sales, and 0 for returns, zero sales and nulls."""
    return when(units > 0, log1p(units)).otherwise(0.0)


def from_log_scale(log_value: Column, max_units: float) -> Column:
    """Invert the log transform and clip to ``[0, max_units]``. A null forecast becomes 0 units."""
    return least(greatest(expm1(log_value), lit(0.0)), lit(float(max_units)))


def as_flag(condition: Column) -> Column:
    """Return 1 where the condition is true, and 0 where it is false or null."""
    return when(condition, 1).otherwise(0)


def sample_weight(perishable: Column) -> Column:
    """Return a series' weight for training and scoring; unknown items are treated as non-perishable."""
    return when(perishable == 1, PERISHABLE_WEIGHT).otherwise(1.0)
