"""Cutoff schedules: the as-of dates for model training, validation and inference."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    expr,
    inline,
    lit,
    struct,
    when,
)

from tillcast.operators.features import STAT_WINDOWS
from tillcast.operators.series import HORIZON_DAYS

TRAIN = "train"
VALIDATION = "validation"
TEST = "test"


@dataclass(frozen=True)
class Schedule:
    """The cutoffs of one model run. Features look back from a cutoff, and targets start on it."""

    train: Sequence[date] = ()
    validation: date | None = None
    test: date | None = None

    def __post_init__(self) -> None:
        if len(self.cutoffs) != len(set(self.cutoffs)):
            raise ValueError("A cutoff may appear only once in a schedule.")

    @property
    def splits(self) -> list[tuple[date, str]]:
        """All cutoffs, each paired with its split name."""
        held_out = [(self.validation, VALIDATION), (self.test, TEST)]
        return [(cutoff, TRAIN) for cutoff in self.train] + [
            entry for entry in held_out if entry[0] is not None
        ]

    @property
    def cutoffs(self) -> tuple[date, ...]:
        return tuple(cutoff for cutoff, _ in self.splits)

    def select(self, df: DataFrame) -> DataFrame:
        """Filter to this schedule's cutoffs, add a ``split`` column and set the target ``y`` to null for test rows."""
        split = coalesce(
            *[when(col("cutoff") == cutoff, name) for cutoff, name in self.splits]
        )
        return (
            df.filter(col("cutoff").isin(*self.cutoffs))
            .withColumn("split", split)
            .withColumn("y", when(col("split") != TEST, col("y")))
        )

    def reaches_past(self, day: date) -> bool:
        """Return whether any cutoff's forecast horizon extends beyond ``day``."""
        return any((day - cutoff).days < HORIZON_DAYS - 1 for cutoff in self.cutoffs)

    def leaking_cutoffs(self) -> list[date]:
        """Return the training cutoffs whose targets reach the validation cutoff, biasing the validation error low."""
        if self.validation is None:
            return []
        return [
            cutoff
            for cutoff in self.train
            if (self.validation - cutoff).days < HORIZON_DAYS
        ]


def compute_cutoff_coverage(
    sales: DataFrame, keys: Sequence[str], cutoffs: Sequence[date], suffix: str
) -> DataFrame:
    """Per cutoff, count the distinct ``keys`` that have a row in the feature window and in the label window.

    The counts are named ``history_<suffix>`` and ``label_<suffix>``. Each key is aggregated to one flag per window, so
    the sales are scanned once and never exploded per cutoff.
    """
    cutoffs = sorted(set(cutoffs))
    windows = {"history": (-max(STAT_WINDOWS), -1), "label": (0, HORIZON_DAYS - 1)}
    flags = [
        expr(
            f"max(sale_date BETWEEN DATE '{cutoff}' + {start} AND DATE '{cutoff}' + {end}) AS {name}_{index}"
        )
        for index, cutoff in enumerate(cutoffs)
        for name, (start, end) in windows.items()
    ]
    counts = [
        struct(
            lit(cutoff).alias("cutoff"),
            *[
                count_if(f"{name}_{index}").alias(f"{name}_{suffix}")
                for name in windows
            ],
        )
        for index, cutoff in enumerate(cutoffs)
    ]
    return (
        sales.groupBy(*keys)
        .agg(*flags)
        .agg(array(*counts).alias("counts"))
        .select(inline("counts"))
    )
