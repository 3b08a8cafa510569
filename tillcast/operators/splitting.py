"""Time-based splits: train, validation (tuning and calibration), and expanding-window folds.

Split boundaries are computed from the small list of distinct weeks and applied as date literals, which
allows predicate pushdown.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillcast.columns import STORE_WEEK_KEYS
from tillcast.errors import LeakageError
from tillcast.operators.panel import store_weeks, collect_distinct_weeks
from tillcast.settings import SplitSettings

WINDOWS = ["train", "tune", "calib", "test"]


def is_train(split: SplitSettings) -> Column:
    """Return whether a row is in the train window."""
    return F.col("week_end") <= split.train_cut


def is_validation(split: SplitSettings) -> Column:
    """Return whether a row is in the validation window."""
    return ~is_train(split) & (F.col("week_end") <= split.valid_end_date)


def in_split(*names: str) -> Column:
    """Return whether a row's ``split`` is one of ``names``."""
    return F.col("split").isin(*names)


def hide_validation_labels(panel: DataFrame, split: SplitSettings) -> DataFrame:
    """Return train and validation rows tagged with ``split``, with ``y`` set to null in validation.

    This prevents label leakage: features derived from ``y`` can use train labels in the first validation
    weeks, but never a validation label. The original label is kept in ``y_true`` for scoring.
    """
    return panel.where(F.col("week_end") <= split.valid_end_date).withColumns(
        {
            "split": F.when(is_train(split), "train").otherwise("valid"),
            "y_true": F.col("y"),
            "y": F.when(is_train(split), F.col("y")),
        }
    )


@dataclass(frozen=True)
class Timeline:
    """Validation weeks split into an earlier tuning period and a later one used only for interval calibration."""

    split: SplitSettings
    tune_weeks: Sequence[date]
    calib_weeks: Sequence[date]

    def __post_init__(self):
        weeks = [self.split.train_cut, *self.tune_weeks, *self.calib_weeks]
        if weeks != sorted(set(weeks)):
            raise LeakageError(
                "Training, tuning and calibration weeks must be disjoint and in that order."
            )

    @classmethod
    def of(cls, panel: DataFrame, split: SplitSettings) -> "Timeline":
        """Split the panel's validation weeks, rounding the number of calibration weeks up."""
        weeks = collect_distinct_weeks(panel.where(is_validation(split)))
        n_tune = len(weeks) - math.ceil(
            len(weeks) * Fraction(str(split.calibration_share))
        )
        return cls(split, weeks[:n_tune], weeks[n_tune:])

    def is_calibration(self) -> Column:
        """Return whether a panel row is in the calibration window."""
        return _in_week_range(self.calib_weeks)

    def window(self) -> Column:
        """Label a panel row as ``train``, ``tune`` or ``calib``, or null if it is after the validation window."""
        window_name = F.when(is_train(self.split), "train").when(
            _in_week_range(self.tune_weeks), "tune"
        )
        return window_name.when(self.is_calibration(), "calib")


def _in_week_range(weeks: Sequence[date]) -> Column:
    return F.col("week_end").between(weeks[0], weeks[-1]) if weeks else F.lit(False)


def summarize_windows(
    panel: DataFrame, requests: DataFrame, timeline: Timeline
) -> DataFrame:
    """Summarize each non-empty window: size, date range, gap from the previous window and overlapping store-weeks."""
    history_df = panel.select(*STORE_WEEK_KEYS, timeline.window().alias("split")).where(
        F.col("split").isNotNull()
    )
    test_df = store_weeks(requests).join(history_df, STORE_WEEK_KEYS, "left")
    combined_df = history_df.withColumn("seen", F.lit(False)).unionByName(
        test_df.withColumns(
            {"seen": F.col("split").isNotNull(), "split": F.lit("test")}
        )
    )
    window_stats = combined_df.groupBy("split").agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("store").alias("n_stores"),
        F.count_distinct("week_end").alias("n_weeks"),
        F.min("week_end").alias("first_week"),
        F.max("week_end").alias("last_week"),
        F.count_if("seen").alias("n_overlap"),
    )
    split_order = Window.orderBy(F.array_position(F.lit(WINDOWS), F.col("split")))
    gap_days = F.datediff("first_week", F.lag("last_week").over(split_order))
    in_order = F.coalesce(gap_days > 0, F.lit(True))
    return window_stats.select(
        *window_stats.columns[:-1],
        gap_days.alias("gap_days"),
        in_order.alias("in_order"),
        "n_overlap",
    )


@dataclass(frozen=True)
class Fold:
    """A walk-forward fold that trains through ``cut_week`` and tests on the following weeks."""

    number: int
    cut_week: date
    first_test_week: date
    last_test_week: date

    def __post_init__(self):
        if not self.cut_week < self.first_test_week <= self.last_test_week:
            raise LeakageError(
                f"Fold {self.number} does not train strictly before it tests."
            )

    def role(self, week_col: str, is_test_eligible: Column | bool = True) -> Column:
        """Return ``train``, ``test`` or null based on the week of a row's label."""
        is_test = (
            F.col(week_col).between(self.first_test_week, self.last_test_week)
            & is_test_eligible
        )
        return F.when(F.col(week_col) <= self.cut_week, "train").when(is_test, "test")


def build_expanding_folds(
    weeks: Sequence[date], n_folds: int, n_test_weeks: int
) -> list[Fold]:
    """Build folds 1..n over the last weeks of a sorted list. Return no folds if no training week would remain."""
    first_start = len(weeks) - n_folds * n_test_weeks
    test_starts = (
        range(first_start, len(weeks), n_test_weeks) if first_start > 0 else []
    )
    return [
        Fold(number, weeks[start - 1], weeks[start], weeks[start + n_test_weeks - 1])
        for number, start in enumerate(test_starts, 1)
    ]


def with_fold_roles(df: DataFrame, roles: dict[int, Column]) -> DataFrame:
    """Explode each row into one row per ``fold`` in which it has a ``role``."""
    if not roles:
        return df.where(F.lit(False)).withColumns(
            {"fold": F.lit(0), "role": F.lit("train")}
        )
    role_structs = [
        F.struct(F.lit(number).alias("fold"), role.alias("role"))
        for number, role in roles.items()
    ]
    return df.select("*", F.inline(F.array(*role_structs))).where(
        F.col("role").isNotNull()
    )


def has_role(role: str) -> Column:
    """Return whether a row has the given role (``train`` or ``test``) in its fold."""
    return F.col("role") == role


def assign_walk_forward_folds(df: DataFrame, folds: Sequence[Fold]) -> DataFrame:
    """Add ``fold`` and ``role`` to store-week rows, repeating each row for every fold that uses it."""
    return with_fold_roles(df, {fold.number: fold.role("week_end") for fold in folds})
