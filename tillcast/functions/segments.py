"""Segment labels used to break down sales and forecast errors in reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillcast.columns import MARKDOWN_COLUMNS

# Short, medium and long forecast horizons, in weeks ahead.
HORIZON_GROUPS = {"1-4": (1, 4), "5-12": (5, 12), "13-39": (13, 39)}

# Sales smaller than this make percentage errors meaningless.
NEAR_ZERO_THRESHOLD = 1.0


def horizon_group() -> Column:
    """Bucket ``horizon`` into one of ``HORIZON_GROUPS``, or ``other``."""
    buckets = [
        F.when(F.col("horizon").between(*bounds), name)
        for name, bounds in HORIZON_GROUPS.items()
    ]
    return F.coalesce(*buckets, F.lit("other"))


def is_near_zero(amount_col: str) -> Column:
    """Check whether an amount is too close to zero to use as a denominator."""
    return F.abs(amount_col) < NEAR_ZERO_THRESHOLD


def has_markdown() -> Column:
    """Check whether any markdown column is non-null. Zero and negative amounts count as promotions."""
    return F.coalesce(*MARKDOWN_COLUMNS).isNotNull()


def magnitude_segment(amount_col: str) -> Column:
    """Label an amount as ``near_zero`` or ``normal``."""
    return F.when(is_near_zero(amount_col), "near_zero").otherwise("normal")


def promo_segment() -> Column:
    """Label rows as ``markdown`` or ``none`` based on ``has_markdown``."""
    return F.when(F.col("has_markdown"), "markdown").otherwise("none")


def holiday_segment() -> Column:
    """Label rows as ``holiday`` or ``regular`` based on ``is_holiday``."""
    return F.when(F.col("is_holiday"), "holiday").otherwise("regular")


def history_segment() -> Column:
    """Label rows as ``has_history`` or ``cold_start`` based on ``has_history``."""
    return F.when(F.col("has_history"), "has_history").otherwise("cold_start")


def store_type_segment() -> Column:
    """Return ``store_type`` unchanged, or ``unknown`` if it is null."""
    return F.coalesce("store_type", F.lit("unknown"))


def mover_segment(rank_col: str, n_stores_col: str) -> Column:
    """Label stores by sales rank: ``fast`` for the top third, ``slow`` for the bottom third, else ``medium``."""
    tercile_size = F.floor(F.col(n_stores_col) / 3)
    is_fast = F.col(rank_col) <= tercile_size
    is_slow = F.col(rank_col) > F.col(n_stores_col) - tercile_size
    return F.when(is_fast, "fast").when(is_slow, "slow").otherwise("medium")
