"""Window expressions over weekly time series. Each series must have one row per ``week_end``.

The expressions share the same partitioning and ordering, so combining them in one ``withColumns`` call costs
a single shuffle and sort.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

STORE_KEYS = ("store",)


def series(keys: Sequence[str] = STORE_KEYS) -> WindowSpec:
    """Return a window partitioned by ``keys`` and ordered by date. Range frame offsets are in days."""
    return Window.partitionBy(*keys).orderBy(F.unix_date("week_end"))


def series_window(keys: Sequence[str] = STORE_KEYS) -> WindowSpec:
    """Return an unbounded window over all rows of each series."""
    return series(keys).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )


def calendar_lags(
    lags: Iterable[int], keys: Sequence[str] = STORE_KEYS, value: str = "y"
) -> dict[str, Column]:
    """Build ``lag_<n>w`` columns with the value exactly n weeks earlier, or null if that week is missing."""
    window_spec = series(keys)
    return {
        f"lag_{n}w": F.max(value).over(window_spec.rangeBetween(-7 * n, -7 * n))
        for n in lags
    }


def row_lags(lags: Iterable[int], value: str = "y") -> dict[str, Column]:
    """Build ``lag_<n>`` columns with each store's value n rows earlier, regardless of date gaps."""
    window_spec = series()
    return {f"lag_{n}": F.lag(value, n).over(window_spec) for n in lags}


def rolling_statistics(
    windows: Iterable[int], keys: Sequence[str] = STORE_KEYS, value: str = "y"
) -> dict[str, Column]:
    """Compute the mean and sample standard deviation of the previous n rows, excluding nulls and the current row."""
    columns, window_spec = {}, series(keys)
    for n in windows:
        trailing_window = window_spec.rowsBetween(-n, -1)
        columns[f"rolling_mean_{n}w"] = F.avg(value).over(trailing_window)
        columns[f"rolling_std_{n}w"] = F.stddev_samp(value).over(trailing_window)
    return columns


def full_window_mean(value: str, start: int, end: int) -> Column:
    """Compute each store's mean over row offsets ``start`` to ``end``; null if any value is missing."""
    window_spec = series().rowsBetween(start, end)
    return F.when(
        F.count(value).over(window_spec) == end - start + 1,
        F.avg(value).over(window_spec),
    )


def forward_fill(column: str) -> Column:
    """Fill nulls with the store's last preceding non-null value."""
    return F.last(column, ignorenulls=True).over(
        series().rowsBetween(Window.unboundedPreceding, 0)
    )


def forward_fill_with_flags(columns: Sequence[str]) -> dict[str, Column]:
    """Forward-fill each column and flag the imputed rows in ``<column>_is_forward_filled``."""
    filled = {name: forward_fill(name) for name in columns}
    flags = {
        f"{name}_is_forward_filled": F.col(name).isNull() & filled[name].isNotNull()
        for name in columns
    }
    return filled | flags


def has_history(keys: Sequence[str] = STORE_KEYS) -> Column:
    """Check whether the series has at least one non-null label ``y``."""
    return F.count("y").over(series_window(keys)) > 0
