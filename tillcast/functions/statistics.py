"""Statistical expressions that safely handle constant inputs and small samples."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Absolute tolerance for comparing two computations of the same feature.
FEATURE_TOLERANCE = 1e-4


def has_variation(column: Column | str) -> Column:
    """Check whether a group's values vary. Uses min and max, as rounding can give a constant nonzero variance."""
    return F.min(column) < F.max(column)


def pearson_correlation(x_col: str, y_col: str) -> Column:
    """Compute the Pearson correlation over rows where both values are non-null; null if either is constant there."""
    both_present = F.col(x_col).isNotNull() & F.col(y_col).isNotNull()
    x = F.when(both_present, F.col(x_col))
    y = F.when(both_present, F.col(y_col))
    r = F.try_divide(F.covar_pop(x, y), F.sqrt(F.var_pop(x) * F.var_pop(y)))
    return F.when(
        has_variation(x) & has_variation(y),
        F.when(F.abs(r) > 1, F.signum(r)).otherwise(r),
    )


def sample_skewness(column: str) -> Column:
    """Compute a group's bias-corrected skewness; null for fewer than three values, 0 if constant."""
    n = F.count(column).cast("double")
    corrected = F.skewness(column) * F.try_divide(F.sqrt(n * (n - 1)), n - 2)
    return F.when(n >= 3, F.when(has_variation(column), corrected).otherwise(0.0))


def differs_beyond_tolerance(left: Column, right: Column) -> Column:
    """Check whether exactly one value is null or the two differ by more than ``FEATURE_TOLERANCE``."""
    return F.coalesce(
        F.abs(left - right) > FEATURE_TOLERANCE, left.isNull() != right.isNull()
    )


def round_significant_digits(column: Column | str) -> Column:
    """Round a double to 12 significant digits, so results that differ only by summation order compare equal."""
    return F.format_string("%.11e", column).try_cast("double")


def feature_value(column: str) -> Column:
    """Cast a feature column to double and replace null with 0, as the tree learners expect."""
    return F.expr(f"coalesce(cast(`{column}` AS double), 0d)")
