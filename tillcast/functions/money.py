"""Monetary arithmetic that is independent of row order.

Amounts are summed as cents stored in doubles. Whole numbers add exactly up to 2**53, so totals do not depend
on partitioning, without the overhead of decimals or the risk of integer overflow.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Makes exact halves round away from zero. Much smaller than a cent, much larger than floating-point error.
_ROUNDING_EPSILON = 1e-6


def round_cents(cents: Column) -> Column:
    """Round to whole cents, half away from zero. Adding 0.0 normalizes negative zero."""
    return F.rint(cents + F.signum(cents) * _ROUNDING_EPSILON) + 0.0


def to_cents(amount: Column) -> Column:
    """Convert an amount to whole cents."""
    return round_cents(amount * 100)


def sum_cents(amount: Column) -> Column:
    """Sum amounts in cents without rounding, so that the result can be re-aggregated."""
    return F.sum(amount * 100)


def rounded_total(amount: Column) -> Column:
    """Sum amounts and round to the nearest cent; null if every amount is null."""
    return round_cents(sum_cents(amount)) / 100
