"""Custom aggregate functions, composed from built-ins that support partial aggregation before the shuffle."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def latest(value: Column, *order_by: Column | str) -> Column:
    """Return the last non-null value when sorted by ``order_by``, with null sort keys first."""
    return F.max(F.when(value.isNotNull(), F.struct(*order_by, value.alias("latest"))))[
        "latest"
    ]


def total(value: Column | str) -> Column:
    """Return the sum, or 0 if there are no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0))


def is_non_constant(value: Column) -> Column:
    """Check for at least two distinct values. Variance is unreliable: rounding can make it positive for a constant."""
    return F.min(value) < F.max(value)


def pearson(x: Column, y: Column) -> Column:
    """Compute the Pearson correlation over rows where both values are non-null; null if either is constant.

    ``corr`` raises an error on a constant column in ANSI mode, even when guarded by a condition.
    """
    x, y = F.when(y.isNotNull(), x), F.when(x.isNotNull(), y)
    r = F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    return F.when(
        is_non_constant(x) & is_non_constant(y) & r.isNotNull() & ~F.isnan(r),
        clip(r, -1.0, 1.0),
    )


def clip(value: Column, low: float, high: float) -> Column:
    """Clamp a non-null value to the range ``[low, high]``."""
    return F.least(F.greatest(value, F.lit(low)), F.lit(high))
