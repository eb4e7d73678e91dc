"""Column expressions shared by all stages.

They pin down the numeric conventions: null-preserving clipping, safe
division, ratio scores and half-to-even rounding of the scaled value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_or_lit(value) -> Column:
    return value if isinstance(value, Column) else F.lit(value)


def clip(x: Column, lo, hi) -> Column:
    """Clamp to [lo, hi], keeping NULL as NULL (Spark's least/greatest skip nulls)."""
    return F.when(x.isNull(), F.lit(None)).otherwise(F.least(F.greatest(x, col_or_lit(lo)), col_or_lit(hi)))


def safe_divide(a: Column, b) -> Column:
    """a / b, NULL when b is 0 or either side is NULL."""
    return F.try_divide(a, col_or_lit(b))


def ratio(a: Column, b) -> Column:
    """a / b clipped to 0..1; 0 when a or b is NULL or b is 0."""
    return F.coalesce(clip(safe_divide(a, b), 0.0, 1.0), F.lit(0.0))


def round_half_even(x: Column, places: int) -> Column:
    """Round to `places` decimals, halves to even on the scaled double."""
    scale = float(10**places)
    return F.rint(x * F.lit(scale)) / F.lit(scale)


def as_int(flag: Column) -> Column:
    """Boolean to 0/1, NULL as 0."""
    return F.coalesce(flag.cast("int"), F.lit(0))


def is_true(cond: Column) -> Column:
    """A comparison whose NULL result counts as false."""
    return F.coalesce(cond, F.lit(False))


def row_mean(*cols: Column) -> Column:
    """Mean of the non-null values among `cols`; NULL when all are NULL."""
    total = None
    count = None
    for c in cols:
        v = F.coalesce(c, F.lit(0.0))
        n = c.isNotNull().cast("int")
        total = v if total is None else total + v
        count = n if count is None else count + n
    return F.when(count > 0, total / count)


def priority_label(score: Column, high: float, medium: float) -> Column:
    return F.when(score >= high, "high").when(score >= medium, "medium").otherwise("low")


def percent_clipped(used: Column, capacity: Column) -> Column:
    """used / capacity x 100 clipped to 0..100.

    With capacity 0 the share is 100 when something is stored and NULL
    otherwise, as an over-full bin with no capacity.
    """
    return (
        F.when(capacity.isNull() | used.isNull(), F.lit(None).cast("double"))
        .when(capacity == 0, F.when(used > 0, F.lit(100.0)))
        .otherwise(clip(used / capacity * 100.0, 0.0, 100.0))
    )
