"""Rates and rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def exact_percent(part, whole) -> Column:
    """100 * part / whole rounded half-up to 2 places, in exact integer arithmetic.

    Rounding a double quotient can land on either side of a .xx5 tie (23 of 160 is
    14.375 exactly), so the rate is computed as (20000 * part + whole) div (2 * whole)
    hundredths with integer division and only then turned into a double. NULL when
    ``whole`` is 0 or NULL. Both arguments must be non-negative counts.
    """
    p, w = _col(part).cast("long"), _col(whole).cast("long")
    hundredths = F.call_function("div", F.lit(20000) * p + w, F.lit(2) * w)
    return F.when(w > 0, hundredths.cast("double") / F.lit(100.0))


def safe_ratio(numer, denom) -> Column:
    """numer / denom as double, NULL when the denominator is 0 or NULL."""
    return F.try_divide(_col(numer).cast("double"), _col(denom).cast("double"))


def round2(c) -> Column:
    """Round half-up to 2 places (Spark's ``round``), with -0.0 folded to 0.0."""
    return F.round(_col(c), 2) + F.lit(0.0)
