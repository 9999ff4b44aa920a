"""Expressions that normalise text and turn placeholders or impossible readings into NULL."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def norm_lower(c) -> Column:
    """Trim and lower-case text."""
    return F.lower(F.trim(_col(c)))


def norm_upper(c) -> Column:
    """Trim and upper-case text (site codes)."""
    return F.upper(F.trim(_col(c)))


def normalise_choice(c, allowed: Iterable[str]) -> Column:
    """Map text onto one of ``allowed`` ignoring case and surrounding spaces.

    The result is the allowed spelling (so ' MALE' becomes 'Male'); text that matches
    none of them becomes NULL.
    """
    key = norm_lower(c)
    allowed = list(allowed)
    lookup = F.create_map(*[x for v in allowed for x in (F.lit(v.lower()), F.lit(v))])
    return F.element_at(lookup, key) if allowed else F.lit(None).cast("string")


def placeholder_to_null(c, zero: bool = False, nan: bool = False) -> Column:
    """NULL for a placeholder value: 0 when ``zero``, NaN when ``nan``."""
    col = _col(c)
    bad = F.lit(False)
    if zero:
        bad = bad | (col == 0)
    if nan:
        bad = bad | F.isnan(col)
    return F.when(~bad | col.isNull(), col)


def in_range_or_null(c, lo, hi) -> Column:
    """Keep a reading inside [lo, hi]; anything else becomes NULL."""
    col = _col(c)
    return F.when(col.between(F.lit(lo), F.lit(hi)), col)
