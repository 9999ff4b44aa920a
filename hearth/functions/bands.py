"""Labelled ranges and code-to-label mappings."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def band(c, cuts: Sequence[float], labels: Sequence[str]) -> Column:
    """Right-closed bands: value <= cuts[0] gets labels[0], ..., above the last cut the
    last label. NULL stays NULL. ``labels`` has one more entry than ``cuts``.
    """
    if len(labels) != len(cuts) + 1:
        raise ValueError("band needs one more label than cuts")
    col = _col(c)
    expr = F.when(col.isNull(), F.lit(None).cast("string"))
    for cut, label in zip(cuts, labels):
        expr = expr.when(col <= F.lit(cut), F.lit(label))
    return expr.otherwise(F.lit(labels[-1]))


def map_values(c, mapping: Mapping, default=None) -> Column:
    """Look a value up in a small literal mapping; missing keys give ``default``."""
    col = _col(c)
    lookup = F.create_map(*[x for k, v in mapping.items() for x in (F.lit(k), F.lit(v))])
    found = F.element_at(lookup, col) if mapping else F.lit(None)
    return found if default is None else F.coalesce(found, F.lit(default))
