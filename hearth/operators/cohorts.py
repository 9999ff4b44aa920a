"""Cohort summaries: group sizes, positives, exact rates, rounded means, top-k, labels."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearth.functions.numeric import exact_percent, round2


def group_rate(df: DataFrame, keys: Sequence, positive: Column,
               names: tuple = ("total", "cases", "percent"),
               means: Mapping[str, Column] | None = None) -> DataFrame:
    """Per group: row count, rows where ``positive`` holds, their exact half-up
    percentage, and optional means rounded half-up to 2 places.

    Keys may be expressions. One hash aggregation with map-side partials, so a group
    holding most rows costs no more than any other.
    """
    total, cases, percent = names
    aggs = [F.count(F.lit(1)).alias(total),
            F.count_if(F.coalesce(positive, F.lit(False))).alias(cases)]
    for name, col in (means or {}).items():
        aggs.append(round2(F.avg(col)).alias(name))
    grouped = df.groupBy(*keys).agg(*aggs)
    key_cols = grouped.columns[:len(keys)]
    return grouped.select(*key_cols, total, cases, exact_percent(cases, total).alias(percent),
                          *(means or {}).keys())


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The first ``k`` rows in ``order``. Planned as a per-task top-k followed by a merge
    of k rows per task, never a full sort."""
    return df.orderBy(*order).limit(k)


def attach_labels(df: DataFrame, value: Column, labels: DataFrame, out: str,
                  label_key: str = "code", label_value: str = "label") -> DataFrame:
    """Add ``out``: the label whose key equals ``value`` (NULL when none).

    Of several labels for one key the lowest counts, so rows are never doubled. Spark
    broadcasts the labels when their size allows it.
    """
    side = labels.groupBy(F.col(label_key).alias("_label_key")).agg(
        F.min(label_value).alias(out))
    return df.withColumn("_label_key", value).join(side, "_label_key", "left").drop("_label_key")
