"""Running totals and row numbers over a global sort order, computed in parallel.

A window with an ORDER BY but no PARTITION BY moves every row to one task. These
operators instead range-partition the rows on the sort key, total each range, turn the
(few) range totals into offsets on the driver, and add each range's offset to running
totals computed inside the range. Only one number per range reaches the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hearth.session import ensure_checkpoint_dir

_RANGE = "_range_id"


def running_totals(df: DataFrame, order: Sequence[Column], values: Sequence[str],
                   suffix: str = "_cum", max_rows_per_task: int | None = None
                   ) -> DataFrame:
    """Add ``<value><suffix>``: the inclusive running sum of each value column in
    ``order``.

    ``order`` must be a total order (no two rows with equal sort keys) with no NULL key,
    so the totals are deterministic. There are as many ranges as shuffle partitions, or as
    ``max_rows_per_task`` asks for.
    """
    ranges = ([max(1, math.ceil(df.count() / max_rows_per_task))] if max_rows_per_task else [])
    ensure_checkpoint_dir(df.sparkSession)
    # Range partitioning keeps equal keys together and balances ranges by sampling; the
    # checkpoint fixes each row's range so the offsets below stay valid on recompute.
    parted = (df.repartitionByRange(*ranges, *order)
              .withColumn(_RANGE, F.spark_partition_id())
              .checkpoint(eager=True))
    totals = (parted.groupBy(_RANGE)
              .agg(*[F.sum(v).alias(v) for v in values])
              .orderBy(_RANGE).collect())
    offsets, running = [], {v: 0 for v in values}
    for row in totals:
        offsets.append((row[_RANGE], *[running[v] for v in values]))
        for v in values:
            running[v] += row[v] or 0
    spark = df.sparkSession
    value_types = {f.name: f.dataType for f in df.schema.fields}
    schema = T.StructType([T.StructField(_RANGE, T.IntegerType())] + [
        T.StructField(v + "_offset", _sum_type(value_types[v])) for v in values])
    offset_df = spark.createDataFrame(offsets, schema)
    w = (Window.partitionBy(_RANGE).orderBy(*order)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    # One offset row per range, that is per shuffle partition.
    joined = parted.join(F.broadcast(offset_df), _RANGE)
    return joined.select(
        *df.columns,
        *[(F.sum(v).over(w) + F.col(v + "_offset")).alias(v + suffix) for v in values])


def _sum_type(dtype):
    if isinstance(dtype, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return T.LongType()
    if isinstance(dtype, T.DecimalType):
        return T.DecimalType(min(38, dtype.precision + 10), dtype.scale)
    return T.DoubleType()


def row_numbers(df: DataFrame, order: Sequence[Column], name: str = "row_number",
                max_rows_per_task: int | None = None) -> DataFrame:
    """Add a 1-based position in ``order`` (which must be total)."""
    ones = df.withColumn("_one", F.lit(1).cast("long"))
    out = running_totals(ones, order, ["_one"], max_rows_per_task=max_rows_per_task)
    return out.withColumnRenamed("_one_cum", name).drop("_one")


def grouped_running_totals(df: DataFrame, groups: Sequence[str], order: Sequence[Column],
                           values: Sequence[str], suffix: str = "_cum",
                           max_rows_per_task: int | None = None) -> DataFrame:
    """Running totals that restart for every group.

    Computed as one global running total over (groups, order) minus the total before the
    group's first row, so a group holding most of the rows is still split across tasks.
    """
    full = running_totals(df, [F.col(g).asc() for g in groups] + list(order), values,
                          suffix, max_rows_per_task)
    starts = full.groupBy(*groups).agg(
        *[F.min(F.col(v + suffix) - F.col(v)).alias(v + "_start") for v in values])
    same = [F.col(f"f.{g}").eqNullSafe(F.col(f"s.{g}")) for g in groups]
    out = full.alias("f").join(starts.alias("s"), same)
    return out.select(*[F.col(f"f.{c}") for c in df.columns],
                      *[(F.col(v + suffix) - F.col(v + "_start")).alias(v + suffix) for v in values])
