"""Column profiling: counts, missing values, value frequencies, modes, medians, moments.

Each profile is one aggregation over the table (partial aggregation on every task, a
small shuffle of per-task partials, a final merge), so a profile of many columns costs
one pass instead of one job per column. Results come back as long-form DataFrames.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearth.functions.numeric import exact_percent
from hearth.operators.ordered import grouped_running_totals


def _names_frame(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    return df.sparkSession.createDataFrame([(c, i) for i, c in enumerate(cols)],
                                           "column_name string, _pos int")


def null_counts(df: DataFrame, cols: Sequence[str] | None = None,
                placeholders: Mapping[str, Column] | None = None) -> DataFrame:
    """Per column: ``nulls`` (SQL NULLs), ``placeholders`` (non-NULL values that stand for
    missing, by the given conditions), ``missing`` (their sum), plus ``rows``.
    """
    cols = list(cols or df.columns)
    placeholders = dict(placeholders or {})
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(cols):
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"_n{i}"))
        cond = placeholders.get(c)
        ph = F.count_if(F.coalesce(cond, F.lit(False))) if cond is not None else F.lit(0).cast("long")
        aggs.append(ph.alias(f"_p{i}"))
    wide = df.agg(*aggs)
    entries = [F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("nulls"),
                        F.col(f"_p{i}").alias("placeholders")) for i, c in enumerate(cols)]
    long = wide.select(F.col("_rows").alias("rows"), F.inline(F.array(*entries)))
    return long.select("column_name", "nulls", "placeholders",
                       (F.col("nulls") + F.col("placeholders")).alias("missing"), "rows")


def null_percentages(df: DataFrame, cols: Sequence[str] | None = None,
                     placeholders: Mapping[str, Column] | None = None) -> DataFrame:
    """Per column: ``missing_percent`` = 100 x missing / rows, exactly rounded half-up."""
    counts = null_counts(df, cols, placeholders)
    return counts.select("column_name",
                         exact_percent("missing", "rows").alias("missing_percent"))


def value_counts(df: DataFrame, cols: Sequence[str], count_name: str = "count") -> DataFrame:
    """Rows per (column, value) with the value as text; NULL is its own value.

    One pass: each row is unfolded into one (column, value) entry per column and the
    entries are counted with map-side partial aggregation, so only distinct pairs are
    shuffled.
    """
    entries = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
               for c in cols]
    return (df.select(F.inline(F.array(*entries)))
            .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias(count_name)))


def column_modes(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Per column: the most frequent non-NULL value as text and its ``frequency``.

    Ties go to the lowest text ('false' before 'true'); a column without values gives
    NULL and 0. Computed from the value counts with aggregations only, so no column's
    values are gathered into one task.
    """
    counts = value_counts(df, cols).where(F.col("value").isNotNull())
    best = counts.groupBy("column_name").agg(F.max("count").alias("frequency"))
    modes = (counts.join(best, "column_name").where(F.col("count") == F.col("frequency"))
             .groupBy("column_name").agg(F.min("value").alias("mode_value"),
                                         F.first("frequency").alias("frequency")))
    names = _names_frame(df, cols)
    return (names.join(modes, "column_name", "left")
            .select("column_name", "mode_value",
                    F.coalesce("frequency", F.lit(0).cast("long")).alias("frequency")))


def numeric_histogram(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows per (column, value) for numeric columns, NULLs left out, value as double."""
    entries = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value"))
               for c in cols]
    return (df.select(F.inline(F.array(*entries))).where(F.col("value").isNotNull())
            .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("count")))


def lower_medians(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Per column: ``non_null`` and the exact lower ``median``.

    The lower median is the smallest value v with at least half of the non-NULL values
    <= v (1, 2, 3, 4 gives 2), so it is always an observed value. It is found from the
    value histogram with running counts computed in parallel, never by sorting all rows
    in one task.
    """
    return medians_from_histogram(numeric_histogram(df, cols), cols)


def medians_from_histogram(hist: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Lower medians from a (column_name, value, count) histogram without NULL values."""
    cum = grouped_running_totals(hist, ["column_name"], [F.col("value").asc()], ["count"])
    totals = cum.groupBy("column_name").agg(F.max("count_cum").alias("non_null"))
    med = (cum.join(totals, "column_name").where(F.col("count_cum") * 2 >= F.col("non_null"))
           .groupBy("column_name").agg(F.min("value").alias("median")))
    names = _names_frame(hist, cols)
    return (names.join(totals, "column_name", "left").join(med, "column_name", "left")
            .orderBy("_pos")
            .select("column_name",
                    F.coalesce("non_null", F.lit(0).cast("long")).alias("non_null"),
                    "median"))


def grouped_quantiles(hist: DataFrame, groups: Sequence[str], parts: int) -> DataFrame:
    """Exact cut values of very many groups: (groups, n, part, value), ``part`` 1 to parts - 1.

    ``hist`` counts each group's values (groups, value, count), none of them NULL. Cut k of n
    values is the one at position ceil(k n / parts) in ascending order, so it always occurs.
    All groups are sorted together over all tasks, whatever their sizes.
    """
    cum = grouped_running_totals(hist, groups, [F.col("value").asc()], ["count"])
    sizes = hist.groupBy(*groups).agg(F.sum("count").alias("n"))
    same = [F.col(f"c.{g}").eqNullSafe(F.col(f"s.{g}")) for g in groups]
    rows = cum.alias("c").join(sizes.alias("s"), same).select(*[f"c.{g}" for g in groups], "n", "value", "count",
                                                              "count_cum")
    # A value is every cut whose position lies among its own copies.
    before = F.expr(f"{parts} * (count_cum - count) div n").cast("int")
    until = F.least(F.expr(f"{parts} * count_cum div n").cast("int"), F.lit(parts - 1))
    return (rows.where(until > before).select(*groups, "n", F.explode(F.sequence(before + 1, until)).alias("part"),
                                              "value"))


def approx_medians(df: DataFrame, cols: Sequence[str], accuracy: int = 10000) -> DataFrame:
    """Per column: exact ``non_null`` and an approximate ``median`` (an observed value
    within about 1/accuracy of the middle rank), from one pass of mergeable sketches.
    """
    aggs = []
    for i, c in enumerate(cols):
        aggs.append(F.count(c).alias(f"_n{i}"))
        aggs.append(F.percentile_approx(F.col(c).cast("double"), 0.5, accuracy).alias(f"_m{i}"))
    wide = df.agg(*aggs)
    entries = [F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("non_null"),
                        F.col(f"_m{i}").alias("median")) for i, c in enumerate(cols)]
    return wide.select(F.inline(F.array(*entries)))


def moments(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Per column: ``rows`` (non-NULL values), ``mean`` and sample ``stddev`` (NULL below
    two values)."""
    aggs = []
    for i, c in enumerate(cols):
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"_n{i}"), F.avg(x).alias(f"_m{i}"),
                 F.when(F.count(x) >= 2, F.stddev_samp(x)).alias(f"_s{i}")]
    wide = df.agg(*aggs)
    entries = [F.struct(F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("rows"),
                        F.col(f"_m{i}").alias("mean"), F.col(f"_s{i}").alias("stddev"))
               for i, c in enumerate(cols)]
    return wide.select(F.inline(F.array(*entries)))


def frequency_codes(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Per column and non-NULL value (as text): ``frequency`` and ``code``, the value's
    frequency rank from 0.0 (commonest), ties by ascending text.

    Codes are ranked within each column's distinct values; category columns have few.
    """
    from pyspark.sql import Window
    counts = value_counts(df, cols, "frequency").where(F.col("value").isNotNull())
    w = Window.partitionBy("column_name").orderBy(F.desc("frequency"), F.asc("value"))
    return counts.select("column_name", F.col("value").alias("category"), "frequency",
                         (F.row_number().over(w) - 1).cast("double").alias("code"))
