"""Distributions and associations of numeric columns: correlation matrix, equal-width
histograms, Gaussian kernel densities and 3-sigma outlier flags."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson r for every ordered pair (col_a, col_b), diagonal included.

    Each pair uses the rows where both values are present; r is NULL when either side
    has zero variance there or fewer than two rows. One cheap pass counts values per
    column. When no column has a NULL, the matrix comes from MLlib's correlation (one
    tree-aggregated pass over feature vectors); otherwise every pair is aggregated over
    its own complete rows.
    """
    cols = list(cols)
    counts = df.agg(F.count(F.lit(1)).alias("_rows"),
                    *[F.count(F.col(c)).alias(f"_c{i}") for i, c in enumerate(cols)],
                    *[F.var_samp(F.col(c).cast("double")).alias(f"_v{i}")
                      for i, c in enumerate(cols)]).collect()[0]
    rows = counts["_rows"]
    if rows >= 2 and all(counts[f"_c{i}"] == rows for i in range(len(cols))):
        constant = {c for i, c in enumerate(cols) if not counts[f"_v{i}"]}
        return _complete_correlation(df, cols, constant)
    return _pairwise_correlation(df, cols)


def _complete_correlation(df: DataFrame, cols: list, constant: set | None = None) -> DataFrame:
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.stat import Correlation
    vectors = VectorAssembler(inputCols=cols, outputCol="_v").transform(
        df.select(*[F.col(c).cast("double").alias(c) for c in cols])).select("_v")
    matrix = Correlation.corr(vectors, "_v", "pearson").head()[0].toArray()
    out = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            v = float(matrix[i][j])
            if math.isnan(v) or a in (constant or ()) or b in (constant or ()):
                r = None
            else:
                r = 1.0 if i == j else max(-1.0, min(1.0, v))
            out.append((a, b, r))
    return df.sparkSession.createDataFrame(out, "col_a string, col_b string, r double")


def _pairwise_correlation(df: DataFrame, cols: list) -> DataFrame:
    aggs, pairs = [], []
    for i, a in enumerate(cols):
        for j in range(i, len(cols)):
            b = cols[j]
            y, x = F.col(a).cast("double"), F.col(b).cast("double")
            tag = f"{i}_{j}"
            aggs += [F.regr_count(y, x).alias(f"n{tag}"), F.regr_sxx(y, x).alias(f"xx{tag}"),
                     F.regr_syy(y, x).alias(f"yy{tag}"), F.regr_sxy(y, x).alias(f"xy{tag}")]
            pairs.append((i, j))
    wide = df.agg(*aggs)
    entries = []
    for i, j in pairs:
        tag = f"{i}_{j}"
        n, xx, yy, xy = (F.col(f"n{tag}"), F.col(f"xx{tag}"), F.col(f"yy{tag}"),
                         F.col(f"xy{tag}"))
        ok = (n >= 2) & (xx > 0) & (yy > 0)
        if i == j:
            r = F.when(ok, F.lit(1.0))
        else:
            r = F.when(ok, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), xy / F.sqrt(xx * yy))))
        entries.append(F.struct(F.lit(cols[i]).alias("col_a"), F.lit(cols[j]).alias("col_b"),
                                r.alias("r")))
        if i != j:
            entries.append(F.struct(F.lit(cols[j]).alias("col_a"),
                                    F.lit(cols[i]).alias("col_b"), r.alias("r")))
    return wide.select(F.inline(F.array(*entries)))


def _long_values(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    entries = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value"))
               for c in cols]
    return df.select(F.inline(F.array(*entries))).where(F.col("value").isNotNull())


def _column_stats(df: DataFrame, cols: Sequence[str]) -> dict:
    aggs = []
    for i, c in enumerate(cols):
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"n{i}"), F.min(x).alias(f"lo{i}"), F.max(x).alias(f"hi{i}"),
                 F.stddev_samp(x).alias(f"s{i}")]
    row = df.agg(*aggs).collect()[0]
    return {c: (row[f"n{i}"], row[f"lo{i}"], row[f"hi{i}"], row[f"s{i}"])
            for i, c in enumerate(cols)}


def sturges_bins(n: int) -> int:
    """ceil(log2(n)) + 1, computed exactly on integers."""
    return (n - 1).bit_length() + 1 if n > 0 else 0


def histograms(df: DataFrame, cols: Sequence[str], bins: int | None = None) -> DataFrame:
    """Equal-width bins over [min, max] per column, NULLs skipped, empty bins listed.

    ``bins`` defaults to Sturges' rule per column. A value x falls in bin
    least(floor((x - min) * k / (max - min)), k - 1); a constant column has a single bin
    0 with lower = upper = min. One pass finds the ranges, one pass counts.
    """
    stats = _column_stats(df, cols)
    spark = df.sparkSession
    grid_rows, bin_expr = [], None
    for c in cols:
        n, lo, hi, _ = stats[c]
        if not n:
            continue
        k = 1 if hi == lo else (bins or sturges_bins(n))
        grid_rows += [(c, b, float(lo), float(hi), k) for b in range(k)]
        x = F.col("value")
        b = F.lit(0) if hi == lo else F.least(
            F.floor((x - F.lit(lo)) * F.lit(k) / (F.lit(hi) - F.lit(lo))), F.lit(k - 1))
        cond = F.col("column_name") == c
        bin_expr = F.when(cond, b) if bin_expr is None else bin_expr.when(cond, b)
    schema = "column_name string, bin int, lo double, hi double, k int"
    grid = spark.createDataFrame(grid_rows, schema)
    if bin_expr is None:
        return grid.select("column_name", "bin", F.col("lo").alias("lower"),
                           F.col("hi").alias("upper"), F.lit(0).cast("long").alias("count"))
    counts = (_long_values(df, cols).withColumn("bin", bin_expr.cast("int"))
              .groupBy("column_name", "bin").agg(F.count(F.lit(1)).alias("count")))
    lower = F.when(F.col("hi") == F.col("lo"), F.col("lo")).otherwise(
        F.col("lo") + F.col("bin") * (F.col("hi") - F.col("lo")) / F.col("k"))
    upper = F.when(F.col("hi") == F.col("lo"), F.col("lo")).otherwise(
        F.col("lo") + (F.col("bin") + 1) * (F.col("hi") - F.col("lo")) / F.col("k"))
    # The grid has one row per (column, bin): at most ~64 bins per column.
    return (grid.join(counts, ["column_name", "bin"], "left")
            .select("column_name", "bin", lower.alias("lower"), upper.alias("upper"),
                    F.coalesce("count", F.lit(0).cast("long")).alias("count")))


def kernel_density(df: DataFrame, cols: Sequence[str], points: int = 200) -> DataFrame:
    """Gaussian kernel density per column on an even grid of ``points`` over [min, max].

    Bandwidth is Scott's rule, h = s * n^(-1/5). Values are first counted per distinct
    value; each distinct value then adds its weighted kernel to every grid point, and the
    per-point sums are aggregated with map-side partials. Columns with max = min or zero
    deviation give no rows.
    """
    stats = _column_stats(df, cols)
    spark = df.sparkSession
    params = []
    for c in cols:
        n, lo, hi, s = stats[c]
        if not n or hi == lo or not s:
            continue
        params.append((c, float(lo), float(hi), float(n), float(s) * float(n) ** (-0.2)))
    schema = "column_name string, lo double, hi double, n double, h double"
    if not params:
        return spark.createDataFrame([], "column_name string, point int, x double, density double")
    par = spark.createDataFrame(params, schema)
    counts = (_long_values(df, [p[0] for p in params])
              .groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("w")))
    # ``par`` has one row per column (a handful), so it is broadcast to the counts.
    joined = counts.join(F.broadcast(par), "column_name")
    step = (F.col("hi") - F.col("lo")) / F.lit(points - 1)
    grid = joined.select("column_name", "value", "w", "lo", "hi", "n", "h",
                         F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"))
    x = F.col("lo") + F.col("point") * step
    u = (x - F.col("value")) / F.col("h")
    contrib = F.col("w") * F.exp(-(u * u) / 2)
    summed = grid.groupBy("column_name", "point").agg(
        F.sum(contrib).alias("s"), F.first("lo").alias("lo"), F.first("hi").alias("hi"),
        F.first("n").alias("n"), F.first("h").alias("h"))
    norm = F.lit(1.0 / math.sqrt(2 * math.pi)) / (F.col("n") * F.col("h"))
    return summed.select("column_name", "point",
                         (F.col("lo") + F.col("point") * step).alias("x"),
                         (F.col("s") * norm).alias("density"))


def outlier_flags(df: DataFrame, key: str, cols: Sequence[str], sigmas: float = 3.0) -> DataFrame:
    """Rows (key, column_name, value, z) for readings more than ``sigmas`` sample standard
    deviations from their column mean; a column with zero or undefined deviation flags
    nothing. One pass for the moments, one to flag."""
    aggs = []
    for i, c in enumerate(cols):
        x = F.col(c).cast("double")
        aggs += [F.avg(x).alias(f"m{i}"), F.stddev_samp(x).alias(f"s{i}")]
    row = df.agg(*aggs).collect()[0]
    entries = []
    for i, c in enumerate(cols):
        mean, s = row[f"m{i}"], row[f"s{i}"]
        if mean is None or not s:
            continue
        v = F.col(c).cast("double")
        z = (v - F.lit(mean)) / F.lit(s)
        entries.append(F.struct(F.lit(c).alias("column_name"), v.alias("value"), z.alias("z"),
                                (F.abs(v - F.lit(mean)) > F.lit(sigmas * s)).alias("flag")))
    if not entries:
        return df.sparkSession.createDataFrame(
            [], T.StructType([T.StructField(key, df.schema[key].dataType),
                              T.StructField("column_name", T.StringType()),
                              T.StructField("value", T.DoubleType()),
                              T.StructField("z", T.DoubleType())]))
    flagged = df.select(key, F.inline(F.array(*entries)))
    return flagged.where(F.coalesce("flag", F.lit(False))).select(key, "column_name", "value", "z")
