"""Preparation of any flat table for modelling, with columns chosen by type instead of name.

Numbers, text and booleans are features. Sparse ones are dropped, gaps are filled, numbers become
z-scores and text becomes its frequency rank. Ranks of free text are computed and looked up in
Spark, because a column may have as many distinct values as rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hearth.functions.bands import map_values
from hearth.operators.ordered import grouped_running_totals
from hearth.operators.profile import lower_medians, value_counts
from hearth.sources.sinks import stored

#: Values in more than one of this many rows are looked up without moving these rows. A column
#: has fewer of them than this, so their table stays small.
COMMON = 200


def _number(c: Column) -> Column:
    x = c.cast("double")
    return F.when(~F.isnan(x) & (F.abs(x) != float("inf")), x)


def choose_features(df: DataFrame, leave_out: Sequence[str]) -> dict[str, Column]:
    """Features of ``df`` by column name: numbers as doubles without NaN and infinities, text
    as it stands, booleans as 'false' and 'true'. Columns of other types aren't features."""
    found = {}
    for f in df.schema:
        c = F.col(f"`{f.name.replace('`', '``')}`")
        if f.name in leave_out:
            continue
        if isinstance(f.dataType, T.NumericType):
            found[f.name] = _number(c)
        elif isinstance(f.dataType, (T.StringType, T.BooleanType)):
            found[f.name] = c.cast("string")
    return found


def frequency_ranks(counts: DataFrame) -> DataFrame:
    """``counts`` (column_name, value, count) with ``code``, the value's rank in its column.

    The commonest value has 0.0, ties go by ascending text. All values are sorted together over
    all tasks, however many a column has."""
    ones = counts.withColumn("_one", F.lit(1).cast("bigint"))
    ranked = grouped_running_totals(ones, ["column_name"], [F.desc("count"), F.asc("value")], ["_one"])
    return ranked.select("column_name", "value", "count", (F.col("_one_cum") - 1).cast("double").alias("code"))


def _coded(texts: DataFrame, codes: DataFrame, rows: int) -> DataFrame:
    """(row_key, column_name, value): texts (row_key, column_name, text) as their codes."""
    codes = codes.withColumnRenamed("value", "text")
    common = F.broadcast(codes.where(F.col("count") * COMMON > rows).select("column_name", "text", "code"))
    rare = codes.where(F.col("count") * COMMON <= rows).select("column_name", "text", "code")
    keys = ["column_name", "text"]
    # Both parts together hold each row once: a value is either common or rare.
    return texts.join(common, keys).unionByName(texts.join(common, keys, "left_anti").join(rare, keys)).select(
        "row_key", "column_name", F.col("code").alias("value"))


def prepare_by_type(df: DataFrame, key: str, leave_out: Sequence[str] = (), max_null_percent: float = 50.0
                    ) -> DataFrame:
    """Prepared features in long form: (row_key, column_name, value), no value NULL.

    Features that are NULL in more than ``max_null_percent`` of the rows are dropped. A missing
    number becomes the lower median and then every number its z-score, 0.0 in a constant column.
    Missing text becomes the commonest value and then every text its frequency rank. Each row of
    ``df`` counts, rows that repeat a key too. An empty table gives an empty result.
    """
    features = choose_features(df, [key, *leave_out])
    # Plain names inside, so that a column may be called anything.
    plain = {name: f"f{k}" for k, name in enumerate(features)}
    data = stored(df.select(F.col(f"`{key.replace('`', '``')}`").alias("row_key"),
                            *[features[name].alias(p) for name, p in plain.items()]), "typed_features")
    counts = data.agg(F.count("*"), *[F.count(p) for p in plain.values()]).first()
    rows = counts[0]
    kept = [p for p, n in zip(plain.values(), counts[1:]) if rows and 100 * (rows - n) <= max_null_percent * rows]
    numbers = [p for p in kept if data.schema[p].dataType == T.DoubleType()]
    texts = [p for p in kept if p not in numbers]

    def long(columns: dict[str, Column], name: str) -> DataFrame:
        return data.select("row_key", F.inline(F.array(*[
            F.struct(F.lit(p).alias("column_name"), c.alias(name)) for p, c in columns.items()])))

    parts = [data.select("row_key", F.lit("").alias("column_name"), F.lit(0.0).alias("value")).limit(0)]
    if numbers:
        medians = {r.column_name: r.median for r in lower_medians(data, numbers).collect()}
        filled = {p: F.coalesce(p, F.lit(medians[p])) for p in numbers}
        moments = data.agg(*[f(filled[p]) for p in numbers for f in (F.avg, F.stddev_samp)]).first()
        scores = {p: (filled[p] - F.lit(moments[2 * k])) / F.lit(moments[2 * k + 1]) if moments[2 * k + 1]
                  else F.lit(0.0) for k, p in enumerate(numbers)}
        parts.append(long(scores, "value"))
    if texts:
        codes = stored(frequency_ranks(value_counts(data, texts).where("value is not null")), "text_codes")
        modes = {r.column_name: r.value for r in codes.where("code = 0").collect()}
        parts.append(_coded(long({p: F.coalesce(p, F.lit(modes[p])) for p in texts}, "text"), codes, rows))
    out = parts[0]
    for more in parts[1:]:
        out = out.unionByName(more)
    return out.withColumn("column_name", map_values("column_name", {p: name for name, p in plain.items()})
                          .cast("string"))
