"""Deduplication, curation and range validation of delivered exam records.

A registry receives some exams more than once; copies of one exam are identical, so one
copy per key is kept. Curation normalises text and turns placeholders and impossible
readings into NULL; validation lists each value that curation nulls and why.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearth.functions.cleaning import (
    in_range_or_null, norm_lower, norm_upper, normalise_choice, placeholder_to_null)
from hearth.spec import EXAMS, ExamSpec


def dedupe_by_key(df: DataFrame, key: str | list[str]) -> DataFrame:
    """One row per key. Meant for feeds whose repeated keys are exact copies.

    Copies that land in the same input split collapse before the shuffle, and columns not
    used downstream are pruned before it. Spark aggregates by hash where all columns have a
    fixed width, and by sorting where text is kept.
    """
    keys = [key] if isinstance(key, str) else list(key)
    return df.dropDuplicates(keys)


def curated_columns(df: DataFrame, spec: ExamSpec = EXAMS) -> dict[str, Column]:
    """Curation expressions for every column the rules touch, by column name."""
    out: dict[str, Column] = {}
    cols = set(df.columns)
    if spec.site in cols:
        out[spec.site] = norm_upper(spec.site)
    if "sex" in cols:
        out["sex"] = normalise_choice("sex", spec.sex_values)
    for name, allowed in spec.allowed.items():
        if name in cols:
            out[name] = normalise_choice(name, allowed)
    for name, (lo, hi) in spec.ranges.items():
        if name not in cols:
            continue
        value = placeholder_to_null(name, zero=name in spec.sentinel_zero,
                                    nan=name in spec.nan_placeholder)
        out[name] = in_range_or_null(value, lo, hi)
    if spec.label in cols:
        lo, hi = spec.label_range
        out[spec.label] = in_range_or_null(spec.label, lo, hi)
    return out


def normalise_exams(df: DataFrame, spec: ExamSpec = EXAMS) -> DataFrame:
    """Apply the curation rules row by row, keeping column order and types."""
    exprs = curated_columns(df, spec)
    return df.select(*[exprs[c].alias(c) if c in exprs else F.col(c) for c in df.columns])


def curate_exams(df: DataFrame, spec: ExamSpec = EXAMS) -> DataFrame:
    """One normalised row per exam: copies removed, placeholders and impossible readings
    NULL, text trimmed and cased, unknown categories NULL, other values unchanged.
    The result does not depend on row order or on how many copies arrived.
    """
    return normalise_exams(dedupe_by_key(df, spec.key), spec)


def labelled(df: DataFrame, spec: ExamSpec = EXAMS) -> DataFrame:
    """Curated exams that carry a severity grade (unlabelled rows have NULL there)."""
    return df.where(F.col(spec.label).isNotNull())


def _plain_text(c: Column, dtype: str) -> Column:
    """A raw value as text: integers in plain decimal, doubles in shortest form."""
    if dtype == "double":
        return F.when(F.isnan(c), F.lit("NaN")).otherwise(c.cast("string"))
    return c.cast("string")


def violation_rules(df: DataFrame, spec: ExamSpec = EXAMS) -> dict[str, Column]:
    """Per checked column, an expression giving the first rule the value breaks (NULL
    when it breaks none): sentinel_zero, not_a_number, out_of_range, bad_label or
    unknown_category. NULL is never a problem."""
    out: dict[str, Column] = {}
    for name in df.columns:
        col = F.col(name)
        rules = []
        if name in spec.sentinel_zero:
            rules.append((col == 0, "sentinel_zero"))
        if name in spec.nan_placeholder:
            rules.append((F.isnan(col), "not_a_number"))
        if name in spec.ranges:
            lo, hi = spec.ranges[name]
            rules.append((~col.between(F.lit(lo), F.lit(hi)), "out_of_range"))
        if name == spec.label:
            lo, hi = spec.label_range
            rules.append((~col.between(F.lit(lo), F.lit(hi)), "bad_label"))
        if name == "sex":
            rules.append((normalise_choice(col, spec.sex_values).isNull(), "unknown_category"))
        if name in spec.allowed:
            rules.append((normalise_choice(col, spec.allowed[name]).isNull(),
                          "unknown_category"))
        if not rules:
            continue
        rule = F.when(col.isNull(), F.lit(None).cast("string"))
        for cond, label in rules:
            rule = rule.when(cond, F.lit(label))
        out[name] = rule
    return out


def violation_count(df: DataFrame, spec: ExamSpec = EXAMS) -> Column:
    """Number of values in the row that curation would turn into NULL."""
    rules = violation_rules(df, spec)
    return sum((F.when(r.isNotNull(), 1).otherwise(0) for r in rules.values()), F.lit(0))


def range_violations(df: DataFrame, spec: ExamSpec = EXAMS) -> DataFrame:
    """Every value that curation turns into NULL, one row per (key, column), with the
    raw value as text and the first rule it breaks. Expects one row per key."""
    dtypes = dict(df.dtypes)
    checks = [F.struct(F.lit(name).alias("column_name"),
                       _plain_text(F.col(name), dtypes[name]).alias("raw_value"),
                       rule.alias("rule"))
              for name, rule in violation_rules(df, spec).items()]
    flagged = df.select(F.col(spec.key), F.inline(F.array(*checks)))
    return flagged.where(F.col("rule").isNotNull()).select(
        spec.key, "column_name", "raw_value", "rule")
