"""Parsing raw CSV export lines that arrive as a table of (file, line number, text).

Each file's first line is its header, and files may order or case their columns
differently, so values are mapped to columns by header name per file. Splitting,
trimming, validation and typing are Spark SQL expressions evaluated in parallel; the
only shuffle is the join of every line with its file's header row.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The export's sixteen columns, in their usual order, with the type each is read as.
EXPORT_COLUMNS = ("id", "age", "sex", "dataset", "cp", "trestbps", "chol", "fbs", "restecg",
                  "thalch", "exang", "oldpeak", "slope", "ca", "thal", "num")
EXPORT_TYPES = {"id": "bigint", "age": "int", "trestbps": "int", "chol": "int", "thalch": "int",
                "ca": "int", "num": "int", "oldpeak": "double", "fbs": "boolean",
                "exang": "boolean"}

# A comma that is outside double quotes: an even number of quotes follows it.
SPLIT_OUTSIDE_QUOTES = ',(?=(?:[^"]*"[^"]*")*[^"]*$)'
INTEGER_TEXT = r"^[+-]?[0-9]+$"
DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"
MISSING_TEXT = ("", "?")

OUTCOMES = ("header", "blank", "repeated_header", "bad_field_count", "bad_value", "accepted")


def clean_line(c) -> Column:
    """The line without a trailing carriage return."""
    return F.regexp_replace(c, "\r$", "")


def split_fields(text: Column) -> Column:
    """Fields split on commas outside quotes, each trimmed and stripped of quotes."""
    # The pattern looks ahead to the end of the line at each comma: only quotes need that.
    parts = F.when(F.contains(text, F.lit('"')), F.split(text, SPLIT_OUTSIDE_QUOTES, -1)).otherwise(
        F.split(text, ",", -1))
    return F.transform(parts, lambda f: F.trim(F.regexp_replace(F.trim(f), '^"|"$', "")))


def _is_missing(v: Column) -> Column:
    return v.isNull() | v.isin(*MISSING_TEXT)


def valid_as(v: Column, dtype: str) -> Column:
    """Whether non-missing text ``v`` can be read as ``dtype`` (true for missing)."""
    if dtype in ("int", "bigint"):
        ok = v.rlike(INTEGER_TEXT) & v.try_cast(dtype).isNotNull()
    elif dtype == "double":
        ok = v.rlike(DECIMAL_TEXT)
    elif dtype == "boolean":
        ok = F.lower(v).isin("true", "false")
    else:
        ok = F.lit(True)
    return _is_missing(v) | ok


def typed(v: Column, dtype: str) -> Column:
    """Text as ``dtype``; missing text becomes NULL."""
    present = F.when(~_is_missing(v), v)
    if dtype == "boolean":
        return F.lower(present) == F.lit("true")
    if dtype == "string":
        return present
    return present.cast(dtype)


def classify_lines(lines: DataFrame, columns: Sequence[str] = EXPORT_COLUMNS,
                types: Mapping[str, str] = EXPORT_TYPES) -> DataFrame:
    """Every line with its ``outcome`` and its raw field text per export column.

    Outcomes: header (line 1), blank, repeated_header, bad_field_count, bad_value,
    accepted. Field text columns are named ``raw_<column>`` and are NULL unless the
    line has the header's field count.
    """
    lines = lines.withColumn("_clean", clean_line(F.col("line")))
    headers = lines.where(F.col("line_no") == 1).select(
        "file_name", F.trim("_clean").alias("_header_text"),
        F.transform(split_fields(F.col("_clean")), lambda h: F.lower(h)).alias("_names"))
    # One header row per file; Spark broadcasts it when the file count is small and
    # splits hot files with adaptive skew handling otherwise.
    joined = lines.join(headers, "file_name", "left")
    fields = split_fields(F.col("_clean"))
    body = joined.withColumn("_fields", fields)
    n_ok = F.size("_fields") == F.size("_names")
    raw = {}
    for c in columns:
        pos = F.array_position(F.col("_names"), c)
        raw[c] = F.when(n_ok & (pos > 0), F.element_at(F.col("_fields"), pos.cast("int")))
    body = body.select("*", *[raw[c].alias(f"raw_{c}") for c in columns])
    bad_value = F.lit(False)
    for c in columns:
        bad_value = bad_value | ~valid_as(F.col(f"raw_{c}"), types.get(c, "string"))
    trimmed = F.trim("_clean")
    outcome = (F.when(F.col("line_no") == 1, "header")
               .when(trimmed == "", "blank")
               .when(trimmed == F.col("_header_text"), "repeated_header")
               .when(F.col("_names").isNull() | ~n_ok, "bad_field_count")
               .when(bad_value, "bad_value")
               .otherwise("accepted"))
    return body.withColumn("outcome", outcome).drop("_fields")


def accepted_records(classified: DataFrame, columns: Sequence[str] = EXPORT_COLUMNS,
                     types: Mapping[str, str] = EXPORT_TYPES) -> DataFrame:
    """Typed rows of accepted lines, keyed by (file_name, line_no)."""
    ok = classified.where(F.col("outcome") == "accepted")
    return ok.select("file_name", "line_no",
                     *[typed(F.col(f"raw_{c}"), types.get(c, "string")).alias(c) for c in columns])


def rejected_lines(classified: DataFrame) -> DataFrame:
    """Lines that were rejected, with their text and reason."""
    return (classified.where(F.col("outcome").isin("bad_field_count", "bad_value"))
            .select("file_name", "line_no", "line", F.col("outcome").alias("reason")))


def outcome_counts(classified: DataFrame) -> DataFrame:
    """Lines per file and outcome."""
    return classified.groupBy("file_name", "outcome").agg(F.count(F.lit(1)).alias("lines"))


def infer_types(classified: DataFrame, columns: Sequence[str] = EXPORT_COLUMNS) -> DataFrame:
    """The narrowest type holding every non-missing value of each column, over lines
    that are neither blank nor headers and have the header's field count (lines that
    fail a value check included): int, bigint, double, boolean, else string."""
    # Conditional aggregates rather than a filter: a filter on the outcome would be pushed
    # below the projections and re-run the line split once per referenced field.
    candidate = F.col("outcome").isin("accepted", "bad_value")
    aggs = []
    for i, c in enumerate(columns):
        v = F.col(f"raw_{c}")
        present = candidate & ~_is_missing(v)
        aggs += [F.count_if(present).alias(f"n{i}"),
                 F.bool_and(~present | (v.rlike(INTEGER_TEXT) & v.try_cast("int").isNotNull())).alias(f"i{i}"),
                 F.bool_and(~present | (v.rlike(INTEGER_TEXT) & v.try_cast("bigint").isNotNull())).alias(f"l{i}"),
                 F.bool_and(~present | v.rlike(DECIMAL_TEXT)).alias(f"d{i}"),
                 F.bool_and(~present | F.lower(v).isin("true", "false")).alias(f"b{i}")]
    wide = classified.agg(*aggs)
    entries = []
    for i, c in enumerate(columns):
        n = F.coalesce(F.col(f"n{i}"), F.lit(0).cast("long"))
        t = (F.when(n == 0, "string").when(F.col(f"i{i}"), "int").when(F.col(f"l{i}"), "bigint")
             .when(F.col(f"d{i}"), "double").when(F.col(f"b{i}"), "boolean").otherwise("string"))
        entries.append(F.struct(F.lit(c).alias("column_name"), t.alias("inferred_type"),
                                n.alias("non_missing")))
    return wide.select(F.inline(F.array(*entries)))
