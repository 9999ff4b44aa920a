"""Merging field-level corrections and retractions into curated exams.

Corrections are reduced to the latest value per (exam, field) with aggregations keyed by
exam, then joined to the curated table once; both sides are partitioned by exam id, so
the merge is one co-partitioned join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hearth.operators.curation import curated_columns, normalise_exams
from hearth.spec import EXAMS, ExamSpec

AMENDABLE = ("age", "sex", "cp", "trestbps", "chol", "fbs", "restecg", "thalch", "exang",
             "oldpeak", "slope", "ca", "thal", "num")


def normalised_amendments(amendments: DataFrame) -> DataFrame:
    """One row per amendment id, field names trimmed and lower-cased."""
    unique = amendments.dropDuplicates(["amendment_id"])
    return unique.withColumn("field_name", F.lower(F.trim("field_name"))) \
        .withColumn("action", F.lower(F.trim("action")))


def _read_text(text: Column, dtype: str) -> Column:
    """Amendment text read as ``dtype``; text that does not parse becomes NULL."""
    t = F.trim(text)
    if dtype == "boolean":
        low = F.lower(t)
        return F.when(low == "true", F.lit(True)).when(low == "false", F.lit(False))
    if dtype == "string":
        return text
    return t.try_cast(dtype)


def latest_sets(amendments: DataFrame, fields: Sequence[str] = AMENDABLE) -> DataFrame:
    """Per exam, a map field -> new value text of the latest 'set' amendment per field
    (latest amended_at, ties to the larger amendment_id); a NULL value clears."""
    sets = amendments.where((F.col("action") == "set") & F.col("field_name").isin(*fields))
    per_field = sets.groupBy("exam_id", "field_name").agg(
        F.max_by("new_value", F.struct("amended_at", "amendment_id")).alias("new_value"))
    return per_field.groupBy("exam_id").agg(
        F.map_from_entries(F.collect_list(F.struct("field_name", "new_value"))).alias("_sets"))


def apply_amendments(curated: DataFrame, amendments: DataFrame, spec: ExamSpec = EXAMS,
                     fields: Sequence[str] = AMENDABLE) -> tuple[DataFrame, DataFrame]:
    """(merged, orphans): curated exams with corrections applied and retracted exams
    removed, and the amendments whose exam id no curated exam carries.

    Amended values are read as the column's type and cleaned by the curation rules, so
    placeholders, impossible readings, unknown categories and unparsable text become
    NULL. Applying the same amendments to the result again changes nothing.
    """
    amend = normalised_amendments(amendments)
    ids = curated.select(spec.key)
    orphans = amend.join(ids, spec.key, "left_anti")
    # Amendments of unknown exams meet no row in the joins below.
    retracted = amend.where(F.col("action") == "retract").select(spec.key).distinct()
    sets = latest_sets(amend, fields)
    dtypes = dict(curated.dtypes)
    joined = curated.join(retracted, spec.key, "left_anti").join(sets, spec.key, "left")
    cols = []
    for c in curated.columns:
        if c in fields:
            has = F.coalesce(F.map_contains_key("_sets", F.lit(c)), F.lit(False))
            value = _read_text(F.element_at("_sets", F.lit(c)), dtypes[c])
            cols.append(F.when(has, value).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    merged = normalise_exams(joined.select(*cols), spec)
    return merged, orphans


def label_as_of(exams: DataFrame, amendments: DataFrame, instant: str, spec: ExamSpec = EXAMS) -> DataFrame:
    """``exams`` with ``first_num`` and ``current_num``: the corrected severity as known before
    the exam's own ``instant`` (a column in microseconds), and with all corrections.

    A retracted exam has neither label. ``amendments`` are normalised ones.
    """
    order = F.struct("amended_at", "amendment_id")
    early = F.unix_micros("amended_at") < F.col(instant)
    graded = (F.col("action") == "set") & (F.col("field_name") == spec.label)
    retracted = F.col("action") == "retract"
    changes = (amendments.where(graded | retracted).join(exams.select(spec.key, instant), spec.key)
               .groupBy(spec.key).agg(*[
                   f.alias(name) for kind, known in (("first", early), ("current", F.lit(True))) for name, f in (
                       (f"_{kind}_gone", F.bool_or(retracted & known)),
                       (f"_{kind}_set", F.bool_or(graded & known)),
                       (f"_{kind}_value", F.max_by("new_value", F.when(graded & known, order))))]))
    joined = exams.join(changes, spec.key, "left")
    out = {}
    for kind in ("first", "current"):
        value = _read_text(F.col(f"_{kind}_value"), "int")
        low, high = spec.label_range
        changed = F.when(F.coalesce(f"_{kind}_set", F.lit(False)), F.when(value.between(low, high), value)).otherwise(
            F.col(spec.label))
        out[f"{kind}_num"] = F.when(~F.coalesce(f"_{kind}_gone", F.lit(False)), changed)
    return joined.withColumns(out).select(*exams.columns, *out)


def _of_field(values: dict[str, Column]) -> Column:
    """The value that belongs to the row's ``field_name``."""
    chosen = F.lit(None)
    for name, value in values.items():
        chosen = F.when(F.col("field_name") == name, value).otherwise(chosen)
    return chosen


def amendment_history(curated: DataFrame, amendments: DataFrame, spec: ExamSpec = EXAMS,
                      fields: Sequence[str] = AMENDABLE) -> DataFrame:
    """Every correction of a curated exam, in order, with the value before and after it.

    The first change of a field starts from the curated value and each later one from what its
    predecessor left. Numbers stand in ``number_before`` and ``number_after``, other values as
    text. ``in_force`` marks retractions, and last changes of exams without one.
    """
    dtypes = dict(curated.dtypes)
    numeric = [c for c in fields if dtypes[c] not in ("string", "boolean")]
    texts = [c for c in fields if c not in numeric]
    amend = normalised_amendments(amendments)
    set_field = (F.col("action") == "set") & F.col("field_name").isin(*fields)
    amend = amend.where(set_field | (F.col("action") == "retract")).withColumn(
        "field_name", F.when(F.col("action") == "retract", F.lit("*")).otherwise(F.col("field_name")))
    rows = amend.join(curated.select(spec.key, *[F.col(c).alias(f"_old_{c}") for c in fields]), spec.key)
    # The new value, read as every field's type, passes that field's curation rules.
    read = rows.select("*", *[_read_text(F.col("new_value"), dtypes[c]).alias(c) for c in fields])
    rules = curated_columns(read, spec)
    after = {c: rules.get(c, F.col(c)) for c in fields}
    old = {c: F.col(f"_old_{c}") for c in fields}
    both = {}
    for name, columns, dtype in (("number", numeric, "double"), ("text", texts, "string")):
        for side, values in (("start", old), ("after", after)):
            both[f"{name}_{side}"] = _of_field({c: values[c].cast(dtype) for c in columns}).cast(dtype)
    of_exam = Window.partitionBy(spec.key)
    turn = Window.partitionBy(spec.key, "field_name").orderBy("amended_at", "amendment_id")
    first, last = F.row_number().over(turn) == 1, F.lead("amendment_id").over(turn).isNull()
    retraction = F.col("field_name") == "*"
    before = {f"{c}_before": F.when(first, F.col(f"{c}_start")).otherwise(F.lag(f"{c}_after").over(turn))
              for c in ("number", "text")}
    return (read.select("amendment_id", spec.key, "field_name", "amended_at", "reason",
                        *[v.alias(c) for c, v in both.items()])
            .withColumns({**before, "in_force": retraction | (last & ~F.bool_or(retraction).over(of_exam))})
            .select("amendment_id", spec.key, "field_name", "amended_at", "reason", "number_before", "number_after",
                    "text_before", "text_after", "in_force"))
