"""Profiles of the raw feed and of the curated labelled exams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.operators import profile
from hearth.operators.curation import dedupe_by_key
from hearth.plans.loading import EXAM_COLUMNS, curated_labelled, exams
from hearth.spec import EXAMS

CATEGORY_COLUMNS = ["site_code", "sex", "cp", "fbs", "restecg", "exang", "slope", "thal"]


def _missing_flags(spark: SparkSession, base: str) -> DataFrame:
    """Distinct exams with each value reduced to NULL, true (a placeholder) or false.

    The shuffle that removes repeated deliveries moves flags instead of readings and text."""
    placeholders = {"trestbps": F.col("trestbps") == 0, "chol": F.col("chol") == 0,
                    "oldpeak": F.isnan("oldpeak")}
    flags = [F.when(F.col(c).isNotNull(), placeholders.get(c, F.lit(False))).alias(c)
             for c in EXAM_COLUMNS if c != "exam_id"]
    return exams(spark, base).select("exam_id", *flags).distinct()


def null_counts_by_column(spark: SparkSession, base: str) -> DataFrame:
    """Per raw column over distinct exams: true NULLs, placeholder values, their sum."""
    marks = {c: F.col(c) for c in ("trestbps", "chol", "oldpeak")}
    return profile.null_counts(_missing_flags(spark, base), EXAM_COLUMNS, marks).drop("rows")


def null_percentages_by_column(spark: SparkSession, base: str) -> DataFrame:
    """Per raw column: NULLs plus placeholders as an exact half-up percentage of exams."""
    marks = {c: F.col(c) for c in ("trestbps", "chol", "oldpeak")}
    return profile.null_percentages(_missing_flags(spark, base), EXAM_COLUMNS, marks)


def category_value_counts(spark: SparkSession, base: str) -> DataFrame:
    """Exams per raw value of each category column, spelling variants and NULL kept."""
    unique = dedupe_by_key(exams(spark, base).select("exam_id", *CATEGORY_COLUMNS), "exam_id")
    return profile.value_counts(unique, CATEGORY_COLUMNS, "exams")


def category_modes(spark: SparkSession, base: str) -> DataFrame:
    """Most frequent curated value of each category column (the fill value)."""
    return profile.column_modes(curated_labelled(spark, base, EXAMS.categories), list(EXAMS.categories))


def measure_medians_exact(spark: SparkSession, base: str) -> DataFrame:
    """Exact lower median of each curated reading."""
    return profile.lower_medians(curated_labelled(spark, base, EXAMS.measures), list(EXAMS.measures))


def measure_medians_approx(spark: SparkSession, base: str) -> DataFrame:
    """Approximate median of each curated reading, within 1% rank error."""
    return profile.approx_medians(curated_labelled(spark, base, EXAMS.measures), list(EXAMS.measures))
