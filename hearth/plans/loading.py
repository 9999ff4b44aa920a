"""Reading the exam tables and the curated views that most jobs start from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.operators.curation import curate_exams, labelled, normalise_exams
from hearth.sources.tables import read_table
from hearth.spec import EXAMS

EXAM_COLUMNS = ["exam_id", "patient_id", "site_code", "exam_time", "received_at", "age",
                "sex", "cp", "trestbps", "chol", "fbs", "restecg", "thalch", "exang",
                "oldpeak", "slope", "ca", "thal", "num", "remarks"]


def exams(spark: SparkSession, base: str) -> DataFrame:
    """The delivered exam feed, as received (repeats included)."""
    return read_table(spark, base, "heart_exams")


def curated(spark: SparkSession, base: str, columns=None) -> DataFrame:
    """One curated row per exam, optionally with ``columns`` only.

    Repeated deliveries are exact copies, so those columns are deduplicated as they are:
    Spark can do so by hash, text included.
    """
    if not columns:
        return curate_exams(exams(spark, base), EXAMS)
    feed = exams(spark, base).select(*dict.fromkeys([EXAMS.key, *columns])).distinct()
    return normalise_exams(feed, EXAMS).select(*columns)


def curated_labelled(spark: SparkSession, base: str, columns=None) -> DataFrame:
    """Curated exams with a severity grade, optionally projected to ``columns``."""
    if not columns:
        return labelled(curated(spark, base), EXAMS)
    return labelled(curated(spark, base, [*dict.fromkeys([*columns, EXAMS.label])]), EXAMS).select(*columns)


def sites(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "sites")


def code_labels(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "code_labels").dropDuplicates(["field", "code"])
