"""Jobs over the exam feed itself: repeats, curation, placeholders, labels, validation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.functions.cleaning import placeholder_to_null
from hearth.operators.curation import dedupe_by_key, range_violations
from hearth.plans.loading import curated, exams
from hearth.session import job_dir
from hearth.sources.sinks import write_table
from hearth.spec import EXAMS


def count_exams(spark: SparkSession, base: str) -> DataFrame:
    """Delivered rows, distinct exams, and labelled versus unlabelled exams.

    Deliveries are counted before the dedupe and exams after it, in one job: the
    per-exam partial counts carry the number of copies through the shuffle on exam_id.
    """
    lo, hi = EXAMS.label_range
    per_exam = (exams(spark, base).groupBy("exam_id")
                .agg(F.count(F.lit(1)).alias("copies"),
                     F.max(F.col("num").between(lo, hi)).alias("is_labelled")))
    counts = per_exam.agg(F.sum("copies").alias("deliveries"),
                          F.count(F.lit(1)).alias("exams"),
                          F.count_if(F.coalesce("is_labelled", F.lit(False))).alias("labelled_exams"))
    return counts.select(
        F.coalesce("deliveries", F.lit(0)).cast("long").alias("deliveries"), "exams",
        "labelled_exams", (F.col("exams") - F.col("labelled_exams")).alias("unlabelled_exams"))


def dedupe_redelivered_exams(spark: SparkSession, base: str) -> DataFrame:
    """One row per exam_id with every column exactly as delivered."""
    return dedupe_by_key(exams(spark, base), "exam_id")


def curate_exam_records(spark: SparkSession, base: str) -> DataFrame:
    """The curated exam table, written with its quarantine of nulled values.

    Writes ``curated`` (one row per exam) and ``quarantine`` (exam_id, column_name,
    raw_value, rule for every value a range or list rule made NULL) and returns the
    curated table as written.
    """
    out = job_dir(spark, "curate_exam_records")
    write_table(_violations(spark, base), f"{out}/quarantine")
    write_table(curated(spark, base), f"{out}/curated")
    return spark.read.parquet(f"{out}/curated")


def _violations(spark: SparkSession, base: str) -> DataFrame:
    """Range and list violations, one row per (exam, column).

    Copies of an exam are identical, so violations are found on every delivered row and
    only the flagged values are deduplicated: the shuffle carries a few short rows
    instead of every full exam record.
    """
    flagged = range_violations(exams(spark, base).drop("remarks"), EXAMS)
    return dedupe_by_key(flagged, ["exam_id", "column_name"])


def exam_range_validation(spark: SparkSession, base: str) -> DataFrame:
    """Every sentinel, NaN, out-of-range, bad-label or unknown-category value, one row
    per exam and column, written to a quarantine table and returned from it."""
    out = job_dir(spark, "exam_range_validation")
    write_table(_violations(spark, base), f"{out}/quarantine")
    return spark.read.parquet(f"{out}/quarantine")


def sentinel_zero_to_null(spark: SparkSession, base: str) -> DataFrame:
    """trestbps and chol with the placeholder 0 turned into NULL, one row per exam."""
    unique = dedupe_by_key(exams(spark, base).select("exam_id", "trestbps", "chol"), "exam_id")
    return unique.select("exam_id",
                         placeholder_to_null("trestbps", zero=True).alias("trestbps"),
                         placeholder_to_null("chol", zero=True).alias("chol"))


def binarize_severity(spark: SparkSession, base: str) -> DataFrame:
    """The disease label (num > 0) for every exam graded 0..4."""
    lo, hi = EXAMS.label_range
    unique = dedupe_by_key(exams(spark, base).select("exam_id", "num"), "exam_id")
    return (unique.where(F.col("num").between(lo, hi))
            .select("exam_id", "num", (F.col("num") > 0).cast("int").alias("target")))
