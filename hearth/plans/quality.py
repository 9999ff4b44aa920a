"""Data quality of the delivery feed: repeats, late arrivals, volumes, per-site
scorecards, patient histories and cheap per-site estimates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.functions.cleaning import norm_upper
from hearth.functions.numeric import exact_percent
from hearth.functions.timeparts import MICROS_PER_DAY, delay_micros, later_than_days, utc_month
from hearth.operators.curation import dedupe_by_key, violation_count
from hearth.plans.loading import curated, exams, sites
from hearth.spec import EXAMS

LATE_DAYS = 30


def late_arrival_report(spark: SparkSession, base: str) -> DataFrame:
    """Per site and exam month: exams, exams received more than 30 days after the exam,
    their exact share and the longest delay in days."""
    cols = ["exam_id", "site_code", "exam_time", "received_at"]
    unique = dedupe_by_key(exams(spark, base).select(*cols), "exam_id")
    rows = unique.select(norm_upper("site_code").alias("site_code"),
                         utc_month("exam_time").alias("exam_month"),
                         later_than_days("exam_time", "received_at", LATE_DAYS).alias("late"),
                         delay_micros("exam_time", "received_at").alias("delay"))
    agg = rows.groupBy("site_code", "exam_month").agg(
        F.count(F.lit(1)).alias("exams"), F.count_if("late").alias("late_exams"),
        F.max("delay").alias("max_delay"))
    return agg.select("site_code", "exam_month", "exams", "late_exams",
                      exact_percent("late_exams", "exams").alias("late_percent"),
                      (F.col("max_delay") / F.lit(float(MICROS_PER_DAY))).alias("max_delay_days"))


def duplicate_delivery_report(spark: SparkSession, base: str) -> DataFrame:
    """Per site: rows delivered, distinct exams, exams delivered more than once and the
    number of extra copies. Rows are counted per (site, exam) first, so the per-site
    step sees one row per exam."""
    per_exam = (exams(spark, base)
                .groupBy(norm_upper("site_code").alias("site_code"), "exam_id")
                .agg(F.count(F.lit(1)).alias("copies")))
    agg = per_exam.groupBy("site_code").agg(
        F.sum("copies").alias("deliveries"), F.count(F.lit(1)).alias("exams"),
        F.count_if(F.col("copies") >= 2).alias("repeated_exams"))
    return agg.select("site_code", "deliveries", "exams", "repeated_exams",
                      (F.col("deliveries") - F.col("exams")).alias("extra_copies"))


def site_quality_scorecard(spark: SparkSession, base: str) -> DataFrame:
    """One line per site: deliveries, exams, unlabelled exams, exact share of exams
    missing cholesterol, values flagged by range validation and late exams."""
    raw = exams(spark, base)
    lo, hi = EXAMS.label_range
    c_lo, c_hi = EXAMS.ranges["chol"]
    chol = F.col("chol")
    # Copies of an exam have equal flags, so the flags are grouped instead of the readings.
    rows = raw.groupBy(
        "exam_id", norm_upper("site_code").alias("site_code"),
        (~F.coalesce(F.col("num").between(lo, hi), F.lit(False))).alias("unlabelled"),
        (chol.isNull() | (chol == 0) | ~chol.between(c_lo, c_hi)).alias("chol_missing"),
        violation_count(raw, EXAMS).alias("flags"),
        later_than_days("exam_time", "received_at", LATE_DAYS).alias("late")).agg(
        F.count(F.lit(1)).alias("copies"))
    agg = rows.groupBy("site_code").agg(
        F.sum("copies").alias("deliveries"), F.count(F.lit(1)).alias("exams"),
        F.count_if("unlabelled").alias("unlabelled_exams"),
        F.count_if("chol_missing").alias("chol_missing"),
        F.sum("flags").cast("long").alias("flagged_values"), F.count_if("late").alias("late_exams"))
    names = sites(spark, base).select(norm_upper("site_code").alias("site_code"), "site_name")
    # Both sides hold one row per site after aggregation.
    joined = agg.join(names.dropDuplicates(["site_code"]), "site_code", "left")
    return joined.select("site_code", "site_name", "deliveries", "exams", "unlabelled_exams",
                         exact_percent("chol_missing", "exams").alias("chol_missing_percent"),
                         "flagged_values", "late_exams")


def approx_distinct_patients_by_site(spark: SparkSession, base: str) -> DataFrame:
    """Per site: exact distinct exams and a HyperLogLog++ estimate of distinct patients
    (1% relative standard error). Repeated deliveries change neither figure."""
    raw = exams(spark, base).select(norm_upper("site_code").alias("site_code"), "exam_id",
                                    "patient_id")
    # In one aggregation Spark would keep a sketch for every exam.
    counts = raw.select("site_code", "exam_id").distinct().groupBy("site_code").agg(
        F.count(F.lit(1)).alias("exams"))
    estimates = raw.groupBy("site_code").agg(
        F.approx_count_distinct("patient_id", 0.01).alias("patients_estimate"))
    return counts.join(estimates, "site_code").select("site_code", "exams", "patients_estimate")


QUANTILES = [round(0.1 * i, 1) for i in range(1, 10)]


def approx_measure_deciles_by_site(spark: SparkSession, base: str) -> DataFrame:
    """Approximate deciles (1/10000 rank accuracy) of each curated reading per site.

    One aggregation over (site, column) with mergeable quantile sketches: a site that
    holds a third of all exams is summarised by bounded sketches per task."""
    cur = curated(spark, base, ["site_code", *EXAMS.measures])
    entries = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value"))
               for c in EXAMS.measures]
    long = cur.select("site_code", F.inline(F.array(*entries))).where(F.col("value").isNotNull())
    agg = long.groupBy("site_code", "column_name").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("value", QUANTILES, 10000).alias("values"))
    return agg.select("site_code", "column_name",
                      F.inline(F.arrays_zip(F.array(*[F.lit(q) for q in QUANTILES]).alias("quantile"),
                                            F.col("values").alias("value"))),
                      "n").select("site_code", "column_name", "quantile", "n", "value")


def patient_exam_history(spark: SparkSession, base: str) -> DataFrame:
    """Per patient: exams, first and last exam time, distinct sites, labelled exams,
    worst grade, grade of the latest labelled exam and whether any exam showed disease."""
    cur = curated(spark, base, ["exam_id", "patient_id", "site_code", "exam_time", "num"])
    num = F.col("num")
    latest_key = F.when(num.isNotNull(), F.struct("exam_time", "exam_id"))
    return cur.groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("exams"), F.min("exam_time").alias("first_exam"),
        F.max("exam_time").alias("last_exam"), F.count_distinct("site_code").alias("sites"),
        F.count(num).alias("labelled_exams"), F.max(num).alias("max_num"),
        F.max_by(num, latest_key).alias("latest_num"),
        F.max(num > 0).alias("ever_diseased"))


def monthly_exam_volume(spark: SparkSession, base: str) -> DataFrame:
    """Per UTC month of arrival: rows delivered, distinct exams and late exams."""
    raw = exams(spark, base).select("exam_id", "exam_time", "received_at")
    per_exam = raw.groupBy(utc_month("received_at").alias("received_month"), "exam_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.max(later_than_days("exam_time", "received_at", LATE_DAYS)).alias("late"))
    return per_exam.groupBy("received_month").agg(
        F.sum("copies").alias("deliveries"), F.count(F.lit(1)).alias("exams"),
        F.count_if("late").alias("late_exams"))
