"""Distributions, correlations, outliers and single-reading discrimination."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.operators.metrics import roc_auc
from hearth.operators.stats import correlation_matrix, histograms, kernel_density, outlier_flags
from hearth.plans.loading import curated, curated_labelled
from hearth.plans.preparation import prepared
from hearth.sources.sinks import stored
from hearth.spec import EXAMS


def measure_correlation_matrix(spark: SparkSession, base: str) -> DataFrame:
    """Pearson r between every pair of prepared features and the severity grade."""
    return correlation_matrix(prepared(spark, base), [*EXAMS.features, "num"])


def measure_histograms(spark: SparkSession, base: str) -> DataFrame:
    """Equal-width histograms of the standardised measures, empty bins included."""
    return histograms(prepared(spark, base), list(EXAMS.measures))


def measure_kernel_density(spark: SparkSession, base: str) -> DataFrame:
    """Gaussian kernel density of each standardised measure on a 200-point grid."""
    return kernel_density(prepared(spark, base), list(EXAMS.measures), 200)


def measure_outlier_flags(spark: SparkSession, base: str) -> DataFrame:
    """Curated readings more than three standard deviations from their column mean."""
    cur = stored(curated(spark, base, ["exam_id", *EXAMS.measures]), "exams")
    return outlier_flags(cur, "exam_id", list(EXAMS.measures), 3.0)


def measure_roc_auc(spark: SparkSession, base: str) -> DataFrame:
    """How well each raw reading alone separates diseased from healthy exams (AUC)."""
    data = curated_labelled(spark, base, ["num", *EXAMS.measures])
    entries = [F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("score"))
               for c in EXAMS.measures]
    long = data.select((F.col("num") > 0).cast("int").alias("target"),
                       F.inline(F.array(*entries)))
    names = spark.createDataFrame([(c,) for c in EXAMS.measures], "column_name string")
    found = names.join(roc_auc(long, "score", "target", ["column_name"]), "column_name", "left")
    none = F.lit(0).cast("long")
    return found.select("column_name", F.coalesce("n", none).alias("n"),
                        F.coalesce("positives", none).alias("positives"), "auc")
