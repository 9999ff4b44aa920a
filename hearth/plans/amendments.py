"""Applying exam corrections to the curated table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hearth.operators.amendments import apply_amendments
from hearth.plans.loading import curated
from hearth.session import job_dir
from hearth.sources.sinks import write_table
from hearth.sources.tables import read_table


def apply_exam_amendments(spark: SparkSession, base: str) -> DataFrame:
    """Curated exams with the latest correction per field applied and retracted exams
    removed. Writes the merged table and a side table of amendments that name no exam,
    and returns the merged table as written."""
    out = job_dir(spark, "apply_exam_amendments")
    merged, orphans = apply_amendments(curated(spark, base),
                                       read_table(spark, base, "exam_amendments"))
    write_table(orphans, f"{out}/orphan_amendments")
    write_table(merged, f"{out}/curated")
    return spark.read.parquet(f"{out}/curated")
