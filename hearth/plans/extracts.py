"""Exam tables handed out as files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hearth.plans.loading import EXAM_COLUMNS, curated
from hearth.session import job_dir
from hearth.sources.csv_files import read_csv_by_header, write_csv


def exam_csv_extract(spark: SparkSession, base: str) -> DataFrame:
    """Curated exams as headed CSV files, apart by site, read back from these files."""
    exams = curated(spark, base).select(*EXAM_COLUMNS)
    path = write_csv(exams, job_dir(spark, "exam_csv_extract"), "site_code")
    return read_csv_by_header(spark, path, exams.schema)
