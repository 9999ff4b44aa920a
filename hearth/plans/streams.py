"""Streaming jobs run to completion over the exam table as it stands.

Each input location has one output folder with one checkpoint, so a later run, in any
session, goes on where the last one ended or was stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hearth.session import input_key, job_dir
from hearth.streaming.ingest import read_curated_table, start_incremental_curation
from hearth.streaming.monthly_rates import monthly_rates, start_monthly_rates
from hearth.streaming.sources import exam_stream

# The exam table is one Parquet file; a bracket glob lets the file source watch it.
EXAM_FILE_PATTERN = "heart_exams.parque[t]"


def incremental_exam_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Stream the exam table into a curated table (one row per exam) and return it."""
    out = job_dir(spark, "incremental_exam_ingest", input_key(base))
    stream = exam_stream(spark, base, EXAM_FILE_PATTERN)
    start_incremental_curation(stream, f"{out}/curated", f"{out}/_checkpoint").awaitTermination()
    return read_curated_table(spark, f"{out}/curated", stream.schema)


def streaming_monthly_site_rates(spark: SparkSession, base: str) -> DataFrame:
    """Stream the exam table into monthly per-site disease rates and return them."""
    out = job_dir(spark, "streaming_monthly_site_rates", input_key(base))
    for query in start_monthly_rates(exam_stream(spark, base, EXAM_FILE_PATTERN), out):
        query.awaitTermination()
    return monthly_rates(spark, out)
