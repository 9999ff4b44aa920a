"""Streaming reads of exam deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def exam_stream(spark: SparkSession, source_dir: str, pattern: str = "*.parquet",
                schema=None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files in ``source_dir`` that match ``pattern``.

    New files are picked up in modification order; ``max_files_per_trigger`` bounds the
    size of each micro-batch. The schema is taken from the files present when not given.
    """
    path = f"{source_dir.rstrip('/')}/{pattern}"
    if schema is None:
        schema = spark.read.option("basePath", source_dir).parquet(path).schema
    reader = spark.readStream.schema(schema).option("basePath", source_dir)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)
