"""Table access: Parquet tables in a folder, headed CSV files, SQL views."""

from __future__ import annotations

import os
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` inside ``base_dir`` (``<name>.parquet``)."""
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str,
               columns: Sequence[str] | None = None) -> DataFrame:
    """Read a Parquet table; selecting ``columns`` early lets the scan prune the rest."""
    df = spark.read.parquet(table_path(base_dir, name))
    return df.select(*columns) if columns else df


def read_csv(spark: SparkSession, path: str, header: bool = True, sep: str = ",",
             schema=None, infer_schema: bool = True, fmt: str = "csv") -> DataFrame:
    """Read delimited text with a header line, inferring types unless a schema is given.

    On large inputs pass ``schema``: inference reads the whole input once more.
    """
    reader = spark.read.format(fmt).option("header", header).option("sep", sep)
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", infer_schema)
    return reader.load(path)


def register_view(df: DataFrame, name: str) -> DataFrame:
    """Publish a DataFrame to SQL as a session view; a second call replaces it."""
    df.createOrReplaceTempView(name)
    return df


def run_sql(spark: SparkSession, text: str, frames: Mapping[str, DataFrame] | None = None,
            **args) -> DataFrame:
    """Run SQL against the session's views and ``frames``.

    The text names frames in braces (``{exams}``) and values with a colon (``:k``).
    """
    return spark.sql(text, args or None, **(frames or {}))
