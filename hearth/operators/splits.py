"""Keyed train/test splits."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hearth.functions.hashing import keyed_bucket


def keyed_split(df: DataFrame, key: str, seed: int = 42, test_from: int = 8000,
                modulo: int = 10000) -> DataFrame:
    """Add ``bucket`` and ``split`` ('train' / 'test') from a stable hash of ``key``.

    A row is in the test set when its bucket is ``test_from`` or more (20% by default).
    Unlike ``randomSplit``, the assignment depends only on the key, so it is the same
    for every partitioning, every rerun and every model that uses it.
    """
    bucket = keyed_bucket(key, seed, modulo)
    return df.withColumn("bucket", bucket).withColumn(
        "split", F.when(F.col("bucket") >= test_from, F.lit("test")).otherwise(F.lit("train")))
