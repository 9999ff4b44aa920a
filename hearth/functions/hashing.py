"""Stable hash buckets for keyed splits."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def keyed_bucket(key, seed: int = 42, modulo: int = 10000) -> Column:
    """Bucket of a key from the md5 digest of '<seed>:<key>'.

    The first 8 hex digits of the lower-case digest are read as an unsigned 32-bit
    integer and reduced modulo ``modulo``. The bucket depends only on the key, never on
    partitioning or row order, so every job that splits the same rows agrees.
    """
    col = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(F.lit(f"{seed}:"), col.cast("string")))
    head = F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")
    return (head % F.lit(modulo)).cast("int")
