"""Writing result tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from hearth.session import job_dir


def write_table(df: DataFrame, path: str, mode: str = "overwrite",
                partition_by: Sequence[str] | None = None) -> str:
    """Write ``df`` as Parquet at ``path`` and return the path.

    Overwrite makes a rerun replace its own output, so a retried job does not double
    rows. ``partition_by`` splits the table into folders for partition pruning.
    """
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` in the session's output folder and return the written table.

    Steps that use it several times read its columns from files instead of deduplicating
    the feed again, and an executor's loss costs only the tasks it was running.
    """
    path = write_table(df, job_dir(df.sparkSession, name))
    return df.sparkSession.read.schema(df.schema).parquet(path)
