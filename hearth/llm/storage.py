"""Tables that a job writes on its way, kept in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from hearth.session import job_dir


class Shelf:
    """Tables that one job writes on its way and removes when it has used them."""

    def __init__(self):
        self._paths: list[tuple[DataFrame, str]] = []

    def settle(self, df: DataFrame, name: str) -> DataFrame:
        """Like the function of that name; ``clear`` removes the table."""
        path = job_dir(df.sparkSession, f"llm-{name}")
        table = _written(df, path)
        self._paths.append((table, path))
        return table

    def clear(self, *keep: DataFrame) -> None:
        """Remove the tables written so far but for ``keep``. Nothing may read them any more."""
        for table, path in self._paths:
            if not any(table is k for k in keep):
                context = table.sparkSession.sparkContext
                folder = context._jvm.org.apache.hadoop.fs.Path(path)
                folder.getFileSystem(context._jsc.hadoopConfiguration()).delete(folder, True)
        self._paths = [(t, p) for t, p in self._paths if any(t is k for k in keep)]


def _written(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def settle(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet in the shared folder and return the written table.

    What follows reads files instead of recomputing ``df``: rows stay the same however
    often a task is retried, and an executor's loss costs only the tasks it was running.
    """
    return _written(df, job_dir(df.sparkSession, f"llm-{name}"))
