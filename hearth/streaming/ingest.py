"""Incremental curation: a stream of deliveries kept as a curated table, one row per
exam, exactly once across stops and restarts.

Each micro-batch is curated and deduplicated, then only exams not already written by an
earlier batch are added as the batch's own partition (``epoch=<batch id>``). A batch that is
replayed after a stop has the same id and input, so it rewrites the same partition with the
same rows: progress lives in the streaming checkpoint, and the table never holds an exam
twice. Copies of an exam are identical, so keeping the first is the same as an upsert. They
also share the exam's month, by which batches are partitioned: a batch is compared only with
the months it touches, however large the table has grown.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from hearth.functions.bands import map_values
from hearth.functions.timeparts import utc_month
from hearth.operators.curation import curate_exams
from hearth.spec import EXAMS, ExamSpec

EPOCH, MONTH = "epoch", "month"
#: Rows that one task writes into one month.
FILE_ROWS = 1_000_000


def _path_exists(spark: SparkSession, path: str) -> bool:
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def read_batches(spark: SparkSession, table: str, columns: T.StructType) -> DataFrame:
    """All rows that batches have written, with their batch and month.

    The schema is given rather than read: a batch that was stopped may have left a folder
    without files."""
    schema = T.StructType([*columns.fields, T.StructField(EPOCH, T.LongType()),
                           T.StructField(MONTH, T.StringType())])
    if not _path_exists(spark, table):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(table)


def append_new_keys(batch: DataFrame, batch_id: int, table: str, key: str, time: str) -> None:
    """Write rows of ``batch`` whose key no earlier batch wrote, as partition
    ``epoch=batch_id`` of ``table`` (replacing that partition on a replay).

    Rows that share a key must share the month of ``time``. A month is written by as many tasks
    as its rows need, so neither few tasks do all the work nor does each leave a small file."""
    rows = batch.withColumn(MONTH, utc_month(time)).persist()
    files = {m: -(-n // FILE_ROWS) for m, n in rows.groupBy(MONTH).count().collect()}
    earlier = (read_batches(batch.sparkSession, table, batch.schema)
               .where((F.col(EPOCH) < batch_id) & F.col(MONTH).isin(list(files))).select(key))
    file = F.pmod(F.xxhash64(key), map_values(MONTH, files, default=1))
    (rows.join(earlier, key, "left_anti").repartition(MONTH, file).write.mode("overwrite").partitionBy(MONTH)
     .parquet(f"{table}/{EPOCH}={batch_id}"))
    rows.unpersist()


def start_batches(stream: DataFrame, write: Callable[[DataFrame, int], None], checkpoint: str,
                  available_now: bool = True, processing_time: str | None = None) -> StreamingQuery:
    """Hand each micro-batch to ``write``, once or on and on."""
    writer = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def start_incremental_curation(stream: DataFrame, table: str, checkpoint: str,
                               spec: ExamSpec = EXAMS, available_now: bool = True,
                               processing_time: str | None = None) -> StreamingQuery:
    """Start keeping ``table`` current from a stream of raw exam deliveries."""
    def upsert(batch: DataFrame, batch_id: int) -> None:
        append_new_keys(curate_exams(batch, spec), batch_id, table, spec.key, spec.exam_time)

    return start_batches(stream, upsert, checkpoint, available_now, processing_time)


def read_curated_table(spark: SparkSession, table: str, columns: T.StructType) -> DataFrame:
    """The rows of ``table`` without the columns that partition it; none before the first batch."""
    return read_batches(spark, table, columns).drop(EPOCH, MONTH)
