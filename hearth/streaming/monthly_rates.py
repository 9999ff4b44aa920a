"""Monthly disease rates per site from the delivery stream.

Exams received at most 30 days after the exam count towards their exam month; later
arrivals are set aside in a side table. Both times stand in each row, so a row alone tells
whether it is late: deliveries may come in any order and none is lost. Accepted exams are
kept once each with the few columns that the rates need, partitioned by month, and the month
table is counted from them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from hearth.functions.cleaning import in_range_or_null, norm_upper
from hearth.functions.numeric import exact_percent
from hearth.functions.timeparts import later_than_days, utc_month
from hearth.operators.curation import dedupe_by_key
from hearth.spec import EXAMS
from hearth.streaming.ingest import append_new_keys, read_batches, read_curated_table, start_batches

ACCEPT_DAYS = 30
ACCEPTED = T.StructType([
    T.StructField("exam_id", T.LongType()), T.StructField("site_code", T.StringType()),
    T.StructField("exam_time", T.TimestampType()), T.StructField("num", T.IntegerType())])


def start_monthly_rates(stream: DataFrame, out_dir: str, available_now: bool = True
                        ) -> list[StreamingQuery]:
    """Start the stream that keeps accepted exams (``<out>/accepted``) and the late arrivals
    set aside (``<out>/late_exams``)."""
    lo, hi = EXAMS.label_range
    late = later_than_days("exam_time", "received_at", ACCEPT_DAYS)

    def write(batch: DataFrame, batch_id: int) -> None:
        accepted = batch.where(~late).select(
            "exam_id", norm_upper("site_code").alias("site_code"), "exam_time",
            in_range_or_null("num", lo, hi).cast("int").alias("num"))
        append_new_keys(dedupe_by_key(accepted, "exam_id"), batch_id, f"{out_dir}/accepted",
                        "exam_id", "exam_time")
        append_new_keys(dedupe_by_key(batch.where(late), "exam_id"), batch_id,
                        f"{out_dir}/late_exams", "exam_id", "exam_time")

    return [start_batches(stream, write, f"{out_dir}/_checkpoint", available_now)]


def monthly_rates(spark: SparkSession, out_dir: str) -> DataFrame:
    """The month table: per site and UTC exam month, accepted exams, labelled exams,
    cases and the exact half-up disease rate."""
    months = read_batches(spark, f"{out_dir}/accepted", ACCEPTED).groupBy(
        "site_code", utc_month("exam_time").alias("exam_month")).agg(
        F.count(F.lit(1)).alias("exams"), F.count("num").alias("labelled"),
        F.count_if(F.col("num") >= 1).alias("cases"))
    return months.select("site_code", "exam_month", "exams", "labelled", "cases",
                         exact_percent("cases", "labelled").alias("rate_percent"))


def late_exams(spark: SparkSession, out_dir: str, columns: T.StructType) -> DataFrame:
    """Exams set aside because they arrived more than 30 days after the exam; ``columns`` are
    those of the stream."""
    return read_curated_table(spark, f"{out_dir}/late_exams", columns)
