"""Streams that arrive out of order, stop and resume; readings that are mostly missing."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from hearth.operators.prepare import PreparationError
from hearth.plans import preparation, records, reports, statistics, streams
from hearth.streaming.ingest import read_curated_table, start_incremental_curation
from hearth.streaming.monthly_rates import late_exams, monthly_rates, start_monthly_rates
from hearth.streaming.sources import exam_stream


def test_no_exam_is_lost_when_the_newest_come_first(spark, small_dir, scratch_dir):
    table = pq.read_table(os.path.join(small_dir, "heart_exams.parquet")).sort_by(
        [("exam_time", "descending")])
    step = -(-table.num_rows // 4)
    for k in range(4):
        path = os.path.join(scratch_dir, f"part-{k}.parquet")
        pq.write_table(table.slice(k * step, step), path)
        os.utime(path, (1_000_000 + k, 1_000_000 + k))
    out = os.path.join(scratch_dir, "_rates")
    for query in start_monthly_rates(exam_stream(spark, scratch_dir, max_files_per_trigger=1), out):
        query.awaitTermination()
    kept = monthly_rates(spark, out).agg(F.sum("exams")).first()[0]
    assert kept + late_exams(spark, out, records.exams(spark, small_dir).schema).count() == records.count_exams(spark, small_dir).first()["exams"]


def test_an_empty_feed_gives_an_empty_table(spark, small_dir, scratch_dir):
    feed = records.exams(spark, small_dir)
    feed.limit(0).write.parquet(os.path.join(scratch_dir, "heart_exams.parquet"))
    found = streams.incremental_exam_ingest(spark, scratch_dir)
    assert found.columns == feed.columns and found.count() == 0
    assert streams.streaming_monthly_site_rates(spark, scratch_dir).count() == 0


def test_streaming_jobs_take_a_path_with_a_scheme_and_resume(spark, small_dir):
    base = f"file://{small_dir}"
    exams = records.count_exams(spark, small_dir).first()["exams"]
    for _ in range(2):
        assert streams.incremental_exam_ingest(spark, base).count() == exams
    first = sorted(map(tuple, streams.streaming_monthly_site_rates(spark, base).collect()), key=str)
    assert sorted(map(tuple, streams.streaming_monthly_site_rates(spark, base).collect()), key=str) == first


def test_a_stop_in_the_first_batch_leaves_nothing_in_the_way(spark, small_dir, scratch_dir):
    table = os.path.join(scratch_dir, "curated")
    os.makedirs(os.path.join(table, "epoch=0", "_temporary"))
    stream = exam_stream(spark, small_dir, "heart_exams.parque[t]")
    start_incremental_curation(stream, table, os.path.join(scratch_dir, "ckpt")).awaitTermination()
    assert read_curated_table(spark, table, stream.schema).count() == records.count_exams(spark, small_dir).first()["exams"]


@pytest.fixture()
def sparse_dir(spark, small_dir, scratch_dir):
    """Exams of which most have no oldpeak."""
    exams = spark.read.parquet(f"{small_dir}/heart_exams.parquet")
    exams.withColumn("oldpeak", F.when(F.col("exam_id") % 10 < 2, F.col("oldpeak"))).write.parquet(
        f"{scratch_dir}/heart_exams.parquet")
    return scratch_dir


def test_reports_do_not_depend_on_readings_they_do_not_use(spark, small_dir, sparse_dir):
    for job in (reports.rate_by_sex, reports.top_risk_combinations, preparation.impute_categories_mode,
                preparation.band_age_zscore):
        assert sorted(map(str, job(spark, sparse_dir).collect())) == sorted(
            map(str, job(spark, small_dir).collect()))
    filled = preparation.impute_measures_median(spark, sparse_dir)
    assert filled.where("oldpeak is null").count() == 0
    with pytest.raises(PreparationError):
        preparation.prepare_exam_features(spark, sparse_dir)


def test_a_reading_without_values_keeps_its_row(spark, small_dir, scratch_dir):
    exams = spark.read.parquet(f"{small_dir}/heart_exams.parquet")
    exams.withColumn("oldpeak", F.lit(None).cast("double")).write.parquet(f"{scratch_dir}/heart_exams.parquet")
    found = {r.column_name: r for r in statistics.measure_roc_auc(spark, scratch_dir).collect()}
    assert len(found) == 5 and (found["oldpeak"].n, found["oldpeak"].auc) == (0, None)
    with pytest.raises(PreparationError):
        preparation.impute_measures_median(spark, scratch_dir).count()
