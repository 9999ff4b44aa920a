"""Laws of whole jobs on the test tables: streaming restarts, amendment merges, intake
parsing, and the model acceptance bounds."""

from __future__ import annotations

import os

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from hearth.operators.amendments import apply_amendments
from hearth.operators.curation import curate_exams
from hearth.plans import intake, modeling, quality, records
from hearth.sources.intake import accepted_records, classify_lines
from hearth.streaming.ingest import read_curated_table, start_incremental_curation
from hearth.streaming.monthly_rates import late_exams, monthly_rates, start_monthly_rates
from hearth.streaming.sources import exam_stream
from tests.compare import same_rows


def _split_feed(src: str, out_dir: str, parts: int) -> list[str]:
    """Write the exam table in row order as ``parts`` files, oldest first."""
    table = pq.read_table(src)
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(out_dir, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        os.utime(path, (1_000_000 + i, 1_000_000 + i))
        paths.append(path)
    return paths


def test_incremental_ingest_survives_restart(spark, small_dir, scratch_dir):
    feed = os.path.join(scratch_dir, "feed")
    staging = os.path.join(scratch_dir, "staging")
    os.makedirs(feed)
    os.makedirs(staging)
    files = _split_feed(os.path.join(small_dir, "heart_exams.parquet"), staging, 4)
    table, ckpt = os.path.join(scratch_dir, "curated"), os.path.join(scratch_dir, "ckpt")
    schema = spark.read.parquet(files[0]).schema
    for batch in (files[:2], files[2:], []):
        for f in batch:
            os.rename(f, os.path.join(feed, os.path.basename(f)))
        stream = exam_stream(spark, feed, schema=schema, max_files_per_trigger=1)
        start_incremental_curation(stream, table, ckpt).awaitTermination()
    got = read_curated_table(spark, table, schema)
    want = records.curate_exam_records(spark, small_dir)
    assert got.count() == got.select("exam_id").distinct().count()
    ok, why = same_rows([tuple(r) for r in got.select(*want.columns).collect()],
                        [tuple(r) for r in want.collect()])
    assert ok, why


def test_monthly_rates_match_batch_definition(spark, small_dir, scratch_dir):
    feed = os.path.join(scratch_dir, "feed")
    os.makedirs(feed)
    files = _split_feed(os.path.join(small_dir, "heart_exams.parquet"), feed, 3)
    schema = spark.read.parquet(files[0]).schema
    out = os.path.join(scratch_dir, "rates")
    for q in start_monthly_rates(exam_stream(spark, feed, schema=schema,
                                             max_files_per_trigger=1), out):
        q.awaitTermination()
    got = [tuple(r) for r in monthly_rates(spark, out).collect()]
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    expected = con.execute(f"""
        WITH raw AS (SELECT DISTINCT exam_id, upper(trim(site_code)) AS site_code, exam_time,
                            received_at, num
                     FROM read_parquet('{small_dir}/heart_exams.parquet')),
        kept AS (SELECT * FROM raw
                 WHERE epoch_us(received_at) - epoch_us(exam_time) <= 2592000000000)
        SELECT site_code, strftime(exam_time AT TIME ZONE 'UTC', '%Y-%m') AS exam_month,
               count(*) AS exams, count(*) FILTER (WHERE num BETWEEN 0 AND 4) AS labelled,
               count(*) FILTER (WHERE num BETWEEN 1 AND 4) AS cases,
               CASE WHEN count(*) FILTER (WHERE num BETWEEN 0 AND 4) > 0 THEN
                 CAST((20000 * count(*) FILTER (WHERE num BETWEEN 1 AND 4)
                       + count(*) FILTER (WHERE num BETWEEN 0 AND 4))
                      // (2 * count(*) FILTER (WHERE num BETWEEN 0 AND 4)) AS DOUBLE) / 100
               END AS rate_percent
        FROM kept GROUP BY 1, 2""").fetchall()
    ok, why = same_rows(got, expected)
    assert ok, why
    late = late_exams(spark, out, records.exams(spark, small_dir).schema)
    assert late.count() == late.select("exam_id").distinct().count() > 0


def test_amendments_are_idempotent_and_drop_retractions(spark, mid_dir):
    cur = curate_exams(spark.read.parquet(f"{mid_dir}/heart_exams.parquet"))
    amend = spark.read.parquet(f"{mid_dir}/exam_amendments.parquet")
    merged, orphans = apply_amendments(cur, amend)
    merged = merged.persist()
    again, _ = apply_amendments(merged, amend.where(F.col("action") == "set"))
    ok, why = same_rows([tuple(r) for r in merged.collect()], [tuple(r) for r in again.collect()])
    assert ok, why
    retracted = amend.where(F.lower(F.trim("action")) == "retract").select("exam_id")
    assert merged.join(retracted, "exam_id", "left_semi").count() == 0
    ids = cur.select("exam_id")
    assert orphans.join(ids, "exam_id", "left_semi").count() == 0
    assert merged.count() == merged.select("exam_id").distinct().count()


def test_amended_values_are_cleaned(spark):
    schema = ("exam_id long, site_code string, age int, sex string, cp string, trestbps int, "
              "chol int, fbs boolean, restecg string, thalch int, exang boolean, oldpeak double, "
              "slope string, ca int, thal string, num int")
    cur = spark.createDataFrame([(1, "A", 50, "Male", "asymptomatic", 120, 200, False, "normal",
                                  150, False, 1.0, "flat", 0, "normal", 1)], schema)
    amend = spark.createDataFrame([
        (10, 1, " CHOL ", "0", "set", "2020-01-01 00:00:00"),
        (11, 1, "age", "61", "set", "2020-01-02 00:00:00"),
        (12, 1, "age", "62", "set", "2020-01-02 00:00:00"),
        (13, 1, "fbs", "TRUE", "set", "2020-01-01 00:00:00"),
        (14, 1, "cp", "unknown pain", "set", "2020-01-01 00:00:00"),
        (15, 1, "thalch", None, "set", "2020-01-01 00:00:00"),
        (16, 2, "age", "70", "set", "2020-01-01 00:00:00"),
    ], "amendment_id long, exam_id long, field_name string, new_value string, action string, "
       "amended_at string").withColumn("amended_at", F.to_timestamp("amended_at"))
    merged, orphans = apply_amendments(cur, amend)
    row = merged.collect()[0]
    assert (row["chol"], row["age"], row["fbs"], row["cp"], row["thalch"]) == \
        (None, 62, True, None, None)
    assert [r["amendment_id"] for r in orphans.collect()] == [16]


def test_intake_parses_headers_quotes_and_rejects(spark):
    # Made-up export lines for the test.
    lines = [
        ("f1", 1, "id,age,sex,dataset,cp,trestbps,chol,fbs,restecg,thalch,exang,oldpeak,slope,ca,thal,num"),
        ("f1", 2, '7,50,Male,"AB01, annex",asymptomatic,120,0,TRUE,normal,150,?,1.5,flat,,normal,2\r'),
        ("f1", 3, "   "),
        ("f1", 4, "id,age,sex,dataset,cp,trestbps,chol,fbs,restecg,thalch,exang,oldpeak,slope,ca,thal,num"),
        ("f1", 5, "8,abc,Male,AB01,asymptomatic,120,0,TRUE,normal,150,False,1.5,flat,,normal,2"),
        ("f1", 6, "9,50,Male,AB01"),
        ("f2", 1, "NUM, ID, AGE, SEX, DATASET, CP, TRESTBPS, CHOL, FBS, RESTECG, THALCH, EXANG, OLDPEAK, SLOPE, CA, THAL"),
        ("f2", 2, "0, 11, 44, Female, CD02, typical angina, 110, 180, false, normal, 160, True, -0.5, upsloping, 1, fixed defect"),
    ]
    df = spark.createDataFrame([(i, *l) for i, l in enumerate(lines)],
                               "line_id long, file_name string, line_no int, line string")
    classified = classify_lines(df)
    outcomes = {(r["file_name"], r["line_no"]): r["outcome"] for r in classified.collect()}
    assert outcomes == {("f1", 1): "header", ("f1", 2): "accepted", ("f1", 3): "blank",
                        ("f1", 4): "repeated_header", ("f1", 5): "bad_value",
                        ("f1", 6): "bad_field_count", ("f2", 1): "header",
                        ("f2", 2): "accepted"}
    acc = {r["id"]: r for r in accepted_records(classified).collect()}
    assert acc[7]["dataset"] == "AB01, annex" and acc[7]["exang"] is None and acc[7]["chol"] == 0
    assert acc[7]["num"] == 2 and acc[7]["fbs"] is True
    assert (acc[11]["num"], acc[11]["age"], acc[11]["oldpeak"], acc[11]["exang"]) == (0, 44, -0.5, True)


def test_intake_outcomes_add_up(spark, mid_dir):
    summary = intake.intake_reject_summary(spark, mid_dir)
    per_file = {r["file_name"]: r["n"] for r in summary.groupBy("file_name")
                .agg(F.sum("lines").alias("n")).collect()}
    lines = spark.read.parquet(f"{mid_dir}/intake_lines.parquet")
    want = {r["file_name"]: r["count"] for r in lines.groupBy("file_name").count().collect()}
    assert per_file == want
    accepted = summary.where(F.col("outcome") == "accepted").agg(F.sum("lines")).collect()[0][0]
    assert accepted == intake.ingest_intake_csv(spark, mid_dir).count()
    types = {r["column_name"]: r["inferred_type"] for r in
             intake.infer_intake_schema(spark, mid_dir).collect()}
    assert len(types) == 16 and set(types.values()) <= {"int", "bigint", "double", "boolean", "string"}


def test_duplicate_report_laws(spark, small_dir):
    rep = quality.duplicate_delivery_report(spark, small_dir)
    total = rep.agg(F.sum("exams"), F.sum("deliveries")).collect()[0]
    counts = records.count_exams(spark, small_dir).collect()[0]
    assert (total[0], total[1]) == (counts["exams"], counts["deliveries"])


def test_approx_distinct_patients_within_five_percent(spark, mid_dir):
    est = {r["site_code"]: r["patients_estimate"]
           for r in quality.approx_distinct_patients_by_site(spark, mid_dir).collect()}
    exact = (spark.read.parquet(f"{mid_dir}/heart_exams.parquet")
             .groupBy(F.upper(F.trim("site_code")).alias("s"))
             .agg(F.count_distinct("patient_id").alias("n")).collect())
    for r in exact:
        assert abs(est[r["s"]] - r["n"]) <= 0.05 * r["n"]


@pytest.mark.slow
def test_models_meet_acceptance_bounds(spark, small_dir):
    table = {r["model"]: r for r in modeling.compare_models(spark, small_dir).collect()}
    majority = modeling.majority_class_accuracy(spark, small_dir).collect()[0]["accuracy"]
    assert len(table) == 6
    for name, row in table.items():
        if row["metric"] == "auc":
            assert row["value"] >= 0.70, name
        else:
            assert row["value"] >= majority, name
    curve = sorted((r["fpr"], r["tpr"]) for r in modeling.binary_roc_curve(spark, small_dir).collect())
    pts = [(0.0, 0.0)] + curve
    area = sum((x2 - x1) * (y1 + y2) / 2 for (x1, y1), (x2, y2) in zip(pts, pts[1:]))
    assert area == pytest.approx(table["logistic_regression"]["value"], abs=1e-9)
    ranking = modeling.feature_importance_ranking(spark, small_dir).collect()
    assert sorted(r["rank"] for r in ranking) == list(range(1, 12))
    assert sum(r["importance"] for r in ranking) == pytest.approx(1.0, abs=1e-9)
    scored = modeling.score_unlabelled_exams(spark, small_dir)
    unl = records.count_exams(spark, small_dir).collect()[0]["unlabelled_exams"]
    assert scored.count() == unl
