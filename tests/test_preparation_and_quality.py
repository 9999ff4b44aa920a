"""Preparation steps, data quality reports and profiles against plain Python over the same rows."""

from __future__ import annotations

import math
import os
import statistics
from collections import Counter, defaultdict
from datetime import timedelta
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from hearth.plans import modeling, preparation, profiling, quality, records, reports
from hearth.plans import statistics as readings
from hearth.sources.intake import classify_lines, infer_types
from hearth.sources.tables import read_csv, run_sql
from tests.compare import same_rows
from tests.exam_rows import CHOICES, RANGES

CATEGORIES = ["sex", "cp", "fbs", "restecg", "exang", "slope"]


def percent(part, whole):
    return float((Decimal(100 * part) / whole).quantize(Decimal("0.01"), ROUND_HALF_UP))


def fills(rows):
    out = {c: statistics.median_low(r[c] for r in rows if r[c] is not None) for c in RANGES}
    for c in CATEGORIES:
        counts = Counter(r[c] for r in rows if r[c] is not None)
        out[c] = min(counts, key=lambda v: (-counts[v], str(v).lower()))
    return out


def moments(rows, fill):
    values = {c: [float(fill[c] if r[c] is None else r[c]) for r in rows] for c in RANGES}
    return {c: (statistics.fmean(v), statistics.stdev(v)) for c, v in values.items()}


def by_id(frame):
    return {r["exam_id"]: r for r in frame.collect()}


def test_gaps_are_filled_with_medians_and_modes(spark, small_dir, graded):
    fill = fills(graded.values())
    for job, columns in ((preparation.impute_measures_median, list(RANGES)),
                         (preparation.impute_categories_mode, CATEGORIES)):
        found = by_id(job(spark, small_dir))
        assert found.keys() == graded.keys()
        for k, r in found.items():
            assert [r[c] for c in columns] == [fill[c] if graded[k][c] is None else graded[k][c] for c in columns]
    medians = {r.column_name: r.median for r in profiling.measure_medians_approx(spark, small_dir).collect()}
    assert medians == {c: fill[c] for c in RANGES}


def test_moments_bands_and_state(spark, small_dir, graded):
    fill = fills(graded.values())
    own = moments(graded.values(), fill)
    for r in preparation.measure_moments(spark, small_dir).collect():
        assert (r["mean"], r["stddev"]) == pytest.approx(own[r.column_name])
    mean, deviation = own["chol"]
    labels = ["Very Low", "Low", "Medium", "High", "Very High"]
    for k, r in by_id(preparation.band_cholesterol_zscore(spark, small_dir)).items():
        value = fill["chol"] if graded[k]["chol"] is None else graded[k]["chol"]
        assert r.chol_z == pytest.approx((value - mean) / deviation)
        assert r.chol_group == labels[sum(r.chol_z > cut for cut in (-1.0, -0.3, 0.3, 1.0))]
    state = defaultdict(dict)
    for r in preparation.preparation_state(spark, small_dir).collect():
        state[r.kind].setdefault(r.column_name, []).append((r.category, r.value))
    missing = {c: sum(r[c] is None for r in graded.values()) for c in (*RANGES, *CATEGORIES, "ca", "thal")}
    assert {c: v for c, [(_, v)] in state["null_percent"].items()} == pytest.approx(
        {c: 100 * n / len(graded) for c, n in missing.items()})
    assert set(state["dropped"]) == {c for c, n in missing.items() if 2 * n > len(graded)}
    assert {c: state["fill"][c][0][1] for c in RANGES} == {c: float(fill[c]) for c in RANGES}
    assert {c: state["fill"][c][0][0] for c in CATEGORIES} == {
        c: str(fill[c]).lower() if isinstance(fill[c], bool) else fill[c] for c in CATEGORIES}
    for c in CATEGORIES:
        counts = Counter(str(fill[c] if r[c] is None else r[c]) for r in graded.values())
        if c in ("fbs", "exang"):
            counts = Counter({v.lower(): n for v, n in counts.items()})
        assert state["code"][c] == [(v, float(k)) for k, v in enumerate(sorted(counts, key=lambda v: (-counts[v], v)))]
    for r in preparation.sparse_column_decision(spark, small_dir).collect():
        n = missing[r.column_name]
        assert (r.null_count, r.null_percent, r.kept) == (n, percent(n, len(graded)), 2 * n <= len(graded))


def test_unseen_exams_are_prepared_as_the_training_exams_say(spark, small_dir, exams):
    sides = {r.exam_id: r.split for r in modeling.keyed_train_test_split(spark, small_dir).collect()}
    train = [exams[k] for k, side in sides.items() if side == "train"]
    fill = fills(train)
    mean, deviation = moments(train, fill)["age"]
    found = by_id(preparation.prepare_unseen_exams(spark, small_dir))
    assert found.keys() == {k for k in exams if sides.get(k) != "train"}
    for k, r in found.items():
        assert r["split"] == sides.get(k, "unlabelled")
        value = fill["age"] if exams[k]["age"] is None else exams[k]["age"]
        assert r["age"] == pytest.approx((value - mean) / deviation)


def test_feature_arrays(spark, small_dir):
    names = [*RANGES, *CATEGORIES]
    prepared = by_id(preparation.prepared(spark, small_dir))
    vectors = by_id(modeling.feature_vectors(spark, small_dir))
    assert vectors.keys() == prepared.keys()
    assert all(r.features == [float(prepared[k][c]) for c in names] for k, r in vectors.items())
    scaled = by_id(modeling.unit_variance_features(spark, small_dir))
    train = [k for k, r in scaled.items() if r["split"] == "train"]
    for place in range(len(names)):
        deviation = statistics.stdev(vectors[k].features[place] for k in train)
        assert all(r.features[place] == pytest.approx(vectors[k].features[place] / deviation)
                   for k, r in scaled.items())


def test_violations_and_missing_shares(spark, small_dir, deliveries):
    raw = {r["exam_id"]: r for r in deliveries}
    expected = set()
    for k, r in raw.items():
        for c, (low, high) in {**RANGES, "ca": (0, 3), "num": (0, 4)}.items():
            v = r[c]
            if v is None:
                continue
            rule = ("sentinel_zero" if v == 0 and c in ("trestbps", "chol") else
                    "not_a_number" if isinstance(v, float) and math.isnan(v) else
                    None if low <= v <= high else "bad_label" if c == "num" else "out_of_range")
            expected |= {(k, c, rule)} if rule else set()
        expected |= {(k, c, "unknown_category") for c, allowed in CHOICES.items()
                     if r[c] is not None and r[c].strip().lower() not in allowed}
    found = records.exam_range_validation(spark, small_dir).collect()
    assert {(r.exam_id, r.column_name, r.rule) for r in found} == expected and len(found) == len(expected)
    gone = lambda c, v: v is None or v != v or (v == 0 and c in ("trestbps", "chol"))
    for r in profiling.null_percentages_by_column(spark, small_dir).collect():
        c = r.column_name
        assert r.missing_percent == percent(sum(gone(c, x[c]) for x in raw.values()), len(raw)), c
    flags = Counter(k for k, _, _ in expected)
    sites = defaultdict(list)
    for r in deliveries:
        sites[r["site_code"].strip().upper()].append(r)
    for r in quality.site_quality_scorecard(spark, small_dir).collect():
        own = {x["exam_id"]: x for x in sites.pop(r.site_code)}
        assert r.exams == len(own) and r.flagged_values == sum(flags[k] for k in own)
        assert r.unlabelled_exams == sum(x["num"] is None or not 0 <= x["num"] <= 4 for x in own.values())
        assert r.chol_missing_percent == percent(
            sum(x["chol"] is None or not 50 <= x["chol"] <= 700 for x in own.values()), len(own))
        assert r.late_exams == sum(x["received_at"] - x["exam_time"] > timedelta(days=30) for x in own.values())
    assert not sites


def test_deciles_and_area_of_single_readings(spark, small_dir, exams, graded):
    values = defaultdict(list)
    for r in exams.values():
        for c in RANGES:
            if r[c] is not None:
                values[r["site_code"], c].append(r[c])
    found = quality.approx_measure_deciles_by_site(spark, small_dir).collect()
    assert len(found) == 9 * len(values)
    for r in found:
        own = sorted(values[r.site_code, r.column_name])
        assert r.n == len(own) and r.value == own[math.ceil(round(r["quantile"] * len(own), 6)) - 1]
    for r in readings.measure_roc_auc(spark, small_dir).collect():
        sick, well = ([x[r.column_name] for x in graded.values() if (x["num"] > 0) == side
                       and x[r.column_name] is not None] for side in (True, False))
        wins = sum((a > b) + (a == b) / 2 for a in sick for b in well)
        assert (r.n, r.positives) == (len(sick) + len(well), len(sick))
        assert r.auc == pytest.approx(wins / len(sick) / len(well))


def test_labels_and_the_published_view(spark, small_dir, exams):
    table = pq.read_table(os.path.join(small_dir, "code_labels.parquet")).to_pylist()
    labels = {(r["field"], r["code"].lower()): r["label"] for r in table}
    found = by_id(reports.decode_category_labels(spark, small_dir))
    assert found.keys() == exams.keys()
    for k, r in found.items():
        for c in (*CATEGORIES, "thal"):
            assert r[f"{c}_label"] == labels.get((c, str(exams[k][c]).lower()))
    run = {r.report: r for r in reports.cohort_report_run(spark, small_dir).collect()}
    assert len(run) == 8
    written = spark.read.parquet(run["top_cholesterol_exams"].path).collect()
    assert same_rows(written, reports.top_cholesterol_exams(spark, small_dir).collect())[0]
    by_sex = run_sql(spark, "SELECT sex_text, count(*), count_if(num > :least) FROM prepared_exams GROUP BY 1", least=0)
    assert {tuple(r) for r in by_sex.collect()} == {
        tuple(r)[:3] for r in spark.read.parquet(run["rate_by_sex"].path).collect()}


def test_headed_csv_files(spark, scratch_dir):
    rows = [(1, "a, b", 1.5), (2, None, None)]
    frame = spark.createDataFrame(rows, "id int, name string, value double")
    frame.write.option("header", True).csv(f"{scratch_dir}/rows")
    for schema in (None, frame.schema):
        found = read_csv(spark, f"{scratch_dir}/rows", schema=schema)
        assert found.dtypes == frame.dtypes and sorted(map(tuple, found.collect())) == rows


def test_types_of_export_columns(spark):
    # Made-up export lines for the test.
    lines = ["id,age,sex,dataset,fbs,oldpeak,chol,num", "9000000000,50,Male,A,TRUE,1,,x", "2,?,Female,B,false,-.5,,3",
             "3,1.5,Male"]
    frame = spark.createDataFrame([(k, "f", k, line) for k, line in enumerate(lines, 1)],
                                  "line_id long, file_name string, line_no int, line string")
    columns = lines[0].split(",")
    found = {r.column_name: (r.inferred_type, r.non_missing) for r in infer_types(classify_lines(frame, columns), columns).collect()}
    assert found == {"id": ("bigint", 2), "age": ("int", 1), "sex": ("string", 2), "dataset": ("string", 2),
                     "fbs": ("boolean", 2), "oldpeak": ("double", 2), "chol": ("string", 0), "num": ("string", 2)}


def test_held_out_results_of_saved_models(spark, small_dir, exams):
    scores = by_id(modeling.fit_logistic_disease(spark, small_dir))
    sites = defaultdict(list)
    for k, r in scores.items():
        sites[exams[k]["site_code"]].append(r)
    for r in modeling.per_site_model_auc(spark, small_dir).collect():
        own = sites.pop(r.site_code)
        sick, well = ([x.probability for x in own if x.target == side] for side in (1, 0))
        assert (r.test_rows, r.positives) == (len(own), len(sick))
        wins = sum((a > b) + (a == b) / 2 for a in sick for b in well)
        assert r.auc == (pytest.approx(wins / len(sick) / len(well)) if sick and well else None)
    assert not sites
    graded = Counter((r.num, r.prediction) for r in modeling.fit_tree_severity(spark, small_dir).collect())
    assert {tuple(r)[:2]: r.exams for r in modeling.severity_confusion_matrix(spark, small_dir).collect()} == graded
    grid = modeling.cross_validated_model_selection(spark, small_dir, folds=5).collect()
    best = [r for r in grid if r.is_best]
    assert len(grid) == 6 and len(best) == 1 and best[0].mean_cv_auc == max(r.mean_cv_auc for r in grid)
    assert best[0].test_auc > 0.7 and all(r.test_auc is None for r in grid if not r.is_best)


def test_scores_of_a_new_model_are_not_computed_again(spark, monkeypatch):
    scores = spark.range(1)
    monkeypatch.setattr(modeling, "load_model", lambda *_: None)
    monkeypatch.setattr(modeling, "_fit_and_score", lambda *_: scores)
    assert modeling._test_scores(spark, "exams", "logistic_regression") is scores
