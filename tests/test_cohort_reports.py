"""Cohort reports against the same figures worked out row by row in plain Python."""

from __future__ import annotations

import os
import statistics
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq
import pytest

from hearth.plans import reports

RANGES = {"age": (18, 110), "trestbps": (50, 250), "chol": (50, 700), "thalch": (40, 250), "oldpeak": (-5, 10)}
PAIN_TYPES = {"asymptomatic", "non-anginal", "atypical angina", "typical angina"}


def percent(part, whole):
    return float((Decimal(100 * part) / whole).quantize(Decimal("0.01"), ROUND_HALF_UP))


def banded(z, cuts, labels):
    return labels[sum(z > c for c in cuts)]


@pytest.fixture(scope="module")
def exams(small_dir):
    """Labelled exams with gaps filled; measures as z-scores."""
    unique = {r["exam_id"]: r for r in pq.read_table(
        os.path.join(small_dir, "heart_exams.parquet"),
        columns=["exam_id", "sex", "cp", "fbs", "exang", "num", *RANGES]).to_pylist()}
    rows = [r for r in unique.values() if r["num"] is not None and 0 <= r["num"] <= 4]
    for r in rows:
        sex, cp = (r["sex"] or "").strip().capitalize(), (r["cp"] or "").strip().lower()
        r["sex"] = sex if sex in ("Male", "Female") else None
        r["cp"] = cp if cp in PAIN_TYPES else None
        for c, (low, high) in RANGES.items():
            r[c] = r[c] if r[c] is not None and low <= r[c] <= high else None
    for c in ("sex", "cp", "fbs", "exang"):
        mode = Counter(r[c] for r in rows if r[c] is not None).most_common(1)[0][0]
        for r in rows:
            r[c] = mode if r[c] is None else r[c]
    for c in RANGES:
        median = statistics.median_low(r[c] for r in rows if r[c] is not None)
        values = [float(median if r[c] is None else r[c]) for r in rows]
        mean, deviation = statistics.fmean(values), statistics.stdev(values)
        for r, v in zip(rows, values):
            r[c] = (v - mean) / deviation
    return rows


@pytest.fixture(scope="module")
def pain_labels(small_dir):
    table = pq.read_table(os.path.join(small_dir, "code_labels.parquet")).to_pylist()
    return {r["code"].lower(): r["label"] for r in table if r["field"] == "cp"}


def grouped(rows, key):
    groups = defaultdict(list)
    for r in rows:
        groups[key(r)].append(r)
    return groups


def rates(rows, key):
    return {k: (len(g), n := sum(r["num"] > 0 for r in g), percent(n, len(g))) for k, g in grouped(rows, key).items()}


def means(rows, column):
    return pytest.approx(statistics.fmean(r[column] for r in rows), abs=0.00501)


def test_rates_by_band(spark, small_dir, exams):
    labels = ["<45", "45-50", "51-55", "56-60", "60+"]
    by_age = lambda r: banded(r["age"], (-1.2, -0.6, 0.0, 0.6), labels)
    found, groups = reports.rate_by_age_band(spark, small_dir).collect(), grouped(exams, by_age)
    assert [r.age_group for r in found] == [x for x in labels if x in groups]
    assert {r.age_group: tuple(r)[2:5] for r in found} == rates(exams, by_age)
    for r in found:
        assert r.avg_cholesterol_scaled == means(groups[r.age_group], "chol")
        assert r.avg_resting_bp_scaled == means(groups[r.age_group], "trestbps")
    by_chol = lambda r: banded(r["chol"], (-1.0, -0.3, 0.3, 1.0), ["Very Low", "Low", "Medium", "High", "Very High"])
    found, groups = reports.rate_by_cholesterol_band(spark, small_dir).collect(), grouped(exams, by_chol)
    assert {r.chol_group: tuple(r)[1:4] for r in found} == rates(exams, by_chol)
    assert found == sorted(found, key=lambda r: (-r.disease_ratio_percent, r.chol_group))
    for r in found:
        assert r.avg_max_hr_scaled == means(groups[r.chol_group], "thalch")


def test_rates_by_category(spark, small_dir, exams, pain_labels):
    pain = lambda r: pain_labels[r["cp"]]
    found = reports.rate_by_pain_type(spark, small_dir).collect()
    assert {r[0]: tuple(r)[1:] for r in found} == rates(exams, pain)
    assert found == sorted(found, key=lambda r: (-r.percent_with_disease, r.chest_pain_type))
    both = Counter((r["sex"], pain(r)) for r in exams)
    assert [tuple(r) for r in reports.pain_type_by_sex(spark, small_dir).collect()] == [
        (*k, both[k]) for k in sorted(both)]
    all_four = rates(exams, lambda r: (r["sex"], r["cp"], r["fbs"], r["exang"]))
    expected = sorted(((*k, *v) for k, v in all_four.items()), key=lambda r: (-r[-1], r[:4]))[:10]
    assert [tuple(r) for r in reports.top_risk_combinations(spark, small_dir).collect()] == expected


def test_cholesterol_and_pressure(spark, small_dir, exams, pain_labels):
    top = sorted(exams, key=lambda r: (-r["chol"], r["exam_id"]))[:10]
    found = reports.top_cholesterol_exams(spark, small_dir).collect()
    assert [(r.exam_id, r.gender) for r in found] == [(r["exam_id"], r["sex"]) for r in top]
    assert [r.chol for r in found] == pytest.approx([r["chol"] for r in top])
    groups = grouped(exams, lambda r: pain_labels[r["cp"]])
    found = {r.chest_pain_type: r.avg_resting_bp for r in reports.mean_pressure_by_pain_type(spark, small_dir).collect()}
    assert found == {k: means(g, "trestbps") for k, g in groups.items()}
