"""Adjusted odds, combinations of findings, survival, early detection and the table from raw
exports, against the same figures worked out row by row."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from fractions import Fraction
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from hearth.operators.models import NoEstimate, adjusted_odds
from hearth.operators.patterns import rising_patterns
from hearth.operators.splits import keyed_split
from hearth.operators.survival import event_free_share
from hearth.plans import histories, intake, modeling, preparation, risks
from tests.exam_rows import clean

MEASURES = ("age", "trestbps", "chol", "thalch", "oldpeak")
CATEGORIES = ("sex", "cp", "fbs", "restecg", "exang", "slope")


def rising(rows, share):
    """Patterns of ``rows`` (findings..., is a case) by definition."""
    found = defaultdict(lambda: [0, 0])
    for *values, case in rows:
        for chosen in product((False, True), repeat=len(values)):
            counts = found[tuple(v if c else None for v, c in zip(values, chosen))]
            counts[0] += 1
            counts[1] += case
    out = set()
    for pattern, (exams, cases) in found.items():
        parts = set(product(*[{None, v} for v in pattern])) - {pattern}
        if parts and exams * 100 >= share * len(rows) and all(
                Fraction(cases, exams) > Fraction(found[p][1], found[p][0]) for p in parts):
            out.add((*pattern, exams, cases))
    return out


def test_patterns_with_more_disease_than_each_part(spark, small_dir, graded):
    columns = {r.exam_id: tuple(r[c] for c in CATEGORIES)
               for r in preparation.impute_categories_mode(spark, small_dir).collect()}
    for job, c in ((preparation.band_age_zscore, "age_group"), (preparation.band_cholesterol_zscore, "chol_group")):
        for r in job(spark, small_dir).collect():
            columns[r.exam_id] += (r[c],)
    expected = rising([(*columns[k], r["num"] > 0) for k, r in graded.items()], 1)
    found = risks.risk_pattern_search(spark, small_dir).collect()
    assert {tuple(r[:10]) for r in found} == expected and len(found) == len(expected) > 20
    assert all(abs(r.rate_percent - 100 * r.cases / r.exams) <= 0.005 + 1e-9 for r in found)


def test_patterns_with_equal_rates_and_at_the_bound(spark):
    # Pattern (a=1, b=1) rises over both its parts; c adds nothing, and a=3 is one row in a hundred.
    rows = [(a, b, c, a + b == 2) for a, b, c in product((0, 1), repeat=3) for _ in range(12)]
    rows += [(3, 0, 0, True)] + [(0, 0, 1, False)] * 3
    assert len(rows) == 100
    table = spark.createDataFrame(rows, "a int, b int, c int, ill boolean")
    for share in (1, 1.5):
        found = {tuple(r) for r in rising_patterns(table, ["a", "b", "c"], F.col("ill"), share).collect()}
        assert found == rising(rows, share) and ((3, None, None, 1, 1) in found) == (share == 1)
    assert rising_patterns(table.limit(0), ["a", "b"], F.col("ill")).count() == 0


def fitted_odds(x, y):
    """Coefficients and their errors by Newton's method."""
    x, b = np.c_[x, np.ones(len(x))], np.zeros(x.shape[1] + 1)
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ b))
        information = x.T @ (x * (p * (1 - p))[:, None])
        b = b + np.linalg.solve(information, x.T @ (y - p))
    return b[:-1], np.sqrt(np.diag(np.linalg.inv(information)))[:-1]


def test_odds_with_all_other_findings_held_equal(spark, mid_dir):
    rows = preparation.prepare_exam_features(spark, mid_dir).collect()
    texts = {(r.column_name, r.category): r.value for r in preparation.preparation_state(spark, mid_dir)
             .where("kind = 'code'").collect()}
    found = risks.adjusted_risk_factors(spark, mid_dir).collect()
    assert {(r.column_name, r.category) for r in found} == {(c, None) for c in MEASURES} | {
        k for k, code in texts.items() if k[0] in CATEGORIES and code}
    x = np.array([[r[f.column_name] if f.category is None else float(r[f.column_name] == texts[f.column_name, f.category])
                   for f in found] for r in rows])
    b, s = fitted_odds(x, np.array([r.target for r in rows]))
    expected = np.exp(np.c_[b, b - 1.96 * s, b + 1.96 * s])
    assert np.allclose([list(r[2:]) for r in found], expected, rtol=1e-6)


@pytest.mark.parametrize("x, z", [
    (lambda k: k, lambda k: 2 * k + 1),         # one term follows from the other
    (lambda k: int(k % 3 == 0), lambda k: k),   # the first term alone tells the cases
    (lambda k: int(k % 6 == 0), lambda k: k)])  # all rows with the first term are cases
def test_odds_without_a_unique_finite_estimate(spark, x, z):
    table = spark.createDataFrame([(float(x(k)), float(z(k)), k % 3 == 0) for k in range(60)], "x double, z double, ill boolean")
    with pytest.raises(NoEstimate):
        adjusted_odds(table, {"x": F.col("x"), "z": F.col("z")}, F.col("ill"))


def test_patients_stay_free_of_disease(spark, small_dir, graded):
    patients, groups = defaultdict(list), defaultdict(list)
    for k, r in graded.items():
        patients[r["patient_id"]].append((r["exam_time"], k, r["num"], r["sex"]))
    for own in patients.values():
        own.sort(key=lambda e: e[:2])
        if own[0][2] == 0:
            end = next((e for e in own if e[2] > 0), own[-1])
            groups[own[0][3]].append(((end[0] - own[0][0]) // timedelta(days=1), end[2] > 0))
    expected = {}
    for sex, ends in groups.items():
        free = Fraction(1)
        for day in sorted({d for d, ill in ends if ill}):
            at_risk, cases = sum(d >= day for d, _ in ends), ends.count((day, True))
            free *= 1 - Fraction(cases, at_risk)
            expected[sex, day] = at_risk, cases, pytest.approx(float(free))
    found = histories.disease_free_survival(spark, small_dir).collect()
    assert {tuple(r[:2]): tuple(r[2:]) for r in found} == expected and len(found) == len(expected) > 5


def test_survival_when_all_fall_ill_on_one_day(spark):
    rows = [("a", 0, True), ("a", 0, False), ("a", 7, True), ("a", 7, True), (None, 3, False)]
    found = event_free_share(spark.createDataFrame(rows, "g string, day int, event boolean"), "g").collect()
    assert sorted(map(tuple, found)) == [("a", 0, 4, 1, 0.75), ("a", 7, 2, 2, 0.0)]


def test_healthy_patients_next_exam(spark, small_dir, graded):
    patients, expected = defaultdict(list), {}
    for k, r in graded.items():
        patients[r["patient_id"]].append((r["exam_time"], k, r["num"]))
    ids = spark.createDataFrame([(p,) for p in patients], "patient_id bigint")
    tested = {r.patient_id for r in keyed_split(ids, "patient_id").where("split = 'test'").collect()}
    for patient, own in patients.items():
        own.sort()
        for (_, k, num), after in zip(own, [*own[1:], None]):
            if num == 0 and (after is None or patient in tested):
                expected[k] = (patient, "test", after[2] > 0) if after else (patient, "current", None)
    found = modeling.early_detection_list(spark, small_dir).collect()
    assert {r.exam_id: (r.patient_id, r.role, r.falls_ill) for r in found} == expected
    assert all(0 <= r.probability <= 1 for r in found)
    assert modeling.load_model(spark, small_dir, "early_detection") is not None


def test_later_exams_tell_nothing_about_a_healthy_one(spark):
    day = lambda k: datetime(2020, 1, 1) + timedelta(days=k)
    rows = [(1, day(0), 7, 3), (2, day(1), 7, 0), (3, day(1), 7, 0), (4, day(2), 7, 4), (5, day(0), 8, 0)]
    exams = spark.createDataFrame(rows, "exam_id int, exam_time timestamp, patient_id int, num int")
    said = lambda df: {r.exam_id: (r.falls_ill, *[r[c] for c in modeling.HISTORY])
                       for r in modeling.healthy_exams(df).collect()}
    assert said(exams) == {2: (False, 1.0, 1.0, 3.0), 3: (True, 2.0, 0.5, 0.0), 5: (None, 0.0, 0.0, 0.0)}
    assert said(exams.where("exam_id < 3")) == {2: (None, 1.0, 1.0, 3.0)}


def test_raw_exports_become_the_model_table(spark, small_dir):
    first = {}
    for r in intake.ingest_intake_csv(spark, small_dir).where("id is not null").collect():
        if r.id not in first or (r.file_name, r.line_no) < (first[r.id].file_name, first[r.id].line_no):
            first[r.id] = r
    rows = {k: clean({**r.asDict(), "site_code": ""}) for k, r in first.items()}
    rows = {k: r for k, r in rows.items() if r["num"] is not None}
    found = {r.id: r for r in intake.exports_to_model_table(spark, small_dir).collect()}
    assert found.keys() == rows.keys() and len(rows) > 50
    for c in (*MEASURES, *CATEGORIES, "ca", "thal"):
        values = [r[c] for r in rows.values() if r[c] is not None]
        if 100 * (len(rows) - len(values)) > 50 * len(rows):
            assert all(r[c] is None for r in found.values())
            continue
        if c in (*MEASURES, "ca"):
            fill = sorted(values)[(len(values) - 1) // 2]
        else:
            fill = min(Counter(values).items(), key=lambda v: (-v[1], str(v[0])))[0]
        filled = {k: fill if r[c] is None else r[c] for k, r in rows.items()}
        if c in MEASURES:
            mean = sum(filled.values()) / len(rows)
            deviation = math.sqrt(sum((v - mean) ** 2 for v in filled.values()) / (len(rows) - 1))
            filled = {k: pytest.approx((v - mean) / deviation) for k, v in filled.items()}
        elif c != "ca":
            codes = sorted(Counter(filled.values()).items(), key=lambda v: (-v[1], str(v[0])))
            filled = {k: [v for v, _ in codes].index(value) for k, value in filled.items()}
        assert {k: r[c] for k, r in found.items()} == filled
    assert all((r.num, r.target) == (rows[k]["num"], rows[k]["num"] > 0) for k, r in found.items())


def test_exports_may_lack_any_column(spark, scratch_dir):
    lines = ["id,AGE , num,chol"] + [f"{k},{'' if k > 2 else 50 + k}, {k % 5},{200 + k}\r" for k in range(1, 9)]
    spark.createDataFrame([(k, "a.csv", k, line) for k, line in enumerate(lines, 1)],
                          "line_id bigint, file_name string, line_no int, line string").write.parquet(
        f"{scratch_dir}/intake_lines.parquet")
    found = intake.exports_to_model_table(spark, scratch_dir).collect()
    assert sorted((r.id, r.num) for r in found) == [(k, k % 5) for k in range(1, 9)]
    assert all(r.age is None and r.age_group is None and r.cp is None and r.chol is not None for r in found)
