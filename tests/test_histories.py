"""Jobs that follow exams over time, against the same figures worked out exam by exam."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from datetime import datetime, timedelta, timezone
from decimal import ROUND_HALF_UP, Decimal

import pytest

from hearth.operators.profile import grouped_quantiles
from hearth.plans import amendments as merging
from hearth.plans import histories, modeling
from tests.exam_rows import clean, table_rows

NUMBERS = ("age", "trestbps", "chol", "thalch", "oldpeak", "ca", "num")
TEXTS = ("sex", "cp", "fbs", "restecg", "exang", "slope", "thal")


def percent(part, whole):
    return float((Decimal(100 * part) / whole).quantize(Decimal("0.01"), ROUND_HALF_UP)) if whole else None


def quarter(t):
    return f"{t.year}-Q{(t.month + 2) // 3}"


def quarter_end(t):
    return datetime(t.year + t.month // 10, (t.month + 2) // 3 * 3 % 12 + 1, 1, tzinfo=timezone.utc)


def new_value(exam, field, text):
    """``text`` as a correction of ``field`` should leave it."""
    if text is not None and field in NUMBERS:
        try:
            text = float(text) if field == "oldpeak" else int(text)
        except ValueError:
            text = None
    elif text is not None and field in ("fbs", "exang"):
        text = {"true": True, "false": False}.get(text.strip().lower())
    return clean({**exam, field: text})[field]


@pytest.fixture(scope="module")
def changes(small_dir):
    """Each correction once, by exam and in order."""
    found = defaultdict(list)
    for r in {r["amendment_id"]: r for r in table_rows(small_dir, "exam_amendments")}.values():
        found[r["exam_id"]].append({**r, "field_name": r["field_name"].strip().lower()})
    return {k: sorted(v, key=lambda r: (r["amended_at"], r["amendment_id"])) for k, v in found.items()}


def grade(exam, own):
    """Severity after the corrections ``own``; None without one or after a retraction."""
    num = exam["num"]
    for r in own:
        if r["action"] == "retract":
            return None
    for r in own:
        if r["field_name"] == "num":
            num = new_value(exam, "num", r["new_value"])
    return num


def test_rates_as_first_published_and_as_known_today(spark, small_dir, exams, changes):
    first, current = defaultdict(list), defaultdict(list)
    for k, exam in exams.items():
        key = exam["site_code"], quarter(exam["exam_time"])
        published = quarter_end(exam["exam_time"]) + timedelta(days=30)
        own = changes.get(k, [])
        current[key].append(grade(exam, own))
        first[key].append(grade(exam, [r for r in own if r["amended_at"] < published])
                          if exam["received_at"] < published else None)
    expected = []
    for key in current:
        row = list(key)
        for nums in (first[key], current[key]):
            labelled = [n for n in nums if n is not None]
            cases = sum(n > 0 for n in labelled)
            row += [len(labelled), cases, percent(cases, len(labelled))]
        expected.append(tuple(row))
    found = histories.restated_site_rates(spark, small_dir).collect()
    assert sorted(map(tuple, found)) == sorted(expected)
    assert any(r[2:5] != r[5:8] for r in expected)


def test_each_correction_starts_from_what_the_last_one_left(spark, small_dir, exams, changes):
    expected = {}
    for k, own in changes.items():
        if k not in exams:
            continue
        now, last = dict(exams[k]), {}
        gone = any(r["action"] == "retract" for r in own)
        for r in own:
            field = r["field_name"]
            if r["action"] == "retract":
                expected[r["amendment_id"]] = ["*", None, None, None, None, True]
            elif field in NUMBERS + TEXTS:
                before, now[field] = now[field], new_value(exams[k], field, r["new_value"])
                pair = [str(v).lower() if isinstance(v, bool) else v for v in (before, now[field])]
                expected[r["amendment_id"]] = [field, *(pair + [None] * 2 if field in NUMBERS else [None] * 2 + pair), False]
                last[field] = r["amendment_id"]
        for amendment in last.values():
            expected[amendment][-1] = not gone
    found = {r.amendment_id: [r.field_name, r.number_before, r.number_after, r.text_before, r.text_after, r.in_force]
             for r in histories.exam_amendment_history(spark, small_dir).collect()}
    assert found == expected
    merged = {r.exam_id: r for r in merging.apply_exam_amendments(spark, small_dir).collect()}
    for r in histories.exam_amendment_history(spark, small_dir).where("in_force").collect():
        if r.field_name == "*":
            assert r.exam_id not in merged
        else:
            value = merged[r.exam_id][r.field_name]
            assert (str(value).lower() if isinstance(value, bool) else value) == (
                r.number_after if r.field_name in NUMBERS else r.text_after)


def test_severity_from_exam_to_exam(spark, small_dir, graded):
    patients, gaps = defaultdict(list), defaultdict(list)
    for k, r in graded.items():
        patients[r["patient_id"]].append((r["exam_time"], k, r["num"]))
    for own in patients.values():
        own.sort()
        for (t, _, a), (u, _, b) in zip(own, own[1:]):
            gaps[a, b].append((u - t) / timedelta(days=1))
    from_all = Counter()
    for (a, _), days in gaps.items():
        from_all[a] += len(days)
    found = {(r.from_num, r.to_num): r for r in histories.severity_transitions(spark, small_dir).collect()}
    assert found.keys() == gaps.keys() and sum(r.pairs for r in found.values()) == len(graded) - len(patients)
    for key, days in gaps.items():
        r = found[key]
        assert (r.pairs, r.share_percent) == (len(days), percent(len(days), from_all[key[0]]))
        assert r.median_days == pytest.approx(sorted(days)[(len(days) - 1) // 2])


def deciles(values):
    values = sorted(values)
    return [values[math.ceil(d * len(values) / 10) - 1] for d in range(1, 10)]


def test_deciles_of_sites_beside_the_registry(spark, small_dir, exams):
    own, registry = defaultdict(list), defaultdict(list)
    for r in exams.values():
        for c in ("age", "trestbps", "chol", "thalch", "oldpeak"):
            if r[c] is not None:
                own[r["site_code"], quarter(r["exam_time"]), c].append(r[c])
                registry[c].append(r[c])
    registry = {c: deciles(v) for c, v in registry.items()}
    expected = {(*key, d + 1): (len(values), float(x), float(registry[key[2]][d]), float(x) - float(registry[key[2]][d]))
                for key, values in own.items() for d, x in enumerate(deciles(values))}
    found = histories.site_measurement_drift(spark, small_dir).collect()
    assert {tuple(r[:4]): tuple(r[4:]) for r in found} == expected and len(found) == len(expected)


def test_quantiles_of_groups_with_ties_and_missing_names(spark):
    groups = {None: [5] * 7, "a": [1], "b": [1, 1, 2, 9], "c": list(range(23))}
    rows = [(g, float(v), n) for g, values in groups.items() for v, n in Counter(values).items()]
    found = grouped_quantiles(spark.createDataFrame(rows, "g string, value double, count bigint"), ["g"], 10)
    assert {(r.g, r.part): (r.n, r.value) for r in found.collect()} == {
        (g, d + 1): (len(v), x) for g, v in groups.items() for d, x in enumerate(deciles(v))}


def test_backtest_trains_on_what_each_new_year_knew(spark, small_dir, graded):
    expected = {}
    for year in {r["exam_time"].year for r in graded.values()}:
        train = [r for r in graded.values() if r["received_at"] < datetime(year, 1, 1, tzinfo=timezone.utc)]
        test = [r for r in graded.values() if r["exam_time"].year == year]
        if len({r["num"] > 0 for r in train}) == 2:
            expected[year] = len(train), len(test), sum(r["num"] > 0 for r in test)
    found = modeling.yearly_model_backtest(spark, small_dir).collect()
    assert {r.exam_year: (r.train_rows, r.test_rows, r.positives) for r in found} == expected and len(expected) > 5
    assert all(0.6 < r.auc <= 1 for r in found)


def test_profiles_hold_exams_that_lie_close_together(spark, small_dir):
    vectors = {r.exam_id: r for r in modeling.feature_vectors(spark, small_dir).collect()}
    found = {r.exam_id: r for r in modeling.exam_risk_profiles(spark, small_dir).collect()}
    assert found.keys() == vectors.keys()
    columns = list(zip(*[r.features for r in vectors.values()]))
    means = [sum(c) / len(c) for c in columns]
    scale = [math.sqrt(sum((x - m) ** 2 for x in c) / (len(c) - 1)) for c, m in zip(columns, means)]
    points = {k: [x / s if s else 0.0 for x, s in zip(r.features, scale)] for k, r in vectors.items()}
    centre = lambda rows: [sum(c) / len(c) for c in zip(*rows)]
    members = defaultdict(list)
    for k, r in found.items():
        members[r.profile].append(k)
    assert sorted(members) == [1, 2, 3, 4, 5]
    middles = {p: centre([points[k] for k in own]) for p, own in members.items()}
    rates = {p: percent(sum(vectors[k].target for k in own), len(own)) for p, own in members.items()}
    assert [rates[p] for p in sorted(rates)] == sorted(rates.values(), reverse=True)
    assert all(r.disease_percent == rates[r.profile] for r in found.values())
    away = sum(math.dist(points[k], middles[r.profile]) > min(math.dist(points[k], m) for m in middles.values()) + 1e-9
               for k, r in found.items())
    overall = centre(points.values())
    assert away <= 0.02 * len(points)
    assert sum(math.dist(points[k], middles[r.profile]) ** 2 for k, r in found.items()) <= 0.8 * sum(
        math.dist(x, overall) ** 2 for x in points.values())
