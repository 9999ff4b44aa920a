"""CSV extracts, preparation by type, sparse columns and SQL questions."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
import random
import statistics
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from hearth.operators.prepare import fit_preparation
from hearth.operators.typed_preparation import prepare_by_type
from hearth.plans import extracts, preparation, questions
from hearth.plans.loading import EXAM_COLUMNS, curated, curated_labelled
from hearth.sources.csv_files import read_csv_by_header, write_csv
from hearth.spec import EXAMS
from tests.exam_rows import table_rows


def text_order(row):
    return tuple((v is not None, v) for v in row)


def test_csv_files_give_back_every_value(spark, scratch_dir):
    # Texts made up of whatever CSV readers trip over.
    rng = random.Random(1)
    signs = ['"', ",", "\n", "\r", "\r\n", "\\", " ", "\t", "a", "é", "😀", "\x00", "\u2028", "\ufeff", "#", '""', "\x85", "'"]
    texts = [None, "", "NULL", "?", "\\N", " ", "\n", '"', '""', "a,b"]
    texts += ["".join(rng.choice(signs) for _ in range(rng.randint(0, 6))) for _ in range(1500)]
    rows = [(i, t, rng.choice(["A", "B, C", "d/e"]), dt.datetime(2020, 11, 1, 5, 30, 0, rng.randrange(10**6)),
             rng.random() * 10.0 ** rng.randint(-20, 20), rng.choice([None, True, False])) for i, t in enumerate(texts)]
    table = spark.createDataFrame(rows, "id bigint, text string, site string, at timestamp, x double, flag boolean")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    path = write_csv(table, f"{scratch_dir}/first", "site")
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    back = read_csv_by_header(spark, path, table.schema)
    assert sorted(map(tuple, back.collect()), key=text_order) == sorted(map(tuple, table.collect()), key=text_order)
    again = read_csv_by_header(spark, write_csv(back, f"{scratch_dir}/second", "site"), table.schema)
    assert sorted(map(tuple, again.collect()), key=text_order) == sorted(map(tuple, back.collect()), key=text_order)


def test_csv_columns_are_matched_by_header(spark, scratch_dir):
    for name, text in (("a", "id,text\n1,x\n"), ("b", 'text,more,id\n"y,z",0,2\n'), ("c", "id\n3\n")):
        with open(os.path.join(scratch_dir, f"{name}.csv"), "w") as f:
            f.write(text)
    schema = spark.createDataFrame([], "id bigint, text string").schema
    found = read_csv_by_header(spark, scratch_dir, schema)
    assert sorted(map(tuple, found.collect())) == [(1, "x"), (2, "y,z"), (3, None)]
    with open(os.path.join(scratch_dir, "d.csv"), "w") as f:
        f.write("id\nfour\n")
    with pytest.raises(Exception, match="MALFORMED"):
        read_csv_by_header(spark, scratch_dir, schema).collect()


def test_each_site_gets_its_exams_as_csv(spark, small_dir):
    found = extracts.exam_csv_extract(spark, small_dir)
    assert found.columns == EXAM_COLUMNS
    in_order = lambda frame: sorted(map(tuple, frame.collect()), key=text_order)
    assert in_order(found) == in_order(curated(spark, small_dir))
    folder = {os.path.dirname(f).removeprefix("file:") for f in found.inputFiles()}
    for path in folder:
        for file in glob.glob(f"{path}/*.csv"):
            own = read_csv_by_header(spark, file, found.schema)
            assert own.select("site_code").distinct().count() == 1
            with open(file) as f:
                assert f.readline().rstrip("\n") == ",".join(EXAM_COLUMNS)


def prepared_by_hand(rows, key, features):
    """(key, column, value) of each row; ``features`` are the columns that aren't left out."""
    out = []
    for c in features:
        values = [r[c] for r in rows]
        values = [None if isinstance(v, float) and not math.isfinite(v) else v for v in values]
        known = [v for v in values if v is not None]
        if 2 * len(known) < len(values):
            continue
        if isinstance(known[0], (str, bool)):
            counts = Counter(str(v).lower() if isinstance(v, bool) else v for v in known)
            ranked = sorted(counts, key=lambda v: (-counts[v], v.encode()))
            texts = [ranked[0] if v is None else str(v).lower() if isinstance(v, bool) else v for v in values]
            place = {v: float(k) for k, v in enumerate(ranked)}
            scores = [place[v] for v in texts]
        else:
            filled = [float(statistics.median_low(known) if v is None else v) for v in values]
            deviation = statistics.stdev(filled)
            scores = [(v - statistics.fmean(filled)) / deviation if deviation else 0.0 for v in filled]
        out += [(r[key], c, x) for r, x in zip(rows, scores)]
    return sorted(out)


def same(found, expected):
    found = sorted(map(tuple, found.collect()))
    assert [r[:2] for r in found] == [r[:2] for r in expected]
    assert [r[2] for r in found] == pytest.approx([r[2] for r in expected], abs=1e-9)


def test_orders_are_prepared_by_type(spark, small_dir):
    rows = table_rows(small_dir, "orders")
    same(preparation.prepare_table_by_type(spark, small_dir),
         prepared_by_hand(rows, "o_orderkey", ["o_orderstatus", "o_totalprice", "o_orderpriority"]))


def test_columns_of_any_name_and_content_are_prepared_by_type(spark):
    rng = random.Random(2)
    names = ["row_key", "value", "column_name", "a`b.c", "count", "half", "sparse", "constant", "free text"]
    rows = []
    for k in range(900):
        rows.append(dict(zip([*names, "id"], [
            rng.choice([None, 1.5, float("nan"), float("inf"), -2.0, 7.25]), rng.choice([None, True, False]),
            rng.choice(["x", "X", " x", "", None, "é"]), rng.choice([1, 2, 2, 50, None]), rng.choice(["u", "v"]),
            5 if k % 2 else None, 5 if k % 3 == 0 else None, 4, None if k % 40 == 0 else f"note {k % 850}", k])))
    schema = ("row_key double, value boolean, column_name string, `a``b.c` int, count string, half int, sparse int, "
              "constant int, `free text` string, id bigint")
    table = spark.createDataFrame([tuple(r.values()) for r in rows], schema).withColumn("day", F.current_date())
    same(prepare_by_type(table, "id"), prepared_by_hand(rows, "id", names))
    assert prepare_by_type(table.limit(0), "id").count() == 0
    assert prepare_by_type(table.select("id", "day"), "id").count() == 0


def test_sparse_columns_are_prepared_where_kept(spark, small_dir, graded):
    dropped = preparation.prepare_exam_features(spark, small_dir)
    assert dropped.columns == ["exam_id", *EXAMS.features, "ca", "thal", "num", "target", "age_group"]
    assert dropped.where("ca IS NOT NULL OR thal IS NOT NULL").isEmpty()
    # Exams with both values, and as many without as a kept column may miss.
    full = [r for r in graded.values() if r["ca"] is not None and r["thal"] is not None]
    rest = [r for r in graded.values() if r["ca"] is None and r["thal"] is None][:len(full)]
    own = {r["exam_id"]: r for r in full + rest}
    data = curated_labelled(spark, small_dir, preparation.LABELLED_INPUT).where(F.col("exam_id").isin(list(own)))
    state = fit_preparation(data)
    assert state.dropped == []
    median = statistics.median_low(r["ca"] for r in full)
    counts = Counter(r["thal"] for r in full)
    codes = {v: float(k) for k, v in enumerate(sorted(counts, key=lambda v: (-counts[v], v)))}
    for r in state.apply(data, sparse=True).collect():
        exam = own[r.exam_id]
        assert r.ca == (median if exam["ca"] is None else exam["ca"])
        assert r.thal == (0.0 if exam["thal"] is None else codes[exam["thal"]])
    rows = {(r.column_name, r.kind, r.category): r.value for r in state.to_frame(spark).collect()}
    assert rows["ca", "fill", None] == median and {("thal", "code", v) for v in codes} <= rows.keys()
    assert ("thal", "fill", min(codes, key=codes.get)) in rows


def test_odds_of_each_category_against_all_others(spark, small_dir, graded):
    columns = ["sex", "cp", "fbs", "restecg", "exang", "slope"]
    found = defaultdict(dict)
    for r in questions.sql_risk_factor_odds(spark, small_dir).collect():
        found[r.column_name][r.category] = (r.exams, r.cases, r.odds_ratio)
    assert sorted(found) == sorted(columns)
    for c in columns:
        text = lambda v: str(v).lower() if isinstance(v, bool) else v
        counts = Counter(text(r[c]) for r in graded.values() if r[c] is not None)
        mode = min(counts, key=lambda v: (-counts[v], v))
        groups = defaultdict(list)
        for r in graded.values():
            groups[mode if r[c] is None else text(r[c])].append(r["num"] > 0)
        cases = sum(map(sum, groups.values()))
        for category, own in groups.items():
            a, b = sum(own), len(own) - sum(own)
            others, healthy = cases - a, len(graded) - cases - b
            expected = a * healthy / (b * others) if b * others else None
            assert found[c][category] == (len(own), a, pytest.approx(expected))
        assert found[c].keys() == groups.keys()
    asked = questions.sql_risk_factor_odds(
        spark, small_dir, "SELECT count(*) AS n, (SELECT count(*) FROM category_codes) AS codes FROM prepared_exams")
    assert asked.first() == (len(graded), sum(len(v) for v in found.values()))
