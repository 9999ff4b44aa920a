"""Operators on small hand-built tables, including NULLs, NaN, ties and constant columns."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from hearth.functions.bands import band
from hearth.functions.numeric import exact_percent
from hearth.operators import models, profile
from hearth.operators.ordered import grouped_running_totals, row_numbers, running_totals
from hearth.operators.prepare import PreparationError, fit_preparation
from hearth.operators.splits import keyed_split
from hearth.operators.stats import correlation_matrix, histograms, kernel_density, outlier_flags
from hearth.spec import AGE_BAND_LABELS, AGE_Z_CUTS


def test_exact_percent_rounds_ties_half_up(spark):
    df = spark.createDataFrame([(23, 160), (1, 3), (2, 3), (0, 5), (5, 0)], "p long, w long")
    got = [r[0] for r in df.select(exact_percent("p", "w")).collect()]
    assert got == [14.38, 33.33, 66.67, 0.0, None]


def test_lower_median_is_an_observed_value(spark):
    df = spark.createDataFrame([(1, 1.0), (2, None), (3, 3.0), (4, float("nan")), (None, 5.0)],
                               "x int, y double")
    rows = {r["column_name"]: r for r in profile.lower_medians(df, ["x"]).collect()}
    assert rows["x"]["median"] == 2.0 and rows["x"]["non_null"] == 4


def test_lower_median_of_empty_column(spark):
    df = spark.createDataFrame([(None,), (None,)], "x int")
    row = profile.lower_medians(df, ["x"]).collect()[0]
    assert row["non_null"] == 0 and row["median"] is None


def test_modes_ignore_null_and_break_ties_low(spark):
    df = spark.createDataFrame([("b", True), ("a", False), (None, None), (None, None)],
                               "c string, f boolean")
    rows = {r["column_name"]: r for r in profile.column_modes(df, ["c", "f"]).collect()}
    assert rows["c"]["mode_value"] == "a" and rows["c"]["frequency"] == 1
    assert rows["f"]["mode_value"] == "false"


def test_frequency_codes_commonest_first_ties_alphabetical(spark):
    df = spark.createDataFrame([("z",), ("z",), ("b",), ("a",)], "c string")
    codes = {r["category"]: r["code"] for r in profile.frequency_codes(df, ["c"]).collect()}
    assert codes == {"z": 0.0, "a": 1.0, "b": 2.0}


def test_band_is_right_closed_and_keeps_null(spark):
    df = spark.createDataFrame([(-1.2,), (-0.6,), (0.0,), (0.6,), (0.61,), (None,)], "z double")
    got = [r[0] for r in df.select(band("z", AGE_Z_CUTS, AGE_BAND_LABELS)).collect()]
    assert got == ["<45", "45-50", "51-55", "56-60", "60+", None]


def test_keyed_split_is_stable_across_partitionings(spark):
    df = spark.range(1, 2001).withColumnRenamed("id", "exam_id")
    a = {r["exam_id"]: r["split"] for r in keyed_split(df, "exam_id").collect()}
    b = {r["exam_id"]: r["split"] for r in keyed_split(df.repartition(7), "exam_id").collect()}
    assert a == b
    share = sum(v == "test" for v in a.values()) / len(a)
    assert 0.15 < share < 0.25


@pytest.mark.parametrize("rows_per_task", [1_000_000, 7])
def test_running_totals_match_brute_force(spark, rows_per_task):
    data = [(i, (i * 37) % 11) for i in range(60)]
    df = spark.createDataFrame(data, "k int, v long")
    got = {r["k"]: r["v_cum"] for r in
           running_totals(df, [F.col("k").asc()], ["v"], max_rows_per_task=rows_per_task).collect()}
    acc, want = 0, {}
    for k, v in sorted(data):
        acc += v
        want[k] = acc
    assert got == want


def test_grouped_running_totals_restart_per_group(spark):
    data = [("hot" if i % 3 else "cold", i, 1) for i in range(40)]
    df = spark.createDataFrame(data, "g string, k int, v long")
    out = grouped_running_totals(df, ["g"], [F.col("k").asc()], ["v"], max_rows_per_task=5)
    for g in ("hot", "cold"):
        got = [r["v_cum"] for r in out.where(F.col("g") == g).orderBy("k").collect()]
        assert got == list(range(1, len(got) + 1))


def test_row_numbers_follow_descending_order(spark):
    df = spark.createDataFrame([(i, float(i % 5)) for i in range(25)], "id int, s double")
    out = row_numbers(df, [F.col("s").desc(), F.col("id").asc()], max_rows_per_task=4)
    got = [r["id"] for r in out.orderBy("row_number").collect()]
    assert got == [i for i, _ in sorted(((i, i % 5) for i in range(25)), key=lambda t: (-t[1], t[0]))]


def test_histogram_bins_and_empty_bins(spark):
    df = spark.createDataFrame([(0,), (1,), (2,), (3,), (4,), (None,)], "x int")
    got = [(r["bin"], r["count"]) for r in histograms(df, ["x"], bins=2).orderBy("bin").collect()]
    assert got == [(0, 2), (1, 3)]
    gaps = spark.createDataFrame([(0,), (10,)], "x int")
    counts = [r["count"] for r in histograms(gaps, ["x"], bins=5).orderBy("bin").collect()]
    assert counts == [1, 0, 0, 0, 1]


def test_histogram_of_constant_column_has_one_bin(spark):
    df = spark.createDataFrame([(3.0,), (3.0,)], "x double")
    rows = histograms(df, ["x"]).collect()
    assert [(r["bin"], r["lower"], r["upper"], r["count"]) for r in rows] == [(0, 3.0, 3.0, 2)]


def test_kernel_density_integrates_to_about_one(spark):
    df = spark.createDataFrame([(float(i % 17) + (i % 5) / 10,) for i in range(400)], "x double")
    pts = sorted((r["x"], r["density"]) for r in kernel_density(df, ["x"]).collect())
    assert len(pts) == 200 and all(d >= 0 for _, d in pts)
    area = sum((x2 - x1) * (d1 + d2) / 2 for (x1, d1), (x2, d2) in zip(pts, pts[1:]))
    assert 0.9 < area < 1.05


def test_correlation_handles_nulls_and_constants(spark):
    df = spark.createDataFrame([(1.0, 1.0, 5.0), (2.0, 2.0, 5.0), (3.0, 3.0, 5.0), (4.0, None, 5.0)],
                               "x double, y double, k double")
    r = {(row["col_a"], row["col_b"]): row["r"] for row in correlation_matrix(df, ["x", "y", "k"]).collect()}
    assert len(r) == 9
    assert r[("x", "y")] == pytest.approx(1.0) and r[("y", "x")] == r[("x", "y")]
    assert r[("x", "k")] is None and r[("k", "k")] is None and r[("x", "x")] == 1.0


def test_outlier_flags(spark):
    rows = [(i, 10.0) for i in range(30)] + [(99, 1000.0)]
    df = spark.createDataFrame(rows, "id int, v double")
    flagged = outlier_flags(df, "id", ["v"]).collect()
    assert [r["id"] for r in flagged] == [99] and flagged[0]["z"] > 3


def test_preparation_fit_apply_and_unseen_category(spark):
    rows = [(i, 40 + i % 30, "Male" if i % 3 else "Female", "asymptomatic", 120 + i % 9, 200 + i,
             i % 4 == 0, "normal", 150 - i % 20, i % 2 == 0, float(i % 4) / 2, "flat", None, None,
             i % 5) for i in range(60)]
    schema = ("exam_id long, age int, sex string, cp string, trestbps int, chol int, fbs boolean, "
              "restecg string, thalch int, exang boolean, oldpeak double, slope string, ca int, "
              "thal string, num int")
    df = spark.createDataFrame(rows, schema)
    state = fit_preparation(df)
    assert set(state.dropped) == {"ca", "thal"}
    out = state.apply(df)
    stats = out.agg(F.avg("age"), F.stddev_samp("age")).collect()[0]
    assert stats[0] == pytest.approx(0.0, abs=1e-9) and stats[1] == pytest.approx(1.0)
    unseen = spark.createDataFrame([(1000, 50, "Male", "typical angina", 120, 200, None, "normal",
                                     140, True, 1.0, "flat", None, None, None)], schema)
    row = state.apply(unseen).collect()[0]
    assert row["cp"] == float(len(state.codes["cp"]))
    assert row["fbs"] == 0.0 and row["target"] is None
    meta = out.schema["sex"].metadata["ml_attr"]
    assert meta["type"] == "nominal"


def test_preparation_names_a_dropped_feature(spark):
    rows = [(i, None if i % 3 else 50, "Male", "asymptomatic", 120, 200, False, "normal", 150,
             False, 1.0, "flat", 0, "normal", 1) for i in range(9)]
    schema = ("exam_id long, age int, sex string, cp string, trestbps int, chol int, fbs boolean, "
              "restecg string, thalch int, exang boolean, oldpeak double, slope string, ca int, "
              "thal string, num int")
    with pytest.raises(PreparationError, match="age"):
        fit_preparation(spark.createDataFrame(rows, schema))


def test_preparation_rejects_empty_input(spark):
    schema = ("exam_id long, age int, sex string, cp string, trestbps int, chol int, fbs boolean, "
              "restecg string, thalch int, exang boolean, oldpeak double, slope string, ca int, "
              "thal string, num int")
    with pytest.raises(PreparationError):
        fit_preparation(spark.createDataFrame([], schema))


def test_null_counts_separate_placeholders(spark):
    df = spark.createDataFrame([(0, 1.0), (None, float("nan")), (5, None)], "a int, b double")
    rows = {r["column_name"]: r for r in
            profile.null_counts(df, ["a", "b"], {"a": F.col("a") == 0, "b": F.isnan("b")}).collect()}
    assert (rows["a"]["nulls"], rows["a"]["placeholders"]) == (1, 1)
    assert (rows["b"]["nulls"], rows["b"]["placeholders"], rows["b"]["missing"]) == (1, 1, 2)
    assert not math.isnan(0.0)


def test_complete_and_pairwise_correlation_agree(spark):
    from hearth.operators.stats import _complete_correlation, _pairwise_correlation
    rows = [(float(i), float((i * 7) % 11), float((i * i) % 13), 2.0) for i in range(50)]
    df = spark.createDataFrame(rows, "a double, b double, c double, k double")
    cols = ["a", "b", "c", "k"]
    fast = {(r[0], r[1]): r[2] for r in _complete_correlation(df, cols, {"k"}).collect()}
    slow = {(r[0], r[1]): r[2] for r in _pairwise_correlation(df, cols).collect()}
    assert fast.keys() == slow.keys()
    public = {(r[0], r[1]): r[2] for r in correlation_matrix(df, cols).collect()}
    assert public == fast
    for key, value in slow.items():
        if value is None:
            assert fast[key] is None, key
        else:
            assert fast[key] == pytest.approx(value, abs=1e-12), key


def test_fitting_spreads_a_large_table_over_bounded_tasks(spark, monkeypatch):
    monkeypatch.setattr(models, "TASK_ROWS", 100)
    table = spark.range(5000, numPartitions=1)
    sizes = [r["count"] for r in models.even_parts(table, "id", 5000).groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 5000 and max(sizes) < 200
    assert models.even_parts(table, "id", 100) is table
