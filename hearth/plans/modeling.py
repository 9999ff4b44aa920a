"""Training, scoring and evaluation jobs for disease presence and severity.

All models share one keyed split of the curated labelled exams. Preparation state is
fitted on training exams only and applied to test and unlabelled exams, so nothing about
held-out rows reaches a model. Fitted models are saved under the session's output
folder, keyed by the input location, and later jobs load them instead of retraining.
"""

from __future__ import annotations

import os
import time
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.tuning import ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearth.functions.hashing import keyed_bucket
from hearth.functions.numeric import exact_percent
from hearth.functions.timeparts import utc_date
from hearth.operators import models as M
from hearth.operators.metrics import confusion_counts, risk_tiles, roc_auc, roc_curve
from hearth.operators.prepare import PreparationState, fit_preparation
from hearth.operators.splits import keyed_split
from hearth.plans.loading import curated, curated_labelled
from hearth.plans.preparation import LABELLED_INPUT, prepared
from hearth.session import input_key, job_dir, output_root
from hearth.sources.sinks import stored, write_table
from hearth.spec import EXAMS

FEATURES = list(EXAMS.features)
BINARY = ("logistic_regression", "random_forest_binary", "multilayer_perceptron",
          "gradient_boosted_trees")
MULTICLASS = ("decision_tree_multiclass", "random_forest_multiclass")


def keyed_train_test_split(spark: SparkSession, base: str) -> DataFrame:
    """Every labelled exam with its hash bucket and 'train' / 'test' side."""
    return keyed_split(curated_labelled(spark, base, ["exam_id"]), "exam_id")


@dataclass
class SplitData:
    state: PreparationState
    train: DataFrame
    test: DataFrame
    unlabelled: DataFrame

    def release(self):
        for df in (self.train, self.test, self.unlabelled):
            df.unpersist()


def split_data(spark: SparkSession, base: str) -> SplitData:
    """Prepared train, test and unlabelled exams, with state fitted on train only.

    The three prepared sides are persisted because every model reads them several
    times; callers release them with ``SplitData.release``.
    """
    cur = stored(curated(spark, base, LABELLED_INPUT), "exams")
    lab = keyed_split(cur.where(F.col("num").isNotNull()), "exam_id")
    train_raw = lab.where(F.col("split") == "train").drop("bucket", "split")
    state = fit_preparation(train_raw, EXAMS)
    test_raw = lab.where(F.col("split") == "test").drop("bucket", "split")
    unl_raw = cur.where(F.col("num").isNull())
    level = StorageLevel.MEMORY_AND_DISK
    train = M.even_parts(state.apply(train_raw), "exam_id", state.rows).persist(level)
    test = state.apply(test_raw).persist(level)
    unlabelled = state.apply(unl_raw).persist(level)
    return SplitData(state, train, test, unlabelled)


def model_dir(spark: SparkSession, base: str, name: str) -> str:
    return os.path.join(output_root(spark), "models", input_key(base), name)


def _save(spark, base, name, model: PipelineModel, state: PreparationState) -> str:
    """Save a model with its preparation state as a new version.

    The state is written last, and a version without it doesn't count, so a stop never
    pairs a model with the state of another one."""
    path = f"{model_dir(spark, base, name)}/{time.time_ns():020d}"
    model.write().save(f"{path}/model")
    spark.createDataFrame([(state.to_json(),)], "state string").coalesce(1) \
        .write.parquet(f"{path}/state")
    return path


def load_model(spark: SparkSession, base: str, name: str):
    """The latest saved model and the preparation state it was trained with, or None."""
    jvm = spark.sparkContext._jvm
    done = jvm.org.apache.hadoop.fs.Path(f"{model_dir(spark, base, name)}/*/state/_SUCCESS")
    files = done.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(done)
    versions = sorted(f.getPath().getParent().getParent().toString() for f in files or [])
    if not versions:
        return None
    text = spark.read.parquet(f"{versions[-1]}/state").collect()[0]["state"]
    return PipelineModel.load(f"{versions[-1]}/model"), PreparationState.from_json(text)


def _fit(name: str, data: SplitData) -> PipelineModel:
    if name in BINARY:
        est = M.binary_estimators(len(FEATURES))[name]
        return M.fit_pipeline(M.with_label(data.train, "target"), est, FEATURES, scale=True)
    est = M.multiclass_estimators()[name]
    return M.fit_pipeline(M.with_label(data.train, "num"), est, FEATURES, scale=False)


def _fit_and_score(spark: SparkSession, base: str, name: str) -> DataFrame:
    data = split_data(spark, base)
    model = _fit(name, data)
    _save(spark, base, name, model, data.state)
    if name in BINARY:
        scores = M.binary_scores(model, data.test, ["exam_id", "target"])
    else:
        scores = M.multiclass_scores(model, data.test, ["exam_id", "num"])
    out = job_dir(spark, f"scores_{name}")
    write_table(scores, out)
    data.release()
    return spark.read.parquet(out)


def fit_logistic_disease(spark: SparkSession, base: str) -> DataFrame:
    """Logistic regression for disease presence; saves the model, returns test scores."""
    return _fit_and_score(spark, base, "logistic_regression")


def fit_forest_disease(spark: SparkSession, base: str) -> DataFrame:
    """Random forest (20 trees, depth 5) for disease presence; returns test scores."""
    return _fit_and_score(spark, base, "random_forest_binary")


def fit_perceptron_disease(spark: SparkSession, base: str) -> DataFrame:
    """Feed-forward network (11-10-5-2) for disease presence; returns test scores."""
    return _fit_and_score(spark, base, "multilayer_perceptron")


def fit_boosted_trees_disease(spark: SparkSession, base: str) -> DataFrame:
    """Gradient-boosted trees (20 rounds, depth 5) for disease presence."""
    return _fit_and_score(spark, base, "gradient_boosted_trees")


def fit_tree_severity(spark: SparkSession, base: str) -> DataFrame:
    """Decision tree (depth 5, Gini) for the five-grade severity; returns test scores."""
    return _fit_and_score(spark, base, "decision_tree_multiclass")


def fit_forest_severity(spark: SparkSession, base: str) -> DataFrame:
    """Random forest (20 trees, depth 5) for the five-grade severity."""
    return _fit_and_score(spark, base, "random_forest_multiclass")


def _test_scores(spark, base, name, keep=()) -> DataFrame:
    """Held-out scores of a saved model, training it first when none is saved.

    ``keep`` names exam columns to carry along."""
    loaded = load_model(spark, base, name)
    if loaded is None:
        scores = _fit_and_score(spark, base, name)
        if not keep:
            return scores
        loaded = load_model(spark, base, name)
    model, state = loaded
    lab = keyed_split(curated_labelled(spark, base, [*LABELLED_INPUT, *keep]), "exam_id")
    test = state.apply(lab.where(F.col("split") == "test").drop("bucket", "split"), keep=tuple(keep))
    if name in BINARY:
        return M.binary_scores(model, test, ["exam_id", "target", *keep])
    return M.multiclass_scores(model, test, ["exam_id", "num", *keep])


def compare_models(spark: SparkSession, base: str) -> DataFrame:
    """All six models fitted once on one split, each with its held-out metric: exact AUC
    of probability for the binary models, accuracy for the severity models. The
    comparison table is written and returned as written."""
    data = split_data(spark, base)
    test_rows = data.test.count()
    rows = []
    for name in BINARY + MULTICLASS:
        model = _fit(name, data)
        _save(spark, base, name, model, data.state)
        if name in BINARY:
            scores = M.binary_scores(model, data.test, ["target"])
            value = roc_auc(scores, "probability", "target").collect()[0]["auc"]
            rows.append((name, "binary", "auc", value, test_rows))
        else:
            scores = M.multiclass_scores(model, data.test, ["num"])
            value = scores.agg(F.avg((F.col("num") == F.col("prediction")).cast("double"))) \
                .collect()[0][0]
            rows.append((name, "multiclass", "accuracy", value, test_rows))
    data.release()
    out = job_dir(spark, "compare_models")
    table = spark.createDataFrame(
        rows, "model string, task string, metric string, value double, test_rows long")
    write_table(table, out)
    return spark.read.parquet(out)


def feature_importance_ranking(spark: SparkSession, base: str) -> DataFrame:
    """Features of the binary random forest ranked by normalised impurity importance."""
    loaded = load_model(spark, base, "random_forest_binary")
    if loaded is None:
        fit_forest_disease(spark, base)
        loaded = load_model(spark, base, "random_forest_binary")
    pairs = M.importances(loaded[0], FEATURES)
    ranked = sorted(pairs, key=lambda fv: (-fv[1], fv[0]))
    rows = [(f, v, i + 1) for i, (f, v) in enumerate(ranked)]
    return spark.createDataFrame(rows, "feature string, importance double, rank int")


def score_unlabelled_exams(spark: SparkSession, base: str) -> DataFrame:
    """Disease probability for ungraded exams from the saved logistic model and its
    training-fitted preparation; the scores are written and returned as written."""
    loaded = load_model(spark, base, "logistic_regression")
    if loaded is None:
        fit_logistic_disease(spark, base)
        loaded = load_model(spark, base, "logistic_regression")
    model, state = loaded
    cur = curated(spark, base, LABELLED_INPUT)
    unlabelled = state.apply(cur.where(F.col("num").isNull()))
    scores = M.binary_scores(model, unlabelled, ["exam_id"])
    out = job_dir(spark, "score_unlabelled_exams")
    write_table(scores, out)
    return spark.read.parquet(out)


def binary_roc_curve(spark: SparkSession, base: str) -> DataFrame:
    """ROC points of the logistic model on held-out exams, one per distinct score."""
    scores = _test_scores(spark, base, "logistic_regression")
    return roc_curve(scores, "probability", "target")


def severity_confusion_matrix(spark: SparkSession, base: str) -> DataFrame:
    """Held-out exams by true and predicted grade for the decision tree."""
    scores = _test_scores(spark, base, "decision_tree_multiclass")
    return confusion_counts(scores, "num", "prediction")


def risk_decile_lift(spark: SparkSession, base: str) -> DataFrame:
    """Observed disease rate per tenth of held-out exams ranked by logistic risk."""
    scores = _test_scores(spark, base, "logistic_regression")
    return risk_tiles(stored(scores, "test_scores"), "probability", "exam_id", "target", 10)


def per_site_model_auc(spark: SparkSession, base: str) -> DataFrame:
    """The logistic model's held-out AUC at each reporting site."""
    scores = _test_scores(spark, base, "logistic_regression", keep=["site_code"])
    return roc_auc(scores, "probability", "target", ["site_code"]).select(
        "site_code", F.col("n").alias("test_rows"), "positives", "auc")


def majority_class_accuracy(spark: SparkSession, base: str) -> DataFrame:
    """Accuracy of always predicting the commonest training grade (ties to the lowest)."""
    split = keyed_split(curated_labelled(spark, base, ["exam_id", "num"]), "exam_id")
    counts = {(r["split"], r["num"]): r["count"] for r in split.groupBy("split", "num").count().collect()}
    of = lambda side: {num: n for (s, num), n in counts.items() if s == side}
    train, test = of("train"), of("test")
    majority = min(train, key=lambda num: (-train[num], num), default=None)
    test_rows = sum(test.values())
    accuracy = test.get(majority, 0) / test_rows if test_rows and train else None
    return spark.createDataFrame([(majority, sum(train.values()), test_rows, accuracy)],
                                 "majority_num int, train_rows long, test_rows long, accuracy double")


def feature_vectors(spark: SparkSession, base: str) -> DataFrame:
    """Each prepared labelled exam's eleven features as one ordered array."""
    prep = prepared(spark, base)
    arr = F.array(*[F.col(c).cast("double") for c in FEATURES])
    any_null = F.exists(arr, lambda x: x.isNull())
    checked = F.when(any_null, F.raise_error(F.lit("NULL feature in a prepared exam"))) \
        .otherwise(arr)
    return prep.select("exam_id", checked.alias("features"), "num", "target")


def unit_variance_features(spark: SparkSession, base: str) -> DataFrame:
    """Feature arrays divided element-wise by the training rows' sample deviations."""
    data = keyed_split(feature_vectors(spark, base), "exam_id")
    train = data.where(F.col("split") == "train")
    row = train.agg(*[F.stddev_samp(F.col("features")[i]).alias(f"s{i}")
                      for i in range(len(FEATURES))]).collect()[0]
    scales = [row[f"s{i}"] for i in range(len(FEATURES))]
    scaled = F.array(*[(F.col("features")[i] / F.lit(s)) if s else F.lit(0.0)
                       for i, s in enumerate(scales)])
    return data.select("exam_id", "split", scaled.alias("features"))


def cross_validated_model_selection(spark: SparkSession, base: str, folds: int = 3
                                    ) -> DataFrame:
    """Pick the logistic regression's regularisation by k-fold cross-validation on the
    training exams, refit the best on all of them and score it on the test exams.

    Folds come from a keyed hash of exam_id (a fold column), so they do not depend on
    partitioning. Returns one row per grid point: its settings, mean fold AUC, whether it
    was chosen, and the chosen model's test AUC.
    """
    data = split_data(spark, base)
    train = M.with_label(data.train, "target").withColumn(
        "fold", keyed_bucket("exam_id", 7, folds))
    lr = M.binary_estimators(len(FEATURES))["logistic_regression"]
    grid = (ParamGridBuilder().addGrid(lr.regParam, [0.0, 0.01, 0.1])
            .addGrid(lr.elasticNetParam, [0.0, 0.5]).build())
    areas = [M.held_out_areas(train.where(F.col("fold") != fold), train.where(F.col("fold") == fold),
                              lr, grid, FEATURES) for fold in range(folds)]
    means = [sum(area[i] for area in areas) / folds for i in range(len(grid))]
    best = max(range(len(grid)), key=lambda i: means[i])
    model = M.fit_pipeline(train, lr.copy(grid[best]), FEATURES, scale=True)
    scores = M.binary_scores(model, data.test, ["target"])
    test_auc = roc_auc(scores, "probability", "target").collect()[0]["auc"]
    rows = [(i, float(params[lr.regParam]), float(params[lr.elasticNetParam]), means[i], i == best,
             test_auc if i == best else None) for i, params in enumerate(grid)]
    data.release()
    return spark.createDataFrame(
        rows, "candidate int, reg_param double, elastic_net_param double, "
              "mean_cv_auc double, is_best boolean, test_auc double")


PROFILES = 5


def exam_risk_profiles(spark: SparkSession, base: str) -> DataFrame:
    """Each prepared exam with one of five typical profiles, numbered by falling disease rate.

    Severity takes no part in the grouping."""
    exams = stored(prepared(spark, base), "prepared_exams")
    exams = M.even_parts(exams, "exam_id", exams.count()).persist(StorageLevel.MEMORY_AND_DISK)
    grouped = stored(M.nearest_groups(exams, FEATURES, PROFILES, "group").select("exam_id", "group", "target"),
                     "exam_groups")
    exams.unpersist()
    rates = grouped.groupBy("group").agg(F.avg("target").alias("rate"), F.count("*").alias("exams"),
                                         F.sum("target").alias("cases"))
    # One row for each profile.
    ranked = rates.select("group", F.row_number().over(Window.orderBy(F.desc("rate"), "group")).alias("profile"),
                          exact_percent("cases", "exams").alias("disease_percent"))
    return grouped.join(F.broadcast(ranked), "group").select("exam_id", "profile", "disease_percent")


def yearly_model_backtest(spark: SparkSession, base: str) -> DataFrame:
    """The logistic model as each New Year would have had it, scored on the year that follows.

    A year's model knows the exams received before it began: its preparation, scaling and
    weights come from them alone. Years without test exams, or whose training exams lack
    diseased or healthy ones, have no row."""
    exams = stored(curated_labelled(spark, base, [*LABELLED_INPUT, "exam_time", "received_at"]).withColumns({
        "exam_year": F.year(utc_date("exam_time")), "known_year": F.year(utc_date("received_at"))}), "dated_exams")
    # One row for each pair of years.
    counts = exams.groupBy("exam_year", "known_year").agg(
        F.count("*").alias("rows"), F.count_if(F.col("num") > 0).alias("cases")).collect()
    scores, train_rows = None, []
    for year in sorted({r.exam_year for r in counts}):
        known = [r for r in counts if r.known_year < year]
        rows, cases = sum(r.rows for r in known), sum(r.cases for r in known)
        if not 0 < cases < rows:
            continue
        train = exams.where(F.col("known_year") < year)
        state = fit_preparation(train, EXAMS, columns=FEATURES)
        estimator = M.binary_estimators(len(FEATURES))["logistic_regression"]
        model = M.fit_pipeline(M.with_label(state.apply(train), "target"), estimator, FEATURES, scale=True)
        test = state.apply(exams.where(F.col("exam_year") == year), keep=("exam_year",))
        scored = M.binary_scores(model, test, ["exam_year", "target"])
        scores = scored if scores is None else scores.unionByName(scored)
        train_rows.append((year, rows))
    found = spark.createDataFrame(train_rows, "exam_year int, train_rows bigint")
    if scores is None:
        return found.selectExpr("*", "0L AS test_rows", "0L AS positives", "double(NULL) AS auc")
    tested = roc_auc(scores, "probability", "target", ["exam_year"])
    return found.join(tested, "exam_year").select("exam_year", "train_rows", F.col("n").alias("test_rows"),
                                                  "positives", "auc")


#: What a patient's earlier exams say, beside the features of the exam at hand.
HISTORY = ["earlier_exams", "earlier_ill_share", "last_num"]


def healthy_exams(exams: DataFrame) -> DataFrame:
    """Exams of grade 0 with what the patient's earlier ones say, and ``falls_ill``: whether the
    next one shows disease, NULL if there is none. Every row of ``exams`` has a grade."""
    in_order = Window.partitionBy("patient_id").orderBy("exam_time", "exam_id")
    earlier = in_order.rowsBetween(Window.unboundedPreceding, -1)
    return exams.withColumns({
        "falls_ill": F.lead("num").over(in_order) > 0,
        "earlier_exams": F.count("*").over(earlier).cast("double"),
        "earlier_ill_share": F.coalesce(F.avg((F.col("num") > 0).cast("double")).over(earlier), F.lit(0.0)),
        "last_num": F.coalesce(F.lag("num").over(in_order), F.lit(0)).cast("double")}).where("num = 0")


def early_detection_list(spark: SparkSession, base: str) -> DataFrame:
    """The chance that a healthy patient's next labelled exam will show disease.

    The model and its preparation learn from training patients' healthy exams whose next exam is
    known, and are saved. Returns the test patients' such exams (role 'test') and every patient's
    last exam if it was healthy (role 'current'). Only this exam and earlier ones are looked at."""
    exams = curated_labelled(spark, base, ["exam_id", *FEATURES, "num", "patient_id", "exam_time"])
    cases = keyed_split(stored(healthy_exams(exams), "healthy_exams"), "patient_id")
    train = cases.where("split = 'train' and falls_ill is not null")
    state = fit_preparation(train, EXAMS, columns=FEATURES)
    keep = ("patient_id", "falls_ill", *HISTORY)
    estimator = M.binary_estimators(len(FEATURES) + len(HISTORY))["logistic_regression"]
    model = M.fit_pipeline(M.with_label(state.apply(train, keep), "falls_ill"), estimator, FEATURES + HISTORY, scale=True)
    _save(spark, base, "early_detection", model, state)
    judged = cases.where("falls_ill is null or split = 'test'").withColumn(
        "role", F.when(F.col("falls_ill").isNull(), "current").otherwise("test"))
    return M.binary_scores(model, state.apply(judged, (*keep, "role")),
                           ["exam_id", "patient_id", "role", "falls_ill"]).drop("prediction")
