"""Classifier pipelines on prepared exams, built from MLlib estimators.

Binary models read features scaled to unit variance without centring; multiclass trees
read the unscaled features, whose coded categories carry nominal metadata so the trees
split them as categories. Every model is a ``PipelineModel`` (assembler, optional
scaler, classifier) that can be saved and loaded as one unit.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from functools import reduce

import numpy as np
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (DecisionTreeClassifier, GBTClassifier,
                                       LogisticRegression, RandomForestClassifier)
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.ml.stat import Correlation
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearth.operators.metrics import roc_auc
from hearth.operators.perceptron import BlockPerceptron

SEED = 42
#: Rows that one task may hold while a model is fitted.
TASK_ROWS = 500_000


def assembler(features: Sequence[str], out: str = "features") -> VectorAssembler:
    """Pack feature columns into one vector in the given order; a NULL is an error."""
    return VectorAssembler(inputCols=list(features), outputCol=out, handleInvalid="error")


def unit_variance_scaler(inp: str = "features", out: str = "scaled") -> StandardScaler:
    """Divide each feature by its sample standard deviation, no centring; a constant
    feature becomes 0.0."""
    return StandardScaler(inputCol=inp, outputCol=out, withMean=False, withStd=True)


def binary_estimators(n_features: int, features_col: str = "scaled", label: str = "label") -> dict:
    """The four disease-presence classifiers, with every setting explicit."""
    return {
        "logistic_regression": LogisticRegression(
            featuresCol=features_col, labelCol=label, maxIter=100, regParam=0.0,
            elasticNetParam=0.0, standardization=True, family="binomial"),
        "random_forest_binary": RandomForestClassifier(
            featuresCol=features_col, labelCol=label, numTrees=20, maxDepth=5, maxBins=32,
            impurity="gini", featureSubsetStrategy="auto", subsamplingRate=1.0, seed=SEED),
        "multilayer_perceptron": BlockPerceptron(
            featuresCol=features_col, labelCol=label, layers=[n_features, 10, 5, 2],
            maxIter=100, blockSize=128, solver="l-bfgs", seed=SEED),
        "gradient_boosted_trees": GBTClassifier(
            featuresCol=features_col, labelCol=label, maxIter=20, maxDepth=5, stepSize=0.1,
            maxBins=32, lossType="logistic", seed=SEED),
    }


def multiclass_estimators(features_col: str = "features", label: str = "label") -> dict:
    """The two severity classifiers."""
    return {
        "decision_tree_multiclass": DecisionTreeClassifier(
            featuresCol=features_col, labelCol=label, maxDepth=5, maxBins=32, impurity="gini",
            seed=SEED),
        "random_forest_multiclass": RandomForestClassifier(
            featuresCol=features_col, labelCol=label, numTrees=20, maxDepth=5, maxBins=32,
            impurity="gini", featureSubsetStrategy="auto", seed=SEED),
    }


def fit_pipeline(train: DataFrame, estimator, features: Sequence[str], scale: bool
                 ) -> PipelineModel:
    """Assemble (and optionally scale) the features, then fit ``estimator``."""
    stages = [assembler(features)]
    if scale:
        stages.append(unit_variance_scaler())
    stages.append(estimator)
    return Pipeline(stages=stages).fit(train)


def even_parts(df: DataFrame, key: str, rows: int) -> DataFrame:
    """Spread ``df`` of about ``rows`` rows evenly, so that no task holds more than ``TASK_ROWS``.

    Fitting keeps its rows as objects many times as large as the files they come from, so file
    sizes are a poor guide. All cores get equal work in each pass. A small table stays as it is.
    """
    if rows <= TASK_ROWS:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores * math.ceil(rows / (cores * TASK_ROWS)), key)


def nearest_groups(df: DataFrame, features: Sequence[str], groups: int, out: str) -> DataFrame:
    """Add ``out``, the number of one of ``groups`` groups of rows that lie close together.

    Features count alike: each is divided by its sample standard deviation first. A table with
    fewer different rows than groups has fewer groups.
    """
    model = Pipeline(stages=[
        assembler(features), unit_variance_scaler(),
        KMeans(featuresCol="scaled", predictionCol=out, k=groups, maxIter=100, tol=1e-6, initSteps=5, seed=SEED),
    ]).fit(df)
    return model.transform(df).drop("features", "scaled")


class NoEstimate(ValueError):
    """A regression has no unique finite estimate."""


def adjusted_odds(df: DataFrame, terms: Mapping[str, Column], case: Column
                  ) -> dict[str, tuple[float, float, float]]:
    """Odds ratio of each term with its 95% limits, the other terms held equal.

    They come from one logistic regression by maximum likelihood, with intercept and without
    penalty. Raises NoEstimate when terms follow from each other or when they tell cases from
    the rest without error, because coefficients are then arbitrary or grow without end.
    """
    data = df.select(case.cast("double").alias("label"),
                     array_to_vector(F.array(*[c.cast("double") for c in terms.values()])).alias("features"))
    kinds = [r.label for r in data.select("label").distinct().collect()]
    if len(kinds) < 2:
        raise NoEstimate("odds need both cases and others")
    links = Correlation.corr(data, "features").first()[0].toArray()
    if not np.linalg.eigvalsh(links)[0] > 1e-10:
        raise NoEstimate(f"no unique estimate: some of the terms {list(terms)} follow from others")
    # Steps double the right digits near the estimate, so a finite one is reached long before the last.
    steps = 25
    model = GeneralizedLinearRegression(family="binomial", link="logit", maxIter=steps, tol=1e-9).fit(data)
    if model.summary.numIterations >= steps:
        raise NoEstimate("no finite estimate: some terms tell cases from the rest without error")
    return {name: (math.exp(b), math.exp(b - 1.96 * s), math.exp(b + 1.96 * s))
            for name, b, s in zip(terms, model.coefficients, model.summary.coefficientStandardErrors)}


def with_label(df: DataFrame, label: str) -> DataFrame:
    """``label`` as the double column MLlib expects."""
    return df.withColumn("label", F.col(label).cast("double"))


def binary_scores(model: PipelineModel, df: DataFrame, keep: Sequence[str]) -> DataFrame:
    """``keep`` columns plus ``probability`` of class 1 and ``prediction`` (1 when the
    probability exceeds 0.5)."""
    scored = model.transform(df)
    p1 = vector_to_array("probability")[1]
    return scored.select(*keep, p1.alias("probability"),
                         (p1 > 0.5).cast("int").alias("prediction"))


def multiclass_scores(model: PipelineModel, df: DataFrame, keep: Sequence[str]) -> DataFrame:
    """``keep`` columns plus the predicted class and its probability (``confidence``)."""
    scored = model.transform(df)
    probs = vector_to_array("probability")
    pred = F.col("prediction").cast("int")
    return scored.select(*keep, pred.alias("prediction"),
                         F.element_at(probs, pred + 1).alias("confidence"))


def held_out_areas(train: DataFrame, held: DataFrame, estimator, grid: Sequence[Mapping],
                   features: Sequence[str]) -> list[float]:
    """Area under the ROC curve over ``held`` of the model that each setting in ``grid`` gives.

    Both tables have a ``label``. Features are scaled once, as ``train`` asks for, and the scores
    of all models are ranked in one go.
    """
    scaling = Pipeline(stages=[assembler(features), unit_variance_scaler()]).fit(train)
    train, held = (scaling.transform(df).select("scaled", "label") for df in (train, held))
    scores = [binary_scores(estimator.fit(train, params), held, ["label"]).withColumn("candidate", F.lit(i))
              for i, params in enumerate(grid)]
    areas = roc_auc(reduce(DataFrame.unionByName, scores), "probability", "label", ["candidate"])
    found = {r.candidate: r.auc for r in areas.collect()}
    return [found[i] for i in range(len(grid))]


def importances(model: PipelineModel, features: Sequence[str]) -> list:
    """(feature, importance) pairs from the tree ensemble at the end of a pipeline."""
    values = model.stages[-1].featureImportances.toArray()
    return [(f, float(v)) for f, v in zip(features, values)]
