"""The perceptron's passes over blocks of rows, against MLlib's own fit and single steps."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.classification import (MultilayerPerceptronClassificationModel,
                                       MultilayerPerceptronClassifier)
from pyspark.ml.linalg import Vectors

from hearth.operators import models
from hearth.operators.perceptron import BlockPerceptron, block_loss

LAYERS = [3, 4, 3, 2]
SIZE = 4 * 4 + 5 * 3 + 4 * 2


def random_rows(count):
    """Made-up rows of three features; the label says whether the first two have the same sign."""
    features = np.random.default_rng(1).normal(size=(count, 3))
    return features, (features[:, 0] * features[:, 1] > 0).astype(float)


def mean_loss(model, features, labels):
    block = np.vstack([features.T, labels])
    return block_loss(model.weights.toArray(), LAYERS, block)[1] / len(labels)


def test_block_gradient_equals_small_steps():
    features, labels = random_rows(50)
    block, weights = np.vstack([features.T, labels]), np.random.default_rng(2).normal(size=SIZE)
    total = block_loss(weights, LAYERS, block)
    assert total[0] == 50 and total.size == SIZE + 2
    for i, step in enumerate(np.eye(SIZE) * 1e-5):
        change = block_loss(weights + step, LAYERS, block)[1] - block_loss(weights - step, LAYERS, block)[1]
        assert change / 2e-5 == pytest.approx(total[i + 2], abs=1e-5)


def test_perceptron_fits_as_well_as_mllibs_own(spark, scratch_dir):
    features, labels = random_rows(3000)
    rows = spark.createDataFrame([(Vectors.dense(x), float(y)) for x, y in zip(features, labels)],
                                 ["scaled", "label"]).repartition(3)
    settings = dict(featuresCol="scaled", labelCol="label", layers=LAYERS, seed=42)
    for steps in (0, 100):
        own = MultilayerPerceptronClassifier(maxIter=steps, **settings).fit(rows)
        model = BlockPerceptron(maxIter=steps, **settings).fit(rows)
        assert mean_loss(model, features, labels) <= mean_loss(own, features, labels) + 0.02
        if not steps:
            assert model.weights == own.weights
    model.save(f"{scratch_dir}/model")
    loaded = MultilayerPerceptronClassificationModel.load(f"{scratch_dir}/model")
    assert loaded.weights == model.weights and loaded.getMaxIter() == 100
    for row in loaded.transform(rows.limit(20)).collect():
        block = np.append(row.scaled.toArray(), 1.0)
        assert row.probability[1] == pytest.approx(np.exp(-block_loss(model.weights.toArray(), LAYERS, block)[1]))


def test_disease_perceptron_is_fitted_on_blocks():
    assert isinstance(models.binary_estimators(11)["multilayer_perceptron"], BlockPerceptron)
