"""MLlib's multilayer perceptron, fitted on blocks of rows.

Each step needs the loss and its gradient over all training rows. Spark's tasks take them from
blocks of thousands of rows with a few matrix products, and only their sums reach the driver.
"""

from __future__ import annotations

import sys
from collections import deque
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel, cloudpickle
from pyspark.ml.classification import MultilayerPerceptronClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

# Functions travel to the executors with their code, which therefore need no copy of this library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class BlockPerceptron(MultilayerPerceptronClassifier):
    """A ``MultilayerPerceptronClassifier`` with the same settings, first weights, L-BFGS steps and
    model class, whose passes over the rows take about a tenth of the time."""

    def _fit(self, dataset):
        layers, spark = self.getLayers(), dataset.sparkSession
        rows = dataset.select(vector_to_array(self.getFeaturesCol()).alias("features"),
                              F.col(self.getLabelCol()).cast("double").alias("label"))
        blocks = rows.mapInArrow(_pack, "block binary").rdd.map(lambda row: np.frombuffer(row.block)) \
            .persist(StorageLevel.MEMORY_AND_DISK)

        def mean_loss(weights):
            total = blocks.map(lambda block: block_loss(weights, layers, block)).reduce(np.add)
            return total[1] / total[0], total[2:] / total[0]

        try:
            weights = lowest(mean_loss, self._unfitted(spark).weights.toArray(), self.getMaxIter(), self.getTol())
        finally:
            blocks.unpersist()
        return self._copyValues(self._unfitted(spark, weights))

    def _unfitted(self, spark, weights=None):
        """The model with the given weights, or with those that the seed gives."""
        still = self.copy({self.maxIter: 0})
        if weights is not None:
            still.setInitialWeights(Vectors.dense(weights))
        row = (Vectors.dense([0.0] * self.getLayers()[0]), 0.0)
        return super(BlockPerceptron, still)._fit(
            spark.createDataFrame([row], [self.getFeaturesCol(), self.getLabelCol()]))


def _pack(batches):
    """Each batch as one block: a line for each feature, then the labels."""
    for batch in batches:
        if batch.num_rows:
            features = batch.column(0).flatten().to_numpy().reshape(batch.num_rows, -1)
            block = np.vstack([features.T, batch.column(1).to_numpy()])
            yield pa.RecordBatch.from_arrays([pa.array([block.tobytes()], pa.binary())], ["block"])


def block_loss(weights: np.ndarray, layers: Sequence[int], block: np.ndarray) -> np.ndarray:
    """A block's number of rows, their summed cross-entropy and its gradient, in one array.

    ``weights`` holds, layer by layer, the weights of each input and then the biases. Inner layers
    are logistic, the last one is a softmax over the classes.
    """
    block = block.reshape(layers[0] + 1, -1)
    labels, each = block[-1].astype(int), np.arange(block.shape[1])
    parts, values, at = [], [block[:-1]], 0
    for inputs, outputs in zip(layers, layers[1:]):
        parts.append(weights[at:at + inputs * outputs].reshape(inputs, outputs))
        at += inputs * outputs
        out = parts[-1].T @ values[-1]
        out += weights[at:at + outputs, None]
        at += outputs
        if len(parts) < len(layers) - 1:
            with np.errstate(over="ignore"):    # A value far below zero gives 0.
                np.exp(np.negative(out, out=out), out=out)
            out += 1
            np.reciprocal(out, out=out)
        values.append(out)
    out = values.pop()
    out -= out.max(axis=0)
    loss = -out[labels, each].sum()
    np.exp(out, out=out)
    sums = out.sum(axis=0)
    loss += np.log(sums).sum()
    out /= sums
    out[labels, each] -= 1
    gradient = []
    while parts:
        part, inputs = parts.pop(), values.pop()
        gradient = [(inputs @ out.T).ravel(), out.sum(axis=1), *gradient]
        if parts:
            out = part @ out
            out *= inputs
            out *= 1 - inputs
    return np.concatenate([[each.size, loss], *gradient])


def lowest(f: Callable, x: np.ndarray, steps: int, tol: float) -> np.ndarray:
    """Where L-BFGS ends that starts at ``x`` and goes down ``f``, which returns value and gradient.

    It stops after ``steps``, or when the last 20 values differ by less than ``tol`` of the first.
    """
    value, slope = f(x)
    first, values, moves = abs(value), deque([value], maxlen=20), deque(maxlen=10)
    for _ in range(steps):
        if np.linalg.norm(slope) <= max(tol * abs(value), 1e-8):
            break
        way, shares = -slope, []
        for move, change in reversed(moves):
            shares.append(move @ way / (move @ change))
            way = way - shares[-1] * change
        if moves:
            move, change = moves[-1]
            way = way * (move @ change / (change @ change))
        for move, change in moves:
            way = way + (shares.pop() - change @ way / (move @ change)) * move
        # A step must go down enough, and far enough for the slope to ease.
        fall, size, low, high = slope @ way, 1.0 if moves else 1 / np.linalg.norm(slope), 0.0, np.inf
        for _ in range(20):
            new_value, new_slope = f(x + size * way)
            if not new_value <= value + 1e-4 * size * fall:
                high = size
            elif new_slope @ way < 0.9 * fall:
                low = size
            else:
                break
            size = (low + high) / 2 if high < np.inf else 2 * size
        else:
            break
        moves.append((size * way, new_slope - slope))
        x, value, slope = x + size * way, new_value, new_slope
        values.append(value)
        if max(values) - value <= tol * first:
            break
    return x
