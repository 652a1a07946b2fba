"""The dense network: slopes, learning through Spark, and empty tables."""

from __future__ import annotations

import numpy as np
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from fundcast.operators import dense
from fundcast.operators.metrics import auc_value


def test_slopes_equal_small_differences():
    rng = np.random.default_rng(1)
    network = dense.DenseNetwork([(w.astype(float), b + 0.1) for w, b in dense.DenseNetwork.new([4, 6, 3], 2).layers])
    x, y = rng.normal(size=(9, 4)), rng.integers(0, 2, 9).astype(float)
    loss = lambda: -np.mean(np.log(np.where(y == 1, network.probability(x), 1 - network.probability(x))))
    for (weights, biases), slopes in zip(network.layers, network.gradients(x, y), strict=True):
        for values, slope in ((weights, slopes[0]), (biases, slopes[1])):
            for place in np.ndindex(values.shape):
                values[place] += 1e-5
                high = loss()
                values[place] -= 2e-5
                low = loss()
                values[place] += 1e-5
                assert abs((high - low) / 2e-5 - slope[place]) < 1e-4


def test_network_learns_what_no_line_can_tell(spark, monkeypatch):
    monkeypatch.setattr(dense, "ROWS_PER_TASK", 1000)
    rng = np.random.default_rng(3)
    points = rng.uniform(-1, 1, (3000, 2))
    rows = spark.createDataFrame([(float(x * y > 0), Vectors.dense([x, y])) for x, y in points.tolist()], ["label", "features"])
    networks = [*dense.train_by_epoch(rows, (32, 8), 8, 1, rate=0.01)]
    areas = [auc_value(dense.with_probability(rows, network), "label", "probability") for network in (networks[0], networks[-1])]
    assert len(networks) == 8 and areas[1] > 0.97 and areas[1] > areas[0]
    again = [*dense.train_by_epoch(rows, (32, 8), 1, 1, rate=0.01)]
    assert again[0].packed() == networks[0].packed()
    assert [*dense.train_by_epoch(rows.where(F.lit(False)), (4,), 2, 1)] == []
