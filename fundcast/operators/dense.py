"""Dense networks trained by mini-batches inside Spark tasks.

In an epoch every task passes once over the rows of its partition in mini-batches,
starting from the shared weights; the tasks' weights are then averaged by their
numbers of rows. So an epoch is one Spark job that uses each row once, and what
travels is a copy of the weights per task, not the rows.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundcast.sources.storage import cut_lineage

BATCH, RATE = 32, 0.0001
#: Rows that one task trains on, about.
ROWS_PER_TASK = 5_000


class DenseNetwork:
    """Layers of rectified units and one logistic output; ``layers`` holds (weights, biases)."""

    def __init__(self, layers: list[tuple[np.ndarray, np.ndarray]]):
        self.layers = layers

    @classmethod
    def new(cls, widths: Sequence[int], seed: int) -> DenseNetwork:
        rng = np.random.default_rng(seed)
        return cls([(rng.normal(0, np.sqrt(2 / a), (a, b)).astype(np.float32), np.zeros(b, np.float32)) for a, b in zip(widths, [*widths[1:], 1], strict=True)])

    def outputs(self, x: np.ndarray) -> list[np.ndarray]:
        """What each layer passes on, the input first and the log odds last."""
        found = [x]
        for at, (weights, biases) in enumerate(self.layers):
            x = x @ weights + biases
            x = np.maximum(x, 0) if at + 1 < len(self.layers) else x
            found.append(x)
        return found

    def probability(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-self.outputs(x)[-1][:, 0].astype(float)))

    def gradients(self, x: np.ndarray, y: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
        """Slopes of the mean logistic loss."""
        held = self.outputs(x)
        slope = ((1 / (1 + np.exp(-held[-1])) - y[:, None]) / len(y)).astype(np.float32)
        found = []
        for (weights, _), entered in zip(reversed(self.layers), reversed(held[:-1]), strict=True):
            found.append((entered.T @ slope, slope.sum(axis=0)))
            slope = (slope @ weights.T) * (entered > 0)
        return found[::-1]

    def learn(self, x: np.ndarray, y: np.ndarray, order: np.ndarray, batch: int, rate: float) -> None:
        """One pass over the rows in ``order``, with steps scaled by running moments of the slopes."""
        values = [value for layer in self.layers for value in layer]
        speeds, scales = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
        for step, at in enumerate(range(0, len(order), batch), 1):
            rows = order[at : at + batch]
            slopes = [slope for layer in self.gradients(x[rows], y[rows]) for slope in layer]
            for value, slope, speed, scale in zip(values, slopes, speeds, scales, strict=True):
                speed += 0.1 * (slope - speed)
                scale += 0.01 * (slope**2 - scale)
                value -= np.float32(rate / (1 - 0.9**step)) * speed / (np.sqrt(scale / np.float32(1 - 0.99**step)) + np.float32(1e-7))

    def packed(self) -> bytes:
        return b"".join(value.tobytes() for layer in self.layers for value in layer)

    def unpacked(self, values: np.ndarray) -> DenseNetwork:
        """A network of the same shape with other values."""
        parts = np.split(values.astype(np.float32), np.cumsum([value.size for layer in self.layers for value in layer])[:-1])
        return DenseNetwork([(weights.reshape(w.shape), biases) for weights, biases, (w, _) in zip(parts[::2], parts[1::2], self.layers, strict=True)])


def train_by_epoch(rows: DataFrame, hidden: Sequence[int], epochs: int, seed: int, batch: int = BATCH, rate: float = RATE) -> Iterator[DenseNetwork]:
    """The network after each epoch. ``rows`` hold ``label`` (0 or 1) and ``features`` vectors; no rows give no network."""
    plain = rows.select(F.col("label").cast("float").alias("label"), vector_to_array("features", "float32").alias("x"), F.xxhash64("features", F.lit(seed)).alias("place"))
    count = rows.count()
    if not count:
        return
    plain = cut_lineage(plain.repartition(-(-count // ROWS_PER_TASK), "place").sortWithinPartitions("place"))
    network = DenseNetwork.new([len(plain.first()["x"]), *hidden], seed)
    for epoch in range(epochs):
        shared = rows.sparkSession.sparkContext.broadcast(network.layers)

        def learn(batches: Iterator[pd.DataFrame], shared=shared, epoch=epoch) -> Iterator[pd.DataFrame]:
            held = [(np.stack(part["x"].to_numpy()), part["label"].to_numpy()) for part in batches if len(part)]
            if held:
                x, y = (np.concatenate(column) for column in zip(*held, strict=True))
                own = DenseNetwork([(weights.copy(), biases.copy()) for weights, biases in shared.value])
                own.learn(x, y, np.random.default_rng((seed, epoch)).permutation(len(y)), batch, rate)
                yield pd.DataFrame({"rows": [len(y)], "weights": [own.packed()]})

        total = 0.0
        for row in plain.select("label", "x").mapInPandas(learn, "rows long, weights binary").toLocalIterator():
            total = total + np.frombuffer(row["weights"], np.float32) * (row["rows"] / count)
        network = network.unpacked(total)
        yield network


def with_probability(rows: DataFrame, network: DenseNetwork, name: str = "probability") -> DataFrame:
    """Add the network's probability of label 1."""
    shared = rows.sparkSession.sparkContext.broadcast(network.layers)

    def apply(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        held = DenseNetwork(shared.value)
        for x in batches:
            yield pd.Series(held.probability(np.stack(x.to_numpy())) if len(x) else [], dtype=float)

    return rows.withColumn(name, F.pandas_udf(apply, "double")(vector_to_array("features", "float32")))
