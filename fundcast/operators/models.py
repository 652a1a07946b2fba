"""Feature pipelines and boosted-tree models built from MLlib stages.

A :class:`FeatureSpec` names the column roles of a table. :func:`fit_features`
fits, on training rows only, a ``PipelineModel`` of MLlib stages: string
indexers for categories (alphabetical codes, unseen values kept as an extra
code), a standard scaler for numerics, and per text column a fixed-vocabulary
counter, an IDF product and an L2 normaliser, all assembled into one sparse
vector. Every stage is row-local at transform time and the whole pipeline,
with the classifier, saves and loads as one model.

Category codes are cleared of their nominal metadata so trees split on them
as ordered numbers, as the codes are meant; otherwise MLlib would treat a
51-level state code as categorical and exceed ``maxBins``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import (
    CountVectorizerModel, ElementwiseProduct, MinMaxScaler, Normalizer, SQLTransformer, StandardScaler,
    StringIndexer, VectorAssembler,
)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundcast.operators.text_features import TfidfFit, fit_tfidf, fit_tfidf_outside


@dataclass(frozen=True)
class TextFeature:
    """A token-array column turned into TF-IDF of its top-``k`` terms."""

    name: str          # prefix of feature names, e.g. 'essay'
    tokens_col: str    # array<string> column of terms
    k: int


@dataclass(frozen=True)
class BagFeature:
    """An array column counted against its fitted, sorted set of distinct values."""

    name: str
    values_col: str


@dataclass(frozen=True)
class FeatureSpec:
    key: str
    label: str | None
    categorical: tuple[str, ...] = ()
    numeric: tuple[str, ...] = ()
    passthrough: tuple[str, ...] = ()       # counts used as they are (tag columns)
    text: tuple[TextFeature, ...] = ()
    bags: tuple[BagFeature, ...] = ()
    one_hot: bool = False
    scaling: str | None = "standard"        # or 'minmax'; None keeps numerics as they are


@dataclass
class FittedFeatures:
    spec: FeatureSpec
    model: PipelineModel
    names: list[tuple[str, str]] = field(default_factory=list)   # (feature, source)

    def transform(self, df: DataFrame) -> DataFrame:
        return self.model.transform(df)

    def catalog(self, spark) -> DataFrame:
        rows = [(i, n, s) for i, (n, s) in enumerate(self.names)]
        return spark.createDataFrame(rows, "position int, feature string, source string")

    def codes(self, spark) -> DataFrame:
        """The code of every category value; a value not listed gets the next free code."""
        levels = zip(self.spec.categorical, self.model.stages[0].labelsArray) if self.spec.categorical else ()
        rows = [(column, value, code) for column, values in levels for code, value in enumerate(values)]
        return spark.createDataFrame(rows, "column string, value string, code int")


def _scaler(scaling: str):
    if scaling == "standard":
        return StandardScaler(inputCol="__num_raw", outputCol="__num", withMean=True, withStd=True)
    if scaling == "minmax":
        return MinMaxScaler(inputCol="__num_raw", outputCol="__num")
    raise ValueError(f"unknown scaling {scaling!r}")


def _code(c: str) -> str:
    return f"__code_{c}"


def fit_features(train: DataFrame, spec: FeatureSpec, texts: dict[str, TfidfFit] | None = None) -> FittedFeatures:
    """Fit every encoder and vocabulary on ``train`` and return the fitted pipeline.

    ``texts`` may give the fits of text features by name, if they are known already.
    """
    stages = []
    names: list[tuple[str, str]] = []
    inputs: list[str] = []
    if spec.categorical:
        idx = [f"__idx_{c}" for c in spec.categorical]
        stages.append(StringIndexer(inputCols=list(spec.categorical), outputCols=idx,
                                    stringOrderType="alphabetAsc", handleInvalid="keep"))
        if spec.one_hot:
            from pyspark.ml.feature import OneHotEncoder
            oh = [f"__oh_{c}" for c in spec.categorical]
            # The last index stands for values unseen in training; they get no position.
            stages.append(OneHotEncoder(inputCols=idx, outputCols=oh, dropLast=True))
            inputs += oh
        else:
            # A new expression drops the nominal metadata of the indexes.
            sel = ", ".join(f"`{i}` + 0.0 AS `{_code(c)}`" for i, c in zip(idx, spec.categorical))
            stages.append(SQLTransformer(statement=f"SELECT *, {sel} FROM __THIS__"))
            inputs += [_code(c) for c in spec.categorical]
    if spec.numeric:
        stages.append(VectorAssembler(inputCols=list(spec.numeric), outputCol="__num_raw",
                                      handleInvalid="keep"))
        if spec.scaling is None:
            inputs.append("__num_raw")
        else:
            stages.append(_scaler(spec.scaling))
            inputs.append("__num")
    inputs += list(spec.passthrough)
    layouts: dict[str, list[str]] = {}
    for b in spec.bags:
        vals = train.select(F.explode(b.values_col).alias("v")).where(F.col("v").isNotNull()).distinct()
        layout = sorted(r["v"] for r in vals.collect())
        layouts[b.name] = layout
        if layout:
            stages.append(CountVectorizerModel.from_vocabulary(layout, inputCol=b.values_col,
                                                               outputCol=f"__bag_{b.name}"))
            inputs.append(f"__bag_{b.name}")
    fits: dict[str, TfidfFit] = {}
    for t in spec.text:
        fit = texts[t.name] if texts else fit_tfidf(train.select(t.tokens_col), t.tokens_col, t.k)
        fits[t.name] = fit
        tf, w, out = f"__tf_{t.name}", f"__w_{t.name}", f"__tfidf_{t.name}"
        if fit.terms:
            stages += [
                CountVectorizerModel.from_vocabulary(list(fit.terms), inputCol=t.tokens_col,
                                                     outputCol=tf),
                ElementwiseProduct(scalingVec=Vectors.dense(list(fit.idf)), inputCol=tf,
                                   outputCol=w),
                Normalizer(p=2.0, inputCol=w, outputCol=out),
            ]
            inputs.append(out)
    stages.append(VectorAssembler(inputCols=inputs, outputCol="features", handleInvalid="keep"))
    model = Pipeline(stages=stages).fit(train)
    # Feature names in vector order.
    if spec.categorical:
        if spec.one_hot:
            indexer = model.stages[0]
            for c, labels in zip(spec.categorical, indexer.labelsArray):
                names += [(f"{c}={v}", c) for v in labels]
        else:
            names += [(c, "category") for c in spec.categorical]
    names += [(c, "numeric") for c in spec.numeric]
    names += [(c, "tag") for c in spec.passthrough]
    for b in spec.bags:
        names += [(v, b.name) for v in layouts[b.name]]
    for t in spec.text:
        names += [(f"{t.name}:{term}", f"tfidf_{t.name}") for term in fits[t.name].terms]
    return FittedFeatures(spec, model, names)


def used_columns(spec: FeatureSpec) -> list[str]:
    """The columns that the features of ``spec`` are made of, its key and its label."""
    return [spec.key, spec.label, *spec.categorical, *spec.numeric, *spec.passthrough, *(b.values_col for b in spec.bags),
            *(t.tokens_col for t in spec.text)]


def text_fits_outside(rows: DataFrame, spec: FeatureSpec, folds: int) -> list[dict[str, TfidfFit]]:
    """For each fold, the fits of all text features on the rows outside it."""
    fits = {t.name: fit_tfidf_outside(rows.select("fold", t.tokens_col), t.tokens_col, t.k, folds) for t in spec.text}
    return [{name: own[f] for name, own in fits.items()} for f in range(folds)]


@dataclass(frozen=True)
class BoostParams:
    """Boosted-tree settings; names follow the usual boosting vocabulary."""

    num_trees: int = 30
    max_depth: int = 5
    learning_rate: float = 0.1
    feature_fraction: float = 1.0
    row_fraction: float = 1.0
    min_rows_per_leaf: int = 1
    seed: int = 42
    l2: float | None = None
    boosting: str = "gbdt"

    def check(self) -> None:
        if self.l2:
            raise ValueError("leaf L2 penalty is not supported by MLlib boosted trees")
        if self.boosting != "gbdt":
            raise ValueError(f"boosting type {self.boosting!r} (e.g. dropout boosting) is not supported")


def gbt(params: BoostParams, label: str = "label", weight_col: str | None = None) -> GBTClassifier:
    params.check()
    strategy = "all" if params.feature_fraction >= 1.0 else repr(float(params.feature_fraction))
    clf = GBTClassifier(featuresCol="features", labelCol=label, maxIter=params.num_trees,
                        maxDepth=params.max_depth, stepSize=params.learning_rate,
                        subsamplingRate=params.row_fraction, featureSubsetStrategy=strategy,
                        minInstancesPerNode=params.min_rows_per_leaf, seed=params.seed,
                        lossType="logistic", maxBins=32)
    if weight_col:
        clf.setWeightCol(weight_col)
    return clf


def text_stages_apart(model: PipelineModel) -> tuple[PipelineModel, PipelineModel]:
    """The stages that turn terms and tags into vectors, and all others; one after the other they equal ``model``."""
    is_text = lambda stage: isinstance(stage, (CountVectorizerModel, ElementwiseProduct, Normalizer))
    return PipelineModel([s for s in model.stages if is_text(s)]), PipelineModel([s for s in model.stages if not is_text(s)])


def probability_of_one(df: DataFrame, col: str = "probability") -> DataFrame:
    return df.withColumn("p1", vector_to_array(F.col(col))[1])


def staged_margins(model, df: DataFrame, keep: Sequence[str], rounds: int | None = None) -> DataFrame:
    """Long ``(keep..., round, margin)``: the ensemble margin after each round 1..R.

    One pass gives the leaf that each row reaches in every tree; the margin after
    round ``r`` is the weighted sum of the first ``r`` leaf values.
    """
    weights = model.treeWeights[:rounds]
    leaves = [_leaf_values(tree._call_java("rootNode")) for tree in model.trees[:rounds]]
    values = np.zeros((len(leaves), max(map(len, leaves))))
    for tree, (own, weight) in enumerate(zip(leaves, weights, strict=True)):
        values[tree, : len(own)] = np.array(own) * weight

    def margins(reached: pd.Series) -> pd.Series:
        order = np.arange(len(values))
        return pd.Series([values[order, np.asarray(row, int)[: len(values)]].cumsum() for row in reached], dtype=object)

    scored = model.copy().setLeafCol("__leaf").transform(df)
    running = F.pandas_udf(margins, "array<double>")(vector_to_array(F.col("__leaf")))
    return (scored.select(*keep, F.posexplode(running).alias("__at", "margin"))
                  .select(*keep, (F.col("__at") + 1).alias("round"), "margin"))


def _leaf_values(node) -> list[float]:
    """Predictions of a tree's leaves from left to right, the order of their indexes."""
    if node.getClass().getSimpleName() != "InternalNode":
        return [node.prediction()]
    return _leaf_values(node.leftChild()) + _leaf_values(node.rightChild())


def split_counts(model, feature_names: Sequence[str]) -> list[tuple[str, int]]:
    """Number of split nodes using each feature, over all trees of the ensemble."""
    counts: dict[int, int] = {}
    for tree in model.trees:
        _walk(tree._call_java("rootNode"), counts)
    return sorted(((feature_names[i], n) for i, n in counts.items()), key=lambda x: (-x[1], x[0]))


def _walk(node, counts: dict[int, int]) -> None:
    # Internal nodes expose their split; leaves have none.
    if node.getClass().getSimpleName() != "InternalNode":
        return
    f = node.split().featureIndex()
    counts[f] = counts.get(f, 0) + 1
    _walk(node.leftChild(), counts)
    _walk(node.rightChild(), counts)
