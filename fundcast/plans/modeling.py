"""Funding-model jobs: train, score, cross-validate, tune and export.

Rows are the staged resolved projects with their label. A seeded hash split
sends about a quarter of them to test before anything is fitted; every
encoder, vocabulary and model is fitted on training rows only. Fold loops fit
their features inside each fold's training part. The driver only chooses
parameters and reads back bounded results (AUCs, vocabularies, split counts).
"""

from __future__ import annotations

import json
import random
from collections.abc import Sequence
from dataclasses import asdict, replace

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundcast.functions import text as X
from fundcast.operators import boosting
from fundcast.operators import metrics as MT
from fundcast.operators import models as MD
from fundcast.operators import sampling as SM
from fundcast.plans.staging import (
    CATEGORICAL, LABEL, NUMERIC, PROJECT_TABLES, TAG_COLUMNS, load_staged, prepared_projects,
)
from fundcast.sources.storage import cut_lineage, exists, run_dir, spread
from fundcast.sources.tables import read_tables

SEED = 42
TEST_SHARE = 0.25
TEXT_TERMS = 100

PROJECT_SPEC = MD.FeatureSpec(
    key="project_id", label="label", categorical=CATEGORICAL, numeric=NUMERIC,
    passthrough=TAG_COLUMNS,
    text=(MD.TextFeature("essay", "essay_toks", TEXT_TERMS),
          MD.TextFeature("need", "need_toks", TEXT_TERMS)),
)

# Default model: shallow trees with a leaf-size floor generalise best on a
# few thousand projects with a few hundred sparse features.
DEFAULT_PARAMS = MD.BoostParams(num_trees=60, max_depth=2, learning_rate=0.1, min_rows_per_leaf=20)


def with_text_tokens(df: DataFrame, max_n: int = 1) -> DataFrame:
    """Add cleaned-essay and need-statement arrays of terms of up to ``max_n`` words (row-local)."""
    terms = lambda column: X.ngram_range(X.tokens(X.clean_text(column)), max_n)
    return spread(df, "project_id").withColumns({"essay_toks": terms("project_essay"), "need_toks": terms("project_need_statement")})


def project_rows(staged: DataFrame, max_n: int = 1) -> DataFrame:
    """Model rows: staged columns, a double label and arrays of terms."""
    return with_text_tokens(staged.withColumn("label", F.col(LABEL).cast("double")), max_n)


def split_projects(spark: SparkSession, data_dir: str, seed: int = SEED):
    """Training and test rows of the seeded hash split, lineage cut once."""
    rows = SM.hash_split(project_rows(load_staged(spark, data_dir)), "project_id", seed, TEST_SHARE)
    rows = cut_lineage(rows)
    return rows.where(F.col("split") == "train"), rows.where(F.col("split") == "test")


def fit_model(train: DataFrame, params: MD.BoostParams = DEFAULT_PARAMS,
              spec: MD.FeatureSpec = PROJECT_SPEC, weight_col: str | None = None):
    """Fit features and boosted trees on ``train``; returns (features, classifier model)."""
    feats = MD.fit_features(train, spec)
    vec = feats.transform(train)
    clf = MD.gbt(params, "label", weight_col).fit(vec)
    return feats, clf


def scoring_model(feats: MD.FittedFeatures, clf) -> PipelineModel:
    """Encoders and classifier as one saveable pipeline."""
    return PipelineModel(stages=[*feats.model.stages, clf])


def score(model: PipelineModel, df: DataFrame, keep: Sequence[str]) -> DataFrame:
    out = MD.probability_of_one(model.transform(df))
    return out.select(*keep, F.col("p1").alias("probability"))


def _write_json(spark: SparkSession, path: str, payload: dict) -> None:
    spark.createDataFrame([(json.dumps(payload),)], "value string").coalesce(1).write.text(path)


def train_and_save(spark: SparkSession, data_dir: str, seed: int = SEED,
                   params: MD.BoostParams = DEFAULT_PARAMS, weighting: str | None = None):
    """Split, fit on training rows, save the model with its encoders, score the test rows.

    ``weighting`` ('balanced' or 'fixed') weighs the classes while training.
    Returns (test scores, saved model path, hold-out AUC).
    """
    train, test = split_projects(spark, data_dir, seed)
    if weighting:
        train = SM.class_weights(train, "label", weighting)
    feats, clf = fit_model(train, params, weight_col="weight" if weighting else None)
    model = scoring_model(feats, clf)
    out = run_dir(spark, "funding_model")
    model.save(f"{out}/model")
    scored = score(model, test, ["project_id", "label"])
    auc = MT.auc_value(scored, "label", "probability")
    _write_json(spark, f"{out}/metrics", {"holdout_auc": auc, "params": asdict(params)})
    return scored, f"{out}/model", auc


def train_funding_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the default funding classifier and score the seeded hold-out projects."""
    scored, _, _ = train_and_save(spark, data_dir)
    return scored.select("project_id", F.col("label").cast("long"), "probability")


def score_live_projects(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Score every live project with the model saved at ``model_path``, or with one trained now."""
    model = PipelineModel.load(model_path or train_and_save(spark, data_dir)[1])
    t = read_tables(spark, data_dir, *PROJECT_TABLES)
    live = prepared_projects(t["projects"], t["teachers"], t["schools"], t["resources"],
                             resolved=False)
    return score(model, with_text_tokens(live), ["project_id"])


# ------------------------------------------------------------ cross-validation

FOLDS = 5
FOLD_PARALLELISM = 5


def parallel(fn, items, workers: int = FOLD_PARALLELISM):
    """Run independent Spark jobs (one per fold or trial) from driver threads."""
    from concurrent.futures import ThreadPoolExecutor
    with ThreadPoolExecutor(max_workers=max(1, min(workers, len(items)))) as pool:
        return list(pool.map(fn, items))


def fold_frames(train: DataFrame, k: int = FOLDS, seed: int = SEED,
                spec: MD.FeatureSpec = PROJECT_SPEC):
    """Per stratified fold: features fitted on the fold's training part only.

    Returns a list of (fold, training vectors, validation vectors).
    """
    folds = SM.stratified_kfold_assign(train.select(spec.key, "label"), spec.key, "label", k, seed)
    rows = cut_lineage(train.select(*MD.used_columns(spec)).join(folds.select(spec.key, "fold"), spec.key))
    texts = MD.text_fits_outside(rows, spec, k)

    def one(f: int):
        tr, va = rows.where(F.col("fold") != f), rows.where(F.col("fold") == f)
        return f, *vectors(MD.fit_features(tr, spec, texts[f]), spec, tr, va)
    return parallel(one, list(range(k)))


def vectors(feats: MD.FittedFeatures, spec: MD.FeatureSpec, *frames: DataFrame) -> list[DataFrame]:
    """Key, label and features of each frame, kept for several passes; texts and terms stay behind."""
    return [feats.transform(df).select(spec.key, "label", "features").cache() for df in frames]


def cv_fold_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """One default model per stratified fold with its training and validation AUC."""
    train, _ = split_projects(spark, data_dir)
    frames = fold_frames(train)
    models = boosting.fit_many([(tr, DEFAULT_PARAMS) for _, tr, _ in frames])
    return spark.createDataFrame(
        fold_aucs(frames, models), "fold int, train_rows bigint, valid_rows bigint, train_auc double, valid_auc double")


def fold_aucs(frames, models) -> list[tuple]:
    """Per fold: its number, rows to train and to validate on, and the AUC of its model on both."""
    scored = None
    for (f, *parts), clf in zip(frames, models, strict=True):
        for held_out, df in enumerate(parts):
            part = MD.probability_of_one(clf.transform(df)).select(F.lit(f).alias("fold"), F.lit(held_out).alias("held_out"), "label", "p1")
            scored = part if scored is None else scored.unionByName(part)
    found = {(r["fold"], r["held_out"]): (r["n"], r["auc"]) for r in MT.roc_auc(scored, "label", "p1", by=("fold", "held_out")).collect()}
    both = [(f, found.get((f, 0), (0, None)), found.get((f, 1), (0, None))) for f, _, _ in frames]
    return [(f, trained, validated, a_tr, a_va) for f, (trained, a_tr), (validated, a_va) in both]


def boosting_curve(frames, params: MD.BoostParams, spark: SparkSession) -> DataFrame:
    """Mean validation AUC over folds after each round, with the best round flagged."""
    models = boosting.fit_many([(tr, params) for _, tr, _ in frames])
    parts = [MD.staged_margins(clf, va.withColumn("fold", F.lit(f)), ["fold", "label"], params.num_trees)
             for (f, _, va), clf in zip(frames, models, strict=True)]
    margins = parts[0]
    for p in parts[1:]:
        margins = margins.unionByName(p)
    per_fold = MT.roc_auc(margins, "label", "margin", by=("fold", "round"))
    curve = per_fold.groupBy("round").agg(F.avg("auc").alias("mean_auc"))
    rows = sorted((r["round"], r["mean_auc"]) for r in curve.collect())
    best = max(rows, key=lambda x: (x[1] if x[1] is not None else -1.0, -x[0]))[0]
    return spark.createDataFrame([(int(r), a, r == best) for r, a in rows],
                                 "round int, mean_auc double, is_best boolean")


CURVE_ROUNDS = 600


def cv_boosting_curve(spark: SparkSession, data_dir: str, rounds: int = CURVE_ROUNDS) -> DataFrame:
    """Mean stratified 5-fold validation AUC after each boosting round 1..R."""
    train, _ = split_projects(spark, data_dir)
    return boosting_curve(fold_frames(train), replace(DEFAULT_PARAMS, num_trees=rounds), spark)


# -------------------------------------------------------------------- tuning

def grid(start: float, stop: float, step: float) -> list[float]:
    n = int(round((stop - start) / step))
    return [round(start + i * step, 10) for i in range(n + 1)]


# Random-search space: trees 50..190 by 20; both fractions 0.50..0.88 by 0.02.
TREE_GRID = [int(v) for v in grid(50, 190, 20)]
FRACTION_GRID = grid(0.50, 0.88, 0.02)


def draw_settings(n: int, seed: int, l2: float | None = None, boosting: str = "gbdt"):
    """``n`` seeded draws from the random-search grid; unsupported requests fail first."""
    MD.BoostParams(l2=l2, boosting=boosting).check()
    rng = random.Random(seed)
    return [(rng.choice(TREE_GRID), rng.choice(FRACTION_GRID), rng.choice(FRACTION_GRID))
            for _ in range(n)]


def cv_scores(frames, settings: Sequence[MD.BoostParams]) -> list[float]:
    """Mean validation AUC over folds for each of the settings; all their models train together."""
    runs = [(i, f, tr, va, params) for i, params in enumerate(settings) for f, tr, va in frames]
    models = boosting.fit_many([(tr, params) for _, _, tr, _, params in runs])
    scored = None
    for (i, f, _, va, _), clf in zip(runs, models, strict=True):
        part = MD.probability_of_one(clf.transform(va)).select(F.lit(i).alias("setting"), F.lit(f).alias("fold"), "label", "p1")
        scored = part if scored is None else scored.unionByName(part)
    aucs = {(r["setting"], r["fold"]): r["auc"] for r in MT.roc_auc(scored, "label", "p1", by=("setting", "fold")).collect()}
    return [float(sum(aucs[i, f] for f, _, _ in frames) / len(frames)) for i in range(len(settings))]


def tune_random_search(spark: SparkSession, data_dir: str, n_iter: int = 5, seed: int = SEED,
                       l2: float | None = None, boosting: str = "gbdt") -> DataFrame:
    """Random search over trees and fractions by mean 5-fold stratified CV AUC."""
    settings = draw_settings(n_iter, seed, l2, boosting)
    train, _ = split_projects(spark, data_dir)
    frames = fold_frames(train)
    scores = cv_scores(frames, [replace(DEFAULT_PARAMS, num_trees=trees, feature_fraction=ff, row_fraction=rf)
                                for trees, ff, rf in settings])
    rows = [(i, *drawn, auc) for i, (drawn, auc) in enumerate(zip(settings, scores, strict=True), start=1)]
    best = max(rows, key=lambda r: (r[4], -r[0]))[0]
    return spark.createDataFrame(
        [(*r, r[0] == best) for r in rows],
        "trial int, num_trees int, feature_fraction double, row_fraction double, mean_auc double, "
        "is_best boolean")


def search_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best score so far and the step between consecutive trials of the random search."""
    trials = tune_random_search(spark, data_dir)
    return trace(trials)


def trace(trials: DataFrame) -> DataFrame:
    """Running best and Euclidean step over (num_trees, feature_fraction, row_fraction)."""
    from pyspark.sql import Window
    w = Window.orderBy("trial")
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    step = F.sqrt(
        F.pow(F.col("num_trees") - F.lag("num_trees").over(w), 2)
        + F.pow(F.col("feature_fraction") - F.lag("feature_fraction").over(w), 2)
        + F.pow(F.col("row_fraction") - F.lag("row_fraction").over(w), 2))
    prev_best = F.max("mean_auc").over(before)
    return trials.select(
        F.col("trial").cast("int"), "mean_auc",
        F.max("mean_auc").over(upto).alias("best_so_far"),
        step.cast("double").alias("step"),
        F.coalesce(F.col("mean_auc") > prev_best, F.lit(True)).alias("is_new_best"))


# Bayesian search bounds: both fractions 0.5..0.9 and the number of trees.
# MLlib has no leaf L2 penalty, so that dimension is not searched.
BAYES_BOUNDS = {"feature_fraction": (0.5, 0.9), "row_fraction": (0.5, 0.9), "num_trees": (200.0, 600.0)}


def _trial_params(x: Sequence[float]) -> MD.BoostParams:
    ff, rf, trees = x
    return replace(DEFAULT_PARAMS, feature_fraction=round(ff, 4), row_fraction=round(rf, 4),
                   num_trees=int(round(trees)))


def bayesian_search(spark: SparkSession, frames, trials_path: str, n_new: int, n_init: int = 5,
                    seed: int = SEED, bounds: dict | None = None) -> DataFrame:
    """Run ``n_new`` more trials, resuming from the trials already saved at ``trials_path``.

    Each completed trial is appended as its own small Parquet file, so a stop
    loses at most the running trial and a rerun continues from the saved ones.
    """
    from fundcast.operators import tuning as TU
    bounds = bounds or BAYES_BOUNDS
    names = list(bounds)
    b = [bounds[n] for n in names]
    schema = "trial int, " + ", ".join(f"{n} double" for n in names) + ", mean_auc double"
    done = []
    if exists(spark, trials_path):
        done = [tuple(r) for r in spark.read.parquet(trials_path).orderBy("trial").collect()]
    init = TU.initial_design(b, n_init, seed)
    for _ in range(n_new):
        t = len(done) + 1
        xs = [list(r[1:1 + len(names)]) for r in done]
        ys = [r[-1] for r in done]
        x = init[t - 1] if t <= n_init else TU.propose(b, xs, ys, seed + t)
        p = _trial_params(x)
        x = [p.feature_fraction, p.row_fraction, float(p.num_trees)]
        auc = cv_scores(frames, [p])[0]
        row = (t, *x, auc)
        spark.createDataFrame([row], schema).coalesce(1).write.mode("append").parquet(trials_path)
        done.append(row)
    return spark.read.parquet(trials_path)


def tune_bayesian_search(spark: SparkSession, data_dir: str, first: int = 5, more: int = 20) -> DataFrame:
    """Bayesian search: ``first`` trials, a stop, then a resumed run of ``more`` trials."""
    train, _ = split_projects(spark, data_dir)
    frames = fold_frames(train)
    path = f"{run_dir(spark, 'bayes_trials')}/trials"
    bayesian_search(spark, frames, path, first)
    trials = bayesian_search(spark, frames, path, more)
    from pyspark.sql import Window
    upto = Window.orderBy("trial").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    best = trials.orderBy(F.col("mean_auc").desc(), F.col("trial")).first()["trial"]
    return trials.select("*", F.max("mean_auc").over(upto).alias("best_so_far"),
                         (F.col("trial") == F.lit(best)).alias("is_best"))


# ---------------------------------------------------------- final model export

MAX_ROUNDS = 600
PATIENCE = 50


def best_round(curve: Sequence[tuple[int, float]], patience: int) -> tuple[int, float]:
    """Walk the validation curve; stop after ``patience`` rounds without a new best."""
    best_r, best_a = curve[0]
    for r, a in curve:
        if a > best_a:
            best_r, best_a = r, a
        elif r - best_r >= patience:
            break
    return best_r, best_a


def train_final_and_export(spark: SparkSession, data_dir: str, max_rounds: int = MAX_ROUNDS,
                           patience: int = PATIENCE) -> DataFrame:
    """Final model with AUC early stopping; saves it and exports split-count importances."""
    train, _ = split_projects(spark, data_dir)
    tagged = SM.hash_split(train.drop("split"), "project_id", SEED + 1, 0.25)
    fit_rows, valid = tagged.where(F.col("split") == "train"), tagged.where(F.col("split") == "test")
    feats = MD.fit_features(fit_rows, PROJECT_SPEC)
    tr, va = vectors(feats, PROJECT_SPEC, fit_rows, valid)
    curve: list[tuple[int, float]] = []

    def enough(so_far) -> bool:
        done = len(curve)
        margins = MD.staged_margins(so_far, va, ["label"]).where(F.col("round") > done)
        per_round = MT.roc_auc(margins, "label", "margin", by=("round",)).collect()
        curve.extend(sorted((r["round"], r["auc"] if r["auc"] is not None else 0.0) for r in per_round))
        return len(curve) - best_round(curve, patience)[0] >= patience

    [long] = boosting.fit_many([(tr, replace(DEFAULT_PARAMS, num_trees=max_rounds))], enough=enough, every=2 * patience)
    if len(curve) < long.getNumTrees:
        enough(long)
    r_best, auc_best = best_round(curve, patience)
    kept = boosting.first_trees(long, r_best)
    out = run_dir(spark, "final_model")
    scoring_model(feats, kept).save(f"{out}/model")
    names = [n for n, _ in feats.names]
    counts = MD.split_counts(kept, names)
    table = spark.createDataFrame(
        [(f, int(n), i) for i, (f, n) in enumerate(counts, start=1)],
        "feature string, splits bigint, rank int")
    table.coalesce(1).write.option("header", True).csv(f"{out}/importance")
    _write_json(spark, f"{out}/best_round", {"best_round": r_best, "valid_auc": auc_best})
    return table
