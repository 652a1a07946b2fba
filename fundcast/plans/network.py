"""Dense neural classifier on application features, with AUC after every epoch.

Rows are the first 10,000 applications by submission time (then id), taken
with an exact distributed ranking, split 75/25 by seed before anything is
fitted. Features: one-hot categories with every level kept, word counts of
the category strings, the item roll-up, scaled numerics, and TF-IDF of title,
summary and both merged essays (1-3-grams). The network has hidden layers of
1028 and 256 units and a probability output; each epoch uses every training row
once, in mini-batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundcast.functions import text as X
from fundcast.operators import dense
from fundcast.operators import metrics as MT
from fundcast.operators import models as MD
from fundcast.operators import sampling as SM
from fundcast.plans.legacy import legacy_tables, prepare_applications
from fundcast.sources.storage import cut_lineage

SEED = 42
HEAD_ROWS = 10_000
HIDDEN = (1028, 256)
EPOCHS = 5
# Text budgets: title, summary and the two merged essays, 1-3-grams.
TEXT_BUDGETS = (("title", 100), ("summary", 200), ("essay_a", 1500), ("essay_b", 1500))

NETWORK_SPEC = MD.FeatureSpec(
    key="id", label="label",
    categorical=("teacher_prefix", "gender", "school_state", "project_grade_category",
                 "submit_year", "submit_month"),
    numeric=("teacher_number_of_previously_posted_projects", "unique_items", "total_quantity",
             "mean_cost", "total_cost"),
    bags=(MD.BagFeature("category_word", "category_words"),),
    text=tuple(MD.TextFeature(n, f"{n}_grams", k) for n, k in TEXT_BUDGETS),
    one_hot=True,
)


def network_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 10,000 applications by submission time, prepared with 1-3-grams."""
    t, roll = legacy_tables(spark, data_dir)
    apps = t["applications"]
    head = SM.global_positions(apps.select("id", "project_submitted_datetime"),
                               [F.col("project_submitted_datetime").asc(), F.col("id").asc()])
    head = head.where(F.col("position") <= HEAD_ROWS).select("id")
    rows = prepare_applications(apps.join(head, "id", "left_semi"), roll, max_n=3)
    words = F.concat_ws(" ", "project_subject_categories", "project_subject_subcategories")
    return rows.withColumn("category_words", X.tokens(F.lower(words)))


def network_train_and_curve(spark: SparkSession, data_dir: str, epochs: int = EPOCHS) -> DataFrame:
    """Training and validation AUC of the dense network after each epoch; null where only one label occurs."""
    rows = cut_lineage(SM.hash_split(network_rows(spark, data_dir), "id", SEED, 0.25))
    train, valid = rows.where(F.col("split") == "train"), rows.where(F.col("split") == "test")
    feats = MD.fit_features(train, NETWORK_SPEC)
    vectors = [cut_lineage(feats.transform(part).select("id", "label", "features")) for part in (train, valid)]
    curve = [(epoch, *[MT.auc_value(dense.with_probability(part, network), "label", "probability") for part in vectors])
             for epoch, network in enumerate(dense.train_by_epoch(vectors[0], HIDDEN, epochs, SEED), 1)]
    return spark.createDataFrame(curve, "epoch int, train_auc double, valid_auc double")
