"""Whether the words of an essay go with its funding: single terms, and positive and negative tone.

``*_SQL`` constants state the exact results in DuckDB SQL for tests.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundcast.functions import text as X
from fundcast.operators import text_features as TF
from fundcast.operators.quantiles import exact_percentiles
from fundcast.plans.staging import LABEL, load_staged
from fundcast.plans.text import ESSAYS_SQL, NGRAM_VOCAB_SIZE, NGRAM_VOCABULARY_SQL
from fundcast.sources.storage import cut_lineage

# Words that speak of hope and of need; projects may name their own.
POSITIVE = ("amazing", "brave", "bright", "happy", "kind", "love", "safe", "success", "wonderful")
NEGATIVE = ("afraid", "hungry", "lack", "poor", "poverty", "sad", "tired", "worry")


def _labelled_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label and essay tokens of the staged projects, written once for the passes that follow."""
    staged = load_staged(spark, data_dir)
    return cut_lineage(staged.select(F.col(LABEL).alias("label"), X.tokens(X.clean_text("project_essay")).alias("toks")))


def essay_term_lift(spark: SparkSession, data_dir: str, size: int = NGRAM_VOCAB_SIZE) -> DataFrame:
    """Funding rate of projects whose essay has a term and of all others, for the ``size`` most frequent terms.

    ``z`` tells how far the two rates lie apart for rates that differ by chance alone. Terms are
    counted inside each row, so one aggregation gives both the vocabulary and its outcomes.
    """
    docs = _labelled_tokens(spark, data_dir).select("label", X.ngram_range(F.col("toks"), 2).alias("grams"))
    terms = docs.select("label", F.inline(X.term_counts(F.col("grams")))).groupBy("term").agg(
        F.sum("count").alias("corpus_count"), F.count("*").alias("n_with"), F.sum("label").alias("funded"))
    terms = TF.top_terms(terms, size)
    totals = docs.agg(F.count("*").alias("n"), F.coalesce(F.sum("label"), F.lit(0)).alias("all_funded"))
    rows = terms.join(F.broadcast(totals), how="cross")
    others, p = F.col("n") - F.col("n_with"), F.col("all_funded") / F.col("n")
    rows = rows.select("term", "n_with", (F.col("funded") / F.col("n_with")).alias("funded_with"),
                       F.when(others > 0, (F.col("all_funded") - F.col("funded")) / others).alias("funded_without"),
                       F.sqrt(p * (1 - p) * (1 / F.col("n_with") + F.when(others > 0, 1 / others))).alias("spread"))
    rows = rows.withColumn("lift", F.col("funded_with") - F.col("funded_without"))
    rows = rows.withColumn("z", F.when(F.col("spread") > 0, F.round(F.col("lift") / F.col("spread"), 9)))
    # One task ranks the terms: there are ``size`` at most.
    rank = F.row_number().over(Window.orderBy(F.desc_nulls_last("z"), "term"))
    return rows.select("term", "n_with", "funded_with", "funded_without", "lift", "z", rank.alias("rank"))


ESSAY_TERM_LIFT_SQL = f"""
WITH vocabulary AS ({NGRAM_VOCABULARY_SQL}), lab AS (SELECT project_id, project_current_status AS label FROM ({ESSAYS_SQL} SELECT * FROM staged)),
g AS (
  {ESSAYS_SQL}
  SELECT project_id, unnest(list_distinct(list_concat(toks, list_transform(range(1, len(toks)), lambda i: toks[i] || ' ' || toks[i + 1])))) AS term FROM tok
), a AS (SELECT count(*) AS n, sum(label) AS f FROM lab),
t AS (SELECT term, count(*)::BIGINT AS n_with, sum(label) AS funded FROM g JOIN lab USING (project_id) SEMI JOIN vocabulary USING (term) GROUP BY term),
r AS (SELECT term, n_with, funded / n_with AS funded_with, CASE WHEN n > n_with THEN (f - funded) / (n - n_with) END AS funded_without,
             CASE WHEN n > n_with AND f NOT IN (0, n) THEN sqrt(f / n * (1 - f / n) * (1 / n_with + 1 / (n - n_with))) END AS spread FROM t, a),
z AS (SELECT *, funded_with - funded_without AS lift, round((funded_with - funded_without) / spread, 9) AS z FROM r)
SELECT term, n_with, funded_with, funded_without, lift, z, row_number() OVER (ORDER BY z DESC NULLS LAST, term COLLATE C)::INT AS rank FROM z
"""


def essay_sentiment_outcome(spark: SparkSession, data_dir: str, positive: Sequence[str] = POSITIVE, negative: Sequence[str] = NEGATIVE) -> DataFrame:
    """Funding rate by whether essays are rich or poor in positive and in negative words.

    An essay counts as high in a list if the list's share of its words lies above the median essay's.
    """
    toks = _labelled_tokens(spark, data_dir)

    def share(words: Sequence[str]):
        matching = F.size(F.filter("toks", lambda word: word.isin(*words)))
        return F.when(F.size("toks") > 0, matching / F.size("toks")).otherwise(0.0)

    rows = toks.select("label", share(positive).alias("positive_share"), share(negative).alias("negative_share"))
    for side in ("positive", "negative"):
        median = exact_percentiles(rows, f"{side}_share", [0.5], ["__median"])
        level = F.when(F.col(f"{side}_share") > F.col("__median"), "high").otherwise("low")
        rows = rows.join(F.broadcast(median), how="cross").withColumn(f"{side}_level", level).drop("__median")
    return rows.groupBy("positive_level", "negative_level").agg(
        F.count("*").alias("n"), F.avg("label").alias("funded_rate"), F.avg("positive_share").alias("mean_positive_share"),
        F.avg("negative_share").alias("mean_negative_share"))


def _share_sql(words: Sequence[str]) -> str:
    return f"CASE WHEN len(toks) > 0 THEN len(list_filter(toks, lambda w: list_contains({list(words)}, w))) / len(toks) ELSE 0 END"


ESSAY_SENTIMENT_OUTCOME_SQL = f"""
{ESSAYS_SQL}, shares AS (SELECT project_current_status AS label, {_share_sql(POSITIVE)} AS p, {_share_sql(NEGATIVE)} AS q FROM tok JOIN staged USING (project_id)),
medians AS (SELECT median(p) AS mp, median(q) AS mq FROM shares)
SELECT CASE WHEN p > mp THEN 'high' ELSE 'low' END AS positive_level, CASE WHEN q > mq THEN 'high' ELSE 'low' END AS negative_level,
       count(*)::BIGINT AS n, avg(label) AS funded_rate, avg(p) AS mean_positive_share, avg(q) AS mean_negative_share
FROM shares, medians GROUP BY 1, 2
"""
