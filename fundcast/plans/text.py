"""Text jobs: cleaned essays, scrubbed application text, tags, vocabularies and TF-IDF.

Cleaning runs as native column expressions on whole texts. Vocabularies are
fitted with one term aggregation; TF-IDF weights are applied row-locally.
``*_SQL`` constants state the exact results in DuckDB SQL for tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundcast.functions import text as X
from fundcast.operators import text_features as TF
from fundcast.plans.staging import STAGED_ROWS_SQL, load_staged
from fundcast.sources.tables import read_table, read_tables

ESSAY_VOCAB_SIZE = 100
NGRAM_VOCAB_SIZE = 1500


# ------------------------------------------------------------------- cleaning

def clean_essay_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Projects' essays and need statements, cleaned for word features."""
    p = read_table(spark, data_dir, "projects")
    return p.select("project_id", X.clean_text("project_essay").alias("essay_clean"),
                    X.clean_text("project_need_statement").alias("need_clean"))


# DuckDB building blocks mirroring the column expressions. White space is the
# set Python's str.split uses; punctuation is the 32 ASCII punctuation marks.
_WS = r"[\s\x{0b}\x{1c}-\x{1f}\x{85}\pZ]"
_STOP_SQL = "[" + ", ".join("'" + w.replace("'", "''") + "'" for w in X.STOP_WORDS) + "]"


def _words_sql(expr: str) -> str:
    return (f"array_to_string(list_filter(regexp_split_to_array({expr}, '{_WS}+'), "
            f"lambda w: w <> '' AND NOT list_contains({_STOP_SQL}, w)), ' ')")


def clean_text_sql(col: str) -> str:
    s = f"replace({col}, '{X.ESSAY_DIVIDER}', ' ')"
    s = f"regexp_replace({s}, '[\\r\\n]', ' ', 'g')"
    s = f"regexp_replace(lower({s}), '[!-/:-@\\[-`{{-~]', '', 'g')"
    return _words_sql(s)


def scrub_text_sql(col: str) -> str:
    s = f"lower(regexp_replace({col}, '^{_WS}+|{_WS}+$', '', 'g'))"
    s = f"replace(regexp_replace({s}, '[^\\p{{L}}\\p{{N}}_]+', ' ', 'g'), '_', ' ')"
    s = f"replace(replace(replace({s}, 'n t ', 'n''t '), ' re ', ' are '), ' i m ', ' i''m ')"
    return _words_sql(s)


CLEAN_ESSAY_TEXT_SQL = f"""
SELECT project_id, {clean_text_sql('project_essay')} AS essay_clean,
       {clean_text_sql('project_need_statement')} AS need_clean
FROM projects
"""


def scrub_legacy_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Application titles and resource summaries scrubbed to word characters."""
    a = read_table(spark, data_dir, "applications")
    return a.select("id", X.scrub_text("project_title").alias("title_scrubbed"),
                    X.scrub_text("project_resource_summary").alias("summary_scrubbed"))


SCRUB_LEGACY_TEXT_SQL = f"""
SELECT id, {scrub_text_sql('project_title')} AS title_scrubbed,
       {scrub_text_sql('project_resource_summary')} AS summary_scrubbed
FROM applications
"""


def split_subject_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long form of each project's subject tags with per-project counts.

    Counting happens inside each row (no shuffle): distinct tags of the row,
    each with its number of occurrences.
    """
    p = read_table(spark, data_dir, "projects")
    return p.select("project_id",
                    F.inline(X.tag_counts(X.split_tags("project_subject_category_tree"))))


_TAGS_SQL = (
    "list_filter(list_transform(string_split({c}, ','), "  # {c}: the column
    f"lambda x: regexp_replace(x, '^{_WS}+|{_WS}+$', '', 'g')), lambda x: x <> '')"
)

SPLIT_SUBJECT_TAGS_SQL = f"""
WITH t AS (SELECT project_id, unnest({_TAGS_SQL.replace('{c}', 'project_subject_category_tree')}) AS tag
           FROM projects)
SELECT project_id, tag, count(*)::BIGINT AS count FROM t GROUP BY 1, 2
"""


def merge_essay_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two essay texts per application from the four-essay or two-essay form."""
    t = read_tables(spark, data_dir, "applications", "open_applications")
    cols = ["id", "project_essay_1", "project_essay_2", "project_essay_3", "project_essay_4"]
    both = t["applications"].select(*cols).unionByName(t["open_applications"].select(*cols))
    return both.select("id", *merged_essays())


def merged_essays(e1="project_essay_1", e2="project_essay_2", e3="project_essay_3",
                  e4="project_essay_4"):
    """``essay_a``/``essay_b``: 1+2 and 3+4 when essay 3 exists, else 1 and 2."""
    four = F.col(e3).isNotNull()
    return [
        F.when(four, F.concat(F.col(e1), F.col(e2))).otherwise(F.col(e1)).alias("essay_a"),
        F.when(four, F.concat(F.col(e3), F.col(e4))).otherwise(F.col(e2)).alias("essay_b"),
    ]


MERGE_ESSAY_LAYOUTS_SQL = """
WITH a AS (
  SELECT id, project_essay_1, project_essay_2, project_essay_3, project_essay_4 FROM applications
  UNION ALL
  SELECT id, project_essay_1, project_essay_2, project_essay_3, project_essay_4 FROM open_applications
)
SELECT id,
  CASE WHEN project_essay_3 IS NOT NULL THEN project_essay_1 || project_essay_2 ELSE project_essay_1 END AS essay_a,
  CASE WHEN project_essay_3 IS NOT NULL THEN project_essay_3 || project_essay_4 ELSE project_essay_2 END AS essay_b
FROM a
"""


def category_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts of each application's lower-cased subject category string."""
    a = read_table(spark, data_dir, "applications")
    toks = a.select("id", X.tokens(F.lower("project_subject_categories")).alias("toks"))
    return TF.count_terms_long(toks, "id", "toks", "word")


CATEGORY_WORD_COUNTS_SQL = """
WITH t AS (SELECT id, unnest(regexp_extract_all(lower(project_subject_categories), '[\\p{L}\\p{N}_]{2,}')) AS word
           FROM applications)
SELECT id, word, count(*)::BIGINT AS count FROM t GROUP BY 1, 2
"""


def fit_tag_layout(df: DataFrame, col: str) -> list[str]:
    """Sorted distinct tags of a column: the fitted tag layout (bounded by the tag set)."""
    tags = df.select(F.explode(X.split_tags(col)).alias("tag")).distinct()
    return sorted(r["tag"] for r in tags.collect())


def align_tags_new_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open applications' tags laid out by the layout fitted on labelled applications."""
    t = read_tables(spark, data_dir, "applications", "open_applications")
    layout = fit_tag_layout(t["applications"], "project_subject_categories")
    new = t["open_applications"].select("id", X.split_tags("project_subject_categories").alias("tags"))
    return TF.apply_layout(new, "id", "tags", layout)


ALIGN_TAGS_NEW_ROWS_SQL = f"""
WITH layout AS (
  SELECT tag, (row_number() OVER (ORDER BY tag COLLATE C) - 1)::INT AS position
  FROM (SELECT DISTINCT unnest({_TAGS_SQL.replace('{c}', 'project_subject_categories')}) AS tag FROM applications)
), t AS (
  SELECT id, unnest({_TAGS_SQL.replace('{c}', 'project_subject_categories')}) AS tag FROM open_applications
)
SELECT t.id, t.tag, layout.position, count(*)::BIGINT AS count
FROM t JOIN layout ON t.tag = layout.tag GROUP BY 1, 2, 3
"""

LEGACY_TEXT_COLUMNS = (
    "project_title", "project_essay_1", "project_essay_2", "project_essay_3", "project_essay_4",
    "project_resource_summary",
)


def essay_length_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean characters and words of each application text column, rounded half to even."""
    a = read_table(spark, data_dir, "applications")
    pairs = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.char_length(c).alias("chars"),
                 X.word_count(c).alias("words"))
        for c in LEGACY_TEXT_COLUMNS
    ])
    long = a.select(F.inline(pairs))
    agg = long.groupBy("column_name").agg(
        F.count("chars").alias("n"), F.avg("chars").alias("c"), F.avg("words").alias("w"))
    return agg.select("column_name", "n", F.bround("c").cast("long").alias("mean_chars"),
                      F.bround("w").cast("long").alias("mean_words"))


ESSAY_LENGTH_PROFILE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, count({c})::BIGINT AS n,
       round_even(avg(length({c})), 0)::BIGINT AS mean_chars,
       round_even(avg(len(list_filter(regexp_split_to_array({c}, '{_WS}+'), lambda w: w <> ''))), 0)::BIGINT AS mean_words
FROM applications""" for c in LEGACY_TEXT_COLUMNS)


TOP_TERMS_K = 40


def top_title_terms_by_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 40 most frequent scrubbed title words per approval label.

    Counting is a partial aggregation per (label, word). Each label's top 40
    is an ordered limit, which merges per-partition top lists, so no task has
    to sort a label's whole vocabulary.
    """
    a = read_table(spark, data_dir, "applications")
    words = a.select("project_is_approved",
                     F.explode(X.split_words(X.scrub_text("project_title"))).alias("word"))
    counts = words.groupBy("project_is_approved", "word").agg(F.count(F.lit(1)).alias("n"))
    parts = []
    for label in (0, 1):
        top = (counts.where(F.col("project_is_approved") == label)
                     .orderBy(F.col("n").desc(), F.col("word").asc()).limit(TOP_TERMS_K))
        w = Window.orderBy(F.col("n").desc(), F.col("word").asc())
        parts.append(top.withColumn("rank", F.row_number().over(w).cast("int")))
    return parts[0].unionByName(parts[1]).select("project_is_approved", "word", "n", "rank")


TOP_TITLE_TERMS_BY_OUTCOME_SQL = f"""
WITH s AS (SELECT project_is_approved, {scrub_text_sql('project_title')} AS t FROM applications),
w AS (SELECT project_is_approved, unnest(list_filter(regexp_split_to_array(t, '{_WS}+'), lambda x: x <> '')) AS word FROM s),
c AS (SELECT project_is_approved, word, count(*)::BIGINT AS n FROM w GROUP BY 1, 2),
r AS (SELECT *, (row_number() OVER (PARTITION BY project_is_approved ORDER BY n DESC, word COLLATE C))::INT AS rank FROM c)
SELECT project_is_approved, word, n, rank FROM r WHERE rank <= {TOP_TERMS_K}
"""


# --------------------------------------------------------- vocabulary and TF-IDF

def _staged_essays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token arrays of the staged essays, persisted: fitting and scoring both reuse them."""
    s = load_staged(spark, data_dir)
    return s.select("project_id", X.tokens(X.clean_text("project_essay")).alias("toks")).persist()


def ngram_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 1,500 most frequent essay unigrams and bigrams over staged projects."""
    docs = _staged_essays(spark, data_dir).select("project_id", X.ngram_range(F.col("toks"), 2).alias("grams"))
    vocab = TF.top_terms(TF.term_statistics(docs, "grams"), NGRAM_VOCAB_SIZE)
    return vocab.select("term", "corpus_count", "doc_freq", "position")


def fit_essay_tfidf(spark: SparkSession, data_dir: str):
    docs = _staged_essays(spark, data_dir)
    return docs, TF.fit_tfidf(docs, "toks", ESSAY_VOCAB_SIZE)


def tfidf_essays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long-form L2-normalised TF-IDF of the 100-word essay vocabulary per staged project."""
    docs, fit = fit_essay_tfidf(spark, data_dir)
    vec = TF.tfidf_vectors(docs, "toks", fit, "tfidf")
    return TF.vector_long_form(vec, "project_id", "tfidf", fit)


def idf_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Term, alphabetical position, document frequency and IDF of the essay vocabulary."""
    _, fit = fit_essay_tfidf(spark, data_dir)
    return fit.table(spark)


_TOKENS_SQL = "regexp_extract_all(essay_clean, '[\\p{L}\\p{N}_]{2,}')"
ESSAYS_SQL = STAGED_ROWS_SQL + f"""
, e AS (SELECT project_id, {clean_text_sql('project_essay')} AS essay_clean FROM staged)
, tok AS (SELECT project_id, {_TOKENS_SQL} AS toks FROM e)
"""

NGRAM_VOCABULARY_SQL = ESSAYS_SQL + f"""
, g AS (
  SELECT project_id, unnest(toks) AS term FROM tok
  UNION ALL
  SELECT project_id, unnest(list_transform(range(1, len(toks)), lambda i: toks[i] || ' ' || toks[i + 1])) AS term
  FROM tok WHERE len(toks) >= 2
), stats AS (
  SELECT term, count(*)::BIGINT AS corpus_count, count(DISTINCT project_id)::BIGINT AS doc_freq
  FROM g GROUP BY term
), topk AS (SELECT * FROM stats ORDER BY corpus_count DESC, term COLLATE C LIMIT {NGRAM_VOCAB_SIZE})
SELECT term, corpus_count, doc_freq, (row_number() OVER (ORDER BY term COLLATE C) - 1)::INT AS position FROM topk
"""

_VOCAB_SQL = ESSAYS_SQL + f"""
, u AS (SELECT project_id, unnest(toks) AS term FROM tok)
, stats AS (SELECT term, count(*) AS corpus_count, count(DISTINCT project_id)::BIGINT AS doc_freq FROM u GROUP BY term)
, topk AS (SELECT * FROM stats ORDER BY corpus_count DESC, term COLLATE C LIMIT {ESSAY_VOCAB_SIZE})
, nd AS (SELECT count(*) AS n FROM tok)
, v AS (SELECT term, (row_number() OVER (ORDER BY term COLLATE C) - 1)::INT AS position, doc_freq,
               ln((1 + n) / (1 + doc_freq)) + 1 AS idf FROM topk, nd)
"""

IDF_TABLE_SQL = _VOCAB_SQL + "SELECT term, position, doc_freq, idf FROM v"

TFIDF_ESSAYS_SQL = _VOCAB_SQL + """
, tf AS (SELECT u.project_id, u.term, count(*) AS c FROM u JOIN v ON u.term = v.term GROUP BY 1, 2)
, w AS (SELECT tf.project_id, tf.term, tf.c * v.idf AS raw FROM tf JOIN v ON tf.term = v.term)
SELECT project_id, term, raw / sqrt(sum(raw * raw) OVER (PARTITION BY project_id)) AS weight FROM w
"""
