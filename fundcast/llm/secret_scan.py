"""Find credentials in texts and tell owner-specific ones from copied examples.

Patterns give candidate spans. Each candidate's hash is counted over the whole
corpus by distinct repositories and owners: a value that many owners share is an
example from documentation, and so is one that a single owner copies into many
repositories; one that stays in few places looks live. Strings that only look
random are reported in the last case alone.

Everything is expressed in Spark SQL functions. Spark's regular-expression
functions return strings, not places, so matches are fenced with private-use
characters, the text is split at the fences, and lengths add up to places.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundcast.sources.storage import cut_lineage

FENCE, BAR, OTHER = "\ue000", "\ue001", "\ue002"

#: Kind, pattern with two groups (context and value), least length of the value. A match that is
#: too short still uses up its text.
PATTERNS = (
    ("assign", r"((?i:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?)([A-Za-z0-9+/_.=-]+)", 6),
    ("access", r"()(AKIA[A-Z0-9]+)", 20),
    ("hex", r"()([0-9a-f]{24,})", 24),
    ("opaque", r"()((?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])(?=[A-Z0-9+/_=-]*[a-z])(?=[a-z0-9+/_=-]*[A-Z])[A-Za-z0-9+/_=-]{24,})", 24),
)
#: Kinds that are reported whatever their frequency.
CERTAIN = ("assign", "access", "hex")
#: Parts of a text that are added up at once: appending to a long array copies it.
PARTS = 256
SPAN = "struct<start:int,rank:int,end:int,kind:string,secret:string>"


def _spans(text: Column, rank: int, kind: str, pattern: str, least: int) -> Column:
    """Spans of one kind: start and end in code points, end exclusive, and the hash of the value."""
    fenced = F.regexp_replace(text, pattern, f"{FENCE}$1{BAR}$2{FENCE}")

    def step(state: Column, part: Column) -> Column:
        match = part.contains(BAR)
        end = state["at"] + F.length(part) - F.when(match, 1).otherwise(0)
        value = F.substring_index(part, BAR, -1)
        span = F.struct(state["at"].alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(kind).alias("kind"), F.sha2(value, 256).alias("secret"))
        found = F.when(match & (F.length(value) >= least), F.concat(state["found"], F.array(span))).otherwise(state["found"])
        return F.struct(end.alias("at"), found.cast(f"array<{SPAN}>").alias("found"))

    def some(state: Column, chunk: Column) -> Column:
        start = F.struct(state["at"].alias("at"), none.alias("found"))
        return F.transform(F.array(F.aggregate(chunk, start, step)), lambda s: F.struct(s["at"].alias("at"), F.concat(state["found"], s["found"]).alias("found")))[0]

    def chunks(parts: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.size(parts), F.lit(PARTS)), lambda at: F.slice(parts, at, F.lit(PARTS)))

    none = F.array().cast(f"array<{SPAN}>")
    start = F.struct(F.lit(0).alias("at"), none.alias("found"))
    # A lambda's variable keeps what it stands for from being made twice.
    parts = F.transform(F.array(fenced), lambda x: F.when(x.contains(FENCE), F.transform(F.array(F.split(x, FENCE)), lambda p: F.aggregate(
        F.when(F.size(p) > PARTS, chunks(p)).otherwise(F.array(p)), start, some, lambda s: s["found"]))[0]).otherwise(none))
    return parts[0]


def candidates(text: Column) -> Column:
    """All candidate spans of a text, by start and then in the order of :data:`PATTERNS`."""
    plain = F.translate(F.coalesce(text, F.lit("")), FENCE + BAR, OTHER + OTHER)
    return F.sort_array(F.concat(*[_spans(plain, rank, *pattern) for rank, pattern in enumerate(PATTERNS)]))


def ownership(found: DataFrame, repo_col: str, owner_col: str) -> DataFrame:
    """Distinct repositories and owners of each candidate hash in ``spans``."""
    held = found.select(F.explode("spans.secret").alias("secret"), F.col(repo_col).alias("repo"), F.col(owner_col).alias("owner")).distinct()
    owners = held.groupBy("secret", "owner").agg(F.count("repo").alias("repos"))
    return owners.groupBy("secret").agg(F.sum("repos").alias("n_repos"), F.count("owner").alias("n_owners"))


def scan(docs: DataFrame, most_owners: int = 2, most_repos: int = 10, repo_col: str = "doc_id", owner_col: str = "source", text_col: str = "text") -> DataFrame:
    """Per input row: repository, owner, ``text_key`` (hash of the text) and ``spans``.

    A span has ``start``, ``rank``, ``end``, ``kind``, ``secret`` (SHA-256 of the value)
    and ``live``: whether at most ``most_owners`` owners and ``most_repos`` repositories
    hold the value. Kinds outside
    :data:`CERTAIN` are reported only if live and outside all certain spans. A null or
    empty text has no spans; null repositories and owners aren't counted.
    """
    found = docs.select(F.col(repo_col).alias("repo"), F.col(owner_col).alias("owner"), F.sha2(F.coalesce(text_col, F.lit("")), 256).alias("text_key"),
                        candidates(F.col(text_col)).alias("spans"))
    found = cut_lineage(found.withColumn("row", F.monotonically_increasing_id()))
    few = (F.col("n_owners") <= most_owners) & (F.col("n_repos") <= most_repos)
    live = ownership(found, "repo", "owner").select("secret", few.alias("live"))
    spans = found.where(F.size("spans") > 0).select("row", F.inline("spans")).join(live, "secret")
    certain = F.col("kind").isin(*CERTAIN)
    by_start = Window.partitionBy("row")
    before = F.max(F.when(certain, F.col("end"))).over(by_start.orderBy("start").rangeBetween(Window.unboundedPreceding, 0))
    after = F.min(F.when(certain, F.col("start"))).over(by_start.orderBy(F.desc("start")).rangeBetween(Window.unboundedPreceding, -1))
    spans = spans.withColumns({"clear": (F.coalesce(before, F.lit(0)) <= F.col("start")) & (F.coalesce(after, F.col("end")) >= F.col("end"))})
    judged = spans.where(certain | F.col("live") & F.col("clear")).groupBy("row").agg(
        F.sort_array(F.collect_list(F.struct("start", "rank", "end", "kind", "secret", "live"))).alias("judged"))
    none = F.array().cast(judged.schema["judged"].dataType)
    return found.join(judged, "row", "left").select(F.col("repo").alias(repo_col), F.col("owner").alias(owner_col), "text_key", F.coalesce("judged", none).alias("spans"))


def listed(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def redact(docs: DataFrame, mask: str = "[SECRET]", text_col: str = "text", **options) -> DataFrame:
    """The rows and columns of ``docs``, with every reported span of the text replaced by ``mask``."""
    held = scan(docs, text_col=text_col, **options).where(F.size("spans") > 0).groupBy("text_key").agg(F.any_value("spans").alias("__spans"))
    rows = docs.withColumn("__key", F.sha2(F.coalesce(text_col, F.lit("")), 256)).join(held.withColumnRenamed("text_key", "__key"), "__key", "left")
    text = F.col(text_col)

    def step(state: Column, span: Column) -> Column:
        gap = F.when(span["start"] >= state["at"], F.concat(F.substring(text, state["at"] + 1, span["start"] - state["at"]), F.lit(mask))).otherwise(F.lit(""))
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), F.concat(state["out"], gap).alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    masked = F.aggregate("__spans", start, step, lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.length(text))))
    return rows.withColumn(text_col, F.when(F.col("__spans").isNull(), text).otherwise(masked)).select(*docs.columns)
