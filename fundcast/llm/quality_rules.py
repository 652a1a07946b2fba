"""Quality rules kept as a ledger of bits.

Each rule is evaluated once per document. The ledger holds the measurements and
one failure bit per rule. A policy is a named, versioned set of rules: applying
one, or asking what a rule alone costs, only reads the bits.
"""

from __future__ import annotations

from collections import Counter
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundcast.llm.udf import struct_udf

BLANKS = b" \t\n\r\x0b\x0c"
SYMBOLS = b"#*$%&|<>"
CAPITALS = bytes(range(65, 91))
LETTERS = CAPITALS + CAPITALS.lower()

MEASURES = "n_words long, word_chars long, n_symbols long, n_lines long, n_dup_lines long, n_repeat_words long, n_letters long, n_capitals long"

#: Rule: the condition on the measurements under which a document fails it. A rule keeps its bit
#: (its place in this list) for good; new rules go to the end.
RULES = {
    "few_words": "n_words < 50",
    "repeated_windows": "100 * n_repeat_words > 50 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": "n_dup_lines > 3 AND 2 * n_dup_lines > n_lines",
    "capitals": "10 * n_capitals > 3 * n_letters",
    "short_words": "word_chars < 2 * n_words",
    "long_words": "word_chars > 15 * n_words",
}

#: The rules that each policy holds documents to.
POLICIES = {
    "base": ["few_words", "repeated_windows"],
    "v1": list(RULES),
}


def measure(text: str | None) -> tuple[int, ...]:
    """The values named in :data:`MEASURES`; all 0 for a null or empty text.

    Words are runs of anything but ASCII white space. ``n_dup_lines`` counts lines
    with a word that equal an earlier line. ``n_repeat_words`` counts words inside
    three-word windows that the text holds twice or more.
    """
    text = text or ""
    raw = text.encode()
    without = lambda letters: len(raw.translate(None, letters))
    words = raw.split()
    lines = [line for line in raw.split(b"\n") if line.strip(BLANKS)]
    windows = [*zip(words, words[1:], words[2:], strict=False)]
    counts, repeated, end = Counter(windows), 0, 0
    if len(counts) < len(windows):
        for at, window in enumerate(windows):
            if counts[window] > 1:
                repeated += at + 3 - max(at, end)
                end = at + 3
    blanks = len(raw) - without(BLANKS)
    return (len(words), len(text) - blanks, len(raw) - without(SYMBOLS), len(lines), len(lines) - len(set(lines)), repeated,
            len(raw) - without(LETTERS), len(raw) - without(CAPITALS))


def ledger(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """All columns of ``docs`` with a ``ledger`` struct: the measurements and ``failures``, one bit per rule.

    Works row by row: ids may be null or repeat. A null or empty text has no words. A column
    of ``docs`` that is named ``ledger`` itself gives way.
    """
    docs = docs.drop("ledger")

    values = struct_udf(lambda: measure, MEASURES)(F.col(text_col))
    bits = [F.when(F.expr(condition), F.lit(1 << bit)).otherwise(F.lit(0)).cast("long") for bit, condition in enumerate(RULES.values())]
    names = [column.split()[0] for column in MEASURES.split(", ")]
    inner = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), values.alias("measured"))
    flat = inner.select("row", "measured.*")
    failed = flat.select("row", F.struct(*names, reduce(lambda a, b: a.bitwiseOR(b), bits).alias("failures")).alias("ledger"))
    return failed.select("row.*", "ledger")


def policy_mask(policy: str) -> int:
    """The bits of the rules in a policy."""
    bit = {rule: 1 << at for at, rule in enumerate(RULES)}
    return reduce(or_, [bit[rule] for rule in POLICIES[policy]])


def passes(policy: str):
    """Column: whether a ledger row fails no rule of the policy."""
    return F.col("ledger.failures").bitwiseAND(F.lit(policy_mask(policy))) == 0


def passing(docs: DataFrame, policy: str, text_col: str = "text") -> DataFrame:
    """The rows and columns of ``docs`` that fail no rule of the policy; repeated rows are judged alike."""
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("whole"), docs[text_col].alias("text"))
    return ledger(rows).where(passes(policy)).select("whole.*")


def ablations(ledgers: DataFrame, policy: str) -> DataFrame:
    """One row per rule of the policy: documents that fail it, and those that fail nothing else.

    The second number is what dropping the rule would bring back.
    """
    failed = F.col("ledger.failures").bitwiseAND(F.lit(policy_mask(policy)))
    bits = {rule: 1 << at for at, rule in enumerate(RULES) if rule in POLICIES[policy]}
    counts = ledgers.groupBy(failed.alias("failed")).count()
    rules = [F.struct(F.lit(rule).alias("rule"), (F.col("failed").bitwiseAND(F.lit(bit)) != 0).alias("hit"),
                      (F.col("failed") == bit).alias("alone")) for rule, bit in bits.items()]
    return (counts.select("count", F.inline(F.array(*rules))).groupBy("rule")
            .agg(F.sum(F.when(F.col("hit"), F.col("count")).otherwise(0)).alias("n_failed"),
                 F.sum(F.when(F.col("alone"), F.col("count")).otherwise(0)).alias("n_failed_alone")))
