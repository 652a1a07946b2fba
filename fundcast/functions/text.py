"""Text normalisation as native column expressions (no Python UDFs).

Two cleaners exist because the platform's two feature builds normalise text
differently:

* :func:`clean_text` (current build) deletes ASCII punctuation, so ``don't``
  becomes ``dont`` and ``hands-on`` becomes ``handson``.
* :func:`scrub_text` (application build) keeps only word characters, turning
  every other run into a space, and then restores three contractions.

Both split on Unicode white space and drop stop words while keeping repeats
and word order. Regular expressions use Java syntax and run inside the JVM.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stop words of both feature builds: the 26 single letters plus ten words
# common in classroom requests.
STOP_WORDS: tuple[str, ...] = tuple("abcdefghijklmnopqrstuvwxyz") + (
    "my", "students", "have", "we", "this", "so", "it", "are", "don't", "isn't",
)

# Marker the essay form inserts between two essay halves.
ESSAY_DIVIDER = "<!--DONOTREMOVEESSAYDIVIDER-->"

# White space as Python's str.split/str.strip see it: Unicode white space plus
# the four ASCII information separators.
WS_CLASS = r"[\s\x1c-\x1f]"
_WS_RUN = r"(?U)" + WS_CLASS + "+"
_EDGE_WS = r"(?U)^" + WS_CLASS + "+|" + WS_CLASS + "+$"
# A word character: a Unicode letter or digit, or the underscore.
WORD_CHAR = r"[\p{L}\p{N}_]"
TOKEN_PATTERN = WORD_CHAR + "{2,}"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Trim Unicode white space (tabs and no-break spaces included) at both ends."""
    return F.regexp_replace(_col(c), _EDGE_WS, "")


def split_words(c: Column | str) -> Column:
    """Split on runs of white space, dropping the empty edge pieces."""
    parts = F.split(_col(c), _WS_RUN)
    return F.filter(parts, lambda w: w != F.lit(""))


def remove_stopwords(words: Column, stop: Iterable[str] = STOP_WORDS) -> Column:
    """Drop listed words from an array of words, keeping order and repeats."""
    listed = list(stop)
    return F.filter(words, lambda w: ~w.isin(listed))


def join_words(words: Column) -> Column:
    return F.array_join(words, " ")


def clean_text(
    c: Column | str,
    stop: Sequence[str] = STOP_WORDS,
    markers: Sequence[str] = (ESSAY_DIVIDER,),
) -> Column:
    """Current-build cleaner.

    Markers and CR/LF become spaces, the text is lower-cased, ASCII punctuation
    is deleted, and stop words are removed. Null stays null.
    """
    out = _col(c)
    for m in markers:
        out = F.replace(out, F.lit(m), F.lit(" "))
    out = F.regexp_replace(out, r"[\r\n]", " ")
    out = F.lower(out)
    out = F.regexp_replace(out, r"\p{Punct}", "")
    return join_words(remove_stopwords(split_words(out), stop))


def scrub_text(c: Column | str, stop: Sequence[str] = STOP_WORDS) -> Column:
    """Application-build cleaner.

    Trim, lower-case, replace each run of non-word characters by a space and
    each underscore by a space, restore ``n't``, ``are`` and ``i'm``, then drop
    stop words. Null stays null.
    """
    out = F.lower(strip_ws(c))
    out = F.regexp_replace(out, r"[^\p{L}\p{N}_]+", " ")
    out = F.translate(out, "_", " ")
    out = F.replace(out, F.lit("n t "), F.lit("n't "))
    out = F.replace(out, F.lit(" re "), F.lit(" are "))
    out = F.replace(out, F.lit(" i m "), F.lit(" i'm "))
    return join_words(remove_stopwords(split_words(out), stop))


def tokens(c: Column | str) -> Column:
    """Maximal runs of two or more word characters, in order, repeats kept."""
    return F.regexp_extract_all(_col(c), F.lit(TOKEN_PATTERN), 0)


def ngrams(toks: Column, n: int) -> Column:
    """The n-grams of a token array, each joined by one space."""
    if n == 1:
        return toks
    # Zip n shifted copies of the array: linear in the text length.
    length = F.greatest(F.size(toks) - n + 1, F.lit(0))
    out = F.slice(toks, 1, length)
    for i in range(1, n):
        out = F.zip_with(out, F.slice(toks, i + 1, length),
                         lambda a, b: F.concat(a, F.lit(" "), b))
    return out


def ngram_range(toks: Column, max_n: int, min_n: int = 1) -> Column:
    """All n-grams for n in ``min_n..max_n`` concatenated into one array."""
    if max_n == 1:
        return ngrams(toks, 1)
    # A lambda's variable keeps the tokens from being made again for each of their uses.
    return F.transform(F.array(toks), lambda held: F.concat(*[ngrams(held, n) for n in range(min_n, max_n + 1)]))[0]


def split_tags(c: Column | str, sep: str = ",") -> Column:
    """Comma-separated tags: split, trim white space from each piece, drop empties."""
    pieces = F.split(_col(c), sep)
    return F.filter(F.transform(pieces, strip_ws), lambda t: t != F.lit(""))


def tag_counts(tags: Column) -> Column:
    """Array of (tag, count) structs, one per distinct tag of a tag array."""
    return F.transform(
        F.array_distinct(tags),
        lambda t: F.struct(
            t.alias("tag"),
            F.size(F.filter(tags, lambda x: x == t)).cast("long").alias("count"),
        ),
    )


def term_counts(terms: Column) -> Column:
    """Array of (term, count) structs in term order, one per distinct term of an array of any length; null gives none."""
    none = F.array().cast("array<struct<term:string,count:long>>")

    def counted(held: Column) -> Column:  # a sorted array: each term begins where it differs from the one before
        first = F.filter(F.sequence(F.lit(1), F.size(held)), lambda i: (i == 1) | (F.get(held, i - 1) != F.get(held, i - 2)))
        count = lambda at, next_at: (F.coalesce(next_at, F.size(held) + 1) - at).cast("long")
        return F.transform(F.array(first), lambda starts: F.transform(starts, lambda at, i: F.struct(
            F.get(held, at - 1).alias("term"), count(at, F.get(starts, i + 1)).alias("count"))))[0]

    # A lambda's variable keeps the sorted array from being made more than once.
    return F.transform(F.array(F.sort_array(terms)), lambda held: F.when(F.size(held) > 0, counted(held)).otherwise(none))[0]


def word_count(c: Column | str) -> Column:
    """Number of white-space-separated words; null stays null."""
    return F.size(split_words(c))
