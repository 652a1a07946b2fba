"""Row-local column expressions: labels, category folding, dates, bins and hashes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Project statuses: the resolved-positive value and the unresolved one.
FUNDED = "Fully Funded"
LIVE = "Live"

# Teacher prefixes folded into the neutral prefix, and the neutral prefix itself.
RARE_PREFIXES: tuple[str, ...] = ("Mx.",)
NEUTRAL_PREFIX = "Teacher"

# Gender derived from a teacher prefix; the first matching rule wins.
GENDER_RULES: tuple[tuple[tuple[str, ...], str], ...] = (
    (("Mr.",), "Male"),
    (("Mrs.", "Ms."), "Female"),
)
UNKNOWN_GENDER = "Unk"

# English three-letter month abbreviations, January first.
MONTH_ABBR: tuple[str, ...] = (
    "Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec",
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_unresolved(status: Column | str, unresolved: str = LIVE) -> Column:
    """True only where the status equals the unresolved value; null is resolved."""
    return _col(status).eqNullSafe(F.lit(unresolved))


def binary_label(status: Column | str, positive: str = FUNDED) -> Column:
    """1 where the status equals ``positive`` exactly, else 0 (null gives 0)."""
    return _col(status).eqNullSafe(F.lit(positive)).cast("int")


def collapse_categories(c: Column | str, values: Sequence[str] = RARE_PREFIXES,
                        into: str = NEUTRAL_PREFIX) -> Column:
    """Fold null and the listed levels into one level."""
    c = _col(c)
    folded = c.isNull() | c.isin(*values) if values else c.isNull()
    return F.when(folded, F.lit(into)).otherwise(c)


def map_categories(c: Column | str, rules=GENDER_RULES, default: str = UNKNOWN_GENDER) -> Column:
    """First matching rule wins; anything else, null included, gets the default."""
    c = _col(c)
    out = None
    for values, label in rules:
        cond = c.isin(*values)
        out = F.when(cond, F.lit(label)) if out is None else out.when(cond, F.lit(label))
    return out.otherwise(F.lit(default))


def month_abbr(d: Column | str) -> Column:
    """English three-letter month name, independent of the JVM locale."""
    names = F.array(*[F.lit(m) for m in MONTH_ABBR])
    return F.element_at(names, F.month(_col(d)))


def bin_numeric(x: Column | str, edges: Sequence[float], include_lowest: bool = False) -> Column:
    """0-based bin of right-closed intervals ``(e[i], e[i+1]]``; null outside all bins."""
    x = _col(x)
    lo, hi = float(edges[0]), float(edges[-1])
    inside = (x > F.lit(lo)) & (x <= F.lit(hi))
    if include_lowest:
        inside = inside | (x == F.lit(lo))
    arr = F.array(*[F.lit(float(e)) for e in edges])
    idx = F.greatest(F.size(F.filter(arr, lambda e: e < x)) - 1, F.lit(0))
    return F.when(inside, idx.cast("int"))


def linear_edges(start: float, stop: float, step: float) -> list[float]:
    out, v = [], start
    while v <= stop + 1e-12:
        out.append(v)
        v += step
    return out


def log_edges(max_exponent: float, count: int) -> list[float]:
    """``count`` edges 10**(max_exponent * i / (count - 1)) for i = 0..count-1."""
    return [10 ** (max_exponent * i / (count - 1)) for i in range(count)]


def seeded_hash(key: Column | str, seed: int, salt: str) -> Column:
    """Deterministic 64-bit hash of a key under a seed and an operator salt.

    The same seed gives the same value whatever the partitioning or row order;
    different salts keep splits, folds and samples independent.
    """
    return F.xxhash64(F.lit(f"{salt}:{seed}"), _col(key))


def unit_uniform(key: Column | str, seed: int, salt: str) -> Column:
    """A value in [0, 1) derived from :func:`seeded_hash`."""
    h = F.pmod(seeded_hash(key, seed, salt), F.lit(1 << 53))
    return h.cast("double") / F.lit(float(1 << 53))
