"""Polynomial trends through grouped means, with a bootstrap band.

The heavy part, reducing every row to per-(group, x) counts, is a Spark
aggregation. The fit itself runs per group in ``applyInPandas`` over at most a
few dozen aggregated points, where NumPy's least squares is the right tool.

The band uses the Poisson bootstrap: each row gets an independent Poisson(1)
weight per replicate. For a 0/1 outcome the replicate's weighted counts of
positives and negatives per cell are then Poisson(k) and Poisson(n - k), so
replicates are drawn from the aggregated counts and never touch the rows again.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def cell_rates(df: DataFrame, group: str, x: str, y: str) -> DataFrame:
    """Per (group, x): row count, positives and mean of a 0/1 outcome."""
    return df.groupBy(group, x).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col(y).cast("long")).alias("k"),
        F.avg(F.col(y).cast("double")).alias("mean_rate"),
    )


def _fit(x: np.ndarray, y: np.ndarray, degree: int) -> np.ndarray:
    """Fitted values of an unweighted least-squares polynomial (x centred for conditioning)."""
    xc = x - x.mean()
    coef = np.polyfit(xc, y, degree)
    return np.polyval(coef, xc)


def polynomial_trend(cells: DataFrame, group: str, x: str, degree: int = 3) -> DataFrame:
    """Add ``fitted``: the least-squares polynomial through each group's ``mean_rate``.

    Groups with fewer than ``degree + 1`` points get null fits.
    """
    schema = (f"{group} string, {x} int, n bigint, mean_rate double, fitted double")

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(x)
        xs = pdf[x].to_numpy(dtype=float)
        ys = pdf["mean_rate"].to_numpy(dtype=float)
        fitted = _fit(xs, ys, degree) if len(xs) > degree else np.full(len(xs), np.nan)
        out = pdf[[group, x, "n", "mean_rate"]].copy()
        out["fitted"] = fitted
        return out

    return cells.select(group, F.col(x).cast("int").alias(x), "n", "mean_rate").groupBy(group) \
        .applyInPandas(fit, schema).withColumn(
            "fitted", F.when(F.isnan("fitted"), None).otherwise(F.col("fitted")))


def bootstrap_band(cells: DataFrame, group: str, x: str, degree: int = 3, ci: float = 80.0,
                   n_boot: int = 200, seed: int = 42) -> DataFrame:
    """Percentile band of the fitted trend over Poisson-bootstrap replicates.

    Replicates whose weighted design is singular (fewer than ``degree + 1``
    months with weight) are skipped. Each group is independent, so groups fit
    in parallel.
    """
    lo_q, hi_q = (100.0 - ci) / 2.0, 100.0 - (100.0 - ci) / 2.0
    schema = (f"{group} string, {x} int, fitted double, lower double, upper double, "
              "replicates int")

    def band(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(x)
        g = pdf[group].iloc[0]
        xs = pdf[x].to_numpy(dtype=float)
        n = pdf["n"].to_numpy(dtype=float)
        k = pdf["k"].to_numpy(dtype=float)
        base = _fit(xs, k / n, degree) if len(xs) > degree else np.full(len(xs), np.nan)
        rng = np.random.default_rng([seed, zlib.crc32(str(g).encode())])
        fits = []
        for _ in range(n_boot):
            pos = rng.poisson(k)
            neg = rng.poisson(n - k)
            tot = pos + neg
            keep = tot > 0
            if keep.sum() <= degree:
                continue
            xc = xs[keep] - xs.mean()
            coef = np.polyfit(xc, pos[keep] / tot[keep], degree)
            fits.append(np.polyval(coef, xs - xs.mean()))
        if fits:
            arr = np.vstack(fits)
            lower, upper = np.percentile(arr, lo_q, axis=0), np.percentile(arr, hi_q, axis=0)
        else:
            lower = upper = np.full(len(xs), np.nan)
        return pd.DataFrame({group: g, x: pdf[x].astype("int32").to_numpy(), "fitted": base,
                             "lower": lower, "upper": upper, "replicates": len(fits)})

    return cells.select(group, F.col(x).cast("int").alias(x), "n", "k").groupBy(group) \
        .applyInPandas(band, schema)
