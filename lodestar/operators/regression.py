"""Ordinary least squares with its diagnostics, as aggregations.

A fit is one pass of moment aggregates (count, means, centred sums of squares
and cross products, which Spark merges exactly across partitions), one pass
over the points for residuals, and one distributed sort for order statistics
(residual quartiles and the normal Q-Q table). Only one row per model and a
handful of order statistics ever reach the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, functions as F

from lodestar.functions.distributions import (normal_density, normal_quantile,
                                              normal_quantile_value, t_two_sided_p)
from lodestar.functions.ordering import global_rank


@dataclass(frozen=True)
class Fit:
    n: int
    intercept: float | None
    slope: float | None
    mean_x: float | None
    sxx: float | None
    syy: float | None


def fit_line(points: DataFrame, x: str = "x", y: str = "y") -> Fit:
    """Least-squares line y ~ intercept + slope * x; coefficients null when n < 2 or x is constant."""
    row = points.where(F.col(x).isNotNull() & F.col(y).isNotNull()).agg(
        F.regr_count(y, x).alias("n"), F.regr_avgx(y, x).alias("mx"),
        F.regr_avgy(y, x).alias("my"), F.regr_sxx(y, x).alias("sxx"),
        F.regr_syy(y, x).alias("syy"), F.regr_sxy(y, x).alias("sxy")).first()
    n = int(row["n"] or 0)
    if n < 2 or not row["sxx"]:
        return Fit(n, None, None, row["mx"], row["sxx"], row["syy"])
    slope = row["sxy"] / row["sxx"]
    return Fit(n, row["my"] - slope * row["mx"], slope, row["mx"], row["sxx"], row["syy"])


def ols_residuals(points: DataFrame, fit: Fit, x: str = "x", y: str = "y") -> DataFrame:
    """The input rows plus ``fitted`` and ``residual`` (null when the line is undefined)."""
    if fit.slope is None:
        fitted = F.lit(None).cast("double")
    else:
        fitted = F.lit(fit.intercept) + F.lit(fit.slope) * F.col(x)
    return (points.withColumn("fitted", fitted)
            .withColumn("residual", F.col(y) - F.col("fitted")))


def ranked_residuals(residuals: DataFrame, column: str = "residual") -> DataFrame:
    """(rank, sample): the non-null values sorted ascending, ranked 1..n without a single-task sort."""
    values = residuals.where(F.col(column).isNotNull()).select(F.col(column).alias("sample"))
    return global_rank(values, [F.asc("sample")]).select("rank", "sample")


def order_quantiles(ranked: DataFrame, n: int, probs: list[float]) -> list[float | None]:
    """Quantiles by linear interpolation between order statistics (R's default type 7)."""
    if n == 0:
        return [None for _ in probs]
    wanted: dict[float, tuple[int, int, float]] = {}
    positions: set[int] = set()
    for p in probs:
        h = (n - 1) * p + 1.0
        lo = int(h)
        hi = min(lo + 1, n)
        wanted[p] = (lo, hi, h - lo)
        positions.update((lo, hi))
    picked = {int(r["rank"]): r["sample"] for r in
              ranked.where(F.col("rank").isin(sorted(positions))).collect()}
    return [picked[lo] + frac * (picked[hi] - picked[lo]) for lo, hi, frac in
            (wanted[p] for p in probs)]


def ols_summary(points: DataFrame, x: str = "x", y: str = "y") -> DataFrame:
    """One row: coefficients, standard errors, t and two-sided p values, sigma,
    degrees of freedom, R², adjusted R², F and the residual five-number summary.

    Inference columns are null when n < 3; coefficients are null when n < 2
    or x is constant.
    """
    spark = points.sparkSession
    fit = fit_line(points, x, y)
    res = ols_residuals(points.where(F.col(x).isNotNull() & F.col(y).isNotNull()), fit, x, y)
    rss_row = res.agg(F.sum(F.col("residual") * F.col("residual")).alias("rss")).first()
    rss = rss_row["rss"]
    ranked = ranked_residuals(res) if fit.slope is not None else None
    n_res = fit.n if fit.slope is not None else 0
    q = order_quantiles(ranked, n_res, [0.0, 0.25, 0.5, 0.75, 1.0]) if ranked is not None \
        else [None] * 5
    n = fit.n
    df = n - 2
    infer = fit.slope is not None and n >= 3
    base = spark.createDataFrame(
        [(n, fit.intercept, fit.slope, fit.mean_x, fit.sxx, fit.syy, rss, df, *q)],
        "n BIGINT, intercept DOUBLE, slope DOUBLE, mean_x DOUBLE, sxx DOUBLE, syy DOUBLE, "
        "rss DOUBLE, df BIGINT, resid_min DOUBLE, resid_q1 DOUBLE, resid_median DOUBLE, "
        "resid_q3 DOUBLE, resid_max DOUBLE")
    null = F.lit(None).cast("double")
    sigma = F.sqrt(F.try_divide(F.col("rss"), F.col("df").cast("double")))
    slope_se = F.try_divide(F.col("sigma"), F.sqrt("sxx"))
    icpt_se = F.col("sigma") * F.sqrt(F.try_divide(F.lit(1.0), F.col("n").cast("double"))
                                      + F.try_divide(F.col("mean_x") * F.col("mean_x"),
                                                     F.col("sxx")))
    r2 = F.lit(1.0) - F.try_divide(F.col("rss"), F.col("syy"))
    out = (base
           .withColumn("sigma", sigma if infer else null)
           .withColumn("slope_se", slope_se if infer else null)
           .withColumn("intercept_se", icpt_se if infer else null)
           .withColumn("slope_t", F.try_divide(F.col("slope"), F.col("slope_se")))
           .withColumn("intercept_t", F.try_divide(F.col("intercept"), F.col("intercept_se")))
           .withColumn("slope_p", t_two_sided_p(F.col("slope_t"), F.col("df").cast("double")))
           .withColumn("intercept_p", t_two_sided_p(F.col("intercept_t"),
                                                    F.col("df").cast("double")))
           .withColumn("r2", r2 if infer else null)
           .withColumn("adj_r2", (F.lit(1.0) - (F.lit(1.0) - F.col("r2"))
                                  * F.try_divide((F.col("n") - 1).cast("double"),
                                                 F.col("df").cast("double"))))
           .withColumn("f_stat", F.try_divide(F.col("syy") - F.col("rss"),
                                              F.try_divide(F.col("rss"),
                                                           F.col("df").cast("double")))
                       if infer else null))
    df_col = F.when(F.lit(infer), F.col("df")).cast("long").alias("df")
    return out.select(
        "n", "intercept", "intercept_se", "intercept_t", "intercept_p",
        "slope", "slope_se", "slope_t", "slope_p", "sigma", df_col, "r2", "adj_r2",
        "f_stat", "resid_min", "resid_q1", "resid_median", "resid_q3", "resid_max")


def qq_plotting_position(rank: Column, n: int) -> Column:
    """(i - a) / (n + 1 - 2a) with a = 3/8 for n <= 10, else 1/2."""
    a = 3.0 / 8.0 if n <= 10 else 0.5
    return (rank.cast("double") - F.lit(a)) / F.lit(n + 1 - 2 * a)


def normal_qq(values: DataFrame, column: str = "residual",
              confidence: float = 0.95) -> DataFrame:
    """(rank, sample, theoretical, line, lower, upper) of a normal Q-Q plot.

    The reference line passes through the sample quartiles; the envelope is
    the pointwise normal-theory band at ``confidence``.
    """
    ranked = ranked_residuals(values, column)
    n = ranked.count()
    q1, q3 = order_quantiles(ranked, n, [0.25, 0.75])
    z1, z3 = normal_quantile_value(0.25), normal_quantile_value(0.75)
    zc = normal_quantile_value(1.0 - (1.0 - confidence) / 2.0)
    slope = (q3 - q1) / (z3 - z1) if n else 0.0
    p = qq_plotting_position(F.col("rank"), max(n, 1))
    theo = normal_quantile(p)
    line = F.lit(q1 if n else 0.0) + F.lit(slope) * (F.col("theoretical") - F.lit(z1))
    half = (F.lit(zc) * F.lit(slope) / normal_density(F.col("theoretical"))
            * F.sqrt(F.col("_p") * (F.lit(1.0) - F.col("_p")) / F.lit(float(max(n, 1)))))
    return (ranked.withColumn("_p", p).withColumn("theoretical", theo)
            .withColumn("line", line)
            .select(F.col("rank").cast("long"), "sample", "theoretical", "line",
                    (F.col("line") - half).alias("lower"), (F.col("line") + half).alias("upper")))
