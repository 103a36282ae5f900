"""Forecast evaluation: pairing forecasts with outcomes, accuracy and residuals.

Every statistic is per series.  Rows of one series stay on one clustering, so
per-series constants (minimum, maximum, deviation) are window aggregates
instead of joins back to a summary table.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window, functions as F

from ratewise.catalog import FORECAST_DAYS


def _positive(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c) & (c > 0)


def forecast_alignment(panel: DataFrame, price: str = "usd_krw", forecast: str = "predicted_return",
                       horizon: int = FORECAST_DAYS) -> DataFrame:
    """Pair each row's forecast return with its base price and the outcome ``horizon`` rows later.

    ``panel`` has ``series_id, date``, the price and the forecast return per
    row.  The base is the origin row's own price; rows count as positions.
    Rows with a missing forecast or a missing or non-positive price are dropped.
    """
    w = Window.partitionBy("series_id").orderBy("date")
    df = panel.select("series_id", F.col("date").alias("origin_date"),
                      F.lead("date", horizon).over(w).alias("target_date"),
                      F.col(price).alias("base_price"), F.col(forecast).alias("predicted_return"),
                      F.lead(price, horizon).over(w).alias("actual_price"))
    keep = (_positive(F.col("base_price")) & _positive(F.col("actual_price"))
            & F.col("predicted_return").isNotNull() & ~F.isnan("predicted_return"))
    return (df.where(keep)
            .select("series_id", "origin_date", "target_date", "base_price", "predicted_return",
                    (F.col("base_price") * F.exp("predicted_return")).alias("predicted_price"),
                    F.log(F.col("actual_price") / F.col("base_price")).alias("actual_return"),
                    "actual_price"))


def huber(u: Column, delta: float = 1.0) -> Column:
    """Huber loss of a residual: ``u^2 / 2`` inside ``delta``, linear outside."""
    a = F.abs(u)
    return F.when(a <= delta, u * u / 2).otherwise(a * delta - delta * delta / 2)


def _price_scores(actual: Column, predicted: Column, prefix: str = "") -> list[Column]:
    e = actual - predicted
    sst = F.var_pop(actual) * F.count(actual)
    return [F.sqrt(F.avg(e * e)).alias(f"rmse{prefix}"), F.avg(F.abs(e)).alias(f"mae{prefix}"),
            (F.lit(1.0) - F.try_divide(F.sum(e * e), F.when(sst != 0, sst))).alias(f"r2{prefix}")]


def forecast_accuracy(aligned: DataFrame) -> DataFrame:
    """RMSE, MAE and R² on prices; Huber loss, MSE and MAE on log returns."""
    u = F.col("actual_return") - F.col("predicted_return")
    return aligned.groupBy("series_id").agg(
        F.count(F.lit(1)).alias("n"), *_price_scores(F.col("actual_price"), F.col("predicted_price")),
        F.avg(huber(u)).alias("huber"), F.avg(u * u).alias("mse_return"), F.avg(F.abs(u)).alias("mae_return"))


def naive_forecast_baseline(aligned: DataFrame) -> DataFrame:
    """The no-change forecast's scores beside the forecast's RMSE, and the skill between them."""
    a, p, base = F.col("actual_price"), F.col("predicted_price"), F.col("base_price")
    scores = aligned.groupBy("series_id").agg(
        F.count(F.lit(1)).alias("n"), *_price_scores(a, base, "_naive"),
        F.sqrt(F.avg((a - p) * (a - p))).alias("rmse_forecast"))
    skill = F.lit(1.0) - F.try_divide(F.col("rmse_forecast"), F.when(F.col("rmse_naive") != 0, F.col("rmse_naive")))
    return scores.select("series_id", "n", "rmse_naive", "mae_naive", "r2_naive", "rmse_forecast",
                         skill.alias("skill"))


def residuals(aligned: DataFrame) -> DataFrame:
    """``series_id, origin_date, predicted_price, residual = actual - predicted``."""
    return aligned.select("series_id", "origin_date", "predicted_price",
                          (F.col("actual_price") - F.col("predicted_price")).alias("residual"))


def residual_moments(res: DataFrame) -> DataFrame:
    """Count, mean, population deviation, minimum and maximum of the residuals."""
    r = F.col("residual")
    return res.groupBy("series_id").agg(F.count(r).alias("n"), F.avg(r).alias("mean"),
                                        F.stddev_pop(r).alias("std"), F.min(r).alias("min"), F.max(r).alias("max"))


def residual_histogram(res: DataFrame, bins: int = 50) -> DataFrame:
    """Equal-width bins from minimum to maximum; the last bin is closed; empty bins included.

    Bin edges are ``lo + b w``; when ``lo = hi`` the range widens to
    ``lo - 0.5 .. hi + 0.5``.  One aggregation per series counts all bins into
    an array, which is exploded, so no grid of bins is joined back.
    """
    s = Window.partitionBy("series_id")
    lo0, hi0 = F.min("residual").over(s), F.max("residual").over(s)
    df = res.select("series_id", "residual", lo0.alias("_lo0"), hi0.alias("_hi0"))
    df = (df.withColumn("_lo", F.when(F.col("_lo0") == F.col("_hi0"), F.col("_lo0") - 0.5).otherwise(F.col("_lo0")))
          .withColumn("_hi", F.when(F.col("_lo0") == F.col("_hi0"), F.col("_hi0") + 0.5).otherwise(F.col("_hi0")))
          .withColumn("_w", (F.col("_hi") - F.col("_lo")) / bins))
    e, lo, w = F.col("residual"), F.col("_lo"), F.col("_w")
    b0 = F.least(F.greatest(F.floor((e - lo) / w) + 1, F.lit(1)), F.lit(bins))
    b1 = F.when((b0 > 1) & (e < lo + (b0 - 1) * w), b0 - 1).otherwise(b0)
    b = F.when((b1 < bins) & (e >= lo + b1 * w), b1 + 1).otherwise(b1)
    counted = df.withColumn("_b", b).groupBy("series_id").agg(
        F.first("_lo").alias("_lo"), F.first("_w").alias("_w"),
        F.array(*[F.sum(F.when(F.col("_b") == k, 1).otherwise(0)).cast("long") for k in range(1, bins + 1)]).alias("_c"))
    out = counted.select("series_id", "_lo", "_w", F.posexplode("_c").alias("_i", "count"))
    return out.select("series_id", (F.col("_i") + 1).cast("int").alias("bin"),
                      (F.col("_lo") + F.col("_i") * F.col("_w")).alias("bin_lo"),
                      (F.col("_lo") + (F.col("_i") + 1) * F.col("_w")).alias("bin_hi"), "count")


def residual_normal_curve(moments: DataFrame, points: int = 100, bins: int = 50) -> DataFrame:
    """The fitted normal density at ``points`` even x values, scaled to the histogram's counts."""
    i = F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("i")
    df = moments.select("series_id", "n", "mean", "std", "min", "max", i)
    x = F.col("min") + F.col("i") * (F.col("max") - F.col("min")) / (points - 1)
    z = (F.col("x") - F.col("mean")) / F.col("std")
    dens = (F.col("n") * (F.col("max") - F.col("min")) / bins * F.exp(-(z * z) / 2)
            / (F.col("std") * math.sqrt(2 * math.pi)))
    return (df.withColumn("x", x)
            .select("series_id", F.col("i").cast("int").alias("i"), "x",
                    F.when(F.col("std") != 0, dens).alias("density")))


def residual_bands(res: DataFrame) -> DataFrame:
    """Label residuals by ``|residual|`` against one and two population deviations of zero."""
    sigma = F.stddev_pop("residual").over(Window.partitionBy("series_id"))
    a = F.abs(F.col("residual"))
    df = res.withColumn("_s", sigma)
    band = (F.when(a <= F.col("_s"), "within_1sd").when(a <= F.col("_s") * 2, "within_2sd").otherwise("outside"))
    return df.select("series_id", "origin_date", "predicted_price", "residual", band.alias("band"))
