"""Technical indicators as per-series window expressions.

Every count is in rows (trading days), never in calendar days, so frames use
``rowsBetween`` and the order column must be unique within a series.
A window that holds a NaN input yields NULL, not NaN.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window, functions as F

_UNB = Window.unboundedPreceding


def _nan_to_null(c: Column) -> Column:
    return F.nanvl(c, F.lit(None).cast("double"))


def trailing(keys: list[str], order: str, n: int) -> Window:
    """The last ``n`` rows up to and including the current one."""
    return Window.partitionBy(*keys).orderBy(order).rowsBetween(-(n - 1), Window.currentRow)


def moving_average(x: str, n: int, keys: list[str], order: str) -> Column:
    """Mean of the last ``n`` rows; NULL until ``n`` rows exist."""
    w = trailing(keys, order, n)
    return F.when(F.count(x).over(w) == n, _nan_to_null(F.avg(x).over(w)))


def rolling_std(x: str, n: int, keys: list[str], order: str) -> Column:
    """Sample standard deviation of the last ``n`` rows; NULL until ``n`` rows exist."""
    w = trailing(keys, order, n)
    return F.when(F.count(x).over(w) == n, _nan_to_null(F.stddev_samp(x).over(w)))


def rsi(x: str, n: int, keys: list[str], order: str) -> Column:
    """``100 g / (g + l)`` with simple ``n``-row means of gains and losses.

    The first difference counts as 0; NULL before ``n`` rows and when
    ``g + l = 0``.
    """
    w = Window.partitionBy(*keys).orderBy(order)
    d = F.coalesce(F.col(x) - F.lag(x).over(w), F.lit(0.0))
    wn = trailing(keys, order, n)
    full = F.count(F.lit(1)).over(wn) == n
    gain = F.avg(F.greatest(d, F.lit(0.0))).over(wn)
    loss = F.avg(F.greatest(-d, F.lit(0.0))).over(wn)
    return F.when(full, _nan_to_null(F.try_divide(gain * 100, gain + loss)))


def pct_change(x: str, keys: list[str], order: str) -> Column:
    """``x / previous - 1``; NULL on the first row and after a zero."""
    w = Window.partitionBy(*keys).orderBy(order)
    return F.try_divide(F.col(x), F.lag(x).over(w)) - 1


def forward_log_return(x: str, horizon: int, keys: list[str], order: str) -> Column:
    """``ln(x[t + horizon] / x[t])``; NULL without that row or when a price is not positive."""
    w = Window.partitionBy(*keys).orderBy(order)
    ahead = F.lead(x, horizon).over(w)
    return F.when((F.col(x) > 0) & (ahead > 0), F.log(ahead / F.col(x)))


def add_ema(df: DataFrame, x: str, spans: dict[str, int], keys: list[str], order: str,
            block: int = 64) -> DataFrame:
    """Add exponential moving averages ``y0 = x0``, ``y = (1 - a) y_prev + a x``, ``a = 2 / (span + 1)``.

    The recurrence is affine, so it is evaluated exactly without a row-by-row
    fold.  Rows are cut into blocks of ``block`` rows.  Within a block,
    ``S_r = sum_j c^(r-j) x'_j`` is a running sum of ``x'_j c^-o_j`` rescaled by
    ``c^o_r`` (``c = 1 - a``, ``o`` the offset in the block; the seed row enters
    unweighted).  The value at a block end is ``Y_b = E_b + C Y_(b-1)`` with
    ``C = c^block``; it is summed from the last ``M`` block ends by ``lag``,
    where ``C^M`` is below double precision.  Finally
    ``y_r = S_r + c^(o+1) Y_(b-1)``.  The cost is linear in the rows, all
    JVM-side.  ``spans`` maps output column to span.  After a NaN input every
    later value is NULL.
    """
    w = Window.partitionBy(*keys).orderBy(order)
    df = (df.withColumn("_er", F.row_number().over(w) - 1)
          .withColumn("_enan", F.max(F.isnan(x).cast("int")).over(w.rowsBetween(_UNB, Window.currentRow))))
    df = df.withColumn("_eb", F.floor(F.col("_er") / block)).withColumn("_eo", F.col("_er") % block)
    wblock = Window.partitionBy(*keys, "_eb").orderBy(order).rowsBetween(_UNB, Window.currentRow)
    parts = []
    for out, span in spans.items():
        a = 2.0 / (span + 1.0)
        c = 1.0 - a
        xp = F.when(F.col("_er") == 0, F.col(x)).otherwise(F.col(x) * a)
        parts.append(F.sum(xp * F.pow(F.lit(c), -F.col("_eo"))).over(wblock).alias(f"_P_{out}"))
    df = df.select("*", *parts)
    ends = []
    for out, span in spans.items():
        c = 1.0 - 2.0 / (span + 1.0)
        df = df.withColumn(f"_S_{out}", F.col(f"_P_{out}") * F.pow(F.lit(c), F.col("_eo")))
        df = df.withColumn(f"_E_{out}", F.when(F.col("_eo") == block - 1, F.col(f"_S_{out}")))
        big_c = c ** block
        m = 1 if big_c <= 0.0 else max(1, math.ceil(math.log(1e-18) / math.log(big_c)) + 1)
        yend = sum((F.coalesce(F.lag(f"_E_{out}", k * block).over(w), F.lit(0.0)) * (big_c ** k)
                    for k in range(m)), F.lit(0.0))
        ends.append(F.when(F.col("_eo") == block - 1, yend).alias(f"_Y_{out}"))
    df = df.select("*", *ends)
    carry = w.rowsBetween(_UNB, -1)
    outs = []
    for out, span in spans.items():
        c = 1.0 - 2.0 / (span + 1.0)
        prev_end = F.coalesce(F.last(f"_Y_{out}", ignorenulls=True).over(carry), F.lit(0.0))
        y = F.col(f"_S_{out}") + F.pow(F.lit(c), F.col("_eo") + 1) * prev_end
        outs.append(F.when(F.col("_enan") == 0, y).alias(out))
    df = df.select("*", *outs)
    tmp = [c for c in df.columns if c.startswith(("_P_", "_S_", "_E_", "_Y_"))] + ["_er", "_enan", "_eb", "_eo"]
    return df.drop(*tmp)
