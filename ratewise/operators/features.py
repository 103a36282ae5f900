"""Technical indicators and the model (feature) table.

All indicators of one series share one clustering by ``series_id``; frames
with the same ordering share a sort.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from ratewise.catalog import (AUDIT_COLUMNS, CHANGE_SOURCES, FEATURE_TABLE_COLUMNS, FORECAST_DAYS,
                              INDICATOR_COLUMNS, LABEL, STORED_MEASURES, TARGET)
from ratewise.functions import indicators as ind
from ratewise.functions.fill import fill_by_position


def add_technical_indicators(df: DataFrame, x: str = TARGET, keys: list[str] | None = None,
                             order: str = "date") -> DataFrame:
    """Add ``ma7, ma60, macd, rsi, bb_mid, bb_std, bb_upper, bb_lower`` of ``x``."""
    keys = keys or ["series_id"]
    df = ind.add_ema(df, x, {"_e12": 12, "_e26": 26}, keys, order)
    df = df.select(
        *[c for c in df.columns if c not in ("_e12", "_e26")],
        ind.moving_average(x, 7, keys, order).alias("ma7"),
        ind.moving_average(x, 60, keys, order).alias("ma60"),
        (F.col("_e12") - F.col("_e26")).alias("macd"),
        ind.rsi(x, 14, keys, order).alias("rsi"),
        ind.moving_average(x, 20, keys, order).alias("bb_mid"),
        ind.rolling_std(x, 20, keys, order).alias("bb_std"))
    return (df.withColumn("bb_upper", F.col("bb_mid") + F.col("bb_std") * 2)
            .withColumn("bb_lower", F.col("bb_mid") - F.col("bb_std") * 2))


def technical_indicators(stored: DataFrame) -> DataFrame:
    """Indicators of the target on every stored row."""
    out = add_technical_indicators(stored.select("series_id", "date", TARGET))
    return out.select("series_id", "date", TARGET, *INDICATOR_COLUMNS)


def build_feature_table(stored: DataFrame, *, keep_unlabelled: bool = False,
                        horizon: int = FORECAST_DAYS) -> DataFrame:
    """The model table: filled measures, indicators, forward log return and daily changes.

    Per series in date order: NULL measures are filled linearly by row
    position with trailing values carried and leading ones kept; rows still
    holding a NULL measure are dropped; indicators, the ``horizon``-row
    forward log return and the daily changes are added on the remaining rows;
    finally every row with a NULL or NaN is dropped.  With
    ``keep_unlabelled`` the last rows keep a NULL label (for forecasting the
    real next rows).
    """
    keys = ["series_id"]
    base = stored.select("series_id", "date", *STORED_MEASURES, *AUDIT_COLUMNS)
    filled = fill_by_position(base, STORED_MEASURES, keys=keys, order=["date"], leading="keep")
    filled = filled.where(reduce(Column.__and__, [F.col(m).isNotNull() for m in STORED_MEASURES]))
    df = add_technical_indicators(filled)
    df = df.select("*", ind.forward_log_return(TARGET, horizon, keys, "date").alias(LABEL),
                   *[ind.pct_change(c, keys, "date").alias(f"{c}_chg") for c in CHANGE_SOURCES])
    df = df.select(*FEATURE_TABLE_COLUMNS)
    check = [c for c in FEATURE_TABLE_COLUMNS if c != LABEL] if keep_unlabelled else FEATURE_TABLE_COLUMNS
    out = df.dropna(how="any", subset=check)
    if keep_unlabelled:
        out = out.where(F.col(LABEL).isNull() | ~F.isnan(LABEL))
    return out
