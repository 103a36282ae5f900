"""Landed rate observations with vintages.

Monthly series are dated the first of their month and published weeks later
(``realtime_start``); a revision is a later vintage of the same date.  The
scan keeps the latest vintage per ``(series_id, indicator, date)``, chosen
before its value is looked at, and never expands monthly dates to days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ratewise.catalog import rate_codes


def rate_scan(rates: DataFrame, instruments: DataFrame, *, start: str | None = None,
              end: str | None = None, loaded_before=None,
              cluster_by_series: bool = False) -> DataFrame:
    """Latest vintage per panel, measure and date in ``[start, end)`` with a present value.

    Returns ``series_id, measure, date, value, realtime_start``.
    """
    r = rates.select("series_id", "indicator", "date", "value", "realtime_start", "loaded_at")
    if loaded_before is not None:
        r = r.where(F.col("loaded_at") < loaded_before)
    if start is not None:
        r = r.where(F.col("date") >= F.lit(start).cast("date"))
    if end is not None:
        r = r.where(F.col("date") < F.lit(end).cast("date"))
    codes = F.broadcast(rate_codes(instruments))
    r = r.join(codes, r["indicator"] == codes["code"]).drop("code", "loaded_at")
    won = (r.groupBy("series_id", "measure", "date")
           .agg(F.max_by("value", "realtime_start").alias("value"),
                F.max("realtime_start").alias("realtime_start")))
    won = won.where(F.col("value").isNotNull() & ~F.isnan("value"))
    return won.repartition("series_id") if cluster_by_series else won
