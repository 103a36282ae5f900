"""Landed daily quotes: the clean scan, the quarantine labelling and revisions.

Quotes land as raw bars in load order, with re-deliveries, revisions, late
rows, weekend dates and codes that match no instrument.  The rules here are
the single definition of a *valid close* used by every other job:

* the instrument equals an active market code of the catalog exactly (case and
  spaces count), and the date is Monday to Friday;
* per ``(series_id, instrument, date)`` the delivery with the latest
  ``loaded_at`` wins, chosen before its close is looked at;
* a NULL or NaN close is missing; zero and negative closes are values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from ratewise.catalog import market_codes


def _is_weekday(date_col):
    return F.dayofweek(date_col).between(2, 6)


def _missing(x):
    return x.isNull() | F.isnan(x)


def latest_quote_deliveries(quotes: DataFrame, instruments: DataFrame, *,
                            start: str | None = None, end: str | None = None,
                            loaded_before=None, cluster_by_series: bool = False) -> DataFrame:
    """Winning delivery per ``(series_id, measure, date)``, close possibly missing.

    Returns ``series_id, instrument, measure, date, close, loaded_at``.  The
    catalog join is a broadcast of the fixed instrument catalog.  The
    aggregation combines map-side, so re-delivered copies collapse before the
    shuffle however many there are.  With ``cluster_by_series`` the
    de-duplicated rows (at most one per instrument and day) are then
    hash-partitioned by series, so every later per-series step (pivot, as-of
    rates, fill, daily change) reuses that one partitioning.
    """
    q = quotes.select("series_id", "instrument", "date", "close", "loaded_at")
    if loaded_before is not None:
        q = q.where(F.col("loaded_at") < loaded_before)
    if start is not None:
        q = q.where(F.col("date") >= F.lit(start).cast("date"))
    if end is not None:
        q = q.where(F.col("date") < F.lit(end).cast("date"))
    q = q.where(_is_weekday(F.col("date")))
    codes = F.broadcast(market_codes(instruments))
    q = q.join(codes, q["instrument"] == codes["code"]).drop("code")
    won = (q.groupBy("series_id", "instrument", "measure", "date")
           .agg(F.max_by("close", "loaded_at").alias("close"),
                F.max("loaded_at").alias("loaded_at")))
    return won.repartition("series_id") if cluster_by_series else won


def quote_scan(quotes: DataFrame, instruments: DataFrame, *, start: str | None = None,
               end: str | None = None, loaded_before=None, cluster_by_series: bool = False,
               keep_loaded_at: bool = False) -> DataFrame:
    """One valid close per panel, measure and day in ``[start, end)``.

    Returns ``series_id, measure, date, close`` (plus ``loaded_at`` on request).
    """
    won = latest_quote_deliveries(quotes, instruments, start=start, end=end,
                                  loaded_before=loaded_before, cluster_by_series=cluster_by_series)
    cols = ["series_id", "measure", "date", "close"] + (["loaded_at"] if keep_loaded_at else [])
    return won.where(~_missing(F.col("close"))).select(*cols)


QUARANTINE_REASONS = ("unknown_instrument", "weekend", "duplicate", "superseded", "missing_close")


def quote_quarantine(quotes: DataFrame, instruments: DataFrame) -> DataFrame:
    """Label every landed row ``accepted`` or with the first quarantine reason.

    Reasons, first that applies: ``unknown_instrument``, ``weekend``,
    ``duplicate`` (all but one of each group of identical rows),
    ``superseded`` (a later ``loaded_at`` exists for the key) and
    ``missing_close``.  One output row per input row, repeats included.

    Identical rows are counted, not compared pairwise: they collapse to one
    row with a copy count in an aggregation that combines map-side (so a huge
    group of copies never reaches one task), the key's latest load comes from
    a window over the distinct rows, and the copies are expanded again at the
    end (see :func:`expand_copies`).
    """
    key = ["series_id", "instrument", "date"]
    all_cols = quotes.columns
    grouped = quotes.groupBy(*all_cols).agg(F.count(F.lit(1)).alias("_copies"))
    latest = F.max("loaded_at").over(Window.partitionBy(*key))
    codes = F.broadcast(market_codes(instruments).select("code").distinct())
    labelled = expand_copies(grouped.withColumn("_latest", latest)
                             .join(codes, grouped["instrument"] == codes["code"], "left"), "_copies", "_copy")
    reason = (F.when(F.col("code").isNull(), "unknown_instrument")
              .when(~_is_weekday(F.col("date")), "weekend")
              .when(F.col("_copy") > 1, "duplicate")
              .when(F.col("loaded_at") < F.col("_latest"), "superseded")
              .when(_missing(F.col("close")), "missing_close")
              .otherwise("accepted"))
    return labelled.select("series_id", "instrument", "date", "loaded_at", "close",
                           reason.alias("reason"))


def expand_copies(df: DataFrame, count: str, index: str, chunk: int = 100_000) -> DataFrame:
    """One row per copy, ``index`` numbering the copies 1..``count``.

    Groups of up to ``chunk`` copies expand in place.  Larger groups are first
    cut into chunk rows, which are spread over tasks before they expand, so a
    group of copies holding a large share of the data is not regenerated by
    a single task.  Only those few chunk rows are shuffled.
    """
    small = df.where(F.col(count) <= chunk).withColumn(index, F.explode(F.sequence(F.lit(1), F.col(count))))
    n_chunks = F.ceil(F.col(count) / chunk).cast("int")
    big = (df.where(F.col(count) > chunk)
           .withColumn("_chunk", F.explode(F.sequence(F.lit(0), n_chunks - 1)))
           .repartition("_chunk")
           .withColumn(index, F.explode(F.sequence(F.col("_chunk") * chunk + 1,
                                                   F.least((F.col("_chunk") + 1) * chunk, F.col(count)))))
           .drop("_chunk"))
    return small.unionByName(big)


def quote_revisions(quotes: DataFrame, instruments: DataFrame) -> DataFrame:
    """Quote keys delivered with two or more distinct closes (NULL and NaN count as values).

    Two partial aggregations: first per key and close (copies collapse
    map-side), then per key.
    """
    key = ["series_id", "instrument", "date"]
    codes = F.broadcast(market_codes(instruments).select("code").distinct())
    q = (quotes.select(*key, "close", "loaded_at")
         .where(_is_weekday(F.col("date")))
         .join(codes, F.col("instrument") == codes["code"]).drop("code"))
    per_value = (q.groupBy(*key, "close")
                 .agg(F.count(F.lit(1)).alias("n"), F.min("loaded_at").alias("first_at"),
                      F.max("loaded_at").alias("last_at")))
    return (per_value.groupBy(*key)
            .agg(F.sum("n").alias("n_rows"), F.count(F.lit(1)).alias("n_values"),
                 F.min_by("close", "first_at").alias("first_close"),
                 F.min("first_at").alias("first_loaded_at"),
                 F.max_by("close", "last_at").alias("last_close"),
                 F.max("last_at").alias("last_loaded_at"))
            .where(F.col("n_values") >= 2))
