"""Aligning a panel's sources into one daily table, and filling its gaps.

Everything here is a per-series computation over rows ordered by date.  A
series holds at most one row per calendar day, so a per-series window task is
bounded by the calendar however much data there is; the work spreads over
series.  Market rows and rate observations are unioned and handled by the
same windows, so filling, as-of lookup and the daily change share one
clustering by ``series_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from ratewise.catalog import MARKET_MEASURES, RATE_MEASURES, STORED_MEASURES
from ratewise.functions.dates import weekdays_between
from ratewise.functions.fill import add_fill_carries, fill_by_position, fill_kind, filled_value

_UNB = Window.unboundedPreceding
_UNF = Window.unboundedFollowing


def _pivot(long: DataFrame, value: str, names: list[str]) -> DataFrame:
    """One row per ``(series_id, date)`` with a column per name.

    A single hash aggregation with one conditional max per name; the names
    are given, so no job runs to discover them.
    """
    return (long.groupBy("series_id", "date")
            .agg(*[F.max(F.when(F.col("measure") == m, F.col(value))).alias(m) for m in names]))


def align_series(closes: DataFrame) -> DataFrame:
    """Wide market rows from valid closes ``(series_id, measure, date, close)``, unfilled."""
    return _pivot(closes, "close", MARKET_MEASURES).select("series_id", "date", *MARKET_MEASURES)


def fill_gaps(aligned: DataFrame, cols: list[str] | None = None, leading: str = "backfill") -> DataFrame:
    """Fill each measure linearly by row position; ends are carried."""
    return fill_by_position(aligned, cols or MARKET_MEASURES, keys=["series_id"], order=["date"],
                            leading=leading)


def gap_fill_audit(aligned: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Per series and measure, how many cells each filling rule supplies.

    Counts are summed per series on narrow rows and unpivoted afterwards, so
    the unpivot touches one row per series.
    """
    cols = cols or MARKET_MEASURES
    kinds = ["known", "interpolated", "forward", "backward", "unfilled"]
    carried = add_fill_carries(aligned, cols, keys=["series_id"], order=["date"])
    sums = [F.sum(F.when(fill_kind(c) == k, 1).otherwise(0)).alias(f"{c}__{k}") for c in cols for k in kinds]
    per_series = carried.groupBy("series_id").agg(F.count(F.lit(1)).alias("n_rows"), *sums)
    entries = F.explode(F.array(*[
        F.struct(F.lit(c).alias("measure"), *[F.col(f"{c}__{k}").cast("long").alias(f"n_{k}") for k in kinds])
        for c in cols]))
    return (per_series.select("series_id", "n_rows", entries.alias("e"))
            .select("series_id", "e.measure", "n_rows", *[f"e.n_{k}" for k in kinds]))


def panel_completeness(aligned: DataFrame) -> DataFrame:
    """Per series and year: weekdays in span, market days, full days and missing cells."""
    series = Window.partitionBy("series_id")
    present = sum(F.col(c).isNotNull().cast("int") for c in MARKET_MEASURES)
    rows = (aligned
            .withColumn("_first", F.min("date").over(series))
            .withColumn("_last", F.max("date").over(series))
            .withColumn("year", F.year("date"))
            .withColumn("_present", present))
    per_year = rows.groupBy("series_id", "year").agg(
        F.first("_first").alias("_first"), F.first("_last").alias("_last"),
        F.count(F.lit(1)).alias("market_days"),
        F.sum((F.col("_present") == len(MARKET_MEASURES)).cast("long")).alias("full_days"),
        F.sum(F.col("usd_krw").isNull().cast("long")).alias("target_missing"),
        F.sum(len(MARKET_MEASURES) - F.col("_present")).cast("long").alias("cells_missing"))
    lo = F.greatest(F.col("_first"), F.make_date(F.col("year"), F.lit(1), F.lit(1)))
    hi = F.least(F.col("_last"), F.make_date(F.col("year"), F.lit(12), F.lit(31)))
    return per_year.select("series_id", "year", weekdays_between(lo, hi).alias("weekdays"),
                           "market_days", "full_days", "target_missing", "cells_missing")


def _observation_rows(observations: DataFrame) -> DataFrame:
    """Rate observations ``(series_id, measure, date, value)`` as wide rows."""
    return _pivot(observations, "value", RATE_MEASURES)


def _with_rates_asof(df: DataFrame) -> DataFrame:
    """As-of rates on a union of observation rows (``_kind`` 0) and target rows (``_kind`` 1).

    Observations sort before target rows of the same date, so a same-day
    observation is in force.  A day before a measure's first observation
    takes that first observation.
    """
    w = Window.partitionBy("series_id").orderBy("date", "_kind")
    fwd = w.rowsBetween(_UNB, Window.currentRow)
    whole = w.rowsBetween(_UNB, _UNF)
    return df.select(*[c for c in df.columns if c not in RATE_MEASURES], *[
        F.coalesce(F.last(m, ignorenulls=True).over(fwd), F.first(m, ignorenulls=True).over(whole)).alias(m)
        for m in RATE_MEASURES])


def daily_rates_asof(closes: DataFrame, observations: DataFrame, lookback: bool = True) -> DataFrame:
    """Every calendar day from a panel's first to last valid quote, with the rates in force.

    With ``lookback=False`` observations dated before the panel's first day
    are ignored, as a reindex-then-fill over the range would (a monthly value
    published before the range is then lost and the first day takes the
    first observation inside the range).
    """
    span = closes.groupBy("series_id").agg(F.min("date").alias("lo"), F.max("date").alias("hi"))
    calendar = (span.select("series_id", F.explode(F.sequence("lo", "hi")).alias("date"))
                .withColumn("_kind", F.lit(1)))
    if not lookback:
        observations = (observations.join(span.select("series_id", "lo"), "series_id")
                        .where(F.col("date") >= F.col("lo")).drop("lo"))
    obs = _observation_rows(observations).withColumn("_kind", F.lit(0))
    unioned = calendar.unionByName(obs, allowMissingColumns=True)
    out = _with_rates_asof(unioned).where(F.col("_kind") == 1)
    return out.select("series_id", "date", *RATE_MEASURES,
                      (F.col("us_rate") - F.col("kr_rate")).alias("ird"))


def integrate_panel(closes: DataFrame, observations: DataFrame, *, keep_incomplete: bool = False) -> DataFrame:
    """The gap-free daily table of the 15 stored measures, one row per market day.

    Market days are the dates with at least one valid close.  The ten market
    measures are filled by row position among market days, ``kospi_volatility``
    is the absolute daily change of the filled KOSPI in percent (0 on the
    first row and after a zero), the rates are those in force, and
    ``ird = us_rate - kr_rate``.  Rows still missing a measure are dropped
    unless ``keep_incomplete``.
    """
    market = align_series(closes).withColumn("_kind", F.lit(1))
    obs = _observation_rows(observations).withColumn("_kind", F.lit(0))
    unioned = market.unionByName(obs, allowMissingColumns=True)
    w = Window.partitionBy("series_id").orderBy("date", "_kind")
    counted = unioned.withColumn(
        "_mpos", F.when(F.col("_kind") == 1, F.sum("_kind").over(w.rowsBetween(_UNB, Window.currentRow)) - 1))
    asof = _with_rates_asof(counted)
    carried = add_fill_carries(asof, MARKET_MEASURES, keys=["series_id"], order=["date", "_kind"],
                               position="_mpos")
    filled = carried.where(F.col("_kind") == 1).select(
        "series_id", "date",
        *[filled_value(c, "_mpos", "backfill").alias(c) for c in MARKET_MEASURES],
        *RATE_MEASURES)
    prev_kospi = F.lag("kospi_index").over(Window.partitionBy("series_id").orderBy("date"))
    vol = F.coalesce(F.abs(F.try_divide(F.col("kospi_index"), prev_kospi) - 1) * 100, F.lit(0.0))
    out = (filled.withColumn("kospi_volatility", vol)
           .withColumn("ird", F.col("us_rate") - F.col("kr_rate"))
           .select("series_id", "date", *STORED_MEASURES))
    return out if keep_incomplete else out.dropna(how="any", subset=STORED_MEASURES)


def missing_measures(closes: DataFrame, observations: DataFrame, panels: DataFrame | None = None) -> DataFrame:
    """Panels that lack a whole measure, which drops all their rows.

    With ``panels``, one without any valid quote or rate is reported too, as missing every measure.

    Returns ``series_id, missing`` (array of measure names, stored order).
    """
    seen = (closes.select("series_id", "measure").unionByName(observations.select("series_id", "measure"))
            .groupBy("series_id").agg(F.collect_set("measure").alias("seen")))
    if panels is not None:
        seen = (panels.select("series_id").join(seen, "series_id", "left")
                .withColumn("seen", F.coalesce("seen", F.array().cast("array<string>"))))
    wanted = F.array(*[F.lit(m) for m in MARKET_MEASURES + RATE_MEASURES])
    return (seen.select("series_id", F.array_except(wanted, F.col("seen")).alias("missing"))
            .where(F.size("missing") > 0))
