"""The daily panel as it was known at the time, for back-tests that see no later revision.

Every delivery of a value is a version of its key.  A version is known from
the first day whose reading time follows its arrival, until a later version
replaces it.  A day's row then holds, per measure, the newest value known on
that day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from ratewise.catalog import MARKET_MEASURES, RATE_MEASURES, STORED_MEASURES, market_codes, rate_codes

_KEY = ["series_id", "measure", "date"]


def known_versions(rows: DataFrame, days_to_read: int = 2) -> DataFrame:
    """Present values with the days on which they are known: ``series_id, measure, date, value, known, gone``.

    ``rows`` has ``series_id, measure, date, value, version, loaded_at``; the
    greatest ``version`` that has arrived counts.  A day is read at the start of
    the day ``days_to_read`` later.  ``gone`` is the day from which the key has
    no value, as a later version lacks one, or null.
    """
    known = F.greatest("date", F.date_sub(F.to_date("loaded_at"), days_to_read - 1))
    by_day = (rows.withColumn("known", known).groupBy(*_KEY, "known")
              .agg(F.max("version").alias("version"), F.max_by("value", "version").alias("value"))
              .repartition("series_id"))  # all steps that follow keep to one series
    versions = Window.partitionBy(*_KEY).orderBy("known")
    earlier = F.max("version").over(versions.rowsBetween(Window.unboundedPreceding, -1))
    missing = F.col("value").isNull() | F.isnan("value")
    return (by_day.withColumn("_earlier", earlier)
            .where(F.col("_earlier").isNull() | (F.col("version") > F.col("_earlier")))
            .withColumn("gone", F.min(F.when(missing, F.col("known"))).over(
                versions.rowsBetween(1, Window.unboundedFollowing)))
            .where(~missing).select(*_KEY, "value", "known", "gone"))


def _versions_of_measures(quotes: DataFrame, rates: DataFrame, instruments: DataFrame) -> DataFrame:
    """Deliveries of active market quotes on weekdays and of rates, under the names of their measures."""
    market = (quotes.where(F.dayofweek("date").between(2, 6))
              .join(F.broadcast(market_codes(instruments)), F.col("instrument") == F.col("code"))
              .select(*_KEY, F.col("close").alias("value"), F.col("loaded_at").cast("timestamp_ntz").alias("version"),
                      "loaded_at"))
    other = (rates.join(F.broadcast(rate_codes(instruments)), F.col("indicator") == F.col("code"))
             .select(*_KEY, "value", F.col("realtime_start").cast("timestamp_ntz").alias("version"), "loaded_at"))
    return market.unionByName(other)


def panel_as_known(quotes: DataFrame, rates: DataFrame, instruments: DataFrame) -> DataFrame:
    """One row per series and day with a market close, of the values known when that day was read.

    Each measure holds its value with the greatest date up to the day, or null;
    nothing is interpolated.  ``kospi_volatility`` is the absolute change from
    the series' row before, in percent, 0 where there is none to compare.

    Values that stay are found by a running maximum over the days on which they
    became known.  The few that a later delivery takes back are listed for each
    day they held, until a value of the month that follows takes over.
    """
    versions = known_versions(_versions_of_measures(quotes, rates, instruments))
    stays = F.col("gone").isNull()
    month_ahead = Window.partitionBy("series_id", "measure").orderBy(F.unix_date("date")).rangeBetween(1, 31)
    follower = F.min(F.when(stays, F.col("known"))).over(month_ahead)
    marked = versions.withColumn("_last", F.date_sub(F.least("gone", follower), 1))
    held = F.when(stays, F.array("known")).when(F.col("_last") >= F.col("known"), F.sequence("known", "_last"))
    newest = F.struct("date", "known", "value")
    days = marked.select("series_id", "measure", F.explode(held).alias("day"), stays.alias("stays"), newest.alias("v"),
                         (F.col("measure").isin(MARKET_MEASURES) & (F.col("date") == F.col("known"))).alias("opens"))
    names = MARKET_MEASURES + RATE_MEASURES

    def of(measure: str, kept: bool) -> Column:
        return F.max(F.when((F.col("measure") == measure) & (F.col("stays") == kept), F.col("v")))

    wide = days.groupBy("series_id", "day").agg(
        F.max(F.col("opens") & (F.col("v.date") == F.col("day"))).alias("_is_row"),
        *[of(m, kept).alias(f"{m}_{kept}") for m in names for kept in (True, False)])
    so_far = Window.partitionBy("series_id").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = (wide.select("series_id", F.col("day").alias("date"), "_is_row",
                        *[F.greatest(F.max(f"{m}_True").over(so_far), F.col(f"{m}_False"))["value"].alias(m) for m in names])
            .where("_is_row"))
    before = F.lag("kospi_index").over(Window.partitionBy("series_id").orderBy("date"))
    change = F.abs(F.try_divide(F.col("kospi_index"), before) - 1) * 100
    return (rows.withColumn("kospi_volatility", F.coalesce(change, F.lit(0.0)))
            .withColumn("ird", F.col("us_rate") - F.col("kr_rate")).select("series_id", "date", *STORED_MEASURES))
