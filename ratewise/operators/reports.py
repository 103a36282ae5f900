"""Data-quality reports over landed data and the stored table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from ratewise.catalog import MARKET_MEASURES


def late_quote_report(closes: DataFrame, stored: DataFrame, rel_tol: float = 1e-6) -> DataFrame:
    """Valid closes loaded after their day's stored row was created.

    ``closes``: ``series_id, measure, date, close, loaded_at``.  The stored
    value is the stored column named by ``measure``, picked with one ``CASE``
    after an equi-join on ``(series_id, date)`` (no unpivot of the table).
    """
    s = stored.select("series_id", "date", F.col("created_at").alias("stored_created_at"), *MARKET_MEASURES)
    j = closes.join(s, ["series_id", "date"]).where(F.col("loaded_at") > F.col("stored_created_at"))
    pick = F.lit(None).cast("double")
    for m in MARKET_MEASURES:
        pick = F.when(F.col("measure") == m, F.col(m)).otherwise(pick)
    j = j.withColumn("stored_value", pick)
    differs = F.col("stored_value").isNull() | (F.abs(F.col("stored_value") - F.col("close"))
                                                 > F.lit(rel_tol) * F.abs(F.col("close")))
    return j.select("series_id", "measure", "date", "close", "loaded_at", "stored_created_at", "stored_value",
                    F.datediff(F.to_date("loaded_at"), F.col("date")).cast("int").alias("days_late"),
                    differs.alias("differs"))


def source_coverage(panels: DataFrame, closes: DataFrame, observations: DataFrame,
                    measures: list[tuple[str, str]]) -> DataFrame:
    """Observations per panel and sourced measure, with presence counts.

    Every panel gets one row per sourced measure of the catalog (a fixed list
    expanded per panel, not a cross join), left-joined to the per-measure
    counts.
    """
    counts = (closes.select("series_id", "measure", "date")
              .unionByName(observations.select("series_id", "measure", "date"))
              .groupBy("series_id", "measure")
              .agg(F.count(F.lit(1)).alias("n_obs"), F.min("date").alias("first_date"),
                   F.max("date").alias("last_date")))
    grid = panels.select("series_id", F.explode(F.array(*[F.lit(m) for m, _ in measures])).alias("measure"))
    j = grid.join(counts, ["series_id", "measure"], "left").withColumn("n_obs", F.coalesce("n_obs", F.lit(0)))
    present = F.col("n_obs") > 0
    n_present = F.sum(present.cast("int")).over(Window.partitionBy("series_id"))
    return j.select("series_id", "measure", F.col("n_obs").cast("long"), "first_date", "last_date",
                    present.alias("present"), n_present.cast("int").alias("n_present"),
                    F.lit(len(measures)).cast("int").alias("n_expected"))


def staleness(coverage: DataFrame, as_of: str) -> DataFrame:
    """Last observation date per panel and measure and its age in days at ``as_of``."""
    as_of_date = F.to_date(F.lit(as_of).cast("timestamp_ntz"))
    return coverage.select("series_id", "measure", "last_date",
                           F.datediff(as_of_date, F.col("last_date")).cast("int").alias("days_stale"))
