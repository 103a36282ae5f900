"""Alerts of better rates from a stream of quote files.

Each micro-batch finds the requests that its quotes alert and appends those
that have no alert yet, or one from a quote that arrived later.  Only requests
that wait while the batch's quotes arrive are looked at.  So a batch
that is handed over again, or a file delivered twice, adds nothing.  When the
stream is drained the earliest alert of each request is published.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ratewise.operators.advice import rate_alerts
from ratewise.sources.store import TableStore
from ratewise.sources.tables import QUOTES_SCHEMA
from ratewise.streaming.common import run_file_stream

#: Alerts as they were found, and one for each request.
FOUND, ALERTS = "found_alerts", "rate_alerts"


def earliest_alerts(found: DataFrame) -> DataFrame:
    """One alert per request: the quote that arrived first, then the one of the latest date."""
    order = F.struct("alerted_at", -F.unix_date("quote_date"))
    return found.groupBy("request_id").agg(F.min_by(F.struct(*found.columns), order).alias("a")).select("a.*")


def process_batch(store: TableStore, requests: DataFrame, instruments: DataFrame, batch: DataFrame) -> None:
    arrived = batch.agg(F.min("loaded_at").alias("first"), F.max("loaded_at").alias("last")).first()
    waiting = requests.where((F.col("requested_at") < F.lit(arrived["last"]).cast("timestamp_ntz"))
                             & (F.col("travel_date") >= F.to_date(F.lit(arrived["first"]).cast("timestamp_ntz"))))
    alerts = rate_alerts(batch, waiting, instruments)
    if store.exists(FOUND):
        known = earliest_alerts(store.read(FOUND)).select("request_id", F.col("alerted_at").alias("_at"),
                                                          F.col("quote_date").alias("_date"))
        later = (F.col("alerted_at") > F.col("_at")) | (
            (F.col("alerted_at") == F.col("_at")) & (F.col("quote_date") <= F.col("_date")))
        alerts = (alerts.join(known, "request_id", "left").where(F.col("_at").isNull() | ~later)
                  .drop("_at", "_date"))
    store.append(FOUND, alerts)


def run(spark: SparkSession, source_dir: str, requests: DataFrame, instruments: DataFrame, store: TableStore,
        checkpoint: str, files_per_batch: int | None = None) -> DataFrame:
    """Drain the landed quote files and publish one alert per alerted request."""
    run_file_stream(spark, source_dir, QUOTES_SCHEMA, checkpoint,
                    lambda df, _: process_batch(store, requests, instruments, df), files_per_batch=files_per_batch)
    store.replace(ALERTS, earliest_alerts(store.read(FOUND)))
    return store.read(ALERTS)
