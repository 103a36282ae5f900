"""Quote quarantine maintained from a file stream.

A quote's label depends only on rows of its own key ``(series_id, instrument,
date)`` (copies and later deliveries share the key), so each micro-batch
relabels just the keys it touches: their landed rows are read back and
labelled by :func:`ratewise.sources.quotes.quote_quarantine`, and the result
is appended with the batch id.  The current labels are, per key, those of the
latest batch that touched it (merge on read).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from ratewise.sources.quotes import quote_quarantine
from ratewise.sources.store import TableStore
from ratewise.sources.tables import QUOTES_SCHEMA
from ratewise.streaming.common import land_batch, run_file_stream

KEY = ["series_id", "instrument", "date"]


def process_batch(store: TableStore, instruments: DataFrame, batch: DataFrame, batch_id: int) -> None:
    """Land a micro-batch and label the keys it touches.

    Each step is done once per batch id, so a batch that was stopped between
    them is finished when the stream hands it over again.
    """
    land_batch(store, "landed_quotes", batch, batch_id)
    touched = batch.select(*KEY).distinct()
    rows = store.read("landed_quotes").join(touched, KEY, "left_semi").drop("_batch")
    labels = quote_quarantine(rows, instruments).withColumn("_batch", F.lit(batch_id).cast("long"))
    store.append("quote_labels", labels, key=["_batch"])


def current_labels(store: TableStore) -> DataFrame:
    """Every landed quote with its current reason."""
    labels = store.read("quote_labels")
    latest = F.max("_batch").over(Window.partitionBy(*KEY))
    return labels.withColumn("_latest", latest).where(F.col("_batch") == F.col("_latest")).drop("_batch", "_latest")


def publish(store: TableStore) -> None:
    """Write the clean table and the quarantine table from the current labels."""
    labels = current_labels(store)
    store.replace("clean_quotes", labels.where(F.col("reason") == "accepted"))
    store.replace("quote_quarantine", labels.where(F.col("reason") != "accepted"))


def run(spark: SparkSession, source_dir: str, instruments: DataFrame, store: TableStore, checkpoint: str,
        files_per_batch: int | None = None) -> DataFrame:
    """Drain the landed quote files, maintain the labels, publish both tables; return the labels."""
    run_file_stream(spark, source_dir, QUOTES_SCHEMA, checkpoint,
                    lambda df, bid: process_batch(store, instruments, df, bid), files_per_batch=files_per_batch)
    publish(store)
    return store.read("clean_quotes").unionByName(store.read("quote_quarantine"))
