"""Exchange advice answered from a stream of request files.

Each micro-batch drops requests already answered (an anti-join on
``request_id`` against the advice table, which also makes a replayed batch
a no-op), answers the rest against the run records in force, and appends the
answers.  Every request is answered exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratewise.operators import advice as ad
from ratewise.sources.store import TableStore
from ratewise.sources.tables import REQUESTS_SCHEMA
from ratewise.streaming.common import run_file_stream


def process_batch(store: TableStore, runs: DataFrame, batch: DataFrame) -> None:
    fresh = ad.dedupe_requests(batch)
    if store.exists("exchange_advice"):
        fresh = fresh.join(store.read("exchange_advice").select("request_id").hint("merge"), "request_id", "left_anti")
    advice = ad.exchange_advice(ad.request_validation(fresh, runs, with_advice_inputs=True))
    store.append("exchange_advice", advice.select(*ad.ADVICE_COLUMNS), key=["request_id"])


def run(spark: SparkSession, source_dir: str, runs: DataFrame, store: TableStore, checkpoint: str,
        files_per_batch: int | None = None) -> DataFrame:
    run_file_stream(spark, source_dir, REQUESTS_SCHEMA, checkpoint,
                    lambda df, bid: process_batch(store, runs, df), files_per_batch=files_per_batch)
    return store.read("exchange_advice")
