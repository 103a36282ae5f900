"""The stored daily panel kept current from quote and rate file streams.

Every landed row counts.  A micro-batch lands its rows, rebuilds the panels
it touches from *all* their landed quotes and rates, and merges the rebuilt
rows into the stored table (measures replaced, ``created_at`` kept,
``updated_at`` moved only where a measure changed).  Keys that a batch inserts
are listed, and one that a later revision ends is taken out again; keys stored
before the stream began always stay.  The last batch touching
a panel sees all of its rows, so when the streams are drained each panel
equals a full rebuild where the rebuild has the key and keeps its stored
rows elsewhere; late quotes and revisions therefore reach old dates.
Replaying a batch merges identical rows and changes nothing.

A batch recomputes only what it can change (:func:`recompute_bounds`): rows
dated after the earliest value it can affect, from the history those rows
depend on, so a micro-batch of recent quotes does not recompute years of
history.  Panels where no such bound exists are recomputed whole.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F

from ratewise.catalog import MARKET_MEASURES
from ratewise.operators import panel_store as ps
from ratewise.plans.refresh import integrated_panels
from ratewise.sources.quotes import quote_scan
from ratewise.sources.rates import rate_scan
from ratewise.sources.store import TableStore
from ratewise.sources.tables import QUOTES_SCHEMA, RATES_SCHEMA, STORED_SCHEMA
from ratewise.streaming.common import land_batch, run_file_stream

TABLE = "macro_daily"

#: The keys that the stream has inserted into the table.
INSERTED = "inserted_keys"
KEY = ["series_id", "date"]


def _landed(store: TableStore, name: str, schema) -> DataFrame:
    if store.exists(name):
        return store.read(name).drop("_batch")
    return store.spark.createDataFrame([], schema)


def recompute_bounds(closes: DataFrame, observations: DataFrame, batch: DataFrame, kind: str) -> DataFrame:
    """Per touched panel, the dates to recompute: ``series_id, after, history_from``.

    The batch can change values only after ``after``: the earliest of the
    market measures' last known values before the batch's first quote date,
    or the day before its first rate observation.  Rows after ``after``
    depend only on market rows from ``history_from`` on, the earliest of the
    measures' last known values at or before ``after``, and on the rate
    observations (always kept).  Both are NULL when a measure has no such
    known value or a new observation precedes the first of its measure; the
    panel is then recomputed whole.
    """
    first = batch.groupBy("series_id").agg(F.min("date").alias("_first"))
    if kind == "quotes":
        prior = (closes.join(first, "series_id").where(F.col("date") < F.col("_first"))
                 .groupBy("series_id", "measure").agg(F.max("date").alias("_c")))
        after = (prior.groupBy("series_id").agg(F.min("_c").alias("after"), F.count(F.lit(1)).alias("_n"))
                 .where(F.col("_n") == len(MARKET_MEASURES)).select("series_id", "after"))
    else:
        earliest = observations.groupBy("series_id", "measure").agg(F.min("date").alias("_e"))
        before_all = (earliest.join(first, "series_id").where(F.col("_first") <= F.col("_e"))
                      .select("series_id").distinct())
        after = (first.join(before_all, "series_id", "left_anti")
                 .select("series_id", F.date_sub("_first", 1).alias("after")))
    known = (closes.join(after, "series_id").where(F.col("date") <= F.col("after"))
             .groupBy("series_id", "measure").agg(F.max("date").alias("_k")))
    hist = (known.groupBy("series_id").agg(F.min("_k").alias("history_from"), F.count(F.lit(1)).alias("_n"))
            .where(F.col("_n") == len(MARKET_MEASURES)).select("series_id", "history_from"))
    return (first.select("series_id").join(after, "series_id", "left").join(hist, "series_id", "left")
            .select("series_id", F.when(F.col("history_from").isNotNull(), F.col("after")).alias("after"),
                    "history_from"))


def merge_rebuilt(store: TableStore, rebuilt: DataFrame, ranges: DataFrame, now) -> None:
    """Merge rebuilt rows, and take out the keys of the stream that the rebuild no longer has.

    ``ranges`` has each rebuilt panel with the date ``after`` which it was
    rebuilt, NULL for all dates.
    """
    rebuilt = rebuilt.persist()
    store.ensure(TABLE, STORED_SCHEMA)
    store.append(INSERTED, rebuilt.select(*KEY).join(store.read(TABLE).select(*KEY), KEY, "left_anti"), key=KEY)
    ps.merge_into_store(store, TABLE, rebuilt, now)
    ended = (store.read(INSERTED).join(ranges.select("series_id", "after"), "series_id")
             .where(F.col("after").isNull() | (F.col("date") > F.col("after"))).select(*KEY)
             .join(rebuilt.select(*KEY), KEY, "left_anti"))
    ps.delete_from_store(store, TABLE, ended)
    rebuilt.unpersist()


def process_batch(store: TableStore, instruments: DataFrame, kind: str, batch: DataFrame, batch_id: int,
                  now: str | None = None, bounded: bool = True) -> None:
    """Land a micro-batch and merge the panel rows it changes.

    Landing happens once per batch id and merging the same rows again changes
    nothing, so a batch that was stopped between the two is finished when the
    stream hands it over again.
    """
    land_batch(store, f"landed_{kind}", batch, batch_id)
    if not (store.exists("landed_quotes") and store.exists("landed_rates")):
        return  # no panel has rows without both; the first batch of the other kind rebuilds from all that landed
    touched = batch.select("series_id").distinct()
    quotes = _landed(store, "landed_quotes", QUOTES_SCHEMA)
    rates = _landed(store, "landed_rates", RATES_SCHEMA)
    stamp = now or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None).isoformat()
    if not bounded:
        rebuilt = integrated_panels(quotes, rates, instruments, series=touched)
        merge_rebuilt(store, rebuilt, touched.withColumn("after", F.lit(None).cast("date")), F.lit(stamp).cast("timestamp_ntz"))
        return
    closes = quote_scan(quotes.join(touched, "series_id", "left_semi"), instruments)
    obs = rate_scan(rates.join(touched, "series_id", "left_semi"), instruments)
    bounds = recompute_bounds(closes, obs, batch, kind).persist()
    trimmed = (quotes.join(bounds, "series_id")
               .where(F.col("history_from").isNull() | (F.col("date") >= F.col("history_from")))
               .drop("after", "history_from"))
    rebuilt = (integrated_panels(trimmed, rates, instruments, series=touched)
               .join(bounds, "series_id")
               .where(F.col("after").isNull() | (F.col("date") > F.col("after")))
               .drop("after", "history_from"))
    merge_rebuilt(store, rebuilt, bounds, F.lit(stamp).cast("timestamp_ntz"))
    bounds.unpersist()


def run(spark: SparkSession, quotes_dir: str, rates_dir: str, instruments: DataFrame, store: TableStore,
        checkpoint_root: str, files_per_batch: int | None = None, bounded: bool = True) -> DataFrame:
    """Drain both landing folders (quotes, then rates) into the stored table; return it."""
    store.ensure(TABLE, STORED_SCHEMA)
    for kind, source, schema in (("quotes", quotes_dir, QUOTES_SCHEMA), ("rates", rates_dir, RATES_SCHEMA)):
        run_file_stream(spark, source, schema, f"{checkpoint_root}/{kind}",
                        lambda df, bid, k=kind: process_batch(store, instruments, k, df, bid, bounded=bounded),
                        files_per_batch=files_per_batch)
    return store.read(TABLE)
