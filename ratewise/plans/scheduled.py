"""One scheduled run: refresh the stored panels, rebuild the features, retrain, test and publish, then report.

Every step writes before the next one reads.  Running again with the same
inputs finds the dates stored and the run records published, and adds neither
again, so a run that stopped half way is simply repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from ratewise.catalog import WINDOW_SIZE
from ratewise.operators import panel_store as ps
from ratewise.plans import backtest as bt
from ratewise.plans import refresh as rf
from ratewise.sources.store import TableStore
from ratewise.sources.tables import STORED_SCHEMA

TABLE = "macro_daily"


def scheduled_run(store: TableStore, panels: DataFrame, quotes: DataFrame, rates: DataFrame, instruments: DataFrame,
                  as_of: str, trained_date: str, **fit_args) -> DataFrame:
    """Run all steps on table ``macro_daily`` of ``store``; one row per panel says what became of it.

    ``rows_added`` and ``last_date`` describe the stored table, ``feature_rows``
    and ``test_samples`` the training data.  ``status`` is ``published`` for
    panels with a new run record (``run_id``, ``rmse``, ``r2_score``, and as
    ``rmse_unchanged`` the error of an unchanged price), ``too_short`` for
    others with stored rows, and ``no_data`` for the rest.
    """
    store.ensure(TABLE, STORED_SCHEMA)
    before = ps.table_status(store.read(TABLE)).select("series_id", F.col("rows").alias("rows_before"))
    rf.refresh(store, TABLE, panels, quotes, rates, instruments, as_of, report={})
    stored = store.read(TABLE)
    bt.write_feature_table(store, stored)
    sizes = store.read("feature_table").groupBy("series_id").agg(F.count("*").alias("feature_rows"))
    report = (panels.select("series_id").join(ps.table_status(stored).drop("first_date"), "series_id", "left")
              .join(before, "series_id", "left").join(sizes, "series_id", "left"))
    if sizes.where(F.col("feature_rows") > WINDOW_SIZE + 1).isEmpty():  # no panel has a sample to train on
        tested = store.spark.createDataFrame([], "series_id string, test_samples long, rmse_unchanged double, run_id string, "
                                                 "rmse double, r2_score double")
    else:
        records = bt.backtest_features(store, stored, trained_date, **fit_args)
        new = records.where(F.col("trained_date") == F.lit(trained_date).cast("timestamp_ntz"))
        tested = (store.read("test_predictions").groupBy("series_id")
                  .agg(F.count("*").alias("test_samples"),
                       F.sqrt(F.avg((F.col("actual_price") - F.col("base_price")) ** 2)).alias("rmse_unchanged"))
                  .join(new.select("series_id", "run_id", "rmse", "r2_score"), "series_id"))
    count = {c: F.coalesce(c, F.lit(0)).cast("long") for c in ("rows", "rows_before", "feature_rows", "test_samples")}
    return report.join(tested, "series_id", "left").select(
        "series_id", (count["rows"] - count["rows_before"]).alias("rows_added"), "last_date",
        count["feature_rows"].alias("feature_rows"), count["test_samples"].alias("test_samples"),
        F.when(F.col("test_samples") > 0, "published").when(F.col("rows") > 0, "too_short").otherwise("no_data").alias("status"),
        "run_id", "rmse", "r2_score", "rmse_unchanged")
