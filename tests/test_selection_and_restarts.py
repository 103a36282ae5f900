"""The forecaster is chosen on validation loss, and streams finish a batch that was stopped half way."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from ratewise.models import pooled
from ratewise.operators import panel_store
from ratewise.plans.refresh import integrated_panels
from ratewise.session import scratch_path
from ratewise.sources.store import TableStore
from ratewise.sources.tables import read_table
from ratewise.streaming import quarantine, refresh
from ratewise.streaming.common import land_batch


def test_regularisation_is_chosen_on_validation_loss(spark):
    rng = np.random.default_rng(0)
    x = rng.random((260, 150))
    y = 0.4 + 0.05 * (x[:, :5].sum(axis=1) - 2.5) + 0.05 * rng.normal(size=260)
    split = ["train"] * 170 + ["validation"] * 60 + ["test"] * 30
    rows = [(a.tolist(), float(b), s) for a, b, s in zip(x, y, split)]
    samples = spark.createDataFrame(rows, "x array<double>, label double, split string")
    fit = pooled.fit_huber_irls(samples)
    losses = [row[2] for row in fit.history]
    assert len(losses) >= len(pooled.STRENGTHS)
    assert losses[fit.best_round] == min(losses) < losses[0]
    mean = float(np.mean(y[:170]))
    scored = pooled.predict(fit.model, samples.where("split = 'validation'"))
    model, constant = scored.agg(F.avg(F.pow(F.col("label") - F.col("predicted_label"), 2)),
                                 F.avg(F.pow(F.col("label") - mean, 2))).first()
    assert model < constant


@pytest.fixture(scope="module")
def few_quotes(spark, sf001):
    return read_table(spark, sf001, "quotes").where("date >= '2026-01-01'").cache()


def test_quarantine_finishes_a_batch_stopped_after_landing(spark, sf001, few_quotes):
    instruments = read_table(spark, sf001, "instruments")
    store = TableStore(spark, scratch_path(spark, "stopped-quarantine"))
    land_batch(store, "landed_quotes", few_quotes, 0)
    for _ in range(2):
        quarantine.process_batch(store, instruments, few_quotes, 0)
    assert quarantine.current_labels(store).count() == few_quotes.count()


def test_refresh_finishes_a_batch_stopped_after_landing(spark, sf001, few_quotes):
    instruments, rates = read_table(spark, sf001, "instruments"), read_table(spark, sf001, "rates")
    tables = []
    for stopped in (False, True):
        store = TableStore(spark, scratch_path(spark, "stopped-refresh"))
        refresh.process_batch(store, instruments, "rates", rates, 0, now="2020-01-01T00:00:00")
        if stopped:
            land_batch(store, "landed_quotes", few_quotes, 0)
        refresh.process_batch(store, instruments, "quotes", few_quotes, 0, now="2027-01-01T00:00:00")
        tables.append(store.read("macro_daily").cache())
    assert tables[0].count() > 0
    assert tables[0].exceptAll(tables[1]).count() == tables[1].exceptAll(tables[0]).count() == 0


def test_every_strength_is_tried_when_patience_runs_out(spark):
    rows = [([float(i % 7), float(i % 5)], i % 7 + 9.0 * (i % 11 == 0),
             "train" if i % 4 else "validation")
            for i in range(80)]
    samples = spark.createDataFrame(rows, "x array<double>, label double, split string")
    fit = pooled.fit_huber_irls(samples, delta=0.01, reg_params=(10.0, 1.0, 0.1), patience=1, max_rounds=60)
    assert sum(change is None for *_, change in fit.history) == 3


def test_a_day_that_a_revision_ends_leaves_the_streamed_table(spark, sf001, few_quotes):
    """Made-up revisions: the closes of two days are withdrawn, one stored before the stream began, one not."""
    instruments, rates = read_table(spark, sf001, "instruments"), read_table(spark, sf001, "rates")
    series, days = "pn-00-0000", ["2026-11-04", "2026-12-02"]
    own = few_quotes.where(F.col("series_id") == series).cache()
    withdrawn = (own.where(F.col("date").cast("string").isin(days)).withColumn("close", F.lit(None).cast("double"))
                 .withColumn("loaded_at", F.lit("2027-06-01T00:00:00").cast("timestamp_ntz")))
    store = TableStore(spark, scratch_path(spark, "ended-days"))
    stored = read_table(spark, sf001, "macro_daily").where((F.col("series_id") == series) & (F.col("date") <= "2026-11-04"))
    panel_store.write_panel_table(store, "macro_daily", stored)
    refresh.process_batch(store, instruments, "rates", rates.where(F.col("series_id") == series), 0)
    refresh.process_batch(store, instruments, "quotes", own, 0)
    assert store.read("macro_daily").where(F.col("date").cast("string").isin(days)).count() == 2
    refresh.process_batch(store, instruments, "quotes", withdrawn, 1)
    rebuilt = integrated_panels(own.union(withdrawn), rates.where(F.col("series_id") == series), instruments)
    found = {r["date"]: r["usd_krw"] for r in store.read("macro_daily").collect()}
    expected = {r["date"]: r["usd_krw"] for r in rebuilt.collect()}
    kept = {r["date"] for r in stored.collect()}
    assert set(found) == set(expected) | kept
    assert sum(str(d) in days for d in found) == 1
    assert all(found[d] == pytest.approx(v) for d, v in expected.items())


def test_quotes_without_rates_are_landed_and_nothing_is_computed(spark, sf001, few_quotes):
    instruments, rates = read_table(spark, sf001, "instruments"), read_table(spark, sf001, "rates")
    store = TableStore(spark, scratch_path(spark, "quotes-first"))
    refresh.process_batch(store, instruments, "quotes", few_quotes, 0)
    assert store.read("landed_quotes").count() == few_quotes.count() and not store.exists(refresh.INSERTED)
    refresh.process_batch(store, instruments, "rates", rates, 0)
    columns = ["series_id", "date", "usd_krw", "us_rate"]
    rebuilt, found = integrated_panels(few_quotes, rates, instruments).select(*columns), store.read("macro_daily").select(*columns)
    assert found.count() > 0
    assert found.exceptAll(rebuilt).count() == rebuilt.exceptAll(found).count() == 0
