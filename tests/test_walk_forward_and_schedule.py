"""Retraining without leaks, the scheduled run, one-pass fits and per-panel scores."""

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import functions as F

from ratewise.jobs import models as jobs
from ratewise.models import per_series, pooled, sequence
from ratewise.operators import features as ft
from ratewise.plans import backtest as bt
from ratewise.plans import walk_forward as wf
from ratewise.session import scratch_path
from ratewise.sources.store import TableStore
from ratewise.sources.tables import read_table


def test_ridge_from_sums_equals_mllib(spark):
    rng = np.random.default_rng(4)
    x = rng.random((300, 12)) * rng.random(12)
    x[:, 3] = 0.5
    y = x @ rng.normal(size=12) + 0.2 + 0.1 * rng.normal(size=300)
    data = spark.createDataFrame([(a.tolist(), float(b), "train") for a, b in zip(x, y)], "x array<double>, label double, split string")
    sums = pooled.sums_of_products(data)["train"]
    for strength in pooled.STRENGTHS:
        own = pooled.ridge(sums, strength)
        model = LinearRegression(solver="normal", regParam=strength, elasticNetParam=0.0).fit(
            data.select(array_to_vector("x").alias("features"), "label"))
        assert own.coefficients == pytest.approx(model.coefficients.toArray(), abs=1e-7)
        assert own.intercept == pytest.approx(model.intercept, abs=1e-7)


def test_panels_are_scored_by_their_own_models(spark):
    rng = np.random.default_rng(5)
    rows = [(s, k, rng.random(6).tolist()) for s in ("a", "b", "c") for k in range(5)]
    models = {s: (float(rng.random()), rng.normal(size=6)) for s in ("a", "b")}
    table = spark.createDataFrame([(s, i, w.tolist()) for s, (i, w) in models.items()],
                                  "series_id string, intercept double, coefficients array<double>")
    found = per_series.predict_per_series(spark.createDataFrame(rows, "series_id string, k int, x array<double>"), table)
    got = {(r["series_id"], r["k"]): r["predicted_label"] for r in found.collect()}
    assert set(got) == {(s, k) for s, k, _ in rows if s != "c"}
    for s, k, x in rows:
        if s != "c":
            assert got[s, k] == pytest.approx(models[s][0] + models[s][1] @ np.array(x))


def test_sums_come_from_few_tasks(spark):
    """Each task hands on a matrix of the same size, so their number must not follow the number of partitions."""
    many = spark.range(400).select(F.lit("train").alias("split"), F.array(F.rand(1)).alias("x"), F.rand(2).alias("label")).repartition(300)
    tasks, tracker = spark.sparkContext.defaultParallelism, spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("sums", "sums")
    try:
        pooled.losses(many, [pooled.LinearForecaster(0.0, np.zeros(1))])
        stages = {s for job in tracker.getJobIdsForGroup("sums") for s in tracker.getJobInfo(job).stageIds}
        found = [info.numTasks for s in stages if (info := tracker.getStageInfo(s))]
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert pooled.sums_of_products(many)["train"][0, 0] == 400
    assert found and sorted(found)[-1] <= max(2 * tasks, 8)


class Fitted(Exception):
    """Ends a run where the fit would begin."""


@pytest.mark.parametrize("run", ["global", "window", "quarters"])
def test_windows_are_made_when_read_and_not_kept(spark, sf001, monkeypatch, run):
    kept = []

    def fit(samples, **_):
        kept.append(samples.storageLevel)
        raise Fitted

    monkeypatch.setattr(pooled, "fit_huber_irls", fit)
    monkeypatch.setattr(wf, "fit_period", fit)
    stored, store = read_table(spark, sf001, "macro_daily"), TableStore(spark, scratch_path(spark, "kept"))
    with pytest.raises(Fitted):
        if run == "quarters":
            wf.walk_forward(spark, stored, [("2026-10-01", "2027-01-01")])
        else:
            {"global": bt.backtest_global, "window": bt.backtest_window}[run](spark, stored, store, jobs.TRAINED_DATE)
    assert not kept[0].useMemory and not kept[0].useDisk


def test_later_prices_do_not_reach_a_quarters_model(spark, sf001):
    stored = read_table(spark, sf001, "macro_daily").cache()
    changed = stored.withColumn("usd_krw", F.when(F.col("date") >= "2026-10-01", F.col("usd_krw") * (1 + F.dayofmonth("date")))
                                .otherwise(F.col("usd_krw")))
    fits = []
    for table in (stored, changed):
        samples = pooled.flat_windows(wf.period_samples(wf.dated_features(table), "2026-10-01", "2027-01-01")).cache()
        counts = {r["split"]: r["count"] for r in samples.groupBy("split").count().collect()}
        assert set(counts) == {"train", "gap", "validation", "test"}
        assert samples.where("split <> 'test' and origin_date >= '2026-09-22'").isEmpty()
        fits.append(wf.fit_period(samples, reg_params=(0.1, 1.0)))
    assert fits[0].strength == fits[1].strength
    assert fits[0].model.coefficients == pytest.approx(fits[1].model.coefficients, abs=1e-9)
    assert fits[0].model.intercept == pytest.approx(fits[1].model.intercept, abs=1e-9)


def test_walk_forward_scores_each_quarter(spark, sf001):
    stored = read_table(spark, sf001, "macro_daily")
    rows = jobs.walk_forward_evaluation_job(spark, sf001).collect()
    features = wf.dated_features(stored).toPandas().sort_values(["series_id", "date"])
    features["r"] = features.groupby("series_id").cumcount()
    expected = {}
    for start, end in zip(jobs.QUARTERS, jobs.QUARTERS[1:]):
        own = features[features.r >= 60].astype({"date": str, "known": str})
        for series, part in own.groupby("series_id"):
            train, test = part[part.known < start], part[(part.date >= start) & (part.date < end)]
            if len(train) and len(test):
                change = test.usd_krw * (np.exp(test.target_return) - 1)
                expected[series, start] = (len(train), len(test), float(np.sqrt((change ** 2).mean())))
    assert len(rows) == len(expected) > 0
    for r in rows:
        n_train, n_test, unchanged = expected[r["series_id"], str(r["quarter_start"])]
        assert (r["n_train"], r["n_test"]) == (n_train, n_test) and r["rmse"] > 0
        assert r["rmse_unchanged"] == pytest.approx(unchanged)


def test_a_scheduled_run_can_be_repeated(spark, sf001):
    store = TableStore(spark, scratch_path(spark, "scheduled-test"))
    first = {r["series_id"]: r for r in jobs.scheduled_forecast_run_job(spark, sf001, store=store).collect()}
    size, records = store.read("macro_daily").count(), store.read("run_records").count()
    again = {r["series_id"]: r for r in jobs.scheduled_forecast_run_job(spark, sf001, store=store).collect()}
    panels = {r["series_id"] for r in read_table(spark, sf001, "panels").collect()}
    assert set(first) == set(again) == panels
    assert size == read_table(spark, sf001, "macro_daily").count() + sum(r["rows_added"] for r in first.values())
    assert sum(r["rows_added"] for r in first.values()) > 0 == sum(r["rows_added"] for r in again.values())
    assert (store.read("macro_daily").count(), store.read("run_records").count()) == (size, records)
    assert records == sum(r["status"] == "published" for r in first.values()) > 0
    for series, r in first.items():
        assert (r["status"] == "no_data") == (r["last_date"] is None) and (r["run_id"] is None) == (r["status"] != "published")
        assert (again[series]["status"], again[series]["run_id"]) == (r["status"], r["run_id"])


def test_a_run_without_any_data_reports_every_panel(spark, sf001):
    panels, quotes, rates, instruments = (read_table(spark, sf001, n) for n in ("panels", "quotes", "rates", "instruments"))
    store = TableStore(spark, scratch_path(spark, "scheduled-empty"))
    found = jobs.scheduled.scheduled_run(store, panels, quotes.limit(0), rates.limit(0), instruments, "2027-01-01T00:00:00", jobs.TRAINED_DATE)
    assert {(r["status"], r["rows_added"], r["test_samples"]) for r in found.collect()} == {("no_data", 0, 0)}


def test_given_network_weights_score_a_window(spark, sf001):
    """One window step by step, with plain loops over the rows of the weight table."""
    table = read_table(spark, sf001, "network_weights")
    t = {}
    for r in table.orderBy("row").collect():
        t.setdefault(r["tensor"], []).append(np.array(r["values"]))
    window = np.random.default_rng(6).random((60, 28))

    def layer(steps, name):
        kernel, recurrent, bias = (np.array(t[f"{name}_{k}"]) for k in ("kernel", "recurrent", "bias"))
        units = len(recurrent)
        h, c, out = np.zeros(units), np.zeros(units), []
        for x in steps:
            i, f, g, o = np.split(x @ kernel + h @ recurrent + bias[0], 4)
            c = c / (1 + np.exp(-f)) + np.tanh(g) / (1 + np.exp(-i))
            h = np.tanh(c) / (1 + np.exp(-o))
            out.append(h)
        return np.array(out)

    def norm(x, k):
        mean, variance, gamma, beta = (t[f"norm{k}_{n}"][0] for n in ("mean", "variance", "gamma", "beta"))
        return (x - mean) / np.sqrt(variance + 1e-3) * gamma + beta

    first = norm(np.hstack([layer(window, "lstm1_forward"), layer(window[::-1], "lstm1_backward")[::-1]]), 1)
    last = norm(np.hstack([layer(first, "lstm2_forward")[-1], layer(first[::-1], "lstm2_backward")[-1]]), 2)
    dense = np.maximum(last @ np.array(t["dense1_kernel"]) + t["dense1_bias"][0], 0)
    expected = (dense @ np.array(t["dense2_kernel"]) + t["dense2_bias"][0])[0]
    samples = spark.createDataFrame([(1, window.tolist())], "k int, window array<array<double>>")
    assert sequence.score_windows(spark, samples, sequence.read_weights(table)).first()["score"] == pytest.approx(expected)


def test_next_week_uses_the_stored_statistics(spark, sf001):
    found = jobs.next_week_forecast_job(spark, sf001).collect()
    features = ft.build_feature_table(read_table(spark, sf001, "macro_daily"), keep_unlabelled=True).toPandas()
    sizes = features.groupby("series_id").size()
    assert len(found) == 7 * (sizes >= 67).sum() > 0
    for series, own in features.sort_values("date").groupby("series_id"):
        steps = sorted((r["step"], str(r["origin_date"]), r["base_price"]) for r in found if r["series_id"] == series)
        if len(own) >= 67:
            last = own.tail(7)
            assert steps == [(k + 1, str(d), p) for k, (d, p) in enumerate(zip(last.date, last.usd_krw))]
