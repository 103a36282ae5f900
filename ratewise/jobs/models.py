"""Jobs that fit, store and score the forecasters and run the back-tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ratewise.models import per_series, pooled, sequence
from ratewise.operators import features as ft
from ratewise.operators import panel_store as ps
from ratewise.operators import samples as sp
from ratewise.plans import backtest as bt
from ratewise.plans import scheduled, walk_forward
from ratewise.session import scratch_path, tune_for_wide_plans
from ratewise.sources.store import TableStore
from ratewise.sources.tables import read_table

#: First days of the quarters that the walk-forward evaluation scores, and the day after the last.
QUARTERS = ("2026-01-01", "2026-04-01", "2026-07-01", "2026-10-01", "2027-01-01")

TRAINED_DATE = "2027-01-01T03:00:00"


def _stored(spark: SparkSession, data_dir: str) -> DataFrame:
    tune_for_wide_plans(spark)
    return read_table(spark, data_dir, "macro_daily")


def fitted_pooled(spark: SparkSession, data_dir: str, store: TableStore):
    """Fit the pooled forecaster; store the model, its scaler statistics and the per-round losses."""
    bt.write_feature_table(store, _stored(spark, data_dir))
    features = store.read("feature_table")
    samples, fit = bt.fit_global(features)
    pooled.save(spark, fit.model, f"{store.root}/model")
    store.replace("scaler_statistics", sp.scaler_statistics(features))
    store.replace("loss_history", fit.history_frame(spark).withColumn(
        "selected", F.col("round") == fit.best_round))
    return samples, pooled.load(spark, f"{store.root}/model"), store.read("scaler_statistics")


def fit_pooled_forecaster_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one robust forecaster on all panels; score validation and test windows."""
    store = TableStore(spark, scratch_path(spark, "pooled"))
    samples, model, _ = fitted_pooled(spark, data_dir, store)
    scored = pooled.predict(model, samples.where(F.col("split").isin("validation", "test")))
    store.replace("predictions", scored.select("series_id", "origin_date", "split", "predicted_label"))
    return store.read("predictions")


def candidate_loss_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-round training and validation Huber loss of the pooled forecaster."""
    store = TableStore(spark, scratch_path(spark, "pooled"))
    fitted_pooled(spark, data_dir, store)
    return store.read("loss_history")


def score_test_windows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test windows scored by the stored forecaster, inverted to returns and prices."""
    store = TableStore(spark, scratch_path(spark, "pooled"))
    samples, model, stats = fitted_pooled(spark, data_dir, store)
    scored = bt.score_global(model, samples, stats, _stored(spark, data_dir)).drop("split")
    store.replace("test_predictions", scored)
    return store.read("test_predictions")


def next_week_forecast_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The real next seven rows of each panel from its latest windows."""
    store = TableStore(spark, scratch_path(spark, "pooled"))
    _, model, stats = fitted_pooled(spark, data_dir, store)
    return bt.next_week(model, _stored(spark, data_dir), stats)


def backtest_global_scaled_job(spark: SparkSession, data_dir: str, trained_date: str = TRAINED_DATE) -> DataFrame:
    """The globally scaled back-test end to end, returning its run records."""
    store = TableStore(spark, scratch_path(spark, "backtest-global"))
    return bt.backtest_global(spark, _stored(spark, data_dir), store, trained_date)


def backtest_window_scaled_job(spark: SparkSession, data_dir: str, trained_date: str = TRAINED_DATE) -> DataFrame:
    """The per-window scaled back-test end to end, returning its run records."""
    store = TableStore(spark, scratch_path(spark, "backtest-window"))
    return bt.backtest_window(spark, _stored(spark, data_dir), store, trained_date)


def fit_per_series_forecaster_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One ridge model per panel on its training windows (the trainer is pluggable)."""
    samples = sp.samples_global_scaled(ft.build_feature_table(_stored(spark, data_dir)))
    return per_series.fit_per_series(samples)


def score_per_series_forecaster_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation and test windows scored by their own panel's model, as scaled labels."""
    samples = sp.samples_global_scaled(ft.build_feature_table(_stored(spark, data_dir))).persist()
    store = TableStore(spark, scratch_path(spark, "per-series"))
    store.replace("models", per_series.fit_per_series(samples))
    scored = per_series.predict_per_series(pooled.flat_windows(samples.where("split <> 'train'")), store.read("models"))
    store.replace("predictions", scored.select("series_id", "origin_date", "split", "label", "predicted_label"))
    samples.unpersist()
    return store.read("predictions")


def score_sequence_model_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every window scored by the recurrent network whose weights the data folder holds."""
    samples = sp.samples_global_scaled(ft.build_feature_table(_stored(spark, data_dir)))
    weights = sequence.read_weights(read_table(spark, data_dir, "network_weights"))
    return sequence.score_windows(spark, samples.select("series_id", "origin_date", "split", "window"), weights)


def walk_forward_evaluation_job(spark: SparkSession, data_dir: str, quarters: tuple[str, ...] = QUARTERS) -> DataFrame:
    """Accuracy of forecasts by models retrained each quarter on what was known by then."""
    return walk_forward.walk_forward(spark, _stored(spark, data_dir), list(zip(quarters, quarters[1:])))


def scheduled_forecast_run_job(spark: SparkSession, data_dir: str, as_of: str = "2027-01-01T00:00:00",
                               trained_date: str = TRAINED_DATE, store: TableStore | None = None) -> DataFrame:
    """Refresh, rebuild, retrain, test and publish in one run; reports what became of each panel.

    Give the same ``store`` again to go on from the last run; a new one starts from the stored panels of the folder.
    """
    stored = _stored(spark, data_dir)
    store = store or TableStore(spark, scratch_path(spark, "scheduled-run"))
    if not store.exists(scheduled.TABLE):
        ps.write_panel_table(store, scheduled.TABLE, stored)
    panels, quotes, rates, instruments = (read_table(spark, data_dir, n) for n in ("panels", "quotes", "rates", "instruments"))
    return scheduled.scheduled_run(store, panels, quotes, rates, instruments, as_of, trained_date)
