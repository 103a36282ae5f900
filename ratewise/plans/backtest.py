"""Back-tests and forecasts of the pooled forecaster, end to end.

Both variants go from the stored panel to a stored model and one run record
per series:

* ``global``: features and label scaled per series over all rows, windows
  labelled by the next row's scaled return, a 72/18/10 time split.
* ``window``: every window scaled by its own minimum and maximum, labelled by
  its last row's raw return, a holdout split of the last 10% with validation
  cut from the end of the rest.

The price of a test sample is the base (the origin row's target rate) times
the exponential of a log return.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from ratewise.catalog import FORECAST_DAYS, LABEL, TARGET, WINDOW_SIZE
from ratewise.models import pooled
from ratewise.operators import evaluate as ev
from ratewise.operators import features as ft
from ratewise.operators import runs as rn
from ratewise.operators import samples as sp
from ratewise.sources.store import TableStore

MODEL_TYPE = "huber-linear-irls"


def target_dates(stored: DataFrame, horizon: int = FORECAST_DAYS) -> DataFrame:
    """``series_id, origin_date, target_date``: the date ``horizon`` stored rows later."""
    w = Window.partitionBy("series_id").orderBy("date")
    return stored.select("series_id", F.col("date").alias("origin_date"),
                         F.lead("date", horizon).over(w).alias("target_date"))


def label_inverse(scored: DataFrame, stats: DataFrame, pred: str = "predicted_label") -> DataFrame:
    """Turn predicted scaled labels back into log returns with the label's scaler statistics."""
    lab = stats.where(F.col("column") == LABEL).select("series_id", F.col("min").alias("_lmin"),
                                                       F.col("range").alias("_lrange"))
    return (scored.join(lab, "series_id")
            .withColumn("predicted_return", sp.minmax_inverse(F.col(pred), F.col("_lmin"), F.col("_lrange")))
            .drop("_lmin", "_lrange"))


def fit_global(features: DataFrame, **fit_args) -> tuple[DataFrame, pooled.FitResult]:
    samples = pooled.flat_windows(sp.samples_global_scaled(features, carry=(TARGET, LABEL)))
    return samples, pooled.fit_huber_irls(samples, **fit_args)


def score_global(model, samples: DataFrame, stats: DataFrame, stored: DataFrame,
                 splits: tuple[str, ...] = ("test",)) -> DataFrame:
    """Test (or other) samples scored, inverted to returns and priced."""
    scored = pooled.predict(model, samples.where(F.col("split").isin(*splits)))
    scored = label_inverse(scored, stats)
    return (scored.join(target_dates(stored), ["series_id", "origin_date"], "left")
            .select("series_id", "origin_date", "target_date", F.col(f"raw_{TARGET}").alias("base_price"),
                    "predicted_return",
                    (F.col(f"raw_{TARGET}") * F.exp("predicted_return")).alias("predicted_price"),
                    (F.col(f"raw_{TARGET}") * F.exp(F.col(f"raw_{LABEL}"))).alias("actual_price"),
                    "split"))


def split_counts(samples: DataFrame, merge_validation: bool = False) -> DataFrame:
    c = samples.groupBy("series_id").agg(
        F.sum((F.col("split") == "test").cast("long")).alias("test_data_count"),
        F.sum((F.col("split") == "train").cast("long")).alias("_train"),
        F.sum((F.col("split") == "validation").cast("long")).alias("_val"))
    if merge_validation:
        return c.select("series_id", "test_data_count", (F.col("_train") + F.col("_val")).alias("train_data_count"),
                        F.lit(None).cast("long").alias("val_data_count"))
    return c.select("series_id", "test_data_count", F.col("_train").alias("train_data_count"),
                    F.col("_val").alias("val_data_count"))


def data_range(features: DataFrame) -> DataFrame:
    return features.groupBy("series_id").agg(F.min("date").alias("start"), F.max("date").alias("end"))


def _run_id(trained_date: str, variant: str):
    return F.concat(F.col("series_id"), F.lit(f"-{variant}-"), F.lit(trained_date.replace(":", "")))


def backtest_global(spark: SparkSession, stored: DataFrame, store: TableStore, trained_date: str,
                    **fit_args) -> DataFrame:
    """The globally scaled variant; writes its tables into ``store`` and returns the run records."""
    write_feature_table(store, stored)
    return backtest_features(store, stored, trained_date, **fit_args)


def write_feature_table(store: TableStore, stored: DataFrame) -> None:
    store.replace("feature_table", ft.build_feature_table(stored))


def backtest_features(store: TableStore, stored: DataFrame, trained_date: str, **fit_args) -> DataFrame:
    """Fit, test and record on the feature table that ``store`` holds."""
    spark, features = store.spark, store.read("feature_table")
    stats = sp.scaler_statistics(features)
    samples, fit = fit_global(features, **fit_args)
    pooled.save(spark, fit.model, f"{store.root}/model_global-{uuid.uuid4().hex[:12]}")
    store.replace("scaler_statistics", stats)
    store.replace("loss_history", fit.history_frame(spark))
    scored = score_global(fit.model, samples, store.read("scaler_statistics"), stored)
    store.replace("test_predictions", scored)
    scored = store.read("test_predictions")
    store.replace("split_diagnostics", sp.split_diagnostics(samples))
    res = ev.residuals(scored)
    store.replace("residual_moments", ev.residual_moments(res))
    store.replace("residual_histogram", ev.residual_histogram(res))
    records = rn.run_records(scored, split_counts(samples), data_range(features), trained_date=trained_date,
                             model_type=MODEL_TYPE, run_id=_run_id(trained_date, "global"))
    store.append("run_records", records, key=["run_id"])
    return store.read("run_records")


def backtest_window(spark: SparkSession, stored: DataFrame, store: TableStore, trained_date: str,
                    **fit_args) -> DataFrame:
    """The per-window scaled variant; the model predicts the log return itself."""
    write_feature_table(store, stored)
    features = store.read("feature_table")
    samples = pooled.flat_windows(sp.samples_window_scaled(features, carry=(TARGET,)))
    fit = pooled.fit_huber_irls(samples, **fit_args)
    pooled.save(spark, fit.model, f"{store.root}/model_window-{uuid.uuid4().hex[:12]}")
    scored = pooled.predict(fit.model, samples.where(F.col("split") == "test"), out="predicted_return")
    priced = scored.select("series_id", "origin_date",
                           (F.col(f"raw_{TARGET}") * F.exp("predicted_return")).alias("predicted_price"),
                           (F.col(f"raw_{TARGET}") * F.exp("label")).alias("actual_price"))
    records = rn.run_records(priced, split_counts(samples, merge_validation=True), data_range(features),
                             trained_date=trained_date, model_type=MODEL_TYPE,
                             run_id=_run_id(trained_date, "window"))
    store.append("run_records", records, key=["run_id"])
    return store.read("run_records")


def next_week(model, stored: DataFrame, stats: DataFrame, horizon: int = FORECAST_DAYS) -> DataFrame:
    """Forecast the real next ``horizon`` rows from each series' latest windows.

    The feature table keeps its unlabelled last rows.  Only the rows that the
    latest windows need are kept, scaled with the statistics stored with the
    model (so values may lie outside 0 to 1), and scored.  Series with fewer
    rows than that give none.
    """
    back = Window.partitionBy("series_id").orderBy(F.col("date").desc())
    recent = (ft.build_feature_table(stored, keep_unlabelled=True).withColumn("_back", F.row_number().over(back))
              .where(F.col("_back") <= WINDOW_SIZE + horizon))
    samples = pooled.flat_windows(sp.samples_scaled_by(recent, stats, carry=(TARGET, "_back")))
    scored = label_inverse(pooled.predict(model, samples), stats)
    return scored.select("series_id", (F.lit(horizon + 1) - F.col("raw__back")).cast("int").alias("step"),
                         "origin_date", F.col(f"raw_{TARGET}").alias("base_price"),
                         (F.col(f"raw_{TARGET}") * F.exp("predicted_return")).alias("predicted_price"))
