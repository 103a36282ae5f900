"""Walk-forward evaluation: retrain at the start of each period on what was known by then, and score the period.

A sample's label is known once the date ``horizon`` stored rows after its
origin has passed.  Scaling statistics, training samples and the choice of
regularisation all stop there, so no later price reaches a period's model.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from ratewise.catalog import FEATURE_COLUMNS, FORECAST_DAYS, LABEL, TARGET, WINDOW_SIZE
from ratewise.models import pooled
from ratewise.operators import features as ft
from ratewise.operators import samples as sp
from ratewise.plans.backtest import target_dates
from ratewise.session import scratch_path

#: Share of each series' training samples, its latest, that the regularisation is chosen by.
CHOOSING_SHARE = 0.2


def dated_features(stored: DataFrame, horizon: int = FORECAST_DAYS) -> DataFrame:
    """The model table with ``known``, the date from which each row's label is known."""
    dates = target_dates(stored, horizon).withColumnsRenamed({"origin_date": "date", "target_date": "known"})
    return ft.build_feature_table(stored).join(dates, ["series_id", "date"])


def period_samples(features: DataFrame, start: str, end: str, window: int = WINDOW_SIZE,
                   horizon: int = FORECAST_DAYS) -> DataFrame:
    """Samples to train on before ``start`` and to test on until before ``end``.

    Features and labels are scaled by the minima and maxima of the series'
    rows whose label was known before ``start``.  ``split`` is ``test`` for
    origins within the period.  Of the training samples the latest are
    ``validation``, those whose labels reach into them ``gap``, and the others
    ``train``.  Samples before ``start`` with a label known later are left out.
    """
    begins, series = F.lit(start).cast("date"), Window.partitionBy("series_id")
    known = F.col("known") < begins
    label = F.when(known, F.col(LABEL))
    rows = features.where(F.col("date") < F.lit(end).cast("date")).select(
        "series_id", "date", "known", *sp.SCALED_COLUMNS, F.col(TARGET).alias("base_price"), F.col(LABEL).alias("actual_return"),
        F.min(label).over(series).alias("min"), (F.max(label).over(series) - F.min(label).over(series)).alias("range"))
    in_order = series.orderBy("date")
    full = (F.col("_r") > window) & F.col("min").isNotNull()
    trains = F.when(full & known, 1)
    first = F.ceil(F.col("_trained") * (1 - CHOOSING_SHARE))
    split = (F.when(~known, "test").when(F.col("_k") > first, "validation")
             .when(F.col("_k") > first - horizon, "gap").otherwise("train"))
    return (sp.minmax_scale(rows, sp.SCALED_COLUMNS, fit_on=known)
            .withColumn("_r", F.row_number().over(in_order))
            .withColumn("_k", F.count(trains).over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
            .withColumn("_trained", F.count(trains).over(series))
            .withColumn("window", F.collect_list(F.array(*FEATURE_COLUMNS)).over(in_order.rowsBetween(-window, -1)))
            .where(full & (known | (F.col("date") >= begins)))
            .select("series_id", F.col("date").alias("origin_date"), "window", F.col(LABEL).alias("label"),
                    "base_price", "actual_return", "min", "range", split.alias("split")))


def fit_period(samples: DataFrame, **fit_args) -> pooled.FitResult | None:
    """The period's model, fitted on all training samples of all series; None when there are none.

    Where they are too few to choose the regularisation by, it is the strongest.
    """
    training = samples.where("split <> 'test'")
    if training.where("split = 'train'").isEmpty():
        if training.isEmpty():
            return None
        training = training.withColumn("split", F.lit("train"))
        fit_args["reg_params"] = (max(pooled.STRENGTHS),)
    return pooled.fit_huber_irls(training, refit=True, **fit_args)


def walk_forward(spark: SparkSession, stored: DataFrame, periods: list[tuple[str, str]], **fit_args) -> DataFrame:
    """Accuracy of each period's forecasts, per series that has samples to train and to test on.

    ``periods`` are first days and the days after the last.  Returns
    ``series_id``, ``quarter_start``, ``n_train``, ``n_test``, ``rmse`` of the
    predicted prices and ``rmse_unchanged`` of an unchanged price.
    """
    folder = scratch_path(spark, "walk-forward")
    dated_features(stored).write.parquet(f"{folder}/features")
    features = spark.read.parquet(f"{folder}/features")
    schema = "series_id string, quarter_start date, n_train long, n_test long, rmse double, rmse_unchanged double"
    spark.createDataFrame([], schema).write.parquet(f"{folder}/none")
    paths = [f"{folder}/none"]
    for start, end in periods:
        samples = pooled.flat_windows(period_samples(features, start, end))
        fit = fit_period(samples, **fit_args)
        if fit:
            actual = F.col("base_price") * F.exp("actual_return")
            predicted = F.col("base_price") * F.exp(sp.minmax_inverse(F.col("predicted_label"), F.col("min"), F.col("range")))
            errors = pooled.predict(fit.model, samples.where("split = 'test'")).groupBy("series_id").agg(
                F.count("*").alias("n_test"), F.sqrt(F.avg((actual - predicted) ** 2)).alias("rmse"),
                F.sqrt(F.avg((actual - F.col("base_price")) ** 2)).alias("rmse_unchanged"))
            trained = samples.where("split <> 'test'").groupBy("series_id").agg(F.count("*").alias("n_train"))
            paths.append(f"{folder}/{start}")
            (errors.join(trained, "series_id")
             .select("series_id", F.lit(start).cast("date").alias("quarter_start"), "n_train", "n_test", "rmse",
                     "rmse_unchanged").write.parquet(paths[-1]))
    return spark.read.schema(schema).parquet(*paths)
