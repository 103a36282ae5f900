"""Forecast run records: the newest run, its outlook, back-test tail, history and losses."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window, functions as F

from ratewise.catalog import DEFAULT_MODEL_TYPE, FEATURE_COLUMNS, FORECAST_DAYS, WINDOW_SIZE
from ratewise.functions.columns import fixed_decimals
from ratewise.operators.evaluate import _price_scores


def latest_run(runs: DataFrame) -> DataFrame:
    """Each series' run with the greatest ``trained_date``, ties by the greatest ``run_id``.

    Keeps every run column; ``model_type`` defaults to the recorded model name.
    Run records per series are bounded by the refresh cadence, so the window
    is per series; the top-1 filter runs as a window group limit.
    """
    w = Window.partitionBy("series_id").orderBy(F.col("trained_date").desc(), F.col("run_id").desc())
    latest = runs.withColumn("_rk", F.row_number().over(w)).where(F.col("_rk") == 1).drop("_rk")
    if "model_type" in runs.columns:
        latest = latest.withColumn("model_type", F.coalesce(F.col("model_type"), F.lit(DEFAULT_MODEL_TYPE)))
    return latest


def latest_run_summary(runs: DataFrame) -> DataFrame:
    return latest_run(runs).select("series_id", "run_id", "trained_date", "model_type", "rmse", "r2_score",
                                   F.size("predicted_rates").alias("n_predictions"))


def _last_k(arr: str, k: int) -> tuple[Column, Column]:
    n = F.size(arr)
    kk = F.least(F.lit(k), n)
    return F.when(n > 0, F.slice(arr, n - kk + 1, kk)).otherwise(F.array().cast("array<double>")), kk


def forecast_horizon(latest: DataFrame, as_of: str, days: int = FORECAST_DAYS) -> DataFrame:
    """The last ``days`` predictions of each run, oldest first, dated from ``as_of``."""
    tail, _ = _last_k("predicted_rates", days)
    df = latest.select("series_id", "run_id", F.posexplode(tail).alias("p", "rate"))
    return df.select("series_id", "run_id", (F.col("p") + 1).cast("int").alias("day_number"),
                     F.date_add(F.lit(as_of).cast("date"), F.col("p")).alias("forecast_date"), "rate")


def backtest_tail(latest: DataFrame, last: int = 60) -> DataFrame:
    """The last ``last`` aligned back-test points: arrays are cut to the shortest first."""
    length = F.least(F.size("predicted_rates"), F.size("actual_rates"), F.size("dates"))
    k = F.least(F.lit(last), length)
    start = length - k + 1
    zipped = F.arrays_zip(F.slice("predicted_rates", start, k).alias("p"),
                          F.slice("actual_rates", start, k).alias("a"), F.slice("dates", start, k).alias("d"))
    df = (latest.select("series_id", "run_id", (length - k).alias("_off"),
                        F.when(length > 0, zipped).alias("_z"))
          .select("series_id", "run_id", "_off", F.posexplode("_z").alias("i", "z")))
    return df.select("series_id", "run_id", (F.col("_off") + F.col("i")).cast("int").alias("pos"),
                     F.col("z.d").alias("date"), F.col("z.p").alias("predicted_rate"),
                     F.col("z.a").alias("actual_rate"))


def outlook_pairs(runs: DataFrame, target_closes: DataFrame, days: int = FORECAST_DAYS) -> DataFrame:
    """Every outlook shown beside the market: ``series_id, day, date, day_number, rate, close, last_close``.

    A run's outlook is its last ``days`` predictions, dated from the run's
    ``day``.  Each is paired with the close of its date and with the last close
    before the run's day; predictions that lack either are left out.  The
    last closes come from one window over closes and run days, so a series'
    task is bounded by the calendar.
    """
    tail, _ = _last_k("predicted_rates", days)
    day = F.to_date("trained_date")
    shown = runs.select("series_id", day.alias("day"), F.posexplode(tail).alias("p", "rate"))
    closes = target_closes.select("series_id", "date", "close")
    run_days = runs.select("series_id", day.alias("date")).distinct().withColumn("_kind", F.lit(0))
    before = (Window.partitionBy("series_id").orderBy("date", "_kind")
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    last = (closes.withColumn("_kind", F.lit(1)).unionByName(run_days, allowMissingColumns=True)
            .withColumn("last_close", F.last("close", ignorenulls=True).over(before))
            .where((F.col("_kind") == 0) & F.col("last_close").isNotNull())
            .select("series_id", F.col("date").alias("day"), "last_close"))
    return (shown.withColumn("date", F.date_add("day", F.col("p")))
            .join(last, ["series_id", "day"]).join(closes, ["series_id", "date"])
            .select("series_id", "day", "date", (F.col("p") + 1).cast("int").alias("day_number"), "rate", "close",
                    "last_close"))


def outlook_accuracy(runs: DataFrame, target_closes: DataFrame, days: int = FORECAST_DAYS) -> DataFrame:
    """Errors of every outlook shown, per series and day ahead, beside those of an unchanged rate."""
    error = F.col("rate") - F.col("close")
    return outlook_pairs(runs, target_closes, days).groupBy("series_id", "day_number").agg(
        F.count(F.lit(1)).alias("n"), F.avg(error).alias("bias"), F.avg(F.abs(error)).alias("mae"),
        F.sqrt(F.avg(error * error)).alias("rmse"),
        F.avg(F.abs(F.col("last_close") - F.col("close"))).alias("mae_unchanged"))


def outlook_intervals(horizon: DataFrame, pairs: DataFrame, ends: tuple[float, float] = (0.1, 0.9),
                      least_errors: int = 10, days: int = FORECAST_DAYS) -> DataFrame:
    """An interval around each outlook rate, from how far earlier outlooks of that day ahead missed the market.

    ``horizon`` is as ``forecast_horizon`` returns it, ``pairs`` as
    ``outlook_pairs`` does.  ``low`` and ``high`` add the quantiles ``ends`` of
    the ``n`` past errors (close less rate) to the rate, and are null without
    errors.  ``hit_rate`` tells how well such intervals held: each past error
    is tested against the interval known on its run's day, from the outlooks
    dated earlier, if those are ``least_errors`` or more.
    """
    errors = (pairs.where(F.col("rate").isNotNull() & ~F.isnan("rate"))
              .select("series_id", "day_number", "date", (F.col("close") - F.col("rate")).alias("error")))
    # An outlook is dated day_number - 1 days after its run.  In steps of day_number days, whatever is
    # dated before the run lies one step back or more; a common multiple keeps the steps whole.
    step = math.lcm(*range(1, days + 1))
    at = F.unix_date("date").cast("long") * (F.lit(step) / F.col("day_number")).cast("long")
    known = Window.partitionBy("series_id", "day_number").orderBy("_at").rangeBetween(Window.unboundedPreceding, -step)
    tested = (errors.withColumn("_at", at)
              .select("series_id", "day_number", "error", F.count("error").over(known).alias("_known"),
                      F.percentile("error", F.lit(ends[0])).over(known).alias("_from"),
                      F.percentile("error", F.lit(ends[1])).over(known).alias("_to")))
    enough = F.col("_known") >= least_errors
    by_day = tested.groupBy("series_id", "day_number").agg(
        F.count(F.lit(1)).alias("n"), F.percentile("error", F.lit(ends[0])).alias("_low"),
        F.percentile("error", F.lit(ends[1])).alias("_high"), F.count(F.when(enough, 1)).alias("tested"),
        F.avg(F.when(enough, F.col("error").between(F.col("_from"), F.col("_to")).cast("int"))).alias("hit_rate"))
    return horizon.join(by_day, ["series_id", "day_number"], "left").select(
        "series_id", "run_id", "day_number", "forecast_date", "rate", F.coalesce("n", F.lit(0)).alias("n"),
        (F.col("rate") + F.col("_low")).alias("low"), (F.col("rate") + F.col("_high")).alias("high"),
        F.coalesce("tested", F.lit(0)).alias("tested"), "hit_rate")


def dashboard_pages(latest: DataFrame, panels: DataFrame, as_of: str, days: int = FORECAST_DAYS,
                    last: int = 60) -> DataFrame:
    """One dashboard document per series from its newest run.

    Holds the metrics as text ('-' where there is none), the outlook dated
    from ``as_of``, the form's defaults and the last back-test points.  A run
    without predictions has empty arrays and no default rate.
    """
    tail, _ = _last_k("predicted_rates", days)
    today = F.lit(as_of).cast("date")
    length = F.least(F.size("predicted_rates"), F.size("actual_rates"), F.size("dates"))
    k = F.least(F.lit(last), length)

    def chart(name: str) -> Column:
        return F.slice(name, length - k + 1, k)

    return latest.join(panels.select("series_id", "pair_name"), "series_id", "left").select(
        "series_id", "pair_name", F.col("model_type").alias("model"),
        F.coalesce(fixed_decimals(F.col("rmse"), 2), F.lit("-")).alias("rmse_text"),
        F.coalesce(fixed_decimals(F.col("r2_score"), 4), F.lit("-")).alias("r2_text"),
        F.to_date("trained_date").alias("trained_on"),
        F.transform(tail, lambda _, i: F.date_add(today, i)).alias("outlook_dates"), tail.alias("outlook_rates"),
        F.round(F.get(tail, F.lit(0)), 2).alias("default_rate"), F.date_add(today, 7).alias("default_travel_date"),
        chart("dates").alias("chart_dates"), chart("predicted_rates").alias("chart_predicted"),
        chart("actual_rates").alias("chart_actual"))


def horizon_stats(horizon: DataFrame) -> DataFrame:
    """Lowest, highest and mean outlook rate and the first day holding the lowest."""
    first_min = F.min(F.struct("rate", "day_number", "forecast_date"))
    df = horizon.groupBy("series_id").agg(
        F.count(F.lit(1)).cast("int").alias("n"), F.min("rate").alias("min_rate"), F.max("rate").alias("max_rate"),
        F.avg("rate").alias("avg_rate"), first_min.alias("_m"))
    return df.select("series_id", "n", "min_rate", "max_rate", "avg_rate",
                     F.col("_m.day_number").alias("best_day_number"), F.col("_m.forecast_date").alias("best_date"))


def run_metrics_history(runs: DataFrame) -> DataFrame:
    """Run order per series, reported metrics and the RMSE change from the previous run."""
    w = Window.partitionBy("series_id").orderBy("trained_date", "run_id")
    return runs.select("series_id", "run_id", "trained_date",
                       F.row_number().over(w).cast("int").alias("run_number"), "rmse", "r2_score",
                       (F.col("rmse") - F.lag("rmse").over(w)).alias("rmse_change"),
                       F.size("predicted_rates").cast("int").alias("n_predictions"))


def dedupe_losses(losses: DataFrame) -> DataFrame:
    """One row per ``(run_id, epoch)``; repeated log lines are identical copies."""
    return losses.dropDuplicates(["run_id", "epoch"])


def loss_history_summary(losses: DataFrame, patience: int = 15) -> DataFrame:
    """First and last losses, their validation ratios, the best epoch and the plotted stop marker."""
    df = dedupe_losses(losses)
    best = F.min(F.when(F.col("val_loss").isNotNull(), F.struct("val_loss", "epoch")))
    agg = df.groupBy("run_id").agg(
        F.first("series_id").alias("series_id"), F.count(F.lit(1)).cast("int").alias("epochs"),
        F.min(F.struct("epoch", "loss", "val_loss")).alias("_f"),
        F.max(F.struct("epoch", "loss", "val_loss")).alias("_l"), best.alias("_b"))

    def ratio(v, d):
        return F.try_divide(v, F.when(d != 0, d))

    marker = F.col("epochs") - patience
    return agg.select(
        "run_id", "series_id", "epochs",
        F.col("_f.loss").alias("first_loss"), F.col("_f.val_loss").alias("first_val_loss"),
        F.col("_l.loss").alias("last_loss"), F.col("_l.val_loss").alias("last_val_loss"),
        ratio(F.col("_f.val_loss"), F.col("_f.loss")).alias("first_ratio"),
        ratio(F.col("_l.val_loss"), F.col("_l.loss")).alias("last_ratio"),
        F.col("_b.epoch").alias("best_epoch"), F.col("_b.val_loss").alias("best_val_loss"),
        F.when(marker > 0, marker).cast("int").alias("marker_epoch"))


def early_stop_selection(losses: DataFrame, patience: int = 15, max_epochs: int = 100,
                         key: str = "run_id", step: str = "epoch", metric: str = "val_loss") -> DataFrame:
    """Replay early stopping on recorded validation losses.

    Only a strictly lower loss replaces the best, and a NULL is no
    improvement.  Training stops at the first step ``patience`` steps after the
    current best (before any best, counting from one step before the first),
    else at the last step; the best at the stop is kept.  Returns
    ``key, stop_epoch, selected_epoch, selected_val_loss, stopped_early``.
    """
    w = Window.partitionBy(key).orderBy(step)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    df = losses.withColumn("_k", F.row_number().over(w) - 1).where(F.col("_k") < max_epochs)
    best = F.min(F.when(F.col(metric).isNotNull(), F.struct(F.col(metric).alias("v"), F.col("_k").alias("k"),
                                                           F.col(step).alias("e")))).over(upto)
    df = df.withColumn("_best", best)
    whole = Window.partitionBy(key)
    stop_cond = (F.col("_k") - F.coalesce(F.col("_best.k"), F.lit(-1))) >= patience
    df = (df.withColumn("_last", F.max("_k").over(whole))
          .withColumn("_stop", F.coalesce(F.min(F.when(stop_cond, F.col("_k"))).over(whole), F.col("_last"))))
    return df.where(F.col("_k") == F.col("_stop")).select(
        key, F.col(step).cast("int").alias("stop_epoch"), F.col("_best.e").cast("int").alias("selected_epoch"),
        F.col("_best.v").alias("selected_val_loss"), (F.col("_stop") < F.col("_last")).alias("stopped_early"))


def run_records(test_rows: DataFrame, counts: DataFrame, data_range: DataFrame, *, trained_date: str,
                model_type: str | Column, run_id: Column, window_size: int = WINDOW_SIZE,
                forecast_days: int = FORECAST_DAYS, features: list[str] | None = None) -> DataFrame:
    """Assemble one run record per series in the document shape the dashboard reads.

    ``test_rows``: ``series_id, origin_date, predicted_price, actual_price``;
    ``counts``: ``series_id, test_data_count, train_data_count, val_data_count``;
    ``data_range``: ``series_id, start, end``.  The arrays are ordered by
    origin date; a series' test rows are bounded by its calendar.
    """
    features = features or FEATURE_COLUMNS
    pts = F.sort_array(F.collect_list(F.struct("origin_date", "predicted_price", "actual_price")))
    agg = test_rows.groupBy("series_id").agg(
        pts.alias("_pts"), *_price_scores(F.col("actual_price"), F.col("predicted_price")))
    mt = F.lit(model_type) if isinstance(model_type, str) else model_type
    return (agg.join(counts, "series_id").join(data_range, "series_id")
            .select("series_id", run_id.alias("run_id"),
                    F.lit(trained_date).cast("timestamp_ntz").alias("trained_date"), mt.alias("model_type"),
                    F.lit(window_size).cast("int").alias("window_size"),
                    F.lit(forecast_days).cast("int").alias("forecast_days"),
                    F.col("rmse"), F.col("r2").alias("r2_score"),
                    F.col("_pts.predicted_price").alias("predicted_rates"),
                    F.col("_pts.actual_price").alias("actual_rates"), F.col("_pts.origin_date").alias("dates"),
                    F.col("test_data_count").cast("long"), F.col("train_data_count").cast("long"),
                    F.col("val_data_count").cast("long"),
                    F.array(*[F.lit(c) for c in features]).alias("features_used"),
                    F.struct(F.col("start"), F.col("end")).alias("data_range")))
