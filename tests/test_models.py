import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from ratewise.models import per_series, pooled
from ratewise.models.sequence import forward, lstm
from ratewise.operators.evaluate import huber
from ratewise.session import scratch_path

D0 = dt.date(2020, 1, 1)


def _planted(spark, n=3000, rows=6, cols=4, seed=5):
    rng = np.random.default_rng(seed)
    beta = rng.normal(size=rows * cols)
    x = rng.uniform(size=(n, rows * cols))
    y = x @ beta + 0.3 + rng.normal(scale=0.05, size=n)
    truth = x @ beta + 0.3
    out = rng.uniform(size=n) < 0.02
    y[out] += rng.choice([-1, 1], size=out.sum()) * rng.uniform(20, 50, size=out.sum())
    split = np.where(np.arange(n) < 0.72 * n, "train", np.where(np.arange(n) < 0.9 * n, "validation", "test"))
    data = [("s", D0 + dt.timedelta(days=i), x[i].reshape(rows, cols).tolist(), float(y[i]), str(split[i]),
             float(truth[i])) for i in range(n)]
    return spark.createDataFrame(data, "series_id string, origin_date date, window array<array<double>>, "
                                       "label double, split string, truth double")


def test_pooled_huber_recovers_planted_signal_and_reloads(spark):
    samples = pooled.flat_windows(_planted(spark)).persist()
    fit = pooled.fit_huber_irls(samples, reg_params=(1e-6,))
    assert fit.history and fit.model is not None
    test = pooled.predict(fit.model, samples.where(F.col("split") == "test"))
    losses = test.agg(F.avg(huber(F.col("label") - F.col("predicted_label"))).alias("model"),
                      F.avg(huber(F.col("label") - F.col("truth"))).alias("truth")).first()
    assert losses.model <= losses.truth * 1.10
    path = scratch_path(spark, "model-test")
    pooled.save(spark, fit.model, path)
    again = pooled.predict(pooled.load(spark, path), samples.where(F.col("split") == "test"))
    a = {r.origin_date: r.predicted_label for r in test.collect()}
    b = {r.origin_date: r.predicted_label for r in again.collect()}
    assert a == b and all(np.isfinite(list(a.values())))
    samples.unpersist()


def test_per_series_trainer_fits_each_series(spark):
    df = _planted(spark, n=400).unionByName(_planted(spark, n=300, seed=9).withColumn("series_id", F.lit("t")))
    out = {r.series_id: r for r in per_series.fit_per_series(df).collect()}
    assert set(out) == {"s", "t"} and out["s"].n_train == 288 and len(out["s"].coefficients) == 24


def test_lstm_step_matches_scalar_definition():
    rng = np.random.default_rng(1)
    x = rng.normal(size=(1, 3, 2))
    k, r, b = rng.normal(size=(2, 4)), rng.normal(size=(1, 4)), rng.normal(size=4)
    h = c = 0.0

    def sig(z):
        return 1 / (1 + np.exp(-z))

    for t in range(3):
        z = x[0, t] @ k + h * r[0] + b
        c = sig(z[1]) * c + sig(z[0]) * np.tanh(z[2])
        h = sig(z[3]) * np.tanh(c)
    assert lstm(x, k, r, b, return_sequences=False)[0, 0] == pytest.approx(h)


def test_sequence_scoring_in_spark_matches_numpy(spark):
    from ratewise.models.sequence import LAYER_SIZES, score_windows
    rng = np.random.default_rng(2)
    u1, u2, d = LAYER_SIZES
    n_feat = 3

    def direction(n_in, u):
        return (rng.normal(scale=0.2, size=(n_in, 4 * u)), rng.normal(scale=0.2, size=(u, 4 * u)), np.zeros(4 * u))

    def bn(n):
        return {"gamma": np.ones(n), "beta": np.zeros(n), "mean": np.zeros(n), "var": np.ones(n)}

    w = {"l1_fwd": direction(n_feat, u1), "l1_bwd": direction(n_feat, u1), "bn1": bn(2 * u1),
         "l2_fwd": direction(2 * u1, u2), "l2_bwd": direction(2 * u1, u2), "bn2": bn(2 * u2),
         "dense1": (rng.normal(scale=0.2, size=(2 * u2, d)), np.zeros(d)), "out": (rng.normal(size=(d, 1)), np.zeros(1))}
    wins = rng.normal(size=(6, 5, n_feat))
    df = spark.createDataFrame([(i, wins[i].tolist()) for i in range(6)], "k int, window array<array<double>>")
    got = {r.k: r.score for r in score_windows(spark, df, w).collect()}
    ref = forward(wins, w)
    assert np.allclose([got[i] for i in range(6)], ref, atol=1e-12)
