import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from ratewise.catalog import FEATURE_COLUMNS, LABEL
from ratewise.operators import evaluate as ev
from ratewise.operators import samples as sp

D0 = dt.date(2024, 1, 1)


def _features(spark, n, sid="s", const=False):
    rows = []
    for i in range(n):
        vals = [1.0 if const else float(i * (j + 1)) for j in range(len(FEATURE_COLUMNS))]
        rows.append((sid, D0 + dt.timedelta(days=i), *vals, float(i)))
    schema = "series_id string, date date, " + ", ".join(f"{c} double" for c in FEATURE_COLUMNS + [LABEL])
    return spark.createDataFrame(rows, schema)


def test_global_windows_label_next_row_and_split(spark):
    df = _features(spark, 8)
    out = sp.samples_global_scaled(df, window=3).orderBy("origin_date").collect()
    assert len(out) == 5
    assert [r.label for r in out] == pytest.approx([3 / 7, 4 / 7, 5 / 7, 6 / 7, 1.0])
    first = out[0].window
    assert len(first) == 3 and len(first[0]) == len(FEATURE_COLUMNS)
    assert first[0][0] == 0.0 and first[2][0] == pytest.approx(2 / 7)


def test_split_sizes_follow_floor_fractions(spark):
    m = 3774
    df = spark.range(m).select((F.col("id")).alias("k"))
    split = (F.when(F.col("k") < F.floor(F.lit(m) * 0.72), "train")
             .when(F.col("k") < F.floor(F.lit(m) * 0.90), "validation").otherwise("test"))
    counts = {r["s"]: r["count"] for r in df.select(split.alias("s")).groupBy("s").count().collect()}
    assert counts == {"train": 2717, "validation": 679, "test": 378}


def test_window_scaled_samples_offsets_and_constant_feature(spark):
    df = _features(spark, 5)
    out = sp.samples_window_scaled(df, window=3).orderBy("origin_date").collect()
    assert [r.label for r in out] == [2.0, 3.0]
    assert out[0].window[0][0] == 0.0 and out[0].window[1][0] == 0.5 and out[0].window[2][0] == 1.0
    const = sp.samples_window_scaled(_features(spark, 5, const=True), window=3).collect()
    assert all(v == 0.0 for r in const for row in r.window for v in row)


def test_scaler_statistics_and_inverse(spark):
    df = _features(spark, 4)
    stats = {r.column: r for r in sp.scaler_statistics(df).collect()}
    assert stats[LABEL].min == 0.0 and stats[LABEL].max == 3.0 and stats[LABEL].range == 3.0
    inv = spark.createDataFrame([(0.5, 1.0, 0.0), (0.5, 1.0, 3.0)], "y double, mn double, rg double").select(
        sp.minmax_inverse(F.col("y"), F.col("mn"), F.col("rg")).alias("x")).collect()
    assert [r.x for r in inv] == [1.5, 2.5]


def _aligned(spark, actual, predicted, returns=None):
    rows = [("s", D0 + dt.timedelta(days=i), a, p, (returns or [0.0] * len(actual))[i], 0.0, 1.0)
            for i, (a, p) in enumerate(zip(actual, predicted))]
    return spark.createDataFrame(rows, "series_id string, origin_date date, actual_price double, "
                                       "predicted_price double, actual_return double, predicted_return double, "
                                       "base_price double")


def test_accuracy_golden(spark):
    r = ev.forecast_accuracy(_aligned(spark, [1.0, 2.0, 3.0], [2.0, 3.0, 4.0])).collect()[0]
    assert (r.n, r.rmse, r.mae, r.r2) == (3, 1.0, 1.0, pytest.approx(-0.5))
    flat = ev.forecast_accuracy(_aligned(spark, [2.0, 2.0], [1.0, 3.0])).collect()[0]
    assert flat.r2 is None


def test_huber_golden(spark):
    df = spark.createDataFrame([(0.5,), (3.0,)], "u double")
    assert df.select(F.avg(ev.huber(F.col("u")))).first()[0] == pytest.approx(1.3125)


def test_histogram_golden(spark):
    def hist(values, bins):
        res = spark.createDataFrame([("s", v) for v in values], "series_id string, residual double")
        return [r["count"] for r in ev.residual_histogram(res, bins).orderBy("bin").collect()]
    assert hist([0.0, 1.0, 2.0, 3.0, 4.0], 4) == [1, 1, 1, 2]
    assert hist([2.0, 2.0], 4) == [0, 0, 2, 0]


def test_normal_curve_and_bands(spark):
    mom = spark.createDataFrame([("s", 10, 0.0, 1.0, -1.0, 1.0), ("z", 3, 2.0, 0.0, 2.0, 2.0)],
                                "series_id string, n long, mean double, std double, min double, max double")
    rows = {(r.series_id, r.i): r for r in ev.residual_normal_curve(mom).collect()}
    assert rows[("s", 0)].x == -1.0 and rows[("s", 99)].x == 1.0
    assert rows[("s", 0)].density == pytest.approx(10 * 2 / 50 * math.exp(-0.5) / math.sqrt(2 * math.pi))
    assert rows[("z", 5)].density is None and rows[("z", 5)].x == 2.0
    res = spark.createDataFrame([("s", D0, 1.0, r) for r in [0.0, 0.0, 0.0, 0.0]],
                                "series_id string, origin_date date, predicted_price double, residual double")
    assert {r.band for r in ev.residual_bands(res).collect()} == {"within_1sd"}


def test_forecast_alignment_uses_origin_row_and_drops_bad_prices(spark):
    rows = [("s", D0 + dt.timedelta(days=i), p, 0.0) for i, p in enumerate([100.0, 110.0, -1.0, 121.0])]
    panel = spark.createDataFrame(rows, "series_id string, date date, usd_krw double, predicted_return double")
    out = ev.forecast_alignment(panel, horizon=1).orderBy("origin_date").collect()
    assert [(r.base_price, r.actual_price) for r in out] == [(100.0, 110.0)]
    assert out[0].actual_return == pytest.approx(math.log(1.1))


def test_sliding_windows_offsets(spark):
    rows = [("s", D0 + dt.timedelta(days=i), float(i)) for i in range(5)]
    df = spark.createDataFrame(rows, "series_id string, date date, x double")

    def labels(**kw):
        return [r.label for r in sp.sliding_windows(df, ["x"], "x", window=3, **kw).orderBy("origin_date").collect()]
    assert labels() == [2.0, 3.0, 4.0]
    assert labels(drop_last=True) == [2.0, 3.0]
    assert labels(label_offset=1) == [3.0, 4.0]
    first = sp.sliding_windows(df, ["x"], "x", window=3).orderBy("origin_date").first()
    assert first.window == [[0.0], [1.0], [2.0]]


def test_asof_without_lookback_loses_earlier_observation(spark):
    from ratewise.operators.align import daily_rates_asof
    closes = spark.createDataFrame([("s", "usd_krw", dt.date(2024, 1, 30), 1.0), ("s", "usd_krw", dt.date(2024, 2, 2), 1.0)],
                                   "series_id string, measure string, date date, close double")
    obs = spark.createDataFrame([("s", "us_rate", dt.date(2024, 1, 1), 5.0), ("s", "us_rate", dt.date(2024, 2, 1), 6.0)],
                                "series_id string, measure string, date date, value double")
    full = [r.us_rate for r in daily_rates_asof(closes, obs).orderBy("date").collect()]
    cut = [r.us_rate for r in daily_rates_asof(closes, obs, lookback=False).orderBy("date").collect()]
    assert full == [5.0, 5.0, 6.0, 6.0] and cut == [6.0, 6.0, 6.0, 6.0]
