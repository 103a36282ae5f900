import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from ratewise.functions import indicators as ind
from ratewise.functions.fill import fill_by_position
from ratewise.operators.align import gap_fill_audit

D0 = dt.date(2024, 1, 4)


def _series(spark, values, name="x", sid="s"):
    rows = [(sid, D0 + dt.timedelta(days=i), v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, f"series_id string, date date, {name} double")


def _col(df, name):
    return [r[name] for r in df.orderBy("series_id", "date").collect()]


def test_fill_by_position_ignores_dates_and_carries_ends(spark):
    df = _series(spark, [None, 10.0, None, None, 40.0, None])
    out = fill_by_position(df, ["x"], keys=["series_id"], order=["date"])
    assert _col(out, "x") == [10.0, 10.0, 20.0, 30.0, 40.0, 40.0]
    kept = fill_by_position(df, ["x"], keys=["series_id"], order=["date"], leading="keep")
    assert _col(kept, "x") == [None, 10.0, 20.0, 30.0, 40.0, 40.0]


def test_fill_does_not_cross_series_and_all_null_stays(spark):
    a = _series(spark, [1.0, None, 3.0], sid="a")
    b = _series(spark, [None, None, None], sid="b")
    out = fill_by_position(a.unionByName(b), ["x"], keys=["series_id"], order=["date"])
    got = {(r.series_id, r.date): r.x for r in out.collect()}
    assert [got[("a", D0 + dt.timedelta(days=i))] for i in range(3)] == [1.0, 2.0, 3.0]
    assert all(got[("b", D0 + dt.timedelta(days=i))] is None for i in range(3))


def test_gap_fill_audit_counts_add_up(spark):
    df = _series(spark, [None, 10.0, None, None, 40.0, None], name="usd_krw")
    cols = ["usd_krw"]
    out = gap_fill_audit(df, cols).collect()[0]
    assert (out.n_rows, out.n_known, out.n_interpolated, out.n_forward, out.n_backward, out.n_unfilled) == \
        (6, 2, 2, 1, 1, 0)


@pytest.mark.parametrize("span", [3, 12, 26, 200])
def test_ema_matches_recursive_definition(spark, span):
    rng = np.random.default_rng(span)
    vals = [float(v) for v in 1000 + np.cumsum(rng.normal(size=400))]
    df = _series(spark, vals)
    out = ind.add_ema(df, "x", {"e": span}, ["series_id"], "date")
    got = np.array(_col(out, "e"))
    ref = pd.Series(vals).ewm(span=span, adjust=False).mean().to_numpy()
    assert np.max(np.abs(got - ref) / np.abs(ref)) < 1e-12


def test_ema_golden_and_nan_poisons_later_rows(spark):
    out = ind.add_ema(_series(spark, [10.0, 12.0, 11.0, 15.0]), "x", {"e": 3}, ["series_id"], "date")
    assert np.allclose(_col(out, "e"), [10, 11, 11, 13])
    out = ind.add_ema(_series(spark, [10.0, float("nan"), 11.0, 15.0]), "x", {"e": 3}, ["series_id"], "date")
    assert _col(out, "e")[0] == 10.0 and _col(out, "e")[1:] == [None, None, None]


def test_rsi_golden_simple_means(spark):
    df = _series(spark, [float(v) for v in (10, 12, 11, 15, 16, 17, 17, 17, 17, 16)])
    out = df.withColumn("rsi", ind.rsi("x", 3, ["series_id"], "date"))
    got = _col(out, "rsi")
    exp = [None, None, 66.666667, 85.714286, 83.333333, 100, 100, 100, None, 0]
    for g, e in zip(got, exp):
        assert (g is None and e is None) or abs(g - e) < 1e-5


def test_bollinger_three_rows(spark):
    df = _series(spark, [1.0, 2.0, 3.0])
    out = df.select("*", ind.moving_average("x", 3, ["series_id"], "date").alias("mid"),
                    ind.rolling_std("x", 3, ["series_id"], "date").alias("sd"))
    rows = out.orderBy("date").collect()
    assert rows[0].mid is None and rows[1].sd is None
    assert rows[2].mid == 2.0 and rows[2].sd == 1.0


def test_pct_change_and_forward_return(spark):
    df = _series(spark, [0.0, 0.0, 5.0, 10.0, -5.0])
    got = _col(df.withColumn("c", ind.pct_change("x", ["series_id"], "date")), "c")
    assert got == [None, None, None, 1.0, -1.5]
    df = _series(spark, [100.0, 200.0, 100.0])
    got = _col(df.withColumn("r", ind.forward_log_return("x", 1, ["series_id"], "date")), "r")
    assert np.allclose(got[:2], [np.log(2), -np.log(2)]) and got[2] is None


def test_indicators_do_not_look_ahead(spark):
    from ratewise.operators.features import add_technical_indicators
    rng = np.random.default_rng(3)
    vals = [float(v) for v in 1000 + np.cumsum(rng.normal(size=120))]
    base = add_technical_indicators(_series(spark, vals, name="usd_krw"))
    changed = add_technical_indicators(_series(spark, vals[:100] + [v * 2 for v in vals[100:]], name="usd_krw"))
    cols = ["ma7", "ma60", "macd", "rsi", "bb_mid", "bb_std"]
    a = base.where(F.col("date") < D0 + dt.timedelta(days=100)).select("date", *cols)
    b = changed.where(F.col("date") < D0 + dt.timedelta(days=100)).select("date", *cols)
    assert a.exceptAll(b).count() == 0
