"""Panel jobs against plain pandas versions written from their definitions."""

import os

import pytest

from ratewise.jobs import features, ingest
from tests import bruteforce as bf

FOLDERS = ["sf0.001", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
def test_fill_gaps(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    ref = bf.fill_frame(bf.align(bf.valid_closes(d)), bf.MARKET)
    bf.frames_match(ingest.fill_gaps_job(spark, d), ref, ["series_id", "date"], bf.MARKET)


@pytest.mark.parametrize("folder", FOLDERS)
def test_integrate_panel(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    bf.frames_match(ingest.integrate_panel_job(spark, d), bf.integrate(d), ["series_id", "date"], bf.STORED)


@pytest.mark.parametrize("folder", FOLDERS)
def test_technical_indicators(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    m = bf.read(d, "macro_daily")
    parts = []
    for _, g in m.groupby("series_id"):
        g = g.sort_values("date").reset_index(drop=True)
        parts.append(bf.pd.concat([g[["series_id", "date", "usd_krw"]], bf.indicators(g.usd_krw)], axis=1))
    ref = bf.pd.concat(parts)
    cols = ["ma7", "ma60", "macd", "rsi", "bb_mid", "bb_std", "bb_upper", "bb_lower"]
    bf.frames_match(features.technical_indicators_job(spark, d), ref, ["series_id", "date"], cols, rel=1e-7)


@pytest.mark.parametrize("folder", FOLDERS)
def test_build_feature_table(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    ref = bf.feature_table(d)
    cols = bf.STORED + ["ma7", "ma60", "macd", "rsi", "bb_mid", "bb_std", "target_return", "wti_price_chg",
                        "dxy_chg"]
    bf.frames_match(features.feature_rows(spark, d), ref, ["series_id", "date"], cols, rel=1e-7)


@pytest.mark.parametrize("folder", FOLDERS)
def test_exchange_advice(spark, data_root, folder):
    from ratewise.jobs import advice
    d = os.path.join(data_root, folder)
    got = advice.advice_rows(spark, d).toPandas().set_index("request_id").sort_index()
    ref = bf.advice(d).set_index("request_id").sort_index()
    assert list(got.index) == list(ref.index)
    assert list(got.status) == list(ref.status)
    assert [None if v is None or v != v else v for v in got.run_id] == \
        [None if v is None or v != v else v for v in ref.run_id]
    assert [v if v else None for v in got.action] == [v if v else None for v in ref.action]
    for c in ("min_rate", "day_number", "amount"):
        a, b = got[c].astype(float).to_numpy(), ref[c].astype(float).to_numpy()
        assert bf.np.all((bf.np.isnan(a) & bf.np.isnan(b)) | bf.np.isclose(a, b, rtol=1e-12)), c


@pytest.mark.parametrize("folder", FOLDERS)
def test_early_stop_selection(spark, data_root, folder):
    from ratewise.jobs import runs
    d = os.path.join(data_root, folder)
    bf.frames_match(runs.early_stop_selection_job(spark, d), bf.early_stop(d), ["run_id"],
                    ["stop_epoch", "selected_epoch", "selected_val_loss", "stopped_early"])


@pytest.mark.parametrize("folder", FOLDERS)
def test_daily_rates_asof(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    bf.frames_match(ingest.daily_rates_asof_job(spark, d), bf.rates_asof(d), ["series_id", "date"],
                    bf.RATES + ["ird"])
