"""Plain pandas / Python versions of the panel computations, written from their definitions.

They run on one machine over small tables and serve only as references for the tests.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd

MARKET = ["usd_krw", "wti_price", "sp500_index", "kospi_index", "usd_jpy", "usd_cny", "eur_usd", "vix", "gold",
          "dxy"]
RATES = ["us_rate", "kr_rate", "ust_spread"]
STORED = ["usd_krw", "wti_price", "sp500_index", "kospi_index", "kospi_volatility", "usd_jpy", "usd_cny", "eur_usd",
          "vix", "gold", "dxy", "us_rate", "kr_rate", "ird", "ust_spread"]


def read(folder, name):
    return pd.read_parquet(f"{folder}/{name}.parquet")


def valid_closes(folder):
    q, ins = read(folder, "quotes"), read(folder, "instruments")
    codes = ins[(ins.source == "market") & ins.active & ins.code.notna()][["code", "measure"]]
    q = q[pd.to_datetime(q.date).dt.dayofweek < 5].merge(codes, left_on="instrument", right_on="code")
    q = q.sort_values("loaded_at", kind="stable").groupby(["series_id", "measure", "date"]).tail(1)
    return q[q.close.notna()][["series_id", "measure", "date", "close"]]


def rate_obs(folder):
    r, ins = read(folder, "rates"), read(folder, "instruments")
    codes = ins[(ins.source == "rates") & ins.code.notna()][["code", "measure"]]
    r = r.merge(codes, left_on="indicator", right_on="code")
    r = r.sort_values("realtime_start", kind="stable").groupby(["series_id", "measure", "date"]).tail(1)
    return r[r.value.notna()][["series_id", "measure", "date", "value"]]


def align(closes):
    wide = closes.pivot_table(index=["series_id", "date"], columns="measure", values="close", aggfunc="first")
    for m in MARKET:
        if m not in wide.columns:
            wide[m] = np.nan
    return wide[MARKET].reset_index().sort_values(["series_id", "date"]).reset_index(drop=True)


def fill_list(values, leading="backfill"):
    known = [i for i, v in enumerate(values) if v is not None and not (isinstance(v, float) and math.isnan(v))]
    out = []
    for i, v in enumerate(values):
        if i in known:
            out.append(v)
            continue
        prev = [k for k in known if k < i]
        nxt = [k for k in known if k > i]
        if prev and nxt:
            r0, r1 = prev[-1], nxt[0]
            x0, x1 = values[r0], values[r1]
            out.append(x0 + (x1 - x0) * (i - r0) / (r1 - r0))
        elif prev:
            out.append(values[prev[-1]])
        elif nxt and leading == "backfill":
            out.append(values[nxt[0]])
        else:
            out.append(np.nan)
    return out


def fill_frame(df, cols, leading="backfill"):
    parts = []
    for _, g in df.groupby("series_id", sort=False):
        g = g.sort_values("date").copy()
        for c in cols:
            g[c] = fill_list(list(g[c]), leading)
        parts.append(g)
    return pd.concat(parts) if parts else df


def integrate(folder):
    aligned = align(valid_closes(folder))
    filled = fill_frame(aligned, MARKET)
    obs = rate_obs(folder)
    parts = []
    for sid, g in filled.groupby("series_id"):
        g = g.sort_values("date").copy()
        prev = g.kospi_index.shift(1)
        vol = (g.kospi_index / prev.where(prev != 0) - 1).abs() * 100
        g["kospi_volatility"] = vol.fillna(0.0)
        for m in RATES:
            o = obs[(obs.series_id == sid) & (obs.measure == m)].sort_values("date")
            vals = []
            for d in g.date:
                before = o[o.date <= d]
                if len(before):
                    vals.append(before.value.iloc[-1])
                elif len(o):
                    vals.append(o.value.iloc[0])
                else:
                    vals.append(np.nan)
            g[m] = vals
        g["ird"] = g.us_rate - g.kr_rate
        parts.append(g)
    out = pd.concat(parts)
    return out.dropna(subset=STORED)[["series_id", "date"] + STORED]


def indicators(x: pd.Series) -> pd.DataFrame:
    out = pd.DataFrame(index=x.index)
    out["ma7"] = x.rolling(7).mean()
    out["ma60"] = x.rolling(60).mean()
    out["macd"] = x.ewm(span=12, adjust=False).mean() - x.ewm(span=26, adjust=False).mean()
    d = x.diff().fillna(0.0)
    g = d.clip(lower=0).rolling(14).mean()
    loss = (-d).clip(lower=0).rolling(14).mean()
    out["rsi"] = (100 * g / (g + loss)).where((g + loss) != 0)
    out["bb_mid"] = x.rolling(20).mean()
    out["bb_std"] = x.rolling(20).std()
    out["bb_upper"] = out.bb_mid + 2 * out.bb_std
    out["bb_lower"] = out.bb_mid - 2 * out.bb_std
    return out


def feature_table(folder):
    m = read(folder, "macro_daily")
    parts = []
    for _, g in m.groupby("series_id"):
        g = g.sort_values("date").reset_index(drop=True)
        for c in STORED:
            g[c] = fill_list(list(g[c]), leading="keep")
        g = g.dropna(subset=STORED).reset_index(drop=True)
        g = pd.concat([g, indicators(g.usd_krw)], axis=1)
        ahead = g.usd_krw.shift(-7)
        g["target_return"] = np.log(ahead / g.usd_krw).where((ahead > 0) & (g.usd_krw > 0))
        for c in ["wti_price", "sp500_index", "kospi_index", "gold", "dxy"]:
            prev = g[c].shift(1)
            g[f"{c}_chg"] = g[c] / prev.where(prev != 0) - 1
        parts.append(g.dropna())
    return pd.concat(parts)


def frames_match(spark_df, ref: pd.DataFrame, keys, cols, rel=1e-9):
    got = spark_df.toPandas().sort_values(keys).reset_index(drop=True)
    ref = ref.sort_values(keys).reset_index(drop=True)
    assert len(got) == len(ref), (len(got), len(ref))
    for k in keys:
        assert [str(v)[:10] for v in got[k]] == [str(v)[:10] for v in ref[k]], k
    for c in cols:
        a, b = got[c].astype(float).to_numpy(), ref[c].astype(float).to_numpy()
        both = np.isnan(a) & np.isnan(b)
        close = np.isclose(a, b, rtol=rel, atol=1e-9)
        assert np.all(both | close), (c, a[~(both | close)][:5], b[~(both | close)][:5])


def advice(folder):
    req = read(folder, "exchange_requests").drop_duplicates("request_id")
    runs = read(folder, "run_records")
    by_series = {sid: g for sid, g in runs.groupby("series_id")}
    out = []
    for r in req.itertuples(index=False):
        g = by_series.get(r.series_id)
        run = None
        if g is not None:
            cand = g[g.trained_date <= r.requested_at]
            if len(cand):
                run = cand.sort_values(["trained_date", "run_id"]).iloc[-1]
        rate = r.current_rate
        missing = rate is None or (isinstance(rate, float) and math.isnan(rate)) or rate == 0 or \
            r.travel_date is None or (not isinstance(r.travel_date, str) and pd.isna(r.travel_date))
        preds = list(run.predicted_rates) if run is not None else []
        status = "missing_input" if missing else ("no_forecast" if run is None or not preds else "ok")
        row = {"request_id": r.request_id, "status": status, "run_id": None if run is None else run.run_id,
               "action": None, "min_rate": np.nan, "day_number": np.nan, "amount": np.nan}
        if status == "ok":
            h = preds[-min(7, len(preds)):]
            mn = min(h)
            b = h.index(mn)
            diff = rate - mn
            action = "wait" if diff > 1 else ("exchange_now" if diff < -1 else "any_time")
            row.update(action=action, min_rate=mn, day_number=b + 1 if action == "wait" else np.nan,
                       amount=100 * abs(diff) if action != "any_time" else np.nan)
        out.append(row)
    return pd.DataFrame(out)


def early_stop(folder, patience=15, max_epochs=100):
    lh = read(folder, "loss_history").drop_duplicates(["run_id", "epoch"])
    out = []
    for rid, g in lh.groupby("run_id"):
        g = g.sort_values("epoch").head(max_epochs)
        epochs, vals = list(g.epoch), list(g.val_loss)
        best_v, best_k, stop = None, -1, len(epochs) - 1
        for k, v in enumerate(vals):
            if v is not None and not math.isnan(v) and (best_v is None or v < best_v):
                best_v, best_k = v, k
            if k - best_k >= patience:
                stop = k
                break
        sel_k = -1
        best_v2 = None
        for k in range(stop + 1):
            v = vals[k]
            if v is not None and not math.isnan(v) and (best_v2 is None or v < best_v2):
                best_v2, sel_k = v, k
        out.append({"run_id": rid, "stop_epoch": epochs[stop],
                    "selected_epoch": epochs[sel_k] if sel_k >= 0 else np.nan,
                    "selected_val_loss": best_v2 if best_v2 is not None else np.nan,
                    "stopped_early": stop < len(epochs) - 1})
    return pd.DataFrame(out)


def rates_asof(folder):
    closes = valid_closes(folder)
    obs = rate_obs(folder)
    rows = []
    for sid, g in closes.groupby("series_id"):
        days = pd.date_range(g.date.min(), g.date.max(), freq="D").date
        per = {m: obs[(obs.series_id == sid) & (obs.measure == m)].sort_values("date") for m in RATES}
        for d in days:
            row = {"series_id": sid, "date": d}
            for m, o in per.items():
                before = o[o.date <= d]
                row[m] = before.value.iloc[-1] if len(before) else (o.value.iloc[0] if len(o) else np.nan)
            row["ird"] = row["us_rate"] - row["kr_rate"]
            rows.append(row)
    return pd.DataFrame(rows)
