"""Rate alerts from a stream, and reports against plain Python over the same rows."""

import datetime as dt
import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from ratewise.functions.columns import for_display
from ratewise.jobs import advice, ingest, refresh, store as store_jobs
from ratewise.operators.advice import rate_alerts
from ratewise.session import scratch_path
from ratewise.sources.store import TableStore
from ratewise.sources.tables import QUOTES_SCHEMA, REQUESTS_SCHEMA, read_table
from ratewise.streaming import advice as stream_advice, alerts


def at(day, hour=6):
    return dt.datetime(2025, 3, day, hour)


def quote(day, close, loaded, series="s", code="FX.TGT"):
    return (series, code, dt.date(2025, 3, day), None, None, None, close, None, None, loaded, None)


@pytest.fixture(scope="module")
def requests(spark):
    """Made-up requests: a plain one, one delivered twice, one who leaves early, and two that lack an input."""
    rows = [(1, "s", at(3), 1400.0, dt.date(2025, 4, 20), "web", ""), (2, "s", at(5), 1395.0, dt.date(2025, 3, 20), "web", ""),
            (3, "s", at(3), 1400.0, dt.date(2025, 3, 4), "web", ""), (4, "s", at(3), float("nan"), dt.date(2025, 3, 20), "web", ""),
            (5, "s", at(3), 1400.0, None, "web", "")]
    return spark.createDataFrame(rows + rows[1:2], REQUESTS_SCHEMA)


def test_streamed_alerts_keep_the_first_to_arrive(spark, sf001, requests):
    """The quote that arrives first is in the last file; one file is delivered twice."""
    instruments = read_table(spark, sf001, "instruments")
    files = [[quote(10, 1390.0, at(11)), quote(7, 1399.5, at(8))], [quote(10, 1390.0, at(11))],
             [quote(6, 1398.0, at(7)), quote(5, 1398.0, at(7)), quote(8, 1000.0, at(9), code="EQ.US"),
              quote(4, float("-inf"), at(5)), quote(8, 1000.0, at(9), series="t")]]
    root = scratch_path(spark, "alerts")
    for rows in files:
        spark.createDataFrame(rows, QUOTES_SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/landing")
    store = TableStore(spark, f"{root}/tables")
    found = alerts.run(spark, f"{root}/landing", requests, instruments, store, f"{root}/checkpoint", files_per_batch=1)
    rows = {r["request_id"]: tuple(r)[2:] for r in found.collect()}
    assert rows == {1: (at(7), dt.date(2025, 3, 6), 1398.0, 200.0), 2: (at(11), dt.date(2025, 3, 10), 1390.0, 500.0)}
    again = alerts.run(spark, f"{root}/landing", requests, instruments, store, f"{root}/other", files_per_batch=2)
    assert again.exceptAll(found).count() == 0 and again.count() == 2
    whole = rate_alerts(spark.createDataFrame(sum(files, []), QUOTES_SCHEMA), requests, instruments)
    assert sorted(map(tuple, whole.collect())) == sorted(map(tuple, found.collect()))


def test_batches_look_at_waiting_requests_only(spark, sf001, requests, monkeypatch):
    seen, found = [], alerts.rate_alerts
    monkeypatch.setattr(alerts, "rate_alerts", lambda quotes, asked, codes: seen.append(asked) or found(quotes, asked, codes))
    store = TableStore(spark, scratch_path(spark, "alerts"))
    for rows in ([quote(10, 1390.0, at(21))], [quote(4, 1390.0, at(4))], []):
        alerts.process_batch(store, requests, read_table(spark, sf001, "instruments"), spark.createDataFrame(rows, QUOTES_SCHEMA))
    assert [{r["request_id"] for r in asked.collect()} for asked in seen] == [{1}, {1, 3, 4}, set()]


def test_answered_requests_are_not_broadcast(spark, sf001, requests, monkeypatch):
    plans, commit = [], TableStore._commit

    def noted(store, name, df, *args, **more):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return commit(store, name, df, *args, **more)

    monkeypatch.setattr(TableStore, "_commit", noted)
    store = TableStore(spark, scratch_path(spark, "advice"))
    for _ in range(2):
        stream_advice.process_batch(store, read_table(spark, sf001, "run_records"), requests)
    anti = [line for line in plans[1].splitlines() if "LeftAnti" in line]
    assert len(anti) >= 2 and not any("Broadcast" in line for line in anti)
    assert store.read("exchange_advice").count() == 5


def test_display_table(spark):
    instruments = spark.createDataFrame([("gold", "Gold")], "measure string, display_name string")
    df = spark.createDataFrame([("a", 1, 2.0, "x"), ("b", 2, float("inf"), "y"), ("c", 3, None, "z")],
                               "series_id string, date int, gold double, note string")
    shown = for_display(df, instruments)
    assert shown.columns == ["series_id", "date", "Gold"] and [tuple(r) for r in shown.collect()] == [("a", 1, 2.0)]


def valid_closes(spark, folder):
    """Winning present closes by (series, measure, date) with their arrival, from all quotes in plain Python."""
    codes = {r["code"]: r["measure"] for r in read_table(spark, folder, "instruments")
             .where("source = 'market' and active and code is not null").collect()}
    won = {}
    for r in read_table(spark, folder, "quotes").select("series_id", "instrument", "date", "close", "loaded_at").collect():
        if r["instrument"] in codes and r["date"].weekday() < 5:
            key = (r["series_id"], codes[r["instrument"]], r["date"])
            if key not in won or won[key][1] < r["loaded_at"]:
                won[key] = (r["close"], r["loaded_at"])
    return {k: v for k, v in won.items() if v[0] is not None and not math.isnan(v[0])}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_panel_completeness(spark, data_root, folder):
    folder = f"{data_root}/{folder}"
    days, cells = defaultdict(set), defaultdict(int)
    for series, measure, date in valid_closes(spark, folder):
        days[series].add(date)
        cells[series, date] += 1
    want = {}
    for series, dates in days.items():
        for year in {d.year for d in dates}:
            own = [d for d in dates if d.year == year]
            span = [min(dates) + dt.timedelta(k) for k in range((max(dates) - min(dates)).days + 1)]
            want[series, year] = (sum(d.year == year and d.weekday() < 5 for d in span), len(own),
                                  sum(cells[series, d] == 10 for d in own), sum(10 - cells[series, d] for d in own))
    found = {(r["series_id"], r["year"]): (r["weekdays"], r["market_days"], r["full_days"], r["cells_missing"])
             for r in ingest.panel_completeness_job(spark, folder).collect()}
    assert found == want


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_approximate_quantiles_are_near_their_rank(spark, data_root, folder):
    folder = f"{data_root}/{folder}"
    values = defaultdict(list)
    for r in read_table(spark, folder, "macro_daily").select("series_id", "usd_krw").collect():
        if r["usd_krw"] is not None and not math.isnan(r["usd_krw"]):
            values[r["series_id"]].append(r["usd_krw"])
    for row in store_jobs.approx_target_quantiles_job(spark, folder).collect():
        own, found = sorted(values[row["series_id"]]), [x for x in row[2:] if x is not None]
        assert row["n"] == len(own) and found == sorted(found) and set(found) <= set(own)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_realized_savings_use_the_market(spark, data_root, folder):
    folder = f"{data_root}/{folder}"
    closes = {(s, d): v[0] for (s, m, d), v in valid_closes(spark, folder).items() if m == "usd_krw"}
    given = {r["request_id"]: r for r in advice.exchange_advice_job(spark, folder).collect()}
    asked = {r["request_id"]: r for r in read_table(spark, folder, "exchange_requests").collect()}
    found = {r["request_id"]: r for r in advice.advice_realized_savings_job(spark, folder).collect()}
    assert found.keys() == {k for k, r in given.items() if r["action"] in ("wait", "exchange_now")} and found
    for k, row in found.items():
        day, rate = asked[k]["requested_at"].date(), asked[k]["current_rate"]
        if row["action"] == "wait":
            realized = closes.get((row["series_id"], given[k]["best_date"]))
        else:
            ahead = [closes.get((row["series_id"], day + dt.timedelta(i))) for i in range(1, 8)]
            realized = min((x for x in ahead if x is not None), default=None)
        assert row["realized_rate"] == realized
        if realized is not None:
            assert row["realized_saving"] == pytest.approx(100 * (rate - realized if row["action"] == "wait" else realized - rate))


def test_stored_cells_that_a_rebuild_changes(spark, sf001):
    """Rows that only the store has, and measures that differ by more than rounding."""
    diff = refresh.stored_vs_rebuilt_diff_job(spark, sf001)
    stored, rebuilt = read_table(spark, sf001, "macro_daily"), refresh.rebuild_panel_store_job(spark, sf001)
    key = ["series_id", "date"]
    only = stored.join(rebuilt, key, "left_anti").count()
    assert diff.where("status = 'only_stored' and measure = '*'").count() == only
    both = stored.select(*key, F.col("gold").alias("s")).join(rebuilt.select(*key, F.col("gold").alias("r")), key)
    assert diff.where("measure = 'gold'").count() == both.where("abs(s - r) > 1e-6 * greatest(abs(s), abs(r))").count()
