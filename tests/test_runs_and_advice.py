import datetime as dt

import pytest

from ratewise.operators import advice as ad
from ratewise.operators import runs as rn

HORIZON = [1400.0, 1398.0, 1395.0, 1395.0, 1399.0, 1402.0, 1404.0]
T0 = dt.datetime(2026, 3, 1, 3, 0)


def _runs(spark, rows):
    schema = "series_id string, run_id string, trained_date timestamp_ntz, predicted_rates array<double>"
    return spark.createDataFrame(rows, schema)


def _requests(spark, rows):
    schema = ("request_id long, series_id string, requested_at timestamp_ntz, current_rate double, "
              "travel_date date, channel string, user_agent string")
    return spark.createDataFrame(rows, schema)


def test_early_stop_golden(spark):
    df = spark.createDataFrame([("r", e, v) for e, v in enumerate([5.0, 3.0, 4.0, 3.0, 1.0])],
                               "run_id string, epoch int, val_loss double")
    r = rn.early_stop_selection(df, patience=2).collect()[0]
    assert (r.stop_epoch, r.selected_epoch, r.selected_val_loss, r.stopped_early) == (3, 1, 3.0, True)
    none = spark.createDataFrame([("r", 0, None), ("r", 1, 2.0)], "run_id string, epoch int, val_loss double")
    r = rn.early_stop_selection(none, patience=5).collect()[0]
    assert (r.stop_epoch, r.selected_epoch, r.stopped_early) == (1, 1, False)


def test_latest_run_breaks_ties_by_run_id_and_horizon_slices(spark):
    runs = _runs(spark, [("a", "r1", T0, [1.0] * 10), ("a", "r2", T0, [float(i) for i in range(10)]),
                         ("b", "r3", T0, [5.0, 4.0]), ("c", "r4", T0, [])])
    latest = rn.latest_run(runs)
    assert {r.series_id: r.run_id for r in latest.collect()} == {"a": "r2", "b": "r3", "c": "r4"}
    h = {(r.series_id, r.day_number): r for r in rn.forecast_horizon(latest, "2027-01-01").collect()}
    assert [h[("a", d)].rate for d in range(1, 8)] == [3.0, 4.0, 5.0, 6.0, 7.0, 8.0, 9.0]
    assert h[("a", 3)].forecast_date == dt.date(2027, 1, 3)
    assert [h[("b", d)].rate for d in (1, 2)] == [5.0, 4.0] and ("c", 1) not in h
    stats = {r.series_id: r for r in rn.horizon_stats(rn.forecast_horizon(latest, "2027-01-01")).collect()}
    assert stats["b"].best_day_number == 2 and stats["b"].n == 2


def test_backtest_tail_cuts_to_shortest(spark):
    schema = ("series_id string, run_id string, predicted_rates array<double>, actual_rates array<double>, "
              "dates array<date>")
    d = [dt.date(2026, 1, 1) + dt.timedelta(days=i) for i in range(5)]
    df = spark.createDataFrame([("s", "r", [1.0, 2.0, 3.0, 4.0, 5.0], [1.0, 2.0, 3.0], d)], schema)
    out = rn.backtest_tail(df, last=2).orderBy("pos").collect()
    assert [(r.pos, r.predicted_rate, r.actual_rate, r.date) for r in out] == [(1, 2.0, 2.0, d[1]),
                                                                              (2, 3.0, 3.0, d[2])]


@pytest.mark.parametrize("rate,action,day,amount", [(1400.0, "wait", 3, 500.0), (1390.0, "exchange_now", None, 500.0),
                                                    (1396.0, "any_time", None, None),
                                                    (1394.0, "any_time", None, None)])
def test_exchange_advice_branches(spark, rate, action, day, amount):
    runs = _runs(spark, [("s", "run", T0, HORIZON)])
    req = _requests(spark, [(1, "s", T0 + dt.timedelta(days=3), rate, dt.date(2026, 4, 1), "web", "x")])
    adv = ad.exchange_advice(ad.request_validation(req, runs, with_advice_inputs=True)).collect()[0]
    assert (adv.status, adv.action, adv.day_number) == ("ok", action, day)
    assert adv.amount == (pytest.approx(amount) if amount else None)
    assert adv.avg_rate == pytest.approx(1399.0)
    if action == "wait":
        assert adv.best_date == dt.date(2026, 3, 4) + dt.timedelta(days=2)


def test_validation_statuses_and_run_in_force(spark):
    runs = _runs(spark, [("s", "old", T0, HORIZON), ("s", "new", T0 + dt.timedelta(days=40), [1.0]),
                         ("s", "empty", T0 + dt.timedelta(days=80), [])])
    rows = [(1, "s", T0 + dt.timedelta(days=1), 1400.0, dt.date(2026, 5, 1), "web", "x"),
            (1, "s", T0 + dt.timedelta(days=1), 1400.0, dt.date(2026, 5, 1), "web", "x"),
            (2, "s", T0 + dt.timedelta(days=45), 1400.0, dt.date(2026, 5, 1), "web", "x"),
            (3, "s", T0 + dt.timedelta(days=90), 1400.0, dt.date(2026, 5, 1), "web", "x"),
            (4, "s", T0 - dt.timedelta(days=1), 1400.0, dt.date(2026, 5, 1), "web", "x"),
            (5, "S", T0 + dt.timedelta(days=1), 1400.0, dt.date(2026, 5, 1), "web", "x"),
            (6, "s", T0 + dt.timedelta(days=1), float("nan"), dt.date(2026, 5, 1), "web", "x"),
            (7, "s", T0 + dt.timedelta(days=1), 0.0, None, "web", "x"),
            (8, "s", T0 + dt.timedelta(days=1), -3.0, dt.date(2020, 1, 1), "web", "x")]
    out = {r.request_id: (r.status, r.run_id) for r in ad.request_validation(_requests(spark, rows), runs).collect()}
    assert out == {1: ("ok", "old"), 2: ("ok", "new"), 3: ("no_forecast", "empty"), 4: ("no_forecast", None),
                   5: ("no_forecast", None), 6: ("missing_input", "old"), 7: ("missing_input", "old"),
                   8: ("ok", "old")}


def test_request_volume_counts_distinct_ids(spark):
    rows = [(1, "s", T0, 1.0, None, "web", "x"), (1, "s", T0, 1.0, None, "web", "x"),
            (2, "s", T0, None, dt.date(2026, 1, 1), "web", "x"), (3, "S", T0, 1.0, None, "web", "x")]
    out = {r.series_id: r for r in ad.request_volume_daily(_requests(spark, rows)).collect()}
    s = out["s"]
    assert (s.n_rows, s.n_requests, s.n_with_rate, s.n_with_travel_date) == (3, 2, 1, 1)
    assert out["S"].n_requests == 1


def test_loss_history_summary_marker_and_ratios(spark):
    rows = [("r", "s", e, 2.0, v) for e, v in enumerate([4.0, None, 1.0, 1.0])] + [("r", "s", 0, 2.0, 4.0)]
    df = spark.createDataFrame(rows, "run_id string, series_id string, epoch int, loss double, val_loss double")
    r = rn.loss_history_summary(df, patience=2).collect()[0]
    assert (r.epochs, r.first_ratio, r.last_ratio, r.best_epoch, r.best_val_loss, r.marker_epoch) == \
        (4, 2.0, 0.5, 2, 1.0, 2)


def test_advice_summary_outcomes(spark):
    adv = spark.createDataFrame(
        [("s", T0, "ok", "wait", 5.0), ("s", T0, "ok", "wait", None), ("s", T0, "missing_input", None, None)],
        "series_id string, requested_at timestamp_ntz, status string, action string, amount double")
    out = {r.outcome: r for r in ad.advice_summary(adv).collect()}
    assert out["wait"].n_requests == 2 and out["wait"].total_amount == 5.0 and out["wait"].avg_amount == 5.0
    assert out["missing_input"].total_amount is None


def test_advice_messages_name_the_currency_and_round_halves_up(spark):
    adv = spark.createDataFrame(
        [(1, "s", "ok", "wait", 1395.005, 1404.0, 1399.0, 3, dt.date(2026, 3, 6), 0.5),
         (2, "other", "ok", "any_time", 1.0, 2.0, 1.5, None, None, None),
         (3, "s", "no_forecast", None, None, None, None, None, None, None)],
        "request_id long, series_id string, status string, action string, min_rate double, max_rate double, "
        "avg_rate double, day_number int, best_date date, amount double")
    panels = spark.createDataFrame([("s", "KRW")], "series_id string, quote_currency string")
    out = {r.request_id: r.message for r in ad.advice_messages(adv, panels).collect()}
    assert out == {1: "Wait until 2026-03-06 (day 3): the rate should fall to 1395.01 KRW. "
                      "Exchanging now may cost 0.50 KRW more per 100 USD.",
                   2: "Exchange any time: the rate should stay between 1.00 and 2.00 ?.",
                   3: "No forecast yet. Please try again later."}


def test_outlook_accuracy_pairs_rates_with_closes(spark):
    first, second = dt.datetime(2026, 3, 3, 3), dt.datetime(2026, 3, 5, 3)
    runs = _runs(spark, [("s", "a", first, [10.0]), ("s", "b", second, [14.0]), ("s", "c", T0, [9.0]), ("s", "d", T0, [])])
    closes = spark.createDataFrame([("s", dt.date(2026, 3, d), c) for d, c in ((2, 11.0), (3, 11.0), (4, 12.0), (5, 11.0))],
                                   "series_id string, date date, close double")
    r, = rn.outlook_accuracy(runs, closes).collect()
    assert (r.day_number, r.n, r.bias, r.mae, r.mae_unchanged) == (1, 2, 1.0, 2.0, 0.5)
    assert r.rmse == pytest.approx(5 ** 0.5)


def test_dashboard_page_of_full_and_empty_runs(spark):
    days = [dt.date(2026, 1, d) for d in range(1, 10)]
    runs = spark.createDataFrame(
        [("s", "m", T0, 17.824, -0.5, [1234.565] * 9, [1.0] * 8, days), ("e", "m", T0, None, None, [], [], [])],
        "series_id string, model_type string, trained_date timestamp_ntz, rmse double, r2_score double, "
        "predicted_rates array<double>, actual_rates array<double>, dates array<date>")
    panels = spark.createDataFrame([("s", "USD/KRW")], "series_id string, pair_name string")
    page = {r.series_id: r for r in rn.dashboard_pages(runs, panels, "2027-01-01", last=2).collect()}
    s, e = page["s"], page["e"]
    assert (s.pair_name, s.rmse_text, s.r2_text, s.default_rate) == ("USD/KRW", "17.82", "-0.5000", 1234.57)
    assert s.outlook_dates == [dt.date(2027, 1, d) for d in range(1, 8)] and s.chart_dates == days[6:8]
    assert (e.pair_name, e.rmse_text, e.default_rate, e.outlook_rates, e.chart_dates) == (None, "-", None, [], [])
    assert e.default_travel_date == dt.date(2027, 1, 8)
