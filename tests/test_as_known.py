"""The panel as known at the time against a day-by-day reading, and window extremes against sliding frames."""

import datetime as dt
import random

import pytest
from pyspark.sql import Window, functions as F

from ratewise.catalog import MARKET_MEASURES, RATE_MEASURES, STORED_MEASURES
from ratewise.operators.as_known import panel_as_known
from ratewise.operators.samples import window_extremes
from ratewise.sources.tables import read_table

DAY = dt.timedelta(days=1)
START = dt.date(2024, 1, 1)


def deliveries(rng, codes, dates, late):
    """Made-up deliveries: (series, code, date, value, arrival), some revised, late, missing or repeated."""
    rows = []
    for series in ("a", "b"):
        for code in codes:
            for date in dates:
                if rng.random() < 0.3:
                    continue
                at = dt.datetime.combine(date, dt.time(6)) + DAY
                for _ in range(rng.choice([1, 1, 1, 2, 3])):
                    value = rng.choice([None, float("nan")] + [round(rng.uniform(1, 9), 2)] * 4)
                    rows.append((series, code, date, value, at))
                    at += rng.choice([dt.timedelta(hours=5), DAY, late * DAY])
    return rows + rows[::7]


def by_reading(market, rates, codes):
    """Every day's row from the deliveries that had arrived two days later, one day after the other."""
    out, before = {}, {}
    for series in ("a", "b"):
        for k in range(60):
            day, newest, opens = START + k * DAY, {}, False
            read_at = dt.datetime.combine(day + 2 * DAY, dt.time())
            for rows in (market, rates):
                won = {}
                for s, code, date, value, at, version in rows:
                    if s == series and code in codes and date <= day and at < read_at:
                        if rows is rates or date.weekday() < 5:
                            if (code, date) not in won or won[code, date][0] < version:
                                won[code, date] = (version, value)
                for (code, date), (_, value) in sorted(won.items(), key=lambda x: x[0][1]):
                    if value is not None and value == value:
                        newest[codes[code]] = value
                        opens |= rows is market and date == day
            if opens:
                kospi, last = newest.get("kospi_index"), before.get(series)
                newest["kospi_volatility"] = abs(kospi / last - 1) * 100 if kospi is not None and last else 0.0
                before[series] = kospi
                us, kr = newest.get("us_rate"), newest.get("kr_rate")
                newest["ird"] = None if us is None or kr is None else us - kr
                out[series, day] = [newest.get(m) for m in STORED_MEASURES]
    return out


@pytest.mark.parametrize("seed", range(3))
def test_panel_equals_a_reading_of_every_day(spark, sf001, seed):
    rng = random.Random(seed)
    instruments = read_table(spark, sf001, "instruments")
    codes = {r["code"]: r["measure"] for r in instruments.where("code is not null and active").collect()}
    market_codes = [c for c, m in codes.items() if m in MARKET_MEASURES][:5] + ["unknown"]
    rate_codes = [c for c, m in codes.items() if m in RATE_MEASURES]
    market = [(*r, r[4]) for r in deliveries(rng, market_codes, [START + k * DAY for k in range(45)], 20)]
    months = [dt.date(2023, 12, 1), dt.date(2024, 1, 1), dt.date(2024, 2, 1)]
    rates = [(*r, r[4].date()) for r in {r[:3] + (r[4].date(),): r for r in deliveries(rng, rate_codes, months, 9)}.values()]
    quotes = spark.createDataFrame(
        market, "series_id string, instrument string, date date, close double, loaded_at timestamp_ntz, v timestamp_ntz")
    observed = spark.createDataFrame(
        rates, "series_id string, indicator string, date date, value double, loaded_at timestamp_ntz, realtime_start date")
    found = {(r["series_id"], r["date"]): [r[m] for m in STORED_MEASURES]
             for r in panel_as_known(quotes.drop("v"), observed, instruments).collect()}
    want = by_reading(market, rates, codes)
    assert found.keys() == want.keys()
    for key in want:
        assert found[key] == pytest.approx(want[key], nan_ok=True), key


def test_later_deliveries_change_no_earlier_day(spark, sf001):
    tables = [read_table(spark, sf001, t) for t in ("quotes", "rates", "instruments")]
    cut = F.lit("2026-06-03").cast("timestamp_ntz")
    whole = panel_as_known(*tables).where("date <= '2026-06-01'")
    then = panel_as_known(*(t.where(F.col("loaded_at") < cut) for t in tables[:2]), tables[2]).where("date <= '2026-06-01'")
    assert whole.count() > 100 and whole.exceptAll(then).count() == 0 and then.exceptAll(whole).count() == 0


def test_window_extremes_equal_sliding_frames(spark):
    rng = random.Random(4)
    rows = [(s, START + k * DAY, rng.choice([None, float("nan"), rng.random(), rng.random()]), rng.random(), k)
            for s, n in (("a", 50), ("b", 7), ("c", 3)) for k in range(n)]
    df = spark.createDataFrame(rows, "series_id string, date date, x double, y double, _r int")
    frame = Window.partitionBy("series_id").orderBy("date").rowsBetween(-6, 0)
    want = df.select("*", F.array(F.min("x").over(frame), F.min("y").over(frame)).alias("_lo"),
                     F.array(F.max("x").over(frame), F.max("y").over(frame)).alias("_hi"))
    found = window_extremes(df, ["x", "y"], 7)
    assert found.columns == want.columns
    assert found.exceptAll(want).count() == 0 and want.exceptAll(found).count() == 0
