"""Jobs over the bundled test tables, including the odd copy with nulls and repeats."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from ratewise.jobs import advice, features, ingest, refresh, runs, store
from ratewise.plans import refresh as rf
from ratewise.session import scratch_path
from ratewise.sources.store import TableStore
from ratewise.sources.tables import read_table


def _unique(df, keys):
    return df.groupBy(*keys).count().where(F.col("count") > 1).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_keyed_outputs_are_unique(spark, data_root, folder):
    d = os.path.join(data_root, folder)
    assert _unique(ingest.quote_scan_job(spark, d), ["series_id", "measure", "date"])
    assert _unique(ingest.integrate_panel_job(spark, d), ["series_id", "date"])
    assert _unique(features.feature_rows(spark, d), ["series_id", "date"])
    assert _unique(advice.request_validation_job(spark, d), ["request_id"])
    assert _unique(runs.early_stop_selection_job(spark, d), ["run_id"])
    assert _unique(store.range_read_job(spark, d), ["series_id", "date"])


def test_quarantine_accepts_exactly_the_scan(spark, data_root):
    d = os.path.join(data_root, "odd")
    labels = ingest.quote_quarantine_job(spark, d)
    assert labels.count() == read_table(spark, d, "quotes").count()
    instruments = read_table(spark, d, "instruments").select(F.col("code").alias("instrument"), "measure")
    acc = (labels.where(F.col("reason") == "accepted").join(instruments, "instrument")
           .select("series_id", "measure", "date", "close"))
    scan = ingest.quote_scan_job(spark, d, start="1900-01-01", end="2100-01-01")
    assert acc.exceptAll(scan).count() == 0 and scan.exceptAll(acc).count() == 0


def test_feature_table_drops_warm_up_and_label_rows(spark, sf001):
    stored = read_table(spark, sf001, "macro_daily")
    per = {r.series_id: r["count"] for r in stored.groupBy("series_id").count().collect()}
    feats = {r.series_id: r["count"] for r in features.feature_rows(spark, sf001).groupBy("series_id").count().collect()}
    for sid, n in feats.items():
        assert n <= per[sid] - 66


def test_refresh_equals_rebuild_on_new_dates(spark, sf001):
    out = refresh.refresh_panel_store_job(spark, sf001)
    rebuilt = refresh.rebuild_panel_store_job(spark, sf001)
    stored = read_table(spark, sf001, "macro_daily")
    new = out.join(stored.select("series_id", "date"), ["series_id", "date"], "left_anti")
    measures = [c for c in new.columns if c not in ("created_at", "updated_at")]
    assert new.select(*measures).exceptAll(rebuilt.select(*measures)).count() == 0
    assert _unique(out, ["series_id", "date"])


def test_batched_replay_equals_run_by_run(spark, sf001):
    panels, quotes, rates, ins, m = [read_table(spark, sf001, t)
                                     for t in ("panels", "quotes", "rates", "instruments", "macro_daily")]
    as_ofs = rf.schedule("2026-07-02T03:00:00", "2027-01-01T03:00:00", 4)[:5]
    s1 = TableStore(spark, scratch_path(spark, "replay-a"))
    s1.replace("macro_daily", m)
    s2 = TableStore(spark, scratch_path(spark, "replay-b"))
    s2.replace("macro_daily", m)
    a = rf.replay_store_batched(s1, "macro_daily", panels, quotes, rates, ins, as_ofs)
    b = rf.replay_schedule(s2, "macro_daily", panels, quotes, rates, ins, as_ofs)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_replay_gives_each_run_only_the_history_it_needs(spark, sf001):
    """Made-up panels: one stored, one new without stored rows, one without any close of gold."""
    quotes, rates, ins, stored = [read_table(spark, sf001, t).where(f"{key} >= '{first}'") for t, key, first in (
        ("quotes", "date", "2026-01-01"), ("rates", "date", "2025-06-01"), ("instruments", "code", ""), ("macro_daily", "date", "2026-01-01"))]
    one = stored.agg(F.min("series_id")).first()[0]

    def panels_of(df, *names):
        own = df.where(F.col("series_id") == one)
        return own.withColumn("series_id", F.explode(F.array(*map(F.lit, names))))

    gold = [r["code"] for r in ins.where("measure = 'gold'").collect()]
    quotes = (panels_of(quotes, "stored", "new", "no gold")
              .where((F.col("series_id") != "no gold") | ~F.col("instrument").isin(gold)).cache())
    rates = panels_of(rates, "stored", "new", "no gold").cache()
    stored = panels_of(stored, "stored").where("date < '2026-07-01'").cache()
    panels = quotes.select("series_id").distinct()
    as_ofs = rf.schedule("2026-07-02T03:00:00", "2026-11-01T03:00:00", 30)
    cuts = {r["series_id"]: r["_cuts"] for r in rf.history_cuts(quotes, rates, ins, stored, as_ofs, 15 * 365).collect()}
    assert set(cuts) == {"stored", "new"} and cuts["new"].quotes[0] is None
    for name, cut in cuts.items():
        assert all((dt.date.fromisoformat(a[:10]) - day).days < 45 for a, day in zip(as_ofs[1:], cut.quotes[1:])), name
        assert cut.rates[1] > dt.date(2026, 3, 1)
    tables = []
    for replay in (rf.replay_store_batched, rf.replay_schedule):
        store = TableStore(spark, scratch_path(spark, "replay-history"))
        store.replace("macro_daily", stored)
        tables.append(replay(store, "macro_daily", panels, quotes, rates, ins, as_ofs).cache())
    assert tables[0].where("series_id = 'new'").count() > 100
    assert tables[0].exceptAll(tables[1]).count() == tables[1].exceptAll(tables[0]).count() == 0
