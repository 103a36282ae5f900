import datetime as dt

import pytest
from pyspark.sql import functions as F

from ratewise.catalog import MARKET_MEASURES, RATE_MEASURES, STORED_MEASURES
from ratewise.operators import align as al
from ratewise.operators import panel_store as ps
from ratewise.session import scratch_path
from ratewise.sources.quotes import quote_quarantine, quote_scan
from ratewise.sources.store import TableStore
from ratewise.sources.tables import STORED_SCHEMA

OLD = dt.datetime(2026, 1, 1)
NOW = "2027-01-01T03:00:00"


def _stored(spark, rows):
    out = []
    for sid, d, v, ts in rows:
        vals = [v] + [1.0] * (len(STORED_MEASURES) - 1)
        out.append((sid, d, *vals, ts, ts))
    return spark.createDataFrame(out, STORED_SCHEMA)


def test_upsert_golden_audit_times(spark):
    d = [dt.date(2026, 1, i) for i in range(1, 5)]
    stored = _stored(spark, [("s", d[0], 1.0, OLD), ("s", d[1], 2.0, OLD), ("s", d[2], 3.0, OLD)])
    batch = _stored(spark, [("s", d[1], 2.0, OLD), ("s", d[2], 9.0, OLD), ("s", d[3], 4.0, OLD)])
    merged = ps.upsert(stored, batch, NOW)
    got = {r.date: r for r in merged.collect()}
    now = dt.datetime(2027, 1, 1, 3)
    assert [got[x].usd_krw for x in d] == [1.0, 2.0, 9.0, 4.0]
    assert [got[x].updated_at == now for x in d] == [False, False, True, True]
    assert [got[x].created_at == now for x in d] == [False, False, False, True]
    again = ps.upsert(merged, batch, NOW)
    assert again.exceptAll(merged).count() == 0


def test_upsert_null_in_batch_replaces_and_counts_as_change(spark):
    d = dt.date(2026, 1, 1)
    stored = _stored(spark, [("s", d, 1.0, OLD)])
    batch = _stored(spark, [("s", d, 1.0, OLD)]).withColumn("gold", F.lit(None).cast("double"))
    r = ps.upsert(stored, batch, NOW).collect()[0]
    assert r.gold is None and r.updated_at == dt.datetime(2027, 1, 1, 3)


def test_merge_rejects_repeated_key_and_ignores_empty_batch(spark):
    store = TableStore(spark, scratch_path(spark, "test-store"))
    d = dt.date(2026, 1, 1)
    store.replace("t", _stored(spark, [("s", d, 1.0, OLD)]))
    with pytest.raises(ps.ConstraintViolation):
        ps.merge_into_store(store, "t", _stored(spark, [("s", d, 1.0, OLD), ("s", d, 2.0, OLD)]), NOW)
    report = {}
    out = ps.merge_into_store(store, "t", spark.createDataFrame([], STORED_SCHEMA), NOW, report=report)
    assert report["batch_rows"] == 0 and out.count() == 1


def test_table_store_replace_and_idempotent_append(spark):
    store = TableStore(spark, scratch_path(spark, "test-store"))
    assert not store.exists("x")
    store.ensure("x", spark.createDataFrame([], "k long").schema)
    assert store.read("x").count() == 0
    store.replace("x", spark.range(3).withColumnRenamed("id", "k"))
    store.append("x", spark.range(2, 5).withColumnRenamed("id", "k"), key=["k"])
    store.append("x", spark.range(2, 5).withColumnRenamed("id", "k"), key=["k"])
    assert sorted(r.k for r in store.read("x").collect()) == [0, 1, 2, 3, 4]


def test_refresh_plan_golden(spark):
    panels = spark.createDataFrame([("a",), ("b",), ("c",)], "series_id string")
    stored = _stored(spark, [("a", dt.date(2026, 1, 9), 1.0, OLD), ("b", dt.date(2026, 1, 5), 1.0, OLD),
                             ("z", dt.date(2026, 1, 5), 1.0, OLD)])
    plan = {r.series_id: r for r in ps.refresh_plan(panels, stored, "2026-01-10").collect()}
    assert set(plan) == {"a", "b", "c"}
    assert plan["a"].action == "skip" and plan["b"].start_date == dt.date(2026, 1, 6)
    assert plan["c"].start_date == dt.date(2026, 1, 10) - dt.timedelta(days=5475) and plan["c"].action == "fetch"


def test_constraint_violations(spark):
    d = dt.date(2026, 1, 1)
    df = _stored(spark, [("s", d, 1.0, OLD), ("s", d, 1.0, OLD), ("t", d, float("nan"), OLD)])
    got = {(r.series_id, r.kind): r.n for r in ps.constraint_violations(df).collect()}
    assert got == {("s", "duplicate_key"): 2, ("t", "null_target"): 1}


def _instruments(spark):
    rows = [("usd_krw", 1, "FX.TGT", "market", True), ("gold", 10, "CMD.AU", "market", True),
            ("brent_price", None, "CMD.BRN", "market", False), ("us_rate", 12, "RT.POLICY", "rates", True)]
    return spark.createDataFrame(rows, "measure string, position int, code string, source string, active boolean")


def test_quarantine_reasons_and_law(spark):
    # made-up landed quote rows covering every quarantine reason
    mon, sat = dt.date(2026, 1, 5), dt.date(2026, 1, 3)
    t1, t2 = dt.datetime(2026, 1, 6), dt.datetime(2026, 1, 9)
    rows = [("s", "FX.TGT", mon, 1.0, t1), ("s", "FX.TGT", mon, 1.0, t1),
            ("s", "CMD.AU", mon, 5.0, t1), ("s", "CMD.AU", mon, None, t2),
            ("s", " fx.tgt", mon, 1.0, t1), ("s", "CMD.BRN", mon, 1.0, t1),
            ("s", "FX.TGT", sat, 1.0, t1), ("s", "FX.TGT", dt.date(2026, 1, 6), float("nan"), t1),
            ("s", "FX.TGT", dt.date(2026, 1, 7), 0.0, t1)]
    q = spark.createDataFrame([(a, b, c, None, None, None, d, None, None, e, "f") for a, b, c, d, e in rows],
                              "series_id string, instrument string, date date, open double, high double, "
                              "low double, close double, adj_close double, volume long, "
                              "loaded_at timestamp_ntz, source_file string")
    labels = quote_quarantine(q, _instruments(spark))
    assert labels.count() == len(rows)
    counts = {r.reason: r["count"] for r in labels.groupBy("reason").count().collect()}
    assert counts == {"accepted": 2, "duplicate": 1, "superseded": 1, "missing_close": 2,
                      "unknown_instrument": 2, "weekend": 1}
    accepted = labels.where(F.col("reason") == "accepted").select("series_id", "date", "close")
    scan = quote_scan(q, _instruments(spark)).select("series_id", "date", "close")
    assert accepted.exceptAll(scan).count() == 0 and scan.exceptAll(accepted).count() == 0


def test_expand_copies_spreads_large_groups(spark):
    from ratewise.sources.quotes import expand_copies
    df = spark.createDataFrame([("a", 1), ("b", 3), ("c", 7)], "k string, n long")
    out = expand_copies(df, "n", "i", chunk=3)
    got = sorted((r.k, r.i) for r in out.collect())
    assert got == [("a", 1)] + [("b", i) for i in range(1, 4)] + [("c", i) for i in range(1, 8)]


def test_merge_of_new_dates_appends_and_equals_full_merge(spark):
    d = [dt.date(2026, 1, i) for i in range(1, 5)]
    stored = _stored(spark, [("s", d[0], 1.0, OLD), ("s", d[1], 2.0, OLD)])
    batch = _stored(spark, [("s", d[2], 3.0, OLD), ("s", d[3], 4.0, OLD), ("t", d[0], 5.0, OLD)])
    store = TableStore(spark, scratch_path(spark, "test-store"))
    store.replace("t", stored)
    out = ps.merge_into_store(store, "t", batch, NOW)
    assert len(store.live_paths("t")) == 2
    full = ps.upsert(stored, batch, NOW)
    assert out.exceptAll(full).count() == 0 and full.exceptAll(out).count() == 0


def test_merge_rewrites_only_touched_years(spark):
    d_old, d_new = dt.date(2024, 5, 1), dt.date(2026, 5, 1)
    stored = _stored(spark, [("s", d_old, 1.0, OLD), ("s", d_new, 2.0, OLD)])
    batch = _stored(spark, [("s", d_new, 7.0, OLD)])
    store = TableStore(spark, scratch_path(spark, "test-store"))
    ps.write_panel_table(store, "t", stored)
    out = ps.merge_into_store(store, "t", batch, NOW)
    full = ps.upsert(stored, batch, NOW)
    assert out.exceptAll(full).count() == 0 and full.exceptAll(out).count() == 0
    assert out.columns == full.columns
    live = store._live("t")
    assert live[0][2] == ["2026"] and len(live) == 2
    again = ps.merge_into_store(store, "t", batch, NOW)
    assert again.exceptAll(full).count() == 0 and again.count() == 2


def test_merge_reads_only_the_years_of_the_batch(spark):
    store = TableStore(spark, scratch_path(spark, "pruned-merge"))
    ps.write_panel_table(store, "t", _stored(spark, [("s", dt.date(y, 1, 5), float(y), OLD) for y in (2024, 2025, 2026)]))
    touched = store.read("t", only=[2025])
    assert [r.usd_krw for r in touched.collect()] == [2025.0]
    plan = touched._jdf.queryExecution().executedPlan().toString()
    assert "_year" in plan.split("PartitionFilters: [")[1].split("PushedFilters")[0]
    out = ps.merge_into_store(store, "t", _stored(spark, [("s", dt.date(2025, 1, 5), 7.0, OLD)]), NOW)
    assert sorted(r.usd_krw for r in out.collect()) == [7.0, 2024.0, 2026.0]


def test_missing_sources_include_panels_without_any_row(spark):
    closes = spark.createDataFrame([("s", "usd_krw")], "series_id string, measure string")
    rates = spark.createDataFrame([("s", "us_rate")], "series_id string, measure string")
    panels = spark.createDataFrame([("s",), ("silent",)], "series_id string")
    missing = {r.series_id: r.missing for r in al.missing_measures(closes, rates, panels).collect()}
    assert set(missing["silent"]) == set(MARKET_MEASURES + RATE_MEASURES)
    assert len(missing["s"]) == len(missing["silent"]) - 2
