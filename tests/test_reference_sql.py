"""Jobs against their reference SQL, run by DuckDB over the same tables."""

import math
import os

import duckdb
import pytest

from ratewise.jobs import advice, ingest, refresh, runs, store

CASES = {
    "quote_scan": (ingest.quote_scan_job, ingest.QUOTE_SCAN_SQL),
    "rate_scan": (ingest.rate_scan_job, ingest.RATE_SCAN_SQL),
    "align_series": (ingest.align_series_job, ingest.ALIGN_SERIES_SQL),
    "quote_revisions": (ingest.quote_revisions_job, ingest.QUOTE_REVISIONS_SQL),
    "table_status": (store.table_status_job, store.TABLE_STATUS_SQL),
    "table_summary": (store.table_summary_job, store.TABLE_SUMMARY_SQL),
    "sample_capacity": (store.sample_capacity_job, store.SAMPLE_CAPACITY_SQL),
    "range_read": (store.range_read_job, store.RANGE_READ_SQL),
    "refresh_plan": (store.refresh_plan_job, store.REFRESH_PLAN_SQL),
    "constraint_check": (store.constraint_check_job, store.CONSTRAINT_CHECK_SQL),
    "latest_run": (runs.latest_run_job, runs.LATEST_RUN_SQL),
    "run_metrics_history": (runs.run_metrics_history_job, runs.RUN_METRICS_HISTORY_SQL),
    "forecast_horizon": (runs.forecast_horizon_job, runs.FORECAST_HORIZON_SQL),
    "horizon_stats": (runs.horizon_stats_job, runs.HORIZON_STATS_SQL),
    "backtest_tail": (runs.backtest_tail_job, runs.BACKTEST_TAIL_SQL),
    "loss_history_summary": (runs.loss_history_summary_job, runs.LOSS_HISTORY_SUMMARY_SQL),
    "request_validation": (advice.request_validation_job, advice.REQUEST_VALIDATION_SQL),
    "exchange_advice": (advice.exchange_advice_job, advice.EXCHANGE_ADVICE_SQL),
    "request_volume_daily": (advice.request_volume_daily_job, advice.REQUEST_VOLUME_DAILY_SQL),
    "daily_rates_asof": (ingest.daily_rates_asof_job, ingest.DAILY_RATES_ASOF_SQL),
    "source_coverage": (refresh.source_coverage_job, refresh.SOURCE_COVERAGE_SQL),
    "stale_series_report": (refresh.stale_series_report_job, refresh.STALE_SERIES_REPORT_SQL),
    "advice_messages": (advice.advice_messages_job, advice.ADVICE_MESSAGES_SQL),
    "outlook_accuracy": (runs.outlook_accuracy_job, runs.OUTLOOK_ACCURACY_SQL),
    "outlook_intervals": (runs.outlook_intervals_job, runs.OUTLOOK_INTERVALS_SQL),
    "advice_summary": (advice.advice_summary_job, advice.ADVICE_SUMMARY_SQL),
}

TABLES = ("instruments", "panels", "quotes", "rates", "macro_daily", "run_records", "loss_history",
          "exchange_requests")


def norm(v):
    if v is None:
        return None
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    try:
        if v != v:
            return None
    except TypeError:
        return None
    if str(v) == "NaT":
        return None
    if hasattr(v, "isoformat"):
        text = v.isoformat().replace(" ", "T")
        return text[:10] if text.endswith("T00:00:00") or len(text) == 10 else text
    if isinstance(v, float):
        return round(v, 6) if math.isfinite(v) else str(v)
    return v


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    d = os.path.join(data_root, request.param)
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{d}/{t}.parquet'")
    return d, con


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, folder, name):
    d, con = folder
    job, sql = CASES[name]
    got = job(spark, d).toPandas()
    exp = con.execute(sql).df()[list(got.columns)]
    a = sorted((tuple(norm(x) for x in r) for r in got.itertuples(index=False)), key=repr)
    b = sorted((tuple(norm(x) for x in r) for r in exp.itertuples(index=False)), key=repr)
    assert a == b
