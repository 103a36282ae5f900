"""Jobs that rebuild, refresh, replay and audit the stored daily panel table.

Each job writes into a fresh table store under the session's shared
checkpoint folder (``spark.checkpoint.dir``) and returns the table read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ratewise.catalog import sourced_measures
from ratewise.jobs.ingest import scan_sql
from ratewise.operators import panel_store as ps
from ratewise.operators import reports as rp
from ratewise.plans import refresh as rf
from ratewise.session import scratch_path, tune_for_wide_plans
from ratewise.sources.quotes import quote_scan
from ratewise.sources.rates import rate_scan
from ratewise.sources.store import TableStore
from ratewise.sources.tables import read_table


def _landed(spark: SparkSession, data_dir: str):
    tune_for_wide_plans(spark)
    return [read_table(spark, data_dir, n) for n in ("panels", "quotes", "rates", "instruments")]


def rebuild_panel_store_job(spark: SparkSession, data_dir: str, as_of: str = "2027-01-01T00:00:00") -> DataFrame:
    """Rebuild the whole stored table from landed data and replace it."""
    _, quotes, rates, instruments = _landed(spark, data_dir)
    store = TableStore(spark, scratch_path(spark, "panel-store"))
    return rf.rebuild_store(store, "macro_daily", quotes, rates, instruments, as_of)


def _seeded_store(spark: SparkSession, data_dir: str) -> TableStore:
    store = TableStore(spark, scratch_path(spark, "panel-store"))
    ps.write_panel_table(store, "macro_daily", read_table(spark, data_dir, "macro_daily"))
    return store


def refresh_panel_store_job(spark: SparkSession, data_dir: str, as_of: str = "2027-01-01T00:00:00") -> DataFrame:
    """Incrementally refresh every panel after its high-water mark; return the stored table."""
    panels, quotes, rates, instruments = _landed(spark, data_dir)
    store = _seeded_store(spark, data_dir)
    return rf.refresh(store, "macro_daily", panels, quotes, rates, instruments, as_of, report={})


def replay_refresh_schedule_job(spark: SparkSession, data_dir: str, first: str = "2026-07-02T03:00:00",
                                last: str = "2027-01-01T03:00:00", every_days: int = 4) -> DataFrame:
    """Replay the 4-day refresh cadence over the last half year."""
    panels, quotes, rates, instruments = _landed(spark, data_dir)
    store = _seeded_store(spark, data_dir)
    return rf.replay_store_batched(store, "macro_daily", panels, quotes, rates, instruments,
                                   rf.schedule(first, last, every_days))


def stored_vs_rebuilt_diff_job(spark: SparkSession, data_dir: str, as_of: str = "2027-01-01T00:00:00") -> DataFrame:
    """Stored cells that later revisions or late rows would change."""
    _, quotes, rates, instruments = _landed(spark, data_dir)
    return ps.stored_vs_rebuilt(read_table(spark, data_dir, "macro_daily"), rf.rebuild(quotes, rates, instruments, as_of))


def late_quote_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid quotes loaded after their day was stored."""
    _, quotes, _, instruments = _landed(spark, data_dir)
    closes = quote_scan(quotes, instruments, keep_loaded_at=True)
    return rp.late_quote_report(closes, read_table(spark, data_dir, "macro_daily"))


def source_coverage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid observations per panel and sourced measure, and the missing sources."""
    panels, quotes, rates, instruments = _landed(spark, data_dir)
    return rp.source_coverage(panels, quote_scan(quotes, instruments), rate_scan(rates, instruments),
                              sourced_measures(instruments))


def stale_series_report_job(spark: SparkSession, data_dir: str, as_of: str = "2027-01-01T00:00:00") -> DataFrame:
    """Last valid observation per panel and sourced measure, and its age at ``as_of``."""
    panels, quotes, rates, instruments = _landed(spark, data_dir)
    cut = F.lit(as_of).cast("timestamp_ntz")
    cov = rp.source_coverage(panels, quote_scan(quotes, instruments, loaded_before=cut),
                             rate_scan(rates, instruments, loaded_before=cut), sourced_measures(instruments))
    return rp.staleness(cov, as_of)


def _coverage_sql(loaded_before: str | None) -> str:
    closes, obs = scan_sql(loaded_before)
    return f"""
WITH c AS ({closes}), o AS ({obs}),
u AS (SELECT series_id, measure, date FROM c UNION ALL SELECT series_id, measure, date FROM o),
cnt AS (SELECT series_id, measure, count(*) AS n, min(date) AS f, max(date) AS l FROM u GROUP BY 1, 2),
m AS (SELECT measure FROM instruments WHERE code IS NOT NULL AND position IS NOT NULL),
g AS (SELECT p.series_id, m.measure FROM panels p, m)
SELECT g.series_id, g.measure, coalesce(cnt.n, 0) AS n_obs, cnt.f AS first_date, cnt.l AS last_date,
       coalesce(cnt.n, 0) > 0 AS present,
       CAST(sum(CASE WHEN coalesce(cnt.n, 0) > 0 THEN 1 ELSE 0 END) OVER (PARTITION BY g.series_id) AS INTEGER)
         AS n_present,
       CAST((SELECT count(*) FROM m) AS INTEGER) AS n_expected
FROM g LEFT JOIN cnt ON g.series_id = cnt.series_id AND g.measure = cnt.measure
"""


SOURCE_COVERAGE_SQL = _coverage_sql(None)

STALE_SERIES_REPORT_SQL = f"""
WITH cov AS ({_coverage_sql("2027-01-01 00:00:00")})
SELECT series_id, measure, last_date, CAST(DATE '2027-01-01' - last_date AS INTEGER) AS days_stale FROM cov
"""
