"""Jobs over landed quotes and rates: scans, quarantine, alignment and audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ratewise.operators import align as al
from ratewise.operators.as_known import panel_as_known
from ratewise.session import scratch_path, tune_for_wide_plans
from ratewise.sources.quotes import quote_quarantine, quote_revisions, quote_scan
from ratewise.sources.rates import rate_scan
from ratewise.sources.store import TableStore
from ratewise.sources.tables import read_table


def _inputs(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, n) for n in names]


def valid_closes(spark: SparkSession, data_dir: str, *, loaded_before=None) -> DataFrame:
    """All valid closes, clustered by series for the per-series jobs that follow."""
    tune_for_wide_plans(spark)
    quotes, instruments = _inputs(spark, data_dir, "quotes", "instruments")
    return quote_scan(quotes, instruments, loaded_before=loaded_before, cluster_by_series=True)


def rate_observations(spark: SparkSession, data_dir: str, *, loaded_before=None) -> DataFrame:
    rates, instruments = _inputs(spark, data_dir, "rates", "instruments")
    return rate_scan(rates, instruments, loaded_before=loaded_before, cluster_by_series=True)


def quote_scan_job(spark: SparkSession, data_dir: str, start: str = "2012-01-02",
                   end: str = "2027-01-01") -> DataFrame:
    """One clean close per panel, measure and day of the range."""
    quotes, instruments = _inputs(spark, data_dir, "quotes", "instruments")
    return quote_scan(quotes, instruments, start=start, end=end)


QUOTE_SCAN_SQL = """
WITH won AS (
  SELECT q.series_id, i.measure, q.date,
         arg_max({'v': q.close}, q.loaded_at).v AS close
  FROM quotes q JOIN instruments i
    ON q.instrument = i.code AND i.source = 'market' AND i.active
  WHERE isodow(q.date) <= 5 AND q.date >= DATE '2012-01-02' AND q.date < DATE '2027-01-01'
  GROUP BY 1, 2, 3)
SELECT series_id, measure, date, close FROM won
WHERE close IS NOT NULL AND NOT isnan(close)
"""


def rate_scan_job(spark: SparkSession, data_dir: str, start: str = "2011-01-01",
                  end: str = "2027-01-01") -> DataFrame:
    """Latest vintage per panel, indicator and date of the range."""
    rates, instruments = _inputs(spark, data_dir, "rates", "instruments")
    return rate_scan(rates, instruments, start=start, end=end)


RATE_SCAN_SQL = """
WITH won AS (
  SELECT r.series_id, i.measure, r.date,
         arg_max({'v': r.value}, r.realtime_start).v AS value, max(r.realtime_start) AS realtime_start
  FROM rates r JOIN instruments i ON r.indicator = i.code AND i.source = 'rates'
  WHERE r.date >= DATE '2011-01-01' AND r.date < DATE '2027-01-01'
  GROUP BY 1, 2, 3)
SELECT * FROM won WHERE value IS NOT NULL AND NOT isnan(value)
"""


def quote_quarantine_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every landed quote; write the clean and quarantine tables; return both read back."""
    quotes, instruments = _inputs(spark, data_dir, "quotes", "instruments")
    labelled = quote_quarantine(quotes, instruments)
    store = TableStore(spark, scratch_path(spark, "quote-quarantine"))
    write_quarantine(store, labelled)
    return store.read("clean_quotes").unionByName(store.read("quote_quarantine"))


def write_quarantine(store: TableStore, labelled: DataFrame) -> None:
    """Accepted rows go to ``clean_quotes``; the rest, with their reason, to ``quote_quarantine``."""
    labelled = labelled.persist()
    store.replace("clean_quotes", labelled.where(F.col("reason") == "accepted"))
    store.replace("quote_quarantine", labelled.where(F.col("reason") != "accepted"))
    labelled.unpersist()


def quote_revisions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quote keys delivered with more than one distinct close."""
    quotes, instruments = _inputs(spark, data_dir, "quotes", "instruments")
    return quote_revisions(quotes, instruments)


def align_series_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each panel's ten market series as one unfilled row per market day."""
    return al.align_series(valid_closes(spark, data_dir))


def fill_gaps_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The aligned market panel with every gap filled."""
    return al.fill_gaps(al.align_series(valid_closes(spark, data_dir)))


def gap_fill_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells supplied by each filling rule, per panel and market measure."""
    return al.gap_fill_audit(al.align_series(valid_closes(spark, data_dir)))


def panel_completeness_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Completeness of raw market data per panel and year."""
    return al.panel_completeness(al.align_series(valid_closes(spark, data_dir)))


def daily_rates_asof_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rates in force on every calendar day of each panel's quote span."""
    return al.daily_rates_asof(valid_closes(spark, data_dir), rate_observations(spark, data_dir))


def integrate_panel_job(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Each panel's gap-free daily table of 15 measures.

    Panels that lose every row because a whole measure is missing are
    recorded in the ``dropped_panels`` table of ``store``.
    """
    closes, obs = valid_closes(spark, data_dir), rate_observations(spark, data_dir)
    store = store or TableStore(spark, scratch_path(spark, "integrate"))
    store.replace("dropped_panels", al.missing_measures(closes, obs))
    return al.integrate_panel(closes, obs)


def dropped_panels_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Panels the integration drops because a whole measure is missing."""
    return al.missing_measures(valid_closes(spark, data_dir), rate_observations(spark, data_dir))



ALIGN_SERIES_SQL = f"""
WITH c AS ({QUOTE_SCAN_SQL.replace("AND q.date >= DATE '2012-01-02' AND q.date < DATE '2027-01-01'", "")})
SELECT series_id, date,
       max(close) FILTER (WHERE measure = 'usd_krw') AS usd_krw,
       max(close) FILTER (WHERE measure = 'wti_price') AS wti_price,
       max(close) FILTER (WHERE measure = 'sp500_index') AS sp500_index,
       max(close) FILTER (WHERE measure = 'kospi_index') AS kospi_index,
       max(close) FILTER (WHERE measure = 'usd_jpy') AS usd_jpy,
       max(close) FILTER (WHERE measure = 'usd_cny') AS usd_cny,
       max(close) FILTER (WHERE measure = 'eur_usd') AS eur_usd,
       max(close) FILTER (WHERE measure = 'vix') AS vix,
       max(close) FILTER (WHERE measure = 'gold') AS gold,
       max(close) FILTER (WHERE measure = 'dxy') AS dxy
FROM c GROUP BY series_id, date
"""

QUOTE_REVISIONS_SQL = """
WITH q AS (
  SELECT q.series_id, q.instrument, q.date, q.close, q.loaded_at
  FROM quotes q JOIN instruments i ON q.instrument = i.code AND i.source = 'market' AND i.active
  WHERE isodow(q.date) <= 5)
SELECT series_id, instrument, date, count(*) AS n_rows,
       count(DISTINCT coalesce(CAST(close AS VARCHAR), 'null')) AS n_values,
       arg_min({'v': close}, loaded_at).v AS first_close, min(loaded_at) AS first_loaded_at,
       arg_max({'v': close}, loaded_at).v AS last_close, max(loaded_at) AS last_loaded_at
FROM q GROUP BY 1, 2, 3
HAVING count(DISTINCT coalesce(CAST(close AS VARCHAR), 'null')) >= 2
"""


def point_in_time_panel_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each panel's daily table as it was known at the time, unchanged by later revisions and late rows."""
    tune_for_wide_plans(spark)
    return panel_as_known(*_inputs(spark, data_dir, "quotes", "rates", "instruments"))


def scan_sql(loaded_before: str | None = None) -> tuple[str, str]:
    """Valid closes and rate observations over all dates, optionally loaded before a time."""
    cut_q = f"AND q.loaded_at < TIMESTAMP '{loaded_before}'" if loaded_before else ""
    cut_r = f"WHERE r.loaded_at < TIMESTAMP '{loaded_before}'" if loaded_before else ""
    closes = f"""
      SELECT * FROM (
        SELECT q.series_id, i.measure, q.date, arg_max({{'v': q.close}}, q.loaded_at).v AS close
        FROM quotes q JOIN instruments i ON q.instrument = i.code AND i.source = 'market' AND i.active
        WHERE isodow(q.date) <= 5 {cut_q} GROUP BY 1, 2, 3)
      WHERE close IS NOT NULL AND NOT isnan(close)"""
    obs = f"""
      SELECT * FROM (
        SELECT r.series_id, i.measure, r.date, arg_max({{'v': r.value}}, r.realtime_start).v AS value
        FROM rates r JOIN instruments i ON r.indicator = i.code AND i.source = 'rates' {cut_r} GROUP BY 1, 2, 3)
      WHERE value IS NOT NULL AND NOT isnan(value)"""
    return closes, obs


_CLOSES_SQL, _OBS_SQL = scan_sql()

DAILY_RATES_ASOF_SQL = f"""
WITH c AS ({_CLOSES_SQL}), o AS ({_OBS_SQL}),
span AS (SELECT series_id, min(date) AS lo, max(date) AS hi FROM c GROUP BY 1),
cal AS (SELECT series_id, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date FROM span),
first_obs AS (SELECT series_id, measure, arg_min(value, date) AS v FROM o GROUP BY 1, 2),
us AS (SELECT * FROM o WHERE measure = 'us_rate'), kr AS (SELECT * FROM o WHERE measure = 'kr_rate'),
sp AS (SELECT * FROM o WHERE measure = 'ust_spread'),
a AS (SELECT cal.series_id, cal.date, us.value AS us_v FROM cal ASOF LEFT JOIN us
        ON cal.series_id = us.series_id AND cal.date >= us.date),
b AS (SELECT a.*, kr.value AS kr_v FROM a ASOF LEFT JOIN kr ON a.series_id = kr.series_id AND a.date >= kr.date),
d AS (SELECT b.*, sp.value AS sp_v FROM b ASOF LEFT JOIN sp ON b.series_id = sp.series_id AND b.date >= sp.date),
f AS (SELECT d.series_id, d.date,
             coalesce(us_v, (SELECT v FROM first_obs x WHERE x.series_id = d.series_id AND x.measure = 'us_rate')) AS us_rate,
             coalesce(kr_v, (SELECT v FROM first_obs x WHERE x.series_id = d.series_id AND x.measure = 'kr_rate')) AS kr_rate,
             coalesce(sp_v, (SELECT v FROM first_obs x WHERE x.series_id = d.series_id AND x.measure = 'ust_spread')) AS ust_spread
      FROM d)
SELECT series_id, date, us_rate, kr_rate, ust_spread, us_rate - kr_rate AS ird FROM f
"""
