"""Jobs over the stored daily panel table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratewise.functions.columns import for_display
from ratewise.operators import panel_store as ps
from ratewise.sources.tables import read_table


def table_status_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count and first and last stored date per panel."""
    return ps.table_status(read_table(spark, data_dir, "macro_daily"))


TABLE_STATUS_SQL = """
SELECT series_id, count(*) AS rows, min(date) AS first_date, max(date) AS last_date
FROM macro_daily GROUP BY series_id
"""


def table_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, span, target mean, minimum, maximum and years per panel."""
    return ps.table_summary(read_table(spark, data_dir, "macro_daily"))


TABLE_SUMMARY_SQL = """
SELECT series_id, count(*) AS rows, min(date) AS first_date, max(date) AS last_date,
       avg(CASE WHEN NOT isnan(usd_krw) THEN usd_krw END) AS mean_rate,
       min(CASE WHEN NOT isnan(usd_krw) THEN usd_krw END) AS min_rate,
       max(CASE WHEN NOT isnan(usd_krw) THEN usd_krw END) AS max_rate,
       count(*) / 365.0 AS years
FROM macro_daily GROUP BY series_id
"""


def sample_capacity_job(spark: SparkSession, data_dir: str, window: int = 30, horizon: int = 7,
                        train_share: float = 0.8) -> DataFrame:
    """Training windows and train and test samples each stored panel allows."""
    return ps.sample_capacity(read_table(spark, data_dir, "macro_daily"), window, horizon, train_share)


SAMPLE_CAPACITY_SQL = """
WITH r AS (SELECT series_id, count(*) AS rows FROM macro_daily GROUP BY series_id),
     s AS (SELECT series_id, rows, greatest(rows - 30 - 7 + 1, 0) AS samples FROM r)
SELECT series_id, rows, samples, CAST(floor(0.8 * samples) AS BIGINT) AS train,
       samples - CAST(floor(0.8 * samples) AS BIGINT) AS test FROM s
"""


def range_read_job(spark: SparkSession, data_dir: str, start: str = "2026-01-01", end: str = "2026-06-30",
                   limit: int = 5) -> DataFrame:
    """Each panel's newest stored rows within the range, ranked."""
    return ps.range_read(read_table(spark, data_dir, "macro_daily"), start, end, limit)


RANGE_READ_SQL = """
SELECT * FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY series_id ORDER BY date DESC) AS INTEGER) AS rank
  FROM macro_daily WHERE date BETWEEN DATE '2026-01-01' AND DATE '2026-06-30')
WHERE rank <= 5
"""


def refresh_plan_job(spark: SparkSession, data_dir: str, as_of: str = "2027-01-01") -> DataFrame:
    """Next incremental fetch range per panel from its stored high-water mark."""
    return ps.refresh_plan(read_table(spark, data_dir, "panels"), read_table(spark, data_dir, "macro_daily"), as_of)


REFRESH_PLAN_SQL = """
WITH m AS (SELECT series_id, max(date) AS mark FROM macro_daily GROUP BY series_id),
     p AS (SELECT p.series_id, m.mark,
                  coalesce(m.mark + 1, DATE '2027-01-01' - 5475) AS start_date,
                  DATE '2027-01-01' AS end_date
           FROM panels p LEFT JOIN m ON p.series_id = m.series_id)
SELECT series_id, mark, CAST(start_date AS DATE) AS start_date, end_date,
       CASE WHEN start_date >= end_date THEN 'skip' ELSE 'fetch' END AS action FROM p
"""


def constraint_check_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored keys that break the key or target constraint; empty is the pass."""
    return ps.constraint_violations(read_table(spark, data_dir, "macro_daily"))


CONSTRAINT_CHECK_SQL = """
WITH k AS (SELECT series_id, date, count(*) AS rows,
                  sum(CASE WHEN usd_krw IS NULL OR isnan(usd_krw) THEN 1 ELSE 0 END) AS bad
           FROM macro_daily GROUP BY series_id, date)
SELECT series_id, date, 'duplicate_key' AS kind, rows AS n FROM k WHERE rows > 1
UNION ALL
SELECT series_id, date, 'null_target' AS kind, CAST(bad AS BIGINT) AS n FROM k WHERE bad > 0
"""


def approx_target_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quantiles of each stored panel's target rate."""
    return ps.approx_quantiles(read_table(spark, data_dir, "macro_daily"), "usd_krw",
                               [0.05, 0.25, 0.5, 0.75, 0.95], ["p05", "p25", "p50", "p75", "p95"])


def display_panel_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored table as readers see it: measures under their display names, without empty rows."""
    return for_display(read_table(spark, data_dir, "macro_daily"), read_table(spark, data_dir, "instruments"))
