"""Jobs that answer and monitor travellers' exchange requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ratewise.operators import advice as ad
from ratewise.session import scratch_path
from ratewise.sources.quotes import quote_scan
from ratewise.sources.store import TableStore
from ratewise.sources.tables import read_table


def _validated(spark: SparkSession, data_dir: str) -> DataFrame:
    return ad.request_validation(read_table(spark, data_dir, "exchange_requests"),
                                 read_table(spark, data_dir, "run_records"), with_advice_inputs=True)


def request_validation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status of each exchange request and the forecast run it should use."""
    return ad.request_validation(read_table(spark, data_dir, "exchange_requests"),
                                 read_table(spark, data_dir, "run_records"))


def advice_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return ad.exchange_advice(_validated(spark, data_dir))


def exchange_advice_job(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Advice for every request, rejected ones included; writes the advice table."""
    store = store or TableStore(spark, scratch_path(spark, "advice"))
    store.replace("exchange_advice", advice_rows(spark, data_dir).select(*ad.ADVICE_COLUMNS))
    return store.read("exchange_advice")


def advice_messages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The advice text of every request: what to do, by which day, and what is at stake."""
    return ad.advice_messages(advice_rows(spark, data_dir), read_table(spark, data_dir, "panels"))


def advice_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Advice outcomes per panel and day with the money at stake."""
    return ad.advice_summary(advice_rows(spark, data_dir))


def advice_realized_savings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether waiting or exchanging now paid, against the realised target close."""
    closes = quote_scan(read_table(spark, data_dir, "quotes"), read_table(spark, data_dir, "instruments"))
    return ad.advice_realized_savings(advice_rows(spark, data_dir), closes.where(F.col("measure") == "usd_krw"))


def request_volume_daily_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests per panel, day and channel with usable-input counts."""
    return ad.request_volume_daily(read_table(spark, data_dir, "exchange_requests"))


REQUEST_VOLUME_DAILY_SQL = """
SELECT series_id, CAST(requested_at AS DATE) AS day, channel, count(*) AS n_rows,
       count(DISTINCT request_id) AS n_requests,
       count(DISTINCT CASE WHEN current_rate IS NOT NULL AND NOT isnan(current_rate) AND current_rate <> 0
                           THEN request_id END) AS n_with_rate,
       count(DISTINCT CASE WHEN travel_date IS NOT NULL THEN request_id END) AS n_with_travel_date
FROM exchange_requests GROUP BY 1, 2, 3
"""


_ADVICE_BASE_SQL = """
WITH req AS (SELECT DISTINCT ON (request_id) * FROM exchange_requests),
runs AS (SELECT DISTINCT ON (series_id, trained_date) series_id, run_id, trained_date, predicted_rates
         FROM run_records ORDER BY series_id, trained_date, run_id DESC),
m AS (SELECT req.*, runs.run_id, runs.predicted_rates
      FROM req ASOF LEFT JOIN runs ON req.series_id = runs.series_id AND runs.trained_date <= req.requested_at),
v AS (SELECT *, CASE WHEN current_rate IS NULL OR isnan(current_rate) OR current_rate = 0 OR travel_date IS NULL
                     THEN 'missing_input'
                     WHEN run_id IS NULL OR len(predicted_rates) = 0 THEN 'no_forecast' ELSE 'ok' END AS status,
             predicted_rates[len(predicted_rates) - least(7, len(predicted_rates)) + 1:] AS h
      FROM m)
"""

REQUEST_VALIDATION_SQL = _ADVICE_BASE_SQL + """
SELECT request_id, series_id, requested_at, current_rate, travel_date, status, run_id FROM v
"""

EXCHANGE_ADVICE_SQL = _ADVICE_BASE_SQL + """,
s AS (SELECT *, list_min(h) AS mn, list_max(h) AS mx, list_avg(h) AS av,
             list_position(h, list_min(h)) - 1 AS b, current_rate - list_min(h) AS diff FROM v),
a AS (SELECT *, CASE WHEN status <> 'ok' THEN NULL WHEN diff > 1 THEN 'wait' WHEN diff < -1 THEN 'exchange_now'
                     ELSE 'any_time' END AS action FROM s)
SELECT request_id, series_id, status, run_id, action,
       CASE WHEN status = 'ok' THEN mn END AS min_rate, CASE WHEN status = 'ok' THEN mx END AS max_rate,
       CASE WHEN status = 'ok' THEN av END AS avg_rate,
       CAST(CASE WHEN action = 'wait' THEN b + 1 END AS INTEGER) AS day_number,
       CASE WHEN action = 'wait' THEN CAST(CAST(requested_at AS DATE) + CAST(b AS INTEGER) AS DATE) END AS best_date,
       CASE WHEN action IN ('wait', 'exchange_now') THEN abs(diff) * 100 END AS amount
FROM a
"""

ADVICE_MESSAGES_SQL = f"""
WITH adv AS ({EXCHANGE_ADVICE_SQL}),
t AS (SELECT adv.*, coalesce(p.quote_currency, '?') AS cur,
             CAST(CAST(CAST(min_rate AS DECIMAL(18, 6)) AS DECIMAL(18, 2)) AS VARCHAR) AS low,
             CAST(CAST(CAST(max_rate AS DECIMAL(18, 6)) AS DECIMAL(18, 2)) AS VARCHAR) AS high,
             CAST(CAST(CAST(avg_rate AS DECIMAL(18, 6)) AS DECIMAL(18, 2)) AS VARCHAR) AS mean,
             CAST(CAST(CAST(amount AS DECIMAL(18, 6)) AS DECIMAL(18, 2)) AS VARCHAR) AS stake
      FROM adv LEFT JOIN panels p ON p.series_id = adv.series_id)
SELECT request_id, series_id, status, action, CASE
  WHEN status = 'missing_input' THEN 'Please enter the current rate and the travel date.'
  WHEN status = 'no_forecast' THEN 'No forecast yet. Please try again later.'
  WHEN action = 'wait' THEN format('Wait until {{}} (day {{}}): the rate should fall to {{}} {{}}. Exchanging now may '
                                   'cost {{}} {{}} more per 100 USD.', best_date::VARCHAR, day_number, low, cur, stake, cur)
  WHEN action = 'exchange_now' THEN format('Exchange now: the rate should average {{}} {{}}. Waiting may cost {{}} {{}} '
                                           'more per 100 USD.', mean, cur, stake, cur)
  ELSE format('Exchange any time: the rate should stay between {{}} and {{}} {{}}.', low, high, cur) END AS message
FROM t
"""

ADVICE_SUMMARY_SQL = _ADVICE_BASE_SQL + """,
s AS (SELECT *, current_rate - list_min(h) AS diff FROM v),
a AS (SELECT *, CASE WHEN status <> 'ok' THEN NULL WHEN diff > 1 THEN 'wait' WHEN diff < -1 THEN 'exchange_now'
                     ELSE 'any_time' END AS action FROM s),
z AS (SELECT series_id, CAST(requested_at AS DATE) AS day,
             CASE WHEN status = 'ok' THEN action ELSE status END AS outcome,
             CASE WHEN action IN ('wait', 'exchange_now') THEN abs(diff) * 100 END AS amount FROM a)
SELECT series_id, day, outcome, count(*) AS n_requests, sum(amount) AS total_amount, avg(amount) AS avg_amount
FROM z GROUP BY 1, 2, 3
"""
