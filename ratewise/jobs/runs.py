"""Jobs over run records and loss histories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from ratewise.jobs.ingest import scan_sql
from ratewise.operators import runs as rn
from ratewise.session import scratch_path
from ratewise.sources.quotes import quote_scan
from ratewise.sources.store import TableStore
from ratewise.sources.tables import read_table


def _runs(spark: SparkSession, data_dir: str) -> DataFrame:
    runs = read_table(spark, data_dir, "run_records")
    if runs.isEmpty():
        raise ValueError("the run record table is empty: there is no forecast to read")
    return runs


def latest_run_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each panel's newest run record with the default model name filled in."""
    return rn.latest_run_summary(_runs(spark, data_dir))


LATEST_RUN_SQL = """
SELECT series_id, run_id, trained_date, coalesce(model_type, 'Bi-LSTM') AS model_type, rmse, r2_score,
       CAST(len(predicted_rates) AS INTEGER) AS n_predictions
FROM (SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY trained_date DESC, run_id DESC) AS rk
      FROM run_records) WHERE rk = 1
"""


def forecast_horizon_job(spark: SparkSession, data_dir: str, as_of: str = "2027-01-01") -> DataFrame:
    """The last seven predictions of each panel's newest run, dated from ``as_of``."""
    return rn.forecast_horizon(rn.latest_run(_runs(spark, data_dir)), as_of)


def backtest_tail_job(spark: SparkSession, data_dir: str, last: int = 60) -> DataFrame:
    """The last back-test points of each panel's newest run."""
    return rn.backtest_tail(rn.latest_run(_runs(spark, data_dir)), last)


def horizon_stats_job(spark: SparkSession, data_dir: str, as_of: str = "2027-01-01") -> DataFrame:
    """Lowest, highest and mean outlook rate per panel and the first lowest day."""
    return rn.horizon_stats(rn.forecast_horizon(rn.latest_run(_runs(spark, data_dir)), as_of))


def outlook_accuracy_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Errors of every outlook shown, per panel and day ahead, beside those of an unchanged rate."""
    closes = quote_scan(read_table(spark, data_dir, "quotes"), read_table(spark, data_dir, "instruments"))
    return rn.outlook_accuracy(read_table(spark, data_dir, "run_records"), closes.where(F.col("measure") == "usd_krw"))


def outlook_intervals_job(spark: SparkSession, data_dir: str, as_of: str = "2027-01-01") -> DataFrame:
    """Each panel's outlook with an interval from the errors of its earlier outlooks, and how often such held."""
    runs = _runs(spark, data_dir)
    closes = quote_scan(read_table(spark, data_dir, "quotes"), read_table(spark, data_dir, "instruments"))
    pairs = rn.outlook_pairs(runs, closes.where(F.col("measure") == "usd_krw"))
    return rn.outlook_intervals(rn.forecast_horizon(rn.latest_run(runs), as_of), pairs)


OUTLOOK_ACCURACY_SQL = f"""
WITH c AS (SELECT series_id, date, close FROM ({scan_sql()[0]}) WHERE measure = 'usd_krw'),
r AS (SELECT series_id, CAST(trained_date AS DATE) AS day, predicted_rates[-7:] AS rates FROM run_records),
s AS (SELECT series_id, day, unnest(rates) AS rate, unnest(range(len(rates))) AS pos FROM r),
j AS (SELECT s.*, c.close FROM s JOIN c ON c.series_id = s.series_id AND c.date = s.day + CAST(s.pos AS INTEGER)),
l AS (SELECT j.*, c.close AS last_close FROM j ASOF JOIN c ON j.series_id = c.series_id AND j.day > c.date)
SELECT series_id, CAST(pos + 1 AS INTEGER) AS day_number, count(*) AS n, avg(rate - close) AS bias,
       avg(abs(rate - close)) AS mae, sqrt(avg((rate - close) ** 2)) AS rmse,
       avg(abs(last_close - close)) AS mae_unchanged
FROM l GROUP BY 1, 2
"""


def publish_dashboard_pages_job(spark: SparkSession, data_dir: str, as_of: str = "2027-01-01",
                                store: TableStore | None = None) -> DataFrame:
    """Publish one dashboard document per panel, replacing the panel's earlier one; returns all published pages."""
    store = store or TableStore(spark, scratch_path(spark, "dashboard"))
    pages = rn.dashboard_pages(rn.latest_run(_runs(spark, data_dir)), read_table(spark, data_dir, "panels"), as_of)
    if store.exists("dashboard_pages"):
        others = store.read("dashboard_pages").join(pages.select("series_id"), "series_id", "left_anti")
        pages = pages.unionByName(others)
    store.replace("dashboard_pages", pages)
    return store.read("dashboard_pages")


def run_metrics_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast quality across successive runs of each panel."""
    return rn.run_metrics_history(read_table(spark, data_dir, "run_records"))


RUN_METRICS_HISTORY_SQL = """
SELECT series_id, run_id, trained_date,
       CAST(row_number() OVER w AS INTEGER) AS run_number, rmse, r2_score,
       rmse - lag(rmse) OVER w AS rmse_change, CAST(len(predicted_rates) AS INTEGER) AS n_predictions
FROM run_records WINDOW w AS (PARTITION BY series_id ORDER BY trained_date, run_id)
"""


def loss_history_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last losses, ratios, best and marker epochs per training run."""
    return rn.loss_history_summary(read_table(spark, data_dir, "loss_history"))


def early_stop_selection_job(spark: SparkSession, data_dir: str, patience: int = 15,
                             max_epochs: int = 100) -> DataFrame:
    """Where early stopping halts each recorded run and which epoch it keeps."""
    losses = rn.dedupe_losses(read_table(spark, data_dir, "loss_history"))
    sel = rn.early_stop_selection(losses, patience, max_epochs)
    series = losses.select("run_id", "series_id").dropDuplicates(["run_id"])
    return sel.join(series, "run_id").select("run_id", "series_id", "stop_epoch", "selected_epoch",
                                             "selected_val_loss", "stopped_early")


_LATEST_RUNS_SQL = """
SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY trained_date DESC, run_id DESC) AS rk
               FROM run_records) WHERE rk = 1
"""

FORECAST_HORIZON_SQL = f"""
WITH l AS ({_LATEST_RUNS_SQL}),
h AS (SELECT series_id, run_id, len(predicted_rates) AS n, least(7, len(predicted_rates)) AS k, predicted_rates
      FROM l WHERE len(predicted_rates) > 0),
p AS (SELECT series_id, run_id, n, k, predicted_rates, unnest(range(k)) AS p FROM h)
SELECT series_id, run_id, CAST(p + 1 AS INTEGER) AS day_number,
       CAST(DATE '2027-01-01' + CAST(p AS INTEGER) AS DATE) AS forecast_date,
       predicted_rates[n - k + p + 1] AS rate
FROM p
"""

HORIZON_STATS_SQL = f"""
WITH h AS ({FORECAST_HORIZON_SQL})
SELECT series_id, CAST(count(*) AS INTEGER) AS n, min(rate) AS min_rate, max(rate) AS max_rate,
       avg(rate) AS avg_rate, CAST(arg_min(day_number, (rate, day_number)) AS INTEGER) AS best_day_number,
       arg_min(forecast_date, (rate, day_number)) AS best_date
FROM h GROUP BY series_id
"""

BACKTEST_TAIL_SQL = f"""
WITH l AS ({_LATEST_RUNS_SQL}),
c AS (SELECT series_id, run_id, predicted_rates, actual_rates, dates,
             least(len(predicted_rates), len(actual_rates), len(dates)) AS L FROM l),
p AS (SELECT *, unnest(range(greatest(L - 60, 0), L)) AS pos FROM c WHERE L > 0)
SELECT series_id, run_id, CAST(pos AS INTEGER) AS pos, dates[pos + 1] AS date,
       predicted_rates[pos + 1] AS predicted_rate, actual_rates[pos + 1] AS actual_rate
FROM p
"""

LOSS_HISTORY_SUMMARY_SQL = """
WITH d AS (SELECT DISTINCT ON (run_id, epoch) * FROM loss_history),
a AS (SELECT run_id, any_value(series_id) AS series_id, CAST(count(*) AS INTEGER) AS epochs,
             arg_min(loss, epoch) AS first_loss, arg_min({'v': val_loss}, epoch).v AS first_val_loss,
             arg_max(loss, epoch) AS last_loss, arg_max({'v': val_loss}, epoch).v AS last_val_loss,
             arg_min(epoch, (val_loss, epoch)) FILTER (WHERE val_loss IS NOT NULL) AS best_epoch,
             min(val_loss) AS best_val_loss
      FROM d GROUP BY run_id)
SELECT run_id, series_id, epochs, first_loss, first_val_loss, last_loss, last_val_loss,
       first_val_loss / nullif(first_loss, 0) AS first_ratio, last_val_loss / nullif(last_loss, 0) AS last_ratio,
       best_epoch, best_val_loss, CAST(CASE WHEN epochs - 15 > 0 THEN epochs - 15 END AS INTEGER) AS marker_epoch
FROM a
"""

OUTLOOK_INTERVALS_SQL = f"""
WITH c AS (SELECT series_id, date, close FROM ({scan_sql()[0]}) WHERE measure = 'usd_krw'),
r AS (SELECT series_id, CAST(trained_date AS DATE) AS day, predicted_rates[-7:] AS rates FROM run_records),
s AS (SELECT series_id, day, unnest(rates) AS rate, unnest(range(len(rates))) AS pos FROM r),
e AS (SELECT row_number() OVER () AS id, s.series_id, s.day, c.date, CAST(pos + 1 AS INTEGER) AS day_number,
             c.close - s.rate AS error
      FROM s JOIN c ON c.series_id = s.series_id AND c.date = s.day + CAST(s.pos AS INTEGER)
      WHERE s.rate IS NOT NULL AND NOT isnan(s.rate)
        AND EXISTS (SELECT 1 FROM c AS b WHERE b.series_id = s.series_id AND b.date < s.day)),
t AS (SELECT a.id, a.series_id, a.day_number,
             a.error BETWEEN quantile_cont(b.error, 0.1) AND quantile_cont(b.error, 0.9) AS hit
      FROM e a JOIN e b ON a.series_id = b.series_id AND a.day_number = b.day_number AND b.date < a.day
      GROUP BY a.id, a.series_id, a.day_number, a.error HAVING count(*) >= 10),
h AS (SELECT series_id, day_number, count(*) AS tested, avg(CAST(hit AS INTEGER)) AS hit_rate FROM t GROUP BY 1, 2),
i AS (SELECT series_id, day_number, count(*) AS n, quantile_cont(error, 0.1) AS low, quantile_cont(error, 0.9) AS high
      FROM e GROUP BY 1, 2)
SELECT f.series_id, f.run_id, f.day_number, f.forecast_date, f.rate, coalesce(i.n, 0) AS n, f.rate + i.low AS low,
       f.rate + i.high AS high, coalesce(h.tested, 0) AS tested, h.hit_rate
FROM ({FORECAST_HORIZON_SQL}) f LEFT JOIN i USING (series_id, day_number) LEFT JOIN h USING (series_id, day_number)
"""
