"""Physical plans: pushdown, pruning, shuffles and staying on the JVM."""

import pytest

from ratewise.jobs import advice, features, ingest, runs, store


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_pushes_date_bounds_and_prunes_columns(spark, sf001):
    plan = _plan(ingest.quote_scan_job(spark, sf001))
    assert "GreaterThanOrEqual(date,2012-01-02)" in plan and "LessThan(date,2027-01-01)" in plan
    scans = [line for line in plan.split("\n") if "quotes.parquet" in line or "FileScan parquet" in line]
    schema = " ".join(scans)
    assert "close:double" in schema and "open:double" not in schema and "source_file" not in schema


def test_range_read_limits_per_series_before_the_window(spark, sf001):
    plan = _plan(store.range_read_job(spark, sf001))
    assert "WindowGroupLimit" in plan and "LessThanOrEqual(date,2026-06-30)" in plan


def test_feature_table_uses_one_shuffle(spark, sf001):
    plan = _plan(features.feature_rows(spark, sf001))
    assert plan.count("Exchange hashpartitioning") == 1


def test_integration_reuses_the_series_clustering(spark, sf001):
    plan = _plan(ingest.integrate_panel_job(spark, sf001))
    shuffles = [line for line in plan.split("\n") if "Exchange hashpartitioning" in line]
    assert 1 <= len(shuffles) <= 5
    assert all("series_id" in line for line in shuffles)


@pytest.mark.parametrize("job", [ingest.integrate_panel_job, features.feature_rows, advice.request_validation_job,
                                 advice.advice_rows, runs.early_stop_selection_job, store.table_summary_job])
def test_no_python_and_no_single_partition(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert "Python" not in plan and "ArrowEval" not in plan and "MapInPandas" not in plan
    assert "SinglePartition" not in plan


def test_requests_are_not_windowed_by_series(spark, sf001):
    plan = _plan(advice.request_validation_job(spark, sf001))
    for line in plan.split("\n"):
        if "Window [" in line and "requested_at" in line:
            raise AssertionError("requests must not be windowed by series: " + line)
