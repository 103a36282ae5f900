"""Split diagnostics and the report of late quotes against plain Python over small made-up rows."""

import datetime as dt
from statistics import fmean, pstdev

import pytest

from ratewise.catalog import MARKET_MEASURES
from ratewise.operators.reports import late_quote_report
from ratewise.operators.samples import split_diagnostics

DAY = dt.date(2024, 1, 1)


def test_split_diagnostics(spark):
    labels = {("a", "train"): [0.1, 0.4, 0.2, 0.9], ("a", "test"): [0.5], ("b", "train"): [1.0, 1.0]}
    rows = [(s, split, DAY + dt.timedelta(i), x) for (s, split), own in labels.items() for i, x in enumerate(own)]
    samples = spark.createDataFrame(rows, "series_id string, split string, origin_date date, label double")
    found = {(r["series_id"], r["split"]): r for r in split_diagnostics(samples).collect()}
    assert found.keys() == labels.keys()
    for key, own in labels.items():
        row, steps = found[key], [b - a for a, b in zip(own, own[1:])]
        assert (row["n"], row["share"]) == (len(own), len(own) / sum(len(v) for k, v in labels.items() if k[0] == key[0]))
        assert (row["label_mean"], row["label_std"]) == pytest.approx((fmean(own), pstdev(own)))
        assert row["diff_std"] == (pytest.approx(pstdev(steps)) if steps else None)


def test_late_quotes(spark):
    """Only quotes that arrived after their stored row was made are listed, with what the row holds."""
    made = dt.datetime(2024, 1, 3)
    stored = spark.createDataFrame([("a", DAY, made, *[5.0] * 9, None)], "series_id string, date date, created_at timestamp_ntz, "
                                   + ", ".join(f"{m} double" for m in MARKET_MEASURES))
    first, second, last = MARKET_MEASURES[0], MARKET_MEASURES[1], MARKET_MEASURES[-1]
    late = made + dt.timedelta(days=2)
    closes = spark.createDataFrame(
        [("a", first, DAY, 5.0, late), ("a", second, DAY, 6.0, late), ("a", last, DAY, 5.0, late), ("a", first, DAY, 7.0, made),
         ("b", first, DAY, 7.0, late)], "series_id string, measure string, date date, close double, loaded_at timestamp_ntz")
    found = {r["measure"]: (r["stored_value"], r["days_late"], r["differs"]) for r in late_quote_report(closes, stored).collect()}
    assert found == {first: (5.0, 4, False), second: (5.0, 4, True), last: (None, 4, True)}
