"""Travellers' exchange requests: validation, the run in force, advice and monitoring.

Requests are the largest table and are skewed: a flagship panel receives a
large share of them.  Nothing here partitions requests by series alone.  The
run in force is found with an interval join on ``(series_id, month)``: each
run's validity interval is cut into the months it spans (bounded by the
calendar), so every request meets only the few runs of its own month, and
the small interval table can be broadcast once adaptive execution has
measured it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from ratewise.catalog import FORECAST_DAYS, market_codes
from ratewise.functions.columns import fixed_decimals


def dedupe_requests(requests: DataFrame) -> DataFrame:
    """One row per ``request_id``; rows sharing an id are identical deliveries."""
    return requests.dropDuplicates(["request_id"])


def _horizon_payload(runs: DataFrame, days: int) -> DataFrame:
    n = F.size("predicted_rates")
    k = F.least(F.lit(days), n)
    h = F.when(n > 0, F.slice("predicted_rates", n - k + 1, k))
    return runs.select(
        "series_id", "run_id", "trained_date", (n > 0).alias("_has_forecast"),
        F.array_min(h).alias("min_rate"), F.array_max(h).alias("max_rate"),
        (F.aggregate(h, F.lit(0.0), lambda acc, v: acc + v) / k).alias("avg_rate"),
        (F.array_position(h, F.array_min(h)) - 1).cast("int").alias("_b"))


def run_intervals(runs: DataFrame, requests: DataFrame, days: int = FORECAST_DAYS) -> DataFrame:
    """Validity intervals of runs cut into months: ``series_id, month, valid_from, valid_to`` and payload.

    A run is in force from its ``trained_date`` until the next later
    ``trained_date`` of its series; of runs sharing a ``trained_date`` the
    greatest ``run_id`` wins (the others get empty intervals).  The last run's
    interval ends after the series' latest request.
    """
    w = Window.partitionBy("series_id").orderBy("trained_date", "run_id")
    payload = _horizon_payload(runs, days)
    nxt = F.lead("trained_date").over(w)
    last_req = requests.groupBy("series_id").agg(F.max("requested_at").alias("_last_req"))
    iv = (payload.withColumn("valid_to", nxt).withColumnRenamed("trained_date", "valid_from")
          .join(last_req, "series_id", "left")
          .where(F.col("valid_to").isNull() | (F.col("valid_to") > F.col("valid_from"))))
    first_m = F.trunc(F.to_date("valid_from"), "month")
    last_m = F.trunc(F.to_date(F.coalesce(F.col("valid_to"), F.col("_last_req"))), "month")
    months = F.when(last_m >= first_m, F.sequence(first_m, last_m, F.expr("INTERVAL 1 MONTH")))
    return iv.select("*", F.explode(months).alias("month")).drop("_last_req")


def request_validation(requests: DataFrame, runs: DataFrame, days: int = FORECAST_DAYS,
                       with_advice_inputs: bool = False) -> DataFrame:
    """Status of each request and the run it should use.

    ``missing_input`` without a usable rate (NULL, NaN or 0) or travel date;
    else ``no_forecast`` without a run in force or with an empty forecast;
    else ``ok``.  The run in force is the series' latest run trained at or
    before the request, ties by the greatest ``run_id``.
    """
    req = dedupe_requests(requests).withColumn("month", F.trunc(F.to_date("requested_at"), "month"))
    payload = ["run_id", "_has_forecast", "min_rate", "max_rate", "avg_rate", "_b"]
    iv = run_intervals(runs, requests, days).select(
        F.col("series_id").alias("_iv_series"), F.col("month").alias("_iv_month"),
        F.col("valid_from").alias("_iv_from"), F.col("valid_to").alias("_iv_to"), *payload)
    cond = ((F.col("series_id") == F.col("_iv_series")) & (F.col("month") == F.col("_iv_month"))
            & (F.col("_iv_from") <= F.col("requested_at"))
            & (F.col("_iv_to").isNull() | (F.col("requested_at") < F.col("_iv_to"))))
    j = req.join(iv, cond, "left")
    rate = F.col("current_rate")
    missing = rate.isNull() | F.isnan(rate) | (rate == 0) | F.col("travel_date").isNull()
    status = (F.when(missing, "missing_input")
              .when(F.col("run_id").isNull() | ~F.coalesce(F.col("_has_forecast"), F.lit(False)), "no_forecast")
              .otherwise("ok"))
    out = j.withColumn("status", status)
    cols = ["request_id", "series_id", "requested_at", "current_rate", "travel_date", "status", "run_id"]
    if with_advice_inputs:
        cols += ["min_rate", "max_rate", "avg_rate", "_b"]
    return out.select(*cols)


def exchange_advice(validated: DataFrame, threshold: float = 1.0, amount_per: float = 100.0) -> DataFrame:
    """Wait, exchange now or any time, from the outlook of the run in force.

    ``diff = current_rate - min_rate``: above ``threshold`` wait for the first
    lowest day (saving ``amount_per * diff``), below ``-threshold`` exchange now
    (avoiding a loss of ``amount_per * |diff|``), else any time.  Requests that
    are not ``ok`` keep their row with NULL advice.  Expects
    :func:`request_validation` with ``with_advice_inputs=True``.
    """
    ok = F.col("status") == "ok"
    diff = F.col("current_rate") - F.col("min_rate")
    action = F.when(ok, F.when(diff > threshold, "wait").when(diff < -threshold, "exchange_now")
                    .otherwise("any_time"))
    df = validated.withColumn("action", action)
    wait = F.col("action") == "wait"
    return df.select(
        "request_id", "series_id", "status", "run_id", "action",
        *[F.when(ok, F.col(c)).alias(c) for c in ("min_rate", "max_rate", "avg_rate")],
        F.when(wait, F.col("_b") + 1).cast("int").alias("day_number"),
        F.when(wait, F.date_add(F.to_date("requested_at"), F.col("_b"))).alias("best_date"),
        F.when(F.col("action").isin("wait", "exchange_now"), F.abs(diff) * amount_per).alias("amount"),
        "requested_at", "current_rate")


ADVICE_COLUMNS = ["request_id", "series_id", "status", "run_id", "action", "min_rate", "max_rate", "avg_rate",
                  "day_number", "best_date", "amount"]


def advice_messages(advice: DataFrame, panels: DataFrame) -> DataFrame:
    """The text each traveller reads, in the currency their panel quotes ('?' for an unknown panel).

    Amounts and rates lose floating-point noise below six decimals before they are rounded to two.
    """
    currency = F.coalesce("quote_currency", F.lit("?"))

    def text(*parts):
        return F.concat(*[F.lit(p) if isinstance(p, str) else p for p in parts])

    low, high, mean, amount = (fixed_decimals(F.round(c, 6), 2) for c in ("min_rate", "max_rate", "avg_rate", "amount"))
    message = (
        F.when(F.col("status") == "missing_input", "Please enter the current rate and the travel date.")
        .when(F.col("status") == "no_forecast", "No forecast yet. Please try again later.")
        .when(F.col("action") == "wait", text(
            "Wait until ", F.col("best_date").cast("string"), " (day ", F.col("day_number").cast("string"),
            "): the rate should fall to ", low, " ", currency, ". Exchanging now may cost ", amount, " ", currency,
            " more per 100 USD."))
        .when(F.col("action") == "exchange_now", text(
            "Exchange now: the rate should average ", mean, " ", currency, ". Waiting may cost ", amount, " ", currency,
            " more per 100 USD."))
        .otherwise(text("Exchange any time: the rate should stay between ", low, " and ", high, " ", currency, ".")))
    return (advice.join(panels.select("series_id", "quote_currency"), "series_id", "left")
            .select("request_id", "series_id", "status", "action", message.alias("message")))


def rate_alerts(quotes: DataFrame, requests: DataFrame, instruments: DataFrame, threshold: float = 1.0,
                amount_per: float = 100.0) -> DataFrame:
    """The first quote that is clearly better than each traveller's rate and arrives before they leave.

    Every delivery of a valid target quote counts by itself: its close must be
    lower than the request's rate by more than ``threshold``, its date not
    before the request's day, and its arrival after the request and no later
    than the travel date.  Of several the earliest to arrive is kept, then the
    latest date.  Requests without a usable rate or travel date get no alert.

    Requests meet the quotes of the months from request to travel, so a
    busy panel is spread over its months.
    """
    target = market_codes(instruments).where(F.col("measure") == "usd_krw").select("code")
    better = (quotes.join(F.broadcast(target), F.col("instrument") == F.col("code"))
              .where(F.dayofweek("date").between(2, 6) & ~F.isnan("close") & (F.abs("close") != float("inf")))
              .select("series_id", F.trunc("loaded_at", "month").alias("month"), "date", "close", "loaded_at").distinct())
    rate, asked = F.col("current_rate"), F.to_date("requested_at")
    waiting = (dedupe_requests(requests).where(~F.isnan(rate) & (rate != 0) & (F.col("travel_date") >= asked))
               .select("request_id", "series_id", "requested_at", "current_rate", "travel_date", F.explode(F.sequence(
                   F.trunc(asked, "month"), F.trunc("travel_date", "month"), F.expr("INTERVAL 1 MONTH"))).alias("month")))
    found = waiting.join(better, ["series_id", "month"]).where(
        (rate - F.col("close") > threshold) & (F.col("date") >= asked) & (F.col("loaded_at") > F.col("requested_at"))
        & (F.to_date("loaded_at") <= F.col("travel_date")))
    first = F.min(F.struct("loaded_at", (-F.unix_date("date")).alias("back"), "date", "close"))
    return found.groupBy("request_id", "series_id", "current_rate").agg(first.alias("q")).select(
        "request_id", "series_id", F.col("q.loaded_at").alias("alerted_at"), F.col("q.date").alias("quote_date"),
        "q.close", ((rate - F.col("q.close")) * amount_per).alias("saving"))


def advice_summary(advice: DataFrame) -> DataFrame:
    """Outcomes per series and request day with the money at stake."""
    outcome = F.when(F.col("status") == "ok", F.col("action")).otherwise(F.col("status"))
    return (advice.select("series_id", F.to_date("requested_at").alias("day"), outcome.alias("outcome"), "amount")
            .groupBy("series_id", "day", "outcome")
            .agg(F.count(F.lit(1)).alias("n_requests"), F.sum("amount").alias("total_amount"),
                 F.avg("amount").alias("avg_amount")))


def advice_realized_savings(advice: DataFrame, target_closes: DataFrame, days_ahead: int = 7,
                            amount_per: float = 100.0) -> DataFrame:
    """The realised rate on the advised day and whether the advice paid.

    ``wait`` uses the close dated ``best_date``; ``exchange_now`` the least
    close 1 to ``days_ahead`` calendar days after the request day.  Both
    lookups are one equi-join on ``(series_id, date, action)`` against a
    table of closes and of forward minima (closes exploded ``days_ahead``
    times and reduced per day before the join).
    """
    closes = target_closes.select("series_id", "date", "close")
    exact = closes.select("series_id", "date", F.lit("wait").alias("action"), F.col("close").alias("realized"))
    ahead = (closes.select("series_id", "close",
                           F.explode(F.sequence(F.lit(1), F.lit(days_ahead))).alias("_k"), "date")
             .select("series_id", F.date_sub("date", F.col("_k")).alias("date"), "close")
             .groupBy("series_id", "date").agg(F.min("close").alias("realized"))
             .withColumn("action", F.lit("exchange_now")))
    lookup = exact.unionByName(ahead)
    adv = (advice.where(F.col("action").isin("wait", "exchange_now"))
           .withColumn("date", F.when(F.col("action") == "wait", F.col("best_date"))
                       .otherwise(F.to_date("requested_at"))))
    j = adv.join(lookup, ["series_id", "date", "action"], "left")
    saving = F.when(F.col("action") == "wait", F.col("current_rate") - F.col("realized")) \
        .otherwise(F.col("realized") - F.col("current_rate")) * amount_per
    return j.select("request_id", "series_id", "action", "current_rate", F.col("realized").alias("realized_rate"),
                    saving.alias("realized_saving"))


def request_volume_daily(requests: DataFrame) -> DataFrame:
    """Requests per series, day and channel, with usable rate and travel date counts.

    Rows sharing a ``request_id`` are identical, so ids are distinct within a
    group after a first aggregation per id; both aggregations combine
    map-side, which keeps a hot series cheap.
    """
    rate = F.col("current_rate")
    per_id = requests.groupBy("request_id", "series_id", F.to_date("requested_at").alias("day"), "channel").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.max((rate.isNotNull() & ~F.isnan(rate) & (rate != 0)).cast("int")).alias("_rate"),
        F.max(F.col("travel_date").isNotNull().cast("int")).alias("_travel"))
    return per_id.groupBy("series_id", "day", "channel").agg(
        F.sum("_rows").alias("n_rows"), F.count(F.lit(1)).alias("n_requests"),
        F.sum("_rate").cast("long").alias("n_with_rate"), F.sum("_travel").cast("long").alias("n_with_travel_date"))
