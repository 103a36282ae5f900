"""Keeping the stored daily panel table current from landed quotes and rates.

* ``rebuild`` integrates every panel from all landed rows loaded before
  ``as_of`` and replaces the table.
* ``refresh`` plans each panel's range from its high-water mark, integrates
  the panels to fetch from *all* their counted history (so a new day's values
  do not depend on where earlier refreshes stopped) and merges the rows of the
  planned range.
* ``replay_schedule`` runs ``refresh`` on a fixed cadence; each run writes a
  new snapshot, which also cuts the lineage between runs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window, functions as F

from ratewise.catalog import MARKET_MEASURES, RATE_MEASURES, STORED_COLUMNS, market_codes, rate_codes
from ratewise.operators import align as al
from ratewise.operators import panel_store as ps
from ratewise.sources.quotes import quote_scan
from ratewise.sources.rates import rate_scan
from ratewise.sources.store import TableStore
from ratewise.sources.tables import STORED_SCHEMA


def _ts(value: str):
    return F.lit(value).cast("timestamp_ntz")


def integrated_panels(quotes: DataFrame, rates: DataFrame, instruments: DataFrame, *,
                      loaded_before: str | None = None, series: DataFrame | None = None) -> DataFrame:
    """Integrated panel of every (or the given) series from rows loaded before ``loaded_before``."""
    cut = _ts(loaded_before) if loaded_before else None
    if series is not None:
        ids = series.select("series_id").distinct()
        quotes = quotes.join(ids, "series_id", "left_semi")
        rates = rates.join(ids, "series_id", "left_semi")
    closes = quote_scan(quotes, instruments, loaded_before=cut, cluster_by_series=True)
    obs = rate_scan(rates, instruments, loaded_before=cut, cluster_by_series=True)
    return al.integrate_panel(closes, obs)


def rebuild(quotes: DataFrame, rates: DataFrame, instruments: DataFrame, as_of: str | None) -> DataFrame:
    """The whole stored table rebuilt from landed data; audit times are ``as_of``."""
    panel = integrated_panels(quotes, rates, instruments, loaded_before=as_of)
    if as_of is None:
        return panel
    return (panel.where(F.col("date") < F.to_date(_ts(as_of)))
            .withColumn("created_at", _ts(as_of)).withColumn("updated_at", _ts(as_of))
            .select(*STORED_COLUMNS))


def rebuild_store(store: TableStore, name: str, quotes: DataFrame, rates: DataFrame, instruments: DataFrame,
                  as_of: str) -> DataFrame:
    """Validate a full rebuild and replace the stored table with it."""
    table = rebuild(quotes, rates, instruments, as_of).persist()
    try:
        ps.require_valid(table, "rebuild")
        ps.write_panel_table(store, name, table)
    finally:
        table.unpersist()
    return store.read(name)


def refresh_batch(panels: DataFrame, stored: DataFrame, quotes: DataFrame, rates: DataFrame,
                  instruments: DataFrame, as_of: str) -> DataFrame:
    """New rows for every panel the plan fetches, dated from its start to the day before ``as_of``."""
    as_of_date = dt.datetime.fromisoformat(as_of).date().isoformat()
    plan = ps.refresh_plan(panels, stored, as_of_date)
    fetch = plan.where(F.col("action") == "fetch").select("series_id", "start_date")
    panel = integrated_panels(quotes, rates, instruments, loaded_before=as_of, series=fetch)
    return (panel.join(fetch, "series_id")
            .where((F.col("date") >= F.col("start_date")) & (F.col("date") < F.lit(as_of_date).cast("date")))
            .drop("start_date"))


def refresh(store: TableStore, name: str, panels: DataFrame, quotes: DataFrame, rates: DataFrame,
            instruments: DataFrame, as_of: str, report: dict | None = None) -> DataFrame:
    """One incremental refresh of table ``name`` at ``as_of``; returns the stored table after it.

    Creates the table with its declared schema when absent, validates the
    batch, merges it with ``now = as_of`` and fills ``report`` with the batch
    size, the per-panel status and the panels' missing sources.
    """
    store.ensure(name, STORED_SCHEMA)
    stored = store.read(name)
    batch = refresh_batch(panels, stored, quotes, rates, instruments, as_of)
    out = ps.merge_into_store(store, name, batch, _ts(as_of), report=report)
    if report is not None:
        cut = _ts(as_of)
        store.replace(f"{name}_status", ps.table_status(out))
        store.replace(f"{name}_missing_sources", al.missing_measures(
            quote_scan(quotes, instruments, loaded_before=cut), rate_scan(rates, instruments, loaded_before=cut),
            panels))
        report["status"] = store.read(f"{name}_status")
        report["missing_sources"] = store.read(f"{name}_missing_sources")
    return out


def schedule(first: str, last: str, every_days: int) -> list[str]:
    """``first + k * every_days`` for ``k = 0, 1, ...`` while not after ``last`` (ISO timestamps)."""
    t, end = dt.datetime.fromisoformat(first), dt.datetime.fromisoformat(last)
    out = []
    while t <= end:
        out.append(t.isoformat())
        t += dt.timedelta(days=every_days)
    return out


def replay_schedule(store: TableStore, name: str, panels: DataFrame, quotes: DataFrame, rates: DataFrame,
                    instruments: DataFrame, as_ofs: list[str]) -> DataFrame:
    """Run :func:`refresh` at each ``as_of`` in turn; returns the table the last run leaves."""
    out = store.read(name, STORED_SCHEMA)
    for as_of in as_ofs:
        out = refresh(store, name, panels, quotes, rates, instruments, as_of)
    return out


_RUN_SEP = "|run="


def replay_schedule_batched(stored: DataFrame, panels: DataFrame, quotes: DataFrame, rates: DataFrame,
                            instruments: DataFrame, as_ofs: list[str], history_days: int = 15 * 365) -> DataFrame:
    """The table :func:`replay_schedule` leaves, computed as one plan instead of one job chain per run.

    Every landed row is copied to each run whose ``as_of`` is after its
    ``loaded_at``, and each ``(panel, run)`` pair is integrated as a series of
    its own, so all runs share one clustering and one set of windows.  A run
    inserts its integrated rows after the panel's mark and before its own
    day; the mark before run ``r`` is the greatest of the initial mark and
    every earlier run's integrated dates before that run's day, a running
    maximum read with one range window over runs.  Work
    grows with rows times runs, as running the refreshes one by one does, but
    without a separate plan, shuffle and write per run.  History that the rows
    a run inserts cannot depend on is left out of that run
    (:func:`history_cuts`), so each run gets recent rows only, and panels that
    never had a value of some measure, which get no rows, are left out of all
    runs.  ``as_ofs`` ascend.
    """
    runs = F.array(*[F.struct(F.lit(i).alias("run"), _ts(a).alias("as_of")) for i, a in enumerate(as_ofs)])
    lacking = al.missing_measures(
        quotes.where(_present("close")).join(F.broadcast(market_codes(instruments)), F.col("instrument") == F.col("code")),
        rates.where(_present("value")).join(F.broadcast(rate_codes(instruments)), F.col("indicator") == F.col("code")))
    ids = panels.select("series_id").distinct().join(lacking, "series_id", "left_anti")
    cuts = history_cuts(quotes, rates, instruments, stored, as_ofs, history_days)

    def per_run(df: DataFrame, cut) -> DataFrame:
        seen = F.filter(runs, lambda r: (r["as_of"] > F.col("loaded_at"))
                        & F.coalesce(F.col("date") >= cut(r["run"]), F.lit(True)))
        return (df.join(ids, "series_id", "left_semi").join(cuts, "series_id", "left")
                .select(*df.columns, F.explode(seen).alias("_r"))
                .withColumn("series_id", F.concat("series_id", F.lit(_RUN_SEP), F.col("_r.run").cast("string")))
                .drop("_r"))

    closes = quote_scan(per_run(quotes, lambda run: F.col("_cuts.quotes")[run]), instruments, cluster_by_series=True)
    obs = rate_scan(per_run(rates, lambda run: F.col("_cuts.rates")[F.least(run, F.lit(1))]), instruments, cluster_by_series=True)
    panel = al.integrate_panel(closes, obs)
    as_of_by_run = F.element_at(runs, F.col("run") + 1)["as_of"]
    panel = (panel.withColumn("run", F.substring_index("series_id", _RUN_SEP, -1).cast("int"))
             .withColumn("series_id", F.substring_index("series_id", _RUN_SEP, 1))
             .withColumn("as_of", as_of_by_run)
             .withColumn("day", F.to_date("as_of")))
    marks0 = stored.groupBy("series_id").agg(F.max("date").alias("_mark0"))
    earlier_runs = Window.partitionBy("series_id").orderBy("run").rangeBetween(Window.unboundedPreceding, -1)
    in_range = (F.col("date") < F.col("day")) & (F.col("date") >= F.date_sub(F.col("day"), history_days))
    stored_before = F.max(F.when(in_range, F.col("date"))).over(earlier_runs)
    lo = F.coalesce(F.greatest(F.col("_mark0"), F.col("_stored_before")),
                    F.date_sub(F.col("day"), history_days + 1))
    inserted = (panel.join(marks0, "series_id", "left")
                .withColumn("_stored_before", stored_before)
                .where((F.col("date") > lo) & (F.col("date") < F.col("day")))
                .withColumn("created_at", F.col("as_of")).withColumn("updated_at", F.col("as_of"))
                .select(*STORED_COLUMNS))
    return stored.select(*STORED_COLUMNS).unionByName(inserted)


def _present(value: str):
    return F.col(value).isNotNull() & ~F.isnan(value)


def _always_known(rows: DataFrame, value: str) -> DataFrame:
    """Keys whose every delivery has a value, with the time of the first: known to all runs after it."""
    return (rows.groupBy("series_id", "measure", "date")
            .agg(F.min(_present(value).cast("int")).alias("_present"), F.min("loaded_at").alias("_first"))
            .where((F.col("_present") == 1) & F.col("_first").isNotNull()).drop("_present"))


def history_cuts(quotes: DataFrame, rates: DataFrame, instruments: DataFrame, stored: DataFrame, as_ofs: list[str],
                 history_days: int) -> DataFrame:
    """Per panel, the earliest dates that the replay still needs: ``series_id, _cuts``.

    ``_cuts.quotes`` has a market date for each run, ``_cuts.rates`` a date of
    observations for the first run and one for the others; NULL is no cut.

    Rows inserted by a run are dated after the panel's mark.  Their filled
    values depend only on market rows from the earliest of the measures' last
    known closes at or before that mark: the nearest known value before any
    later day lies at or after it, and so do the rows counted between.  Closes
    dated up to the stored mark count from the first run on.  Later ones count
    from the run after the first that sees them dated before its own day, as
    that run stores their day or finds it stored.  The rates in force from such
    a date on depend only on each measure's last observation up to it and on
    later ones.  Panels where the first run lacks a measure get no cuts.
    """
    marks = stored.groupBy("series_id").agg(F.max("date").alias("_mark"))
    market, published = F.broadcast(market_codes(instruments)), F.broadcast(rate_codes(instruments))
    closes = _always_known(quotes.where(F.dayofweek("date").between(2, 6))
                           .join(market, F.col("instrument") == market["code"]), "close").join(marks, "series_id", "left")
    observations = _always_known(rates.join(published, F.col("indicator") == published["code"]), "value")
    times, at_first = F.array(*map(_ts, as_ofs)), F.col("_first") < _ts(as_ofs[0])
    before = F.size(F.filter(times, lambda t: (t <= F.col("_first")) | (F.to_date(t) <= F.col("date"))))
    fetched = F.col("date") >= F.date_sub(F.to_date(_ts(as_ofs[-1])), history_days)
    counts_from = F.when(F.col("date") <= F.col("_mark"), F.when(at_first, 0)).when(fetched, before + 1)
    last = closes.groupBy("series_id", "measure", counts_from.alias("_from")).agg(F.max("date").alias("_last"))
    runs = range(max(2, len(as_ofs)))
    by_run = last.groupBy("series_id", "measure").agg(
        *[F.max(F.when(F.col("_from") <= run, F.col("_last"))).alias(f"_{run}") for run in runs])

    def earliest(name: str, measures: list[str]):
        return F.when(F.count(name) == len(measures), F.min(name))

    quote_cuts = by_run.groupBy("series_id").agg(F.array(*[earliest(f"_{run}", MARKET_MEASURES) for run in runs]).alias("quotes"))
    rate_cuts = (observations.where(at_first).join(quote_cuts, "series_id").groupBy("series_id", "quotes", "measure")
                 .agg(*[F.max(F.when(F.col("date") <= F.col("quotes")[run], F.col("date"))).alias(f"_{run}") for run in (0, 1)])
                 .groupBy("series_id", "quotes").agg(F.array(*[earliest(f"_{run}", RATE_MEASURES) for run in (0, 1)]).alias("rates")))
    return rate_cuts.where(F.col("rates")[1].isNotNull()).select("series_id", F.struct("quotes", "rates").alias("_cuts"))


def replay_store_batched(store: TableStore, name: str, panels: DataFrame, quotes: DataFrame, rates: DataFrame,
                         instruments: DataFrame, as_ofs: list[str]) -> DataFrame:
    """Validate the rows the replay inserts, write the resulting table and return it."""
    store.ensure(name, STORED_SCHEMA)
    table = replay_schedule_batched(store.read(name), panels, quotes, rates, instruments, as_ofs).persist()
    try:
        ps.require_valid(table, "replayed table")
        ps.write_panel_table(store, name, table)
    finally:
        table.unpersist()
    return store.read(name)
