"""Reports over the stored daily panel table, constraint checks and the merge.

The stored table holds one row per ``(series_id, date)`` with the 15
measures and two audit times.  Reports are partial aggregations per series;
the merge is a full outer join on the key that picks a side by a presence
flag, never by ``coalesce``, so a NULL in the batch replaces a stored value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from ratewise.catalog import STORED_COLUMNS, STORED_MEASURES
from ratewise.sources.tables import STORED_SCHEMA


def table_status(stored: DataFrame) -> DataFrame:
    """Rows and first and last stored date per series; ``last_date`` is the high-water mark."""
    return stored.groupBy("series_id").agg(F.count(F.lit(1)).alias("rows"), F.min("date").alias("first_date"),
                                           F.max("date").alias("last_date"))


def table_summary(stored: DataFrame) -> DataFrame:
    """Status plus mean, minimum and maximum of the target and ``years = rows / 365``."""
    x = F.when(~F.isnan("usd_krw"), F.col("usd_krw"))
    return stored.groupBy("series_id").agg(
        F.count(F.lit(1)).alias("rows"), F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        F.avg(x).alias("mean_rate"), F.min(x).alias("min_rate"), F.max(x).alias("max_rate"),
        (F.count(F.lit(1)) / F.lit(365.0)).alias("years"))


def sample_capacity(stored: DataFrame, window: int = 30, horizon: int = 7, train_share: float = 0.8) -> DataFrame:
    """Training windows a series' rows allow, split into train and test by ``train_share``."""
    rows = stored.groupBy("series_id").agg(F.count(F.lit(1)).alias("rows"))
    samples = F.greatest(F.col("rows") - window - horizon + 1, F.lit(0)).cast("long")
    return (rows.withColumn("samples", samples)
            .withColumn("train", F.floor(F.lit(float(train_share)) * F.col("samples")).cast("long"))
            .withColumn("test", F.col("samples") - F.col("train")))


def range_read(stored: DataFrame, start: str | None = None, end: str | None = None,
               limit: int = 5, newest_first: bool = True) -> DataFrame:
    """Rows in ``[start, end]`` (both inclusive, either optional), ranked per series.

    ``rank`` 1 is the newest (or oldest) date; ``limit`` 0 keeps every row.
    The date filter reaches the parquet scan, and the per-series limit runs
    as a window group limit before the window is computed.
    """
    df = stored
    if start is not None:
        df = df.where(F.col("date") >= F.lit(start).cast("date"))
    if end is not None:
        df = df.where(F.col("date") <= F.lit(end).cast("date"))
    order = F.col("date").desc() if newest_first else F.col("date").asc()
    ranked = df.withColumn("rank", F.row_number().over(Window.partitionBy("series_id").orderBy(order)))
    return ranked.where(F.col("rank") <= limit) if limit else ranked


def high_water_mark(stored: DataFrame) -> DataFrame:
    """Latest stored date per series as ``(series_id, mark)``."""
    return stored.groupBy("series_id").agg(F.max("date").alias("mark"))


def refresh_plan(panels: DataFrame, stored: DataFrame, as_of: str, history_days: int = 15 * 365) -> DataFrame:
    """Next fetch range per panel: from the day after its mark (or ``history_days`` back) to ``as_of``."""
    as_of_date = F.lit(as_of).cast("date")
    start = F.coalesce(F.date_add("mark", 1), F.date_sub(as_of_date, history_days))
    return (panels.select("series_id").join(high_water_mark(stored), "series_id", "left")
            .select("series_id", "mark", start.alias("start_date"), as_of_date.alias("end_date"))
            .withColumn("action", F.when(F.col("start_date") >= F.col("end_date"), "skip").otherwise("fetch")))


def constraint_violations(df: DataFrame, keys: tuple[str, ...] = ("series_id", "date"),
                          target: str = "usd_krw") -> DataFrame:
    """Keys held by more than one row, and keys with a NULL or NaN target.

    Returns ``series_id, date, kind, n``; an empty result is the pass.
    """
    bad_target = F.col(target).isNull() | F.isnan(target)
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"),
                                    F.sum(bad_target.cast("long")).alias("_bad"))
    found = F.array(F.when(F.col("_rows") > 1, F.struct(F.lit("duplicate_key").alias("kind"), F.col("_rows").alias("n"))),
                    F.when(F.col("_bad") > 0, F.struct(F.lit("null_target").alias("kind"), F.col("_bad").alias("n"))))
    return per_key.select(*keys, F.inline(F.array_compact(found)))


class ConstraintViolation(ValueError):
    """A batch breaks the stored table's key or target constraint."""


def require_valid(df: DataFrame, what: str = "batch") -> None:
    """Raise :class:`ConstraintViolation` when :func:`constraint_violations` finds any row."""
    bad = constraint_violations(df).limit(5).collect()
    if bad:
        raise ConstraintViolation(f"{what} violates the stored table's constraints: {bad}")


def upsert(stored: DataFrame, batch: DataFrame, now, *, measures: list[str] | None = None) -> DataFrame:
    """Merge ``batch`` into ``stored`` by ``(series_id, date)``.

    Keys in the batch take all measures from it; ``created_at`` is kept for
    stored keys and set to ``now`` for new ones; ``updated_at`` moves to
    ``now`` for new keys and keys whose measures changed (NULL against a value
    is a change, NULL against NULL is not), and is never earlier than ``created_at``.  The caller validates the batch
    with :func:`require_valid` first; merging the same batch twice is the same
    as once.
    """
    measures = measures or STORED_MEASURES
    key = ["series_id", "date"]
    s = stored.select(*key, *[F.col(m).alias(f"s_{m}") for m in measures], "created_at", "updated_at",
                      F.lit(True).alias("_in_s"))
    b = batch.select(*key, *[F.col(m).alias(f"b_{m}") for m in measures], F.lit(True).alias("_in_b"))
    j = s.join(b, key, "full")
    in_b = F.col("_in_b").isNotNull()
    in_s = F.col("_in_s").isNotNull()
    changed = F.lit(False)
    for m in measures:
        changed = changed | ~F.col(f"s_{m}").eqNullSafe(F.col(f"b_{m}"))
    now = now if not isinstance(now, str) else F.lit(now).cast("timestamp_ntz")
    out = j.select(
        *key,
        *[F.when(in_b, F.col(f"b_{m}")).otherwise(F.col(f"s_{m}")).alias(m) for m in measures],
        F.when(in_s, F.col("created_at")).otherwise(now).alias("created_at"),
        F.when(~in_s | (in_b & changed), F.greatest(now, "created_at")).otherwise(F.col("updated_at")).alias("updated_at"))
    return out.select(*[c for c in STORED_COLUMNS if c in out.columns])


def stored_vs_rebuilt(stored: DataFrame, rebuilt: DataFrame, rel_tol: float = 1e-6) -> DataFrame:
    """Stored cells that a rebuild from landed data would change.

    ``only_stored`` (measure ``*``) when the rebuild lacks the key, else one
    ``changed`` row per measure that differs beyond ``rel_tol`` relative
    (which ignores 32-bit rounding of stored values) or by presence.
    """
    key = ["series_id", "date"]
    s = stored.select(*key, *[F.col(m).alias(f"s_{m}") for m in STORED_MEASURES])
    r = rebuilt.select(*key, *[F.col(m).alias(f"r_{m}") for m in STORED_MEASURES], F.lit(True).alias("_in_r"))
    j = s.join(r, key, "left")

    def differs(m):
        sv, rv = F.col(f"s_{m}"), F.col(f"r_{m}")
        both = sv.isNotNull() & rv.isNotNull()
        return ((sv.isNull() != rv.isNull())
                | (both & (F.abs(sv - rv) > F.lit(rel_tol) * F.greatest(F.abs(sv), F.abs(rv)))))

    def cell(measure: str, stored_value, rebuilt_value, status: str):
        return F.struct(F.lit(measure).alias("measure"), stored_value.alias("stored_value"),
                        rebuilt_value.alias("rebuilt_value"), F.lit(status).alias("status"))

    none = F.lit(None).cast("double")
    changed = F.array_compact(F.array(*[
        F.when(differs(m), cell(m, F.col(f"s_{m}"), F.col(f"r_{m}"), "changed")) for m in STORED_MEASURES]))
    return j.select(*key, F.inline(F.when(F.col("_in_r"), changed).otherwise(F.array(cell("*", none, none, "only_stored")))))


def approx_quantiles(df: DataFrame, value: str, probs: list[float], names: list[str],
                     accuracy: int = 10_000) -> DataFrame:
    """Exact count and approximate quantiles of ``value`` per series (NULL and NaN ignored).

    ``percentile_approx`` is a mergeable sketch, so a hot series is combined
    map-side; every reported quantile is one of the series' values, within
    ``1 / accuracy`` of its rank.
    """
    x = F.when(~F.isnan(value), F.col(value))
    q = F.percentile_approx(x, probs, accuracy)
    agg = df.groupBy("series_id").agg(F.count(x).alias("n"), q.alias("_q"))
    return agg.select("series_id", "n", *[F.col("_q")[i].alias(nm) for i, nm in enumerate(names)])


YEAR_PART = "_year"


def write_panel_table(store, name: str, df: DataFrame) -> str:
    """Replace a stored panel table, partitioned by calendar year for later partial merges."""
    return store.replace_partitioned(name, df.select(*STORED_COLUMNS), YEAR_PART, F.year("date"))


def merge_into_store(store, name: str, batch: DataFrame, now, *, report: dict | None = None) -> DataFrame:
    """Validate ``batch``, merge it into table ``name`` of ``store`` and commit; return the table.

    A batch with a repeated key or a missing target is rejected whole; an
    empty batch commits nothing.  When every batch row is dated after its
    series' high-water mark (the incremental refresh), the rows are new keys
    and are appended with ``created_at = updated_at = now``: no stored row is
    read beyond two columns, and nothing is rewritten.  Otherwise, on a table
    stored by year (:func:`write_panel_table`), only the calendar years the
    batch touches are read, merged and written as new partitions (the old
    snapshot is still being read while merging); the other years are neither
    read nor rewritten.  A table not yet stored by year is merged whole once
    and written by year.  ``report`` receives the
    batch row count.
    """
    store.ensure(name, STORED_SCHEMA)
    batch = batch.select(*[c for c in STORED_COLUMNS if c in batch.columns]).persist()
    try:
        require_valid(batch, "batch")
        n = batch.count()
        if report is not None:
            report["batch_rows"] = n
        if n == 0:
            return store.read(name)
        now_col = now if not isinstance(now, str) else F.lit(now).cast("timestamp_ntz")
        stored = store.read(name)
        marks = high_water_mark(stored)
        overlapping = (batch.join(marks, "series_id").where(F.col("date") <= F.col("mark"))
                       .limit(1).count())
        by_year = store.partition_column(name) == YEAR_PART
        if overlapping == 0:
            fresh = batch.select("series_id", "date", *STORED_MEASURES, now_col.alias("created_at"),
                                 now_col.alias("updated_at"))
            if by_year:
                store.append(name, fresh, part=YEAR_PART, value=F.year("date"))
            else:
                store.append(name, fresh)
        elif by_year:
            years = sorted(r[0] for r in batch.select(F.year("date")).distinct().collect())
            touched = store.read(name, only=years)
            store.overwrite_partitions(name, upsert(touched, batch, now), YEAR_PART, F.year("date"), years)
        else:
            write_panel_table(store, name, upsert(stored, batch, now))
    finally:
        batch.unpersist()
    return store.read(name)


def delete_from_store(store, name: str, keys: DataFrame) -> None:
    """Take the rows with these ``series_id`` and ``date`` out of table ``name``; only their years are rewritten."""
    held = keys.join(store.read(name).select("series_id", "date"), ["series_id", "date"], "left_semi")
    years = sorted(r[0] for r in held.select(F.year("date")).distinct().collect())
    if not years:
        return
    if store.partition_column(name) == YEAR_PART:
        left = store.read(name, only=years).join(keys, ["series_id", "date"], "left_anti").select(*STORED_COLUMNS)
        store.overwrite_partitions(name, left, YEAR_PART, F.year("date"), years)
    else:
        write_panel_table(store, name, store.read(name).join(keys, ["series_id", "date"], "left_anti"))
