"""Scaling statistics, sliding training windows and chronological splits.

Windows multiply the data by their length (60 rows of 28 features is about
13 KB per sample), so scaling and splitting happen on narrow rows and the
window arrays are built last, from a per-series window frame that needs no
further shuffle.  A consumer that never reads the ``window`` column does not
pay for it: the optimizer prunes the unused window expression.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from ratewise.catalog import FEATURE_COLUMNS, LABEL, WINDOW_SIZE

SCALED_COLUMNS = FEATURE_COLUMNS + [LABEL]


def scaler_statistics(features: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Min-max statistics per series and column: ``series_id, column, min, max, range``.

    Fitted on all of a series' rows.  Scaling maps ``x`` to
    ``(x - min) / range`` (0 when ``range`` is 0); the inverse maps ``y`` to
    ``y * range + min`` with a zero range counting as 1.
    """
    columns = columns or SCALED_COLUMNS
    agg = features.groupBy("series_id").agg(
        *[F.min(c).alias(f"{c}__min") for c in columns], *[F.max(c).alias(f"{c}__max") for c in columns])
    entries = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(f"{c}__min").alias("min"), F.col(f"{c}__max").alias("max"))
        for c in columns]))
    return (agg.select("series_id", entries.alias("e"))
            .select("series_id", "e.column", "e.min", "e.max", (F.col("e.max") - F.col("e.min")).alias("range")))


def _scaled(c: str, lo: Column, hi: Column) -> Column:
    return F.when(hi == lo, F.lit(0.0)).otherwise((F.col(c) - lo) / (hi - lo))


def minmax_scale(df: DataFrame, columns: list[str], keys: list[str] | None = None,
                 fit_on: Column | None = None) -> DataFrame:
    """Scale ``columns`` in place by each series' own minimum and maximum, over all rows or those where ``fit_on``.

    The statistics are whole-partition window aggregates, computed once per
    series on the existing clustering, so no join back to a statistics table.
    """
    w = Window.partitionBy(*(keys or ["series_id"]))

    def own(c: str) -> Column:
        return F.col(c) if fit_on is None else F.when(fit_on, F.col(c))

    return df.select(*[_scaled(c, F.min(own(c)).over(w), F.max(own(c)).over(w)).alias(c) if c in columns else F.col(c)
                       for c in df.columns])


def minmax_inverse(y: Column, stats_min: Column, stats_range: Column) -> Column:
    """Undo :func:`minmax_scale`; a zero range counts as 1."""
    return y * F.when(stats_range == 0, F.lit(1.0)).otherwise(stats_range) + stats_min


def samples_global_scaled(features: DataFrame, window: int = WINDOW_SIZE,
                          train_share: float = 0.72, validation_end: float = 0.90,
                          with_window: bool = True, carry: tuple[str, ...] = ()) -> DataFrame:
    """Windows of the ``window`` rows before each origin row, labelled by its scaled return.

    Features and the label are scaled per series over all rows.  For each row
    ``r >= window``: ``window`` holds the scaled features of rows
    ``r - window .. r - 1`` oldest first; ``label`` is the scaled
    ``target_return`` of row ``r``.  With ``m`` samples numbered ``k`` by date,
    ``train`` is ``k < floor(0.72 m)``, ``validation`` ``k < floor(0.90 m)``,
    then ``test``.  ``carry`` names origin-row columns kept unscaled as ``raw_<name>``.
    """
    w = Window.partitionBy("series_id").orderBy("date")
    base = features.select("series_id", "date", *SCALED_COLUMNS, *[F.col(c).alias(f"raw_{c}") for c in carry])
    scaled = minmax_scale(base, SCALED_COLUMNS)
    df = (scaled.withColumn("_r", F.row_number().over(w) - 1)
          .withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy("series_id"))))
    cols = ["series_id", F.col("date").alias("origin_date")]
    if with_window:
        win = F.collect_list(F.array(*FEATURE_COLUMNS)).over(w.rowsBetween(-window, -1))
        cols.append(win.alias("window"))
    m = F.col("_n") - window
    k = F.col("_r") - window
    split = (F.when(k < F.floor(m * F.lit(train_share)), "train")
             .when(k < F.floor(m * F.lit(validation_end)), "validation").otherwise("test"))
    return (df.select(*cols, F.col(LABEL).alias("label"), split.alias("split"), "_r",
                      *[f"raw_{c}" for c in carry])
            .where(F.col("_r") >= window).drop("_r"))


def samples_scaled_by(features: DataFrame, stats: DataFrame, window: int = WINDOW_SIZE,
                      carry: tuple[str, ...] = ()) -> DataFrame:
    """The windows before each row, scaled with given statistics instead of the rows' own.

    ``stats`` is as ``scaler_statistics`` returns it; series without
    statistics give no rows.  Returns ``series_id``, ``origin_date``, ``window``
    and the columns of ``carry`` as ``raw_<name>``.
    """
    by_column = stats.groupBy("series_id").agg(F.map_from_entries(F.collect_list(
        F.struct("column", F.struct("min", "range")))).alias("_stats"))
    w = Window.partitionBy("series_id").orderBy("date")

    def scaled(c: str) -> Column:
        own = F.col("_stats")[c]
        return F.when(own["range"] == 0, F.lit(0.0)).otherwise((F.col(c) - own["min"]) / own["range"])

    rows = features.join(by_column, "series_id").select(
        "series_id", "date", F.array(*map(scaled, FEATURE_COLUMNS)).alias("_x"),
        *[F.col(c).alias(f"raw_{c}") for c in carry])
    return (rows.withColumn("window", F.collect_list("_x").over(w.rowsBetween(-window, -1))).drop("_x")
            .where(F.size("window") == window).withColumnRenamed("date", "origin_date"))


def window_extremes(df: DataFrame, columns: list[str], window: int, position: str = "_r") -> DataFrame:
    """Add ``_lo`` and ``_hi``: each column's least and greatest value over the last ``window`` rows, as arrays.

    ``position`` numbers a series' rows from 0.  Rows are cut into blocks of
    ``window``; the last ``window`` rows are the end of one block and the
    start of the next, so running extremes from both ends of every block
    give the answer with a constant number of comparisons a row.  The first
    ``window - 1`` rows get the extremes of the rows there are.
    """
    df = df.withColumn("_block", F.floor(F.col(position) / window))
    block = Window.partitionBy("series_id", "_block").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    onwards, back = block.orderBy("date"), block.orderBy(F.desc("date"))
    series = Window.partitionBy("series_id").orderBy("_block", "date")
    sides = (("_lo", F.min, F.least), ("_hi", F.max, F.greatest))
    df = df.select("*", *[F.array(*[extreme(c).over(back) for c in columns]).alias(f"{name}_end")
                          for name, extreme, _ in sides])
    df = df.select("*", *[F.lag(f"{name}_end", window - 1).over(series).alias(f"{name}_before") for name, _, _ in sides],
                   *[extreme(c).over(onwards).alias(f"{name}_{j}") for name, extreme, _ in sides
                     for j, c in enumerate(columns)])
    both = [F.array(*[outer(F.col(f"{name}_before")[j], F.col(f"{name}_{j}")) for j in range(len(columns))]).alias(name)
            for name, _, outer in sides]
    made = {"_block", *(f"{name}_{x}" for name, _, _ in sides for x in ("end", "before", *range(len(columns))))}
    return df.select(*[c for c in df.columns if c not in made], *both)


def samples_window_scaled(features: DataFrame, window: int = WINDOW_SIZE, test_share: float = 0.1,
                          validation_share: float = 0.2, with_window: bool = True,
                          carry: tuple[str, ...] = ()) -> DataFrame:
    """Windows of ``window`` rows ending at the origin row, scaled inside each window.

    Each feature is scaled by its own minimum and maximum within the window
    (0 when they are equal).  The label is the origin row's unscaled return;
    the final full window is left out, so a series of ``n`` rows gives
    ``n - window`` samples.  With ``p = floor(0.9 m)``: ``test`` for
    ``k >= p``, ``train`` for ``k < ceil(0.8 p)``, else ``validation``.
    """
    w = Window.partitionBy("series_id").orderBy("date")
    frame = w.rowsBetween(-(window - 1), Window.currentRow)
    df = (features.select("series_id", "date", *FEATURE_COLUMNS, LABEL,
                          *[F.col(c).alias(f"raw_{c}") for c in carry])
          .withColumn("_r", F.row_number().over(w) - 1)
          .withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy("series_id"))))
    cols = ["series_id", F.col("date").alias("origin_date")]
    if with_window:
        df = window_extremes(df, FEATURE_COLUMNS, window)
        df = df.withColumn("_raw", F.collect_list(F.array(*FEATURE_COLUMNS)).over(frame))
        df = df.withColumn("_range", F.zip_with("_hi", "_lo", lambda hi, lo: F.when(hi == lo, F.lit(0.0)).otherwise(hi - lo)))
        scaled = F.transform("_raw", lambda row: F.transform(
            row, lambda v, j: F.when(F.col("_range")[j] == 0, F.lit(0.0)).otherwise((v - F.col("_lo")[j]) / F.col("_range")[j])))
        cols.append(scaled.alias("window"))
    m = F.col("_n") - window
    k = F.col("_r") - (window - 1)
    p = F.floor(m * F.lit(1.0 - test_share))
    split = (F.when(k >= p, "test").when(k < F.ceil(p * F.lit(1.0 - validation_share)), "train")
             .otherwise("validation"))
    return (df.where((F.col("_r") >= window - 1) & (F.col("_r") <= F.col("_n") - 2))
            .select(*cols, F.col(LABEL).alias("label"), split.alias("split"), *[f"raw_{c}" for c in carry]))


def sliding_windows(df: DataFrame, columns: list[str], label: str, window: int = WINDOW_SIZE,
                    label_offset: int = 0, drop_last: bool = False) -> DataFrame:
    """Raw windows of ``window`` rows per series, labelled ``label_offset`` rows after their last row.

    ``origin_date`` is the date of the labelling row.  Offset 0 labels a window
    by its own last row and keeps all ``n - window + 1`` windows
    (``drop_last`` leaves out the final one); offset 1 labels it by the next
    row, giving ``n - window`` windows.
    """
    w = Window.partitionBy("series_id").orderBy("date")
    frame = w.rowsBetween(-(window - 1), Window.currentRow)
    df = (df.withColumn("_r", F.row_number().over(w) - 1)
          .withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy("series_id")))
          .withColumn("_win", F.collect_list(F.array(*columns)).over(frame))
          .withColumn("_label", F.lead(label, label_offset).over(w) if label_offset else F.col(label))
          .withColumn("_origin", F.lead("date", label_offset).over(w) if label_offset else F.col("date")))
    last = F.col("_n") - 1 - label_offset - (1 if drop_last else 0)
    return (df.where((F.col("_r") >= window - 1) & (F.col("_r") <= last))
            .select("series_id", F.col("_origin").alias("origin_date"), F.col("_win").alias("window"),
                    F.col("_label").alias("label")))


def split_diagnostics(samples: DataFrame) -> DataFrame:
    """Size, share, label mean and deviation, and label-step deviation per split."""
    w = Window.partitionBy("series_id", "split").orderBy("origin_date")
    diffs = samples.select("series_id", "split", "label",
                           (F.col("label") - F.lag("label").over(w)).alias("_d"))
    per = diffs.groupBy("series_id", "split").agg(
        F.count(F.lit(1)).alias("n"), F.avg("label").alias("label_mean"),
        F.stddev_pop("label").alias("label_std"), F.stddev_pop("_d").alias("diff_std"))
    total = F.sum("n").over(Window.partitionBy("series_id"))
    return per.select("series_id", "split", "n", (F.col("n") / total).alias("share"),
                      "label_mean", "label_std", "diff_std")
