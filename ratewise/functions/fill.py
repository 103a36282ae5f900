"""Gap filling by row position, per series.

A gap between two known values at positions ``r0 < r < r1`` becomes
``x0 + (x1 - x0) * (r - r0) / (r1 - r0)``: positions, not dates, so a weekend
counts as nothing.  Values after the last known one carry it forward; values
before the first known one take it (``leading="backfill"``) or stay NULL
(``leading="keep"``).

The previous known ``(position, value)`` of every column comes from one
forward window and the next from one window in descending order, so the plan
has two sorts however many columns are filled.  Both frames start at
``UNBOUNDED PRECEDING``; an unbounded-following frame would be quadratic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

_UNB = Window.unboundedPreceding


def _known(c: str, pos: str) -> Column:
    return F.when(F.col(c).isNotNull(), F.struct(F.col(pos).alias("r"), F.col(c).alias("v")))


def add_fill_carries(df: DataFrame, cols: list[str], *, keys: list[str], order: list,
                     position: str | None = None) -> DataFrame:
    """Add ``_prev_<c>`` and ``_next_<c>`` structs of the nearest known values.

    ``position`` names a column that numbers the rows to fill; rows where it
    is NULL (for example observations interleaved from another source) are
    never neighbours because their ``cols`` are NULL.  Without it the rows are
    numbered by ``order`` into a ``_fill_pos`` column.
    """
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    w = Window.partitionBy(*keys).orderBy(*order_cols)
    if position is None:
        position = "_fill_pos"
        df = df.withColumn(position, F.row_number().over(w) - 1)
    fwd = w.rowsBetween(_UNB, Window.currentRow)
    df = df.select("*", *[F.last(_known(c, position), ignorenulls=True).over(fwd).alias(f"_prev_{c}")
                          for c in cols])
    bwd = (Window.partitionBy(*keys).orderBy(*[oc.desc() for oc in order_cols])
           .rowsBetween(_UNB, Window.currentRow))
    return df.select("*", *[F.last(_known(c, position), ignorenulls=True).over(bwd).alias(f"_next_{c}")
                            for c in cols])


def filled_value(c: str, position: str, leading: str = "backfill") -> Column:
    """The filled value of ``c`` from its carries (see :func:`add_fill_carries`)."""
    prev, nxt, pos = F.col(f"_prev_{c}"), F.col(f"_next_{c}"), F.col(position)
    inner = prev["v"] + (nxt["v"] - prev["v"]) * (pos - prev["r"]) / (nxt["r"] - prev["r"])
    value = (F.when(F.col(c).isNotNull(), F.col(c))
             .when(prev.isNotNull() & nxt.isNotNull(), inner)
             .when(prev.isNotNull(), prev["v"]))
    if leading == "backfill":
        value = value.when(nxt.isNotNull(), nxt["v"])
    elif leading != "keep":
        raise ValueError("leading must be 'backfill' or 'keep'")
    return value.cast("double")


def fill_kind(c: str) -> Column:
    """Which rule supplies a cell: known, interpolated, forward, backward or unfilled."""
    prev, nxt = F.col(f"_prev_{c}"), F.col(f"_next_{c}")
    return (F.when(F.col(c).isNotNull(), "known")
            .when(prev.isNotNull() & nxt.isNotNull(), "interpolated")
            .when(prev.isNotNull(), "forward")
            .when(nxt.isNotNull(), "backward")
            .otherwise("unfilled"))


def fill_by_position(df: DataFrame, cols: list[str], *, keys: list[str], order: list,
                     leading: str = "backfill", position: str | None = None) -> DataFrame:
    """Fill ``cols`` of ``df`` in place (same rows, same column order)."""
    original = df.columns
    carried = add_fill_carries(df, cols, keys=keys, order=order, position=position)
    pos = position or "_fill_pos"
    out = carried.select(*[filled_value(c, pos, leading).alias(c) if c in cols else F.col(c)
                           for c in original])
    return out

