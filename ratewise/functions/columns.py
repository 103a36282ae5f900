"""Column housekeeping: display names, empty rows, feature selection, non-finite values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F, types as T

from ratewise.catalog import MAX_CATALOG_ROWS


def display_names(instruments: DataFrame) -> dict[str, str]:
    """Storage name to display name, from the (small, fixed) instrument catalog."""
    rows = instruments.select("measure", "display_name").limit(MAX_CATALOG_ROWS + 1).collect()
    if len(rows) > MAX_CATALOG_ROWS:
        raise ValueError("instrument catalog is unexpectedly large")
    return {r["measure"]: r["display_name"] for r in rows}


def to_display_names(df: DataFrame, instruments: DataFrame) -> DataFrame:
    """Rename stored measure columns to their display names (``usd_krw`` to ``USD/KRW``)."""
    names = {k: v for k, v in display_names(instruments).items() if k in df.columns}
    return df.withColumnsRenamed(names)


def to_storage_names(df: DataFrame, instruments: DataFrame) -> DataFrame:
    """Rename display-name columns back to storage names."""
    names = {v: k for k, v in display_names(instruments).items() if v in df.columns}
    return df.withColumnsRenamed(names)


def for_display(df: DataFrame, instruments: DataFrame, keys: tuple[str, ...] = ("series_id", "date")) -> DataFrame:
    """A table for readers: keys and numeric columns under their display names, infinities as NULL, no empty rows."""
    shown = numeric_columns(df, exclude=keys)
    return to_display_names(drop_empty_rows(clean_non_finite(df.select(*keys, *shown), shown), shown), instruments)


def drop_empty_rows(df: DataFrame, cols: list[str]) -> DataFrame:
    """Drop rows whose ``cols`` are all missing (NULL or NaN); key columns are not looked at."""
    return df.dropna(how="all", subset=cols)


def numeric_columns(df: DataFrame, exclude: tuple[str, ...] = ()) -> list[str]:
    """Numeric columns of ``df`` in schema order, without ``exclude``."""
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, T.NumericType) and f.name not in exclude]


def finite_or_null(c: str) -> Column:
    """``c`` with NaN and infinities turned into NULL."""
    x = F.col(c)
    return F.when(~F.isnan(x) & (F.abs(x) != float("inf")), x)


def clean_non_finite(df: DataFrame, cols: list[str], fill: float | None = None) -> DataFrame:
    """Turn NaN and infinities in ``cols`` into NULL, or into ``fill`` when given."""
    def clean(c):
        v = finite_or_null(c)
        return (F.coalesce(v, F.lit(float(fill))) if fill is not None else v).alias(c)
    return df.select(*[clean(c) if c in cols else F.col(c) for c in df.columns])


def fixed_decimals(value: Column, places: int) -> Column:
    """A number as text with ``places`` decimals, halves rounded away from zero; NULL without a finite value."""
    return value.try_cast(f"decimal(38,{places})").cast("string")
