"""Names shared by every job: the stored measures, features and defaults.

The values below fix the layout of the stored daily panel table and of the
model table; other tables and jobs refer to these names rather than repeat
them.  Instrument codes and their measures come from the ``instruments``
catalog table at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

# The 15 stored measures of the daily panel table, in stored column order.
STORED_MEASURES = [
    "usd_krw", "wti_price", "sp500_index", "kospi_index", "kospi_volatility",
    "usd_jpy", "usd_cny", "eur_usd", "vix", "gold", "dxy",
    "us_rate", "kr_rate", "ird", "ust_spread",
]

# The ten measures read from market quotes, in stored order.
MARKET_MEASURES = [
    "usd_krw", "wti_price", "sp500_index", "kospi_index",
    "usd_jpy", "usd_cny", "eur_usd", "vix", "gold", "dxy",
]

# The three measures read from rate observations.
RATE_MEASURES = ["us_rate", "kr_rate", "ust_spread"]

# Audit columns of the stored table.
AUDIT_COLUMNS = ["created_at", "updated_at"]

# Technical indicators of the target, in feature-table order.
INDICATOR_COLUMNS = ["ma7", "ma60", "macd", "rsi", "bb_mid", "bb_std", "bb_upper", "bb_lower"]

# Measures whose daily change is a feature, and the names of those changes.
CHANGE_SOURCES = ["wti_price", "sp500_index", "kospi_index", "gold", "dxy"]
CHANGE_COLUMNS = [f"{c}_chg" for c in CHANGE_SOURCES]

TARGET = "usd_krw"
LABEL = "target_return"

# The 28 model features, in feature-table column order.
FEATURE_COLUMNS = STORED_MEASURES + INDICATOR_COLUMNS + CHANGE_COLUMNS

# Feature-table columns after the keys: stored columns, indicators, label, changes.
FEATURE_TABLE_COLUMNS = (["series_id", "date"] + STORED_MEASURES + AUDIT_COLUMNS
                         + INDICATOR_COLUMNS + [LABEL] + CHANGE_COLUMNS)

STORED_COLUMNS = ["series_id", "date"] + STORED_MEASURES + AUDIT_COLUMNS

# Defaults of the forecasting set-up: a 60-row window and a 7-row horizon.
WINDOW_SIZE = 60
FORECAST_DAYS = 7
DEFAULT_MODEL_TYPE = "Bi-LSTM"

# A catalog larger than this is not an instrument catalog; refuse to collect it.
MAX_CATALOG_ROWS = 10_000


def market_codes(instruments: DataFrame) -> DataFrame:
    """Active market instruments as ``(code, measure)``; codes match exactly."""
    return (instruments
            .where((F.col("source") == "market") & F.col("active") & F.col("code").isNotNull())
            .select("code", "measure"))


def rate_codes(instruments: DataFrame) -> DataFrame:
    """Rate indicators as ``(code, measure)``."""
    return (instruments
            .where((F.col("source") == "rates") & F.col("code").isNotNull())
            .select("code", "measure"))


def sourced_measures(instruments: DataFrame) -> list[tuple[str, str]]:
    """Sourced measures (a code and a stored position) as ``(measure, source)`` in stored order.

    The catalog is a fixed, tiny table, so it is read to the driver with a size guard.
    """
    rows = (instruments
            .where(F.col("code").isNotNull() & F.col("position").isNotNull())
            .select("measure", "source", "position")
            .limit(MAX_CATALOG_ROWS + 1)
            .collect())
    if len(rows) > MAX_CATALOG_ROWS:
        raise ValueError("instrument catalog is unexpectedly large")
    return [(r["measure"], r["source"]) for r in sorted(rows, key=lambda r: r["position"])]
