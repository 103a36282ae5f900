"""Reading the named tables of a data folder, and declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, types as T

from ratewise.catalog import STORED_MEASURES

TABLES = ("instruments", "panels", "quotes", "rates", "macro_daily",
          "run_records", "loss_history", "exchange_requests")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


STORED_SCHEMA = T.StructType(
    [T.StructField("series_id", T.StringType(), False), T.StructField("date", T.DateType(), False)]
    + [T.StructField(m, T.DoubleType(), m != "usd_krw") for m in STORED_MEASURES]
    + [T.StructField("created_at", T.TimestampNTZType(), False),
       T.StructField("updated_at", T.TimestampNTZType(), False)])

QUOTES_SCHEMA = T.StructType([
    T.StructField("series_id", T.StringType()), T.StructField("instrument", T.StringType()),
    T.StructField("date", T.DateType()), T.StructField("open", T.DoubleType()),
    T.StructField("high", T.DoubleType()), T.StructField("low", T.DoubleType()),
    T.StructField("close", T.DoubleType()), T.StructField("adj_close", T.DoubleType()),
    T.StructField("volume", T.LongType()), T.StructField("loaded_at", T.TimestampNTZType()),
    T.StructField("source_file", T.StringType())])

RATES_SCHEMA = T.StructType([
    T.StructField("series_id", T.StringType()), T.StructField("indicator", T.StringType()),
    T.StructField("date", T.DateType()), T.StructField("value", T.DoubleType()),
    T.StructField("realtime_start", T.DateType()), T.StructField("loaded_at", T.TimestampNTZType())])

REQUESTS_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()), T.StructField("series_id", T.StringType()),
    T.StructField("requested_at", T.TimestampNTZType()), T.StructField("current_rate", T.DoubleType()),
    T.StructField("travel_date", T.DateType()), T.StructField("channel", T.StringType()),
    T.StructField("user_agent", T.StringType())])

RUN_RECORD_SCHEMA = T.StructType([
    T.StructField("series_id", T.StringType()), T.StructField("run_id", T.StringType()),
    T.StructField("trained_date", T.TimestampNTZType()), T.StructField("model_type", T.StringType()),
    T.StructField("window_size", T.IntegerType()), T.StructField("forecast_days", T.IntegerType()),
    T.StructField("rmse", T.DoubleType()), T.StructField("r2_score", T.DoubleType()),
    T.StructField("predicted_rates", T.ArrayType(T.DoubleType())),
    T.StructField("actual_rates", T.ArrayType(T.DoubleType())),
    T.StructField("dates", T.ArrayType(T.DateType())),
    T.StructField("test_data_count", T.LongType()), T.StructField("train_data_count", T.LongType()),
    T.StructField("val_data_count", T.LongType()),
    T.StructField("features_used", T.ArrayType(T.StringType())),
    T.StructField("data_range", T.StructType([T.StructField("start", T.DateType()),
                                              T.StructField("end", T.DateType())]))])
