"""Jobs that build indicators, the model table, scaling statistics and samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratewise.operators import features as ft
from ratewise.operators import samples as sp
from ratewise.session import scratch_path, tune_for_wide_plans
from ratewise.sources.store import TableStore
from ratewise.sources.tables import read_table


def feature_rows(spark: SparkSession, data_dir: str, keep_unlabelled: bool = False) -> DataFrame:
    """The model table built from the stored panel (see ``build_feature_table``)."""
    tune_for_wide_plans(spark)
    return ft.build_feature_table(read_table(spark, data_dir, "macro_daily"), keep_unlabelled=keep_unlabelled)


def technical_indicators_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moving averages, MACD, RSI and Bollinger bands of the target on every stored row."""
    tune_for_wide_plans(spark)
    return ft.technical_indicators(read_table(spark, data_dir, "macro_daily"))


def build_feature_table_job(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """Build the model table and replace the stored feature table with it."""
    store = store or TableStore(spark, scratch_path(spark, "features"))
    store.replace("feature_table", feature_rows(spark, data_dir))
    return store.read("feature_table")


def scaler_statistics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max statistics per panel for the 28 features and the label."""
    return sp.scaler_statistics(feature_rows(spark, data_dir))


def samples_global_scaled_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """60-row windows, globally scaled, labelled by the next row's scaled return."""
    return sp.samples_global_scaled(feature_rows(spark, data_dir))


def samples_window_scaled_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """60-row windows scaled inside each window, labelled by the last row's return."""
    return sp.samples_window_scaled(feature_rows(spark, data_dir))


def split_diagnostics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label distribution of the train, validation and test splits per panel."""
    return sp.split_diagnostics(sp.samples_global_scaled(feature_rows(spark, data_dir), with_window=False))
