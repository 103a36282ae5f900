"""Spark session defaults and shared-storage locations."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def build_session(app_name: str = "ratewise", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume.

    Adaptive execution re-plans joins and coalesces shuffle partitions at run
    time, and its skew-join handling splits hot keys such as a flagship panel.
    Timestamps are zoneless, so the session zone is pinned to UTC.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = (builder
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true")
               .config("spark.ui.enabled", "false"))
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    tune_for_wide_plans(spark)
    return spark


def tune_for_wide_plans(spark: SparkSession) -> None:
    """Turn off constraint propagation for the session.

    The per-series jobs stack many window and projection layers with dozens
    of aliased columns (15 filled measures, 8 indicators, 28 features).
    Catalyst's constraint inference re-derives every constraint through every
    alias of every layer; on the feature table that took about 20 times
    longer than running the query, while inferring nothing useful (there are
    no joins for the inferred filters to reach).  The switch is the
    documented remedy; it only affects filter inference.
    """
    spark.conf.set("spark.sql.constraintPropagation.enabled", "false")


def bound_batches(spark: SparkSession, most_bytes: int = 16_000_000) -> None:
    """Let the session hand rows to Python in batches of about ``most_bytes``.

    Spark's own bound is 10,000 rows, whose texts or arrays may be of any size.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(most_bytes))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and staged tables.

    Reads ``spark.checkpoint.dir`` from the session (or the context's
    checkpoint directory).  Jobs never fall back to a machine-local folder: a
    cluster without a shared checkpoint folder is a configuration error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs that stage tables need a shared folder")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, never-before-used folder under the shared checkpoint root."""
    return f"{checkpoint_root(spark)}/ratewise/{name}-{uuid.uuid4().hex[:12]}"
