"""One model per series with a caller-supplied trainer.

Each series' training windows go to one pandas group through
``applyInPandas``.  A series holds at most one window per trading day, so a
group is bounded by the calendar (about 13 KB per window); the groups spread
over the cluster by series.  The trainer receives a pandas frame with
``series_id``, ``origin_date``, ``x`` (flattened window) and ``label`` and
returns rows of the declared ``schema``.
"""

from __future__ import annotations

import sys
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, functions as F

from ratewise.models.pooled import weighted_sum

# Ship this module's code with each task, so executors need only NumPy and pandas.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

RIDGE_SCHEMA = ("series_id string, n_train long, intercept double, coefficients array<double>, "
                "train_huber double")


def ridge_trainer(reg: float = 1e-3, delta: float = 1.0) -> Callable[[pd.DataFrame], pd.DataFrame]:
    """A closed-form ridge regression trainer (the default per-series trainer)."""
    def train(pdf: pd.DataFrame) -> pd.DataFrame:
        x = np.stack(pdf["x"].to_numpy()).astype(float)
        y = pdf["label"].to_numpy(dtype=float)
        mu, ybar = x.mean(axis=0), y.mean()
        xc = x - mu
        gram = xc.T @ xc + reg * len(y) * np.eye(x.shape[1])
        coef = np.linalg.solve(gram, xc.T @ (y - ybar))
        intercept = ybar - mu @ coef
        r = np.abs(y - (x @ coef + intercept))
        loss = float(np.mean(np.where(r <= delta, r * r / 2, delta * r - delta * delta / 2)))
        return pd.DataFrame({"series_id": [pdf["series_id"].iloc[0]], "n_train": [len(y)],
                             "intercept": [float(intercept)], "coefficients": [coef.tolist()],
                             "train_huber": [loss]})
    return train


def fit_per_series(samples: DataFrame, trainer: Callable[[pd.DataFrame], pd.DataFrame] | None = None,
                   schema: str = RIDGE_SCHEMA, split: str = "train") -> DataFrame:
    """Fit ``trainer`` on each series' ``split`` samples (``window`` arrays, ``label``)."""
    rows = (samples.where(F.col("split") == split)
            .select("series_id", "origin_date", F.flatten("window").alias("x"), "label"))
    return rows.groupBy("series_id").applyInPandas(trainer or ridge_trainer(), schema)


def predict_per_series(samples: DataFrame, models: DataFrame, out: str = "predicted_label") -> DataFrame:
    """Score each series' samples (with a flattened window ``x``) with its own row of ``models``.

    A join to the table of coefficients and a dot product in array functions;
    series without a model give no rows.
    """
    weights = models.select("series_id", F.col("intercept").alias("_intercept"), F.col("coefficients").alias("_weights"))
    return (samples.join(weights, "series_id")
            .withColumn(out, weighted_sum(F.col("x"), F.col("_weights")) + F.col("_intercept"))
            .drop("_intercept", "_weights"))
