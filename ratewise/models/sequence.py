"""Scoring a stacked bidirectional LSTM with weights trained elsewhere.

The network: a bidirectional LSTM of 64 units returning sequences, batch
normalisation, a bidirectional LSTM of 32 units returning its final states,
batch normalisation, a dense ReLU layer of 16 and a linear output.  Dropout
is inactive at inference.  Gates are ordered input, forget, cell, output;
kernels are ``(inputs, 4 * units)``; the two directions are concatenated.

Scoring is distributed: windows stream through ``mapInArrow`` and each slice
of a batch runs the network vectorised in NumPy.  The weights
are a fixed-size broadcast (about 90,000 parameters for 28 features),
independent of the data.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, functions as F

# Ship this module's code with each task, so executors need only NumPy.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LAYER_SIZES = (64, 32, 16)
BN_EPSILON = 1e-3

#: Windows scored at once, which bounds the memory of a task.
WINDOWS_TOGETHER = 256


def _sigmoid(z):
    return 1.0 / (1.0 + np.exp(-z))


def lstm(x: np.ndarray, kernel: np.ndarray, recurrent: np.ndarray, bias: np.ndarray,
         return_sequences: bool, reverse: bool = False) -> np.ndarray:
    """One LSTM direction over ``x`` of shape (batch, time, inputs)."""
    batch, steps, _ = x.shape
    units = recurrent.shape[0]
    h = np.zeros((batch, units))
    c = np.zeros((batch, units))
    order = range(steps - 1, -1, -1) if reverse else range(steps)
    outs = np.zeros((batch, steps, units)) if return_sequences else None
    xk = x @ kernel + bias
    for t in order:
        z = xk[:, t, :] + h @ recurrent
        i, f, g, o = (z[:, :units], z[:, units:2 * units], z[:, 2 * units:3 * units], z[:, 3 * units:])
        c = _sigmoid(f) * c + _sigmoid(i) * np.tanh(g)
        h = _sigmoid(o) * np.tanh(c)
        if return_sequences:
            outs[:, t, :] = h
    return outs if return_sequences else h


def _bn(x, p):
    return (x - p["mean"]) / np.sqrt(p["var"] + BN_EPSILON) * p["gamma"] + p["beta"]


def forward(x: np.ndarray, w: dict) -> np.ndarray:
    """The network's output for windows ``x`` (batch, time, features)."""
    h1 = np.concatenate([lstm(x, *w["l1_fwd"], True), lstm(x, *w["l1_bwd"], True, reverse=True)], axis=-1)
    h1 = _bn(h1, w["bn1"])
    h2 = np.concatenate([lstm(h1, *w["l2_fwd"], False), lstm(h1, *w["l2_bwd"], False, reverse=True)], axis=-1)
    h2 = _bn(h2, w["bn2"])
    d = np.maximum(h2 @ w["dense1"][0] + w["dense1"][1], 0.0)
    return (d @ w["out"][0] + w["out"][1])[:, 0]


def read_weights(table: DataFrame) -> dict:
    """The network's tensors from a table of their rows: ``tensor``, ``row`` and ``values``.

    The table has a fixed size, given by the network, so it is read to the driver.
    """
    rows: dict[str, list] = {}
    for r in table.orderBy("tensor", "row").collect():
        rows.setdefault(r["tensor"], []).append(r["values"])
    tensors = {name: np.array(values) for name, values in rows.items()}

    def vector(name: str) -> np.ndarray:
        return tensors[name][0]

    weights = {f"l{k}_{short}": (tensors[f"lstm{k}_{way}_kernel"], tensors[f"lstm{k}_{way}_recurrent"],
                                 vector(f"lstm{k}_{way}_bias"))
               for k in (1, 2) for short, way in (("fwd", "forward"), ("bwd", "backward"))}
    weights |= {f"bn{k}": {short: vector(f"norm{k}_{name}") for short, name in
                           (("gamma", "gamma"), ("beta", "beta"), ("mean", "mean"), ("var", "variance"))} for k in (1, 2)}
    return weights | {to: (tensors[f"{name}_kernel"], vector(f"{name}_bias")) for to, name in (("dense1", "dense1"), ("out", "dense2"))}


def score_windows(spark: SparkSession, samples: DataFrame, weights: dict, out: str = "score") -> DataFrame:
    """Score every sample's ``window`` (time x features) with the network, WINDOWS_TOGETHER at a time."""
    bc = spark.sparkContext.broadcast(weights)
    keys = [c for c in samples.columns if c != "window"]
    schema = samples.select(*keys).schema.add(out, "double")

    def run(batches):
        w = bc.value
        n_features = len(w["l1_fwd"][0])
        for batch in batches:
            for at in range(0, len(batch), WINDOWS_TOGETHER):
                part = batch.slice(at, WINDOWS_TOGETHER)
                x = part.column(len(keys)).flatten().to_numpy().reshape(len(part), -1, n_features)
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], pa.array(forward(x, w))], [*keys, out])

    return samples.select(*keys, F.flatten("window").alias("x")).mapInArrow(run, schema)
