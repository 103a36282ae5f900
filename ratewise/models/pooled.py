"""A pooled, outlier-robust linear forecaster from a window to its label.

The model is linear in the flattened window (60 rows x 28 features) and is
fitted to minimise the mean Huber loss (fixed ``delta``).  One pass over the
samples gathers the sums of products of features and label, a matrix whose
size depends on the window alone.  Ridge regressions of every strength are
solved from it, and one more pass scores them all.  Where training residuals
lie outside ``delta``, the fit goes on by reweighting: each further round
gathers the sums with weights ``min(1, delta / |r|)`` and scores the result.
The model with the lowest validation loss is kept.

This is a different model family from a recurrent network; it is chosen
because it trains as a handful of distributed aggregations and scores with
plain JVM expressions.  Sequence networks trained elsewhere are scored by
:mod:`ratewise.models.sequence`.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from ratewise.session import bound_batches

# Ship this module's code with each task, so executors need only NumPy and Arrow.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

STRENGTHS = (1e-4, 1e-2, 1e-1, 1.0, 10.0)

#: Windows handled at once in a task, and rows of the matrix of sums that are added up together.
WINDOWS_TOGETHER, ROWS_TOGETHER = 1_000, 128


@dataclass
class LinearForecaster:
    intercept: float
    coefficients: np.ndarray

    def change(self, other: LinearForecaster) -> float:
        """The largest change of a weight from ``other``."""
        return float(max(np.abs(self.coefficients - other.coefficients).max(), abs(self.intercept - other.intercept)))


@dataclass
class FitResult:
    model: LinearForecaster
    best_round: int
    strength: float
    history: list = field(default_factory=list)  # (round, train_loss, val_loss, weight_change)

    def history_frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(self.history, "round INT, train_loss DOUBLE, val_loss DOUBLE, weight_change DOUBLE")


def flat_windows(samples: DataFrame) -> DataFrame:
    """``samples`` with each ``window`` flattened to one array, ``x``, which is cheaper to pass on."""
    return samples.withColumn("x", F.flatten("window")).drop("window")


def _arrays(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Split names, windows as rows, and labels, a bounded number at a time."""
    for batch in batches:
        for at in range(0, len(batch), WINDOWS_TOGETHER):
            part = batch.slice(at, WINDOWS_TOGETHER)
            yield (np.array(part.column(0).to_pylist()), part.column(1).flatten().to_numpy().reshape(len(part), -1),
                   part.column(2).to_numpy())
        del batch
        pa.default_memory_pool().release_unused()  # workers live on after a task, and would keep it


def _in_few_tasks(samples: DataFrame) -> DataFrame:
    """What the fit reads, in a number of tasks that follows the cluster's cores and not the rows."""
    bound_batches(samples.sparkSession)
    return samples.select("split", "x", "label").coalesce(2 * samples.sparkSession.sparkContext.defaultParallelism)


def sums_of_products(samples: DataFrame, model: LinearForecaster | None = None,
                     delta: float = 1.0) -> dict[str, np.ndarray]:
    """For each split the weighted sums of products of ``1``, the window's values and the label.

    Weights are 1, or with a ``model`` those of its Huber residuals.  Tasks
    add up their own samples; the matrices are summed in blocks of rows.  A
    task's matrix has the same size however few its samples, so tasks are few.
    """
    def gather(batches):
        total: dict[str, np.ndarray] = {}
        for splits, x, y in _arrays(batches):
            weight = np.ones(len(y))
            if model:
                weight = delta / np.maximum(delta, np.abs(y - x @ model.coefficients - model.intercept))
            rows = np.column_stack([np.ones(len(y)), x, y])
            for split in np.unique(splits):
                own = rows[splits == split]
                total[split] = total.get(split, 0) + (own * weight[splits == split][:, None]).T @ own
        for split, matrix in total.items():
            blocks = [matrix[at:at + ROWS_TOGETHER].tobytes() for at in range(0, len(matrix), ROWS_TOGETHER)]
            yield pa.RecordBatch.from_arrays([pa.array([str(split)] * len(blocks)), pa.array(np.arange(len(blocks))),
                                              pa.array(blocks, pa.binary())], ["split", "block", "sums"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            for sums in batch.column(2):
                total = total + np.frombuffer(sums.as_buffer(), float)
            first = batch.slice(0, 1).columns[:2]
        yield pa.RecordBatch.from_arrays([*first, pa.array([total.tobytes()], pa.binary())], ["split", "block", "sums"])

    schema = "split string, block long, sums binary"
    found = _in_few_tasks(samples).mapInArrow(gather, schema).groupBy("split", "block").applyInArrow(add, schema)
    flat: dict[str, bytes] = {}
    for split, _, sums in sorted(found.collect()):
        flat[split] = flat.get(split, b"") + bytes(sums)
    return {split: np.frombuffer(sums, float).reshape(math.isqrt(len(sums) // 8), -1) for split, sums in flat.items()}


def ridge(sums: np.ndarray, strength: float) -> LinearForecaster:
    """The weighted ridge regression of the label, its penalty on standardised features; constant ones get 0."""
    mean = sums[0, 1:] / sums[0, 0]
    spread = sums[1:, 1:] / sums[0, 0] - np.outer(mean, mean)
    deviation = np.sqrt(np.maximum(np.diag(spread), 0))
    used = np.flatnonzero(deviation[:-1] > 1e-9)
    coefficients = np.zeros(len(mean) - 1)
    if len(used) and deviation[-1] > 0:
        scaled = spread[np.ix_(used, used)] / np.outer(deviation[used], deviation[used])
        scaled[np.diag_indices(len(used))] += strength / deviation[-1]
        solved = np.linalg.solve(scaled, spread[used, -1] / (deviation[used] * deviation[-1]))
        coefficients[used] = solved * deviation[-1] / deviation[used]
    return LinearForecaster(float(mean[-1] - coefficients @ mean[:-1]), coefficients)


def losses(samples: DataFrame, models: list[LinearForecaster], delta: float = 1.0) -> list[dict]:
    """For each model the mean Huber loss per split, and as ``outside`` the training rows beyond ``delta``."""
    weights = np.column_stack([m.coefficients for m in models])
    intercepts = np.array([m.intercept for m in models])

    def score(batches):
        for splits, x, y in _arrays(batches):
            r = np.abs(y[:, None] - x @ weights - intercepts)
            loss = np.where(r <= delta, r * r / 2, delta * (r - delta / 2))
            for split in np.unique(splits):
                own = splits == split
                yield pa.RecordBatch.from_arrays(
                    [pa.array([str(split)] * len(models)), pa.array(np.arange(len(models))), pa.array(loss[own].sum(axis=0)),
                     pa.array(np.full(len(models), own.sum())), pa.array((r[own] > delta).sum(axis=0))],
                    ["split", "model", "loss", "n", "outside"])

    rows = (_in_few_tasks(samples)
            .mapInArrow(score, "split string, model long, loss double, n long, outside long")
            .groupBy("split", "model").agg(*(F.sum(c).alias(c) for c in ("loss", "n", "outside"))).collect())
    out: list[dict] = [{"outside": 0} for _ in models]
    for row in rows:
        out[row["model"]][row["split"]] = row["loss"] / row["n"]
        out[row["model"]]["outside"] += row["outside"] * (row["split"] == "train")
    return out


def fit_huber_irls(samples: DataFrame, *, delta: float = 1.0, reg_params: tuple[float, ...] = STRENGTHS,
                   patience: int = 15, max_rounds: int = 100, tol: float = 1e-9, refit: bool = False) -> FitResult:
    """Fit on ``split == 'train'`` rows, choose the round by ``split == 'validation'`` rows.

    ``samples`` has ``x`` (the flattened window), ``label`` and ``split``, and
    is read several times.  Derive it from a stored table: windows are some
    sixty times larger than the rows they are made of, so making them again
    costs less than keeping them.  Rounds go through the strengths of
    regularisation.  Each strength goes on until no training residual lies
    outside ``delta``, the weights stay, or ``patience`` rounds bring no lower
    validation loss.  With ``refit`` the chosen strength is fitted again on
    the rows of all splits.
    """
    data = samples.where(F.col("split").isin("train", "validation"))
    plain = sums_of_products(samples if refit else data.where("split = 'train'"), delta=delta)
    if "train" not in plain:
        raise ValueError("there are no training samples")
    first = [ridge(plain["train"], strength) for strength in reg_params]
    best, history = (float("inf"), -1, None, None), []
    for strength, model, loss in zip(reg_params, first, losses(data, first, delta)):
        change, since_best = None, 0
        while True:
            value = loss.get("validation")
            history.append((len(history), loss["train"], value, change))
            if best[2] is None or value is not None and value < best[0]:
                best, since_best = (float("inf") if value is None else value, len(history) - 1, model, strength), 0
            else:
                since_best += 1
            if (loss["outside"] == 0 or since_best >= patience or len(history) >= max_rounds
                    or change is not None and change <= tol):
                break
            model, before = ridge(sums_of_products(data.where("split = 'train'"), model, delta)["train"], strength), model
            change, loss = model.change(before), losses(data, [model], delta)[0]
        if len(history) >= max_rounds:
            break
    result = FitResult(model=best[2], best_round=best[1], strength=best[3], history=history)
    if refit:
        every = samples.withColumn("split", F.lit("train"))
        result.model = ridge(sum(plain.values()), result.strength)
        for _ in range(max_rounds):
            if losses(every, [result.model], delta)[0]["outside"] == 0:
                break
            before = result.model
            result.model = ridge(sums_of_products(every, before, delta)["train"], result.strength)
            if result.model.change(before) <= tol:
                break
    return result


def weighted_sum(x: Column, coefficients: Column) -> Column:
    """The dot product of two arrays."""
    return F.aggregate(F.zip_with(x, coefficients, lambda a, b: a * b), F.lit(0.0), lambda total, v: total + v)


def predict(model: LinearForecaster, samples: DataFrame, out: str = "predicted_label") -> DataFrame:
    """Score samples that have a flattened window ``x``; JVM-side, no Python."""
    return samples.withColumn(out, weighted_sum(F.col("x"), F.lit(model.coefficients)) + F.lit(model.intercept))


def save(spark: SparkSession, model: LinearForecaster, path: str) -> None:
    spark.createDataFrame([(model.intercept, model.coefficients.tolist())],
                          "intercept double, coefficients array<double>").write.parquet(path)


def load(spark: SparkSession, path: str) -> LinearForecaster:
    row = spark.read.parquet(path).first()
    return LinearForecaster(row["intercept"], np.array(row["coefficients"]))
