"""Packing token sequences into fixed contexts by fitted length patterns.

The work is split by what it depends on.  Texts are encoded and cut in
parallel.  The packing plan depends only on how many pieces have each length,
so it is made from a histogram of at most ``capacity`` counts, whatever the
size of the corpus.  Pieces then take their places in the plan by their rank
among the pieces of equal length, again in parallel.
"""

from __future__ import annotations

import sys
import zlib
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from ratewise.llm.common import Shared, offsets_of, portions, ragged_positions, stage
from ratewise.llm.tokens import TEXT_TOGETHER, WordEncoder, read_vocabulary
from ratewise.sources.tables import read_table

cloudpickle.register_pickle_by_value(sys.modules[__name__])

CAPACITY = 2048
END_ID = 0

#: Steps of length that the pattern fit tells apart, and the most pieces in a fitted pattern.
UNITS, PATTERN_PIECES = 128, 4

#: Pieces ranked in one window task, about.
RANKED_TOGETHER = 100_000

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def cut_lengths(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Owner, start and length of the pieces that texts of these lengths are cut into."""
    pieces = -(-lengths // capacity)
    owner = np.repeat(np.arange(len(lengths)), pieces)
    start = ragged_positions(np.zeros(len(lengths), np.int64), pieces) * capacity
    return owner, start, np.minimum(capacity, lengths[owner] - start)


def token_pieces(docs: DataFrame, capacity: int = CAPACITY, vocabulary: str | None = None) -> DataFrame:
    """The pieces of every document: its ids and an end id, cut only beyond ``capacity``.

    A null text is an empty one, so it is one piece that holds the end id.
    """
    definition = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary))

    def cut(batches):
        encoder = WordEncoder(definition.value)
        for batch in portions(batches, TEXT_TOGETHER):
            ids, ends = encoder.encode(batch.column(1))
            texts = np.arange(len(ends) - 1)
            ids = np.insert(ids, ends[1:], END_ID).astype("<u4")
            ends = ends + np.arange(len(ends))
            owner, start, length = cut_lengths(np.diff(ends), capacity)
            first = ends[owner] + start
            checksums = [zlib.crc32(ids[a:b]) for a, b in zip(first.tolist(), (first + length).tolist())]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(texts[owner])), pa.array((start // capacity).astype(np.int32)),
                 pa.array(start), pa.array(length), pa.array(checksums, pa.int64())],
                ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(cut, PIECES)


def unit_patterns(units: int, most: int) -> np.ndarray:
    """Every multiset of at most ``most`` sizes that adds up to ``units``, as columns of counts by size."""
    found, growing = [], [((), units)]
    for _ in range(most):
        found += [(*sizes, left) for sizes, left in growing if not sizes or left <= sizes[-1]]
        growing = [((*sizes, s), left - s) for sizes, left in growing
                   for s in range(1, min(left, (sizes or (units,))[-1] + 1))]
    table = np.zeros((units + 1, len(found)))
    for column, sizes in enumerate(found):
        for s in sizes:
            table[s, column] += 1
    return table


def nonnegative_least_squares(matrix: np.ndarray, target: np.ndarray) -> np.ndarray:
    """``x >= 0`` with the least ``|matrix x - target|``, by the active-set method."""
    n = matrix.shape[1]
    x, active = np.zeros(n), np.zeros(n, bool)
    tolerance = 1e-9 * max(1.0, float(np.abs(matrix.T @ target).max(initial=0)))
    for _ in range(3 * len(target)):
        gradient = np.where(active, -np.inf, matrix.T @ (target - matrix @ x))
        if gradient.max() <= tolerance:
            break
        active[np.argmax(gradient)] = True
        while True:
            trial = np.zeros(n)
            trial[active] = np.linalg.lstsq(matrix[:, active], target, rcond=None)[0]
            low = active & (trial <= 0)
            if not low.any():
                break
            step = np.min(x[low] / np.maximum(x[low] - trial[low], 1e-300))
            x += step * (trial - x)
            active &= x > 1e-12 * max(1.0, x.max())
            x[~active] = 0
        x = trial
    return x


def best_fits(left: np.ndarray, lengths: list[int], room: int) -> list[int]:
    """``lengths`` and the longest pieces that still fit in ``room``, one after the other."""
    chosen = list(lengths)
    while room > 0:
        free = np.flatnonzero(left[:room + 1])
        free = free[::-1]
        fit = next((int(k) for k in free if left[k] > chosen.count(k)), 0)
        if not fit:
            break
        chosen.append(fit)
        room -= fit
    return chosen


def packing_plan(histogram: np.ndarray, units: int = UNITS) -> list[tuple[list[int], int]]:
    """Patterns of piece lengths and how often each is filled.

    ``histogram[n]`` pieces have length n; its last place is the capacity.
    Repeat counts of the few-piece patterns are fitted to the histogram by
    non-negative least squares over ``units`` steps of length.  Rounded down,
    they say how many sequences start with which sizes; exact lengths are
    drawn for them, the last by best fit.  What is left is packed by best fit
    in decreasing order.  Each step fills as many sequences alike as it can,
    so the number of steps follows the number of lengths, not of pieces.
    """
    left, capacity = histogram.astype(np.int64).copy(), len(histogram) - 1
    left[0] = 0
    plan: list[tuple[list[int], int]] = []

    def fill(lengths: list[int], most: int) -> int:
        times = int(min(most, *(left[n] // lengths.count(n) for n in set(lengths))))
        plan.append((lengths, times))
        for n in lengths:
            left[n] -= times
        return times

    if left[capacity]:
        fill([capacity], int(left[capacity]))
    sizes = -(-np.arange(capacity + 1) * units // capacity)
    patterns = unit_patterns(units, PATTERN_PIECES)
    repeats = np.floor(nonnegative_least_squares(patterns, np.bincount(sizes, left, units + 1)) + 1e-9)
    for column in np.argsort(-repeats, kind="stable")[:int((repeats > 0).sum())]:
        pattern = [s for s in range(units, 0, -1) for _ in range(int(patterns[s, column]))]
        todo = int(repeats[column])
        while todo:
            lengths: list[int] = []
            for size in pattern[:-1]:
                held = np.flatnonzero((sizes == size) & (left > 0))
                held = [int(n) for n in held if left[n] > lengths.count(n)]
                if held:
                    lengths.append(max(held, key=lambda n: left[n] / (lengths.count(n) + 1)))
            lengths = best_fits(left, lengths, capacity - sum(lengths))
            if not lengths:
                break
            todo -= fill(lengths, max(1, min(todo, min(int(left[n]) for n in lengths) // 4)))
    while left.any():
        longest = int(np.flatnonzero(left)[-1])
        fill(best_fits(left, [longest], capacity - longest), int(left[longest]))
    return plan


class Places:
    """Where the piece of a given rank among those of its length goes: sequence and offset."""

    def __init__(self, plan: list[tuple[list[int], int]], capacity: int):
        lengths = np.fromiter(chain.from_iterable(p for p, _ in plan), np.int64)
        sizes = np.fromiter((len(p) for p, _ in plan), np.int64, len(plan))
        times = np.repeat(np.fromiter((n for _, n in plan), np.int64, len(plan)), sizes)
        first = np.repeat(offsets_of(np.fromiter((n for _, n in plan), np.int64, len(plan)))[:-1], sizes)
        before = np.cumsum(lengths) - lengths
        offset = before - np.repeat(before[offsets_of(sizes)[:-1]], sizes)
        order = np.argsort(lengths, kind="stable")
        self.first, self.offset = first[order], offset[order]
        ends = offsets_of(times[order])
        self.starts = ends[:-1]
        self.base = ends[np.searchsorted(lengths[order], np.arange(capacity + 2))]

    def find(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = self.base[length] + rank
        slot = np.searchsorted(self.starts, at, side="right") - 1
        return self.first[slot] + at - self.starts[slot], self.offset[slot]


def ranked_by_length(pieces: DataFrame, n_pieces: int) -> DataFrame:
    """``pieces`` with ``rank``, from 0 and without gaps among the pieces of equal length.

    A frequent length is ranked in parts, each from where the part before it ends.
    """
    parts = max(1, n_pieces // RANKED_TOGETHER)
    pieces = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(parts)))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
              .select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first")))
    own = Window.partitionBy("length", "part").orderBy("doc_id", "piece", "ids_crc32")
    return (pieces.withColumn("own", F.row_number().over(own) - 1).join(starts, ["length", "part"])
            .withColumn("rank", F.col("first") + F.col("own")).drop("part", "own", "first"))


def pack_documents(docs: DataFrame, capacity: int = CAPACITY, vocabulary: str | None = None) -> DataFrame:
    """Pack all documents into as few sequences of ``capacity`` tokens as the plan finds.

    Returns one row per piece: ``doc_id``, ``piece``, ``start`` (ids of the
    document before it), ``length``, ``ids_crc32``, and its place,
    ``sequence_id`` and ``offset``.  Only documents longer than ``capacity``
    are cut.  Rows that repeat are packed each; an empty table gives no rows.
    """
    spark = docs.sparkSession
    pieces = stage(spark, token_pieces(docs, capacity, vocabulary), "token-pieces")
    histogram = np.zeros(capacity + 1, np.int64)
    for row in pieces.groupBy("length").count().collect():  # at most ``capacity`` rows
        histogram[row["length"]] = row["count"]
    schema = f"{PIECES}, sequence_id long, offset long"
    if not histogram.any():
        return spark.createDataFrame([], schema)
    shared = Shared(spark, Places(packing_plan(histogram), capacity))

    def put(batches):
        places = shared.value
        for batch in batches:
            length, rank = (batch.column(k).to_numpy() for k in ("length", "rank"))
            where = places.find(length, rank)
            yield pa.RecordBatch.from_arrays([*(batch.column(k) for k in ("doc_id", "piece", "start", "length",
                                                                          "ids_crc32")), *map(pa.array, where)],
                                             ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id",
                                              "offset"])

    return ranked_by_length(pieces, int(histogram.sum())).mapInArrow(put, schema)


def pack_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document packed into 2,048-token sequences by fitted length patterns."""
    return pack_documents(read_table(spark, data_dir, "documents"))
