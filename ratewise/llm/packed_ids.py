"""Packed token-id matrices in binary form, by best-fit-decreasing packing inside each task."""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, functions as F

from ratewise.llm.common import chunks_by_size, offsets_of, portions, ragged_positions
from ratewise.llm.pattern_packing import CAPACITY, END_ID, cut_lengths
from ratewise.llm.tokens import TEXT_TOGETHER, WordEncoder, read_vocabulary
from ratewise.sources.tables import read_table

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Ids packed together at once, which bounds a task's memory.
IDS_TOGETHER = 4_000_000

SCHEMA = ("input_ids binary, position_ids binary, cu_seqlens array<int>, "
          "doc_ids array<long>, starts array<long>, n_tokens int")


class FreeRoom:
    """Open sequences by free room, in a segment tree that finds the tightest one with enough room."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.tree = [False] * (2 * self.leaves)
        self.open: list[list[int]] = [[] for _ in range(capacity + 1)]

    def _mark(self, room: int) -> None:
        node = self.leaves + room
        self.tree[node] = bool(self.open[room])
        while node > 1:
            node //= 2
            state = self.tree[2 * node] or self.tree[2 * node + 1]
            if self.tree[node] == state:
                break
            self.tree[node] = state

    def add(self, room: int, sequence: int) -> None:
        self.open[room].append(sequence)
        if len(self.open[room]) == 1:
            self._mark(room)

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove and return the room and number of the tightest open sequence that ``length`` fits in."""
        node = self.leaves + length
        while not self.tree[node]:
            while node & 1:  # up, while it is the right child
                node //= 2
            if node <= 1:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node + (not self.tree[2 * node])
        room = node - self.leaves
        sequence = self.open[room].pop()
        if not self.open[room]:
            self._mark(room)
        return room, sequence


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and offset of every piece, longest first, each into the tightest sequence it fits in."""
    free, opened = FreeRoom(capacity), 0
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    for piece in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[piece])
        room, into = free.take(length) or (capacity, opened)
        opened = max(opened, into + 1)
        sequence[piece], offset[piece] = into, capacity - room
        if room > length:
            free.add(room - length, into)
    return sequence, offset


def packed_ids(docs: DataFrame, capacity: int = CAPACITY, vocabulary: str | None = None) -> DataFrame:
    """All documents as rows of ``capacity`` token ids.

    Every text's ids and an end id are cut into pieces of at most ``capacity``
    and packed.  One row per packed sequence, its arrays in order of place:

    * ``input_ids``, ``position_ids``: ``capacity`` little-endian unsigned
      32-bit numbers; positions start again from 0 with every piece, and the
      unused tail is 0 in both
    * ``cu_seqlens``: 0, then where each piece ends
    * ``doc_ids``, ``starts``: the document of each piece, and its ids before the piece
    * ``n_tokens``: places used

    ``unpack`` reverses it without loss.  Each task packs what it reads, so
    nothing is shuffled; a task leaves one loosely filled sequence or so.
    """
    definition = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary))

    def pack(doc_ids: pa.Array, ids: np.ndarray, ends: np.ndarray) -> pa.RecordBatch:
        owner, start, length = cut_lengths(np.diff(ends), capacity)
        sequence, offset = best_fit_decreasing(length, capacity)
        order = np.lexsort([offset, sequence])
        owner, start, length, sequence, offset = (x[order] for x in (owner, start, length, sequence, offset))
        rows = int(sequence[-1]) + 1
        to = ragged_positions(sequence * capacity + offset, length)
        matrix, positions = np.zeros((2, rows * capacity), "<u4")
        matrix[to] = ids[ragged_positions(ends[owner] + start, length)]
        positions[to] = ragged_positions(np.zeros(len(length), np.int64), length)
        pieces = np.bincount(sequence, minlength=rows)
        runs = offsets_of(pieces)
        cuts = np.insert(offset + length, runs[:-1], 0).astype(np.int32)
        bounds = pa.array((runs + np.arange(rows + 1)).astype(np.int32))
        rows_of = pa.array(np.arange(rows + 1, dtype=np.int32) * capacity * 4)
        return pa.RecordBatch.from_arrays(
            [*(pa.Array.from_buffers(pa.binary(), rows, [None, rows_of.buffers()[1], pa.py_buffer(x)])
               for x in (matrix, positions)),
             pa.ListArray.from_arrays(bounds, pa.array(cuts)),
             pa.ListArray.from_arrays(pa.array(runs.astype(np.int32)), doc_ids.take(pa.array(owner))),
             pa.ListArray.from_arrays(pa.array(runs.astype(np.int32)), pa.array(start)),
             pa.array((offset + length)[runs[1:] - 1].astype(np.int32))],
            [field.split()[0] for field in SCHEMA.split(", ")])

    def write(batches):
        encoder, held, size = WordEncoder(definition.value), [], 0

        def packed():
            ids = np.concatenate([x[1] for x in held])
            lengths = np.concatenate([x[2] for x in held])
            doc_ids = pa.concat_arrays([x[0] for x in held])
            ends = offsets_of(lengths)
            for part in chunks_by_size(lengths, IDS_TOGETHER):
                own = slice(ends[part.start], ends[part.stop])
                yield pack(doc_ids[part], ids[own], ends[part.start:part.stop + 1] - ends[part.start])

        for batch in portions(batches, TEXT_TOGETHER):
            if not len(batch):
                continue
            ids, ends = encoder.encode(batch.column(1))
            held.append((batch.column(0), np.insert(ids, ends[1:], END_ID).astype("<u4"), np.diff(ends) + 1))
            size += len(held[-1][1])
            if size >= IDS_TOGETHER:
                yield from packed()
                held, size = [], 0
        if held:
            yield from packed()

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(write, SCHEMA)


def unpack(sequences: DataFrame) -> DataFrame:
    """The documents' ids back from packed sequences: ``doc_id`` and ``ids``, the end id included."""
    def pieces(batches):
        for batch in batches:
            for row in batch.to_pylist():
                ids = np.frombuffer(row["input_ids"], "<u4")
                cuts = row["cu_seqlens"]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(row["starts"], pa.int64()),
                     pa.array([ids[a:b].astype(np.int64) for a, b in zip(cuts, cuts[1:])], pa.list_(pa.int64()))],
                    ["doc_id", "start", "ids"])

    return (sequences.mapInArrow(pieces, "doc_id long, start long, ids array<long>")
            .groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("start", "ids"))).alias("pieces"))
            .select("doc_id", F.flatten("pieces.ids").alias("ids")))


def packed_ids_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as packed 2,048-token id matrices with segment ends and position resets."""
    return packed_ids(read_table(spark, data_dir, "documents"))
