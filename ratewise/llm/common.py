"""Helpers shared by the corpus operators: byte-level texts, ragged arrays and staged tables."""

from __future__ import annotations

import os
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, functions as F

from ratewise.session import scratch_path

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file; ``folder`` defaults to the environment variable TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def utf8(column: pa.Array) -> list[bytes]:
    """The texts of an Arrow string column as UTF-8 bytes, null as empty."""
    return [x or b"" for x in column.cast(pa.binary()).to_pylist()]


class Words:
    """The words of a text column: runs of anything but ASCII white space.

    ``distinct`` holds each different word once, ``codes`` the words of all
    texts in a row as places in it, and text i owns ``codes[offsets[i]:
    offsets[i + 1]]``.  A null text has no words.  ``lower`` turns A-Z into a-z first.
    """

    def __init__(self, column: pa.Array, lower: bool = False):
        column = pc.fill_null(column.cast(pa.large_string()), "")
        if lower:  # on a copy, as ascii_lower misreads slices whose bytes start elsewhere in the buffer
            column = pc.ascii_lower(column.take(pa.array(np.arange(len(column)))))
        self._code(pc.ascii_split_whitespace(column))

    @classmethod
    def separated(cls, column: pa.Array, separator: str) -> Words:
        """Words parted by single separators instead of white space."""
        return cls.listed(pc.split_pattern(column, separator))

    @classmethod
    def listed(cls, split: pa.Array) -> Words:
        """The parts of texts that are split already, one list for each text."""
        words = object.__new__(cls)
        words._code(split)
        return words

    def _code(self, split: pa.Array) -> None:
        coded = split.flatten().dictionary_encode()
        self.distinct: list[bytes] = coded.dictionary.cast(pa.large_binary()).to_pylist()
        self.codes = coded.indices.to_numpy(zero_copy_only=False)
        self.offsets = offsets_of(pc.list_value_length(split).to_numpy(zero_copy_only=False))
        if b"" in self.distinct:  # left by white space at the ends of a text
            held = self.codes != self.distinct.index(b"")
            self.offsets = offsets_of(held)[self.offsets]
            self.codes = self.codes[held]

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def regrouped(self, ends: np.ndarray) -> Words:
        """The same words by runs of texts: run i is texts ``ends[i]`` to ``ends[i + 1] - 1``."""
        other = object.__new__(Words)
        other.distinct, other.codes, other.offsets = self.distinct, self.codes, self.offsets[ends]
        return other

    def owners(self) -> np.ndarray:
        """The text each word belongs to."""
        return np.repeat(np.arange(len(self)), self.counts)

    def sums(self, values: np.ndarray) -> np.ndarray:
        """The sum of ``values``, one for each word, over every text."""
        return sums_by_run(values, self.offsets)


def sums_by_run(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of ``values[offsets[i]:offsets[i + 1]]`` for every run i, each summed on its own."""
    out = np.zeros((len(offsets) - 1, *values.shape[1:]), values.dtype if values.dtype.kind == "f" else np.int64)
    some = np.flatnonzero(np.diff(offsets))
    if len(some):
        out[some] = np.add.reduceat(values, offsets[some], axis=0, dtype=out.dtype)
    return out


def portions(batches: Iterator[pa.RecordBatch], most_bytes: int = 8_000_000) -> Iterator[pa.RecordBatch]:
    """The rows of Arrow batches in smaller ones of about ``most_bytes``, which bound a task's memory."""
    for batch in batches:
        rows = max(1, len(batch) * most_bytes // max(batch.nbytes, 1))
        yield from (batch.slice(at, rows) for at in range(0, len(batch), rows))
        pa.default_memory_pool().release_unused()  # workers live on after a task, and would keep it


class Shared:
    """A value sent to every executor once, with the code of its class.

    Plain broadcasts need that code to be installed on the executors.  Read
    ``value`` once per task, as each read unpacks it.
    """

    def __init__(self, spark: SparkSession, value):
        self.sent = spark.sparkContext.broadcast(cloudpickle.dumps(value))

    @property
    def value(self):
        return cloudpickle.loads(self.sent.value)


def stage(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    Cuts the lineage, so that later steps neither repeat the work nor depend
    on the executors that did it.
    """
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def ragged_positions(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indices ``starts[i] .. starts[i] + lengths[i] - 1`` of every run i, one run after the other."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total) + np.repeat(starts - (ends - lengths), lengths)


def offsets_of(lengths: np.ndarray) -> np.ndarray:
    """0, then the running total of ``lengths``."""
    return np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)


def chunks_by_size(sizes: np.ndarray, most: int) -> Iterator[slice]:
    """Slices of neighbouring items that hold ``most`` units at most, or one larger item."""
    ends, at = np.cumsum(sizes), 0
    while at < len(sizes):
        done = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, done + most, side="right")))
        yield slice(at, to)
        at = to


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with as many underscores behind it as make it different from all columns of ``df``."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def fold(doc_id: str, parts: int):
    """The fold of a row, from 0: the CRC-32 of its id as text, modulo ``parts``."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % parts
