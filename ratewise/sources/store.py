"""A small versioned table store on any Hadoop-compatible folder.

Spark cannot safely overwrite a parquet table it is reading, and an in-place
overwrite on an object store is not atomic.  Each write therefore lands in a
fresh snapshot folder, and a one-row commit is then appended to the table's
``_commits`` log.  Readers see the newest ``replace`` commit plus every later
``append`` commit; an ``overwrite`` commit replaces only the listed values of a
partition column, so earlier snapshots are read with those partitions
filtered out (partition pruning skips their files).  A write that fails
before its commit is invisible.  Nothing is ever deleted, so a replayed job
cannot destroy data.
"""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

_COMMIT_SCHEMA = "version STRING, path STRING, mode STRING, part STRING, parts ARRAY<STRING>"


class TableStore:
    """Named tables under ``root``; see the module docstring for the layout."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _log(self, name: str) -> str:
        return f"{self.root}/{name}/_commits"

    def _commits(self, name: str) -> list:
        try:
            log = self.spark.read.schema(_COMMIT_SCHEMA).json(self._log(name))
            rows = log.collect()
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return []
        return sorted(rows, key=lambda r: r["version"])

    def _live(self, name: str) -> list[tuple[str, str | None, list[str]]]:
        """``(path, partition column, excluded values)`` of the current table, oldest first."""
        live: list[tuple[str, str | None, list[str]]] = []
        for row in self._commits(name):
            if row["mode"] == "replace":
                live = [(row["path"], row["part"], [])]
            elif row["mode"] == "overwrite":
                gone = list(row["parts"] or [])
                live = [(p, c, sorted(set(ex) | set(gone))) for p, c, ex in live]
                live.append((row["path"], row["part"], []))
            else:
                live.append((row["path"], row["part"], []))
        return live

    def partition_column(self, name: str) -> str | None:
        """The partition column shared by every live snapshot of ``name``, else None."""
        cols = {c for _, c, _ in self._live(name)}
        return cols.pop() if len(cols) == 1 else None

    def live_paths(self, name: str) -> list[str]:
        """Snapshot folders that make up the current table, oldest first."""
        return [p for p, _, _ in self._live(name)]

    def exists(self, name: str) -> bool:
        return bool(self.live_paths(name))

    def read(self, name: str, schema: T.StructType | None = None, only: list | None = None) -> DataFrame:
        """The current table.  A partition column used by ``overwrite`` is not returned.

        With ``only``, snapshots stored by a partition column open just the partitions of these values.
        """
        live = self._live(name)
        if not live:
            if schema is None:
                raise FileNotFoundError(f"table {name!r} has no committed snapshot under {self.root}")
            return self.spark.createDataFrame([], schema)
        parts = []
        for path, col, excluded in live:
            df = self.spark.read.parquet(path)
            if col:
                if only is not None:
                    df = df.where(F.col(col).isin(only))
                if excluded:
                    df = df.where(~F.col(col).cast("string").isin(excluded))
                df = df.drop(col)
            parts.append(df)
        out = parts[0]
        for df in parts[1:]:
            out = out.unionByName(df)
        if schema is not None:
            out = out.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
        return out

    def _commit(self, name: str, df: DataFrame, mode: str, partition_by: list[str] | None,
                part: str | None = None, parts: list[str] | None = None) -> str:
        version = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        path = f"{self.root}/{name}/v={version}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        (self.spark.createDataFrame([(version, path, mode, part, parts)], _COMMIT_SCHEMA)
         .coalesce(1).write.mode("append").json(self._log(name)))
        return path

    def replace(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> str:
        """Make ``df`` the whole table (a new snapshot; earlier ones stay on disk)."""
        return self._commit(name, df, "replace", partition_by)

    def replace_partitioned(self, name: str, df: DataFrame, part: str, value) -> str:
        """Make ``df`` the whole table, stored partitioned by ``part = value`` (a column expression)."""
        return self._commit(name, df.withColumn(part, value), "replace", [part], part=part)

    def overwrite_partitions(self, name: str, df: DataFrame, part: str, value, values: list) -> str:
        """Replace the rows of partitions ``values`` of ``part`` with ``df``; other partitions stay.

        ``df`` must hold exactly the new rows of those partitions.
        """
        return self._commit(name, df.withColumn(part, value), "overwrite", [part], part=part,
                            parts=[str(v) for v in values])

    def append(self, name: str, df: DataFrame, key: list[str] | None = None, part: str | None = None,
               value=None) -> str:
        """Add rows; with ``key``, rows whose key is already stored are skipped (idempotent).

        Stored keys are merged with the new ones and never broadcast: they are
        small on disk, but there may be one for each row ever stored.

        With ``part`` the rows are stored partitioned by ``part = value``.
        """
        if key and self.exists(name):
            df = df.join(self.read(name).select(*key).hint("merge"), key, "left_anti")
        if part:
            return self._commit(name, df.withColumn(part, value), "append", [part], part=part)
        return self._commit(name, df, "append", None)

    def ensure(self, name: str, schema: T.StructType) -> bool:
        """Create the table empty with its declared schema when absent; True when created."""
        if self.exists(name):
            return False
        self.replace(name, self.spark.createDataFrame([], schema))
        return True


def literal_timestamp(value: str):
    """A zoneless timestamp literal from an ISO string."""
    return F.lit(value).cast("timestamp_ntz")
