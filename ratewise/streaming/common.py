"""Shared helpers of the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from ratewise.sources.store import TableStore


def land_batch(store: TableStore, name: str, batch: DataFrame, batch_id: int) -> None:
    """Append a micro-batch to table ``name``, unless this batch id is already landed."""
    if store.exists(name):
        seen = store.read(name).where(F.col("_batch") == batch_id).limit(1).count()
        if seen:
            return
    store.append(name, batch.withColumn("_batch", F.lit(batch_id).cast("long")))


def run_file_stream(spark: SparkSession, source_dir: str, schema: T.StructType, checkpoint: str,
                    handle: Callable[[DataFrame, int], None], *, files_per_batch: int | None = None,
                    available_now: bool = True, name: str | None = None):
    """Read parquet files from ``source_dir`` as a stream and hand each micro-batch to ``handle``.

    With ``available_now`` the stream processes what has landed and stops;
    otherwise it keeps running and the caller manages the returned query.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    stream = reader.parquet(source_dir)
    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query
