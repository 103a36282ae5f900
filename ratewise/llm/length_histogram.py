"""Exact token-length histogram of a corpus, answering totals for every context limit."""

from __future__ import annotations

import sys

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from ratewise.llm.common import portions, stage
from ratewise.llm.tokens import TEXT_TOGETHER, WordEncoder, read_vocabulary
from ratewise.sources.tables import read_table

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Lengths summed in one window task.
BLOCK = 1024


def encoded_lengths(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """One row per document with its number of tokens, ``n_tokens``; a null or blank text has none."""
    definition = docs.sparkSession.sparkContext.broadcast(read_vocabulary(vocabulary))

    def measure(batches):
        encoder = WordEncoder(definition.value)
        for batch in portions(batches, TEXT_TOGETHER):
            yield pa.RecordBatch.from_arrays([pa.array(encoder.lengths(batch.column(0)), pa.int64())], ["n_tokens"])

    return docs.select("text").mapInArrow(measure, "n_tokens long")


def length_histogram(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Documents by token length, with the sums that answer every context limit.

    One row for each length that occurs:

    * ``n_docs`` documents of exactly ``n_tokens``
    * ``docs_at_least`` / ``tokens_at_least`` documents this long or longer, and their tokens
    * ``tokens_truncated`` tokens left if every document is cut to ``n_tokens``
    * ``share_at_most`` share of documents no longer than this (read quantiles from it)

    Repeated rows count as often as they occur; an empty table gives no rows.
    The counts are written once, so that no text is encoded twice.
    """
    by_length = encoded_lengths(docs, vocabulary).groupBy("n_tokens").agg(F.count("*").alias("n_docs"))
    counts = (stage(docs.sparkSession, by_length, "token-lengths")
              .withColumn("block", F.expr(f"n_tokens div {BLOCK}")))
    longer_first = Window.orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    blocks = (counts.groupBy("block")
              .agg(F.sum("n_docs").alias("docs"), F.sum(F.col("n_docs") * F.col("n_tokens")).alias("tokens"))
              .select("block", F.coalesce(F.sum("docs").over(longer_first), F.lit(0)).alias("docs_above"),
                      F.coalesce(F.sum("tokens").over(longer_first), F.lit(0)).alias("tokens_above"),
                      F.sum("docs").over(Window.partitionBy()).alias("all_docs"),
                      F.sum("tokens").over(Window.partitionBy()).alias("all_tokens")))
    within = Window.partitionBy("block").orderBy(F.desc("n_tokens")).rowsBetween(Window.unboundedPreceding, 0)
    return (counts.join(blocks, "block")
            .withColumn("docs_at_least", F.col("docs_above") + F.sum("n_docs").over(within))
            .withColumn("tokens_at_least",
                        F.col("tokens_above") + F.sum(F.col("n_docs") * F.col("n_tokens")).over(within))
            .select("n_tokens", "n_docs", "docs_at_least", "tokens_at_least",
                    (F.col("all_tokens") - F.col("tokens_at_least")
                     + F.col("n_tokens") * F.col("docs_at_least")).alias("tokens_truncated"),
                    ((F.col("all_docs") - F.col("docs_at_least") + F.col("n_docs"))
                     / F.col("all_docs")).alias("share_at_most")))


def at_context_limits(histogram: DataFrame, limits: list[int]) -> DataFrame:
    """Totals for any context limits, from the suffix sums of a histogram.

    One row per limit: documents longer than it, and tokens kept when every
    document is cut to it.
    """
    def answer(limit: int):
        longer_only = F.when(F.col("n_tokens") > limit, F.col("n_tokens"))
        cut = F.min_by(F.struct("docs_at_least", "tokens_at_least"), longer_only)
        total = F.max("tokens_at_least")
        longer = F.coalesce(cut["docs_at_least"], F.lit(0))
        return F.struct(F.lit(limit).cast("long").alias("context_limit"), longer.alias("docs_cut"),
                        (F.coalesce(total, F.lit(0)) - F.coalesce(cut["tokens_at_least"], F.lit(0))
                         + longer * limit).alias("tokens_kept"))
    return histogram.agg(F.array(*map(answer, limits)).alias("answers")).select(F.inline("answers"))


def length_quantile(histogram: DataFrame, share: float) -> DataFrame:
    """The smallest length that at least ``share`` of the documents do not exceed, as ``n_tokens``."""
    return histogram.where(F.col("share_at_most") >= share).agg(F.min("n_tokens").alias("n_tokens"))


def length_histogram_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token-length histogram of all documents with its suffix sums."""
    return length_histogram(read_table(spark, data_dir, "documents"))
