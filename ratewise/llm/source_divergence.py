"""How the sources of a corpus differ in their words, language by language.

Words are counted through chunks, the runs between white space.  Texts are
read once into a table of chunks with the documents that hold them.  Each
different chunk of the corpus is parted into terms once, and the terms are
joined back to the chunks to count documents and occurrences.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from ratewise.llm.common import Words, portions, stage
from ratewise.sources.tables import read_table

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: A term: letters A-Z and everything outside ASCII.
TERM = r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+"

#: A language keeps the terms that so many of its documents hold.
LEAST_DOCS = 30
#: Added to every count of a kept term, and the whole that shares are parts of.
ADDED, WHOLE = 5, 1_000_000_000
#: Ranks listed of the terms that a source prefers.
TOP_TERMS = 50

#: Bytes of text counted at once: the more, the fewer rows hold the same chunk.
TEXT_TOGETHER = 36_000_000
#: Sources, and chunks with their terms, go to every task up to this number of rows; beyond it they are shuffled.
MOST_SENT = 1_000_000
#: Counts of kept terms compared in one task, about, and shares held at once there.
COUNTS_TOGETHER, SHARES_TOGETHER = 50_000, 4_000_000

POSTING = np.dtype([("doc", "<u4"), ("n", "<u4")])


def sent_if_small(df: DataFrame) -> DataFrame:
    """A staged table, to be broadcast if it has no more than MOST_SENT rows."""
    return F.broadcast(df) if df.count() <= MOST_SENT else df


def binaries(values: np.ndarray, ends: np.ndarray) -> pa.Array:
    """``values[ends[i]:ends[i + 1]]`` as bytes, for every i."""
    return pa.Array.from_buffers(pa.binary(), len(ends) - 1, [None, pa.py_buffer((ends * values.itemsize).astype(np.int32)),
                                                             pa.py_buffer(values)])


def chunk_postings(docs: DataFrame) -> DataFrame:
    """Where each chunk occurs: one row for every different chunk of a portion of the texts.

    ``docs`` has ``group`` and ``text``.  ``postings`` are the places of the
    texts that hold the chunk and how often they do, ``n_docs`` their number.
    One row without a chunk gives the groups of the portion's texts.  A-Z
    count as a-z.
    """
    names = ["portion", "chunk", "n_docs", "postings"]

    def run(batches):
        task = TaskContext.get().partitionId()
        for number, batch in enumerate(portions(batches, TEXT_TOGETHER)):
            portion, n_docs = (task << 32) + number, len(batch)
            groups = batch.column(0).to_numpy().astype("<i8")
            yield pa.RecordBatch.from_arrays([pa.array([portion]), pa.array([None], pa.string()), pa.array([0]),
                                              binaries(groups, np.array([0, n_docs]))], names)
            words = Words(batch.column(1), lower=True)
            keys, n = np.unique(words.codes.astype(np.int64) * n_docs + words.owners(), return_counts=True)
            postings = np.empty(len(keys), POSTING)
            chunk, postings["doc"] = np.divmod(keys, max(1, n_docs))
            postings["n"] = n
            ends = np.searchsorted(chunk, np.arange(len(words.distinct) + 1))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(ends) - 1, portion)), pa.array(words.distinct, pa.binary()).cast(pa.string()),
                 pa.array(np.diff(ends)), binaries(postings, ends)], names)

    return docs.select("group", "text").mapInArrow(run, "portion long, chunk string, n_docs long, postings binary")


def common_terms(postings: DataFrame, least_docs: int) -> tuple[DataFrame, DataFrame]:
    """Terms with an id, and the chunks that hold them, without terms too rare to be kept.

    Every different chunk is parted into terms once.  The documents of a
    term's chunks, added up, are at least as many as the term's own, so no
    term that ``least_docs`` documents hold is left out.
    """
    spark = postings.sparkSession
    parted = stage(spark, postings.where("n_docs > 0").groupBy("chunk").agg(F.sum("n_docs").alias("most"))
                   .select("chunk", "most", F.explode(F.regexp_extract_all("chunk", F.lit(TERM), F.lit(0))).alias("term")),
                   "chunk-terms")
    terms = stage(spark, parted.groupBy("term").agg(F.sum("most").alias("most")).where(F.col("most") >= least_docs)
                  .select("term", F.monotonically_increasing_id().alias("term_id")), "common-terms")
    return terms, stage(spark, parted.join(terms, "term").select("chunk", "term_id"), "common-chunk-terms")


def counts_in_portion(table: pa.Table) -> pa.Table:
    """Documents and occurrences of each term in each group, from one portion's postings with their terms."""
    headed = pc.is_null(table["term_id"])
    groups = np.frombuffer(table["postings"].filter(headed)[0].as_py(), "<i8")
    rows = table.filter(pc.invert(headed))
    held = rows["postings"].to_pylist()
    postings = np.frombuffer(b"".join(held), POSTING)
    sizes = np.fromiter(map(len, held), np.int64, len(held)) // POSTING.itemsize
    terms, term = np.unique(rows["term_id"].to_numpy(), return_inverse=True)
    # A text may hold a term in several chunks: first one entry for each text and term, then for each group and term.
    keys, at = np.unique(postings["doc"].astype(np.int64) * len(terms) + np.repeat(term, sizes), return_inverse=True)
    n = np.bincount(at, postings["n"], len(keys))
    doc, term = np.divmod(keys, max(1, len(terms)))
    names, group = np.unique(groups, return_inverse=True)
    keys, at = np.unique(group[doc] * len(terms) + term, return_inverse=True)
    group, term = np.divmod(keys, max(1, len(terms)))
    return pa.table({"group": names[group], "term_id": terms[term], "n_docs": np.bincount(at, minlength=len(keys)),
                     "n": np.bincount(at, n, len(keys)).astype(np.int64)})


def kept_term_counts(docs: DataFrame, groups: DataFrame, least_docs: int = LEAST_DOCS) -> DataFrame:
    """``lang``, ``source``, ``term`` and ``n``: occurrences of the terms that each language keeps.

    ``groups`` has an id, ``group``, for every ``lang`` and ``source``.
    """
    spark = docs.sparkSession
    postings = stage(spark, chunk_postings(docs.join(sent_if_small(groups), ["lang", "source"])), "chunk-postings")
    terms, chunks = common_terms(postings, least_docs)
    found = (postings.join(sent_if_small(chunks), "chunk", "left").where("chunk is null or term_id is not null")
             .select("portion", "term_id", "postings").groupBy("portion")
             .applyInArrow(counts_in_portion, "group long, term_id long, n_docs long, n long"))
    counts = (stage(spark, found.groupBy("group", "term_id").agg(F.sum("n_docs").alias("n_docs"), F.sum("n").alias("n")),
                    "term-counts").join(groups, "group"))
    kept = counts.groupBy("lang", "term_id").agg(F.sum("n_docs").alias("n_docs")).where(F.col("n_docs") >= least_docs)
    return (counts.join(kept.select("lang", "term_id"), ["lang", "term_id"]).join(terms, "term_id")
            .select("lang", "source", "term", "n"))


def share(n: Column, total: Column, terms: Column) -> Column:
    """The smoothed share of a term in billionths, rounded down, plus 1; 0 where no term is kept.

    Decimals keep every step exact, however large the counts.
    """
    wide = [F.coalesce(x, F.lit(0)).cast("decimal(20,0)") for x in (n, total, terms)]
    above, below = F.lit(WHOLE) * (wide[0] + ADDED), wide[1] + ADDED * wide[2]
    return F.when(terms > 0, F.floor((above - above % below) / below).cast("long") + 1).otherwise(F.lit(0))


def pair_distances(shares: DataFrame, absent: DataFrame, n_counts: int) -> DataFrame:
    """Sum of the absolute differences of all kept terms' shares, for any two sources of a language.

    ``shares`` has ``lang``, ``source``, ``term`` and ``p`` where a source
    holds the term, ``absent`` one ``p`` for all terms that a source lacks.
    Each task sums over its own terms and gives one row for two sources.
    """
    parts = 1 + n_counts // COUNTS_TOGETHER
    own = shares.select("lang", F.pmod(F.xxhash64("term"), F.lit(parts)).alias("bucket"), "source", "term", "p")
    every = absent.select("lang", F.explode(F.sequence(*(F.lit(k).cast("long") for k in (0, parts - 1)))).alias("bucket"), "source",
                          F.lit(None).cast("string").alias("term"), "p")

    def compare(table: pa.Table) -> pa.Table:
        held = table["term"].is_valid()
        zero, some = table.filter(pc.invert(held)).sort_by("source"), table.filter(held)
        names = zero["source"].combine_chunks()
        base = zero["p"].to_numpy()
        terms = some["term"].combine_chunks().dictionary_encode().indices.to_numpy()
        order = np.argsort(terms, kind="stable")
        columns = pc.index_in(some["source"], names).to_numpy()[order]
        terms, values = terms[order], some["p"].to_numpy()[order]
        total, n_terms = np.zeros((len(names), len(names)), np.int64), int(terms[-1]) + 1 if len(terms) else 0
        step = max(1, SHARES_TOGETHER // len(names))
        for at in range(0, n_terms, step):
            inner = slice(*np.searchsorted(terms, [at, at + step]))
            block = np.repeat(base[None, :], min(step, n_terms - at), axis=0)
            block[terms[inner] - at, columns[inner]] = values[inner]
            for k in range(len(names)):
                total[k] += np.abs(block - block[:, k:k + 1]).sum(axis=0)
        left, right = np.nonzero(~np.eye(len(names), dtype=bool))
        return pa.table({"lang": pa.repeat(table["lang"][0], len(left)), "source": names.take(pa.array(left)),
                         "item": names.take(pa.array(right)), "value": total[left, right]})

    return (own.unionByName(every).groupBy("lang", "bucket")
            .applyInArrow(compare, "lang string, source string, item string, value long")
            .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))


def source_divergence(docs: DataFrame, least_docs: int = LEAST_DOCS, top_terms: int = TOP_TERMS) -> DataFrame:
    """Compare every source of a language with the others, and with the language as a whole.

    Shares of the kept terms (see ``share``) are compared by their absolute
    differences.  Rows of ``part`` ``pair`` have another source as ``item``
    and the sum over all kept terms as ``value``; those of ``term`` have a
    term that the source holds and prefers, with the difference to its share
    in the language, up to ``top_terms``.  ``rank`` counts from 1 within
    ``lang``, ``source`` and ``part``, the largest value first, then by item.

    Null texts, languages and sources count as empty strings, and repeated
    rows as often as they occur.  A source without terms is compared like any
    other; where a language keeps no term all its values are 0.  An empty
    table gives no rows.
    """
    spark = docs.sparkSession
    docs = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    numbered = stage(spark, docs.groupBy("lang", "source").agg(F.count("*").alias("n_docs"))
                     .select("lang", "source", F.monotonically_increasing_id().alias("group")), "sources")
    counts = stage(spark, kept_term_counts(docs, numbered, least_docs), "kept-term-counts")
    by_lang = counts.groupBy("lang", "term").agg(F.sum("n").alias("n_lang"))
    langs = by_lang.groupBy("lang").agg(F.sum("n_lang").alias("total_lang"), F.count("*").alias("terms"))
    groups = stage(spark, numbered.drop("group")
                   .join(counts.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left")
                   .join(langs, "lang", "left"), "source-totals")
    shares = (counts.join(groups, ["lang", "source"])
              .withColumn("p", share(F.col("n"), F.col("total"), F.col("terms"))))
    absent = groups.withColumn("p", share(F.lit(0), F.col("total"), F.coalesce("terms", F.lit(0))))
    pairs = pair_distances(shares, absent, counts.count()).withColumn("part", F.lit("pair"))
    preferred = (shares.join(by_lang, ["lang", "term"])
                 .withColumn("value", F.col("p") - share(F.col("n_lang"), F.col("total_lang"), F.col("terms")))
                 .where("value > 0").select("lang", "source", F.col("term").alias("item"), "value", F.lit("term").alias("part")))
    ranked = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return (preferred.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= top_terms).select(*columns)
            .unionByName(pairs.withColumn("rank", F.row_number().over(ranked)).select(*columns)))


def source_divergence_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the words of every source differ from those of the other sources and of its language."""
    return source_divergence(read_table(spark, data_dir, "documents"))
