"""Near-duplicate groups by SimHash, found through one-wildcard segment signatures."""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from ratewise.llm.common import Words, free_name, portions, stage
from ratewise.sources.tables import read_table

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SHINGLE_WORDS, MOST_BITS = 4, 4
SEED = 42


def text_fingerprint(words: list[bytes], shingle_words: int) -> int:
    """SimHash of a text: bit b is 1 if more than half of its shingles' hashes have it."""
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = (ends - np.fromiter(map(len, words), np.int64, len(words)) - 1).tolist()
    ends = (ends - 1)[min(shingle_words, len(words)) - 1:].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[a:b], SEED) for a, b in zip(starts, ends)], "<u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 8192):
        part = hashes[at:at + 8192].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.uint16)
    return int.from_bytes(np.packbits(2 * ones > len(hashes), bitorder="little").tobytes(), "little", signed=True)


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, keys: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``keys`` and ``bits``, the 64-bit SimHash of each text's word shingles.

    Shingles count as often as they occur, A-Z as a-z.  A text with fewer
    words is one shingle; one with none, or null, has fingerprint 0.
    """
    def run(batches):
        for batch in portions(batches):
            words = Words(batch.column(len(keys)), lower=True)
            spelled = np.empty(len(words.distinct), object)
            spelled[:] = words.distinct
            bits = [text_fingerprint(spelled[words.codes[a:b]].tolist(), shingle_words)
                    for a, b in zip(words.offsets[:-1].tolist(), words.offsets[1:].tolist())]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(bits, pa.int64())], [*keys, "bits"])

    return (docs.select(*(F.col(key).cast("long").alias(key) for key in keys), "text")
            .mapInArrow(run, ", ".join(f"{name} long" for name in (*keys, "bits"))))


def segment_masks(most_bits: int) -> list[int]:
    """Bit masks of the fewest segments of which one differs in at most one bit when ``most_bits`` do."""
    ends = [64 * k // (most_bits // 2 + 1) for k in range(most_bits // 2 + 2)]
    return [(1 << b) - (1 << a) for a, b in zip(ends, ends[1:])]


def signed(value: int) -> int:
    return value - (1 << 64) if value >= 1 << 63 else value


def variants(bits: Column, most_bits: int) -> Column:
    """The signatures of a fingerprint: each segment with each one of its bits left out.

    Two fingerprints share one exactly when some segment differs in at most
    one bit.  ``place`` says which bit of which segment is left out.
    """
    return F.array(*(F.struct(F.lit(bit).alias("place"), bits.bitwiseAND(F.lit(signed(mask & ~(1 << bit))))
                              .alias("signature"))
                     for mask in segment_masks(most_bits) for bit in range(64) if mask >> bit & 1))


def distance(a: str, b: str) -> Column:
    return F.bit_count(F.col(a).bitwiseXOR(F.col(b)))


def first_shared(a: str, b: str, most_bits: int) -> Column:
    """Whether ``place`` is the first one at which two fingerprints share a signature, so each link counts once."""
    differing = F.col(a).bitwiseXOR(F.col(b))
    found, earlier = F.lit(False), F.lit(True)
    for mask in segment_masks(most_bits):
        low, high = (mask & -mask).bit_length() - 1, mask.bit_length() - 1
        own = differing.bitwiseAND(F.lit(signed(mask)))
        found = found | (earlier & F.col("place").between(low, high) & ((own != 0) | (F.col("place") == low)))
        earlier = earlier & (F.bit_count(own) > 1)
    return found


def components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """Connected components of ``edges`` (long columns ``a``, ``b``): ``node`` and ``root``, its least node.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours, then its smaller ones, to its least neighbour.  That takes a
    number of rounds that grows with the logarithm of the component size.
    Rounds are staged in the shared folder.  Joins are sort-merge joins, as
    tables of 64-bit ids are small on disk and many times larger once broadcast.
    """
    edges = stage(spark, edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                  .distinct(), "links")
    state = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = (both.where("b > a").join(least.hint("merge"), "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .where("a <> b").distinct())
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (large.join(least.hint("merge"), "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b")
                 .union(least).distinct())
        edges = stage(spark, small, "links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = now


def link_groups(bits: DataFrame, most_bits: int = MOST_BITS) -> DataFrame:
    """``bits`` and ``root`` of the distinct fingerprints that links join to others.

    Fingerprints link when at most ``most_bits`` bits differ.  First each is
    compared with the least one of every signature it shares, which ties dense
    groups together with few links.  Only where a signature still holds
    several groups are the members of its smaller groups compared with all.
    So no link between groups is missed, and a large group of copies costs
    rows in proportion to its size.
    """
    spark = bits.sparkSession
    sharing = Window.partitionBy("place", "signature")
    near_first = (bits.select("bits", F.inline(variants(F.col("bits"), most_bits)))
                  .select(F.col("bits").alias("a"), F.min("bits").over(sharing).alias("b"))
                  .where((F.col("a") != F.col("b")) & (distance("a", "b") <= most_bits)))
    groups = components(spark, near_first)

    sizes = groups.groupBy("root").agg((F.count("*") + 1).alias("size"))
    members = groups.union(groups.select("root", "root").distinct()).join(sizes.hint("merge"), "root")
    grouped = stage(spark, bits.join(members.hint("merge"), bits["bits"] == members["node"], "left")
                    .select("bits", F.coalesce("root", "bits").alias("root"), F.coalesce("size", F.lit(1)).alias("size")),
                    "grouped-fingerprints")
    indexed = grouped.select("bits", "root", "size", F.inline(variants(F.col("bits"), most_bits)))
    strays = (indexed.withColumn("main", F.max(F.struct("size", "root")).over(sharing)["root"]).where("root <> main")
              .select("place", "signature", F.col("bits").alias("stray"), F.col("root").alias("a")))
    across = (strays.join(indexed.hint("merge"), ["place", "signature"])
              .where((F.col("a") != F.col("root")) & (distance("stray", "bits") <= most_bits)
                     & first_shared("stray", "bits", most_bits))
              .select("a", F.col("root").alias("b")))
    merged = components(spark, across)
    return (grouped.join(merged.hint("merge"), grouped["root"] == merged["node"], "left")
            .select("bits", F.coalesce(merged["root"], grouped["root"]).alias("root")))


def near_copies(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, most_bits: int = MOST_BITS) -> DataFrame:
    """Group the documents whose fingerprints chains of links connect.

    Returns one row per row of ``docs``: ``doc_id``, ``fingerprint`` (16
    hexadecimal digits) and ``component_id``, the smallest ``doc_id`` of its
    group, itself included.  Documents without words have fingerprint 0 and
    link like any other.
    """
    spark = docs.sparkSession
    marked = stage(spark, fingerprints(docs, shingle_words), "fingerprints")
    owners = marked.groupBy("bits").agg(F.min("doc_id").alias("doc_id"))
    groups = stage(spark, link_groups(owners.select("bits"), most_bits), "fingerprint-groups")
    first = groups.join(owners.hint("merge"), "bits").groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return (marked.join(groups.join(first.hint("merge"), "root").select("bits", "component_id").hint("merge"), "bits")
            .select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"))


def drop_near_copies(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, most_bits: int = MOST_BITS) -> DataFrame:
    """``docs`` with one document of every near-duplicate group, the one of smallest ``doc_id``.

    Rows are told apart by a key of their own, so those that share an id, or
    have none, go only as near copies.  A row without an id stays only where
    no row of its group has one.
    """
    spark, key = docs.sparkSession, free_name(docs, "row_key")
    keyed = stage(spark, docs.withColumn(key, F.monotonically_increasing_id()), "keyed-documents")
    marked = stage(spark, fingerprints(keyed, shingle_words, ("doc_id", key)), "fingerprints")
    firsts = marked.groupBy("bits").agg(F.min(F.struct(F.isnull("doc_id"), "doc_id", key)).alias("first"))
    kept = (link_groups(marked.select("bits").distinct(), most_bits).join(firsts.hint("merge"), "bits")
            .groupBy("root").agg(F.min("first")[key].alias(key)))
    return keyed.join(kept.hint("merge"), key, "left_semi").select(*docs.columns)


def near_copies_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return near_copies(read_table(spark, data_dir, "documents"))
