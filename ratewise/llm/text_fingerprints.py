"""SimHash fingerprints from weighted terms, and their neighbours through permuted block tables.

Everything here is DataFrame functions; no row passes through Python.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from ratewise.llm.common import stage
from ratewise.sources.tables import read_table

SPACES = r"[\x20\x09-\x0D]+"

#: Bytes of a term that add to its weight at most.
HEAVIEST = 32

#: Neighbouring rows ordered in one task, and the least number of such tasks.
ROWS_TOGETHER, LEAST_BLOCKS = 16_384, 96
#: Quantiles of the ids taken as borders at most; between them borders are evenly spaced.
MOST_QUANTILES = 1_024

#: Bits that near fingerprints may differ in, and blocks that then still agree.
RADIUS, AGREEING = 3, 3

#: The rows whose neighbours are searched: ids divisible by this.
EVERY = 100


def weighted_terms(text: Column) -> Column:
    """The terms of a text as an array of structs: each word with the word behind it."""
    words = F.split(text, SPACES)
    return F.arrays_zip(words.alias("word"), F.slice(words, F.lit(2), F.size(words)).alias("behind"))


def vote_columns(term: Column, weight: Column) -> list[Column]:
    """Signed-bit votes as 32 sums; each adds the weight to the votes for bit i and, 32 places up, bit i + 32."""
    return [F.sum(F.shiftrightunsigned(term, i).bitwiseAND(F.lit((1 << 32) + 1)) * weight).alias(f"votes{i}")
            for i in range(32)]


def majority_bits() -> Column:
    """The fingerprint: a bit is 1 if over half of the weight voted for it."""
    bits = []
    for i in range(32):
        votes = F.col(f"votes{i}")
        for place, own in ((i, votes.bitwiseAND(F.lit((1 << 32) - 1))), (i + 32, F.shiftrightunsigned(votes, 32))):
            value = (1 << place) - (1 << 64) * (place == 63)
            bits.append(F.when(own * 2 > F.col("weight"), F.lit(value)).otherwise(F.lit(0).cast("long")))
    return reduce(Column.bitwiseOR, bits)


def likeness(a: Column, b: Column) -> Column:
    """Estimated cosine of two texts' term vectors from their differing bits, 0 to 1."""
    return F.greatest(F.lit(0.0), F.cos(F.bit_count(a.bitwiseXOR(b)) * F.lit(3.141592653589793 / 64)))


def id_blocks(docs: DataFrame) -> Column:
    """The block of a row's ``doc_id``: blocks follow the order of ids and hold about equal numbers of rows.

    Borders are approximate quantiles of the ids, so a few ids far from the
    others do not crowd the rest together.  Rows without an id come first,
    in blocks by their text.
    """
    blocks = max(LEAST_BLOCKS, docs.count() // ROWS_TOGETHER)
    quantiles = min(blocks, MOST_QUANTILES)
    inner = -(-blocks // quantiles)
    found = docs.approxQuantile("doc_id", [k / quantiles for k in range(quantiles + 1)], 1 / (4 * quantiles))
    borders = sorted({min(int(x), (1 << 63) - 1) for x in found}) or [0]
    widths = [max(1, -(-(b - a) // inner)) for a, b in zip(borders, borders[1:])] + [1]
    at = F.greatest(F.lit(1), F.size(F.filter(F.lit(borders).cast("array<bigint>"), lambda x: x <= F.col("doc_id"))))
    low, width = (F.element_at(F.lit(x).cast("array<bigint>"), at) for x in (borders, widths))
    # Divided as doubles, since the distance of two ids may exceed a long.
    within = F.floor((F.col("doc_id").cast("double") - low.cast("double")) / width)
    return F.when(F.col("doc_id").isNull(), -1 - F.pmod(F.xxhash64("text"), F.lit(blocks))).otherwise(
        at * inner + F.greatest(F.lit(0), F.least(F.lit(inner - 1), within)))


def in_blocks(docs: DataFrame) -> DataFrame:
    """Rows in blocks of neighbouring ids, each block with a copy of the row that follows it (``guest``).

    The last block is followed by the first.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    docs = docs.withColumn("block", id_blocks(docs))
    heads = docs.groupBy("block").agg(F.min("doc_id").alias("head"))
    every = Window.orderBy("block")
    heads = heads.select("block", "head", F.coalesce(
        F.lag("block").over(every), F.last("block").over(every.rowsBetween(Window.unboundedPreceding,
                                                                           Window.unboundedFollowing))).alias("before"))
    guests = (docs.join(heads.withColumnRenamed("block", "own"),
                        (F.col("block") == F.col("own")) & F.col("doc_id").eqNullSafe(F.col("head")))
              .select("doc_id", "text", F.col("before").alias("block"), F.lit(True).alias("guest")))
    return docs.withColumn("guest", F.lit(False)).unionByName(guests)


def fingerprints_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text, of an edited copy and of the next text.

    The edited copy has the last quarter of the text replaced by the start of
    the next document's, by ascending id; the first follows the last.
    Returns ``doc_id``, ``n_chars``, ``edited_sha256``, ``bits``,
    ``edited_bits``, ``next_bits``.  A null text is an empty one.  Rows that
    repeat an id follow each other by their text.
    """
    order = Window.partitionBy("block").orderBy("guest", F.asc_nulls_first("doc_id"), "text")
    quarter = F.expr("n_chars div 4")
    rows = (in_blocks(docs)
            .select("block", "guest", "doc_id", "text", F.row_number().over(order).alias("place"),
                    F.lead("text").over(order).alias("next"), F.char_length("text").cast("long").alias("n_chars"))
            .withColumn("edited", F.when(~F.col("guest"), F.concat(
                F.substring(F.col("text"), F.lit(1), (F.col("n_chars") - quarter).cast("int")),
                F.substring(F.col("next"), F.lit(1), quarter.cast("int"))))))
    own = ["block", "place", "guest", "doc_id", "n_chars", "edited_sha256"]
    texts = F.when(F.col("guest"), F.array(F.struct(F.lit(False).alias("is_edit"), F.col("text").alias("body")))).otherwise(
        F.array(F.struct(F.lit(False).alias("is_edit"), F.col("text").alias("body")),
                F.struct(F.lit(True).alias("is_edit"), F.col("edited").alias("body"))))
    terms = (rows.withColumn("edited_sha256", F.sha2("edited", 256)).select(*own, F.inline(texts))
             .select(*own, "is_edit", F.inline(weighted_terms(F.col("body"))).alias("word", "behind"))
             .select(*own, "is_edit", F.xxhash64("word", "behind").alias("term"),
                     F.least(F.octet_length("word") + F.coalesce(F.octet_length("behind"), F.lit(0)) + 1,
                             F.lit(HEAVIEST)).cast("long").alias("term_weight")))
    marked = (terms.groupBy(*own, "is_edit")
              .agg(F.sum("term_weight").alias("weight"), *vote_columns(F.col("term"), F.col("term_weight")))
              .select(*own, "is_edit", majority_bits().alias("found")))
    both = marked.groupBy(*own).agg(F.max(F.when(~F.col("is_edit"), F.col("found"))).alias("bits"),
                                    F.max(F.when(F.col("is_edit"), F.col("found"))).alias("edited_bits"))
    return (both.withColumn("next_bits", F.lead("bits").over(Window.partitionBy("block").orderBy("place")))
            .where(~F.col("guest"))
            .select("doc_id", "n_chars", "edited_sha256", "bits", "edited_bits", "next_bits"))


def block_masks(radius: int) -> list[int]:
    """Bit masks of the blocks a fingerprint is cut into, of which AGREEING agree within ``radius``."""
    ends = [64 * k // (radius + AGREEING) for k in range(radius + AGREEING + 1)]
    return [(1 << b) - (1 << a) for a, b in zip(ends, ends[1:])]


def signed(value: int) -> int:
    return value - (1 << 64) if value >= 1 << 63 else value


def near_fingerprints(index: DataFrame, queries: DataFrame, radius: int = RADIUS) -> DataFrame:
    """All pairs of a query's and an indexed fingerprint that differ in at most ``radius`` bits.

    Both tables hold distinct ``bits``; the result has ``query`` and ``bits``.
    Each table of the index keeps AGREEING of the blocks in front as its key,
    one table per choice of blocks, so near fingerprints share a key in at
    least one.  A pair is reported by the first table that has it.
    """
    masks = block_masks(radius)
    tables = F.array(*(F.struct(F.lit(sum(1 << k for k in chosen)).alias("blocks"),
                                F.col("bits").bitwiseAND(F.lit(signed(sum(masks[k] for k in chosen)))).alias("key"))
                       for chosen in combinations(range(len(masks)), AGREEING)))
    left = queries.select(F.col("bits").alias("query"), F.inline(tables))
    right = index.select("bits", F.inline(tables))
    differing = F.col("query").bitwiseXOR(F.col("bits"))
    equal = [(differing.bitwiseAND(F.lit(signed(mask))) == 0).cast("int") for mask in masks]
    first = [F.when((equal[k] == 1) & (reduce(Column.__add__, equal[:k], F.lit(0)) < AGREEING), F.lit(1 << k))
             .otherwise(F.lit(0)) for k in range(len(masks))]
    return (left.join(right, ["blocks", "key"])
            .where((F.bit_count(differing) <= radius) & (reduce(Column.__add__, first) == F.col("blocks")))
            .select("query", "bits"))


def text_fingerprints(docs: DataFrame, radius: int = RADIUS, every: int = EVERY) -> DataFrame:
    """Fingerprint every text and its edited copy, and count near texts for a share of the rows.

    One row per row of ``docs``: ``doc_id``, ``n_chars``, ``edited_sha256``,
    ``fingerprint`` and ``edited_fingerprint`` (16 hexadecimal digits),
    ``near_edited`` and ``near_next`` (likeness to the edited copy and to the
    next text), and ``n_near``: for ids divisible by ``every``, the rows within
    ``radius`` bits, itself included; null for the others.
    """
    marked = stage(docs.sparkSession, fingerprints_with_edits(docs), "text-fingerprints")
    index = marked.groupBy("bits").agg(F.count("*").alias("n"))
    asked = F.col("doc_id") % every == 0
    near = near_fingerprints(index.select("bits"), marked.where(asked).select("bits").distinct(), radius)
    counts = near.join(index, "bits").groupBy("query").agg(F.sum("n").alias("n_near"))
    shown = [F.lower(F.lpad(F.hex(c), 16, "0")) for c in ("bits", "edited_bits")]
    return (marked.join(counts, asked & (F.col("bits") == F.col("query")), "left")
            .select("doc_id", "n_chars", "edited_sha256", shown[0].alias("fingerprint"),
                    shown[1].alias("edited_fingerprint"),
                    likeness(F.col("bits"), F.col("edited_bits")).alias("near_edited"),
                    likeness(F.col("bits"), F.col("next_bits")).alias("near_next"), "n_near"))


def text_fingerprints_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of its edited copy, with near texts counted for every hundredth id."""
    return text_fingerprints(read_table(spark, data_dir, "documents"))
