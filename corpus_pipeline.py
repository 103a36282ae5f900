"""From raw documents to packed training sequences, one staged table after another.

Documents without a clear language go first, then those of poor quality; of each
group of near copies one stays; the rest is packed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratewise.llm.common import stage
from ratewise.llm.language import fit_language_model, settle_languages
from ratewise.llm.near_copies import drop_near_copies
from ratewise.llm.pattern_packing import pack_documents
from ratewise.llm.quality_rules import clean_documents
from ratewise.session import bound_batches
from ratewise.sources.tables import read_table


def identify(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fill in missing languages and drop documents whose language cannot be told."""
    bound_batches(spark)
    return settle_languages(docs, fit_language_model(docs))


def clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove failing lines, and documents that fail as a whole."""
    return clean_documents(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return drop_near_copies(docs, shingle_words=4, most_bits=4)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every document in 2,048-token sequences."""
    return pack_documents(docs)


STAGES = [
    ("language ID", identify),
    ("quality rules", clean),
    ("near duplicates", deduplicate),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each reads the table that the one before it wrote."""
    docs = read_table(spark, sf_dir, "documents")
    for name, step in STAGES[:-1]:
        docs = stage(spark, step(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
