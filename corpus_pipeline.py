"""From raw documents to packed training sequences.

Each stage works on what the one before kept: quality rules, removal of repeated
lines, near duplicates, mixing of the sources, packing. All stages but the last
return the columns of ``documents``; the last returns the place of every piece.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stagecraft.llm import jobs, lines, minhash, mixing, packing, quality
from stagecraft.llm.scratch import stored
from stagecraft.tables import read_table


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that pass the quality rules."""
    return quality.good_documents(docs)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without lines that stood in an earlier document."""
    return lines.without_repeated_lines(docs).select(*docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return minhash.without_near_duplicates(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixing.mix(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every document in sequences of equal length."""
    return packing.packed(packing.pieces(docs, jobs.tokenizer_file("word_bpe_49k.json"), end_id=0))


STAGES = [
    ("quality rules", good_quality),
    ("line dedup", without_repeated_lines),
    ("near duplicates", without_near_duplicates),
    ("source mix", mixed_sources),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table; each result is written as Parquet
    and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
