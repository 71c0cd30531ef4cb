"""The corpus operators, each applied to the whole ``documents`` table.

Every job takes a session and the folder that holds ``documents.parquet`` (and
``labels.parquet``). Tokenizer files are read from the folder that the
environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..tables import read_table
from . import fingerprints, lines, minhash, mixing, ordered_packing, packing, personal_data, quality, substrings, token_files, toxicity
from .scratch import scratch_path


def _documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "documents")


def tokenizer_file(name: str) -> str:
    """The content of a tokenizer file."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def line_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without the runs of lines that stood earlier in the corpus."""
    return lines.without_repeated_lines(_documents(spark, tables_dir))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's group of near copies and whether it is the one kept."""
    return minhash.near_duplicates(_documents(spark, tables_dir))


def token_files_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encodes all documents to token files and reports what is read back."""
    folder = scratch_path(spark, "token-files")
    index = token_files.write_tokens(_documents(spark, tables_dir), folder, tokenizer_file("byte_bpe_50k.json"), end_id=2)
    return token_files.token_report(index)


def personal_data_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in each document."""
    return personal_data.span_report(_documents(spark, tables_dir))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A toxicity score for each document; a fifth of the labels is held out."""
    docs = _documents(spark, tables_dir)
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(5)) == 0
    labels = read_table(spark, tables_dir, "labels").where(~held_out).select("doc_id", "toxic")
    scores = toxicity.toxicity(docs, labels)
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document the mix takes."""
    mixed = mixing.mixed_documents(_documents(spark, tables_dir))
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "copies")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed sequences."""
    model = tokenizer_file("word_bpe_49k.json")
    return packing.packed(packing.pieces(_documents(spark, tables_dir), model, end_id=0))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's measures and whether it passes."""
    report = quality.quality_report(_documents(spark, tables_dir))
    return report.select("doc_id", *quality.COUNTS, "base_failed", "kept")


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of each document and of an edited copy of it."""
    return fingerprints.fingerprint_report(_documents(spark, tables_dir))


def substring_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document without word sequences that repeat."""
    rows = substrings.without_repeats(_documents(spark, tables_dir))
    return rows.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def documents_in_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in sequences that keep their order."""
    return ordered_packing.packed_in_order(_documents(spark, tables_dir), tokenizer_file("byte_bpe_50k.json"), end_id=1)
