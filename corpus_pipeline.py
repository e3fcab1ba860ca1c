"""From raw documents to packed training sequences: each stage works on what the one before it kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portolan.llm import near_duplicates, packing, passages, quality_rules, repeated_lines
from portolan.llm.queries import tokenizer_file
from portolan.llm.stored import stored
from portolan.sources.tables import read_input


def _with_words(before: DataFrame, after: DataFrame) -> DataFrame:
    """Shortened documents that still hold words, with the columns of ``before`` and their new lengths."""
    left = after.where(F.rlike("text", F.lit(r"[^\x20\x09-\x0D]")))
    if "n_chars" in before.columns:
        left = left.withColumn("n_chars", F.length("text").cast("long"))
    return left.select(before.columns)


def good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that no quality rule rejects."""
    return quality_rules.keep_good(docs)


def new_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without lines that nearly repeat an earlier line."""
    return _with_words(docs, repeated_lines.drop_repeated_lines(docs))


def distinct_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near-duplicates (five-word shingles, four fifths in common)."""
    return near_duplicates.keep_one_of_each(docs)


def new_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without passages of 100 bytes or more that appeared earlier."""
    return _with_words(docs, passages.cut_repeats(docs))


def training_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 4096 tokens."""
    return packing.pack(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality rules", good_documents),
    ("line dedup", new_lines),
    ("near-duplicates", distinct_documents),
    ("repeated passages", new_passages),
    ("packing", training_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents in ``root``; each stage's result is written and read again."""
    docs = read_input(spark, root, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, root))
    return docs
