"""The corpus operators as jobs: each takes a session and the folder of input tables and returns a DataFrame."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from portolan.llm import (
    alignment, fingerprints, near_duplicates as near, packing, passages, pieces, quality_rules, repeated_lines, site_quality,
    token_files, url_filter, word_windows)
from portolan.session import checkpoint_root
from portolan.sources.tables import read_input

URL_RULES = (
    ("net/", "block"),
    ("example.net/en/", "allow"),
    ("example.com/de/", "block"),
    ("org/fr/", "allow"),
)


def tokenizer_file(name: str) -> str:
    """Location of a tokenizer file in the folder that TOKENIZER_DIR names, as a path that Spark reads."""
    folder = os.environ["TOKENIZER_DIR"]
    return f"{folder if '://' in folder else 'file://' + os.path.abspath(folder)}/{name}"


def rule_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Measurements, failed rules and verdict of every document."""
    entries = quality_rules.apply_policy(quality_rules.ledger(read_input(spark, root, "documents")))
    measures = [F.col(f"measures.{m}").alias(m) for m in quality_rules.MEASURES]
    return entries.select(
        "doc_id", *measures[:5], quality_rules.fails("base").alias("base_failed"), "kept", *measures[5:], "failed_bits")


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """The list entry that decides on every page's URL, and its verdict."""
    pages = read_input(spark, root, "pages").select("page_id", "url")
    return url_filter.judge_urls(pages, URL_RULES).select("page_id", "host", "path", "rule", "verdict")


def piece_ids(spark: SparkSession, root: str) -> DataFrame:
    """SentencePiece ids of every document."""
    return pieces.encode_documents(read_input(spark, root, "documents"), tokenizer_file("piece_bpe_32k.model"))


def token_file_contents(spark: SparkSession, root: str) -> DataFrame:
    """Writes compressed token files of all documents to the shared folder and lists what they hold."""
    path = f"{checkpoint_root(spark)}/token-files/{uuid.uuid4().hex}"
    token_files.write_token_files(read_input(spark, root, "documents"), path, tokenizer_file("word_bpe_49k.json"))
    return token_files.read_token_files(spark, path)


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of all documents and of their edited texts; every fiftieth id also counts its look-alikes."""
    return fingerprints.fingerprint_report(read_input(spark, root, "documents"), F.col("doc_id") % 50 == 0)


def packed_pieces(spark: SparkSession, root: str) -> DataFrame:
    """Where every piece of every document lies in training sequences of 4096 tokens."""
    return packing.pack(read_input(spark, root, "documents"), tokenizer_file("word_bpe_49k.json"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document repeats earlier text of 100 bytes or more, and the hash of the rest."""
    found = passages.remove_repeats(read_input(spark, root, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["stop"] - s["start"])
    return found.select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), removed.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def repeated_word_windows(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document repeat 50 words or more of an earlier document, and the hash of the rest."""
    found = word_windows.remove_repeated_windows(read_input(spark, root, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def tokenizer_alignment(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of two tokenizers overlap in every document, and how common these overlaps are in all documents."""
    return alignment.link_statistics(
        read_input(spark, root, "documents"), tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share four fifths of their word pairs; the first of each group is kept."""
    return near.near_duplicates(read_input(spark, root, "documents"), width=2)


def line_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """All documents without the lines that nearly repeat an earlier one."""
    return repeated_lines.drop_repeated_lines(read_input(spark, root, "documents")).select("doc_id", "n_removed_lines", "text")


def site_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document by its text, its source and its language there."""
    good = (F.col("quality") == 1) & (F.col("toxic") == 0)
    labels = read_input(spark, root, "labels").select("doc_id", good.alias("good"))
    return site_quality.judge_documents(read_input(spark, root, "documents"), labels)
