"""The corpus jobs over a tables folder, with their production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from strata.llm.decontamination import find_benchmark_passages
from strata.llm.line_filter import drop_site_boilerplate
from strata.llm.language_model import score_texts
from strata.llm.near_copies import near_copies
from strata.llm.packing import pack_documents
from strata.llm.quality import classify_quality
from strata.llm.repeated_passages import drop_repeated_passages
from strata.llm.secrets import scan_versions, secret_digest
from strata.llm.token_alignment import align_tokens
from strata.llm.token_counts import count_tokens
from strata.llm.vector_copies import vector_copies
from strata.sources.storage import run_folder
from strata.sources.tables import read_table


def tokenizer_path(name: str) -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of each document, and whether it is kept."""
    return classify_quality(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))


def document_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that are copies or near copies of each other."""
    return near_copies(read_table(spark, tables_dir, "documents"))


def documents_without_boilerplate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without the lines that their source repeats on many pages."""
    return drop_site_boilerplate(read_table(spark, tables_dir, "documents"))


def document_benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages found in each document."""
    return find_benchmark_passages(
        read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark")
    )


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of each document."""
    return count_tokens(read_table(spark, tables_dir, "documents"), tokenizer_path("piece_bpe_32k.model"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into training sequences of 4096 tokens."""
    return pack_documents(read_table(spark, tables_dir, "documents"), tokenizer_path("word_bpe_49k.json"))


def embedding_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Embedding vectors that are near copies of each other."""
    return vector_copies(read_table(spark, tables_dir, "embeddings"))


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of each document under a model of the corpus."""
    return score_texts(read_table(spark, tables_dir, "documents"))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document is left without passages that occur elsewhere."""
    return drop_repeated_passages(read_table(spark, tables_dir, "documents")).drop("kept")


def document_secrets(spark: SparkSession, tables_dir: str, ledger: str | None = None) -> DataFrame:
    """Passwords, access keys and long hexadecimal tokens in each document.

    Pass the ``ledger`` folder of earlier runs to scan only texts that are new.
    """
    docs = read_table(spark, tables_dir, "documents")
    return secret_digest(scan_versions(docs, ledger or run_folder(spark, "secret-ledger"), keys=["doc_id"]))


def document_token_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How a byte-level and a piece vocabulary cut each document, and how usual their links are."""
    vocabularies = tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model")
    return align_tokens(read_table(spark, tables_dir, "documents"), *vocabularies)
