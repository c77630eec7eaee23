"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, tables_dir)``, works on all documents that
the stage before kept, and returns documents with the same columns; the last
one returns the packed pieces. Stages are written as Parquet and read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.llm.common import stored
from strata.llm.decontamination import drop_contaminated
from strata.llm.line_filter import drop_site_boilerplate
from strata.llm.near_copies import first_of_each_group
from strata.llm.packing import pack_documents
from strata.llm.quality import keep_good_documents
from strata.llm.queries import tokenizer_path
from strata.sources.tables import read_table


def quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop junk and toxic documents."""
    return keep_good_documents(docs, read_table(spark, tables_dir, "labels"))


def lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop lines that a source repeats on many of its pages."""
    return drop_site_boilerplate(docs).select(*docs.columns)


def near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the first document of each group of near copies."""
    return first_of_each_group(docs)


def decontamination(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold benchmark passages."""
    return drop_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the remaining documents into training sequences."""
    return pack_documents(docs, tokenizer_path("word_bpe_49k.json"))


STAGES = [
    ("quality", quality),
    ("lines", lines),
    ("near_copies", near_copies),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of a tables folder."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), f"corpus-{name}")
    return docs
