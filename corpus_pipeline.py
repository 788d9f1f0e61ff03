"""Prepare a training corpus: from raw documents to packed token windows.

``STAGES`` lists the steps in order.  Each takes ``(spark, docs, folder)`` and
returns what it keeps; ``folder`` holds further tables, such as quality labels.
``run`` applies them, writing each step's result as Parquet and reading it again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from canopy.llm.common import fold_of, read_table
from canopy.llm.language import fit_languages, keep_known_languages
from canopy.llm.lines import remove_repeated_lines
from canopy.llm.packing import pack_documents
from canopy.llm.quality import document_statistics, fit_quality, keep_good_quality
from canopy.llm.simhash import drop_near_duplicates
from canopy.session import fresh_dir, materialize


def identify_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without letters or without a clear language."""
    return keep_known_languages(docs, fit_languages(docs.where(fold_of("doc_id", 3) != 1)))


def filter_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the classifier takes for junk."""
    labels = read_table(spark, folder, "labels").where(fold_of("doc_id", 5) != 0)
    return keep_good_quality(docs, fit_quality(materialize(document_statistics(docs)), labels))


def remove_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Remove lines that repeat an earlier line of the corpus."""
    return remove_repeated_lines(docs).select(docs.columns)


def remove_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return drop_near_duplicates(docs)


def pack_windows(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut the documents' tokens into pieces and pack these into training windows."""
    return pack_documents(docs)


STAGES = [
    ("language", identify_languages),
    ("quality", filter_quality),
    ("line_dedup", remove_lines),
    ("near_dedup", remove_near_copies),
    ("packing", pack_windows),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Token windows of the corpus in a folder of tables."""
    docs = read_table(spark, folder, "documents")
    out = fresh_dir(spark, "corpus")
    for number, (name, stage) in enumerate(STAGES, 1):
        path = f"{out}/{number}-{name}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
