"""From raw documents to packed training windows.

Each stage works on what the one before it kept. Its result is written to shared storage and read
again, so that a lost executor or a restarted run never repeats earlier stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from draftlens.llm.corpus import read_columns
from draftlens.llm.exact_copies import without_exact_copies
from draftlens.llm.language import documents_in_known_languages
from draftlens.llm.near_copies import without_near_copies
from draftlens.llm.packing import packed_documents
from draftlens.llm.quality import good_documents
from draftlens.sources.tables import shared_dir, table_path


def choose_good(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents unlike those labelled good."""
    return good_documents(docs, read_columns(spark, base_dir, "labels", "doc_id", "quality"))


def keep_known_languages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents in no language that the labelled ones teach."""
    return documents_in_known_languages(docs, docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return without_exact_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return without_near_copies(docs)


def pack(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Pack the remaining documents into training windows."""
    return packed_documents(docs)


STAGES = [
    ("quality", choose_good),
    ("language", keep_known_languages),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("packing", pack),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over ``documents`` of an input folder; returns the packed pieces."""
    docs = spark.read.parquet(table_path(base_dir, "documents"))
    for name, stage in STAGES:
        path = shared_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, base_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
