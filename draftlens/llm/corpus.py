"""Reading the text-corpus tables of an input folder."""

from __future__ import annotations

import atexit
import os
import shutil
import tempfile
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

import draftlens
from draftlens.sources.tables import table_path


def read_columns(spark: SparkSession, base_dir: str, table: str, *columns: str) -> DataFrame:
    """Only the named columns of ``<base_dir>/<table>.parquet``."""
    return spark.read.parquet(table_path(base_dir, table)).select(*columns)


def keyed_texts(docs: DataFrame) -> DataFrame:
    """doc_id and text alone, in their types; nothing else crosses into Python."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))


def text_digest() -> Column:
    """SHA-256 of ``text``; null counts as empty."""
    return F.unhex(F.sha2(F.coalesce(F.col("text").cast("string"), F.lit("")), 256))


def row_key(digest: Column) -> Column:
    """What names a row of a documents table: its doc_id, which may be null or repeated, and a digest of its text."""
    return F.struct(F.col("doc_id").cast("long").alias("doc_id"), digest.alias("digest"))


def rows_with_keys(docs: DataFrame, digest: Column, kept: DataFrame) -> DataFrame:
    """``key`` (see ``row_key``) and ``doc``, the whole row, of the rows of ``docs`` whose key is in ``kept``."""
    # The row travels as one value, so that its columns may have any names.
    return docs.select(row_key(digest).alias("key"), F.struct("*").alias("doc")).join(kept, "key", "left_semi")


def one_row_each(docs: DataFrame, digest: Column, kept: DataFrame) -> DataFrame:
    """One row of ``docs`` for each ``key`` of ``kept``, with all its columns.

    Of rows that repeat a doc_id and text, any one stays.
    """
    return rows_with_keys(docs, digest, kept).dropDuplicates(["key"]).select("doc.*")


def shuffle_partitions(spark: SparkSession) -> int:
    """Task count for steps that cost far more per byte than a scan, so that adaptive execution
    does not merge their input by size."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def ship_package(spark: SparkSession) -> None:
    """Send this package to the executors, once per application, for the functions they import."""
    context = spark.sparkContext
    if getattr(context, "_draftlens_shipped", False):
        return
    root = Path(draftlens.__file__).parent.parent
    folder = tempfile.mkdtemp(prefix="draftlens-code-")  # served to the executors until the end
    atexit.register(shutil.rmtree, folder, ignore_errors=True)
    archive = os.path.join(folder, "draftlens-code.zip")
    with zipfile.ZipFile(archive, "w") as out:
        for path in sorted((root / "draftlens").rglob("*.py")):
            out.write(path, path.relative_to(root))
    context.addPyFile(archive)
    context._draftlens_shipped = True


def small_parts(batches: Iterator[pa.RecordBatch], rows: int = 256) -> Iterator[pa.RecordBatch]:
    """The rows of Arrow batches, few at a time: as Python objects, texts and their words take many times the space.

    Memory that a batch needed goes back to the system, as workers wait for further tasks beside running ones.
    """
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)
        del batch
        pa.default_memory_pool().release_unused()


def map_batches(df: DataFrame, function: Callable, schema: StructType | str) -> DataFrame:
    """``df.mapInArrow`` with a function that uses this package's modules."""
    ship_package(df.sparkSession)
    return df.mapInArrow(function, schema)
