"""Numbered table versions: write a new folder per version, read the greatest complete one.

A version counts as complete once Spark's committer has written its ``_SUCCESS``
marker, which happens only after every task's rows are committed. An interrupted
write leaves no marker, so readers keep using the previous version.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

MARKER = "_SUCCESS"
PREFIX = "version="


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p, jvm


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders in ``path``; none if it does not exist."""
    fs, root, _ = _fs(spark, path)
    return [s.getPath().getName() for s in fs.listStatus(root) if s.isDirectory()] if fs.exists(root) else []


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller itself wrote."""
    fs, folder, _ = _fs(spark, path)
    fs.delete(folder, True)


def complete_versions(spark: SparkSession, base: str, complete: bool = True) -> list[int]:
    """Numbers of the complete versions under ``base`` (a handful of folder names, not data).

    With ``complete`` false, those of interrupted writes too.
    """
    fs, root, jvm = _fs(spark, base)
    if not fs.exists(root):
        return []
    out = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(PREFIX):
            marker = jvm.org.apache.hadoop.fs.Path(status.getPath(), MARKER)
            if not complete or fs.exists(marker):
                try:
                    out.append(int(name[len(PREFIX):]))
                except ValueError:
                    continue
    return sorted(out)


def latest_version(spark: SparkSession, base: str, below: int | None = None) -> int | None:
    """Greatest complete version (only those under ``below`` when given)."""
    versions = [v for v in complete_versions(spark, base) if below is None or v < below]
    return versions[-1] if versions else None


def version_path(base: str, version: int) -> str:
    return f"{base.rstrip('/')}/{PREFIX}{version}"


def write_version(df: DataFrame, base: str, version: int) -> str:
    """Write ``df`` as the given version (overwriting an incomplete or replayed copy of it)."""
    path = version_path(base, version)
    df.write.mode("overwrite").parquet(path)
    return path


def write_next_version(spark: SparkSession, df: DataFrame, base: str) -> int:
    """Write ``df`` as one above the greatest complete version; returns its number."""
    current = latest_version(spark, base)
    version = 1 if current is None else current + 1
    write_version(df, base, version)
    return version


def read_latest(spark: SparkSession, base: str, schema=None, below: int | None = None) -> DataFrame | None:
    version = latest_version(spark, base, below)
    if version is None:
        return None
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(version_path(base, version))


def saved_once(spark: SparkSession, base: str, make: Callable[[], DataFrame], schema: StructType | None = None,
               partition_by: Sequence[str] = ()) -> DataFrame:
    """The result saved under ``base``; ``make`` is called and its result written only when none is.

    What an interrupted write left behind stays where it is, and the next write takes a new number.
    A partitioned result that may be empty needs its ``schema``.
    """
    version = latest_version(spark, base)
    if version is None:
        version = 1 + max(complete_versions(spark, base, complete=False), default=0)
        make().write.partitionBy(*partition_by).parquet(version_path(base, version))
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(version_path(base, version))
