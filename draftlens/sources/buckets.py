"""State kept in hash buckets, of which each batch rewrites only those that it touches.

A batch writes one new version: a folder that holds the touched buckets whole, each in a folder of
its own. A bucket's current rows are those of the greatest complete version that has it, so a small
batch writes a small part of the state, and an interrupted one changes nothing.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from draftlens.sources import versions as V

BUCKETS = 64


class BucketState:
    """Rows of ``schema`` under ``base``, kept in buckets by ``keys``.

    ``buckets`` counts for a new state; an existing one keeps the number it was made with. A bucket
    should stay small enough to rewrite often: take more buckets for more keys.
    """

    def __init__(self, spark: SparkSession, base: str, schema: StructType, keys: list[str], buckets: int = BUCKETS):
        self.spark, self.schema, self.keys = spark, schema, keys
        kept = [int(name[len("buckets="):]) for name in V.folder_names(spark, base) if re.fullmatch(r"buckets=\d+", name)]
        if len(kept) > 1:
            raise ValueError(f"{base} holds states with different numbers of buckets: {sorted(kept)}")
        self.buckets = kept[0] if kept else buckets
        self.base = f"{base.rstrip('/')}/buckets={self.buckets}"
        self._places: dict[int, list[int]] = {}  # buckets of each complete version, which never change
        self._made: dict[tuple[int, int], str] = {}  # bucket folders that this object wrote

    def touched(self, rows: DataFrame) -> list[int]:
        """The buckets of the keys in ``rows``: at most as many numbers as there are buckets."""
        return sorted(r.bucket for r in rows.select(self._bucket()).distinct().collect())

    def _bucket(self):
        return F.pmod(F.xxhash64(*self.keys), F.lit(self.buckets)).cast("int").alias("bucket")

    def _newest(self, below: int | None) -> dict[int, int]:
        """The version that holds each bucket's current rows."""
        newest = {}
        for version in V.complete_versions(self.spark, self.base):
            if below is None or version < below:
                if version not in self._places:
                    names = V.folder_names(self.spark, V.version_path(self.base, version))
                    self._places[version] = [int(n[len("bucket="):]) for n in names if n.startswith("bucket=")]
                newest.update(dict.fromkeys(self._places[version], version))
        return newest

    def _path(self, version: int, bucket: int) -> str:
        return f"{V.version_path(self.base, version)}/bucket={bucket}"

    def read(self, buckets: list[int] | None = None, below: int | None = None) -> DataFrame:
        """The state, or only the rows of some ``buckets``, as of the versions under ``below``."""
        newest = self._newest(below)
        paths = [self._path(v, b) for b, v in sorted(newest.items()) if buckets is None or b in buckets]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def update(self, version: int, rows: DataFrame, merge: Callable[[DataFrame], DataFrame]) -> None:
        """Write version ``version``: ``merge`` gets the state of the buckets that the keys of ``rows``
        fall into and returns their new state.

        Repeating the last version gives the same state. Bucket folders written by this object are
        removed once no repeat of this or a later version can need them.
        """
        touched = self.touched(rows)
        merged = merge(self.read(touched, below=version)).select(*[f.name for f in self.schema.fields])
        self._places.pop(version, None)
        (
            merged.withColumn("bucket", self._bucket()).repartition("bucket")
            .write.mode("overwrite").partitionBy("bucket").parquet(V.version_path(self.base, version))
        )
        self._made.update({(version, b): self._path(version, b) for b in touched})
        needed = self._newest(below=version)
        for (made, bucket), path in list(self._made.items()):
            if made < needed.get(bucket, 0):
                V.remove_folder(self.spark, path)
                del self._made[made, bucket]
