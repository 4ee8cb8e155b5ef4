"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

Fingerprints are compared in two steps. The first maps each 64-bit fingerprint to the counts of
set bits in its segments. The sum of the counts' differences never exceeds the number of
differing bits, so near fingerprints are near on the grid of counts. Two grid points at most two
steps apart have a common point at most one step from both: each fingerprint goes to its own
point and the neighbouring ones, and only those that meet another fingerprint somewhere go on.

The second step verifies exactly, in the same way but on single bits: two fingerprints differ in
at most two bits if and only if some value is at most one bit from both. At most 65 fingerprints
share such a value, so no group is large, every group is linked by a star, and pairs within a
group of near copies are never listed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from draftlens.llm.components import connected_components
from draftlens.llm.corpus import (
    keyed_texts, map_batches, one_row_each, read_columns, row_key, shuffle_partitions, text_digest,
)
from draftlens.sources.tables import shared_dir

SHINGLE_WORDS = 3
# Two bits a segment keep unrelated fingerprints apart on the grid even among billions of them.
SEGMENT_BITS = 2
LOW_BITS = 0x5555555555555555  # the low bit of each segment


def simhash(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """The signed 64-bit fingerprint of a whole text.

    A to Z are lower-cased and words end at white space. A bit is set if it is set in over half of
    the XXH64 hashes (seed 42) of all runs of ``words`` words. A shorter text is one run; a text
    without words has fingerprint zero.
    """
    import numpy as np
    from xxhash import xxh64_intdigest

    found = (text or "").encode("utf-8", "replace").lower().split()
    if not found:
        return 0
    runs = map(b" ".join, zip(*(found[i:] for i in range(words)))) if len(found) >= words else [b" ".join(found)]
    counts, n = np.zeros(64, np.int64), 0
    hashes = np.array([xxh64_intdigest(run, 42) for run in runs], "<u8")
    for at in range(0, len(hashes), 1 << 14):  # keeps the unpacked bits of a long text small
        part = hashes[at:at + (1 << 14)]
        counts += np.unpackbits(part.view(np.uint8), bitorder="little").reshape(-1, 64).sum(0, dtype=np.int64)
        n += len(part)
    return int(np.packbits(counts * 2 > n, bitorder="little").view("<i8")[0])


def fingerprints(texts: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """``texts`` with ``bits``, the fingerprint, in place of ``text``."""

    def hash_texts(batches):
        import pyarrow as pa

        for batch in batches:
            bits = [simhash(text, words) for text in batch.column("text").to_pylist()]
            yield batch.drop_columns(["text"]).append_column("bits", pa.array(bits, pa.int64()))

    return map_batches(texts, hash_texts, texts.drop("text").schema.add("bits", "long"))


def _long(bits: int) -> int:
    """64 bits as a signed number."""
    return bits - (1 << 64) if bits >> 63 else bits


def _exploded(df: DataFrame, value: Column, masks: list[int], name: str) -> DataFrame:
    """``bits`` with ``value`` changed by each of ``masks``."""
    return df.select("bits", value.alias("value"), F.explode(F.array(*[F.lit(_long(m)).cast("long") for m in masks])).alias("mask")).select(
        "bits", F.col("value").bitwiseXOR(F.col("mask")).alias(name)
    )


def grid_points(prints: DataFrame) -> DataFrame:
    """Each fingerprint's grid point and the points one step away, as (bits, point).

    A point holds the counts of set bits of 32 segments, in two bits each: the low bit of a count is
    set if one bit of the segment is, the high one if both are. Flipping the low bit or both bits of
    a count moves it by one; results with a count of three are no points.
    """
    low = F.lit(LOW_BITS)
    own, shifted = F.col("bits"), F.shiftrightunsigned("bits", 1)
    counts = own.bitwiseXOR(shifted).bitwiseAND(low).bitwiseOR(F.shiftleft(own.bitwiseAND(shifted).bitwiseAND(low), 1))
    steps = [0] + [flip << at for at in range(0, 64, SEGMENT_BITS) for flip in (1, 3)]
    point = F.col("point")
    return _exploded(prints, counts, steps, "point").filter(
        point.bitwiseAND(F.shiftrightunsigned(point, 1)).bitwiseAND(low) == 0
    )


def near_fingerprints(prints: DataFrame) -> DataFrame:
    """Links (u, v) that join all distinct ``bits`` which differ in at most two bits.

    Not every such pair is listed, but both of its ends are always connected through links, and
    every link is between fingerprints at most two bits apart.
    """
    # A few megabytes become many rows, so they are spread before they are expanded.
    tasks = shuffle_partitions(prints.sparkSession)
    points = grid_points(prints.select("bits").repartition(tasks, F.xxhash64("bits")))
    met = points.groupBy("point").agg(F.min("bits").alias("a"), F.max("bits").alias("b")).filter("a <> b")
    candidates = points.join(met.select("point"), "point", "left_semi").select("bits").distinct()
    flips = [0] + [1 << at for at in range(64)]
    return (
        _exploded(candidates, F.col("bits"), flips, "shared")
        .groupBy("shared").agg(F.collect_set("bits").alias("near"))
        .filter(F.size("near") > 1)
        .select(F.explode("near").alias("u"), F.array_min("near").alias("v"))
        .filter("u <> v").distinct()
    )


def _components(prints: DataFrame, name: Column) -> DataFrame:
    """Each distinct ``bits`` with its component and ``first``, the least ``name`` among its documents."""
    groups = prints.groupBy("bits").agg(F.min(name).alias("first"))
    components = connected_components(near_fingerprints(groups.select("bits")))
    return groups.join(components, groups["bits"] == components["node"], "left").select(
        "bits", "first", F.coalesce("component", "bits").alias("component")
    )


def near_copies(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """One row per document: doc_id, fingerprint (16 hex digits), component_id, the least doc_id of
    all documents it is linked with directly or through others.

    Null, empty and white-space texts share fingerprint zero and are linked like any other. Repeated
    rows are returned as often as they occur. Only doc_id and text are read.
    """
    shared_dir(docs.sparkSession, "near-copies")
    prints = fingerprints(keyed_texts(docs), words).checkpoint()  # sixteen bytes a document
    labelled = _components(prints, F.col("doc_id"))
    names = labelled.groupBy("component").agg(F.min("first").alias("component_id"))
    by_print = labelled.join(names, "component").select("bits", "component_id")
    return prints.join(by_print, "bits").select(
        "doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id"
    )


def without_near_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each component, the one of least doc_id, all its columns kept.

    A row without a doc_id stays only if no other of its component has one.
    """
    shared_dir(docs.sparkSession, "near-copies")
    prints = fingerprints(keyed_texts(docs).withColumn("digest", text_digest())).checkpoint()  # no texts
    name = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "digest")
    first = _components(prints, name).groupBy("component").agg(F.min("first").alias("first")).select("first.*")
    return one_row_each(docs, text_digest(), first.select(row_key(F.col("digest")).alias("key")))


def near_copies_in_corpus(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprints and components of all ``documents``."""
    return near_copies(read_columns(spark, base_dir, "documents", "doc_id", "text"))
