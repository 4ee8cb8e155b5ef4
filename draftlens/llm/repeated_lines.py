"""Removing lines that many documents share, such as menus, notices and licence texts.

One pass reduces each document to 96-bit hashes of its long lines. Lines found in enough documents
are indexed in shards: a minimal perfect hash gives each line a slot, and arrays hold by slot a
fingerprint, the number of documents and the last document with the line. Hashes of documents are
then sent to the shard that may know them and looked up there; lines themselves are never shuffled
or joined. Only documents that lose lines are read again.

A line that makes up more than one in ``COMMON_SHARE`` of all occurrences would overload its shard.
There are fewer than ``COMMON_SHARE`` such lines whatever the size of the corpus, so every task gets
them all and finds them in place.
"""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from draftlens.llm.corpus import keyed_texts, map_batches, read_columns, row_key, shuffle_partitions, text_digest
from draftlens.llm.key_index import KeyIndex, fingerprints
from draftlens.sources.tables import shared_dir

MIN_CHARS, MIN_DOCUMENTS = 20, 3
COMMON_SHARE = 2000
SHARD_LINES = 1 << 16
WHITE = b" \t\n\x0b\x0c\r"

INDEX_COLUMNS = "seed long, level_words binary, bits binary, ranks binary, prints binary, counts binary, holders binary"


def line_hashes(text: str | None, min_chars: int = MIN_CHARS) -> tuple[int, list[tuple[int, int, int]]]:
    """The number of lines of a text, and (position, 64-bit hash, 32 more bits) of each long one.

    White space around a line and the case of A to Z make no difference.
    """
    from xxhash import xxh3_128_intdigest

    lines, found = (text or "").encode("utf-8", "replace").lower().split(b"\n"), []
    for at, line in enumerate(lines):
        key = line.strip(WHITE)
        # A code point has one to four bytes.
        if len(key) >= min_chars and (len(key) >= 4 * min_chars or len(key.decode()) >= min_chars):
            digest = xxh3_128_intdigest(key)
            found.append((at, digest >> 64, digest & 0xFFFFFFFF))
    return len(lines), found


def hashed_documents(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """doc_id, digest (SHA-256 of the text), n_lines and the hashes of the long lines of every row."""

    def hash_lines(batches):
        import pyarrow as pa

        for batch in batches:
            hashed = [line_hashes(text, min_chars) for text in batch.column("text").to_pylist()]
            ends = np.cumsum([0, *(len(found) for _, found in hashed)])
            rows = [row for _, found in hashed for row in found]
            columns = zip(*rows) if rows else ([], [], [])
            at, line, rest = (np.array(c, np.uint64) for c in columns)
            lines = pa.StructArray.from_arrays(
                [pa.array(at.astype(np.int32)), pa.array(line.view(np.int64)), pa.array(rest.astype(np.uint32).view(np.int32))],
                names=["at", "line", "rest"],
            )
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("digest"), pa.array([n for n, _ in hashed], pa.int64()),
                 pa.ListArray.from_arrays(pa.array(ends, pa.int32()), lines)],
                names=["doc_id", "digest", "n_lines", "lines"],
            )

    return map_batches(
        keyed_texts(docs).withColumn("digest", text_digest()), hash_lines,
        "doc_id long, digest binary, n_lines long, lines array<struct<at: int, line: long, rest: int>>",
    )


def _index_keys(line: np.ndarray, rest: np.ndarray, seed: int) -> np.ndarray:
    """One 64-bit key from the 96 bits of each line."""
    with np.errstate(over="ignore"):
        return line + (rest.astype(np.int64) + seed) * np.int64(0x2545F4914F6CDD1D)


def index_lines(line: np.ndarray, rest: np.ndarray, counts: np.ndarray, holders: np.ndarray) -> dict:
    """One shard: arrays by slot for distinct lines. The seed is the first that keeps their keys apart."""
    seed, keys = 0, _index_keys(line, rest, 0)
    while len(np.unique(keys)) < len(keys):
        seed += 1
        keys = _index_keys(line, rest, seed)
    index = KeyIndex.build(keys)
    order = np.empty(len(keys), np.int64)
    order[index.slots(keys)] = np.arange(len(keys))
    return {
        "seed": seed, "level_words": index.level_words.tobytes(), "bits": index.bits.tobytes(),
        "ranks": index.ranks.tobytes(), "prints": _prints(line, rest)[order].tobytes(),
        "counts": counts[order].astype("<i8").tobytes(), "holders": holders[order].astype("<i8").tobytes(),
    }


def _prints(line: np.ndarray, rest: np.ndarray) -> np.ndarray:
    """64 bits that tell a slot's line from lines that were never indexed."""
    return fingerprints(line).astype("<u8") << np.uint64(32) | rest.view(np.uint32).astype("<u8")


class LineShard:
    """A stored shard, ready for look-ups."""

    def __init__(self, row: dict):
        self.seed = row["seed"]
        self.index = KeyIndex(*(np.frombuffer(row[name], kind) for name, kind in
                                (("level_words", "<u4"), ("bits", "<u8"), ("ranks", "<u4"))))
        self.prints = np.frombuffer(row["prints"], "<u8")
        self.counts, self.holders = (np.frombuffer(row[name], "<i8") for name in ("counts", "holders"))

    def find(self, line: np.ndarray, rest: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Which lines the shard holds, and those lines' document counts and last documents."""
        slots = self.index.slots(_index_keys(line, rest, self.seed))
        known = slots >= 0
        known[known] = self.prints[slots[known]] == _prints(line, rest)[known]
        return known, self.counts[slots[known]], self.holders[slots[known]]


def line_index(lines: DataFrame, shards: int) -> DataFrame:
    """Shards (``shard`` and INDEX_COLUMNS) of a table of lines: line, rest, n_docs, holder."""

    def build(batches):
        import pyarrow as pa

        def finished(parts):
            columns = [np.concatenate(c) for c in zip(*parts)]
            return {"shard": int(columns[0][0])} | index_lines(*columns[1:])

        schema = pa.schema([("shard", pa.int32()), ("seed", pa.int64())] + [
            (field.split()[0], pa.binary()) for field in INDEX_COLUMNS.split(", ")[1:]
        ])
        parts = []
        for batch in batches:  # sorted by shard
            columns = [batch.column(c).to_numpy() for c in ("shard", "line", "rest", "n_docs", "holder")]
            for part in zip(*(np.split(c, np.flatnonzero(np.diff(columns[0])) + 1) for c in columns)):
                if parts and len(part[0]) and parts[0][0][0] != part[0][0]:
                    yield pa.RecordBatch.from_pylist([finished(parts)], schema)
                    parts = []
                if len(part[0]):
                    parts.append(part)
        if parts:
            yield pa.RecordBatch.from_pylist([finished(parts)], schema)

    keyed = lines.select(_shard_of(shards), "line", "rest", "n_docs", "holder")
    return map_batches(
        keyed.repartition(shuffle_partitions(lines.sparkSession), "shard").sortWithinPartitions("shard"),
        build, f"shard int, {INDEX_COLUMNS}",
    )


def _shard_of(shards: int):
    return F.pmod("line", F.lit(shards)).cast("int").alias("shard")


def look_up(occurrences: DataFrame, index: DataFrame, shards: int) -> DataFrame:
    """Of ``occurrences`` (row, at, doc_id, line, rest), those that the index holds: row, at, doc_id, n_docs, holder.

    Each shard's arrays arrive before the hashes to look up in them, so that a task holds one shard
    at a time and any number of hashes can follow.
    """

    def find(batches):
        import pyarrow as pa

        number, shard = None, None
        for batch in batches:
            numbers = batch.column("shard").to_numpy()
            stored = np.flatnonzero(batch.column("bits").is_valid().to_numpy(zero_copy_only=False))
            cuts = np.unique(np.concatenate([[0], np.flatnonzero(np.diff(numbers)) + 1, stored, stored + 1, [len(numbers)]]))
            for start, end in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
                part = batch.slice(start, end - start)
                if part.column("bits")[0].is_valid:
                    number, shard = numbers[start], LineShard(part.to_pylist()[0])
                elif number == numbers[start]:
                    known, counts, holders = shard.find(part.column("line").to_numpy(), part.column("rest").to_numpy())
                    part = part.select(["row", "at", "doc_id"]).filter(pa.array(known))
                    yield part.append_column("n_docs", pa.array(counts)).append_column("holder", pa.array(holders))

    sent = occurrences.select(_shard_of(shards), "row", "at", "doc_id", "line", "rest")
    return map_batches(
        index.unionByName(sent, allowMissingColumns=True)
        .repartition(shuffle_partitions(index.sparkSession), "shard")
        .sortWithinPartitions("shard", F.col("bits").isNull()),
        find, "row long, at int, doc_id long, n_docs long, holder long",
    )


def without_lines(texts: DataFrame) -> DataFrame:
    """``texts`` (doc_id, text, n_lines, dropped: positions of lines) with the text of the other lines."""

    def cut(batches):
        import pyarrow as pa

        for batch in batches:
            kept = []
            for text, dropped in zip(batch.column("text").to_pylist(), batch.column("dropped")):
                gone = set(dropped.values.to_numpy().tolist())
                kept.append("\n".join(line for at, line in enumerate(text.split("\n")) if at not in gone))
            yield batch.set_column(batch.schema.get_field_index("text"), "text", pa.array(kept, pa.string()))

    return map_batches(texts, cut, texts.schema)


def repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS) -> tuple[DataFrame, DataFrame]:
    """Two tables: documents that keep all lines (doc_id, digest, n_lines), and the positions of
    the lines that the others lose (doc_id, digest, n_lines, dropped).

    A line of at least ``min_chars`` characters found in ``min_documents`` documents is lost by all
    but the one of greatest doc_id. Rows that share a doc_id are one document. Rows without one
    don't count as documents, but lose their repeated lines. Null text is one empty line.
    """
    spark = docs.sparkSession
    shared_dir(spark, "repeated-lines")
    hashed = hashed_documents(docs, min_chars).withColumn("row", F.monotonically_increasing_id()).checkpoint()
    occurrences = hashed.select("row", "doc_id", F.inline("lines"))
    repeated = (
        occurrences.groupBy("line", "rest")
        .agg(F.count_distinct("doc_id").alias("n_docs"), F.max("doc_id").alias("holder"), F.count("*").alias("n"))
        .filter(F.col("n_docs") >= min_documents).checkpoint()
    )
    total, n_repeated = hashed.agg(F.sum(F.size("lines"))).first()[0] or 0, repeated.count()
    is_common = F.col("n") * COMMON_SHARE > total
    common = F.broadcast(repeated.filter(is_common))  # fewer than COMMON_SHARE rows
    shards = n_repeated // SHARD_LINES + 1
    found = look_up(
        occurrences.join(common, ["line", "rest"], "left_anti"),
        line_index(repeated.filter(~is_common), shards), shards,
    ).unionByName(occurrences.join(common, ["line", "rest"]).select("row", "at", "doc_id", "n_docs", "holder"))
    dropped = (
        found.filter(~F.col("doc_id").eqNullSafe(F.col("holder")))
        .groupBy("row").agg(F.collect_list("at").alias("dropped"))
    )
    marked = hashed.drop("lines").join(dropped, "row", "left").drop("row").checkpoint()
    return marked.filter("dropped is null").drop("dropped"), marked.filter("dropped is not null")


def without_repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """The documents that lose lines by the rule of ``repeated_lines``: doc_id, text (what is left),
    n_lines and dropped, the positions of the lost lines. Rows come back as often as they occur."""
    _, changed = repeated_lines(docs, min_chars, min_documents)
    return _changed_texts(docs, changed)


def _changed_texts(docs: DataFrame, changed: DataFrame) -> DataFrame:
    losses = changed.select(row_key(F.col("digest")).alias("key"), "n_lines", "dropped").dropDuplicates(["key"])
    texts = keyed_texts(docs).select(row_key(text_digest()).alias("key"), "text")
    return without_lines(texts.join(losses, "key").select("key.doc_id", "text", "n_lines", "dropped"))


def documents_without_repeated_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """For all ``documents``: how many lines each has and loses, and a digest of what it keeps."""
    docs = read_columns(spark, base_dir, "documents", "doc_id", "text")
    same, changed = repeated_lines(docs)
    return same.select(
        "doc_id", "n_lines", F.lit(0).cast("long").alias("n_dropped"), F.lower(F.hex("digest")).alias("kept_sha256")
    ).unionByName(_changed_texts(docs, changed).select(
        "doc_id", "n_lines", F.size("dropped").cast("long").alias("n_dropped"), F.sha2("text", 256).alias("kept_sha256")
    ))
