"""Token ids of documents in shards of raw little-endian payload, with constant-time keyed access.

A written folder is a Parquet table with one row per shard, in ascending document order:

- ``part``, ``shard``: the writing task and the shard's number in it; ``first_id``, ``last_id``;
- ``part_start``: ids that the task wrote before this shard; ``n_ids``: ids in this shard;
- ``payload``: the ids, four bytes each; ``keys``: the document ids in payload order;
- a minimal perfect hash of the keys (``level_words``, ``bits``, ``ranks``) to slots, and by slot
  the key's fingerprint, offset in the shard and number of ids.

Parquet lets any Spark reader open the files in any store, and prune shards by id range.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from draftlens.llm.corpus import keyed_texts, map_batches, read_columns, shuffle_partitions
from draftlens.llm.key_index import KeyIndex, fingerprints
from draftlens.llm.word_tokens import encoder, tokenizer_file
from draftlens.sources.tables import shared_dir

SHARD_IDS = 1 << 18
SHARD_SCHEMA = (
    "part int, shard int, first_id long, last_id long, part_start long, n_ids long, "
    "payload binary, keys binary, level_words binary, bits binary, ranks binary, "
    "prints binary, offsets binary, lengths binary"
)


def _shard(part: int, number: int, start: int, keys: list[int], ids: list[bytes]) -> dict:
    key = np.array(keys, "<i8")
    lengths = np.array([len(x) // 4 for x in ids], "<u4")
    offsets = (np.cumsum(lengths, dtype="<u8") - lengths).astype("<u8")
    index = KeyIndex.build(key)
    order = np.empty(len(key), np.int64)
    order[index.slots(key)] = np.arange(len(key))
    return {
        "part": part, "shard": number, "first_id": keys[0], "last_id": keys[-1],
        "part_start": start, "n_ids": int(lengths.sum()),
        "payload": b"".join(ids), "keys": key.tobytes(),
        "level_words": index.level_words.tobytes(), "bits": index.bits.tobytes(),
        "ranks": index.ranks.tobytes(), "prints": fingerprints(key)[order].tobytes(),
        "offsets": offsets[order].tobytes(), "lengths": lengths[order].tobytes(),
    }


def write_token_shards(
    docs: DataFrame, path: str, tokenizer: str, end_id: int, shard_ids: int = SHARD_IDS
) -> None:
    """Encode every whole text, append ``end_id`` and write the shards to the new folder ``path``.

    Null text counts as empty. Rows without a doc_id have no key and are left out; of rows that
    share one, the greatest text is kept. A shard closes at ``shard_ids`` ids, so a longer
    document has a shard of its own. Other columns are ignored.
    """
    end = np.array([end_id], "<u4").tobytes()

    def encode(batches):
        import pyarrow as pa
        from pyspark import TaskContext

        part, number, start, last = TaskContext.get().partitionId(), 0, 0, None
        keys, ids, size = [], [], 0
        schema = pa.schema([
            (name, {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary()}[kind])
            for name, kind in (field.split() for field in SHARD_SCHEMA.split(", "))
        ])
        for batch in batches:
            batch_ids = encoder(tokenizer).encode(batch.column("text").to_pylist())
            for key, own in zip(batch.column("doc_id").to_pylist(), batch_ids):
                if key == last:
                    continue
                last = key
                keys.append(key)
                ids.append(own + end)
                size += len(own) // 4 + 1
                if size >= shard_ids:
                    yield pa.RecordBatch.from_pylist([_shard(part, number, start, keys, ids)], schema)
                    keys, ids, size, number, start = [], [], 0, number + 1, start + size
        if keys:
            yield pa.RecordBatch.from_pylist([_shard(part, number, start, keys, ids)], schema)

    ordered = (
        keyed_texts(docs).filter(F.col("doc_id").isNotNull())
        .repartitionByRange(shuffle_partitions(docs.sparkSession), "doc_id")
        .sortWithinPartitions("doc_id", F.col("text").desc())
    )
    map_batches(ordered, encode, SHARD_SCHEMA).write.parquet(path)


def _found(row: dict, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which ``keys`` a shard row holds, and those keys' offsets and lengths, through its index."""
    index = KeyIndex(*(np.frombuffer(row[name], kind) for name, kind in
                       (("level_words", "<u4"), ("bits", "<u8"), ("ranks", "<u4"))))
    slots = index.slots(keys)
    known = slots >= 0
    known[known] = np.frombuffer(row["prints"], "<u4")[slots[known]] == fingerprints(keys[known])
    slots = slots[known]
    return known, np.frombuffer(row["offsets"], "<u8")[slots], np.frombuffer(row["lengths"], "<u4")[slots]


def read_documents(spark: SparkSession, path: str, doc_ids: list[int] | None = None) -> DataFrame:
    """Documents of a written folder: doc_id, part, part_start (ids before it in its part), ids.

    ``ids`` is the raw payload slice. With ``doc_ids`` only shards whose id range can hold one of
    them are read. Every document is reached through its shard's hash index.
    """
    shards = spark.read.parquet(path)
    if doc_ids is not None:
        wanted = F.lit(False)
        for key in doc_ids:
            wanted = wanted | ((F.col("first_id") <= key) & (F.col("last_id") >= key))
        shards = shards.filter(wanted)

    def read(batches):
        import pyarrow as pa

        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i].as_py() for name in batch.schema.names}
                keys = np.array(doc_ids, "<i8") if doc_ids is not None else np.frombuffer(row["keys"], "<i8")
                known, offsets, lengths = _found(row, keys)
                payload = memoryview(row["payload"])
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(keys[known]),
                        pa.array([row["part"]] * len(offsets), pa.int32()),
                        pa.array(row["part_start"] + offsets.astype(np.int64)),
                        pa.array([bytes(payload[4 * o:4 * (o + n)])
                                  for o, n in zip(offsets.tolist(), lengths.tolist())], pa.binary()),
                    ],
                    names=["doc_id", "part", "part_start", "ids"],
                )

    return map_batches(shards, read, "doc_id long, part int, part_start long, ids binary")


def document_starts(spark: SparkSession, path: str) -> DataFrame:
    """Every stored document: doc_id, start (ids of all documents before it), n_tokens, ids_crc32.

    Only one running total per writing task is ordered globally; its table has as many rows as
    the write had tasks, whatever the size of the corpus.
    """
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (
        spark.read.parquet(path).groupBy("part").agg(F.sum("n_ids").alias("n"))
        .select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("base"))
    )
    # crc32() reads the payload slice in the JVM, as unsigned 32 bits.
    return (
        read_documents(spark, path)
        .join(F.broadcast(parts), "part")
        .select(
            "doc_id",
            (F.col("base") + F.col("part_start")).alias("start"),
            (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
            F.crc32("ids").alias("ids_crc32"),
        )
    )


def token_id_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the token ids of all ``documents`` in shards, and report each from the files."""
    path = shared_dir(spark, "token-shards")
    docs = read_columns(spark, base_dir, "documents", "doc_id", "text")
    write_token_shards(docs, path, tokenizer_file("word_bpe_49k.json"), end_id=1)
    return document_starts(spark, path)
