"""Approximate nearest neighbours by cross-polytope hashing.

A pseudo-rotation, three rounds of random signs and a fast Hadamard transform, turns each unit vector;
its bucket is the signed axis nearest to the result. Every table has a rotation of its own. A query
looks into the buckets of its nearest axes in each table, and all vectors found there are ranked by
exact distance.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from draftlens.llm.corpus import map_batches, read_columns, shuffle_partitions
from draftlens.sources.tables import shared_dir

TABLES = 8
PROBES = 20  # buckets a query visits in each table
BLOCK_ROWS = 20_000  # a fuller bucket is searched in several tasks


def _hadamard(x: np.ndarray) -> np.ndarray:
    """The fast Walsh-Hadamard transform of each row, kept at its length."""
    rows, n = x.shape
    half = 1
    while half < n:
        x = x.reshape(rows, -1, 2, half)
        x = np.stack([x[:, :, 0] + x[:, :, 1], x[:, :, 0] - x[:, :, 1]], 2).reshape(rows, n)
        half *= 2
    return x / np.sqrt(n)


def nearest_axes(vectors: np.ndarray, table: int, probes: int) -> np.ndarray:
    """For each row the ``probes`` nearest signed axes after the table's rotation, nearest first."""
    width = 1 << max(vectors.shape[1] - 1, 1).bit_length()
    x = np.zeros((len(vectors), width))
    x[:, :vectors.shape[1]] = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    for signs in np.random.default_rng(table).choice([-1.0, 1.0], (3, width)):
        x = _hadamard(x * signs)
    return np.argsort(-np.concatenate([x, -x], 1), axis=1, kind="stable")[:, :probes]


def _matrix(column) -> np.ndarray:
    """An Arrow list column of equal lengths as a matrix of doubles."""
    flat = column.flatten().to_numpy(zero_copy_only=False) if len(column) else np.zeros(0)
    return flat.astype(np.float64).reshape(len(column), -1)


def _hashed(vectors: DataFrame, tables: int, probes: int) -> DataFrame:
    """A row for each vector, table and probed bucket."""

    def hash_rows(batches):
        import pyarrow as pa

        for batch in batches:
            if not batch.num_rows:
                continue
            matrix = _matrix(batch.column("embedding"))
            for table in range(tables):
                axes = nearest_axes(matrix, table, probes)
                rows = pa.array(np.repeat(np.arange(len(matrix)), axes.shape[1]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(table * 65536 + axes.ravel()), batch.column("vec_id").take(rows), batch.column("embedding").take(rows)],
                    names=["bucket", "vec_id", "embedding"],
                )

    return map_batches(vectors, hash_rows, "bucket long, vec_id long, embedding array<float>")


def nearest_in_block(query_ids, queries, ids, vectors, k: int):
    """Exact (query, rank, vector, distance) lists of the ``k`` nearest rows to each query.

    A query's own id is left out; equal distances go to smaller ids. Of equal vectors only the
    k + 1 with the smallest ids can count, so the others are set aside first.
    """
    order = np.argsort(ids, kind="stable")
    ids, vectors = ids[order], vectors[order]
    _, group = np.unique(vectors, axis=0, return_inverse=True)
    by_group = np.argsort(group, kind="stable")
    sizes = np.bincount(group)
    place = np.arange(len(ids)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    left = np.sort(by_group[place <= k])
    ids, vectors = ids[left], vectors[left]
    squares = (vectors ** 2).sum(1)
    out: tuple[list, list, list] = ([], [], [])
    for query_id, query in zip(query_ids, queries):
        rough = squares - 2 * (vectors @ query)
        margin = 1e-9 * (squares.max() + query @ query + 1)  # above any rounding in ``rough``
        near = np.arange(len(ids))
        if len(ids) > k + 1:
            near = np.flatnonzero(rough <= np.partition(rough, k)[k] + margin)
        near = near[ids[near] != query_id]
        exact = np.sqrt(((vectors[near] - query) ** 2).sum(1))
        best = np.lexsort((ids[near], exact))[:k]
        out[0].extend([query_id] * len(best))
        out[1].extend(ids[near][best].tolist())
        out[2].extend(exact[best].tolist())
    return out


def _search(index: DataFrame, sizes: DataFrame, probes: DataFrame, k: int) -> DataFrame:
    """The ``k`` nearest vectors of each query over the buckets in ``probes``."""

    def rank(queries, vectors):
        import pyarrow as pa

        found = ([], [], [])
        if queries.num_rows and vectors.num_rows:
            found = nearest_in_block(
                queries["vec_id"].to_numpy(), _matrix(queries["embedding"].combine_chunks()),
                vectors["vec_id"].to_numpy(), _matrix(vectors["embedding"].combine_chunks()), k,
            )
        kinds = (pa.int64(), pa.int64(), pa.float64())
        return pa.table([pa.array(x, t) for x, t in zip(found, kinds)], names=["query_id", "vec_id", "score"])

    blocks = F.ceil(F.col("rows") / BLOCK_ROWS)
    stored = index.join(F.broadcast(sizes), "bucket").withColumn("block", F.pmod(F.xxhash64("vec_id"), blocks)).drop("rows")
    asked = probes.join(F.broadcast(sizes), "bucket").withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1))).drop("rows")
    found = asked.groupBy("bucket", "block").cogroup(stored.groupBy("bucket", "block")).applyInArrow(
        rank, "query_id long, vec_id long, score double"
    ).distinct()
    best = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_neighbours(
    vectors: DataFrame, is_query: F.Column, k: int = 10, tables: int = TABLES, probes: int = PROBES
) -> DataFrame:
    """query_id, rank, vec_id, score (Euclidean distance) of the ``k`` nearest found to each query.

    ``vectors`` has vec_id and embedding; ``is_query`` picks the queries among its rows. Vectors that
    are null, zero, of another length than most, or hold a null or non-finite component take
    no part, nor do rows without an id; of repeated ids one is kept. A query whose buckets hold fewer
    than ``k`` vectors is compared with all, so small tables give whole results.
    """
    shared_dir(vectors.sparkSession, "nearest")
    usable = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<float>").alias("embedding")).filter(
        F.col("vec_id").isNotNull()
        & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists("embedding", lambda x: x != 0)
    )
    common = usable.groupBy(F.size("embedding").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    width = common["width"] if common else 0
    usable = usable.filter(F.size("embedding") == width).dropDuplicates(["vec_id"])
    # Hashing costs far more than reading, so the rows are spread evenly first.
    usable = usable.repartition(shuffle_partitions(vectors.sparkSession), "vec_id")
    index = _hashed(usable, tables, 1)
    sizes = index.groupBy("bucket").agg(F.count("*").alias("rows")).checkpoint()  # a row per table and axis
    queries = usable.filter(is_query)
    found = _search(index, sizes, _hashed(queries, tables, probes), k).checkpoint()
    full = found.filter(F.col("rank") == k).select(F.col("query_id").alias("vec_id"))
    short = queries.join(full, "vec_id", "left_anti")
    if short.isEmpty():
        return found
    # Each vector lies in just one bucket of the first table: its buckets together hold them all.
    first = index.filter(F.col("bucket") < 65536)
    everywhere = _hashed(short, 1, 2 << max(width - 1, 1).bit_length())
    rest = _search(first, sizes.filter(F.col("bucket") < 65536), everywhere, k)
    return found.join(short.select(F.col("vec_id").alias("query_id")), "query_id", "left_anti").unionByName(rest)


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten nearest vectors to every hundredth one of ``embeddings``, among all others."""
    vectors = read_columns(spark, base_dir, "embeddings", "vec_id", "embedding")
    return nearest_neighbours(vectors, F.col("vec_id") % 100 == 0)
