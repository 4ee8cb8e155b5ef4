"""Exact duplicates by content-defined chunk recipes, in DataFrame operations only.

Each long text is cut where its content says so: at the line and sentence ends whose last two letters
fall into given ranges, about one in fifteen. Wherever a passage stands, it is cut alike. Equal texts are therefore cut alike, and texts that share passages share chunks. Every
distinct chunk gets one identifier, the place where it first occurs, under a key of its length
and SHA-256, so chunks never have to be sent to one another for comparison. A document's recipe is
its ordered list of identifiers, and documents with equal recipes are equal. Only digests and
recipes are shuffled; the texts are read once and stay where they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from draftlens.llm.corpus import one_row_each, read_columns, row_key
from draftlens.sources.tables import shared_dir

SHORT_TEXT, MAX_CHUNK = 2048, 16384  # characters: a text of one chunk, and the longest chunk
CUT = r"[a-m][g-mu-z][.!?\n]"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def normalised(text: Column) -> Column:
    """A to Z in lower case, all else as it is; null counts as empty."""
    return F.translate(F.coalesce(text.cast("string"), F.lit("")), UPPER, LOWER)


def content_chunks(text: Column) -> Column:
    """Chunks that joined give ``text``; none for an empty text."""
    cut = f"(?s).{{0,{MAX_CHUNK}}}?{CUT}|.{{1,{MAX_CHUNK}}}"
    return F.when(F.length(text) <= SHORT_TEXT, F.array(text)).otherwise(
        F.regexp_extract_all(text, F.lit(cut), F.lit(0))
    )


def exact_copies(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: doc_id, keep_id, group_size, kept, text_sha256.

    Texts are equal when identical after ``normalised``; of a group the greatest doc_id stays.
    Rows without a doc_id come last in their group. Rows that repeat a doc_id with an equal text
    count in ``group_size``, and each of them is reported with the group. Only doc_id and text
    are read.
    """
    spark = docs.sparkSession
    shared_dir(spark, "exact-copies")
    # A row has a number of its own, since nothing else need tell repeated rows apart.
    texts = docs.select(
        F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"),
        normalised(F.col("text")).alias("text"),
    )
    chunks = texts.select(
        "row", "doc_id", F.sha2("text", 256).alias("text_sha256"),
        F.posexplode(F.transform(
            content_chunks(F.col("text")),
            lambda c: F.struct(F.unhex(F.sha2(c, 256)).alias("digest"), F.length(c).alias("size")),
        )).alias("at", "chunk"),
    ).select(
        "row", "at", F.col("chunk.digest").alias("digest"), F.col("chunk.size").alias("size"),
        F.when(F.col("at") == 0, F.struct("doc_id", "text_sha256")).alias("doc"),
    ).checkpoint()  # digests only, so that the texts are read and hashed once
    first_places = chunks.groupBy("digest", "size").agg(F.min(F.struct("row", "at")).alias("chunk_id"))
    recipes = (
        chunks.join(first_places, ["digest", "size"])
        .groupBy("row")
        .agg(
            F.max("doc").alias("doc"),
            F.transform(F.sort_array(F.collect_list(F.struct("at", "chunk_id"))), lambda c: c["chunk_id"]).alias("recipe"),
        )
        .select("row", "doc.doc_id", "doc.text_sha256", "recipe")
    )
    # A group is named by the place of its first recipe; a hot group is summed before it is shuffled.
    groups = recipes.groupBy("recipe").agg(
        F.max("doc_id").alias("keep_id"), F.max(F.struct("doc_id", "row"))["row"].alias("kept_row"),
        F.count("*").alias("group_size"),
    )
    return recipes.join(groups, "recipe").select(
        "doc_id", "keep_id", "group_size", (F.col("row") == F.col("kept_row")).alias("kept"), "text_sha256"
    )


def without_exact_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of equal texts, all its columns kept.

    Rows without a doc_id or with a repeated one are treated like any other.
    """
    kept = exact_copies(docs).filter("kept").select(row_key(F.col("text_sha256")).alias("key"))
    return one_row_each(docs, F.sha2(normalised(F.col("text")), 256), kept)


def exact_copies_in_corpus(spark: SparkSession, base_dir: str) -> DataFrame:
    """The groups of equal texts in ``documents``."""
    return exact_copies(read_columns(spark, base_dir, "documents", "doc_id", "text"))
