"""A Merkle manifest of a documents table: one root hash, and a proof for every row.

Rows are leaves, ordered by doc_id within their language. Where a leaf stands is found without
sorting the rows. Each language has a bitmap of its doc_ids, of which only non-empty 64-bit words
are stored; tasks build parts of it that are merged. A directory counts the rows before each word,
and the bits below an id's own give the rest of its rank.

Leaves then go into arrays of ``SLOTS`` slots, keyed by language and rank, and each array is reduced
by ten levels at once. A thousandth of the nodes is left for the next step, up to the root. On the
way back every array learns the hashes beside its own path, and every row gets its proof.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from draftlens.llm.corpus import map_batches
from draftlens.sources.tables import shared_dir

LEVELS = 10
SLOTS = 1 << LEVELS
NODE_BITS = 15  # children of a directory node: at most 2^15
NO_ID = -(1 << 63)


def row_hash(*values: Column) -> Column:
    """SHA-256 (lowercase hex) of values written as byte count, colon and text, or ``-`` if null."""

    def field(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(field, values)), 256)


# -- ranks ------------------------------------------------------------------------------

def _rows_before(nodes: DataFrame, bits: int) -> DataFrame:
    """``nodes`` (grp, node, n) with ``before``, the rows of lesser nodes; a node number has ``bits`` bits."""
    parent = F.shiftright("node", NODE_BITS) if bits > NODE_BITS else F.lit(0).cast("long")
    nodes = nodes.withColumn("parent", parent)
    inside = Window.partitionBy("grp", "parent").orderBy("node").rowsBetween(Window.unboundedPreceding, -1)
    counted = nodes.withColumn("before", F.coalesce(F.sum("n").over(inside), F.lit(0)))
    if bits <= NODE_BITS:
        return counted.drop("parent")
    parents = _rows_before(nodes.groupBy("grp", F.col("parent").alias("node")).agg(F.sum("n").alias("n")), bits - NODE_BITS)
    parents = parents.select("grp", F.col("node").alias("parent"), F.col("before").alias("before_parent"))
    return counted.join(parents, ["grp", "parent"]).select("grp", "node", "n", (F.col("before") + F.col("before_parent")).alias("before"))


def id_ranks(ids: DataFrame) -> DataFrame:
    """``ids`` (grp, key, n: rows with this key; all distinct) with ``start``, the rows of lesser keys in the group."""
    bit = F.col("key").bitwiseAND(63).cast("int")
    placed = ids.withColumn("node", F.shiftright("key", 6)).withColumn("bit", bit)
    bitmap = placed.groupBy("grp", "node").agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), F.col("bit"))).alias("bits"), F.sum("n").alias("n"),
        # An id has one bit; what more rows it has is listed, for the few ids that repeat.
        F.collect_list(F.when(F.col("n") > 1, F.struct("bit", (F.col("n") - 1).alias("more")))).alias("repeats"),
    ).checkpoint()
    directory = _rows_before(bitmap.select("grp", "node", "n"), 58).select("grp", "node", "before")
    below = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("bit")) - 1
    below = F.when(F.col("bit") == 63, F.lit((1 << 63) - 1)).otherwise(below)
    more = F.aggregate(
        F.filter("repeats", lambda r: r["bit"] < F.col("bit")), F.lit(0).cast("long"), lambda total, r: total + r["more"]
    )
    return placed.drop("n").join(bitmap.join(directory, ["grp", "node"]).drop("n"), ["grp", "node"]).select(
        "grp", "key", (F.col("before") + F.bit_count(F.col("bits").bitwiseAND(below)) + more).alias("start")
    )


def leaf_ranks(leaves: DataFrame) -> DataFrame:
    """``leaves`` (grp, key, leaf, n and others) with ``start``: leaves before it by key, then by hash."""
    ids = leaves.groupBy("grp", "key").agg(F.sum("n").alias("n"), F.count("*").alias("kinds")).checkpoint()
    placed = leaves.join(id_ranks(ids.select("grp", "key", "n")).join(ids.select("grp", "key", "kinds"), ["grp", "key"]), ["grp", "key"])
    # Different rows under one id, or without any, may be many: they are counted by the first bits of
    # their hashes, and ordered only among those that share them.
    tied = placed.filter("kinds > 1").withColumn("node", F.conv(F.substring("leaf", 1, 3), 16, 10).cast("long"))
    tie = F.struct("grp", "key").alias("grp")
    nodes = _rows_before(tied.groupBy(tie, "node").agg(F.sum("n").alias("n")), NODE_BITS).select(
        F.col("grp.grp").alias("grp"), F.col("grp.key").alias("key"), "node", "before"
    )
    inside = Window.partitionBy("grp", "key", "node").orderBy("leaf").rowsBetween(Window.unboundedPreceding, -1)
    tied = tied.withColumn("inside", F.coalesce(F.sum("n").over(inside), F.lit(0))).join(nodes, ["grp", "key", "node"])
    tied = tied.withColumn("start", F.col("start") + F.col("before") + F.col("inside")).drop("node", "before", "inside")
    return placed.filter("kinds = 1").unionByName(tied).drop("kinds")


# -- hashes -----------------------------------------------------------------------------

def _hash(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def reduced(nodes: list[str], levels: int) -> list[list[str]]:
    """``nodes`` and the levels above them: every two neighbours become their hash, a last single one its own."""
    out = [nodes]
    for _ in range(levels):
        below = out[-1]
        out.append([_hash("".join(below[i:i + 2])) for i in range(0, len(below), 2)])
    return out


def siblings(levels: list[list[str]], at: int) -> list[str]:
    """What stands beside the path from node ``at`` upwards: ``<`` or ``>``, the side, and the hash; empty where nothing does."""
    path = []
    for nodes in levels[:-1]:
        beside = at ^ 1
        path.append(("<" if beside < at else ">") + nodes[beside] if beside < len(nodes) else "")
        at >>= 1
    return path


def folded(leaf: str, path: list[str]) -> str:
    """The root that a leaf and the hashes beside its path lead to."""
    for beside in path:
        leaf = _hash(beside[1:] + leaf if beside[:1] == "<" else leaf + beside[1:])
    return leaf


def _slots(block: dict) -> list[dict]:
    """The entries of an array by slot; an entry of several equal rows fills several."""
    out = [None] * (max(e["last"] for e in block["entries"]) + 1)
    for entry in block["entries"]:
        out[entry["first"]:entry["last"] + 1] = [entry] * (entry["last"] + 1 - entry["first"])
    return out


def _map_blocks(blocks: DataFrame, function, schema: str) -> DataFrame:
    """Rows (dictionaries) that ``function`` makes of each array, its slots and its reduced levels."""
    names = [field.split()[0] for field in schema.split(", ")]

    def run(batches):
        import pyarrow as pa

        for batch in batches:
            for i in range(batch.num_rows):
                block = batch.slice(i, 1).to_pylist()[0]
                slots = _slots(block)
                levels = reduced([e["node"] for e in slots], min(max(block["levels"], 0), LEVELS))
                columns = list(zip(*function(block, slots, levels)))
                yield pa.RecordBatch.from_arrays([pa.array(c, type=kind) for c, kind in zip(columns, kinds)], names=names)

    import pyarrow as pa

    arrow = {"long": pa.int64(), "string": pa.string(), "array<string>": pa.list_(pa.string())}
    kinds = [arrow[field.split(" ", 1)[1]] for field in schema.split(", ")]
    return map_batches(blocks, run, schema)


def _blocks(nodes: DataFrame, *columns: str) -> DataFrame:
    """Arrays of at most SLOTS nodes: grp, block, levels (still to climb), entries.

    ``nodes`` has grp, start, n (equal nodes from there on), levels, node and ``columns``.
    """
    last = F.col("start") + F.col("n") - 1
    spread = nodes.select("*", F.explode(F.sequence(F.shiftright("start", LEVELS), F.shiftright(last, LEVELS))).alias("block"))
    base = F.col("block") * SLOTS
    return spread.groupBy("grp", "block").agg(F.max("levels").alias("levels"), F.collect_list(F.struct(
        F.greatest(F.col("start") - base, F.lit(0)).alias("first"), F.least(last - base, F.lit(SLOTS - 1)).alias("last"), "node", *columns,
    )).alias("entries"))


def _tops(blocks: DataFrame) -> DataFrame:
    """The node that each array is reduced to, as nodes for the next step."""
    def top(block: dict, slots: list[dict], levels: list[list[str]]) -> Iterator[tuple]:
        yield block["grp"], block["block"], block["levels"] - LEVELS, levels[-1][0]

    return _map_blocks(blocks, top, "grp string, start long, levels long, node string").withColumn("n", F.lit(1).cast("long"))


def _climb(nodes: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """Reduce ``nodes`` to one per group; also returns the arrays of each step."""
    steps = []
    while nodes.filter("levels > 0").limit(1).count():
        steps.append(_blocks(nodes).checkpoint())
        nodes = _tops(steps[-1]).checkpoint()
    return nodes, steps


def _descend(steps: list[DataFrame], above: DataFrame) -> DataFrame:
    """Paths of the lowest nodes: grp, start, path. ``above`` has the path of each group's top node."""
    def paths(block: dict, slots: list[dict], levels: list[list[str]]) -> Iterator[tuple]:
        for at in range(len(slots)):
            yield block["grp"], block["block"] * SLOTS + at, siblings(levels, at) + block["path"]

    for blocks in reversed(steps):
        above = _map_blocks(_with_path(blocks, above), paths, "grp string, start long, path array<string>")
    return above


def _with_path(blocks: DataFrame, paths: DataFrame) -> DataFrame:
    return blocks.join(paths.select("grp", F.col("start").alias("block"), "path"), ["grp", "block"])


def _levels(n: Column) -> Column:
    """Levels from ``n`` nodes to one: the binary digits of n - 1."""
    return F.when(n > 1, F.length(F.bin(n - 1))).otherwise(0).cast("long")


def _in_order(groups: DataFrame) -> DataFrame:
    """``groups`` with ``start``, their place by ``grp``. Only one count per task is ordered in one place."""
    placed = groups.orderBy("grp").select(
        "*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1).alias("at")
    ).checkpoint()
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = placed.groupBy("part").count().select("part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("base"))
    return placed.join(F.broadcast(parts), "part").withColumn("start", F.col("base") + F.col("at")).drop("part", "base", "at")


def verified_rows(rows: DataFrame) -> DataFrame:
    """The manifest of ``rows`` and whether received copies of them belong to it.

    ``rows`` has doc_id, lang, leaf (see ``row_hash``) and received, the same hash of the row as it
    was received. Per row: doc_id, leaf, subroot (of its language), root, proof_sha256 (hash of all
    hashes beside its path), folded_root (from ``received`` and those hashes) and verified.

    Languages are ordered by their bytes, rows without one first. Rows without a doc_id come first in
    their language. Rows that share a doc_id are ordered by leaf; equal rows have a leaf each.
    """
    shared_dir(rows.sparkSession, "manifest")
    # A prefix tells a missing language from an empty one and sorts before all others.
    group = F.coalesce(F.concat(F.lit("="), F.col("lang").cast("string")), F.lit("")).alias("grp")
    leaves = rows.groupBy(
        group, F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("doc_id", F.lit(NO_ID)).cast("long").alias("key"), "leaf", "received"
    ).agg(F.count("*").alias("n")).checkpoint()
    sizes = leaves.groupBy("grp").agg(_levels(F.sum("n")).alias("levels"))
    placed = leaf_ranks(leaves).join(sizes, "grp").withColumnRenamed("leaf", "node")
    blocks = _blocks(placed, "doc_id", "received").checkpoint()

    subroots, steps = _climb(_tops(blocks).checkpoint())
    languages = _in_order(subroots.select("grp", F.col("node").alias("subroot"))).checkpoint()
    whole = languages.select(F.lit("").alias("grp"), "start", F.lit(1).cast("long").alias("n"), F.col("subroot").alias("node"))
    top, top_steps = _climb(whole.withColumn("levels", _levels(F.lit(languages.count()))))
    root = top.first()
    top_paths = _descend(top_steps, top.select("grp", "start", F.array().cast("array<string>").alias("path")))
    of_language = languages.join(top_paths.select("start", "path"), "start").select("grp", F.lit(0).cast("long").alias("start"), "path", "subroot")
    paths = _descend(steps, of_language)

    def proofs(block: dict, slots: list[dict], levels: list[list[str]]) -> Iterator[tuple]:
        for at, entry in enumerate(slots):
            path = siblings(levels, at) + block["path"]
            yield (entry["doc_id"], entry["node"], block["subroot"], _hash("".join(x[1:] for x in path)), folded(entry["received"], path))

    proven = _map_blocks(
        _with_path(blocks, paths).join(of_language.select("grp", "subroot"), "grp"), proofs,
        "doc_id long, leaf string, subroot string, proof_sha256 string, folded_root string",
    )
    root = F.lit(root["node"] if root else None).cast("string")
    return proven.select(
        "doc_id", "leaf", "subroot", root.alias("root"), "proof_sha256", "folded_root", (F.col("folded_root") == root).alias("verified")
    )
