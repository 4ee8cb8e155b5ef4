"""Token counts that follow edits without encoding the whole document again.

A document keeps a segment tree: leaves hold the token counts of short runs of words, inner nodes
the sums of their children. After an edit only the leaves it touches are encoded again, with one
leaf on either side as context because an edit can join words across a leaf's boundary, and the
sums above them are corrected.
"""

from __future__ import annotations

import re
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from draftlens.llm.corpus import keyed_texts, map_batches, read_columns, small_parts
from draftlens.llm.word_tokens import WordEncoder, encoder, tokenizer_file

LEAF_WORDS = 32
KNOWN_WORDS = 1 << 17  # in each half of an encoder's cache; a task runs several steps with one each
EDITS = "array<struct<start:int,end:int,replacement:string>>"

# What must not stay in training text, and what replaces it.
PRIVATE = (
    (r"[\w.+-]+@[\w-]+(?:\.[\w-]+)+", "[email]"),
    (r"\b(?=[a-fA-F]*\d)[0-9a-fA-F]{32,}\b", "[key]"),
    (r"\b\d{1,3}(?:\.\d{1,3}){3}\b", "[address]"),
    (r"\+?\b\d{2,4}(?:[ -]\d{2,4}){2,4}\b", "[phone]"),
)


def build_tree(leaves: list[int]) -> list[int]:
    """Leaves at positions n to 2n - 1, each inner node i the sum of nodes 2i and 2i + 1."""
    n = len(leaves)
    tree = [0] * n + leaves
    for node in range(n - 1, 0, -1):
        tree[node] = tree[2 * node] + tree[2 * node + 1]
    return tree


def set_leaf(tree: list[int], leaf: int, count: int) -> None:
    node = leaf + len(tree) // 2
    change = count - tree[node]
    while node:
        tree[node] += change
        node //= 2


def total(tree: list[int]) -> int:
    return tree[1] if tree else 0


def document_tree(text: str, words: list[str], ids: list[bytes]) -> tuple[list[int], list[int]]:
    """Characters of each leaf, and the tree of token counts."""
    chars, counts = [], []
    for at in range(0, len(words), LEAF_WORDS):
        chars.append(sum(map(len, words[at:at + LEAF_WORDS])))
        counts.append(sum(map(len, ids[at:at + LEAF_WORDS])) // 4)
    return chars, build_tree(counts)


def apply_edits(
    text: str, leaf_chars: list[int], tree: list[int], edits: list[tuple[int, int, str]], words: WordEncoder
) -> tuple[str, int]:
    """Apply ascending, non-overlapping edits; returns the new text and the characters encoded.

    ``leaf_chars`` and ``tree`` are updated in place and describe the new text, so that further
    edits can follow. A changed run of leaves keeps its count and length in its first leaf.
    """
    if not leaf_chars:
        leaf_chars.append(0)
        tree[:] = [0, 0]
    ends = list(accumulate(leaf_chars))
    regions: list[list] = []  # first leaf, last leaf, edits
    leaf, last = 0, len(leaf_chars) - 1
    for edit in edits:
        while leaf < last and ends[leaf] < edit[0]:
            leaf += 1
        first, right = leaf, leaf
        while right < last and ends[right] <= edit[1]:
            right += 1
        # Context: the nearest leaf on each side that still holds text.
        first, right = _filled(leaf_chars, first, -1), _filled(leaf_chars, right, 1)
        if regions and first <= regions[-1][1] + 1:
            regions[-1][1] = max(regions[-1][1], right)
            regions[-1][2].append(edit)
        else:
            regions.append([first, right, [edit]])
    out, done, changed = [], 0, []
    for first, right, own in regions:
        begin, end = ends[first] - leaf_chars[first], ends[right]
        out.append(text[done:begin])
        part, at = [], begin
        for start, stop, replacement in own:
            part += [text[at:start], replacement]
            at = stop
        part.append(text[at:end])
        changed.append("".join(part))
        out.append(changed[-1])
        done = end
    out.append(text[done:])
    for (first, right, _), part, ids in zip(regions, changed, words.encode(changed)):
        for leaf in range(first, right + 1):
            leaf_chars[leaf] = 0
            set_leaf(tree, leaf, 0)
        leaf_chars[first] = len(part)
        set_leaf(tree, first, len(ids) // 4)
    return "".join(out), sum(map(len, changed))


def _filled(leaf_chars: list[int], leaf: int, step: int) -> int:
    leaf += step
    while 0 <= leaf < len(leaf_chars) and not leaf_chars[leaf]:
        leaf += step
    return min(max(leaf, 0), len(leaf_chars) - 1)


def counted_documents(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Adds ``leaf_chars`` and ``token_tree`` to doc_id and text; null text has an empty tree."""

    def count(batches):
        for batch in small_parts(batches):
            texts = [text or "" for text in batch.column("text").to_pylist()]
            known = encoder(tokenizer, KNOWN_WORDS)
            found = [
                document_tree(text, known.words(text), ids) for text, ids in zip(texts, known.encode_words(texts))
            ]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text"),
                 pa.array([x[0] for x in found], pa.list_(pa.int32())),
                 pa.array([x[1] for x in found], pa.list_(pa.int32()))],
                names=["doc_id", "text", "leaf_chars", "token_tree"],
            )

    return map_batches(
        keyed_texts(docs),
        count, "doc_id long, text string, leaf_chars array<int>, token_tree array<int>"
    )


def count_after_edits(counted: DataFrame, tokenizer: str) -> DataFrame:
    """Apply each row's ``edits`` (ascending, non-overlapping) to a table of ``counted_documents``.

    Returns the same columns for the edited texts, with the token counts before and after and the
    number of characters that had to be encoded. Null text or edits count as empty.
    """

    names = ["doc_id", "text", "leaf_chars", "token_tree", "n_edits", "n_tokens", "n_tokens_after", "encoded_chars"]

    def follow(batches):
        kinds = [pa.int64(), pa.string(), pa.list_(pa.int32()), pa.list_(pa.int32())] + [pa.int64()] * 4
        for batch in small_parts(batches):
            edited = pc.greater(pc.fill_null(pc.list_value_length(batch.column("edits")), 0), 0)
            # Documents without edits keep their columns as they are; only their total is read.
            same = batch.filter(pc.invert(edited))
            sizes = pc.list_value_length(same.column("token_tree")).to_numpy(zero_copy_only=False)
            roots = np.zeros(len(sizes), np.int64)
            at = np.cumsum(sizes) - sizes + 1
            roots[sizes > 0] = same.column("token_tree").flatten().to_numpy()[at[sizes > 0]]
            none = pa.array(np.zeros(len(sizes), np.int64))
            yield pa.RecordBatch.from_arrays(same.columns[:4] + [none, pa.array(roots), pa.array(roots), none], names=names)
            rows = []
            for row in batch.filter(edited).to_pylist():
                text, chars, tree = row["text"] or "", row["leaf_chars"], row["token_tree"]
                edits = [(e["start"], e["end"], e["replacement"] or "") for e in row["edits"]]
                before = total(tree)
                text, encoded = apply_edits(text, chars, tree, edits, encoder(tokenizer, KNOWN_WORDS))
                rows.append((row["doc_id"], text, chars, tree, len(edits), before, total(tree), encoded))
            columns = zip(*rows) if rows else [[]] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)

    return map_batches(
        counted.select("doc_id", "text", "leaf_chars", "token_tree", F.col("edits").cast(EDITS).alias("edits")),
        follow,
        "doc_id long, text string, leaf_chars array<int>, token_tree array<int>, "
        "n_edits long, n_tokens long, n_tokens_after long, encoded_chars long",
    )


_ANY_PRIVATE = re.compile("|".join(f"({pattern})" for pattern, _ in PRIVATE))
_HINT = re.compile(r"[@\d]")  # every private detail has one of these


def private_spans(text: str | None) -> list[tuple[int, int, str]]:
    """Edits that mask e-mail addresses, keys, network addresses and phone numbers in a text."""
    if not text or not _HINT.search(text):
        return []
    return [(m.start(), m.end(), PRIVATE[m.lastindex - 1][1]) for m in _ANY_PRIVATE.finditer(text)]


def with_private_edits(counted: DataFrame) -> DataFrame:
    """Adds the ``edits`` that mask private details."""

    @F.arrow_udf(EDITS)
    def spans(texts: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("replacement", pa.string())]))
        # One text at a time: the found spans are few, the texts of a batch are not.
        found = (private_spans(text.as_py()) for text in texts)
        return pa.array([[dict(zip(("start", "end", "replacement"), e)) for e in spans] for spans in found], kind)

    return counted.withColumn("edits", spans("text"))


def masked_token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token counts of all ``documents`` before and after private details are masked."""
    tokenizer = tokenizer_file("byte_bpe_50k.json")
    docs = read_columns(spark, base_dir, "documents", "doc_id", "text")
    counted = with_private_edits(counted_documents(docs, tokenizer))
    return count_after_edits(counted, tokenizer).select(
        "doc_id", "n_edits", "n_tokens", "n_tokens_after", "encoded_chars"
    )
