"""Packing documents into training windows by the sum-of-squares rule.

A document longer than a window is first cut into full windows. The rest of it goes whole into
the open window, or a new one, whose change of fill level least raises the sum of squared counts
of open windows per level. Levels thereby stay evenly used, and a document of almost any length
finds a window that it fills exactly.

Each task packs its own input and keeps only its open windows. When more than ``max_open`` are
open, and at the end of the input, they are emptied into full windows by cutting documents. What
then remains, less than one window per task, goes into sequences whose lengths are powers of
two, which need no padding.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from draftlens.llm.corpus import keyed_texts, map_batches, read_columns, small_parts
from draftlens.llm.word_tokens import encoder, tokenizer_file

WINDOW = 2048
MAX_OPEN = 8192
ROWS_AT_ONCE = 1024

# A piece: doc_id, ids of the document before it, its ids as bytes, ids of the whole document.
Piece = tuple[int, int, bytes, int]


class WindowPacker:
    """Packs pieces of at most ``window`` ids; yields finished sequences as lists of pieces."""

    def __init__(self, window: int = WINDOW, max_open: int = MAX_OPEN):
        self.window, self.max_open, self.open = window, max_open, 0
        self.counts = np.zeros(window + 1, np.int64)  # open windows at each fill level
        self.levels: dict[int, list[list[Piece]]] = {}

    def _level_for(self, size: int) -> int:
        """The level whose windows should take ``size`` more ids; 0 opens a new window."""
        room = self.window - size
        levels = np.flatnonzero(self.counts[:room + 1])
        after = self.counts[levels + size]
        # Moving a window from level a to b changes the sum of squares by 2 (n_b - n_a) + 2;
        # a full window leaves the array, and a new one only enters it.
        change = np.where(levels == room, 1 - 2 * self.counts[levels], 2 * (after - self.counts[levels]) + 2)
        best = int(change.argmin()) if len(levels) else -1
        if best < 0 or change[best] > 2 * self.counts[size] + 1:
            return 0
        return int(levels[best])

    def add(self, doc_id: int, ids: bytes) -> Iterator[list[Piece]]:
        total, width = len(ids) // 4, 4 * self.window
        whole = len(ids) - len(ids) % width
        for at in range(0, whole, width):
            yield [(doc_id, at // 4, ids[at:at + width], total)]
        rest = ids[whole:]
        if not rest:
            return
        size = len(rest) // 4
        level = self._level_for(size)
        pieces = self.levels[level].pop() if level else []
        self.counts[level] -= bool(level)
        pieces.append((doc_id, whole // 4, rest, total))
        if level + size == self.window:
            self.open -= bool(level)
            yield pieces
            return
        self.open += not level
        self.counts[level + size] += 1
        self.levels.setdefault(level + size, []).append(pieces)
        if self.open > self.max_open:
            yield from self.empty()

    def empty(self) -> Iterator[list[Piece]]:
        """Refill the open windows, cutting pieces where a window is full."""
        left = sum(level * len(windows) for level, windows in self.levels.items())
        pieces = (p for level in sorted(self.levels, reverse=True) for w in self.levels[level] for p in w)
        room = self._next_length(left)
        sequence: list[Piece] = []
        for doc_id, start, ids, total in pieces:
            while ids:
                part, ids = ids[:4 * room], ids[4 * room:]
                sequence.append((doc_id, start, part, total))
                size = len(part) // 4
                start, room, left = start + size, room - size, left - size
                if not room:
                    yield sequence
                    sequence, room = [], self._next_length(left)
        self.counts[:] = 0
        self.levels, self.open = {}, 0

    def _next_length(self, left: int) -> int:
        """A full window, or the largest power of two that the last ids fill."""
        return self.window if left >= self.window else 1 << max(left.bit_length() - 1, 0)


def pack_documents(
    docs: DataFrame, tokenizer: str, end_id: int, window: int = WINDOW, max_open: int = MAX_OPEN
) -> DataFrame:
    """Pieces of all documents with the sequence and offset where each lies, and their ids.

    Texts are encoded whole and end with ``end_id``; null text counts as empty. Repeated rows are
    packed like any other. Only doc_id and text are read. ``ids`` holds little-endian uint32.
    """

    def pack(batches):
        import pyarrow as pa
        from pyspark import TaskContext

        packer = WindowPacker(window, max_open)
        end = np.array([end_id], "<u4").tobytes()
        sequence_id = TaskContext.get().partitionId() << 40

        def rows(sequences):
            nonlocal sequence_id
            for pieces in sequences:
                offset = 0
                for doc_id, start, ids, total in pieces:
                    yield doc_id, start, len(ids) // 4, total, sequence_id, offset, ids
                    offset += len(ids) // 4
                sequence_id += 1

        def batch_of(found):
            kinds = [pa.int64()] * 6 + [pa.binary()]
            columns = zip(*found) if found else [[]] * 7
            return pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds)],
                names=["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"],
            )

        for batch in small_parts(batches, ROWS_AT_ONCE):
            encoded = encoder(tokenizer).encode(batch.column("text").to_pylist())
            yield batch_of([
                row for doc_id, ids in zip(batch.column("doc_id").to_pylist(), encoded)
                for row in rows(packer.add(doc_id, ids + end))
            ])
        yield batch_of(list(rows(packer.empty())))

    return map_batches(
        keyed_texts(docs),
        pack,
        "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary",
    )


def packed_documents(docs: DataFrame) -> DataFrame:
    """Pieces of ``docs`` in windows of 2048 ids, with a checksum in place of the ids."""
    packed = pack_documents(docs, tokenizer_file("byte_bpe_50k.json"), end_id=1)
    return packed.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def packed_corpus(spark: SparkSession, base_dir: str) -> DataFrame:
    """All ``documents`` packed into training windows."""
    return packed_documents(read_columns(spark, base_dir, "documents", "doc_id", "text"))
