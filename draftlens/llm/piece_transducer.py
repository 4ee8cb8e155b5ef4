"""SentencePiece encoding and decoding as a shortest path through a weighted transducer.

The transducer is composed of three parts. The normaliser writes a space as the mark '▁' and puts
one before the text. The piece lexicon has an arc for each piece that matches at a position, and
a dearer arc that spells a character without a piece in bytes. The last part accepts only
neighbouring pieces that byte-pair merging leaves apart. A vocabulary made by merging gives each
text one such path, so the cheapest path is exactly the encoding the vocabulary was made for.

No piece has the mark after another character, so each word has a path of its own and its ids
can be kept.
"""

from __future__ import annotations

import functools
import re
from array import array

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from draftlens.llm.corpus import keyed_texts, map_batches, read_columns
from draftlens.llm.word_tokens import tokenizer_file

MARK = "▁"
_WORDS = re.compile(f"{MARK}*[^{MARK}]+|{MARK}+\\Z")
PIECE_COST, BYTE_COST = 1.0, 10.0


class PieceTransducer:
    """Compiled from a byte-pair piece model file; ``max_words`` bounds the kept words."""

    def __init__(self, path: str, max_words: int = 600_000):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        ids = range(model.get_piece_size())
        self.pieces = [model.id_to_piece(i) for i in ids]
        self.bytes = {int(self.pieces[i][1:-1], 16): i for i in ids if model.is_byte(i)}
        self.lexicon = {
            self.pieces[i]: (i, model.get_score(i))
            for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))
        }
        if any(MARK in piece.lstrip(MARK) for piece in self.lexicon):
            raise ValueError("a piece spans two words; this model needs whole texts")
        # Merging never crosses from a letter to these, so a word's ids also serve before a stop.
        self._stops = {
            stop for stop in ".,"
            if not any(a.isascii() and a.isalpha() and b == stop for piece in self.lexicon for a, b in zip(piece, piece[1:]))
        }
        # No piece crosses a line feed, so the lines of a word have paths of their own.
        self._whole_lines = not any("\n" in piece for piece in self.lexicon)
        # Every beginning of a piece, and whether it is one itself.
        self._begun = {piece[:n]: False for piece in self.lexicon for n in range(1, len(piece))} | dict.fromkeys(self.lexicon, True)
        self._scores = {piece: score for piece, (_, score) in self.lexicon.items()}
        self._spelled = [piece.encode() for piece in self.pieces]
        for byte, i in self.bytes.items():
            self._spelled[i] = bytes([byte])
        self._words: dict[str, bytes] = {}
        self._max_words = max_words
        self._apart = functools.lru_cache(1 << 20)(self._stays_apart)

    def _stays_apart(self, left: str, right: str) -> bool:
        """Whether merging the characters of both pieces, best score first, ends in these two."""
        symbols, edge = list(left + right), len(left)  # the edge is where the right piece begins
        score, none = self._scores.get, -np.inf
        joined = [score(a + b, none) for a, b in zip(symbols, symbols[1:])]
        while joined and (best := max(joined)) != none:
            at = joined.index(best)
            if at + 1 == edge:
                return False
            edge -= at < edge
            symbols[at:at + 2] = [symbols[at] + symbols[at + 1]]
            del joined[at]
            if at:
                joined[at - 1] = score(symbols[at - 1] + symbols[at], none)
            if at < len(joined):
                joined[at] = score(symbols[at] + symbols[at + 1], none)
        return symbols == [left, right]

    def path(self, word: str) -> list[int]:
        """Ids along the cheapest path for one normalised word."""
        n, begun, apart = len(word), self._begun.get, self._apart
        cost = [0.0] + [float("inf")] * n
        came: list[str | None] = [None] * (n + 1)  # the last arc's piece; none where it spells a character
        for start in range(n):
            if cost[start] == float("inf"):
                continue
            last, dearer = came[start], cost[start] + PIECE_COST
            for end in range(start + 1, n + 1):
                piece = word[start:end]
                is_piece = begun(piece)
                if is_piece is None:
                    break
                if is_piece and dearer < cost[end] and (last is None or apart(last, piece)):
                    cost[end], came[end] = dearer, piece
            if word[start] not in self.lexicon and cost[start] + BYTE_COST < cost[start + 1]:
                cost[start + 1], came[start + 1] = cost[start] + BYTE_COST, None
        out, at = [], n
        while at:
            piece = came[at]
            if piece is None:
                out += [self.bytes[b] for b in reversed(word[at - 1].encode("utf-8", "replace"))]
                at -= 1
            else:
                out.append(self.lexicon[piece][0])
                at -= len(piece)
        return out[::-1]

    def _word_ids(self, word: str) -> bytes:
        found = self._words.get(word)
        if found is None:
            if self._whole_lines and "\n" in word and word != "\n":
                found = b"".join([self._word_ids(part) for part in re.split("(\n)", word) if part])
            elif word[-1] in self._stops and word[-2:-1].isascii() and word[-2:-1].isalpha():
                found = self._word_ids(word[:-1]) + self._word_ids(word[-1])
            else:
                found = array("I", self.path(word)).tobytes()
            self._words[word] = found
        return found

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each whole text as little-endian uint32 bytes; null and empty texts have none."""
        out = []
        for text in texts:
            if len(self._words) > self._max_words:
                self._words = {}
            known, ids = self._words, []
            for word in _WORDS.findall(MARK + text.replace(" ", MARK)) if text else ():
                ids.append(known.get(word) or self._word_ids(word))
            out.append(b"".join(ids))
        return out

    def decode(self, ids: np.ndarray) -> str:
        """The text of a sequence of ids; the reverse of ``encode``."""
        data = b"".join(map(self._spelled.__getitem__, ids.tolist()))
        return data.decode("utf-8", "replace").replace(MARK, " ")[1:]


@functools.lru_cache(maxsize=1)
def transducer(path: str) -> PieceTransducer:
    return PieceTransducer(path)


def encode_pieces(docs: DataFrame, model: str) -> DataFrame:
    """doc_id, the ids of the whole text (``ids``, little-endian uint32) and the text they decode to.

    Null and empty texts have no ids and decode to an empty text. The mark '▁' in a text is read as
    a space, as the model's own normaliser does.
    """

    def encode(batches):
        import pyarrow as pa

        for batch in batches:
            ids = transducer(model).encode(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(ids, pa.binary()),
                 pa.array([transducer(model).decode(np.frombuffer(x, "<u4")) for x in ids], pa.string())],
                names=["doc_id", "ids", "decoded"],
            )

    return map_batches(
        keyed_texts(docs),
        encode, "doc_id long, ids binary, decoded string"
    )


def piece_encoded_corpus(spark: SparkSession, base_dir: str) -> DataFrame:
    """Piece ids of all ``documents``: their number and checksum, and the decoded text's digest."""
    docs = read_columns(spark, base_dir, "documents", "doc_id", "text")
    return encode_pieces(docs, tokenizer_file("piece_bpe_32k.model")).select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_pieces"),
        F.crc32("ids").alias("ids_crc32"),
        F.length("decoded").cast("long").alias("decoded_chars"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
