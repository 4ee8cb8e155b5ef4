"""Token ids of whole texts, with the encoder run once per distinct word.

Byte-pair encoders split a text into pre-tokens before merging, and never merge across a
boundary where white space follows a visible character. A text can therefore be cut at
those boundaries, its words looked up in a cache, and their ids joined: the result equals
encoding the whole text, at a fraction of the cost.

Most of what remains is spent on words seen for the first time. Words are therefore told apart no
further than the vocabulary does: many differ only in the punctuation after them, and for some
vocabularies in case and the white space before them.
"""

from __future__ import annotations

import functools
import os
import re
from array import array

# A run of white space with the visible characters after it, or the white space at the end.
_WORDS = re.compile(r"\s*\S+|\s+\Z")
# Python counts these control characters as white space, tokenizers do not.
_MARKS = ".,;:!?#$%&*)]}\"-"
# Byte-level vocabularies write each byte as a character: itself if it is visible, else the next from 256 on.
_HIDDEN = [b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 172 or b >= 174)]
_BYTE_LETTERS = {byte: 256 + i for i, byte in enumerate(_HIDDEN)}
_LATIN = {chr(i): chr(i).encode().decode("latin-1").translate(_BYTE_LETTERS) for i in range(0x250)}
_SEPARATORS = "\x1c\x1d\x1e\x1f"
# White space other than one space or line feed between two words.
_UNEVEN = (
    r"^[ \n]|[ \n][ \n]|[ \n]$|[\t\x0b-\r\x1c-\x1f\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
)
CHARS_AT_ONCE = 1 << 23
KNOWN_WORDS = 1 << 18


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class WordEncoder:
    """Encodes texts with a ``tokenizers`` vocabulary file; ids are little-endian uint32 bytes.

    The cache has two halves of at most ``max_words`` words and ``max_chars`` characters each, but
    for the last texts. When one is full it replaces the other, and words still in use move on to
    the new half, so memory stays bounded and frequent words stay known.
    """

    def __init__(self, path: str, max_words: int = KNOWN_WORDS, max_chars: int = 1 << 24):
        # One thread per worker: Spark already runs one worker per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.encode_special_tokens = True  # their names in a text are plain text
        self._max_words, self._max_chars = max_words, max_chars
        self._cache: dict[str, bytes] = {}
        self._older: dict[str, bytes] = {}
        self._chars = 0
        plain, other = (self._tokenizer.encode(x, add_special_tokens=False).ids for x in ("ab cd", "\tAB \nCd "))
        self._folds = plain == other

    def words(self, text: str) -> list[str]:
        """The pieces of ``text`` that can be encoded apart; joined they give it back."""
        if any(c in text for c in _SEPARATORS):
            return [text]
        if " ".join(text.split()) == text.replace("\n", " "):  # no two in a row, which is quicker to split
            return text.replace(" ", "\x1f ").replace("\n", "\x1f\n").split("\x1f") if text else []
        return _WORDS.findall(text)

    def _keys(self, text: str) -> list[str]:
        """``words``, less what the vocabulary ignores: white space and the case of A to Z."""
        if self._folds and not any(c in text for c in _SEPARATORS):
            return text.encode("utf-8", "replace").lower().decode().split()
        return self.words(text)

    def _learn(self, words: set[str]) -> dict[str, bytes]:
        if len(self._cache) > self._max_words or self._chars > self._max_chars:
            self._older, self._cache, self._chars = self._cache, {}, 0
        known, older = self._cache, self._older
        new = words.difference(known)
        marked = {}  # the length of the word before its marks
        for word in new.copy():
            # Marks after a letter are a pre-token of their own, so "word" also serves "word," and "word!!".
            bare = word.rstrip(_MARKS)
            if len(bare) < len(word) and bare[-1:].isalpha() and bare[-1] < "\u0250":
                marked[word] = len(bare)
                new.discard(word)
                new.add(bare)
                new.add(word[len(bare):])
        new = new.difference(known)
        kept = {word: older[word] for word in new if word in older}
        known.update(kept)
        new = new.difference(kept)
        # A single word in Latin letters needs no normalising or splitting, only merging.
        letters = [
            w for w in new
            if (w[1:] if w[:1] == " " else w).isalpha() and max(w) < "\u0250" and not (self._folds and w != w.lower())
        ]
        merge = self._tokenizer.model.tokenize
        for word in letters:
            as_bytes = "".join([_LATIN[c] for c in word])
            known[word] = array("I", [t.id for t in merge(as_bytes)]).tobytes()
        rest = list(new.difference(letters))
        encoded = self._tokenizer.encode_batch_fast(rest, add_special_tokens=False)
        known.update(zip(rest, [array("I", e.ids).tobytes() for e in encoded]))
        for word, end in marked.items():
            known[word] = known[word[:end]] + known[word[end:]]
        self._chars += sum(map(len, new)) + sum(map(len, kept)) + sum(map(len, marked))
        return known

    def encode_words(self, texts: list[str]) -> list[list[bytes]]:
        """For each text, the ids of each of its ``words``."""
        out = []
        for start in range(0, len(texts), 256):
            split = [self.words(text) for text in texts[start:start + 256]]
            known = self._learn(set().union(*split))
            out += [[known[word] for word in words] for words in split]
        return out

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """The ids of each whole text; null counts as empty."""
        out, part, chars = [], [], 0
        for text in texts:
            part.append(text or "")
            chars += len(part[-1])
            if chars >= CHARS_AT_ONCE:
                out += self._encode_part(part)
                part, chars = [], 0
        return out + self._encode_part(part)

    def _encode_part(self, texts: list[str]) -> list[bytes]:
        """Evenly spaced texts are split and joined as one Arrow column, the others one by one."""
        import pyarrow as pa
        import pyarrow.compute as pc

        even = [len(text) <= CHARS_AT_ONCE for text in texts]
        column = pa.array([text if short else " " for text, short in zip(texts, even)], pa.string())
        uneven = pc.match_substring_regex(column, _UNEVEN)
        column = column.filter(pc.invert(uneven))
        if self._folds:
            split = pc.split_pattern(pc.ascii_lower(pc.replace_substring(column, "\n", " ")), " ")
        else:
            for space in " \n":
                column = pc.replace_substring(column, space, "\x1f" + space)
            split = pc.split_pattern(column, "\x1f")
        words = split.values.dictionary_encode()
        distinct = words.dictionary.to_numpy(zero_copy_only=False).tolist()
        known = self._learn(set(distinct))
        ids = pa.array([known[word] for word in distinct], pa.binary()).take(words.indices)
        joined = iter(pc.binary_join(pa.ListArray.from_arrays(split.offsets, ids), b"").to_pylist())
        return [self._encode_uneven(text) if odd else next(joined) for text, odd in zip(texts, uneven.to_pylist())]

    def _encode_uneven(self, text: str) -> bytes:
        words = self._keys(text)
        return b"".join(map(self._learn(set(words)).__getitem__, words))


@functools.lru_cache(maxsize=2)
def encoder(path: str, max_words: int = KNOWN_WORDS) -> WordEncoder:
    """One encoder per Python worker and file, kept from task to task."""
    return WordEncoder(path, max_words)
