import os
import zlib

import numpy as np
import pyarrow as pa
import pytest

from draftlens.llm import corpus, edit_counts, packing, token_shards, word_tokens
from draftlens.llm.key_index import KeyIndex, fingerprints
from draftlens.llm.piece_transducer import PieceTransducer, encode_pieces
from draftlens.llm.word_tokens import WordEncoder

ODD = [
    "", " ", "a  b", "a\xa0  b", "a!\x1c b", "x\n\n  y \t", "<|endoftext|> hi", "don't  stop 123 ４５", "é ́x", "ΑΣ σς",
    "日本語 😀", "　a   b", "ab" * 3000, "﻿a ​ b", "a\u0085b   c", " lead", "trail ", "\r\n\r\n", "ÀÉ İ ŉ",
]


def ids_of(tokenizer, text):
    return np.array(tokenizer.encode(text or "", add_special_tokens=False).ids, "<u4").tobytes()


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_word_cache_equals_whole_text_encoding(tokenizers, name):
    encoder = WordEncoder(os.path.join(tokenizers, name), max_words=5)
    assert encoder.encode(ODD) == [ids_of(encoder._tokenizer, text) for text in ODD]
    assert encoder.encode([None]) == [b""]


def test_words_of_many_texts_are_looked_up_together(tokenizers, monkeypatch):
    encoder, asked = WordEncoder(os.path.join(tokenizers, "byte_bpe_50k.json")), []
    learn = encoder._learn
    monkeypatch.setattr(encoder, "_learn", lambda words: asked.append(len(words)) or learn(words))
    texts = [f"the number {i % 7},\nthe end" for i in range(1000)]
    assert encoder.encode(texts) == [ids_of(encoder._tokenizer, text) for text in texts]
    assert asked == [11]  # "the", " number", seven numbers, "\nthe" and " end"


def test_long_texts_are_encoded_in_parts(tokenizers, monkeypatch):
    monkeypatch.setattr(word_tokens, "CHARS_AT_ONCE", 20)
    encoder = WordEncoder(os.path.join(tokenizers, "byte_bpe_50k.json"))
    texts = ["one two", "", "three four five, six seven eight", "nine", "ten\neleven twelve"]
    assert encoder.encode(texts) == [ids_of(encoder._tokenizer, text) for text in texts]


def words_kept(encoder):
    for start in range(0, 700_000, 20_000):
        encoder.encode([" ".join(map(str, range(start, start + 20_000)))])
    return len(encoder._cache) + len(encoder._older)


def test_encoders_forget_rare_words(tokenizers):
    assert words_kept(word_tokens.encoder(os.path.join(tokenizers, "byte_bpe_50k.json"))) < 600_000


def test_counting_steps_keep_fewer_words(tokenizers):
    path = os.path.join(tokenizers, "byte_bpe_50k.json")
    assert words_kept(word_tokens.encoder(path, edit_counts.KNOWN_WORDS)) < 300_000


def test_small_parts_hold_all_rows_in_order():
    batches = [pa.RecordBatch.from_pydict({"x": list(range(a, b))}) for a, b in ((0, 10), (10, 10), (10, 13))]
    parts = [part.column("x").to_pylist() for part in corpus.small_parts(iter(batches), 4)]
    assert parts == [[0, 1, 2, 3], [4, 5, 6, 7], [8, 9], [10, 11, 12]]


def test_key_index_gives_each_key_its_own_slot():
    keys = np.unique(np.random.default_rng(0).integers(-2**62, 2**62, 5000))
    index = KeyIndex.build(keys)
    slots = index.slots(keys)
    assert sorted(slots.tolist()) == list(range(len(keys)))
    stored = np.empty(len(keys), "<u4")
    stored[slots] = fingerprints(keys)
    others = keys[:-1] + 1
    others = others[~np.isin(others, keys)]
    found = index.slots(others)
    assert not np.any((found >= 0) & (stored[found] == fingerprints(others)))
    assert len(KeyIndex.build(np.zeros(0, np.int64)).slots(keys)) == len(keys)


def test_shards_round_trip(spark, docs, tokenizers, tmp_path):
    path = os.path.join(tokenizers, "word_bpe_49k.json")
    rows = [(i * 7, text) for i, text in enumerate([*ODD, None, "same", "same"])]
    table = docs([*rows, rows[-1], (None, "no key")])
    out = str(tmp_path / "shards")
    token_shards.write_token_shards(table, out, path, end_id=1, shard_ids=50)
    encoder, start = WordEncoder(path), 0
    found = {r.doc_id: r for r in token_shards.document_starts(spark, out).collect()}
    assert sorted(found) == [i for i, _ in rows]
    for i, text in rows:
        ids = ids_of(encoder._tokenizer, text) + b"\1\0\0\0"
        assert (found[i].start, found[i].n_tokens, found[i].ids_crc32) == (start, len(ids) // 4, zlib.crc32(ids))
        start += len(ids) // 4
    keyed = token_shards.read_documents(spark, out, [7, 14, 8]).collect()
    assert {r.doc_id: bytes(r.ids) for r in keyed} == {i: ids_of(encoder._tokenizer, ODD[i // 7]) + b"\1\0\0\0" for i in (7, 14)}


def test_empty_tables_give_empty_results(spark, docs, tokenizers, tmp_path):
    path = os.path.join(tokenizers, "word_bpe_49k.json")
    out = str(tmp_path / "none")
    token_shards.write_token_shards(docs([]), out, path, end_id=1)
    assert token_shards.document_starts(spark, out).count() == 0
    assert packing.pack_documents(docs([]), path, 1).count() == 0
    assert edit_counts.counted_documents(docs([]), path).count() == 0


@pytest.mark.parametrize("max_open", [2, 1000])
def test_every_id_is_packed_once_without_padding(max_open):
    rng = np.random.default_rng(1)
    sizes = [*rng.integers(1, 40, 500).tolist(), 1, 16, 17, 160, 1000]
    texts = {i: rng.integers(0, 99, n).astype("<u4").tobytes() for i, n in enumerate(sizes)}
    packer = packing.WindowPacker(window=16, max_open=max_open)
    sequences = [s for i, ids in texts.items() for s in packer.add(i, ids)] + list(packer.empty())
    found = {i: bytearray(len(ids)) for i, ids in texts.items()}
    for pieces in sequences:
        length = sum(len(ids) for _, _, ids, _ in pieces) // 4
        assert length == 16 or length in (1, 2, 4, 8)
        for i, start, ids, total in pieces:
            assert ids and total == sizes[i]
            found[i][4 * start:4 * start + len(ids)] = ids
    assert found == texts
    assert sum(len(ids) for s in sequences for _, _, ids, _ in s) == 4 * sum(sizes)


def test_packed_documents_keep_their_ids(docs, tokenizers):
    path = os.path.join(tokenizers, "byte_bpe_50k.json")
    rows = [(i, text) for i, text in enumerate([*ODD, None])]
    encoder, found = WordEncoder(path), {}
    pieces = packing.pack_documents(docs(rows), path, end_id=1, window=64).orderBy("doc_id", "start").collect()
    for p in pieces:
        assert p.length * 4 == len(p.ids)
        found[p.doc_id] = found.get(p.doc_id, b"") + bytes(p.ids)
    assert found == {i: ids_of(encoder._tokenizer, text) + b"\1\0\0\0" for i, text in rows}
    for sequence in {p.sequence_id for p in pieces}:
        own = sorted((p.offset, p.length) for p in pieces if p.sequence_id == sequence)
        assert [o for o, _ in own] == [sum(n for _, n in own[:i]) for i in range(len(own))]


def test_counts_follow_random_edits(tokenizers):
    encoder = WordEncoder(os.path.join(tokenizers, "byte_bpe_50k.json"))
    rng = np.random.default_rng(2)
    for text in [*ODD, "one two  three. " * 200]:
        chars, tree = edit_counts.document_tree(text, encoder.words(text), encoder.encode_words([text])[0])
        for _ in range(12):
            at = sorted(rng.integers(0, len(text) + 1, 2 * int(rng.integers(1, 4))).tolist())
            new = [["", " ", "word", " a\n\n", "  "][k] for k in rng.integers(0, 5, len(at) // 2)]
            edits = list(zip(at[::2], at[1::2], new))
            expected, done = "", 0
            for start, end, put in edits:
                expected, done = expected + text[done:start] + put, end
            expected += text[done:]
            text, _ = edit_counts.apply_edits(text, chars, tree, edits, encoder)
            assert text == expected and sum(chars) == len(text)
            assert edit_counts.total(tree) * 4 == len(ids_of(encoder._tokenizer, text)), (text, edits)


def test_masked_counts(docs, tokenizers):
    path = os.path.join(tokenizers, "byte_bpe_50k.json")
    # Made-up private details.
    rows = [(1, "write to ann.b@mail.example.com now"), (2, None), (3, "plain"), (4, "key " + "0a1b" * 10 + " at 10.0.0.7")]
    counted = edit_counts.with_private_edits(edit_counts.counted_documents(docs(rows), path))
    found = {r.doc_id: r for r in edit_counts.count_after_edits(counted, path).collect()}
    tokens = WordEncoder(path)._tokenizer
    for i, text in [(1, "write to [email] now"), (2, ""), (3, "plain"), (4, "key [key] at [address]")]:
        assert (found[i].text or "") == text and found[i].n_tokens_after * 4 == len(ids_of(tokens, text))
    assert [found[i].n_edits for i in (1, 2, 3, 4)] == [1, 0, 0, 2]


def test_long_batches_are_counted_in_small_parts(docs, tokenizers):
    parts = list(edit_counts.small_parts([pa.record_batch({"n": list(range(600))}), pa.record_batch({"n": [600]})]))
    assert max(part.num_rows for part in parts) <= 256
    assert [n for part in parts for n in part.column("n").to_pylist()] == list(range(601))
    path = os.path.join(tokenizers, "byte_bpe_50k.json")
    # Made-up addresses in every third text.
    texts = {i: "word " * (i % 5) + ("at 10.0.0.7" if i % 3 == 0 else "") for i in range(600)}
    counted = edit_counts.counted_documents(docs(list(texts.items())).coalesce(1), path)
    tokens = WordEncoder(path)._tokenizer
    rows = edit_counts.count_after_edits(edit_counts.with_private_edits(counted), path).collect()
    assert {r.doc_id: (r.n_edits, r.n_tokens * 4) for r in rows} == {
        i: (int(i % 3 == 0), len(ids_of(tokens, text))) for i, text in texts.items()}


def test_pieces_equal_the_model_and_decode_back(docs, tokenizers):
    from sentencepiece import SentencePieceProcessor

    path = os.path.join(tokenizers, "piece_bpe_32k.model")
    texts = [*ODD, "▁a ▁ b", "Thntted onerthe   wh\nand, ofthe: 1,234.5"]
    model, own = SentencePieceProcessor(model_file=path), PieceTransducer(path)
    for text, ids in zip(texts, own.encode(texts)):
        ids = np.frombuffer(ids, "<u4")
        assert ids.tolist() == model.encode(text)
        assert own.decode(ids) == text.replace("▁", " ")
    rows = {r.doc_id: r for r in encode_pieces(docs([(1, None), (2, "a b")]), path).collect()}
    assert bytes(rows[1].ids) == b"" and rows[1].decoded == "" and rows[2].decoded == "a b"


def test_lines_of_a_word_share_their_paths(tokenizers, monkeypatch):
    from sentencepiece import SentencePieceProcessor

    path = os.path.join(tokenizers, "piece_bpe_32k.model")
    own, found = PieceTransducer(path), []
    find = own.path
    monkeypatch.setattr(own, "path", lambda word: found.append(word) or find(word))
    text = "end.\nNext end.\nLast\n\n end"
    assert np.frombuffer(own.encode([text])[0], "<u4").tolist() == SentencePieceProcessor(model_file=path).encode(text)
    assert sorted(found) == sorted(["▁end", ".", "\n", "Next", "Last"])
