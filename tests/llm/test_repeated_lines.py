import hashlib
import random

import numpy as np

from draftlens.llm import repeated_lines as lines

WHITE = " \t\n\x0b\x0c\r"


def key_of(line):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(WHITE))


def brute_force(rows, min_chars, min_documents):
    """(doc_id, lines, lost lines, text left) of each row, from a dictionary of all lines."""
    holders = {}
    for i, text in rows:
        for line in (text or "").split("\n"):
            if i is not None and len(key_of(line)) >= min_chars:
                holders.setdefault(key_of(line), set()).add(i)
    out = []
    for i, text in rows:
        own = (text or "").split("\n")
        lost = [len(h := holders.get(key_of(x), ())) >= min_documents and max(h) != i for x in own]
        out.append((i, len(own), sum(lost), "\n".join(x for x, gone in zip(own, lost) if not gone)))
    return out


def digests(rows):
    return sorted(((i, n, lost, hashlib.sha256(text.encode()).hexdigest()) for i, n, lost, text in rows), key=repr)


def test_lines_by_brute_force(spark, docs, tmp_path, monkeypatch):
    monkeypatch.setattr(lines, "SHARD_LINES", 16)  # many shards
    rng = random.Random(3)
    shared = ["".join(rng.choices("abcdé ", k=rng.randint(3, 40))) for _ in range(150)]
    rows = [
        (i, "\n".join(rng.choice([str.upper, str, lambda x: f"\t{x} \r"])(rng.choice(shared)) for _ in range(rng.randint(1, 30))))
        for i in range(120)
    ]
    menu = "Home - About us - Contact us"
    rows = [(i, f"{text}\n{menu}" if i % 2 else text) for i, text in rows]
    rows += [(500, None), (501, ""), (502, "\n\n"), (503, menu), (503, menu), (None, f"{menu}\nown words"), (504, f"{menu}\n" * 3000)]
    folder = str(tmp_path)
    docs(rows).write.parquet(f"{folder}/documents.parquet")
    found = lines.documents_without_repeated_lines(spark, folder).collect()
    assert sorted(map(tuple, found), key=repr) == digests(brute_force(rows, 20, 3))

    left = {(r.doc_id, r.text) for r in lines.without_repeated_lines(docs(rows), 5, 10).collect()}
    assert left == {(i, text) for i, _, lost, text in brute_force(rows, 5, 10) if lost}


def test_common_lines_are_found_without_their_shard(spark, docs, monkeypatch):
    rows = [(i, f"a line that everyone has\nthe line of number {i % 40:09d}") for i in range(200)]
    expected = {(i, text) for i, _, lost, text in brute_force(rows, 20, 3) if lost}
    for share in (1, 10, 10_000):  # none, one and all lines count as common
        monkeypatch.setattr(lines, "COMMON_SHARE", share)
        assert {(r.doc_id, r.text) for r in lines.without_repeated_lines(docs(rows)).collect()} == expected


def test_no_documents(docs):
    same, changed = lines.repeated_lines(docs([]))
    assert same.count() == changed.count() == 0


def test_shards_know_their_lines_only():
    rng = np.random.default_rng(0)
    line, rest = rng.integers(-2**62, 2**62, 4000), rng.integers(-2**31, 2**31, 4000).astype(np.int32)
    line[1] = line[0]  # 64 bits alone don't tell these two apart
    n = np.arange(2000)
    shard = lines.LineShard(lines.index_lines(line[:2000], rest[:2000], n, -n))
    known, counts, holders = shard.find(line, rest)
    assert known.tolist() == [True] * 2000 + [False] * 2000
    assert counts.tolist() == n.tolist() and holders.tolist() == (-n).tolist()
