import random
from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from draftlens.llm import manifest


def H(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def tree(nodes):
    """The root of a list of hashes, and for each the hashes beside its path with their side."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, i in zip(paths, at):
            path.append((i & 1, nodes[i ^ 1] if i ^ 1 < len(nodes) else ""))
        nodes, at = [H(*nodes[i:i + 2]) for i in range(0, len(nodes), 2)], [i >> 1 for i in at]
    return nodes[0], paths


def brute_force(rows):
    """The rows of the manifest of (doc_id, lang, leaf, received)."""
    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append(row)
    groups = [groups[lang] for lang in sorted(groups, key=lambda x: (x is not None, (x or "").encode()))]
    for group in groups:
        group.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[2]))
    trees = [tree([r[2] for r in group]) for group in groups]
    root, tops = tree([subroot for subroot, _ in trees])
    out = []
    for group, (subroot, paths), top in zip(groups, trees, tops):
        for (doc_id, _, leaf, received), path in zip(group, paths):
            fold = received
            for right, beside in path + top:
                fold = H(beside, fold) if right else H(fold, beside)
            out.append((doc_id, leaf, subroot, root, H(*(b for _, b in path + top)), fold, fold == root))
    return sorted(out, key=repr)


def found(spark, rows):
    df = spark.createDataFrame(rows, "doc_id long, lang string, leaf string, received string")
    return sorted(map(tuple, manifest.verified_rows(df).collect()), key=repr)


def leaves(ids, lang, rng):
    return [(i, lang, leaf := H(str(rng.random())), leaf if rng.random() < 0.8 else H("changed")) for i in ids]


@pytest.mark.parametrize("slots", [2, 10])
def test_manifest_by_brute_force(spark, monkeypatch, slots):
    monkeypatch.setattr(manifest, "LEVELS", slots)
    monkeypatch.setattr(manifest, "SLOTS", 1 << slots)
    rng = random.Random(5)
    rows = leaves(range(0, 130, 2), "en", rng) + leaves([7], "é", rng) + leaves([63, 64, -1, -64, 1 << 62, -(1 << 62), 5000], "", rng)
    rows += leaves([None] * 9 + [5] * 4 + [6, 69, 70], None, rng)
    rows += [rows[3]] * 7 + [rows[-1]] * 2  # rows that repeat
    rng.shuffle(rows)
    assert found(spark, rows) == brute_force(rows)


def test_a_lone_row_and_none(spark):
    row = (1, "en", H("a"), H("a"))
    assert found(spark, [row]) == [(1, H("a"), H("a"), H("a"), H(""), H("a"), True)]
    assert found(spark, []) == []


def test_row_hash_tells_missing_from_empty(spark):
    df = spark.createDataFrame([(12, "é", None, "")], "a long, b string, c string, d string")
    assert df.select(manifest.row_hash(*map(F.col, "abcd"))).first()[0] == H("2:12", "2:é", "-", "0:")
