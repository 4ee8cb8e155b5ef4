import hashlib
import itertools
import random

from pyspark.sql import functions as F

from draftlens.llm.components import connected_components
from draftlens.llm.exact_copies import content_chunks, exact_copies, without_exact_copies
from draftlens.llm.near_copies import near_copies, near_fingerprints, simhash, without_near_copies


def test_exact_copies_by_brute_force(docs):
    long = "Some words, then more. " * 3000
    texts = ["Abc", "aBC", "É", "é", None, "", " ", long, long.upper(), long[:-1], "x" * 50_000, "x" * 50_001]
    rows = list(enumerate(texts)) + [(20, "abc")]
    lower = {i: "".join(c.lower() if "A" <= c <= "Z" else c for c in t or "") for i, t in rows}
    found = {r.doc_id: r for r in exact_copies(docs(rows)).collect()}
    assert len(found) == len(rows)
    for i, text in lower.items():
        same = [j for j, other in lower.items() if other == text]
        digest = hashlib.sha256(text.encode()).hexdigest()
        r = found[i]
        assert (r.keep_id, r.group_size, r.kept, r.text_sha256) == (max(same), len(same), i == max(same), digest)
    left = without_exact_copies(docs(rows))
    assert left.columns == docs(rows).columns and left.count() == len(set(lower.values()))


def test_repeated_rows_and_empty_tables(docs):
    found = exact_copies(docs([(1, "a"), (1, "a"), (2, "b")])).collect()
    assert sorted((r.doc_id, r.group_size, r.kept) for r in found) == [(1, 2, False), (1, 2, True), (2, 1, True)]
    assert exact_copies(docs([])).count() == 0 and near_copies(docs([])).count() == 0


def test_of_repeated_rows_one_stays(docs):
    rows = docs([(1, "a b c d"), (1, "a b c d"), (2, "A b c d"), (2, "a b c d"), (3, "e"), (3, "f")])
    for stage, left in ((without_exact_copies, [2, 3, 3]), (without_near_copies, [1, 3, 3])):
        found = stage(rows)
        assert found.columns == rows.columns and sorted(r.doc_id for r in found.collect()) == left


def test_rows_without_an_id_stay(docs):
    rows = docs([(None, "a b c d"), (None, "a b c d"), (None, "e"), (None, "f"), (3, "f")])
    for stage in (without_exact_copies, without_near_copies):
        assert sorted((r.text, r.doc_id) for r in stage(rows).collect()) == [("a b c d", None), ("e", None), ("f", 3)]


def test_chunks_join_to_the_text(docs):
    rng = random.Random(0)
    words = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(500)]
    text = "".join(" ".join(rng.choices(words, k=9)) + rng.choice(".!\n") for _ in range(2000)) + "y" * 40_000
    chunks = docs([(1, text)]).select(content_chunks(F.col("text")).alias("c")).first().c
    assert "".join(chunks) == text and len(chunks) > 5
    shifted = docs([(1, "more text " * 10 + text)]).select(content_chunks(F.col("text")).alias("c")).first().c
    assert len(set(chunks) & set(shifted)) > len(set(chunks)) // 2


def linked(values, near):
    """The least value reachable from each, by comparing all pairs."""
    least = {v: v for v in values}
    for _ in values:
        for a, b in itertools.permutations(values, 2):
            if near(a, b):
                least[a] = min(least[a], least[b])
    return least


def test_fingerprints_are_linked_by_brute_force(spark):
    base = [0, -1, 0x123456789ABCDEF, -(1 << 63), 1 << 62]
    values = sorted({v ^ 1 << i ^ 1 << j for v in base[2:4] for i in (0, 1, 40) for j in (1, 2, 62)} | set(base) | {0b11, 0b1111, 0b1111111})
    links = near_fingerprints(spark.createDataFrame([(v,) for v in values], "bits long"))
    near = lambda a, b: ((a ^ b) & (1 << 64) - 1).bit_count() <= 2
    pairs = links.collect()
    assert all(near(r.u, r.v) for r in pairs)
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert {v: found.get(v, v) for v in values} == linked(values, near)


def test_simhash_words_and_case():
    assert simhash(None) == simhash("") == simhash(" \n\t") == 0
    assert simhash("One  two\nTHREE four") == simhash("one two three four")
    assert simhash("a\x1cb") != simhash("a b")


def test_near_copies_of_long_texts(docs):
    words = [f"w{i}" for i in range(4000)]
    changed = words.copy()
    changed[7] = "other"
    rows = [(5, " ".join(words)), (3, " ".join(changed)), (9, "something else entirely, in a few words"), (8, None), (2, "")]
    found = {r.doc_id: r for r in near_copies(docs(rows)).collect()}
    assert {i: r.component_id for i, r in found.items()} == {5: 3, 3: 3, 9: 9, 8: 2, 2: 2}
    assert found[8].fingerprint == "0" * 16 and len(found[5].fingerprint) == 16
    assert sorted(r.doc_id for r in without_near_copies(docs(rows)).collect()) == [2, 3, 9]


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(40)] + [(99, 98), (98, 99), (50, 50), (None, 1)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "u long, v long")).collect()}
    assert found == {**{i: 0 for i in range(41)}, 98: 98, 99: 98, 50: 50}
