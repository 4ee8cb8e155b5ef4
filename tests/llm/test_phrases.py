import random
import re
from collections import Counter

import numpy as np
import pytest

from draftlens.llm import phrases


def brute_force(rows, min_count, top):
    counts, totals, out = {}, Counter(), []
    for lang, text in rows:
        text = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
        own = counts.setdefault(lang or "und", Counter())
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", text):
            words = re.findall(r"[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            own.update(tuple(words[i:i + n]) for n in range(1, 5) for i in range(len(words) - n + 1))
    for lang, f in counts.items():
        often = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        kept = []
        for p, a in often.items():
            if any(100 * b >= 80 * a and any(q[i:i + len(p)] == p for i in range(len(q) - len(p) + 1)) for q, b in often.items() if len(q) > len(p)):
                continue
            score, _, left, right = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            kept.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(kept)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(out)


def made_up_rows(seed, n):
    rng = random.Random(seed)
    words = ["New", "york", "the", "of", "état", "a\x1cb", "\xa0", "x", "city", "state", "日本"]
    fixed = ["new york city", "state of the state", "x x x x", "THE\tcity"]
    rows = []
    for _ in range(n):
        parts = [rng.choice(fixed) if rng.random() < 0.3 else rng.choice(words) for _ in range(rng.randint(0, 40))]
        rows.append((rng.choice(["en", "en", "fr", None]), "".join(p + rng.choice([" ", " ", "  ", ", ", ".", "\n", "\r\n"]) for p in parts)))
    return rows + [("en", None), ("en", ""), ("fr", "..."), ("und", "new york")]


@pytest.mark.parametrize("block,runs,top", [(1 << 22, 1 << 22, 2000), (500, 200, 7)])
def test_phrases_by_brute_force(spark, monkeypatch, block, runs, top):
    monkeypatch.setattr(phrases, "BLOCK_WORDS", block)
    monkeypatch.setattr(phrases, "FILTER_RUNS", runs)
    monkeypatch.setattr(phrases, "SLICE", 50)
    rows = made_up_rows(1, 300)
    df = spark.createDataFrame([(lang, text, 1) for lang, text in rows], "lang string, text string, n int").repartition(3)
    found = sorted(map(tuple, phrases.collocations(df, min_count=5, top=top).collect()))
    assert len(found) > 15 and found == brute_force(rows, 5, top)


def test_no_documents_and_no_phrases(spark):
    schema = "lang string, text string"
    assert phrases.collocations(spark.createDataFrame([], schema)).count() == 0
    assert phrases.collocations(spark.createDataFrame([("en", "a b")], schema)).count() == 0


@pytest.mark.parametrize("bits", [4, 34, 64])
@pytest.mark.parametrize("named", [0, 3])
def test_filters_give_their_numbers_back(bits, named):
    rng = np.random.default_rng(bits)
    high, low = (rng.integers(0, 2**bits, 3000, np.uint64, endpoint=False) if bits < 64 else rng.integers(0, 2**64 - 1, 3000, np.uint64) for _ in range(2))
    counts = rng.integers(1, 2**40, 3000).astype(np.uint64)
    assert all(np.array_equal(a, b) for a, b in zip(phrases.restored(*phrases.permuted(high, low, bits), bits), (high, low)))
    expected = phrases.summed(high, low, counts)
    parts = []
    numbers = (expected[0] >> np.uint64(bits - named)) if named else np.zeros(len(expected[0]), np.uint64)
    for number in np.unique(numbers).tolist():
        own = [x[numbers == number] for x in expected]
        parts.append(phrases.read_filter(phrases.stored_filter(*own, bits, named), number, bits, named))
    assert all(np.array_equal(np.concatenate(a), b) for a, b in zip(zip(*parts), expected))
