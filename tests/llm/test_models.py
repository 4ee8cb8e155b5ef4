import numpy as np
import pytest
from pyspark.sql import functions as F

from draftlens.llm import language, main_text, nearest, quality, word_hashes
from draftlens.llm.html_blocks import leaf_blocks

WORDS = {"aa": "lorem ipsum dolor sit amet", "bb": "zwölf größte straßen führen über", "cc": "който която който което всички"}


def made_texts(n, seed=0):
    """Made-up texts of three languages."""
    rng = np.random.default_rng(seed)
    return [(name, " ".join(rng.choice(words.split(), rng.integers(2, 30)))) for _ in range(n) for name, words in WORDS.items()]


def test_languages_of_held_out_texts():
    rows = made_texts(60)
    model = language.train_language_model([t for _, t in rows], [name for name, _ in rows])
    new = made_texts(40, seed=1)
    assert np.mean([model.predict(text)[0] == name for name, text in new]) > 0.97
    assert model.predict(None) == model.predict("12 !?") == ("und", 0.0)
    assert all(0 <= model.predict(text)[1] <= 1 for _, text in new)


def test_language_table(spark):
    rows = [(i, text, name, "x") for i, (name, text) in enumerate(made_texts(30))] + [(900, None, "aa", "x"), (901, "...", None, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score string")
    found = {r.doc_id: r for r in language.predict_languages(docs, language.fit_languages(docs)).collect()}
    assert len(found) == len(rows) and found[900].lang_pred == found[901].lang_pred == "und"
    kept = language.documents_in_known_languages(docs, docs)
    assert kept.columns == docs.columns and kept.count() >= 0.9 * (len(rows) - 2)
    none = docs.limit(0)
    assert language.predict_languages(docs, language.fit_languages(none)).filter("lang_pred <> 'und'").count() == 0


def test_texts_in_unlearned_languages_are_rejected(spark):
    rng = np.random.default_rng(8)
    rows = [(i, text, name) for i, (name, text) in enumerate(made_texts(300))]
    # Made-up wrong labels: a few texts carry the name of another language.
    labelled = [(i, text, "cc" if i in (0, 30, 60, 90, 120, 150) else name) for i, text, name in rows]
    unknown = [(5000 + i, " ".join(rng.choice("ὁ λόγος ἦν πρὸς τὸν θεόν".split(), 20)), None) for i in range(50)]
    unknown += [(6000 + i, " ".join(rng.choice("kuwa hiyo watu wengi mtoto nyumba".split(), 20)), None) for i in range(50)]
    docs = spark.createDataFrame(labelled + unknown, "doc_id long, text string, lang string")
    kept = {r.doc_id for r in language.documents_in_known_languages(docs, docs).collect()}
    assert len(kept & {i for i, _, _ in unknown}) <= 2
    assert len(kept & {i for i, _, _ in rows}) >= 0.99 * len(rows)


def test_good_documents_stay_and_junk_goes(spark):
    rng = np.random.default_rng(3)
    good = [" ".join(rng.choice(WORDS["aa"].split(), 40)) for _ in range(150)]
    junk = [" ".join(w + "&&&" for w in rng.choice(WORDS["aa"].split(), 40)) for _ in range(50)]
    docs = spark.createDataFrame(list(enumerate(good + junk)) + [(500, None), (501, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i < 150)) for i in range(0, 200, 2)] + [(7, None)], "doc_id long, quality int")
    kept = {r.doc_id for r in quality.choose_documents(docs, labels).filter("kept").collect()}
    assert len(kept & set(range(150))) >= 149 and len(kept & set(range(150, 200))) <= 1
    assert quality.choose_documents(docs.limit(0), labels).count() == 0
    assert quality.choose_documents(docs, labels.limit(0)).count() == 202


def test_importance_sample_equals_a_plain_version(spark):
    rng = np.random.default_rng(11)
    words = WORDS["aa"].split()
    texts = [" ".join(rng.choice(words[: 4 + i % 9], 1 + i % 7)) for i in range(90)] + [None, ""]
    labels = [(i, int(i % 9 < 4)) for i in range(0, 90, 2)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r for r in quality.importance_sample(docs, spark.createDataFrame(labels, "doc_id long, quality int")).collect()}
    size = 1 << quality.BUCKET_BITS
    grams = [np.concatenate([np.zeros(0, int), *word_hashes.ngram_buckets(t, quality.BUCKET_BITS)]).astype(int) for t in texts]
    raw, good = np.ones(size), np.ones(size)
    for own in grams:
        np.add.at(raw, own, 1)
    good += raw / raw.sum() * size
    for i, label in labels:
        if label:
            np.add.at(good, grams[i], 1)
    ratio = np.log(good / good.sum()) - np.log(raw / raw.sum())
    hashes = {r.doc_id: r.h for r in docs.select("doc_id", F.xxhash64("doc_id", F.lit(7)).alias("h")).collect()}
    keys = {}
    for i, own in enumerate(grams):
        assert found[i].log_ratio == pytest.approx(ratio[own].sum(), abs=1e-4)
        keys[i] = ratio[own].sum() - np.log(-np.log((hashes[i] % (1 << 52) + 0.5) / (1 << 52)))
    k = round(sum(1 / (1 + np.exp(-r.log_odds)) for r in found.values()))
    assert 0 < k < len(texts)
    assert {i for i, r in found.items() if r.kept} == set(sorted(keys, key=keys.get, reverse=True)[:k])


def test_good_documents_without_an_id_stay(spark):
    rng = np.random.default_rng(9)
    good = [" ".join(rng.choice(WORDS["aa"].split(), 40)) for _ in range(120)]
    junk = [" ".join(w + "&&&" for w in rng.choice(WORDS["aa"].split(), 40)) for _ in range(60)]
    rows = [(None if i % 3 == 0 else i, text, text in junk) for i, text in enumerate(good + junk)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, digest boolean")
    labels = spark.createDataFrame([(i, int(i < 120)) for i in range(180)], "doc_id long, quality int")
    kept = quality.good_documents(docs, labels)
    found = kept.filter("doc_id is null").collect()
    assert kept.columns == docs.columns
    assert sum(not r.digest for r in found) >= 39 and sum(r.digest for r in found) <= 1


@pytest.mark.parametrize("k", [1, 3, 10, 400, 1000])
def test_kth_greatest(spark, k):
    values = np.random.default_rng(4).normal(size=997).tolist() + [0.5, 0.5, 1e9]
    keys = spark.createDataFrame([(v,) for v in values], "key double")
    assert quality.kth_greatest(keys, k, bins=16) == sorted(values, reverse=True)[k - 1]


def brute(vectors, query, k):
    distance = {i: float(np.sqrt(((np.float64(v) - np.float64(vectors[query])) ** 2).sum())) for i, v in vectors.items() if i != query}
    return sorted(distance, key=lambda i: (distance[i], i))[:k]


def test_nearest_recall_ties_and_odd_vectors(spark):
    rng = np.random.default_rng(5)
    vectors = {i: rng.normal(size=24).astype("f4") for i in range(1500)}
    for i in range(100, 160):
        vectors[i] = vectors[100]
    rows = [(i, v.tolist()) for i, v in vectors.items()]
    rows += [(5000, None), (5100, [0.0] * 24), (5200, [float("nan")] * 24), (5300, [None] * 24), (5400, [1.0]), (None, [1.0] * 24)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = {}
    for r in nearest.nearest_neighbours(table, F.col("vec_id") % 50 == 0).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    assert sorted(found) == list(range(0, 1500, 50))
    assert found[100] == list(range(101, 111)) and found[150] == list(range(100, 110))
    assert np.mean([len(set(brute(vectors, q, 10)) & set(own)) / 10 for q, own in found.items()]) >= 0.9


def test_nearest_recall_in_a_table_of_few_hundred(spark, data_dir):
    rows = spark.read.parquet(f"{data_dir}/sf0.01/embeddings.parquet").select("vec_id", "embedding").collect()
    vectors, found = {r.vec_id: r.embedding for r in rows}, {}
    for r in nearest.nearest_embeddings(spark, f"{data_dir}/sf0.01").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    assert len(found) == 5
    assert np.mean([len(set(brute(vectors, q, 10)) & set(own)) / 10 for q, own in found.items()]) >= 0.9


def test_one_longer_vector_leaves_the_others(spark):
    # Made up: row 3 has a component too many, and so has one of the two rows 2.
    rows = [(0, [1.0, 0.0]), (1, [0.0, 1.0]), (2, [-1.0, 0.0]), (2, [1.0, 1.0, 1.0]), (3, [1.0, 0.0, 0.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = nearest.nearest_neighbours(table, F.col("vec_id") == 0).orderBy("rank").collect()
    assert [r.vec_id for r in found] == [1, 2]


def test_nearest_in_small_tables(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.0, 1.0]), (2, [-1.0, 0.0])], "vec_id long, embedding array<float>")
    found = nearest.nearest_neighbours(table, F.col("vec_id") == 0).orderBy("rank").collect()
    assert [(r.vec_id, round(r.score, 6)) for r in found] == [(1, 1.414214), (2, 2.0)]
    assert nearest.nearest_neighbours(table.limit(0), F.col("vec_id") == 0).count() == 0


def made_page(rng, article):
    """A made-up page with a menu, an article, reader comments and a footer."""
    words = WORDS["aa"].split()
    lines = [" ".join(rng.choice(words, rng.integers(8, 40))) + "." for _ in range(rng.integers(1, 6))]
    html = (
        "<html><head><title>t</title><script>var a='</p>';</script></head><body><nav><ul><li><a href=/>Home</a></ul></nav>"
        f"<{article}>" + "".join(f"<p><b>{line}<br>" if rng.random() < 0.3 else f"<p>{line}</p>" for line in lines)
        + f"</{article.split()[0]}><div class='comments'><p>{' '.join(rng.choice(words, 12))}</p></div><footer>&copy; x</footer>"
    )
    return html, "\n".join(lines)


def test_main_text_of_new_pages(spark):
    rng = np.random.default_rng(6)
    model = main_text.train_block_field([made_page(rng, a) for a in ("article", "div class=post") * 40])
    new = [made_page(rng, a) for a in ("article", "div class=post") * 20]
    assert np.mean([model.main_text(html) == text for html, text in new]) > 0.95
    rows = [(1, "u", None, 0), (2, None, "", 0), (3, "u", new[0][0], 0)]
    found = main_text.extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string, text int"), model)
    assert {r.page_id: (r.text, r.n_chars) for r in found.collect()} == {1: ("", 0), 2: ("", 0), 3: (new[0][1], len(new[0][1]))}


def test_main_text_on_sites_with_unknown_names():
    """Made-up pages whose class names say nothing: what stands where decides, not how it is called."""
    rng = np.random.default_rng(8)

    def page(*names):
        html, text = made_page(rng, f"div class={names[0]}")
        html = html.replace("div class='comments'", f"ol class={names[1]}><li").replace("</div><footer>", f"</ol><div id={names[2]}>")
        return html, text

    names = ["".join(rng.choice(list("bcdfgklm"), 7)) for _ in range(300)]
    model = main_text.train_block_field([page(*names[i:i + 3]) for i in range(0, 300, 3)])
    new = [page("primary", "commentlist", "colophon") for _ in range(40)]
    assert np.mean([model.main_text(html) == text for html, text in new]) >= 0.9


def test_viterbi_equals_the_best_of_all_labellings():
    rng = np.random.default_rng(7)
    blocks = leaf_blocks("<h1>One two</h1><p>Three</p><div class=ad>Buy</div><p>Four five six.</p><li>a")
    for _ in range(20):
        names = {name for b in blocks for name in main_text.block_features(b)}
        field = main_text.BlockField({name: rng.normal() for name in sorted(names)}, rng.normal(size=(2, 2)))
        own = [sum(field.weights[n] for n in main_text.block_features(b)) for b in blocks]

        def value(bits):
            return sum(o * b for o, b in zip(own, bits)) + sum(field.steps[a, b] for a, b in zip(bits, bits[1:]))

        best = max(np.ndindex(*[2] * len(blocks)), key=value)
        assert field.labels(blocks) == [bool(b) for b in best]


def test_leaf_blocks_of_broken_pages():
    html = "<!-- x --><p>a &amp; b<br>c<p><b>d  e</b><table><tr><td>f<td>g</table><style>p{}</style>h &copy"
    assert [b.text for b in leaf_blocks(html)] == ["a & b c", "d e", "f", "g", "h ©"]
    assert leaf_blocks(None) == leaf_blocks("<script>x") == []


def test_rows_without_end_tags_do_not_nest():
    html = "<table>" + "<tr><td>a<td><p>b" * 50_000 + "<tr><td><ul><li>c<li>d<table><tr><td>e</table>f</ul><td>g</table>h"
    blocks = leaf_blocks(html)
    assert [b.text for b in blocks] == ["a", "b"] * 50_000 + list("cdefgh")
    depth = []
    for block in blocks[-8:]:
        element, n = block.element, 0
        while element.parent:
            element, n = element.parent, n + 1
        depth.append(n)
    assert depth == [3, 4, 5, 5, 8, 5, 3, 0]


def test_place_is_relative_to_the_element_with_most_text():
    html = "<div><a href=/>menu</a></div><div><h1>t</h1><p>long text here<p>more</div><div id=secondary><p>side</p></div>"
    assert [(b.text, b.place) for b in leaf_blocks(html)] == [
        ("menu", "before"), ("t", "in"), ("long text here", "in"), ("more", "in"), ("side", "after")]


@pytest.mark.parametrize("start", ["<body><p>", "<p>", "<b>", "", "<noscript><link><body>"])
def test_a_head_without_end_tag_hides_no_text(start):
    html = f"<html><head><meta charset=utf-8>\n<title>t</title><noscript><img></noscript><script>x</script>\n{start}a <i>b</i><p>c"
    blocks = leaf_blocks(html)
    assert [b.text for b in blocks] == ["a b", "c"] and not any("head" in b.path for b in blocks)


def test_number_signs_are_no_letters():
    assert not any(map(language.has_letter, ["", "½", "² ①", "Ⅷ 12", "_ -"])) and language.has_letter("12 é")


def test_word_pairs_do_not_depend_on_slices(monkeypatch):
    text = "One two  three\nfour fünf " * 40 + "x" * 90 + " end"
    whole = sorted(np.concatenate(list(word_hashes.ngram_buckets(text, 20))).tolist())
    monkeypatch.setattr(word_hashes, "SLICE", 7)
    assert len(whole) == 2 * len(text.split()) - 1
    assert sorted(np.concatenate(list(word_hashes.ngram_buckets(text, 20))).tolist()) == whole
    assert list(word_hashes.ngram_buckets(None, 20)) == []
