from draftlens.functions.html_tokenizer import tokenize_page


def test_comments_numbered_stripped_and_cut_off_comment_runs_to_end():
    html = "<p>a</p><!--  one  --><script>var s='<!-- not a comment -->';</script><!----><!-- cut"
    r = tokenize_page(html)
    assert [(c["comment_idx"], c["text"]) for c in r["comments"]] == [(1, "one"), (2, ""), (3, "cut")]


def test_tables_in_comments_numbered_in_source_order():
    html = (
        '<table id="a"><tr><td>1</td></tr></table>'
        '<div id="all_b"><!-- <table id="b"><tbody><tr><td>2</td></tr></tbody></table> --></div>'
        '<table id="c"><tr><td>3</td></tr></table>'
    )
    r = tokenize_page(html)
    got = [(t["table_idx"], t["table_id"], t["comment_idx"]) for t in r["tables"]]
    assert got == [(1, "a", None), (2, "b", 1), (3, "c", None)]
    assert {"div_id": "all_b", "comment_idx": 1} in r["wrappers"]


def test_unclosed_table_is_not_listed():
    r = tokenize_page('<table id="x"><tr><td>1</td></tr></table><table id="y"><tr><td>2')
    assert [t["table_id"] for t in r["tables"]] == ["x"]


def test_cells_sections_spans_entities_and_attributes():
    html = (
        '<table><thead><tr><th colspan="2">H</th><th colspan="x">I</th></tr></thead>'
        '<tbody><tr class="thead"><td data-stat="g"> 1,100 </td><td>A &amp; B</td></tr></tbody>'
        '<tfoot><tr><td data-append-csv="Ab.c00">Career</td></tr></tfoot></table>'
    )
    rows = tokenize_page(html)["tables"][0]["rows"]
    assert [(r["section"], r["row_idx"], r["row_class"]) for r in rows] == [
        ("head", 0, None), ("body", 0, "thead"), ("foot", 0, None)]
    head = rows[0]["cells"]
    assert [(c["colspan"], c["text"]) for c in head] == [(2, "H"), (1, "I")]
    body = rows[1]["cells"]
    assert body[0]["data_stat"] == "g" and body[0]["text"] == "1,100"
    assert body[1]["text"] == "A & B"
    assert rows[2]["cells"][0]["attrs"]["data-append-csv"] == "Ab.c00"


def test_meta_box_text_and_label_paragraphs():
    html = (
        '<div id="meta"><h1>Jo Doe</h1><p><strong>G</strong>: 41</p>'
        '<p><strong>AV:</strong>&nbsp;12 more</p><p>no label</p></div>'
        '<div id="meta"><p><strong>G</strong>: 99</p></div>'
    )
    r = tokenize_page(html)
    assert r["meta_found"]
    assert r["meta_nodes"][0] == "Jo Doe"
    assert [(p["p_idx"], p["label"], p["value"]) for p in r["meta_paras"]] == [
        (1, "G", "41"), (2, "AV", "12 more")]


def test_script_with_markup_does_not_break_structure():
    html = '<script>var t="</p><table>";</script><table id="t"><tr><td>ok</td></tr></table>'
    r = tokenize_page(html)
    assert [t["table_id"] for t in r["tables"]] == ["t"]
