"""Malformed and unusual pages: each affects its own rows only, and nothing is cut."""

import weakref

from pages_fixture import log_rows, page, season_row, season_table
from pyspark.sql import functions as F

from draftlens.functions import html_tokenizer
from draftlens.functions.html_tokenizer import tokenize_page
from draftlens.operators import html_tables as H
from draftlens.operators import player_pages as PP
from draftlens.operators.parse import parse_pages
from draftlens.sources.tables import read_roster_csv, write_csv

GOOD = page(season_table([season_row("2018", 10, 20, 300, 3, 5)]))


def test_wide_spans_are_expanded_whole(spark):
    table = season_table([season_row("2018", 10, 20, 300, 3, 5)]).replace('colspan="7"', 'colspan="1500"')
    wide = table.replace("<th>Season</th>", '<th colspan="1500">Season</th>')
    parsed = PP.tokenized_latest_pages(log_rows(spark, [{"player_id": "Wide0000", "fetch_id": 1, "html": page(wide)}]))
    names = [r.name for r in PP.season_table_headers(parsed).orderBy("col_idx").collect()]
    assert names[:1500] == ["Season"] * 1500 and names[1500:1502] == ["Age", "Tm"] and len(names) == 1514


def test_a_span_in_a_season_row_moves_later_cells(spark):
    row = season_row("2018", 10, 20, 300, 3, 5).replace("<td>24</td><td>ABC</td>", '<td colspan="2">both</td>')
    parsed = PP.tokenized_latest_pages(log_rows(spark, [{"player_id": "Span0000", "fetch_id": 1, "html": page(season_table([row]))}]))
    assert [(r.season, r.g, r.yds, r.av) for r in PP.season_rows(parsed).collect()] == [("2018", "10", "300", "5")]


def test_no_span_loses_a_page_or_its_columns(spark):
    # The upper header spans more columns than there are numbers; a leaf cell spans three million.
    wide = GOOD.replace('colspan="7"', 'colspan="99999999999"')
    late = GOOD.replace("<th>Tgt</th>", '<th colspan="3000000">Tgt</th>').replace("<td>9</td>", '<td colspan="3000000">9</td>')
    pages = {"Wide0000": wide, "Late0000": late, "Good0000": GOOD}
    log = log_rows(spark, [{"player_id": p, "fetch_id": i, "html": html} for i, (p, html) in enumerate(pages.items())])
    parsed = PP.tokenized_latest_pages(log)
    rows = {r.player_id: tuple(r)[1:] for r in PP.season_rows(parsed).collect()}
    assert rows["Wide0000"] == rows["Good0000"] and rows["Late0000"][:5] == rows["Good0000"][:5]
    assert rows["Late0000"][-1] == rows["Good0000"][-1] == "5"  # AV, by its name far to the right
    assert rows["Late0000"][5:7] == ("9", "9")  # columns 9 and 11 lie within the wide cell
    listed = PP.season_table_headers(parsed.filter("player_id = 'Late0000'"))
    assert listed.groupBy("name").count().filter("name = 'Tgt'").first()["count"] == 3_000_000
    assert listed.filter("name = 'AV'").first().col_idx == 3_000_013


def test_a_page_that_cannot_be_read_fails_alone(spark, monkeypatch):
    def tokenize(html, **wanted):
        result = tokenize_page(html, **wanted)
        if "bad" in html:
            result["tables"][0]["table_idx"] = 1 << 40  # fits no column
        return result

    monkeypatch.setattr(html_tokenizer, "tokenize_page", tokenize)
    log = log_rows(spark, [{"player_id": "Badd0000", "fetch_id": 1, "html": GOOD + "bad"}, {"player_id": "Good0000", "fetch_id": 2, "html": GOOD}])
    parsed = PP.tokenized_latest_pages(log)
    assert {r.player_id: r.parse_error is None for r in parsed.collect()} == {"Badd0000": False, "Good0000": True}
    assert [r.player_id for r in PP.table_catalog(parsed).collect()] == ["Good0000"]


def test_facts_are_handed_on_before_a_batch_ends(spark, monkeypatch):
    class Facts(dict):
        """Unlike a plain dict it can be watched by weak references."""

    seen = []

    def tokenize(html, **wanted):
        held = sum(facts() is not None for facts in seen)
        result = Facts(tokenize_page(html, **wanted), meta_lines=[str(held)])
        seen.append(weakref.ref(result))
        return result

    monkeypatch.setattr(html_tokenizer, "tokenize_page", tokenize)
    long = GOOD.replace("</body>", f"<script>{'x' * 200_000}</script></body>")
    parsed = parse_pages(spark.range(40, numPartitions=1).select("id", F.lit(long).alias("html"))).collect()
    assert [r.id for r in parsed] == list(range(40))
    assert max(int(r.meta_lines[0]) for r in parsed) < 10


def test_only_wanted_facts_are_collected(spark):
    hidden = f"<!-- {season_table([season_row('2019', 1, 2, 3, 4, 5)])} --><!-- 2x Recognition --><!-- ad -->"
    html = page(hidden + '<table id="games"><tr><td>1</td></tr></table>' + season_table([season_row("2018", 10, 20, 300, 3, 5)]))
    log = log_rows(spark, [{"player_id": "Good0000", "fetch_id": 1, "html": html}])
    whole = PP.tokenized_latest_pages(log)
    seasons = PP.tokenized_latest_pages(log, wanted=H.SEASONS_ONLY)
    row = seasons.first()
    assert [t.table_id for t in row.tables] == ["receiving_and_rushing"] and row.comments == row.meta_paras == []
    assert PP.career_totals(seasons).collect() == PP.career_totals(whole).collect()
    honors = PP.tokenized_latest_pages(log, wanted=H.SEASONS_AND_HONORS)
    assert [(c.comment_idx, c.text) for c in honors.first().comments] == [(2, "2x Recognition")]
    assert PP.honors_from_pages(honors).collect() == PP.honors_from_pages(whole).collect()


def test_only_its_own_end_tag_closes_a_table():
    assert tokenize_page('<div><table id="x"><tr><td>1</div>')["tables"] == []
    tables = tokenize_page('<div><table id="x"><tr><td>1</div><td>2</table></div><table id="y"></table>')["tables"]
    assert [(t["table_id"], [len(r["cells"]) for r in t["rows"]]) for t in tables] == [("x", [2]), ("y", [])]


def test_profile_counts_of_a_page_without_a_body(spark):
    log = log_rows(spark, [{"player_id": "None0000", "fetch_id": 1, "html": None}, {"player_id": "Good0000", "fetch_id": 2, "html": GOOD}])
    parsed = PP.tokenized_latest_pages(log)
    found = {r.player_id: r for r in PP.page_profile(parsed.withColumn("html_chars", F.lit(0))).collect()}
    assert (found["None0000"].comments, found["None0000"].matching_comments, found["None0000"].tables) == (0, 0, 0)
    assert (found["Good0000"].comments, found["Good0000"].tables, found["Good0000"].season_rows) == (0, 1, 1)


def test_quoted_names_survive_csv(spark, tmp_path):
    out = str(tmp_path / "roster")
    name = 'Jo "JJ" Doe, Jr'
    write_csv(spark.createDataFrame([(name, 12, "DoeJo00")], "Player string, Pick int, Player_ID string"), out)
    row = read_roster_csv(spark, out).first()
    assert (row.player, row.pick, row.player_id) == (name, 12, "DoeJo00")
