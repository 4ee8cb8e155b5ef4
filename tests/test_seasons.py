from pages_fixture import log_rows, page, season_row, season_table

from draftlens.operators import player_pages as PP

TRADED = [
    season_row("2018", 10, 20, "1,100", 3, 5),
    season_row("2019*", 16, 80, 900, 6, 9),
    season_row("2020", 16, 70, 800, 5, 8),  # combined row of a traded season
    season_row("2020", 8, 30, 300, 2, 3),  # per-team row: dropped as a repeat
    '<tr class="thead"><th>Season</th><td>Age</td></tr>',
    season_row("2021", "", 10, 100, 1, "x"),
    '<tr><td colspan="15">Did not play</td></tr>',
]
FOOTER = season_row("Career", 50, 210, 3100, 17, 25)


def parsed_for(spark, pages):
    rows = [{"player_id": pid, "fetch_id": i + 1, "html": html} for i, (pid, html) in enumerate(pages)]
    return PP.tokenized_latest_pages(log_rows(spark, rows))


def test_clean_seasons_keep_first_of_each_numeric_season(spark):
    parsed = parsed_for(spark, [("TestAa00", page(season_table(TRADED, FOOTER)))])
    got = sorted(tuple(r) for r in PP.clean_seasons(parsed).select("season", "g", "yds", "av", "has_text").collect())
    assert got == [(2018, 10, 1100, 5, False), (2020, 16, 800, 8, False), (2021, None, 100, None, True)]


def test_career_totals_sum_or_zero_and_missing_table(spark):
    empty = season_table([season_row("Career", 1, 1, 1, 1, 1)])
    parsed = parsed_for(spark, [
        ("TestAa00", page(season_table(TRADED, FOOTER))),
        ("TestBb00", page(empty)),
        ("TestCc00", page("<p>no table</p>")),
    ])
    got = {r["player_id"]: tuple(r)[1:] for r in PP.career_totals(parsed).collect()}
    assert got == {"TestAa00": (13, 26, 100, 2000, 9), "TestBb00": (0, 0, 0, 0, 0)}


def test_season_rows_expand_spans_and_keep_header_repeats(spark):
    parsed = parsed_for(spark, [("TestAa00", page(season_table(TRADED, FOOTER)))])
    rows = PP.season_rows(parsed).orderBy("row_idx").collect()
    assert len(rows) == len(TRADED)
    assert rows[4]["row_class"] == "thead" and rows[4]["g"] is None
    assert rows[6]["season"] == "Did not play" and rows[6]["g"] == "Did not play"


def test_visible_lookup_ignores_commented_table_but_other_modes_find_it(spark):
    hidden = f'<div id="all_receiving_and_rushing"><!-- {season_table(TRADED)} --></div>'
    parsed = parsed_for(spark, [("TestAa00", page(hidden))])
    modes = {r["mode"]: (r["found"], r["comment_idx"]) for r in PP.locate_season_table(parsed).collect()}
    assert modes["visible"] == (False, None)
    assert modes["comment_by_id"] == (True, 1)
    assert modes["wrapper_comment"] == (True, 1)
    assert modes["visible_then_comment"] == (True, 1)


def test_honors_prefer_recognition_comment_even_a_decoy(spark):
    meta = '<div id="meta"><p>3x Pro Bowl</p></div>'
    parsed = parsed_for(spark, [
        ("TestAa00", page("<!-- Recognition: 5x Pro Bowl, 2x All-Pro, 2020 OPOY -->", meta)),
        ("TestBb00", page("<!-- Recognition pending -->", meta)),
        ("TestCc00", page("", meta)),
    ])
    got = {r["player_id"]: (r["pro_bowls"], r["all_pros"], r["opoy"]) for r in PP.honors_from_pages(parsed).collect()}
    assert got == {"TestAa00": (5, 2, True), "TestBb00": (0, 0, False), "TestCc00": (3, 0, False)}


def test_garbage_page_yields_no_table_and_keeps_others(spark):
    parsed = parsed_for(spark, [("TestAa00", page(season_table(TRADED))), ("TestBb00", "<table><tr><td>&#99999999;<<>")])
    assert PP.career_totals(parsed).count() == 1
    assert parsed.count() == 2


def test_best_season_by_yards_ties_to_earlier_row(spark):
    rows = [season_row("2018", 10, 20, 500, 3, 5), season_row("2019", 12, 30, 500, 2, 7),
            season_row("2020", 12, 30, "x", 2, 7)]
    parsed = parsed_for(spark, [("TestAa00", page(season_table(rows)))])
    got = [tuple(r) for r in PP.best_seasons(parsed).collect()]
    assert got == [("TestAa00", 3, 2018, 10, 20, 500, 3, 5)]


def test_season_trends_count_each_player_season_once(spark):
    from pages_fixture import roster_rows

    from draftlens.operators import reports as RP
    parsed = parsed_for(spark, [
        ("TestAa00", page(season_table([season_row("2018", 10, 20, 300, 3, 5), season_row("2019", 12, 30, 500, 2, 7)]))),
        ("TestBb00", page(season_table([season_row("2018", 14, 40, 700, 5, 9)]))),
    ])
    ro = roster_rows(spark, [{"player_id": "TestAa00", "player": "a", "league": "lg1"},
                             {"player_id": "TestAa00", "player": "a", "league": "lg1"},
                             {"player_id": "TestBb00", "player": "b", "league": "lg1"}])
    got = sorted(tuple(r) for r in RP.season_trends(PP.clean_seasons(parsed), ro).collect())
    assert got == [("lg1", 2018, 2, 12.0, 30.0, 500.0, 4.0), ("lg1", 2019, 1, 12.0, 30.0, 500.0, 2.0)]


def test_meta_lookups_three_places(spark):
    meta = ('<div id="meta"><p><strong>G</strong>: 4</p><p><strong>G</strong>: 41</p>'
            '<div><span><strong>AV</strong></span><span>12</span></div></div>')
    parsed = parsed_for(spark, [("TestAa00", page("", meta))])
    got = {r["method"]: (r["games_played"], r["career_av"]) for r in PP.meta_lookups(parsed).collect()}
    assert got == {"paragraph": (41, None), "last_child": (4, None), "next_sibling": (41, 12)}


def test_honors_by_season_marks(spark):
    rows = [season_row("2018", 10, 20, 300, 3, 5), season_row("2019*+", 16, 90, 1300, 9, 15),
            season_row("2020*", 16, 80, 1000, 6, 12), season_row("2020", 8, 30, 300, 2, 3),
            season_row("Career", 1, 1, 1, 1, 1)]
    parsed = parsed_for(spark, [("TestAa00", page(season_table(rows)))])
    got = sorted(tuple(r)[1:] for r in PP.honors_by_season(parsed).collect())
    assert got == [(2018, False, False), (2019, True, True), (2020, True, False)]


def test_honors_mark_audit(spark):
    rows = [season_row("2018*", 10, 20, 300, 3, 5), season_row("2019*+", 16, 90, 1300, 9, 15)]
    parsed = parsed_for(spark, [
        ("TestAa00", page(season_table(rows) + "<!-- Recognition: 2x Pro Bowl, 1x All-Pro -->")),
        ("TestBb00", page(season_table(rows) + "<!-- Recognition: 3x Pro Bowl -->")),
    ])
    got = {r["player_id"]: tuple(r)[1:] for r in PP.honors_mark_audit(parsed).collect()}
    assert got == {"TestAa00": (2, 2, 1, 1, True), "TestBb00": (2, 3, 1, 0, False)}


def test_receiving_share_uses_both_yards_columns(spark):
    # HEADER has Yds at 9 (receiving) and 12 (rushing); season_row puts 0 in the rushing cells.
    rows = [season_row("2018", 10, 20, 300, 3, 5), season_row("2018", 1, 1, 999, 1, 1)]
    html = page(season_table(rows).replace("<td>0</td><td>0</td>", "<td>100</td><td>1</td>", 1))
    parsed = parsed_for(spark, [("TestAa00", html)])
    got = [tuple(r) for r in PP.receiving_share(parsed).collect()]
    assert got == [("TestAa00", 300, 100, 0.75)]


def test_team_changes_lists_per_team_rows(spark):
    def row(season, team):
        return season_row(season, 8, 10, 100, 1, 1).replace("<td>ABC</td>", f"<td>{team}</td>", 1)

    rows = [row("2018", "AAA"), row("2019*", "2TM"), row("2019", "BBB"), row("2019", "CCC"), row("2020", "CCC")]
    parsed = parsed_for(spark, [("TestAa00", page(season_table(rows)))])
    got = [tuple(r) for r in PP.team_changes(parsed).collect()]
    assert got == [("TestAa00", 2019, "2TM", 2, ["BBB", "CCC"])]
