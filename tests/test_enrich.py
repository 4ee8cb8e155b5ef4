from pages_fixture import log_rows, page, roster_rows, season_row, season_table

from draftlens.operators import enrich as E

GOOD = page(season_table([season_row("2018", 10, 20, 300, 3, 5), season_row("2019", 12, 30, 400, 2, 7)]))
TEXT = page(season_table([season_row("2018", 10, 20, 300, 3, "x")]))
NO_TABLE = page("<p>nothing</p>")


def roster(spark):
    return roster_rows(spark, [
        {"player_id": "Good0000", "player": "a"},
        {"player_id": "Text0000", "player": "b", "career_av": "N/A"},
        {"player_id": "NoTb0000", "player": "c", "career_av": ""},
        {"player_id": "Rate0000", "player": "d", "career_av": None, "note": "old"},
        {"player_id": "Errr0000", "player": "e"},
        {"player_id": "Fail0000", "player": "f"},
        {"player_id": "Done0000", "player": "g", "career_av": "3", "note": "Success"},
        {"player_id": "None0000", "player": "h"},
    ])


def pages(spark):
    return log_rows(spark, [
        {"player_id": "Good0000", "fetch_id": 1, "html": GOOD},
        {"player_id": "Good0000", "fetch_id": 1, "html": GOOD},  # a repeated log row
        {"player_id": "Text0000", "fetch_id": 2, "html": TEXT},
        {"player_id": "NoTb0000", "fetch_id": 3, "html": NO_TABLE},
        {"player_id": "Rate0000", "fetch_id": 4, "status": 429},
        {"player_id": "Errr0000", "fetch_id": 5, "status": None, "error": "ReadTimeout"},
        {"player_id": "Fail0000", "fetch_id": 6, "status": 404, "html": "<html>gone</html>"},
        {"player_id": "Done0000", "fetch_id": 7, "html": GOOD},
    ])


def by_id(df):
    return {r["player_id"]: (r["career_av"], r["games_played"], r["note"]) for r in df.collect()}


def test_smart_leaves_rate_limited_and_finished_rows(spark):
    got = by_id(E.enrich_av_games_smart(roster(spark), pages(spark)))
    assert got == {
        "Good0000": (12, 22, "Success"),
        "Text0000": (None, None, "Non-numeric cell"),
        "NoTb0000": (None, None, "Table not found"),
        "Rate0000": (None, None, "old"),
        "Errr0000": (None, None, "ReadTimeout"),
        "Fail0000": (None, None, "Request failed"),
        "Done0000": (3, None, "Success"),
        "None0000": (None, None, None),
    }


def test_safe_uses_lenient_sums(spark):
    got = by_id(E.enrich_av_games_safe(roster(spark), pages(spark)))
    assert got["Text0000"] == (None, 10, "Success")
    assert got["Rate0000"] == (None, None, "old")


def test_basic_recomputes_every_row(spark):
    got = by_id(E.enrich_av_games_basic(roster(spark), pages(spark)))
    assert got["Done0000"] == (12, 22, "Success")
    assert got["Rate0000"] == (None, None, "Request failed")
    assert got["None0000"] == (None, None, None)


def test_full_profile_updates_by_outcome(spark):
    df = E.enrich_profiles_full(roster(spark), pages(spark))
    got = {r["player_id"]: r for r in df.collect()}
    assert got["Good0000"]["note"] == "Parsed" and got["Good0000"]["rec_per_game"] == 2.27
    assert got["Good0000"]["successful"] is False
    assert got["NoTb0000"]["career_av"] is None and got["NoTb0000"]["pro_bowls"] == 0
    assert got["Errr0000"]["note"] == "Request error: ReadTimeout"
    assert got["Rate0000"]["note"] == "old"
    assert df.count() == 8


def test_resumable_takes_first_decisive_attempt_of_latest_run(spark):
    ro = roster_rows(spark, [{"player_id": "Retr0000", "player": "a"}, {"player_id": "Max00000", "player": "b"}])
    log = log_rows(spark, [
        {"player_id": "Retr0000", "fetch_id": 10, "run_id": 1, "attempt": 1, "status": 404, "minute": 1},
        {"player_id": "Retr0000", "fetch_id": 11, "run_id": 2, "attempt": 1, "status": 429, "minute": 2},
        {"player_id": "Retr0000", "fetch_id": 12, "run_id": 2, "attempt": 2, "html": TEXT, "minute": 3},
        {"player_id": "Retr0000", "fetch_id": 13, "run_id": 2, "attempt": 3, "html": GOOD, "minute": 4},
        {"player_id": "Max00000", "fetch_id": 20, "run_id": 2, "attempt": 1, "status": 429, "minute": 1},
        {"player_id": "Max00000", "fetch_id": 21, "run_id": 2, "attempt": 2, "status": None, "minute": 2},
        {"player_id": "Max00000", "fetch_id": 22, "run_id": 2, "attempt": 3, "status": 429, "minute": 3},
        {"player_id": "Max00000", "fetch_id": 23, "run_id": 2, "attempt": 4, "html": GOOD, "minute": 4},
    ])
    got = by_id(E.enrich_av_games_resumable(ro, log))
    assert got == {"Retr0000": (12, 22, "Success"), "Max00000": (None, None, "Max retries failed")}


def test_meta_box_enrichment_notes(spark):
    ro = roster_rows(spark, [{"player_id": "Meta0000", "player": "a"}, {"player_id": "Nome0000", "player": "b"},
                             {"player_id": "Nolb0000", "player": "c"}])
    log = log_rows(spark, [
        {"player_id": "Meta0000", "fetch_id": 1,
         "html": page("", '<div id="meta"><p><strong>G</strong>: 4</p><p><strong>G</strong>: 41</p>'
                          '<p><strong>AV</strong>: 9</p></div>')},
        {"player_id": "Nome0000", "fetch_id": 2, "html": "<html><body><p>x</p></body></html>"},
        {"player_id": "Nolb0000", "fetch_id": 3, "html": page("")},
    ])
    got = by_id(E.enrich_from_meta(ro, log))
    assert got == {"Meta0000": (9, 41, "Success"), "Nome0000": (None, None, "No meta div"),
                   "Nolb0000": (None, None, "Data not found in meta")}


def test_career_honors_exact_and_case_folded(spark):
    hidden = ('<div id="all_receiving_and_rushing"><!-- '
              + season_table([season_row("2018", 10, 20, 300, 3, 5), season_row("2019", 6, 9, 90, 1, "")])
              + " --></div>")
    ro = roster_rows(spark, [{"player_id": "Hono0000", "player": "a"}, {"player_id": "Lowr0000", "player": "b"},
                             {"player_id": "Stat0000", "player": "c"}])
    log = log_rows(spark, [
        {"player_id": "Hono0000", "fetch_id": 1,
         "html": page(hidden + "<!-- Recognition: 3x Pro Bowl, 1x All-Pro, 2019 OPOY -->")},
        {"player_id": "Lowr0000", "fetch_id": 2, "html": page(hidden + "<!-- Recognition: 2x pro bowl -->")},
        {"player_id": "Stat0000", "fetch_id": 3, "status": None},
    ])
    exact = {r["player_id"]: r for r in E.enrich_career_honors(ro, log).collect()}
    folded = {r["player_id"]: r for r in E.enrich_career_honors_lower(ro, log).collect()}
    h = exact["Hono0000"]
    assert (h["career_av"], h["games_played"], h["receiving_yards"], h["receiving_tds"]) == (5, 16, 390, 4)
    assert (h["pro_bowls"], h["all_pros"], h["opoy"], h["note"]) == (3, 1, True, "Success")
    assert (exact["Lowr0000"]["pro_bowls"], folded["Lowr0000"]["pro_bowls"]) == (0, 2)
    assert folded["Hono0000"]["career_av"] == 5 and folded["Hono0000"]["note"] == "Success"
    assert exact["Stat0000"]["note"] is None and exact["Stat0000"]["pro_bowls"] is None


def test_honors_source_audit(spark):
    ro = roster_rows(spark, [
        {"player_id": "Agre0000", "player": "a", "awards": "PB,PB,AP-1"},
        {"player_id": "Dsag0000", "player": "b", "awards": "PB"},
        {"player_id": "Lone0000", "player": "c"},
    ])
    meta = '<div id="meta"><p>2x Pro Bowl, 1x All-Pro</p></div>'
    log = log_rows(spark, [
        {"player_id": "Agre0000", "fetch_id": 1, "html": page("<!-- Recognition: 2x Pro Bowl, 1x All-Pro -->", meta)},
        {"player_id": "Dsag0000", "fetch_id": 2, "html": page("", meta)},
        {"player_id": "Lone0000", "fetch_id": 3, "html": "<html><body></body></html>"},
    ])
    got = {r["player_id"]: r for r in E.honors_source_audit(ro, log).collect()}
    assert (got["Agre0000"]["comment_pro_bowls"], got["Agre0000"]["awards_pro_bowls"], got["Agre0000"]["agree"]) == (
        2, 2, True)
    assert (got["Dsag0000"]["meta_pro_bowls"], got["Dsag0000"]["awards_pro_bowls"], got["Dsag0000"]["agree"]) == (
        2, 1, False)
    assert got["Lone0000"]["agree"] is None
