"""Jobs on one small made-up crawl, with every expected value worked out by hand."""

from datetime import datetime

import pytest
from pages_fixture import log_rows, page, roster_rows, season_row, season_table
from pyspark.sql import functions as F

from draftlens import schemas
from draftlens.operators import player_pages, reports
from draftlens.plans import jobs

META = '<div id="meta"><p><strong>G</strong>: 41</p>\n<p><strong>AV</strong>: 33</p></div>'
ROWS = [
    season_row("2018", 16, 80, "1,200", 8, 12),
    season_row("2019*", 12, 60, 900, 3, 9),
    season_row("Season", "G", "Rec", "Yds", "TD", "AV", cls="thead"),
    season_row("2020", 10, 60, 900, 4, 9),
    season_row("2020", 10, 60, 900, 4, 9),
]
HIDDEN = season_table([season_row("2018", 16, 80, "1,200", 8, 12)] * 2 + [season_row("2020", 10, 60, 999, 4, 9)])
STAR = page(
    "<!-- Recognition: 2x Pro Bowl, 1x All-Pro -->"
    + season_table(ROWS, footer=season_row("Career", 38, 200, "3,000", 15, 30)) + f"<!-- {HIDDEN} -->",
    meta=META,
)
SLOW = page(season_table([season_row("2021", 10, 45, 549, 3, 2)]))


def draft_page():
    picks = [(1, 3, "Star0000", "Sam Star", "WR"), (2, 40, "NewwNe00", "Ned New", "WR"), (2, 41, "QbqbQb00", "Q B", "QB"), (7, 200, "", "No Id", "WR")]
    rows = "".join(
        f'<tr><th data-stat="draft_round">{r}</th><td data-stat="draft_pick">{p}</td><td data-stat="team">T{p}</td>'
        f'<td data-stat="player" data-append-csv="{i}">{name}</td><td data-stat="pos">{pos}</td><td data-stat="college_id">State</td></tr>'
        for r, p, i, name, pos in picks
    )
    return f'<html><body><table id="drafts"><thead><tr><th>Rnd</th></tr></thead><tbody>{rows}</tbody></table></body></html>'


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("crawl"))
    tables = {
        "player_pages": log_rows(spark, [
            {"player_id": "Star0000", "fetch_id": 1, "status": 404, "minute": 1},
            {"player_id": "Star0000", "fetch_id": 2, "html": STAR, "minute": 2},
            {"player_id": "Slow0000", "fetch_id": 3, "html": SLOW},
            {"player_id": "Rate0000", "fetch_id": 4, "status": 429},
            {"player_id": "Gone0000", "fetch_id": 5, "status": 404},
        ]),
        "roster": roster_rows(spark, [
            {"player_id": "Star0000", "player": "Sam Star", "league": "old", "year": 2014, "career_av": "42", "games_played": "70", "awards": "PB,PB,AP-1"},
            {"player_id": "Rate0000", "player": "Ray Rate", "career_av": "50"},
            {"player_id": "None0000", "player": "Nat None", "career_av": "N/A", "year": 2012},
        ]),
        "draft_pages": spark.createDataFrame(
            [(1, "lg1", 2015, "u", datetime(2026, 8, 1), 200, draft_page(), None)], schemas.DRAFT_PAGES),
        "fantasy_seasons": spark.createDataFrame(
            [("Star0000", 2018, 5, 200.0), ("Star0000", 2020, 30, 100.0), ("Star0000", 2021, 31, 90.0)], "player_id string, season int, fantasy_rank int, fantasy_points double"),
    }
    for name, table in tables.items():
        table.write.parquet(f"{folder}/{name}.parquet")
    return folder


def rows(df, *columns):
    return {r[0]: tuple(r)[1:] for r in df.select("player_id", *columns).collect()}


def test_labels(spark, base):
    # 26 games, 140 receptions, 2100 yards, 12 touchdowns; 10 games, 45, 549, 3.
    assert rows(jobs.per_game_rates(spark, base), "rec_per_game", "yards_per_game", "td_per_game") == {
        "Star0000": (5.38, 80.77, 0.46), "Slow0000": (4.5, 54.9, 0.3)}
    assert rows(jobs.success_label(spark, base), "successful", "votes") == {"Star0000": (True, 3), "Slow0000": (True, 2)}
    strict = rows(jobs.strict_profile(spark, base), "career_av", "receiving_yards", "successful", "note")
    assert strict == {
        "Star0000": (21, 2100, True, "Parsed"), "Slow0000": (2, 549, False, "Parsed"),
        "Rate0000": (None, None, None, "Request failed"), "Gone0000": (None, None, None, "Request failed")}


def test_scores(spark, base):
    # 1.5 * 42 + 0.4 * 70 + 5 * 4 + 15 * 1 + 8 * 2 + 10 for two seasons of 1,000 yards
    found = rows(jobs.score_success(spark, base), "pro_bowls", "all_pros", "thousand_yard_seasons", "estimated_seasons", "success_score", "successful")
    assert found == {"Star0000": (2, 1, 2, 4, 152.0, 1), "None0000": (0, 0, 0, 0, 0.0, 0)}
    flags = rows(jobs.readme_criteria_flags(spark, base), "av_ok", "games_ok", "pro_bowls_ok", "all_pro_ok", "opoy_ok", "fantasy_rank_ok", "fantasy_points_ok", "criteria_met")
    assert flags["Star0000"] == (False, False, True, True, False, True, False, 3)
    assert flags["Rate0000"] == (True, False, False, False, False, False, False, 1)
    # 21 + 26 / 2 + 10 + 10 + 4 + 2, and 40 of the stored 50
    weighted = rows(jobs.readme_weighted_score(spark, base), "weighted_score")
    assert weighted == {"Star0000": (60.0,), "Rate0000": (40.0,), "None0000": (0.0,)}


def test_summary_of_a_page(spark, base):
    summary = rows(jobs.player_summary(spark, base), "games_played", "career_av", "receiving_yards", "receiving_tds", "seasons_played")
    assert summary == {"Star0000": (41, 33, 3000, 15, 2), "Rate0000": (None,) * 5, "None0000": (None,) * 5}
    assert rows(jobs.footer_totals(spark, base), "label", "games", "av", "rec_yds", "rec_td", "games_fallback") == {
        "Star0000": ("Career", 38, 30, 3000, 15, 38), "Slow0000": (None,) * 6}
    assert rows(jobs.last_season_games(spark, base), "label", "g", "g_value") == {"Star0000": ("2020", "10", 10), "Slow0000": ("2021", "10", 10)}
    assert rows(jobs.meta_regex_stats(spark, base), "games_loose", "av_loose", "games_strict", "av_strict")["Star0000"] == (41, 33, 41, 33)


def test_comments_and_tables(spark, base):
    comments = jobs.html_comments(spark, base).filter("player_id = 'Star0000'").orderBy("comment_idx").collect()
    assert [c.comment_idx for c in comments] == [1, 2] and comments[0].text == "Recognition: 2x Pro Bowl, 1x All-Pro"
    assert [tuple(r)[:2] for r in jobs.comment_search(spark, base).collect()] == [("Star0000", 2)]
    catalog = jobs.table_catalog(spark, base).orderBy("player_id", "table_idx").select("player_id", "table_idx", "comment_idx", "body_rows")
    assert [tuple(r) for r in catalog.collect()] == [("Slow0000", 1, None, 1), ("Star0000", 1, None, 5), ("Star0000", 2, 2, 3)]
    sections = jobs.table_rows(spark, base).filter("player_id = 'Star0000' and table_idx = 1").groupBy("section").count().collect()
    assert {r.section: r["count"] for r in sections} == {"head": 2, "body": 5, "foot": 1}


def test_draft_picks_join_the_roster(spark, base):
    merged = jobs.merge_draft_into_roster(spark, base)
    assert rows(merged, "league", "year", "pick", "round", "team", "career_av", "is_new") == {
        "Star0000": ("lg1", 2015, 3, 1, "T3", 42, False),
        "Rate0000": (None, None, None, None, None, 50, False),
        "None0000": (None, 2012, None, None, None, None, False),
        "NewwNe00": ("lg1", 2015, 40, 2, "T40", None, True),
        "": ("lg1", 2015, 200, 7, "T200", None, True),
    }
    assert [tuple(r) for r in jobs.picks_per_year(spark, base).collect()] == [("lg1", 2015, 3, 4)]


def test_coverage_shares_without_gathering_all_notes(spark):
    rows = [(f"error {i % 300}", None if i < 300 else 1) for i in range(900)] + [(None, 1)] * 100
    found = reports.extraction_coverage(spark.createDataFrame(rows, "note string, career_av int"))
    counts = {r.note: (r.rows, r.share, r.with_totals) for r in found.collect()}
    assert counts == {**{f"error {i}": (3, 0.003, 2) for i in range(300)}, None: (100, 0.1, 100)}
    # A window without a key would put all notes into one task.
    assert "Window" not in found._jdf.queryExecution().toString()


def test_season_rows_of_a_career(spark, base):
    recent = jobs.recent_seasons(spark, base, 2).orderBy("player_id", "recency").collect()
    assert [tuple(r) for r in recent] == [
        ("Slow0000", 1, 2021, 10, 45, 549, 3, 2),
        ("Star0000", 1, 2020, 10, 60, 900, 4, 9), ("Star0000", 2, 2018, 16, 80, 1200, 8, 12)]
    assert {(r.player_id, r.season) for r in jobs.recent_seasons(spark, base, 1).collect()} == {("Slow0000", 2021), ("Star0000", 2020)}
    published = jobs.published_career_row(spark, base).collect()
    assert sorted(map(tuple, published)) == [("Star0000", source, 38, 200, 3000, 15, 30) for source in ("first_career", "last_row")]
    body = [season_row(s, 1, 2, 3, 4, 5) for s in ("2018", "Career", "career", "", "Career ")]
    log = log_rows(spark, [{"player_id": "Sums0000", "fetch_id": 1, "html": page(season_table(body))}])
    left = player_pages.non_career_rows(player_pages.tokenized_latest_pages(log)).orderBy("row_idx").collect()
    assert [(r.row_idx, r.season) for r in left] == [(0, "2018"), (2, "career"), (3, "")]
    first, last = player_pages.published_career_row(player_pages.tokenized_latest_pages(log)).orderBy("source").collect()
    assert (first.source, last.source, last.av) == ("first_career", "last_row", 5)


def test_profiles_join_their_picks(spark, base):
    columns = ["career_av", "games_played", "receptions", "rec_per_game", "pro_bowls", "all_pros", "successful"]
    star = (21, 26, 140, 5.38, 2, 1, True)
    assert rows(jobs.player_profile(spark, base), *columns) == {
        "Star0000": star, "Slow0000": (2, 10, 45, 4.5, 0, 0, True), "Rate0000": (None,) * 7, "Gone0000": (None,) * 7}
    joined = rows(jobs.draft_with_profiles(spark, base), "player", "pick", "round", *columns)
    assert joined == {
        "Star0000": ("Sam Star", 3, 1, *star), "NewwNe00": ("Ned New", 40, 2, *(None,) * 7), "": ("No Id", 200, 7, *(None,) * 7)}


def test_totals_from_several_tables(spark):
    def stats(table_id, stat, *values):
        cells = "".join(f'<tr><td data-stat="{stat}">{v}</td><td data-stat="x">9</td></tr>' for v in values)
        return f'<table id="{table_id}"><thead><tr><th data-stat="{stat}">70</th></tr></thead><tbody>{cells}</tbody></table>'

    av, games, snaps = stats("av", "av", 5, "", "x", 7), stats("games", "g", 16, "1,002"), stats("snap_counts", "g", 3)
    pages = {"Both0000": f"<!-- {av} -->{snaps}{games}", "Snap0000": snaps, "None0000": "<p>nothing</p>"}
    log = log_rows(spark, [{"player_id": p, "fetch_id": i, "html": page(html)} for i, (p, html) in enumerate(pages.items())])
    found = player_pages.multi_table_av_games(player_pages.tokenized_latest_pages(log))
    assert rows(found, "career_av", "games_played", "av_source", "games_source") == {
        "Both0000": (12, 1018, "av", "games"), "Snap0000": (None, 3, None, "snap_counts"), "None0000": (None,) * 4}


def test_comment_dumps(spark, base, tmp_path):
    dumps = jobs.dump_comments(spark, base).orderBy("comment_idx").collect()
    assert [(r.player_id, r.comment_idx, r.has_table_id) for r in dumps] == [("Star0000", 1, False), ("Star0000", 2, True)]
    assert dumps[0].block == "\n\n--- Comment 1 ---\n\nRecognition: 2x Pro Bowl, 1x All-Pro\n\n--- End Comment ---\n\n"
    player_pages.write_comment_dumps(jobs.dump_comments(spark, base), str(tmp_path / "dumps"))
    (written,) = (tmp_path / "dumps" / "player_id=Star0000").glob("*.txt")
    assert written.read_text() == dumps[0].block + dumps[1].block


def test_best_of_each_class(spark):
    schema = "league string, year int, player_id string, player string, career_av long"
    scored = [("a", 2015, f"P{i}", f"n{i}", i % 4) for i in range(8)] + [("a", 2015, "P0", "again", 9), ("a", 2016, "P9", "x", 1)]
    other = [("a", 2015, "", "no id", 99), (None, 2015, "Q", "no league", 99), ("a", None, "Q", "no year", 99)]
    enriched = spark.createDataFrame(scored + other, schema)
    zeros = ["games_played", "receptions", "receiving_yards", "receiving_tds", "rec_per_game", "yards_per_game", "td_per_game", "pro_bowls", "all_pros"]
    enriched = enriched.withColumns({c: F.lit(0).cast("long") for c in zeros} | {"opoy": F.lit(False)})
    best = reports.top_performers_by_class(enriched, 4).orderBy("year", "rank").collect()
    assert [(r.year, r.rank, r.player_id, r.player) for r in best] == [
        (2015, 1, "P0", "again"), (2015, 2, "P3", "n3"), (2015, 3, "P7", "n7"), (2015, 4, "P2", "n2"), (2016, 1, "P9", "x")]
