"""Incremental jobs equal their batch definitions across restarts, late rows and repeats."""

import os
import tempfile
from datetime import datetime

from pages_fixture import log_rows, page, roster_rows, season_row, season_table
from pyspark.sql import Row

from draftlens import schemas
from draftlens.streaming import incremental as INC


def draft_page(rows, hidden=False):
    body = "".join(
        f'<tr><th data-stat="draft_round">{r}</th><td data-stat="draft_pick">{p}</td>'
        f'<td data-stat="team">T{p}</td><td data-stat="player" data-append-csv="{pid}"> {name} </td>'
        f'<td data-stat="pos">{pos}</td><td data-stat="college_id">C&amp;U</td></tr>'
        for r, p, pid, name, pos in rows
    )
    table = f'<table id="drafts"><thead><tr><th>Rnd</th></tr></thead><tbody>{body}</tbody></table>'
    if hidden:
        table = f'<div id="all_drafts"><!-- {table} --></div>'
    return f"<html><body>{table}</body></html>"


def draft_row(page_id, league, year, minute, html, status=200):
    # Made-up draft fetches for the test.
    return Row(page_id=page_id, league=league, draft_year=year,
               url=f"https://stats.example.test/{league}/years/{year}/draft.htm",
               fetched_at=datetime(2026, 8, 1, 10, minute), status=status, html=html, error=None)


def write_file(spark, rows, schema, folder, name):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, name))


def rows_set(df):
    return sorted(tuple(r) for r in df.collect())


GOOD = page(season_table([season_row("2018", 10, 20, 300, 3, 5)]))
NO_AV = page(season_table([season_row("2018", 10, 20, 300, 3, "")]))


def test_incremental_enrichment_is_order_and_batch_independent(spark):
    ro = roster_rows(spark, [
        {"player_id": "Late0000", "player": "a"},
        {"player_id": "Late0000", "player": "a"},
        {"player_id": "Nofi0000", "player": "b", "career_av": "nan"},
        {"player_id": "Done0000", "player": "c", "career_av": "7", "note": "Success"},
    ])
    rows = [
        {"player_id": "Late0000", "fetch_id": 1, "status": 404, "minute": 1},
        {"player_id": "Late0000", "fetch_id": 2, "html": GOOD, "minute": 2},
        {"player_id": "Late0000", "fetch_id": 3, "status": None, "error": "boom", "minute": 3},
        {"player_id": "Nofi0000", "fetch_id": 4, "html": NO_AV, "minute": 1},
        {"player_id": "Nofi0000", "fetch_id": 5, "status": 429, "minute": 5},
        {"player_id": "Done0000", "fetch_id": 6, "html": GOOD, "minute": 1},
    ]
    log = log_rows(spark, rows).collect()
    src = tempfile.mkdtemp(prefix="pages-src-")
    state, ckpt = tempfile.mkdtemp(prefix="pages-state-"), tempfile.mkdtemp(prefix="pages-ckpt-")
    # Arrival order differs from fetch order; the last file repeats a row.
    for i, part in enumerate([[log[2], log[4]], [log[1], log[3]], [log[0], log[5], log[1]]]):
        write_file(spark, part, schemas.PLAYER_PAGES, src, f"part{i}")
        got = INC.incremental_enrichment(spark, ro, os.path.join(src, "*"), state, ckpt)
    result = sorted(tuple(r) for r in got.select("player_id", "career_av", "games_played", "note").collect())
    assert result == [
        ("Done0000", 7, None, "Success"),
        ("Late0000", 5, 10, "Success"),
        ("Late0000", 5, 10, "Success"),
        ("Nofi0000", None, 10, "Success"),
    ]


def test_a_player_added_between_runs_is_enriched_from_earlier_pages(spark):
    ro = [{"player_id": "Late0000", "player": "a"}, {"player_id": "Newc0000", "player": "n"}]
    log = log_rows(spark, [
        {"player_id": "Newc0000", "fetch_id": 1, "html": GOOD, "minute": 1},
        {"player_id": "Late0000", "fetch_id": 2, "status": 404, "minute": 2},
    ]).collect()
    src = tempfile.mkdtemp(prefix="pages-src-")
    state, ckpt = tempfile.mkdtemp(prefix="pages-state-"), tempfile.mkdtemp(prefix="pages-ckpt-")
    for i, known in enumerate([ro[:1], ro]):
        write_file(spark, [log[i]], schemas.PLAYER_PAGES, src, f"part{i}")
        got = INC.incremental_enrichment(spark, roster_rows(spark, known), os.path.join(src, "*"), state, ckpt)
    assert {r.player_id: r.career_av for r in got.collect()} == {"Late0000": None, "Newc0000": 5}


def test_pages_after_a_finishing_one_are_not_read(spark):
    log = log_rows(spark, [{"player_id": "Done0000", "fetch_id": 5, "html": GOOD, "minute": 5}])
    state = INC.response_candidates(log)
    later = log_rows(spark, [
        {"player_id": "Done0000", "fetch_id": 6, "html": GOOD, "minute": 6},
        {"player_id": "Done0000", "fetch_id": 4, "html": NO_AV, "minute": 4},
    ])
    found = INC.response_candidates(later, state).collect()
    assert [(r.finishing, r["last"].fetch_id) for r in found] == [(None, 4)]
