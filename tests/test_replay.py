"""The closed-form replay of crawl runs equals a pass-by-pass loop over the same runs."""

from pages_fixture import log_rows, page, roster_rows, season_row, season_table

from draftlens.operators import enrich as E
from draftlens.operators import roster as R

GOOD = page(season_table([season_row("2018", 10, 20, 300, 3, 5)]))
NO_AV_COLUMN = page(season_table([season_row("2018", 10, 20, 300, 3, 5)]).replace("<th>AV</th>", "<th>XX</th>"))


def made_up_log(spark):
    # Runs 7, 3 and 5 start in that order; ids are invented for the test.
    return log_rows(spark, [
        {"player_id": "Aaaa0000", "fetch_id": 1, "run_id": 7, "attempt": 1, "status": 500, "minute": 1},
        {"player_id": "Aaaa0000", "fetch_id": 2, "run_id": 3, "attempt": 1, "status": 429, "minute": 10},
        {"player_id": "Aaaa0000", "fetch_id": 3, "run_id": 3, "attempt": 2, "html": GOOD, "minute": 11},
        {"player_id": "Bbbb0000", "fetch_id": 4, "run_id": 7, "attempt": 1, "html": NO_AV_COLUMN, "minute": 2},
        {"player_id": "Bbbb0000", "fetch_id": 5, "run_id": 5, "attempt": 1, "status": None, "minute": 20},
        {"player_id": "Bbbb0000", "fetch_id": 6, "run_id": 5, "attempt": 2, "status": None, "minute": 21},
        {"player_id": "Bbbb0000", "fetch_id": 7, "run_id": 5, "attempt": 3, "status": 429, "minute": 22},
        {"player_id": "Cccc0000", "fetch_id": 8, "run_id": 5, "attempt": 1, "html": GOOD, "minute": 23},
    ])


def loop_replay(spark, ro, log):
    """Expected result: apply one run per pass with Python loops over the (tiny) collected outcomes."""
    runs = sorted((r["first"], r["run_id"]) for r in log.groupBy("run_id").agg({"fetched_at": "min"})
                  .withColumnRenamed("min(fetched_at)", "first").collect())
    outcome = {(r["run_id"], r["player_id"]): (r["new_av"], r["new_games"], r["new_note"])
               for r in E.run_outcomes(log, latest_run_only=False).collect()}
    rows = [dict(r.asDict(), finished_in_run=None) for r in R.typed_with_pending(ro).collect()]
    passes = 0
    for _, run in runs:
        if not any(r["pending"] for r in rows):
            break
        passes += 1
        for r in rows:
            o = outcome.get((run, r["player_id"]))
            if r["pending"] and o is not None:
                r["career_av"], r["games_played"], r["note"] = o
                if o[0] is not None:
                    r["pending"], r["finished_in_run"] = False, run
    return sorted(((r["player_id"], r["career_av"], r["games_played"], r["note"], r["finished_in_run"], passes)
                   for r in rows), key=repr)


def test_closed_form_matches_loop(spark):
    ro = roster_rows(spark, [
        {"player_id": "Aaaa0000", "player": "a"},
        {"player_id": "Bbbb0000", "player": "b", "career_av": "N/A"},
        {"player_id": "Cccc0000", "player": "c", "career_av": "4", "note": "Success"},
        {"player_id": "Dddd0000", "player": "d"},
    ])
    log = made_up_log(spark)
    got = sorted((tuple(r) for r in E.replay_crawl_runs(ro, log).select(
        "player_id", "career_av", "games_played", "note", "finished_in_run", "passes").collect()), key=repr)
    assert got == loop_replay(spark, ro, log)
    assert ("Aaaa0000", 5, 10, "Success", 3, 3) in got


def test_no_pending_rows_means_no_passes(spark):
    ro = roster_rows(spark, [{"player_id": "Aaaa0000", "player": "a", "career_av": "1"}])
    got = E.replay_crawl_runs(ro, made_up_log(spark)).select("passes", "finished_in_run").collect()
    assert [tuple(r) for r in got] == [(0, None)]
