"""Enrichment jobs save finished players, go on after an interruption and refuse other inputs."""

import pytest
from pages_fixture import log_rows, page, roster_rows, season_row, season_table

from draftlens.operators import enrich as E
from draftlens.operators.refresh import in_saved_groups


@pytest.fixture(scope="module")
def tables(spark):
    ids = [f"Save{i:04d}" for i in range(12)]
    log = log_rows(spark, [{"player_id": p, "fetch_id": i, "status": 429 if i == 3 else 200,
                            "html": page(season_table([season_row("2018", 16, 80, 1200, 8, i)]))} for i, p in enumerate(ids)])
    roster = roster_rows(spark, [{"player_id": p, "league": "lg1", "year": 2018, "player": p}
                                 for p in [*ids, ids[0], "NoPage00", "", None]])
    return roster, log


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("job", [E.enrich_profiles_full, E.enrich_av_games_safe, E.enrich_career_honors, E.score_success])
def test_groups_give_the_same_rows(tables, tmp_path, job):
    assert rows(in_saved_groups(job, *tables, str(tmp_path), parts=2)) == rows(job(*tables))


def test_interrupted_run_goes_on(tables, tmp_path):
    calls = []

    def stops_once(roster, pages):
        calls.append(1)
        if len(calls) == 3:
            raise RuntimeError("stopped")
        return E.score_success(roster, pages)

    with pytest.raises(RuntimeError):
        in_saved_groups(stops_once, *tables, str(tmp_path), parts=4)
    found = in_saved_groups(stops_once, *tables, str(tmp_path), parts=4)
    assert len(calls) == 5 and rows(found) == rows(E.score_success(*tables))


def test_other_inputs_are_refused(tables, tmp_path):
    roster, log = tables
    in_saved_groups(E.score_success, roster, log, str(tmp_path), parts=1)
    with pytest.raises(ValueError, match="player_pages"):
        in_saved_groups(E.score_success, roster, log.filter("fetch_id > 0"), str(tmp_path), parts=1)
