"""Draft classes, the yearly refresh and the CSV export on a small made-up league."""

import pytest
from pages_fixture import log_rows, page, roster_rows, season_row, season_table
from pyspark.sql import functions as F

from draftlens.cli import job_parameters
from draftlens.operators import enrich as E
from draftlens.operators import player_pages as PP
from draftlens.operators.refresh import refresh_roster
from draftlens.plans import jobs
from draftlens import schemas
from draftlens.sources import tables


@pytest.fixture(scope="module")
def roster(spark):
    players = [("Able0000", 2018, 5), ("Able0000", 2018, 9), ("Bake0000", 2018, 5), ("Cole0000", 2020, 50), ("", 2020, 1)]
    return roster_rows(spark, [{"player_id": p, "player": p, "league": "lg1", "year": y, "pick": n} for p, y, n in players])


@pytest.fixture(scope="module")
def log(spark):
    seasons = {
        "Able0000": [season_row("2017", 1, 1, 1, 1, 1), season_row("2018*", 16, 80, "1,200", 8, 12),
                     season_row("2018", 8, 40, 600, 4, 6), season_row("2019", 10, 50, 600, 4, 5)],
        "Bake0000": [season_row("2018", 10, 10, 100, 0, 1)],
        "Cole0000": [season_row("2020", 10, 40, 500, 2, 3)],
    }
    return log_rows(spark, [{"player_id": p, "fetch_id": i, "html": page(season_table(r))}
                            for i, (p, r) in enumerate(seasons.items())])


@pytest.fixture(scope="module")
def parsed(log):
    return PP.tokenized_latest_pages(log).checkpoint()


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_refresh_resumes_from_saved_steps(spark, roster, log, tmp_path):
    drafts = spark.createDataFrame([], schemas.DRAFT_PAGES)
    work = str(tmp_path / "refresh")
    (tmp_path / "refresh/profiles-0-of-2/version=1").mkdir(parents=True)  # left by an interrupted write
    first = refresh_roster(roster, drafts, log, work, parts=2)
    expected = rows(E.enrich_profiles_full(roster, log))
    assert rows(first.drop("is_new", "performance_score")) == expected
    again = refresh_roster(roster, drafts, log.withColumn("html", F.lit("")), work, parts=2)
    assert rows(again) == rows(first)


def test_csv_export_keeps_every_text(spark, roster, log, tmp_path):
    names = ['Jo "JJ" Doe, Jr', "  spaced ", "back\\slash\\", "two\nlines", "Zoë", "N/A", "", None, 'ends with "', "\ttab"]
    enriched = E.enrich_profiles_full(roster, log)
    given = enriched.limit(1).withColumn("player", F.explode(F.array(*[F.lit(n) for n in names]))).withColumn(
        "yards_per_game", F.lit(12345678.25))
    path = str(tmp_path / "csv")
    tables.write_enriched_csv(given, path)
    assert spark.read.text(path).first()[0].startswith("Year,Player,Player_ID,College,Pick,Round,Team,Career_AV")
    expected = given.withColumns({c: F.when(~F.col(c).isin("", "N/A"), F.col(c)) for c, t in given.dtypes if t == "string"})
    assert rows(tables.read_enriched_csv(spark, path, given.schema)) == rows(expected)


def test_job_parameters_take_the_types_of_their_defaults():
    assert job_parameters(jobs.build_draft_table, ["first_year=2015"]) == {"first_year": 2015}
    with pytest.raises(SystemExit):
        job_parameters(jobs.career_totals, ["k=1"])
