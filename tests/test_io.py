"""Sources and sinks: CSV round trip, numbered versions, stream source paths."""

import os
import tempfile

from pages_fixture import roster_rows

from draftlens.operators import roster as R
from draftlens.sources import tables, versions
from draftlens.streaming.incremental import file_source


def test_roster_csv_round_trip_binds_by_header(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    path = os.path.join(folder, "roster.csv")
    # Made-up rows; the header order differs from the library's column order on purpose.
    with open(path, "w", encoding="utf-8") as f:
        f.write("Player_ID,Year,Player,Career_AV,Rec/Game,Note,OPOY\n")
        f.write('DoeJo00,2015,"Doe, Jo",29.0,2.5,Success,True\n')
        f.write("RoeAn00,2016,Ann Roé,,,,\n")
    df = tables.read_roster(spark, folder)
    typed = {r["player_id"]: r for r in R.typed_roster(df).collect()}
    assert (typed["DoeJo00"]["career_av"], typed["DoeJo00"]["rec_per_game"], typed["DoeJo00"]["opoy"]) == (29, 2.5, True)
    assert typed["RoeAn00"]["player"] == "Ann Roé" and typed["RoeAn00"]["career_av"] is None
    out = os.path.join(folder, "out")
    tables.write_csv(df.select("player_id", "year", "player", "career_av", "note"), out)
    back = spark.read.option("header", True).csv(out)
    assert sorted(tuple(r) for r in back.collect()) == sorted(
        tuple(None if v is None else str(v) for v in r)
        for r in df.select("player_id", "year", "player", "career_av", "note").collect()
    )


def test_versions_skip_incomplete_and_number_upward(spark):
    base = tempfile.mkdtemp(prefix="versions-")
    df = roster_rows(spark, [{"player_id": "a", "player": "a"}])
    assert versions.write_next_version(spark, df, base) == 1
    assert versions.write_next_version(spark, df.union(df), base) == 2
    # An interrupted write: a version folder without the completion marker.
    os.makedirs(os.path.join(base, "version=3"))
    assert versions.latest_version(spark, base) == 2
    assert versions.read_latest(spark, base).count() == 2
    assert versions.write_next_version(spark, df, base) == 3


def test_stream_source_paths():
    assert file_source("/d/player_pages.parquet") == "/d/{player_pages.parquet}"
    assert file_source("/d/pages/") == "/d/pages/"
    assert file_source("/d/*") == "/d/*"
