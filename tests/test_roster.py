from pages_fixture import roster_rows

from draftlens.operators import roster as R


def test_typed_roster_reads_text_state(spark):
    df = roster_rows(spark, [
        {"player_id": "TestAa00", "player": "Jo Doe", "career_av": "29.0", "games_played": " 12 ",
         "rec_per_game": "2.34", "opoy": "True", "successful": "maybe", "note": "N/A", "awards": ""},
        {"player_id": "", "player": "Doe, Jo", "career_av": "NaN", "games_played": "12d"},
    ])
    rows = R.typed_roster(df).collect()
    assert (rows[0]["career_av"], rows[0]["games_played"], rows[0]["rec_per_game"]) == (29, 12, 2.34)
    assert (rows[0]["opoy"], rows[0]["successful"], rows[0]["note"], rows[0]["awards"]) == (True, None, None, None)
    assert (rows[1]["career_av"], rows[1]["games_played"]) == (None, None)


def test_validation_reasons(spark):
    df = roster_rows(spark, [
        {"player_id": "TestAa00", "player": "a"}, {"player_id": "TestAa00", "player": "a"},
        {"player_id": " ", "player": "b"}, {"player_id": "TestBb00", "player": "c", "receptions": "12d"},
        {"player_id": "TestCc00", "player": "d", "receptions": "N/A"},
    ])
    got = sorted(tuple(r) for r in R.roster_validation(df).collect())
    assert got == [(" ", "empty_id", 1), ("TestAa00", "repeated_id", 2), ("TestBb00", "bad_number", 1)]


def test_pending_and_urls(spark):
    df = roster_rows(spark, [
        {"player_id": "KaloT.00", "player": "a", "career_av": None},
        {"player_id": "TestBb00", "player": "b", "career_av": "0"},
        {"player_id": "", "player": "c", "career_av": " nan "},
        {"player_id": "TestDd00", "player": "d", "career_av": "12d"},
    ])
    got = sorted((r["player_id"], r["url"]) for r in R.pending_players(df).collect())
    assert got == [("", None), ("KaloT.00", "https://stats.example.test/players/K/KaloT.00.htm")]


def test_ids_from_names(spark):
    df = roster_rows(spark, [
        {"player_id": "Smitja00", "player": "Smith,Jane"}, {"player_id": "x", "player": "Smith, Jane"},
        {"player_id": "y", "player": "Jane Smith"}, {"player_id": "z", "player": "a,b,c"},
    ])
    got = [(r["derived_id"], r["matches"]) for r in R.ids_from_names(df).collect()]
    assert got == [("Smitja00", True), ("SmitJ00", False), (None, None), (None, None)]


def test_performance_score_is_never_null_and_unclamped(spark):
    df = roster_rows(spark, [
        {"player_id": "a", "player": "a", "rec_per_game": "20", "yards_per_game": "200", "td_per_game": "2",
         "career_av": "240", "pro_bowls": "10", "all_pros": "6"},
        {"player_id": "b", "player": "b", "rec_per_game": "NaN"},
    ])
    got = [r["performance_score"] for r in R.score_performance(df).collect()]
    assert abs(got[0] - 200.0) < 1e-9 and got[1] == 0.0


def test_weighted_score_caps(spark):
    from pyspark.sql import functions as F
    df = spark.createDataFrame(
        [(100, 200, 9, 9, True, 9, 9), (None, None, None, None, None, None, None)],
        "career_av long, games_played long, pro_bowls long, all_pros long, opoy boolean, "
        "top30_seasons long, pts180_seasons long",
    )
    assert [r[0] for r in df.select(R.weighted_score()).collect()] == [118.0, 0.0]
    assert df.select(F.lit(1)).count() == 2


def test_draft_position_value_bands(spark):
    from draftlens.operators import reports as RP
    df = spark.createDataFrame(
        [("a", "lg1", 1, True, 50), ("b", "lg1", 32, False, 10), ("c", "lg1", 33, None, None), ("d", "lg1", None, True, 1)],
        "player_id string, league string, pick int, successful boolean, career_av long")
    got = sorted(tuple(r) for r in RP.draft_position_value(df).collect())
    assert got == [("lg1", 1, 32, 2, 2, 1, 0.5, 30.0), ("lg1", 33, 64, 1, 0, 0, None, None)]


def test_college_class_trends_groups_blank_with_null(spark):
    from draftlens.operators import reports as RP
    df = spark.createDataFrame(
        [("a", "X U", 2015, True, 50), ("b", "X U", 2015, None, 10), ("c", "", 2016, False, None),
         ("d", None, 2016, True, 4), ("e", "X U", None, True, 1)],
        "player_id string, college string, year int, successful boolean, career_av long")
    got = sorted((tuple(r) for r in RP.college_class_trends(df).collect()), key=repr)
    assert got == sorted([("X U", 2015, 2, 1, 1, 1.0, 30.0), (None, 2016, 2, 2, 1, 0.5, 4.0)], key=repr)


def test_fantasy_vs_success_counts_players_once(spark):
    from draftlens.operators import reports as RP
    enriched = spark.createDataFrame(
        [("a", True), ("a", True), ("b", False), ("c", None), ("", True)], "player_id string, successful boolean")
    counts = spark.createDataFrame([("a", 3), ("b", 1)], "player_id string, top30_seasons long")
    got = sorted((tuple(r) for r in RP.fantasy_vs_success(enriched, counts).collect()), key=repr)
    assert got == sorted([(True, True, 1), (False, False, 1), (False, None, 1)], key=repr)
