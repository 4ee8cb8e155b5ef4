"""Enrichment: joining the roster state with each player's response.

A crawl-and-update loop becomes one join: per-player results are computed from the
tokenized responses (one row per player, so the roster join never multiplies rows),
then each roster row takes the fields its outcome allows. Roster repeats are kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from draftlens.functions import columns as C
from draftlens.operators import html_tables as H
from draftlens.operators import player_pages as PP
from draftlens.operators import roster as R
from draftlens.operators.parse import parse_pages
from draftlens.sources import pages as P
from draftlens.sources.tables import shared_dir

PROFILE_OUTPUT = R.DRAFT_NAMES + [
    "career_av", "games_played", "receptions", "receiving_yards", "receiving_tds",
    "rec_per_game", "yards_per_game", "td_per_game", "pro_bowls", "all_pros", "opoy",
    "successful", "note", "awards",
]


def latest_responses(player_pages: DataFrame, players: DataFrame | None = None) -> DataFrame:
    """Each player's latest response, tokenized when its status is 200."""
    return PP.tokenized_latest_pages(player_pages, only_good=False, players=players)


def pending_ids(roster: DataFrame, spellings=None) -> DataFrame:
    """The ids of players with a pending roster row.

    Finished rows never change in the resume jobs, so only these players' pages are chosen,
    read and tokenized.
    """
    return R.typed_with_pending(roster, spellings).filter("pending").select("player_id").distinct()


# -- the full profile refresh -------------------------------------------------------

def enrich_profiles_full(roster: DataFrame, player_pages: DataFrame) -> DataFrame:
    """Every roster row refreshed from its player's latest response.

    429 or no response: unchanged. Error: note only. Other failure: note only.
    Status 200: every stats field replaced, missing values included.
    """
    return with_profiles(R.typed_roster(roster), PP.player_profile(player_pages))


def with_profiles(typed: DataFrame, profiles: DataFrame, keep: tuple = ()) -> DataFrame:
    """Typed roster rows updated from their players' profiles; ``keep`` columns pass through."""
    prof = profiles.withColumnRenamed("note", "new_note")
    stats = [c for c in PP.PROFILE_STATS]
    df = typed.join(
        prof.select("player_id", "outcome", "new_note", *[F.col(c).alias(f"new_{c}") for c in stats]),
        "player_id",
        "left",
    )
    parsed = F.col("outcome") == "parsed"
    note_changes = F.col("outcome").isin("parsed", "error", "failed")
    out = df.select(
        *R.DRAFT_NAMES,
        *[F.when(parsed, F.col(f"new_{c}")).otherwise(F.col(c)).alias(c) for c in stats],
        F.when(F.coalesce(note_changes, F.lit(False)), F.col("new_note")).otherwise(F.col("note")).alias("note"),
        "awards",
        *keep,
    )
    return out.select(*PROFILE_OUTPUT, *keep)


# -- AV and games from the visible season table ---------------------------------------

def strict_av_games() -> dict:
    """Strict sums over kept seasons: any text AV or G cell fails the record."""
    bad = F.exists("clean", lambda r: r.av_text | r.g_text)
    return {
        "bad": bad,
        "career_av": F.when(~bad & H.column_present("av"), H.sum_or_zero(F.col("clean"), "av")),
        "games_played": F.when(~bad & H.column_present("g"), H.sum_or_zero(F.col("clean"), "g")),
    }


def av_games_results(parsed: DataFrame, sums: str, keep: tuple = ()) -> DataFrame:
    """Per tokenized response: career_av, games_played and note under ``strict`` or ``lenient`` sums.

    ``status``/``error`` are the response's; the visible season table is used.
    """
    df = H.with_season_table(parsed, "visible")
    found = F.col("season_table").isNotNull()
    if sums == "strict":
        s = strict_av_games()
        av, games = s["career_av"], s["games_played"]
        ok_note = F.when(s["bad"], F.lit("Non-numeric cell")).otherwise(F.lit("Success"))
    else:
        av = F.when(H.column_present("av"), H.sum_or_null(F.col("clean"), "av"))
        games = F.when(H.column_present("g"), H.sum_or_null(F.col("clean"), "g"))
        ok_note = F.when(av.isNull() & games.isNull(), F.lit("No valid data (e.g. opt out, suspension)")).otherwise(
            F.lit("Success"))
    status = F.col("status")
    note = (
        F.when(status.isNull(), F.col("error"))
        .when(status != 200, F.lit("Request failed"))
        .when(~found, F.lit("Table not found"))
        .otherwise(ok_note)
    )
    good = (status == 200) & found
    return df.select(
        "player_id", "fetch_id", "status", *keep,
        F.when(good, av).alias("new_av"),
        F.when(good, games).alias("new_games"),
        note.alias("new_note"),
        F.when(status == 200, F.when(found, strict_av_games()["bad"]).otherwise(F.lit(False))).alias("bad_cells"),
    )


def _apply(typed: DataFrame, results: DataFrame, change: Column) -> DataFrame:
    df = typed.join(results, "player_id", "left")
    return df.select(
        *R.DRAFT_NAMES,
        F.when(change, F.col("new_av")).otherwise(F.col("career_av")).alias("career_av"),
        F.when(change, F.col("new_games")).otherwise(F.col("games_played")).alias("games_played"),
        F.when(change, F.col("new_note")).otherwise(F.col("note")).alias("note"),
    )


def enrich_av_games_basic(roster: DataFrame, player_pages: DataFrame) -> DataFrame:
    """All rows recomputed from scratch with strict sums; any non-200 status is 'Request failed'."""
    typed = R.typed_roster(roster).withColumns(
        {"career_av": F.lit(None).cast("long"), "games_played": F.lit(None).cast("long"),
         "note": F.lit(None).cast("string")}
    )
    results = av_games_results(latest_responses(player_pages), "strict")
    return _apply(typed, results, F.col("fetch_id").isNotNull())


def _pending_update(roster: DataFrame, player_pages: DataFrame, sums: str) -> DataFrame:
    typed = R.typed_with_pending(roster)
    results = av_games_results(latest_responses(player_pages, pending_ids(roster)), sums)
    change = F.col("pending") & F.col("fetch_id").isNotNull() & ~F.col("status").eqNullSafe(429)
    return _apply(typed, results, F.coalesce(change, F.lit(False)))


def enrich_av_games_smart(roster: DataFrame, player_pages: DataFrame) -> DataFrame:
    """Pending rows only, strict sums; rate-limited rows stay pending."""
    return _pending_update(roster, player_pages, "strict")


def enrich_av_games_safe(roster: DataFrame, player_pages: DataFrame) -> DataFrame:
    """Pending rows only, lenient sums; 'No valid data' when nothing is numeric."""
    return _pending_update(roster, player_pages, "lenient")


# -- retries within a crawl run -----------------------------------------------------------

def run_outcomes(player_pages: DataFrame, latest_run_only: bool, players: DataFrame | None = None) -> DataFrame:
    """Per (run, player): the resumable outcome over the first three attempts.

    An attempt fails when rate-limited, errored, or its page has a non-numeric kept AV or
    G cell; the first attempt that does not fail decides. No deciding attempt gives
    'Max retries failed'.
    """
    attempts = P.first_attempts(player_pages, 3, players, latest_run_only)
    parsed = parse_pages(
        attempts.select("run_id", "player_id", "fetch_id", "pos", "status", "error",
                        F.when(F.col("status") == 200, F.col("html")).alias("html"))
    )
    keyed = av_games_results(parsed, "strict", keep=("run_id", "pos"))
    fails = F.col("status").isNull() | (F.col("status") == 429) | F.coalesce(F.col("bad_cells"), F.lit(False))
    decisive = F.when(~fails, F.struct("pos", "new_av", "new_games", "new_note"))
    return (
        keyed.groupBy("run_id", "player_id")
        .agg(F.min(decisive).alias("d"))
        .select(
            "run_id",
            "player_id",
            F.col("d.new_av").alias("new_av"),
            F.col("d.new_games").alias("new_games"),
            F.coalesce(F.col("d.new_note"), F.lit("Max retries failed")).alias("new_note"),
        )
    )


def enrich_av_games_resumable(roster: DataFrame, player_pages: DataFrame) -> DataFrame:
    """Pending rows take the outcome of the latest run's first three attempts of their player."""
    typed = R.typed_with_pending(roster)
    results = run_outcomes(player_pages, latest_run_only=True, players=pending_ids(roster)).withColumn("fetch_id", F.lit(1))
    change = F.coalesce(F.col("pending") & F.col("run_id").isNotNull(), F.lit(False))
    return _apply(typed, results, change)


# -- AV, games, yards, TDs and honors ------------------------------------------------------

def honors_exact(text: Column, lower: bool) -> dict:
    if lower:
        return C.honors_from_text(F.lower(text), r"(\d+)x pro bowl", r"(\d+)x all-pro",
                                  ("opoy", "offensive player of the year"))
    return C.honors_from_text(text, r"(\d+)x Pro Bowl", r"(\d+)x All-Pro",
                              ("OPOY", "Offensive Player of the Year"))


def enrich_career_honors(roster: DataFrame, player_pages: DataFrame) -> DataFrame:
    """Pending rows: sums from the table in the wrapper comment (columns named in any case) and honors."""
    typed = R.typed_with_pending(roster)
    parsed = latest_responses(player_pages, pending_ids(roster))
    df = H.with_season_table(parsed, "wrapper_comment", named="any_case")
    found = F.col("season_table").isNotNull()
    honors = honors_exact(H.first_comment_containing("Recognition").text, lower=False)
    sums = {out: F.when(H.column_present(f), H.sum_or_null(F.col("clean"), f))
            for out, f in [("career_av", "av"), ("games_played", "g"), ("receiving_yards", "yds"),
                           ("receiving_tds", "td")]}
    no_data = sums["career_av"].isNull() & sums["games_played"].isNull()
    status = F.col("status")
    ok = (status == 200) & found & ~no_data
    note = (
        F.when(status.isNull(), F.col("error"))
        .when(status != 200, F.lit("Request failed"))
        .when(~found, F.lit("Table not found"))
        .when(no_data, F.lit("No valid data (opt out/suspension?)"))
        .otherwise(F.lit("Success"))
    )
    res = df.select(
        "player_id", "status", F.lit(True).alias("has_response"),
        *[F.when(ok, v).alias(f"new_{k}") for k, v in sums.items()],
        *[F.when(status == 200, v).alias(f"new_{k}") for k, v in honors.items()],
        note.alias("new_note"),
    )
    fields = ["career_av", "games_played", "receiving_yards", "receiving_tds", "pro_bowls", "all_pros", "opoy"]
    j = typed.join(res, "player_id", "left")
    change = F.coalesce(F.col("pending") & F.col("has_response").isNotNull() & ~status.eqNullSafe(429), F.lit(False))
    return j.select(
        *R.DRAFT_NAMES,
        *[F.when(change, F.col(f"new_{c}")).otherwise(F.col(c)).alias(c) for c in fields],
        F.when(change, F.col("new_note")).otherwise(F.col("note")).alias("note"),
    )


LOWER_PENDING = ["", "NaN", "nan", "NA", "null", "NULL", "None"]


def enrich_career_honors_lower(roster: DataFrame, player_pages: DataFrame) -> DataFrame:
    """Rows with no AV yet: sums from the visible-then-commented table and case-folded honors."""
    typed = R.typed_with_pending(roster, LOWER_PENDING)
    parsed = latest_responses(player_pages, pending_ids(roster, LOWER_PENDING))
    df = H.with_season_table(parsed, "visible_then_comment", named="any_case")
    found = F.col("season_table").isNotNull()
    honors = honors_exact(H.first_comment_containing("Recognition").text, lower=True)
    av = F.when(found & H.column_present("av"), H.sum_or_null(F.col("clean"), "av"))
    games = F.when(found & H.column_present("g"), H.sum_or_null(F.col("clean"), "g"))
    status = F.col("status")
    ok = status == 200
    note = (
        F.when(status.isNull(), F.col("error"))
        .when(status != 200, F.lit("Request failed"))
        .when(av.isNotNull() | games.isNotNull(), F.lit("Success"))
        .otherwise(F.lit("No valid data"))
    )
    res = df.select(
        "player_id", "status", F.lit(True).alias("has_response"),
        F.when(ok, av).alias("new_career_av"),
        F.when(ok, games).alias("new_games_played"),
        *[F.when(ok, v).alias(f"new_{k}") for k, v in honors.items()],
        note.alias("new_note"),
    )
    fields = ["career_av", "games_played", "pro_bowls", "all_pros", "opoy"]
    j = typed.join(res, "player_id", "left")
    change = F.coalesce(F.col("pending") & F.col("has_response").isNotNull() & ~status.eqNullSafe(429), F.lit(False))
    return j.select(
        *R.DRAFT_NAMES,
        *[F.when(change, F.col(f"new_{c}")).otherwise(F.col(c)).alias(c) for c in fields],
        F.when(change, F.col("new_note")).otherwise(F.col("note")).alias("note"),
    )


# -- the two-of-six success score ------------------------------------------------------------

def thousand_yard_seasons(threshold: int = 1000) -> Column:
    """Body rows (not deduplicated) with a four-digit season and first Yds column >= threshold."""
    t = H.table_in_first_matching_comment(H.SEASON_TABLE_ID)
    idx = H.name_index(H.header_cells(t), "Yds")
    rows = H.section_rows(t, "body")
    hits = F.filter(
        rows,
        lambda r: F.coalesce(
            H.first(r.cells).isNotNull()
            & H.cell_text(r, 0).rlike(H.FOUR_DIGITS)
            & (C.cell_number(H.cell_text(r, idx)) >= threshold),
            F.lit(False),
        ),
    )
    return F.when(t.isNotNull(), F.size(hits).cast("long")).otherwise(F.lit(0).cast("long"))


def page_thousand_yard_seasons(parsed: DataFrame) -> DataFrame:
    """Per latest response: its status and 1,000-yard season count (0 unless status 200)."""
    return parsed.select(
        "player_id", "status",
        F.when(F.col("status") == 200, thousand_yard_seasons()).otherwise(F.lit(0).cast("long")).alias("tys"),
    )


def score_success(roster: DataFrame, player_pages: DataFrame) -> DataFrame:
    """Estimated seasons, success score and two-of-six label per roster row (429s left out)."""
    return score_success_from(roster, page_thousand_yard_seasons(latest_responses(player_pages)))


def score_success_from(roster: DataFrame, tys: DataFrame, keep: tuple = ()) -> DataFrame:
    """Scores per roster row given each player's response status and 1,000-yard count.

    Rows whose response is a 429 are left out unless ``keep`` asks for ``status``; other
    ``keep`` columns of ``tys`` pass through.
    """
    typed = R.typed_with_pending(roster)
    df = typed.join(tys, "player_id", "left")
    if "status" not in keep:
        df = df.filter(~F.col("status").eqNullSafe(429))
    av = F.coalesce(C.decimal_to_long(F.col("raw_career_av")), F.lit(0).cast("long"))
    games = F.coalesce(C.decimal_to_long(F.col("raw_games_played")), F.lit(0).cast("long"))
    awards = C.awards_counts(F.col("raw_awards"))
    df = df.select(
        "player_id", "league", "year", "player",
        av.alias("career_av"), games.alias("games_played"),
        awards["pro_bowls"].alias("pro_bowls"), awards["all_pros"].alias("all_pros"), awards["opoy"].alias("opoy"),
        F.coalesce(F.col("tys"), F.lit(0).cast("long")).alias("thousand_yard_seasons"),
        *keep,
    )
    est = F.when(F.col("games_played") == 0, F.lit(0).cast("long")).otherwise(
        F.greatest(F.lit(1).cast("long"), F.bround(F.col("games_played") / F.lit(16.0), 0).cast("long"))
    )
    df = df.withColumn("estimated_seasons", est)
    score = (
        F.lit(1.5) * F.col("career_av") + F.lit(0.4) * F.col("games_played")
        + F.lit(5.0) * F.col("estimated_seasons") + F.lit(15.0) * F.col("all_pros")
        + F.lit(8.0) * F.col("pro_bowls") + F.lit(15.0) * F.col("opoy").cast("double")
        + F.lit(10.0) * (F.col("thousand_yard_seasons") >= 2).cast("double")
    )
    votes = (
        (F.col("career_av") >= 40).cast("int") + (F.col("games_played") >= 65).cast("int")
        + (F.col("estimated_seasons") >= 5).cast("int") + (F.col("pro_bowls") >= 2).cast("int")
        + (F.col("all_pros") >= 1).cast("int") + (F.col("thousand_yard_seasons") >= 2).cast("int")
    )
    return df.withColumn("success_score", score).withColumn("successful", (votes >= 2).cast("int"))


# -- audits ---------------------------------------------------------------------------------

def stale_state_audit(roster: DataFrame, player_pages: DataFrame) -> DataFrame:
    typed = R.typed_roster(roster).filter(F.col("player_id") != "")
    prof = PP.player_profile(player_pages).filter(F.col("outcome") == "parsed").select(
        "player_id", F.col("career_av").alias("fresh_av"), F.col("games_played").alias("fresh_games"),
        F.lit(True).alias("has_profile"))
    df = typed.select("player_id", F.col("career_av").alias("stored_av"),
                      F.col("games_played").alias("stored_games")).join(prof, "player_id", "left")
    state = (
        F.when(F.col("has_profile").isNull(), F.lit("not_parsed"))
        .when(F.col("stored_av").eqNullSafe(F.col("fresh_av")) & F.col("stored_games").eqNullSafe(F.col("fresh_games")),
              F.lit("unchanged"))
        .when(F.col("stored_av").isNull() & F.col("stored_games").isNull(), F.lit("new"))
        .when(F.col("fresh_av").isNull() & F.col("fresh_games").isNull(), F.lit("lost"))
        .otherwise(F.lit("changed"))
    )
    return df.select("player_id", "stored_av", "fresh_av", "stored_games", "fresh_games", state.alias("state"))


def career_total_audit(parsed: DataFrame) -> DataFrame:
    """Computed totals against the published Career row, from one pass over each page."""
    df = PP.with_published_rows(PP.with_careers(parsed))
    career = F.filter(PP.published_picks(), lambda p: p.source == "first_career")
    df = df.withColumn("pub", H.first(career).r)
    df = df.withColumns({f"pub_{k}": C.cell_integer(F.col(f"pub.{k}")) for k in ["g", "yds", "av"]})
    same = (
        F.col("games_played").eqNullSafe(F.col("pub_g"))
        & F.col("receiving_yards").eqNullSafe(F.col("pub_yds"))
        & F.col("career_av").eqNullSafe(F.col("pub_av"))
    )
    values = F.struct(
        F.col("games_played").alias("computed_games"), F.col("pub_g").alias("published_games"),
        F.col("receiving_yards").alias("computed_yds"), F.col("pub_yds").alias("published_yds"),
        F.col("career_av").alias("computed_av"), F.col("pub_av").alias("published_av"),
        same.alias("matches"),
        (F.col("pub_g") - F.col("games_played")).alias("gap_games"),
    )
    keep = F.col("table_found") & F.col("pub").isNotNull()
    return H.rows_where(df, keep, values).select("player_id", "r.*")


# -- replaying crawl runs ----------------------------------------------------------------------

def replay_crawl_runs(roster: DataFrame, player_pages: DataFrame) -> DataFrame:
    """Resumable passes, one per crawl run in order, as a closed form (no driver loop).

    A pending row is finished by the first run (in run order) whose outcome for its player
    leaves career_av not NULL; until then each run that holds its player overwrites it.
    So a row ends with its first finishing outcome, else with its player's last run
    outcome. Passes stop once no row is pending, so their number is the latest finishing
    run position if every pending row finishes, else the number of runs.
    """
    runs = player_pages.groupBy("run_id").agg(F.min("fetched_at").alias("first_fetch"))
    ordered = runs.withColumn(
        "run_pos", F.row_number().over(Window.orderBy("first_fetch", "run_id"))
    )
    n_runs = runs.select(F.count("*")).scalar()
    outcomes = run_outcomes(player_pages, latest_run_only=False, players=pending_ids(roster)).join(
        ordered.select("run_id", "run_pos"), "run_id"
    )
    o = F.struct("run_pos", "run_id", "new_av", "new_games", "new_note")
    per_player = outcomes.groupBy("player_id").agg(
        F.min(F.when(F.col("new_av").isNotNull(), o)).alias("fin"),
        F.max(o).alias("last"),
    )
    # Both the rows and the pass count read the per-player outcomes: cut the lineage once
    # in shared storage instead of tokenizing the runs twice.
    shared_dir(player_pages.sparkSession, "replay")
    per_player = per_player.checkpoint()
    typed = R.typed_with_pending(roster)
    df = typed.join(per_player, "player_id", "left")
    chosen = F.when(F.col("pending"), F.coalesce("fin", "last"))
    df = df.withColumn("o", chosen).withColumn(
        "finished_in_run", F.when(F.col("pending"), F.col("fin.run_id"))
    ).withColumn(
        "_pass_need",
        F.when(F.col("pending"), F.coalesce(F.col("fin.run_pos").cast("long"), n_runs.cast("long"))),
    )
    passes = df.select(F.coalesce(F.max("_pass_need"), F.lit(0).cast("long"))).scalar()
    change = F.col("o").isNotNull()
    return df.select(
        "player_id", "league", "year", "player",
        F.when(change, F.col("o.new_av")).otherwise(F.col("career_av")).alias("career_av"),
        F.when(change, F.col("o.new_games")).otherwise(F.col("games_played")).alias("games_played"),
        F.when(change, F.col("o.new_note")).otherwise(F.col("note")).alias("note"),
        "finished_in_run",
        passes.alias("passes"),
    )


def label_agreement(roster: DataFrame, player_pages: DataFrame) -> DataFrame:
    """How often the final, strict and two-of-six labels agree, over distinct roster players.

    All three come from one tokenizing pass over each player's latest response.
    """
    parsed = latest_responses(player_pages)
    df = PP.with_profile(parsed)
    ok = F.col("status") == 200
    strict = F.when(ok, F.when(F.col("table_found"), PP.strict_success()).otherwise(F.lit(False)))
    labels = df.select(
        "player_id", "status",
        F.col("successful").alias("final"),
        strict.alias("strict"),
        F.when(ok, thousand_yard_seasons()).otherwise(F.lit(0).cast("long")).alias("tys"),
    )
    rows = score_success_from(roster.filter(F.col("player_id") != ""), labels, keep=("status", "final", "strict"))
    per_player = rows.groupBy("player_id").agg(
        F.max(F.when(~F.col("status").eqNullSafe(429), F.col("successful"))).alias("two_of_six"),
        F.any_value("final").alias("final"),
        F.any_value("strict").alias("strict"),
    )
    return per_player.groupBy("final", "strict", "two_of_six").agg(F.count("*").alias("players"))


def meta_label_value(label: str) -> Column:
    """The value of the last meta-box paragraph labelled ``label`` (last match wins)."""
    return H.last(F.filter("meta_paras", lambda p: p.label == label)).value


def enrich_from_meta(roster: DataFrame, player_pages: DataFrame) -> DataFrame:
    """Pending rows: games and AV from the meta box's G and AV labels of the latest response.

    Notes: 'No meta div' without a meta element, 'Data not found in meta' when neither
    label holds a number, else 'Success'; failed responses as in the other resume jobs.
    """
    typed = R.typed_with_pending(roster)
    parsed = latest_responses(player_pages, pending_ids(roster))
    games = C.first_number(meta_label_value("G"), r"^\s*(\d+)")
    av = C.first_number(meta_label_value("AV"), r"^\s*(\d+)")
    status = F.col("status")
    note = (
        F.when(status.isNull(), F.col("error"))
        .when(status != 200, F.lit("Request failed"))
        .when(~F.coalesce(F.col("meta_found"), F.lit(False)), F.lit("No meta div"))
        .when(games.isNull() & av.isNull(), F.lit("Data not found in meta"))
        .otherwise(F.lit("Success"))
    )
    ok = status == 200
    res = parsed.select(
        "player_id", "status", F.lit(1).alias("fetch_id"),
        F.when(ok, av).alias("new_av"), F.when(ok, games).alias("new_games"), note.alias("new_note"),
    )
    change = F.coalesce(F.col("pending") & F.col("fetch_id").isNotNull() & ~F.col("status").eqNullSafe(429),
                        F.lit(False))
    return _apply(typed, res, change)


def honors_source_audit(roster: DataFrame, player_pages: DataFrame) -> DataFrame:
    """Per roster player: Pro Bowl and All-Pro counts from the three places they appear.

    ``comment_*`` come from the first comment containing 'Recognition' (NULL without one),
    ``meta_*`` from the meta box text (NULL without one), ``awards_*`` from the roster's
    awards list (NULL when the list is missing). ``agree`` is whether the sources that are
    present give the same counts; NULL when fewer than two are present.
    """
    parsed = PP.tokenized_latest_pages(player_pages)
    comment = F.lower(H.first_comment_containing("Recognition").text)
    meta = F.lower(H.meta_text(" "))
    from_comment = C.honors_from_text(comment)
    from_meta = C.honors_from_text(meta)
    pages = parsed.select(
        "player_id",
        *[F.when(comment.isNotNull(), from_comment[k]).alias(f"comment_{k}") for k in ("pro_bowls", "all_pros")],
        *[F.when(meta.isNotNull(), from_meta[k]).alias(f"meta_{k}") for k in ("pro_bowls", "all_pros")],
    )
    awards = C.awards_counts(F.col("awards"))
    lists = (
        roster.filter(F.col("player_id") != "")
        .groupBy("player_id")
        .agg(F.max(F.when(C.null_if_blank(F.col("awards")).isNotNull(), F.struct(
            awards["pro_bowls"].alias("pro_bowls"), awards["all_pros"].alias("all_pros")))).alias("a"))
        .select("player_id", F.col("a.pro_bowls").alias("awards_pro_bowls"),
                F.col("a.all_pros").alias("awards_all_pros"))
    )
    df = lists.join(pages, "player_id", "left")
    pairs = [(f"{s}_pro_bowls", f"{s}_all_pros") for s in ("comment", "meta", "awards")]
    present = [F.col(pb).isNotNull() for pb, _ in pairs]
    n_present = sum((p.cast("int") for p in present), F.lit(0))
    values = F.array_compact(F.array(*[
        F.when(p, F.struct(F.col(pb).alias("pb"), F.col(ap).alias("ap"))) for p, (pb, ap) in zip(present, pairs)
    ]))
    agree = F.when(n_present >= 2, F.size(F.array_distinct(values)) == 1)
    return df.select(
        "player_id", "comment_pro_bowls", "meta_pro_bowls", "awards_pro_bowls",
        "comment_all_pros", "meta_all_pros", "awards_all_pros", agree.alias("agree"),
    )
