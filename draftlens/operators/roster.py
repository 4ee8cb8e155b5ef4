"""The roster state: typing, validation, pending rows, addresses and scores.

Everything here is a projection or a small aggregate over the roster, so scoring runs
as one stage with no shuffle and no Python worker.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from draftlens import schemas as S
from draftlens.functions import columns as C

DRAFT_NAMES = [n for n, _ in S.ROSTER_DRAFT_COLUMNS]


def ensure_columns(df: DataFrame, schema: T.StructType = S.ROSTER) -> DataFrame:
    """Add every column of ``schema`` that ``df`` lacks as all-NULL, then bind by name."""
    missing = {f.name: F.lit(None).cast(f.dataType) for f in schema.fields if f.name not in df.columns}
    return df.withColumns(missing).select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])


def typed_roster(roster: DataFrame) -> DataFrame:
    """Counts as truncated longs, rates as doubles, flags as booleans, blanks as NULL."""
    r = ensure_columns(roster)
    return r.select(
        *DRAFT_NAMES,
        *[C.decimal_to_long(F.col(c)).alias(c) for c in S.COUNT_COLUMNS],
        *[C.decimal_to_double(F.col(c)).alias(c) for c in S.RATE_COLUMNS],
        *[C.decimal_to_long(F.col(c)).alias(c) for c in S.HONOR_COUNT_COLUMNS],
        *[C.text_flag(F.col(c)).alias(c) for c in S.FLAG_COLUMNS],
        *[C.null_if_blank(F.col(c)).alias(c) for c in S.TEXT_STATE_COLUMNS],
    )


def typed_with_pending(roster: DataFrame, spellings=None) -> DataFrame:
    """typed_roster plus ``pending`` (raw career_av NULL or a missing spelling) and raw counts."""
    r = ensure_columns(roster)
    pending = C.is_missing_text(F.col("career_av"), spellings)
    return r.select(
        *DRAFT_NAMES,
        *[C.decimal_to_long(F.col(c)).alias(c) for c in S.COUNT_COLUMNS],
        *[C.decimal_to_double(F.col(c)).alias(c) for c in S.RATE_COLUMNS],
        *[C.decimal_to_long(F.col(c)).alias(c) for c in S.HONOR_COUNT_COLUMNS],
        *[C.text_flag(F.col(c)).alias(c) for c in S.FLAG_COLUMNS],
        *[C.null_if_blank(F.col(c)).alias(c) for c in S.TEXT_STATE_COLUMNS],
        pending.alias("pending"),
        F.col("career_av").alias("raw_career_av"),
        F.col("games_played").alias("raw_games_played"),
        F.col("awards").alias("raw_awards"),
    )


NUMERIC_STATE = S.COUNT_COLUMNS + S.RATE_COLUMNS + S.HONOR_COUNT_COLUMNS


def validation_reasons(roster: DataFrame) -> DataFrame:
    """Each roster row with its list of reasons (empty when the row is clean)."""
    r = ensure_columns(roster)
    bad_number = F.lit(False)
    for c in NUMERIC_STATE:
        t = C.strip_ws(F.col(c))
        bad = ~C.is_missing_text(F.col(c)) & ~t.rlike(C.DECIMAL_RE)
        bad_number = bad_number | F.coalesce(bad, F.lit(False))
    ids = r.filter(C.strip_ws(F.col("player_id")) != "").groupBy("player_id").agg(F.count("*").alias("_n"))
    r = r.join(ids, "player_id", "left")
    reasons = F.array_compact(
        F.array(
            F.when(C.strip_ws(F.col("player_id")) == "", F.lit("empty_id")),
            F.when(F.col("_n") > 1, F.lit("repeated_id")),
            F.when(bad_number, F.lit("bad_number")),
        )
    )
    return r.withColumn("reasons", reasons).drop("_n")


def roster_validation(roster: DataFrame) -> DataFrame:
    return (
        validation_reasons(roster)
        .select("player_id", F.explode("reasons").alias("reason"))
        .groupBy("player_id", "reason")
        .agg(F.count("*").alias("rows"))
    )


def split_validated(roster: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean roster rows, quarantined rows with their reasons)."""
    v = validation_reasons(roster)
    clean = v.filter(F.size("reasons") == 0).drop("reasons")
    quarantine = v.filter(F.size("reasons") > 0)
    return clean, quarantine


def pending_players(roster: DataFrame) -> DataFrame:
    r = ensure_columns(roster)
    return r.filter(C.is_missing_text(F.col("career_av"))).select(
        "player_id", "league", "year", "player", "note",
        C.player_url(F.col("player_id")).alias("url"),
    )


def player_urls(roster: DataFrame) -> DataFrame:
    return (
        roster.filter(F.col("player_id") != "")
        .groupBy("player_id")
        .agg(F.count("*").alias("roster_rows"))
        .select("player_id", C.player_url(F.col("player_id")).alias("url"), "roster_rows")
    )


def awards_counts(roster: DataFrame) -> DataFrame:
    counts = C.awards_counts(F.col("awards"))
    return roster.select("player_id", "awards", *[v.alias(k) for k, v in counts.items()])


def ids_from_names(roster: DataFrame, base: str = C.SITE) -> DataFrame:
    """Id and address from a 'Last,First' name: title-cased last[:4] + first[:2], spaces removed, + '00'."""
    parts = F.split(F.col("player"), ",", -1)
    last_name = F.get(parts, 0)
    first_name = F.get(parts, 1)
    ok = (F.size(parts) == 2) & (F.length(last_name) > 0) & (F.length(first_name) > 0)
    raw = F.concat(F.substring(last_name, 1, 4), F.substring(first_name, 1, 2))
    derived = F.when(ok, F.concat(F.replace(C.title_case(raw), F.lit(" "), F.lit("")), F.lit("00")))
    url = F.when(
        ok,
        F.concat(F.lit(f"{base}/players/"), F.upper(F.substring(last_name, 1, 1)), F.lit("/"),
                 derived, F.lit(".htm")),
    )
    return roster.select(
        "player_id", "player", derived.alias("derived_id"), url.alias("url"),
        F.when(derived.isNotNull(), derived == F.col("player_id")).alias("matches"),
    )


def fantasy_season_counts(fantasy: DataFrame, rank_cut: int = 30, points_cut: float = 180.0) -> DataFrame:
    seasons = fantasy.groupBy("player_id", "season").agg(
        F.max(F.coalesce(F.col("fantasy_rank") <= rank_cut, F.lit(False))).alias("top"),
        F.max(F.coalesce(F.col("fantasy_points") >= points_cut, F.lit(False))).alias("pts"),
    )
    return seasons.groupBy("player_id").agg(
        F.count("*").alias("seasons"),
        F.count_if("top").alias("top30_seasons"),
        F.count_if("pts").alias("pts180_seasons"),
    )


# -- scores -------------------------------------------------------------------------

SCALES = {
    "scaled_rec_pg": ("rec_per_game", 10.0),
    "scaled_yds_pg": ("yards_per_game", 100.0),
    "scaled_td_pg": ("td_per_game", 1.0),
    "scaled_av": ("career_av", 120.0),
    "scaled_pb": ("pro_bowls", 5.0),
    "scaled_ap": ("all_pros", 3.0),
}
WEIGHTS = {
    "scaled_rec_pg": 0.2,
    "scaled_yds_pg": 0.3,
    "scaled_td_pg": 0.2,
    "scaled_av": 0.15,
    "scaled_pb": 0.1,
    "scaled_ap": 0.05,
}


def with_performance_score(df: DataFrame) -> DataFrame:
    """Scaled features (NULL as 0, not clamped) and the weighted performance score."""
    df = df.withColumns(
        {k: F.coalesce(F.col(src).cast("double") / F.lit(div), F.lit(0.0)) for k, (src, div) in SCALES.items()}
    )
    total = None
    for k, w in WEIGHTS.items():
        term = F.lit(w) * F.col(k)
        total = term if total is None else total + term
    return df.withColumn("performance_score", F.lit(100.0) * total)


def performance_score_of_typed() -> F.Column:
    """The performance score over typed columns, NULL counting 0."""
    total = None
    for k, w in WEIGHTS.items():
        src, div = SCALES[k]
        term = F.lit(w) * F.coalesce(F.col(src).cast("double") / F.lit(div), F.lit(0.0))
        total = term if total is None else total + term
    return F.lit(100.0) * total


def score_performance(roster: DataFrame) -> DataFrame:
    read = ["rec_per_game", "yards_per_game", "td_per_game", "career_av", "pro_bowls", "all_pros"]
    df = roster.select("player_id", "league", "year", "player",
                       *[C.float_to_double(F.col(c)).alias(c) for c in read])
    return with_performance_score(df)


def criteria_flags(profile: DataFrame, fantasy_counts: DataFrame) -> DataFrame:
    """Seven pass/fail criteria per row and how many pass; a NULL input fails."""
    df = profile.join(fantasy_counts.select("player_id", "top30_seasons", "pts180_seasons"), "player_id", "left")
    flags = {
        "av_ok": F.col("career_av") >= 40,
        "games_ok": F.col("games_played") >= 80,
        "pro_bowls_ok": F.col("pro_bowls") >= 2,
        "all_pro_ok": F.col("all_pros") >= 1,
        "opoy_ok": F.col("opoy").eqNullSafe(True),
        "fantasy_rank_ok": F.col("top30_seasons") >= 2,
        "fantasy_points_ok": F.col("pts180_seasons") >= 2,
    }
    df = df.withColumns({k: F.coalesce(v, F.lit(False)) for k, v in flags.items()})
    met = None
    for k in flags:
        term = F.col(k).cast("int")
        met = term if met is None else met + term
    return df.withColumn("criteria_met", met)


def weighted_score() -> F.Column:
    """Capped weighted success score; NULL inputs count 0 before capping (at most 118)."""

    def z(c):
        return F.coalesce(F.col(c).cast("double"), F.lit(0.0))

    return (
        F.least(z("career_av"), F.lit(40.0))
        + F.lit(0.5) * F.least(z("games_played"), F.lit(80.0))
        + F.lit(5.0) * F.least(z("pro_bowls"), F.lit(2.0))
        + F.lit(10.0) * F.least(z("all_pros"), F.lit(1.0))
        + F.lit(10.0) * F.coalesce(F.col("opoy"), F.lit(False)).cast("double")
        + F.lit(2.0) * F.least(z("top30_seasons"), F.lit(2.0))
        + F.lit(2.0) * F.least(z("pts180_seasons"), F.lit(2.0))
    )
