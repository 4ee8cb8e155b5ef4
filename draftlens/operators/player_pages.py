"""Jobs over tokenized player pages: comments, tables, season rows, careers, honors.

Functions take DataFrames and return DataFrames. ``tokenized_latest_pages`` is the
one place HTML is tokenized; everything else is expressions on its rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from draftlens.functions import columns as C
from draftlens.operators import html_tables as H
from draftlens.operators.parse import parse_pages
from draftlens.sources import pages as P

SPAN_PART = 10_000  # columns listed at a time

CAREER_FIELDS = {
    "career_av": "av",
    "games_played": "g",
    "receptions": "rec",
    "receiving_yards": "yds",
    "receiving_tds": "td",
}


def tokenized_latest_pages(
    player_pages: DataFrame, only_good: bool = True, players: DataFrame | None = None, wanted: dict | None = None
) -> DataFrame:
    """Each player's latest fetch, tokenized (status-200 bodies only when ``only_good``).

    With ``players`` (a player_id column) the others are left out. ``wanted`` limits the facts, for
    jobs that need only some (see ``parse_pages``).
    """
    latest = P.latest_player_pages(player_pages, players)
    return tokenized_responses(latest.filter(F.col("status") == 200) if only_good else latest, wanted)


def tokenized_responses(chosen: DataFrame, wanted: dict | None = None) -> DataFrame:
    """Chosen fetches tokenized; only status-200 bodies are read."""
    body = F.when(F.col("status") == 200, F.col("html")).alias("html")
    return parse_pages(chosen.select("player_id", "fetch_id", "status", "error", body), wanted=wanted)


# -- comments and tables ---------------------------------------------------------

def html_comments(parsed: DataFrame) -> DataFrame:
    return parsed.select("player_id", F.inline("comments"))


def comment_search(comments: DataFrame, needles=("receiving_and_rushing",), mode: str = "all",
                   first_only: bool = False) -> DataFrame:
    """Comments containing every needle (``all``) or any needle (``any``), case-sensitive."""
    tests = [F.col("text").contains(n) for n in needles]
    if mode == "all":
        cond = F.lit(True)
        for t in tests:
            cond = cond & t
    elif mode == "any":
        cond = F.lit(False)
        for t in tests:
            cond = cond | t
    else:
        raise ValueError("mode must be 'all' or 'any'")
    hits = comments.filter(cond)
    if first_only:
        hits = (
            hits.groupBy("player_id")
            .agg(F.min(F.struct("comment_idx", "text")).alias("m"))
            .select("player_id", "m.comment_idx", "m.text")
        )
    return hits.select("player_id", "comment_idx", "text")


def table_catalog(parsed: DataFrame, only_with_id: bool = False) -> DataFrame:
    out = parsed.select("player_id", F.explode("tables").alias("t")).select(
        "player_id",
        "t.table_idx",
        "t.table_id",
        "t.comment_idx",
        F.col("t.tbody_rows").cast("long").alias("body_rows"),
    )
    return out.filter(F.col("table_id").isNotNull()) if only_with_id else out


def table_rows(parsed: DataFrame) -> DataFrame:
    return (
        parsed.select("player_id", F.explode("tables").alias("t"))
        .select("player_id", "t.table_idx", "t.table_id", "t.comment_idx", F.explode("t.rows").alias("r"))
        .select("player_id", "table_idx", "table_id", "comment_idx", "r.section", "r.row_idx",
                "r.row_class", "r.cells")
    )


def locate_season_table(parsed: DataFrame, table_id: str = H.SEASON_TABLE_ID) -> DataFrame:
    picks = F.array(
        *[
            F.struct(F.lit(mode).alias("mode"), H.locate_table(mode, table_id).alias("t"))
            for mode in H.LOOKUP_MODES
        ]
    )
    return parsed.select("player_id", F.explode_outer(picks).alias("p")).filter(F.col("p").isNotNull()).select(
        "player_id",
        "p.mode",
        F.col("p.t").isNotNull().alias("found"),
        F.col("p.t.table_idx").alias("table_idx"),
        F.col("p.t.comment_idx").alias("comment_idx"),
    )


def season_table_headers(parsed: DataFrame, mode: str = "visible") -> DataFrame:
    """Every column of the season table's header with its name, also where one cell spans very many."""
    located = parsed.withColumn("t", H.locate_table(mode)).withColumn("cells", H.listed_header(F.col("t")))
    cells = H.explode_array(located, "cells").select("player_id", "r.name", "r.start", (F.col("r.start") + F.col("r.span")).alias("end"))
    # Two steps, so that no array is longer than the second one's.
    parts = cells.select("*", F.explode(F.sequence("start", F.col("end") - 1, F.lit(SPAN_PART))).alias("part"))
    columns = F.sequence("part", F.least(F.col("part") + SPAN_PART, F.col("end")) - 1)
    return parts.select("player_id", F.explode(columns).alias("col_idx"), "name").select(
        "player_id", F.col("col_idx").cast("int").alias("col_idx"), "name", F.lower("name").alias("name_lower")
    )


def season_rows(parsed: DataFrame, mode: str = "visible") -> DataFrame:
    df = H.with_season_table(parsed, mode)
    return H.explode_array(df, "season_rows").select(
        "player_id", "r.row_idx", "r.row_class", "r.season", "r.g", "r.rec", "r.yds", "r.td", "r.av"
    )


def non_career_rows(parsed: DataFrame, mode: str = "visible") -> DataFrame:
    return season_rows(parsed, mode).filter(~F.col("season").eqNullSafe("Career"))


def clean_seasons(parsed: DataFrame, mode: str = "visible") -> DataFrame:
    df = H.with_season_table(parsed, mode)
    fields = ["g", "rec", "yds", "td", "av"]
    return H.explode_array(df, "clean").select(
        "player_id",
        "r.season",
        "r.row_idx",
        *[F.col(f"r.{f}").alias(f) for f in fields],
        F.greatest(*[F.col(f"r.{f}_text") for f in fields]).alias("has_text"),
    )


def recent_seasons(parsed: DataFrame, n: int = 3, mode: str = "visible") -> DataFrame:
    """Each player's last ``n`` clean seasons in table order; recency 1 is the last row."""
    df = H.with_season_table(parsed, mode)
    recent = F.slice(F.reverse("clean"), 1, n)
    pos = df.select("player_id", F.posexplode_outer(recent).alias("i", "r")).filter(F.col("r").isNotNull())
    return pos.select(
        "player_id",
        (F.col("i") + 1).cast("int").alias("recency"),
        "r.season", "r.g", "r.rec", "r.yds", "r.td", "r.av",
    )


# -- careers ---------------------------------------------------------------------

def career_columns(lenient_null: bool = False) -> dict:
    """Career totals over ``clean``: 0 when no numeric cell (or NULL with ``lenient_null``);
    NULL when the column is missing from the table."""
    agg = H.sum_or_null if lenient_null else H.sum_or_zero
    return {
        out: F.when(H.column_present(f), agg(F.col("clean"), f))
        for out, f in CAREER_FIELDS.items()
    }


def with_careers(parsed: DataFrame, mode: str = "visible") -> DataFrame:
    """Season table located, careers summed (NULL totals when the table is absent), plus ``table_found``."""
    df = H.with_season_table(parsed, mode)
    found = F.col("season_table").isNotNull()
    cols = {k: F.when(found, v) for k, v in career_columns().items()}
    return df.withColumn("table_found", found).withColumns(cols)


def career_totals(parsed: DataFrame, mode: str = "visible") -> DataFrame:
    df = with_careers(parsed, mode)
    return H.rows_where(df, F.col("table_found"), F.struct(*CAREER_FIELDS)).select("player_id", "r.*")


def rate_columns() -> dict:
    return {
        "rec_per_game": C.per_game(F.col("receptions"), F.col("games_played")),
        "yards_per_game": C.per_game(F.col("receiving_yards"), F.col("games_played")),
        "td_per_game": C.per_game(F.col("receiving_tds"), F.col("games_played")),
    }


def per_game_rates(totals: DataFrame) -> DataFrame:
    return totals.withColumns(rate_columns()).select(
        "player_id", "rec_per_game", "yards_per_game", "td_per_game"
    )


def with_honors(df: DataFrame) -> DataFrame:
    df = df.withColumn("recognition_text", H.recognition_text())
    return df.withColumns(C.honors_from_text(F.col("recognition_text")))


def honors_from_pages(parsed: DataFrame) -> DataFrame:
    return with_honors(parsed).select("player_id", "recognition_text", "pro_bowls", "all_pros", "opoy")


def rate_votes(thresholds=(4.5, 55.0, 0.3)) -> Column:
    rec, yds, td = thresholds
    return (
        F.coalesce((F.col("rec_per_game") >= rec).cast("int"), F.lit(0))
        + F.coalesce((F.col("yards_per_game") >= yds).cast("int"), F.lit(0))
        + F.coalesce((F.col("td_per_game") >= td).cast("int"), F.lit(0))
    )


def final_success() -> Column:
    """Two of three rate thresholds, or AV >= 40, or two Pro Bowls; NULL unless games > 0."""
    return F.when(
        F.col("games_played") > 0,
        (rate_votes() >= 2)
        | F.coalesce(F.col("career_av") >= 40, F.lit(False))
        | F.coalesce(F.col("pro_bowls") >= 2, F.lit(False)),
    )


def strict_success() -> Column:
    """Two of {rec/game >= 5, yards/game >= 65, TD/game >= 0.4}; false without games."""
    return rate_votes((5.0, 65.0, 0.4)) >= 2


def with_profile(parsed: DataFrame) -> DataFrame:
    """Careers, rates, honors and the final label on each tokenized page row."""
    df = with_honors(with_careers(parsed))
    df = df.withColumns(rate_columns())
    return df.withColumn("successful", final_success())


def success_label(parsed: DataFrame) -> DataFrame:
    df = with_profile(parsed)
    return df.select(
        "player_id",
        "successful",
        F.when(F.col("successful").isNotNull(), rate_votes()).alias("votes"),
    )


PROFILE_STATS = [
    "career_av", "games_played", "receptions", "receiving_yards", "receiving_tds",
    "rec_per_game", "yards_per_game", "td_per_game", "pro_bowls", "all_pros", "opoy", "successful",
]


def response_outcome() -> Column:
    return (
        F.when(F.col("status") == 429, F.lit("rate_limited"))
        .when(F.col("status").isNull(), F.lit("error"))
        .when(F.col("status") != 200, F.lit("failed"))
        .otherwise(F.lit("parsed"))
    )


def player_profile(player_pages: DataFrame) -> DataFrame:
    """The thirteen-field stats record of every fetched player from its latest response."""
    return profiles_of_responses(tokenized_latest_pages(player_pages, only_good=False, wanted=H.SEASONS_AND_HONORS))


def profiles_of_responses(parsed: DataFrame) -> DataFrame:
    df = with_profile(parsed).withColumn("outcome", response_outcome())
    parsed_ok = F.col("outcome") == "parsed"
    note = (
        F.when(parsed_ok, F.lit("Parsed"))
        .when(F.col("outcome") == "error", F.concat(F.lit("Request error: "), F.coalesce("error", F.lit(""))))
        .when(F.col("outcome") == "failed", F.lit("Request failed"))
    )
    return df.select(
        "player_id",
        "outcome",
        *[F.when(parsed_ok, F.col(c)).alias(c) for c in PROFILE_STATS],
        note.alias("note"),
    )


def strict_profile(player_pages: DataFrame) -> DataFrame:
    """Totals with NULL-when-nothing-numeric sums, rates, and the strict two-of-three label."""
    parsed = tokenized_latest_pages(player_pages, only_good=False, wanted=H.SEASONS_ONLY)
    df = H.with_season_table(parsed, "visible")
    found = F.col("season_table").isNotNull()
    df = df.withColumns({k: F.when(found, v) for k, v in career_columns(lenient_null=True).items()})
    df = df.withColumns(rate_columns())
    ok = F.col("status") == 200
    df = df.withColumn("successful", F.when(ok, F.when(found, strict_success()).otherwise(F.lit(False))))
    stats = ["career_av", "games_played", "receptions", "receiving_yards", "receiving_tds",
             "rec_per_game", "yards_per_game", "td_per_game"]
    return df.select(
        "player_id",
        *[F.when(ok, F.col(c)).alias(c) for c in stats],
        "successful",
        F.when(ok, F.lit("Parsed")).otherwise(F.lit("Request failed")).alias("note"),
    )


# -- footers, summary rows and the meta box ----------------------------------------

def footer_totals(parsed: DataFrame, mode: str = "visible") -> DataFrame:
    df = parsed.withColumn("t", H.locate_table(mode))
    df = df.withColumn("f", H.first(H.section_rows(F.col("t"), "foot")).cells)
    games = C.cell_integer(H.cell_by_stat(F.col("f"), "g"))
    fallback = H.first(F.filter("f", lambda c: c.text.rlike(r"^[0-9]+$"))).text
    values = F.struct(
        H.first("f").text.alias("label"),
        games.alias("games"),
        C.cell_integer(H.cell_by_stat(F.col("f"), "av")).alias("av"),
        C.cell_integer(H.cell_by_stat(F.col("f"), "rec_yds")).alias("rec_yds"),
        C.cell_integer(H.cell_by_stat(F.col("f"), "rec_td")).alias("rec_td"),
        F.coalesce(games, C.cell_integer(fallback)).alias("games_fallback"),
    )
    return H.rows_where(df, F.col("t").isNotNull(), values).select("player_id", "r.*")


def last_season_games(parsed: DataFrame, mode: str = "visible") -> DataFrame:
    df = parsed.withColumn("t", H.locate_table(mode))
    body = F.filter("t.rows", lambda r: (r.section == "body") & ~r.row_class.eqNullSafe("thead"))
    df = df.withColumn("last_row", H.last(body))
    g = H.cell_by_stat(F.col("last_row.cells"), "g")
    values = F.struct(
        H.first("last_row.cells").text.alias("label"),
        g.alias("g"),
        C.cell_integer(g).alias("g_value"),
    )
    return H.rows_where(df, F.col("last_row").isNotNull(), values).select("player_id", "r.*")


def with_published_rows(df: DataFrame) -> DataFrame:
    """Add ``published_rows``: body then footer rows of ``season_table``, named as season rows."""
    fields = {f: F.col("col_idx")[f] for f in ["g", "rec", "yds", "td", "av"]}
    rows = F.concat(
        H.named_rows(H.section_rows(F.col("season_table"), "body"), fields),
        H.named_rows(H.section_rows(F.col("season_table"), "foot"), fields),
    )
    return df.withColumn("published_rows", rows)


def published_picks() -> Column:
    """(source, row) candidates for the published totals, on a ``with_published_rows`` row."""
    rows = F.col("published_rows")
    career = H.first(F.filter(rows, lambda r: r.season == "Career"))
    tail = H.last(rows)
    tail_ok = F.coalesce(tail.season, F.lit("")).eqNullSafe("") | (F.lower(tail.season) == "career")
    return F.array(
        F.struct(F.lit("first_career").alias("source"), career.alias("r")),
        F.struct(F.lit("last_row").alias("source"), F.when(tail_ok, tail).alias("r")),
    )


def published_career_row(parsed: DataFrame, mode: str = "visible") -> DataFrame:
    df = with_published_rows(H.with_season_table(parsed, mode))
    return (
        df.select("player_id", F.explode_outer(published_picks()).alias("p"))
        .filter(F.col("p.r").isNotNull())
        .select(
            "player_id",
            "p.source",
            *[C.cell_integer(F.col(f"p.r.{f}")).alias(f) for f in ["g", "rec", "yds", "td", "av"]],
        )
    )


def meta_labels(parsed: DataFrame) -> DataFrame:
    return parsed.select("player_id", F.inline("meta_paras"))


def body_size() -> list[Column]:
    """``height_in`` and ``weight_lb`` from the first meta paragraph that begins like '6-4, 188lb'."""
    form = r"(?U)^([0-9]+)-([0-9]+),\s*([0-9]+)lb"
    line = H.first(F.filter("meta_lines", lambda t: t.rlike(form)))
    feet, inches, pounds = [F.regexp_extract(line, form, i).try_cast("int") for i in (1, 2, 3)]
    return [(feet * 12 + inches).alias("height_in"), pounds.alias("weight_lb")]


def meta_regex_stats(parsed: DataFrame) -> DataFrame:
    text = H.meta_text("")
    # (?d): only \n ends a line, as in the patterns' original regex dialect.
    return parsed.select(
        "player_id",
        C.first_number(text, r"(?d)G\b.*?(\d+)").alias("games_loose"),
        C.first_number(text, r"(?d)AV\b.*?(\d+)").alias("av_loose"),
        C.first_number(text, r"G:\s*(\d+)").alias("games_strict"),
        C.first_number(text, r"AV:\s*(\d+)").alias("av_strict"),
    )


def multi_table_av_games(parsed: DataFrame) -> DataFrame:
    def first_with_id(tid):
        return H.first(F.filter("tables", lambda t: t.table_id == tid))

    def stat_sum(t, stat):
        cells = F.flatten(F.transform(H.section_rows(t, "body"), lambda r: r.cells))
        vals = F.transform(F.filter(cells, lambda c: c.data_stat == stat), lambda c: C.cell_integer(c.text))
        return F.when(t.isNotNull(), F.aggregate(vals, F.lit(0).cast("long"),
                                                 lambda a, v: a + F.coalesce(v, F.lit(0).cast("long"))))

    av_t = first_with_id("av")
    games_t = first_with_id("games")
    snap_t = first_with_id("snap_counts")
    g_t = F.coalesce(games_t, snap_t)
    return parsed.select(
        "player_id",
        stat_sum(av_t, "av").alias("career_av"),
        stat_sum(g_t, "g").alias("games_played"),
        F.when(av_t.isNotNull(), F.lit("av")).alias("av_source"),
        F.when(games_t.isNotNull(), F.lit("games")).when(snap_t.isNotNull(), F.lit("snap_counts")).alias("games_source"),
    )


def page_profile(parsed_with_len: DataFrame, mode: str = "visible") -> DataFrame:
    df = H.with_season_table(parsed_with_len, mode)
    found = F.col("season_table").isNotNull()

    def count(items):  # a page without a body has none
        return F.when(items.isNull(), F.lit(0)).otherwise(F.size(items)).cast("long")

    return df.select(
        "player_id",
        count(F.col("comments")).alias("comments"),
        count(F.filter("comments", lambda c: c.text.contains(H.SEASON_TABLE_ID))).alias("matching_comments"),
        count(F.col("tables")).alias("tables"),
        F.when(found, F.size(H.section_rows(F.col("season_table"), "body")).cast("long")).alias("season_rows"),
        F.when(found, H.header_names(F.col("season_table"))).alias("season_columns"),
        "html_chars",
    )


def dump_comment_blocks(comments: DataFrame, needle: str = H.SEASON_TABLE_ID) -> DataFrame:
    block = F.concat(
        F.lit("\n\n--- Comment "), F.col("comment_idx").cast("string"), F.lit(" ---\n\n"),
        F.col("text"), F.lit("\n\n--- End Comment ---\n\n"),
    )
    return comments.select(
        "player_id", "comment_idx", "text", block.alias("block"),
        F.col("text").contains(needle).alias("has_table_id"),
    )


def write_comment_dumps(blocks: DataFrame, out_dir: str) -> None:
    """One UTF-8 text file per page (a folder per player) holding its blocks in comment order.

    A page's blocks come from that one page's row, so joining them stays bounded by the
    page's size. The text writer ends each row with a newline, which stands in for the
    last newline of the final block.
    """
    ordered = F.array_sort(F.collect_list(F.struct("comment_idx", "block")))
    text = F.array_join(F.transform(ordered, lambda b: b.block), "")
    (
        blocks.groupBy("player_id")
        .agg(text.alias("value"))
        .select("player_id", F.expr("substring(value, 1, length(value) - 1)").alias("value"))
        .write.mode("errorifexists")
        .partitionBy("player_id")
        .text(out_dir)
    )


def seasons_played(parsed: DataFrame) -> Column:
    digits = F.filter("year_ids", lambda y: y.rlike(r"^[0-9]+$"))
    n = F.size(F.array_distinct(digits))
    return F.when(n > 0, n.cast("long"))


def player_summary(roster: DataFrame, player_pages: DataFrame) -> DataFrame:
    """Meta-box games and AV, footer yards and TDs, and seasons played, per roster row."""
    latest = P.latest_player_pages(player_pages).select("player_id", "html")
    parsed = parse_pages(latest)
    text = H.meta_text("")
    t = H.visible_table(H.SEASON_TABLE_ID)
    foot = H.first(H.section_rows(t, "foot")).cells
    yds = C.cell_integer(H.cell_by_stat(foot, "rec_yds"))
    tds = C.cell_integer(H.cell_by_stat(foot, "rec_td"))
    both = yds.isNotNull() & tds.isNotNull()
    summary = parsed.select(
        "player_id",
        C.first_number(text, r"(?d)G\b.*?(\d+)").alias("games_played"),
        C.first_number(text, r"(?d)AV\b.*?(\d+)").alias("career_av"),
        F.when(both, yds).alias("receiving_yards"),
        F.when(both, tds).alias("receiving_tds"),
        seasons_played(parsed).alias("seasons_played"),
    )
    return roster.select("player_id", "league", "year", "player").join(summary, "player_id", "left").select(
        "player_id", "league", "year", "player", "games_played", "career_av", "receiving_yards",
        "receiving_tds", "seasons_played",
    )


def best_seasons(parsed: DataFrame, mode: str = "visible") -> DataFrame:
    """Each player's best clean season by receiving yards (ties go to the earlier row).

    A peak season is a common scouting summary next to career totals; rows without a
    numeric yards cell never win. Computed within the page's row, so it needs no shuffle.
    """
    df = H.with_season_table(parsed, mode)
    ranked = F.filter("clean", lambda r: r.yds.isNotNull())
    best = F.array_max(F.transform(ranked, lambda r: F.struct(
        r.yds.alias("k_yds"), (-r.row_idx).alias("k_row"), r.season.alias("season"), r.g.alias("g"),
        r.rec.alias("rec"), r.yds.alias("yds"), r.td.alias("td"), r.av.alias("av"))))
    df = df.select("player_id", F.size("clean").cast("long").alias("seasons"), best.alias("b"))
    values = F.struct("seasons", "b.season", "b.g", "b.rec", "b.yds", "b.td", "b.av")
    return H.rows_where(df, F.col("b").isNotNull(), values).select("player_id", "r.*")


def meta_lookups(parsed: DataFrame, labels=("G", "AV")) -> DataFrame:
    """Games and AV from the meta box by the three places a label's value can sit.

    ``paragraph``: the labelled paragraph without its label, last match wins;
    ``last_child``: the last child of the label's parent, first match wins;
    ``next_sibling``: the element or text after the label's parent, first match wins.
    The number is the first run of digits in that text.
    """
    games_label, av_label = labels

    def para(label):
        return H.last(F.filter("meta_paras", lambda p: p.label == label)).value

    def strong(label, field):
        return H.first(F.filter("meta_strongs", lambda s: s.label == label))[field]

    methods = F.array(
        F.struct(F.lit("paragraph").alias("method"), para(games_label).alias("g"), para(av_label).alias("av")),
        F.struct(F.lit("last_child").alias("method"), strong(games_label, "last_child").alias("g"),
                 strong(av_label, "last_child").alias("av")),
        F.struct(F.lit("next_sibling").alias("method"), strong(games_label, "next_sibling").alias("g"),
                 strong(av_label, "next_sibling").alias("av")),
    )
    return (
        parsed.filter(F.col("meta_found"))
        .select("player_id", F.inline(methods))
        .select("player_id", "method", C.first_number(F.col("g"), r"(\d+)").alias("games_played"),
                C.first_number(F.col("av"), r"(\d+)").alias("career_av"))
    )


MARKED_SEASON = r"^([0-9]{4})([*+]*)$"


def marked_rows() -> Column:
    """The first season row of each year whose label is a year plus marks."""

    def year(r):
        return F.regexp_extract(r.season, MARKED_SEASON, 1)

    years = F.transform("season_rows", year)
    return F.filter("season_rows", lambda r, i: F.coalesce(
        (year(r) != "") & (F.array_position(years, year(r)) == i + 1), F.lit(False)))


def with_marked_seasons(parsed: DataFrame, mode: str = "visible") -> DataFrame:
    return H.with_season_table(parsed, mode).withColumn("marked", marked_rows())


def honors_by_season(parsed: DataFrame, mode: str = "visible") -> DataFrame:
    """Per player and season: the Pro Bowl ('*') and All-Pro ('+') marks of its season row.

    Dates each honor, where the honors line only counts them. The first row of each
    season counts (for a traded season, the combined row); unmarked seasons are listed
    with both marks false.
    """
    df = with_marked_seasons(parsed, mode)
    return H.explode_array(df, "marked").select(
        "player_id",
        F.regexp_extract("r.season", MARKED_SEASON, 1).cast("int").alias("season"),
        F.regexp_extract("r.season", MARKED_SEASON, 2).contains("*").alias("pro_bowl"),
        F.regexp_extract("r.season", MARKED_SEASON, 2).contains("+").alias("all_pro"),
    )


def honors_mark_audit(parsed: DataFrame, mode: str = "visible") -> DataFrame:
    """Per page with a season table: honor counts from season marks against the honors text.

    ``marked_*`` count seasons marked '*' (Pro Bowl) and '+' (All-Pro); ``text_*`` are the
    counts read from the honors comment or meta box. ``agree`` compares both pairs.
    """
    df = with_honors(with_marked_seasons(parsed, mode))

    def count_marks(mark):
        return F.size(F.filter("marked", lambda r: F.regexp_extract(r.season, MARKED_SEASON, 2).contains(mark)))

    values = F.struct(
        count_marks("*").cast("long").alias("marked_pro_bowls"),
        F.col("pro_bowls").alias("text_pro_bowls"),
        count_marks("+").cast("long").alias("marked_all_pros"),
        F.col("all_pros").alias("text_all_pros"),
    )
    out = H.rows_where(df, F.col("season_table").isNotNull(), values).select("player_id", "r.*")
    return out.withColumn(
        "agree",
        (F.col("marked_pro_bowls") == F.col("text_pro_bowls")) & (F.col("marked_all_pros") == F.col("text_all_pros")),
    )


def receiving_share(parsed: DataFrame, mode: str = "visible") -> DataFrame:
    """Per player with a season table: receiving and rushing yards over clean seasons and the
    share of scrimmage yards that came from receiving.

    Receiving yards are column 9 as for careers; rushing yards are the next column named
    Yds after it. Shares are NULL when the player has no scrimmage yards.
    """
    df = H.with_season_table(parsed, mode)
    df = df.withColumn("rush_at", H.name_index(F.col("header"), "Yds", after=10))
    df = df.withColumn(
        "rush_rows", H.named_rows(H.section_rows(F.col("season_table"), "body"), {"rush": F.col("rush_at")})
    )
    # The kept seasons are the first row of each four-digit season, as for careers.
    seasons = F.transform("rush_rows", lambda r: r.season)
    kept = F.filter(
        "rush_rows",
        lambda r, i: F.coalesce(r.season.rlike(H.FOUR_DIGITS), F.lit(False))
        & (F.array_position(seasons, r.season) == i + 1),
    )
    rush = F.aggregate(kept, F.lit(0).cast("long"),
                       lambda acc, r: acc + F.coalesce(C.cell_number(r.rush), F.lit(0).cast("long")))
    rec = H.sum_or_zero(F.col("clean"), "yds")
    values = F.struct(
        F.when(H.column_present("yds"), rec).alias("receiving_yards"),
        F.when(F.col("rush_at") >= 0, rush).alias("rushing_yards"),
    )
    out = H.rows_where(df, F.col("season_table").isNotNull(), values).select("player_id", "r.*")
    total = F.coalesce(F.col("receiving_yards"), F.lit(0)) + F.coalesce(F.col("rushing_yards"), F.lit(0))
    return out.withColumn("receiving_share", F.when(total > 0, F.coalesce(F.col("receiving_yards"), F.lit(0)) / total))


MULTI_TEAM = r"^[0-9]+TM$"


def team_changes(parsed: DataFrame, mode: str = "visible") -> DataFrame:
    """Per player and traded season: the teams of the per-team rows under a combined row.

    A traded season has a combined row whose team cell reads like '2TM', followed by one
    row per team with the same year; marks after the year ('*', '+') are ignored.
    """
    df = H.with_season_table(parsed, mode)
    tm = H.name_index(F.col("header"), "Tm")
    df = df.withColumn("team_rows", H.named_rows(H.section_rows(F.col("season_table"), "body"), {"tm": tm}))

    def year(r):
        return F.regexp_extract(r.season, MARKED_SEASON, 1)

    combined = F.filter("team_rows", lambda r: F.coalesce(r.tm.rlike(MULTI_TEAM), F.lit(False)) & (year(r) != ""))
    traded = F.transform(combined, lambda c: F.struct(
        year(c).cast("int").alias("season"),
        c.tm.alias("combined"),
        F.array_distinct(F.transform(
            F.filter("team_rows", lambda r: (year(r) == year(c)) & ~F.coalesce(r.tm.rlike(MULTI_TEAM), F.lit(True))),
            lambda r: r.tm,
        )).alias("teams"),
    ))
    df = df.withColumn("traded", F.array_distinct(traded))
    return H.explode_array(df, "traded").select(
        "player_id", "r.season", "r.combined", F.size("r.teams").cast("int").alias("n_teams"), "r.teams"
    )
