"""Reports over the enriched roster, the crawl log and the labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from draftlens.operators import roster as R
from draftlens.sources import pages as P
from draftlens.sources.tables import shared_dir


def success_rates(df: DataFrame, keys: list[str]) -> DataFrame:
    """receivers, labelled, successful, success_rate and mean career AV per group."""
    return df.groupBy(*keys).agg(
        F.count("*").alias("receivers"),
        F.count("successful").alias("labelled"),
        F.count_if(F.col("successful")).alias("successful"),
        F.avg("career_av").alias("mean_career_av"),
    ).withColumn(
        "success_rate",
        F.when(F.col("labelled") > 0, F.col("successful") / F.col("labelled")),
    ).select(*keys, "receivers", "labelled", "successful", "success_rate", "mean_career_av")


def blank_to_null(c: str):
    return F.when(F.col(c) != "", F.col(c))


def college_success_rates(enriched: DataFrame) -> DataFrame:
    return success_rates(enriched.withColumn("college", blank_to_null("college")), ["college"])


def team_draft_success(enriched: DataFrame) -> DataFrame:
    df = enriched.filter(F.col("league").isNotNull()).withColumn("team", blank_to_null("team"))
    return success_rates(df, ["league", "team"])


def success_by_draft_round(enriched: DataFrame, draft_rows: DataFrame) -> DataFrame:
    """Rounds come from each player's chosen draft row; players without one form the NULL round."""
    from draftlens.operators.draft import one_draft_row_per_player

    rounds = one_draft_row_per_player(draft_rows).select("player_id", F.col("round").alias("draft_round"))
    df = enriched.drop("round").join(rounds, "player_id", "left").withColumnRenamed("draft_round", "round")
    return success_rates(df, ["round"])


def draft_class_report(enriched: DataFrame) -> DataFrame:
    df = enriched.filter(F.col("league").isNotNull() & F.col("year").isNotNull())
    return df.groupBy("league", "year").agg(
        F.count("*").alias("receivers"),
        F.count_if(F.col("note") == "Parsed").alias("parsed"),
        F.count("successful").alias("labelled"),
        F.count_if(F.col("successful")).alias("successful"),
        F.avg(R.performance_score_of_typed()).alias("mean_performance"),
    ).withColumn(
        "success_rate", F.when(F.col("labelled") > 0, F.col("successful") / F.col("labelled"))
    ).select("league", "year", "receivers", "parsed", "labelled", "successful", "success_rate",
             "mean_performance")


def extraction_coverage(enriched: DataFrame) -> DataFrame:
    """Rows per outcome note with their share of all rows."""
    # Both the rows and their total read the counts: cut the lineage once in shared storage
    # instead of enriching the roster twice.
    shared_dir(enriched.sparkSession, "coverage")
    by_note = enriched.groupBy("note").agg(
        F.count("*").alias("rows"),
        F.count("career_av").alias("with_totals"),
    ).checkpoint()
    # Notes hold free error text, so there may be very many: only their total is one row.
    total = by_note.agg(F.sum("rows").alias("total"))
    return by_note.crossJoin(F.broadcast(total)).select(
        "note", "rows", (F.col("rows") / F.col("total")).alias("share"), "with_totals"
    )


def top_performers_by_class(enriched: DataFrame, k: int = 5) -> DataFrame:
    """Best ``k`` players per league-year by performance score, ties by player_id."""
    df = enriched.filter(
        F.col("league").isNotNull() & F.col("year").isNotNull() & (F.col("player_id") != "")
    ).withColumn("performance_score", R.performance_score_of_typed())
    best = df.groupBy("league", "year", "player_id").agg(
        F.max(F.struct("performance_score", "player")).alias("b")
    )
    w = Window.partitionBy("league", "year").orderBy(F.desc("b.performance_score"), "player_id")
    return (
        best.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select("league", "year", F.col("rank").cast("int").alias("rank"), "player_id",
                F.col("b.player").alias("player"), F.col("b.performance_score").alias("performance_score"))
    )


def score_percentiles(scored: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median, 90th and 99th percentile of performance scores per league (bounded-error sketch)."""
    q = F.percentile_approx("performance_score", [0.5, 0.9, 0.99], accuracy)
    return (
        scored.filter(F.col("league").isNotNull())
        .groupBy("league")
        .agg(F.count("*").alias("rows"), q.alias("q"))
        .select("league", "rows", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                F.col("q")[2].alias("p99"))
    )


def readme_criteria_flags(enriched: DataFrame, fantasy_counts: DataFrame) -> DataFrame:
    flags = R.criteria_flags(enriched, fantasy_counts)
    return flags.select("player_id", "league", "year", "av_ok", "games_ok", "pro_bowls_ok",
                        "all_pro_ok", "opoy_ok", "fantasy_rank_ok", "fantasy_points_ok", "criteria_met")


def readme_weighted_score(enriched: DataFrame, fantasy_counts: DataFrame) -> DataFrame:
    df = enriched.join(fantasy_counts.select("player_id", "top30_seasons", "pts180_seasons"), "player_id", "left")
    return df.select("player_id", "league", "year", R.weighted_score().alias("weighted_score"))


def current_class_scores(enriched: DataFrame, fantasy_counts: DataFrame) -> DataFrame:
    """Each league's most recent class with criteria met, weighted and performance scores."""
    latest = enriched.filter(F.col("league").isNotNull()).groupBy("league").agg(F.max("year").alias("year"))
    df = enriched.join(latest, ["league", "year"], "left_semi")
    df = R.criteria_flags(df, fantasy_counts)
    return df.select(
        "league", "year", "player_id", "player", "criteria_met",
        R.weighted_score().alias("weighted_score"),
        R.performance_score_of_typed().alias("performance_score"),
    )


def crawl_health_by_run(player_pages: DataFrame) -> DataFrame:
    """Per run: load, failures, truncated bodies, time span and the most-fetched player."""
    log = player_pages.select(
        "fetch_id", "run_id", "player_id", "attempt", "fetched_at", "status",
        ((F.col("status") == 200) & P.is_truncated(F.col("html"))).alias("truncated"),
    ).dropDuplicates(["fetch_id"])
    per_player = log.groupBy("run_id", "player_id").agg(F.count("*").alias("n"))
    top = per_player.groupBy("run_id").agg(
        F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("player_id").alias("player_id"))).alias("t")
    )
    stats = log.groupBy("run_id").agg(
        F.count("*").alias("fetches"),
        F.count_distinct("player_id").alias("players"),
        F.count_if(F.col("status") == 200).alias("ok"),
        F.count_if(F.col("status") == 429).alias("rate_limited"),
        F.count_if(F.col("status").isNotNull() & (F.col("status") != 200) & (F.col("status") != 429)).alias("failed"),
        F.count_if(F.col("status").isNull()).alias("errors"),
        F.count_if("truncated").alias("truncated"),
        F.max("attempt").alias("max_attempt"),
        F.min("fetched_at").alias("first_fetch"),
        F.max("fetched_at").alias("last_fetch"),
    )
    return stats.join(top, "run_id").select(
        "run_id", "fetches", "players", "ok", "rate_limited", "failed", "errors", "truncated",
        "max_attempt", "first_fetch", "last_fetch",
        F.col("t.player_id").alias("top_player"), (-F.col("t.neg_n")).alias("top_player_fetches"),
    )


def page_quarantine(player_pages: DataFrame, draft_pages: DataFrame) -> DataFrame:
    """Status-200 fetches whose body is missing or cut off, from both logs."""

    def reason(html):
        return (
            F.when(html.isNull() | (F.length(html) == 0), F.lit("missing_body"))
            .when(~html.rlike(P.HTML_END), F.lit("truncated"))
        )

    players = player_pages.filter(F.col("status") == 200).select(
        F.lit("player_pages").alias("source"), F.col("fetch_id"),
        F.col("player_id").alias("page_key"), reason(F.col("html")).alias("reason"),
    )
    drafts = draft_pages.filter(F.col("status") == 200).select(
        F.lit("draft_pages").alias("source"), F.col("page_id").alias("fetch_id"),
        F.concat_ws("/", "league", F.col("draft_year").cast("string")).alias("page_key"),
        reason(F.col("html")).alias("reason"),
    )
    return players.unionByName(drafts).filter(F.col("reason").isNotNull()).dropDuplicates(["source", "fetch_id"])


def season_trends(clean_seasons: DataFrame, roster: DataFrame) -> DataFrame:
    """Per league and season: receivers with a clean season and their mean production.

    A player's league comes from the roster (one league per player id: the smallest, so
    repeated roster rows never count a season twice). Means skip NULL cells.
    """
    leagues = (
        roster.filter((F.col("player_id") != "") & F.col("league").isNotNull())
        .groupBy("player_id")
        .agg(F.min("league").alias("league"))
    )
    return (
        clean_seasons.join(leagues, "player_id")
        .groupBy("league", "season")
        .agg(
            F.count("*").alias("receivers"),
            F.avg("g").alias("mean_games"),
            F.avg("rec").alias("mean_receptions"),
            F.avg("yds").alias("mean_yards"),
            F.avg("td").alias("mean_tds"),
        )
    )


def draft_position_value(enriched: DataFrame, band: int = 32) -> DataFrame:
    """Success and career AV by league and pick band (picks 1..band, band+1..2*band, ...).

    Values draft slots: how often receivers taken in each band succeed. Rows without a
    league or a pick are left out.
    """
    df = enriched.filter(F.col("league").isNotNull() & F.col("pick").isNotNull() & (F.col("pick") > 0))
    first_pick = (F.floor((F.col("pick") - 1) / band) * band + 1).cast("int")
    df = df.withColumn("first_pick", first_pick).withColumn("last_pick", (F.col("first_pick") + band - 1))
    return success_rates(df, ["league", "first_pick", "last_pick"])


def college_class_trends(enriched: DataFrame) -> DataFrame:
    """Per college and draft year: receivers drafted, successful ones and mean career AV.

    Shows whether a school's output changes over time; colleges group exactly as stored,
    with NULL and '' together as NULL, and rows without a year are left out.
    """
    df = enriched.filter(F.col("year").isNotNull()).withColumn("college", blank_to_null("college"))
    return success_rates(df, ["college", "year"])


def fantasy_vs_success(enriched: DataFrame, fantasy_counts: DataFrame, min_top_seasons: int = 2) -> DataFrame:
    """Cross-tabulate a fantasy criterion against the final success label, per player.

    ``fantasy_ok`` is whether the player has at least ``min_top_seasons`` seasons ranked 30
    or better (no fantasy row counts 0). Each non-empty player id counts once, with its
    label from any of its roster rows (they share the same pages).
    """
    players = enriched.filter(F.col("player_id") != "").groupBy("player_id").agg(
        F.any_value("successful").alias("successful")
    )
    df = players.join(fantasy_counts.select("player_id", "top30_seasons"), "player_id", "left")
    fantasy_ok = F.coalesce(F.col("top30_seasons"), F.lit(0)) >= min_top_seasons
    return df.groupBy(fantasy_ok.alias("fantasy_ok"), "successful").agg(F.count("*").alias("players"))
