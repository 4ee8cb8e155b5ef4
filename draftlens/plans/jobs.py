"""Named jobs: each reads the input tables from a folder and returns a DataFrame.

Every job takes ``(spark, base_dir)``, where ``base_dir`` holds ``<table>.parquet``
files (draft_pages, player_pages, roster, fantasy_seasons). Jobs that keep state
(streams, snapshots) write under the session's shared ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from draftlens.operators import draft as D
from draftlens.operators import draft_classes as DC
from draftlens.operators import enrich as E
from draftlens.operators import model as M
from draftlens.operators import player_pages as PP
from draftlens.operators import refresh as RF
from draftlens.operators import reports as RP
from draftlens.operators import roster as R
from draftlens.operators.html_tables import SEASONS_AND_HONORS, SEASONS_ONLY
from draftlens.sources import pages as P
from draftlens.sources import versions as V
from draftlens.sources.tables import (
    read_enriched_csv, read_roster, read_table, shared_dir, table_path, write_enriched_csv,
)
from draftlens.streaming import incremental as INC


def _pages(spark, base_dir):
    return read_table(spark, base_dir, "player_pages")


def _roster(spark, base_dir):
    return read_roster(spark, base_dir)


def _drafts(spark, base_dir):
    return read_table(spark, base_dir, "draft_pages")


def _fantasy(spark, base_dir):
    return read_table(spark, base_dir, "fantasy_seasons")


def _good(spark, base_dir):
    return PP.tokenized_latest_pages(_pages(spark, base_dir))


def _seasons(spark, base_dir):
    """Each player's latest good page with nothing but its visible season table."""
    return PP.tokenized_latest_pages(_pages(spark, base_dir), wanted=SEASONS_ONLY)


# -- crawl log -------------------------------------------------------------------------

def fetch_outcomes(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.fetch_outcomes(_pages(spark, base_dir))


def latest_player_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.latest_player_pages(_pages(spark, base_dir))


def resolve_fetch_attempts(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.resolve_fetch_attempts(_pages(spark, base_dir))


def crawl_health_by_run(spark: SparkSession, base_dir: str) -> DataFrame:
    return RP.crawl_health_by_run(_pages(spark, base_dir))


def page_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    return RP.page_quarantine(_pages(spark, base_dir), _drafts(spark, base_dir))


# -- page structure -----------------------------------------------------------------------

def html_comments(spark: SparkSession, base_dir: str) -> DataFrame:
    return PP.html_comments(_good(spark, base_dir))


def comment_search(spark: SparkSession, base_dir: str) -> DataFrame:
    return PP.comment_search(PP.html_comments(_good(spark, base_dir)))


def dump_comments(spark: SparkSession, base_dir: str) -> DataFrame:
    return PP.dump_comment_blocks(PP.html_comments(_good(spark, base_dir)))


def table_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    return PP.table_catalog(_good(spark, base_dir))


def table_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return PP.table_rows(_good(spark, base_dir))


def page_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    latest = P.latest_good_pages(_pages(spark, base_dir))
    parsed = PP.parse_pages(
        latest.select("player_id", F.length("html").cast("long").alias("html_chars"), "html")
    )
    return PP.page_profile(parsed)


def locate_season_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return PP.locate_season_table(_good(spark, base_dir))


def season_table_headers(spark: SparkSession, base_dir: str) -> DataFrame:
    return PP.season_table_headers(_seasons(spark, base_dir))


def season_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return PP.season_rows(_seasons(spark, base_dir))


def non_career_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return PP.non_career_rows(_seasons(spark, base_dir))


def clean_seasons(spark: SparkSession, base_dir: str) -> DataFrame:
    return PP.clean_seasons(_seasons(spark, base_dir))


def recent_seasons(spark: SparkSession, base_dir: str, n: int = 3) -> DataFrame:
    return PP.recent_seasons(_seasons(spark, base_dir), n)


def career_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return PP.career_totals(_seasons(spark, base_dir))


def per_game_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    return PP.per_game_rates(PP.career_totals(_seasons(spark, base_dir)))


def honors_from_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    return PP.honors_from_pages(_good(spark, base_dir))


def success_label(spark: SparkSession, base_dir: str) -> DataFrame:
    return PP.success_label(PP.tokenized_latest_pages(_pages(spark, base_dir), wanted=SEASONS_AND_HONORS))


def player_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return PP.player_profile(_pages(spark, base_dir))


def strict_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    return PP.strict_profile(_pages(spark, base_dir))


def footer_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    return PP.footer_totals(_good(spark, base_dir))


def last_season_games(spark: SparkSession, base_dir: str) -> DataFrame:
    return PP.last_season_games(_good(spark, base_dir))


def published_career_row(spark: SparkSession, base_dir: str) -> DataFrame:
    return PP.published_career_row(_good(spark, base_dir))


def meta_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    return PP.meta_labels(_good(spark, base_dir))


def meta_lookups(spark: SparkSession, base_dir: str) -> DataFrame:
    return PP.meta_lookups(_good(spark, base_dir))


def meta_regex_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    return PP.meta_regex_stats(_good(spark, base_dir))


def multi_table_av_games(spark: SparkSession, base_dir: str) -> DataFrame:
    return PP.multi_table_av_games(_good(spark, base_dir))


def season_trends(spark: SparkSession, base_dir: str) -> DataFrame:
    return RP.season_trends(PP.clean_seasons(_seasons(spark, base_dir)), _roster(spark, base_dir))


def honors_by_season(spark: SparkSession, base_dir: str) -> DataFrame:
    return PP.honors_by_season(_good(spark, base_dir))


def honors_mark_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return PP.honors_mark_audit(_good(spark, base_dir))


def receiving_share(spark: SparkSession, base_dir: str) -> DataFrame:
    return PP.receiving_share(_seasons(spark, base_dir))


def team_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    return PP.team_changes(_seasons(spark, base_dir))


def best_seasons(spark: SparkSession, base_dir: str) -> DataFrame:
    return PP.best_seasons(_seasons(spark, base_dir))


def career_total_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return E.career_total_audit(_good(spark, base_dir))


def player_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return PP.player_summary(_roster(spark, base_dir), _pages(spark, base_dir))


# -- roster -------------------------------------------------------------------------------

def typed_roster(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.typed_roster(_roster(spark, base_dir))


def roster_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.roster_validation(_roster(spark, base_dir))


def pending_players(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.pending_players(_roster(spark, base_dir))


def player_urls(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.player_urls(_roster(spark, base_dir))


def awards_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.awards_counts(_roster(spark, base_dir))


def ids_from_names(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.ids_from_names(_roster(spark, base_dir))


def fantasy_season_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.fantasy_season_counts(_fantasy(spark, base_dir))


def score_performance(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.score_performance(_roster(spark, base_dir))


def score_percentiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return RP.score_percentiles(R.score_performance(_roster(spark, base_dir)))


# -- enrichment -----------------------------------------------------------------------------

def _with_progress(job, spark, base_dir, work_dir):
    """``job`` on roster and player pages; with a ``work_dir`` it saves finished players there and can be resumed."""
    roster, pages = _roster(spark, base_dir), _pages(spark, base_dir)
    return RF.in_saved_groups(job, roster, pages, work_dir) if work_dir else job(roster, pages)


def enrich_profiles_full(spark: SparkSession, base_dir: str, work_dir: str = "") -> DataFrame:
    return _with_progress(E.enrich_profiles_full, spark, base_dir, work_dir)


def enrich_av_games_basic(spark: SparkSession, base_dir: str, work_dir: str = "") -> DataFrame:
    return _with_progress(E.enrich_av_games_basic, spark, base_dir, work_dir)


def enrich_av_games_resumable(spark: SparkSession, base_dir: str) -> DataFrame:
    return E.enrich_av_games_resumable(_roster(spark, base_dir), _pages(spark, base_dir))


def enrich_av_games_smart(spark: SparkSession, base_dir: str, work_dir: str = "") -> DataFrame:
    return _with_progress(E.enrich_av_games_smart, spark, base_dir, work_dir)


def enrich_av_games_safe(spark: SparkSession, base_dir: str, work_dir: str = "") -> DataFrame:
    return _with_progress(E.enrich_av_games_safe, spark, base_dir, work_dir)


def enrich_career_honors(spark: SparkSession, base_dir: str, work_dir: str = "") -> DataFrame:
    return _with_progress(E.enrich_career_honors, spark, base_dir, work_dir)


def enrich_career_honors_lower(spark: SparkSession, base_dir: str, work_dir: str = "") -> DataFrame:
    return _with_progress(E.enrich_career_honors_lower, spark, base_dir, work_dir)


def enrich_from_meta(spark: SparkSession, base_dir: str) -> DataFrame:
    return E.enrich_from_meta(_roster(spark, base_dir), _pages(spark, base_dir))


def score_success(spark: SparkSession, base_dir: str, work_dir: str = "") -> DataFrame:
    return _with_progress(E.score_success, spark, base_dir, work_dir)


def honors_source_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return E.honors_source_audit(_roster(spark, base_dir), _pages(spark, base_dir))


def stale_state_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return E.stale_state_audit(_roster(spark, base_dir), _pages(spark, base_dir))


def replay_crawl_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    return E.replay_crawl_runs(_roster(spark, base_dir), _pages(spark, base_dir))


def label_agreement(spark: SparkSession, base_dir: str) -> DataFrame:
    return E.label_agreement(_roster(spark, base_dir), _pages(spark, base_dir))


def _enriched(spark, base_dir):
    return E.enrich_profiles_full(_roster(spark, base_dir), _pages(spark, base_dir))


def draft_class_report(spark: SparkSession, base_dir: str) -> DataFrame:
    return RP.draft_class_report(_enriched(spark, base_dir))


def college_success_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    return RP.college_success_rates(_enriched(spark, base_dir))


def college_class_trends(spark: SparkSession, base_dir: str) -> DataFrame:
    return RP.college_class_trends(_enriched(spark, base_dir))


def team_draft_success(spark: SparkSession, base_dir: str) -> DataFrame:
    return RP.team_draft_success(_enriched(spark, base_dir))


def extraction_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    return RP.extraction_coverage(_enriched(spark, base_dir))


def top_performers_by_class(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    return RP.top_performers_by_class(_enriched(spark, base_dir), k)


def draft_position_value(spark: SparkSession, base_dir: str) -> DataFrame:
    return RP.draft_position_value(_enriched(spark, base_dir))


def success_by_draft_round(spark: SparkSession, base_dir: str) -> DataFrame:
    draft = D.build_draft_table(_drafts(spark, base_dir), 2010, 2024)
    return RP.success_by_draft_round(_enriched(spark, base_dir), draft)


def readme_criteria_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    counts = R.fantasy_season_counts(_fantasy(spark, base_dir))
    return RP.readme_criteria_flags(_enriched(spark, base_dir), counts)


def readme_weighted_score(spark: SparkSession, base_dir: str) -> DataFrame:
    counts = R.fantasy_season_counts(_fantasy(spark, base_dir))
    return RP.readme_weighted_score(_enriched(spark, base_dir), counts)


def fantasy_vs_success(spark: SparkSession, base_dir: str) -> DataFrame:
    counts = R.fantasy_season_counts(_fantasy(spark, base_dir))
    return RP.fantasy_vs_success(_enriched(spark, base_dir), counts)


def current_class_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    counts = R.fantasy_season_counts(_fantasy(spark, base_dir))
    return RP.current_class_scores(_enriched(spark, base_dir), counts)


def snapshot_progress(spark: SparkSession, base_dir: str) -> DataFrame:
    """One enrichment run saved as a new version in fresh storage, read back."""
    store = shared_dir(spark, "enrichment-versions")
    version = V.write_next_version(spark, _enriched(spark, base_dir), store)
    return V.read_latest(spark, store).select(
        "player_id", "league", "year", "player", "career_av", "games_played", "note",
        F.lit(version).cast("long").alias("version"),
    )


def export_enriched_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    """The enriched roster written as CSV to fresh storage, read back."""
    path = shared_dir(spark, "enriched-csv")
    enriched = _enriched(spark, base_dir)
    write_enriched_csv(enriched, path)
    return read_enriched_csv(spark, path, enriched.schema)


def refresh_roster(spark: SparkSession, base_dir: str, first_year: int = 2013, last_year: int = 2022,
                   work_dir: str = "") -> DataFrame:
    """The yearly refresh; with a ``work_dir`` an interrupted run can be resumed."""
    return RF.refresh_roster(
        _roster(spark, base_dir), _drafts(spark, base_dir), _pages(spark, base_dir),
        work_dir or shared_dir(spark, "refresh"), first_year, last_year,
    )


# -- draft classes -----------------------------------------------------------------------------

def _class_pages(spark, base_dir):
    """The roster and its players' latest good pages, tokenized."""
    roster = _roster(spark, base_dir)
    players = DC.class_players(roster).select("player_id").distinct()
    return roster, PP.tokenized_latest_pages(_pages(spark, base_dir), players=players)


def career_years(spark: SparkSession, base_dir: str) -> DataFrame:
    return DC.career_years(*_class_pages(spark, base_dir))


def career_survival(spark: SparkSession, base_dir: str) -> DataFrame:
    draft = D.build_draft_table(_drafts(spark, base_dir), 2010, 2024)
    return DC.career_survival(*_class_pages(spark, base_dir), D.one_draft_row_per_player(draft).select("player_id", "round"))


def class_pace(spark: SparkSession, base_dir: str) -> DataFrame:
    return DC.class_pace(*_class_pages(spark, base_dir))


def early_season_signal(spark: SparkSession, base_dir: str) -> DataFrame:
    return DC.early_season_signal(*_class_pages(spark, base_dir))


def success_indicators(spark: SparkSession, base_dir: str) -> DataFrame:
    return DC.success_indicators(*_class_pages(spark, base_dir))


def rookie_comparables(spark: SparkSession, base_dir: str, k: int = 3) -> DataFrame:
    return DC.rookie_comparables(*_class_pages(spark, base_dir), k)


def draft_steals_and_busts(spark: SparkSession, base_dir: str) -> DataFrame:
    return DC.draft_steals_and_busts(_enriched(spark, base_dir))


# -- draft pages ------------------------------------------------------------------------------

def build_draft_table(spark: SparkSession, base_dir: str, first_year: int = 2013, last_year: int = 2022) -> DataFrame:
    return D.build_draft_table(_drafts(spark, base_dir), first_year, last_year)


def picks_per_year(spark: SparkSession, base_dir: str, first_year: int = 2013, last_year: int = 2022) -> DataFrame:
    return D.picks_per_year(_drafts(spark, base_dir), first_year, last_year)


def draft_year_urls(spark: SparkSession, base_dir: str, first_year: int = 2013, last_year: int = 2022) -> DataFrame:
    return D.draft_year_urls(_drafts(spark, base_dir), first_year, last_year)


def merge_draft_into_roster(spark: SparkSession, base_dir: str, first_year: int = 2013, last_year: int = 2022) -> DataFrame:
    draft = build_draft_table(spark, base_dir, first_year, last_year)
    return D.merge_draft_into_roster(_roster(spark, base_dir), draft)


def draft_with_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    draft = D.build_draft_table(_drafts(spark, base_dir))
    prof = PP.player_profile(_pages(spark, base_dir))
    return draft.join(prof, "player_id", "left").select(
        *D.DRAFT_COLUMNS, *[c for c in prof.columns if c != "player_id"]
    )


def draft_day_facts(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.draft_day_facts(D.draft_day_picks(_drafts(spark, base_dir)), _good(spark, base_dir))


def _first_year_facts(spark, base_dir):
    return M.first_year_facts(_roster(spark, base_dir), D.draft_day_picks(_drafts(spark, base_dir)), _good(spark, base_dir))


def draft_success_model(spark: SparkSession, base_dir: str) -> DataFrame:
    return M.draft_success_model(_first_year_facts(spark, base_dir))


def _saved_backtest(spark, base_dir, save_to):
    """Writes the predictions for past classes and the report on them; returns the folder."""
    folder = save_to or shared_dir(spark, "backtest")
    M.model_backtest(_first_year_facts(spark, base_dir)).write.parquet(f"{folder}/predictions")
    M.backtest_by_class(spark.read.parquet(f"{folder}/predictions")).write.parquet(f"{folder}/by-class")
    return folder


def model_backtest(spark: SparkSession, base_dir: str, save_to: str = "") -> DataFrame:
    """Predictions for past classes; the report on each class is saved beside them."""
    return spark.read.parquet(f"{_saved_backtest(spark, base_dir, save_to)}/predictions")


def backtest_by_class(spark: SparkSession, base_dir: str, save_to: str = "") -> DataFrame:
    return spark.read.parquet(f"{_saved_backtest(spark, base_dir, save_to)}/by-class")


# -- streams ------------------------------------------------------------------------------------

def incremental_draft_table(spark: SparkSession, base_dir: str) -> DataFrame:
    return INC.incremental_draft_table(
        spark, table_path(base_dir, "draft_pages"),
        shared_dir(spark, "draft-state"), shared_dir(spark, "draft-checkpoint"),
    )


def incremental_enrichment(spark: SparkSession, base_dir: str) -> DataFrame:
    return INC.incremental_enrichment(
        spark, _roster(spark, base_dir), table_path(base_dir, "player_pages"),
        shared_dir(spark, "enrichment-state"), shared_dir(spark, "enrichment-checkpoint"),
    )
