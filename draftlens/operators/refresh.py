"""Jobs that save their progress, so that an interrupted run goes on where it stopped."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from draftlens.operators import draft as D
from draftlens.operators import enrich as E
from draftlens.operators import player_pages as PP
from draftlens.operators import roster as R
from draftlens.sources import pages as P
from draftlens.sources import versions as V


FETCH_KEYS = ["fetch_id", "player_id", "fetched_at", "status"]  # a logged fetch never changes


def check_inputs(work_dir: str, **tables: DataFrame) -> None:
    """Note what a run under ``work_dir`` reads, or raise when an earlier run there read something else.

    A table is known by its row count and the sum of its rows' hashes.
    """
    marks = reduce(DataFrame.unionByName, [
        df.select(F.xxhash64(*df.columns).cast("decimal(38,0)").alias("h")).agg(
            F.lit(name).alias("name"), F.count("*").alias("rows"), F.sum("h").alias("hashes"))
        for name, df in tables.items()])
    now = set(marks.collect())
    spark = marks.sparkSession
    saved = V.saved_once(spark, f"{work_dir}/inputs", lambda: spark.createDataFrame(sorted(now), marks.schema))
    changed = sorted({r["name"] for r in now ^ set(saved.collect())})
    if changed:
        raise ValueError(f"{work_dir} holds the progress of a run on other data ({', '.join(changed)}); use a new folder")


def _group(parts: int) -> Column:
    return F.pmod(F.xxhash64("player_id"), F.lit(parts)).cast("int")


def in_saved_groups(job: Callable[[DataFrame, DataFrame], DataFrame], roster: DataFrame, player_pages: DataFrame,
                    work_dir: str, parts: int = 8) -> DataFrame:
    """``job(roster, player_pages)``, its rows finished and saved for one group of players after another.

    For jobs that treat each player alone and look at the latest response only. The chosen pages are
    saved first, so the log is read once. A run started again with the same folder and inputs goes on
    after the last saved group; use a folder for one job only.
    """
    spark = roster.sparkSession
    check_inputs(work_dir, roster=roster, player_pages=player_pages.select(*FETCH_KEYS))
    players = roster.select("player_id").distinct()
    latest = P.latest_player_pages(player_pages, players).withColumn("part", _group(parts))
    pages = V.saved_once(spark, f"{work_dir}/pages-in-{parts}", lambda: latest, latest.schema, ["part"])

    def rows(i):
        return job(roster.filter(_group(parts) == i), pages.filter(F.col("part") == i).drop("part"))

    return reduce(DataFrame.unionByName, [
        V.saved_once(spark, f"{work_dir}/rows-{i}-of-{parts}", lambda i=i: rows(i)) for i in range(parts)])


def refresh_roster(roster: DataFrame, draft_pages: DataFrame, player_pages: DataFrame, work_dir: str,
                   first_year: int = 2013, last_year: int = 2022, parts: int = 8) -> DataFrame:
    """Every roster row and new pick, with its player's latest numbers and a performance score.

    Each step is saved under ``work_dir``: the merged roster, the chosen pages, then the finished
    players in ``parts`` groups. A run started again with the same folder and inputs goes on after
    the last saved step. Use a new folder for a new refresh.
    """
    spark = roster.sparkSession
    check_inputs(work_dir, roster=roster, draft_pages=draft_pages.select("page_id", "fetched_at", "status"),
                 player_pages=player_pages.select(*FETCH_KEYS))

    def merge():
        return D.merge_draft_into_roster(roster, D.build_draft_table(draft_pages, first_year, last_year))

    merged = V.saved_once(spark, f"{work_dir}/roster", merge)
    latest = P.latest_player_pages(player_pages, merged.select("player_id").distinct()).withColumn("part", _group(parts))
    pages = V.saved_once(spark, f"{work_dir}/pages-in-{parts}", lambda: latest, latest.schema, ["part"])

    profiles = None
    for i in range(parts):
        some = pages.filter(F.col("part") == i).drop("part")
        done = V.saved_once(spark, f"{work_dir}/profiles-{i}-of-{parts}",
                            lambda some=some: PP.profiles_of_responses(PP.tokenized_responses(some)))
        profiles = done if profiles is None else profiles.unionByName(done)
    enriched = E.with_profiles(merged, profiles, keep=("is_new",))
    return enriched.withColumn("performance_score", R.performance_score_of_typed())
