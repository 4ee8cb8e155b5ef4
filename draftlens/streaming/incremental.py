"""Incremental jobs: pages arrive as a stream, state is kept in buckets with numbered versions.

Both jobs use ``foreachBatch`` with a checkpoint. Each micro-batch reduces its new
rows to per-key candidates and merges them by an order-independent rule (greatest or
least key wins) with the state of the buckets that its keys fall into; only these
buckets are read and written again. The rule makes the result independent of batch
boundaries, arrival order, late rows, repeated rows and replays: replaying a batch
rewrites the same version with the same rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from draftlens import schemas as S
from draftlens.operators import draft as D
from draftlens.operators import enrich as E
from draftlens.operators import roster as R
from draftlens.operators.parse import parse_pages
from draftlens.sources import pages as P
from draftlens.sources.buckets import BUCKETS, BucketState


def file_source(path: str) -> str:
    """A streaming file source path: a folder as is, a single file as a one-file glob."""
    if path.endswith(".parquet") and "*" not in path and "{" not in path:
        head, tail = os.path.split(path.rstrip("/"))
        return os.path.join(head, "{" + tail + "}")
    return path


def _run(stream: DataFrame, handler, checkpoint: str):
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query


# -- the draft table ----------------------------------------------------------------

PICK = T.StructType([T.StructField(c, t) for c, t in [
    ("player", T.StringType()), ("player_id", T.StringType()), ("college", T.StringType()),
    ("pick", T.IntegerType()), ("round", T.IntegerType()), ("team", T.StringType())]])
DRAFT_STATE = T.StructType([
    T.StructField("league", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("page_id", T.LongType()),
    T.StructField("picks", T.ArrayType(PICK)),
])


def draft_candidates(batch: DataFrame, first_year: int, last_year: int, position: str) -> DataFrame:
    """Per league-year of the batch: its newest good page and that page's picks (maybe none)."""
    pages = D.latest_good_draft_pages(batch, first_year, last_year)
    parsed = parse_pages(pages.select("page_id", "league", "draft_year", "fetched_at", "html"))
    table = D.H.first(F.filter("tables", lambda t: t.table_id == D.DRAFT_TABLE_ID))
    rows = F.filter(table.rows, lambda r: (r.section == "body") & ~r.row_class.eqNullSafe("thead"))

    def pick(r):
        f = D.draft_row_fields(r)
        return F.struct(*[f[c].alias(c) for c in ["player", "player_id", "college", "pick", "round", "team"]])

    kept = F.filter(rows, lambda r: F.coalesce(D.draft_row_fields(r)["pos"] == position, F.lit(False)))
    return parsed.select(
        "league", F.col("draft_year").alias("year"), "fetched_at", "page_id",
        F.coalesce(F.transform(kept, pick), F.array().cast(T.ArrayType(PICK))).alias("picks"),
    )


def merge_latest(state: DataFrame, candidates: DataFrame, keys: list[str]) -> DataFrame:
    both = state.unionByName(candidates)
    best = F.max(F.struct("fetched_at", "page_id", "picks")).alias("b")
    return both.groupBy(*keys).agg(best).select(*keys, "b.fetched_at", "b.page_id", "b.picks")


def _reader(spark: SparkSession, schema, max_files_per_trigger: int | None):
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader


def incremental_draft_table(spark: SparkSession, source: str, state_dir: str, checkpoint: str,
                            first_year: int = 2013, last_year: int = 2022, position: str = "WR",
                            max_files_per_trigger: int | None = None, buckets: int = BUCKETS) -> DataFrame:
    """Run the draft-page stream to the end of its input and return the current draft table."""
    stream = _reader(spark, S.DRAFT_PAGES, max_files_per_trigger).parquet(file_source(source))
    state = BucketState(spark, state_dir, DRAFT_STATE, ["league", "year"], buckets)

    def handle(batch: DataFrame, batch_id: int):
        def merge(previous: DataFrame) -> DataFrame:
            return merge_latest(previous, draft_candidates(batch, first_year, last_year, position), ["league", "year"])

        state.update(batch_id + 1, batch.select("league", F.col("draft_year").alias("year")), merge)

    _run(stream, handle, checkpoint)
    return state.read().select("league", "year", F.inline("picks")).select(*D.DRAFT_COLUMNS)


# -- AV and games as player pages arrive ------------------------------------------------

OUTCOME = T.StructType([
    T.StructField("fetched_at", T.TimestampNTZType()),
    T.StructField("fetch_id", T.LongType()),
    T.StructField("career_av", T.LongType()),
    T.StructField("games_played", T.LongType()),
    T.StructField("note", T.StringType()),
])
ENRICH_STATE = T.StructType([
    T.StructField("player_id", T.StringType()),
    T.StructField("finishing", OUTCOME),
    T.StructField("last", OUTCOME),
])


def response_candidates(batch: DataFrame, state: DataFrame | None = None) -> DataFrame:
    """Per player of the batch: the earliest finishing response and the latest other applied one.

    A response is applied as the lenient (safe) enrichment treats it; 429s change nothing
    and are skipped; a response finishes the row when it leaves career_av not NULL.
    With the ``state`` so far, responses later than their player's finishing one are dropped
    before tokenizing, since they can change nothing.
    """
    log = batch.filter(F.col("status").isNull() | (F.col("status") != 429))
    if state is not None:
        done = state.filter(F.col("finishing").isNotNull()).select(
            "player_id", F.struct("finishing.fetched_at", "finishing.fetch_id").alias("done")
        )
        late = log.select("player_id", "fetch_id", "fetched_at").join(done, "player_id").filter(
            F.struct("fetched_at", "fetch_id") > F.col("done")
        )
        log = log.join(late.select("fetch_id"), "fetch_id", "left_anti")
    log = log.repartition(P.parse_partitions(batch), "fetch_id").dropDuplicates(["fetch_id"])
    parsed = parse_pages(log.select("player_id", "fetch_id", "fetched_at", "status", "error",
                                    F.when(F.col("status") == 200, F.col("html")).alias("html")))
    res = E.av_games_results(parsed, "lenient", keep=("fetched_at",))
    outcome = F.struct(
        F.col("fetched_at"), F.col("fetch_id"), F.col("new_av").alias("career_av"),
        F.col("new_games").alias("games_played"), F.col("new_note").alias("note"),
    )
    finishing = F.col("new_av").isNotNull()
    return res.groupBy("player_id").agg(
        F.min(F.when(finishing, outcome)).alias("finishing"),
        F.max(F.when(~finishing, outcome)).alias("last"),
    )


def merge_outcomes(state: DataFrame, candidates: DataFrame) -> DataFrame:
    return state.unionByName(candidates).groupBy("player_id").agg(
        F.min("finishing").alias("finishing"), F.max("last").alias("last")
    )


def apply_outcomes(roster: DataFrame, state: DataFrame) -> DataFrame:
    """Pending roster rows take their player's finishing outcome, else the last applied one."""
    typed = R.typed_with_pending(roster)
    df = typed.join(state, "player_id", "left")
    chosen = F.when(F.col("pending"), F.coalesce("finishing", "last"))
    df = df.withColumn("o", chosen)
    change = F.col("o").isNotNull()
    return df.select(
        "player_id", "league", "year", "player",
        F.when(change, F.col("o.career_av")).otherwise(F.col("career_av")).alias("career_av"),
        F.when(change, F.col("o.games_played")).otherwise(F.col("games_played")).alias("games_played"),
        F.when(change, F.col("o.note")).otherwise(F.col("note")).alias("note"),
    )


def incremental_enrichment(spark: SparkSession, roster: DataFrame, source: str, state_dir: str,
                           checkpoint: str, max_files_per_trigger: int | None = None,
                           buckets: int = BUCKETS) -> DataFrame:
    """Run the player-page stream to the end of its input and return the roster's AV and games.

    Outcomes are kept for every player, so one who joins the roster later is enriched from pages
    that were read before.
    """
    stream = _reader(spark, S.PLAYER_PAGES, max_files_per_trigger).parquet(file_source(source))

    state = BucketState(spark, state_dir, ENRICH_STATE, ["player_id"], buckets)

    def handle(batch: DataFrame, batch_id: int):
        def merge(previous: DataFrame) -> DataFrame:
            return merge_outcomes(previous, response_candidates(batch, previous))

        state.update(batch_id + 1, batch, merge)

    _run(stream, handle, checkpoint)
    return apply_outcomes(roster, state.read())
