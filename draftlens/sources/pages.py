"""The crawl log: choosing which stored response counts for each page.

The log holds exact repeated rows (same fetch id) and one very hot player. Key
choices are therefore made on the narrow key columns first, with partial
aggregation absorbing the hot key. The wide HTML is then fetched only for the
chosen fetch ids: a Bloom filter of them drops other rows during the scan, and a
join that adaptive execution can turn into a broadcast decides exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from draftlens.operators.grouping import first_rows_per_group

HTML_END = "(?i)</html>"


def fetch_outcome(status: Column) -> Column:
    """rate_limited (429), error (no status), failed (400 or more), usable otherwise."""
    return (
        F.when(status.isNull(), F.lit("error"))
        .when(status == 429, F.lit("rate_limited"))
        .when(status >= 400, F.lit("failed"))
        .otherwise(F.lit("usable"))
    )


def fetch_outcomes(player_pages: DataFrame) -> DataFrame:
    """One row per distinct fetch, classified; the body itself is not carried."""
    return (
        player_pages.select(
            "fetch_id",
            "run_id",
            "player_id",
            "attempt",
            "fetched_at",
            "status",
            (F.col("html").isNotNull() & (F.length("html") > 0)).alias("has_body"),
        )
        .dropDuplicates(["fetch_id"])
        .select(
            "fetch_id",
            "run_id",
            "player_id",
            "attempt",
            "fetched_at",
            "status",
            fetch_outcome(F.col("status")).alias("outcome"),
            "has_body",
        )
    )


def latest_fetch_keys(pages: DataFrame, key: str = "player_id", id_col: str = "fetch_id") -> DataFrame:
    """Per key: the fetch id with the greatest (fetched_at, id), and the number of distinct ids."""
    return pages.groupBy(key).agg(
        F.max(F.struct("fetched_at", id_col)).getField(id_col).alias(id_col),
        F.count_distinct(id_col).alias("fetches"),
    )


TOKENIZE_BYTES_PER_TASK = 128 << 20  # input bytes per tokenizing task
LOG_BYTES_PER_FETCH = 16 << 10  # for sizing the filter: log rows are rarely smaller on disk
FILTER_WORDS = (1 << 10, 1 << 20)  # least and greatest filter, in 64-bit words (8 KB to 8 MB)


def _estimated_bytes(df: DataFrame) -> int:
    """The optimizer's size of ``df``, known without running it; 0 where it knows none, as for a stream's batch."""
    size = int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    return size if size < int(df.sparkSession.conf.get("spark.sql.defaultSizeInBytes", str((1 << 63) - 1))) else 0


def parse_partitions(df: DataFrame, chosen: DataFrame | None = None) -> int:
    """Task count for tokenizing the bodies of ``df``, or only of the fetches in ``chosen``.

    Tokenizing costs CPU per byte far above a scan's, so its input is spread over a fixed
    number of tasks that adaptive execution does not merge by size: at least the session's
    shuffle partitions, and more as the input grows. Rows are counted, on the id column alone,
    only where the whole log would need more tasks than that.
    """
    base = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tasks = -(-_estimated_bytes(df) // TOKENIZE_BYTES_PER_TASK)
    if tasks > base and chosen is not None:
        tasks = -(-tasks * chosen.count() // max(df.count(), 1))
    return max(base, tasks)


def _filter_bits(ids: Column, words: int) -> list[tuple[Column, Column]]:
    """The two (word, bit) places of an id in a filter of ``words`` words."""
    spots = [F.pmod(F.xxhash64(F.lit(seed), ids), F.lit(64 * words)) for seed in (1, 2)]
    return [(F.shiftright(spot, 6).cast("int"), spot.bitwiseAND(63).cast("int")) for spot in spots]


def id_filter(ids: DataFrame, words: int) -> DataFrame:
    """A Bloom filter of the single column of ``ids``: one row with an array of ``words`` longs."""
    spots = ids.select(F.explode(F.array(*[
        F.struct(word.alias("word"), F.call_function("shiftleft", F.lit(1).cast("long"), bit).alias("bits"))
        for word, bit in _filter_bits(F.col(ids.columns[0]), words)
    ])).alias("spot")).select("spot.*")
    empty = ids.sparkSession.range(words).select(F.col("id").cast("int").alias("word"), F.lit(0).cast("long").alias("bits"))
    merged = spots.groupBy("word").agg(F.bit_or("bits").alias("bits")).unionByName(empty).groupBy("word").agg(F.bit_or("bits").alias("bits"))
    in_order = F.sort_array(F.collect_list(F.struct("word", "bits")))
    return merged.agg(F.transform(in_order, lambda w: w["bits"]).alias("filter"))


def probably_chosen(pages: DataFrame, ids: DataFrame, id_col: str) -> DataFrame:
    """``pages`` without most rows whose id is not in ``ids``; none of those in it is lost.

    The filter is built before the scan and applied to each row as it is read, so other bodies never
    reach a shuffle. It grows with the log up to 8 MB, enough for about ten million ids; with more,
    it lets more rows through and the join that follows drops them.
    """
    wanted = _estimated_bytes(pages) // LOG_BYTES_PER_FETCH // 4  # 16 bits an id
    words = min(max(1 << max(wanted, 1).bit_length(), FILTER_WORDS[0]), FILTER_WORDS[1])
    bits = id_filter(ids.select(id_col), words).scalar()
    held = [F.call_function("getbit", F.get(bits, word), bit) == 1 for word, bit in _filter_bits(F.col(id_col), words)]
    return pages.filter(held[0] & held[1])


def rows_for_fetches(pages: DataFrame, keys: DataFrame, id_col: str = "fetch_id") -> DataFrame:
    """The log rows of the chosen fetch ids, one copy each, with the key table's extra columns.

    One exchange on the id both removes repeated copies and spreads the bodies over
    ``parse_partitions`` tasks for tokenizing.
    """
    extra = keys.drop(*[c for c in keys.columns if c in pages.columns and c != id_col])
    chosen = probably_chosen(pages, keys, id_col).join(extra, id_col)
    return chosen.repartition(parse_partitions(pages, keys), id_col).dropDuplicates([id_col])


def latest_player_pages(player_pages: DataFrame, players: DataFrame | None = None) -> DataFrame:
    """One row per player: its latest logged fetch (by fetched_at, then fetch_id), html included.

    With ``players`` (a player_id column) only theirs; the choice is made before bodies are read.
    """
    keys = latest_fetch_keys(player_pages)
    if players is not None:
        keys = keys.join(players, "player_id", "left_semi")
    return rows_for_fetches(player_pages, keys).select(
        "player_id",
        "fetch_id",
        "run_id",
        "attempt",
        "fetched_at",
        "status",
        "html",
        "error",
        "fetches",
    )


def latest_good_pages(player_pages: DataFrame) -> DataFrame:
    """Each player's latest fetch, kept only when its status is 200."""
    return latest_player_pages(player_pages).filter(F.col("status") == 200)


def first_attempts(
    player_pages: DataFrame, n: int = 3, players: DataFrame | None = None, latest_run_only: bool = False
) -> DataFrame:
    """The first ``n`` distinct fetches of each (run, player), by attempt, fetched_at, fetch_id.

    The choice is made on the narrow key columns, for the given ``players`` and only in each
    player's latest run where asked; the bodies of the chosen fetches are then read once.
    """
    log = player_pages.select("run_id", "player_id", "fetch_id", "attempt", "fetched_at").dropDuplicates(["fetch_id"])
    if players is not None:
        log = log.join(players, "player_id", "left_semi")
    if latest_run_only:
        latest = log.groupBy("player_id").agg(F.max(F.struct("fetched_at", "fetch_id", "run_id"))["run_id"].alias("run_id"))
        log = log.join(latest, ["player_id", "run_id"], "left_semi")
    chosen = first_rows_per_group(
        log,
        ["run_id", "player_id"],
        ["attempt", "fetched_at", "fetch_id"],
        n,
        spread_col="fetch_id",
    )
    return rows_for_fetches(player_pages, chosen.select("fetch_id", "pos"))


def resolve_fetch_attempts(player_pages: DataFrame) -> DataFrame:
    """Per (run, player): the first of the first three attempts that is neither a 429 nor an error.

    Attempts are ordered by attempt, then fetched_at, then fetch_id; a 404 or 500 is final.
    """
    log = player_pages.select(
        "run_id", "player_id", "fetch_id", "attempt", "fetched_at", "status"
    ).dropDuplicates(["fetch_id"])
    counts = log.groupBy("run_id", "player_id").agg(F.count("*").alias("attempts"))
    decisive = F.col("status").isNotNull() & (F.col("status") != 429)
    chosen = (
        first_rows_per_group(
            log, ["run_id", "player_id"], ["attempt", "fetched_at", "fetch_id"], 3, "fetch_id"
        )
        .filter(decisive)
        .groupBy("run_id", "player_id")
        .agg(F.min(F.struct("pos", "fetch_id", "attempt", "status")).alias("c"))
    )
    return counts.join(chosen, ["run_id", "player_id"], "left").select(
        "run_id",
        "player_id",
        "attempts",
        F.col("c.fetch_id").alias("chosen_fetch_id"),
        F.col("c.attempt").alias("chosen_attempt"),
        F.col("c.status").alias("status"),
        F.when(F.col("c").isNull(), F.lit("Max retries failed")).alias("note"),
    )


def is_truncated(html: Column) -> Column:
    """A status-200 body that is missing, or lacks the closing html tag."""
    return html.isNull() | ~html.rlike(HTML_END)
