"""Phrases whose words belong together, from exact counts of all runs of two to four words.

1. Each task turns its documents into blocks: the block's distinct words with their counts, and the
   text as numbers into that list. Word counts are summed, and words frequent enough to be part of
   a phrase get global ids. Each block is sent the ids of its own words only.
2. Pairs of words are counted first, then runs of three and four in which every pair is frequent.
   A run becomes one packed number of four word ids. An invertible permutation spreads
   these numbers evenly, so that their leading bits, the quotient, can name the filter and the place
   in it, and only the remainder is stored beside the count. Nothing is lost: quotient and remainder
   give the word ids back. Each block's filters are sorted, and filters of the same quotients are
   merged by adding counts.
3. Frequent phrases are few. They are scored and compared as ordinary tables.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from draftlens.llm.corpus import map_batches, read_columns, shuffle_partitions
from draftlens.sources.tables import shared_dir

MIN_COUNT, TOP = 30, 2000
BLOCK_WORDS = 1 << 22  # words of text in a block
BLOCK_BYTES = 1 << 26  # bytes of distinct words in a block
SLICE = 1 << 20
FILTER_RUNS = 1 << 21  # runs of words for which one more filter is made

_ENDS = bytes.maketrans(b".,;:!?\n\x0b\x0c\r", b"." * 10)


def _slices(data: bytes) -> Iterator[bytes]:
    """``data`` in parts cut at spaces, so that a long text is never split up whole."""
    start = 0
    while start < len(data):
        end = data.find(b" ", start + SLICE)
        end = len(data) if end < 0 else end
        yield data[start:end]
        start = end


class TextBlock:
    """Documents of one language as numbers: 0 ends a piece, others name words by first appearance."""

    def __init__(self):
        self.words: dict[bytes, int] = defaultdict(count().__next__)
        self.codes: list[np.ndarray] = []
        self.size = self._bytes = self._measured = 0
        self.words[b"."]  # no word holds a stop, so 0 can mark ends

    def add(self, text: str | None) -> None:
        data = (text or "").encode("utf-8", "replace").lower().translate(_ENDS).replace(b".", b" . ")
        for part in _slices(data):
            codes = np.fromiter(map(self.words.__getitem__, part.split()), np.uint32)
            self.codes.append(codes)
            self.size += len(codes)
        self.codes.append(np.zeros(1, np.uint32))
        self._bytes += len(data) if len(self.words) > self._measured else 0
        self._measured = len(self.words)

    def full(self) -> bool:
        return self.size >= BLOCK_WORDS or self._bytes >= BLOCK_BYTES

    def row(self, block: int, lang: str | None) -> dict:
        codes = np.concatenate(self.codes) if self.codes else np.zeros(0, np.uint32)
        counts = np.bincount(codes, minlength=len(self.words)).tolist()
        words = [{"code": code, "word": word.decode(), "n": counts[code]} for word, code in self.words.items() if code]
        # Frequent words appear early, so the higher bytes of most codes are zero.
        return {"block": block, "lang": lang, "words": words, "n": len(codes), "codes": _planes(codes, _width(codes))}


def text_blocks(docs: DataFrame) -> DataFrame:
    """``docs`` (lang, text) as blocks: block, lang, words (code, word, n), and n codes."""

    def encode(batches):
        import pyarrow as pa
        from pyspark import TaskContext

        word = pa.struct([("code", pa.int32()), ("word", pa.string()), ("n", pa.int64())])
        schema = pa.schema([("block", pa.int64()), ("lang", pa.string()), ("words", pa.list_(word)), ("n", pa.int64()), ("codes", pa.binary())])
        number, open_blocks = count(TaskContext.get().partitionId() << 32), {}
        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
                block = open_blocks.setdefault(lang, TextBlock())
                block.add(text)
                # All languages share the memory of one block.
                if block.full() or sum(b.size for b in open_blocks.values()) >= BLOCK_WORDS:
                    for lang, block in open_blocks.items():
                        yield pa.RecordBatch.from_pylist([block.row(next(number), lang)], schema)
                    open_blocks = {}
        for lang, block in open_blocks.items():
            yield pa.RecordBatch.from_pylist([block.row(next(number), lang)], schema)

    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.col("text").cast("string").alias("text"))
    return map_batches(texts, encode, "block long, lang string, words array<struct<code: int, word: string, n: long>>, n long, codes binary")


def numbered_words(words: DataFrame) -> DataFrame:
    """``words`` with ``id``, from 1 without large gaps. Only one count per task is ordered in one place."""
    placed = words.select(
        "*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1).alias("at")
    ).checkpoint()
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = placed.groupBy("part").count().select("part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("base"))
    return placed.join(F.broadcast(parts), "part").withColumn("id", F.col("base") + F.col("at") + 1).drop("part", "base", "at")


# -- counting filters --------------------------------------------------------------------

def _mixed(half: np.ndarray, bits: int) -> np.ndarray:
    with np.errstate(over="ignore"):
        x = (half + np.uint64(0x9E3779B97F4A7C15)) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(29))) * np.uint64(0x94D049BB133111EB)
    return x >> np.uint64(64 - bits)


def permuted(high: np.ndarray, low: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Packed numbers of two halves of ``bits`` bits, spread evenly; ``restored`` undoes it."""
    low = low ^ _mixed(high, bits)
    high = high ^ _mixed(low, bits)
    return high, low ^ _mixed(high, bits)


def restored(high: np.ndarray, low: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    low = low ^ _mixed(high, bits)
    high = high ^ _mixed(low, bits)
    return high, low ^ _mixed(high, bits)


def summed(high: np.ndarray, low: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct numbers in order, with their counts added up."""
    order = np.lexsort((low, high))
    high, low, counts = high[order], low[order], counts[order]
    first = np.flatnonzero(np.concatenate([[True], (high[1:] != high[:-1]) | (low[1:] != low[:-1])])[:len(high)])
    return high[first], low[first], np.add.reduceat(counts, first) if len(first) else counts


def _width(values: np.ndarray) -> int:
    return int(values.max(initial=0)).bit_length()


def _planes(values: np.ndarray, bits: int) -> bytes:
    """The low ``bits`` bits of each value, all first bytes before all second ones, which compresses well."""
    return values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :-(-bits // 8)].T.tobytes()


def _from_planes(data: bytes, n: int) -> np.ndarray:
    out = np.zeros((n, 8), np.uint8)
    if data:
        planes = np.frombuffer(data, np.uint8).reshape(-1, n)
        out[:, :len(planes)] = planes.T
    return out.view("<u8").ravel()


def _quotient_bits(n: int, bits: int, named: int) -> int:
    """About one place for each of ``n`` entries."""
    return min(max(n, 1).bit_length(), bits - named)


def stored_filter(high: np.ndarray, low: np.ndarray, counts: np.ndarray, bits: int, named: int) -> dict:
    """One filter of sorted, permuted numbers that share their first ``named`` bits.

    The next bits are the quotient: ``runs`` has the number of entries of each. The rest is kept whole.
    """
    quotient = _quotient_bits(len(high), bits, named)
    left = bits - named - quotient
    places = (high >> np.uint64(left)) & np.uint64((1 << quotient) - 1)
    runs = np.bincount(places.astype(np.int64), minlength=1 << quotient)
    high = high & np.uint64((1 << left) - 1)
    # Both halves of the remainder side by side, in as many bytes as they need.
    ends, starts = low | high << np.uint64(bits), high >> np.uint64(64 - bits)
    return {
        "n": len(high), "runs": _planes(runs, _width(runs)), "counts": _planes(counts, _width(counts)),
        "ends": _planes(ends, min(left + bits, 64)), "starts": _planes(starts, max(left + bits - 64, 0)),
    }


def read_filter(row: dict, number: int, bits: int, named: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The numbers and counts of a stored filter; ``number`` is the bits that its entries share."""
    n, quotient = row["n"], _quotient_bits(row["n"], bits, named)
    left, half = np.uint64(bits - named - quotient), np.uint64(bits)
    places = np.repeat(np.arange(1 << quotient, dtype=np.uint64), _from_planes(row["runs"], 1 << quotient).astype(np.int64))
    ends, starts = _from_planes(row["ends"], n), _from_planes(row["starts"], n)
    high = (np.uint64(number) << np.uint64(quotient) | places) << left | starts << np.uint64(64 - bits) | ends >> half
    return high, ends & np.uint64((1 << bits) - 1), _from_planes(row["counts"], n)


def word_pairs(ids: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """All neighbouring ids without a zero, packed into the first of two halves of two ids each."""
    pairs = (ids[:-1] << np.uint64(bits // 2) | ids[1:])[(ids[:-1] > 0) & (ids[1:] > 0)]
    return pairs, np.zeros(len(pairs), np.uint64)


def longer_runs(ids: np.ndarray, bits: int, likely: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Runs of three and four ids in which every pair may be frequent, packed likewise."""
    pairs = ids[:-1] << np.uint64(bits // 2) | ids[1:]
    place = _mixed(pairs, (8 * len(likely)).bit_length() - 1)
    good = (ids[:-1] > 0) & (ids[1:] > 0) & ((likely[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 > 0)
    three = np.flatnonzero(good[:-1] & good[1:])
    four = np.flatnonzero(good[:-2] & good[1:-1] & good[2:])
    return np.concatenate([pairs[three], pairs[four]]), np.concatenate([ids[three + 2] << np.uint64(bits // 2), pairs[four + 2]])


def likely_pairs(pairs: DataFrame, bits: int) -> DataFrame:
    """One row, ``likely``: a bit set for each frequent pair of ids, by its hash.

    With 16 bits a pair few others pass. It has at most 8 MB: with very many pairs more runs pass,
    which are then counted in vain, and the result is the same.
    """
    size = min(max((16 * pairs.count()).bit_length(), 10), 26)

    def places(batches):
        import pyarrow as pa

        for batch in batches:
            first, second = (batch.column(c).to_numpy().astype(np.uint64) for c in ("first", "second"))
            place = _mixed(first << np.uint64(bits // 2) | second, size)
            yield pa.RecordBatch.from_arrays([pa.array(np.unique(place).astype(np.int64))], names=["place"])

    def gather(batches):
        import pyarrow as pa

        likely = np.zeros(1 << size, np.uint8)
        for batch in batches:
            likely[batch.column("place").to_numpy()] = 1
        yield pa.RecordBatch.from_arrays([pa.array([np.packbits(likely, bitorder="little").tobytes()], pa.binary())], names=["likely"])

    found = map_batches(pairs.select(F.col("ids")[0].alias("first"), F.col("ids")[1].alias("second")), places, "place long")
    return map_batches(found.distinct().coalesce(1), gather, "likely binary")


def run_counts(blocks: DataFrame, bits: int, named: int, min_count: int) -> DataFrame:
    """Runs of words found at least ``min_count`` times: lang, ids (array), a.

    ``blocks`` has lang, n, codes and ids, the (code, id) of its numbered words. Pairs are counted, or
    longer runs where there is a column ``likely`` too. Two word ids take ``bits`` bits, and the first
    ``named`` bits of a permuted number name its filter.
    """

    def count_runs(batches):
        import pyarrow as pa

        for batch in batches:
            for i in range(batch.num_rows):
                codes = _from_planes(batch.column("codes")[i].as_py(), batch.column("n")[i].as_py()).astype(np.uint32)
                known = batch.column("ids")[i].values
                ids = np.zeros(int(codes.max(initial=0)) + 1, np.uint64)
                ids[known.field("code").to_numpy()] = known.field("id").to_numpy()
                ids = ids[codes]
                if "likely" in batch.schema.names:
                    runs = longer_runs(ids, bits, np.frombuffer(batch.column("likely")[i].as_py(), np.uint8))
                else:
                    runs = word_pairs(ids, bits)
                del codes, ids
                high, low = permuted(*runs, bits)
                high, low, counts = summed(high, low, np.ones(len(high), np.uint64))
                numbers = (high >> np.uint64(bits - named)).astype(np.int64)
                cuts = np.concatenate([[0], np.flatnonzero(np.diff(numbers)) + 1, [len(numbers)]])
                for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
                    if b > a:
                        row = stored_filter(high[a:b], low[a:b], counts[a:b], bits, named)
                        yield pa.RecordBatch.from_pylist([{"lang": batch.column("lang")[i].as_py(), "filter": int(numbers[a])} | row], schema)

    def merge(batches):
        import pyarrow as pa

        def frequent(key, parts):
            high, low, counts = summed(*map(np.concatenate, zip(*parts)))
            often = counts >= min_count
            high, low = restored(high[often], low[often], bits)
            mask, shift = np.uint64((1 << bits // 2) - 1), np.uint64(bits // 2)
            ids = np.stack([high >> shift, high & mask, low >> shift, low & mask], 1).astype(np.int64)
            return pa.RecordBatch.from_arrays(
                [pa.array([key[0]] * len(ids), pa.string()), pa.array([[x for x in row if x] for row in ids.tolist()], pa.list_(pa.int64())),
                 pa.array(counts[often].astype(np.int64))], names=["lang", "ids", "a"],
            )

        key, parts, waiting = None, [], 0
        for batch in batches:  # sorted by language and filter
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                if key != (row["lang"], row["filter"]):
                    if parts:
                        yield frequent(key, parts)
                    key, parts, waiting = (row["lang"], row["filter"]), [], 0
                parts.append(read_filter(row, row["filter"], bits, named))
                waiting += len(parts[-1][0])
                if len(parts) > 1 and waiting > max(FILTER_RUNS, 2 * len(parts[0][0])):
                    parts = [summed(*map(np.concatenate, zip(*parts)))]
                    waiting = 0
        if parts:
            yield frequent(key, parts)

    import pyarrow as pa

    names = ["runs", "counts", "ends", "starts"]
    schema = pa.schema([("lang", pa.string()), ("filter", pa.int64()), ("n", pa.int64())] + [(name, pa.binary()) for name in names])
    filters = map_batches(blocks, count_runs, "lang string, filter long, n long, " + ", ".join(f"{name} binary" for name in names))
    tasks = shuffle_partitions(blocks.sparkSession)
    return map_batches(
        filters.repartition(tasks, "lang", "filter").sortWithinPartitions("lang", "filter"), merge, "lang string, ids array<long>, a long"
    )


# -- phrases -----------------------------------------------------------------------------

def _part(start: Column | int, length: Column) -> Column:
    return F.slice("ids", start, length)


def scored_phrases(counts: DataFrame) -> DataFrame:
    """Phrases with a, l, r and score, without those that mostly occur inside a longer one.

    ``counts`` has lang, ids and a, the frequency, of all frequent words and phrases. A phrase is cut
    where its parts explain it best: where 2,000,000 a / (l + r) is least, at the first such place.
    """
    phrases = counts.filter(F.size("ids") > 1)
    parts = counts.select("lang", "ids", "a")
    cut = phrases.select("*", F.explode(F.sequence(F.lit(1), F.size("ids") - 1)).alias("k")).select(
        "*", _part(1, F.col("k")).alias("first"), _part(F.col("k") + 1, F.size("ids") - F.col("k")).alias("rest")
    )
    for part, name in (("first", "l"), ("rest", "r")):
        cut = cut.join(parts.select("lang", F.col("ids").alias(part), F.col("a").alias(name)), ["lang", part])
    score = F.expr("(cast(a as decimal(20, 0)) * 2000000) div (cast(l as decimal(20, 0)) + r)")
    best = cut.withColumn("score", score).groupBy("lang", "ids").agg(
        F.first("a").alias("a"), F.min(F.struct("score", "k", "l", "r")).alias("best")
    )
    # Where a longer phrase starts and how many of its words are taken: every shorter phrase inside it.
    size = F.size("ids")
    starts = F.explode(F.sequence(F.lit(1), size - 1)).alias("start")
    inside = (
        phrases.filter(size > 2).select("*", starts)
        .select("*", F.explode(F.sequence(F.lit(2), F.least(size - 1, size - F.col("start") + 1))).alias("length"))
        .groupBy("lang", _part(F.col("start"), F.col("length")).alias("ids")).agg(F.max("a").alias("longer"))
    )
    mostly_inside = F.col("longer").cast("decimal(20,0)") * 100 >= F.col("a").cast("decimal(20,0)") * 80
    return best.join(inside, ["lang", "ids"], "left").filter(~F.coalesce(mostly_inside, F.lit(False))).select(
        "lang", "ids", "a", "best.l", "best.r", "best.score"
    )


def collocations(docs: DataFrame, min_count: int = MIN_COUNT, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of each language: lang, rank, phrase, a, l, r, n (words of the language), score.

    A to Z are lower-cased. Words end at spaces and tabs, and phrases never cross a stop, comma, colon,
    semicolon, question or exclamation mark or line end. Documents without ``lang`` are ``und``. Null
    text counts as empty. Only lang and text are read.
    """
    spark = docs.sparkSession
    shared_dir(spark, "phrases")
    blocks = text_blocks(docs).checkpoint()
    words = blocks.select("block", "lang", F.inline("words"))
    totals = words.groupBy("lang", "word").agg(F.sum("n").alias("a")).checkpoint()
    known = numbered_words(totals.filter(F.col("a") >= min_count)).checkpoint()
    size = known.agg(F.max("id"), F.sum("a")).first()
    bits = 2 * max((size[0] or 1).bit_length(), 2)
    named = min(((size[1] or 0) // FILTER_RUNS).bit_length(), bits)
    # Every word of a block is looked up; rare ones have no id and are left out of the list.
    ids = words.join(known.select("lang", "word", "id"), ["lang", "word"], "left").groupBy("block").agg(
        F.collect_list(F.when(F.col("id").isNotNull(), F.struct("code", "id"))).alias("ids")
    )
    numbered = blocks.select("block", "lang", "n", "codes").join(ids, "block").checkpoint()
    pairs = run_counts(numbered, bits, named, min_count).checkpoint()
    likely = F.coalesce(likely_pairs(pairs, bits).scalar(), F.lit(bytearray(1)))  # none without any pairs
    longer = run_counts(numbered.withColumn("likely", likely), bits, named, min_count)
    counts = pairs.unionByName(longer).unionByName(known.select("lang", F.array("id").alias("ids"), "a")).checkpoint()

    phrases = scored_phrases(counts).checkpoint()
    spelled = (
        phrases.select("lang", "ids", F.posexplode("ids").alias("at", "id")).join(known.select("id", "word"), "id")
        .groupBy("lang", "ids").agg(F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("at", "word"))), lambda w: w["word"]), " ").alias("phrase"))
    )
    n = totals.groupBy("lang").agg(F.sum("a").alias("n"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (
        phrases.join(spelled, ["lang", "ids"]).withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
        .join(n, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
    )


def phrases_of_corpus(spark: SparkSession, base_dir: str) -> DataFrame:
    """The strongest phrases of each language in ``documents``."""
    return collocations(read_columns(spark, base_dir, "documents", "lang", "text"))
