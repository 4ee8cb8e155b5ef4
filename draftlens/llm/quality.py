"""Choosing documents that resemble a target by importance resampling.

Two generative models, each a distribution over hashed words and word pairs, describe the target
(documents labelled good) and the raw corpus. A document's score is the mean logarithm of their
ratio over its n-grams. Labelled documents turn scores into log-odds of belonging to the target;
their expected number sets how many documents are drawn. The draw is a Gumbel top-k: each document
adds random noise to its logarithmic weight and the k greatest stay, which samples without replacement
in proportion to the weights. ``importance_sample`` weighs by the ratio of the whole text.
``good_documents``, which cleans a corpus, weighs by the odds with less noise, so that fewer good
documents go by chance.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from draftlens.llm.corpus import keyed_texts, map_batches, read_columns, row_key, rows_with_keys, small_parts, text_digest
from draftlens.llm.word_hashes import ngram_buckets
from draftlens.sources.tables import shared_dir

BUCKET_BITS = 16
TARGET_DOCUMENTS = 20_000  # labelled documents behind the target model, at most
LABELLED_SCORES = 20_000  # labelled scores behind the log-odds, at most
NOISE = 0.25  # weight of the random part of the draw; 1 samples in plain proportion to the odds
ROWS_AT_ONCE = 1024
SHORT_TEXT = 50  # n-grams at which a text's own mean counts half


def _sample(rows: DataFrame, n: int) -> DataFrame:
    """At most ``n`` rows, chosen by a hash of the document id alone.

    The rows are thinned to about 2 n before they are ordered, however many there are.
    """
    mixed = F.xxhash64("doc_id")
    share = min(1.0, 2 * n / max(rows.count(), 1))
    return rows.filter(F.pmod(mixed, F.lit(1 << 40)) <= int(share * (1 << 40))).orderBy(mixed, "doc_id").limit(n)


def log_ratios(docs: DataFrame, labels: DataFrame, target_documents: int = TARGET_DOCUMENTS) -> np.ndarray:
    """Per bucket, the logarithm of its probability in the target over that in all ``docs``.

    The raw model counts every document. Each task sums its own counts, so only one row per task
    and bucket is shuffled, and one per bucket reaches the driver.
    """
    size = 1 << BUCKET_BITS
    target = _sample(labels.filter("quality = 1").select(F.col("doc_id").cast("long")).dropna(), target_documents)
    marked = keyed_texts(docs).join(
        F.broadcast(target.distinct().withColumn("in_target", F.lit(True))), "doc_id", "left"
    )

    def count(batches):
        import pyarrow as pa

        sums = np.zeros((2, size), np.int64)
        for batch in small_parts(batches, ROWS_AT_ONCE):
            for text, in_target in zip(batch.column("text").to_pylist(), batch.column("in_target").to_pylist()):
                for buckets in ngram_buckets(text, BUCKET_BITS):
                    found = np.bincount(buckets, minlength=size)
                    sums[0] += found
                    if in_target:
                        sums[1] += found
        used = np.flatnonzero(sums[0])
        yield pa.RecordBatch.from_arrays(
            [pa.array(used), pa.array(sums[0][used]), pa.array(sums[1][used])], names=["bucket", "raw", "target"]
        )

    counts = (
        map_batches(marked, count, "bucket long, raw long, target long")
        .groupBy("bucket").agg(F.sum("raw").alias("raw"), F.sum("target").alias("target")).toPandas()
    )
    raw, good = np.ones(size), np.ones(size)
    raw[counts["bucket"]] += counts["raw"]
    good += raw / raw.sum() * size  # an unseen n-gram is as likely in the target as in the corpus
    good[counts["bucket"]] += counts["target"]
    return (np.log(good / good.sum()) - np.log(raw / raw.sum())).astype(np.float32)


def score_documents(docs: DataFrame, ratios: np.ndarray) -> DataFrame:
    """doc_id, ``digest`` of the text, ``log_ratio`` of the whole text in the two models, and ``score``, the mean over
    all its n-grams, drawn to 0 for short texts."""

    def score(batches):
        import pyarrow as pa

        for batch in small_parts(batches, ROWS_AT_ONCE):
            totals, scores = [], []
            for text in batch.column("text").to_pylist():
                total, n = 0.0, 0
                for buckets in ngram_buckets(text, BUCKET_BITS):
                    total += float(ratios[buckets].sum(dtype=np.float64))
                    n += len(buckets)
                totals.append(total)
                scores.append(total / (n + SHORT_TEXT))
            yield batch.drop_columns(["text"]).append_column("log_ratio", pa.array(totals, pa.float64())).append_column(
                "score", pa.array(scores, pa.float64()))

    return map_batches(keyed_texts(docs).withColumn("digest", text_digest()), score, "doc_id long, digest binary, log_ratio double, score double")


def fit_log_odds(scores: np.ndarray, good: np.ndarray, penalty: float = 1e-4) -> tuple[float, float]:
    """Slope and intercept of a logistic regression on one score; flat odds without both classes."""
    if good.all() or not good.any():
        return 0.0, float(np.log((good.sum() + 1) / ((~good).sum() + 1)))
    spread = scores.std() or 1.0
    x = np.stack([scores / spread, np.ones(len(scores))], 1)
    w = np.zeros(2)
    for _ in range(50):  # Newton steps
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (p - good) / len(x) + penalty * w
        curve = (x * (p * (1 - p))[:, None]).T @ x / len(x) + penalty * np.eye(2)
        step = np.linalg.solve(curve, slope)
        w -= step
        if np.abs(step).max() < 1e-6:
            break
    return float(w[0] / spread), float(w[1])


def kth_greatest(keys: DataFrame, k: int, bins: int = 4096) -> float:
    """A bound that ``k`` values of the double column ``key`` reach (more only if values are equal).

    Each pass counts the values in equal bins and goes on within the bin that holds the k-th.
    """
    low, high = keys.agg(F.min("key"), F.max("key")).first()
    if low is None or k <= 0:
        return float("inf")
    high = np.nextafter(high, np.inf)
    while True:
        width = (high - low) / bins
        if low + width <= low:
            return low
        at = F.least(F.floor((F.col("key") - low) / width), F.lit(bins - 1))
        found = keys.filter((F.col("key") >= low) & (F.col("key") < high)).groupBy(at.alias("bin")).agg(
            F.count("*").alias("n"), F.min("key").alias("least"), F.max("key").alias("most")
        ).collect()
        for row in sorted(found, reverse=True):
            if row.n >= k:
                break
            k -= row.n
        if row.n == k or row.least == row.most:
            return row.least
        low, high = row.least, np.nextafter(row.most, np.inf)


def choose_documents(docs: DataFrame, labels: DataFrame, noise: float = NOISE, seed: int = 7) -> DataFrame:
    """One row per row of ``docs``: doc_id, score, log_odds, kept (see ``_drawn``)."""
    return _drawn(docs, labels, noise, seed).select("doc_id", "score", "log_odds", "kept")


def importance_sample(docs: DataFrame, labels: DataFrame, seed: int = 7) -> DataFrame:
    """One row per row of ``docs``: doc_id, log_ratio, score, log_odds, kept.

    A plain draw without replacement in proportion to the ratio of the two models: the log ratio of
    the whole text plus full Gumbel noise. Labels only set how many documents are drawn (see ``_drawn``).
    """
    return _drawn(docs, labels, 1.0, seed, "log_ratio").select("doc_id", "log_ratio", "score", "log_odds", "kept")


def _drawn(docs: DataFrame, labels: DataFrame, noise: float = NOISE, seed: int = 7, weight: str = "log_odds") -> DataFrame:
    """One row per row of ``docs``: doc_id, digest, log_ratio, score, log_odds, kept.

    The draw is in proportion to the exponential of ``weight``, one of these columns.

    ``labels`` has doc_id and quality (1 for the target, 0 for the rest; null is ignored). Null and
    empty texts score 0. Repeated rows get the same noise and stay or go together. Without labels
    all documents have equal odds and half of them are drawn. Rows without a doc_id are drawn like any
    other, with noise from their text.
    """
    shared_dir(docs.sparkSession, "quality")
    scores = score_documents(docs, log_ratios(docs, labels)).checkpoint()  # no texts
    known = _sample(
        scores.drop("digest").join(labels.select(F.col("doc_id").cast("long").alias("doc_id"), "quality").dropna(), "doc_id"), LABELLED_SCORES
    ).toPandas()
    slope, level = fit_log_odds(known["score"].to_numpy(float), known["quality"].to_numpy() == 1)
    # A uniform number from the id's hash makes the draw repeatable when a task runs again.
    mixed = F.when(F.col("doc_id").isNull(), F.xxhash64("digest", F.lit(seed))).otherwise(F.xxhash64("doc_id", F.lit(seed)))
    uniform = (F.pmod(mixed, F.lit(1 << 52)) + 0.5) / float(1 << 52)
    drawn = scores.withColumn("log_odds", F.col("score") * slope + level).withColumn(
        "key", F.col(weight) - noise * F.log(-F.log(uniform))
    )
    expected = drawn.agg(F.sum(1 / (1 + F.exp(-F.col("log_odds"))))).first()[0] or 0
    bound = kth_greatest(drawn, round(expected))
    return drawn.select("doc_id", "digest", "log_ratio", "score", "log_odds", (F.col("key") >= bound).alias("kept"))


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that are drawn, with all their columns."""
    kept = _drawn(docs, labels).filter("kept").select(row_key(F.col("digest")).alias("key"))
    return rows_with_keys(docs, text_digest(), kept).select("doc.*")


def chosen_corpus(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which of all ``documents`` a draw in proportion to their likeness to good ones keeps."""
    return importance_sample(
        read_columns(spark, base_dir, "documents", "doc_id", "text"),
        read_columns(spark, base_dir, "labels", "doc_id", "quality"),
    )
