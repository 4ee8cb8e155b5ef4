"""Language identification by averaged embeddings of hashed subwords.

A text is read as overlapping runs of three and four bytes of its letters. Each run's hash picks an
embedding; their average goes through a linear softmax. Embeddings and weights are trained with
stochastic gradient descent. Afterwards both are multiplied out to one row of scores per hash, so
that predicting is a look-up and a sum. A temperature fitted on texts kept out of the training
makes the probabilities honest.

They can't tell a language that was never learned, as even its texts mostly get a probability near
one. But few of its subwords are known, so that the winning score hardly leads the others. A text is
therefore rejected when its lead is well below that of nearly all known whole texts of the language.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from draftlens.llm.corpus import keyed_texts, map_batches, read_columns, ship_package, small_parts

BUCKET_BITS = 16
DIMENSIONS = 16
TEXTS_PER_LANGUAGE = 1000  # training texts of each language, at most
EXCERPT_CHARS = 2000  # characters of a training text, at most
# A text is rejected below this part of the lead that all but a hundredth of known texts reach. Neither
# a few wrong labels nor a few odd texts move that lead much.
LEAST_SHARE, ODD_TEXTS = 0.6, 0.01
UNKNOWN = "und"
SLICE = 1 << 20
ROWS_AT_ONCE = 1024

_LETTERS_ONLY = bytes(b if chr(b).isalpha() or b >= 128 else 32 for b in range(256))


def has_letter(text: str) -> bool:
    """Whether any character is a letter; number signs such as a half or a Roman eight are not."""
    return any(map(str.isalpha, text))


def subword_buckets(text: str) -> Iterator[np.ndarray]:
    """Buckets of all runs of three and four bytes, slice by slice; other than letters is space."""
    data = np.frombuffer(b" " + text.lower().encode("utf-8", "replace").translate(_LETTERS_ONLY) + b" ", np.uint8)
    for at in range(0, len(data), SLICE):
        part = data[at:at + SLICE + 3].astype(np.uint32)
        if len(part) < 3:
            return
        part = part[(part != 32) | np.append(part[1:] != 32, True)]  # one space between words
        three = part[:-2] | part[1:-1] << np.uint32(8) | part[2:] << np.uint32(16)
        four = three[:-1] | part[3:] << np.uint32(24)
        keys = np.concatenate([three, four]) * np.uint32(0x9E3779B1)
        yield (keys ^ keys >> np.uint32(15)) * np.uint32(0x85EBCA77) >> np.uint32(32 - BUCKET_BITS)


@dataclass
class LanguageModel:
    """``table``: a score per bucket and language; ``least_lead``: below it a text of the language is rejected."""

    languages: list[str]
    table: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0
    least_lead: dict[str, float] = field(default_factory=dict)

    def scores(self, text: str) -> np.ndarray:
        total, n = np.zeros(len(self.languages)), 0
        for buckets in subword_buckets(text):
            total += self.table[buckets].sum(0, dtype=np.float64)
            n += len(buckets)
        return total / max(n, 1) + self.bias

    def read(self, text: str | None) -> tuple[str, float, float]:
        """The likeliest language, its probability and its score's lead over the mean of all.

        ``und`` and zeros for a text without letters.
        """
        if not self.languages or not text or not has_letter(text):
            return UNKNOWN, 0.0, 0.0
        scores = self.scores(text)
        return self.languages[int(scores.argmax())], float(_softmax(scores / self.temperature).max()), float(scores.max() - scores.mean())

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its probability; ``und`` and 0 for a text without letters."""
        return self.read(text)[:2]

    def rejects(self, language: str, lead: float) -> bool:
        """Whether a text read as ``language`` with this lead is in no known language."""
        return language == UNKNOWN or lead < self.least_lead.get(language, 0.0)


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(-1, keepdims=True))
    return e / e.sum(-1, keepdims=True)


def train_language_model(texts: list[str], languages: list[str], epochs: int = 5, rate: float = 2.0, seed: int = 0) -> LanguageModel:
    """Fit on labelled texts; every tenth is kept out for the temperature."""
    names = sorted(set(languages))
    rng = np.random.default_rng(seed)
    rows = []
    for text, language in zip(texts, languages):
        found = list(subword_buckets(text))
        if found and has_letter(text):
            buckets, counts = np.unique(np.concatenate(found), return_counts=True)
            rows.append((buckets, (counts / counts.sum()).astype(np.float32), names.index(language)))
    order = rng.permutation(len(rows))
    held, used = order[::10], [i for i in range(len(order)) if i % 10] if len(order) > 1 else [0] * len(order)
    used = order[used]
    embedding = rng.normal(0, 0.1, (1 << BUCKET_BITS, DIMENSIONS)).astype(np.float32)
    weights, bias = np.zeros((DIMENSIONS, len(names)), np.float32), np.zeros(len(names), np.float32)
    weights += rng.normal(0, 0.1, weights.shape).astype(np.float32)
    for step in range(epochs * len(used)):
        buckets, share, language = rows[used[step % len(used)]]
        speed = rate * (1 - step / (epochs * len(used)))
        mean = share @ embedding[buckets]
        error = _softmax(mean @ weights + bias)
        error[language] -= 1
        back = weights @ error
        weights -= 0.1 * speed * np.outer(mean, error)
        bias -= 0.01 * speed * error
        # Dividing by the greatest share keeps the step of a text's rare subwords useful.
        embedding[buckets] -= speed * np.outer(share / share.max(), back) * 0.05
    model = LanguageModel(names, embedding @ weights, bias)
    if len(held) and len(names) > 1:
        scores = np.stack([rows[i][1] @ model.table[rows[i][0]] + bias for i in held])
        truth = np.array([rows[i][2] for i in held])
        loss = {t: -np.log(_softmax(scores / t)[np.arange(len(held)), truth] + 1e-12).mean() for t in np.geomspace(0.05, 5, 40)}
        model.temperature = float(min(loss, key=loss.get))
    return model


def held_out() -> F.Column:
    """One document in five, by the checksum of its id, is never learned from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def fit_languages(docs: DataFrame, texts_per_language: int = TEXTS_PER_LANGUAGE) -> LanguageModel:
    """Train on a bounded sample of each language of ``docs`` (doc_id, text, lang).

    A sampled text longer than ``EXCERPT_CHARS`` gives an excerpt from a place chosen by its id's
    hash, and every second one a short excerpt, so that short texts are learned too. One sampled text
    in five is not learned but read whole, to find the least lead of each language. A single language
    has no others to lead, so with just one no text with a letter is rejected.
    """
    known = docs.filter(~held_out() & F.col("lang").isNotNull() & F.col("text").isNotNull())
    mixed = F.xxhash64("doc_id")
    chars = F.when(F.pmod(mixed, F.lit(2)) == 0, F.lit(EXCERPT_CHARS)).otherwise(F.lit(80))
    start = F.pmod(F.shiftright(mixed, 8), F.greatest(F.length("text") - chars + 1, F.lit(1))) + 1
    # A language with very many texts is thinned to about four times its sample before it is ordered.
    sizes = known.groupBy("lang").agg(F.count("*").alias("texts"))  # a row per language
    share = F.lit(4.0 * texts_per_language) / F.col("texts")
    order = Window.partitionBy("lang").orderBy("mixed", "doc_id")
    sampled = known.join(F.broadcast(sizes), "lang").filter(
        F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(1 << 40)) <= share * float(1 << 40)
    )
    whole = F.pmod(F.xxhash64("doc_id", F.lit(2)), F.lit(5)) == 0
    chosen = (
        sampled.filter(~whole)
        .select("doc_id", "lang", mixed.alias("mixed"), F.substring(F.col("text"), start.cast("int"), chars).alias("text"))
        .withColumn("place", F.row_number().over(order)).filter(F.col("place") <= texts_per_language)
        .orderBy("lang", "place").toPandas()
    )
    model = train_language_model(chosen["text"].tolist(), chosen["lang"].tolist())
    # A few thousand numbers for each language, and no texts.
    leads = _read_texts(sampled.filter(whole), model, "lang").filter("lang = lang_pred").select("lang", "lead").toPandas()
    model.least_lead = (LEAST_SHARE * leads.groupby("lang")["lead"].quantile(ODD_TEXTS)).to_dict()
    return model


def _read_texts(docs: DataFrame, model: LanguageModel, name: str) -> DataFrame:
    """The column ``name`` of each row, with lang_pred, score, lead and rejected for its text."""
    texts = docs.select(name, F.col("text").cast("string").alias("text"))

    def read(batches):
        for batch in small_parts(batches, ROWS_AT_ONCE):
            found = [model.read(text) for text in batch.column("text").to_pylist()]
            found = [(*x, model.rejects(x[0], x[2])) for x in found]
            kinds = (pa.string(), pa.float64(), pa.float64(), pa.bool_())
            yield pa.RecordBatch.from_arrays(
                [batch.column(name), *(pa.array([x[i] for x in found], kind) for i, kind in enumerate(kinds))],
                names=[name, "lang_pred", "score", "lead", "rejected"],
            )

    schema = texts.select(name).schema.add("lang_pred", "string").add("score", "double").add("lead", "double")
    return map_batches(texts, read, schema.add("rejected", "boolean"))


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """One row per row of ``docs``: doc_id, held_out, lang_pred, score, rejected.

    Whole texts are read. Null texts and those without a letter are ``und`` with score 0 and
    rejected. Only doc_id and text are used.
    """
    return _read_texts(keyed_texts(docs), model, "doc_id").select(
        "doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "lang_pred", "score", "rejected"
    )


def documents_in_known_languages(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose language is recognised, with all their columns."""
    model = fit_languages(labelled)
    ship_package(docs.sparkSession)

    @F.arrow_udf("boolean")
    def recognised(texts: pa.Array) -> pa.Array:
        found = (model.read(text.as_py()) for text in texts)
        return pa.array([not model.rejects(name, lead) for name, _, lead in found], pa.bool_())

    return docs.filter(recognised(F.col("text").cast("string")))


def languages_of_corpus(spark: SparkSession, base_dir: str) -> DataFrame:
    """The predicted language of every document."""
    docs = read_columns(spark, base_dir, "documents", "doc_id", "text", "lang")
    return predict_languages(docs, fit_languages(docs))
