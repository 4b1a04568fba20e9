"""Language identification with naive Bayes over hashed character n-grams.

Texts are lower-cased, everything but letters becomes a blank, and all
n-grams of one to three characters are hashed into a fixed number of
buckets. Training counts buckets per language in Spark; the resulting
matrix of log-probabilities (languages x buckets) is small, whatever the
corpus, and is broadcast. Scoring reads whole texts in Arrow batches.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sondeo.llm.text import neutral_names, pieces
from sondeo.sources.tables import read_table

UNDETERMINED = "und"
LONGEST = 3


@cache
def _letters() -> np.ndarray:
    return np.array([chr(i).isalpha() for i in range(0x110000)])


def _grams(texts: list[str | None], bits: int) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Bucket of every n-gram for each n, the start of each text, and whether it has a letter.

    Each text is followed by blanks; n-grams that would reach the next text
    fall into bucket 0, which carries no evidence.
    """
    low = [(t or "").lower() + " " * LONGEST for t in texts]
    sizes = np.fromiter(map(len, low), np.int64, len(low))
    points = np.frombuffer("".join(low).encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = _letters()[points]
    starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    symbols = np.where(letter, points, 0).astype(np.uint64)
    found, code = [], symbols
    for n in range(1, LONGEST + 1):
        if n > 1:
            code = (code << np.uint64(21))[:-1] | symbols[n - 1:]
        h = (code * np.uint64(0x9E3779B97F4A7C15) + np.uint64(n)) * np.uint64(0xD6E8FEB86659FD93)
        buckets = np.zeros(len(symbols), np.int64)
        buckets[:len(h)] = np.maximum(h >> np.uint64(64 - bits), np.uint64(1))
        buckets[:len(h)][code == 0] = 0
        ends = starts + sizes
        for back in range(1, n):
            buckets[ends - back] = 0
        found.append(buckets)
    return found, starts, np.logical_or.reduceat(letter, starts)


@dataclass
class LanguageModel:
    """Languages with their log-priors and the log-probability of each bucket (buckets x languages)."""

    languages: list[str]
    priors: np.ndarray
    weights: np.ndarray
    bits: int

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """The likeliest language of each text and its posterior probability."""
        if not texts:
            return [], np.zeros(0)
        found, starts, lettered = _grams(texts, self.bits)
        if not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        total = self.priors + sum(np.add.reduceat(self.weights[b], starts) for b in found)
        total -= total.max(axis=1, keepdims=True)
        odds = np.exp(total)
        best = total.argmax(axis=1)
        names = [self.languages[b] if ok else UNDETERMINED for b, ok in zip(best, lettered)]
        return names, np.where(lettered, 1 / odds.sum(axis=1), 0.0)


def train(labelled: DataFrame, bits: int = 16, sample_docs: int = 20_000) -> LanguageModel:
    """Fit on the ``text`` and non-null ``lang`` of ``labelled``.

    sample_docs bounds the rows used: beyond it, a share of the rows chosen
    by a hash of the text is taken, about that many. Without any labelled
    row the model knows no language and predicts ``und``.
    """
    spark = labelled.sparkSession
    rows = labelled.select("text", "lang").where("lang IS NOT NULL AND text IS NOT NULL")
    there = rows.count()
    if there > sample_docs:
        share = int(sample_docs / there * (1 << 30))
        rows = rows.where(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < share)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        texts: dict[str, int] = {}
        for batch in pieces(batches):
            langs = np.array(batch.column("lang").to_pylist(), dtype=object)
            found, starts, _ = _grams(batch.column("text").to_pylist(), bits)
            lengths = np.diff(np.append(starts, len(found[0])))
            for lang in set(langs):
                held = np.repeat(langs == lang, lengths)
                counted = sum(np.bincount(b[held], minlength=1 << bits) for b in found)
                sums[lang] = sums.get(lang, 0) + counted
                texts[lang] = texts.get(lang, 0) + int((langs == lang).sum())
        for lang, counted in sums.items():
            counted[0] = texts[lang]  # bucket 0 holds no n-gram, so it carries the number of texts
            at = np.flatnonzero(counted)
            yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(at), pa.string()),
                                              "bucket": pa.array(at, pa.int32()), "n": pa.array(counted[at], pa.int64())})

    counts = (rows.repartition(12).mapInArrow(count, "lang string, bucket int, n long")
              .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(counts["lang"].unique())
    table = np.zeros((1 << bits, len(languages)))
    table[counts["bucket"], np.searchsorted(languages, counts["lang"])] = counts["n"]
    texts, table[0] = table[0].copy(), 0
    seen = table.sum(axis=1) > 0
    weights = np.log((table + 0.5) / (table.sum(axis=0) + 0.5 * max(1, seen.sum())))
    weights[~seen] = 0  # an n-gram that no language showed says nothing
    return LanguageModel(languages, np.log(texts / max(1, texts.sum())), weights, bits)


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """All columns of ``docs`` plus ``lang_pred`` and ``score`` (0 to 1).

    A null text or one without a letter gets ``und`` and 0. Input columns of
    those two names are replaced.
    """
    docs = docs.drop("lang_pred", "score")
    shared = docs.sparkSession.sparkContext.broadcast(model)
    schema = T.StructType([*docs.schema.fields, T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, most_bytes=1 << 20):
            names, scores = shared.value.predict(batch.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                                             names=[*batch.schema.names, "lang_pred", "score"])

    return docs.mapInArrow(score, schema)


def held_out() -> F.Column:
    """True for the quarter of documents whose labels the model never sees."""
    return F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(4)) == 2, F.lit(False))


def predicted_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted language of every document; three quarters of the labels train the model."""
    docs = read_table(spark, tables_dir, "documents")
    model = train(docs.where(~held_out()))
    return identify(docs.select("doc_id", "text"), model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


def keep_identified(spark: SparkSession, docs: DataFrame, tables_dir: str, least: float = 0.5) -> DataFrame:
    """Documents whose language the model can tell with a probability of ``least`` or more.

    The model learns from the labels of the documents themselves. Null texts
    and texts without a letter go; repeated rows are judged alike.
    """
    rows, columns = neutral_names(docs, "text")
    return identify(rows, train(docs)).where((F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= least)).select(*columns)
