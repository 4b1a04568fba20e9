"""Scoring documents with an n-gram model of the corpus they belong to.

A bigram model with stupid backoff: log c(a b) / c(a) for pairs seen at
least twice in the corpus, else log 0.4 c(b) / N. All words and pairs are
counted and their counts stay relational. Each document starts from the
score it has if all its words are new and it always backs off; every word
and pair with a higher count adds what it is worth beyond that. The most
frequent ones are looked up in small broadcast tables, which only saves
moving them; all others are joined by a shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sondeo.llm.text import mixed, pieces, text_bytes, word_hashes, word_spans
from sondeo.sources.sinks import stage
from sondeo.sources.tables import read_table

BACKOFF = 0.4
#: How many of the most frequent words and pairs are broadcast at most. Scores do not depend on it.
BROADCAST_WORDS, BROADCAST_PAIRS = 50_000, 500_000
SLICE = 2 << 20


@dataclass
class Lookup:
    """Values by sorted key, for the most frequent words or pairs."""

    keys: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, values: np.ndarray) -> Lookup:
        order = np.argsort(keys)
        return cls(keys[order], values[order])

    def places(self, keys: np.ndarray) -> np.ndarray:
        """Place of each key among those listed, -1 for others."""
        if not len(self.keys):
            return np.full(len(keys), -1)
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, at, -1)


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches, most_bytes=SLICE):
        raw, bounds = text_bytes(batch.column("text"))
        starts, ends, _ = word_spans(raw, bounds)
        words, n = np.unique(word_hashes(raw, starts, ends), return_counts=True)
        yield pa.RecordBatch.from_pydict({"word": pa.array(words.view(np.int64)), "n": pa.array(n)})


def _codes(batch: pa.RecordBatch, common: Lookup) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codes of all words, their places among the common ones, and the bounds of each text.

    The code of a common word is its place, which packs well; that of any other word is its hash.
    """
    raw, bounds = text_bytes(batch.column("text"))
    starts, ends, cuts = word_spans(raw, bounds)
    hashes = word_hashes(raw, starts, ends)
    places = common.places(hashes)
    return np.where(places >= 0, places, hashes.view(np.int64)), places, cuts


def _pair_keys(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return mixed(a.view(np.uint64) ^ mixed(b.view(np.uint64), 3), 1)


def _pair_counts(shared) -> Callable:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, most_bytes=SLICE):
            codes, _, cuts = _codes(batch, shared.value)
            text = np.repeat(np.arange(batch.num_rows), np.diff(cuts))
            inside = np.flatnonzero(text[1:] == text[:-1])
            a, b = codes[inside], codes[inside + 1]
            _, at, n = np.unique(_pair_keys(a, b), return_index=True, return_counts=True)
            yield pa.RecordBatch.from_pydict({"a": pa.array(a[at]), "b": pa.array(b[at]), "n": pa.array(n)})
    return count


def _keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        a, b = (batch.column(c).to_numpy() for c in "ab")
        yield pa.RecordBatch.from_pydict({"gram": pa.array(_pair_keys(a, b).view(np.int64)), "gain": batch.column("gain")})


def _scored(words, pairs, log_total: float) -> Callable:
    """(doc_id, gram, n, n_words, score): a row for each text with what the broadcast tables
    tell, and a row for each other word and pair of the text. The former have a gram only
    to spread them over partitions."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, most_bytes=SLICE):
            codes, places, cuts = _codes(batch, words.value)
            text = np.repeat(np.arange(batch.num_rows), np.diff(cuts))
            n_words = np.diff(cuts)
            score = np.maximum(n_words - 1, 0) * np.log(BACKOFF) - n_words * log_total
            known = places >= 0
            score += np.bincount(text[known], words.value.values[places[known]], batch.num_rows)
            inside = np.flatnonzero(text[1:] == text[:-1])
            keys = _pair_keys(codes[inside], codes[inside + 1])
            places = pairs.value.places(keys)
            listed = places >= 0
            score += np.bincount(text[inside[listed]], pairs.value.values[places[listed]], batch.num_rows)

            owner = np.concatenate([text[~known], text[inside[~listed]]])
            grams = np.concatenate([codes[~known].view(np.uint64), keys[~listed]])
            order = np.lexsort((grams, owner))
            owner, grams = owner[order], grams[order]
            first = np.flatnonzero(np.append(True, (owner[1:] != owner[:-1]) | (grams[1:] != grams[:-1]))[:len(owner)])
            rest, ids = len(first), batch.column("doc_id")
            yield pa.RecordBatch.from_pydict({
                "doc_id": ids, "gram": pa.array(mixed(np.arange(len(ids), dtype=np.uint64) + grams[:1].sum(), 6).view(np.int64)), "n": pa.nulls(len(ids), pa.int32()),
                "n_words": pa.array(n_words.astype(np.int64)), "score": pa.array(score)})
            yield pa.RecordBatch.from_pydict({
                "doc_id": ids.take(pa.array(owner[first])), "gram": pa.array(grams[first].view(np.int64)),
                "n": pa.array(np.diff(np.append(first, len(owner))).astype(np.int32)),
                "n_words": pa.nulls(rest, pa.int64()), "score": pa.nulls(rest, pa.float64())})
    return add


def _most_frequent(counts: DataFrame, most: int) -> DataFrame:
    """Rows with the highest ``n``, up to ``most``; a level of about equal counts is taken whole or not at all."""
    level = F.floor(8 * F.log2("n"))
    least, taken = None, 0
    for row in sorted(counts.groupBy(level.alias("level")).count().collect(), reverse=True):
        taken += row["count"]
        if taken > most:
            break
        least = row["level"]
    return counts.where(F.lit(False) if least is None else level >= least)


def _less_log_count(pairs: DataFrame, word: str, common: DataFrame, n_common: int, counts: DataFrame) -> DataFrame:
    """Takes the log count of column ``word`` off ``gain``; only pairs with a rarer word move for it."""
    is_common = F.col(word).between(0, n_common - 1)
    parts = [(pairs.where(is_common), F.broadcast(common)), (pairs.where(~is_common), counts)]
    found = [part.join(logs.select(F.col("word").alias(word), "log_n"), word).withColumn("gain", F.col("gain") - F.col("log_n")).drop("log_n")
             for part, logs in parts]
    return found[0].unionByName(found[1])


def score_documents(docs: DataFrame, least_count: int = 2) -> DataFrame:
    """(doc_id, n_words, score): the log score of each document, summed over its words.

    least_count (2 or more) is how often a pair must occur in the corpus to
    count as seen: the corpus includes the text that is scored, so a pair seen
    once is known from that text alone. A text without a word has 0 words
    and score 0. Rows that share a doc_id, null included, are scored together.
    """
    spark, docs = docs.sparkSession, docs.select("doc_id", "text")
    counts = stage(docs.select("text").mapInArrow(_word_counts, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")), "words")
    log_total = float(np.log(max(counts.agg(F.sum("n")).first()[0] or 0, 1)))
    top = _most_frequent(counts, BROADCAST_WORDS).toPandas()
    words = Lookup.of(top["word"].to_numpy(np.int64).view(np.uint64), np.log(top["n"].to_numpy(np.float64)))
    shared_words = spark.sparkContext.broadcast(words)
    logs = counts.where("n > 1").select("word", F.log("n").alias("log_n"))  # the log count of others is 0

    # A pair seen twice has words seen twice, so the joins below lose none.
    seen = stage(docs.mapInArrow(_pair_counts(shared_words), "a long, b long, n long")
                 .groupBy("a", "b").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count), "pairs")
    n_common = len(words.keys)
    both_common = F.col("a").between(0, n_common - 1) & F.col("b").between(0, n_common - 1)
    top = _most_frequent(seen.where(both_common), BROADCAST_PAIRS).toPandas()
    a, b = (top[c].to_numpy(np.int64) for c in "ab")
    shift = log_total - float(np.log(BACKOFF))
    shared_pairs = spark.sparkContext.broadcast(Lookup.of(
        _pair_keys(a, b), np.log(top["n"].to_numpy(np.float64)) - words.values[a] - words.values[b] + shift))

    common = spark.createDataFrame(pa.table({"word": np.arange(n_common), "log_n": words.values}))
    gains = seen.select("a", "b", (F.log("n") + shift).alias("gain"))
    for word in "ab":
        gains = _less_log_count(gains, word, common, n_common, logs)
    gains = gains.mapInArrow(_keyed, "gram long, gain double").unionByName(logs.select(F.col("word").alias("gram"), F.col("log_n").alias("gain")))
    scored = docs.mapInArrow(_scored(shared_words, shared_pairs, log_total), "doc_id long, gram long, n int, n_words long, score double")
    return (scored.join(gains, "gram", "left").groupBy("doc_id")
            .agg(F.sum("n_words").alias("n_words"), F.sum(F.coalesce("score", F.col("n") * F.col("gain"))).alias("score")))


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely the corpus makes each of its documents."""
    return score_documents(read_table(spark, tables_dir, "documents"))
