"""Stretches of a text that repeat themselves with a fixed period, found in tiles.

A run is a stretch of words that equal the words one period before, as long as
that holds; its period is the smallest one. Loops of a few words and whole
sections pasted many times over are both runs, so periods range from one word
to a quarter of the text. They are searched by octaves of the period:

1. For periods from P to 2 P - 1 a text is marked every P words. A run of four
   periods holds a mark from which 2 P words and the 2 P words one period later
   are equal. Hashes of all stretches of 2 P words find these marks; periods
   that are multiples of a smaller one are left out.
2. Texts are cut into overlapping tiles per octave. Only tiles with such a mark
   travel, each with the periods found in it, and are solved on their own.
3. A tile reports how far words one period apart agree around its marks. Pieces
   of one run in neighbouring tiles overlap by a period or more, which joins
   them again per text and period.

Most texts have no such mark; they never leave the task that reads them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, partial
from math import isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sondeo.llm.text import POWERS, pieces, prefix_hashes, text_bytes, word_hashes, word_spans
from sondeo.sources.sinks import stage

#: A run has at least this many words and this many periods.
LEAST_WORDS = 6
LEAST_PERIODS = 4
#: A tile has at least this many words, and at least this many octave lengths.
TILE_WORDS = 1024
TILE_OCTAVES = 8

RUNS = "array<struct<start: long, period: long, length: long>>"


def _least_factors(top: int) -> np.ndarray:
    """The smallest prime factor of every number up to ``top``."""
    factor = np.arange(top + 1)
    for k in range(2, int(top ** 0.5) + 1):
        if factor[k] == k:
            multiples = factor[k * k::k]
            multiples[multiples == np.arange(k * k, top + 1, k)] = k
    return factor


@lru_cache(maxsize=10_000)
def _parts(period: int) -> tuple[int, ...]:
    """The period divided by each of its prime factors: if a smaller period divides it, one of these is a period too."""
    found, rest = [], period
    for prime in range(2, isqrt(period) + 1):
        if rest % prime == 0:
            found.append(period // prime)
            while rest % prime == 0:
                rest //= prime
    return (*found, period // rest) if rest > 1 else tuple(found)


class _Words:
    """Word hashes of several texts end to end; ``cuts`` are the len + 1 bounds between texts."""

    def __init__(self, words: np.ndarray, cuts: np.ndarray) -> None:
        self.words, self.cuts = words, cuts
        self._sums = prefix_hashes(words)
        self._down = POWERS(len(words) + 1)[1]
        sizes = np.diff(cuts)
        self._at = np.arange(len(words)) - np.repeat(cuts[:-1], sizes)
        self._left = np.repeat(sizes, sizes) - self._at

    def _hash(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (self._sums[ends] - self._sums[starts]) * self._down[starts]

    def _marks(self, octave: int) -> tuple[np.ndarray, np.ndarray]:
        """Marks and periods of the octave where the next two octave lengths repeat one period later."""
        span = 2 * octave
        hashes = (self._sums[span:] - self._sums[:-span]) * self._down[:len(self.words) - span + 1]
        later = np.flatnonzero((self._at >= octave) & (self._left >= span))
        period = octave + (self._at[later] & (octave - 1))
        same = hashes[later] == hashes[later - period]
        return (later - period)[same], period[same]

    def _smallest(self, mark: np.ndarray, period: np.ndarray, octave: int) -> np.ndarray:
        """Whether no part of the period is a period there as well."""
        ends, rest, smallest = mark + period + 2 * octave, period.copy(), np.ones(len(mark), bool)
        factors = _least_factors(int(period.max()))
        while (rest > 1).any():
            prime = factors[rest]
            part = np.where(prime > 1, period // prime, 0)
            smallest &= (part == 0) | (self._hash(mark, ends - part) != self._hash(mark + part, ends))
            rest //= prime
        return smallest

    def tiles(self, tile_words: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """(text, first word, words, periods) of all tiles that can hold a run."""
        octave, longest = 1, int(np.diff(self.cuts).max(initial=0))
        while LEAST_PERIODS * octave <= longest:
            mark, period = self._marks(octave)
            if len(mark):
                small = self._smallest(mark, period, octave)
                mark, period = mark[small], period[small]
                core = max(1, tile_words // octave, TILE_OCTAVES) * octave
                text = np.searchsorted(self.cuts, mark, "right") - 1
                found = np.unique(np.stack([text, (mark - self.cuts[text]) // core, period]), axis=1)
                fresh = np.flatnonzero((np.diff(found[:2], axis=1) != 0).any(axis=0)) + 1
                for text, tile, periods in (np.split(found, fresh, axis=1) if len(mark) else ()):
                    t, first = int(text[0]), int(self.cuts[text[0]])
                    a = max(0, int(tile[0]) * core - octave)
                    yield t, a, self.words[first + a:min(first + (int(tile[0]) + 1) * core + 5 * octave, int(self.cuts[t + 1]))], periods
            octave *= 2


def _kept(raw: np.ndarray, bounds: np.ndarray, spans: tuple, stays: np.ndarray) -> pa.Array:
    """The words that stay in each text, joined by one space."""
    starts, ends, cuts = spans
    text = np.repeat(np.arange(len(cuts) - 1), np.diff(cuts))[stays]
    change = np.zeros(len(raw) + 1, np.int8)
    change[starts[stays]] = 1
    change[ends[stays]] -= 1  # a word may end where the first word of the next text starts
    held = np.cumsum(change[:-1], dtype=np.int8) > 0
    gaps = ends[stays][:-1][text[1:] == text[:-1]]
    held[gaps] = True
    out = raw.copy()
    out[gaps] = ord(" ")
    offsets = np.concatenate([[0], np.cumsum(held)])[bounds]
    return pa.Array.from_buffers(pa.large_string(), len(bounds) - 1, [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(out[held])]).cast(pa.string())


def _search(batches: Iterator[pa.RecordBatch], tile_words: int) -> Iterator[tuple[pa.RecordBatch, tuple, list]]:
    for batch in pieces(batches, most_bytes=2 << 20):
        raw, bounds = text_bytes(batch.column("text"))
        spans = word_spans(raw, bounds)
        yield batch, (raw, bounds, spans), list(_Words(word_hashes(raw, *spans[:2]), spans[2]).tiles(tile_words))


def _settled(batches: Iterator[pa.RecordBatch], tile_words: int) -> Iterator[pa.RecordBatch]:
    """Results for the texts without any tile to solve."""
    for batch, (raw, bounds, spans), tiles in _search(batches, tile_words):
        done = np.ones(batch.num_rows, bool)
        done[[t for t, *_ in tiles]] = False
        kept = _kept(raw, bounds, spans, np.ones(len(spans[0]), bool))
        yield pa.RecordBatch.from_pydict({
            "doc_id": batch.column("doc_id"), "n_words": pa.array(np.diff(spans[2])),
            "runs": pa.array([[]] * batch.num_rows, pa.list_(pa.struct([(c, pa.int64()) for c in ("start", "period", "length")]))),
            "kept": kept}).filter(pa.array(done))


def _open(batches: Iterator[pa.RecordBatch], tile_words: int) -> Iterator[pa.RecordBatch]:
    """The other texts, a row each, and their tiles, a row each without the text."""
    for batch, _, tiles in _search(batches, tile_words):
        texts = sorted({t for t, *_ in tiles})
        owner = pa.array(texts + [t for t, *_ in tiles], pa.int64())
        none = [None] * len(texts)
        yield pa.RecordBatch.from_pydict({
            "doc_id": batch.column("doc_id").take(owner), "row": batch.column("row").take(owner),
            "text": pa.concat_arrays([batch.column("text").take(owner[:len(texts)]), pa.nulls(len(tiles), batch.column("text").type)]),
            "start": pa.array(none + [a for _, a, _, _ in tiles], pa.int64()),
            "words": pa.array(none + [w.tobytes() for _, _, w, _ in tiles], pa.binary()),
            "periods": pa.array(none + [p.tolist() for *_, p in tiles], pa.list_(pa.int64()))})


def _solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The stretches of each tile that have one of its periods, as far as the tile shows them."""
    for batch in batches:
        found = []
        for row, start, words, periods in zip(*(batch.column(c).to_pylist() for c in ("row", "start", "words", "periods"))):
            words = np.frombuffer(words, np.uint64)
            for period in periods:
                agree = np.zeros(len(words) - period + 2, np.int8)
                agree[1:-1] = words[period:] == words[:-period]
                edges = np.flatnonzero(np.diff(agree)).reshape(-1, 2)
                for a, z in edges[edges[:, 1] - edges[:, 0] >= period].tolist():
                    stretch = words[a:z + period]
                    if not any(np.array_equal(stretch[part:], stretch[:-part]) for part in _parts(period)):
                        found.append((row, period, start + a, start + z + period))
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in (zip(*found) if found else [[]] * 4)], names=["row", "period", "start", "stop"])


def _stitched(parts: DataFrame) -> DataFrame:
    """(row, runs): the runs of each text, from pieces that overlap by a period or more."""
    before = Window.partitionBy("row", "period").orderBy("start", "stop")
    reached = F.max("stop").over(before.rowsBetween(Window.unboundedPreceding, -1))
    numbered = parts.withColumn("fresh", F.coalesce(F.col("start") > reached - F.col("period"), F.lit(True)).cast("int"))
    runs = (numbered.withColumn("run", F.sum("fresh").over(before)).groupBy("row", "period", "run")
            .agg(F.min("start").alias("start"), (F.max("stop") - F.min("start")).alias("length"))
            .where((F.col("length") >= LEAST_WORDS) & (F.col("length") >= LEAST_PERIODS * F.col("period"))))
    return runs.groupBy("row").agg(F.array_sort(F.collect_list(F.struct("start", "period", "length"))).alias("runs"))


def _collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts without the words of their runs that follow the first period."""
    for batch in pieces(batches):
        raw, bounds = text_bytes(batch.column("text"))
        spans, runs = word_spans(raw, bounds), batch.column("runs")
        each = runs.flatten()
        first = np.repeat(spans[2][:-1], pc.list_value_length(runs).to_numpy()) + each.field("start").to_numpy()
        change = np.zeros(len(spans[0]) + 1, np.int64)
        np.add.at(change, first + each.field("period").to_numpy(), 1)
        np.add.at(change, first + each.field("length").to_numpy(), -1)
        yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "n_words": pa.array(np.diff(spans[2])), "runs": runs,
                                          "kept": _kept(raw, bounds, spans, np.cumsum(change[:-1]) == 0)})


def collapse_runs(docs: DataFrame, tile_words: int = TILE_WORDS) -> DataFrame:
    """(doc_id, n_words, runs, kept): the periodic runs of each text, and the text with one period of each.

    docs: doc_id, text. runs are sorted by start and period, in words from 0.
    kept joins by one space the words that no run repeats. A null text has no
    words; rows repeated as a whole get the same result each. tile_words: words
    of text per tile, more for long periods.
    """
    docs = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row"))
    result = f"doc_id long, n_words long, runs {RUNS}, kept string"
    searched = stage(docs.mapInArrow(partial(_open, tile_words=tile_words), "doc_id long, row long, text string, start long, words binary, periods array<long>"), "run-tiles")
    tiles = searched.where("words IS NOT NULL").select("row", "start", "words", "periods").repartition("row", "start")
    runs = _stitched(tiles.mapInArrow(_solve, "row long, period long, start long, stop long"))
    texts = searched.where("words IS NULL").select("doc_id", "row", "text").join(runs, "row", "left")
    solved = texts.select("doc_id", "text", F.coalesce("runs", F.array().cast(RUNS)).alias("runs")).mapInArrow(_collapse, result)
    return docs.mapInArrow(partial(_settled, tile_words=tile_words), result).unionByName(solved)


def run_digests(collapsed: DataFrame) -> DataFrame:
    """Per text: number of runs, the one with most periods, and hashes of all runs and of the kept text.

    Ties go to the smaller start, then the smaller period; without a run these columns are null.
    """
    best = F.array_max(F.transform("runs", lambda r: F.struct(
        (r.length / r.period).alias("exponent"), (-r.start).alias("start"), (-r.period).alias("period"), r.length.alias("length"))))
    lines = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n"))), "")
    return collapsed.withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("best.start")).alias("start"), "best.length", (-F.col("best.period")).alias("period"),
        F.expr("1000 * best.length DIV -best.period").alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"), F.sha2("kept", 256).alias("collapsed_sha256"))
