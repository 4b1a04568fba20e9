"""Passages that occur more than once in a corpus, found through all windows of a fixed length.

Every window of ``length`` symbols (words or bytes) has a Rabin-Karp hash. To
count them without moving each one, consecutive windows travel as a run: each
window is keyed by the smallest hash among the short stretches inside it, and
neighbours with the same key form one run. Equal windows have equal keys, so
a key that occurs once in the corpus has no repeated window, and a key whose
runs are all alike is settled by counting the runs. Only runs that share a
key but differ are opened, once for each different text, and their windows
are counted one by one. The result is exact up to collisions of 64-bit
hashes; nothing is capped, and frequent passages are combined before they
are shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sondeo.llm.text import byte_values, pieces, prefix_hashes, span_hashes, text_bytes, word_hashes, word_spans
from sondeo.sources.sinks import stage, staged
from sondeo.sources.tables import read_table

_POSITION = np.uint64((1 << 28) - 1)


@dataclass(frozen=True)
class Unit:
    """What windows are made of: their length and that of the stretches that key them."""

    words: bool
    length: int
    core: int


#: Keys are long enough that texts hardly share one by chance: each chance match opens runs in vain.
FIFTY_WORDS = Unit(words=True, length=50, core=10)
TWO_HUNDRED_BYTES = Unit(words=False, length=200, core=64)


def _symbols(column: pa.Array, unit: Unit) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all symbols and the bounds of each text among them."""
    raw, bounds = text_bytes(column)
    if not unit.words:
        return byte_values(raw), bounds
    starts, ends, cuts = word_spans(raw, bounds)
    return word_hashes(raw, starts, ends), cuts


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    span = 1
    while 2 * span <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[:len(values) - (width - span)], values[width - span:]) if width > span else values


def _runs(unit: Unit) -> Callable:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, most_bytes=2 << 20):
            symbols, cuts = _symbols(batch.column("text"), unit)
            n = len(symbols) - unit.length + 1
            if n < 1:
                continue
            sums = prefix_hashes(symbols)
            at = np.arange(len(symbols) - unit.core + 1)
            cores = span_hashes(sums, at, at + unit.core)
            width, place = unit.length - unit.core + 1, at.astype(np.uint64)
            first = (_sliding_min((cores & ~_POSITION) | place, width) & _POSITION).astype(np.int64)
            last = (_POSITION - (_sliding_min((cores & ~_POSITION) | (_POSITION - place), width) & _POSITION)).astype(np.int64)
            keys = cores[first]
            windows = np.maximum(np.diff(cuts) - unit.length + 1, 0)
            text = np.repeat(np.arange(len(windows)), windows)
            start = np.arange(len(text)) - np.repeat(np.cumsum(windows) - windows, windows) + np.repeat(cuts[:-1], windows)
            if not len(start):
                continue
            fresh = np.ones(len(start), bool)
            fresh[1:] = (np.diff(start) != 1) | (keys[start[1:]] != keys[start[:-1]])
            head = np.flatnonzero(fresh)
            size = np.diff(np.append(head, len(start)))
            a, text = start[head], text[head]
            z = a + size - 1
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id").take(pa.array(text)), "row": batch.column("row").take(pa.array(text)),
                "start": pa.array((a - cuts[text]).astype(np.int32)), "n": pa.array(size.astype(np.int32)),
                "core": pa.array(keys[a].view(np.int64)), "content": pa.array(span_hashes(sums, a, z + unit.length).view(np.int64)),
                "loop": pa.array(first[a] != last[z])})
    return cut


def _opened(unit: Unit) -> Callable:
    """All windows of the wanted runs of each text, with their hashes."""
    def open_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, most_bytes=1 << 20):
            symbols, cuts = _symbols(batch.column("text"), unit)
            sums, wanted = prefix_hashes(symbols), batch.column("wanted")
            n = np.diff(wanted.offsets.to_numpy())
            runs = wanted.flatten()
            size = runs.field("n").to_numpy()
            a = np.repeat(cuts[:-1], n) + runs.field("start").to_numpy()
            which = np.repeat(np.arange(len(size)), size)
            at = np.arange(len(which)) - np.repeat(np.cumsum(size) - size, size)
            start = a[which] + at
            yield pa.RecordBatch.from_pydict({
                "content": runs.field("content").take(pa.array(which)), "at": pa.array(at.astype(np.int32)),
                "first": runs.field("first").take(pa.array(which)), "copies": runs.field("copies").take(pa.array(which)),
                "window": pa.array(span_hashes(sums, start, start + unit.length).view(np.int64))})
    return open_runs


def shared_runs(docs: DataFrame, unit: Unit) -> DataFrame:
    """Runs (row, doc_id, start, n, content) that can hold a repeated window, with what is known of their key.

    docs: doc_id, text and a hash ``row`` of both. ``copies`` counts the runs of
    the key and ``first`` is their smallest doc_id; runs of a ``mixed`` key
    differ, and those of a key that ``loops`` may repeat windows of their own.
    """
    cut = docs.mapInArrow(_runs(unit), "doc_id long, row long, start int, n int, core long, content long, loop boolean")
    with staged(cut, "runs") as runs:
        keys = runs.groupBy("core").agg(F.count("*").alias("copies"), F.min("doc_id").alias("first"), F.max("loop").alias("loops"),
                                        (F.min("content") != F.max("content")).alias("mixed")).where("copies > 1 OR loops")
        return stage(runs.drop("loop").join(keys, "core"), "shared-runs")


def repeats_by_window(docs: DataFrame, unlike: DataFrame, unit: Unit) -> DataFrame:
    """(row, doc_id, start, n, first) of the windows in ``unlike`` runs that occur more than once, counted one by one."""
    texts = unlike.groupBy("content").agg(F.min(F.struct("doc_id", "row", "start", "n")).alias("one"),
                                          F.min("doc_id").alias("first"), F.count("*").alias("copies"))
    wanted = stage(texts.groupBy("one.row").agg(F.collect_list(F.struct("one.start", "one.n", "content", "first", "copies")).alias("wanted")), "open-runs")
    windows = stage(docs.join(wanted, "row").select("text", "wanted")
                    .mapInArrow(_opened(unit), "content long, at int, first long, copies long, window long"), "windows")
    counted = windows.groupBy("window").agg(F.sum("copies").alias("copies"), F.min("first").alias("first")).where("copies > 1")
    # Neighbouring windows of a run with the same first document become one stretch.
    repeated = (windows.select("content", "at", "window").join(counted, "window").distinct()
                .groupBy("content", "first").agg(F.array_sort(F.collect_set("at")).alias("at")))
    return unlike.select("row", "doc_id", "start", "content").join(repeated, "content").select(
        "row", "doc_id", F.explode("at").alias("at"), "start", "first").select(
        "row", "doc_id", (F.col("start") + F.col("at")).alias("start"), F.lit(1).alias("n"), "first")


def repeated_windows(docs: DataFrame, unit: Unit) -> DataFrame:
    """(row, doc_id, start, n, first): stretches of n windows of a text that occur elsewhere as well.

    docs: doc_id, text and a hash ``row`` of both. first is the smallest
    doc_id in which these windows start.
    """
    shared = shared_runs(docs, unit)
    alike = shared.where("NOT mixed AND NOT loops").select("row", "doc_id", "start", "n", "first")
    return alike.unionByName(repeats_by_window(docs, shared.where("mixed OR loops"), unit))


def _covered(spans: pa.StructArray | None, n: int, length: int) -> np.ndarray:
    if spans is None:
        return np.zeros(n, bool)
    start, windows = spans.field("start").to_numpy(), spans.field("n").to_numpy()
    change = np.bincount(start, minlength=n + 1) - np.bincount(start + windows - 1 + length, minlength=n + 1)
    return np.cumsum(change)[:n] > 0


def _without(unit: Unit) -> Callable:
    """What is left of each text without the symbols that the spans cover."""
    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            raw, bounds = text_bytes(batch.column("text"))
            starts, ends, cuts = word_spans(raw, bounds) if unit.words else (None, None, bounds)
            spans = batch.column("spans")
            sizes, removed, pieces_out, kept = np.diff(cuts), [], [], []
            for i, n in enumerate(sizes):
                gone = _covered(spans[i].values, n, unit.length)
                removed.append(int(gone.sum()))
                pieces_out.append(int(gone[:1].sum() + (gone[1:] & ~gone[:-1]).sum()))
                if unit.words:
                    stay = cuts[i] + np.flatnonzero(~gone)
                    kept.append(b" ".join(raw[a:z].tobytes() for a, z in zip(starts[stay], ends[stay])))
                else:
                    kept.append(raw[bounds[i]:bounds[i + 1]][~gone].tobytes())
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "n": pa.array(sizes.astype(np.int64)), "n_removed": pa.array(removed, pa.int64()),
                                              "n_spans": pa.array(pieces_out, pa.int64()), "kept": pa.array(kept, pa.binary())})
    return remove


def without_spans(docs: DataFrame, spans: DataFrame, unit: Unit) -> DataFrame:
    """Texts (doc_id, text, row) without what the windows of ``spans`` (row, start, n) cover."""
    spans = spans.groupBy("row").agg(F.collect_set(F.struct("start", "n")).alias("spans"))
    return docs.join(spans, "row", "left").select("doc_id", "text", "spans").mapInArrow(
        _without(unit), "doc_id long, n long, n_removed long, n_spans long, kept binary")


def remove_repeats(docs: DataFrame, unit: Unit, keep_first: bool) -> DataFrame:
    """(doc_id, n, n_removed, n_spans, kept): texts without their repeated passages.

    docs: doc_id, text. n counts symbols, n_spans the removed stretches, and
    kept holds the remaining bytes; words are joined by one space. With
    keep_first a passage stays where the smallest doc_id has it, otherwise it
    goes everywhere. All is judged on the input. Null texts are empty; rows
    without an id follow all others, and rows repeated as a whole are treated alike.
    """
    docs = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row"))
    repeats = repeated_windows(docs, unit)
    if keep_first:
        repeats = repeats.where("first < doc_id OR (doc_id IS NULL AND first IS NOT NULL)")
    return without_spans(docs, repeats, unit)


def without_repeated_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without passages of 50 words or more that an earlier document has."""
    docs = read_table(spark, tables_dir, "documents")
    return remove_repeats(docs, FIFTY_WORDS, keep_first=True).select(
        "doc_id", F.col("n").alias("n_words"), "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
