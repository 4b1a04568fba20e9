"""Strings that occur more than once in a corpus, found by sorting suffixes.

An order of all suffixes of a corpus takes many times its size. Most suffixes
have no partner, though, and those that agree in 200 bytes share a marker: the
64 bytes of smallest hash among these 200. So each text is cut where the marker
changes, and only stretches whose marker occurs again are searched, once for
each different stretch. Spark brings those of a marker together. There their
suffixes are sorted by 8 bytes, and by 16, 32, 64, 128 and 200 through the places
that the shorter prefixes have in the order; repeated strings are neighbours.

Markers with more stretches than a task should hold are settled by counting
their strings one by one, spread over all tasks. Nothing is capped.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sondeo.llm.repeats import TWO_HUNDRED_BYTES, repeats_by_window, shared_runs, without_spans
from sondeo.llm.text import pieces
from sondeo.sources.sinks import stage
from sondeo.sources.tables import read_table

LENGTH = TWO_HUNDRED_BYTES.length
#: Distances at which sorted prefixes of 8 bytes are put together, up to LENGTH.
STEPS = (8, 16, 32, 64, LENGTH - 128)
#: Bytes sorted at once, and the most that the stretches of one marker may have for it.
SORTED_AT_ONCE, MOST_BYTES = 1 << 21, 1 << 22


def _words(raw: np.ndarray) -> np.ndarray:
    """The eight bytes from each position on as a number that sorts like them."""
    words = raw.astype(np.uint64)
    for width in (1, 2, 4):
        words = (words[:-width] << np.uint64(8 * width)) | words[width:]
    return words


def repeated_suffixes(raw: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Which of the suffixes at ``starts`` agree with another of them in LENGTH bytes."""
    keys = _words(raw)
    for step in STEPS:
        places = np.unique(keys, return_inverse=True)[1].astype(np.uint64)
        keys = (places[:-step] << np.uint64(32)) | places[step:]
    order = np.argsort(keys[starts])
    same = np.diff(keys[starts][order]) == 0
    repeated = np.zeros(len(starts), bool)
    repeated[order[1:][same]] = repeated[order[:-1][same]] = True
    return repeated


def _cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The wanted stretches of each text."""
    for batch in pieces(batches):
        texts, wanted = batch.column("text").cast(pa.large_string()).cast(pa.large_binary()), batch.column("wanted")
        runs = wanted.flatten()
        owner = np.repeat(np.arange(batch.num_rows), np.diff(wanted.offsets.to_numpy()))
        views = [memoryview(t.as_buffer()) for t in texts]
        found = [bytes(views[i][a:a + n + LENGTH - 1]) for i, a, n in zip(owner, runs.field("start").to_pylist(), runs.field("n").to_pylist())]
        yield pa.RecordBatch.from_pydict({"core": runs.field("core"), "content": runs.field("content"),
                                          "copies": runs.field("copies"), "stretch": pa.array(found, pa.binary())})


def _whole_markers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows sorted by marker in tables of about SORTED_AT_ONCE bytes that split no marker."""
    held, size = [], 0
    for batch in pieces(batches, "stretch", SORTED_AT_ONCE):
        held.append(batch)
        size += batch.column("stretch").nbytes
        if size >= SORTED_AT_ONCE:
            table = pa.Table.from_batches(held)
            cores = table.column("core").to_numpy()
            cut = int(np.argmax(cores == cores[-1]))
            if cut:
                yield table.slice(0, cut)
                held = table.slice(cut).to_batches()
            size = sum(b.column("stretch").nbytes for b in held) if cut else 0
    if held:
        yield pa.Table.from_batches(held)


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(content, at, n): n strings in a row, from byte ``at`` of the stretch, that occur more than once."""
    for table in _whole_markers(batches):
        stretches = table.column("stretch").to_pylist()
        sizes = np.array([len(s) for s in stretches])
        windows, ends = sizes - LENGTH + 1, np.cumsum(sizes)
        owner = np.repeat(np.arange(len(sizes)), windows)
        at = np.arange(len(owner)) - np.repeat(np.cumsum(windows) - windows, windows)
        repeated = repeated_suffixes(np.frombuffer(b"".join(stretches), np.uint8), (ends - sizes)[owner] + at)
        repeated |= table.column("copies").to_numpy()[owner] > 1
        first = np.flatnonzero(repeated & ((at == 0) | ~np.append(False, repeated[:-1])))
        last = np.flatnonzero(repeated & ((at == windows[owner] - 1) | ~np.append(repeated[1:], False)))
        yield pa.RecordBatch.from_pydict({
            "content": pa.array(table.column("content").to_numpy()[owner[first]]),
            "at": pa.array(at[first].astype(np.int32)), "n": pa.array((last - first + 1).astype(np.int32))})


def repeated_strings(docs: DataFrame, most_bytes: int = MOST_BYTES) -> DataFrame:
    """(row, start, n): n strings of 200 bytes in a row, from byte ``start`` on, that also start elsewhere.

    docs: doc_id, text and a hash ``row`` of both. Markers whose different
    stretches have more than most_bytes are counted string by string.
    """
    shared = shared_runs(docs, TWO_HUNDRED_BYTES)
    alike, unlike = shared.where("NOT mixed AND NOT loops").select("row", "start", "n"), shared.where("mixed OR loops")
    stretches = stage(unlike.groupBy("core", "content").agg(F.min(F.struct("row", "start", "n")).alias("one"), F.count("*").alias("copies")), "stretches")
    large = stage(stretches.groupBy("core").agg(F.sum(F.col("one.n") + LENGTH - 1).alias("bytes")).where(F.col("bytes") > most_bytes).select("core"), "large-markers")
    wanted = (stretches.join(large, "core", "left_anti").groupBy("one.row")
              .agg(F.collect_list(F.struct("one.start", "one.n", "core", "content", "copies")).alias("wanted")))
    found = stage(docs.join(wanted, "row").select("text", "wanted")
                  .mapInArrow(_cut_out, "core long, content long, copies long, stretch binary")
                  .repartition("core").sortWithinPartitions("core").mapInArrow(_search, "content long, at int, n int"), "repeated")
    repeats = alike.unionByName(unlike.select("row", "start", "content").join(found, "content")
                                .select("row", (F.col("start") + F.col("at")).alias("start"), "n"))
    if large.isEmpty():
        return repeats
    return repeats.unionByName(repeats_by_window(docs, unlike.join(large, "core", "left_semi"), TWO_HUNDRED_BYTES).select("row", "start", "n"))


def remove_repeated_strings(docs: DataFrame, most_bytes: int = MOST_BYTES) -> DataFrame:
    """(doc_id, n, n_removed, n_spans, kept): texts without the strings of 200 bytes that occur elsewhere.

    docs: doc_id, text. All is judged on the input, and no occurrence stays;
    overlapping ones count. n counts bytes, n_spans removed stretches. Null
    texts are empty, shorter texts stay whole, and rows repeated as a whole are
    copies of each other.
    """
    docs = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row"))
    return without_spans(docs, repeated_strings(docs, most_bytes), TWO_HUNDRED_BYTES)


def without_repeated_bytes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents without any string of 200 bytes or more that occurs elsewhere."""
    return remove_repeated_strings(read_table(spark, tables_dir, "documents")).select(
        "doc_id", F.col("n").alias("n_bytes"), "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
