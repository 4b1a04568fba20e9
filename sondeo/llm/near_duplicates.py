"""Near-duplicate documents by weighted MinHash (BagMinHash) over word shingles.

A document is the multiset of its five-word shingles. Its signature comes
from Poisson processes: each shingle throws points in time at the slots of
the signature, at a rate that grows with its count, and each slot keeps its
earliest point. Two documents share a slot with a probability equal to
their weighted Jaccard similarity. Counts are split into levels [0, 1),
[1, 2), [2, 4) ... with a process each, so shared parts of two counts throw
the same points. Bands of slots propose pairs, and the multisets decide.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sondeo.llm.components import components
from sondeo.llm.text import mixed, pieces, prefix_hashes, span_hashes, text_bytes, word_hashes, word_spans
from sondeo.sources.sinks import stage
from sondeo.sources.tables import read_table

SHINGLE = 5
#: 16 bands of 4: a pair at similarity 0.8 is proposed with probability 0.9998.
BANDS, ROWS = 16, 4
#: Counters that tell frequent shingles from rare ones.
SLOTS = 1 << 20
#: Bits for hashed ids, 64 to a row of the bitmap.
ID_SLOTS = 1 << 24
#: Bytes of text whose shingles are held at once; each takes up to a hundred times as much memory.
SLICE = 1 << 20


def _shingles(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, shingle, count), sorted by text; fewer words than a shingle make one shingle."""
    raw, bounds = text_bytes(column)
    starts, ends, cuts = word_spans(raw, bounds)
    sums = prefix_hashes(word_hashes(raw, starts, ends))
    n_words = np.diff(cuts)
    n = np.where(n_words > 0, np.maximum(n_words - SHINGLE + 1, 1), 0)
    text = np.repeat(np.arange(len(n)), n)
    first = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + np.repeat(cuts[:-1], n)
    hashes = span_hashes(sums, first, np.minimum(first + SHINGLE, cuts[1:][text]))
    keys = np.sort((text.astype(np.uint64) << np.uint64(44)) | (hashes >> np.uint64(20)))
    at = np.flatnonzero(np.diff(keys, prepend=keys[:1] + np.uint64(1)) != 0)
    counts = np.diff(np.append(at, len(keys)))
    keys = keys[at]
    return (keys >> np.uint64(44)).astype(np.int64), keys & np.uint64((1 << 44) - 1), counts


def signatures(text: np.ndarray, shingle: np.ndarray, count: np.ndarray, n_texts: int, slots: int) -> np.ndarray:
    """BagMinHash signatures (texts x slots) of weighted sets; texts must each have a shingle."""
    out = np.zeros((n_texts, slots), np.uint64)
    weight = np.bincount(text, count, n_texts)
    horizon = slots * (log(slots) + 3) / np.maximum(weight, 1)
    open_texts = weight > 0
    # One process per shingle and level of its count.
    levels = [(text, shingle, count, np.zeros(len(text), np.int64))]
    top = 1
    while (more := count > top).any():
        levels.append((text[more], shingle[more], count[more], np.full(more.sum(), top)))
        top *= 2
    text, shingle, count, floor = map(np.concatenate, zip(*levels))
    width = np.maximum(floor, 1)
    seeds = mixed(shingle ^ mixed(floor.astype(np.uint64), 3), 5)
    while open_texts.any():
        live = np.flatnonzero(open_texts[text])
        time, step, found = np.zeros(len(live)), 0, []
        while len(live):
            draw = mixed(seeds[live], 11 + step)
            time = time - np.log(((draw >> np.uint64(12)).astype(np.float64) + 0.5) / (1 << 52)) / width[live]
            early = time <= horizon[text[live]]
            live, time, draw = live[early], time[early], mixed(draw[early], 1)
            height = floor[live] + width[live] * ((draw >> np.uint64(40)) / (1 << 24))
            kept = height < count[live]
            slot = ((draw & np.uint64(0xFFFFFFFF)) * np.uint64(slots) >> np.uint64(32)).astype(np.int64)
            found.append((text[live][kept] * slots + slot[kept], time[kept], draw[kept]))
            step += 1
        place, time, value = map(np.concatenate, zip(*found))
        latest_first = np.argsort(-time, kind="stable")
        filled = np.zeros(n_texts * slots, np.uint64)
        filled[place[latest_first]] = value[latest_first] | np.uint64(1)  # the earliest is written last
        filled = filled.reshape(n_texts, slots)
        done = open_texts & (filled != 0).all(axis=1)
        out[done] = filled[done]
        open_texts &= ~done
        horizon = np.where(open_texts, 2 * horizon, horizon)
    return out


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches, most_bytes=SLICE):
        text, shingle, count = _shingles(batch.column("text"))
        lines = signatures(text, shingle, count, batch.num_rows, BANDS * ROWS)
        sums = np.zeros(batch.num_rows + 1, np.uint64)
        np.cumsum(np.bincount(text, minlength=batch.num_rows), out=sums[1:].view(np.int64))
        total = np.concatenate([[np.uint64(0)], np.cumsum(mixed(shingle + (count.astype(np.uint64) << np.uint64(44)), 9))])
        same = (total[sums[1:].astype(np.int64)] - total[sums[:-1].astype(np.int64)]).view(np.int64)
        wordless = sums[1:] == sums[:-1]
        grouped = lines.reshape(-1, BANDS, ROWS)
        bands = np.full(grouped.shape[:2], 0, np.uint64) + mixed(np.arange(BANDS, dtype=np.uint64), 2)
        for row in range(ROWS):
            bands = mixed(bands ^ grouped[:, :, row], 4)
        offsets = np.arange(0, bands.size + 1, BANDS, dtype=np.int32)
        yield pa.RecordBatch.from_pydict({
            "doc_id": batch.column("doc_id"), "same": pa.array(same, mask=wordless),
            "bands": pa.ListArray.from_arrays(pa.array(offsets), pa.array(bands.view(np.int64).ravel()))})


def _members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each shingle occurrence as four bytes, sorted, so that multisets compare as sets."""
    for batch in pieces(batches, most_bytes=SLICE):
        text, shingle, count = _shingles(batch.column("text"))
        turn = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        codes = (mixed(np.repeat(shingle, count), 0) + turn.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)).astype("<u4")
        codes = np.unique((np.repeat(text, count).astype(np.uint64) << np.uint64(32)) | codes)
        cuts = 4 * np.searchsorted(codes >> np.uint64(32), np.arange(batch.num_rows + 1, dtype=np.uint64))
        data = codes.astype("<u4").tobytes()
        yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"),
                                          "members": pa.array([data[a:b] for a, b in zip(cuts, cuts[1:])], pa.binary())})


def members_of(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """(doc_id, members) of all documents in ``ids`` (doc_id), and of a few others.

    Texts stay where they are read: a broadcast bitmap of hashed ids, bounded for
    any corpus, tells which ones are needed. Others that share a bit come along.
    """
    slot = F.xxhash64("doc_id").bitwiseAND(F.lit(ID_SLOTS - 1)).alias("slot")
    part, bit = F.shiftright("slot", 6).alias("part"), F.expr("int(slot & 63)")
    bitmap = (ids.where("doc_id IS NOT NULL").select(slot).groupBy(part)
              .agg(F.bit_or(F.expr("shiftleft(1L, int(slot & 63))")).alias("bits")))
    return (docs.where("doc_id IS NOT NULL").select("doc_id", "text", slot).withColumn("part", part)
            .join(F.broadcast(bitmap), "part").where(F.getbit("bits", bit) == 1)
            .select("doc_id", "text").mapInArrow(_members, "doc_id long, members binary"))


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = []
        for a, b in zip(batch.column("one"), batch.column("two")):
            x, y = (np.frombuffer(v.as_buffer(), "<u4") for v in (a, b))
            if min(len(x), len(y)) < 0.5 * max(len(x), len(y)):
                found.append(0.0)
                continue
            both = len(np.intersect1d(x, y, assume_unique=True))
            found.append(both / (len(x) + len(y) - both))
        ends = ["a", "b", "a_root", "b_root"]
        yield pa.RecordBatch.from_arrays([*map(batch.column, ends), pa.array(found, pa.float64())], names=[*ends, "similarity"])


def _codes(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """(row, code) of all members of a batch."""
    raw = batch.column("members").cast(pa.large_binary())
    bounds = np.frombuffer(raw.buffers()[1], np.int64)[raw.offset:raw.offset + len(raw) + 1]
    codes = np.frombuffer(raw.buffers()[2] or b"", np.uint8)[bounds[0]:bounds[-1]].view("<u4")
    return np.repeat(np.arange(len(raw)), np.diff(bounds) // 4), codes


def _count_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(SLOTS, np.int64)
    for batch in pieces(batches, "members"):
        total += np.bincount(_codes(batch)[1] % SLOTS, minlength=SLOTS)
    at = np.flatnonzero(total)
    yield pa.RecordBatch.from_pydict({"slot": pa.array(at, pa.int32()), "n": pa.array(total[at])})


def _rarest(frequency: np.ndarray, least: float):
    """The rarest members of each document, as many as a partner must share one of."""
    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "members"):
            row, code = _codes(batch)
            order = np.lexsort((code, frequency[code % SLOTS], row))
            size = np.bincount(row, minlength=batch.num_rows)
            place = np.arange(len(row)) - (np.cumsum(size) - size)[row]
            kept = place <= (1 - least) * size[row] + 1e-6
            row, code, place = row[kept], code[order][kept], place[kept]
            yield pa.RecordBatch.from_pydict({
                "code": pa.array(code.view(np.int32)), "doc_id": batch.column("doc_id").take(pa.array(row)),
                "root": batch.column("root").take(pa.array(row)), "size": pa.array(size[row]), "place": pa.array(place)})
    return pick


def _linked(pairs: DataFrame, members: DataFrame, least: float) -> tuple[DataFrame, DataFrame]:
    """Compares pairs (a, b, a_root, b_root) by their multisets; returns them, and (root, merged) for classes that links join."""
    pairs = stage(pairs.groupBy("a", "b").agg(F.max("a_root").alias("a_root"), F.max("b_root").alias("b_root")), "pairs")
    links = stage(
        pairs.join(members.select(F.col("doc_id").alias("a"), F.col("members").alias("one")), "a")
        .join(members.select(F.col("doc_id").alias("b"), F.col("members").alias("two")), "b")
        .mapInArrow(_compare, "a long, b long, a_root long, b_root long, similarity double")
        .where(F.col("similarity") >= least).select("a_root", "b_root").distinct(), "links")
    return pairs, components(links, "a_root", "b_root").select(F.col("id").alias("root"), F.col("root").alias("merged"))


def _renamed(rows: DataFrame, merged: DataFrame) -> DataFrame:
    names = [F.coalesce("merged", "root").alias("root") if c == "root" else F.col(c) for c in rows.columns]
    return rows.join(merged, "root", "left").select(*names)


def _ordered(one: str, two: str) -> list[F.Column]:
    """Columns a, b, a_root, b_root of a pair of structs, the smaller id first."""
    ends = F.array_sort(F.array(*(F.struct(F.col(f"{x}.doc_id").alias("id"), F.col(f"{x}.root").alias("root")) for x in (one, two))))
    return [ends[0].id.alias("a"), ends[1].id.alias("b"), ends[0].root.alias("a_root"), ends[1].root.alias("b_root")]


def _rest_merged(undecided: DataFrame, members: DataFrame, least: float) -> list[DataFrame]:
    """Finds every link between different classes of ``undecided`` (doc_id, root, members); returns the merges in turn.

    Members are put in one order, rare ones first. Where two documents first
    meet in that order, what follows in either bounds what they can share, so
    only pairs that can still reach ``least`` there are compared. The order
    comes from counts in a fixed number of slots; it decides how many pairs
    are compared, never which links are found.
    """
    counts = undecided.mapInArrow(_count_slots, "slot int, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    frequency = np.zeros(SLOTS, np.int64)
    frequency[counts["slot"].to_numpy()] = counts["n"].to_numpy()
    rare = stage(undecided.mapInArrow(_rarest(frequency, least), "code int, doc_id long, root long, size long, place long"), "rare")
    row = F.struct((F.col("place") / F.col("size")).alias("depth"), "doc_id", "size", "place", "root")

    def mixed_groups(rows: DataFrame) -> DataFrame:
        """All rows whose member is found in several classes, beside the row where it comes first."""
        groups = rows.groupBy("code").agg(F.min(row).alias("pivot"), F.min("root").alias("low"), F.max("root").alias("high"))
        return rows.join(groups.where("low < high").select("code", "pivot"), "code").select("code", row.alias("one"), "pivot")

    def can_match(one: str, two: str) -> F.Column:
        left = F.least(*(F.col(f"{x}.size") - F.col(f"{x}.place") for x in (one, two)))
        return (F.col(f"{one}.root") != F.col(f"{two}.root")) & (
            left + 1e-6 >= least / (1 + least) * (F.col(f"{one}.size") + F.col(f"{two}.size")))

    # Documents with few rare members lie in the middle of their group and join most of it.
    central = mixed_groups(rare).where(can_match("one", "pivot")).select(*_ordered("one", "pivot"))
    compared, first = _linked(central, members, least)
    # What is still apart meets the others directly; members of the pivot's class don't meet each other.
    apart = stage(mixed_groups(_renamed(rare, first)).select("code", "one", (F.col("one.root") != F.col("pivot.root")).alias("outside")), "apart")
    shorter = (apart.where(F.col("one.place") <= (1 - least) / (1 + least) * F.col("one.size") + 1e-6)
               .select("code", "one", F.explode(F.when(F.col("outside"), F.array(F.lit(True), F.lit(False))).otherwise(F.array(F.lit(True)))).alias("outside")))
    met = (shorter.join(apart.withColumnRenamed("one", "two"), ["code", "outside"])
           .where("struct(one.size, one.doc_id) < struct(two.size, two.doc_id)").where(can_match("one", "two")))
    _, second = _linked(met.select(*_ordered("one", "two")).join(compared, ["a", "b"], "left_anti"), members, least)
    return [first, second]


def near_duplicate_classes(docs: DataFrame, least: float = 0.8) -> DataFrame:
    """(doc_id, class_id) for every row; the class is named by its smallest doc_id.

    Documents with the same shingles are one before any search. In each band
    bucket one document, the pivot, is compared with the others, so a bucket
    of n documents costs n comparisons. Documents of buckets that then still
    hold several classes are searched for all remaining links, see
    ``_rest_merged``.
    Texts without a word and rows without an id are alone.
    """
    docs = docs.select("doc_id", "text")
    signed = stage(docs.mapInArrow(_sign, "doc_id long, same long, bands array<long>"), "signatures")
    named = signed.where("same IS NOT NULL AND doc_id IS NOT NULL")
    firsts = named.groupBy("same").agg(F.min("doc_id").alias("first"))
    leaders = named.join(firsts.select(F.col("first").alias("doc_id")).distinct(), "doc_id")
    buckets = leaders.select("doc_id", F.explode("bands").alias("bucket"))
    pivots = buckets.groupBy("bucket").agg(F.min("doc_id").alias("pivot"), F.max("doc_id").alias("high")).where("pivot < high").drop("high")
    crowded = stage(buckets.join(pivots, "bucket"), "buckets")
    members = stage(members_of(docs, crowded), "members")

    pairs = crowded.where("doc_id != pivot").selectExpr("pivot AS a", "doc_id AS b", "pivot AS a_root", "doc_id AS b_root")
    _, merged = _linked(pairs, members, least)
    crowded = stage(_renamed(crowded.select("bucket", "doc_id", F.col("doc_id").alias("root")), merged), "buckets")
    mixed_buckets = crowded.groupBy("bucket").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high")
    open_docs = crowded.join(mixed_buckets, "bucket", "left_semi").select("doc_id", "root").distinct()
    undecided = stage(members.join(open_docs, "doc_id"), "undecided")
    roots = crowded.select("doc_id", "root").distinct()
    if not undecided.isEmpty():
        for merged in _rest_merged(undecided, members, least):
            roots = _renamed(roots, merged)

    classes = firsts.join(roots.withColumnRenamed("doc_id", "first"), "first", "left").select("same", F.coalesce("root", "first").alias("first"))
    return (signed.select("doc_id", "same").join(classes, "same", "left")
            .select("doc_id", F.when(F.col("doc_id").isNotNull(), F.coalesce("first", "doc_id")).alias("class_id")))


def duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of near-duplicates that each document belongs to."""
    return near_duplicate_classes(read_table(spark, tables_dir, "documents"))


def keep_first(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document, that of the smallest id, of each class of near-duplicates.

    Rows that share a doc_id are one document and stay together; texts without a
    word and rows without an id all stay.
    """
    copies = stage(near_duplicate_classes(docs).where("doc_id != class_id").select("doc_id").distinct(), "copies")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)
