"""Exact search for the largest inner products.

Candidates are packed into blocks by descending length and meet the queries
in blocks. By Cauchy-Schwarz a block whose longest vector is too short for a
query's current k-th score is skipped. For the rest the vectors are rotated
so that the leading coordinates carry most of their length; the partial sum
over these plus the product of what is left over bounds the score, and only
vectors that may still enter the top k get an exact integer score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sondeo.sources.sinks import stage
from sondeo.sources.tables import read_table

SCALE = 256
BLOCK = "block int, ids array<long>, rows array<long>, vectors binary"


def _quantised(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keep, vectors, norms = [], [], []
        for i, v in enumerate(batch.column("embedding")):
            x = None if not v.is_valid or v.values.null_count else v.values.to_numpy().astype(np.float64)
            if x is not None and np.isfinite(x).all():
                x = np.floor(SCALE * x)
                keep.append(i)
                vectors.append(x.tobytes())
                norms.append(float(np.sqrt(x @ x)))
        yield pa.RecordBatch.from_pydict({
            "vec_id": batch.column("vec_id").take(pa.array(keep, pa.int64())), "length": pa.array(norms, pa.float64()), "vector": pa.array(vectors, pa.binary())})


def _packed(size: int):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a in range(0, batch.num_rows, size):
                b = batch.slice(a, size)
                yield pa.RecordBatch.from_pydict({
                    "ids": pa.array([b.column("vec_id").to_pylist()], pa.list_(pa.int64())), "rows": pa.array([b.column("row").to_pylist()], pa.list_(pa.int64())),
                    "vectors": pa.array([b"".join(b.column("vector").to_pylist())], pa.binary())})
    return pack


def _searcher(k: int, dims: int, rotation: np.ndarray, head: np.ndarray, head_rows: np.ndarray, lead: int = 16):
    def best(scores: np.ndarray) -> np.ndarray:
        """The k-th highest score of each row; minus infinity where there are fewer."""
        if scores.shape[1] < k:
            return np.full(len(scores), -np.inf)
        return -np.partition(-scores, k - 1, axis=1)[:, k - 1]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        floors: dict[int, np.ndarray] = {}
        for batch in batches:
            for r in batch.to_pylist():
                q, c = (np.frombuffer(r[n]).reshape(-1, dims) for n in ("q_vectors", "vectors"))
                q_rows, c_rows, c_ids = (np.array(r[n]) for n in ("q_rows", "rows", "ids"))
                if r["block"] not in floors:
                    known = q @ head.T
                    known[q_rows[:, None] == head_rows] = -np.inf
                    floors[r["block"]] = best(known)
                floor = floors[r["block"]]
                q_len, c_len = np.linalg.norm(q, axis=1), np.linalg.norm(c, axis=1)
                asked = np.flatnonzero(q_len * c_len.max() * (1 + 1e-9) + 1 >= floor)
                if not len(asked):
                    continue
                q_turned, c_turned = q[asked] @ rotation, c @ rotation
                bound = q_turned[:, :lead] @ c_turned[:, :lead].T + np.outer(
                    np.linalg.norm(q_turned[:, lead:], axis=1), np.linalg.norm(c_turned[:, lead:], axis=1))
                near = bound * (1 + np.sign(bound) * 1e-9) + 1 >= floor[asked, None]
                some = np.flatnonzero(near.any(axis=0))
                if not len(some):
                    continue
                scores = q[asked] @ c[some].T  # whole numbers, exact in doubles
                scores[~near[:, some] | (q_rows[asked, None] == c_rows[some])] = -np.inf
                limit = np.maximum(best(scores), floor[asked])
                floor[asked] = limit
                i, j = np.nonzero((scores >= limit[:, None]) & np.isfinite(scores))
                yield pa.RecordBatch.from_pydict({
                    "query_row": pa.array(q_rows[asked][i]), "query_id": pa.array(np.array(r["q_ids"])[asked][i]),
                    "vec_id": pa.array(c_ids[some][j]), "score": pa.array(scores[i, j].astype(np.int64))})
    return search


def top_products(vectors: DataFrame, is_query: F.Column, k: int = 5, block: int = 2048, query_block: int = 512) -> DataFrame:
    """(query_id, rank, vec_id, score): the k candidates with the largest inner product for each query.

    vectors: vec_id, embedding, all of one length. Components become
    floor(256 * x). Every valid row but the query's own is a candidate, ties
    go to the smaller vec_id. Rows that are null or hold null or non-finite
    components, or have no id, take no part; repeated ids are separate rows.
    The rotation is fitted on at most 10,000 vectors; it decides how much is
    skipped, never the result.
    """
    rows = stage(vectors.where("vec_id IS NOT NULL").select("vec_id", "embedding")
                 .mapInArrow(_quantised, "vec_id long, length double, vector binary")
                 .withColumn("row", F.monotonically_increasing_id()), "vectors")
    result = "query_id long, rank int, vec_id long, score long"
    longest = rows.orderBy(F.desc("length"), "row").limit(1024).select("row", "vector").toPandas()
    if longest.empty:
        return vectors.sparkSession.createDataFrame([], result)
    head = np.stack([np.frombuffer(v) for v in longest["vector"]])
    sample = np.stack([np.frombuffer(v) for v in rows.select("vector").limit(10_000).toPandas()["vector"]])
    rotation = np.linalg.eigh(sample.T @ sample)[1][:, ::-1]

    queries = stage(rows.where(is_query).mapInArrow(_packed(query_block), "ids array<long>, rows array<long>, vectors binary")
                    .withColumn("at", F.monotonically_increasing_id()), "query-blocks")
    numbered = queries.select(F.col("ids").alias("q_ids"), F.col("rows").alias("q_rows"), F.col("vectors").alias("q_vectors"),
                              (F.row_number().over(Window.partitionBy(F.lit(0)).orderBy("at")) - 1).alias("block"))
    blocks = (rows.repartitionByRange(F.desc("length")).sortWithinPartitions(F.desc("length"))
              .mapInArrow(_packed(block), "ids array<long>, rows array<long>, vectors binary"))
    met = blocks.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(max(queries.count() - 1, 0))))).join(numbered, "block")
    found = met.mapInArrow(_searcher(k, head.shape[1], rotation, head, longest["row"].to_numpy()),
                           "query_row long, query_id long, vec_id long, score long")
    order = Window.partitionBy("query_row").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all vectors."""
    return top_products(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0)
