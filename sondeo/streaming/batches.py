"""Writes of micro-batches whose size depends on the batch, not on the table.

A micro-batch may run again after a restart (the sink committed, the progress
log did not). Each batch therefore writes to a partition named after its id, so
running it twice leaves the same files.

Tables that a stream keeps current are change logs: a batch appends what it
changes, and readers settle which rows count. Once the changes outgrow the part
merged before, they are merged into it, so every row is rewritten only a few
times however large the table becomes.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from sondeo.sources.sinks import exists, size_of
from sondeo.sources.versions import VersionedTable


def write_batch(df: DataFrame, path: str, batch_id: int, by: list[str] | None = None) -> None:
    """Replace the partition of this batch id (and only it)."""
    out = df.withColumn("lote", F.lit(batch_id).cast("long"))
    (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("lote", *(by or [])).parquet(path))


class ChangeLog:
    """Rows of a keyed table, appended batch by batch and merged now and then.

    settle turns all rows, each with the batch id ``lote`` that wrote it, into
    those that later batches may still need. merge_bytes is the least size of
    the changes that is worth a merge.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType, settle: Callable[[DataFrame], DataFrame], merge_bytes: int = 128 << 20):
        self.spark, self.path = spark, path.rstrip("/")
        self.schema = StructType([*schema.fields, StructField("lote", LongType())])
        self.settle, self.merge_bytes = settle, merge_bytes
        self.merged = VersionedTable(spark, f"{self.path}/unidas")

    @property
    def changes(self) -> str:
        return f"{self.path}/cambios"

    def append(self, df: DataFrame, batch_id: int) -> None:
        write_batch(df, self.changes, batch_id)
        now = self.merged.current()
        waiting = size_of(self.spark, self.changes) - now.get("vistos", 0)
        if waiting >= max(self.merge_bytes, now.get("bytes", 0)):
            self._merge(batch_id)

    def _merge(self, batch_id: int) -> None:
        folder = self.merged.new_folder()
        self.rows().write.parquet(f"{self.merged.path}/{folder}")
        self.merged.publish(lambda _: {"carpeta": folder, "lote": batch_id, "bytes": size_of(self.spark, f"{self.merged.path}/{folder}"),
                                       "vistos": size_of(self.spark, self.changes)})

    def rows(self) -> DataFrame:
        """The settled rows of all batches so far."""
        read, now = self.spark.read.schema(self.schema), self.merged.current()
        rows = self.spark.createDataFrame([], self.schema)
        if exists(self.spark, self.changes):
            rows = read.parquet(self.changes).where(F.col("lote") > now.get("lote", -1))
        if now:
            rows = read.parquet(f"{self.merged.path}/{now['carpeta']}").unionByName(rows)
        return self.settle(rows).select(*self.schema.fieldNames())
