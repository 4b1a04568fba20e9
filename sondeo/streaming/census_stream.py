"""Restartable load of a census delivered as many files over time.

Every micro-batch appends its normalised, distinct rows to a change log. The
clean table and the quarantine follow from the log when they are read: a row
and its exact repeat arriving in different files count once, and a key that
gains a conflicting row moves to quarantine. A batch writes what it brings,
however large the census has become.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sondeo.plans.ingest import Loaded, classify, flag_repeats, normalize_censo
from sondeo.schemas import CENSO, SPECS
from sondeo.streaming.batches import ChangeLog


def _distinct(rows: DataFrame) -> DataFrame:
    """Each row once, with the first batch that brought it; conflicting rows all stay."""
    names = CENSO.fieldNames()
    flagged = flag_repeats(rows, names)
    again = flagged.where("_again IS NOT NULL").groupBy(*names).agg(F.min("lote").alias("lote"))
    return flagged.where("_again IS NULL").select(*names, "lote").unionByName(again)


class CensusStream:
    def __init__(self, spark: SparkSession, source_dir: str, out_dir: str, progress_dir: str,
                 files_per_trigger: int = 4, merge_bytes: int = 128 << 20):
        self.spark = spark
        self.source_dir, self.progress_dir = source_dir, progress_dir
        self.files_per_trigger = files_per_trigger
        self.log = ChangeLog(spark, f"{out_dir}/censo", CENSO, _distinct, merge_bytes)

    def _batch(self, batch: DataFrame, batch_id: int) -> None:
        self.log.append(_distinct(normalize_censo(batch).withColumn("lote", F.lit(batch_id).cast("long"))), batch_id)

    def run_available(self) -> None:
        stream = (self.spark.readStream.schema(CENSO)
                  .option("maxFilesPerTrigger", self.files_per_trigger).parquet(self.source_dir))
        query = (stream.writeStream.foreachBatch(self._batch)
                 .option("checkpointLocation", self.progress_dir)
                 .trigger(availableNow=True).start())
        query.awaitTermination()

    def loaded(self) -> Loaded:
        """Clean and quarantined rows of everything that has arrived."""
        return classify(self.log.rows().drop("lote"), SPECS["censo_2020"])

    def clean(self) -> DataFrame:
        return self.loaded().clean
