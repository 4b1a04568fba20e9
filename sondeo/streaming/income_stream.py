"""Continuous load of income-line files into the clean income table.

Files landing in a folder are read as a stream. Each micro-batch is
cleaned exactly like a batch load (required columns, the person must be
in the clean person table) and written to a partition named after the
batch id, so a batch replayed after a restart overwrites its own output
instead of adding to it. The stream's progress log makes every file count
once across stops and restarts. ``run_available`` processes whatever has
arrived and stops; a long-running deployment uses a processing-time
trigger instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sondeo.plans.ingest import load
from sondeo.schemas import INGRESOS, SPECS
from sondeo.streaming.batches import write_batch


class IncomeLineStream:
    def __init__(self, spark: SparkSession, source_dir: str, persons_clean: DataFrame,
                 out_dir: str, progress_dir: str, files_per_trigger: int = 4):
        self.spark = spark
        self.source_dir, self.out_dir, self.progress_dir = source_dir, out_dir, progress_dir
        self.persons = persons_clean
        self.files_per_trigger = files_per_trigger

    def _batch(self, batch: DataFrame, batch_id: int) -> None:
        loaded = load("ingresos", batch, self.persons)
        write_batch(loaded.clean, f"{self.out_dir}/clean", batch_id, by=["anio"])
        write_batch(loaded.quarantine, f"{self.out_dir}/quarantine", batch_id, by=["anio"])

    def run_available(self) -> None:
        """Process every file that has arrived, then stop."""
        stream = (self.spark.readStream.schema(INGRESOS)
                  .option("maxFilesPerTrigger", self.files_per_trigger).parquet(self.source_dir))
        query = (stream.writeStream.foreachBatch(self._batch)
                 .option("checkpointLocation", self.progress_dir)
                 .trigger(availableNow=True).start())
        query.awaitTermination()

    def clean(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.out_dir}/clean").select(*SPECS["ingresos"].columns)

    def quarantine(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.out_dir}/quarantine").select(
            *SPECS["ingresos"].columns, "motivo")
