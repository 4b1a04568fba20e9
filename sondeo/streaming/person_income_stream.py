"""Per-person income totals kept current while income and spending lines stream in.

Both line streams are stacked and aggregated by person key in a stateful
streaming aggregation; the state store holds each person's running sums
and the progress log makes restarts resume without double counting. Each
micro-batch emits the persons whose totals changed, with their absolute
totals, and appends them to a change log; a reader takes each person's
newest totals. A person shows up once an income line arrives, and spending
that arrived earlier is already in their totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from sondeo import presets
from sondeo.functions.recode import deflate
from sondeo.plans.income import PERSON_INCOME_COLUMNS
from sondeo.schemas import GASTOS_PERSONA, INGRESOS, PK
from sondeo.streaming.batches import ChangeLog

TOTALS = StructType([f for f in INGRESOS.fields if f.name in PK] + [StructField("lineas", LongType())]
                    + [StructField(c, DoubleType()) for c in ("ingreso_monetario", "ingreso_salarial", "gasto")])


def _newest(rows: DataFrame) -> DataFrame:
    """The totals that the last batch wrote for each person."""
    rest = [c for c in TOTALS.fieldNames() if c not in PK]
    return rows.groupBy(*PK).agg(F.max_by(F.struct(*rest), "lote").alias("t"), F.max("lote").alias("lote")).select(*PK, "t.*", "lote")


class PersonIncomeStream:
    def __init__(self, spark: SparkSession, income_dir: str, spending_dir: str, out_dir: str,
                 progress_dir: str, files_per_trigger: int = 4, merge_bytes: int = 128 << 20):
        self.spark = spark
        self.income_dir, self.spending_dir = income_dir, spending_dir
        self.progress_dir, self.files_per_trigger = progress_dir, files_per_trigger
        self.log = ChangeLog(spark, f"{out_dir}/totales", TOTALS, _newest, merge_bytes)

    def _lines(self) -> DataFrame:
        read = self.spark.readStream.option("maxFilesPerTrigger", self.files_per_trigger)
        amount = deflate("ing_tri")
        income = read.schema(INGRESOS).parquet(self.income_dir).select(
            *PK, F.lit(1).alias("lineas"), amount.alias("monto"),
            F.when(F.col("clave") == presets.WAGE_CODE, amount).otherwise(F.lit(0.0)).alias("salario"),
            F.lit(None).cast("double").alias("gasto"))
        spending = read.schema(GASTOS_PERSONA).parquet(self.spending_dir).select(
            *PK, F.lit(0).alias("lineas"), F.lit(None).cast("double").alias("monto"),
            F.lit(None).cast("double").alias("salario"), deflate("gas_nm_tri").alias("gasto"))
        return income.unionByName(spending)

    def _batch(self, changed: DataFrame, batch_id: int) -> None:
        self.log.append(changed, batch_id)

    def run_available(self) -> None:
        totals = self._lines().groupBy(*PK).agg(
            F.sum("lineas").alias("lineas"),
            F.sum("monto").alias("ingreso_monetario"),
            F.sum("salario").alias("ingreso_salarial"),
            F.sum("gasto").alias("gasto"))
        query = (totals.writeStream.outputMode("update").foreachBatch(self._batch)
                 .option("checkpointLocation", self.progress_dir)
                 .trigger(availableNow=True).start())
        query.awaitTermination()

    def totals(self) -> DataFrame:
        """One row per person with at least one income line, as the batch report defines it."""
        return (self.log.rows().where(F.col("lineas") > 0)
                .withColumn("gasto_no_monetario", F.coalesce(F.col("gasto"), F.lit(0.0)))
                .select(*PERSON_INCOME_COLUMNS))
