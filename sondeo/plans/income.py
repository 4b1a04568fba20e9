"""Person income, earner context and peer wages.

Income and spending lines are aggregated per person before any join, so
the joins see one row per person; both aggregates come out hash
partitioned on the person key and join without a further shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sondeo import presets
from sondeo.functions.recode import deflate
from sondeo.schemas import HK, PK

PERSON_INCOME_COLUMNS = [*PK, "ingreso_monetario", "ingreso_salarial", "gasto_no_monetario"]


def person_income_lines(ingresos: DataFrame) -> DataFrame:
    """Deflated monetary and wage income per person with income lines."""
    amount = deflate("ing_tri")
    return ingresos.groupBy(*PK).agg(
        F.sum(amount).alias("ingreso_monetario"),
        F.sum(F.when(F.col("clave") == presets.WAGE_CODE, amount).otherwise(F.lit(0.0)))
        .alias("ingreso_salarial"),
    )


def person_spending(gastos_persona: DataFrame) -> DataFrame:
    """Deflated non-monetary spending per person."""
    return gastos_persona.groupBy(*PK).agg(F.sum(deflate("gas_nm_tri")).alias("_gasto"))


def person_income(ingresos: DataFrame, gastos_persona: DataFrame) -> DataFrame:
    """Income per person with income lines, plus their non-monetary spending (0 if none).

    Spending of persons without income lines is not reported.
    """
    inc = person_income_lines(ingresos)
    spend = person_spending(gastos_persona)
    return (inc.join(spend, list(PK), "left")
            .withColumn("gasto_no_monetario", F.coalesce(F.col("_gasto"), F.lit(0.0)))
            .select(*PERSON_INCOME_COLUMNS))


def earner_context(income: DataFrame, persons: DataFrame, households: DataFrame) -> DataFrame:
    """Age, schooling, attendance and state of every person with income lines."""
    p = persons.select(*PK, "edad", "escolaridad_num", "asistencia_escolar")
    h = households.select(*HK, "entidad")
    return (income.select(*PK, "ingreso_salarial")
            .join(p, list(PK), "inner")
            .join(h, list(HK), "inner")
            .select(*PK, "edad", "escolaridad_num", "asistencia_escolar", "entidad", "ingreso_salarial"))


def peer_wages(earners: DataFrame) -> DataFrame:
    """Unweighted mean wage of young non-attending earners by state and wave.

    Two groups: schooling score 2 aged 15-17, and score 3 aged 18-24. Zero
    wages count; NULL when nobody qualifies.
    """
    out = F.col("asistencia_escolar") == presets.NOT_ATTENDING
    school, edad, wage = F.col("escolaridad_num"), F.col("edad"), F.col("ingreso_salarial")
    return earners.groupBy("entidad", "anio").agg(
        F.avg(F.when(out & (school == 2) & edad.between(15, 17), wage)).alias("salario_secundaria_15_17"),
        F.avg(F.when(out & (school == 3) & edad.between(18, 24), wage)).alias("salario_prepa_18_24"),
    ).select("entidad", "anio", "salario_secundaria_15_17", "salario_prepa_18_24")
