"""Comparing survey waves: codes in use, reasons for not attending, and change in attendance."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sondeo import presets
from sondeo.plans.sampling import COHORT, tag_cohort
from sondeo.schemas import HK

CODED_COLUMNS = {
    "viviendas": ("tam_loc",),
    "hogares": ("educa_jefe", "est_socio"),
    "poblacion": ("parentesco", "sexo", "etnia", "hablaind", "edo_conyug", "asis_esc", "nivelaprob", "gradoaprob", "tipoesc",
                  "tiene_b", "otorg_b", "no_asisb", "trabajo_mp", "disc1", *presets.DISABILITY_ITEMS),
    "ingresos": ("clave",), "gastos_persona": ("clave",), "gastos_hogar": ("clave",),
}


def wave_codebook(clean) -> DataFrame:
    """Every value of every coded column per wave, with its share, and whether other waves lack it."""
    def counted(table: str) -> DataFrame:
        answers = F.array(*[F.struct(F.lit(c).alias("columna"), F.col(c).cast("string").alias("valor")) for c in CODED_COLUMNS[table]])
        return (clean[table].select("anio", F.explode(answers).alias("a")).groupBy("anio", "a.columna", "a.valor")
                .agg(F.count(F.lit(1)).alias("filas")).withColumn("tabla", F.lit(table)))

    values = reduce(DataFrame.unionByName, map(counted, CODED_COLUMNS))
    column = Window.partitionBy("tabla", "columna", "anio")
    value = Window.partitionBy("tabla", "columna", "valor")
    return values.select("tabla", "columna", "anio", "valor", "filas",
                         (F.col("filas") / F.sum("filas").over(column)).alias("participacion"),
                         (F.count(F.lit(1)).over(value) == 1).alias("solo_esta_ola"))


def non_attendance_reasons(persons: DataFrame, households: DataFrame) -> DataFrame:
    """Weighted share of each reason among the young people of a cohort who do not attend."""
    absent = tag_cohort(persons.where("asis_esc = 2")).join(households.select(*HK, "factor"), list(HK), "left")
    reasons = absent.groupBy(*COHORT, F.col("no_asisb").alias("motivo")).agg(
        F.count(F.lit(1)).alias("personas"), F.coalesce(F.sum("factor"), F.lit(0.0)).alias("peso"))
    total = F.sum("peso").over(Window.partitionBy(*COHORT))
    return reasons.select(*COHORT, "motivo", "personas", F.when(total != 0, F.col("peso") / total).alias("participacion"))


def attendance_change(persons: DataFrame, profile: DataFrame, waves: tuple[int, int] = presets.WAVES) -> DataFrame:
    """Attendance of two age bands per region in two waves, and its change with a 95% interval.

    Errors are those of a stratified cluster sample: dwellings were drawn by
    sampling unit within design strata, and the rate is linearised as a ratio.
    """
    design = ["anio", "est_dis"]
    people = (persons.where(F.col("anio").isin(*waves)).select(*HK, "edad", "asis_esc")
              .join(profile.select(*HK, "factor", "region", "upm", "est_dis"), list(HK))
              .dropna(subset=["factor", "upm", "est_dis"]))
    sizes = people.select(*design, "upm").distinct().groupBy(*design).agg(F.count(F.lit(1)).alias("n"))
    attends = F.when(F.col("asis_esc") == 1, F.col("factor")).otherwise(0.0)
    group = [*COHORT, "region"]
    clusters = tag_cohort(people).groupBy(*group, "est_dis", "upm").agg(F.sum("factor").alias("w"), F.sum(attends).alias("wy"))
    rates = (clusters.groupBy(*group).agg(F.sum("w").alias("total"), F.sum("wy").alias("attending"))
             .withColumn("total", F.when(F.col("total") != 0, F.col("total"))).withColumn("rate", F.col("attending") / F.col("total"))
             .drop("attending").withColumnRenamed("region", "_region"))
    same_group = [F.col(f"c.{k}") == F.col(f"r.{k}") for k in COHORT] + [F.col("region").eqNullSafe(F.col("_region"))]
    scores = (clusters.alias("c").join(rates.alias("r"), same_group)
              .select(*[f"c.{k}" for k in COHORT], "region", "est_dis", "rate", ((F.col("wy") - F.col("w") * F.col("rate")) / F.col("total")).alias("u")))
    strata = (scores.groupBy(*group, "est_dis").agg(F.first("rate").alias("rate"), F.sum("u").alias("u"), F.sum(F.col("u") * F.col("u")).alias("uu"))
              .join(sizes, design))
    n = F.col("n")
    spread = F.when(n == 1, F.col("uu")).otherwise(n / F.greatest(n - 1, F.lit(1)) * (F.col("uu") - F.col("u") * F.col("u") / n))
    waved = strata.groupBy(*group).agg(F.first("rate").alias("rate"), F.sqrt(F.greatest(F.sum(spread), F.lit(0.0))).alias("error"))
    waved = waved.withColumn("error", F.when(F.col("rate").isNotNull(), F.when(F.col("error") < 1e-9, 0.0).otherwise(F.col("error"))))
    of = {f"{out}_{w}": F.max(F.when(F.col("anio") == w, F.col(c))) for w in waves for out, c in (("tasa", "rate"), ("error", "error"))}
    both = waved.groupBy("edad_min", "edad_max", "region").agg(*[v.alias(k) for k, v in of.items()])
    before, after = waves
    change = F.col(f"tasa_{after}") - F.col(f"tasa_{before}")
    margin = presets.Z_95 * F.sqrt(F.pow(f"error_{before}", F.lit(2)) + F.pow(f"error_{after}", F.lit(2)))
    return both.select("edad_min", "edad_max", "region", *of, change.alias("cambio"), (change - margin).alias("ic_inf"), (change + margin).alias("ic_sup"))
