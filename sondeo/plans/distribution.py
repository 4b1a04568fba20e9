"""How household income is distributed, and what each income level spends its money on.

Households are cut into ten parts of equal weight per wave. A household on a
cut belongs to both parts with a share of its weight, and households of equal
income are split alike, so the result does not depend on their order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sondeo.functions.recode import deflate
from sondeo.operators.ranking import running_totals
from sondeo.schemas import HK
from sondeo.sources.sinks import stage

PARTS = 10


def _earning(hogares: DataFrame) -> DataFrame:
    """Households with a stated income and a positive weight, in prices of the first wave."""
    return hogares.where("ing_cor IS NOT NULL AND factor > 0").select(*HK, "factor", deflate("ing_cor").alias("ingreso"))


def income_levels(homes: DataFrame) -> DataFrame:
    """Each income of a wave with the weight it puts into each decile (``peso``), and the wave's totals.

    Incomes are summed up first, so many households of one income are one row.
    """
    levels = homes.groupBy("anio", "ingreso").agg(F.sum("factor").alias("w")).withColumn("wx", F.col("w") * F.col("ingreso"))
    rows = running_totals(levels, ["anio"], "ingreso", ("w", "wx"))
    low, high = PARTS * F.col("w_before") / F.col("w_total"), PARTS * (F.col("w_before") + F.col("w")) / F.col("w_total")
    last = F.lit(PARTS - 1)
    rows = rows.withColumn("decil", F.explode(F.sequence(F.least(F.floor(low), last), F.least(F.greatest(F.ceil(high) - 1, F.floor(low)), last))))
    inside = F.least(high, F.col("decil") + 1) - F.greatest(low, F.col("decil"))
    return (rows.withColumn("peso", F.greatest(inside, F.lit(0.0)) * F.col("w_total") / PARTS)
            .withColumn("decil", (F.col("decil") + 1).cast("int")))


def income_deciles(hogares: DataFrame) -> DataFrame:
    """Weighted households, mean income and share of income per decile, and the Gini coefficient of the wave.

    The shares and the coefficient are NULL unless the mean income is positive.
    """
    levels = stage(income_levels(_earning(hogares)), "income-levels")
    earned = F.sum(F.col("peso") * F.col("ingreso"))
    parts = levels.groupBy("anio", "decil").agg(F.sum("peso").alias("hogares"), earned.alias("_earned"), F.first("wx_total").alias("_all"))
    # Sum over pairs of |x - y|: each income against all lower ones, known from the totals before it.
    apart = F.sum(F.col("w") * (F.col("ingreso") * F.col("w_before") - F.col("wx_before")))
    gini = (levels.dropDuplicates(["anio", "ingreso"]).groupBy("anio")
            .agg((apart / F.first("w_total")).alias("_apart")).select(F.col("anio").alias("_anio"), "_apart"))
    positive = F.col("_all") > 0
    return parts.join(F.broadcast(gini), F.col("anio").eqNullSafe(F.col("_anio"))).select(
        "anio", "decil", "hogares", (F.col("_earned") / F.col("hogares")).alias("ingreso_medio"),
        F.when(positive, F.col("_earned") / F.col("_all")).alias("participacion"), F.when(positive, F.col("_apart") / F.col("_all")).alias("gini"))


def household_budget(hogares: DataFrame, gastos_hogar: DataFrame) -> DataFrame:
    """Mean spending per household on each group of goods, by wave and income decile.

    A group is the first character of the spending code. Households that spend
    nothing on a group count as 0, and every group of a wave is listed in all
    its deciles.
    """
    homes = stage(_earning(hogares), "earning-households")
    levels = stage(income_levels(homes), "income-levels").select("anio", "ingreso", "decil", (F.col("peso") / F.col("w")).alias("parte"))
    sizes = homes.join(levels, ["anio", "ingreso"]).groupBy("anio", "decil").agg(F.sum(F.col("factor") * F.col("parte")).alias("_hogares"))
    lines = (gastos_hogar.withColumn("grupo", F.substring("clave", 1, 1)).groupBy(*HK, "grupo")
             .agg(F.sum(F.coalesce(deflate("gasto_tri"), F.lit(0.0))).alias("gasto")))
    spent = stage(lines.join(homes, list(HK)).groupBy("anio", "ingreso", "grupo").agg(F.sum(F.col("factor") * F.col("gasto")).alias("gasto"))
                  .join(levels, ["anio", "ingreso"]).groupBy("anio", "decil", "grupo").agg(F.sum(F.col("gasto") * F.col("parte")).alias("gasto")), "spending")
    every = spent.select("anio", "grupo").distinct().withColumn("decil", F.explode(F.sequence(F.lit(1), F.lit(PARTS)))).withColumn("gasto", F.lit(0.0))
    means = (spent.unionByName(every).groupBy("anio", "decil", "grupo").agg(F.sum("gasto").alias("gasto"))
             .join(sizes, ["anio", "decil"]).withColumn("gasto_medio", F.col("gasto") / F.col("_hogares")))
    whole = means.groupBy("anio", "decil").agg(F.sum("gasto_medio").alias("_whole"))
    return means.join(whole, ["anio", "decil"]).select(
        "anio", "decil", "grupo", "gasto_medio", (F.col("gasto_medio") / F.nullif(F.col("_whole"), F.lit(0.0))).alias("participacion"))
