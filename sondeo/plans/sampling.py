"""Model cohorts: percentile bounds, trimmed samples and complete cases.

Cohorts are (wave, age band) pairs. Exact percentiles come from
distributed ranks (``operators.ranking``), never from collecting a
cohort's values in one place, and only rows near a percentile are ranked;
the bounds table has one row per cohort and is broadcast into the trimming
filter.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sondeo import presets
from sondeo.operators.ranking import exact_quantiles
from sondeo.operators.weighted import weighted_mean
from sondeo.schemas import PK
from sondeo.sources.sinks import stage

COHORT = ["anio", "edad_min", "edad_max"]
INCOME = "ingreso_total_hogar_per_capita_sin_jovenes"
MINUTES = "total_minutos"
QUANTILE_COLUMNS = ["ingreso_p01", "ingreso_p99", "minutos_p01", "minutos_p99"]


def cohorts_table(spark: SparkSession, cohorts=presets.COHORTS) -> DataFrame:
    return spark.createDataFrame(list(cohorts), "anio int, edad_min int, edad_max int")


def tag_cohort(frame: DataFrame, cohorts=presets.COHORTS) -> DataFrame:
    """Rows that fall in a cohort, with its ``edad_min`` and ``edad_max`` (kept if already tagged)."""
    if "edad_min" in frame.columns and "edad_max" in frame.columns:
        return frame
    lo = hi = None
    for year, a, b in cohorts:
        cond = (F.col("anio") == year) & F.col("edad").between(a, b)
        lo = F.when(cond, F.lit(a)) if lo is None else lo.when(cond, F.lit(a))
        hi = F.when(cond, F.lit(b)) if hi is None else hi.when(cond, F.lit(b))
    return (frame.withColumn("edad_min", lo.cast("int")).withColumn("edad_max", hi.cast("int"))
            .where(F.col("edad_min").isNotNull()))


def cohort_rows(frame: DataFrame, *columns: str) -> DataFrame:
    """Cohort rows (or only some columns of them) written once, for jobs that read them several times."""
    rows = tag_cohort(frame)
    return stage(rows.select(*COHORT, *columns) if columns else rows, "cohort-rows")


def _long(tagged: DataFrame) -> DataFrame:
    """Income and minutes stacked as (cohort, variable, value) so both are bracketed at once."""
    stack = F.expr(f"stack(2, 'ingreso', cast({INCOME} as double), "
                   f"'minutos', cast({MINUTES} as double)) as (variable, valor)")
    return tagged.select(*COHORT, *PK, stack)


def cohort_quantiles(frame: DataFrame, qs=presets.TRIM_QUANTILES) -> DataFrame:
    """Exact p01/p99 of per-capita income and minutes per cohort (linear interpolation)."""
    tagged = tag_cohort(frame)
    q = exact_quantiles(_long(tagged), [*COHORT, "variable"], "valor", list(PK), tuple(qs))
    wide = q.groupBy(*COHORT).agg(
        F.max(F.when(F.col("variable") == "ingreso", F.col("q0"))).alias("ingreso_p01"),
        F.max(F.when(F.col("variable") == "ingreso", F.col("q1"))).alias("ingreso_p99"),
        F.max(F.when(F.col("variable") == "minutos", F.col("q0"))).alias("minutos_p01"),
        F.max(F.when(F.col("variable") == "minutos", F.col("q1"))).alias("minutos_p99"),
    )
    return cohorts_table(frame.sparkSession).join(wide, COHORT, "left").select(*COHORT, *QUANTILE_COLUMNS)


def cohort_quantiles_approx(frame: DataFrame, accuracy: int = 10000,
                            qs=presets.TRIM_QUANTILES) -> DataFrame:
    """Approximate p01/p99 per cohort with a rank error of about 1/accuracy.

    Uses Spark's mergeable quantile sketch, so memory per cohort is bounded
    whatever its size. Each value is one of the cohort's values.
    """
    tagged = tag_cohort(frame)
    qarr = F.array(*[F.lit(float(x)) for x in qs])
    agg = tagged.groupBy(*COHORT).agg(
        F.percentile_approx(F.col(INCOME).cast("double"), qarr, accuracy).alias("_i"),
        F.percentile_approx(F.col(MINUTES).cast("double"), qarr, accuracy).alias("_m"),
    ).select(*COHORT,
             F.col("_i")[0].alias("ingreso_p01"), F.col("_i")[1].alias("ingreso_p99"),
             F.col("_m")[0].alias("minutos_p01"), F.col("_m")[1].alias("minutos_p99"))
    return cohorts_table(frame.sparkSession).join(agg, COHORT, "left").select(*COHORT, *QUANTILE_COLUMNS)


def trimmed_cohort_sample(frame: DataFrame, bounds: DataFrame | None = None,
                          keep: tuple[str, ...] = ()) -> DataFrame:
    """Children of the head whose income and minutes lie strictly inside the cohort bounds."""
    bounds = cohort_quantiles(frame) if bounds is None else bounds
    tagged = tag_cohort(frame)
    inc, mins = F.col(INCOME), F.col(MINUTES)
    kept = (tagged.join(F.broadcast(bounds), COHORT, "inner")
            .where((inc > F.col("ingreso_p01")) & (inc < F.col("ingreso_p99"))
                   & (mins > F.col("minutos_p01")) & (mins < F.col("minutos_p99"))
                   & F.col("parentesco").isin(*presets.CHILDREN)))
    return kept.select(*PK, "edad_min", "edad_max", *keep)


def sample_sizes(trimmed: DataFrame) -> DataFrame:
    """Rows per cohort, including cohorts left empty."""
    counts = trimmed.groupBy(*COHORT).agg(F.count(F.lit(1)).alias("personas"))
    return (cohorts_table(trimmed.sparkSession).join(counts, COHORT, "left")
            .select(*COHORT, F.coalesce(F.col("personas"), F.lit(0)).cast("bigint").alias("personas")))


SHARED_MODEL_COLUMNS = [
    "asis_esc_bin", "discapacidad", "horas_no_estudio", "ln_ingreso", "escolaridad_padres",
    "internet", "hombre", "edad", "indigena", "urbano", "tot_integ_num", "region",
    "razon_alumnos_escuelas", "factor", "upm",
]
MODEL_SAMPLE_COLUMNS = [
    *PK, "edad_min", "edad_max", "asis_esc_bin", "discapacidad", "horas_no_estudio", "ln_ingreso",
    "escolaridad_padres", "internet", "hombre", "edad", "indigena", "urbano", "tot_integ_num",
    "region", "razon_alumnos_escuelas", "ratio_nivel", "pct_nivel", "factor", "upm",
]


#: Model columns that come from the optional table of school supply.
SUPPLY_COLUMNS = ("razon_alumnos_escuelas", "ratio_nivel")


def model_sample(frame: DataFrame, bounds: DataFrame | None = None, supply: bool = True) -> DataFrame:
    """Complete-case rows of the trimmed samples with every model column present.

    Ages up to 17 use the upper-secondary supply ratio and share; older
    cohorts use the higher-education pair, published as ``ratio_nivel`` and
    ``pct_nivel``. Without ``supply`` the two supply columns are left out and
    not asked for.
    """
    left_out = () if supply else SUPPLY_COLUMNS
    needed = SHARED_MODEL_COLUMNS + [
        "ratio_ems_ent", "ratio_superior_ent", "pct_prepa_o_mas", "pct_lic_o_mas"]
    rows = trimmed_cohort_sample(frame, bounds, keep=tuple(needed))
    young = F.col("edad_max") <= presets.UPPER_SECONDARY_MAX_AGE
    rows = (rows.withColumn("ratio_nivel", F.when(young, F.col("ratio_ems_ent"))
                            .otherwise(F.col("ratio_superior_ent")))
            .withColumn("pct_nivel", F.when(young, F.col("pct_prepa_o_mas"))
                        .otherwise(F.col("pct_lic_o_mas"))))
    complete = reduce(lambda a, b: a & b,
                      [F.col(c).isNotNull() for c in SHARED_MODEL_COLUMNS + ["ratio_nivel", "pct_nivel"] if c not in left_out])
    return rows.where(complete).select(*[c for c in MODEL_SAMPLE_COLUMNS if c not in left_out])


def attendance_rate_by_cohort(frame: DataFrame) -> DataFrame:
    """Rows and weighted attendance per cohort: all, children of the head, and the trimmed sample."""
    rows = tag_cohort(frame)

    def part(df: DataFrame, name: str) -> DataFrame:
        return df.groupBy(*COHORT).agg(F.count(F.lit(1)).alias(f"personas_{name}"),
                                       weighted_mean("asis_esc_bin", "factor").alias(f"tasa_{name}"))

    out = cohorts_table(frame.sparkSession)
    groups = {"total": rows, "hijos": rows.where(F.col("parentesco").isin(*presets.CHILDREN)),
              "final": trimmed_cohort_sample(rows, keep=("asis_esc_bin", "factor"))}
    for name, df in groups.items():
        out = out.join(part(df, name), COHORT, "left")
    return out.select(*COHORT, *[F.coalesce(c, F.lit(0).cast(t)).alias(c) for name in groups
                                 for c, t in ((f"personas_{name}", "bigint"), (f"tasa_{name}", "double"))])
