"""The person-level analytic table and the model-ready analysis frame.

Plan shape: persons join households on the household key (both sides
shuffled on it once); the head/spouse aggregate is already partitioned on
that key, so its join adds no shuffle; person income joins on the person
key; the two state tables are joined by broadcast. They hold one row per
two-character state code (and wave), so their size is bounded by the
code domain, not by the data.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sondeo import presets
from sondeo.functions import recode
from sondeo.plans import census, households, income
from sondeo.schemas import HK, PK

ANALYTIC_COLUMNS = [
    "folioviv", "foliohog", "numren", "anio", "sexo", "edad", "etnia", "asistencia_escolar",
    "tiene_beca", "tiene_discapacidad", "tiempo_total_minutos", "escolaridad_num", "region",
    "entidad", "ambito", "tiene_internet", "factor", "est_socio", "tot_integ",
    "escolaridad_jefe", "escolaridad_conyuge", "ingreso_monetario", "ingreso_salarial",
    "gasto_no_monetario", "ingreso_total_bruto", "salario_secundaria_15_17",
    "salario_prepa_18_24", "censo_ingreso_juv_media", "censo_ingreso_adul_lic",
    "censo_ratio_sacrificio", "censo_ingreso_ent_promedio", "censo_tasa_desempleo",
    "censo_pct_secundaria", "censo_pct_prepa", "censo_pct_lic", "censo_tasa_informalidad",
]

# Census indicator -> its column name in the analytic table.
CENSUS_RENAMES = {
    "ingreso_juv_media": "censo_ingreso_juv_media",
    "ingreso_adul_lic": "censo_ingreso_adul_lic",
    "ratio_sacrificio_crudo": "censo_ratio_sacrificio",
    "ingreso_ent_promedio": "censo_ingreso_ent_promedio",
    "tasa_desempleo_ent": "censo_tasa_desempleo",
    "pct_secundaria": "censo_pct_secundaria",
    "pct_prepa_o_mas": "censo_pct_prepa",
    "pct_lic_o_mas": "censo_pct_lic",
    "tasa_cuenta_propia_ent": "censo_tasa_informalidad",
}

# Columns the analysis needs that the analytic table does not publish.
CARRIED = ("asis_esc", "parentesco", "upm")


@dataclass
class Derived:
    """The intermediate tables of one build, all lazy."""

    households: DataFrame
    persons: DataFrame
    head_spouse: DataFrame
    income: DataFrame
    peer_wages: DataFrame
    state_indicators: DataFrame


def derive(clean, censo_clean: DataFrame) -> Derived:
    """Intermediate tables from clean survey tables (a name -> DataFrame mapping)."""
    hh = households.household_profile(clean["hogares"], clean["viviendas"], clean["gastos_hogar"])
    persons = households.person_profile(clean["poblacion"], extra=("asis_esc",))
    head_spouse = households.head_spouse_schooling(persons)
    inc = income.person_income(clean["ingresos"], clean["gastos_persona"])
    earners = income.earner_context(inc, persons, hh)
    peers = income.peer_wages(earners)
    states = census.state_indicators(censo_clean)
    return Derived(hh, persons, head_spouse, inc, peers, states)


def wide_person_table(d: Derived) -> DataFrame:
    """The analytic table's rows with the carried columns the analysis frame needs."""
    hh = d.households.select(*HK, "region", "entidad", "ambito", "tiene_internet", "factor",
                             "est_socio", "tot_integ", "upm")
    # Only two-character codes can match a household, which also bounds what is broadcast.
    states = d.state_indicators.where(F.length("entidad") == 2).select(
        "entidad", *[F.col(k).alias(v) for k, v in CENSUS_RENAMES.items()])
    rows = (d.persons.join(hh, list(HK), "inner")
            .join(d.head_spouse, list(HK), "left")
            .join(d.income, list(PK), "left")
            .join(F.broadcast(d.peer_wages), ["entidad", "anio"], "left")
            .join(F.broadcast(states), ["entidad"], "left"))
    total = (F.coalesce(F.col("ingreso_monetario"), F.lit(0.0))
             + F.coalesce(F.col("gasto_no_monetario"), F.lit(0.0)))
    return rows.withColumn("ingreso_total_bruto", total).select(*ANALYTIC_COLUMNS, *CARRIED)


def analytic_table(d: Derived) -> DataFrame:
    """One row per person whose household is known, 36 columns."""
    return wide_person_table(d).select(*ANALYTIC_COLUMNS)


def rows_per_wave(analytic: DataFrame) -> DataFrame:
    return analytic.groupBy("anio").agg(F.count(F.lit(1)).alias("filas"))


def household_income_excluding_youth(rows: DataFrame, young: tuple[int, int] = (15, 24)) -> DataFrame:
    """Each row with its household's per-capita income excluding members aged 15-24.

    The household sum counts members whose age is missing or outside the
    band; the divisor is every member row. Computed as a household
    aggregate (combined map-side) joined back on the household key.
    """
    edad = F.col("edad")
    outside = edad.isNull() | ~edad.between(*young)
    per_hh = rows.groupBy(*HK).agg(
        F.coalesce(F.sum(F.when(outside, F.col("ingreso_total_bruto"))), F.lit(0.0)).alias("_sum"),
        F.count(F.lit(1)).alias("_n"),
    ).select(*HK, (F.col("_sum") / F.col("_n")).alias("ingreso_total_hogar_per_capita_sin_jovenes"))
    return rows.join(per_hh, list(HK), "left")


ANALYSIS_COLUMNS = [
    "folioviv", "foliohog", "numren", "anio", "asis_esc", "parentesco", "upm", "asis_esc_bin",
    "hombre", "indigena", "urbano", "internet", "discapacidad", "escolaridad_padres",
    "ingreso_total_hogar_per_capita_sin_jovenes", "ingreso_pc_miles", "ln_ingreso",
    "total_minutos", "horas_no_estudio", "tot_integ_num", "pct_prepa_o_mas", "pct_lic_o_mas",
    "razon_alumnos_escuelas", "ratio_ems_ent", "ratio_superior_ent", "sexo_lbl", "internet_lbl",
    "edad", "region", "factor",
]


def analysis_frame(wide: DataFrame, supply: DataFrame | None,
                   extra: tuple[str, ...] = ()) -> DataFrame:
    """Model-ready rows: 0/1 indicators, scaled income, parental schooling, labels, supply.

    ``supply`` holds school-supply ratios per (entidad, anio); it has one row
    per state and wave, so it is broadcast. Without it the ratios are NULL.
    ``extra`` names further columns of ``wide`` to keep (such as ``entidad``).
    """
    rows = household_income_excluding_youth(wide)
    if supply is not None:
        sup = supply.where(F.length("entidad") == 2).select("entidad", "anio", "razon_alumnos_escuelas", "ratio_ems_ent",
                            "ratio_superior_ent").dropDuplicates(["entidad", "anio"])
        rows = rows.join(F.broadcast(sup), ["entidad", "anio"], "left")
    else:
        rows = rows.select("*", *[F.lit(None).cast("double").alias(c) for c in
                                  ("razon_alumnos_escuelas", "ratio_ems_ent", "ratio_superior_ent")])
    pc = F.col("ingreso_total_hogar_per_capita_sin_jovenes")
    return rows.select(
        "folioviv", "foliohog", "numren", "anio", "asis_esc", "parentesco", "upm",
        recode.flag(F.col("asis_esc") == 1).alias("asis_esc_bin"),
        recode.flag(F.col("sexo") == 1).alias("hombre"),
        recode.flag(F.col("etnia") == 1).alias("indigena"),
        recode.flag(F.col("ambito") == "Urbano").alias("urbano"),
        recode.flag(F.col("tiene_internet") == 1).alias("internet"),
        recode.flag(F.col("tiene_discapacidad") == 1).alias("discapacidad"),
        recode.row_max_or_zero("escolaridad_jefe", "escolaridad_conyuge").alias("escolaridad_padres"),
        pc.alias("ingreso_total_hogar_per_capita_sin_jovenes"),
        (pc / 1000.0).alias("ingreso_pc_miles"),
        F.log(pc / 1000.0 + 0.01).alias("ln_ingreso"),
        F.col("tiempo_total_minutos").alias("total_minutos"),
        (F.col("tiempo_total_minutos") / 60.0).alias("horas_no_estudio"),
        F.col("tot_integ").alias("tot_integ_num"),
        F.col("censo_pct_prepa").alias("pct_prepa_o_mas"),
        F.col("censo_pct_lic").alias("pct_lic_o_mas"),
        "razon_alumnos_escuelas", "ratio_ems_ent", "ratio_superior_ent",
        recode.value_label("sexo", presets.SEX_LABELS).alias("sexo_lbl"),
        recode.value_label("tiene_internet", presets.INTERNET_LABELS).alias("internet_lbl"),
        "edad", "region", "factor", *extra,
    )
