"""Household and person profiles derived from the clean survey tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sondeo import presets
from sondeo.functions import recode
from sondeo.schemas import DK, HK

HOUSEHOLD_PROFILE_COLUMNS = [
    "folioviv", "foliohog", "anio", "factor", "ing_cor", "est_socio", "upm", "est_dis",
    "ubica_geo", "tam_loc", "tot_integ", "entidad", "ambito", "region", "tiene_internet",
]

PERSON_PROFILE_COLUMNS = [
    "folioviv", "foliohog", "numren", "anio", "parentesco", "sexo", "edad", "etnia",
    "edo_conyug", "asistencia_escolar", "tipoesc", "otorg_b", "tiene_beca",
    "tiempo_total_minutos", "tiene_discapacidad", "escolaridad_num",
]


def internet_households(gastos_hogar: DataFrame, by_wave: bool = False) -> DataFrame:
    """Distinct households with an internet or phone spending line, whatever the amount.

    Without ``by_wave`` the match ignores the wave, so a folio reused in the
    other wave carries its flag across; the distinct combines map-side, so a
    household with very many lines costs one row per task.
    """
    keys = ["folioviv", "foliohog"] + (["anio"] if by_wave else [])
    return (gastos_hogar.where(F.col("clave").isin(*presets.INTERNET_CODES))
            .select(*keys).distinct())


def household_profile(hogares: DataFrame, viviendas: DataFrame, gastos_hogar: DataFrame,
                      by_wave: bool = False, extra: tuple[str, ...] = ()) -> DataFrame:
    """Households with their dwelling's design fields, state, area, region and internet flag."""
    dwell = viviendas.select(*DK, "upm", "est_dis", "ubica_geo", "tam_loc")
    hh = hogares.select(*HK, "factor", "ing_cor", "est_socio", "tot_integ").join(dwell, list(DK), "inner")
    net = internet_households(gastos_hogar, by_wave)
    net_keys = [c for c in net.columns]
    flagged = (hh.join(net.withColumn("_net", F.lit(1)), net_keys, "left")
               .withColumn("tiene_internet", F.coalesce(F.col("_net"), F.lit(0))))
    entidad = recode.state_from_geo("ubica_geo")
    return (flagged
            .withColumn("tot_integ", recode.top_code("tot_integ"))
            .withColumn("entidad", entidad)
            .withColumn("ambito", recode.urban_rural("tam_loc"))
            .withColumn("region", recode.region_of_state(F.col("entidad")))
            .select(*HOUSEHOLD_PROFILE_COLUMNS, *extra))


def internet_flag_by_wave(hogares: DataFrame, viviendas: DataFrame, gastos_hogar: DataFrame) -> DataFrame:
    """Internet flag per household matched within the household's own wave."""
    return household_profile(hogares, viviendas, gastos_hogar, by_wave=True).select(
        *HK, "tiene_internet")


def person_profile(poblacion: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Persons with attendance label, scholarship code, time use, disability and schooling."""
    return poblacion.select(
        "folioviv", "foliohog", "numren", "anio", "parentesco", "sexo", "edad", "etnia",
        "edo_conyug",
        recode.attendance_label("asis_esc").alias("asistencia_escolar"),
        "tipoesc", "otorg_b",
        recode.scholarship_code("tiene_b").cast("int").alias("tiene_beca"),
        recode.time_use_minutes([("hor_1", "min_1"), ("hor_3", "min_3")]).cast("int")
        .alias("tiempo_total_minutos"),
        recode.disability_flag().alias("tiene_discapacidad"),
        recode.schooling_level().alias("escolaridad_num"),
        *extra,
    )


def head_spouse_schooling(persons: DataFrame) -> DataFrame:
    """Largest schooling score of the head and of the spouse in each household."""
    role = F.col("parentesco")
    return persons.groupBy(*HK).agg(
        F.max(F.when(role == presets.HEAD, F.col("escolaridad_num"))).alias("escolaridad_jefe"),
        F.max(F.when(role == presets.SPOUSE, F.col("escolaridad_num"))).alias("escolaridad_conyuge"),
    )
