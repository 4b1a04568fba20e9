"""Survey-weighted school attendance rates.

Missing attendance counts as not attending (the 0/1 indicator is 0), and
a group whose weights sum to zero has rate 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sondeo.operators.weighted import rank_ascending, weighted_mean, weighted_rate_by_group

RESPONSE, WEIGHT = "asis_esc_bin", "factor"


def _wave(frame: DataFrame, year: int | None) -> DataFrame:
    return frame if year is None else frame.where(F.col("anio") == year)


def attendance_rate_overall(frame: DataFrame, year: int = 2018) -> DataFrame:
    return _wave(frame, year).agg(weighted_mean(RESPONSE, WEIGHT).alias("tasa_asistencia"))


def attendance_rate_by(frame: DataFrame, key: str, year: int = 2018) -> DataFrame:
    """Rate per value of ``key`` in one wave; rows with a NULL key are dropped."""
    return weighted_rate_by_group(_wave(frame, year), [key], RESPONSE, WEIGHT, out="tasa_asistencia")


def attendance_rate_by_age(frame: DataFrame, year: int = 2018) -> DataFrame:
    return attendance_rate_by(frame, "edad", year).select("edad", "tasa_asistencia")


def attendance_rate_by_sex(frame: DataFrame, year: int = 2018) -> DataFrame:
    return attendance_rate_by(frame, "sexo_lbl", year).select("sexo_lbl", "tasa_asistencia")


def attendance_rate_by_region(frame: DataFrame, year: int = 2018) -> DataFrame:
    """Regions ranked from the lowest rate to the highest, ties by name."""
    rates = attendance_rate_by(frame, "region", year)
    ranked = rank_ascending(rates, ["tasa_asistencia", "region"])
    return ranked.select(F.col("posicion").cast("int"), "region", "tasa_asistencia")


def attendance_rate_by_state_wave(frame: DataFrame) -> DataFrame:
    """Rate and person count per state and wave, both waves."""
    return weighted_rate_by_group(frame, ["entidad", "anio"], RESPONSE, WEIGHT,
                                  out="tasa_asistencia", count_as="personas").select(
        "entidad", "anio", "personas", "tasa_asistencia")
