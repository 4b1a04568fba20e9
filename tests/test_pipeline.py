"""Household, person and income plans on hand-made rows and on the test tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from sondeo import jobs
from sondeo.plans import analytic, households, income
from sondeo.schemas import GASTOS_PERSONA, INGRESOS


def test_person_income_sums_and_wages(spark):
    inc = spark.createDataFrame([("0000000001", "1", "01", 2018, "P001", 100.0),
                                 ("0000000001", "1", "01", 2018, "P032", 50.0)], INGRESOS)
    spend = spark.createDataFrame([("0000000001", "1", "01", 2018, "E1", 10.0),
                                   ("0000000001", "1", "01", 2018, "E2", 20.0),
                                   ("0000000002", "1", "01", 2018, "E2", 20.0)], GASTOS_PERSONA)
    rows = income.person_income(inc, spend).collect()
    assert len(rows) == 1
    r = rows[0]
    assert (r.ingreso_monetario, r.ingreso_salarial, r.gasto_no_monetario) == (150.0, 100.0, 30.0)


def test_peer_wages_count_zero_wages(spark):
    rows = [("a", "1", "01", 2018, 16, 2, "No asiste", "09", 300.0),
            ("b", "1", "01", 2018, 16, 2, "No asiste", "09", 0.0),
            ("c", "1", "01", 2018, 16, 2, "Asiste", "09", 999.0)]
    earners = spark.createDataFrame(rows, "folioviv string, foliohog string, numren string, anio int, "
                                          "edad int, escolaridad_num int, asistencia_escolar string, "
                                          "entidad string, ingreso_salarial double")
    r = income.peer_wages(earners).first()
    assert r.salario_secundaria_15_17 == 150.0 and r.salario_prepa_18_24 is None


def test_internet_flag_ignores_wave_unless_asked(spark):
    hh = spark.createDataFrame([("0000000001", "1", 2018, 1.0, 1.0, 1, 2),
                                ("0000000001", "1", 2024, 1.0, 1.0, 1, 2)],
                               "folioviv string, foliohog string, anio int, factor double, "
                               "ing_cor double, est_socio int, tot_integ int")
    viv = spark.createDataFrame([("0000000001", 2018, "u", "e", "09001", "1"),
                                 ("0000000001", 2024, "u", "e", "09001", "1")],
                                "folioviv string, anio int, upm string, est_dis string, "
                                "ubica_geo string, tam_loc string")
    lines = spark.createDataFrame([("0000000001", "1", 2024, "R008")],
                                  "folioviv string, foliohog string, anio int, clave string")
    any_wave = {r.anio: r.tiene_internet for r in households.household_profile(hh, viv, lines).collect()}
    same_wave = {r.anio: r.tiene_internet for r in households.internet_flag_by_wave(hh, viv, lines).collect()}
    assert any_wave == {2018: 1, 2024: 1}
    assert same_wave == {2018: 0, 2024: 1}


def test_analytic_table_has_one_row_per_person(spark, sf001):
    table = jobs.analytic_table(spark, sf001)
    assert len(table.columns) == 36
    keys = ["folioviv", "foliohog", "numren", "anio"]
    assert table.count() == table.select(*keys).distinct().count()
    persons = jobs.person_profile(spark, sf001)
    homes = jobs.household_profile(spark, sf001).select("folioviv", "foliohog", "anio")
    assert table.count() == persons.join(homes, ["folioviv", "foliohog", "anio"], "left_semi").count()
    total = table.where(F.col("ingreso_monetario").isNull() & F.col("gasto_no_monetario").isNull())
    assert total.where(F.col("ingreso_total_bruto") != 0).count() == 0


def test_household_income_excluding_youth(spark):
    rows = spark.createDataFrame(
        [("h", "1", "01", 2018, 40, 100.0), ("h", "1", "02", 2018, 20, 50.0),
         ("h", "1", "03", 2018, None, 10.0), ("g", "1", "01", 2018, 18, 70.0)],
        "folioviv string, foliohog string, numren string, anio int, edad int, ingreso_total_bruto double")
    got = {(r.folioviv, r.numren): r.ingreso_total_hogar_per_capita_sin_jovenes
           for r in analytic.household_income_excluding_youth(rows).collect()}
    assert got[("h", "01")] == pytest.approx(110.0 / 3) and got[("h", "02")] == pytest.approx(110.0 / 3)
    assert got[("g", "01")] == 0.0


def test_rates_are_shares(spark, sf001):
    rates = jobs.attendance_rate_by_region(spark, sf001).collect()
    assert [r.posicion for r in rates] == list(range(1, len(rates) + 1))
    assert all(0.0 <= r.tasa_asistencia <= 1.0 for r in rates)
    values = [r.tasa_asistencia for r in rates]
    assert values == sorted(values)
