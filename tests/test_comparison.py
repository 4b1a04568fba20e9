"""Comparisons between waves and the file delivery, on made-up rows."""

from __future__ import annotations

import os
import tempfile
from math import isclose, sqrt

import pytest

from sondeo.plans import comparison
from sondeo.plans.delivery import load_file_delivery
from sondeo.plans.load import Warehouse
from sondeo.schemas import SPECS


def test_codebook_marks_codes_of_one_wave(spark):
    rows = {"viviendas": [("1", 2018, "1"), ("2", 2018, None), ("3", 2024, "1"), ("4", 2024, "01")]}
    clean = {name: spark.createDataFrame([], spec.schema) for name, spec in SPECS.items()}
    clean["viviendas"] = spark.createDataFrame(rows["viviendas"], "folioviv string, anio int, tam_loc string")
    found = {(r.anio, r.valor): (r.filas, r.participacion, r.solo_esta_ola) for r in comparison.wave_codebook(clean).collect()}
    assert found == {(2018, "1"): (1, 0.5, False), (2018, None): (1, 0.5, True), (2024, "1"): (1, 0.5, False), (2024, "01"): (1, 0.5, True)}


def test_reasons_share_the_weight_of_those_not_attending(spark):
    people = [("1", 16, 2, "01"), ("2", 17, 2, None), ("3", 16, 1, "01"), ("4", 16, None, "02"), ("5", 16, 2, "01"), ("6", 30, 2, "01"), ("7", 20, 2, "03")]
    persons = spark.createDataFrame([(f, "1", 2018, age, asis, why) for f, age, asis, why in people],
                                    "folioviv string, foliohog string, anio int, edad int, asis_esc int, no_asisb string")
    homes = spark.createDataFrame([(f, "1", 2018, w) for f, w in (("1", 3.0), ("2", 1.0), ("5", None), ("7", 0.0))],
                                  "folioviv string, foliohog string, anio int, factor double")
    found = {(r.edad_min, r.motivo): (r.personas, r.participacion) for r in comparison.non_attendance_reasons(persons, homes).collect()}
    assert found == {(15, "01"): (2, 0.75), (15, None): (1, 0.25), (18, "03"): (1, None)}


def test_change_has_the_errors_of_the_design(spark):
    # household: (wave, weight, stratum, unit, age, attendance)
    homes = [(2018, 1.0, "a", "u1", 16, 1), (2018, 3.0, "a", "u2", 16, 2), (2018, 2.0, "a", "u3", 50, 2), (2018, 2.0, "b", "u1", 15, 1),
             (2024, 1.0, "a", "u1", 17, 1), (2024, None, "a", "u9", 17, 2)]
    persons = spark.createDataFrame([(str(i), "1", h[0], h[4], h[5]) for i, h in enumerate(homes)],
                                    "folioviv string, foliohog string, anio int, edad int, asis_esc int")
    profile = spark.createDataFrame([(str(i), "1", h[0], h[1], "Sur", h[3], h[2]) for i, h in enumerate(homes)],
                                    "folioviv string, foliohog string, anio int, factor double, region string, upm string, est_dis string")
    (row,) = comparison.attendance_change(persons, profile).collect()
    # 2018: weight 6, rate 1/2; units of stratum a score 1/12, -1/4 and 0 (no young person), the only one of b 1/6.
    scores = (1 / 12, -1 / 4, 0)
    mean = sum(scores) / 3
    error = sqrt(3 / 2 * sum((u - mean) ** 2 for u in scores) + (1 / 6) ** 2)
    assert (row.edad_min, row.region, row.tasa_2018, row.tasa_2024, row.error_2024, row.cambio) == (15, "Sur", 0.5, 1.0, 0.0, 0.5)
    assert isclose(row.error_2018, error) and isclose(row.ic_sup, 0.5 + 1.959964 * error)


def test_delivery_reports_each_file_and_names_missing_ones(spark):
    base = tempfile.mkdtemp(prefix="sondeo-delivery-")
    files = {"modulos/viviendas_2018.csv": " FOLIOVIV ,factor,upm\n100000001,2.5,7\n100000002,1,7\n",
             "modulos/viviendas_2024.csv": "upm,folioviv\n8,100000003.0\n",
             "modulos/concentradohogar_2018.csv": "folioviv,foliohog\n100000001,1\n999999999,1\n",
             "censo/datos/censo_2020.CSV/part-0.csv": "id_viv,id_persona\n" + "1,1\n" * 9, "censo/indice.csv": "id_viv\n" + "5\n" * 12}
    for name, text in files.items():
        os.makedirs(os.path.dirname(f"{base}/{name}"), exist_ok=True)
        with open(f"{base}/{name}", "w") as out:
            out.write(text)
    wh = Warehouse(spark, f"{base}/stored")
    with pytest.warns(UserWarning) as said:
        first = load_file_delivery(spark, f"{base}/modulos", f"{base}/censo", wh).collect()
        again = load_file_delivery(spark, f"{base}/modulos", f"{base}/censo", wh).collect()
    assert sorted(first, key=str) == sorted(again, key=str)
    assert {(r.archivo, r.leidas, r.cargadas, r.rechazadas) for r in first} == {
        ("viviendas_2018.csv", 2, 2, 0), ("viviendas_2024.csv", 1, 1, 0), ("concentradohogar_2018.csv", 2, 1, 1)}
    messages = " ".join(str(w.message) for w in said)
    assert "concentradohogar_2024.csv is missing" in messages and "module poblacion" in messages
    assert "censo_2020 was not loaded: the census delivery lacks the columns" in messages
    assert {r.folioviv for r in wh.clean("viviendas").collect()} == {"0100000001", "0100000002", "0100000003"}
