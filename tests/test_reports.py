"""Integrity reports, joins and model inputs on hand-made rows."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from sondeo.plans import households, income, models, sampling, validation
from sondeo.schemas import CENSO, SPECS

DWELLING = {"folioviv": "0100000001", "anio": 2018, "factor": 1.0}


def _raw(spark, **tables):
    """Raw tables from partial rows; the others are empty."""
    return {name: spark.createDataFrame([tuple(r.get(f.name) for f in spec.schema.fields) for r in tables.get(name, [])], spec.schema)
            for name, spec in SPECS.items()}


@pytest.fixture
def raw(spark):
    home = {"folioviv": "100000001.0", "foliohog": "1", "anio": 2018}
    return _raw(
        spark,
        viviendas=[DWELLING, DWELLING, DWELLING | {"factor": 2.0}, DWELLING | {"folioviv": " "}, DWELLING | {"folioviv": "2", "anio": 2024}],
        hogares=[home, home, home | {"folioviv": "9"}, home | {"folioviv": "9"}, home | {"anio": 2024}],
        poblacion=[home | {"numren": "1"}, home | {"numren": None}, home | {"folioviv": "8", "numren": "2"}],
        ingresos=[home | {"numren": "01", "clave": "P001"}, home | {"numren": "01", "clave": " "}, home | {"numren": "7", "clave": "P001"}],
        censo_2020=[{"id_viv": "1", "id_persona": "5"}, {"id_viv": "1.0", "id_persona": "5"}, {"id_viv": None, "id_persona": "6"}])


def test_null_report(raw):
    assert {tuple(r) for r in validation.null_required_report(raw).collect()} == {
        ("viviendas", 2018, "folioviv", 1), ("poblacion", 2018, "numren", 1), ("ingresos", 2018, "clave", 1), ("censo_2020", None, "id_viv", 1)}


def test_repeated_key_report(raw):
    assert {tuple(r) for r in validation.duplicate_key_report(raw).collect()} == {
        ("viviendas", "0100000001|2018", 2018, 3, 2), ("hogares", "0100000001|2018|1", 2018, 2, 1), ("hogares", "0000000009|2018|1", 2018, 2, 1),
        ("censo_2020", "1|5", None, 2, 1)}


def test_orphan_report(raw):
    assert {tuple(r) for r in validation.orphan_row_report(raw).collect()} == {
        ("hogares", "viviendas", 2018, 2), ("hogares", "viviendas", 2024, 1), ("poblacion", "hogares", 2018, 1), ("ingresos", "poblacion", 2018, 1)}


def test_summary_counts_the_three_reports(raw):
    got = {(r.tabla, r.control): (r.casos, r.ok) for r in validation.validation_summary(raw).collect()}
    wrong = {("viviendas", "nulos"): 1, ("viviendas", "duplicados"): 1, ("hogares", "duplicados"): 2, ("hogares", "huerfanos"): 3, ("poblacion", "nulos"): 1,
             ("poblacion", "huerfanos"): 1, ("ingresos", "nulos"): 1, ("ingresos", "huerfanos"): 1, ("censo_2020", "nulos"): 1, ("censo_2020", "duplicados"): 1}
    assert got == {k: (wrong.get(k, 0), k not in wrong) for k in got} and wrong.keys() <= got.keys() and len(got) == 7 + 4 + 5


def test_quarantine_summary_gives_the_reasons(raw):
    from sondeo.plans.ingest import CleanSurvey

    got = {tuple(r) for r in validation.quarantine_summary(CleanSurvey(raw)).collect()}
    assert {r for r in got if r[0] in ("viviendas", "hogares", "censo_2020")} == {
        ("viviendas", 2018, "requerido_nulo", 1), ("viviendas", 2018, "clave_repetida", 2), ("hogares", 2018, "sin_padre", 2),
        ("hogares", 2024, "sin_padre", 1), ("censo_2020", None, "requerido_nulo", 1)}


def test_census_audit_and_preview(spark):
    census = spark.createDataFrame([(str(i), i) for i in range(9)], " ID_VIV string, Edad int".strip())
    with pytest.warns(UserWarning, match="ingtrmen"):
        audit = {r.columna: (r.posicion, r.presente) for r in validation.census_column_audit(spark, census).collect()}
    assert len(audit) == 12 and {c for c, (_, there) in audit.items() if there} == {"id_viv", "edad"}
    assert audit["id_viv"][0] == 1 and audit["sittra"][0] == 12
    rows = validation.census_preview(census).collect()
    assert len(rows) == 5 and list(rows[0].asDict()) == CENSO.fieldNames()
    assert all(r.id_viv == str(r.edad) and r.factor is None for r in rows)


def test_earner_context_drops_earners_without_person_or_household(spark):
    key = "folioviv string, foliohog string, numren string, anio int"
    earned = spark.createDataFrame([(f, "1", "01", 2018, 7.0) for f in "abc"], f"{key}, ingreso_salarial double")
    persons = spark.createDataFrame([(f, "1", "01", 2018, 20, 3, "Asiste") for f in "abd"], f"{key}, edad int, escolaridad_num int, asistencia_escolar string")
    homes = spark.createDataFrame([("a", "1", 2018, "09"), ("b", "1", 2024, "09"), ("c", "1", 2018, "09")], "folioviv string, foliohog string, anio int, entidad string")
    assert [tuple(r) for r in income.earner_context(earned, persons, homes).collect()] == [("a", "1", "01", 2018, 20, 3, "Asiste", "09", 7.0)]


def test_schooling_of_head_and_spouse(spark):
    rows = [("a", 101, 2), ("a", 101, 4), ("a", 201, None), ("a", 301, 5), ("b", 301, 1), ("c", 201, 3)]
    persons = spark.createDataFrame([(f, "1", 2018, p, e) for f, p, e in rows], "folioviv string, foliohog string, anio int, parentesco int, escolaridad_num int")
    assert {r.folioviv: (r.escolaridad_jefe, r.escolaridad_conyuge) for r in households.head_spouse_schooling(persons).collect()} == {
        "a": (4, None), "b": (None, None), "c": (None, 3)}


def _frame(spark):
    """Made-up rows of two cohorts; each of the last ones lacks one model column."""
    columns = [*sampling.SHARED_MODEL_COLUMNS, "ratio_ems_ent", "ratio_superior_ent", "pct_prepa_o_mas", "pct_lic_o_mas"]
    text = {"region": "Sur", "upm": "u"}
    full = {c: text.get(c, 1.0) for c in columns} | {"ratio_ems_ent": 15.0, "ratio_superior_ent": 18.0, "pct_prepa_o_mas": 0.15, "pct_lic_o_mas": 0.18}
    rows = [full | {"edad": 16.0}, full | {"edad": 20.0}, full | {"edad": 17.0, "ratio_superior_ent": None}, full | {"edad": 20.0, "pct_lic_o_mas": None}]
    rows += [full | {"edad": 16.0, c: None} for c in sampling.SHARED_MODEL_COLUMNS if c != "edad"]
    df = spark.createDataFrame([(f"{i}", "1", "01", 2018, 301, 5.0, 5, *(r[c] for c in columns)) for i, r in enumerate(rows)],
                               f"folioviv string, foliohog string, numren string, anio int, parentesco int, {sampling.INCOME} double, {sampling.MINUTES} int, "
                               + ", ".join(f"{c} {'string' if c in text else 'double'}" for c in columns))
    return df.withColumn("edad", F.col("edad").cast("int"))


def test_model_sample_keeps_complete_rows(spark):
    bounds = sampling.cohorts_table(spark).select("*", *[F.lit(x).alias(c) for c, x in zip(sampling.QUANTILE_COLUMNS, (1.0, 9.0, 1.0, 9.0))])
    got = {r.folioviv: (r.edad_min, r.ratio_nivel, r.pct_nivel) for r in sampling.model_sample(_frame(spark), bounds).collect()}
    assert got == {"0": (15, 15.0, 0.15), "1": (18, 18.0, 0.18), "2": (15, 15.0, 0.15)}
    plain = sampling.model_sample(_frame(spark), bounds, supply=False)
    assert plain.count() == 4 and not set(sampling.SUPPLY_COLUMNS) & set(plain.columns)


def test_design_values(spark):
    numeric = models.presets.MODEL_NUMERIC_TERMS
    rows = [("a", 2018, 15, 1, "Sur", *map(float, range(12))), ("b", 2018, 15, 3, "Norte", *map(float, range(12))), ("c", 2024, 18, 2, "Sur", *map(float, range(12)))]
    sample = spark.createDataFrame([(f, "1", "01", y, a, {15: 17, 18: 24}[a], e, r, *x) for f, y, a, e, r, *x in rows],
                                   "folioviv string, foliohog string, numren string, anio int, edad_min int, edad_max int, escolaridad_padres int, region string, "
                                   + ", ".join(f"{t} double" for t in numeric))
    got: dict = {}
    for r in models.design_matrix(sample).collect():
        got.setdefault(r.folioviv, {})[r.termino] = r.valor
    plain = {"Intercept": 1.0} | {t: float(i) for i, t in enumerate(numeric)}
    assert got == {"a": plain | {"escolaridad_padres[3]": 0.0, "region[Sur]": 1.0}, "b": plain | {"escolaridad_padres[3]": 1.0, "region[Sur]": 0.0}, "c": plain}


def test_fit_statistics_of_a_closed_form_model(spark):
    from sondeo.operators.probit import ProbitModels

    # Weighted shares of 1/4 and 3/5 are fitted exactly, so every statistic follows by hand.
    rows = [(0.0, 1, 1.0, "a"), (0.0, 0, 3.0, "b"), (1.0, 1, 3.0, "a"), (1.0, 0, 2.0, "c")]
    df = spark.createDataFrame([(2018, 15, 17, *r) for r in rows], "anio int, edad_min int, edad_max int, v double, y int, w double, cl string")
    fits = ProbitModels(df.withColumn("x", F.array(F.lit(1.0), "v")), models.GROUP, {(2018, 15, 17): ["Intercept", "v"]}, response="y", weight="w", cluster="cl").fit()
    r = models.fit_statistics(spark, fits).first()
    ll = math.log(1 / 4) + 3 * math.log(3 / 4) + 3 * math.log(3 / 5) + 2 * math.log(2 / 5)
    null = 4 * math.log(4 / 9) + 5 * math.log(5 / 9)
    assert (r.filas, r.clusters, r.terminos, r.gl_residual) == (4, 3, 2, 7.0)
    assert (r.loglik, r.loglik_nulo, r.devianza, r.chi2_pearson, r.pseudo_r2) == pytest.approx((ll, null, -2 * ll, 9.0, 1 - math.exp((null - ll) / 2)))
