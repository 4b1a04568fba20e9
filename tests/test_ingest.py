"""Loaders: key normalisation, repeats, conflicting keys and missing parents."""

from __future__ import annotations

from pyspark.sql import functions as F

from sondeo.plans.ingest import CleanSurvey, load
from sondeo.schemas import HOGARES, VIVIENDAS
from sondeo.sources.tables import RawTables


def _viv(spark, rows):
    return spark.createDataFrame(rows, VIVIENDAS)


def test_dwelling_keys_repeats_and_conflicts(spark):
    rows = [
        ("100013601.0", 2018, "1001", None, "4", "1", "u1", 10.0),   # lost zero, '.0' tail
        ("100013601", 2018, "1001", None, "4", "1", "u1", 10.0),     # same row once normalised
        ("0200000001", 2024, "02005", "2", " 1 ", " ", "u2", 5.0),   # unpadded state, blank stratum
        ("0300000001", 2024, "03001", None, "1", "1", "u3", 1.0),    # conflicting copies of a key
        ("0300000001", 2024, "03001", None, "1", "1", "u3", 2.0),
        (None, 2024, "04001", None, "1", "1", "u4", 1.0),            # missing key
    ]
    loaded = load("viviendas", _viv(spark, rows))
    clean = {r.folioviv: r for r in loaded.clean.collect()}
    assert set(clean) == {"0100013601", "0200000001"}
    assert clean["0100013601"].ubica_geo == "01001" and clean["0100013601"].entidad == "01"
    assert clean["0200000001"].entidad == "02" and clean["0200000001"].est_dis is None
    assert clean["0200000001"].tam_loc == "1"
    reasons = sorted(r.motivo for r in loaded.quarantine.collect())
    assert reasons == ["clave_repetida", "clave_repetida", "requerido_nulo"]


def test_household_without_dwelling_is_quarantined(spark):
    viv = load("viviendas", _viv(spark, [("0100000001", 2018, "01001", None, "1", "1", "u", 1.0)])).clean
    hh = spark.createDataFrame([("100000001", "1.0", 2018, 1.0, 3, "01", 1.0, 2),
                                ("0100000001", "1", 2024, 1.0, 3, "01", 1.0, 2)], HOGARES)
    loaded = load("hogares", hh, viv)
    assert [(r.folioviv, r.foliohog, r.anio) for r in loaded.clean.collect()] == [("0100000001", "1", 2018)]
    assert [r.motivo for r in loaded.quarantine.collect()] == ["sin_padre"]


def test_odd_tables_load_without_losing_rows(spark, odd):
    raw = RawTables(spark, odd)
    clean = CleanSurvey(raw)
    for name in ("viviendas", "hogares", "poblacion", "ingresos", "gastos_persona", "gastos_hogar", "censo_2020"):
        loaded = clean.loaded(name)
        kept, rejected = loaded.clean.count(), loaded.quarantine.count()
        read = raw[name].count()
        if name in ("ingresos", "gastos_persona", "gastos_hogar"):
            assert kept + rejected == read
        else:
            # Exact repeats collapse into one row before the checks.
            assert kept + rejected <= read
        assert loaded.clean.where(F.col(loaded.clean.columns[0]).isNull()).count() == 0


def test_text_input_is_parsed_like_typed_input(spark):
    # Values as a CSV reader delivers them: everything is text.
    rows = [("0100000001", "1.0", " 2", "2018", "301", "16.0", " ", "1.0", "3", "x")]
    df = spark.createDataFrame(rows, "folioviv string, foliohog string, numren string, anio string, "
                                     "parentesco string, edad string, sexo string, tiene_b string, "
                                     "disc_oir string, otorg_b string")
    hh = spark.createDataFrame([("0100000001", "1", 2018)], "folioviv string, foliohog string, anio int")
    out = load("poblacion", df, hh).clean.first()
    assert (out.foliohog, out.numren, out.anio) == ("1", "02", 2018)
    assert (out.parentesco, out.edad, out.sexo, out.tiene_b) == (301, 16, None, 1)
    assert (out.disc_oir, out.otorg_b, out.disc1) == ("3", "x", None)
