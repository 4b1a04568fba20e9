"""Census indicators: hand cases, and NTILE against a window."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from sondeo.plans import census
from sondeo.plans.ingest import load
from sondeo.schemas import CENSO

COLS = [f.name for f in CENSO.fields]


def _census(spark, rows):
    """Raw census rows from dicts; unspecified columns are NULL."""
    full = [tuple(r.get(c) for c in COLS) for r in rows]
    return spark.createDataFrame(full, CENSO)


def _row(i, **kw):
    base = {"id_viv": f"{i:04d}", "id_persona": f"{i:04d}01", "ent": "09", "cobertura": 1}
    base.update(kw)
    return base


def test_youth_income_weighted_mean(spark):
    rows = [_row(1, edad=20, asisten=3, ingtrmen=100.0, factor=1.0),
            _row(2, edad=20, asisten=3, ingtrmen=200.0, factor=3.0),
            _row(3, edad=20, asisten=3, ingtrmen=999999.0, factor=5.0),
            _row(4, edad=20, asisten=3, ingtrmen=0.0, factor=2.0),
            _row(5, edad=20, asisten=3, ingtrmen=150.0, factor=7.0, cobertura=3)]
    out = census.youth_income(_census(spark, rows)).collect()
    assert [(r.entidad, r.ingreso_juv_media) for r in out] == [("09", 175.0)]


def test_unemployment_rate(spark):
    rows = [_row(1, edad=30, conact=10, factor=6.0), _row(2, edad=30, conact=30, factor=2.0),
            _row(3, edad=30, conact=11, factor=5.0), _row(4, edad=30, conact=50, factor=9.0)]
    assert census.unemployment_rate(_census(spark, rows)).first().tasa_desempleo_ent == 0.25


def test_own_account_rate_and_only_code_nine(spark):
    rows = [_row(1, conact=10, sittra=5, factor=1.0), _row(2, conact=10, sittra=1, factor=3.0),
            _row(3, conact=10, sittra=9, factor=7.0), _row(4, conact=10, sittra=None, factor=2.0),
            _row(5, ent="10", conact=10, sittra=9, factor=1.0)]
    got = {r.entidad: r.tasa_cuenta_propia_ent for r in census.own_account_rate(_census(spark, rows)).collect()}
    assert got == {"09": 0.25, "10": None}


def test_missing_state_is_00_and_repeats_count_once(spark):
    r = _row(1, ent=None, edad=20, asisten=3, ingtrmen=100.0, factor=1.0)
    clean = load("censo_2020", _census(spark, [r, r])).clean
    out = census.youth_income(clean).collect()
    assert [(x.entidad, x.ingreso_juv_media) for x in out] == [("00", 100.0)]


def test_conflicting_census_keys_are_quarantined(spark):
    a = _row(1, edad=20, factor=1.0)
    b = _row(1, edad=21, factor=1.0)
    loaded = load("censo_2020", _census(spark, [a, b, _row(2, edad=30)]))
    assert loaded.clean.count() == 1
    assert sorted(r.motivo for r in loaded.quarantine.collect()) == ["clave_repetida"] * 2


def test_lower_half_mean_is_not_a_median(spark):
    rows = [_row(i, edad=20, asisten=3, ingtrmen=float(i), factor=1.0) for i in range(1, 131)]
    out = census.youth_lower_half_mean(_census(spark, rows)).first()
    assert out.ingreso_juv_mediana == pytest.approx(40.5)


def test_ntile_matches_window_function(spark, sf001):
    raw = spark.read.parquet(os.path.join(sf001, "censo_2020.parquet"))
    clean = load("censo_2020", raw).clean
    got = census.youth_income_ntile(clean)
    w = Window.partitionBy("entidad").orderBy("ingtrmen", "id_viv", "id_persona")
    ref = (census.covered(clean).where(census.is_youth_earner())
           .select("id_viv", "id_persona", "entidad", "ingtrmen", F.ntile(100).over(w).alias("pct")))
    assert got.count() == ref.count()
    assert got.exceptAll(ref).count() == 0


def test_graduate_income_needs_a_finished_degree_or_more(spark):
    base = {"edad": 30, "factor": 1.0}
    rows = [_row(1, nivacad=11, escolari=4, ingtrmen=100.0, **base), _row(2, nivacad=11, escolari=3, ingtrmen=900.0, **base),
            _row(3, nivacad=12, escolari=1, ingtrmen=300.0, **base), _row(4, nivacad=12, ingtrmen=999999.0, **base),
            _row(5, nivacad=13, ingtrmen=500.0, edad=66, factor=1.0)]
    assert [tuple(r) for r in census.graduate_income(_census(spark, rows)).collect()] == [("09", 200.0)]


def test_state_income_keeps_zero_and_drops_outliers(spark):
    rows = [_row(1, ingtrmen=0.0, factor=1.0), _row(2, ingtrmen=200000.0, factor=1.0),
            _row(3, ingtrmen=200001.0, factor=1.0), _row(4, ingtrmen=None, factor=1.0), _row(5, ingtrmen=5.0, factor=None)]
    assert [tuple(r) for r in census.state_income(_census(spark, rows)).collect()] == [("09", 100000.0)]


def test_education_shares_thresholds(spark):
    levels = [(2, 6), (3, 3), (3, 2), (4, 3), (8, 0), (11, 1), (99, 1), (5, 99)]
    rows = [_row(i, edad=20, nivacad=n, escolari=e, factor=1.0) for i, (n, e) in enumerate(levels)]
    rows.append(_row(90, edad=14, nivacad=2, escolari=1, factor=1.0))
    got = tuple(census.education_shares(_census(spark, rows)).first())
    assert got == ("09", pytest.approx(2 / 6), pytest.approx(3 / 6), pytest.approx(1 / 6))
