"""Stored loads: a wave reload replaces only its wave and is idempotent."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from sondeo.plans import load as stored
from sondeo.schemas import VIVIENDAS
from sondeo.sources.tables import RawTables


def test_reload_replaces_one_wave_and_repeats_cleanly(spark, sf0001):
    raw = RawTables(spark, sf0001)
    wh = stored.Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    assert stored.load_all(raw, wh) == {}
    before = {r.anio: r.n for r in wh.clean("poblacion").groupBy("anio").agg(F.count("*").alias("n")).collect()}
    # Rows appended twice into the 2024 partition, as a stopped attempt would leave them.
    wh.clean("poblacion").where(F.col("anio") == 2024).write.mode("append").partitionBy("anio") \
        .parquet(wh.clean_path("poblacion"))
    for _ in range(2):
        assert stored.reload_waves(raw, wh, (2024,)) == {}
        after = {r.anio: r.n for r in wh.clean("poblacion").groupBy("anio").agg(F.count("*").alias("n")).collect()}
        assert after == before


def test_reload_clears_a_wave_that_became_empty(spark, sf0001):
    raw = RawTables(spark, sf0001)
    wh = stored.Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    stored.load_all(raw, wh, tables=("viviendas",))
    emptied = {"viviendas": raw["viviendas"].where(F.col("anio") != 2024)}
    stored.load_all(emptied, wh, waves=(2024,), tables=("viviendas",))
    assert wh.clean("viviendas").where(F.col("anio") == 2024).count() == 0
    assert wh.clean("viviendas").where(F.col("anio") == 2018).count() > 0


def _dwellings(spark, rows):
    full = [tuple(r.get(f.name) for f in VIVIENDAS.fields) for r in rows]
    return spark.createDataFrame(full, VIVIENDAS)


def _dwelling(i, wave, factor=1.0):
    return {"folioviv": f"{i:010d}", "anio": wave, "ubica_geo": "09001", "entidad": "09", "tam_loc": "1",
            "est_dis": "1", "upm": "1", "factor": factor}


def test_delivery_without_rejects_replaces_old_quarantine(spark):
    wh = stored.Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    conflict = [_dwelling(1, 2018, 1.0), _dwelling(1, 2018, 2.0), _dwelling(2, 2018), _dwelling(3, 2030)]
    assert stored.load_all({"viviendas": _dwellings(spark, conflict)}, wh, tables=("viviendas",)) == {}
    assert wh.quarantine("viviendas").count() == 2
    assert {r.anio for r in wh.clean("viviendas").select("anio").collect()} == {2018, 2030}
    corrected = {"viviendas": _dwellings(spark, [_dwelling(1, 2018), _dwelling(2, 2018)])}
    assert stored.load_all(corrected, wh, tables=("viviendas",)) == {}
    report = {r.anio: (r.leidas, r.cargadas, r.rechazadas) for r in stored.load_report(wh, ("viviendas",)).collect()}
    assert report == {2018: (2, 2, 0)}
    assert wh.clean("viviendas").where("anio = 2030").count() == 1


def test_failed_parent_stops_children_and_refresh(spark, sf0001):
    whole = RawTables(spark, sf0001)
    raw = {t: whole[t] for t in stored.LOAD_ORDER if t != "hogares"}
    wh = stored.Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    errors = stored.load_all(raw, wh, tables=("viviendas", "hogares", "poblacion"))
    assert set(errors) == {"hogares", "poblacion"}
    with pytest.raises(RuntimeError):
        stored.full_refresh(raw, wh)


def test_census_without_a_required_column_is_refused(spark, sf0001):
    wh = stored.Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    raw = {"censo_2020": RawTables(spark, sf0001)["censo_2020"].drop("ingtrmen")}
    assert "ingtrmen" in stored.load_all(raw, wh, tables=("censo_2020",))["censo_2020"]
