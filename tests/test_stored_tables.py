"""Stored clean tables: reuse while files stay the same, reload of what changed, and switching at once."""

from __future__ import annotations

import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from sondeo.plans import load
from sondeo.schemas import SPECS
from sondeo.session import METHOD_CONF
from sondeo.sources.tables import RAW_TABLES, RawTables, table_path
from sondeo.sources.versions import VersionedTable


@pytest.fixture
def delivery(sf0001) -> str:
    """A copy of the smallest delivery that a test may change."""
    folder = tempfile.mkdtemp(prefix="delivery-")
    for name in RAW_TABLES:
        source = table_path(sf0001, name)
        (shutil.copytree if os.path.isdir(source) else shutil.copy)(source, table_path(folder, name))
    return folder


def _warehouse(spark) -> load.Warehouse:
    return load.Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))


def _replace(df, path: str) -> None:
    """Write ``df`` in the place of the file it was read from."""
    rows = df.sparkSession.createDataFrame(df.collect(), df.schema)
    os.chmod(path, 0o644)
    os.remove(path)
    rows.write.parquet(path)


def test_second_job_reads_what_the_first_stored(spark, delivery):
    wh = _warehouse(spark)
    first = load.StoredSurvey(RawTables(spark, delivery), wh)
    assert first.ready("hogares") and first["hogares"].count() > 0
    second = load.StoredSurvey(RawTables(spark, delivery), wh)
    assert not second.ready("hogares")
    plan = second["hogares"]._jdf.queryExecution().executedPlan().toString()
    assert "datos-" in plan and "hogares.parquet" not in plan


def test_changed_wave_is_loaded_again_with_its_children(spark, delivery):
    wh = _warehouse(spark)
    load.StoredSurvey(RawTables(spark, delivery), wh)["hogares"]
    before = {t: wh.waves(t) for t in ("viviendas", "hogares")}
    path = table_path(delivery, "viviendas")
    raw = spark.read.parquet(path)
    _replace(raw.withColumn("factor", F.when(F.col("anio") == 2024, F.col("factor") + 1).otherwise(F.col("factor"))), path)
    survey = load.StoredSurvey(RawTables(spark, delivery), wh)
    got = survey["hogares"]
    for table, waves in before.items():
        now = wh.waves(table)
        assert {k for k in waves if now[k]["carpeta"] != waves[k]["carpeta"]} == {"2024"}
    whole = _warehouse(spark)
    load.load_all(RawTables(spark, delivery), whole, tables=("viviendas", "hogares"))
    for table in ("viviendas", "hogares"):
        assert sorted(map(str, wh.clean(table).collect())) == sorted(map(str, whole.clean(table).collect()))
    assert got.count() == whole.clean("hogares").count()


def test_a_stopped_load_leaves_the_old_table(spark, delivery, monkeypatch):
    wh, raw = _warehouse(spark), RawTables(spark, delivery)
    load.load_all(raw, wh, tables=("viviendas",))
    before = sorted(map(str, wh.clean("viviendas").collect()))

    def stop(*_):
        raise KeyboardInterrupt

    monkeypatch.setattr(VersionedTable, "publish", stop)
    with pytest.raises(KeyboardInterrupt):
        load.load_all({"viviendas": raw["viviendas"].limit(3)}, wh, tables=("viviendas",))
    assert sorted(map(str, wh.clean("viviendas").collect())) == before


def test_report_counts_match_the_stored_rows(spark, odd):
    wh, tables = _warehouse(spark), ("viviendas", "hogares", "censo_2020")
    raw = RawTables(spark, odd)
    assert load.load_all(raw, wh, tables=tables) == {}
    report = {(r.tabla, r.anio): (r.leidas, r.cargadas, r.rechazadas) for r in load.load_report(wh, tables).collect()}
    want = {}
    for name in tables:
        for i, df in enumerate((raw[name], wh.clean(name), wh.quarantine(name))):
            for r in df.groupBy((F.col("anio") if SPECS[name].wave else F.lit(None)).alias("anio")).count().collect():
                want.setdefault((name, r["anio"]), [0, 0, 0])[i] = r["count"]
    assert report == {k: tuple(v) for k, v in want.items()}


def test_writers_publish_one_after_the_other(spark):
    path = tempfile.mkdtemp(prefix="versions-")
    one, other = VersionedTable(spark, path), VersionedTable(spark, path)
    assert one.current() == {}
    one.publish(lambda now: now | {"a": 1})
    other.publish(lambda now: now | {"b": 2})
    assert one.current() == other.current() == {"a": 1, "b": 2}


def test_refresh_rebuilds_only_what_changed(spark, delivery):
    wh = _warehouse(spark)
    path = table_path(delivery, "censo_2020")
    whole = spark.read.parquet(path)
    rows = spark.createDataFrame(whole.collect(), whole.schema)
    _replace(whole.where("NOT split(trim(id_persona), '[.]')[0] LIKE '%1'"), path)
    load.full_refresh(RawTables(spark, delivery), wh)
    wh.store_derived("state_indicators", wh.derived("state_indicators"))  # as a job on the same tables does
    assert not any(r.rehecha for r in load.refresh_changed(RawTables(spark, delivery), wh).collect())
    rows.write.mode("overwrite").parquet(path)
    report = {r.tabla: r for r in load.refresh_changed(RawTables(spark, delivery), wh).collect()}
    assert {t for t, r in report.items() if r.rehecha} == {"censo_2020", "state_indicators", "analytic_table"}
    assert len(report) == 14 and report["censo_2020"].filas == wh.clean("censo_2020").count()
    rows.repartition(3).write.mode("overwrite").parquet(path)  # the same rows in other files
    assert not any(r.rehecha for r in load.refresh_changed(RawTables(spark, delivery), wh).collect())


def test_wide_tables_get_code_that_the_jvm_compiles(spark):
    fresh, own = spark.newSession(), spark.newSession()
    own.conf.set(METHOD_CONF, "9000")
    for session in (fresh, own):
        load.Warehouse(session, "unused")
    assert (fresh.conf.get(METHOD_CONF), own.conf.get(METHOD_CONF)) == ("8000", "9000")
