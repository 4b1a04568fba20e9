"""Plan shape: filters reach the scans, the census is scanned once, state tables are broadcast."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from sondeo import jobs
from sondeo.plans import analytic
from sondeo.plans.ingest import load


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_wave_filter_reaches_person_scan(spark, sf001):
    plan = _plan(jobs.attendance_rate_by_region(spark, sf001))
    person_scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "asis_esc" in line]
    assert person_scans
    assert all(re.search(r"PartitionFilters: \[[^]]*\(anio#\d+ = 2018\)", line) for line in person_scans)


def test_state_indicators_scan_census_once_without_joins(spark, sf001):
    plan = _plan(jobs.state_indicators(spark, sf001))
    assert len(re.findall(r"FileScan parquet", plan)) == 1
    assert "Join" not in plan


def test_state_tables_are_broadcast(spark, sf001):
    clean = jobs.clean_tables(spark, sf001)
    plan = _plan(analytic.analytic_table(analytic.derive(clean, clean["censo_2020"])))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_cleaning_moves_keys_but_no_whole_rows(spark):
    """Repeats and orphans are few; the other rows are checked where they are read."""
    dwellings = spark.range(50).select(F.format_string("%010d", "id").alias("folioviv"), F.lit(2018).alias("anio"), F.hex("id").alias("upm"))
    plan = _plan(load("viviendas", dwellings).clean)
    assert not [line for line in plan.splitlines() if "hashpartitioning" in line and "upm" in line]

    homes = dwellings.select("folioviv", F.lit("1").alias("foliohog"), "anio")
    lines = homes.where("folioviv > '0000000009'").withColumn("clave", F.lit("R001"))
    parents = spark.createDataFrame(homes.where("folioviv < '0000000040'").collect(), homes.schema)  # of unknown size, so not broadcast
    loaded = load("gastos_hogar", lines, parents)
    assert "hashpartitioning" not in _plan(loaded.clean)
    assert (loaded.clean.count(), loaded.quarantine.count()) == (30, 10)
