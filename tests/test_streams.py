"""Streams that keep a keyed table current: same result as a batch job, writes no larger than the batch."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from sondeo.streaming import census_stream
from sondeo.plans.income import person_income
from sondeo.plans.ingest import load
from sondeo.schemas import CENSO, GASTOS_PERSONA, INGRESOS
from sondeo.streaming.batches import ChangeLog
from sondeo.streaming.census_stream import CensusStream
from sondeo.streaming.person_income_stream import PersonIncomeStream


def _files(folder: str) -> dict[str, int]:
    return {os.path.join(d, f): os.path.getsize(os.path.join(d, f)) for d, _, names in os.walk(folder) for f in names if f.endswith(".parquet")}


def _person(i: int, edad: int = 30) -> tuple:
    row = {f.name: None for f in CENSO.fields} | {"id_viv": f"{i // 3}", "id_persona": f"{i}", "edad": edad, "ent": "09"}
    return tuple(row[f.name] for f in CENSO.fields)


@pytest.mark.parametrize("merge_bytes", [0, 1 << 30])
def test_census_batches_match_one_load(spark, merge_bytes):
    base = tempfile.mkdtemp(prefix="census-stream-")
    arrivals = [[_person(i) for i in range(60)], [_person(3), _person(4, edad=99), _person(70)], [_person(4, edad=99), _person(5)], [(None,) * len(CENSO)]]
    for rows in arrivals:
        spark.createDataFrame(rows, CENSO).write.mode("append").parquet(f"{base}/in")
        job = CensusStream(spark, f"{base}/in", f"{base}/out", f"{base}/progress", merge_bytes=merge_bytes)
        job.run_available()
    whole = load("censo_2020", spark.createDataFrame(sum(arrivals, []), CENSO))
    for part in ("clean", "quarantine"):
        got, want = (sorted(map(str, getattr(x, part).collect())) for x in (job.loaded(), whole))
        assert got == want
    assert whole.quarantine.count() == 3


@pytest.mark.parametrize("merge_bytes", [0, 1 << 30])
def test_person_totals_match_one_run(spark, merge_bytes):
    base = tempfile.mkdtemp(prefix="income-stream-")
    key = ("0000000001", "1", "01", 2018)
    income = [[(*key, "P001", 10.0), ("0000000002", "1", "01", 2024, "P002", 5.0)], [(*key, "P003", 7.0), (*key, "P001", None)]]
    spending = [[(*key, "E1", 3.0), ("0000000003", "1", "01", 2018, "E1", 1.0)], [(*key, "E2", None), ("0000000002", "1", "01", 2024, "E1", 2.0)]]
    for new_income, new_spending in zip(income, spending):
        spark.createDataFrame(new_spending, GASTOS_PERSONA).write.mode("append").parquet(f"{base}/g")
        spark.createDataFrame(new_income, INGRESOS).write.mode("append").parquet(f"{base}/i")
        job = PersonIncomeStream(spark, f"{base}/i", f"{base}/g", f"{base}/out", f"{base}/progress", merge_bytes=merge_bytes)
        job.run_available()
    want = person_income(spark.createDataFrame(sum(income, []), INGRESOS), spark.createDataFrame(sum(spending, []), GASTOS_PERSONA))
    assert sorted(map(str, job.totals().collect())) == sorted(map(str, want.collect()))


def test_a_small_batch_writes_little(spark):
    path = tempfile.mkdtemp(prefix="log-")
    schema = spark.range(1).selectExpr("id AS k", "id AS v").schema
    log = ChangeLog(spark, path, schema, lambda rows: rows.groupBy("k").agg(F.max_by("v", "lote").alias("v"), F.max("lote").alias("lote")), merge_bytes=1 << 30)
    log.append(spark.range(200_000).selectExpr("id AS k", "id AS v"), 0)
    before = _files(path)
    log.append(spark.createDataFrame([(7, -1), (-5, 2)], schema), 1)
    after = _files(path)
    assert before.items() <= after.items()
    assert sum(after.values()) - sum(before.values()) < sum(before.values()) / 100
    log.append(spark.createDataFrame([(7, -1), (-5, 2)], schema), 1)  # the batch runs again after a stop
    assert log.rows().count() == 200_001 and log.rows().where("k = 7").first().v == -1


def test_merges_keep_the_newest_rows_and_grow_apart(spark):
    path = tempfile.mkdtemp(prefix="merges-")
    schema = spark.range(1).selectExpr("id AS k", "id AS v").schema
    log = ChangeLog(spark, path, schema, lambda rows: rows.groupBy("k").agg(F.max_by("v", "lote").alias("v"), F.max("lote").alias("lote")), merge_bytes=1)
    merges = []
    for batch in range(12):
        log.append(spark.range(batch, batch + 50).selectExpr("id AS k", f"{batch}L AS v").coalesce(1), batch)
        merges.append(log.merged.current()["lote"])
    assert merges[0] == 0 and len(set(merges)) < 8  # each merge waits for as many changes as were merged before
    assert {r.k: r.v for r in log.rows().collect()} == {k: min(k, 11) for k in range(61)}


def test_census_rows_that_occur_once_stay_where_they_are_read(spark):
    part = F.spark_partition_id()
    values = {"id_viv": F.lit("1"), "id_persona": F.col("id").cast("string"), "edad": part}
    rows = spark.range(0, 30, numPartitions=3).select(
        *[values.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in CENSO.fields], F.lit(0).cast("long").alias("lote"))
    settled = census_stream._distinct(rows)
    assert settled.where(F.col("edad") == part).count() == 30
    twice = census_stream._distinct(rows.unionByName(rows.withColumn("lote", F.lit(1).cast("long")).withColumn("edad", F.lit(7))).unionByName(
        rows.withColumn("lote", F.lit(2).cast("long")).withColumn("edad", F.lit(7))))
    assert twice.groupBy("lote").count().orderBy("lote").collect() == [(0, 30), (1, 30)]
