"""Skew: a key or group holding a large share of the rows is still handled exactly."""

from __future__ import annotations

from pyspark.sql import functions as F

from sondeo.operators.ranking import rank_within
from sondeo.plans.ingest import load
from sondeo.schemas import INGRESOS, POBLACION


def test_hot_key_conflicts_and_repeats(spark):
    # A third of the rows share one person key with two distinct versions.
    cols = [f.name for f in POBLACION.fields]
    base = {c: None for c in cols}
    rows = []
    for i in range(600):
        r = dict(base, folioviv="0100000001", foliohog="1", numren="01", anio=2018, edad=30 + (i % 2))
        rows.append(tuple(r[c] for c in cols))
    for i in range(1200):
        r = dict(base, folioviv=f"{i + 2:010d}", foliohog="1", numren="01", anio=2018, edad=20)
        rows.append(tuple(r[c] for c in cols))
        rows.append(tuple(r[c] for c in cols))  # exact repeat of each other person
    raw = spark.createDataFrame(rows, POBLACION).withColumn("tiene_b", F.col("tiene_b").cast("string"))
    loaded = load("poblacion", raw)
    assert loaded.clean.count() == 1200
    assert loaded.quarantine.count() == 2  # the two distinct versions of the hot key


def test_hot_person_income_lines_all_kept(spark):
    rows = [("0000000001", "1", "01", 2018, "P001", 1.0)] * 3000 + [
        (f"{i:010d}", "1", "01", 2018, "P001", 1.0) for i in range(2, 3002)]
    parents = spark.createDataFrame([(f"{i:010d}", "1", "01", 2018) for i in range(1, 3002)],
                                    "folioviv string, foliohog string, numren string, anio int")
    loaded = load("ingresos", spark.createDataFrame(rows, INGRESOS), parents)
    assert loaded.clean.count() == 6000 and loaded.quarantine.count() == 0


def test_big_group_is_ranked_across_partitions(spark):
    df = spark.range(30000).select(
        F.when(F.col("id") < 20000, F.lit("big")).otherwise(F.lit("small")).alias("g"),
        (F.col("id") % 7).alias("v"), F.col("id"))
    ranked = rank_within(df, ["g"], ["v", "id"], partitions=8)
    big = ranked.where(F.col("g") == "big")
    assert big.select(F.spark_partition_id().alias("p")).distinct().count() > 1
    stats = big.agg(F.min("_rank"), F.max("_rank"), F.countDistinct("_rank")).first()
    assert tuple(stats) == (0, 19999, 20000)
    ordered = big.orderBy("_rank").select("v", "id").collect()
    assert [tuple(r) for r in ordered] == sorted(tuple(r) for r in ordered)
