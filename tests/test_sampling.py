"""Cohort quantiles and trimming against brute force and hand cases."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from sondeo.operators.ranking import exact_quantiles, rank_within
from sondeo.plans import sampling


def _frame(spark, values, anio=2018, edad=16, parentesco=301):
    rows = [(f"{i:05d}", "1", "01", anio, edad, parentesco, float(v), int(v)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "folioviv string, foliohog string, numren string, anio int, "
                                       "edad int, parentesco int, "
                                       "ingreso_total_hogar_per_capita_sin_jovenes double, total_minutos int")


def test_bounds_and_strict_trimming(spark):
    frame = _frame(spark, range(1, 102))
    q = {r.anio * 100 + r.edad_min: r for r in sampling.cohort_quantiles(frame).collect()}
    first = q[2018 * 100 + 15]
    assert (first.ingreso_p01, first.ingreso_p99) == (2.0, 100.0)
    assert (first.minutos_p01, first.minutos_p99) == (2.0, 100.0)
    assert q[2024 * 100 + 18].ingreso_p01 is None
    assert sampling.trimmed_cohort_sample(frame).count() == 97
    sizes = {(r.anio, r.edad_min): r.personas for r in
             sampling.sample_sizes(sampling.trimmed_cohort_sample(frame)).collect()}
    assert sizes == {(2018, 15): 97, (2018, 18): 0, (2024, 15): 0, (2024, 18): 0}


def test_exact_quantiles_match_percentile(spark):
    df = spark.range(5000).select((F.col("id") % 3).alias("g"), F.col("id").alias("k"),
                                  F.when(F.col("id") % 11 == 0, None)
                                  .otherwise(F.floor(F.rand(3) * 50)).alias("v"))
    got = {r.g: (r.q0, r.q1) for r in exact_quantiles(df, ["g"], "v", ["k"], (0.01, 0.99)).collect()}
    ref = {r.g: tuple(r.p) for r in df.groupBy("g").agg(
        F.percentile("v", F.array(F.lit(0.01), F.lit(0.99))).alias("p")).collect()}
    for g in ref:
        assert got[g] == pytest.approx(ref[g], rel=1e-12)


def test_quantiles_with_ties_outliers_and_tiny_groups(spark):
    from sondeo.sources.sinks import stage

    rnd = random.Random(4)
    groups = {None: [rnd.gauss(0, 1) for _ in range(3000)], "one": [5.0], "two": [1.0, 3.0], "same": [2.5] * 4000,
              "zeros": [0.0] * 2000 + [float(i) for i in range(2000)], "wide": [10.0 ** rnd.randint(-300, 300) for _ in range(2500)],
              "empty": [None, None]}
    rows = [(g, i, v) for g, values in groups.items() for i, v in enumerate(values)]
    df = stage(spark.createDataFrame(rows, "g string, k int, v double").repartition(5), "quantile-test")
    qs = (0.0, 0.01, 0.5, 0.99, 1.0)
    got = {r.g: tuple(r)[1:] for r in exact_quantiles(df, ["g"], "v", ["k"], qs).collect()}
    want = {}
    for g, values in groups.items():
        ordered = sorted(v for v in values if v is not None)
        if ordered:
            at = [(len(ordered) - 1) * q for q in qs]
            want[g] = tuple(ordered[int(h)] + (h - int(h)) * (ordered[min(int(h) + 1, len(ordered) - 1)] - ordered[int(h)]) for h in at)
    assert got == want


def test_only_rows_near_a_quantile_are_ranked(spark, monkeypatch):
    from sondeo.operators import ranking

    ranked = []
    plain = ranking.rank_within
    monkeypatch.setattr(ranking, "rank_within", lambda df, *args: ranked.append(df.count()) or plain(df, *args))
    df = spark.range(200_000).select(F.lit(1).alias("g"), "id", (F.col("id") * 7919 % 200_003).alias("v"))
    ranking.exact_quantiles(df, ["g"], "v", ["id"], (0.01, 0.99)).collect()
    assert 0 < ranked[0] < 2_000


def test_ranks_are_dense_positions(spark):
    df = spark.range(1000).select((F.col("id") % 2).alias("g"), (F.col("id") * 7 % 13).alias("v"), "id")
    ranked = rank_within(df, ["g"], ["v", "id"], partitions=7)
    per = ranked.groupBy("g").agg(F.min("_rank"), F.max("_rank"), F.countDistinct("_rank"), F.max("_size"))
    for r in per.collect():
        assert tuple(r)[1:] == (0, 499, 500, 500)


def test_approx_quantile_is_order_statistic_for_small_cohorts(spark):
    values = [((i * 37) % 101) + 0.5 for i in range(101)]
    frame = _frame(spark, values)
    r = [x for x in sampling.cohort_quantiles_approx(frame).collect() if x.anio == 2018 and x.edad_min == 15][0]
    ordered = sorted(values)
    n = len(ordered)
    assert r.ingreso_p01 == ordered[math.ceil(0.01 * n) - 1]
    assert r.ingreso_p99 == ordered[math.ceil(0.99 * n) - 1]
