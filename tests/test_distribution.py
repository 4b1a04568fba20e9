"""Income deciles and household budgets against plain loops over made-up households."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from sondeo import presets
from sondeo.operators.ranking import running_totals
from sondeo.plans import distribution
from sondeo.schemas import GASTOS_HOGAR, HOGARES


def _homes(spark):
    rnd = random.Random(3)
    rows = [(f"{i}", "1", rnd.choice([2018, 2024]), rnd.choice([0.0, 500.0, 500.0, rnd.uniform(0, 9000), None]), rnd.choice([1.0, 2.5, 40.0, 0.0, None])) for i in range(300)]
    rows += [("x", "1", 2030, 0.0, 2.0), ("y", "1", 2031, 70.0, 3.0)]
    columns = HOGARES.fieldNames()
    full = [tuple(dict(zip(("folioviv", "foliohog", "anio", "ing_cor", "factor"), r)).get(c) for c in columns) for r in rows]
    return rows, spark.createDataFrame(full, HOGARES)


def _price(anio: int) -> float:
    return 100 / presets.PRICE_INDEX[anio] if anio in presets.PRICE_INDEX else 1.0


def _parts(rows) -> dict:
    """{wave: [(household, income, weight, {decile: weight in it})]}; equal incomes are split alike."""
    out = {}
    for wave in {r[2] for r in rows}:
        homes = sorted((r[3] * _price(wave), r[4], r[0]) for r in rows if r[2] == wave and r[3] is not None and (r[4] or 0) > 0)
        total, before = sum(w for _, w, _ in homes), 0.0
        for income in sorted({x for x, _, _ in homes}):
            here = [(h, w) for x, w, h in homes if x == income]
            level = sum(w for _, w in here)
            shares = {d + 1: max(0.0, min(before + level, total * (d + 1) / 10) - max(before, total * d / 10)) / level for d in range(10)}
            out.setdefault(wave, []).extend((h, income, w, {d: w * s for d, s in shares.items()}) for h, w in here)
            before += level
    return out


def test_deciles_and_gini(spark):
    rows, df = _homes(spark)
    got = {(r.anio, r.decil): tuple(r)[2:] for r in distribution.income_deciles(df).collect()}
    parts = _parts(rows)
    assert got.keys() == {(wave, d) for wave in parts for d in range(1, 11)}
    for wave, homes in parts.items():
        total, earned = sum(h[2] for h in homes), sum(h[1] * h[2] for h in homes)
        gini = sum(a[2] * b[2] * abs(a[1] - b[1]) for a in homes for b in homes) / (2 * total * earned) if earned else None
        for d in range(1, 11):
            size, sums = sum(h[3][d] for h in homes), sum(h[1] * h[3][d] for h in homes)
            assert got[wave, d][:2] == pytest.approx((size, sums / size))
            assert got[wave, d][2:] == ((pytest.approx(sums / earned), pytest.approx(gini, abs=1e-12)) if earned else (None, None))


def test_budget_counts_households_without_spending(spark):
    rows, homes = _homes(spark)
    rnd = random.Random(5)
    lines = [(r[0], "1", r[2], rnd.choice(["A1", "A2", "B1", None]), rnd.choice([None, 10.0, 99.0]), 7.0) for r in rows[:250] for _ in range(rnd.randint(0, 3))]
    lines += [("y", "1", 2031, "Z9", None, 5.0)]
    got = {(r.anio, r.decil, r.grupo): (r.gasto_medio, r.participacion) for r in distribution.household_budget(homes, spark.createDataFrame(lines, GASTOS_HOGAR)).collect()}
    want = {}
    for wave, members in _parts(rows).items():
        known = {h[0] for h in members}
        mine = [(h, (code or "")[:1] or None, (spent or 0.0) * _price(wave)) for h, _, w, code, spent, _ in lines if w == wave and h in known]
        for d in range(1, 11):
            size = sum(h[3][d] for h in members)
            means = {g: sum(m[3][d] * x for m in members for h, k, x in mine if h == m[0] and k == g) / size for g in {k for _, k, _ in mine}}
            for g, mean in means.items():
                want[wave, d, g] = (pytest.approx(mean, abs=1e-9), pytest.approx(mean / sum(means.values())) if sum(means.values()) else None)
    assert got == want


def test_running_totals_cross_partitions(spark):
    df = spark.range(5000).select(F.when(F.col("id") % 5 > 0, "big").alias("g"), F.col("id").alias("v"), (F.col("id") % 7).alias("w"))
    for r in running_totals(df, ["g"], "v", ("w",), partitions=9).where("v % 500 = 3 OR v = 0").collect():
        rows = [i for i in range(5000) if (i % 5 > 0) == (r.g is not None)]
        assert (r.w_before, r.w_total) == (sum(i % 7 for i in rows if i < r.v), sum(i % 7 for i in rows))
