"""The decomposition of the attendance change, and the whole analysis without school supply."""

from __future__ import annotations

import random
import tempfile
from statistics import NormalDist

import numpy as np
import pytest

from sondeo import presets
from sondeo.operators.probit import ProbitFit
from sondeo.plans import models, sampling
from sondeo.plans.load import Warehouse

NUMERIC = [t for t in presets.MODEL_NUMERIC_TERMS if t not in sampling.SUPPLY_COLUMNS]


def _sample(spark, bands=((15, 17),), waves=presets.WAVES):
    """Made-up model rows whose outcome depends on hours and region; 2024 has a region that 2018 lacks."""
    rnd, rows = random.Random(9), []
    for wave in waves:
        for a, z in bands:
            for i in range(400):
                row = {t: rnd.gauss(0, 1) for t in NUMERIC} | {"internet": rnd.randint(0, 1)}
                region = rnd.choice(["Centro", "Norte"] + (["Sur"] if wave == 2024 else []))
                score = 0.3 - 0.6 * row["horas_no_estudio"] + 0.4 * (region == "Norte") + 0.2 * (wave == 2024)
                rows.append((f"{i}", "1", "01", wave, a, z, int(rnd.gauss(0, 1) < score), rnd.choice([1, 2]), region, rnd.uniform(1, 3), f"u{i % 40}",
                             *(float(row[t]) for t in NUMERIC)))
    return spark.createDataFrame(rows, "folioviv string, foliohog string, numren string, anio int, edad_min int, edad_max int, asis_esc_bin int, "
                                       "escolaridad_padres int, region string, factor double, upm string, " + ", ".join(f"{t} double" for t in NUMERIC))


def test_decomposition_follows_from_the_coefficients(spark):
    sample = _sample(spark)
    with pytest.warns(UserWarning, match="ages 18 to 24"):
        got = models.change_decomposition(sample).collect()
    coef: dict = {}
    for r in models.coefficients(spark, models.fit_cohorts(sample)).collect():
        coef.setdefault(r.anio, {})[r.termino] = r.coef
    assert "region[Sur]" in coef[2024] and "region[Sur]" not in coef[2018]

    def mean(value, wave):
        rows = [r for r in sample.collect() if r.anio == wave]
        return sum(r.factor * value(r) for r in rows) / sum(r.factor for r in rows)

    def predicted(wave):
        b = coef[wave]
        return lambda r: NormalDist().cdf(b["Intercept"] + sum(b[t] * r[t] for t in NUMERIC) + b.get(f"region[{r.region}]", 0.0)
                                          + b.get(f"escolaridad_padres[{r.escolaridad_padres}]", 0.0))

    seen = [mean(lambda r: r.asis_esc_bin, w) for w in (2018, 2024)]
    own, other = [mean(predicted(w), w) for w in (2018, 2024)], mean(predicted(2018), 2024)
    want = (15, 17, *seen, *own, other, other - own[0], own[1] - other)
    assert [tuple(r) for r in got] == [pytest.approx(want, abs=1e-9)]


def test_a_filter_does_not_multiply_the_score(spark):
    """A plan that repeats the score in each step of the normal distribution takes longer to make than to run."""
    cohort, levels = (2024, 15, 17), {"escolaridad_padres": [1, 2], "region": ["Centro", "Norte"]}
    sample = _sample(spark, waves=(2024,))
    fit = ProbitFit(cohort, [], np.full(len(models.cohort_terms(levels, models.numeric_terms(sample))), 0.1))
    rows = models.with_probability(sample, "p", {cohort: fit}, {cohort: levels}, {cohort: cohort}).where("p IS NOT NULL")
    plan = rows.agg({"p": "avg"})._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("horas_no_estudio") < 10
    assert rows.count() == 400


def test_forecasts_against_all_pairs(spark):
    from pyspark.sql import functions as F

    sample = _sample(spark).withColumn("factor", F.round("factor"))
    with pytest.warns(UserWarning, match="ages 18 to 24"):
        got = models.forecast_check(sample).collect()
    levels = models.factor_levels(sample)
    fits = models.fit_cohorts(sample, levels)
    late = (2024, 15, 17)
    want = [15, 17, 400]
    for source in ((2018, 15, 17), late):
        rows = models.with_probability(sample, "p", fits, levels, {late: source}).where("p IS NOT NULL").collect()
        yes, no = ([r for r in rows if r.asis_esc_bin == k] for k in (1, 0))
        right = sum(a.factor * b.factor * (1.0 if a.p > b.p else 0.5 if a.p == b.p else 0.0) for a in yes for b in no)
        weights = [sum(r.factor for r in part) for part in (yes, no)]
        want += [right / (weights[0] * weights[1]), sum(r.factor * (r.p - r.asis_esc_bin) ** 2 for r in rows) / sum(weights)]
    assert [tuple(r) for r in got] == [(15, 17, 400, *(pytest.approx(w) for w in want[3:]))]
    assert got[0].auc_2018 > 0.6


def test_no_band_with_both_fits(spark):
    with pytest.warns(UserWarning):
        assert models.change_decomposition(_sample(spark, waves=(2018,))).count() == 0
