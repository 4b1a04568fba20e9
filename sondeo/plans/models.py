"""The four cohort probit models of school attendance.

Each cohort's design has an intercept, the numeric terms, and 0/1 dummies
for parental schooling and region. Dummy levels come from the cohort's own
model rows; the smallest schooling level and the alphabetically first
region are the baselines. Level lists are bounded by the code domains
(six schooling scores, six regions), so collecting them is cheap.
"""

from __future__ import annotations

import warnings

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sondeo import presets
from sondeo.functions.normal import normal_cdf
from sondeo.operators.probit import ProbitModels, marginal_effects, probability, two_sided_p
from sondeo.operators.ranking import running_totals
from sondeo.schemas import PK
from sondeo.sources.sinks import stage

GROUP = ["anio", "edad_min", "edad_max"]
FACTORS = presets.MODEL_FACTOR_TERMS

COEF_SCHEMA = ("anio int, edad_min int, edad_max int, termino string, coef double, error double, "
               "z double, p double, ic_inf double, ic_sup double")
EFFECT_SCHEMA = ("anio int, edad_min int, edad_max int, termino string, efecto double, "
                 "error double, z double, p double, ic_inf double, ic_sup double")
FIT_SCHEMA = ("anio int, edad_min int, edad_max int, filas bigint, clusters bigint, terminos int, "
              "gl_residual double, loglik double, loglik_nulo double, devianza double, "
              "chi2_pearson double, pseudo_r2 double, iteraciones int")


def factor_levels(sample: DataFrame) -> dict[tuple, dict[str, list]]:
    """Sorted levels of each factor term per cohort."""
    levels: dict[tuple, dict[str, list]] = {}
    for factor in FACTORS:
        rows = sample.select(*GROUP, F.col(factor).alias("_v")).distinct().collect()
        for r in rows:
            g = tuple(r[c] for c in GROUP)
            levels.setdefault(g, {f: [] for f in FACTORS})[factor].append(r["_v"])
    for d in levels.values():
        for f in d:
            d[f] = sorted(d[f])
    return levels


def numeric_terms(sample: DataFrame) -> tuple[str, ...]:
    """The numeric terms of the models; those without a column in the sample are left out."""
    return tuple(t for t in presets.MODEL_NUMERIC_TERMS if t in sample.columns)


def cohort_terms(levels: dict[str, list], numeric: tuple[str, ...] = presets.MODEL_NUMERIC_TERMS) -> list[tuple[str, Column]]:
    """(term name, value expression) for one cohort, baselines omitted.

    A level that is not among ``levels`` has 0 in every dummy, like the baseline.
    """
    terms = [("Intercept", F.lit(1.0))]
    terms += [(t, F.col(t).cast("double")) for t in numeric]
    for factor in FACTORS:
        for v in levels[factor][1:]:
            terms.append((f"{factor}[{v}]",
                          F.when(F.col(factor) == F.lit(v), F.lit(1.0)).otherwise(F.lit(0.0))))
    return terms


def _by_cohort(per_group: dict[tuple, Column]) -> Column:
    expr = None
    for g, e in per_group.items():
        cond = (F.col("anio") == g[0]) & (F.col("edad_min") == g[1])
        expr = F.when(cond, e) if expr is None else expr.when(cond, e)
    return expr


def design(sample: DataFrame, levels: dict | None = None):
    """Design rows (with array ``x``) and term names per cohort."""
    levels = factor_levels(sample) if levels is None else levels
    terms = {g: cohort_terms(lv, numeric_terms(sample)) for g, lv in levels.items()}
    width = max((len(t) for t in terms.values()), default=0)
    arrays = {g: F.array(*[e for _, e in t], *[F.lit(0.0)] * (width - len(t)))
              for g, t in terms.items()}
    names = {g: [n for n, _ in t] for g, t in terms.items()}
    if not terms:
        return sample.withColumn("x", F.array().cast("array<double>")), names
    return sample.withColumn("x", _by_cohort(arrays)), names


def design_matrix(sample: DataFrame) -> DataFrame:
    """One row per (person, term) with the term's value in that person's design."""
    levels = factor_levels(sample)
    per_group = {}
    for g, lv in levels.items():
        per_group[g] = F.array(*[F.struct(F.lit(n).alias("termino"), e.alias("valor"))
                                 for n, e in cohort_terms(lv, numeric_terms(sample))])
    if not per_group:
        return sample.sparkSession.createDataFrame(
            [], "folioviv string, foliohog string, numren string, anio int, edad_min int, "
                "termino string, valor double")
    return (sample.select(*PK, "edad_min", F.explode(_by_cohort(per_group)).alias("_t"))
            .select(*PK, "edad_min", "_t.termino", "_t.valor"))


def fit_cohorts(sample: DataFrame, levels: dict | None = None):
    """Fit every cohort's model; returns {cohort: ProbitFit}.

    With ``levels`` (from ``factor_levels``) the sample is taken as stored.
    """
    fixed = stage(sample, "model-sample") if levels is None else sample
    rows, names = design(fixed, levels)
    models = ProbitModels(rows, GROUP, names, response=presets.MODEL_RESPONSE,
                          weight=presets.MODEL_WEIGHT, cluster=presets.MODEL_CLUSTER)
    return models.fit()


def _interval(est: float, err: float):
    z = est / err if err > 0 else float("nan")
    p = two_sided_p(z) if err > 0 else float("nan")
    return z, p, est - presets.Z_95 * err, est + presets.Z_95 * err


def coefficients(spark: SparkSession, fits) -> DataFrame:
    rows = []
    for g, f in sorted(fits.items()):
        if not f.ok:
            continue
        for t, b, v in zip(f.terms, f.beta, f.cov.diagonal()):
            err = float(v) ** 0.5
            rows.append((*g, t, float(b), err, *_interval(float(b), err)))
    return spark.createDataFrame(rows, COEF_SCHEMA)


def fit_statistics(spark: SparkSession, fits) -> DataFrame:
    import math

    rows = []
    for g, f in sorted(fits.items()):
        if not f.ok:
            continue
        k = len(f.terms)
        ll, ll0 = f.loglik, f.loglik_null
        rows.append((*g, f.n, f.clusters, k, f.sum_w - k, ll, ll0, -2.0 * ll, f.pearson,
                     1.0 - math.exp(2.0 * (ll0 - ll) / f.n), f.iterations))
    return spark.createDataFrame(rows, FIT_SCHEMA)


def effects(spark: SparkSession, fits, weighted: bool = False) -> DataFrame:
    rows = []
    for g, f in sorted(fits.items()):
        if not f.ok:
            continue
        terms, eff, err = marginal_effects(f, weighted=weighted)
        for t, e, s in zip(terms, eff, err):
            rows.append((*g, t, float(e), float(s), *_interval(float(e), float(s))))
    return spark.createDataFrame(rows, EFFECT_SCHEMA)


def predicted_probabilities(sample: DataFrame) -> DataFrame:
    """Fitted attendance probability of each model row, from the coefficients of its cohort.

    Cohorts without a fit are absent; fitting warns about them.
    """
    fixed = stage(sample, "model-sample")
    rows, names = design(fixed)
    fits = ProbitModels(rows, GROUP, names, response=presets.MODEL_RESPONSE,
                        weight=presets.MODEL_WEIGHT, cluster=presets.MODEL_CLUSTER).fit()
    betas = {g: F.array(*[F.lit(float(b)) for b in f.beta]) for g, f in fits.items() if f.ok}
    beta = _by_cohort(betas) if betas else F.lit(None).cast("array<double>")
    score = F.aggregate(F.zip_with(F.slice("x", 1, F.size("_beta")), "_beta", lambda x, b: x * b),
                        F.lit(0.0), lambda s, v: s + v)
    return (rows.withColumn("_beta", beta).where(F.col("_beta").isNotNull())
            .withColumn("_score", score)
            .select(*PK, "edad_min", "edad_max", "region", "factor", "asis_esc_bin",
                    normal_cdf("_score").alias("probabilidad")))


def linear_score(fit, levels: dict[str, list], numeric: tuple[str, ...] = presets.MODEL_NUMERIC_TERMS) -> Column:
    """The score x'b of a model row under the coefficients of any cohort, also another than its own."""
    score = F.lit(0.0)
    for (_, value), beta in zip(cohort_terms(levels, numeric), fit.beta):
        score = score + value * F.lit(float(beta))
    return score


def with_probability(sample: DataFrame, name: str, fits, levels: dict, sources: dict[tuple, tuple]) -> DataFrame:
    """Add the fitted attendance probability of each row.

    sources tells whose coefficients the rows of a cohort take; the rows of
    other cohorts get NULL.
    """
    scores = {g: linear_score(fits[source], levels[source], numeric_terms(sample)) for g, source in sources.items()}
    if not scores:
        return sample.withColumn(name, F.lit(None).cast("double"))
    return sample.withColumn(name, probability(_by_cohort(scores)))


def _of_cohorts(sample: DataFrame, cohorts) -> DataFrame:
    """The rows of some cohorts. To filter by a probability instead would compute it twice."""
    return sample.where(F.coalesce(_by_cohort({g: F.lit(True) for g in cohorts}), F.lit(False)))


DECOMPOSITION_SCHEMA = ("edad_min int, edad_max int, observada_2018 double, observada_2024 double, predicha_2018 double, "
                        "predicha_2024 double, contrafactual double, composicion double, comportamiento double")


def change_decomposition(sample: DataFrame, waves: tuple[int, int] = presets.WAVES) -> DataFrame:
    """How much of the change in attendance between two waves comes from who the young people are.

    ``contrafactual`` is the attendance the later cohort would have if its
    members behaved like the earlier one: its rows under the earlier
    coefficients. The step from the earlier prediction to it is due to changed
    characteristics (``composicion``), the rest to changed behaviour
    (``comportamiento``). All means are weighted. An age band without a fit in
    both waves is left out with a warning.
    """
    fixed = stage(sample, "model-sample")
    levels = factor_levels(fixed)
    fits = fit_cohorts(fixed, levels)
    early, late = waves
    bands = []
    for band in sorted({(a, z) for _, a, z in presets.COHORTS}):
        if all((g := (w, *band)) in fits and fits[g].ok for w in waves):
            bands.append(band)
        else:
            warnings.warn(f"ages {band[0]} to {band[1]} lack a fitted model in {early} or {late}; left out", stacklevel=2)
    if not bands:
        return fixed.sparkSession.createDataFrame([], DECOMPOSITION_SCHEMA)

    weight = F.col(presets.MODEL_WEIGHT)

    def mean(value: Column, wave: int) -> Column:
        here = F.when(F.col("anio") == wave, weight)
        return F.sum(here * value) / F.nullif(F.sum(here), F.lit(0.0))

    sources = {(w, *b): (w, *b) for w in waves for b in bands}
    rows = with_probability(_of_cohorts(fixed, sources), "_own", fits, levels, sources)
    rows = with_probability(rows, "_early", fits, levels, {g: (early, *g[1:]) for g in sources})
    seen, own = F.col(presets.MODEL_RESPONSE), F.col("_own")
    means = rows.groupBy("edad_min", "edad_max").agg(
        mean(seen, early).alias("observada_2018"), mean(seen, late).alias("observada_2024"),
        mean(own, early).alias("predicha_2018"), mean(own, late).alias("predicha_2024"), mean(F.col("_early"), late).alias("contrafactual"))
    return means.select("*", (F.col("contrafactual") - F.col("predicha_2018")).alias("composicion"),
                        (F.col("predicha_2024") - F.col("contrafactual")).alias("comportamiento"))


FORECAST_SCHEMA = "edad_min int, edad_max int, filas bigint, auc_2018 double, brier_2018 double, auc_2024 double, brier_2024 double"


def forecast_check(sample: DataFrame, waves: tuple[int, int] = presets.WAVES) -> DataFrame:
    """How well the earlier wave's models foretell the later wave's attendance, next to the later models.

    auc is the weighted share of pairs of an attending and a non-attending row
    that the probability puts in the right order (ties count half), brier the
    weighted mean squared error. Pairs are counted from running totals over the
    sorted probabilities. An age band without an earlier fit is left out with a
    warning; without a later fit its later values are NULL.
    """
    fixed = stage(sample, "model-sample")
    levels, (early, late) = factor_levels(fixed), waves
    fits = fit_cohorts(fixed, levels)
    fitted = {g for g, f in fits.items() if f.ok}
    bands = []
    for band in sorted({(a, z) for _, a, z in presets.COHORTS}):
        if (early, *band) not in fitted:
            warnings.warn(f"ages {band[0]} to {band[1]} have no fitted model in {early}; left out", stacklevel=2)
        elif (late, *band) in levels:
            bands.append((late, *band))
    if not bands:
        return fixed.sparkSession.createDataFrame([], FORECAST_SCHEMA)
    rows = with_probability(_of_cohorts(fixed, bands), "p_2018", fits, levels, {g: (early, *g[1:]) for g in bands})
    rows = with_probability(rows, "p_2024", fits, levels, {g: g for g in bands if g in fitted})
    y, w = F.col(presets.MODEL_RESPONSE), F.col(presets.MODEL_WEIGHT)
    band = ["edad_min", "edad_max"]
    long = rows.select(*band, w.alias("w"), y.alias("y"), F.explode(F.map_from_arrays(F.lit(["2018", "2024"]), F.array("p_2018", "p_2024"))).alias("modelo", "p"))
    levels_of_p = long.where("p IS NOT NULL").groupBy(*band, "modelo", "p").agg(
        F.sum(F.col("w") * F.col("y")).alias("yes"), F.sum(F.col("w") * (1 - F.col("y"))).alias("no"),
        F.sum(F.col("w") * (F.col("p") - F.col("y")) ** 2).alias("error"))
    ranked = running_totals(levels_of_p, [*band, "modelo"], "p", ("yes", "no"))
    right = F.sum(F.col("yes") * (F.col("no_before") + F.col("no") / 2))
    pairs, total = F.first("yes_total") * F.first("no_total"), F.first("yes_total") + F.first("no_total")
    measured = ranked.groupBy(*band, "modelo").agg((right / F.nullif(pairs, F.lit(0.0))).alias("auc"), (F.sum("error") / F.nullif(total, F.lit(0.0))).alias("brier"))
    found = measured.groupBy(*band).agg(*[F.max(F.when(F.col("modelo") == m, F.col(c))).alias(f"{c}_{m}") for m in ("2018", "2024") for c in ("auc", "brier")])
    return rows.groupBy(*band).agg(F.count(F.lit(1)).alias("filas")).join(found, band)
