"""Weighted probit regression with cluster-robust inference, fitted by Spark aggregations.

Several models (one per group, e.g. per cohort) are fitted together: each
Newton step is one pass over the stored design rows that returns, per
group, the score vector and the k x k information matrix (k is the number
of terms, about twenty). NumPy computes and multiplies the rows of a task
in blocks, and Spark adds up the products of the tasks. Only those small sums reach the driver, where
the k x k systems are solved; a large group or cluster costs no more than
a small one.

Model: P(y = 1) = Phi(eta), eta = x'beta, with frequency weights w. With
phi the normal density and lambda = (y - Phi) phi / (Phi (1 - Phi)):

* score                g = sum w lambda x
* observed information H = sum w lambda (lambda + eta) x x'
* expected information   sum w phi^2 / (Phi (1 - Phi)) x x'  (first steps)
* cluster scores       s_c = sum over cluster c of w lambda x
* covariance           V = G/(G-1) (N-1)/(N-k) H^-1 (sum_c s_c s_c') H^-1
* average marginal effect of term j: beta_j mean(phi), with delta-method
  covariance J V J', J_jk = mean(phi (1[j=k] - beta_j eta x_k)).
"""

from __future__ import annotations

import logging
import math
import warnings
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from sondeo.sources.sinks import stage

log = logging.getLogger(__name__)

# Floor for fitted tail probabilities, keeping logs and ratios finite.
PROB_FLOOR = 1e-300


@dataclass
class ProbitFit:
    """A fitted model of one group. Vectors follow ``terms``."""

    group: tuple
    terms: list[str]
    beta: np.ndarray
    cov: np.ndarray | None = None
    n: int = 0
    clusters: int = 0
    sum_w: float = 0.0
    sum_wy: float = 0.0
    loglik: float = float("nan")
    pearson: float = float("nan")
    iterations: int = 0
    converged: bool = False
    problems: list[str] = field(default_factory=list)
    mean_phi: float = float("nan")
    mean_phi_eta_x: np.ndarray | None = None
    wmean_phi: float = float("nan")
    wmean_phi_eta_x: np.ndarray | None = None

    @property
    def ok(self) -> bool:
        return self.converged and not self.problems and self.cov is not None

    @property
    def loglik_null(self) -> float:
        p = self.sum_wy / self.sum_w
        if p <= 0.0 or p >= 1.0:
            return 0.0
        return self.sum_wy * math.log(p) + (self.sum_w - self.sum_wy) * math.log(1.0 - p)


@dataclass
class _Rows:
    """Design rows of one group in a batch, with their fitted values at some coefficients."""

    x: np.ndarray
    y: np.ndarray
    w: np.ndarray
    eta: np.ndarray
    mu: np.ndarray
    mu1: np.ndarray
    phi: np.ndarray
    lam: np.ndarray


def _far_tail(eta: np.ndarray) -> np.ndarray:
    """P(Z > |eta|)."""
    return np.fromiter(map(math.erfc, np.abs(eta) / math.sqrt(2.0)), float, len(eta)) / 2.0


@F.pandas_udf(DoubleType())
def probability(eta: pd.Series) -> pd.Series:
    """P(Z <= eta). One call, however long the expression of the score: it is not repeated in the plan."""
    tail = _far_tail(eta.to_numpy())
    return pd.Series(np.where(eta > 0, 1.0 - tail, tail))


def _fitted(batch: pa.RecordBatch, betas: dict[int, np.ndarray]) -> Iterator[tuple[int, np.ndarray, _Rows]]:
    """(group, its rows in the batch, their values) for each group with coefficients."""
    group, y, w = (batch.column(c).to_numpy() for c in ("_g", "_y", "_w"))
    x = batch.column("x").flatten().to_numpy().reshape(batch.num_rows, -1) if batch.num_rows else None
    for g in set(group.tolist()) & betas.keys():
        here = np.flatnonzero(group == g)
        eta = x[here] @ betas[g]
        tail = _far_tail(eta)
        mu, mu1 = (np.maximum(np.where(up, 1.0 - tail, tail), PROB_FLOOR) for up in (eta > 0, eta <= 0))
        phi = np.exp(-eta * eta / 2.0) / math.sqrt(2.0 * math.pi)
        lam = y[here] * phi / mu - (1.0 - y[here]) * phi / mu1
        yield g, here, _Rows(x[here], y[here], w[here], eta, mu, mu1, phi, lam)


def _sums_of(betas: dict[int, np.ndarray], values: Callable[[_Rows], tuple[list, list, np.ndarray]]) -> Callable:
    """Sums over the rows of a task, per group: scalars, x times each linear weight, and x' (weight x)."""
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for g, _, r in _fitted(batch, betas):
                scalars, linear, weight = values(r)
                sums = np.concatenate([[v.sum() for v in scalars], *(v @ r.x for v in linear), (r.x.T @ (weight[:, None] * r.x)).ravel()])
                total[g] = total.get(g, 0.0) + sums
        yield pa.RecordBatch.from_pydict({"_g": pa.array(list(total), pa.int32()), "sumas": pa.array(list(total.values()), pa.list_(pa.float64()))})
    return add_up


def _scores(betas: dict[int, np.ndarray]) -> Callable:
    """The score vector of each row with its cluster."""
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for g, here, r in _fitted(batch, betas):
                yield pa.RecordBatch.from_pydict({"_g": pa.array(np.full(len(here), g), pa.int32()), "_cl": batch.column("_cl").take(pa.array(here)),
                                                  "s": pa.array(list((r.w * r.lam)[:, None] * r.x), pa.list_(pa.float64()))})
    return each


def _likelihood(r: _Rows) -> np.ndarray:
    return r.w * (r.y * np.log(r.mu) + (1.0 - r.y) * np.log(r.mu1))


def _observed_step(r: _Rows):
    return [_likelihood(r)], [r.w * r.lam], r.w * r.lam * (r.lam + r.eta)


def _expected_step(r: _Rows):
    return [_likelihood(r)], [r.w * r.lam], r.w * r.phi * r.phi / (r.mu * r.mu1)


def _final_sums(r: _Rows):
    off = r.y - r.mu
    scalars = [_likelihood(r), r.w * off * off / (r.mu * r.mu1), r.w, r.w * r.y, np.ones(len(r.y)), r.phi, r.w * r.phi, (np.abs(off) > 1e-10).astype(float)]
    return scalars, [r.phi * r.eta, r.w * r.phi * r.eta], r.w * r.lam * (r.lam + r.eta)


class ProbitModels:
    """Fit weighted probits for several groups of one design DataFrame.

    ``design`` has the group columns, the 0/1 response, the weight, the
    cluster id and an array column ``x`` holding the group's term values
    (padded with zeros to the widest group). ``terms`` maps each group
    tuple to its term names in ``x`` order.
    """

    def __init__(self, design: DataFrame, group_cols: list[str], terms: dict[tuple, list[str]],
                 response: str = "y", weight: str = "w", cluster: str = "cluster",
                 max_iter: int = 50, tol: float = 1e-10, fisher_steps: int = 2):
        self.group_cols = group_cols
        self.terms = terms
        self.width = max((len(t) for t in terms.values()), default=0)
        self._index = {g: i for i, g in enumerate(terms)}
        self.max_iter, self.tol, self.fisher_steps = max_iter, tol, fisher_steps
        # Every step rescans these rows: write them once so each step plans
        # a plain scan and a lost executor does not replay the upstream job.
        number = F.coalesce(*[F.when(reduce(lambda a, b: a & b, [F.col(c) == v for c, v in zip(group_cols, g)]), i) for g, i in self._index.items()], F.lit(-1))
        self.design = stage(design.select(*group_cols, number.cast("int").alias("_g"), F.col(response).cast("double").alias("_y"),
                                          F.col(weight).cast("double").alias("_w"),
                                          F.col(cluster).alias("_cl"), F.col("x"))
                            .where("_y IS NOT NULL AND _w IS NOT NULL"), "probit-design")

    # -- sums ---------------------------------------------------------------
    def _padded(self, betas: dict[tuple, np.ndarray]) -> dict[int, np.ndarray]:
        return {self._index[g]: np.pad(b, (0, self.width - len(b))) for g, b in betas.items()}

    def _sums(self, betas: dict[tuple, np.ndarray], values: Callable, n: int = 1) -> dict[tuple, tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Per group: the sums of the n scalars, of x times each linear weight, and of weight x x'."""
        parts = self.design.select("_g", "_y", "_w", "x").mapInArrow(_sums_of(self._padded(betas), values), "_g int, sumas array<double>")
        sums: dict[int, dict[int, float]] = {}
        for r in parts.select("_g", F.posexplode("sumas")).groupBy("_g", "pos").agg(F.sum("col").alias("suma")).collect():
            sums.setdefault(r["_g"], {})[r["pos"]] = r["suma"]
        out, k = {}, self.width
        for g in betas:
            found = sums[self._index[g]]
            flat, kk = np.array([found[i] for i in range(len(found))]), len(self.terms[g])
            linear = flat[n:len(flat) - k * k].reshape(-1, k)
            out[g] = flat[:n], linear[:, :kk], flat[len(flat) - k * k:].reshape(k, k)[:kk, :kk]
        return out

    def _step_sums(self, betas, observed: bool) -> dict[tuple, dict]:
        sums = self._sums(betas, _observed_step if observed else _expected_step)
        return {g: {"ll": scalars[0], "grad": linear[0], "info": info} for g, (scalars, linear, info) in sums.items()}

    def _cluster_products(self, betas: dict[tuple, np.ndarray]) -> dict[tuple, tuple[int, np.ndarray]]:
        """Per group: the number of clusters, and the sum of the outer products of their scores."""
        cluster = self.design.schema["_cl"].dataType.simpleString()
        rows = self.design.select("_g", "_y", "_w", "x", "_cl").mapInArrow(_scores(self._padded(betas)), f"_g int, _cl {cluster}, s array<double>")
        k = self.width
        sums = rows.groupBy("_g", "_cl").agg(*[F.sum(F.col("s")[i]).alias(f"s{i}") for i in range(k)])
        products = sums.groupBy("_g").agg(F.count("_cl").alias("n"), *[F.sum(F.col(f"s{i}") * F.col(f"s{j}")) for i in range(k) for j in range(i, k)])
        out = {}
        for r in products.collect():
            b = np.zeros((k, k))
            b[np.triu_indices(k)] = r[2:]
            out[r["_g"]] = r["n"], b + np.triu(b, 1).T
        return {g: (out[self._index[g]][0], out[self._index[g]][1][:len(self.terms[g]), :len(self.terms[g])]) for g in betas}

    # -- fitting ----------------------------------------------------------
    def _start(self, group: tuple, first: dict) -> np.ndarray:
        b = np.zeros(len(self.terms[group]))
        if "Intercept" in self.terms[group] and first["sw"]:
            p = min(max(first["swy"] / first["sw"], 1e-6), 1 - 1e-6)
            b[self.terms[group].index("Intercept")] = _probit(p)
        return b

    def fit(self) -> dict[tuple, ProbitFit]:
        fits = {g: ProbitFit(g, list(t), np.zeros(len(t))) for g, t in self.terms.items()}
        counts = {tuple(r[c] for c in self.group_cols): r
                  for r in self.design.groupBy(*self.group_cols)
                  .agg(F.sum("_w").alias("sw"), F.sum(F.col("_w") * F.col("_y")).alias("swy"))
                  .collect()}
        active = {}
        for g, f in fits.items():
            if g not in counts:
                f.problems.append("no rows")
                continue
            f.beta = self._start(g, counts[g])
            active[g] = f.beta
        prev_ll: dict[tuple, float] = {}
        step: dict[tuple, np.ndarray] = {}
        it = 0
        while active and it < self.max_iter:
            it += 1
            sums = self._step_sums(active, observed=it > self.fisher_steps)
            nxt = {}
            for g, b in active.items():
                f, s = fits[g], sums[g]
                f.iterations = it
                if g in prev_ll and s["ll"] < prev_ll[g] - 1e-9 * (1 + abs(prev_ll[g])) and g in step:
                    # The last step lowered the likelihood: go back half of it.
                    step[g] = step[g] / 2.0
                    nxt[g] = b - step[g]
                    continue
                if g in prev_ll and it > 20 and abs(s["ll"] - prev_ll[g]) <= 1e-10 * (1 + abs(s["ll"])):
                    # The likelihood no longer moves but the coefficients do:
                    # some terms separate the outcome and their estimates diverge.
                    f.problems.append("separation: the likelihood is flat while coefficients diverge")
                    continue
                prev_ll[g] = s["ll"]
                info = s["info"]
                try:
                    delta = np.linalg.solve(info, s["grad"])
                except np.linalg.LinAlgError:
                    delta = None
                if delta is None or not np.all(np.isfinite(delta)) or (
                        it > self.fisher_steps and np.any(np.linalg.eigvalsh(info) <= 0)):
                    # Fall back to the expected information for this step.
                    exp_sums = self._step_sums({g: b}, observed=False)[g]
                    try:
                        delta = np.linalg.solve(exp_sums["info"], exp_sums["grad"])
                    except np.linalg.LinAlgError:
                        f.problems.append("collinear terms: information matrix is singular")
                        continue
                step[g] = delta
                new = b + delta
                if np.max(np.abs(delta)) < self.tol * (1.0 + np.max(np.abs(b))):
                    f.beta, f.converged = new, True
                    continue
                nxt[g] = new
            for g, b in nxt.items():
                fits[g].beta = b
            active = nxt
        for g in active:
            fits[g].problems.append(f"no convergence after {self.max_iter} iterations")
        done = {g: f.beta for g, f in fits.items() if f.converged and not f.problems}
        if done:
            self._finish(fits, done)
        for f in fits.values():
            for p in f.problems:
                msg = f"probit model {f.group}: {p}"
                warnings.warn(msg, stacklevel=2)
                log.warning(msg)
        return fits

    def _finish(self, fits: dict[tuple, ProbitFit], betas: dict[tuple, np.ndarray]) -> None:
        """Covariance, fit statistics and marginal-effect sums at the estimates."""
        stats, clusters = self._sums(betas, _final_sums, n=8), self._cluster_products(betas)
        for g in betas:
            f, (scalars, linear, hess), (n_clusters, b) = fits[g], stats[g], clusters[g]
            kk = len(f.terms)
            f.loglik, f.pearson, f.sum_w, f.sum_wy = map(float, scalars[:4])
            f.n, f.clusters = int(scalars[4]), int(n_clusters)
            f.mean_phi, f.wmean_phi = scalars[5] / f.n, scalars[6] / f.sum_w
            f.mean_phi_eta_x, f.wmean_phi_eta_x = linear[0] / f.n, linear[1] / f.sum_w
            if scalars[7] == 0:
                f.problems.append("separation: every row is predicted with certainty")
            if f.clusters < 2:
                f.problems.append("fewer than two clusters")
                continue
            if f.n <= kk:
                f.problems.append("no more rows than terms")
                continue
            scale = np.sqrt(np.clip(np.diag(hess), 1e-300, None))
            eig = np.linalg.eigvalsh(hess / np.outer(scale, scale))
            if eig.min() < 1e-10 * eig.max():
                f.problems.append("collinear terms: Hessian is singular")
                continue
            inv = np.linalg.inv(hess)
            c = f.clusters
            f.cov = (c / (c - 1.0)) * ((f.n - 1.0) / (f.n - kk)) * inv @ b @ inv


def _probit(p: float) -> float:
    """Inverse normal distribution by bisection on math.erfc (driver-side, scalar)."""
    lo, hi = -40.0, 40.0
    for _ in range(200):
        mid = (lo + hi) / 2.0
        if 0.5 * math.erfc(-mid / math.sqrt(2.0)) < p:
            lo = mid
        else:
            hi = mid
    return (lo + hi) / 2.0


def two_sided_p(z: float) -> float:
    return math.erfc(abs(z) / math.sqrt(2.0))


def marginal_effects(fit: ProbitFit, weighted: bool = False):
    """Average marginal effects of non-intercept terms with delta-method errors.

    Returns (terms, effects, errors). Means are unweighted unless ``weighted``.
    """
    mean_phi = fit.wmean_phi if weighted else fit.mean_phi
    pex = fit.wmean_phi_eta_x if weighted else fit.mean_phi_eta_x
    idx = [i for i, t in enumerate(fit.terms) if t != "Intercept"]
    k = len(fit.terms)
    jac = np.zeros((len(idx), k))
    for r, j in enumerate(idx):
        jac[r, :] = -fit.beta[j] * pex
        jac[r, j] += mean_phi
    eff = np.array([fit.beta[j] * mean_phi for j in idx])
    cov = jac @ fit.cov @ jac.T
    return [fit.terms[j] for j in idx], eff, np.sqrt(np.clip(np.diag(cov), 0.0, None))
