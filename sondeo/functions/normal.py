"""Standard normal density and distribution as Spark SQL expressions.

Spark SQL has no normal distribution function, and a Python UDF would take
the model fit out of the JVM. The upper tail Q(a) = P(Z > a), a >= 0, is
computed in two pieces:

* a < 2.5: Hart's (1968) rational approximation of exp(-a^2/2) * P(a)/Q(a),
  relative error below 2e-14 there;
* a >= 2.5: the Laplace continued fraction of the Mills ratio,
  Q(a) = phi(a) / (a + 1/(a + 2/(a + 3/(...)))), cut after 60 terms,
  relative error below 3e-13.

The tails are returned directly (never as 1 - something), so log
likelihoods stay accurate for large |x|. The expressions are built as SQL
text so that a large expression costs one call to the JVM, not one per
operator.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Hart (1968) coefficients, numerator and denominator, highest degree first.
HART_NUMERATOR = (
    3.52624965998911e-02, 0.700383064443688, 6.37396220353165, 33.912866078383,
    112.079291497871, 221.213596169931, 220.206867912376,
)
HART_DENOMINATOR = (
    8.83883476483184e-02, 1.75566716318264, 16.064177579207, 86.7807322029461,
    296.564248779674, 637.333633378831, 793.826512519948, 440.413735824752,
)
CONTINUED_FRACTION_TERMS = 60
SWITCH = 2.5
INV_SQRT_2PI = 1.0 / math.sqrt(2.0 * math.pi)


def _d(v: float) -> str:
    """A double literal in Spark SQL (plain decimals would be DECIMAL)."""
    return f"{float(v)!r}D"


def _horner(a: str, coefs) -> str:
    acc = _d(coefs[0])
    for c in coefs[1:]:
        acc = f"({acc} * {a} + {_d(c)})"
    return acc


def pdf_sql(x: str) -> str:
    return f"(exp(-({x}) * ({x}) / 2.0D) * {_d(INV_SQRT_2PI)})"


def upper_tail_sql(a: str) -> str:
    """SQL for P(Z > a), a >= 0, where ``a`` is a column name or SQL expression."""
    near = f"(exp(-({a}) * ({a}) / 2.0D) * {_horner(a, HART_NUMERATOR)} / {_horner(a, HART_DENOMINATOR)})"
    frac = f"({a})"
    for k in range(CONTINUED_FRACTION_TERMS, 0, -1):
        frac = f"(({a}) + {_d(k)} / {frac})"
    far = f"({pdf_sql(a)} / {frac})"
    return f"(CASE WHEN ({a}) < {_d(SWITCH)} THEN {near} ELSE {far} END)"


def normal_pdf(x: Column | str) -> Column:
    return F.expr(pdf_sql(x)) if isinstance(x, str) else F.exp(-(x * x) / 2.0) * INV_SQRT_2PI


def upper_tail(a: str) -> Column:
    """P(Z > a) for a column ``a`` holding values >= 0."""
    return F.expr(upper_tail_sql(a))


def normal_cdf_pair(x: str, tail_col: str) -> tuple[Column, Column]:
    """(P(Z <= x), P(Z > x)) given column ``tail_col`` = P(Z > |x|)."""
    q = F.col(tail_col)
    xc = F.col(x)
    return F.when(xc > 0, 1.0 - q).otherwise(q), F.when(xc > 0, q).otherwise(1.0 - q)


def normal_cdf(x: str) -> Column:
    """P(Z <= x) for a column ``x``."""
    q = F.expr(upper_tail_sql(f"abs({x})"))
    xc = F.col(x)
    return F.when(xc > 0, 1.0 - q).otherwise(q)
