"""Survey recodes as Column expressions (no Python UDFs)."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from sondeo import presets


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def top_code(c: str | Column, cap: int = presets.MAX_HOUSEHOLD_SIZE) -> Column:
    """Values above ``cap`` become ``cap``; NULL stays NULL."""
    c = _col(c)
    return F.when(c > cap, F.lit(cap)).otherwise(c)


def state_from_geo(ubica_geo: str | Column) -> Column:
    """State code from the state+municipality code.

    A 4-character code lost its leading zero, so the state is '0' plus its
    first character; otherwise the state is the first two characters.
    """
    g = _col(ubica_geo)
    return (F.when(F.length(g) == 4, F.concat(F.lit("0"), F.substring(g, 1, 1)))
            .otherwise(F.substring(g, 1, 2)))


def urban_rural(tam_loc: str | Column) -> Column:
    """'Rural' for the smallest locality size, 'Urbano' for all else (NULL included)."""
    return F.when(_col(tam_loc) == presets.RURAL_LOCALITY, F.lit("Rural")).otherwise(F.lit("Urbano"))


def region_of_state(entidad: str | Column) -> Column:
    """Region name of a two-digit state code; 'Desconocido' when unlisted or NULL."""
    e = _col(entidad)
    expr = None
    for name, states in presets.REGIONS:
        cond = e.isin(*states)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit(presets.UNKNOWN_REGION))


def attendance_label(asis_esc: str | Column) -> Column:
    c = _col(asis_esc)
    expr = None
    for code, label in presets.ATTENDANCE_LABELS.items():
        expr = F.when(c == code, F.lit(label)) if expr is None else expr.when(c == code, F.lit(label))
    return expr


def scholarship_code(tiene_b: str | Column) -> Column:
    """Scholarship answer with a missing answer as 0; other codes pass through."""
    return F.coalesce(_col(tiene_b), F.lit(0))


def time_use_minutes(hours_minutes: list[tuple[str, str]]) -> Column:
    """Sum of 60*hours + minutes over the given activities, NULLs as 0."""
    parts = [F.coalesce(F.col(h), F.lit(0)) * 60 + F.coalesce(F.col(m), F.lit(0))
             for h, m in hours_minutes]
    return reduce(lambda a, b: a + b, parts)


def disability_flag(anio: str | Column = "anio", disc1: str = "disc1",
                    items: tuple[str, ...] = presets.DISABILITY_ITEMS) -> Column:
    """1 when the wave's questions report a disability, else 0.

    2018 asks one question (codes 1-7 are a limitation); 2024 asks eight
    difficulty items, where answer '3' or '4' counts.
    """
    a = _col(anio)
    any_item = reduce(lambda x, y: x | y,
                      [F.coalesce(F.col(i).isin(*presets.DISABILITY_ANSWERS), F.lit(False))
                       for i in items])
    return (F.when((a == 2018) & F.col(disc1).between(1, 7), F.lit(1))
            .when((a == 2024) & any_item, F.lit(1))
            .otherwise(F.lit(0)))


def schooling_level(nivel: str | Column = "nivelaprob", grado: str | Column = "gradoaprob") -> Column:
    """Schooling score 0-5 from the level and grade passed, first match wins."""
    n, g = _col(nivel), _col(grado)
    return (F.when(n.isin(8, 9), F.lit(5))
            .when(n.isin(5, 6, 7) & (g >= 4), F.lit(4))
            .when((n == 4) & (g == 3), F.lit(3))
            .when((n == 3) & (g == 3), F.lit(2))
            .when((n == 2) & (g == 6), F.lit(1))
            .otherwise(F.lit(0)))


def deflate(amount: str | Column, anio: str | Column = "anio",
            index: dict[int, float] | None = None) -> Column:
    """Express an amount in base-year prices: multiply by 100 / index of its wave."""
    index = presets.PRICE_INDEX if index is None else index
    a, x = _col(anio), _col(amount)
    expr = None
    for year, idx in index.items():
        factor = F.lit(100.0 / idx)
        expr = F.when(a == year, x * factor) if expr is None else expr.when(a == year, x * factor)
    return x if expr is None else expr.otherwise(x)


def flag(cond: Column) -> Column:
    """0/1 indicator where a NULL condition counts as 0."""
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def value_label(c: str | Column, labels: dict) -> Column:
    """Map codes to labels; unmapped or NULL codes give NULL."""
    c = _col(c)
    expr = None
    for k, v in labels.items():
        expr = F.when(c == k, F.lit(v)) if expr is None else expr.when(c == k, F.lit(v))
    return expr


def row_max_or_zero(a: str | Column, b: str | Column) -> Column:
    """Larger of two values ignoring NULL; 0 when both are NULL."""
    return F.coalesce(F.greatest(_col(a), _col(b)), F.lit(0))


def weighted_ratio(num: Column, den: Column) -> Column:
    """num / den, NULL for a zero or NULL divisor."""
    return F.try_divide(num, den)
