"""Survey-weighted state indicators from the census person sample.

All six indicators read the same covered census rows. ``state_indicators``
computes them in one grouped aggregation over a single census scan, each
indicator's eligibility test sitting inside its own conditional sums, so
the scan and the shuffle (32 state groups, combined map-side) happen once.

A weighted mean is sum(x * w) / sum(w) over eligible rows whose weight and
value are present; it is NULL when the weights sum to zero.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sondeo import presets
from sondeo.functions.keys import two_digit_code
from sondeo.operators.ranking import ntile

STATED = (1, presets.CENSUS_MAX_STATED_INCOME)


def _c(name: str) -> Column:
    return F.col(name)


# Eligibility tests of each indicator (a NULL operand makes a row ineligible).
def is_youth_earner() -> Column:
    return (_c("edad").between(18, 25) & (_c("asisten") == 3)
            & _c("ingtrmen").between(*STATED))


def is_graduate_earner() -> Column:
    nivacad = _c("nivacad")
    return (_c("edad").between(25, 65) & _c("ingtrmen").between(*STATED)
            & (((nivacad == 11) & (_c("escolari") >= 4)) | nivacad.between(12, 14)))


def has_stated_income() -> Column:
    return _c("ingtrmen").between(0, 200000)


def in_schooling_universe() -> Column:
    return (_c("edad") >= 15) & (_c("nivacad") != 99) & (_c("escolari") != 99)


def reached_secondary() -> Column:
    return (_c("nivacad") < 3) | ((_c("nivacad") == 3) & (_c("escolari") >= 3))


def reached_upper_secondary() -> Column:
    nivacad = _c("nivacad")
    return ((nivacad.between(4, 5) & (_c("escolari") >= 3)) | (nivacad == 8) | (nivacad >= 10))


def reached_higher() -> Column:
    return _c("nivacad") >= 11


def in_labour_force() -> Column:
    return _c("edad").between(25, 65) & _c("conact").isin(10, 13, 14, 15, 16, 17, 18, 19, 20, 30)


def is_job_seeker() -> Column:
    return _c("conact") == 30


def is_working() -> Column:
    return _c("conact").between(10, 20)


def has_stated_position() -> Column:
    return _c("sittra").isNotNull() & ~_c("sittra").isin(9, 99)


def is_own_account() -> Column:
    return _c("sittra") == 5


def covered(censo: DataFrame) -> DataFrame:
    """Census rows of covered dwellings, with ``entidad`` as two digits ('00' if missing)."""
    return (censo.where(F.col("cobertura").isin(*presets.CENSUS_COVERED))
            .withColumn("entidad", two_digit_code("ent")))


def _wsum(cond: Column, value: Column | None = None) -> Column:
    """Weighted sum over rows meeting ``cond`` whose weight (and value) are present."""
    factor = _c("factor")
    ok = cond & factor.isNotNull()
    if value is None:
        return F.sum(F.when(ok, factor))
    return F.sum(F.when(ok & value.isNotNull(), value * factor))


def _wmean(cond: Column, value: Column) -> Column:
    return F.try_divide(_wsum(cond, value), _wsum(cond & value.isNotNull()))


def _ratio(num: Column, den: Column) -> Column:
    """num / den where a numerator over no rows is 0; NULL for a zero or missing divisor."""
    return F.try_divide(F.coalesce(num, F.lit(0.0)), den)


def _share(base: Column, cond: Column) -> Column:
    return _ratio(_wsum(base & cond), _wsum(base))


def _has(cond: Column) -> Column:
    return F.count(F.when(cond, F.lit(1)))


def _indicator(censo: DataFrame, base: Column, cols: dict[str, Column]) -> DataFrame:
    agg = (covered(censo).groupBy("entidad")
           .agg(_has(base).alias("_n"), *[c.alias(n) for n, c in cols.items()]))
    return agg.where(F.col("_n") > 0).select("entidad", *cols.keys())


def youth_income(censo: DataFrame) -> DataFrame:
    """Weighted mean income of non-attending 18-25 year olds with a stated income."""
    return _indicator(censo, is_youth_earner(), {"ingreso_juv_media": _wmean(is_youth_earner(), _c("ingtrmen"))})


def graduate_income(censo: DataFrame) -> DataFrame:
    """Weighted mean income of 25-65 year olds with higher education."""
    return _indicator(censo, is_graduate_earner(), {"ingreso_adul_lic": _wmean(is_graduate_earner(), _c("ingtrmen"))})


def state_income(censo: DataFrame) -> DataFrame:
    """Weighted mean income of everyone with an income from 0 to 200,000."""
    return _indicator(censo, has_stated_income(), {"ingreso_ent_promedio": _wmean(has_stated_income(), _c("ingtrmen"))})


def _education_cols() -> dict[str, Column]:
    return {
        "pct_secundaria": _share(in_schooling_universe(), reached_secondary()),
        "pct_prepa_o_mas": _share(in_schooling_universe(), reached_upper_secondary()),
        "pct_lic_o_mas": _share(in_schooling_universe(), reached_higher()),
    }


def education_shares(censo: DataFrame) -> DataFrame:
    """Weighted shares at three schooling thresholds among people aged 15 or more."""
    return _indicator(censo, in_schooling_universe(), _education_cols())


def unemployment_rate(censo: DataFrame) -> DataFrame:
    """Weight of job seekers over the weight of the labour force aged 25-65."""
    return _indicator(censo, in_labour_force(),
                      {"tasa_desempleo_ent": _share(in_labour_force(), is_job_seeker())})


def own_account_rate(censo: DataFrame) -> DataFrame:
    """Weight of own-account workers over workers with a stated position."""
    col = _ratio(_wsum(is_working() & is_own_account()), _wsum(is_working() & has_stated_position()))
    return _indicator(censo, is_working(), {"tasa_cuenta_propia_ent": col})


STATE_INDICATOR_COLUMNS = [
    "entidad", "ingreso_juv_media", "ingreso_adul_lic", "ratio_sacrificio_crudo",
    "ingreso_ent_promedio", "tasa_desempleo_ent", "pct_secundaria", "pct_prepa_o_mas",
    "pct_lic_o_mas", "tasa_cuenta_propia_ent",
]


def state_indicators(censo: DataFrame) -> DataFrame:
    """Nine indicators per state, in one pass, for states with eligible young earners.

    A state's indicator is NULL where that indicator has no eligible rows.
    ``ratio_sacrificio_crudo`` is youth income over graduate income.
    """
    cols = {
        "ingreso_juv_media": _wmean(is_youth_earner(), _c("ingtrmen")),
        "ingreso_adul_lic": _wmean(is_graduate_earner(), _c("ingtrmen")),
        "ingreso_ent_promedio": _wmean(has_stated_income(), _c("ingtrmen")),
        "tasa_desempleo_ent": _share(in_labour_force(), is_job_seeker()),
        **_education_cols(),
        "tasa_cuenta_propia_ent": _ratio(_wsum(is_working() & is_own_account()),
                                         _wsum(is_working() & has_stated_position())),
    }
    wide = _indicator(censo, is_youth_earner(), cols)
    return wide.withColumn(
        "ratio_sacrificio_crudo",
        F.try_divide(F.col("ingreso_juv_media"), F.col("ingreso_adul_lic")),
    ).select(*STATE_INDICATOR_COLUMNS)


def youth_income_ntile(censo: DataFrame, buckets: int = 100) -> DataFrame:
    """Equal-count income buckets (1..100) of eligible young earners within each state.

    Rows are ordered by income, then dwelling id, then person id; weights
    play no part.
    """
    rows = covered(censo).where(is_youth_earner()).select("id_viv", "id_persona", "entidad", "ingtrmen")
    out = ntile(rows, buckets, ["entidad"], ["ingtrmen", "id_viv", "id_persona"], out="pct")
    return out.select("id_viv", "id_persona", "entidad", "ingtrmen", "pct")


def youth_lower_half_mean(censo: DataFrame) -> DataFrame:
    """Unweighted mean income of buckets 1-50 per state.

    This is the mean of the lower half of the buckets, not a median: with n
    rows it averages the 50*floor(n/100) + min(n mod 100, 50) lowest incomes.
    """
    b = youth_income_ntile(censo)
    return (b.groupBy("entidad")
            .agg(F.avg(F.when(F.col("pct") <= 50, F.col("ingtrmen"))).alias("ingreso_juv_mediana")))
