"""Runnable jobs: each takes a session and the folder of raw tables.

Every job works on the raw Parquet tables of one delivery
(``{tables_dir}/{name}.parquet``), cleaned as the loaders define, and returns
its result as a DataFrame. Clean tables, and the results of jobs whose purpose
is to store them, are kept below the session's shared folder
(``spark.checkpoint.dir``).
"""

from __future__ import annotations

import logging
import warnings

from pyspark.sql import DataFrame, SparkSession

from sondeo.plans import (
    analysis,
    analytic,
    census,
    comparison,
    descriptive,
    distribution,
    households,
    income,
    load,
    models,
    sampling,
    validation,
)
from sondeo.schemas import PK, SPECS
from sondeo.session import warehouse_for
from sondeo.sources import sinks
from sondeo.sources.sinks import stage
from sondeo.sources.tables import RawTables, read_table, table_path


log = logging.getLogger(__name__)


def clean_tables(spark: SparkSession, tables_dir: str) -> load.StoredSurvey:
    """The clean survey and census tables of a delivery folder.

    A table is cleaned and stored when a job first needs it; later jobs read it
    as long as its files stay the same. Stored survey tables are partitioned by
    wave, so a job on one wave reads only that wave.
    """
    return load.StoredSurvey(RawTables(spark, tables_dir), warehouse(spark, tables_dir))


def _census(spark, tables_dir) -> DataFrame:
    return clean_tables(spark, tables_dir)["censo_2020"]


def _derived(spark, tables_dir) -> analytic.Derived:
    clean = clean_tables(spark, tables_dir).prepare()
    return analytic.derive(clean, clean["censo_2020"])


def _supply(spark, tables_dir) -> DataFrame | None:
    """The optional table of school supply, if the delivery has it."""
    there = sinks.exists(spark, table_path(tables_dir, "oferta_educativa"))
    return read_table(spark, tables_dir, "oferta_educativa") if there else None


def _frame(spark, tables_dir, extra=()) -> DataFrame:
    wide = analytic.wide_person_table(_derived(spark, tables_dir))
    return analytic.analysis_frame(wide, _supply(spark, tables_dir), extra=extra)


def _model_sample(spark, tables_dir) -> DataFrame:
    supply = _supply(spark, tables_dir) is not None
    return sampling.model_sample(sampling.cohort_rows(_frame(spark, tables_dir)), supply=supply)


# Census indicators -------------------------------------------------------

def youth_income(spark: SparkSession, tables_dir: str) -> DataFrame:
    return census.youth_income(_census(spark, tables_dir))


def graduate_income(spark: SparkSession, tables_dir: str) -> DataFrame:
    return census.graduate_income(_census(spark, tables_dir))


def state_income(spark: SparkSession, tables_dir: str) -> DataFrame:
    return census.state_income(_census(spark, tables_dir))


def education_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    return census.education_shares(_census(spark, tables_dir))


def unemployment_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return census.unemployment_rate(_census(spark, tables_dir))


def own_account_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return census.own_account_rate(_census(spark, tables_dir))


def state_indicators(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the nine state indicators, store them, and return the stored table."""
    stored = warehouse(spark, tables_dir).store_derived("state_indicators", census.state_indicators(_census(spark, tables_dir)))
    return stored.select(*census.STATE_INDICATOR_COLUMNS)


def youth_income_ntile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return census.youth_income_ntile(_census(spark, tables_dir))


def youth_lower_half_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    return census.youth_lower_half_mean(_census(spark, tables_dir))


# Household, person and income tables ------------------------------------

def household_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = clean_tables(spark, tables_dir)
    return households.household_profile(c["hogares"], c["viviendas"], c["gastos_hogar"])


def internet_flag_by_wave(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = clean_tables(spark, tables_dir)
    return households.internet_flag_by_wave(c["hogares"], c["viviendas"], c["gastos_hogar"])


def person_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return households.person_profile(clean_tables(spark, tables_dir)["poblacion"])


def head_spouse_schooling(spark: SparkSession, tables_dir: str) -> DataFrame:
    persons = households.person_profile(clean_tables(spark, tables_dir)["poblacion"])
    return households.head_spouse_schooling(persons)


def person_income(spark: SparkSession, tables_dir: str) -> DataFrame:
    c = clean_tables(spark, tables_dir)
    return income.person_income(c["ingresos"], c["gastos_persona"])


def earner_context(spark: SparkSession, tables_dir: str) -> DataFrame:
    d = _derived(spark, tables_dir)
    return income.earner_context(d.income, d.persons, d.households)


def peer_wages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _derived(spark, tables_dir).peer_wages


def _analytic(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytic.analytic_table(_derived(spark, tables_dir))


def analytic_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the analytic table, overwrite the stored copy, log rows per wave, return it."""
    stored = warehouse(spark, tables_dir).store_derived("analytic_table", _analytic(spark, tables_dir)).select(*analytic.ANALYTIC_COLUMNS)
    counts = {r["anio"]: r["filas"] for r in analytic.rows_per_wave(stored).collect()}
    log.info("analytic table rows per wave: %s", counts)
    return stored


def rows_per_wave(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytic.rows_per_wave(_analytic(spark, tables_dir))


def household_income_excluding_youth(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = analytic.household_income_excluding_youth(_analytic(spark, tables_dir))
    return rows.select("folioviv", "foliohog", "numren", "anio",
                       "ingreso_total_hogar_per_capita_sin_jovenes")


def analysis_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _frame(spark, tables_dir)


# Descriptive rates -------------------------------------------------------

def attendance_rate_overall(spark: SparkSession, tables_dir: str) -> DataFrame:
    return descriptive.attendance_rate_overall(_frame(spark, tables_dir))


def attendance_rate_by_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    return descriptive.attendance_rate_by_age(_frame(spark, tables_dir))


def attendance_rate_by_sex(spark: SparkSession, tables_dir: str) -> DataFrame:
    return descriptive.attendance_rate_by_sex(_frame(spark, tables_dir))


def attendance_rate_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    return descriptive.attendance_rate_by_region(_frame(spark, tables_dir))


def attendance_rate_by_state_wave(spark: SparkSession, tables_dir: str) -> DataFrame:
    return descriptive.attendance_rate_by_state_wave(_frame(spark, tables_dir, extra=("entidad",)))


# Income distribution ------------------------------------------------------

def income_deciles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and share of each income decile per wave, and the Gini coefficient."""
    return distribution.income_deciles(clean_tables(spark, tables_dir)["hogares"])


def household_budget(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What households of each income decile spend their money on, per wave."""
    c = clean_tables(spark, tables_dir)
    return distribution.household_budget(c["hogares"], c["gastos_hogar"])


# Comparisons between waves -----------------------------------------------

def wave_codebook(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes in use per coded answer and wave, to find codes that only one wave has."""
    return comparison.wave_codebook(clean_tables(spark, tables_dir))


def non_attendance_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Why young people do not attend school, per model cohort."""
    c = clean_tables(spark, tables_dir)
    return comparison.non_attendance_reasons(c["poblacion"], c["hogares"])


def attendance_change_test(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change in youth attendance per region with survey-design errors."""
    c = clean_tables(spark, tables_dir)
    return comparison.attendance_change(c["poblacion"], households.household_profile(c["hogares"], c["viviendas"], c["gastos_hogar"]))


# Cohort samples ----------------------------------------------------------

def cohort_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    keys = [c for c in PK if c not in sampling.COHORT]
    return sampling.cohort_quantiles(sampling.cohort_rows(_frame(spark, tables_dir), *keys, sampling.INCOME, sampling.MINUTES))


def cohort_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sampling.cohort_quantiles_approx(_frame(spark, tables_dir))


def trimmed_cohort_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sampling.trimmed_cohort_sample(sampling.cohort_rows(_frame(spark, tables_dir)))


def sample_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = sampling.cohort_rows(_frame(spark, tables_dir))
    return sampling.sample_sizes(sampling.trimmed_cohort_sample(rows))


def attendance_rate_by_cohort(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attendance of the model cohorts before and after trimming, to show what trimming removes."""
    return sampling.attendance_rate_by_cohort(sampling.cohort_rows(_frame(spark, tables_dir)))


def model_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _model_sample(spark, tables_dir)


# Models ------------------------------------------------------------------

def _fits(spark: SparkSession, tables_dir: str):
    return models.fit_cohorts(_model_sample(spark, tables_dir))


def design_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.design_matrix(stage(_model_sample(spark, tables_dir), "model-sample"))


def probit_coefficients(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.coefficients(spark, _fits(spark, tables_dir))


def probit_predicted_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fitted attendance probability per model row, to compare with observed rates by region."""
    return models.predicted_probabilities(_model_sample(spark, tables_dir))


def probit_fit_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.fit_statistics(spark, _fits(spark, tables_dir))


def probit_marginal_effects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.effects(spark, _fits(spark, tables_dir))


def probit_marginal_effects_weighted(spark: SparkSession, tables_dir: str) -> DataFrame:
    return models.effects(spark, _fits(spark, tables_dir), weighted=True)


def attendance_change_decomposition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The change in youth attendance, split into changed characteristics and changed behaviour."""
    return models.change_decomposition(_model_sample(spark, tables_dir))


def attendance_forecast_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How well the models of the earlier wave foretell attendance in the later one."""
    return models.forecast_check(_model_sample(spark, tables_dir))


def full_analysis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rates, samples and models in one run, stored; without school supply, so that every delivery can be analysed alike."""
    return analysis.full_analysis(analytic.wide_person_table(_derived(spark, tables_dir)), warehouse(spark, tables_dir))


# Integrity reports -------------------------------------------------------

def null_required_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validation.null_required_report(RawTables(spark, tables_dir))


def duplicate_key_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validation.duplicate_key_report(RawTables(spark, tables_dir))


def orphan_row_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validation.orphan_row_report(RawTables(spark, tables_dir))


def validation_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validation.validation_summary(RawTables(spark, tables_dir))


def census_column_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validation.census_column_audit(spark, RawTables(spark, tables_dir)["censo_2020"])


def census_preview(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validation.census_preview(RawTables(spark, tables_dir)["censo_2020"])


# Stored loads ------------------------------------------------------------

def warehouse(spark: SparkSession, tables_dir: str) -> load.Warehouse:
    """The stored tables built from ``tables_dir`` (below ``spark.checkpoint.dir``)."""
    return load.Warehouse(spark, warehouse_for(spark, tables_dir))


def _ingest(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Load ``name`` (after its parents) into the warehouse and return the stored clean table."""
    wh = warehouse(spark, tables_dir)
    spec = SPECS[name]
    chain = [name]
    while SPECS[chain[-1]].parent:
        chain.append(SPECS[chain[-1]].parent)
    raw = RawTables(spark, tables_dir)
    errors = load.load_all(raw, wh, tables=tuple(reversed(chain)))
    if errors:
        raise RuntimeError(f"load of {name} failed: {errors}")
    for r in load.load_report(wh, tables=(name,)).collect():
        log.info("%s wave %s: read %s, loaded %s, rejected %s",
                 name, r["anio"], r["leidas"], r["cargadas"], r["rechazadas"])
    return wh.clean(spec.name)


def ingest_viviendas(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _ingest(spark, tables_dir, "viviendas")


def ingest_hogares(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _ingest(spark, tables_dir, "hogares")


def ingest_poblacion(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _ingest(spark, tables_dir, "poblacion")


def ingest_ingresos(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _ingest(spark, tables_dir, "ingresos")


def ingest_gastos_persona(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _ingest(spark, tables_dir, "gastos_persona")


def ingest_gastos_hogar(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _ingest(spark, tables_dir, "gastos_hogar")


def ingest_censo(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _ingest(spark, tables_dir, "censo_2020")


def survey_load_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load every table parents first and report rows read, loaded and rejected.

    Tables that fail to load are warned about and left out.
    """
    raw, wh = RawTables(spark, tables_dir), warehouse(spark, tables_dir)
    errors = load.load_all(raw, wh)
    for name, error in errors.items():
        warnings.warn(f"{name} is not in the load report: {error}", stacklevel=2)
    loaded = tuple(t for t in load.LOAD_ORDER if t not in errors)
    if not loaded:
        raise RuntimeError(f"no table could be loaded: {errors}")
    return load.load_report(wh, tables=loaded)


def full_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load everything, rebuild the derived and analytic tables; rows per wave."""
    return load.full_refresh(RawTables(spark, tables_dir), warehouse(spark, tables_dir))


def refresh_changed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bring all stored tables up to date, rebuilding only what depends on changed inputs."""
    return load.refresh_changed(RawTables(spark, tables_dir), warehouse(spark, tables_dir))


def quarantine_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected rows per table, wave and reason."""
    return validation.quarantine_summary(clean_tables(spark, tables_dir))
