"""Integrity reports over the raw tables, computed before anything is written.

Keys are normalised as the loaders normalise them, so a report describes
what the load will see. Every check runs over every table; nothing stops
at the first violation.
"""

from __future__ import annotations

import logging
import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sondeo import presets
from sondeo.operators import integrity
from sondeo.plans.ingest import NORMALIZERS
from sondeo.schemas import SPECS, SURVEY_LOAD_ORDER

log = logging.getLogger(__name__)

ALL_TABLES = (*SURVEY_LOAD_ORDER, "censo_2020")
KEYED_TABLES = ("viviendas", "hogares", "poblacion", "censo_2020")
CHILD_TABLES = ("hogares", "poblacion", "ingresos", "gastos_persona", "gastos_hogar")


def _wave_col(name: str):
    return "anio" if SPECS[name].wave else None


def _normalized(raw, name: str) -> DataFrame:
    return NORMALIZERS[name](raw[name])


def null_required_report(raw) -> DataFrame:
    """(tabla, anio, columna, nulos) for required columns that are NULL after normalisation."""
    parts = []
    for name in ALL_TABLES:
        spec = SPECS[name]
        df = _normalized(raw, name)
        by = _wave_col(name)
        counts = integrity.null_counts(df, list(spec.required), by)
        anio = F.col("anio") if by else F.lit(None).cast("int")
        parts.append(counts.select(F.lit(name).alias("tabla"), anio.cast("int").alias("anio"),
                                   "columna", F.col("nulos").cast("bigint")))
    return _union(parts)


def duplicate_key_report(raw) -> DataFrame:
    """Keys in two or more rows of the keyed tables, with row and distinct-row counts.

    ``clave_registro`` starts with the dwelling key; household and person add their number.
    """
    order = ("folioviv", "anio", "foliohog", "numren", "id_viv", "id_persona")
    parts = []
    for name in KEYED_TABLES:
        spec = SPECS[name]
        rep = integrity.repeated_keys(_normalized(raw, name), list(spec.key))
        anio = F.col("anio") if spec.wave else F.lit(None).cast("int")
        parts.append(rep.select(
            F.lit(name).alias("tabla"),
            F.concat_ws("|", *[F.col(k).cast("string") for k in order if k in spec.key]).alias("clave_registro"),
            anio.cast("int").alias("anio"),
            F.col("filas").cast("bigint"), F.col("distintas").cast("bigint")))
    return _union(parts)


def orphan_row_report(raw) -> DataFrame:
    """Child rows whose parent key is missing from the raw parent table, per table and wave."""
    parts = []
    for name in CHILD_TABLES:
        spec = SPECS[name]
        lost = integrity.orphans(_normalized(raw, name), _normalized(raw, spec.parent),
                                 list(spec.parent_key))
        parts.append(lost.groupBy("anio").agg(F.count(F.lit(1)).alias("huerfanas")).select(
            F.lit(name).alias("tabla"), F.lit(spec.parent).alias("tabla_padre"),
            F.col("anio").cast("int"), F.col("huerfanas").cast("bigint")))
    return _union(parts)


def validation_summary(raw) -> DataFrame:
    """One row per (tabla, control) with the number of cases and whether it passed."""
    parts = []
    for name in ALL_TABLES:
        spec = SPECS[name]
        df = _normalized(raw, name)
        parts.append(integrity.rows_with_nulls(df, list(spec.required), None)
                     .select(F.lit(name).alias("tabla"), F.lit("nulos").alias("control"), "casos"))
        if name in KEYED_TABLES:
            rep = integrity.repeated_keys(df, list(spec.key))
            parts.append(rep.agg(F.count(F.lit(1)).alias("casos")).select(
                F.lit(name).alias("tabla"), F.lit("duplicados").alias("control"), "casos"))
        if name in CHILD_TABLES:
            lost = integrity.orphans(df, _normalized(raw, spec.parent), list(spec.parent_key))
            parts.append(lost.agg(F.count(F.lit(1)).alias("casos")).select(
                F.lit(name).alias("tabla"), F.lit("huerfanos").alias("control"), "casos"))
    out = _union(parts).select("tabla", "control", F.col("casos").cast("bigint"))
    return out.withColumn("ok", F.col("casos") == 0)


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def census_column_audit(spark: SparkSession, census: DataFrame) -> DataFrame:
    """Whether each of the twelve required census columns is present (case and spaces ignored)."""
    present = {c.strip().lower() for c in census.columns}
    rows = []
    for i, col in enumerate(presets.CENSUS_REQUIRED_COLUMNS, start=1):
        ok = col in present
        if not ok:
            msg = f"census input lacks required column {col!r}"
            warnings.warn(msg, stacklevel=2)
            log.warning(msg)
        rows.append((i, col, ok))
    return spark.createDataFrame(rows, "posicion int, columna string, presente boolean")


def census_preview(census: DataFrame, rows: int = 5) -> DataFrame:
    """A few raw census rows restricted to the required columns, as delivered."""
    by_name = {c.strip().lower(): c for c in census.columns}
    types = {f.name: f.dataType for f in SPECS["censo_2020"].schema.fields}
    cols = [F.col(by_name[c]).alias(c) if c in by_name else F.lit(None).cast(types[c]).alias(c)
            for c in presets.CENSUS_REQUIRED_COLUMNS]
    return census.select(*cols).limit(rows)


def quarantine_summary(clean) -> DataFrame:
    """Rejected rows per table, wave and reason, from the loaders' quarantines.

    ``clean`` is a ``CleanSurvey``; the census has no wave (NULL).
    """
    parts = []
    for name in ALL_TABLES:
        q = clean.loaded(name).quarantine
        anio = F.col("anio") if SPECS[name].wave else F.lit(None).cast("int")
        parts.append(q.groupBy(anio.alias("anio"), "motivo").agg(F.count(F.lit(1)).alias("filas"))
                     .select(F.lit(name).alias("tabla"), F.col("anio").cast("int"), "motivo",
                             F.col("filas").cast("bigint")))
    return _union(parts)
