"""Cleaning and validation of the raw survey modules and the census.

Each loader turns a raw table into a clean table in the declared layout
plus a quarantine of rejected rows with a reason:

* keys are normalised (trimmed, cut at the first '.', blank as NULL, zero
  padded where the survey pads them);
* in keyed tables, rows identical in every column count once, and a key
  that still has several distinct rows is rejected with all its rows;
* a row whose parent is not in the clean parent table is rejected.

Whole rows stay where they are read. Checks move keys only, combined before
the shuffle, and store the few that repeat or lack a parent; these are then
joined to the rows. ``plans.load`` stores the results.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StringType

from sondeo.functions.keys import (
    blank_as_null,
    cut_at_dot,
    normalize_id,
    pad_left,
    parse_int_code,
    strip_zero_decimal,
)
from sondeo.schemas import SPECS, TableSpec
from sondeo.sources.sinks import stage

REASON_REQUIRED = "requerido_nulo"
REASON_REPEATED_KEY = "clave_repetida"
REASON_NO_PARENT = "sin_padre"


@dataclass
class Loaded:
    """Clean rows and quarantined rows (clean layout plus ``motivo``) of one table."""

    name: str
    clean: DataFrame
    quarantine: DataFrame


def _present(df: DataFrame, name: str) -> bool:
    return name in df.columns


def _as_int(df: DataFrame, name: str) -> Column:
    if not _present(df, name):
        return F.lit(None).cast("int")
    t = df.schema[name].dataType
    if isinstance(t, StringType):
        return parse_int_code(name)
    return F.col(name).cast("int")


def _as_double(df: DataFrame, name: str) -> Column:
    if not _present(df, name):
        return F.lit(None).cast("double")
    t = df.schema[name].dataType
    x = blank_as_null(name).try_cast("double") if isinstance(t, StringType) else F.col(name).cast("double")
    return F.when(~F.isnan(x), x)


def _text(df: DataFrame, name: str, fn) -> Column:
    if not _present(df, name):
        return F.lit(None).cast("string")
    return fn(F.col(name))


def _typed(df: DataFrame, spec: TableSpec, special: dict[str, Column]) -> DataFrame:
    """Select the declared columns: special expressions first, else a type-driven cast."""
    out = []
    for f in spec.schema.fields:
        if f.name in special:
            e = special[f.name]
        elif isinstance(f.dataType, IntegerType):
            e = _as_int(df, f.name)
        elif isinstance(f.dataType, DoubleType):
            e = _as_double(df, f.name)
        else:
            e = _text(df, f.name, lambda c: c.cast("string"))
        out.append(e.cast(f.dataType).alias(f.name))
    return df.select(*out)


def _survey_keys(df: DataFrame) -> dict[str, Column]:
    keys = {
        "folioviv": _text(df, "folioviv", lambda c: normalize_id(c, 10)),
        "foliohog": _text(df, "foliohog", lambda c: normalize_id(c)),
        "numren": _text(df, "numren", lambda c: normalize_id(c, 2)),
    }
    return keys


def normalize_viviendas(raw: DataFrame) -> DataFrame:
    ubica = _text(raw, "ubica_geo", lambda c: pad_left(cut_at_dot(c), 5))
    given = _text(raw, "entidad", lambda c: pad_left(cut_at_dot(c), 2))
    special = _survey_keys(raw) | {
        "ubica_geo": ubica,
        "entidad": F.coalesce(given, F.substring(ubica, 1, 2)),
        "tam_loc": _text(raw, "tam_loc", blank_as_null),
        "est_dis": _text(raw, "est_dis", blank_as_null),
        "upm": _text(raw, "upm", blank_as_null),
    }
    return _typed(raw, SPECS["viviendas"], special)


def normalize_hogares(raw: DataFrame) -> DataFrame:
    special = _survey_keys(raw) | {"educa_jefe": _text(raw, "educa_jefe", blank_as_null)}
    return _typed(raw, SPECS["hogares"], special)


def normalize_poblacion(raw: DataFrame) -> DataFrame:
    codes = ["otorg_b", "no_asisb"] + [f.name for f in SPECS["poblacion"].schema.fields
                                       if f.name.startswith("disc_")]
    special = _survey_keys(raw) | {"tiene_b": _text(raw, "tiene_b", parse_int_code)}
    special |= {c: _text(raw, c, strip_zero_decimal) for c in codes}
    return _typed(raw, SPECS["poblacion"], special)


def _normalize_lines(raw: DataFrame, name: str) -> DataFrame:
    special = _survey_keys(raw) | {"clave": _text(raw, "clave", blank_as_null)}
    return _typed(raw, SPECS[name], special)


def normalize_ingresos(raw: DataFrame) -> DataFrame:
    return _normalize_lines(raw, "ingresos")


def normalize_gastos_persona(raw: DataFrame) -> DataFrame:
    return _normalize_lines(raw, "gastos_persona")


def normalize_gastos_hogar(raw: DataFrame) -> DataFrame:
    return _normalize_lines(raw, "gastos_hogar")


def normalize_censo(raw: DataFrame) -> DataFrame:
    special = {
        "id_viv": _text(raw, "id_viv", lambda c: normalize_id(c)),
        "id_persona": _text(raw, "id_persona", lambda c: normalize_id(c)),
        "ent": _text(raw, "ent", lambda c: normalize_id(c, 2)),
    }
    return _typed(raw, SPECS["censo_2020"], special)


NORMALIZERS = {
    "viviendas": normalize_viviendas,
    "hogares": normalize_hogares,
    "poblacion": normalize_poblacion,
    "ingresos": normalize_ingresos,
    "gastos_persona": normalize_gastos_persona,
    "gastos_hogar": normalize_gastos_hogar,
    "censo_2020": normalize_censo,
}


def _any_null(cols) -> Column:
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])


def _with_flag(rows: DataFrame, keys: DataFrame, flag: str) -> DataFrame:
    """Rows with ``flag`` true where their key columns are listed in ``keys`` (each once), else NULL."""
    return rows.join(keys.withColumn(flag, F.lit(True)), keys.columns, "left")


def flag_repeats(rows: DataFrame, by: list[str]) -> DataFrame:
    """Rows with ``_again`` true where a hash of columns ``by`` occurs more than once, else NULL; only hashes are moved."""
    hashed = rows.withColumn("_hash", F.xxhash64(*by))
    again = stage(hashed.groupBy("_hash").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("_hash"), "repeated-hashes")
    return _with_flag(hashed, again, "_again").drop("_hash")


def _settled(norm: DataFrame, spec: TableSpec) -> DataFrame:
    """Rows of a keyed table with ``motivo``: identical rows once, all rows of a conflicting key rejected.

    Rows are not moved to find repeats: only a hash of each key is, and just the
    rows whose hash occurs again are compared.
    """
    key, missing = list(spec.key), _any_null(spec.required)
    flagged = flag_repeats(norm, key)
    apart = missing | F.col("_again").isNotNull()
    compared = stage(flagged.where(apart).select(*spec.columns).distinct(), "repeated-rows")
    several = compared.groupBy(*key).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select(*key)
    reason = F.when(missing, REASON_REQUIRED).when(F.col("_several"), REASON_REPEATED_KEY)
    return (flagged.where(~apart).select(*spec.columns, F.lit(None).cast("string").alias("motivo"))
            .unionByName(_with_flag(compared, several, "_several").select(*spec.columns, reason.alias("motivo"))))


def checked(name: str, raw: DataFrame, parent_clean: DataFrame | None = None) -> DataFrame:
    """One raw table normalised, each row with the reason for its rejection in ``motivo`` (NULL if accepted)."""
    return _checked(NORMALIZERS[name](raw), SPECS[name], parent_clean)


def _checked(norm: DataFrame, spec: TableSpec, parent: DataFrame | None) -> DataFrame:
    missing = _any_null(spec.required)
    rows = _settled(norm, spec) if spec.key else norm.withColumn("motivo", F.when(missing, REASON_REQUIRED))
    if parent is not None:
        # Only keys are moved to find those without a parent; usually they are few enough to broadcast.
        keys = list(spec.parent_key)
        orphans = stage(norm.where(~missing).select(*keys).distinct().join(parent.select(*keys), keys, "left_anti"), "keys-without-parent")
        reason = F.coalesce("motivo", F.when(F.col("_orphan"), REASON_NO_PARENT))
        rows = _with_flag(rows, orphans, "_orphan").withColumn("motivo", reason)
    return rows.select(*spec.columns, "motivo")


def classify(norm: DataFrame, spec: TableSpec, parent: DataFrame | None = None) -> Loaded:
    """Split normalised rows into accepted rows and quarantined rows with a ``motivo``.

    Keyed tables count identical rows once and reject every row of a key
    that still has several distinct rows; line tables keep repeats.
    """
    rows = _checked(norm, spec, parent)
    return Loaded(spec.name, rows.where("motivo IS NULL").select(*spec.columns), rows.where("motivo IS NOT NULL"))


def load(name: str, raw: DataFrame, parent_clean: DataFrame | None = None) -> Loaded:
    """Normalise, validate and split one raw table against its clean parent."""
    return classify(NORMALIZERS[name](raw), SPECS[name], parent_clean)


class CleanSurvey:
    """Cleaned tables of one raw delivery, each loaded against its clean parent.

    ``raw`` maps table names to raw DataFrames (for example ``RawTables``).
    Nothing is stored; ``plans.load.StoredSurvey`` keeps the tables for later jobs.
    """

    def __init__(self, raw):
        self.raw = raw
        self._loaded: dict[str, Loaded] = {}

    def loaded(self, name: str) -> Loaded:
        if name not in self._loaded:
            spec = SPECS[name]
            parent = self.loaded(spec.parent).clean if spec.parent else None
            self._loaded[name] = load(name, self.raw[name], parent)
        return self._loaded[name]

    def __getitem__(self, name: str) -> DataFrame:
        return self.loaded(name).clean
