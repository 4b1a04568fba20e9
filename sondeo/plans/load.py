"""Storing loads: clean tables, quarantines, load reports, wave reloads and refreshes.

Layout below a warehouse folder::

    clean/{table}/datos-*/aceptada=true    clean rows, survey tables partitioned by anio
    clean/{table}/datos-*/aceptada=false   rejected rows with ``motivo``
    derived/{name}/datos-*                 intermediate tables and the analytic table

Each table is loaded against its parent's *stored* clean table, so a child's
plan is a scan plus its own checks rather than its ancestors' whole cleaning.
One write job stores accepted and rejected rows and counts them on the way; the
waves it covers then switch together (``sources.versions``), so a stopped load
leaves the tables as they were.

With every wave goes a digest of the raw rows it came from and of its parent's.
``StoredSurvey`` uses it to load again only what changed in a delivery.
"""

from __future__ import annotations

import hashlib
import logging
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from sondeo.plans import analytic
from sondeo.plans.ingest import Loaded, checked
from sondeo.presets import CENSUS_REQUIRED_COLUMNS
from sondeo.schemas import SPECS, SURVEY_LOAD_ORDER
from sondeo.session import compile_wide_tables
from sondeo.sources.sinks import wave_path
from sondeo.sources.versions import VersionedTable

log = logging.getLogger(__name__)

LOAD_ORDER = (*SURVEY_LOAD_ORDER, "censo_2020")
REPORT = "tabla string, anio int, leidas bigint, cargadas bigint, rechazadas bigint"
#: Part of every digest; raise it when cleaning or a derived table changes, so that stored ones are built anew.
RULES = 1


#: Derived tables with the clean tables each is made from.
DERIVED = {
    "households": ("viviendas", "hogares", "gastos_hogar"),
    "persons": ("poblacion",),
    "head_spouse": ("poblacion",),
    "income": ("ingresos", "gastos_persona"),
    "peer_wages": ("viviendas", "hogares", "poblacion", "ingresos"),
    "state_indicators": ("censo_2020",),
}
ANALYTIC = "analytic_table"
SOURCES = DERIVED | {ANALYTIC: LOAD_ORDER}


def _digest(*parts) -> str:
    return hashlib.sha1(repr((RULES, *parts)).encode()).hexdigest()


def _wave(key: str) -> int | None:
    return int(key) if key else None


def _key(wave: int | None) -> str:
    return "" if wave is None else str(wave)


class Warehouse:
    """Paths and readers of the stored tables below ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        compile_wide_tables(spark)

    def clean_path(self, name: str) -> str:
        return f"{self.root}/clean/{name}"

    def stored(self, name: str) -> VersionedTable:
        return VersionedTable(self.spark, self.clean_path(name))

    def waves(self, name: str) -> dict[str, dict]:
        """What is stored of a clean table, by wave (the census and rows without a wave: '')."""
        return self.stored(name).current().get("olas", {})

    def _read(self, name: str, accepted: bool) -> DataFrame:
        spec, counted = SPECS[name], "cargadas" if accepted else "rechazadas"
        schema = spec.schema if accepted else StructType([*spec.schema.fields, StructField("motivo", StringType())])
        paths: dict[str, list[str]] = {}
        for key, wave in self.waves(name).items():
            if wave[counted]:
                base = f"{self.clean_path(name)}/{wave['carpeta']}/aceptada={str(accepted).lower()}"
                paths.setdefault(base, []).append(wave_path(base, _wave(key)) if spec.wave else base)
        parts = [self.spark.read.schema(schema).option("basePath", base).parquet(*p).select(*schema.fieldNames()) for base, p in sorted(paths.items())]
        return reduce(DataFrame.unionByName, parts) if parts else self.spark.createDataFrame([], schema)

    def clean(self, name: str) -> DataFrame:
        return self._read(name, accepted=True)

    def quarantine(self, name: str) -> DataFrame:
        return self._read(name, accepted=False)

    def _derived_table(self, name: str) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.root}/derived/{name}")

    def derived_info(self, name: str) -> dict:
        return self._derived_table(name).current()

    def derived(self, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/derived/{name}/{self.derived_info(name)['carpeta']}")

    def store_derived(self, name: str, df: DataFrame) -> DataFrame:
        """Replace a derived table and return it as stored."""
        table, counted = self._derived_table(name), Observation()
        source = _origin(self, SOURCES[name]) if name in SOURCES else None
        folder = table.new_folder()
        df.observe(counted, F.count(F.lit(1)).alias("filas")).write.parquet(f"{table.path}/{folder}")
        table.publish(lambda _: {"carpeta": folder, "filas": counted.get["filas"], "origen": source})
        return self.derived(name)

    def __getitem__(self, name: str) -> DataFrame:
        return self.clean(name)


def _in_waves(waves) -> Column:
    return reduce(lambda a, b: a | b, [F.col("anio").cast("int").eqNullSafe(F.lit(w).cast("int")) for w in waves])


def raw_waves(name: str, raw: DataFrame) -> dict[str, tuple[int, str]]:
    """Rows and a digest of their content, whatever their order, per wave of a raw table."""
    anio = F.col("anio").cast("int") if SPECS[name].wave else F.lit(None).cast("int")
    content = F.xxhash64(*[F.col(f"`{c}`") for c in raw.columns]).cast("decimal(20,0)")
    rows = raw.groupBy(anio.alias("_anio")).agg(F.count(F.lit(1)).alias("n"), F.sum(content).alias("rows")).collect()
    return {_key(r["_anio"]): (r["n"], str(r["rows"])) for r in rows if r["n"]}


def store_table(wh: Warehouse, name: str, raw: DataFrame, parent_clean: DataFrame | None,
                waves=None, files: str | None = None, read: dict[str, tuple[int, str]] | None = None) -> None:
    """Clean one raw table and store its clean rows and its quarantine.

    Of a survey table exactly the given waves are replaced (by default those
    in ``raw``, and rows without a wave), also where one ends up empty.
    files identifies the input of a load of the whole table (``_input``), read is
    ``raw_waves`` of the whole table if it is known.
    """
    spec, table = SPECS[name], wh.stored(name)
    if name == "censo_2020":
        missing = set(CENSUS_REQUIRED_COLUMNS) - {c.strip().lower() for c in raw.columns}
        if missing:
            raise ValueError(f"the census delivery lacks the columns {sorted(missing)}")
    read = raw_waves(name, raw) if read is None else read
    keys = ({"", *read} if waves is None else {_key(w) for w in waves}) or {""}
    parents = {k: w["origen"] for k, w in wh.waves(spec.parent).items()} if spec.parent else {}

    rows = checked(name, raw, parent_clean).withColumn("aceptada", F.col("motivo").isNull())
    counted, counts = Observation(), []
    for k in sorted(keys):
        here = F.col("anio").eqNullSafe(F.lit(_wave(k)).cast("int")) if spec.wave else F.lit(True)
        counts += [F.count_if(here & F.col("aceptada")).alias(f"cargadas{k}"), F.count_if(here & ~F.col("aceptada")).alias(f"rechazadas{k}")]
    folder = table.new_folder()
    (rows.observe(counted, *counts).write.partitionBy("aceptada", *(["anio"] if spec.wave else []))
     .parquet(f"{table.path}/{folder}"))

    def change(now: dict) -> dict:
        kept = {k: w for k, w in now.get("olas", {}).items() if k not in keys}
        new = {k: {"carpeta": folder, "leidas": read[k][0], "cargadas": counted.get[f"cargadas{k}"], "rechazadas": counted.get[f"rechazadas{k}"],
                   "origen": _digest(read[k], parents.get(k))} for k in keys if k in read}
        whole = files if set(read) == {*kept, *new} else None
        return {"olas": kept | new, "ultima": sorted(new), "archivos": whole}

    table.publish(change)


def _together(spark: SparkSession, task: Callable[[str], object], names) -> None:
    """Run ``task`` for all names at once; small jobs would leave most of a cluster idle one by one."""
    with ThreadPoolExecutor(len(names)) as pool:
        list(pool.map(inheritable_thread_target(spark)(task), names))


def _parents_first(spark: SparkSession, task: Callable[[str], object], tables) -> None:
    """Run ``task`` for each table after its parent's; tables that don't wait for each other run together."""
    depth: dict[str, int] = {}
    for name in LOAD_ORDER:
        depth[name] = depth.get(SPECS[name].parent, -1) + 1
    for level in sorted({depth[t] for t in tables}):
        _together(spark, task, [t for t in tables if depth[t] == level])


def load_all(raw, wh: Warehouse, waves: tuple[int, ...] | None = None,
             tables: tuple[str, ...] = LOAD_ORDER) -> dict[str, str]:
    """Load tables parents first; a failing table stops its children, and the others still run.

    With ``waves`` only those waves of the survey tables are loaded and
    replaced. Returns {table: error} for failures.
    """
    errors: dict[str, str] = {}

    def load_one(name: str) -> None:
        spec = SPECS[name]
        if spec.parent in errors:
            errors[name] = f"its parent {spec.parent} failed to load"
            log.error("load of %s skipped: %s", name, errors[name])
            return
        try:
            src, files = raw[name], None
            parent = wh.clean(spec.parent) if spec.parent else None
            if waves is not None:
                src = src.where(F.col("anio").isin(*waves))
                parent = parent.where(F.col("anio").isin(*waves)) if parent is not None else None
            else:
                files = _input(raw, wh, name)
            store_table(wh, name, src, parent, waves, files)
        except Exception as exc:  # a failed table must not stop the others
            errors[name] = str(exc)
            log.error("load of %s failed: %s", name, exc)

    _parents_first(wh.spark, load_one, [t for t in tables if waves is None or SPECS[t].wave])
    return errors


def load_report(wh: Warehouse, tables: tuple[str, ...] = LOAD_ORDER) -> DataFrame:
    """Rows read, loaded and rejected by the last load of each table, per wave (NULL for the census).

    The counts were taken while the tables were written; no data is read.
    """
    rows = []
    for name in tables:
        table = wh.stored(name).current()
        rows += [(name, _wave(k), *(table["olas"][k][c] for c in ("leidas", "cargadas", "rechazadas"))) for k in table.get("ultima", ())]
    return wh.spark.createDataFrame(rows, REPORT)


def reload_waves(raw, wh: Warehouse, waves: tuple[int, ...]) -> dict[str, str]:
    """Reload the given waves of every survey table and leave all others alone."""
    return load_all(raw, wh, waves=waves, tables=SURVEY_LOAD_ORDER)


def _origin(wh: Warehouse, tables: tuple[str, ...]) -> str:
    """Digest of the rows that the given clean tables hold."""
    return _digest(*[sorted((k, w["origen"]) for k, w in wh.waves(t).items()) for t in tables])


def _input(raw, wh: Warehouse, name: str) -> str | None:
    """Identifies the files of a raw table and its parent's rows; None for a delivery that isn't made of files."""
    parent = SPECS[name].parent
    return _digest(raw.fingerprint(name), _origin(wh, (parent,)) if parent else "") if hasattr(raw, "fingerprint") else None


class StoredSurvey:
    """The clean tables of a delivery, stored when first needed and reused while it stays the same.

    A table whose files have neither a new name, size nor time of change is
    read as stored. Otherwise its raw rows are compared by digest, and only
    waves that differ, or whose parent's wave does, are loaded again.
    """

    def __init__(self, raw, wh: Warehouse):
        self.raw, self.wh = raw, wh
        self._ready: dict[str, bool] = {}

    def ready(self, name: str) -> bool:
        """Bring one table (and its parents) up to date; whether anything had to be loaded."""
        if name in self._ready:
            return self._ready[name]
        spec, table = SPECS[name], self.wh.stored(name)
        if spec.parent:
            self.ready(spec.parent)
        files, now, changed = _input(self.raw, self.wh, name), table.current(), False
        if files is None or now.get("archivos") != files:
            parents = self.wh.waves(spec.parent) if spec.parent else {}
            read, stored = raw_waves(name, self.raw[name]), now.get("olas", {})
            wanted = {k: _digest(r, parents.get(k, {}).get("origen")) for k, r in read.items()}
            stale = {k for k in {*wanted, *stored} if wanted.get(k) != stored.get(k, {}).get("origen")}
            changed = bool(stale) or not now
            if changed:
                log.info("loading %s, waves %s", name, sorted(stale))
                raw, parent, waves = self.raw[name], self.wh.clean(spec.parent) if spec.parent else None, [_wave(k) for k in stale]
                if spec.wave and stale and stale != set(wanted):
                    raw, parent = raw.where(_in_waves(waves)), parent.where(_in_waves(waves)) if parent is not None else None
                store_table(self.wh, name, raw, parent, waves, files, read)
            else:
                table.publish(lambda known: known | {"archivos": files})
        self._ready[name] = changed
        return changed

    def prepare(self) -> StoredSurvey:
        """Bring all tables up to date, for jobs that read most of them."""
        _parents_first(self.wh.spark, self.ready, LOAD_ORDER)
        return self

    def __getitem__(self, name: str) -> DataFrame:
        self.ready(name)
        return self.wh.clean(name)

    def loaded(self, name: str) -> Loaded:
        return Loaded(name, self[name], self.wh.quarantine(name))


def refresh_derived(wh: Warehouse, only_changed: bool = False) -> dict[str, bool]:
    """Store the intermediate tables, then the analytic table built from the stored ones.

    With only_changed, tables whose sources are as they were stay untouched.
    Returns which ones were written.
    """
    fresh, written = analytic.derive(wh, wh.clean("censo_2020")), {}

    def build(name: str) -> None:
        written[name] = not only_changed or wh.derived_info(name).get("origen") != _origin(wh, SOURCES[name])
        if written[name]:
            df = getattr(fresh, name) if name != ANALYTIC else analytic.analytic_table(analytic.Derived(*[wh.derived(n) for n in DERIVED]))
            wh.store_derived(name, df)

    _together(wh.spark, build, list(DERIVED))
    build(ANALYTIC)
    return written


def full_refresh(raw, wh: Warehouse) -> DataFrame:
    """Load every table, rebuild the derived tables and the analytic table; rows per wave.

    Safe to rerun after a stop: each table switches only when it is complete. If
    any table fails to load, this raises before a derived table is touched.
    """
    errors = load_all(raw, wh)
    if errors:
        raise RuntimeError(f"derived tables left as they are, because loads failed: {errors}")
    refresh_derived(wh)
    return analytic.rows_per_wave(wh.derived(ANALYTIC).select(*analytic.ANALYTIC_COLUMNS))


#: Names under which a refresh reports the derived tables.
REPORTED = {"households": "household_profile", "persons": "person_profile", "head_spouse": "head_spouse_schooling", "income": "person_income"}


def refresh_changed(raw, wh: Warehouse) -> DataFrame:
    """Bring every stored table up to date and rebuild only what changed inputs reach.

    Returns tabla, filas (rows now stored) and rehecha (whether it was written
    anew). Inputs are compared by content, so files written again with the same
    rows change nothing.
    """
    survey = StoredSurvey(raw, wh).prepare()
    rows = []
    for name in LOAD_ORDER:
        changed = survey.ready(name)
        rows.append((name, sum(w["cargadas"] for w in wh.waves(name).values()), changed))
    written = refresh_derived(wh, only_changed=True)
    rows += [(REPORTED.get(name, name), wh.derived_info(name)["filas"], written[name]) for name in (*DERIVED, ANALYTIC)]
    return wh.spark.createDataFrame(rows, "tabla string, filas bigint, rehecha boolean")
