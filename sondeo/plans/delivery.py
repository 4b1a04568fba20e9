"""Loading a delivery of CSV files: the survey modules of every wave, and the census.

The folder holds ``{module}_{year}.csv`` for each module and wave; the
census lies in a folder tree of its own, as its largest CSV. A CSV may be
one file or a folder of parts.
"""

from __future__ import annotations

import posixpath
import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sondeo import schemas
from sondeo.plans.load import LOAD_ORDER, Warehouse, load_all, load_report
from sondeo.presets import MODULE_TABLES
from sondeo.sources import census_files, csv_modules

LAYOUTS = {"viviendas": schemas.VIVIENDAS, "hogares": schemas.HOGARES, "poblacion": schemas.POBLACION_RAW,
           "ingresos": schemas.INGRESOS, "gastos_persona": schemas.GASTOS_PERSONA, "gastos_hogar": schemas.GASTOS_HOGAR}


def load_file_delivery(spark: SparkSession, folder: str, census_folder: str, wh: Warehouse) -> DataFrame:
    """Load all files into the clean tables of ``wh``, parents first; rows read, loaded and rejected per file.

    A module without a file for one of the delivered years is warned about
    and skipped, and so is a file whose load fails; the others still load.
    """
    years = csv_modules.module_years(spark, folder, MODULE_TABLES)
    every_year = sorted(set().union(*years.values()))
    files, raw = [], {}
    for module, table in MODULE_TABLES.items():
        if years[module]:
            raw[table] = csv_modules.scan_module(spark, folder, module, every_year, LAYOUTS[table])
            files += [(f"{module}_{year}.csv", table, year) for year in sorted(years[module])]
        else:
            warnings.warn(f"the delivery has no file of module {module}; skipped", stacklevel=2)
    census = census_files.largest_csv(spark, census_folder)
    if census is not None:
        raw["censo_2020"] = csv_modules.read_csv_file(spark, census)
        files.append((posixpath.basename(census), "censo_2020", None))

    errors = load_all(raw, wh, tables=tuple(t for t in LOAD_ORDER if t in raw))
    for table, error in errors.items():
        warnings.warn(f"{table} was not loaded: {error}", stacklevel=2)
    loaded = tuple(t for t in LOAD_ORDER if t in raw and t not in errors)
    listed = spark.createDataFrame([f for f in files if f[1] in loaded], "archivo string, tabla string, anio int")
    counts = ("leidas", "cargadas", "rechazadas")
    if not loaded:
        return listed.select("*", *[F.lit(0).cast("bigint").alias(c) for c in counts])
    report = load_report(wh, tables=loaded).withColumnsRenamed({"tabla": "_tabla", "anio": "_anio"})
    return (listed.join(report, (F.col("tabla") == F.col("_tabla")) & F.col("anio").eqNullSafe(F.col("_anio")), "left")
            .select("archivo", "tabla", "anio", *[F.coalesce(c, F.lit(0).cast("bigint")).alias(c) for c in counts]))
