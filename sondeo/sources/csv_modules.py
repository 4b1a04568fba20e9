"""Headed CSV module files, one per module and wave, bound by header name.

Each file is read on its own: CSV columns bind by position within a
file, so files whose headers differ in order or case must not share one
read. Headers are trimmed and lower-cased (a byte-order mark is dropped),
the wave is stamped from the file name, and only declared columns are
kept, absent ones as NULL. Values stay text; the loaders parse them.
"""

from __future__ import annotations

import logging
import re
import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sondeo.sources.sinks import exists

log = logging.getLogger(__name__)

BOM = "\ufeff"


def clean_header(name: str) -> str:
    return name.replace(BOM, "").strip().lower()


def normalize_headers(df: DataFrame) -> DataFrame:
    return df.toDF(*[clean_header(c) for c in df.columns])


def conform(df: DataFrame, schema: StructType, keep_text: bool = True) -> DataFrame:
    """Declared columns in declared order; absent ones NULL. Text unless ``keep_text`` is False."""
    present = set(df.columns)
    cols = []
    for f in schema.fields:
        t = "string" if keep_text else f.dataType
        cols.append((F.col(f.name) if f.name in present else F.lit(None)).cast(t).alias(f.name))
    return df.select(*cols)


def read_csv_file(spark: SparkSession, path: str) -> DataFrame:
    """One headed CSV (file or folder of parts) with every value as text."""
    df = (spark.read.option("header", True).option("escape", '"').option("inferSchema", False)
          .option("mode", "PERMISSIVE").csv(path))
    return normalize_headers(df)


def read_module(spark: SparkSession, folder: str, module: str, year: int,
                schema: StructType) -> DataFrame | None:
    """``{folder}/{module}_{year}.csv`` in the declared layout with ``anio`` stamped, or None if absent."""
    path = f"{folder.rstrip('/')}/{module}_{year}.csv"
    if not exists(spark, path):
        msg = f"module file {path} is missing; skipped"
        warnings.warn(msg, stacklevel=2)
        log.warning(msg)
        return None
    df = read_csv_file(spark, path).withColumn("anio", F.lit(year))
    return conform(df, schema).withColumn("anio", F.lit(year).cast("int"))


def module_years(spark: SparkSession, folder: str, modules) -> dict[str, set[int]]:
    """The years for which each module has a ``{module}_{year}.csv`` in the folder."""
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/*.csv")
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
    years: dict[str, set[int]] = {m: set() for m in modules}
    for status in found:
        name = re.fullmatch(r"(.+)_(\d{4})\.csv", status.getPath().getName())
        if name and name[1] in years:
            years[name[1]].add(int(name[2]))
    return years


def scan_module(spark: SparkSession, folder: str, module: str, years, schema: StructType) -> DataFrame:
    """All waves of one module stacked by column name; missing files are skipped."""
    parts = [p for p in (read_module(spark, folder, module, y, schema) for y in years) if p is not None]
    if not parts:
        return spark.createDataFrame([], conform(spark.createDataFrame([], schema), schema).schema)
    return stack_by_name(parts)


def stack_by_name(parts: list[DataFrame]) -> DataFrame:
    """Union by column name; a column missing from a part is NULL in its rows."""
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p, allowMissingColumns=True)
    return out


def stack_waves(parts: list[DataFrame], schema: StructType) -> DataFrame:
    """Per-wave extracts with different column sets, stacked into the declared layout."""
    return conform(stack_by_name(parts), schema, keep_text=False).where(F.col("anio").isNotNull())
