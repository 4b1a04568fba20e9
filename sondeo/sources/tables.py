"""Reading the raw module tables and stored tables from Parquet folders."""

from __future__ import annotations

from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sondeo.sources.sinks import exists

RAW_TABLES = (
    "viviendas", "hogares", "poblacion", "ingresos", "gastos_persona",
    "gastos_hogar", "censo_2020", "oferta_educativa",
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table stored as ``{folder}/{name}.parquet``."""
    return spark.read.parquet(table_path(folder, name))


class RawTables:
    """Lazy access to the raw survey and census tables of one delivery folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._cache: dict[str, DataFrame] = {}
        self._files: dict[str, str] | None = None
        self._listing = Lock()

    def fingerprint(self, name: str) -> str:
        """Changes when a file of the table is added, removed or written again ('' for a table without files)."""
        with self._listing:
            return (self._files or self._list()).get(name, "")

    def _list(self) -> dict[str, str]:
        there = [table_path(self.folder, t) for t in RAW_TABLES if exists(self.spark, table_path(self.folder, t))]
        self._files = {}
        if there:
            files = self.spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(there).select("path", "length", "modificationTime")
            table = F.coalesce(*[F.when(F.contains("path", F.lit(f"/{t}.parquet")), t) for t in RAW_TABLES])
            rows = files.groupBy(table.alias("tabla")).agg(
                F.count("*"), F.sum("length"), F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(20,0)"))).collect()
            self._files = {r[0]: " ".join(map(str, r[1:])) for r in rows}
        return self._files

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.folder, name)
        return self._cache[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in RAW_TABLES:
            raise AttributeError(name)
        return self[name]
