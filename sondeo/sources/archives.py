"""Zipped module archives, read in parallel as Spark rows.

Archives are listed with the ``binaryFile`` source and parsed inside tasks by
``mapInPandas``: every archive is opened where its row lives, its CSV members
are found (any case), the last CSV member in archive order is taken as the
module, and its rows are yielded in chunks, so no archive passes through the
driver and many archives are parsed at once. Other members are ignored.

Small archives arrive with their bytes. Of larger ones only the path travels,
and the task reads the file as a stream from its file system (a local or
mounted folder, HDFS, S3 or GCS), so memory doesn't grow with the archive.
"""

from __future__ import annotations

import io
import re
import zipfile
from urllib.parse import quote

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from sondeo.sources.csv_modules import clean_header

CHUNK_ROWS = 100_000
#: Larger archives are read as a stream.
MOST_BYTES_IN_MEMORY = 64 << 20
YEAR_IN_NAME = re.compile(r"(?<!\d)(\d{4})(?!\d)")


def module_member(names: list[str]) -> str | None:
    """The member taken as the module: the last CSV member in archive order."""
    csv = [n for n in names if n.lower().endswith(".csv") and not n.endswith("/")]
    return csv[-1] if csv else None


def year_of(path: str) -> int | None:
    """The wave written in an archive's file name (the last four-digit group)."""
    name = path.rsplit("/", 1)[-1]
    found = YEAR_IN_NAME.findall(name)
    return int(found[-1]) if found else None


def _opened(path: str, content: bytes | None):
    """The archive as a file that can be read from any position."""
    if content is not None:
        return io.BytesIO(content)
    system, name = fs.FileSystem.from_uri(quote(re.sub(r"^file:/+", "file:///", path), safe=":/@"))
    return system.open_input_file(name)


def _parser(columns: list[str]):
    out_cols = [*columns, "anio"]

    def parse(batches):
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                with _opened(path, content) as file, zipfile.ZipFile(file) as zf:
                    member = module_member(zf.namelist())
                    if member is None:
                        continue
                    year = year_of(path)
                    with zf.open(member) as fh:
                        text = io.TextIOWrapper(fh, encoding="utf-8-sig", newline="")
                        for chunk in pd.read_csv(text, dtype=str, keep_default_na=False,
                                                 na_values=[""], chunksize=CHUNK_ROWS):
                            chunk.columns = [clean_header(c) for c in chunk.columns]
                            frame = pd.DataFrame({c: chunk[c] if c in chunk.columns else None
                                                  for c in columns})
                            frame = frame.astype(object).where(frame.notna(), None)
                            frame["anio"] = year
                            yield frame[out_cols]
    return parse


def read_zip_modules(spark: SparkSession, path: str, columns: list[str],
                     most_bytes: int = MOST_BYTES_IN_MEMORY) -> DataFrame:
    """Rows of every archive under ``path`` as text columns plus the wave from the file name."""
    archives = (spark.read.format("binaryFile").option("pathGlobFilter", "*.[zZ][iI][pP]")
                .option("recursiveFileLookup", "true").load(path))
    small = archives.where(F.col("length") <= most_bytes).select("path", "content")
    large = archives.where(F.col("length") > most_bytes).select("path").repartition("path").withColumn("content", F.lit(None).cast("binary"))
    schema = StructType([StructField(c, StringType(), True) for c in columns]
                        + [StructField("anio", IntegerType(), True)])
    return small.unionByName(large).mapInPandas(_parser(columns), schema)
