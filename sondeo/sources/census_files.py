"""Finding the census delivery: the largest CSV file anywhere below a folder.

Deliveries hold the data file beside smaller CSVs (a data dictionary, code
lists) and other files, in sub-folders, with extensions in any case. The
file listing is a ``binaryFile`` scan that selects only ``path`` and
``length``, so file contents are not read; the choice is a one-row top-k.
A folder named like a CSV file holds the parts of one CSV.
"""

from __future__ import annotations

import logging
import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from sondeo.sources.csv_modules import conform, read_csv_file

log = logging.getLogger(__name__)


def largest_csv(spark: SparkSession, folder: str) -> str | None:
    """Path of the CSV with the most bytes; on equal size the smallest path. None if none."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .option("pathGlobFilter", "*.[cC][sS][vV]").load(folder)
             .groupBy(F.regexp_extract("path", r"(?i)^(.*?\.csv)(?=/|$)", 1).alias("path")).agg(F.sum("length").alias("length")))
    top = files.orderBy(F.desc("length"), F.asc("path")).limit(1).collect()
    if not top:
        msg = f"no CSV file found below {folder}"
        warnings.warn(msg, stacklevel=2)
        log.warning(msg)
        return None
    return top[0]["path"]


def read_largest_csv(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """The largest CSV below ``folder`` in the declared layout (as text); empty if there is none."""
    path = largest_csv(spark, folder)
    if path is None:
        return conform(spark.createDataFrame([], schema), schema)
    return conform(read_csv_file(spark, path), schema)
