"""Writing intermediate results to the shared folder.

Spark's commit protocol publishes a job's output only when the job commits, so
a folder that was written is complete. Stored tables are described by
``sources.versions``.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

NO_WAVE = "__HIVE_DEFAULT_PARTITION__"


def wave_path(path: str, wave, wave_col: str = "anio") -> str:
    return f"{path.rstrip('/')}/{wave_col}={NO_WAVE if wave is None else wave}"


def exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)


def size_of(spark: SparkSession, path: str) -> int:
    """Bytes in all files below a folder."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getContentSummary(p).getLength()


@contextmanager
def staged(df: DataFrame, label: str) -> Iterator[DataFrame]:
    """Like ``stage`` for results that are needed only inside the block; the folder goes with it."""
    from sondeo.session import fresh_folder

    spark, path = df.sparkSession, fresh_folder(df.sparkSession, label)
    try:
        df.write.parquet(path)
        yield spark.read.schema(df.schema).parquet(path)
    finally:
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def stage(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to a new folder below the shared root and read it back.

    This cuts the lineage like ``checkpoint()`` but computes ``df`` a single
    time and keeps it columnar, so later scans prune columns and push
    filters down. Used where a result is read several times or must stay
    fixed across task retries.
    """
    from sondeo.session import fresh_folder

    spark = df.sparkSession
    path = fresh_folder(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
