"""Generic integrity checks: NULL required columns, repeated keys and orphan rows.

Each check is one aggregation or one anti join. Repeated keys are found in
two aggregation steps (rows per distinct row, then distinct rows per key)
so that a key holding a large share of the rows is combined map-side
instead of landing whole in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _any_null(cols) -> Column:
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in cols])


def null_counts(df: DataFrame, required: list[str], by: str | None) -> DataFrame:
    """(by, columna, nulos) for each required column with at least one NULL."""
    keys = [by] if by else []
    wide = df.groupBy(*keys).agg(*[F.count_if(F.col(c).isNull()).alias(f"_n_{c}") for c in required])
    pairs = ", ".join(f"'{c}', `_n_{c}`" for c in required)
    long = wide.select(*keys, F.expr(f"stack({len(required)}, {pairs}) as (columna, nulos)"))
    return long.where(F.col("nulos") > 0)


def rows_with_nulls(df: DataFrame, required: list[str], by: str | None) -> DataFrame:
    """(by, casos): rows with at least one NULL required column."""
    keys = [by] if by else []
    return df.groupBy(*keys).agg(F.count_if(_any_null(required)).alias("casos"))


def repeated_keys(df: DataFrame, key: list[str]) -> DataFrame:
    """Keys present in two or more rows: key columns, ``filas`` and ``distintas``.

    Rows with a NULL key part are ignored. ``distintas`` counts distinct
    rows (all columns), so 1 marks pure repeats.
    """
    rows = df.where(~_any_null(key))
    per_row = rows.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_c"))
    return (per_row.groupBy(*key)
            .agg(F.sum("_c").alias("filas"), F.count(F.lit(1)).alias("distintas"))
            .where(F.col("filas") > 1))


def orphans(child: DataFrame, parent: DataFrame, key: list[str]) -> DataFrame:
    """Child rows with a complete key that matches no parent row."""
    rows = child.where(~_any_null(key))
    return rows.join(parent.select(*key).where(~_any_null(key)).distinct(), key, "left_anti")
