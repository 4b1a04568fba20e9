"""Survey-weighted means and rates as aggregate expressions.

These are ordinary ``sum`` aggregates, so Spark combines them map-side
before the shuffle and a very large group costs no more than a small one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def weighted_mean(value: str | Column, weight: str | Column, empty: float | None = 0.0) -> Column:
    """sum(value * weight) / sum(weight) over rows with both present.

    ``empty`` is returned when the weights sum to zero (or nothing is
    present); pass ``None`` to get NULL instead.
    """
    v = F.col(value) if isinstance(value, str) else value
    w = F.col(weight) if isinstance(weight, str) else weight
    ok = v.isNotNull() & w.isNotNull()
    ratio = F.try_divide(F.sum(F.when(ok, v * w)), F.sum(F.when(ok, w)))
    return ratio if empty is None else F.coalesce(ratio, F.lit(float(empty)))


def weighted_rate_by_group(df: DataFrame, keys: list[str], value: str, weight: str,
                           out: str = "tasa", drop_null_keys: bool = True,
                           count_as: str | None = None) -> DataFrame:
    """Weighted mean of ``value`` per group; groups with a NULL key are dropped."""
    rows = df
    if drop_null_keys:
        for k in keys:
            rows = rows.where(F.col(k).isNotNull())
    aggs = [weighted_mean(value, weight).alias(out)]
    if count_as:
        aggs.insert(0, F.count(F.lit(1)).alias(count_as))
    return rows.groupBy(*keys).agg(*aggs)


def rank_ascending(groups: DataFrame, by: list[str], out: str = "posicion") -> DataFrame:
    """Position 1..n of the rows of a small grouped result in ascending order.

    Only for results with one row per value of a small code domain (such
    as regions): the window has no partition key.
    """
    return groups.withColumn(out, F.row_number().over(Window.orderBy(*by)))
