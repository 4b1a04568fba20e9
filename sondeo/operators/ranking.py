"""Exact ranks within groups without putting a whole group in one task.

A window ``row_number() OVER (PARTITION BY g ORDER BY v)`` sends every row
of a group to one task; with a group holding a large share of the rows
that task becomes the job. Here the rows are range-partitioned on
(group, order, tie-breakers) so a large group spreads over many tasks,
each partition is sorted, and a row's rank is its position in its
partition plus the number of rows of its group in earlier partitions.
Those per-partition counts form a table of at most partitions + groups
rows, which is checked before it is broadcast.

The tagged rows are written once to the shared folder, so positions stay
fixed even when a task is retried on another executor.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sondeo.sources.sinks import stage


def rank_within(df: DataFrame, group_cols: list[str], order_cols: list[str],
                partitions: int | None = None) -> DataFrame:
    """Add ``_rank`` (0-based position in its group by ``order_cols``) and ``_size``.

    ``order_cols`` should end with columns that make the order total (ids),
    so that ranks are repeatable and ties spread across partitions.
    """
    spark = df.sparkSession
    if partitions is None:
        partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [*group_cols, *order_cols]
    tagged = (df.repartitionByRange(partitions, *keys)
              .sortWithinPartitions(*keys)
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_pos", F.monotonically_increasing_id()))
    tagged = stage(tagged, "ranks")

    blocks = tagged.groupBy("_pid", *group_cols).agg(
        F.count(F.lit(1)).alias("_cnt"), F.min("_pos").alias("_first"))
    in_group = Window.partitionBy(*group_cols)
    blocks = (blocks
              .withColumn("_start", F.sum("_cnt").over(in_group.orderBy("_pid")) - F.col("_cnt"))
              .withColumn("_size", F.sum("_cnt").over(in_group))
              .select("_pid", *group_cols, "_start", "_first", "_size"))
    # At most one row per partition and group; the size found at run time decides how it is joined.
    side = blocks.select(*[F.col(c).alias(f"_b_{c}") for c in ["_pid", *group_cols]],
                       "_start", "_first", "_size")
    cond = reduce(lambda a, b: a & b,
                  [tagged[c].eqNullSafe(side[f"_b_{c}"]) for c in ["_pid", *group_cols]])
    joined = tagged.join(side, cond, "inner")
    return (joined
            .withColumn("_rank", F.col("_start") + F.col("_pos") - F.col("_first"))
            .drop("_pid", "_pos", "_start", "_first",
                  *[f"_b_{c}" for c in ["_pid", *group_cols]]))


def running_totals(df: DataFrame, group_cols: list[str], order_col: str, sums: tuple[str, ...],
                   partitions: int | None = None) -> DataFrame:
    """Add ``{c}_before`` and ``{c}_total`` for each column of ``sums``: its sum over earlier rows and over all rows of the group.

    ``order_col`` has each value once per group. As with ranks, a large group
    spreads over many tasks: sums within a partition, plus those of the
    partitions before it.
    """
    keys = [*group_cols, order_col]
    partitions = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = stage(df.repartitionByRange(partitions, *keys).withColumn("_pid", F.spark_partition_id()), "running-totals")
    across, inside = Window.partitionBy(*group_cols), Window.partitionBy("_pid", *group_cols).orderBy(order_col)
    blocks = placed.groupBy("_pid", *group_cols).agg(*[F.sum(c).alias(c) for c in sums])
    blocks = blocks.select(*[F.col(c).alias(f"_b_{c}") for c in ["_pid", *group_cols]], *[e for c in sums for e in (
        (F.sum(c).over(across.orderBy("_pid")) - F.col(c)).alias(f"_{c}_start"), F.sum(c).over(across).alias(f"{c}_total"))])
    same = reduce(lambda a, b: a & b, [placed[c].eqNullSafe(blocks[f"_b_{c}"]) for c in ["_pid", *group_cols]])
    rows = placed.join(blocks, same)
    for c in sums:
        earlier = F.coalesce(F.sum(c).over(inside.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        rows = rows.withColumn(f"{c}_before", F.col(f"_{c}_start") + earlier)
    return rows.select(*df.columns, *[f"{c}_{part}" for c in sums for part in ("before", "total")])


def ntile_from_rank(buckets: int, rank: str = "_rank", size: str = "_size") -> Column:
    """Bucket 1..buckets of a 0-based rank in a group of ``size`` rows.

    Bucket sizes are floor(n / buckets), the first n mod buckets buckets
    having one row more; with fewer rows than buckets the bucket is rank + 1.
    """
    r, n = F.col(rank), F.col(size)
    q = F.floor(n / buckets)
    rem = n - q * buckets
    big = rem * (q + 1)
    return (F.when(r < big, F.floor(r / (q + 1)) + 1)
            .otherwise(rem + F.floor((r - big) / F.when(q > 0, q)) + 1)).cast("int")


def ntile(df: DataFrame, buckets: int, group_cols: list[str], order_cols: list[str],
          out: str = "bucket") -> DataFrame:
    """Equal-count buckets within groups, computed from distributed exact ranks."""
    ranked = rank_within(df, group_cols, order_cols)
    return ranked.withColumn(out, ntile_from_rank(buckets)).drop("_rank", "_size")


def exact_quantiles(long: DataFrame, group_cols: list[str], value: str,
                    tie_cols: list[str], qs: tuple[float, ...], margin: float = 0.001) -> DataFrame:
    """Linear-interpolation quantiles per group, NULL values skipped.

    With the n non-NULL values sorted v0..v(n-1) and h = (n - 1) q, the
    quantile is v[floor h] + (h - floor h)(v[floor h + 1] - v[floor h]).
    Returns one row per group with columns ``q0, q1, ...`` in ``qs`` order.

    No group is sorted. A quantile sketch proposes cuts at ``margin`` below
    and above each q, and the rows between cuts are counted exactly. Only
    the intervals in which a wanted position falls are ranked; an interval
    that holds a single value, such as a value shared by many rows, is not.
    Cuts decide how many rows are ranked, never the result. ``long`` is read
    three times, so pass a stored table.
    """
    ties = [c for c in tie_cols if c not in group_cols and c != value]
    rows = long.where(F.col(value).isNotNull()).select(*group_cols, value, *ties)
    at = sorted({min(max(q + side, 0.0), 1.0) for q in qs for side in (-margin, margin)})
    cuts = rows.groupBy(*group_cols).agg(
        F.percentile_approx(value, F.array(*map(F.lit, at)), 10_000).alias("_cuts"), F.count(F.lit(1)).alias("_size"))

    def within(df: DataFrame, side: DataFrame, keys: list[str]) -> DataFrame:
        side = side.select(*[F.col(c).alias(f"_k_{c}") if c in keys else F.col(c) for c in side.columns])
        same = reduce(lambda a, b: a & b, [df[c].eqNullSafe(side[f"_k_{c}"]) for c in keys])
        return df.join(side, same).drop(*[f"_k_{c}" for c in keys])

    # A value equal to a cut has an interval of its own between two others.
    steps = [(F.col(value) >= F.col("_cuts")[i]).cast("int") + (F.col(value) > F.col("_cuts")[i]).cast("int") for i in range(len(at))]
    placed = within(rows, cuts, group_cols).withColumn("_interval", reduce(lambda a, b: a + b, steps)).drop("_cuts")
    before = Window.partitionBy(*group_cols).orderBy("_interval")  # a few intervals per group
    counted = (placed.groupBy(*group_cols, "_interval")
               .agg(F.count(F.lit(1)).alias("_count"), F.min(value).alias("_least"), F.max(value).alias("_most"), F.first("_size").alias("_size"))
               .withColumn("_from", F.sum("_count").over(before) - F.col("_count"))
               .withColumn("_to", F.col("_from") + F.col("_count") - 1))

    def covers(position: Column) -> Column:
        return position.between(F.col("_from"), F.col("_to"))

    h = [(F.col("_size") - 1) * F.lit(float(q)) for q in qs]
    lower = [F.floor(x) for x in h]
    upper = [F.least(x + 1, F.col("_size") - 1) for x in lower]
    wanted = stage(counted.where(reduce(lambda a, b: a | b, map(covers, lower + upper))), "quantile-intervals")
    inside = within(placed.drop("_size"), wanted.where("_least < _most").select(*group_cols, "_interval", "_from", F.col("_size").alias("_all")),
                    [*group_cols, "_interval"])
    ranked = rank_within(inside, [*group_cols, "_interval"], [value, *ties]).withColumn("_from", F.col("_from") + F.col("_rank"))
    points = wanted.where("_least = _most").select(*group_cols, F.col("_least").alias("_value"), "_from", "_to", "_size").unionByName(
        ranked.select(*group_cols, F.col(value).alias("_value"), "_from", F.col("_from").alias("_to"), F.col("_all").alias("_size")))
    found = points.groupBy(*group_cols).agg(F.first("_size").alias("_size"), *[
        F.max(F.when(covers(x), F.col("_value"))).alias(f"{name}{i}") for name, positions in (("_lo", lower), ("_hi", upper)) for i, x in enumerate(positions)])
    return found.select(*group_cols, *[
        (F.col(f"_lo{i}") + (h[i] - lower[i]) * (F.col(f"_hi{i}") - F.col(f"_lo{i}"))).alias(f"q{i}") for i in range(len(qs))])
