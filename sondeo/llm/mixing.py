"""Mixing sources of documents to target weights, without sorting documents.

Every document has a fixed hash, and a source gives the documents below a
threshold. The threshold comes from a histogram: sum words per source and
hash bucket, find the bucket in which the budget runs out, and refine only
that bucket. A source that must give more than it has repeats whole passes
over its documents before the threshold decides on the last, partial pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sondeo.llm.text import WORD_PATTERN
from sondeo.sources.sinks import stage
from sondeo.sources.tables import read_table

HASH_BITS = 60
#: Bits of the hash that each refinement resolves, from the highest down.
LEVELS = (12, 16, 32)
MOST_REPEATS = 3
SOURCE_WEIGHTS = (1, 2, 3)


def _place() -> F.Column:
    """The fixed position of a document in its source, from its id and text."""
    return F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 64 - HASH_BITS)


def _size() -> F.Column:
    return F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = SOURCE_WEIGHTS, most: int = MOST_REPEATS) -> DataFrame:
    """``source_size`` and ``target`` per source, from rows of (source, size).

    Sources in code-point order, null last, take the weights in turn and
    share the total size. A target stops at ``most`` times its source; what
    is left over goes to the others by weight. The common level per unit of
    weight that this ends at is the largest of the levels reached when the
    sources are capped one after the other, smallest cap per weight first.
    The windows span one row per source.
    """
    every = Window.partitionBy(F.lit(0))
    per_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = (F.row_number().over(every.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    weighed = per_source.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn + 1))
    cap = most * F.col("source_size")
    by_cap = every.orderBy(cap / F.col("weight"), F.col("source").asc_nulls_last())
    capped = F.coalesce(F.sum(cap).over(by_cap.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    open_weight = F.sum("weight").over(by_cap.rowsBetween(0, Window.unboundedFollowing))
    level = (F.sum("source_size").over(every) - capped) / open_weight
    return (weighed.withColumn("level", level).withColumn("level", F.max("level").over(every))
            .select("source", "source_size", F.least(F.col("level") * F.col("weight"), cap.cast("double")).alias("target")))


def _limits(sized: DataFrame, wanted: DataFrame) -> DataFrame:
    """For (source, wanted words): the hash below which documents add up nearest to it.

    Each level reads only the documents in the bucket where the budget ran
    out on the level above.
    """
    left, bounds = HASH_BITS, wanted.select("source", "wanted", F.lit(0).cast("long").alias("prefix"))
    for width in LEVELS:
        left -= width
        bucket = F.shiftright("place", left)
        inside = (sized.withColumn("bucket", bucket).alias("d")
                  .join(bounds.alias("b"), F.col("d.source").eqNullSafe(F.col("b.source"))
                        & (F.shiftright("d.bucket", width) == F.col("b.prefix")))
                  .groupBy("b.source", "b.wanted", "d.bucket").agg(F.sum("d.size").alias("size")))
        order = Window.partitionBy("source").orderBy("bucket")
        running = inside.withColumn("upto", F.sum("size").over(order)).where("upto >= wanted AND upto - size < wanted")
        bounds = running.select("source", (F.col("wanted") - F.col("upto") + F.col("size")).alias("wanted"),
                                F.col("bucket").alias("prefix"), "size")
    closer = (F.col("size") - F.col("wanted") <= F.col("wanted")).cast("long")
    return bounds.select("source", (F.col("prefix") + closer).alias("limit"))


def _same_source(a: str, b: str) -> F.Column:
    return F.col(f"{a}.source").eqNullSafe(F.col(f"{b}.source"))


def plan_mix(docs: DataFrame) -> DataFrame:
    """One row per source: sizes, target, whole passes, and the hash limits of the last pass.

    Documents above the mean size of their source are settled first; the
    shorter ones then make up for the overshoot of a long document.
    """
    sized = stage(docs.select("source", _size().alias("size"), _place().alias("place")).where("size > 0"), "mix-sizes")
    targets = source_targets(docs.select("source", F.lit(0).alias("size")).distinct().unionByName(sized.select("source", "size")))
    means = sized.groupBy("source").agg(F.avg("size").alias("mean_size"),)
    targets = stage(
        targets.alias("t").join(means.alias("m"), _same_source("t", "m"), "left")
        .select("t.*", F.coalesce("mean_size", F.lit(0.0)).alias("mean_size"))
        .withColumn("passes", F.coalesce(F.floor(F.col("target") / F.nullif(F.col("source_size"), F.lit(0))), F.lit(0)))
        .withColumn("rest", F.col("target") - F.col("passes") * F.col("source_size")), "mix-targets")
    known = sized.alias("d").join(targets.alias("t"), _same_source("d", "t")).select("d.*", "mean_size")
    long_docs, short_docs = known.where("size > mean_size"), known.where("size <= mean_size")

    long_sizes = long_docs.groupBy("source").agg(F.sum("size").alias("long_size"))
    long_wanted = (targets.alias("t").join(long_sizes.alias("l"), _same_source("t", "l"))
                   .select("t.source", (F.col("rest") * F.col("long_size") / F.col("source_size")).alias("wanted")).where("wanted > 0"))
    long_limits = stage(_limits(long_docs, long_wanted), "mix-long")
    long_taken = (long_docs.alias("d").join(long_limits.alias("l"), _same_source("d", "l")).where("place < limit")
                  .groupBy("d.source").agg(F.sum("size").alias("long_taken")))
    short_sizes = short_docs.groupBy("source").agg(F.sum("size").alias("short_size"))
    short_wanted = (targets.alias("t").join(long_taken.alias("l"), _same_source("t", "l"), "left")
                    .join(short_sizes.alias("s"), _same_source("t", "s"))
                    .select("t.source", F.least(F.col("rest") - F.coalesce("long_taken", F.lit(0)), F.col("short_size").cast("double")).alias("wanted"))
                    .where("wanted > 0"))
    short_limits = _limits(short_docs, short_wanted)
    return stage(
        targets.alias("t").join(long_limits.alias("l"), _same_source("t", "l"), "left")
        .join(short_limits.alias("s"), _same_source("t", "s"), "left")
        .select("t.source", "source_size", "target", "mean_size", "passes",
                F.coalesce("l.limit", F.lit(0)).alias("long_limit"), F.coalesce("s.limit", F.lit(0)).alias("short_limit")), "mix-plan")


def with_copies(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """The columns of ``docs`` as struct ``doc`` with ``size``, ``copies`` and the plan's columns."""
    limit = F.when(F.col("size") > F.col("mean_size"), F.col("long_limit")).otherwise(F.col("short_limit"))
    rows = docs.select(F.struct("*").alias("doc"), "source", _size().alias("size"), _place().alias("place"))
    return (rows.alias("d").join(plan.alias("p"), _same_source("d", "p"))
            .withColumn("copies", (F.col("passes") + (F.col("place") < limit).cast("long")).cast("int")))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes, repeats counted."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "source")
    return with_copies(docs, plan_mix(docs)).select(
        "doc.doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def apply_mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The mixed corpus: each document as many times as the mix takes it, numbered by ``copy``.

    All input columns stay; if one is called copy, the number is ``_copy``.
    Null and empty texts have no words to take and go; repeated rows count each.
    """
    number = "copy"
    while number in map(str.lower, docs.columns):
        number = f"_{number}"
    mixed = with_copies(docs, plan_mix(docs)).where("copies > 0")
    return mixed.select("doc.*", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias(number))
