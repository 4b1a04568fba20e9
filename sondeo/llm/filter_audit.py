"""How quality filters overlap: what each removes, in every order they could run in.

A document that fails several filters is removed by whichever runs first, so
the removals of one filter depend on those before it. Documents are counted by
the set of filters they fail. From these counts follows, for each coalition of
filters, how many documents it removes together; the difference between two
coalitions is what a step of an order removes. A filter's fair share, its
Shapley value, comes from the Hart-Mas-Colell potential of that removal game:
the potential of all filters minus the potential without this one.

Documents are read once. All that follows works on one row per part of the
corpus and set of failed filters.
"""

from __future__ import annotations

from functools import reduce
from itertools import permutations
from math import factorial
from operator import add

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sondeo.sources.sinks import stage
from sondeo.sources.tables import read_table

#: Filters that need only the text; the last filter, E, finds copies.
TEXT_FILTERS = "ABCD"
FILTERS = TEXT_FILTERS + "E"
ALL = (1 << len(FILTERS)) - 1
COPY = 1 << FILTERS.index("E")

COUNTS = ("n", "n_good", "n_toxic")


def text_failures(text: Column) -> Column:
    """The text filters that a text fails, one bit each from A on.

    A: under 200 words. B: under half of the words are distinct. C: over 2 % of
    the characters are A to Z. D: holds any of ``#$%&*|``.
    """
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    n_words, distinct = F.size(words), F.size(F.array_distinct(words))
    capitals = F.regexp_count(text, F.lit("[A-Z]"))
    fails = [n_words < 200, 100 * distinct < 50 * n_words, 100 * capitals > 2 * F.length(text), F.rlike(text, F.lit("[#$%&*|]"))]
    return reduce(add, (F.when(failed, 1 << i).otherwise(0) for i, failed in enumerate(fails)))


def failure_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(part, failed, n, n_good, n_toxic): documents by source and set of failed filters.

    docs: doc_id, text, source. labels: doc_id, quality, toxic. A null text is
    empty, a null source the part ''. Of all rows with the same text the one
    with the smallest doc_id (null last) passes filter E; a row repeated with
    its doc_id is a copy as well. A doc_id labelled twice counts as good or
    toxic if any of its labels says so. No documents, no rows.
    """
    text = F.coalesce("text", F.lit(""))
    judged = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"),
                         text_failures(text).alias("failed"), F.md5(text).alias("digest"))
    marks = labels.groupBy("doc_id").agg(F.max(F.coalesce(F.col("quality") == 1, F.lit(False)).cast("long")).alias("good"),
                                         F.max(F.coalesce(F.col("toxic") == 1, F.lit(False)).cast("long")).alias("toxic"))
    rows = stage(judged.join(marks, "doc_id", "left").fillna(0, ["good", "toxic"]), "judged-documents")

    # Equal texts fail the same text filters, so copies need no join: all rows minus the first of each text.
    first = rows.groupBy("digest").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "part", "failed", "good", "toxic")).alias("first")).select("first.*")
    kind = ["part", "failed"]
    counted = [F.count("*").alias("n"), F.sum("good").alias("n_good"), F.sum("toxic").alias("n_toxic")]
    every, firsts = rows.groupBy(kind).agg(*counted), first.groupBy(kind).agg(*counted)
    copies = every.withColumn("failed", F.col("failed") + COPY).unionByName(
        firsts.select("part", F.col("failed") + COPY, *((-F.col(c)).alias(c) for c in COUNTS)).toDF("part", "failed", *COUNTS))
    return copies.unionByName(firsts).groupBy(kind).agg(*(F.sum(c).alias(c) for c in COUNTS)).where("n > 0")


def coalition_removals(counts: DataFrame) -> DataFrame:
    """(part, total, n, n_good, n_toxic): each count an array of what every coalition removes, by its bits."""
    removed = counts.withColumn("coalition", F.explode(F.sequence(F.lit(0), F.lit(ALL))))
    hit = F.col("failed").bitwiseAND(F.col("coalition")) != 0
    sums = removed.groupBy("part", "coalition").agg(
        F.sum("n").alias("total"), *(F.sum(F.when(hit, F.col(c)).otherwise(0)).alias(c) for c in COUNTS))
    in_order = F.array_sort(F.collect_list(F.struct("coalition", *COUNTS)))
    return sums.groupBy("part").agg(F.first("total").alias("total"), in_order.alias("c")).select("part", "total", *(F.col(f"c.{c}").alias(c) for c in COUNTS))


def potentials(removed: Column) -> Column:
    """Hart-Mas-Colell potentials of all coalitions, each times the factorial of the coalition's size.

    The potential of a coalition is the mean over its members of the potential
    without them, plus its worth divided by its size; that factor keeps it whole.
    """
    smaller = F.lit([factorial(max(bin(s).count("1") - 1, 0)) for s in range(ALL + 1)])

    def grow(known: Column, coalition: Column) -> Column:
        without = (F.when(coalition.bitwiseAND(F.lit(1 << i)) != 0, F.get(known, coalition - (1 << i))).otherwise(0) for i in range(len(FILTERS)))
        return F.concat(known, F.array((F.get(smaller, coalition) * F.get(removed, coalition) + reduce(add, without)).cast("long")))

    return F.aggregate(F.sequence(F.lit(1), F.lit(ALL)), F.array(F.lit(0).cast("long")), grow)


def audit(counts: DataFrame) -> DataFrame:
    """What each step of each order of the filters does to each part.

    counts: as from ``failure_counts``. Returns part, filter_order, step and, for
    the filter of that step: kept (documents left after it), removed,
    redundant (fail it but were gone), unique_fails (fail no other filter),
    good_lost and toxic_lost (removed ones with that label), and shapley (its
    removals summed over all orders).
    """
    orders = F.lit(["".join(p) for p in permutations(FILTERS)])
    steps = (coalition_removals(counts).withColumn("potential", potentials(F.col("n")))
             .withColumn("filter_order", F.explode(orders))
             .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(len(FILTERS))))))
    bit = {name: 1 << i for i, name in enumerate(FILTERS)}
    here = [(F.instr("filter_order", name), value) for name, value in bit.items()]
    steps = steps.withColumn("before", reduce(add, (F.when(at < F.col("step"), v).otherwise(0) for at, v in here))).withColumn(
        "own", reduce(add, (F.when(at == F.col("step"), v).otherwise(0) for at, v in here)))
    before, own = F.col("before"), F.col("own")

    def gain(c: str) -> Column:
        return F.get(c, before + own) - F.get(c, before)

    return steps.select(
        "part", "filter_order", "step", (F.col("total") - F.get("n", before + own)).alias("kept"), gain("n").alias("removed"),
        (F.get("n", own) - gain("n")).alias("redundant"), (F.get("n", F.lit(ALL)) - F.get("n", ALL - own)).alias("unique_fails"),
        gain("n_good").alias("good_lost"), gain("n_toxic").alias("toxic_lost"),
        (F.get("potential", F.lit(ALL)) - len(FILTERS) * F.get("potential", ALL - own)).alias("shapley"))


def filter_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The audit of five filters over all documents, per source."""
    return audit(failure_counts(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")))
