"""Finding benchmark items inside documents, also with changed numbers, names or units.

Words become templates: numbers, capitalised words and units turn into typed
placeholders, other words stay. As capitals may have changed too, all words
have a second template made from their lower-case form. Windows of five template words are hashed
and joined with those of the benchmark. A changed window counts only where its
placeholders are filled consistently: a value of the item must stand for the
value that it mostly stands for in an aligned stretch of the document. Windows
that are the same word for word always count. All steps are DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sondeo.sources.sinks import stage
from sondeo.sources.tables import read_table

WINDOW = 5
#: ASCII characters that are no letters or digits part words; so do blanks.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UNITS = ("mm", "cm", "m", "km", "g", "kg", "mg", "t", "ml", "l", "s", "min", "h", "hours", "days", "years",
         "euros", "dollars", "pesos", "percent", "miles", "feet", "inches", "pounds")
MAX_UNIT = max(map(len, UNITS))
#: Benchmarks with up to this many windows (some 16 bytes each) are broadcast; larger ones are joined by a shuffle.
BROADCAST_WINDOWS = 2_000_000


def words(text: str = "text") -> Column:
    """Words of a text; digits joined by a point or comma are one number, null is empty.

    The first and the last word may be empty.
    """
    joined = F.regexp_replace(F.coalesce(text, F.lit("")), r"([0-9])[.,](?=[0-9])", "$1")
    return F.split(joined, BETWEEN_WORDS)


def _slot(word: Column) -> Column:
    """Type of placeholder that a word turns into; null for a word that stays."""
    first = F.ascii(word)
    return (F.when(first.between(ord("a"), ord("z")) & (F.length(word) > MAX_UNIT), F.lit(None))
            .when(first.between(ord("0"), ord("9")), F.lit("<number>"))
            .when(first.between(ord("A"), ord("Z")), F.lit("<name>"))
            .when(word.isin(*UNITS), F.lit("<unit>")))


def _with_windows(df: DataFrame) -> DataFrame:
    """Adds ``windows``: a hash for each five template words, in order; from column ``words``.

    The hashes of the lower-case templates follow in the same order, null
    where they are the same; ``_window_at`` tells the place of either.
    Explode it with an outer generator: for others Spark derives a filter on
    the array and computes all of it again for each element.

    A text shorter than a window has one window of all its words. Windows of
    placeholders alone say nothing and are null.
    """
    slots = F.array(*(F.xxhash64(F.lit(s)) for s in ("<number>", "<name>", "<unit>")))

    def windows(templates: str) -> Column:
        several = F.transform(F.sequence(F.lit(0), F.size(templates) - WINDOW), lambda i: F.xxhash64(
            *(F.get(templates, i + k) for k in range(WINDOW))))
        single = F.when(F.size(F.array_except(templates, slots)) > 0, F.xxhash64(templates))
        return (F.when(F.size(templates) >= WINDOW, several)
                .when(F.size(templates) > 0, F.array(single)).otherwise(F.array().cast("array<bigint>")))

    df = df.withColumn("templates", F.transform("words", lambda w: F.xxhash64(F.coalesce(_slot(w), w))))
    df = df.withColumn("lower_templates", F.transform(F.transform("words", F.lower), lambda w: F.xxhash64(F.coalesce(_slot(w), w))))
    df = df.withColumn("typed", windows("templates")).withColumn("lower", windows("lower_templates"))
    return df.withColumn("windows", F.concat("typed", F.zip_with("lower", "typed", F.nullif))).drop("templates", "lower_templates", "typed", "lower")


def _window_at(at: str, n_words: str) -> Column:
    """Place of the window that stands at ``at`` in ``windows``."""
    return F.col(at) % F.greatest(F.col(n_words) - (WINDOW - 1), F.lit(1))


def _all_slots(words: Column) -> Column:
    """True where words are only placeholders."""
    return F.forall(words, lambda w: _slot(w).isNotNull())


def find_items(docs: DataFrame, benchmark: DataFrame, least: float = 0.8) -> DataFrame:
    """(doc_id, item_id, share): items of which a document holds ``least`` of the windows or more.

    docs: doc_id, text. benchmark: item_id, text. Rows without an id or a word
    match nothing; repeated rows count once. Texts are read twice: all for the
    search, those with matches again to compare their placeholders.
    """
    items = stage(benchmark.where("item_id IS NOT NULL").select("item_id", F.filter(words(), lambda w: w != "").alias("words")).distinct()
                  .transform(_with_windows).select("item_id", "words", F.size("words").alias("n"), F.posexplode_outer("windows").alias("at", "window"))
                  .withColumn("item_at", _window_at("at", "n")).withColumn("item_words", F.slice("words", F.col("item_at") + 1, WINDOW))
                  # Windows of placeholders alone count only for items that have no others, and then as lower-case words.
                  .where(~_all_slots(F.col("item_words")) | (
                      _all_slots(F.col("words")) & (F.col("at") != F.col("item_at")) & ~_all_slots(F.transform("item_words", F.lower))))
                  .where("window IS NOT NULL").select("item_id", "item_at", "window", "item_words"), "items")
    keys = items.select("item_id", "item_at", "window")
    if items.count() <= BROADCAST_WINDOWS:
        keys = F.broadcast(keys)
    found = (docs.where("doc_id IS NOT NULL").select("doc_id", words().alias("words")).transform(_with_windows)
             .select("doc_id", F.size("words").alias("n"), F.posexplode_outer("windows").alias("at", "window"))
             .join(keys, "window").select("doc_id", "item_id", _window_at("at", "n").alias("doc_at"), "item_at"))
    sizes = items.groupBy("item_id").agg(F.countDistinct("item_at").alias("item_windows"))
    enough = F.col("matched") >= least * F.col("item_windows")
    pairs = stage(found.groupBy("doc_id", "item_id").agg(
        F.countDistinct("item_at").alias("matched"), F.collect_set(F.struct("doc_at", "item_at")).alias("places"))
        .join(sizes, "item_id").where(enough).drop("matched"), "item-matches")

    # The same words again, now to see what fills the placeholders.
    texts = docs.select("doc_id", "text").join(pairs.select("doc_id").distinct(), "doc_id").select("doc_id", words().alias("words"))
    placed = (texts.join(pairs, "doc_id")
              .select("doc_id", "item_id", "item_windows", F.explode(F.transform("places", lambda p: F.struct(
                  (p["doc_at"] - p["item_at"]).alias("shift"), p["item_at"].alias("item_at"),
                  F.slice("words", p["doc_at"] + 1, WINDOW).alias("doc_words")))).alias("p"))
              .select("doc_id", "item_id", "item_windows", "p.*").join(items.drop("window").distinct(), ["item_id", "item_at"]))
    fills = F.filter(F.transform(F.arrays_zip("item_words", "doc_words"), lambda z, i: F.struct(
        (F.col("item_at") + i).alias("place"), z["item_words"].alias("word"), F.lower(z["doc_words"]).alias("fill"))), lambda z: _slot(z["word"]).isNotNull())
    stretch = ["doc_id", "item_id", "shift"]
    same = F.transform("item_words", F.lower) == F.transform("doc_words", F.lower)
    filled = placed.select(*stretch, "item_at", same.alias("same"), F.explode(fills).alias("z")).select(*stretch, "item_at", "same", "z.*")
    # Of fillings that are equally frequent, the item's own word goes first.
    usual = (filled.groupBy(*stretch, "word", "fill").agg(F.countDistinct("place").alias("n"))
             .groupBy(*stretch, "word").agg(F.count("*").alias("fills"), F.max(F.struct("n", F.col("fill") == F.lower("word"), "fill")).alias("most"))
             .where("fills > 1").select(*stretch, "word", F.col("most.fill").alias("usual")))
    clashes = filled.where("NOT same").join(usual, [*stretch, "word"]).where("fill != usual").select(*stretch, "item_at").distinct()
    return (placed.join(clashes, [*stretch, "item_at"], "left_anti")
            .groupBy("doc_id", "item_id", "item_windows").agg(F.countDistinct("item_at").alias("matched"))
            .where(enough).select("doc_id", "item_id", (F.col("matched") / F.col("item_windows")).alias("share")))


def leaked_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items that documents contain, one row per document and item."""
    return find_items(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def drop_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    leaks = find_items(docs, read_table(spark, tables_dir, "benchmark"))
    return docs.join(stage(leaks.select("doc_id").distinct(), "leaks"), "doc_id", "left_anti").select(*docs.columns)
