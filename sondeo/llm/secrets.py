"""Finding secrets in texts with patterns and randomness tests.

Patterns find assignments of passwords and tokens, access keys and long hex
strings. Beyond them, any long run of token characters is tested: does it
look like a draw from its alphabet rather than like writing? Everything is
a Spark SQL expression on one row, so texts are neither shuffled nor sent
to Python. Positions count code points, ends are exclusive.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sondeo.llm.text import neutral_names
from sondeo.sources.tables import read_table

ASSIGNMENT = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY = "AKIA[A-Z0-9]{14,}"
HEX = "[0-9a-f]{16,}"
TOKEN = "[A-Za-z0-9+/_=-]{20,}"
KINDS = ("assign", "access", "hex", "random")
#: Matches whose positions are added up together.
BLOCK = 256

#: Writing repeats its characters: two letters of a text agree with this probability,
#: three with the next.
TEXT_PAIRS, TEXT_TRIPLES = 0.066, 0.0054
#: Of the letters of a text so many are a to f; among these, two and three agree with the next.
HEX_LETTERS, HEX_PAIRS, HEX_TRIPLES = 0.317, 0.261, 0.0852
DIGITS, UPPER, LOWER = "0123456789", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _with_matches(df: DataFrame, name: str, pattern: str) -> DataFrame:
    """Adds array ``name`` of (start, end, value): all leftmost matches that don't overlap.

    Splitting gives the text between matches; its lengths and those of the
    matches add up to the positions. Texts without a match are read once.
    """
    gaps, values = f"{name}_gaps", f"{name}_values"
    df = df.withColumn(gaps, F.transform(F.split("text", pattern, -1), F.length))
    df = df.withColumn(values, F.when(F.size(gaps) > 1, F.regexp_extract_all("text", F.lit(pattern), F.lit(0)))
                       .otherwise(F.array().cast("array<string>")))

    def add(found: Column, both: Column) -> Column:
        start = found["at"] + both["gap"]
        end = start + F.length(both["value"])
        return F.struct(end.alias("at"), F.array_append(found["spans"], F.struct(
            start.alias("start"), end.alias("end"), both["value"].alias("value"))).alias("spans"))

    def placed(block: Column, at: Column) -> Column:
        empty = F.struct(at.alias("at"), F.array().cast("array<struct<start:int,end:int,value:string>>").alias("spans"))
        return F.aggregate(block, empty, add, lambda found: found["spans"])

    # Appending copies an array, so lengths are first added up per block, then within each block.
    pairs = F.zip_with(F.slice(gaps, 1, F.size(values)), F.col(values), lambda g, v: F.struct(g.alias("gap"), v.alias("value")))
    df = df.withColumn(f"{name}_pairs", pairs)
    blocks = F.transform(F.sequence(F.lit(0), F.floor(F.size(f"{name}_pairs") / BLOCK).cast("int")),
                         lambda i: F.slice(f"{name}_pairs", i * BLOCK + 1, F.lit(BLOCK)))
    df = df.withColumn(f"{name}_blocks", blocks)
    ends = F.aggregate(f"{name}_blocks", F.array(F.lit(0)), lambda found, block: F.array_append(found, F.element_at(found, -1) + F.aggregate(
        block, F.lit(0), lambda s, both: s + both["gap"] + F.length(both["value"]))))
    spans = F.flatten(F.zip_with(f"{name}_blocks", F.slice(ends, 1, F.size(f"{name}_blocks")), placed))
    return df.withColumn(name, spans).drop(gaps, values, f"{name}_pairs", f"{name}_blocks")


def _upper_tail(z: Column) -> Column:
    """P(Z > z) for z >= 0, to seven decimals (Abramowitz and Stegun 26.2.17)."""
    t = 1 / (1 + 0.2316419 * z)
    series = t * (0.319381530 + t * (-0.356563782 + t * (1.781477937 + t * (-1.821255978 + t * 1.330274429))))
    return F.exp(-z * z / 2) * 0.3989422804 * series


def _normal_cdf(z: Column) -> Column:
    return F.when(z < 0, _upper_tail(-z)).otherwise(1 - _upper_tail(z))


def _two_sided(z: Column) -> Column:
    return 2 * _upper_tail(F.abs(z))


def _tested(span: Column) -> Column:
    """(start, end, n, p_text, p_random) of a token.

    The alphabet is inferred from the characters that occur. p_text: how
    likely writing of this length is to spread over the alphabet so evenly
    (chi-squared statistic against its mean and spread under writing);
    longer tokens reach smaller values. Random hexadecimal
    digits agree about as often as the letters of writing, so for them it is how
    likely these letters are to stay within a to f and to spread so evenly there. p_random: the smaller p-value,
    doubled, of the runs test (characters above and below the middle of the
    alphabet) and of the lag-one serial correlation under randomness.
    """
    value = F.rtrim(span["value"], F.lit("="))
    hexadecimal = value.rlike("^([0-9a-f]+|[0-9A-F]+)$")
    classes = [(UPPER, "[A-Z]"), (LOWER, "[a-z]"), (DIGITS, "[0-9]"), ("+/_-", "[+/_-]")]
    alphabet = F.when(hexadecimal, F.lit("0123456789abcdef")).otherwise(
        F.concat(*(F.when(value.rlike(p), F.lit(a)).otherwise(F.lit("")) for a, p in classes)))
    folded = F.when(hexadecimal, F.lower(value)).otherwise(value)
    made = F.struct(span["start"].alias("start"), span["end"].alias("end"), folded.alias("value"), alphabet.alias("alphabet"),
                    hexadecimal.alias("hexadecimal"))

    def scored(t: Column) -> Column:
        n, a = F.length(t["value"]).cast("double"), F.length(t["alphabet"]).cast("double")
        places = F.transform(F.split(t["value"], ""), lambda c: F.instr(t["alphabet"], c).cast("double"))
        pairs = F.aggregate(F.split(t["alphabet"], ""), F.lit(0.0),
                            lambda s, c: s + F.pow(n - F.length(F.replace(t["value"], c, F.lit(""))), F.lit(2)))
        return F.struct(t["start"].alias("start"), t["end"].alias("end"), n.alias("n"), a.alias("a"), pairs.alias("pairs"), places.alias("x"),
                        t["hexadecimal"].alias("hexadecimal"))

    def judged(t: Column) -> Column:
        n, a, x = t["n"], t["a"], t["x"]
        chi = a / n * t["pairs"] - n

        def evenness(two: float, three: float) -> Column:
            mean = a * (1 + (n - 1) * two) - n
            sd = a * F.sqrt(2 * two ** 2 + 4 * n * (three - two ** 2))
            return _normal_cdf((chi - mean) / sd)

        letters = F.size(F.filter(x, lambda place: place > len(DIGITS)))
        p_text = F.when(t["hexadecimal"], F.pow(F.lit(HEX_LETTERS), letters) * evenness(HEX_PAIRS, HEX_TRIPLES)).otherwise(
            evenness(TEXT_PAIRS, TEXT_TRIPLES))
        middle = (a + 1) / 2
        steps = F.zip_with(F.slice(x, 2, F.size(x)), F.slice(x, 1, F.size(x) - 1), lambda q, p: F.struct(q.alias("q"), p.alias("p")))
        turns = F.aggregate(steps, F.lit(0.0), lambda s, d: s + ((d["q"] > middle) != (d["p"] > middle)).cast("double"))
        covariance = F.aggregate(steps, F.lit(0.0), lambda s, d: s + (d["q"] - middle) * (d["p"] - middle))
        variance = (a * a - 1) / 12
        runs_z = (turns - (n - 1) / 2) / (F.sqrt(n - 1) / 2)
        serial_z = covariance / (variance * F.sqrt(n - 1))
        return F.struct(t["start"].alias("start"), t["end"].alias("end"), n.alias("n"),
                        p_text.alias("p_text"),
                        F.least(F.lit(1.0), 2 * F.least(_two_sided(runs_z), _two_sided(serial_z))).alias("p_random"))

    return F.transform(F.transform(F.array(made), scored), judged)[0]


def _discoveries(tests: Column, rate: float) -> Column:
    """Tokens that pass, with false discoveries among those of one text held to ``rate``.

    Benjamini-Hochberg with weights: a token's weight is its length over the
    mean length, so long tokens, where the tests can tell, get more of the budget.
    """
    mean = F.aggregate(tests, F.lit(0.0), lambda s, t: s + t["n"]) / F.size(tests)
    ranked = F.array_sort(F.transform(tests, lambda t: F.struct(
        (t["p_text"] * mean / t["n"]).alias("p"), t["start"].alias("start"), t["end"].alias("end"), t["p_random"].alias("p_random"))))
    passed = F.transform(ranked, lambda t, i: F.when(t["p"] <= rate * (i + 1) / F.size(tests), t["p"]).otherwise(F.lit(-1.0)))
    limit = F.array_max(passed)
    return F.filter(ranked, lambda t: (t["p"] <= limit) & (t["p_random"] >= 0.01))


def find_secrets(docs: DataFrame, rate: float = 0.01) -> DataFrame:
    """All columns of ``docs`` plus ``secrets``: array of (start, kind, end), kind numbered as in KINDS.

    A null or empty text has none. Random tokens are reported where no
    pattern has matched. An input column called ``secrets`` is replaced.
    """
    df = docs.drop("secrets").select(F.struct("*").alias("doc"), F.coalesce("text", F.lit("")).alias("text"))
    df = _with_matches(df, "assign", ASSIGNMENT)
    df = df.withColumn("assign", F.filter("assign", lambda m: F.length(F.regexp_extract(m["value"], ASSIGNMENT, 2)) >= 12))
    df = _with_matches(df, "access", ACCESS_KEY)
    df = _with_matches(df, "hex", HEX)
    df = _with_matches(df, "token", TOKEN)

    def numbered(spans: Column, kind: int) -> Column:
        return F.transform(spans, lambda m: F.struct(m["start"].alias("start"), F.lit(kind).alias("kind"), m["end"].alias("end")))

    df = df.withColumn("base", F.concat(*(numbered(F.col(k), i) for i, k in enumerate(KINDS[:3]))))
    df = df.withColumn("tests", F.transform(F.filter("token", lambda m: ~F.exists("base", lambda b: (
        b["start"] < m["end"]) & (m["start"] < b["end"]))), _tested))
    found = F.when(F.size("tests") > 0, numbered(_discoveries(F.col("tests"), rate), 3)).otherwise(F.array().cast("array<struct<start:int,kind:int,end:int>>"))
    return df.select("doc.*", F.array_sort(F.concat("base", found)).alias("secrets"))


def _listed(spans: Column) -> Column:
    name = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.element_at(name, s["kind"] + 1), s["start"].cast("string"), s["end"].cast("string"))), ",")


def secret_report(spans_of: DataFrame) -> DataFrame:
    """Counts per pattern, a digest of the pattern matches, and all spans as text."""
    def count(kind: int) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")

    counts = [count(i).alias(f"n_{k}") for i, k in enumerate(KINDS[:3])]
    return spans_of.select("doc_id", *counts, F.sha2(_listed(F.filter("secrets", lambda s: s["kind"] < 3)), 256).alias("base_sha256"),
                           _listed(F.col("secrets")).alias("spans"))


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document holds passwords, keys, long hex strings or random tokens."""
    return secret_report(find_secrets(read_table(spark, tables_dir, "documents").select("doc_id", "text")))


def redact(spark: SparkSession, docs: DataFrame, tables_dir: str, mark: str = "[SECRET]") -> DataFrame:
    """The same documents with each secret replaced by ``mark``; spans that overlap share one mark.

    A column ``n_chars`` follows the new text, all others stay. Null and empty
    texts have no secret; repeated rows are treated alike.
    """
    rows, columns = neutral_names(docs, "text", "n_chars")
    found = find_secrets(rows)
    done = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))

    def cut(s: Column, m: Column) -> Column:
        before = F.substring(F.col("text"), s["at"] + 1, m["start"] - s["at"])
        parts = F.when(m["start"] >= s["at"], F.concat(s["parts"], F.array(before, F.lit(mark)))).otherwise(s["parts"])
        return F.struct(F.greatest(s["at"], m["end"]).alias("at"), parts.alias("parts"))

    text = F.aggregate("secrets", done, cut, lambda s: F.concat(
        F.array_join(s["parts"], ""), F.substring(F.col("text"), s["at"] + 1, F.length("text"))))
    text = F.when(F.size("secrets") > 0, text).otherwise(F.col("text"))
    found = found.withColumn("text", text)
    if "n_chars" in docs.columns:
        found = found.withColumn("n_chars", F.when(F.size("secrets") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars")))
    return found.select(*columns)
