"""From raw documents to a training mix.

Each stage works on all documents that the one before it kept: tell the
language, keep one of each class of near-duplicates, drop documents with
benchmark items, redact secrets, and repeat or thin out sources to their
target weights.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sondeo.llm.decontamination import drop_leaks
from sondeo.llm.language import keep_identified
from sondeo.llm.mixing import apply_mix
from sondeo.llm.near_duplicates import keep_first
from sondeo.llm.secrets import redact
from sondeo.sources.sinks import stage
from sondeo.sources.tables import read_table

STAGES = [
    ("language", keep_identified),
    ("near_duplicates", keep_first),
    ("decontamination", drop_leaks),
    ("secrets", redact),
    ("mixing", apply_mix),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training mix of table ``documents``; stages hand over Parquet in the shared folder."""
    docs = read_table(spark, tables_dir, "documents")
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, tables_dir), f"corpus-{name}")
    return docs
