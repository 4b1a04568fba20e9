"""The stages of the corpus pipeline keep their input's columns, and the whole chain runs on odd tables."""

from __future__ import annotations

import random
import re
import tempfile

import pytest

import corpus_pipeline
from sondeo.llm import language, mixing, near_duplicates, secrets

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, secrets string, copy string, lang_pred int"


def _documents(spark):
    """Made-up documents in two made-up languages, with nulls, an empty and a repeated row."""
    rnd, stock = random.Random(7), {"xx": ["tak", "sol", "kort", "venn"], "yy": ["umi", "ale", "eau", "oui"]}
    rows = []
    for i in range(80):
        lang = "xx" if i % 2 else "yy"
        text = " ".join(w + rnd.choice("abcdefgh") for w in rnd.choices(stock[lang], k=60))
        rows.append((i, text, lang, f"s{i % 3}", len(text), f"a{i}", f"b{i}", f"c{i}", i))
    rows[5] = (5, rows[5][1] + " password = 'abcdefgh1234'", *rows[5][2:])  # made up for the test
    rows += [(100, None, None, None, None, None, None, None, None), (101, "", "xx", "s1", 0, "", "", "", 1), (102, rows[7][1], *rows[7][2:]), rows[9]]
    return spark.createDataFrame(rows, SCHEMA)


def test_stages_keep_columns_whose_names_they_use(spark):
    docs = _documents(spark)
    before = {r.doc_id: tuple(r) for r in docs.collect()}
    for keep in (language.keep_identified, near_duplicates.keep_first):
        kept = keep(spark, docs, "")
        assert kept.columns == docs.columns and all(before[r.doc_id] == tuple(r) for r in kept.collect())
    clean = {r.doc_id: r for r in secrets.redact(spark, docs, "").collect()}
    assert len(clean) == len(before) and all(tuple(clean[i])[5:] == row[5:] for i, row in before.items())
    assert "[SECRET]" in clean[5].text and clean[5].n_chars == len(clean[5].text)
    mixed = mixing.apply_mix(spark, docs, "")
    assert mixed.columns == [*docs.columns, "_copy"] and all(before[r.doc_id] == tuple(r)[:-1] for r in mixed.collect())


def test_whole_chain(spark):
    docs = _documents(spark)
    folder = tempfile.mkdtemp(prefix="corpus-")
    leaked = docs.where("doc_id = 12").first().text
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, " ".join(leaked.split()[10:40])), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    ids = {r.doc_id for r in corpus_pipeline.run(spark, folder).collect()}
    assert not ids & {12, 100, 101, 102} and len(ids) > 50


def test_whole_chain_on_empty_tables(spark):
    folder = tempfile.mkdtemp(prefix="corpus-")
    spark.createDataFrame([], SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    assert corpus_pipeline.run(spark, folder).count() == 0


@pytest.mark.parametrize("n", [0, 1, 255, 256, 257, 3000])
def test_positions_of_many_secrets(spark, n):
    # Credentials made up for the test.
    rnd = random.Random(n)
    text = "".join(rnd.choice(["é ", "token: ", "\n", "x"]) + "".join(rnd.choices("0123456789abcdef", k=rnd.randint(10, 24))) + " " for _ in range(n)) + "end"
    got = secrets.secret_report(secrets.find_secrets(spark.createDataFrame([(1, text)], "doc_id long, text string"))).first()
    found = [(m.start(), 0, m.end()) for m in re.finditer(secrets.ASSIGNMENT, text) if len(m.group(2)) >= 12]
    found += [(m.start(), 2, m.end()) for m in re.finditer(secrets.HEX, text)]
    base = ",".join(f"{secrets.KINDS[k]}:{a}:{z}" for a, k, z in sorted(found))
    assert ",".join(s for s in got.spans.split(",") if not s.startswith("random")) == base
