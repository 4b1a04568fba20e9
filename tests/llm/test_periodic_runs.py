"""Periodic runs against a plain search for every period, on small made-up texts."""

from __future__ import annotations

import hashlib
import random
from fractions import Fraction

import pytest

from sondeo.llm import periodic_runs


def _plain_runs(words: list[str]) -> list[tuple[int, int, int]]:
    """(start, period, length) by trying every period at every place."""
    found, n = {}, len(words)
    for period in range(1, n // 4 + 1):
        a = 0
        while a + period < n:
            z = a
            while z + period < n and words[z] == words[z + period]:
                z += 1
            if z + period - a >= max(6, 4 * period):
                found.setdefault((a, z + period - a), period)  # the smallest period comes first
            a = z + 1
    return sorted((a, period, length) for (a, length), period in found.items())


def _texts() -> list[str | None]:
    """Made-up texts full of repetitions, with null, empty and blank ones."""
    rnd = random.Random(21)
    texts: list[str | None] = [None, "", " \n", "a", "a a a a a", "a a a a a a", "a b a b a b a b", "a b a b a b a", "x " * 3000, "\x0bé é\té é é é"]
    for i in range(250):
        stock = [f"w{k}" for k in range(rnd.choice([1, 2, 3, 50]))]
        words = rnd.choices(stock, k=rnd.randint(0, 30))
        for _ in range(rnd.randint(1, 3)):
            period = rnd.choices(stock, k=rnd.choice([1, 2, 3, 5, 8, 16, 17, 31, 64, 150]))
            words += (period * 9)[:int(len(period) * rnd.uniform(3, 9))] + rnd.choices(stock, k=rnd.randint(0, 5))
        texts.append(rnd.choice([" ", "  ", "\n"]).join(words))
    fibonacci = ["a", "a b"]
    while len(fibonacci) < 14:
        fibonacci.append(f"{fibonacci[-1]} {fibonacci[-2]}")
    return [*texts, fibonacci[-1], " ".join([fibonacci[9]] * 5), texts[20]]


@pytest.mark.parametrize("tile_words", [1024, 1])
def test_runs_match_a_plain_search(spark, tile_words):
    texts = _texts()
    words = [(t or "").split() for t in texts]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, runs string")
    got = {r.doc_id: r for r in periodic_runs.collapse_runs(docs, tile_words).collect()}
    assert len(got) == len(texts)
    for i, w in enumerate(words):
        runs = _plain_runs(w)
        gone = {k for a, period, length in runs for k in range(a + period, a + length)}
        assert [tuple(r) for r in got[i].runs] == runs, (i, texts[i][:200])
        assert (got[i].n_words, got[i].kept) == (len(w), " ".join(x for k, x in enumerate(w) if k not in gone))


def test_digests(spark):
    texts = ["z a b a b a b a b a b z c c c c c c c", "c c c c c c d e d e d e d e d e d e", "no run", None, "c c c c c c c d d d d d d d"]
    docs = spark.createDataFrame([*enumerate(texts), (2, "no run"), (None, "a " * 6)], "doc_id long, text string")
    got = sorted((tuple(r) for r in periodic_runs.run_digests(periodic_runs.collapse_runs(docs)).collect()), key=str)
    want = []
    for i, text in [*enumerate(texts), (2, "no run"), (None, "a " * 6)]:
        words = (text or "").split()
        runs = _plain_runs(words)
        best = max(runs, key=lambda r: (Fraction(r[2], r[1]), -r[0], -r[1]), default=None)
        shown = (best[0], best[2], best[1], 1000 * best[2] // best[1]) if best else (None,) * 4
        gone = {k for a, period, length in runs for k in range(a + period, a + length)}
        texts_hashed = ["".join(f"{a},{length},{period}\n" for a, period, length in runs), " ".join(x for k, x in enumerate(words) if k not in gone)]
        want.append((i, len(runs), *shown, *(hashlib.sha256(t.encode()).hexdigest() for t in texts_hashed)))
    assert got == sorted(want, key=str)


def test_empty_table(spark):
    assert periodic_runs.collapse_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0
