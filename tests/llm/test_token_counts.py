"""Compiled token counts against the tokenizer library itself."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from sondeo.llm import token_counts


@pytest.fixture(scope="module")
def file() -> str:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _texts() -> list[str]:
    """Made-up texts of odd characters, blanks, contractions and special strings."""
    rnd = random.Random(12)
    parts = ["'s", "'re", "'ll", "'v", "'t", "'", "''", " ", "  ", "\n", "\t ", " ", " ", "a", "Zq", "straße", "42", "½", "٣", "中文", "!", "--", "é", "é",
             "🙂", "\x00", "\x1c", "the", " tokeniser", "<|endoftext|>", "<|endof", "text|>", "͸", "İ", "\r\n", "_", "don't", "WE'LL", "it's"]
    texts = ["", " ", "   ", "x", "\n\n", "a  ", "a \n", "<|endoftext|>", "<|endoftext|><|endoftext|> ", "text|>", "'s", "ab" * 3000, "é" * 999, " " * 700 + "x"]
    texts += ["".join(rnd.choices(parts, k=rnd.randint(1, 40))) for _ in range(1500)]
    texts += ["".join(chr(rnd.choice([rnd.randrange(128), rnd.randrange(0xD800), rnd.randrange(0xE000, 0x110000)])) for _ in range(60)) for _ in range(200)]
    return texts


@pytest.mark.parametrize("window", [token_counts.WINDOW, 50])
def test_counts_equal_the_library(spark, file, monkeypatch, window):
    monkeypatch.setattr(token_counts, "WINDOW", window)
    monkeypatch.setattr(token_counts, "MOST_TRANSITIONS", 2000)
    texts = _texts() + ["words and more of them, again. " * 40]
    library, counter = Tokenizer.from_file(file), token_counts.TokenCounter(open(file, encoding="utf-8").read())
    raw = [t.encode() for t in texts]
    got = counter.count(np.frombuffer(b"".join(raw), np.uint8), np.cumsum([0, *map(len, raw)]))
    want = [len(e.ids) for e in library.encode_batch(texts, add_special_tokens=False)]
    assert [(t, g) for t, g in zip(texts, got)] == list(zip(texts, want))


def test_documents_with_nulls_and_other_columns(spark, file):
    rows = [(1, None, 5), (2, "", 6), (2, "", 6), (3, "two words é", 7), (None, "a", 8)]
    df = spark.createDataFrame(rows, "doc_id long, text string, n_tokens long")
    got = [tuple(r) for r in token_counts.count_tokens(df, file).collect()]
    assert got == [(1, 0, 0), (2, 0, 0), (2, 0, 0), (3, 12, 3), (None, 1, 1)]
    assert token_counts.count_tokens(df.limit(0), file).count() == 0


def test_chunk_maps_give_the_states_of_a_plain_run():
    rnd = np.random.default_rng(1)
    follow = rnd.integers(0, 8, 128).astype(np.uint8)
    for n in (0, 1, 63, 64, 65, 1000, 5000):
        symbols, state, want = rnd.integers(0, 16, n), 0, []
        for s in symbols:
            want.append(state)
            state = follow[8 * s + state]
        assert token_counts.scan_states(symbols, follow).tolist() == want


def test_other_tokenizers_are_refused(file):
    with pytest.raises(ValueError):
        token_counts.TokenCounter(open(os.path.join(os.path.dirname(file), "word_bpe_49k.json"), encoding="utf-8").read())
