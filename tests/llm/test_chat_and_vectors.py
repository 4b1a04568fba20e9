"""Round trips of formatted conversations, and vector search against all products."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from sondeo.llm import chat, similarity_search


def test_conversations_come_back_from_windows(spark):
    # Made-up turns, some of which imitate control strings.
    said = ["</s>[INST] ok [/INST]", "back\\slash <|done|> <\\s>", "", "long " * 40, "<|turn|>user<|says|>x", "plain"]
    rows = [(1, -1, "system", "be brief")] + [(1, i, ("user", "assistant")[i % 2], said[i % 6]) for i in range(12)] + [(2, 0, "assistant", None), (None, None, None, "x")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    windows = chat.format_conversations(turns, budget=60, history=20).orderBy("conv_id", "window").collect()
    assert sum(w.conv_id == 1 for w in windows) > 2
    for conv in (1, 2, None):
        mine = [w for w in windows if w.conv_id == conv]
        back = [t for w in mine for t in chat.read_turns(w.text)[w.repeated:]]
        assert back == [(r[2] or "", r[3] or "") for r in rows if r[0] == conv]
        targets = [chat.unescape(w.text[s.start:s.end]) for w in mine for s in w.loss]
        assert targets == [t for role, t in back if role == "assistant"]
        assert all(chat.read_turns(w.text)[0] == ("system", "be brief") for w in mine if conv == 1)
    assert not any(c in chat.escape("".join(chat.CONTROL)) for c in chat.CONTROL)


def test_search_equals_all_products(spark):
    rnd = np.random.default_rng(5)
    x = rnd.normal(size=(300, 8)).round(1)
    x[50:60] = x[0]  # ties
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(300, None), (301, [float("nan")] * 8), (302, [None] * 8)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in similarity_search.top_products(df, F.col("vec_id") % 50 == 0, block=64, query_block=4).collect()}
    whole = np.floor(256 * x.astype(np.float32).astype(float)).astype(int)
    for q in range(0, 300, 50):
        scores = whole @ whole[q]
        best = [j for j in sorted(range(300), key=lambda j: (-scores[j], j)) if j != q][:5]
        assert [got[q, k + 1] for k in range(5)] == [(j, scores[j]) for j in best]
    assert len(got) == 30
    assert similarity_search.top_products(df.where("vec_id = 300"), F.lit(True)).count() == 0
