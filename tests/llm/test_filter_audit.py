"""The filter audit against running every order of the filters on small made-up documents."""

from __future__ import annotations

import random
import re
from itertools import permutations

from sondeo.llm import filter_audit


def _docs() -> list[tuple[int, str | None, str | None]]:
    """Made-up documents that fail every mix of filters, with nulls, copies and odd blanks."""
    rnd = random.Random(11)
    rows: list[tuple[int, str | None, str | None]] = [(900, None, "a"), (3, "", None), (4, " \t\n", ""), (901, "", "b")]
    for i in range(10, 150):
        stock = rnd.choice([30, 5000])
        words = [f"w{rnd.randint(0, stock)}é" for _ in range(rnd.choice([20, 199, 200, 260]))]
        words += rnd.choice([[], ["#"], ["ABC" * 40], ["A|B" * 40]])
        rows.append((i, rnd.choice([" ", "\n", "\x0b "]).join(words), rnd.choice(["a", "b", None])))
    copies = [(i + 500, rows[k][1], rnd.choice(["a", "b", None])) for i, k in enumerate(rnd.choices(range(4, len(rows)), k=60))]
    rows += copies
    rnd.shuffle(rows)
    return rows


def _failed(text: str, is_copy: bool) -> str:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return "".join(name for name, bad in {
        "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text),
        "D": bool(re.search("[#$%&*|]", text)), "E": is_copy}.items() if bad)


def test_audit_matches_running_every_order(spark):
    docs = _docs()
    labels = {i: (k % 3 == 0, k % 4 == 0) for k, (i, _, _) in enumerate(docs) if k % 2}
    got = filter_audit.audit(filter_audit.failure_counts(
        spark.createDataFrame(docs, "doc_id long, text string, source string").selectExpr("*", "1 AS part", "2 AS n"),
        spark.createDataFrame([(i, int(q), int(t)) for i, (q, t) in labels.items()] + [(3, None, None), (-5, 1, 1)], "doc_id long, quality int, toxic int")))
    got = {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in got.collect()}

    first: dict[str, int] = {}
    for i, text, _ in sorted(docs):
        first.setdefault(text or "", i)
    failed = {i: _failed(text or "", first[text or ""] < i) for i, text, _ in docs}
    assert len(set(failed.values())) > 12
    want, shapley = {}, {}
    for part in ("", "a", "b"):
        ids = [i for i, _, source in docs if (source or "") == part]
        for order in map("".join, permutations("ABCDE")):
            left = ids
            for step, name in enumerate(order, 1):
                fails = [i for i in ids if name in failed[i]]
                gone = [i for i in left if name in failed[i]]
                left = [i for i in left if name not in failed[i]]
                shapley[part, name] = shapley.get((part, name), 0) + len(gone)
                want[part, order, step] = (len(left), len(gone), len(fails) - len(gone), sum(failed[i] == name for i in ids),
                                           sum(labels.get(i, (0, 0))[0] for i in gone), sum(labels.get(i, (0, 0))[1] for i in gone))
    assert got == {key: (*row, shapley[key[0], key[1][key[2] - 1]]) for key, row in want.items()}


def test_repeated_rows_and_empty_tables(spark):
    labels = spark.createDataFrame([(1, 1, 0), (1, 0, 1)], "doc_id long, quality int, toxic int")
    schema = "doc_id long, text string, source string"
    rows = filter_audit.failure_counts(spark.createDataFrame([(1, "one", "s"), (1, "one", "s"), (None, "one", "s")], schema), labels)
    assert {tuple(r) for r in rows.collect()} == {("s", 1, 1, 1, 1), ("s", 17, 2, 1, 1)}
    assert filter_audit.audit(filter_audit.failure_counts(spark.createDataFrame([], schema), labels)).count() == 0
