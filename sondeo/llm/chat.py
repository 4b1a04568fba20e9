"""Formatting conversations for training in windows of a token budget.

A long conversation becomes several windows that break between turns. Each
window repeats the system turn and the last turns before it, as context;
only assistant turns that are new in a window are under the loss mask, so
every one is a target once. Control strings inside texts are escaped, and
``read_turns`` gets the turns back exactly.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from hashlib import sha256
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TURN, SAYS, DONE = "<|turn|>", "<|says|>", "<|done|>"
#: Strings that chat templates treat as control marks; none is left whole inside a formatted text.
CONTROL = (TURN, SAYS, DONE, "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>",
           "<|im_start|>", "<|im_end|>", "<|endoftext|>", "<|startoftext|>")
_CONTROL = re.compile("|".join(f"{re.escape(c[0])}(?={re.escape(c[1:])})" for c in CONTROL))
_TURNS = re.compile(f"{re.escape(TURN)}(.*?){re.escape(SAYS)}(.*?){re.escape(DONE)}", re.DOTALL)

WINDOWS = "conv_id long, window int, text string, repeated int, tokens int, loss array<struct<start:int,end:int>>"
DIGEST = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def escape(text: str) -> str:
    """Doubles backslashes and puts a single one after the first character of each control string."""
    return _CONTROL.sub(lambda m: m[0] + "\\", text.replace("\\", "\\\\"))


def unescape(text: str) -> str:
    return re.sub(r"\\(\\?)", r"\1", text)


def read_turns(text: str) -> list[tuple[str, str]]:
    """(role, text) of each turn in a formatted window."""
    return [(unescape(role), unescape(said)) for role, said in _TURNS.findall(text)]


def _window(turns: list[tuple[str, str, int]], repeated: int) -> tuple[str, list[dict]]:
    parts, loss, at = [], [], 0
    for i, (role, said, _) in enumerate(turns):
        head, body = f"{TURN}{escape(role)}{SAYS}", escape(said)
        if role == "assistant" and i >= repeated:
            loss.append({"start": at + len(head), "end": at + len(head) + len(body)})
        parts += [head, body, DONE]
        at += len(head) + len(body) + len(DONE)
    return "".join(parts), loss


def _formatter(budget: int, history: int):
    def windows(turns: Iterator[tuple[str, str]]) -> Iterator[dict]:
        held: list[tuple[str, str, int]] = []
        system, repeated, total = None, 0, 0
        for role, said in turns:
            turn = (role, said, len(said.split()) + 4)
            if system is None:
                system = [turn] if role == "system" else []
            if len(held) > repeated and total + turn[2] > budget:
                text, loss = _window(held, repeated)
                yield {"text": text, "repeated": repeated, "tokens": total, "loss": loss}
                # Prefix sums tell from which turn on the history fits.
                past = held[len(system):] if held[:len(system)] == system else held
                upto = [0, *accumulate(t[2] for t in past)]
                room = min(history, budget - turn[2] - sum(t[2] for t in system))
                held = system + past[bisect_left(upto, upto[-1] - max(room, 0)):]
                repeated, total = len(held), sum(t[2] for t in held)
            held.append(turn)
            total += turn[2]
        text, loss = _window(held, repeated)
        yield {"text": text, "repeated": repeated, "tokens": total, "loss": loss}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _packed(({"conv_id": key, "window": i} | made for key, rows in _conversations(batches)
                            for i, made in enumerate(windows((r["role"] or "", r["text"] or "") for r in rows))), WINDOWS_SCHEMA)

    return run


WINDOWS_SCHEMA = pa.schema([("conv_id", pa.int64()), ("window", pa.int32()), ("text", pa.string()), ("repeated", pa.int32()),
                            ("tokens", pa.int32()), ("loss", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))])
DIGEST_SCHEMA = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                           ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])


def _conversations(batches: Iterator[pa.RecordBatch]):
    """(conv_id, its rows) for rows that arrive sorted by conversation; rows are read as they are used."""
    from itertools import groupby

    rows = (row for batch in batches for part in range(0, batch.num_rows, 256) for row in batch.slice(part, 256).to_pylist())
    return groupby(rows, lambda r: r["conv_id"])


def _packed(rows: Iterator[dict], schema: pa.Schema, most: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += len(row.get("text") or "") + 100
        if size > most:
            yield pa.RecordBatch.from_pylist(held, schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_pylist(held, schema)


def format_conversations(turns: DataFrame, budget: int = 2048, history: int = 512) -> DataFrame:
    """Windows of the conversations in rows of (conv_id, turn, role, text).

    budget and history count words plus four for each turn. A turn above the
    budget stays whole in a window of its own. Rows of one turn number follow
    each other by role and text; null role and text are empty; rows without
    a conv_id are one conversation, turns without a number come last. A conversation passes through one task
    as a stream, and only the current window is in memory.
    """
    return (turns.select("conv_id", "turn", "role", "text").repartition("conv_id")
            .sortWithinPartitions("conv_id", F.asc_nulls_last("turn"), "role", "text").mapInArrow(_formatter(budget, history), WINDOWS))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def one(key, windows) -> dict:
        turns, loss, n, targets, chars = sha256(), sha256(), 0, 0, 0
        for w in windows:
            chars += len(w["text"])
            for role, said in read_turns(w["text"])[w["repeated"]:]:
                turns.update(f"{role}\n{said}\n".encode())
                n += 1
            for span in w["loss"]:
                said = unescape(w["text"][span["start"]:span["end"]])
                loss.update(said.encode())
                targets += len(said)
        return {"conv_id": key, "n_turns": n, "turns_sha256": turns.hexdigest(), "loss_chars": targets,
                "loss_sha256": loss.hexdigest(), "formatted_chars": chars}

    yield from _packed((one(key, rows) for key, rows in _conversations(batches)), DIGEST_SCHEMA)


def conversation_digests(windows: DataFrame) -> DataFrame:
    """What each conversation says and trains on, read back from its formatted windows."""
    return windows.repartition("conv_id").sortWithinPartitions("conv_id", "window").mapInArrow(_digests, DIGEST)
