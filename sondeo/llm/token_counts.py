"""Token counts of whole texts from a tokenizer compiled to finite-state transducers.

A byte-level BPE tokenizer cuts a text into pieces (a word with the blank before
it, a number, a run of signs or of white space) and merges the bytes of each
piece into tokens. Both steps run here as deterministic transducers that count
instead of writing tokens:

* Pieces. Eight states tell whether a character opens a new piece. A text is
  split into short chunks; each chunk's map from the state before it to the
  state after it is found for all chunks at once, a prefix scan composes the
  maps, and then every chunk knows the state it starts in.
* Tokens. After each byte of a piece the tokens of what was read so far are
  fixed by the last token and by the counts at the places where a longer token
  may still begin. That is a state, and a transition carries the change in the
  number of tokens. States are compiled when a text first needs them.

Counts equal those of the ``tokenizers`` library without begin, end or other
added tokens; special strings inside a text count as one token, as they do there.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from sondeo.llm.text import byte_values, pieces, prefix_hashes, span_hashes, text_bytes
from sondeo.sources.tables import read_table

#: Transitions kept before a process starts its tables afresh (some 200 bytes each).
MOST_TRANSITIONS = 1_000_000
#: Characters per chunk of the piece scan.
CHUNK = 64
#: Longer texts are worked through in windows of about this many bytes.
WINDOW = 4 << 20
#: Between two such characters and a blank, a piece always ends before the blank.
_SAFE_CUT = re.compile(rb"[!-~] [!-~]")

# Classes of characters, and symbols that also tell what follows.
LETTER, NUMBER, SIGN, BLANK = 1, 2, 3, 4
_LETTER, _NUMBER, _SIGN, _SHORT, _LONG, _BLANKS, _LAST_BLANK, _LAST_SPACE, _FIRST = range(9)
# States: the kind of piece that is open, or how much of a contraction is still to come.
CLOSED, IN_LETTERS, IN_NUMBER, IN_SIGNS, IN_BLANKS, AFTER_SPACE, ONE_MORE, TWO_MORE = range(8)


def _piece_rules() -> tuple[np.ndarray, np.ndarray]:
    """The next state and whether a piece opens, each by 8 * symbol + state.

    Symbols from _FIRST on are the first characters of a text; they ignore the state before.
    """
    follow, opens = np.zeros((16, 8), np.uint8), np.ones((16, 8), bool)
    goes_on = {_LETTER: (IN_LETTERS, AFTER_SPACE), _NUMBER: (IN_NUMBER, AFTER_SPACE), _SIGN: (IN_SIGNS, AFTER_SPACE),
               _SHORT: (IN_SIGNS, AFTER_SPACE), _LONG: (IN_SIGNS, AFTER_SPACE), _BLANKS: (IN_BLANKS,)}
    opened = {_LETTER: IN_LETTERS, _NUMBER: IN_NUMBER, _SIGN: IN_SIGNS, _SHORT: ONE_MORE, _LONG: TWO_MORE,
              _BLANKS: IN_BLANKS, _LAST_BLANK: CLOSED, _LAST_SPACE: AFTER_SPACE}
    for symbol, state in opened.items():
        follow[symbol] = follow[_FIRST + symbol] = state
        for before in goes_on.get(symbol, ()):
            follow[symbol, before] = IN_SIGNS if symbol in (_SHORT, _LONG) else state
            opens[symbol, before] = False
    follow[:_FIRST, TWO_MORE], follow[:_FIRST, ONE_MORE] = ONE_MORE, CLOSED
    opens[:_FIRST, [ONE_MORE, TWO_MORE]] = False
    return follow.ravel(), opens.ravel()


_FOLLOW, _OPENS = _piece_rules()


def scan_states(symbols: np.ndarray, follow: np.ndarray = _FOLLOW, n_states: int = 8) -> np.ndarray:
    """The state before each symbol, from state 0, by composing the state maps of chunks."""
    n = len(symbols)
    rows = np.zeros(-(-n // CHUNK) * CHUNK, np.intp)
    rows[:n] = symbols
    rows = np.ascontiguousarray(rows.reshape(-1, CHUNK).T) * n_states
    maps = np.tile(np.arange(n_states, dtype=np.uint8), (rows.shape[1], 1))
    for row in rows:
        maps = follow[row[:, None] + maps]
    reach = 1
    while reach < len(maps):  # after this round a map covers twice as many chunks
        maps[reach:] = np.take_along_axis(maps[reach:], maps[:-reach], axis=1)
        reach *= 2
    state = np.zeros(len(maps), np.uint8)
    state[1:] = maps[:-1, 0]
    before = np.empty(rows.shape, np.uint8)
    for i, row in enumerate(rows):
        before[i] = state
        state = follow[row + state]
    return before.T.ravel()[:n]


def _byte_letters() -> list[str]:
    """The character that stands for each byte in the vocabulary: itself if it prints, else one from 256 on."""
    prints = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b) if b in prints else chr(next(others)) for b in range(256)]


class TokenCounter:
    """A compiled byte-level BPE tokenizer that counts tokens."""

    def __init__(self, spec: str) -> None:
        """spec: the content of a tokenizer file. Raises ValueError if it is not plain byte-level BPE."""
        parts = json.loads(spec)
        model, cut, added = parts["model"], parts["pre_tokenizer"] or {}, parts["added_tokens"]
        if (model["type"] != "BPE" or cut.get("type") != "ByteLevel" or not cut.get("use_regex", True) or cut["add_prefix_space"] or parts["normalizer"]
                or any(model.get(k) for k in ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"))
                or any(t[k] for t in added for k in ("single_word", "lstrip", "rstrip"))):
            raise ValueError("only plain byte-level BPE tokenizers can be compiled")
        self._library = Tokenizer.from_str(spec)
        special = sorted((t["content"].encode() for t in added), key=len, reverse=True)
        self._special = re.compile(b"|".join(map(re.escape, special))) if special else None
        self._classes = np.zeros(0x110000, np.uint8)
        self._names = {i: name for name, i in model["vocab"].items()}
        self._grow_trie(model["vocab"])
        self._valid: dict[tuple[int, int], bool] = {}
        self._restart()

    def _grow_trie(self, vocab: dict[str, int]) -> None:
        byte = {letter: b for b, letter in enumerate(_byte_letters())}
        self._child: dict[int, int] = {}
        self._token, self._inner = [-1], [True]
        for name, i in vocab.items():
            node = 0
            for b in map(byte.get, name):
                if b is None:
                    break  # not made of bytes, so no text leads to it
                below = self._child.get(node << 8 | b)
                if below is None:
                    below = self._child[node << 8 | b] = len(self._token)
                    self._token.append(-1)
                    self._inner.append(False)
                    self._inner[node] = True
                node = below
            else:
                self._token[node] = i

    def _restart(self) -> None:
        start = ((0, -1, 0),)  # places where a token may begin: its node so far, the token before it, tokens up to it
        self._states, self._numbers = [start], {start: 0}
        self._moves: dict[int, tuple[int, int]] = {}

    def _stays(self, left: int, right: int) -> bool:
        """Whether the two tokens, written next to each other, are encoded as these two (-1: nothing)."""
        known = self._valid.get((left, right))
        if known is None:
            tokens = self._library.model.tokenize(self._names.get(left, "") + self._names[right])
            known = self._valid[left, right] = [t.id for t in tokens] == [i for i in (left, right) if i >= 0]
        return known

    def _move(self, state: int, byte: int) -> tuple[int, int]:
        """Compile one transition: the next state and how many tokens more (or fewer) there are."""
        longer = [(self._child[node << 8 | byte], before, count) for node, before, count in self._states[state] if node << 8 | byte in self._child]
        last, gain = next((self._token[node], count + 1) for node, before, count in longer
                          if self._token[node] >= 0 and self._stays(before, self._token[node]))
        found = (*((node, before, count - gain) for node, before, count in longer if self._inner[node]), (0, last, 0))
        number = self._numbers.setdefault(found, len(self._states))
        if number == len(self._states):
            self._states.append(found)
        self._moves[state << 8 | byte] = number, gain
        return number, gain

    def count_piece(self, piece: bytes) -> int:
        """Tokens of one piece."""
        state = total = 0
        moves = self._moves
        for byte in piece:
            state, gain = moves.get(state << 8 | byte) or self._move(state, byte)
            total += gain
        return total

    def _classify(self, points: np.ndarray) -> np.ndarray:
        """The class of each character; the library is asked once about each that turns up."""
        found = self._classes[points]
        if not found.all():
            cut = self._library.pre_tokenizer.pre_tokenize_str
            for point in np.unique(points[found == 0]):
                c = chr(point)
                tests = {LETTER: "a" + c, NUMBER: "1" + c, SIGN: "!" + c}
                self._classes[point] = next((k for k, text in tests.items() if len(cut(text)) == 1), BLANK)
            found = self._classes[points]
        return found

    def _piece_starts(self, raw: np.ndarray, firsts: np.ndarray) -> np.ndarray:
        """Byte positions at which pieces start, in texts that start at ``firsts``."""
        points = np.frombuffer(raw.tobytes().decode().encode("utf-32-le"), np.uint32)
        at = np.flatnonzero((raw & 0xC0) != 0x80)
        first = np.zeros(len(points) + 2, bool)
        first[np.searchsorted(at, firsts)] = first[len(points)] = True
        after = np.append(points[1:], 0) * ~first[1:-1]
        second = np.append(after[1:], 0) * (after > 0)
        kind = self._classify(points)
        symbols = np.choose(kind, [0, _LETTER, _NUMBER, _SIGN, _BLANKS])
        last = (kind == BLANK) & ~first[1:-1] & (np.append(kind[1:], BLANK) != BLANK)
        symbols[last] = np.where(points[last] == 32, _LAST_SPACE, _LAST_BLANK)
        quote = np.flatnonzero(points == ord("'"))
        one, two = after[quote], second[quote]
        symbols[quote[np.isin(one, [*map(ord, "stmd")])]] = _SHORT
        symbols[quote[(np.isin(one, [*map(ord, "rv")]) & (two == ord("e"))) | ((one == ord("l")) & (two == ord("l")))]] = _LONG
        symbols[first[:-2]] += _FIRST
        return at[_OPENS[symbols * 8 + scan_states(symbols)]]

    def _count_window(self, raw: np.ndarray, firsts: np.ndarray) -> np.ndarray:
        """Tokens of each non-empty text among ``raw``; they start at ``firsts``."""
        if len(self._moves) > MOST_TRANSITIONS:
            self._restart()
        starts = self._piece_starts(raw, firsts)
        ends = np.append(starts[1:], len(raw))
        _, sample, kind = np.unique(span_hashes(prefix_hashes(byte_values(raw)), starts, ends), return_index=True, return_inverse=True)
        data = raw.tobytes()
        counts = np.fromiter((self.count_piece(data[a:z]) for a, z in zip(starts[sample].tolist(), ends[sample].tolist())), np.int64, len(sample))
        return np.add.reduceat(counts[kind], np.searchsorted(starts, firsts))

    def count(self, raw: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Tokens of each text; ``raw`` holds their UTF-8 bytes, ``bounds`` the len + 1 limits between them."""
        totals = np.zeros(len(bounds) - 1, np.int64)
        data, parts = raw.tobytes(), []
        for i, (a, z) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist())):
            for match in self._special.finditer(data, a, z) if self._special else ():
                totals[i] += 1
                parts += _windows(data, i, a, match.start())
                a = match.end()
            parts += _windows(data, i, a, z)
        size = np.cumsum([z - a for _, a, z in parts]) // WINDOW if parts else np.zeros(0, int)
        for group in np.split(np.arange(len(parts)), np.flatnonzero(np.diff(size)) + 1):
            if len(group):
                texts = [parts[g] for g in group]
                joined = np.concatenate([raw[a:z] for _, a, z in texts])
                firsts = np.cumsum([0, *(z - a for _, a, z in texts[:-1])])
                np.add.at(totals, [i for i, _, _ in texts], self._count_window(joined, firsts))
        return totals


def _windows(data: bytes, text: int, a: int, z: int) -> Iterator[tuple[int, int, int]]:
    """The non-empty stretch [a, z) of a text in parts that can be counted one by one."""
    while z - a > WINDOW and (cut := _SAFE_CUT.search(data, a + WINDOW, z)):
        yield text, a, cut.start() + 1
        a = cut.start() + 1
    if a < z:
        yield text, a, z


@lru_cache(maxsize=1)
def _compiled(spec: str) -> TokenCounter:
    return TokenCounter(spec)


def count_tokens(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """(doc_id, n_bytes, n_tokens) of each row of ``docs`` (doc_id, text).

    tokenizer_file: a ``tokenizers`` JSON file with a byte-level BPE model. The
    driver reads it and broadcasts its content, a few megabytes whatever the
    corpus. A null or empty text has no bytes and no tokens; rows are counted
    each by itself, so repeated rows give repeated results.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        spec = file.read()
    TokenCounter(spec)  # an unsuitable file fails here, not in a task
    shared = docs.sparkSession.sparkContext.broadcast(spec)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _compiled(shared.value)
        for batch in pieces(batches, most_bytes=1 << 20):
            raw, bounds = text_bytes(batch.column("text"))
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "n_bytes": pa.array(np.diff(bounds)),
                                              "n_tokens": pa.array(counter.count(raw, bounds))})

    return docs.select("doc_id", "text").mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")


def document_tokens(spark: SparkSession, tables_dir: str, most_tokens: int = 512) -> DataFrame:
    """Bytes and tokens of every document, and whether it is longer than a context of ``most_tokens``.

    The tokenizer is byte_bpe_50k.json in the folder that TOKENIZER_DIR names.
    """
    counted = count_tokens(read_table(spark, tables_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return counted.withColumn("over_limit", F.col("n_tokens") > most_tokens)
