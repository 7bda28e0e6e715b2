"""Finds passages of evaluation items in training texts, and cuts them out.

All items form one generalised suffix automaton over their words. A document streams through
it word by word: the state holds the longest run of words up to here that some item contains.
Each run of ten words that an item contains marks its words. An item of fewer words counts
as a whole.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.llm.columns import releasing, slices, with_columns
from ledgerlens.llm.words import word_places, words

WINDOW_WORDS = 10
#: Leaked words in a row that are cut out of a text whatever share of it they are.
LEAST_SPAN = 5
#: Item text in one automaton. More items make several automata, used one after another.
AUTOMATON_BYTES = 2 << 20

Span = tuple[int, int]


class ItemAutomaton:
    """Suffix automaton of many word sequences that knows which items hold a window."""

    def __init__(self, items: Iterable[tuple[str | None, Sequence[bytes]]], window: int = WINDOW_WORDS):
        self.window = window
        self.next: list[dict[bytes, int]] = [{}]
        self.link = [-1]
        self.length = [0]
        items = [(name, seq) for name, seq in items if seq]
        for _, seq in items:
            last = 0
            for word in seq:
                last = self._extend(last, word)
        n = len(self.next)
        #: Items by the state of a window, and whole short items by the state of their last word.
        holders: list[set[str | None]] = [set() for _ in range(n)]
        short: list[list[tuple[int, str | None]]] = [[] for _ in range(n)]
        order = sorted(range(1, n), key=self.length.__getitem__)
        self.window_state = [0] * n
        for v in order:
            up = self.link[v]
            if self.length[v] >= window:
                self.window_state[v] = self.window_state[up] if self.length[up] >= window else v
        for name, seq in items:
            v = 0
            for i, word in enumerate(seq):
                v = self.next[v][word]
                if i + 1 >= window:
                    # The state of a prefix may stand for longer runs too, so its window decides.
                    holders[self.window_state[v]].add(name)
            if len(seq) < window:
                short[v].append((len(seq), name))
        for v in order:
            if short[self.link[v]]:
                short[v] = short[self.link[v]] + short[v]
        self.holders, self.short = holders, short
        #: The shortest match in each state that has something to report.
        self.least = [
            min([window if self.length[v] >= window else 1 << 60, *(n for n, _ in short[v])]) for v in range(n)
        ]

    def _state(self, length: int, link: int, nxt: dict[bytes, int]) -> int:
        self.length.append(length)
        self.link.append(link)
        self.next.append(nxt)
        return len(self.next) - 1

    def _split(self, p: int, word: bytes, q: int) -> int:
        """The state for the run that ends state ``p`` and then ``word``, cut out of ``q`` if need be."""
        if self.length[q] == self.length[p] + 1:
            return q
        clone = self._state(self.length[p] + 1, self.link[q], dict(self.next[q]))
        self.link[q] = clone
        while p >= 0 and self.next[p].get(word) == q:
            self.next[p][word] = clone
            p = self.link[p]
        return clone

    def _extend(self, last: int, word: bytes) -> int:
        q = self.next[last].get(word)
        if q is not None:
            return self._split(last, word, q)
        new = self._state(self.length[last] + 1, 0, {})
        p = last
        while p >= 0 and word not in self.next[p]:
            self.next[p][word] = new
            p = self.link[p]
        if p >= 0:
            self.link[new] = self._split(p, word, self.next[p][word])
        return new

    def scan(self, sequence: Sequence[bytes]) -> tuple[list[Span], set[str | None]]:
        """Spans of marked words, in order and apart, and the items behind them."""
        follow, link, length, least = self.next, self.link, self.length, self.least
        first = follow[0]
        spans: list[Span] = []
        items: set[str | None] = set()
        state = matched = 0
        for place, word in enumerate(sequence):
            at = follow[state].get(word) if state else first.get(word)
            if at is None:
                while state and at is None:
                    state = link[state]
                    matched = length[state]
                    at = follow[state].get(word)
                if at is None:
                    continue
            state = at
            matched += 1
            if matched >= least[state]:
                whole = [(n, name) for n, name in self.short[state] if n <= matched]
                reach = max((n for n, _ in whole), default=0)
                items.update(name for _, name in whole)
                if matched >= self.window:
                    reach = max(reach, self.window)
                    items |= self.holders[self.window_state[state]]
                start = place + 1 - reach
                while spans and spans[-1][1] >= start:
                    start = min(start, spans.pop()[0])
                spans.append((start, place + 1))
        return spans, items


@lru_cache(maxsize=1)
def _automaton(shared: Broadcast, window: int) -> ItemAutomaton:
    return ItemAutomaton(((name, words(text)) for name, text in shared.value), window)


def _joined(spans: Iterable[Span]) -> list[Span]:
    out: list[Span] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = out[-1][0], max(end, out[-1][1])
        else:
            out.append((start, end))
    return out


LEAK_FIELDS = [
    T.StructField("n_words", T.LongType()),
    T.StructField("n_hit", T.LongType()),
    T.StructField("leaked_items", T.ArrayType(T.StringType())),
    T.StructField("leaked_words", T.ArrayType(T.ArrayType(T.IntegerType()))),
]


def _shared_items(items: DataFrame) -> list[Broadcast]:
    """Distinct evaluation items with a text, in blocks that each fill one automaton."""
    items = items.select(F.col("item_id").cast("string").alias("item_id"), "text").where("text is not null")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-total // AUTOMATON_BYTES)
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(max(1, blocks)))
    context = items.sparkSession.sparkContext
    return [context.broadcast([tuple(r) for r in items.where(block == k).distinct().collect()]) for k in range(blocks)]


def _scan(texts: Sequence[str | None], shared: Sequence[Broadcast], window: int) -> tuple[list[int], list[list[Span]], list[set[str | None]]]:
    """Number of words, leaked spans and leaked items of each text."""
    sequences = [words(t) for t in texts]
    spans: list[list[Span]] = [[] for _ in sequences]
    names: list[set[str | None]] = [set() for _ in sequences]
    for part in shared:
        automaton = _automaton(part, window)
        for i, sequence in enumerate(sequences):
            found, of = automaton.scan(sequence)
            if found:
                spans[i] = _joined([*spans[i], *found])
                names[i] |= of
    return [len(s) for s in sequences], spans, names


def find_leaks(df: DataFrame, items: DataFrame, text: str = "text", window: int = WINDOW_WORDS) -> DataFrame:
    """``df`` with what each text shares with the evaluation ``items`` (columns item_id and text).

    Adds ``n_words``, ``n_hit`` (words inside a shared window), ``leaked_items`` (sorted ids, as
    strings) and ``leaked_words`` (spans of word numbers, end exclusive). Null texts have no words
    and items without words match nothing; items without an id mark words and are not listed.
    Repeated items count once. Existing columns with those names are replaced.

    Items are read block by block to the driver and sent to all executors. They are a reference
    set; each automaton holds a bounded part of it, whatever their number.
    """
    shared = _shared_items(items)

    def compute(texts: pa.Array) -> list[pa.Array]:
        n_words, spans, names = _scan(texts.to_pylist(), shared, window)
        columns = (n_words, [sum(b - a for a, b in s) for s in spans], [sorted(n - {None}) for n in names], spans)
        return [
            pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.list_(pa.string()), pa.list_(pa.list_(pa.int32()))), strict=True)
        ]

    return with_columns(df, text, LEAK_FIELDS, compute)


def cut_leaks(
    df: DataFrame, items: DataFrame, text: str = "text", least_span: int = LEAST_SPAN, coverage: float = 0.5
) -> DataFrame:
    """``df`` with leaked passages cut out of the texts.

    A span goes if it has ``least_span`` words or more, or if spans cover more than the share ``coverage``
    of the text's words. Each span holds a run of ten words of an item or all of a shorter item, so only
    items of very few words, which stand in many texts by chance, depend on the coverage. Other texts, nulls
    included, stay as they are. The separators behind a cut stay, so words around it do not run together.

    Leaks are found and cut in one pass: a second one would hold another Python worker for each task.
    """
    columns = df.columns
    at = [c.lower() for c in columns].index(text.lower())
    shared = _shared_items(items)

    def cut(value: str | None, n_words: int, spans: list[Span]) -> str | None:
        hit = sum(b - a for a, b in spans)
        gone = [(a, b) for a, b in spans if b - a >= least_span or hit > coverage * n_words]
        if not gone:
            return value
        places, kept, end = word_places(value), [], 0
        for a, b in gone:
            kept.append(value[end : places[a][0]])
            end = places[b - 1][1]
        return "".join(kept) + value[end:]

    @releasing
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, at):
                texts = part.column(at).to_pylist()
                n_words, spans, _ = _scan(texts, shared, WINDOW_WORDS)
                arrays = part.columns
                arrays[at] = pa.array(map(cut, texts, n_words, spans), pa.string())
                yield pa.RecordBatch.from_arrays(arrays, names=columns)

    return df.mapInArrow(run, df.schema)
