"""Token counts by greedy longest match, without building the tokens.

The vocabulary is a trie of bytes. When no branch fits the next byte, a failure link leads to
the state that remains after the greedy matcher has popped its finished tokens, and the number
of those tokens is stored with the link. So each byte is read once, however long the tokens.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from ledgerlens.llm.columns import with_columns
from ledgerlens.llm.vocabulary import REMEMBERED_UNITS, Kept, read_ranks, split_pieces, unit_keys, unit_text, version


class LongestMatchCounter:
    """Counts the tokens that greedy longest matching cuts a piece into."""

    def __init__(self, tokens: Iterable[bytes]):
        self.children: list[dict[int, int]] = [{}]
        ends = [False]
        for token in tokens:
            at = 0
            for byte in token:
                nxt = self.children[at].get(byte)
                if nxt is None:
                    nxt = self.children[at][byte] = len(self.children)
                    self.children.append({})
                    ends.append(False)
                at = nxt
            ends[at] = at > 0
        # Breadth first: a node's link needs those of all shorter prefixes.
        self.fail: list[int | None] = [None] * len(self.children)
        self.popped = [0] * len(self.children)
        level = [0]
        while level:
            below = []
            for node in level:
                for byte, child in self.children[node].items():
                    below.append(child)
                    if ends[child]:
                        self.fail[child], self.popped[child] = 0, 1
                        continue
                    at, popped = self.fail[node], self.popped[node]
                    while at is not None and byte not in self.children[at]:
                        popped += self.popped[at]
                        at = self.fail[at]
                    if at is not None:
                        self.fail[child], self.popped[child] = self.children[at][byte], popped
            level = below
        self.known: dict[str, int] = {}

    def count(self, piece: bytes) -> int:
        """Tokens in ``piece``. A piece that the vocabulary cannot spell counts as one token."""
        children, fail, popped = self.children, self.fail, self.popped
        at: int | None = 0
        n = 0
        for byte in piece:
            while (nxt := children[at].get(byte)) is None:
                n += popped[at]
                at = fail[at]
                if at is None:
                    return 1
            at = nxt
        while at:
            n += popped[at]
            at = fail[at]
        return 1 if at is None else n

    def totals(self, texts: Iterable[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Pieces and tokens of each text."""
        if len(self.known) > REMEMBERED_UNITS:
            self.known = {}
        known = self.known
        keys, ends = unit_keys(texts)
        for key in set(keys):
            if key not in known:
                pieces = split_pieces(unit_text(key))
                known[key] = len(pieces) << 40 | sum(self.count(p.encode()) for p in pieces)
        sums = np.cumsum(np.array([0, *map(known.__getitem__, keys)], np.int64))[[0, *ends]]
        both = np.diff(sums)
        return both >> 40, both & (1 << 40) - 1


_kept = Kept()


def _counter(key: tuple, shared: Broadcast) -> LongestMatchCounter:
    return _kept.get(key, lambda: LongestMatchCounter(shared.value))


def count_tokens(df: DataFrame, ranks_path: str, text: str = "text") -> DataFrame:
    """``df`` with ``n_pieces`` and ``n_tokens`` of each whole text (long columns).

    Tokens are the greedy longest matches of the vocabulary within each piece. Null and empty
    texts have none. Existing columns with those names are replaced.
    """
    shared, key = df.sparkSession.sparkContext.broadcast(list(read_ranks(ranks_path))), version(ranks_path)

    def compute(texts: pa.Array) -> list[pa.Array]:
        return [pa.array(x) for x in _counter(key, shared).totals(texts.to_pylist())]

    fields = [T.StructField("n_pieces", T.LongType()), T.StructField("n_tokens", T.LongType())]
    return with_columns(df, text, fields, compute)
