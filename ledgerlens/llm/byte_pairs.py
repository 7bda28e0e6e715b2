"""Byte-level byte-pair encoding and decoding of whole texts.

A vocabulary of ranked byte strings encodes a piece of text by merging, again and again, the
leftmost adjacent pair whose joined bytes have the lowest rank. Here many pieces merge at
once: distinct pieces of similar length are the rows of a padded matrix, each round merges
one pair in every row, and rows without a pair left are taken out. Ranks of pairs come from
an open-addressing hash table held in two numpy arrays.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Mapping, Sequence
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from ledgerlens.llm.columns import with_columns
from ledgerlens.llm.vocabulary import REMEMBERED_UNITS, Kept, Numbering, read_ranks, split_pieces, unit_keys, unit_text, version

NO_PAIR = np.int32(2**31 - 1)
#: Longer pieces merge one by one over a heap: in a matrix their cost would be quadratic.
LONGEST_ROW = 256
MATRIX_CELLS = 1 << 21


class PairRanks:
    """Hash table from a pair of token ids to the id of the token that joins them."""

    def __init__(self, ranks: Mapping[bytes, int]):
        keys, values = [], []
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    keys.append(left << 32 | right)
                    values.append(rank)
        self.shift = np.uint64(64 - max(4, (4 * len(keys)).bit_length()))
        self.keys = np.full(1 << (64 - int(self.shift)), -1, np.int64)
        self.values = np.full(len(self.keys), NO_PAIR, np.int32)
        key, value = np.array(keys, np.int64), np.array(values, np.int32)
        at = self._home(key)
        while len(key):
            free = self.keys[at] == -1
            self.keys[at[free]] = key[free]  # of several keys at one place the last one stays
            placed = self.keys[at] == key
            self.values[at[placed]] = value[placed]
            key, value, at = key[~placed], value[~placed], (at[~placed] + 1) % len(self.keys)

    def _home(self, key: np.ndarray) -> np.ndarray:
        return ((key.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> self.shift).astype(np.int64)

    def __call__(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Ids of the joined tokens; NO_PAIR where a pair does not join or a side is padding."""
        key = left.astype(np.int64) << 32 | right.astype(np.int64)
        out = np.full(key.shape, NO_PAIR, np.int32)
        todo = np.flatnonzero((left >= 0) & (right >= 0))
        key = key.ravel()[todo]
        at = self._home(key)
        flat = out.ravel()
        while len(todo):
            there = self.keys[at]
            hit = there == key
            flat[todo[hit]] = self.values[at[hit]]
            on = ~hit & (there != -1)
            todo, key, at = todo[on], key[on], (at[on] + 1) % len(self.keys)
        return flat.reshape(out.shape)


class BytePairEncoder:
    """Encodes pieces by one vocabulary and remembers the distinct units it has seen."""

    def __init__(self, ranks: Mapping[bytes, int]):
        self.ranks = ranks
        self.pairs = PairRanks(ranks)
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        self.forget()

    def forget(self) -> None:
        self.known = Numbering()
        self.starts = self.counts = np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.int32)

    def encode_pieces(self, pieces: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Token ids in one array, and where the ids of each piece start and how many they are."""
        starts, counts = np.zeros(len(pieces), np.int64), np.zeros(len(pieces), np.int64)
        parts: list[np.ndarray] = []
        size = 0

        def put(at: Sequence[int], ids: np.ndarray, count: np.ndarray) -> None:
            nonlocal size
            starts[at], counts[at] = size + np.cumsum(count) - count, count
            parts.append(ids)
            size += len(ids)

        whole = [self.ranks.get(p, -1) for p in pieces]
        single = [i for i, rank in enumerate(whole) if rank >= 0]
        put(single, np.array([whole[i] for i in single], np.int32), np.ones(len(single), np.int64))
        by_width: dict[int, list[int]] = {}
        for i, piece in enumerate(pieces):
            if whole[i] < 0 and piece:
                by_width.setdefault(-(-len(piece) // 4) * 4 if len(piece) < 32 else 1 << (len(piece) - 1).bit_length(), []).append(i)
        for width, rows in by_width.items():
            if width > LONGEST_ROW:
                for i in rows:
                    ids = self._merge_long(pieces[i])
                    put([i], ids, np.array([len(ids)]))
                continue
            step = max(1, MATRIX_CELLS // width)
            for a in range(0, len(rows), step):
                at = rows[a : a + step]
                put(at, *self._merge_rows([pieces[i] for i in at], width))
        return np.concatenate(parts), starts, counts

    def _merge_rows(self, pieces: Sequence[bytes], width: int) -> tuple[np.ndarray, np.ndarray]:
        raw = np.array(pieces, f"S{width}").view(np.uint8).reshape(-1, width)
        count = np.array(list(map(len, pieces)))
        column = np.arange(width)
        tokens = np.where(column < count[:, None], self.byte_ids[raw], np.int32(-1))
        done = tokens.copy()
        joined = self.pairs(tokens[:, :-1], tokens[:, 1:])
        row = np.arange(len(pieces))
        while True:
            at = joined.argmin(axis=1)
            best = joined[np.arange(len(row)), at]
            on = best != NO_PAIR
            if not on.all():
                done[row[~on]] = tokens[~on]
                tokens, joined, row, at, best = tokens[on], joined[on], row[on], at[on], best[on]
            if not len(row):
                return done[done >= 0], count
            # Close the gap that the merged pair leaves.
            line = np.arange(len(row))
            behind = column[:-1] > at[:, None]
            np.copyto(tokens[:, :-1], tokens[:, 1:].copy(), where=behind)
            np.copyto(joined[:, :-1], joined[:, 1:].copy(), where=behind[:, :-1])
            tokens[:, -1], joined[:, -1] = -1, NO_PAIR
            tokens[line, at] = best
            count[row] -= 1
            right = np.where(at + 1 < width, tokens[line, np.minimum(at + 1, width - 1)], -1)
            inner = at < width - 1
            joined[line[inner], at[inner]] = self.pairs(best[inner], right[inner])
            before = np.flatnonzero(at > 0)
            joined[before, at[before] - 1] = self.pairs(tokens[before, at[before] - 1], best[before])

    def _merge_long(self, piece: bytes) -> np.ndarray:
        ids: list[int | None] = self.byte_ids[np.frombuffer(piece, np.uint8)].tolist()
        text = [piece[i : i + 1] for i in range(len(piece))]
        after, ahead = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))

        def pair(i: int) -> tuple[int, int, bytes] | None:
            j = after[i]
            if i < 0 or j >= len(ids):
                return None
            both = text[i] + text[j]
            rank = self.ranks.get(both)
            return None if rank is None else (rank, i, both)

        heap = [p for i in range(len(ids)) if (p := pair(i))]
        heapq.heapify(heap)
        while heap:
            rank, i, both = heapq.heappop(heap)
            j = after[i]
            if ids[i] is None or j >= len(ids) or text[i] + text[j] != both:
                continue  # one side has merged since
            ids[i], text[i], ids[j] = rank, both, None
            after[i] = after[j]
            if after[i] < len(ids):
                ahead[after[i]] = i
            for k in (ahead[i], i):
                if k >= 0 and (p := pair(k)):
                    heapq.heappush(heap, p)
        return np.array([x for x in ids if x is not None], np.int32)

    def encode_split(self, texts: Iterable[str]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts in one array, and where each text's ids end."""
        places: list[int] = []
        ends = [0]
        distinct = Numbering()
        for text in texts:
            places += map(distinct.__getitem__, split_pieces(text))
            ends.append(len(places))
        ids, starts, counts = self.encode_pieces([p.encode() for p in distinct])
        at = np.array(places, np.int64)
        out, piece_ends = gather(ids, starts[at], counts[at])
        return out, np.r_[0, piece_ends][ends[1:]]

    def encode(self, texts: Iterable[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """As ``encode_split``, remembering the ids of units; null texts have none."""
        keys, ends = unit_keys(texts)
        if len(self.known) > REMEMBERED_UNITS:
            self.forget()
        known = self.known
        size = len(known)
        places = np.fromiter(map(known.__getitem__, keys), np.int64, len(keys))
        if len(known) > size:
            ids, stops = self.encode_split(map(unit_text, islice(known, size, None)))
            self.starts = np.r_[self.starts, len(self.ids) + np.r_[0, stops[:-1]]]
            self.counts = np.r_[self.counts, np.diff(stops, prepend=0)]
            self.ids = np.r_[self.ids, ids]
        ids, unit_ends = gather(self.ids, self.starts[places], self.counts[places])
        return ids, np.r_[0, unit_ends][np.array(ends, np.int64)]


def gather(values: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The runs ``values[start : start + count]`` one after another, and where each ends."""
    ends = np.cumsum(counts)
    total = int(ends[-1]) if len(ends) else 0
    return values[np.repeat(starts - (ends - counts), counts) + np.arange(total)], ends


_kept_encoder, _kept_decoder = Kept(), Kept()


def _encoder(key: tuple, shared: Broadcast) -> BytePairEncoder:
    return _kept_encoder.get(key, lambda: BytePairEncoder(shared.value))


def _decoder(key: tuple, shared: Broadcast) -> ByteDecoder:
    return _kept_decoder.get(key, lambda: ByteDecoder(shared.value))


def encode(df: DataFrame, ranks_path: str, text: str = "text", into: str = "token_ids") -> DataFrame:
    """``df`` with the token ids of each whole text as an array column.

    No special tokens are made. Null and empty texts get an empty array. An existing column
    named ``into`` is replaced. The vocabulary file is read by the caller's process and sent
    to the executors; its size does not depend on the data.
    """
    shared, key = df.sparkSession.sparkContext.broadcast(read_ranks(ranks_path)), version(ranks_path)

    def compute(texts: pa.Array) -> list[pa.Array]:
        ids, ends = _encoder(key, shared).encode(texts.to_pylist())
        return [pa.ListArray.from_arrays(pa.array(np.r_[0, ends], pa.int32()), pa.array(ids, pa.int32()))]

    return with_columns(df, text, [T.StructField(into, T.ArrayType(T.IntegerType()))], compute)


class ByteDecoder:
    """The bytes of token ids, by one vocabulary."""

    def __init__(self, ranks: Mapping[bytes, int]):
        by_id = dict(sorted((rank, token) for token, rank in ranks.items()))
        size = max(by_id, default=-1) + 2  # the last one is empty and stands for unknown ids
        self.counts = np.zeros(size, np.int64)
        self.counts[list(by_id)] = [len(t) for t in by_id.values()]
        self.starts = np.cumsum(self.counts) - self.counts
        self.bytes = np.frombuffer(b"".join(by_id.values()), np.uint8)

    def decode(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        ids = np.where((ids >= 0) & (ids < len(self.counts)), ids, len(self.counts) - 1)
        return gather(self.bytes, self.starts[ids], self.counts[ids])


def decode(df: DataFrame, ranks_path: str, ids: str = "token_ids", into: str = "decoded") -> DataFrame:
    """``df`` with the bytes that each array of token ids stands for, as a binary column.

    A null array gives no bytes, nor do null ids and ids outside the vocabulary. An existing
    column named ``into`` is replaced.
    """
    shared, key = df.sparkSession.sparkContext.broadcast(read_ranks(ranks_path)), version(ranks_path)

    def compute(lists: pa.Array) -> list[pa.Array]:
        lengths = np.asarray(lists.value_lengths().fill_null(0), np.int64)
        values = np.asarray(lists.flatten().fill_null(-1))
        out, ends = _decoder(key, shared).decode(values)
        offsets = np.r_[0, ends][np.r_[0, np.cumsum(lengths)]].astype(np.int32)
        return [pa.BinaryArray.from_buffers(pa.binary(), len(lists), [None, pa.py_buffer(offsets), pa.py_buffer(out)])]

    return with_columns(df, ids, [T.StructField(into, T.BinaryType())], compute)


def encode_and_decode(df: DataFrame, ranks_path: str, text: str = "text", ids: str = "token_ids", decoded: str = "decoded") -> DataFrame:
    """``encode`` and then ``decode`` in one pass, for checking that token ids give back their texts.

    Each text and its ids stay in one Python worker. Existing columns with those names are replaced.
    """
    shared, key = df.sparkSession.sparkContext.broadcast(read_ranks(ranks_path)), version(ranks_path)

    def compute(texts: pa.Array) -> list[pa.Array]:
        found, ends = _encoder(key, shared).encode(texts.to_pylist())
        ends = np.r_[0, ends]
        out, stops = _decoder(key, shared).decode(found)
        offsets = np.r_[0, stops][ends].astype(np.int32)
        return [
            pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(found, pa.int32())),
            pa.BinaryArray.from_buffers(pa.binary(), len(texts), [None, pa.py_buffer(offsets), pa.py_buffer(out)]),
        ]

    fields = [T.StructField(ids, T.ArrayType(T.IntegerType())), T.StructField(decoded, T.BinaryType())]
    return with_columns(df, text, fields, compute)
