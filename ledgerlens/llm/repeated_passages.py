"""Removes passages of 50 bytes or more that stand in a document with a smaller id, too.

Equal strings must meet, wherever they stand, without a suffix array over the whole corpus. Each
string of 50 bytes is filed under the smallest hash of the 16-byte strings in it. Runs of
neighbouring strings with the same smallest hash are one segment; equal passages fall into
equal segments but for their ends.

1. Documents are packed into chunks; a chunk lists its distinct segments by hashes only.
2. Shards, each with a part of the hashes, tell every chunk which segments stand in an earlier
   document as a whole, and which ones share their smallest hash with a different segment.
3. Those last ones go to the shards as text. Suffix arrays over them find the common strings;
   a shard too large for one array has several, merged by binary search.
4. Each chunk takes out what was found.

So copies cost a few bytes a segment, however many there are, and only the ends of shared
passages are compared as text.

A line that stands in many documents amid different text gives its smallest hash to very many
different segments. No shard has to hold them all: a chunk with a crowd of them lists them under the
hash of all their bytes, and if their text may exceed one suffix array, each string of 50 bytes goes
to a shard by a hash of the whole string. A chunk sends a string for its smallest owner only.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.llm.clusters import grouped
from ledgerlens.llm.columns import slices
from ledgerlens.llm.scratch import written
from ledgerlens.llm.suffixes import first_owners, words_at_each_byte

LENGTH = 50
CHUNK_BYTES = 4 << 20
#: Corpus text for each shard, and segment text for one suffix array.
SHARD_BYTES = 16 << 20
ARRAY_BYTES = 1 << 20

#: Segments whose strings are hashed at once.
HASHED_SEGMENTS = 1 << 14
#: Different segments with the same smallest hash that a chunk lists under that hash.
CROWD = 32

GRAM = 16
LONGEST_RUN = 64
BLOCK = 1 << 19
_A, _B, _C = (np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9))
_ROOT = 0xD6E8FEB86659FD93
_powers: list[np.ndarray] = []


def _root_powers() -> list[np.ndarray]:
    """Powers of an odd number and of its inverse, modulo 2**64."""
    if not _powers:
        for x in (_ROOT, pow(_ROOT, -1, 1 << 64)):
            factors = np.full(BLOCK + LENGTH, x, np.uint64)
            factors[0] = 1
            _powers.append(np.cumprod(factors))
    return _powers


def segments(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Segments of texts that lie one after another and stop at ``ends``: where each starts, its
    number of 50-byte strings, their smallest hash, and a hash of all its bytes."""
    found = []
    up, down = _root_powers()
    shifts = [np.uint64(s) for s in (29, 32)]
    for a in range(0, max(0, len(data) - LENGTH + 1), BLOCK):
        part = data[a : a + BLOCK + LENGTH - 1]
        n = len(part) - LENGTH + 1
        word = words_at_each_byte(part)
        gram = (word[: 1 - GRAM] * _A) ^ (word[8 : 8 - GRAM + 1 or None] * _B)
        gram = (gram ^ (gram >> shifts[0])) * _C
        gram ^= gram >> shifts[1]
        least, width = gram, 1
        while 2 * width <= LENGTH - GRAM + 1:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        rest = LENGTH - GRAM + 1 - width
        least = np.minimum(least[:n], least[rest : rest + n])
        # Strings that reach across the end of a text do not count.
        inside = np.ones(n + 1, bool)
        for end in ends[(ends > a) & (ends < a + n + LENGTH)]:
            inside[max(0, end - a - LENGTH + 1) : end - a] = False
        new = np.r_[True, (least[1:] != least[:-1]) | (inside[1:n] != inside[: n - 1])]
        start = np.flatnonzero(new)
        within = np.arange(n) - np.repeat(start, np.diff(start, append=n))
        start = np.flatnonzero(within % LONGEST_RUN == 0)
        count = np.diff(start, append=n)
        start, count = start[inside[start]], count[inside[start]]
        sums = np.cumsum((word ^ (word >> shifts[0])) * _C * up[: len(word)])
        last = start + count + LENGTH - 1 - 8
        whole = (sums[last] - np.where(start > 0, sums[start - 1], np.uint64(0))) * down[start]
        whole = (whole ^ (whole >> shifts[1]) ^ count.astype(np.uint64)) * _A
        # Smallest hashes are small numbers: mixed again, they spread evenly over the shards.
        least = least[start]
        least = (least ^ (least >> shifts[0])) * _B
        found.append((start + a, count, least, whole ^ (whole >> shifts[0])))
    if not found:
        return tuple(np.zeros(0, t) for t in (np.int64, np.int64, np.uint64, np.uint64))
    return tuple(map(np.concatenate, zip(*found, strict=True)))


def string_hashes(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """A hash of each whole 50-byte string at ``starts``."""
    word = words_at_each_byte(data)
    out = np.zeros(len(starts), np.uint64)
    for i in (*range(0, LENGTH - 8, 8), LENGTH - 8):
        out = (out ^ word[starts + i]) * _A
        out ^= out >> np.uint64(29)
    return out


def _six_bytes(values: np.ndarray) -> bytes:
    return values.view(np.uint8).reshape(-1, 8)[:, :6].tobytes()


def _from_six(raw: bytes) -> np.ndarray:
    out = np.zeros((len(raw) // 6, 8), np.uint8)
    out[:, :6] = np.frombuffer(raw, np.uint8).reshape(-1, 6)
    return out.view(np.uint64).ravel()


def _planes(values: np.ndarray) -> bytes:
    """Numbers as differences, bytes of the same weight together: this compresses well."""
    return np.diff(values, prepend=0).astype(np.int64).view(np.uint8).reshape(-1, 8).T.tobytes()


def _from_planes(raw: bytes) -> np.ndarray:
    return np.cumsum(np.ascontiguousarray(np.frombuffer(raw, np.uint8).reshape(8, -1).T).view(np.int64).ravel())


class Chunk:
    """Rows packed together, with the distinct segments of their texts.

    ``key``, ``whole`` and ``least`` are what the shards are told of each segment: its smallest hash,
    the hash of all its bytes and its smallest owner. Where more than ``crowd`` segments share their
    smallest hash, the two hashes change places, and one more entry, with 0 for ``whole``, tells the
    smallest hash's shard how many they are. ``asks`` is the entry whose verdict holds for a segment
    that no earlier document has as a whole.
    """

    def __init__(self, packed: bytes, shards: int, row_id: int = 0, text: int = 1, crowd: int = CROWD):
        with pa.ipc.open_stream(zstandard.decompress(packed)) as stream:
            self.rows = stream.read_all().combine_chunks()
        texts = [(t or "").encode() for t in self.rows.column(text).to_pylist()]
        self.data = np.frombuffer(b"".join(texts), np.uint8)
        self.ends = np.cumsum([len(t) for t in texts], dtype=np.int64)
        ids = self.rows.column(row_id).cast(pa.int64())
        known = np.asarray(ids.is_valid())
        self.shards = shards
        start, count, key, whole = segments(self.data, self.ends)
        row = np.searchsorted(self.ends, start, side="right")
        own = known[row]
        self.start, self.count, key, whole, row = start[own], count[own], key[own], whole[own], row[own]
        self.owner = np.asarray(ids.fill_null(0))[row]
        _, first, place = np.unique(key ^ (whole * _B), return_index=True, return_inverse=True)
        key, whole = key[first], whole[first]
        keys, group, many = np.unique(key, return_inverse=True, return_counts=True)
        crowds, crowded = np.flatnonzero(many > crowd), many[group] > crowd
        key, whole = np.r_[np.where(crowded, whole, key), keys[crowds]], np.r_[np.where(crowded, key, whole), np.zeros(len(crowds), np.uint64)]
        # Entries by shard, then in the order of the text.
        shard = (key >> np.uint64(48)).astype(np.int64) * shards >> 16 if shards <= 1 << 16 else (key % np.uint64(shards)).astype(np.int64)
        order = np.lexsort((np.r_[first, crowds], shard))
        number = np.empty(len(order), np.int64)
        number[order] = np.arange(len(order))
        self.place, self.shard = number[place], shard[order]
        self.key, self.whole = key[order], whole[order]
        self.least = np.full(len(order), np.iinfo(np.int64).max)
        np.minimum.at(self.least, self.place, self.owner)
        self.least[number[len(first) :]] = many[crowds]
        self.asks = np.arange(len(order))
        self.asks[number[: len(first)][crowded]] = number[len(first) + np.searchsorted(crowds, group[crowded])]

    def by_shard(self) -> Iterator[tuple[int, slice]]:
        cuts = np.flatnonzero(np.r_[True, self.shard[1:] != self.shard[:-1]]) if len(self.shard) else []
        for a, b in zip(cuts, [*cuts[1:], len(self.shard)], strict=True):
            yield int(self.shard[a]), slice(a, b)


#: What a shard says about a chunk's segment.
NOTHING, EARLIER, COMPARE, SPREAD = 0, 1, 2, 3


def judge_segments(key: np.ndarray, whole: np.ndarray, owner: np.ndarray, most: int) -> np.ndarray:
    """EARLIER for segments that a smaller owner has as a whole; COMPARE for others that share
    their smallest hash with a different segment, or SPREAD if more than ``most`` of them do.

    An entry with 0 for ``whole`` stands for as many segments as its ``owner`` says.
    """
    order = np.lexsort((owner, whole, key))
    key, whole, owner = key[order], whole[order], owner[order]
    new_key = np.r_[True, key[1:] != key[:-1]]
    new = new_key | np.r_[True, whole[1:] != whole[:-1]]
    first = owner[np.maximum.accumulate(np.where(new, np.arange(len(key)), 0))]
    crowd = whole == 0
    earlier = (owner > first) & ~crowd
    starts = np.flatnonzero(new_key)
    several = np.add.reduceat(new.astype(np.int64) + crowd, starts) > 1
    left = np.add.reduceat(np.where(crowd, owner, ~earlier), starts)
    of_key = np.where(several, np.where(left > most, SPREAD, COMPARE), NOTHING)
    said = np.empty(len(key), np.uint8)
    said[order] = np.where(earlier, EARLIER, of_key[np.cumsum(new_key) - 1])
    return said


def _each_place(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All places of the runs, one run after another."""
    return np.arange(sizes.sum()) + np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)


def repeated(hashes: np.ndarray) -> np.ndarray:
    """Which of the hashes occur more than once."""
    ordered = np.sort(hashes)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    place = np.searchsorted(twice, hashes)
    return twice[np.minimum(place, len(twice) - 1)] == hashes if len(twice) else np.zeros(len(hashes), bool)


def earlier_strings(data: np.ndarray, starts: np.ndarray, counts: np.ndarray, owner: np.ndarray, most: int = ARRAY_BYTES) -> np.ndarray:
    """For each 50-byte string of the segments at ``starts``, whether a smaller owner has it.

    Most strings stand in one place only. Their hashes tell, so they need no room in a suffix array.
    """
    hashes = np.empty(int(counts.sum()), np.uint64)
    ends = np.cumsum(counts)
    for a in range(0, len(starts), HASHED_SEGMENTS):
        part = slice(a, a + HASHED_SEGMENTS)
        low = int(starts[part].min())
        high = int((starts[part] + counts[part]).max()) + LENGTH - 1
        places = _each_place(starts[part] - low, counts[part])
        stop = ends[part][-1]
        hashes[stop - len(places) : stop] = string_hashes(data[low:high], places)
    found = repeated(hashes)
    del hashes
    place = np.flatnonzero(found)
    segment = np.searchsorted(ends, place, side="right")
    new = np.flatnonzero(np.r_[True, (place[1:] != place[:-1] + 1) | (segment[1:] != segment[:-1])][: len(place)])
    size, place, segment = np.diff(new, append=len(place)), place[new], segment[new]
    first = starts[segment] + place - (ends - counts)[segment]
    text = data[_each_place(first, size + LENGTH - 1)]
    width = np.cumsum(size + LENGTH - 1)
    found[found] = _earlier_in_arrays(text, width - (size + LENGTH - 1), size, owner[segment], most)
    return found


def _earlier_in_arrays(data: np.ndarray, starts: np.ndarray, counts: np.ndarray, owner: np.ndarray, most: int) -> np.ndarray:
    """For each string of the segments, which lie in ``data`` one after another, whether a smaller owner has it.

    Segments are taken block by block. Every block's suffix array gives its distinct strings in
    order; binary search in the other blocks' strings merges their smallest owners.
    """
    size = np.cumsum(counts + LENGTH - 1)
    cuts = np.flatnonzero(np.diff(size // most, prepend=0)) if len(size) else []
    blocks = []
    for a, b in zip([0, *cuts], [*cuts, len(starts)], strict=True):
        if a == b:
            continue
        low = starts[a]
        part = data[low : starts[b - 1] + counts[b - 1] + LENGTH - 1]
        total = np.cumsum(counts[a:b])
        at = np.arange(total[-1]) + np.repeat(starts[a:b] - low - (total - counts[a:b]), counts[a:b])
        own = np.repeat(owner[a:b], counts[a:b])
        blocks.append([part, at, own, *first_owners(part, at, own, LENGTH)])
    if len(blocks) > 1:
        strings = []
        for part, at, _, group, least in blocks:
            sample = np.zeros(len(least), np.int64)
            sample[group] = at
            strings.append(np.lib.stride_tricks.sliding_window_view(part, LENGTH)[sample].view(f"S{LENGTH}").ravel())
        merged, first = strings[0], blocks[0][4].copy()
        for more, (*_, least) in zip(strings[1:], blocks[1:], strict=True):
            place = np.searchsorted(merged, more)
            known = merged[np.minimum(place, len(merged) - 1)] == more
            np.minimum.at(first, place[known], least[known])
            merged, first = np.insert(merged, place[~known], more[~known]), np.insert(first, place[~known], least[~known])
        for block, own in zip(blocks, strings, strict=True):
            block[4] = first[np.searchsorted(merged, own)]
    return np.concatenate([own > least[group] for _, _, own, group, least in blocks] or [np.zeros(0, bool)])


def remove_repeats(df: DataFrame, row_id: str = "doc_id", text: str = "text", as_text: bool = False) -> DataFrame:
    """``df`` with ``kept`` (binary), ``n_bytes``, ``n_removed`` and ``n_spans`` of each whole text.

    A byte is removed if it lies in a string of 50 bytes that also starts in a row with a smaller
    id. ``kept`` holds the remaining bytes; ``n_spans`` counts the maximal removed runs. Rows with equal
    ids do not affect each other. Null texts are empty. Rows with a null id keep everything and
    remove nothing. Existing columns with those names are replaced. Ids are integers.

    With ``as_text`` the column ``kept`` is a string, without the characters that a cut divides, and
    null where the text is null.
    """
    added = {"kept": T.StringType() if as_text else T.BinaryType(), "n_bytes": T.LongType(), "n_removed": T.LongType(), "n_spans": T.LongType()}
    names = [f.name.lower() for f in df.schema.fields]
    at = names.index(row_id.lower()), names.index(text.lower())
    kept_at = [i for i, name in enumerate(names) if name not in added]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, at[1], CHUNK_BYTES):
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, part.schema) as stream:
                    stream.write_batch(part)
                size = pc.sum(pc.binary_length(part.column(at[1]))).as_py() or 0
                arrays = [[uuid.uuid4().int >> 65], [zstandard.compress(sink.getvalue(), 3)], [size]]
                yield pa.RecordBatch.from_arrays([pa.array(a) for a in arrays], names=["chunk", "packed", "size"])

    chunks = written(df.mapInArrow(pack, "chunk long, packed binary, size long"), "chunks")
    most = ARRAY_BYTES // (LONGEST_RUN + LENGTH - 1)
    shards = max(1, -(-(chunks.agg(F.sum("size")).first()[0] or 0) // SHARD_BYTES))

    def list_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, packed in zip(batch.column("chunk"), batch.column("packed"), strict=True):
                chunk = Chunk(packed.as_py(), shards, *at)
                rows = [
                    (s, name.as_py(), _six_bytes(chunk.key[own]), _six_bytes(chunk.whole[own]), _planes(chunk.least[own]))
                    for s, own in chunk.by_shard()
                ]
                yield _batch(rows, LISTED)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in grouped(batches, "shard"):
            parts = [table.column(c).to_pylist() for c in ("key", "whole", "least")]
            said = judge_segments(
                _from_six(b"".join(parts[0])), _from_six(b"".join(parts[1])), np.concatenate([_from_planes(x) for x in parts[2]]), most
            )
            cuts = np.cumsum([len(k) // 6 for k in parts[0]])[:-1]
            rows = [
                (c, s, x.tobytes())
                for c, s, x in zip(table.column("chunk").to_pylist(), table.column("shard").to_pylist(), np.split(said, cuts), strict=True)
            ]
            yield _batch(rows, SAID)

    def take_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """One row with what is known to go from a chunk, and its open segments for each shard."""
        for batch in batches:
            for name, packed, said in zip(*(batch.column(c) for c in ("chunk", "packed", "said")), strict=True):
                chunk = Chunk(packed.as_py(), shards, *at)
                verdict = np.frombuffer(b"".join(x["said"] for x in sorted(said.as_py() or [], key=lambda x: x["shard"])), np.uint8)
                gone = (verdict[chunk.place] == EARLIER) | (chunk.owner > chunk.least[chunk.place])
                mask = _covered(len(chunk.data), chunk.start[gone], chunk.count[gone] + LENGTH - 1)
                verdict = np.where(gone, EARLIER, verdict[chunk.asks[chunk.place]])
                left, spread = verdict == COMPARE, verdict == SPREAD
                start, count, owner, shard = chunk.start[left], chunk.count[left], chunk.owner[left], chunk.shard[chunk.asks[chunk.place[left]]]
                if spread.any():
                    # Single strings, but for those that a smaller owner has in this chunk.
                    sizes = chunk.count[spread]
                    places, own = _each_place(chunk.start[spread], sizes), np.repeat(chunk.owner[spread], sizes)
                    text_of = chunk.data[_each_place(chunk.start[spread], sizes + LENGTH - 1)]
                    again = earlier_strings(text_of, np.cumsum(sizes + LENGTH - 1) - (sizes + LENGTH - 1), sizes, chunk.owner[spread])
                    mask |= _covered(len(mask), places[again], np.full(int(again.sum()), LENGTH))
                    places, own = places[~again], own[~again]
                    dealt = (string_hashes(chunk.data, places) % np.uint64(shards)).astype(np.int64)
                    start, count, owner, shard = np.r_[start, places], np.r_[count, np.ones_like(places)], np.r_[owner, own], np.r_[shard, dealt]
                rows = [(-1, name.as_py(), b"", b"", b"", zstandard.compress(np.packbits(mask).tobytes()))]
                order = np.argsort(shard, kind="stable")
                start, count, owner, shard = start[order], count[order], owner[order], shard[order]
                for s in np.unique(shard):
                    own = slice(*np.searchsorted(shard, [s, s + 1]))
                    text_of = zstandard.compress(chunk.data[_each_place(start[own], count[own] + LENGTH - 1)].tobytes())
                    rows.append((int(s), name.as_py(), _planes(start[own]), _planes(count[own]), _planes(owner[own]), text_of))
                yield _batch(rows, OPEN)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in grouped(batches, "shard"):
            names = table.column("chunk").to_pylist()
            start, count, owner = ([_from_planes(x) for x in table.column(c).to_pylist()] for c in ("start", "count", "owner"))
            data = np.frombuffer(b"".join(map(zstandard.decompress, table.column("data").to_pylist())), np.uint8)
            sizes = np.concatenate(count)
            ends = np.cumsum(sizes + LENGTH - 1)
            earlier = earlier_strings(data, ends - (sizes + LENGTH - 1), sizes, np.concatenate(owner))
            rows = []
            for name, at, n, own in zip(names, start, count, np.split(earlier, np.cumsum([int(c.sum()) for c in count])[:-1]), strict=True):
                total = np.cumsum(n)
                places = (np.arange(len(own)) + np.repeat(at - (total - n), n))[own]
                if len(places):
                    rows.append((name, _planes(np.sort(places))))
            yield _batch(rows, FOUND)

    schema = T.StructType([*(df.schema.fields[i] for i in kept_at), *(T.StructField(k, v) for k, v in added.items())])

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for packed, mask, places in zip(*(batch.column(c) for c in ("packed", "mask", "places")), strict=True):
                with pa.ipc.open_stream(zstandard.decompress(packed.as_py())) as stream:
                    rows = stream.read_all()
                texts = [(t or "").encode() for t in rows.column(at[1]).to_pylist()]
                data = np.frombuffer(b"".join(texts), np.uint8)
                gone = np.unpackbits(np.frombuffer(zstandard.decompress(mask.as_py()), np.uint8), count=len(data)).astype(bool)
                first = np.concatenate([np.zeros(0, np.int64), *map(_from_planes, places.as_py() or [])])
                gone |= _covered(len(data), first, np.full(len(first), LENGTH))
                out, start = [], 0
                for t, there in zip(texts, rows.column(at[1]).is_valid().to_pylist(), strict=True):
                    own = gone[start : start + len(t)]
                    spans = int((own & ~np.r_[False, own[:-1]]).sum()) if len(t) else 0
                    kept = data[start : start + len(t)][~own].tobytes()
                    if as_text:
                        kept = kept.decode(errors="ignore") if there else None
                    out.append((kept, len(t), int(own.sum()), spans))
                    start += len(t)
                new = [pa.array(c, t) for c, t in zip(zip(*out, strict=True), (pa.string() if as_text else pa.binary(), pa.int64(), pa.int64(), pa.int64()), strict=True)]
                table = pa.Table.from_arrays([*(rows.column(i) for i in kept_at), *new], names=schema.names)
                yield from table.to_batches()

    listed = chunks.mapInArrow(list_segments, LISTED).repartition("shard").sortWithinPartitions("shard")
    said = listed.mapInArrow(judge, SAID).groupBy("chunk").agg(F.collect_list(F.struct("shard", "said")).alias("said"))
    opened = written(chunks.join(said, "chunk", "left").select("chunk", "packed", "said").mapInArrow(take_out, OPEN), "segments")
    masks = opened.where("shard < 0").select("chunk", F.col("data").alias("mask"))
    texts = opened.where("shard >= 0").repartition("shard").sortWithinPartitions("shard")
    places = texts.mapInArrow(compare, FOUND).groupBy("chunk").agg(F.collect_list("places").alias("places"))
    found = masks.join(places, "chunk", "left")
    return chunks.join(found, "chunk").select("packed", "mask", "places").mapInArrow(finish, schema)


LISTED = "shard int, chunk long, key binary, whole binary, least binary"
SAID = "chunk long, shard int, said binary"
OPEN = "shard int, chunk long, start binary, count binary, owner binary, data binary"
FOUND = "chunk long, places binary"
_ARROW = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary()}


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    fields = [f.split() for f in schema.split(", ")]
    columns = zip(*rows, strict=True) if rows else [[] for _ in fields]
    return pa.RecordBatch.from_arrays([pa.array(c, _ARROW[t]) for c, (_, t) in zip(columns, fields, strict=True)], names=[n for n, _ in fields])


def _covered(n: int, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Which of ``n`` places lie in one of the runs."""
    change = np.zeros(n + 1, np.int32)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + sizes, -1)
    return np.cumsum(change[:-1]) > 0
