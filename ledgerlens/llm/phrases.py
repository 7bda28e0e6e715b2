"""Finds phrases of two and three words whose words belong together, by language.

Texts are packed into shards of one language. A shard's words, as numbers, make one sequence, and two
Burrows-Wheeler indexes over it, one for each reading direction. A phrase is an interval of neighbouring
rows in both; the column of preceding words in one index gives all its extensions to the left, with
their counts, and the other index those to the right. All phrases of a shard are extended at once.

A phrase is only as common as the pairs of words in it, and most pairs are rare. So shards first report
hashes of their pairs, sorted and packed. They are counted in tables of fixed size, and the common ones are
marked in a bitmap. Phrases of three words made of marked pairs are hashed and marked the same way, and only marked phrases are then counted
by their words. Equal hashes can mark too much, never too little.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.scratch import written
from ledgerlens.llm.vocabulary import Numbering

LEAST_COUNT = 10
#: Share of a phrase's occurrences, in percent, from which a longer phrase stands for it.
ABSORBED_PERCENT = 50
MOST_PHRASES = 2000
UNKNOWN_LANGUAGE = "und"
#: Parts of a language whose phrases are ranked on their own first.
RANKED_PARTS = 64

#: Text in one shard, and in all open shards of a task.
SHARD_BYTES, OPEN_BYTES = 4 << 20, 12 << 20

#: A phrase's hash names one of ``RANGES`` tables of ``SLOTS`` counts. Each table marks its common slots in
#: ``BLOCK_BITS`` bits, so that several slots share a bit.
RANGES, SLOTS, BLOCK_BITS = 1 << 10, 1 << 23, 1 << 17
WORDS = ["first", "second", "third"]

#: Piece ends become full stops, so that no word can look like one; A-Z become a-z.
_ENDS = b".,;:!?\n\x0b\x0c\r"
_TABLE = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t" + _ENDS, b"abcdefghijklmnopqrstuvwxyz " + b"." * len(_ENDS))


def word_numbers(texts: Sequence[bytes]) -> tuple[np.ndarray, list[bytes]]:
    """The words of all texts as numbers from 1, with 0 between pieces, and the word of each number."""
    numbers = Numbering({b".": 0})
    tokens = b".".join([b"", *texts, b""]).replace(b".", b" . ").split()
    return np.fromiter(map(numbers.__getitem__, tokens), np.int64, len(tokens)), list(numbers)


class Reading:
    """A Burrows-Wheeler index of a sequence, ordered by the first ``depth`` numbers from each place on."""

    def __init__(self, sequence: np.ndarray, depth: int):
        bits = np.int64(max(1, int(sequence.max()).bit_length()))
        key = np.zeros(len(sequence), np.int64)
        for i in range(depth):
            key = key << bits | np.roll(sequence, -i)
        order = np.argsort(key)
        self.before = np.roll(sequence, 1)[order]

    def extensions(self, start: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For phrases with ``count`` rows from ``start`` on: each phrase's place in these arrays, a number
        that precedes it, and how often; sorted by phrase and number."""
        ends = np.cumsum(count)
        rows = np.arange(ends[-1] if len(ends) else 0) + np.repeat(start - (ends - count), count)
        bits = np.int64(max(1, int(self.before.max()).bit_length()))
        found, often = np.unique(np.repeat(np.arange(len(start)), count) << bits | self.before[rows], return_counts=True)
        return found >> bits, found & ((np.int64(1) << bits) - 1), often


class PhraseCounter:
    """All phrases of up to three words in a sequence with 0 between its pieces.

    ``words`` has the count of each number. ``first``, ``second`` and ``pairs`` are the distinct pairs and
    their counts.
    """

    def __init__(self, sequence: np.ndarray):
        self.sequence = sequence
        self.words = np.bincount(sequence)
        start = np.cumsum(self.words) - self.words
        second, first, pairs = Reading(sequence, 1).extensions(start, self.words)
        # Read backwards, a pair's rows lie among those of its second word, behind all smaller first words.
        total = np.cumsum(pairs) - pairs
        place = start[second] + total - total[np.searchsorted(second, second)]
        real = (first > 0) & (second > 0)
        self.first, self.second, self.pairs, self.place = first[real], second[real], pairs[real], place[real]

    def triples(self, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Extensions of the ``wanted`` pairs to the right: the pair, the third word and the count."""
        pair, third, often = Reading(self.sequence[::-1], 2).extensions(self.place[wanted], self.pairs[wanted])
        return wanted[pair[third > 0]], third[third > 0], often[third > 0]


def phrase_hashes(lang: str, names: Sequence[bytes], *phrase: np.ndarray) -> np.ndarray:
    """A number for each phrase of a language, the same in every shard; ``phrase`` has the first words, the second
    ones and so on."""
    word = np.fromiter(map(xxhash.xxh64_intdigest, names), np.uint64, len(names))
    mixed = np.full(len(phrase[0]), xxhash.xxh64_intdigest(lang), np.uint64)
    for place in phrase:
        mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + word[place]
    mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xC2B2AE3D27D4EB4F)
    return (mixed ^ (mixed >> np.uint64(29))).view(np.int64)


def _parts(text: bytes) -> Iterator[bytes]:
    """A text in parts of about a shard's size, cut between pieces."""
    start = 0
    while len(text) - start > SHARD_BYTES:
        end = text.find(b".", start + SHARD_BYTES)
        if end < 0:
            break
        yield text[start:end]
        start = end
    yield text[start:]


Shard = tuple[str, list[bytes]]


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Shard]:
    """Texts of one language at a time, with A-Z in lower case and every piece end as a full stop."""
    held: dict[str, list[bytes]] = {}
    size: dict[str, int] = {}
    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            for part in _parts(text.as_py().encode().translate(_TABLE)):
                held.setdefault(lang, []).append(part)
                size[lang] = size.get(lang, 0) + len(part)
                full = [lang] if size[lang] >= SHARD_BYTES else list(size) if sum(size.values()) >= OPEN_BYTES else []
                for k in full:
                    size.pop(k)
                    yield k, held.pop(k)
    yield from held.items()


def _phrases(lang: str, texts: list[bytes], marks: Sequence[np.ndarray]) -> tuple[list[bytes], np.ndarray, list[tuple[np.ndarray, ...]]]:
    """A shard's words and their counts, then its pairs and phrases of three words: their counts and words.

    Of each length only phrases whose hashes ``marks`` has are kept, and only lengths up to one more than
    ``marks`` are looked for.
    """
    sequence, names = word_numbers(texts)
    found = PhraseCounter(sequence)
    pairs = found.pairs, found.first, found.second
    if not marks:
        return names, found.words, [pairs]
    kept = np.flatnonzero(_marked(marks[0], phrase_hashes(lang, names, *pairs[1:])))
    pair, third, often = found.triples(kept)
    triples = often, found.first[pair], found.second[pair], third
    common = _marked(marks[0], phrase_hashes(lang, names, *triples[2:]))
    if len(marks) > 1:
        common &= _marked(marks[1], phrase_hashes(lang, names, *triples[1:]))
    return names, found.words, [tuple(x[kept] for x in pairs), tuple(x[common] for x in triples)]


Run = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def pack_slots(slots: np.ndarray) -> bytes:
    """Rising slots as the gaps between them, all low bytes first, which compress well."""
    gaps = np.diff(slots, prepend=0).astype("<u4")
    return gaps.view(np.uint8).reshape(-1, 4)[:, :3].T.tobytes()


def unpack_slots(packed: bytes) -> np.ndarray:
    low, middle, high = np.frombuffer(packed, np.uint8).reshape(3, -1).astype(np.int64)
    return np.cumsum(low | middle << 8 | high << 16)


def _count_type(least_count: int) -> np.dtype:
    """Holds the sum of two counts that stop at ``least_count``."""
    return np.min_scalar_type(2 * least_count)


def _hash_longest(marks: Sequence[Broadcast], least_count: int) -> Run:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, texts in _shards(batches):
            names, _, found = _phrases(lang, texts, [m.value for m in marks])
            count, *phrase = found[-1]
            if not len(count):
                continue
            place = phrase_hashes(lang, names, *phrase) & (RANGES * SLOTS - 1)
            order = np.argsort(place)
            place = place[order]
            new = np.flatnonzero(np.r_[True, place[1:] != place[:-1]])
            count = np.minimum(np.add.reduceat(count[order], new), least_count).astype(_count_type(least_count))
            table, slot = np.divmod(place[new], SLOTS)
            starts = np.flatnonzero(np.r_[True, table[1:] != table[:-1]])
            parts = [slice(a, b) for a, b in zip(starts, [*starts[1:], len(table)], strict=True)]
            arrays = [
                pa.array(table[starts], pa.int32()),
                pa.array([pack_slots(slot[p]) for p in parts], pa.binary()),
                pa.array([count[p].tobytes() for p in parts], pa.binary()),
            ]
            yield pa.RecordBatch.from_arrays(arrays, names=["range", "slots", "counts"])

    return run


def _mark_common(least_count: int) -> Run:
    """For each range, in whose order the rows come, a bitmap of its common slots."""

    def marked(number: int, total: np.ndarray) -> pa.RecordBatch:
        common = (total >= least_count).reshape(-1, BLOCK_BITS).any(axis=0)
        bits = np.packbits(common, bitorder="little").tobytes()
        return pa.RecordBatch.from_arrays([pa.array([number], pa.int32()), pa.array([bits], pa.binary())], names=["range", "bits"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, total = -1, np.zeros(SLOTS, _count_type(least_count))
        for batch in batches:
            for number, slots, counts in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if number != now:
                    if now >= 0:
                        yield marked(now, total)
                        total[:] = 0
                    now = number
                at = unpack_slots(slots)
                total[at] = np.minimum(total[at] + np.frombuffer(counts, total.dtype), least_count)
        if now >= 0:
            yield marked(now, total)

    return run


def common_phrases(source: DataFrame, marks: Sequence[Broadcast], least_count: int) -> np.ndarray:
    """A bitmap of the hashes, modulo its size, of all phrases one word longer than those of the last of ``marks``
    that occur ``least_count`` times or more; of all pairs if there are no ``marks`` yet."""
    hashed = source.mapInArrow(_hash_longest(marks, least_count), "range int, slots binary, counts binary")
    blocks = hashed.repartition("range").sortWithinPartitions("range").mapInArrow(_mark_common(least_count), "range int, bits binary")
    bitmap = np.zeros((RANGES, BLOCK_BITS // 8), np.uint8)
    for number, bits in blocks.toLocalIterator():
        bitmap[number] = np.frombuffer(bits, np.uint8)
    return bitmap.ravel()


def _marked(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    table, slot = np.divmod(hashes & (RANGES * SLOTS - 1), SLOTS)
    bit = table * BLOCK_BITS + slot % BLOCK_BITS
    return (bitmap[bit >> 3] >> (bit & 7).astype(np.uint8) & 1).astype(bool)


def _count_common(marks: Sequence[Broadcast]) -> Run:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, texts in _shards(batches):
            names, words, longer = _phrases(lang, texts, [m.value for m in marks])
            known = pa.array(names, pa.binary()).cast(pa.string())
            used = np.flatnonzero(words[1:]) + 1
            for count, *phrase in ((words[used], used), *longer):
                text = pc.binary_join_element_wise(*(known.take(pa.array(w)) for w in phrase), " ")
                yield pa.RecordBatch.from_arrays([pa.array([lang] * len(count), pa.string()), text, pa.array(count, pa.int64())], names=["lang", "phrase", "a"])

    return run


def _score(whole: Column, left: Column, right: Column) -> Column:
    """floor(1000000 * whole² / (left * right)), exact beyond 64 bits."""
    wide = [c.cast("decimal(18,0)") for c in (whole, left, right)]
    return F.call_function("div", F.lit(1000000).cast("decimal(7,0)") * (wide[0] * wide[0]).cast("decimal(31,0)"), wide[1] * wide[2])


def find_phrases(
    df: DataFrame, text: str = "text", lang: str = "lang", least_count: int = LEAST_COUNT, most: int = MOST_PHRASES
) -> DataFrame:
    """The ``most`` best phrases of each language.

    Texts are cut into pieces at ``.,;:!?`` and line ends, and pieces into words at spaces and tabs; A-Z count
    as a-z. A phrase has two or three words of one piece and occurs ``a`` times, at least ``least_count``. Cut
    in two, its parts occur ``l`` and ``r`` times; ``score`` is 1000000 a²/(l r), rounded down, for the cut that
    gives the lowest one. A pair is left out if half of its occurrences or more lie in one phrase of three words.

    Returns ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` (all words of the language) and ``score``.
    Null texts are empty, and texts without a language are in ``und``. Repeated rows count each time. An
    empty table gives an empty one.
    """
    source = df.select(F.coalesce(F.col(lang), F.lit(UNKNOWN_LANGUAGE)).alias("lang"), F.col(text).alias("text")).where("text is not null")
    marks: list[Broadcast] = []
    for _ in range(2):
        marks.append(df.sparkSession.sparkContext.broadcast(common_phrases(source, tuple(marks), least_count)))
    # Phrases travel as one text each, which takes less room than three columns; words have no spaces.
    found = source.mapInArrow(_count_common(marks), "lang string, phrase string, a long")
    counted = found.groupBy("lang", "phrase").agg(F.sum("a").alias("a"))
    parts = F.split("phrase", " ")
    counted = counted.select("lang", *(F.get(parts, F.lit(i)).alias(name) for i, name in enumerate(WORDS)), "a")
    counted = written(counted.where((F.col("a") >= least_count) | F.col("second").isNull()), "phrases")

    words = counted.where("second is null").select("lang", "first", "a")
    sizes = words.groupBy("lang").agg(F.sum("a").alias("n"))
    words = words.where(F.col("a") >= least_count)
    pairs = counted.where("second is not null and third is null").select("lang", "first", "second", "a")
    triples = counted.where("third is not null")

    def count_of(table: DataFrame, counts: DataFrame, name: str, **names: str) -> DataFrame:
        """``table`` with the count of the part whose words are in the columns ``names``."""
        part = counts.select("lang", *(F.col(a).alias(b) for a, b in names.items()), F.col("a").alias(name))
        return table.join(part, ["lang", *names.values()])

    scored_pairs = count_of(count_of(pairs, words, "l", first="first"), words, "r", first="second")
    inside = triples.select("lang", "a", F.explode(F.array(F.struct("first", "second"), F.struct(F.col("second").alias("first"), F.col("third").alias("second")))).alias("p"))
    absorbed = inside.groupBy("lang", "p.first", "p.second").agg(F.max("a").alias("longer"))
    scored_pairs = scored_pairs.join(absorbed, ["lang", "first", "second"], "left")
    scored_pairs = scored_pairs.where(F.coalesce(100 * F.col("longer") < ABSORBED_PERCENT * F.col("a"), F.lit(True)))
    scored_pairs = scored_pairs.select("lang", F.concat_ws(" ", "first", "second").alias("phrase"), "a", "l", "r", _score(F.col("a"), F.col("l"), F.col("r")).alias("score"))

    whole = count_of(count_of(triples, words, "l1", first="first"), pairs, "r1", first="second", second="third")
    whole = count_of(count_of(whole, pairs, "l2", first="first", second="second"), words, "r2", first="third")
    cuts = [
        F.struct(_score(F.col("a"), F.col(f"l{k}"), F.col(f"r{k}")).alias("score"), F.lit(k).alias("k"), F.col(f"l{k}").alias("l"), F.col(f"r{k}").alias("r"))
        for k in (1, 2)
    ]
    whole = whole.select("lang", F.concat_ws(" ", "first", "second", "third").alias("phrase"), "a", F.least(*cuts).alias("cut"))
    scored = scored_pairs.union(whole.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"))

    # The best of each part of a language first, so that no task ranks all of a common language's phrases.
    best = F.desc("score"), F.desc("a"), F.col("phrase")
    scored = scored.withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(RANKED_PARTS)))
    for group in (["lang", "part"], ["lang"]):
        scored = scored.withColumn("rank", F.row_number().over(Window.partitionBy(*group).orderBy(*best))).where(F.col("rank") <= most)
    return scored.join(sizes, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
