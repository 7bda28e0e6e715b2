"""Links texts whose sets of five-word shingles are similar (Jaccard), by a MinHash LSH forest.

Each text's signature is cut into the branches of several prefix tries. Two texts meet in a trie
if they share a prefix; starting from whole branches, prefixes are shortened until a pair at the
similarity threshold meets somewhere with the wanted probability. Sorting the prefixes lays each
trie out, so that texts that meet are neighbours. Candidates are compared by their whole sets of
shingles.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.clusters import candidate_links, differing_bytes, link_rows
from ledgerlens.llm.columns import releasing, slices
from ledgerlens.llm.scratch import written
from ledgerlens.llm.vocabulary import REMEMBERED_UNITS
from ledgerlens.llm.words import words

SHINGLE_WORDS = 5
SIMILARITY = 0.8
TREES, BRANCH = 16, 6
RECALL = 0.9995
#: Columns of the shingle matrix that are multiplied at once.
SHINGLE_COLUMNS = 2048

_random = np.random.default_rng(12)
_FACTORS = _random.integers(1, 2**63, TREES * BRANCH, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SHINGLE_FACTORS = _random.integers(1, 2**63, SHINGLE_WORDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


class _Hashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) > REMEMBERED_UNITS:
            self.clear()
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value


_hashes = _Hashes()


def shingles(text: str | None) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the runs of five words; a shorter text is one run, and a
    text without words has none."""
    sequence = words(text)
    hashed = np.fromiter(map(_hashes.__getitem__, sequence), np.uint64, len(sequence))
    n = min(SHINGLE_WORDS, len(hashed))
    if not n:
        return hashed
    mixed = np.zeros(len(hashed) - n + 1, np.uint64)
    for i in range(n):
        mixed = (mixed ^ (mixed >> np.uint64(29))) * _SHINGLE_FACTORS[i] + hashed[i : i + len(mixed)]
    mixed ^= mixed >> np.uint64(32)
    return np.unique(mixed * np.uint64(0x9E3779B97F4A7C15))


def signature(found: np.ndarray) -> np.ndarray:
    """Smallest hash of the shingles under each of the signature's hash functions (32 bits)."""
    least = np.full(len(_FACTORS), 2**64 - 1, np.uint64)
    for a in range(0, len(found), 4096):
        part = found[a : a + 4096]
        least = np.minimum(least, (part * _FACTORS[:, None]).min(axis=1))
    return (least >> np.uint64(32)).astype(np.uint32)


def prefix_length(similarity: float, trees: int = TREES, branch: int = BRANCH, recall: float = RECALL) -> int:
    """The longest prefix at which pairs of this similarity meet in some trie with probability
    ``recall``."""
    length = branch
    while length > 1 and 1 - (1 - similarity**length) ** trees < recall:
        length -= 1
    return length


def similar_sets(payloads: list[str], cut: int, similarity: float = SIMILARITY) -> np.ndarray:
    """Which pairs of texts have similar shingle sets. With ``cut`` only pairs across it count."""
    sets = [shingles(t) for t in payloads]
    sizes = np.array([len(s) for s in sets])
    row = np.repeat(np.arange(len(sets)), sizes)
    _, column, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = uses[column] > 1
    row, column = row[shared], (np.cumsum(uses > 1) - 1)[column[shared]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((len(sets), len(sets)), np.float32)
    width = min(SHINGLE_COLUMNS, int((uses > 1).sum()))
    for a in range(0, int((uses > 1).sum()), max(1, width)):
        part = slice(*np.searchsorted(column, [a, a + width]))
        has = np.zeros((len(sets), width), np.float32)
        has[row[part], column[part] - a] = 1
        if cut:
            common[:cut, cut:] += has[:cut] @ has[cut:].T
        else:
            common += has @ has.T
    if cut:
        common[cut:, :cut] = common[:cut, cut:].T
    union = sizes[:, None] + sizes - common
    similar = common >= similarity * union - 1e-6 * union
    np.fill_diagonal(similar, False)
    if cut:
        similar[:cut, :cut] = similar[cut:, cut:] = False
    return similar


def join_similar(df: DataFrame, row_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``row_id``, ``n_links`` and ``component_id`` of each row of ``df``.

    ``n_links`` counts the other rows whose shingle sets have a Jaccard similarity of 0.8 or more,
    equal texts included. ``component_id`` is the smallest id that links lead to. Texts without words,
    null ones included, link with nothing. Rows may repeat and keep their number; a null id is
    smaller than no other.
    """
    source = df.select(F.col(row_id).alias("row_id"), F.col(text).alias("text"))
    length = prefix_length(SIMILARITY)

    @releasing
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 1):
                names, codes = [], []
                for value in part.column(1).to_pylist():
                    found = shingles(value)
                    names.append(hashlib.blake2b(found.tobytes(), digest_size=16).digest() if len(found) else None)
                    codes.append(signature(found).tobytes() if len(found) else None)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(2), pa.array(names, pa.binary()), pa.array(codes, pa.binary())],
                    names=["row_id", "content", "member", "signature"],
                )

    content = source.select("row_id", "text", F.unhex(F.md5("text")).alias("content"))
    kind = f"row_id {df.schema[row_id].dataType.simpleString()}, content binary, member binary, signature binary"
    signed = written(content.mapInArrow(sign, kind), "signatures")
    distinct = signed.where("member is not null").groupBy("member").agg(F.min("signature").alias("signature"), F.min("content").alias("content"))

    def plant(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            values = np.frombuffer(b"".join(batch.column("signature").to_pylist()), np.uint32).reshape(-1, TREES, BRANCH)
            code = (values & 255).astype(np.uint8).reshape(len(values), -1)
            codes = pa.array([c.tobytes() for c in code], pa.binary())
            for tree in range(TREES):
                key = np.full(len(values), tree, np.uint64)
                for i in range(length):
                    key = (key ^ (key >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15) + values[:, tree, i]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(key.view(np.int64)), batch.column("member"), codes], names=["key", "member", "code"]
                )

    tries = distinct.select("member", "signature").mapInArrow(plant, "key long, member binary, code binary")
    # A pair at the threshold differs in a fifth of its signature; three deviations more are allowed.
    values = TREES * BRANCH
    near = int((1 - SIMILARITY) * values + 3 * (SIMILARITY * (1 - SIMILARITY) * values) ** 0.5)
    candidates = written(candidate_links(tries, differing_bytes, near), "candidates")
    linked = candidates.select(F.explode(F.array("a", "b")).alias("member")).distinct()
    wanted = linked.join(distinct.select("member", "content"), "member")
    texts = content.select("content", "text").join(wanted, "content").groupBy("member").agg(F.first("text").alias("payload"))
    out = link_rows(signed.select("row_id", "member"), "row_id", texts, similar_sets, candidates)
    return out.withColumnRenamed("row_id", row_id)
