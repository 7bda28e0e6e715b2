"""Links vectors of high cosine similarity through learned binary codes.

Iterative quantisation finds a rotation under which the signs of the coordinates are balanced and
lose little. Several such rotations, each from another random start, give one long code, of the same
length for vectors of any length. Slices of the code are the keys of Hamming tables: vectors that share a
slice, and whose codes differ in few bits, are candidates. The original vectors decide.

Slices grow with the logarithm of the table, so that unlike vectors rarely share one, and the number of
tables with them, so that similar vectors still do.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.clusters import candidate_links, differing_bits, link_rows
from ledgerlens.llm.scratch import written

COSINE = 0.95
#: Vectors that the rotations are learned from; all vectors are indexed.
TRAINING_VECTORS = 10_000
ITERATIONS = 20
#: Chance that a pair at the threshold shares a slice in some table.
RECALL = 0.998
#: Bits of the code that are compared.
CODE_BITS = 512
#: Share of bits in which vectors at the threshold differ: their angle.
DIFFERING = np.arccos(COSINE) / np.pi


def learn_rotation(sample: np.ndarray, rng: np.random.Generator, iterations: int = ITERATIONS) -> np.ndarray:
    """A rotation of unit vectors that brings them close to the corners of a cube."""
    rotation = np.linalg.qr(rng.normal(size=(sample.shape[1], sample.shape[1])))[0]
    for _ in range(iterations if len(sample) else 0):
        corners = np.where(sample @ rotation >= 0, 1.0, -1.0)
        u, _, v = np.linalg.svd(sample.T @ corners)
        rotation = u @ v
    return rotation


def slice_plan(rows: int) -> tuple[int, int]:
    """Number of tables and bits of a slice for a table of so many rows."""
    width = max(14, rows.bit_length() + 1)
    return int(np.ceil(np.log(1 - RECALL) / np.log1p(-((1 - DIFFERING) ** width)))), width


def hyperplanes(vectors: np.ndarray, bits: int, rng: np.random.Generator) -> np.ndarray:
    """The columns of as many learned rotations as give ``bits`` bits."""
    rotations = -(-bits // vectors.shape[1])
    return np.hstack([learn_rotation(vectors, rng) for _ in range(rotations)])[:, :bits]


def unit_vectors(rows: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Unit vectors in double precision, and the rows they belong to. Null, empty and zero vectors
    and those with null or non-finite components are left out."""
    out, at = [], []
    for i, row in enumerate(rows):
        if row.is_valid and len(row.values) and not row.values.null_count:
            v = np.asarray(row.values, np.float64)
            if np.isfinite(v).all() and v.any():
                v = v / np.abs(v).max()
                out.append(v / np.linalg.norm(v))
                at.append(i)
    return out, np.array(at, np.int64)


def similar_vectors(payloads: list, cut: int, cosine: float = COSINE) -> np.ndarray:
    """Which pairs of vectors reach the cosine. With ``cut`` only pairs across it count."""
    x = np.stack(unit_vectors(pa.array(payloads))[0])
    similar = x @ x.T >= cosine
    np.fill_diagonal(similar, False)
    if cut:
        similar[:cut, :cut] = similar[cut:, cut:] = False
    return similar


def link_vectors(df: DataFrame, row_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``row_id``, ``n_links`` and ``component_id`` of each row of ``df``.

    ``n_links`` counts the other rows whose vectors have a cosine of 0.95 or more, and
    ``component_id`` is the smallest id that links lead to. Vectors that are null, empty or zero, or
    hold null or non-finite components, link with nothing. Vectors are compared with those of their own
    length. Rows may repeat; an empty table gives an empty one.
    """
    source = df.select(F.col(row_id).alias("row_id"), F.col(vector).alias("vector"))
    usable = source.where("vector is not null and size(vector) > 0")
    sample = usable.orderBy(F.xxhash64("vector")).limit(TRAINING_VECTORS).select("vector").toArrow()
    by_size: dict[int, list[np.ndarray]] = {}
    for v in unit_vectors(sample.column(0).combine_chunks())[0]:
        by_size.setdefault(len(v), []).append(v)
    rng = np.random.default_rng(3)
    tables, width = slice_plan(source.count())
    bits = max(CODE_BITS, tables * width)
    learned = {n: hyperplanes(np.stack(v), bits, rng) for n, v in by_size.items() if len(v) >= n}
    place = np.int64(1) << np.arange(width, dtype=np.int64)

    def planes(size: int) -> np.ndarray:
        if size not in learned:  # too rare in the sample to learn from: random rotations
            learned[size] = hyperplanes(np.zeros((0, size)), bits, np.random.default_rng(size))
        return learned[size]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names: list[bytes | None] = [None] * batch.num_rows
            codes: list[bytes | None] = [None] * batch.num_rows
            slices: list[np.ndarray | None] = [None] * batch.num_rows
            found, at = unit_vectors(batch.column("vector"))
            sizes = np.array([len(v) for v in found])
            for size in np.unique(sizes):
                own = np.flatnonzero(sizes == size)
                x = np.stack([found[i] for i in own])
                signs = x @ planes(int(size)) >= 0
                keys = signs[:, : tables * width].reshape(len(x), tables, width) @ place
                for i, v, code, key in zip(at[own], x, np.packbits(signs[:, :CODE_BITS], axis=1), keys, strict=True):
                    names[i] = hashlib.blake2b(v.tobytes(), digest_size=16).digest()
                    codes[i], slices[i] = code.tobytes(), key
            made = [pa.array(names, pa.binary()), pa.array(codes, pa.binary()), pa.array(slices, pa.list_(pa.int64()))]
            arrays = [batch.column("row_id"), batch.column("vector"), *made]
            yield pa.RecordBatch.from_arrays(arrays, names=["row_id", "vector", "member", "code", "slices"])

    types = {f.name: f.dataType.simpleString() for f in source.schema.fields}
    made = f"row_id {types['row_id']}, vector {types['vector']}, member binary, code binary, slices array<long>"
    coded = written(source.mapInArrow(encode, made), "codes")
    distinct = coded.where("member is not null").groupBy("member").agg(
        F.first("code").alias("code"), F.first("slices").alias("slices"), F.first("vector").alias("payload")
    )
    sliced = distinct.select("member", "code", F.size("payload").alias("length"), F.posexplode("slices").alias("table", "slice"))
    keyed = sliced.select(F.xxhash64("length", "table", "slice").alias("key"), "member", "code")
    # Four deviations more than the expected number of differing bits are allowed.
    near = int(CODE_BITS * DIFFERING + 4 * (CODE_BITS * DIFFERING * (1 - DIFFERING)) ** 0.5)
    candidates = written(candidate_links(keyed, differing_bits, near), "candidates")
    out = link_rows(coded.select("row_id", "member"), "row_id", distinct.select("member", "payload"), similar_vectors, candidates)
    return out.withColumnRenamed("row_id", row_id)
