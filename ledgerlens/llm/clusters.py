"""Finding all similar pairs of a table without listing them.

Members are distinct values (texts, vectors); each stands for all its copies. The steps are:

1. ``candidate_links`` reads members in the order of their index keys. Within a key it compares
   short codes with those of a few leaders, so a crowded key costs as many comparisons as it has
   members and leaders, and streams through a task instead of being held there.
2. ``connected`` finds the connected components of links.
3. ``verified_links`` compares the members of each component exactly, in square blocks of bounded
   size, and returns counts and one link to the start of each block's component, not pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.scratch import written

#: Members in one side of a block.
BLOCK_ROWS = 1024

Distance = Callable[[np.ndarray, np.ndarray], np.ndarray]


def differing_bytes(codes: np.ndarray, code: np.ndarray) -> np.ndarray:
    return (codes != code).sum(axis=1)


def differing_bits(codes: np.ndarray, code: np.ndarray) -> np.ndarray:
    return np.bitwise_count(codes ^ code).sum(axis=1, dtype=np.int64)


def candidate_links(keyed: DataFrame, distance: Distance, near: int) -> DataFrame:
    """Links (``a``, ``b``) between members that share a key and whose codes differ little.

    ``keyed`` has ``key``, ``member`` and ``code`` (binary, of one length within a key). Codes up to ``near``
    apart are a similar pair. A member leads its key if no leader is that near, and is connected
    with all leaders up to twice as far. By the triangle inequality a similar pair is then always
    connected, though maybe through leaders. Links between what a key has already connected are
    left out, so a key has no more links than members.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, names, codes, group = None, [], np.zeros((0, 0), np.uint8), np.zeros(0, np.int64)
        for batch in batches:
            keys = np.asarray(batch.column("key"))
            if not len(keys):
                continue
            members = batch.column("member")
            given = batch.column("code").to_pylist()
            starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
            ends = np.r_[starts[1:], len(keys)]
            a, b = [], []
            # Keys with one member need no work; the last key may go on in the next batch.
            busy = (ends - starts > 1) | (ends == len(keys)) | (keys[starts] == last)
            for start, end in zip(starts[busy], ends[busy], strict=True):
                matrix = np.frombuffer(b"".join(given[start:end]), np.uint8).reshape(end - start, -1)
                if keys[start] != last:
                    last, names, codes = keys[start], [], np.zeros((8, matrix.shape[1]), np.uint8)
                    group = np.zeros(8, np.int64)  # leaders that links already connect share a number
                for name, code in zip(members[start:end].to_pylist(), matrix, strict=True):
                    far = distance(codes[: len(names)], code)
                    close = np.flatnonzero(far <= 2 * near)
                    own, first = np.unique(group[close], return_index=True)
                    for j in close[first]:
                        if names[j] != name:
                            a.append(name)
                            b.append(names[j])
                    if len(own) > 1:
                        group[: len(names)][np.isin(group[: len(names)], own)] = own[0]
                    if not len(far) or far.min() > near:
                        if len(names) == len(codes):
                            codes = np.concatenate([codes, np.zeros_like(codes)])
                            group = np.concatenate([group, np.zeros_like(group)])
                        codes[len(names)] = code
                        group[len(names)] = own[0] if len(own) else len(names)
                        names.append(name)
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.binary()), pa.array(b, pa.binary())], names=["a", "b"])

    ordered = keyed.select("key", "member", "code").repartition("key").sortWithinPartitions("key")
    return ordered.mapInArrow(run, "a binary, b binary").distinct()


def connected(links: DataFrame) -> DataFrame:
    """The connected component of each member with a link: ``member`` and ``component``, its smallest
    member.

    Alternates between linking larger and smaller neighbours of each member to its smallest
    neighbour, until every component is a star. The number of rounds grows with the logarithm of
    the members.
    """
    larger, smaller = F.greatest("a", "b"), F.least("a", "b")
    links = written(links.where("a <> b").select(larger.alias("a"), smaller.alias("b")).distinct(), "links")

    def state(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    before = state(links)
    while before[0]:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("u"), F.least("a", "m").alias("m"))
        star = both.join(least, F.col("a") == F.col("u")).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        star = star.distinct()
        least = star.groupBy("a").agg(F.min("b").alias("m")).withColumnRenamed("a", "u")
        joined = star.join(least, F.col("a") == F.col("u"))
        ends = F.explode(F.array(F.col("a"), F.col("b"))).alias("a")
        links = written(joined.select(ends, F.col("m").alias("b")).where("a <> b").distinct(), "links")
        now = state(links)
        if now == before:
            break
        before = now
    stars = links.select(F.col("a").alias("member"), F.col("b").alias("component"))
    return stars.union(links.select("b", "b").distinct())


def grouped(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Consecutive rows with the same ``key``, from sorted batches."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        keys = np.asarray(batch.column(key))
        if not len(keys):
            continue
        starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
        for start, end in zip(starts, np.r_[starts[1:], len(keys)], strict=True):
            if held and held[0].column(key)[0].as_py() != keys[start]:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(start, end - start))
    if held:
        yield pa.Table.from_batches(held)


#: From the payloads of a block and the row where its second side starts: which pairs are similar.
Compare = Callable[[list, int], np.ndarray]


def verified_links(members: DataFrame, compare: Compare) -> DataFrame:
    """Exact links of each member within its component.

    ``members`` has ``component``, ``member``, ``copies`` (how many rows it stands for) and
    ``payload``. Returns ``member``, ``links`` (rows in similar members) and ``lead``, a member it is
    connected with by similar pairs; a member comes once for each block it was in.
    """
    members = members.select("component", "member", "copies", "payload")
    sizes = members.groupBy("component").agg(F.ceil(F.count("member") / BLOCK_ROWS).cast("int").alias("_blocks"))
    block = F.pmod(F.xxhash64("member"), F.col("_blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)).alias("_other")
    sided = members.join(sizes, "component").withColumn("_own", block).select("*", other)
    task = F.xxhash64("component", F.least("_own", "_other"), F.greatest("_own", "_other"))
    sided = sided.select(task.alias("task"), (F.col("_own") > F.col("_other")).alias("second"), "member", "copies", "payload")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in grouped(batches, "task"):
            second = np.asarray(table.column("second"))
            order = np.argsort(second, kind="stable")
            table = table.take(order)
            cut = int((~second).sum())
            similar = compare(table.column("payload").to_pylist(), cut if cut < len(order) else 0)
            names = table.column("member").to_pylist()
            counts = similar @ np.asarray(table.column("copies"), np.float64)
            lead = local_components(similar)
            yield pa.RecordBatch.from_arrays(
                [pa.array(names, pa.binary()), pa.array(counts.astype(np.int64)), pa.array([names[i] for i in lead], pa.binary())],
                names=["member", "links", "lead"],
            )

    ordered = sided.repartition("task").sortWithinPartitions("task", "second", "member")
    return ordered.mapInArrow(run, "member binary, links long, lead binary")


def local_components(similar: np.ndarray) -> np.ndarray:
    """For each row of a symmetric matrix, the first row that it is connected with."""
    lead = np.full(len(similar), -1)
    for i in range(len(similar)):
        if lead[i] < 0:
            reached = np.zeros(len(similar), bool)
            reached[i] = True
            edge = reached
            while edge.any():
                edge = similar[edge].any(axis=0) & ~reached
                reached = reached | edge
            lead[reached] = i
    return lead


def link_rows(rows: DataFrame, row_id: str, members: DataFrame, compare: Compare, candidates: DataFrame) -> DataFrame:
    """Links and component of each of ``rows``, which have ``row_id`` and ``member``.

    ``members`` has ``member`` and ``payload`` once for each member that ``candidates`` links.
    Returns ``row_id``, ``n_links`` (other rows linked directly) and ``component_id`` (smallest
    ``row_id`` reachable). Rows with a null ``member`` have no links.
    """
    copies = rows.where("member is not null").groupBy("member").agg(F.count(F.lit(1)).alias("copies"), F.min(row_id).alias("least"))
    copies = written(copies, "members")
    payloads = connected(candidates).join(copies.select("member", "copies"), "member").join(members, "member")
    found = written(verified_links(payloads, compare), "verified")
    component = connected(found.select(F.col("member").alias("a"), F.col("lead").alias("b")))
    links = found.groupBy("member").agg(F.sum("links").alias("links"))
    whole = copies.join(links, "member", "left").join(component, "member", "left")
    whole = whole.withColumn("component", F.coalesce("component", "member"))
    least = whole.groupBy("component").agg(F.min("least").alias("component_id"))
    whole = whole.join(least, "component").select(
        "member", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    )
    return rows.join(whole, "member", "left").select(
        row_id, F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", row_id).alias("component_id")
    )
