"""Random order for tables larger than memory, in two passes.

The first pass scatters the rows over buckets by a seeded hash, so that each bucket is a uniform
sample of the table that fits in a task's memory. The second pass shuffles each bucket
(Fisher-Yates) and writes it. One bucket after another is then a random order of all rows, and
each shard is an equal run of it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.llm.scratch import written

BUCKET_BYTES = 32 << 20


def shuffle_into_shards(
    df: DataFrame, shards: int, size: Column, identity: Column, seed: int = 0, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """All rows of ``df`` in random order, written as ``shards`` folders, with ``shard`` and ``slot``.

    The row counts of shards differ by one at most. ``slot`` numbers a shard's rows from 0 without
    gaps. ``size`` gives a row's bytes and ``identity`` a value that tells rows apart, such as their
    place in the input files: rows that share it go to one bucket. The same input, seed and bucket
    size give the same order. Rows keep all their values, nulls included; columns that are already
    named ``shard`` or ``slot`` are replaced. An empty table gives an empty result.
    """
    df = df.drop("shard", "slot")
    total = df.agg(F.sum(size.cast("long"))).first()[0] or 0
    buckets = max(1, -(-total // bucket_bytes))
    bucket = F.pmod(F.xxhash64(identity, F.lit(seed)), F.lit(buckets))
    # One number for each memory-sized bucket reaches the driver.
    counts = np.zeros(buckets, np.int64)
    for row in df.groupBy(bucket.alias("bucket")).count().toLocalIterator():
        counts[row["bucket"]] = row["count"]
    starts, rows = np.cumsum(counts) - counts, int(counts.sum())
    columns = df.columns
    schema = T.StructType([*df.schema.fields, T.StructField("slot", T.LongType()), T.StructField("shard", T.IntegerType())])

    def shuffle(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        number = key[0].as_py()
        # Rows arrive in any order; sorting them first makes the shuffle repeatable.
        order = np.argsort(table.column("_identity").to_numpy(), kind="stable")
        np.random.default_rng([seed, number]).shuffle(order)  # Fisher-Yates
        place = starts[number] + np.arange(len(order))
        shard = place * shards // rows
        slot = place + (-shard * rows // shards)  # from where the shard starts
        out = table.select(columns).take(order)
        return out.append_column("slot", pa.array(slot)).append_column("shard", pa.array(shard.astype(np.int32)))

    scattered = df.withColumns({"_bucket": bucket, "_identity": F.xxhash64(identity, F.lit(seed + 1))})
    return written(scattered.groupBy("_bucket").applyInArrow(shuffle, schema), "shards", "shard")
