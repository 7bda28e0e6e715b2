"""Pairing each row with the next row of the same key, balanced even for a very hot key.

A window over the key alone would sort all of one key's rows in one task. So a key with a large share of all rows
is paired within blocks of it, such as its days, and only the last row of each block then looks for the next block.
One task sees at most as many rows of such a key as the key has blocks. All other keys are paired whole.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Keys are counted in this many groups, by hash, so that the counts stay small however many keys there are.
KEY_GROUPS = 4096
#: Keys of groups with a larger share of all rows are paired by block.
BUSY_SHARE = 0.001


def _key_group(key: str) -> Column:
    return F.when(F.col(key).isNotNull(), F.pmod(F.hash(key), F.lit(KEY_GROUPS)))


def _busy_groups(df: DataFrame, key: str) -> DataFrame:
    """Groups of keys with more than ``BUSY_SHARE`` of all rows, so never more than a thousand."""
    counts = df.groupBy(_key_group(key).alias("_group")).agg(F.count(F.lit(1)).alias("_n"))
    total = F.sum("_n").over(Window.partitionBy())
    return counts.select("_group", (F.col("_n") > BUSY_SHARE * total).alias("_busy")).where("_busy")


def next_in_key(
    df: DataFrame, key: str, order: Sequence[str], carry: Sequence[str], block: Column, counted: DataFrame | None = None
) -> DataFrame:
    """Rows of ``df`` with ``next_<c>`` for each ``c`` in ``carry``, taken from the next row
    of the same ``key`` in ``order`` (null for a key's last row and for rows without a key).

    ``order`` must make rows unique within a key, and ``block`` must never fall along it. Busy keys are looked
    for in ``counted``, by default ``df`` itself: a table ``df`` was made from saves working out ``df`` twice.
    """
    busy = _busy_groups(df if counted is None else counted, key)
    rows = df.withColumn("_group", _key_group(key)).join(F.broadcast(busy), "_group", "left")
    # Rows without a key are never paired; their blocks only spread them over the tasks.
    rows = rows.withColumn("_block", F.when(F.col("_busy") | F.col(key).isNull(), block))
    within = Window.partitionBy(key, "_block").orderBy(*order)
    has_next = F.lead(key).over(within).isNotNull()
    following = [F.when(F.col(key).isNotNull(), F.lead(c).over(within)).alias(f"next_{c}") for c in carry]
    paired = rows.select(*df.columns, *following, (F.col("_busy").isNull() | has_next).alias("_done")).where("_done")

    ends = rows.where("_busy").groupBy(key, "_block").agg(
        F.min_by(F.struct(*carry), F.struct(*order)).alias("_first"), F.max_by(F.struct(*df.columns), F.struct(*order)).alias("_last")
    )
    across = ends.withColumn("_next", F.lead("_first").over(Window.partitionBy(key).orderBy("_block")))
    across = across.select("_last.*", *[F.col("_next")[c].alias(f"next_{c}") for c in carry])
    # In this order Spark sees that both parts start from the same rows, and shuffles those once.
    return across.union(paired.drop("_done"))
