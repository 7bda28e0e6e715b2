"""Warehouse overlap: which usage groups two warehouses report identically or differently."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens import rules


def source_overlap(extracts: DataFrame, warehouses: Sequence[str] = rules.WAREHOUSES) -> DataFrame:
    """Per pair of warehouses and month where both have rows: shared, identical, conflicting
    and one-sided usage keys.

    A warehouse can hold several rows for one key (differently written periods), so each
    key's rows are compared as a sorted multiset of measure tuples. That multiset is bounded
    by the number of period spellings per month, not by data volume, because extracts are
    already aggregated. The pairs come from the configured warehouse list, so the pairing is
    an explode over a fixed literal, not a join.
    """
    keys = list(rules.USAGE_KEYS)
    measures = F.struct(*rules.USAGE_MEASURES)
    per_source = extracts.groupBy("source_system", *keys).agg(
        F.array_sort(F.collect_list(measures)).alias("ms")
    )
    per_key = per_source.groupBy(*keys).agg(
        F.map_from_entries(F.collect_list(F.struct("source_system", "ms"))).alias("by_source")
    )
    pairs = F.array(
        *[
            F.struct(F.lit(a).alias("source_a"), F.lit(b).alias("source_b"))
            for a, b in combinations(sorted(warehouses), 2)
        ]
    )
    exploded = per_key.select(*keys, "by_source", F.explode(pairs).alias("pair")).select(
        *keys,
        "pair.source_a",
        "pair.source_b",
        F.col("by_source")[F.col("pair.source_a")].alias("ms_a"),
        F.col("by_source")[F.col("pair.source_b")].alias("ms_b"),
    )
    has_a = F.col("ms_a").isNotNull()
    has_b = F.col("ms_b").isNotNull()
    flags = exploded.where(has_a | has_b).select(
        "source_a", "source_b", "YearLook", "MonthLook",
        has_a.alias("a"), has_b.alias("b"),
        (has_a & has_b & F.col("ms_a").eqNullSafe(F.col("ms_b"))).alias("same"),
    )

    def n(cond):
        return F.count(F.when(cond, F.lit(1))).cast("bigint")

    a, b, same = F.col("a"), F.col("b"), F.col("same")
    out = flags.groupBy("source_a", "source_b", "YearLook", "MonthLook").agg(
        n(a & b).alias("shared_keys"),
        n(same).alias("identical_keys"),
        n(a & b & ~same).alias("conflicting_keys"),
        n(a & ~b).alias("only_a_keys"),
        n(b & ~a).alias("only_b_keys"),
        F.max(a.cast("int")).alias("_any_a"),
        F.max(b.cast("int")).alias("_any_b"),
    )
    return out.where((F.col("_any_a") == 1) & (F.col("_any_b") == 1)).drop("_any_a", "_any_b")
