"""Months that several warehouses hold: one version of each usage group, and the rows that differ.

A usage group is one month, raw channel, premise and customer flag. Groups are reduced to one row a
warehouse before warehouses are compared, so a group with very many ledger rows is summed inside each task.
"""

from __future__ import annotations

from collections.abc import Iterable
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens import rules
from ledgerlens.functions.periods import month_look, year_look
from ledgerlens.operators.scope import DEFAULT_SCOPE, LedgerScope, rows_in_scope
from ledgerlens.operators.usage import GROUP_COLUMNS

MEASURES = dict(rules.LEDGER_MEASURES)


def resolve_mirrored(
    ledger: DataFrame, warehouses: Iterable[str] = rules.WAREHOUSES, scope: LedgerScope = DEFAULT_SCOPE
) -> DataFrame:
    """Movements of each usage group from one warehouse, next to the gains that the rollup counts.

    Rows loaded twice count once. The warehouse with the most rows in a group decides; of equals the one
    with the latest load, then the greatest name. ``RollupGains`` is what the consolidated rollup adds up
    for the group: every differing version of it, double loads included. ``Overstated`` is the difference.
    """
    rows = rows_in_scope(ledger, scope)
    loads = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("_copies"))
    keys = ["YearLook", "MonthLook", *GROUP_COLUMNS[1:]]
    by_period = loads.groupBy("source_system", *GROUP_COLUMNS).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.max("loaded_at").alias("_loaded"),
        *(F.sum(src).alias(dst) for src, dst in MEASURES.items()),
        F.struct(*(F.sum(F.col(src) * F.col("_copies")).alias(dst) for src, dst in MEASURES.items())).alias("_extract"),
    )
    extract = F.when(F.col("source_system").isin(*warehouses), F.col("_extract"))
    dated = by_period.select(
        year_look("YEARMONTH").alias("YearLook"), month_look("YEARMONTH").alias("MonthLook"), "*", extract.alias("_reported")
    )
    # Periods spelled differently fall together here. There are a few rows for each warehouse and group.
    by_source = dated.groupBy(*keys, "source_system").agg(
        F.sum("_rows").alias("_rows"),
        F.max("_loaded").alias("_loaded"),
        *(F.sum(m).cast("bigint").alias(m) for m in MEASURES.values()),
        F.collect_set("_reported").alias("_reported"),
    )
    rank = F.struct("_rows", "_loaded", "source_system")
    groups = by_source.groupBy(*keys).agg(
        F.max_by(F.struct("source_system", *MEASURES.values()), rank).alias("_kept"),
        F.count(F.lit(1)).cast("bigint").alias("warehouses"),
        F.array_distinct(F.flatten(F.collect_list("_reported"))).alias("_versions"),
    )
    rollup = F.aggregate("_versions", F.lit(0).cast("bigint"), lambda total, v: total + F.coalesce(v["Gains"], F.lit(0)))
    out = groups.select(*keys, "_kept.source_system", "warehouses", *(f"_kept.{m}" for m in MEASURES.values()), rollup.alias("RollupGains"))
    return out.withColumn("Overstated", F.col("RollupGains") - F.coalesce("Gains", F.lit(0)))


def mirror_conflicts(
    ledger: DataFrame, warehouses: Iterable[str] = rules.WAREHOUSES, scope: LedgerScope = DEFAULT_SCOPE
) -> DataFrame:
    """Rows that two warehouses hold a different number of times, in usage groups that both report.

    Rows are alike when all but their warehouse and load time is equal, nulls included.
    """
    names = sorted(warehouses)
    rows = rows_in_scope(ledger, scope).where(F.col("source_system").isin(*names))
    values = [c for c in rows.columns if c not in ("source_system", "loaded_at")]
    held = [F.count(F.when(F.col("source_system") == w, 1)).alias(w) for w in names]
    alike = rows.groupBy(*values).agg(F.struct(*held).alias("_copies"))
    present = alike.groupBy(*(F.col(k).alias(f"_{k}") for k in GROUP_COLUMNS)).agg(
        F.struct(*(F.max(F.col("_copies")[w] > 0).alias(w) for w in names)).alias("_present")
    )
    same = [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in GROUP_COLUMNS]
    pairs = [
        F.when(
            F.col("_present")[a] & F.col("_present")[b] & (F.col("_copies")[a] != F.col("_copies")[b]),
            F.struct(
                F.lit(a).alias("source_a"), F.lit(b).alias("source_b"),
                F.col("_copies")[a].alias("copies_a"), F.col("_copies")[b].alias("copies_b"),
            ),
        )
        for a, b in combinations(names, 2)
    ]
    found = alike.join(present, same).select(*values, F.explode(F.array_compact(F.array(*pairs))).alias("_pair"))
    return found.select("_pair.source_a", "_pair.source_b", *values, "_pair.copies_a", "_pair.copies_b")
