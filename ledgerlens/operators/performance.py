"""Performance tracking: actuals against projections, reconciliation against a target, and
projection version history.

Both sides of every comparison are summed to the comparison keys before they are joined, so
a join can never fan out, and the joins run on small aggregated tables. Keys match null-safe;
a marker column on each side tells an absent side from a null value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CHANNEL_MONTH = ("YearLook", "MonthLook", "MatrixChannel")
RECONCILE_KEYS = ("YearLook", "MonthLook", "MatrixChannel", "ESID_PREMISE", "TermMTM")


def full_join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Full outer join on ``keys`` with nulls matching nulls; keys come out coalesced.

    Both inputs must carry distinct keys and different value column names.
    """
    l = left.select(*[F.col(k).alias(f"_l_{k}") for k in keys], *[c for c in left.columns if c not in keys])
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        t = F.col(f"_l_{k}").eqNullSafe(F.col(f"_r_{k}"))
        cond = t if cond is None else cond & t
    joined = l.join(r, cond, "full")
    key_cols = [F.coalesce(F.col(f"_l_{k}"), F.col(f"_r_{k}")).alias(k) for k in keys]
    rest = [c for c in joined.columns if not c.startswith("_l_") and not c.startswith("_r_")]
    return joined.select(*key_cols, *rest)


def current_projections(projections: DataFrame) -> DataFrame:
    """Per year, the rows of the latest published plan version with rows in that year (ties
    by greater version text), summed by year, month and channel (null when all null)."""
    versions = projections.groupBy("YearLook", "plan_version").agg(
        F.max("published_at").alias("published_at")
    )
    w = Window.partitionBy("YearLook").orderBy(
        F.col("published_at").desc(), F.col("plan_version").desc()
    )
    latest = versions.withColumn("_rank", F.row_number().over(w)).where("_rank = 1").select(
        "YearLook", "plan_version"
    )
    rows = projections.join(latest, ["YearLook", "plan_version"], "left_semi")
    return rows.groupBy(*CHANNEL_MONTH).agg(
        F.sum("ProjectedGains").cast("bigint").alias("ProjectedGains")
    )


def actual_vs_projected(rollup: DataFrame, projections: DataFrame) -> DataFrame:
    """Actual and current projected gains per month and channel with variance and status."""
    actual = rollup.groupBy(*CHANNEL_MONTH).agg(
        F.sum("GainCount").cast("bigint").alias("ActualGains"), F.lit(True).alias("_a")
    )
    projected = current_projections(projections).withColumn("_p", F.lit(True))
    j = full_join_null_safe(actual, projected, CHANNEL_MONTH)
    a = F.coalesce(F.col("ActualGains"), F.lit(0))
    p = F.coalesce(F.col("ProjectedGains"), F.lit(0))
    variance = (a - p).cast("bigint")
    pct = F.when(
        F.col("ProjectedGains").isNotNull() & (F.col("ProjectedGains") != 0),
        F.lit(100.0) * variance / F.abs(F.col("ProjectedGains")),
    )
    status = (
        F.when(F.col("_a").isNotNull() & F.col("_p").isNotNull(), F.lit("BOTH"))
        .when(F.col("_a").isNotNull(), F.lit("ACTUAL_ONLY"))
        .otherwise(F.lit("PROJECTED_ONLY"))
    )
    return j.select(
        *CHANNEL_MONTH,
        F.col("ActualGains").cast("bigint").alias("ActualGains"),
        "ProjectedGains",
        variance.alias("Variance"),
        pct.alias("VariancePct"),
        status.alias("Status"),
    )


def reconcile(
    source: DataFrame,
    target: DataFrame,
    keys: Sequence[str] = RECONCILE_KEYS,
    tolerance: int = 0,
    value: str = "GainCount",
) -> DataFrame:
    """Key-by-key comparison of two gain tables after summing each to ``keys``.

    Status is MATCH or MISMATCH (absolute difference within ``tolerance``) when both sides
    have the key, else SOURCE_ONLY or TARGET_ONLY.
    """
    s = source.groupBy(*keys).agg(F.sum(value).cast("bigint").alias("SourceGains"), F.lit(True).alias("_s"))
    t = target.groupBy(*keys).agg(F.sum(value).cast("bigint").alias("TargetGains"), F.lit(True).alias("_t"))
    j = full_join_null_safe(s, t, keys)
    diff = (F.coalesce(F.col("SourceGains"), F.lit(0)) - F.coalesce(F.col("TargetGains"), F.lit(0))).cast("bigint")
    both = F.col("_s").isNotNull() & F.col("_t").isNotNull()
    status = (
        F.when(both & (F.abs(diff) <= F.lit(tolerance)), F.lit("MATCH"))
        .when(both, F.lit("MISMATCH"))
        .when(F.col("_s").isNotNull(), F.lit("SOURCE_ONLY"))
        .otherwise(F.lit("TARGET_ONLY"))
    )
    return j.select(*keys, "SourceGains", "TargetGains", diff.alias("Difference"), status.alias("Status"))


def attainment_ytd(avp: DataFrame) -> DataFrame:
    """Year-to-date actual and projected gains per channel and their ratio."""
    rows = avp.where(F.col("MonthLook").between(1, 12))
    w = (
        Window.partitionBy("YearLook", "MatrixChannel")
        .orderBy("MonthLook")
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    ytd_a = F.sum(F.coalesce(F.col("ActualGains"), F.lit(0))).over(w).cast("bigint")
    ytd_p = F.sum(F.coalesce(F.col("ProjectedGains"), F.lit(0))).over(w).cast("bigint")
    out = rows.select(*CHANNEL_MONTH, ytd_a.alias("YtdActual"), ytd_p.alias("YtdProjected"))
    return out.withColumn(
        "AttainmentPct",
        F.when(F.col("YtdProjected") != 0, F.lit(100.0) * F.col("YtdActual") / F.col("YtdProjected")),
    )


def version_changes(projections: DataFrame) -> DataFrame:
    """Changes in projected gains between consecutive plan versions of the same year."""
    sums = projections.groupBy("YearLook", "plan_version", "MonthLook", "MatrixChannel").agg(
        F.sum("ProjectedGains").cast("bigint").alias("Gains")
    )
    versions = projections.groupBy("YearLook", "plan_version").agg(
        F.max("published_at").alias("published_at")
    )
    w = Window.partitionBy("YearLook").orderBy("published_at", "plan_version")
    pairs = versions.select(
        "YearLook",
        F.col("plan_version").alias("FromVersion"),
        F.lead("plan_version").over(w).alias("ToVersion"),
    ).where(F.col("ToVersion").isNotNull())
    cell = ["YearLook", "FromVersion", "ToVersion", "MonthLook", "MatrixChannel"]
    before = pairs.join(
        sums.withColumnRenamed("plan_version", "FromVersion"), ["YearLook", "FromVersion"]
    ).select(*cell, F.col("Gains").alias("FromGains"), F.lit(True).alias("_f"))
    after = pairs.join(
        sums.withColumnRenamed("plan_version", "ToVersion"), ["YearLook", "ToVersion"]
    ).select(*cell, F.col("Gains").alias("ToGains"), F.lit(True).alias("_t"))
    j = full_join_null_safe(before, after, cell)
    changed = j.where(~F.col("FromGains").eqNullSafe(F.col("ToGains")))
    change = F.coalesce(F.col("ToGains"), F.lit(0)) - F.coalesce(F.col("FromGains"), F.lit(0))
    return changed.select(
        "YearLook", "MonthLook", "MatrixChannel", "FromVersion", "ToVersion",
        "FromGains", "ToGains", change.cast("bigint").alias("Change"),
    )


def categories_side_by_side(rollups: DataFrame, categories: dict[str, str]) -> DataFrame:
    """Gains per month and channel for several ledger categories as columns.

    ``rollups`` carries a CATEGORY column; ``categories`` maps a category to its output
    column. A category without rollup rows for a key gives null.
    """
    sums = rollups.groupBy(*CHANNEL_MONTH).pivot("CATEGORY", list(categories)).agg(
        F.sum("GainCount")
    )
    return sums.select(
        *CHANNEL_MONTH,
        *[F.col(f"`{c}`").cast("bigint").alias(name) for c, name in categories.items()],
    )


def first_plan(projections: DataFrame) -> DataFrame:
    """Rows of each year's first published plan version (ties by smaller version text)."""
    first = projections.groupBy("YearLook").agg(F.min(F.struct("published_at", "plan_version")).alias("_first"))
    return projections.join(first.select("YearLook", F.col("_first.plan_version").alias("plan_version")), ["YearLook", "plan_version"], "left_semi")


def full_year_outlook(rollup: DataFrame, projections: DataFrame, year: int, closed_months: int) -> DataFrame:
    """Expected gains of a whole year per channel against the year's first plan: actual gains of the closed
    months and current projections for the others. Missing values and absent sides count 0."""
    month = F.col("MonthLook")

    def side(rows: DataFrame, months: Column, value: str, name: str) -> DataFrame:
        sides = {"ActualGains": F.lit(0), "RemainingGains": F.lit(0), "PlanGains": F.lit(0)} | {name: F.coalesce(value, F.lit(0))}
        return rows.where((F.col("YearLook") == year) & months).select("MatrixChannel", *(v.cast("bigint").alias(k) for k, v in sides.items()))

    rows = (
        side(rollup, month.between(1, closed_months), "GainCount", "ActualGains")
        .union(side(current_projections(projections), month.between(closed_months + 1, 12), "ProjectedGains", "RemainingGains"))
        .union(side(first_plan(projections), month.between(1, 12), "ProjectedGains", "PlanGains"))
    )
    sums = rows.groupBy("MatrixChannel").agg(*(F.sum(c).cast("bigint").alias(c) for c in ("ActualGains", "RemainingGains", "PlanGains")))
    outlook = F.col("ActualGains") + F.col("RemainingGains")
    change = outlook - F.col("PlanGains")
    return sums.select(
        F.lit(year).alias("YearLook"), "MatrixChannel", "ActualGains", "RemainingGains", outlook.alias("OutlookGains"), "PlanGains",
        change.alias("Change"), F.when(F.col("PlanGains") != 0, F.lit(100.0) * change / F.abs("PlanGains")).alias("ChangePct"),
    )
