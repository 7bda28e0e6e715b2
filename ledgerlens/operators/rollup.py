"""Monthly gain rollups.

The "rollup" is a plain group-by over seven keys (no subtotals), so it is written as
``groupBy`` rather than ``DataFrame.rollup``. Null key values form groups of their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens import rules
from ledgerlens.operators.classify import classify_segments


def sort_nulls_last(df: DataFrame, keys) -> DataFrame:
    """Sort ascending by ``keys`` with nulls last; done once, just before output."""
    return df.orderBy(*[F.col(k).asc_nulls_last() for k in keys])


def monthly_rollup(classified: DataFrame, keys=rules.ROLLUP_KEYS) -> DataFrame:
    """GainCount = sum of Gains per key group, nulls counting 0 (an all-null group gives 0)."""
    return classified.groupBy(*keys).agg(
        F.coalesce(F.sum("Gains"), F.lit(0)).cast("bigint").alias("GainCount")
    )


def actual_rollup(usage: DataFrame) -> DataFrame:
    """Classify deduplicated usage and roll gains up by the seven keys, sorted nulls last."""
    return sort_nulls_last(monthly_rollup(classify_segments(usage)), rules.ROLLUP_KEYS)


def rollup_view(view: DataFrame, keys=rules.ROLLUP_KEYS) -> DataFrame:
    """Sum an existing GainCount with database semantics: an all-null group sums to null.

    Sorted by year and month only, as the warehouse-side statement orders it.
    """
    out = view.groupBy(*keys).agg(F.sum("GainCount").cast("bigint").alias("GainCount"))
    return out.orderBy("YearLook", "MonthLook")


def classified_view(usage: DataFrame) -> DataFrame:
    """Classified usage exposed with Gains as GainCount, the shape of the rollup view."""
    return classify_segments(usage).select(*rules.ROLLUP_KEYS, F.col("Gains").alias("GainCount"))


def restatements(version_rollups: DataFrame) -> DataFrame:
    """Month totals of a rollup computed in 'FIRST_CLOSE' and 'FINAL' versions (column
    ``version``), with the change between them. A month without first-close rows counts 0
    there; the percentage is null when the first-close total is 0."""
    totals = version_rollups.groupBy("YearLook", "MonthLook").pivot(
        "version", ["FIRST_CLOSE", "FINAL"]
    ).agg(F.sum("GainCount"))
    first = F.coalesce(F.col("FIRST_CLOSE"), F.lit(0)).cast("bigint")
    final = F.col("FINAL").cast("bigint")
    out = totals.where(F.col("FINAL").isNotNull()).select(
        "YearLook", "MonthLook", first.alias("FirstCloseGains"), final.alias("FinalGains"),
        (final - first).cast("bigint").alias("RestatedGains"),
    )
    return out.withColumn(
        "RestatedPct",
        F.when(F.col("FirstCloseGains") != 0,
               F.lit(100.0) * F.col("RestatedGains") / F.abs(F.col("FirstCloseGains"))),
    )
