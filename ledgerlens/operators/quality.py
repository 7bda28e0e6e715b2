"""Quality checks on the gain rollup: profile report, spikes, zero channels, row minimum,
channel list, and one findings table that combines them.

Findings never fail a run; they are data for the people who review the report.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens import rules
from ledgerlens.functions.periods import month_index
from ledgerlens.operators.trends import month_over_month, monthly_channel_totals


def qc_report(rollup: DataFrame, issue: str = rules.NEGATIVE_GAIN_ISSUE) -> DataFrame:
    """One record: row count, smallest and largest GainCount (truncated toward zero, 0 when
    the rollup is empty) and the list of issues found."""
    negative = F.coalesce(F.max(F.col("GainCount") < 0), F.lit(False))
    return rollup.agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.coalesce(F.min("GainCount").cast("bigint"), F.lit(0).cast("bigint")).alias("min_gain"),
        F.coalesce(F.max("GainCount").cast("bigint"), F.lit(0).cast("bigint")).alias("max_gain"),
        F.array_compact(F.array(F.when(negative, F.lit(issue)))).alias("issues"),
    )


def mom_spikes(rollup: DataFrame, threshold_pct: float = rules.SPIKE_THRESHOLD_PCT) -> DataFrame:
    """Month-over-month change of each channel's gains, flagged above the threshold."""
    return month_over_month(monthly_channel_totals(rollup), threshold_pct)


def _expected_values(df: DataFrame, name: str, values: Sequence[str]) -> DataFrame:
    # A one-row frame exploded into the configured list; no driver-side data.
    return df.sparkSession.range(1).select(
        F.explode(F.array(*[F.lit(v) for v in values])).alias(name)
    )


def zero_channels(
    rollup: DataFrame, expected: Sequence[str] = rules.EXPECTED_CHANNELS
) -> DataFrame:
    """Months (first to last, every calendar month) where an expected channel sums to zero
    ('ZERO') or has no rows ('ABSENT')."""
    totals = monthly_channel_totals(rollup)
    span = totals.agg(
        F.min(month_index("YearLook", "MonthLook")).alias("lo"),
        F.max(month_index("YearLook", "MonthLook")).alias("hi"),
    )
    months = span.select(F.explode(F.sequence("lo", "hi")).alias("idx"))
    grid = months.select(
        (F.floor(F.col("idx") / 12)).cast("int").alias("YearLook"),
        (F.col("idx") % 12 + 1).cast("int").alias("MonthLook"),
    ).select("*", F.explode(F.array(*[F.lit(c) for c in expected])).alias("MatrixChannel"))
    joined = grid.join(totals, ["YearLook", "MonthLook", "MatrixChannel"], "left")
    status = F.when(F.col("Gains").isNull(), F.lit("ABSENT")).when(
        F.col("Gains") == 0, F.lit("ZERO")
    )
    return joined.select(
        "YearLook", "MonthLook", "MatrixChannel", status.alias("Status")
    ).where(F.col("Status").isNotNull())


def min_rows(rollup: DataFrame, minimum: int = rules.MIN_ROWS_EXPECTED) -> DataFrame:
    """One record: rollup row count, the minimum and whether it is met."""
    n = F.count(F.lit(1)).cast("bigint")
    return rollup.agg(
        n.alias("rows"),
        F.lit(minimum).cast("bigint").alias("min_rows"),
        (n >= F.lit(minimum)).alias("passed"),
    )


def expected_channels(
    rollup: DataFrame, expected: Sequence[str] = rules.EXPECTED_CHANNELS
) -> DataFrame:
    """Expected channels missing from the rollup and observed channels not expected."""
    observed = (
        rollup.where(F.col("MatrixChannel").isNotNull())
        .select("MatrixChannel")
        .distinct()
        .withColumn("_observed", F.lit(True))
    )
    wanted = _expected_values(rollup, "MatrixChannel", expected).withColumn(
        "_expected", F.lit(True)
    )
    both = observed.join(wanted, "MatrixChannel", "full")
    status = F.when(F.col("_observed").isNull(), F.lit("MISSING")).when(
        F.col("_expected").isNull(), F.lit("UNEXPECTED")
    )
    return both.select("MatrixChannel", status.alias("Status")).where(
        F.col("Status").isNotNull()
    )


_FINDING_COLUMNS = ("check", "YearLook", "MonthLook", "MatrixChannel", "observed", "threshold")


def _finding(df, check, year, month, channel, observed, threshold):
    return df.select(
        (F.lit(check) if isinstance(check, str) else check).alias("check"),
        year.cast("int").alias("YearLook"),
        month.cast("int").alias("MonthLook"),
        channel.cast("string").alias("MatrixChannel"),
        observed.cast("double").alias("observed"),
        threshold.cast("double").alias("threshold"),
    )


def discrepancies(
    rollup: DataFrame,
    threshold_pct: float = rules.SPIKE_THRESHOLD_PCT,
    minimum: int = rules.MIN_ROWS_EXPECTED,
    expected: Sequence[str] = rules.EXPECTED_CHANNELS,
) -> DataFrame:
    """All findings on the rollup in one table: negative gains, spikes, zero or absent
    channels, a missed row minimum, and missing or unexpected channels."""
    null = F.lit(None)
    year, month, channel = F.col("YearLook"), F.col("MonthLook"), F.col("MatrixChannel")
    negative = _finding(
        rollup.where(F.col("GainCount") < 0), "NEGATIVE_GAIN",
        year, month, channel, F.col("GainCount"), F.lit(0),
    )
    spikes = _finding(
        mom_spikes(rollup, threshold_pct).where("Spike"), "MOM_SPIKE",
        year, month, channel, F.col("ChangePct"), F.lit(float(threshold_pct)),
    )
    gaps = _finding(
        zero_channels(rollup, expected), F.concat(F.col("Status"), F.lit("_CHANNEL")),
        year, month, channel, F.when(F.col("Status") == "ZERO", F.lit(0)), null,
    )
    rows = _finding(
        min_rows(rollup, minimum).where(~F.col("passed")), "MIN_ROWS",
        null, null, null, F.col("rows"), F.lit(minimum),
    )
    channels = _finding(
        expected_channels(rollup, expected), F.concat(F.col("Status"), F.lit("_CHANNEL")),
        null, null, channel, null, null,
    )
    out = negative
    for part in (spikes, gaps, rows, channels):
        out = out.unionByName(part)
    return out.select(*_FINDING_COLUMNS)
