"""Time views of monthly channel gains: running, rolling, year-over-year, quarterly and mix.

All of them start from monthly channel totals, which are small (months by channels), so
their windows partition by channel without any skew concern; the heavy lifting happened in
the rollup's partial aggregation.

Calendar arithmetic uses a month index (``year * 12 + month - 1``) with range frames, so a
frame such as "the previous month" finds nothing across a gap instead of bridging it, and
December is followed by January.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.periods import month_index


def valid_months(df: DataFrame) -> DataFrame:
    """Rows with a year and a calendar month from 1 to 12."""
    return df.where(F.col("YearLook").isNotNull() & F.col("MonthLook").between(1, 12))


def monthly_channel_totals(rollup: DataFrame) -> DataFrame:
    """Gains per year, month and normalized channel over rows with a valid month."""
    return (
        valid_months(rollup)
        .groupBy("YearLook", "MonthLook", "MatrixChannel")
        .agg(F.sum("GainCount").cast("bigint").alias("Gains"))
    )


def _by_channel_in_months():
    return Window.partitionBy("MatrixChannel").orderBy(month_index("YearLook", "MonthLook"))


def year_to_date(totals: DataFrame) -> DataFrame:
    """Running sum of a channel's gains within each year, up to and including the month."""
    w = (
        Window.partitionBy("YearLook", "MatrixChannel")
        .orderBy("MonthLook")
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return totals.select(
        "YearLook", "MonthLook", "MatrixChannel", "Gains",
        F.sum("Gains").over(w).cast("bigint").alias("YtdGains"),
    )


def rolling_three_months(totals: DataFrame) -> DataFrame:
    """Gains of this and the two previous calendar months; a missing month counts 0."""
    w = _by_channel_in_months().rangeBetween(-2, 0)
    g3 = F.sum("Gains").over(w)
    return totals.select(
        "YearLook", "MonthLook", "MatrixChannel", "Gains",
        g3.cast("bigint").alias("Gains3m"),
        (g3 / F.lit(3.0)).alias("Avg3m"),
    )


def pct_change(current, previous):
    """100 * (current - previous) / |previous|; null when previous is null or 0."""
    return F.when(
        previous.isNotNull() & (previous != 0),
        F.lit(100.0) * (current - previous) / F.abs(previous),
    )


def year_over_year(totals: DataFrame) -> DataFrame:
    """Each channel total against the same calendar month one year earlier."""
    prev = F.sum("Gains").over(_by_channel_in_months().rangeBetween(-12, -12))
    out = totals.withColumn("PrevYearGains", prev.cast("bigint"))
    return out.select(
        "YearLook", "MonthLook", "MatrixChannel", "Gains", "PrevYearGains",
        pct_change(F.col("Gains"), F.col("PrevYearGains")).alias("YoyPct"),
    )


def month_over_month(totals: DataFrame, threshold_pct: float) -> DataFrame:
    """Channel totals whose previous calendar month also has a total, with change and spike flag."""
    w = _by_channel_in_months().rangeBetween(-1, -1)
    with_prev = totals.select(
        "*",
        F.count(F.lit(1)).over(w).alias("_has_prev"),
        F.sum("Gains").over(w).cast("bigint").alias("PrevGains"),
    ).where(F.col("_has_prev") > 0)
    change = pct_change(F.col("Gains"), F.col("PrevGains"))
    return with_prev.select(
        "YearLook", "MonthLook", "MatrixChannel", "PrevGains", "Gains",
        change.alias("ChangePct"),
        F.coalesce(change > F.lit(float(threshold_pct)), F.lit(False)).alias("Spike"),
    )


def quarterly(rollup: DataFrame) -> DataFrame:
    """Gains per year, quarter, channel and contract type, with the number of months present."""
    rows = valid_months(rollup).withColumn(
        "Quarter", ((F.col("MonthLook") - 1) / 3).cast("int") + 1
    )
    return rows.groupBy("YearLook", "Quarter", "MatrixChannel", "TermMTM").agg(
        F.sum("GainCount").cast("bigint").alias("GainCount"),
        F.countDistinct("MonthLook").cast("bigint").alias("Months"),
    )


def top_channels(totals: DataFrame, k: int = 3) -> DataFrame:
    """The k channels with most gains per month; ties by channel name in binary order."""
    w = Window.partitionBy("YearLook", "MonthLook").orderBy(
        F.col("Gains").desc(), F.col("MatrixChannel").asc()
    )
    ranked = totals.withColumn("Rank", F.row_number().over(w).cast("int"))
    return ranked.where(F.col("Rank") <= k).select(
        "YearLook", "MonthLook", "Rank", "MatrixChannel", "Gains"
    )


def channel_share(totals: DataFrame) -> DataFrame:
    """Each channel's percentage of its month's gains; null when the month sums to 0."""
    month = F.sum("Gains").over(Window.partitionBy("YearLook", "MonthLook"))
    out = totals.withColumn("MonthGains", month.cast("bigint"))
    share = F.when(
        F.col("MonthGains") != 0, F.lit(100.0) * F.col("Gains") / F.col("MonthGains")
    )
    return out.select(
        "YearLook", "MonthLook", "MatrixChannel", "Gains", "MonthGains", share.alias("SharePct")
    )


def term_mix(rollup: DataFrame) -> DataFrame:
    """Fixed-term and month-to-month gains per month and premise, with the term share."""
    def part(term):
        return F.coalesce(
            F.sum(F.when(F.col("TermMTM") == term, F.col("GainCount"))), F.lit(0)
        ).cast("bigint")

    out = valid_months(rollup).groupBy("YearLook", "MonthLook", "ESID_PREMISE").agg(
        part("TERM").alias("TermGains"), part("MTM").alias("MtmGains")
    )
    both = F.col("TermGains") + F.col("MtmGains")
    return out.withColumn(
        "TermSharePct", F.when(both != 0, F.lit(100.0) * F.col("TermGains") / both)
    )


def spelling_concentration(rollup: DataFrame) -> DataFrame:
    """Per month and normalized channel: how many raw spellings carry gains and how much of
    the channel's gains the largest one holds (ties to the smaller spelling in binary order).

    A rising spelling count or a falling top share points at new spellings entering the
    mapping. Rows without a calendar month are left out. Per-spelling totals are small
    (months by spellings), so the window per channel and month is cheap.
    """
    keys = ["YearLook", "MonthLook", "MatrixChannel"]
    per_spelling = valid_months(rollup).groupBy(*keys, "MassActualChannel").agg(
        F.sum("GainCount").alias("g")
    )
    w = Window.partitionBy(*keys)
    ranked = per_spelling.select(
        "*",
        F.row_number().over(
            w.orderBy(F.col("g").desc(), F.col("MassActualChannel").asc_nulls_last())
        ).alias("_r"),
        F.count(F.lit(1)).over(w).cast("bigint").alias("Spellings"),
        F.sum("g").over(w).cast("bigint").alias("ChannelGains"),
    ).where(F.col("_r") == 1)
    share = F.when(F.col("ChannelGains") != 0, F.lit(100.0) * F.col("g") / F.col("ChannelGains"))
    return ranked.select(
        *keys, "Spellings",
        F.col("MassActualChannel").alias("TopSpelling"),
        F.col("g").cast("bigint").alias("TopSpellingGains"),
        "ChannelGains",
        share.alias("TopSharePct"),
    )
