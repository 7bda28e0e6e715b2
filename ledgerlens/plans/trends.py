"""Time views of monthly gains per normalized channel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import trends as trend_ops
from ledgerlens.plans.actuals import CONSOLIDATE_ACTUAL_ROLLUP_SQL, actual_rollup

# Reports this module offers by name.
REPORTS = (
    "gains_year_to_date",
    "rolling_three_month_gains",
    "gains_year_over_year",
    "quarterly_gains_by_channel",
    "top_channels_per_month",
    "channel_mix_share",
    "term_mix_by_premise",
    "channel_gain_concentration",
)


def channel_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return trend_ops.monthly_channel_totals(actual_rollup(spark, data_dir))


def gains_year_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running year-to-date gains per channel, month by month."""
    return trend_ops.year_to_date(channel_totals(spark, data_dir))


def rolling_three_month_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing three-month gains per channel, missing months counting zero."""
    return trend_ops.rolling_three_months(channel_totals(spark, data_dir))


def gains_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly gains per channel against the same month a year earlier."""
    return trend_ops.year_over_year(channel_totals(spark, data_dir))


def quarterly_gains_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarterly gains per channel and contract type."""
    return trend_ops.quarterly(actual_rollup(spark, data_dir))


def top_channels_per_month(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The k channels with most gains in each month."""
    return trend_ops.top_channels(channel_totals(spark, data_dir), k)


def channel_mix_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each channel's share of its month's gains."""
    return trend_ops.channel_share(channel_totals(spark, data_dir))


def term_mix_by_premise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fixed-term against month-to-month gains per month and premise."""
    return trend_ops.term_mix(actual_rollup(spark, data_dir))


def channel_gain_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each channel's monthly gains its top raw spelling holds, to watch mapping
    drift."""
    return trend_ops.spelling_concentration(actual_rollup(spark, data_dir))


# --- Reference SQL -----------------------------------------------------------------------
# Windows are written as self-joins and subqueries here, independently of the window frames
# the Spark plans use.

CHANNEL_TOTALS_SQL = f"""SELECT YearLook, MonthLook, MatrixChannel,
  CAST(sum(GainCount) AS BIGINT) AS Gains
FROM ({CONSOLIDATE_ACTUAL_ROLLUP_SQL}) AS rollup
WHERE YearLook IS NOT NULL AND MonthLook BETWEEN 1 AND 12
GROUP BY YearLook, MonthLook, MatrixChannel"""

GAINS_YEAR_TO_DATE_SQL = f"""WITH t AS ({CHANNEL_TOTALS_SQL})
SELECT a.YearLook, a.MonthLook, a.MatrixChannel, a.Gains,
  CAST(sum(b.Gains) AS BIGINT) AS YtdGains
FROM t AS a JOIN t AS b
  ON b.MatrixChannel = a.MatrixChannel AND b.YearLook = a.YearLook AND b.MonthLook <= a.MonthLook
GROUP BY a.YearLook, a.MonthLook, a.MatrixChannel, a.Gains"""

ROLLING_THREE_MONTH_GAINS_SQL = f"""WITH t AS ({CHANNEL_TOTALS_SQL})
SELECT a.YearLook, a.MonthLook, a.MatrixChannel, a.Gains,
  CAST(sum(b.Gains) AS BIGINT) AS Gains3m, sum(b.Gains) / 3.0 AS Avg3m
FROM t AS a JOIN t AS b
  ON b.MatrixChannel = a.MatrixChannel
 AND b.YearLook * 12 + b.MonthLook BETWEEN a.YearLook * 12 + a.MonthLook - 2
                                       AND a.YearLook * 12 + a.MonthLook
GROUP BY a.YearLook, a.MonthLook, a.MatrixChannel, a.Gains"""

GAINS_YEAR_OVER_YEAR_SQL = f"""WITH t AS ({CHANNEL_TOTALS_SQL})
SELECT a.YearLook, a.MonthLook, a.MatrixChannel, a.Gains, b.Gains AS PrevYearGains,
  CASE WHEN b.Gains <> 0 THEN 100.0 * (a.Gains - b.Gains) / abs(b.Gains) END AS YoyPct
FROM t AS a LEFT JOIN t AS b
  ON b.MatrixChannel = a.MatrixChannel AND b.YearLook = a.YearLook - 1 AND b.MonthLook = a.MonthLook"""

QUARTERLY_GAINS_BY_CHANNEL_SQL = f"""SELECT YearLook,
  CAST((MonthLook - 1) // 3 + 1 AS INTEGER) AS Quarter, MatrixChannel, TermMTM,
  CAST(sum(GainCount) AS BIGINT) AS GainCount, CAST(count(DISTINCT MonthLook) AS BIGINT) AS Months
FROM ({CONSOLIDATE_ACTUAL_ROLLUP_SQL}) AS rollup
WHERE YearLook IS NOT NULL AND MonthLook BETWEEN 1 AND 12
GROUP BY YearLook, Quarter, MatrixChannel, TermMTM"""

TOP_CHANNELS_PER_MONTH_SQL = f"""WITH t AS ({CHANNEL_TOTALS_SQL})
SELECT a.YearLook, a.MonthLook,
  CAST(1 + (SELECT count(*) FROM t AS b
            WHERE b.YearLook = a.YearLook AND b.MonthLook = a.MonthLook
              AND (b.Gains > a.Gains OR (b.Gains = a.Gains AND b.MatrixChannel < a.MatrixChannel)))
       AS INTEGER) AS Rank,
  a.MatrixChannel, a.Gains
FROM t AS a
WHERE (SELECT count(*) FROM t AS b
       WHERE b.YearLook = a.YearLook AND b.MonthLook = a.MonthLook
         AND (b.Gains > a.Gains OR (b.Gains = a.Gains AND b.MatrixChannel < a.MatrixChannel))) < 3"""

CHANNEL_MIX_SHARE_SQL = f"""WITH t AS ({CHANNEL_TOTALS_SQL}),
m AS (SELECT YearLook, MonthLook, CAST(sum(Gains) AS BIGINT) AS MonthGains FROM t GROUP BY 1, 2)
SELECT t.YearLook, t.MonthLook, t.MatrixChannel, t.Gains, m.MonthGains,
  CASE WHEN m.MonthGains <> 0 THEN 100.0 * t.Gains / m.MonthGains END AS SharePct
FROM t JOIN m ON t.YearLook = m.YearLook AND t.MonthLook = m.MonthLook"""

TERM_MIX_BY_PREMISE_SQL = f"""SELECT YearLook, MonthLook, ESID_PREMISE, TermGains, MtmGains,
  CASE WHEN TermGains + MtmGains <> 0 THEN 100.0 * TermGains / (TermGains + MtmGains) END AS TermSharePct
FROM (
  SELECT YearLook, MonthLook, ESID_PREMISE,
    CAST(coalesce(sum(GainCount) FILTER (WHERE TermMTM = 'TERM'), 0) AS BIGINT) AS TermGains,
    CAST(coalesce(sum(GainCount) FILTER (WHERE TermMTM = 'MTM'), 0) AS BIGINT) AS MtmGains
  FROM ({CONSOLIDATE_ACTUAL_ROLLUP_SQL}) AS rollup
  WHERE YearLook IS NOT NULL AND MonthLook BETWEEN 1 AND 12
  GROUP BY YearLook, MonthLook, ESID_PREMISE
) AS mix"""

CHANNEL_GAIN_CONCENTRATION_SQL = f"""WITH s AS (
  SELECT YearLook, MonthLook, MatrixChannel, MassActualChannel, sum(GainCount) AS g
  FROM ({CONSOLIDATE_ACTUAL_ROLLUP_SQL}) AS rollup
  WHERE YearLook IS NOT NULL AND MonthLook BETWEEN 1 AND 12
  GROUP BY 1, 2, 3, 4),
c AS (SELECT YearLook, MonthLook, MatrixChannel, count(*) AS n, sum(g) AS total FROM s GROUP BY 1, 2, 3)
SELECT c.YearLook, c.MonthLook, c.MatrixChannel, CAST(c.n AS BIGINT) AS Spellings,
  s.MassActualChannel AS TopSpelling, CAST(s.g AS BIGINT) AS TopSpellingGains,
  CAST(c.total AS BIGINT) AS ChannelGains,
  CASE WHEN c.total <> 0 THEN 100.0 * s.g / c.total END AS TopSharePct
FROM c JOIN s ON s.YearLook = c.YearLook AND s.MonthLook = c.MonthLook AND s.MatrixChannel = c.MatrixChannel
WHERE NOT EXISTS (
  SELECT 1 FROM s AS o WHERE o.YearLook = s.YearLook AND o.MonthLook = s.MonthLook
    AND o.MatrixChannel = s.MatrixChannel
    AND (o.g > s.g OR (o.g = s.g AND o.MassActualChannel < s.MassActualChannel)))"""
