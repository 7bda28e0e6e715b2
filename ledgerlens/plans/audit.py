"""Ledger audits: data quality of the ledger itself, before any rollup."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import ledger_audit as audit_ops
from ledgerlens.plans.actuals import (
    CLASSIFY_SEGMENTS_SQL,
    MATRIX_CHANNEL_CASE_SQL,
    SCOTT_CHANNEL_CASE_SQL,
    UNION_DEDUPE_USAGE_SQL,
    classify_segments,
    consolidated_usage,
    scope_filter_sql,
)
from ledgerlens.sources import tables

# Reports this module offers by name.
REPORTS = (
    "ledger_balance_check",
    "segment_continuity_check",
    "ledger_duplicate_loads",
    "ledger_column_profile",
    "ledger_exclusion_reasons",
    "period_format_audit",
    "channel_mapping_coverage",
    "unmapped_channel_report",
    "channel_near_miss_spellings",
    "sample_ledger_for_audit",
)


def ledger_balance_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per warehouse and period whose ending count does not follow from the movements."""
    return audit_ops.balance_check(tables.ledger(spark, data_dir))


def segment_continuity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segments whose ending count does not carry into the next month's beginning count."""
    return audit_ops.continuity_breaks(consolidated_usage(spark, data_dir))


def ledger_duplicate_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger rows loaded more than once, with their number of copies."""
    return audit_ops.duplicate_loads(tables.ledger(spark, data_dir))


def ledger_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filled, null and distinct counts of every ledger column."""
    return audit_ops.column_profile(tables.ledger(spark, data_dir))


def ledger_exclusion_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Why ledger rows are left out of the actuals, per warehouse and first failed test."""
    return audit_ops.exclusion_reasons(tables.ledger(spark, data_dir))


def period_format_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ledger period value with its format, derived year and month, and year scope."""
    return audit_ops.period_audit(tables.ledger(spark, data_dir))


def channel_mapping_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """How every raw channel spelling maps, with all and in-scope volumes."""
    return audit_ops.channel_coverage(tables.ledger(spark, data_dir))


def unmapped_channel_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-scope raw channels that fall to 'Unknown', with volume and period range."""
    return audit_ops.unmapped_channels(classify_segments(spark, data_dir))


def channel_near_miss_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw channels that are 'Unknown' only through case, spacing or Unicode variants."""
    return audit_ops.near_miss_spellings(tables.ledger(spark, data_dir))


def sample_ledger_for_audit(
    spark: SparkSession, data_dir: str, fraction: float = 0.01, seed: int = 20240101
) -> DataFrame:
    """Reproducible 1% Bernoulli sample of ledger rows for manual audit; the same seed and
    files give the same sample on any cluster layout."""
    ledger = tables.read_table(spark, data_dir, "gain_ledger", with_position=True)
    return audit_ops.sample_rows(ledger, fraction, seed)


# --- Reference SQL -----------------------------------------------------------------------

LEDGER_BALANCE_CHECK_SQL = """SELECT source_system, YEARMONTH, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE checked) AS BIGINT) AS checked_rows,
  CAST(count(*) FILTER (WHERE checked AND diff <> 0) AS BIGINT) AS broken_rows,
  CAST(coalesce(sum(diff) FILTER (WHERE checked AND diff <> 0), 0) AS BIGINT) AS difference
FROM (
  SELECT *, (BEGINNING IS NOT NULL AND ROLL_IN IS NOT NULL AND ROLL_OUT IS NOT NULL
             AND LOSS IS NOT NULL AND ENDING IS NOT NULL) AS checked,
    ENDING - (BEGINNING + coalesce(GAIN, 0) + ROLL_IN - ROLL_OUT - LOSS) AS diff
  FROM gain_ledger
) AS l
GROUP BY source_system, YEARMONTH"""

SEGMENT_CONTINUITY_CHECK_SQL = f"""WITH t AS (
  SELECT YearLook, MonthLook, CHANNEL, ESID_PREMISE, CUSTOMER_FLAG,
    CAST(sum(BegCount) AS BIGINT) AS BegCount, CAST(sum(EndCount) AS BIGINT) AS EndCount
  FROM ({UNION_DEDUPE_USAGE_SQL}) AS u
  WHERE YearLook IS NOT NULL AND MonthLook BETWEEN 1 AND 12
  GROUP BY 1, 2, 3, 4, 5)
SELECT b.CHANNEL, b.ESID_PREMISE, b.CUSTOMER_FLAG, b.YearLook, b.MonthLook,
  a.EndCount AS PrevEndCount, b.BegCount, CAST(b.BegCount - a.EndCount AS BIGINT) AS Gap
FROM t AS a JOIN t AS b
  ON a.CHANNEL IS NOT DISTINCT FROM b.CHANNEL AND a.ESID_PREMISE IS NOT DISTINCT FROM b.ESID_PREMISE
 AND a.CUSTOMER_FLAG IS NOT DISTINCT FROM b.CUSTOMER_FLAG
 AND a.YearLook * 12 + a.MonthLook + 1 = b.YearLook * 12 + b.MonthLook
WHERE a.EndCount IS DISTINCT FROM b.BegCount"""

LEDGER_DUPLICATE_LOADS_SQL = """SELECT YEARMONTH, CATEGORY, BRAND_NAME, CHANNEL, ESID_PREMISE,
  CUSTOMER_FLAG, BEGINNING, GAIN, ROLL_IN, ROLL_OUT, LOSS, ENDING, source_system, loaded_at,
  CAST(count(*) AS BIGINT) AS copies
FROM gain_ledger
GROUP BY ALL
HAVING count(*) > 1"""

_PROFILE_COLUMNS = (
    "YEARMONTH", "CATEGORY", "BRAND_NAME", "CHANNEL", "ESID_PREMISE", "CUSTOMER_FLAG",
    "BEGINNING", "GAIN", "ROLL_IN", "ROLL_OUT", "LOSS", "ENDING", "source_system", "loaded_at",
)

LEDGER_COLUMN_PROFILE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS column_name, CAST(count({c}) AS BIGINT) AS non_null,
  CAST(count(*) - count({c}) AS BIGINT) AS nulls, CAST(count(DISTINCT {c}) AS BIGINT) AS distinct_values
FROM gain_ledger"""
    for c in _PROFILE_COLUMNS
)

LEDGER_EXCLUSION_REASONS_SQL = """SELECT source_system,
  CASE WHEN CATEGORY IS NULL OR CATEGORY <> 'MASS_PORTFOLIO_ACTUAL' THEN 'CATEGORY'
       WHEN NOT (BRAND_NAME IS NULL OR BRAND_NAME = 'TXU') THEN 'BRAND'
       WHEN YEARMONTH IS NULL OR left(YEARMONTH, 4) NOT IN ('2024', '2025') THEN 'PERIOD'
       WHEN CUSTOMER_FLAG IS NULL OR CUSTOMER_FLAG NOT IN ('B_MASS_MTM', 'B_MASS_TERM') THEN 'FLAG'
       WHEN CHANNEL IS NULL OR CHANNEL = 'BD_MASS' THEN 'CHANNEL'
       ELSE 'IN_SCOPE' END AS reason,
  CAST(count(*) AS BIGINT) AS rows, CAST(coalesce(sum(GAIN), 0) AS BIGINT) AS gain
FROM gain_ledger
GROUP BY 1, 2"""

PERIOD_FORMAT_AUDIT_SQL = """SELECT YEARMONTH, CAST(count(*) AS BIGINT) AS rows,
  CASE WHEN YEARMONTH IS NULL THEN 'NULL'
       WHEN regexp_full_match(YEARMONTH, '[0-9]{4}(0[1-9]|1[0-2])') THEN 'YYYYMM'
       WHEN regexp_full_match(YEARMONTH, '[0-9]{4}-(0[1-9]|1[0-2])') THEN 'YYYY-MM'
       ELSE 'OTHER' END AS format,
  CASE WHEN regexp_full_match(left(YEARMONTH, 4), '[0-9]+') THEN CAST(left(YEARMONTH, 4) AS INTEGER) END AS YearLook,
  CASE WHEN regexp_full_match(right(YEARMONTH, 2), '[0-9]+') THEN CAST(right(YEARMONTH, 2) AS INTEGER) END AS MonthLook,
  coalesce(left(YEARMONTH, 4) IN ('2024', '2025'), false) AS in_years
FROM gain_ledger
GROUP BY YEARMONTH"""

CHANNEL_MAPPING_COVERAGE_SQL = f"""SELECT CHANNEL,
  {MATRIX_CHANNEL_CASE_SQL} AS MatrixChannel,
  {SCOTT_CHANNEL_CASE_SQL} AS ScottChannel,
  CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE in_scope) AS BIGINT) AS in_scope_rows,
  CAST(coalesce(sum(GAIN) FILTER (WHERE in_scope), 0) AS BIGINT) AS in_scope_gain
FROM (SELECT *, coalesce({scope_filter_sql()}, false) AS in_scope FROM gain_ledger) AS l
GROUP BY CHANNEL"""

UNMAPPED_CHANNEL_REPORT_SQL = f"""SELECT CHANNEL, CAST(count(*) AS BIGINT) AS rows,
  CAST(coalesce(sum(GAIN), 0) AS BIGINT) AS gain,
  min(YEARMONTH) AS first_period, max(YEARMONTH) AS last_period
FROM ({CLASSIFY_SEGMENTS_SQL}) AS c
WHERE MatrixChannel = 'Unknown'
GROUP BY CHANNEL"""
