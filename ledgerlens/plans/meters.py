"""Meter read reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.operators import meters as meter_ops
from ledgerlens.sources import tables

# Reports this module offers by name.
REPORTS = (
    "meter_read_quality",
    "meter_read_gaps",
    "calendar_month_usage",
)


def meter_read_quality(spark: SparkSession, data_dir: str, late_days: int = 30) -> DataFrame:
    """Counts of re-sent, zero-day, missing, negative, orphan and late meter reads."""
    return meter_ops.read_quality(
        tables.meter_reads(spark, data_dir), tables.accounts(spark, data_dir), late_days
    )


def meter_read_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaps and overlaps between each account's consecutive meter reads."""
    return meter_ops.read_gaps(tables.meter_reads(spark, data_dir))


def calendar_month_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metered usage of every account in each calendar month that its billing periods cover."""
    return meter_ops.calendar_months(tables.meter_reads(spark, data_dir))


# --- Reference SQL -----------------------------------------------------------------------

DISTINCT_READS_SQL = "SELECT DISTINCT ON (read_id) * FROM meter_reads"

METER_READ_QUALITY_SQL = f"""WITH d AS ({DISTINCT_READS_SQL}),
issues AS (
  SELECT 'DUPLICATE_READ' AS issue, (SELECT count(*) FROM meter_reads) - (SELECT count(*) FROM d) AS reads
  UNION ALL SELECT 'ZERO_DAYS', (SELECT count(*) FROM d WHERE ServiceDays = 0)
  UNION ALL SELECT 'NULL_DAYS', (SELECT count(*) FROM d WHERE ServiceDays IS NULL)
  UNION ALL SELECT 'NEGATIVE_USAGE', (SELECT count(*) FROM d WHERE UsageKWh < 0)
  UNION ALL SELECT 'NULL_USAGE', (SELECT count(*) FROM d WHERE UsageKWh IS NULL)
  UNION ALL SELECT 'ORPHAN_ACCOUNT', (SELECT count(*) FROM d WHERE AccountId NOT IN
                                       (SELECT AccountId FROM acquired_accounts WHERE AccountId IS NOT NULL))
  UNION ALL SELECT 'LATE_ARRIVAL', (SELECT count(*) FROM d
      WHERE received_at > timezone('UTC', CAST(read_end AS TIMESTAMP)) + INTERVAL 31 DAY))
SELECT issue, CAST(reads AS BIGINT) AS reads FROM issues"""

METER_READ_GAPS_SQL = f"""WITH d AS ({DISTINCT_READS_SQL}),
o AS (SELECT AccountId, read_id, read_start, read_end,
        row_number() OVER (PARTITION BY AccountId ORDER BY read_start, read_end, read_id) AS rn FROM d)
SELECT a.AccountId, a.read_id, b.read_id AS next_read_id, a.read_end, b.read_start AS next_read_start,
  CAST(b.read_start - a.read_end AS INTEGER) AS Gap,
  CASE WHEN b.read_start - a.read_end < 0 THEN 'OVERLAP' ELSE 'GAP' END AS Kind
FROM o AS a JOIN o AS b ON a.AccountId = b.AccountId AND b.rn = a.rn + 1
WHERE b.read_start - a.read_end < 0 OR b.read_start - a.read_end > 1"""

CALENDAR_MONTH_USAGE_SQL = f"""WITH d AS (
  SELECT *, greatest(read_end - 1, read_start) AS last_day FROM ({DISTINCT_READS_SQL}) AS r),
days AS (
  SELECT read_id, AccountId, CAST(UsageKWh AS DOUBLE) / (last_day - read_start + 1) AS kwh,
    unnest(generate_series(CAST(read_start AS TIMESTAMP), CAST(last_day AS TIMESTAMP), INTERVAL 1 DAY)) AS day
  FROM d)
SELECT AccountId, CAST(year(day) AS INTEGER) AS YearLook, CAST(month(day) AS INTEGER) AS MonthLook,
  CAST(count(DISTINCT read_id) AS BIGINT) AS reads, CAST(count(*) AS BIGINT) AS days, sum(kwh) AS kwh
FROM days GROUP BY 1, 2, 3"""
