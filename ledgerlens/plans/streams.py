"""Streaming jobs run over a table to completion, returning the table they keep current.

Each call streams the whole table into a fresh state folder under the session's shared work
folder, so its result covers every row; a deployment instead keeps one location and lets the
checkpoint resume each run where the last one stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.sources import sinks, tables
from ledgerlens.streaming import jobs

# Reports this module offers by name.
REPORTS = (
    "stream_gain_rollup",
    "stream_late_loads",
    "stream_meter_usage",
    "stream_account_upserts",
)


def _location(spark: SparkSession, name: str) -> str:
    return f"{sinks.work_dir(spark)}/{name}/{sinks.new_run_id()}"


def stream_gain_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The consolidated gain rollup kept current as ledger rows land, late rows included."""
    location = _location(spark, "stream_gain_rollup")
    jobs.run_to_end(jobs.start_gain_rollup(spark, tables.table_glob(data_dir, "gain_ledger"), location))
    return jobs.current_gain_rollup(spark, location)


def stream_late_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late-landing ledger rows and their gains per warehouse and period."""
    location = _location(spark, "stream_late_loads")
    jobs.run_to_end(jobs.start_late_loads(spark, tables.table_glob(data_dir, "gain_ledger"), location))
    return jobs.current_late_loads(spark, location)


def stream_meter_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annualized usage per account kept current as meter reads arrive."""
    location = _location(spark, "stream_meter_usage")
    jobs.run_to_end(jobs.start_meter_usage(spark, tables.table_glob(data_dir, "meter_reads"), location))
    return jobs.current_meter_usage(spark, location)


def stream_account_upserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current-state account table kept current as account versions arrive."""
    location = _location(spark, "stream_account_upserts")
    jobs.run_to_end(
        jobs.start_account_upserts(spark, tables.table_glob(data_dir, "acquired_accounts"), location)
    )
    return jobs.current_accounts(spark, location)


# --- Reference SQL -----------------------------------------------------------------------

STREAM_LATE_LOADS_SQL = """SELECT source_system, YearLook, MonthLook, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE late) AS BIGINT) AS late_rows,
  CAST(coalesce(sum(GAIN) FILTER (WHERE late), 0) AS BIGINT) AS late_gain
FROM (
  SELECT source_system, GAIN,
    CAST(left(YEARMONTH, 4) AS INTEGER) AS YearLook, CAST(right(YEARMONTH, 2) AS INTEGER) AS MonthLook,
    loaded_at > timezone('UTC', make_timestamp(CAST(left(YEARMONTH, 4) AS INTEGER),
                                  CAST(right(YEARMONTH, 2) AS INTEGER), 1, 0, 0, 0))
                + INTERVAL 1 MONTH + INTERVAL 10 DAY AS late
  FROM gain_ledger
  WHERE regexp_full_match(YEARMONTH, '[0-9]{4}-?(0[1-9]|1[0-2])')
) AS r
GROUP BY source_system, YearLook, MonthLook"""

STREAM_METER_USAGE_SQL = """SELECT AccountId, CAST(count(*) AS BIGINT) AS reads,
  CAST(sum(UsageKWh) AS BIGINT) AS kwh, CAST(sum(ServiceDays) AS BIGINT) AS days,
  CASE WHEN sum(ServiceDays) <> 0 THEN sum(UsageKWh) * 365.0 / sum(ServiceDays) / 1000.0 END AS annual_mwh
FROM (SELECT DISTINCT ON (read_id) * FROM meter_reads) AS d
GROUP BY AccountId"""
