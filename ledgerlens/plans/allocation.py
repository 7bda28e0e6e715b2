"""Swimlane allocation reports built on the monthly gain rollup."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens import rules
from ledgerlens.operators import allocation as alloc_ops
from ledgerlens.plans.accounts import CURRENT_ACCOUNTS_SQL, current_accounts
from ledgerlens.plans.actuals import (
    CONSOLIDATE_ACTUAL_ROLLUP_SQL,
    MATRIX_CHANNEL_CASE_SQL,
    TERM_MTM_CASE_SQL,
    UNION_DEDUPE_USAGE_SQL,
    actual_rollup,
    consolidated_usage,
)

# Reports this module offers by name.
REPORTS = (
    "build_allocation_swimlanes",
    "swimlane_lane_totals",
    "swimlane_lane_pivot",
    "swimlane_dropped_gains",
    "portfolio_movement_bridge",
    "extend_swimlanes_by_account_mix",
)


def build_allocation_swimlanes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gains by month, premise, contract type and channels; raw spellings merge and rows
    with a missing key are left out, as the allocation table has always done."""
    return alloc_ops.allocation_swimlanes(actual_rollup(spark, data_dir))


def swimlane_lane_totals(spark: SparkSession, data_dir: str, lanes=rules.SWIMLANES) -> DataFrame:
    """Gains per month for the configured swimlanes, everything else unallocated."""
    return alloc_ops.lane_totals(build_allocation_swimlanes(spark, data_dir), lanes)


def swimlane_lane_pivot(spark: SparkSession, data_dir: str, lanes=rules.SWIMLANES) -> DataFrame:
    """One row per month with a column per lane and the month's total."""
    return alloc_ops.lane_pivot(swimlane_lane_totals(spark, data_dir, lanes), lanes)


def swimlane_dropped_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gains per month that the swimlane table loses through missing keys."""
    return alloc_ops.dropped_gains(actual_rollup(spark, data_dir))


def portfolio_movement_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Beginning, movements and ending per month and swimlane, with residual and rates."""
    return alloc_ops.movement_bridge(consolidated_usage(spark, data_dir))


def extend_swimlanes_by_account_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """The swimlane table by partner type, product type, tax determination and contract class, in the mix of the
    acquired accounts; totals still match the ledger."""
    return alloc_ops.lanes_by_account_mix(build_allocation_swimlanes(spark, data_dir), current_accounts(spark, data_dir))


# --- Reference SQL -----------------------------------------------------------------------

BUILD_ALLOCATION_SWIMLANES_SQL = f"""SELECT YearLook, MonthLook, ESID_PREMISE, TermMTM,
  MatrixChannel, ScottChannel, CAST(sum(GainCount) AS BIGINT) AS GainCount
FROM ({CONSOLIDATE_ACTUAL_ROLLUP_SQL}) AS rollup
WHERE YearLook IS NOT NULL AND MonthLook IS NOT NULL AND ESID_PREMISE IS NOT NULL
  AND TermMTM IS NOT NULL AND MatrixChannel IS NOT NULL AND ScottChannel IS NOT NULL
GROUP BY YearLook, MonthLook, ESID_PREMISE, TermMTM, MatrixChannel, ScottChannel"""

SWIMLANE_CASE_SQL = """CASE WHEN ESID_PREMISE || '-' || TermMTM IN ('RES-MTM', 'RES-TERM', 'BUS-MTM', 'BUS-TERM')
  THEN ESID_PREMISE || '-' || TermMTM ELSE 'UNALLOCATED' END"""

SWIMLANE_LANE_TOTALS_SQL = f"""SELECT YearLook, MonthLook, {SWIMLANE_CASE_SQL} AS Swimlane,
  CAST(sum(GainCount) AS BIGINT) AS GainCount
FROM ({BUILD_ALLOCATION_SWIMLANES_SQL}) AS lanes
GROUP BY YearLook, MonthLook, Swimlane"""

SWIMLANE_LANE_PIVOT_SQL = f"""SELECT YearLook, MonthLook,
  CAST(coalesce(sum(GainCount) FILTER (WHERE Swimlane = 'RES-MTM'), 0) AS BIGINT) AS RES_MTM,
  CAST(coalesce(sum(GainCount) FILTER (WHERE Swimlane = 'RES-TERM'), 0) AS BIGINT) AS RES_TERM,
  CAST(coalesce(sum(GainCount) FILTER (WHERE Swimlane = 'BUS-MTM'), 0) AS BIGINT) AS BUS_MTM,
  CAST(coalesce(sum(GainCount) FILTER (WHERE Swimlane = 'BUS-TERM'), 0) AS BIGINT) AS BUS_TERM,
  CAST(coalesce(sum(GainCount) FILTER (WHERE Swimlane = 'UNALLOCATED'), 0) AS BIGINT) AS UNALLOCATED,
  CAST(sum(GainCount) AS BIGINT) AS Total
FROM ({SWIMLANE_LANE_TOTALS_SQL}) AS totals
GROUP BY YearLook, MonthLook"""

SWIMLANE_DROPPED_GAINS_SQL = f"""SELECT YearLook, MonthLook,
  CAST(sum(GainCount) AS BIGINT) AS rollup_gains,
  CAST(coalesce(sum(GainCount) FILTER (WHERE NOT dropped), 0) AS BIGINT) AS swimlane_gains,
  CAST(count(*) FILTER (WHERE dropped) AS BIGINT) AS dropped_rows,
  CAST(coalesce(sum(GainCount) FILTER (WHERE dropped), 0) AS BIGINT) AS dropped_gains
FROM (
  SELECT *, (YearLook IS NULL OR MonthLook IS NULL OR ESID_PREMISE IS NULL OR TermMTM IS NULL
             OR MatrixChannel IS NULL OR ScottChannel IS NULL) AS dropped
  FROM ({CONSOLIDATE_ACTUAL_ROLLUP_SQL}) AS rollup
) AS marked
GROUP BY YearLook, MonthLook"""

PORTFOLIO_MOVEMENT_BRIDGE_SQL = f"""SELECT YearLook, MonthLook, Swimlane,
  BegCount, Gains, RollIn, RollOut, Loss, EndCount,
  CAST(coalesce(EndCount, 0) - (coalesce(BegCount, 0) + coalesce(Gains, 0) + coalesce(RollIn, 0)
       - coalesce(RollOut, 0) - coalesce(Loss, 0)) AS BIGINT) AS Residual,
  CASE WHEN BegCount <> 0 AND Gains IS NOT NULL THEN 100.0 * Gains / BegCount END AS GainRatePct,
  CASE WHEN BegCount <> 0 AND Loss IS NOT NULL THEN 100.0 * Loss / BegCount END AS LossRatePct
FROM (
  SELECT YearLook, MonthLook, Swimlane,
    CAST(sum(BegCount) AS BIGINT) AS BegCount, CAST(sum(Gains) AS BIGINT) AS Gains,
    CAST(sum(RollIn) AS BIGINT) AS RollIn, CAST(sum(RollOut) AS BIGINT) AS RollOut,
    CAST(sum(Loss) AS BIGINT) AS Loss, CAST(sum(EndCount) AS BIGINT) AS EndCount
  FROM (
    SELECT *, CASE WHEN ESID_PREMISE || '-' || ({TERM_MTM_CASE_SQL})
                        IN ('RES-MTM', 'RES-TERM', 'BUS-MTM', 'BUS-TERM')
                   THEN ESID_PREMISE || '-' || ({TERM_MTM_CASE_SQL}) ELSE 'UNALLOCATED' END AS Swimlane
    FROM ({UNION_DEDUPE_USAGE_SQL}) AS usage
  ) AS laned
  GROUP BY YearLook, MonthLook, Swimlane
) AS sums"""

EXTEND_SWIMLANES_BY_ACCOUNT_MIX_SQL = f"""WITH a AS (
  SELECT YearLook, MonthLook, ESID_PREMISE, {TERM_MTM_CASE_SQL} AS TermMTM, {MATRIX_CHANNEL_CASE_SQL} AS MatrixChannel,
    CustomerType, ProductType, AccountDetermination, ContractClass, count(*) AS n
  FROM ({CURRENT_ACCOUNTS_SQL}) AS cur WHERE GainCount > 0 GROUP BY ALL),
m AS (SELECT *, sum(n) OVER (PARTITION BY YearLook, MonthLook, ESID_PREMISE, TermMTM, MatrixChannel) AS total FROM a)
SELECT s.YearLook, s.MonthLook, s.ESID_PREMISE, s.TermMTM, s.MatrixChannel, s.ScottChannel, m.CustomerType, m.ProductType,
  m.AccountDetermination, m.ContractClass, CAST(coalesce(m.n, 0) AS BIGINT) AS Accounts,
  CASE WHEN m.n IS NULL THEN CAST(s.GainCount AS DOUBLE) ELSE CAST(s.GainCount * m.n AS DOUBLE) / m.total END AS GainCount
FROM ({BUILD_ALLOCATION_SWIMLANES_SQL}) AS s LEFT JOIN m ON s.YearLook = m.YearLook AND s.MonthLook = m.MonthLook
  AND s.ESID_PREMISE = m.ESID_PREMISE AND s.TermMTM = m.TermMTM AND s.MatrixChannel = m.MatrixChannel"""
