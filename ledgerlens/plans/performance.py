"""Performance tracking: actuals against projections and reconciliations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens import rules
from ledgerlens.functions.channels import matrix_channel, term_mtm
from ledgerlens.operators import performance as perf_ops
from ledgerlens.operators import rollup as rollup_ops
from ledgerlens.operators import usage as usage_ops
from ledgerlens.operators.classify import classify_segments
from ledgerlens.plans.accounts import CURRENT_ACCOUNTS_SQL, current_accounts
from ledgerlens.plans.actuals import (
    CONSOLIDATE_ACTUAL_ROLLUP_SQL,
    MATRIX_CHANNEL_CASE_SQL,
    TERM_MTM_CASE_SQL,
    actual_rollup,
    actual_rollup_sql,
)
from ledgerlens.sources import tables

# Reports this module offers by name.
REPORTS = (
    "actual_vs_projected",
    "reconcile_gain_counts",
    "projection_attainment_ytd",
    "projection_version_changes",
    "reconcile_accounts_to_ledger",
    "ledger_plan_vs_actual",
    "full_year_outlook",
)


def actual_vs_projected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual against current projected gains per month and channel, with variance."""
    return perf_ops.actual_vs_projected(
        actual_rollup(spark, data_dir), tables.projections(spark, data_dir)
    )


def reconcile_gain_counts(spark: SparkSession, data_dir: str, tolerance: int = 0) -> DataFrame:
    """The source-of-truth rollup against the reconciled target tab, key by key."""
    target = tables.read_table(spark, data_dir, "reconciled_gains")
    return perf_ops.reconcile(actual_rollup(spark, data_dir), target, tolerance=tolerance)


def projection_attainment_ytd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year-to-date attainment of current projections per channel."""
    return perf_ops.attainment_ytd(actual_vs_projected(spark, data_dir))


def projection_version_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each projection version changed against the previous one for the same year."""
    return perf_ops.version_changes(tables.projections(spark, data_dir))


def reconcile_accounts_to_ledger(
    spark: SparkSession, data_dir: str, tolerance: int = 0
) -> DataFrame:
    """Ledger gains against gains counted from current acquired accounts."""
    accounts = current_accounts(spark, data_dir).where(F.col("YearLook").isin(2024, 2025))
    target = accounts.select(
        "YearLook", "MonthLook",
        matrix_channel("CHANNEL").alias("MatrixChannel"),
        "ESID_PREMISE",
        term_mtm("CUSTOMER_FLAG").alias("TermMTM"),
        "GainCount",
    )
    return perf_ops.reconcile(actual_rollup(spark, data_dir), target, tolerance=tolerance)


LEDGER_CATEGORY_COLUMNS = {
    rules.ACTUAL_CATEGORY: "ActualGains",
    rules.PROJECTED_CATEGORY: "ProjGains",
    rules.PLANNED_CATEGORY: "PlanGains",
}


def ledger_plan_vs_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual, projected and planned gains held in the ledger, side by side.

    The three category rollups come from one scan and one aggregation of the ledger, keyed
    by category, instead of three scans joined together.
    """
    extracts = usage_ops.extract_usage_by_category(
        tables.ledger(spark, data_dir), list(LEDGER_CATEGORY_COLUMNS)
    )
    usage = usage_ops.union_dedupe_by_category(extracts)
    rollups = rollup_ops.monthly_rollup(classify_segments(usage), ["CATEGORY", *rules.ROLLUP_KEYS])
    return perf_ops.categories_side_by_side(rollups, LEDGER_CATEGORY_COLUMNS)


#: The 7+5 outlook: seven closed months of this year.
OUTLOOK = {"year": 2025, "closed_months": 7}


def full_year_outlook(spark: SparkSession, data_dir: str, year: int = OUTLOOK["year"], closed_months: int = OUTLOOK["closed_months"]) -> DataFrame:
    """Actual gains of the closed months and current projections for the rest of the year, per channel, against
    the year's first plan."""
    return perf_ops.full_year_outlook(actual_rollup(spark, data_dir), tables.projections(spark, data_dir), year, closed_months)


# --- Reference SQL -----------------------------------------------------------------------

CURRENT_PROJECTIONS_SQL = """SELECT p.YearLook, p.MonthLook, p.MatrixChannel,
  CAST(sum(p.ProjectedGains) AS BIGINT) AS ProjectedGains
FROM gain_projections AS p
JOIN (
  SELECT YearLook, plan_version FROM (
    SELECT YearLook, plan_version,
      row_number() OVER (PARTITION BY YearLook ORDER BY max(published_at) DESC, plan_version DESC) AS rn
    FROM gain_projections GROUP BY YearLook, plan_version
  ) AS ranked WHERE rn = 1
) AS latest ON p.YearLook = latest.YearLook AND p.plan_version = latest.plan_version
GROUP BY p.YearLook, p.MonthLook, p.MatrixChannel"""

ACTUAL_VS_PROJECTED_SQL = f"""WITH a AS (
  SELECT YearLook, MonthLook, MatrixChannel, CAST(sum(GainCount) AS BIGINT) AS ActualGains
  FROM ({CONSOLIDATE_ACTUAL_ROLLUP_SQL}) AS rollup GROUP BY 1, 2, 3),
p AS ({CURRENT_PROJECTIONS_SQL})
SELECT coalesce(a.YearLook, p.YearLook) AS YearLook, coalesce(a.MonthLook, p.MonthLook) AS MonthLook,
  coalesce(a.MatrixChannel, p.MatrixChannel) AS MatrixChannel,
  a.ActualGains, p.ProjectedGains,
  CAST(coalesce(a.ActualGains, 0) - coalesce(p.ProjectedGains, 0) AS BIGINT) AS Variance,
  CASE WHEN p.ProjectedGains <> 0
       THEN 100.0 * (coalesce(a.ActualGains, 0) - coalesce(p.ProjectedGains, 0)) / abs(p.ProjectedGains) END
    AS VariancePct,
  CASE WHEN a.k AND p.k THEN 'BOTH' WHEN a.k THEN 'ACTUAL_ONLY' ELSE 'PROJECTED_ONLY' END AS Status
FROM (SELECT *, true AS k FROM a) AS a
FULL OUTER JOIN (SELECT *, true AS k FROM p) AS p
  ON a.YearLook IS NOT DISTINCT FROM p.YearLook AND a.MonthLook IS NOT DISTINCT FROM p.MonthLook
 AND a.MatrixChannel IS NOT DISTINCT FROM p.MatrixChannel"""


def reconcile_sql(source_sql: str, target_sql: str, tolerance: int = 0) -> str:
    """Full reconciliation of two (keys, GainCount) row sets on the five reconcile keys."""
    keys = ["YearLook", "MonthLook", "MatrixChannel", "ESID_PREMISE", "TermMTM"]
    cols = ", ".join(keys)
    on = " AND ".join(f"s.{k} IS NOT DISTINCT FROM t.{k}" for k in keys)
    out_keys = ", ".join(f"coalesce(s.{k}, t.{k}) AS {k}" for k in keys)
    return f"""WITH s AS (SELECT {cols}, CAST(sum(GainCount) AS BIGINT) AS SourceGains, true AS k
                FROM ({source_sql}) AS src GROUP BY {cols}),
t AS (SELECT {cols}, CAST(sum(GainCount) AS BIGINT) AS TargetGains, true AS k
      FROM ({target_sql}) AS tgt GROUP BY {cols})
SELECT {out_keys}, s.SourceGains, t.TargetGains,
  CAST(coalesce(s.SourceGains, 0) - coalesce(t.TargetGains, 0) AS BIGINT) AS Difference,
  CASE WHEN s.k AND t.k AND abs(coalesce(s.SourceGains, 0) - coalesce(t.TargetGains, 0)) <= {tolerance} THEN 'MATCH'
       WHEN s.k AND t.k THEN 'MISMATCH'
       WHEN s.k THEN 'SOURCE_ONLY' ELSE 'TARGET_ONLY' END AS Status
FROM s FULL OUTER JOIN t ON {on}"""


RECONCILE_GAIN_COUNTS_SQL = reconcile_sql(
    CONSOLIDATE_ACTUAL_ROLLUP_SQL, "SELECT * FROM reconciled_gains"
)

PROJECTION_ATTAINMENT_YTD_SQL = f"""WITH v AS (
  SELECT YearLook, MonthLook, MatrixChannel, coalesce(ActualGains, 0) AS a, coalesce(ProjectedGains, 0) AS p
  FROM ({ACTUAL_VS_PROJECTED_SQL}) AS avp WHERE MonthLook BETWEEN 1 AND 12)
SELECT x.YearLook, x.MonthLook, x.MatrixChannel,
  CAST(sum(y.a) AS BIGINT) AS YtdActual, CAST(sum(y.p) AS BIGINT) AS YtdProjected,
  CASE WHEN sum(y.p) <> 0 THEN 100.0 * sum(y.a) / sum(y.p) END AS AttainmentPct
FROM v AS x JOIN v AS y
  ON y.YearLook IS NOT DISTINCT FROM x.YearLook AND y.MatrixChannel IS NOT DISTINCT FROM x.MatrixChannel
 AND y.MonthLook <= x.MonthLook
GROUP BY x.YearLook, x.MonthLook, x.MatrixChannel"""

PROJECTION_VERSION_CHANGES_SQL = """WITH v AS (
  SELECT YearLook, plan_version, max(published_at) AS pub FROM gain_projections GROUP BY 1, 2),
pairs AS (
  SELECT a.YearLook, a.plan_version AS FromVersion, b.plan_version AS ToVersion
  FROM v AS a JOIN v AS b ON a.YearLook = b.YearLook
   AND (b.pub > a.pub OR (b.pub = a.pub AND b.plan_version > a.plan_version))
  WHERE NOT EXISTS (
    SELECT 1 FROM v AS c WHERE c.YearLook = a.YearLook
      AND (c.pub > a.pub OR (c.pub = a.pub AND c.plan_version > a.plan_version))
      AND (c.pub < b.pub OR (c.pub = b.pub AND c.plan_version < b.plan_version)))),
s AS (
  SELECT YearLook, plan_version, MonthLook, MatrixChannel, CAST(sum(ProjectedGains) AS BIGINT) AS g
  FROM gain_projections GROUP BY 1, 2, 3, 4),
cells AS (
  SELECT DISTINCT pr.YearLook, pr.FromVersion, pr.ToVersion, s.MonthLook, s.MatrixChannel
  FROM pairs AS pr JOIN s ON s.YearLook = pr.YearLook
   AND (s.plan_version = pr.FromVersion OR s.plan_version = pr.ToVersion))
SELECT c.YearLook, c.MonthLook, c.MatrixChannel, c.FromVersion, c.ToVersion,
  f.g AS FromGains, t.g AS ToGains, CAST(coalesce(t.g, 0) - coalesce(f.g, 0) AS BIGINT) AS Change
FROM cells AS c
LEFT JOIN s AS f ON f.YearLook = c.YearLook AND f.plan_version = c.FromVersion
  AND f.MonthLook = c.MonthLook AND f.MatrixChannel = c.MatrixChannel
LEFT JOIN s AS t ON t.YearLook = c.YearLook AND t.plan_version = c.ToVersion
  AND t.MonthLook = c.MonthLook AND t.MatrixChannel = c.MatrixChannel
WHERE f.g IS DISTINCT FROM t.g"""

RECONCILE_ACCOUNTS_TO_LEDGER_SQL = reconcile_sql(
    CONSOLIDATE_ACTUAL_ROLLUP_SQL,
    f"""SELECT YearLook, MonthLook, {MATRIX_CHANNEL_CASE_SQL} AS MatrixChannel, ESID_PREMISE,
  {TERM_MTM_CASE_SQL} AS TermMTM, GainCount
FROM ({CURRENT_ACCOUNTS_SQL}) AS cur WHERE YearLook IN (2024, 2025)""",
)


def _category_totals_sql(category: str) -> str:
    return f"""SELECT YearLook, MonthLook, MatrixChannel, CAST(sum(GainCount) AS BIGINT) AS g
FROM ({actual_rollup_sql(category)}) AS r GROUP BY 1, 2, 3"""


LEDGER_PLAN_VS_ACTUAL_SQL = f"""WITH a AS ({_category_totals_sql(rules.ACTUAL_CATEGORY)}),
p AS ({_category_totals_sql(rules.PROJECTED_CATEGORY)}),
l AS ({_category_totals_sql(rules.PLANNED_CATEGORY)}),
k AS (SELECT YearLook, MonthLook, MatrixChannel FROM a UNION SELECT YearLook, MonthLook, MatrixChannel FROM p
      UNION SELECT YearLook, MonthLook, MatrixChannel FROM l)
SELECT k.YearLook, k.MonthLook, k.MatrixChannel, a.g AS ActualGains, p.g AS ProjGains, l.g AS PlanGains
FROM k
LEFT JOIN a ON a.YearLook IS NOT DISTINCT FROM k.YearLook AND a.MonthLook IS NOT DISTINCT FROM k.MonthLook
  AND a.MatrixChannel IS NOT DISTINCT FROM k.MatrixChannel
LEFT JOIN p ON p.YearLook IS NOT DISTINCT FROM k.YearLook AND p.MonthLook IS NOT DISTINCT FROM k.MonthLook
  AND p.MatrixChannel IS NOT DISTINCT FROM k.MatrixChannel
LEFT JOIN l ON l.YearLook IS NOT DISTINCT FROM k.YearLook AND l.MonthLook IS NOT DISTINCT FROM k.MonthLook
  AND l.MatrixChannel IS NOT DISTINCT FROM k.MatrixChannel"""

FULL_YEAR_OUTLOOK_SQL = f"""WITH first_plan AS (
  SELECT plan_version FROM gain_projections WHERE YearLook = 2025 ORDER BY published_at, plan_version LIMIT 1),
r AS (
  SELECT MatrixChannel, coalesce(GainCount, 0) AS a, 0 AS p, 0 AS f FROM ({CONSOLIDATE_ACTUAL_ROLLUP_SQL}) AS rollup
  WHERE YearLook = 2025 AND MonthLook BETWEEN 1 AND 7
  UNION ALL
  SELECT MatrixChannel, 0, coalesce(ProjectedGains, 0), 0 FROM ({CURRENT_PROJECTIONS_SQL}) AS cur
  WHERE YearLook = 2025 AND MonthLook BETWEEN 8 AND 12
  UNION ALL
  SELECT MatrixChannel, 0, 0, coalesce(ProjectedGains, 0) FROM gain_projections
  WHERE YearLook = 2025 AND MonthLook BETWEEN 1 AND 12 AND plan_version IN (SELECT plan_version FROM first_plan))
SELECT 2025 AS YearLook, MatrixChannel, CAST(sum(a) AS BIGINT) AS ActualGains, CAST(sum(p) AS BIGINT) AS RemainingGains,
  CAST(sum(a) + sum(p) AS BIGINT) AS OutlookGains, CAST(sum(f) AS BIGINT) AS PlanGains,
  CAST(sum(a) + sum(p) - sum(f) AS BIGINT) AS Change,
  CASE WHEN sum(f) <> 0 THEN 100.0 * (sum(a) + sum(p) - sum(f)) / abs(sum(f)) END AS ChangePct
FROM r GROUP BY MatrixChannel"""
